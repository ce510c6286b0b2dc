"""Fixtures for testing operators on small corpora and edge-case rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame

from trapcast.llm.tables import DOCUMENTS_SCHEMA, read_documents


@pytest.fixture(scope="session")
def documents(table) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""

    def make_documents(texts: Iterable[str | None]) -> DataFrame:
        return table(
            [(i, text, "en", "web", None) for i, text in enumerate(texts)],
            DOCUMENTS_SCHEMA,
        )

    return make_documents


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the path to a dataset of 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(spark, corpus_dir) -> dict[int, str]:
    return dict(read_documents(spark, corpus_dir).select("doc_id", "text").collect())
