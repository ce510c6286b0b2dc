"""Tests for every operator on nulls, duplicate rows, conflicting column names and empty input."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.samples import random_text
from trapcast.llm import queries
from trapcast.llm.bpe import BpeCodec
from trapcast.llm.fingerprints import Lexicon
from trapcast.llm.language import fit_language_model
from trapcast.llm.mixing import mix
from trapcast.llm.quality import assess_quality
from trapcast.llm.secret_scan import find_secrets, redact_secrets
from trapcast.llm.sharding import assign_shards, equal_weights
from trapcast.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_simhash,
)
from trapcast.llm.tables import DOCUMENTS_SCHEMA, read_documents
from trapcast.llm.token_counts import count_tokens
from trapcast.llm.toxicity import fit_toxicity_model
from trapcast.llm.vocabulary import resolve_tokenizer_path
from trapcast.operators import joins

ROWS = [
    (1, random_text(1), "en", "web", 5),
    (1, random_text(1), "en", "web", 5),
    (1, random_text(2), "de", None, None),
    (None, random_text(3), None, "web", 0),
    (None, None, None, None, None),
    (-(2**63), "", "", "", -1),
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    Score size source_size target copies copy_no rate weight draw source_key document original row
    rows secrets satisfies text_key shard slot range order place count shift simhash fingerprint
    component_id least root id digest repeat term code codes n_tokens token_ids decoded_text toxic
    kept n_words clean_text lang_pred languages hits span points _route a.b
""".split()

OPERATORS = {
    "fingerprints": lambda docs: Lexicon.of(docs).fingerprint(docs),
    "mixing": lambda docs: mix(
        docs, queries.standard_mix_plan(docs), keep_unused=True
    ).where("copy_no = copies"),
    "secrets": find_secrets,
    "masking": redact_secrets,
    "encoding": lambda docs: BpeCodec(
        docs.sparkSession, resolve_tokenizer_path(queries.ENCODING_TOKENIZER)
    ).encode(docs, decode_again=True),
    "counting": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    ),
    "quality": assess_quality,
    "sharding": lambda docs: assign_shards(docs, equal_weights(3)),
    "simhash": with_simhash,
    "toxicity": lambda docs: fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id = 1) AS toxic")
    ).score(docs),
    "language": lambda docs: fit_language_model(docs).identify(docs),
}
JVM_ONLY_OPERATORS = ("fingerprints", "mixing", "secrets", "masking")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_passes_through_extra_columns(table, name):
    docs = table(ROWS, DOCUMENTS_SCHEMA).coalesce(2)
    baseline_df = OPERATORS[name](docs)
    extended_df = OPERATORS[name](with_conflicting_columns(docs))
    expected = baseline_df.toArrow()
    actual = extended_df.toArrow()
    assert Counter(expected["doc_id"].to_pylist()) == Counter(row[0] for row in ROWS)
    projected = actual.select(baseline_df.columns)
    assert Counter(map(repr, projected.to_pylist())) == Counter(
        map(repr, expected.to_pylist())
    )
    for column in CONFLICTING_COLUMNS:
        if column.lower() not in baseline_df.columns:
            assert actual[column].to_pylist() == ["extra"] * len(ROWS)
    if name in JVM_ONLY_OPERATORS:
        plan = baseline_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(table, name):
    assert OPERATORS[name](table([], DOCUMENTS_SCHEMA)).collect() == []


@pytest.mark.parametrize("name", ["fingerprints", "mixing", "secrets"])
def test_salted_join_matches_broadcast_join(spark, sample_dir, monkeypatch, name):
    docs = read_documents(spark, sample_dir)
    expected = sorted(OPERATORS[name](docs).collect())
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 4)
    monkeypatch.setattr(joins, "_SAMPLE_RATE", 0.5)
    assert sorted(OPERATORS[name](docs).collect()) == expected


def test_near_duplicate_detection_handles_edge_case_rows(table):
    docs = with_conflicting_columns(table(ROWS, DOCUMENTS_SCHEMA))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:5] for row in deduped_df.collect()) == Counter(
        ROWS[i] for i in (0, 2, 3, 5)
    )
    assert near_duplicate_groups(docs).count() == len(ROWS)
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.expr("string(X'61FF62') AS text")
    )
    assert assess_quality(docs).select("word_chars").first() == (3,)
