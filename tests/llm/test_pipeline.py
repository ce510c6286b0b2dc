"""End-to-end tests that run the corpus pipeline stages in sequence."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import random_text
from trapcast.llm import queries
from trapcast.llm.tables import (
    DOCUMENT_COLUMNS,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    read_documents,
)
from trapcast.llm.vocabulary import resolve_tokenizer_path
from trapcast.runtime import materialize

# The toxic word in every tenth text and the password are both synthetic.
TEXTS = {i: random_text(i, 40) + " zwaxpy" * (i % 10 == 0) for i in range(300)} | {
    300: random_text(300, 5000),
    301: random_text(300, 5000) + " more",
    302: random_text(1, 40),
    303: "log in with password=notarealone today",
    304: None,
}


def write_data_dir(
    table, data_dir: Path, docs: list[tuple], labels: list[tuple]
) -> str:
    table(docs, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(labels, LABELS_SCHEMA).coalesce(1).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, table, tmp_path):
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    rows += [rows[3], (None, random_text(999), None, None, None)]
    labels = [(doc_id, 1, int(doc_id % 10 == 0)) for doc_id in range(200)]
    data_dir = write_data_dir(table, tmp_path, rows, labels)

    docs = read_documents(spark, data_dir)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENT_COLUMNS
        conflicting_df = docs.selectExpr(
            "*", "'x' AS score", "'x' AS before", "'x' AS token_ids"
        )
        docs = materialize(stage(spark, conflicting_df, data_dir))
        outputs.append(docs.collect())
    non_toxic, deduped, masked, mixed, encoded = outputs

    assert Counter(non_toxic) == Counter(
        row for row in rows if "zwaxpy" not in (row[1] or "")
    )
    assert Counter(deduped) == Counter(
        {row for row in non_toxic if row.doc_id not in (301, 302)}
    )
    assert set(masked) - set(deduped) == {
        (303, "log in with [REDACTED] today", "en", "b", 28)
    }
    assert len(masked) == len(deduped)
    assert set(mixed) < set(masked) and max(Counter(mixed).values()) == 3

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    decoded = Counter((row.doc_id, tokenizer.decode(row.token_ids)) for row in encoded)
    assert decoded == Counter((row.doc_id, row.text or "") for row in mixed)
    assert all(row.round_trips for row in encoded)
    pipeline_output = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter(map(repr, pipeline_output)) == Counter(map(repr, encoded))


def test_empty_tables_pass_through_every_stage(spark, table, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(table, tmp_path, [], [])).collect()
        == []
    )
