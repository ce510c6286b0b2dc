"""Tests for rendezvous hashing, slot assignment and shard file output."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import index_by_doc_id
from trapcast.llm import queries
from trapcast.llm.sharding import (
    assign_shards,
    equal_weights,
    shard_for_key,
    write_shards,
)


def assert_contiguous_slots(rows) -> None:
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shard_distribution_follows_weights_with_minimal_reassignment(spark):
    weights = {0: 1, 1: 1, 2: 2, 7: 4}
    variants = [weights, weights | {9: 2}, {0: 1, 1: 1, 7: 4}, weights | {0: 3}]
    rows = (
        spark.range(20_000)
        .select([shard_for_key(F.col("id"), variant) for variant in variants])
        .collect()
    )
    fractions = {
        shard: n / len(rows) for shard, n in Counter(row[0] for row in rows).items()
    }
    assert fractions == pytest.approx(
        {0: 1 / 8, 1: 1 / 8, 2: 1 / 4, 7: 1 / 2}, abs=0.01
    )
    for original, after_add, after_remove, after_reweight in rows:
        assert (
            after_add in (original, 9)
            and after_reweight in (original, 0)
            and original in (after_remove, 2)
        )
    assert sum(row[1] == 9 for row in rows) / len(rows) == pytest.approx(
        2 / 10, abs=0.01
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="positive"):
        shard_for_key(F.col("id"), weights)


def test_slots_are_contiguous_and_deterministic_with_skewed_key(table, configure):
    rows = [(None if i % 3 == 0 else i, f"text {i}") for i in range(900)] + [
        (5, None)
    ] * 3
    docs = table(rows, "doc_id bigint, text string")
    assigned = assign_shards(docs, equal_weights(4)).collect()
    assert_contiguous_slots(assigned)
    assert len(assigned) == len(rows)
    assert len({row.shard for row in assigned if row.doc_id is None}) == 1
    configure({"spark.sql.shuffle.partitions": "3"})
    reassigned = assign_shards(docs.repartition(7), equal_weights(4)).collect()
    assert Counter(reassigned) == Counter(assigned)


def test_empty_input_writes_readable_output(documents, tmp_path):
    assert (
        write_shards(documents([]), str(tmp_path / "out"), equal_weights(3)).collect()
        == []
    )


def test_shard_files_contain_each_document_once(
    spark, corpus_dir, corpus_texts, tmp_path
):
    rows = index_by_doc_id(
        queries.shard_placement(spark, corpus_dir, output=str(tmp_path / "out"))
    )
    assert len(list(tmp_path.glob("out/shard=*"))) == 24
    assert_contiguous_slots(rows.values())
    for doc_id, text in corpus_texts.items():
        assert rows[doc_id].size == len(text.encode()) + 8
        assert rows[doc_id].text_crc32 == zlib.crc32(text.encode())
        assert rows[doc_id].grown_shard in (rows[doc_id].shard, 24)
