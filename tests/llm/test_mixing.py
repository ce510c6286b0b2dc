"""Tests for source mixing: target sizes, sampling rates and the resulting copy counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, index_by_doc_id
from trapcast.llm import mixing, queries

SOURCES_SCHEMA = "source string, source_size bigint, weight double"
DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(table):
    # Splitting 1,000 words 3:2:1 gives targets of 500, 333 and 167. Capping "a" at 30 raises "b"
    # to 647, which is then capped at 360, leaving the remaining 610 for "c".
    sources = table(
        [("a", 10, 3.0), ("b", 120, 2.0), ("c", 870, 1.0), ("d", 0, 5.0)],
        SOURCES_SCHEMA,
    )
    plan = {
        row.source: (row.target, row.rate) for row in mixing.plan_mix(sources).collect()
    }
    assert plan == {
        "a": (30, 3),
        "b": (360, 3),
        "c": pytest.approx((610, 610 / 870)),
        "d": (0, 0),
    }


def test_sources_without_positive_weight_are_excluded_even_under_budget(table):
    sources = table([("a", 10, 1.0), ("b", 990, None), ("c", 5, -1.0)], SOURCES_SCHEMA)
    plan = mixing.plan_mix(sources).select("source", "target")
    assert dict(plan.collect()) == {"a": 30, "b": 0, "c": 0}


def test_weights_cycle_in_code_point_order_with_nulls_last(table):
    names = ["", "B", "a", "src10", "src2", "\uffff", "😀", None]
    sources = mixing.source_sizes(
        table([(1, "w", name) for name in reversed(names)], DOCS_SCHEMA)
    )
    weighted_df = mixing.with_cycling_weights(sources, (1, 2, 3))
    weights = dict(weighted_df.select("source", "weight").collect())
    assert [weights[name] for name in names] == [1, 2, 3, 1, 2, 3, 1, 2]


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(table):
    docs = table(
        [(i, "one two", "a" if i % 2 else None) for i in range(4000)], DOCS_SCHEMA
    )
    schema = "source string, source_size bigint, target double, rate double"
    plan = table([("a", 4000, 9000.0, 2.25), (None, 4000, 2000.0, 0.5)], schema)
    mixed = mixing.mix(docs, plan).collect()
    copy_counts = Counter(row.doc_id for row in mixed)
    odd, even = (
        [copy_counts[doc_id] for doc_id in range(start, 4000, 2)] for start in (1, 0)
    )
    assert (set(odd), set(even)) == ({2, 3}, {0, 1})
    assert (sum(odd), sum(even)) == pytest.approx((4500, 1000), abs=70)
    assert len({(row.doc_id, row.copy_no) for row in mixed}) == len(mixed)
    assert Counter(mixing.mix(docs.repartition(5), plan).collect()) == Counter(mixed)
    assert Counter(mixing.mix(docs, plan, seed=1).collect()) != Counter(mixed)


def test_size_counts_words_split_on_ascii_whitespace(documents):
    docs = documents(EDGE_CASE_TEXTS)
    rows = index_by_doc_id(mixing.mix(docs, queries.standard_mix_plan(docs)))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert rows[doc_id].size == len((text or "").encode().split())


def test_sampled_source_sizes_are_close_to_targets(spark, corpus_dir, corpus_texts):
    rows = index_by_doc_id(queries.source_mix(spark, corpus_dir))
    rows_by_source = defaultdict(list)
    assert rows.keys() == corpus_texts.keys()
    for row in rows.values():
        assert row.taken == row.copies * row.size <= 3 * row.size
        rows_by_source[row.source].append(row)
    targets = [source_rows[0].target for source_rows in rows_by_source.values()]
    assert sum(targets) == pytest.approx(sum(row.size for row in rows.values()))
    for target, source_rows in zip(targets, rows_by_source.values(), strict=True):
        max_stddev = math.hypot(*(row.size for row in source_rows)) / 2
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=3 * max_stddev
        )
