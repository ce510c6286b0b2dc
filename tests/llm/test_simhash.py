"""Test SimHash, BK-tree search and near-duplicate grouping against brute-force references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.samples import EDGE_CASE_TEXTS, index_by_doc_id, random_text
from trapcast.llm import queries
from trapcast.llm.bk_tree import BKForest, hamming_distance
from trapcast.llm.components import component_roots
from trapcast.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    shard_masks,
    shard_members,
    simhash,
    spanning_links,
)


def fingerprint_by_hand(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(
    fingerprints: np.ndarray, labels: np.ndarray, radius: int = 3
) -> np.ndarray:
    is_close = hamming_distance(fingerprints[:, None], fingerprints[None, :]) <= radius
    while not np.array_equal(
        min_labels := np.where(is_close, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return labels


def random_walk_fingerprints(count: int) -> np.ndarray:
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(5)]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    return np.unique(np.array(values, np.uint64).view(np.int64))


def skewed_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprints that all share one shard but form many connected components."""
    rng = random.Random(5)
    center = rng.getrandbits(64)
    variable_bits = [bit for bit in range(24, 64) if bit % 4]
    values = [
        center ^ sum(1 << bit for bit in rng.sample(variable_bits, 6))
        for _ in range(count // 2)
    ]
    values += [
        value ^ sum(1 << bit for bit in rng.sample(variable_bits, 3))
        for value in values
    ]
    return np.unique(np.array(values, np.uint64).view(np.int64))


def test_simhash_matches_reference_on_edge_cases():
    for text in filter(None, EDGE_CASE_TEXTS):
        assert simhash(text.encode()) % 2**64 == fingerprint_by_hand(text)


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_forest_finds_exactly_the_pairs_within_radius(radius):
    values = random_walk_fingerprints(2000)
    tree_ids = np.arange(len(values)) % 3
    batches = BKForest(values, tree_ids).search(values, tree_ids, radius)
    actual_pairs = [pair for batch in batches for pair in zip(*batch)]
    is_pair = (hamming_distance(values[:, None], values[None, :]) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(actual_pairs) == list(zip(*np.nonzero(is_pair)))


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(0, 4), (10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_close_fingerprints_share_a_shard_at_every_scale(fingerprints, tables):
    masks = shard_masks(fingerprints, SimHashConfig())
    assert len(masks) == tables
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(bits) == 0 for mask in masks)


@pytest.mark.parametrize("setting", [SimHashConfig(), SimHashConfig(max_tree_size=20)])
def test_spanning_link_components_match_brute_force(table, configure, setting):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    values = random_walk_fingerprints(1500)
    edges = spanning_links(table(zip(values.tolist()), "simhash bigint"), setting)
    roots = dict(component_roots(edges).collect())
    assert [roots.get(value, value) for value in values] == reference_component_ids(
        values, values
    ).tolist()


def test_resharding_skewed_fingerprints_preserves_close_pairs(table):
    values = skewed_fingerprints(2000)
    config = SimHashConfig(max_tree_size=16)
    fingerprints = table(zip(values.tolist()), "simhash bigint")
    members = shard_members(fingerprints, config).collect()
    assert (
        max(Counter(row.shard for row in members).values()) <= 8 * config.max_tree_size
    )

    shards_by_fingerprint = defaultdict(set)
    for row in members:
        shards_by_fingerprint[row.simhash].add(row.shard)
    close_pairs = values[
        np.argwhere(hamming_distance(values[:, None], values[None, :]) <= 3)
    ]
    assert all(
        shards_by_fingerprint[left] & shards_by_fingerprint[right]
        for left, right in close_pairs
    )

    roots = dict(component_roots(spanning_links(fingerprints, config)).collect())
    expected = reference_component_ids(values, values).tolist()
    assert [roots.get(value, value) for value in values] == expected
    assert len(set(expected)) > 100


def test_connected_components_of_long_chain_and_star_graph(table):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7, 7),
    ]
    roots = component_roots(table(edges, "a bigint, b bigint")).collect()
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in [*range(1001, 3000), 5000]]
    assert sorted(roots) == expected


def test_deduplication_keeps_one_row_per_group(table):
    long_text = random_text(1, 3000)
    other_text = random_text(2)
    null_id_text = random_text(3)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text.upper()),
        (5, other_text),
        (5, other_text),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text),
        (7, None),
        (6, " "),
        (9, random_text(4)),
    ]
    docs = table(rows, "doc_id bigint, text string")
    deduplicated = drop_near_duplicates(docs).collect()
    assert sorted(deduplicated, key=lambda row: row.text) == sorted(
        [rows[1], rows[3], rows[5], rows[8], rows[9]], key=lambda row: row[1]
    )
    groups = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert len(groups) == len(rows)
    assert set(groups) == {
        (9, 4),
        (4, 4),
        (None, 4),
        (5, 5),
        (None, None),
        (7, 6),
        (6, 6),
        (9, 9),
    }


def test_corpus_components_match_brute_force(spark, corpus_dir, corpus_texts):
    rows = index_by_doc_id(queries.simhash_components(spark, corpus_dir))
    values = np.array(list(map(fingerprint_by_hand, corpus_texts.values())), np.uint64)
    components = reference_component_ids(
        values.view(np.int64), np.array(list(corpus_texts))
    )
    for doc_id, value, component in zip(
        corpus_texts, values.tolist(), components, strict=True
    ):
        assert rows[doc_id] == (doc_id, f"{value:016x}", component)
