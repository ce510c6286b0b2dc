"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated first, so any number of exact duplicates costs one node. The distinct
fingerprints are sharded by bit blocks so that any two within the Hamming radius share a shard
(Manku, Jain and Das Sarma, 2007). Each shard has its own tree, built and queried within a task, so
no process ever holds all fingerprints. The search is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trapcast.llm.batches import sanitized_text, with_kernel_columns
from trapcast.llm.bk_tree import BKForest
from trapcast.llm.components import component_roots, union_components_locally
from trapcast.operators.joins import lookup_join, measured_join
from trapcast.runtime import materialize

_SEED = 42
_SHINGLES_PER_VOTE = 2**15

# Each fingerprint queries about half of its shard's trees. Above this limit, resharding is cheaper.
_MAX_TREES = 8


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Texts match if their fingerprints differ in at most ``max_distance`` bits.

    ``shard_size`` and ``max_tree_size`` only affect performance, never the result. Shards are sized
    to hold at most about ``shard_size`` fingerprints. A shard that still exceeds ``max_tree_size``
    is split into several trees or resharded.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 64
    max_tree_size: int = 8192


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and repeated shingles count each time.
    A text shorter than ``shingle_words`` words forms one shingle, and one with no words returns 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    votes, num_shingles = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_VOTE), ">u8")):
        votes += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(np.packbits(2 * votes > num_shingles), "big", signed=True)


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``simhash``, the text's fingerprint as a signed bigint."""

    def kernel(texts: pa.Array) -> list[np.ndarray]:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        return [
            np.array([simhash(text, shingle_words) for text in encoded_texts], np.int64)
        ]

    return with_kernel_columns(docs, sanitized_text(), lambda: kernel, "simhash bigint")


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``simhash`` and near-duplicate ``component_id``.

    ``component_id`` is the minimum ID in the row's connected component, or null if all its IDs are
    null. Rows with null IDs and texts with no words (fingerprint 0) are matched like any other.
    All other columns are dropped, which avoids name collisions and shuffling the text. Duplicate
    rows are preserved.
    """
    hashed = with_simhash(docs.select("doc_id", "text"), config.shingle_words)
    hashed = materialize(hashed.drop("text"))
    groups = _min_per_component(hashed, "doc_id", config)
    joined = lookup_join(hashed, groups, ["simhash"], salt_by="doc_id")
    return joined.selectExpr("doc_id", "simhash", "least AS component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep only the row with the lowest ID in each near-duplicate group, with columns unchanged.

    Null IDs sort last. Ties, such as duplicate rows, are broken by a content hash, so the result
    is deterministic and has exactly one row per group.
    """
    key_exprs = [
        "doc_id IS NULL AS lacks_id",
        "nvl(doc_id, 0) AS id",
        "xxhash64(text) AS digest",
    ]
    keys = ["lacks_id", "id", "digest"]
    hashed = with_simhash(docs.selectExpr(*key_exprs, "text"), config.shingle_words)
    groups = _min_per_component(hashed, f"struct({', '.join(keys)})", config)
    canonical_keys = groups.select("least.*").distinct()

    tiebreaker = F.xxhash64(F.to_json(F.col("document").dropFields("text")))
    keyed_docs = docs.selectExpr("struct(*) AS document", *key_exprs)
    dedup_window = Window.partitionBy(keys).orderBy(tiebreaker)
    ranked = keyed_docs.withColumn("repeat", F.row_number().over(dedup_window))
    return (
        ranked.filter("repeat = 1")
        .join(canonical_keys, keys, "left_semi")
        .select("document.*")
    )


def spanning_links(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each connected component of distinct ``simhash`` values.

    An oversized shard is split into a few trees, and each fingerprint queries its own tree and all
    preceding ones. A task emits at most one edge per row, however many matching pairs it finds.
    """
    queries = (
        shard_members(fingerprints, config)
        .selectExpr("*", "pmod(xxhash64(simhash), trees) AS own")
        .selectExpr("*", "explode(sequence(0L, own)) AS visited")
        .selectExpr(
            "xxhash64(shard, visited) AS tree", "simhash", "visited = own AS is_member"
        )
    )
    by_tree = queries.repartition("tree").sortWithinPartitions("tree")
    return by_tree.mapInArrow(
        partial(_search_trees, config.max_distance), "a bigint, b bigint"
    )


def shard_members(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return one row per (``simhash``, ``shard``) assignment, with the tree count in ``trees``.

    Any two fingerprints within ``max_distance`` share a shard. A skewed shard that would need too
    many trees, such as a large cluster of near-duplicates, is resharded on its unmasked bits. Each
    iteration fixes more bits, so the work per fingerprint is bounded regardless of group size.
    """
    masks_sql = ", ".join(
        f"{mask}L" for mask in shard_masks(fingerprints.count(), config)
    )
    pending = fingerprints.selectExpr("simhash", f"array({masks_sql}) AS masks")
    num_trees = F.ceil(F.count("*") / config.max_tree_size).alias("trees")
    should_split = f"trees > {_MAX_TREES} AND bit_count(~mask) > {config.max_distance}"
    refine_sql = f"if({should_split}, {_refine_masks_sql('mask', config.max_distance)}, NULL) AS masks"

    assignments = []
    while True:
        members = pending.selectExpr("simhash", "explode(masks) AS mask")
        members = members.selectExpr("*", "xxhash64(mask, simhash & mask) AS shard")
        oversized_shards = (
            members.groupBy("shard", "mask").agg(num_trees).filter("trees > 1")
        )
        oversized_shards = materialize(oversized_shards.selectExpr("*", refine_sql))
        joined = measured_join(
            members, oversized_shards, ["shard", "mask"], salt_by="simhash"
        )
        finalized = joined.filter("masks IS NULL")
        assignments.append(
            finalized.selectExpr("simhash", "shard", "coalesce(trees, 1) AS trees")
        )
        if oversized_shards.filter("masks IS NOT NULL").isEmpty():
            return reduce(DataFrame.union, assignments)
        pending = materialize(
            joined.filter("masks IS NOT NULL").select("simhash", "masks")
        )


def shard_masks(num_fingerprints: int, config: SimHashConfig) -> list[int]:
    """Return signed bit masks such that any two matching fingerprints agree under at least one.

    Bits are assigned to blocks round-robin, and each mask excludes ``max_distance`` blocks. More
    blocks give more masks but smaller shards: at a distance of 3, 4 masks handle millions of
    fingerprints, 10 handle billions and 20 handle hundreds of billions.
    """
    distance = config.max_distance
    key_bits = math.log2(max(num_fingerprints / config.shard_size, 1))
    num_blocks = max(distance + 1, math.ceil(64 * distance / (64 - key_bits)))
    masks = [
        sum(1 << bit for bit in range(64) if bit % num_blocks not in excluded_blocks)
        for excluded_blocks in combinations(range(num_blocks), distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_masks_sql(mask: str, distance: int) -> str:
    """Build SQL for an array of masks, each extending ``mask`` by one block of its unmasked bits.

    With ``distance + 1`` blocks, ``distance`` differing bits leave at least one block identical.
    """
    unmasked_bits = f"filter(sequence(0, 63), bit -> bit_get({mask}, bit) = 0)"
    block_bits = (
        f"filter({unmasked_bits}, (bit, place) -> place % {distance + 1} = block)"
    )
    refined_mask = (
        f"aggregate({block_bits}, {mask}, (wider, bit) -> wider | shiftleft(1L, bit))"
    )
    return f"transform(sequence(0, {distance}), block -> {refined_mask})"


def _min_per_component(
    hashed: DataFrame, value_expr: str, config: SimHashConfig
) -> DataFrame:
    """Return each distinct ``simhash`` with its component's minimum ``value_expr`` as ``least``."""
    distinct = materialize(
        hashed.groupBy("simhash").agg(F.expr(f"min({value_expr}) AS least"))
    )
    roots = component_roots(spanning_links(distinct.select("simhash"), config))
    nodes = lookup_join(
        distinct, roots.withColumnRenamed("node", "simhash"), ["simhash"]
    )
    nodes = materialize(
        nodes.selectExpr("simhash", "least", "coalesce(root, simhash) AS root")
    )
    minimums = nodes.groupBy("root").agg(F.min("least").alias("least"))
    return lookup_join(nodes.drop("least"), minimums, ["root"], salt_by="simhash").drop(
        "root"
    )


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree_ids, fingerprints, is_member in _rebatch_by_tree(batches):
        members = np.flatnonzero(is_member)
        forest = BKForest(fingerprints[members], tree_ids[members])
        unique_hashes, inverse = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(unique_hashes))
        for queries, nodes in forest.search(fingerprints, tree_ids, radius):
            union_components_locally(roots, inverse[queries], inverse[members[nodes]])
        non_roots = np.flatnonzero(roots != np.arange(len(unique_hashes)))
        yield pa.record_batch(
            {"a": unique_hashes[non_roots], "b": unique_hashes[roots[non_roots]]}
        )


def _rebatch_by_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Regroup batches sorted by tree so that no tree spans two batches."""
    buffered = [np.empty(0, dtype) for dtype in (np.int64, np.int64, bool)]
    for batch in filter(len, batches):
        columns = [
            np.concatenate(parts) for parts in zip(buffered, batch.columns, strict=True)
        ]
        last_tree_start = columns[0].searchsorted(columns[0][-1])
        yield [column[:last_tree_start] for column in columns]
        buffered = [column[last_tree_start:] for column in columns]
    yield buffered
