"""Shard records using weighted rendezvous hashing.

Each shard gets a hash-based score for each key, and the record is assigned to the highest-scoring
shard. Adding a shard or increasing its weight only moves records into that shard; removing a shard
only moves the records it held.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash ranges per shuffle partition: enough for hash partitioning to spread the load evenly.
_RANGES_PER_PARTITION = 4


def equal_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shard IDs 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard ID for a key, chosen with probability proportional to the shard's weight.

    Keys are cast to string before hashing, so their type does not matter. Null is a valid key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )

    def score_shard(entry: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), entry["key"]), 12
        )
        uniform = (hash_bits + 0.5) / 2**52
        return F.struct(-entry["value"] / F.ln(uniform), entry["key"].alias("shard"))

    entries = ", ".join(
        f"{shard}, {float(weight)}D" for shard, weight in weights.items()
    )
    return F.array_max(
        F.transform(F.expr(f"map_entries(map({entries}))"), score_shard)
    )["shard"]


def assign_shards(
    docs: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of key and text, giving a deterministic pseudo-random order. Rows
    with the same key (including null) share a shard but get distinct slots, as do duplicate rows.
    Text may be null or of any length. Existing ``shard`` and ``slot`` columns are overwritten.

    To avoid sorting a whole shard or key in one task, each hash range is numbered independently and
    then offset by the row count of the preceding ranges. The offset table has only a few rows per
    partition or shard.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = math.ceil(
        _RANGES_PER_PARTITION * num_partitions / max(len(weights), 1)
    )
    df = docs.drop("shard", "slot").select(
        F.struct("*").alias("document"),
        shard_for_key(F.col(key), weights).alias("shard"),
        F.xxhash64(key, "text").alias("order"),
    )
    df = df.withColumn(
        "range", F.floor(F.col("order") / 2.0**64 * num_ranges + num_ranges / 2)
    )

    shard_window = Window.partitionBy("shard").orderBy("range")
    range_counts = df.groupBy("shard", "range").count()
    offsets = range_counts.withColumn(
        "shift", F.sum("count").over(shard_window) - F.col("count")
    )
    range_window = Window.partitionBy("shard", "range").orderBy(
        "order", F.col("document")[key]
    )
    return (
        df.withColumn("place", F.row_number().over(range_window))
        .join(F.broadcast(offsets), ["shard", "range"])
        .selectExpr("document.*", "shard", "shift + place - 1 AS slot")
    )


def write_shards(
    docs: DataFrame, path: str, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitioned by ``shard``, with each file in slot order, and read it back.

    Empty shards get no partition directory. Fails if the path already exists.
    """
    sharded = assign_shards(docs, weights, key)
    sharded.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
