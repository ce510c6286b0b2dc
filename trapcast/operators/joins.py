"""Skew-resistant joins between a large DataFrame and a lookup table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.runtime import repartition_if_large, small_table

JoinType = Literal["left", "inner", "left_semi", "left_anti"]

MAX_BROADCAST_BYTES = 32 * 2**20

# Keys with fewer rows are not worth salting; the sample rate is high enough to detect the rest.
MIN_ROWS_PER_SALT = 50_000
_SAMPLE_RATE = 0.01

# Widen numeric join keys, since equal values only hash equally when their types match.
_WIDENED_TYPES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "float": "double",
}


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    *,
    salt_by: str | None = None,
    table_rows: int = 0,
) -> DataFrame:
    """Sort-merge join to a lookup table that is too large to broadcast.

    Adaptive query execution (AQE) only splits a skewed partition if both sides come directly from
    a shuffle, which a table just aggregated on ``keys`` does not. Adding a hash of the keys to the
    join forces that shuffle and provides a cheap leading sort key. The merge hint stops Spark from
    broadcasting a derived table based on the size of its much smaller compressed source.

    AQE measures skew in compressed bytes, so it misses large numbers of near-identical rows. If
    ``salt_by`` names a row id column, skewed keys are also detected by row count and salted by
    that id. That count, plus ``table_rows`` if known, also bounds the rows sorted per task.
    """

    def add_key_hash(df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        widened_keys = (f"{_WIDENED_TYPES.get(dtypes[key], '')}({key})" for key in keys)
        return df.selectExpr("*", f"xxhash64({', '.join(widened_keys)}) AS _route")

    rows, table = add_key_hash(rows), add_key_hash(table)
    skewed_hashes, row_count = (
        _find_skewed_key_hashes(rows, salt_by) if salt_by else ([], 0)
    )
    if skewed_hashes:
        salt_counts_df = F.broadcast(
            small_table(rows.sparkSession, skewed_hashes, "_route bigint, _salts int")
        )
        rows = _salt_join_key(
            rows, salt_counts_df, f"pmod(hash({salt_by}), nvl(_salts, 1))"
        )
        table = _salt_join_key(
            table, salt_counts_df, "explode(sequence(0, nvl(_salts, 1) - 1))"
        )
    join_keys = ["_route", *keys]
    rows, table = (
        repartition_if_large(df, row_count + table_rows, *join_keys)
        for df in (rows, table)
    )
    return rows.join(table.hint("merge"), join_keys, how).drop("_route")


def measured_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    *,
    salt_by: str | None = None,
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Use a broadcast join if the table is small enough, otherwise :func:`lookup_join`.

    Measuring the table takes an extra scan, so it should be cheap to compute.
    """
    if fits_broadcast(table, max_broadcast_bytes):
        return rows.join(F.broadcast(table), list(keys), how)
    return lookup_join(rows, table, keys, how, salt_by=salt_by)


def fits_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Scan the table and return whether it is small enough to broadcast."""
    return _size_in_bytes(table) <= (
        MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    )


def has_skewed_key(rows: DataFrame, keys: Sequence[str], row_id: str) -> bool:
    """Return whether any key is frequent enough to skew a shuffle by ``keys``."""
    hashed_df = rows.selectExpr(row_id, f"xxhash64({', '.join(keys)}) AS _route")
    return bool(_find_skewed_key_hashes(hashed_df, row_id)[0])


def _find_skewed_key_hashes(
    rows: DataFrame, row_id: str
) -> tuple[list[tuple[int, int]], int]:
    """Return (key hash, salt count) pairs for keys that would fill over a quarter of a partition.

    Also return the estimated total row count, which is 0 for small inputs. Sampling only affects
    partitioning; every row is joined regardless of the sample.
    """
    num_splits = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_sample_count = MIN_ROWS_PER_SALT * _SAMPLE_RATE
    # Unlike DataFrame.sample, a hash-based sampling filter is pushed down to the scan.
    sample_df = rows.filter(f"xxhash64({row_id}) / pow(2, 64) + 0.5 < {_SAMPLE_RATE}")
    counts_df = sample_df.rollup("_route").count()
    top_counts = dict(
        counts_df.filter(f"count > {min_sample_count}")
        .sort(F.desc("count"))
        .take(num_splits + 1)
    )
    sample_size = top_counts.pop(None, 0)
    samples_per_salt = max(sample_size / num_splits, min_sample_count)
    skewed_hashes = [
        (key_hash, math.ceil(n / samples_per_salt))
        for key_hash, n in top_counts.items()
        if n > samples_per_salt
    ]
    return skewed_hashes, round(sample_size / _SAMPLE_RATE)


def _salt_join_key(
    df: DataFrame, salt_counts_df: DataFrame, salt_sql: str
) -> DataFrame:
    salted_df = df.join(salt_counts_df, "_route", "left").selectExpr(
        "*", f"{salt_sql} AS _salt"
    )
    return salted_df.withColumn("_route", F.xxhash64("_route", "_salt")).drop(
        "_salts", "_salt"
    )


def _size_in_bytes(table: DataFrame) -> int:
    """Measure the table's size with a scan, since Spark's statistics are only estimates.

    Supports numeric, string and numeric array columns.
    """
    size_exprs = [f"{8 * (1 + len(table.columns))}L"]
    for name, dtype in table.dtypes:
        if dtype == "string":
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"coalesce(8L * array_size({name}), 0)")
    (total_bytes,) = table.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).first()
    return total_bytes
