"""Consecutive row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.functions.parsing import literal_sql
from trapcast.runtime import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    start: int = 1,
    restart_on: str | None = None,
) -> DataFrame:
    """Add a bigint column that numbers the rows consecutively in the given order.

    Rows are range-partitioned and sorted, then numbered by their position in the partition plus
    the sizes of the preceding partitions. Spark samples the range boundaries, so the partitions
    are materialized to keep them stable across actions. ``restart_on`` names a string column with
    a small, fixed set of values; numbering restarts for each value.
    """
    sort_keys = [restart_on, *order_by] if restart_on else list(order_by)
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_group": F.col(restart_on) if restart_on else F.lit(""),
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )

    # Collects only one row per shuffle partition and group, regardless of input size.
    partition_stats = sorted(
        partitioned.groupBy("_range", "_group")
        .agg(F.min("_serial"), F.count("*"))
        .collect()
    )
    partition_offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    group_offsets: dict[str, int] = {}
    cumulative_count = 0
    for partition_id, group, first_id, row_count in partition_stats:
        partition_offsets[partition_id] = cumulative_count - first_id
        group_offsets.setdefault(group, start - cumulative_count)
        cumulative_count += row_count

    partition_offsets_sql = ", ".join(f"{offset}L" for offset in partition_offsets)
    group_offsets_sql = ", ".join(
        f"{literal_sql(group)}, {offset}L" for group, offset in group_offsets.items()
    )
    row_number_expr = (
        f"_serial + array({partition_offsets_sql})[_range] + map({group_offsets_sql})[_group]"
        if partition_stats
        else "_serial"
    )
    return partitioned.selectExpr(*df.columns, f"{row_number_expr} AS {output_col}")


def bucket_index_sql(value: str, bounds: Sequence[str]) -> str:
    """Return SQL that binary-searches ascending literals to count those at or below ``value``."""
    if not bounds:
        return "0"
    steps = ", ".join(
        str(1 << power) for power in reversed(range(len(bounds).bit_length()))
    )
    condition = f"get(array({', '.join(bounds)}), passed + step - 1) <= {value}"
    return f"aggregate(array({steps}), 0, (passed, step) -> passed + if({condition}, step, 0))"


def take_first_rows(df: DataFrame, key: str, limit: int, output_col: str) -> DataFrame:
    """Return the first ``limit`` rows by a unique key, numbered from 1 in a new int column."""
    other_cols = [column for column in df.columns if column != key]
    first_rows = (
        df.orderBy(key).limit(limit).select(F.struct(key, *other_cols).alias("_row"))
    )
    return (
        first_rows.agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
        .select(F.posexplode("_rows").alias("_place", "_row"))
        .select("_row.*", (F.col("_place") + 1).alias(output_col))
    )
