"""Uniqueness and referential integrity checks. Each returns its violations, or no rows if valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_unknown_values(
    df: DataFrame, reference_df: DataFrame, column: str, *extra_aggs: Column
) -> DataFrame:
    """Return the values missing from ``reference_df``, including null, with their ``row_count``.

    ``extra_aggs`` are additional aggregates per value. Rows are aggregated before the join, so
    frequent values do not skew it.
    """
    counts_df = df.groupBy(column).agg(F.count("*").alias("row_count"), *extra_aggs)
    return counts_df.join(reference_df.select(column).distinct(), column, "left_anti")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )


def summarise_duplicate_versions(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], position: str
) -> DataFrame:
    """Return each duplicate key's row count, distinct version count and first and last position."""
    first_col = f"first_{position}"
    last_col = f"last_{position}"
    versions_df = df.groupBy(*keys, *value_cols).agg(
        F.count("*").alias("row_count"),
        F.min(position).alias(first_col),
        F.max(position).alias(last_col),
    )
    return (
        versions_df.groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min(first_col).alias(first_col),
            F.max(last_col).alias(last_col),
        )
        .filter("row_count > 1")
    )
