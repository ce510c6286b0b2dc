"""Unions that tag each row with its source table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_tag(tag_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, with each table's mapping key in a leading ``tag_col`` column.

    Duplicate rows are kept, and missing columns are filled with nulls.
    """
    tagged = [df.select(F.lit(name).alias(tag_col), "*") for name, df in tables.items()]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
