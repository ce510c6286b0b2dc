"""Dictionary encoding for categorical columns.

Fitted dictionaries are tables of ``dictionary`` (the encoded column's name), ``category`` and
``code``. They may grow with the data, so they are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.functions.numeric import is_labelled
from trapcast.operators.joins import measured_join
from trapcast.operators.ordering import add_row_numbers


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    unpivoted_df = df.unpivot(list(id_cols), list(columns), "dictionary", "category")
    return unpivoted_df.filter(F.isnotnull("category"))


def label_rates(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute row and label counts and the positive rate per non-null category, in one scan."""
    return (
        _unpivot_categories(df, columns, label_col)
        .groupBy("dictionary", "category")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_labelled(label_col)).alias("labelled"),
            F.count_if(F.col(label_col) == 1).alias("positives"),
        )
        .withColumn("positive_rate", F.try_divide("positives", "labelled"))
    )


def ordinal_codes(
    df: DataFrame, columns: Sequence[str], reserved: Mapping[str, str] | None = None
) -> DataFrame:
    """Assign codes 1 to K to each column's K distinct values, in code-point order.

    ``reserved`` maps a column to a category that always gets K + 1, even if absent from the data.
    """
    categories_df = _unpivot_categories(df, columns).distinct()
    codes_df = add_row_numbers(
        categories_df, ["category"], "code", restart_on="dictionary"
    )
    for column, category in (reserved or {}).items():
        in_dictionary = F.col("dictionary") == column
        reserved_df = codes_df.filter(in_dictionary).agg(
            F.lit(column), F.lit(category), F.count("*") + 1
        )
        codes_df = codes_df.filter(
            ~in_dictionary | (F.col("category") != category)
        ).union(reserved_df)
    return codes_df


def risk_rank_codes(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Rank each column's values from 1 by descending positive rate, then code-point order."""
    rates_df = label_rates(df.filter(is_labelled(label_col)), columns, label_col)
    order_by = [F.desc("positive_rate"), "category"]
    return add_row_numbers(rates_df, order_by, "code", restart_on="dictionary").select(
        "dictionary", "category", "code", "labelled", "positive_rate"
    )


def column_dictionary(codes_df: DataFrame, column: str) -> DataFrame:
    """Return one column's dictionary as ``<column>`` and ``<column>_code``."""
    return codes_df.filter(F.col("dictionary") == column).select(
        F.col("category").alias(column), F.col("code").alias(f"{column}_code")
    )


def attach_codes(
    df: DataFrame,
    codes_df: DataFrame,
    columns: Sequence[str],
    *,
    salt_by: str | None = None,
) -> DataFrame:
    """Add ``<column>_code`` for each column; values missing from the dictionary get null."""
    for column in columns:
        df = measured_join(
            df, column_dictionary(codes_df, column), [column], salt_by=salt_by
        )
    return df
