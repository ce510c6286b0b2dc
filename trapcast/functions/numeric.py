"""Numeric expressions for coordinates, counts, labels and scores."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_sql(value: float) -> str:
    """Format a number as an exact SQL double; NaN becomes null."""
    return "double(NULL)" if math.isnan(value) else f"double('{value}')"


def finite_sql(number: str) -> str:
    """Convert a number to a double, or to null if it is NaN or infinite.

    Multiplying a non-finite value by zero gives NaN. Unlike a conditional, this form lets Spark
    evaluate an expensive argument only once.
    """
    return f"nanvl({number} + 0D * {number}, NULL)"


def squared_length(delta_lat: Column, delta_lon: Column) -> Column:
    """Return the squared Euclidean distance in raw degrees, intentionally planar."""
    return delta_lat * delta_lat + delta_lon * delta_lon


def is_labelled(label_col: str) -> Column:
    """Check whether the column holds a valid label (0 or 1)."""
    return F.expr(f"{label_col} IN (0, 1)")


def weight_from_count(count: Column, per_unit: int = 10) -> Column:
    """Return ``ceil(count / per_unit)`` as a non-negative weight, or 1 if the count is null."""
    return F.when(count.isNull(), 1).otherwise(
        F.greatest(F.ceil(count / per_unit), F.lit(0))
    )


def apply_threshold(
    probability: Column, threshold: float = 0.5, *, below: bool = False
) -> Column:
    """Check whether a probability is strictly above the threshold (strictly below if ``below``)."""
    return probability < threshold if below else probability > threshold


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for a group with no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
