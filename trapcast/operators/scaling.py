"""Means, standard deviations and standardisation of ``array<double>`` feature columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.functions.arrays import isolate_codegen_sql
from trapcast.functions.numeric import double_sql
from trapcast.runtime import small_table


class SplitFeatures(NamedTuple):
    """The first ``own_width`` features per row, and the rest deduplicated with a ``row_count``."""

    own: DataFrame
    shared: DataFrame
    own_width: int


def compute_feature_moments(
    data: DataFrame | SplitFeatures, by: Sequence[str] = (), features: str = "features"
) -> DataFrame:
    """Compute counts, mean and population standard deviation per ``feature_no``.

    Nulls are excluded from the mean and standard deviation. A constant feature gets its exact
    value as the mean and a standard deviation of exactly 0, since summation would introduce a
    rounding error that scaling would amplify.
    """
    if isinstance(data, SplitFeatures):
        shared_moments = _merge_weighted_moments(
            compute_feature_moments(data.shared, [*by, "row_count"], features), by
        )
        reindexed = shared_moments.withColumn(
            "feature_no", F.col("feature_no") + data.own_width
        )
        return compute_feature_moments(data.own, by, features).unionByName(reindexed)
    is_constant = F.min("value") == F.max("value")
    # posexplode_outer stops Spark from adding a non-empty filter that would build each array twice.
    return (
        data.select(*by, F.posexplode_outer(features).alias("position", "value"))
        .groupBy(*by, "position")
        .agg(
            F.count("value").alias("value_count"),
            (F.count("*") - F.count("value")).alias("null_count"),
            F.when(is_constant, F.min("value"))
            .otherwise(F.avg("value"))
            .alias("mean_value"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_pop("value"))
            .alias("std_value"),
        )
        .withColumn("position", F.col("position") + 1)
        .withColumnRenamed("position", "feature_no")
    )


def _merge_weighted_moments(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge moments grouped by ``row_count``, using ``row_count`` as a frequency weight."""
    window = f"OVER (PARTITION BY {', '.join([*by, 'feature_no'])})"
    weight = "row_count * value_count"
    min_mean = f"min(mean_value) {window}"
    shifted_sum = f"sum({weight} * (mean_value - _lowest)) {window}"
    sum_of_squares = f"sum({weight} * (pow(std_value, 2) + pow(mean_value - _mean, 2)))"
    return (
        moments.selectExpr("*", f"{min_mean} AS _lowest")
        .selectExpr(
            "*", f"_lowest + try_divide({shifted_sum}, sum({weight}) {window}) AS _mean"
        )
        .groupBy(*by, "feature_no")
        .agg(
            F.expr(f"sum({weight}) AS value_count"),
            F.expr("sum(row_count * null_count) AS null_count"),
            F.expr("min(_mean) AS mean_value"),
            F.expr(f"sqrt(try_divide({sum_of_squares}, sum({weight}))) AS std_value"),
        )
    )


@dataclass(frozen=True, eq=False)
class FeatureScaler:
    """Fitted scaler that standardises each feature x as ``(x - center) / spread``.

    A feature with no training values has a NaN center, so its scaled value is always missing.
    """

    center: np.ndarray
    spread: np.ndarray

    @classmethod
    def from_moments(
        cls,
        mean: np.ndarray,
        std: np.ndarray,
        non_null_fraction: np.ndarray | float = 1.0,
    ) -> FeatureScaler:
        """Build a scaler that divides by the standard deviation, or by 1 if that is 0 or NaN.

        ``non_null_fraction`` adjusts the standard deviation to the value it would have after
        mean imputation.
        """
        spread = std * np.sqrt(non_null_fraction)
        return cls(mean, np.where(spread > 0, spread, 1.0))

    @classmethod
    def fit(
        cls,
        data: DataFrame | SplitFeatures,
        num_features: int,
        *,
        fill_first: bool,
        features: str = "features",
    ) -> FeatureScaler:
        """Fit in one pass; ``fill_first`` uses the standard deviations after mean imputation."""
        mean, std, non_null_fraction = np.full((3, num_features), np.nan)
        for row in (
            compute_feature_moments(data, features=features)
            .filter("value_count > 0")
            .collect()
        ):
            index = row.feature_no - 1
            mean[index], std[index] = row.mean_value, row.std_value
            non_null_fraction[index] = row.value_count / (
                row.value_count + row.null_count
            )
        return cls.from_moments(mean, std, non_null_fraction if fill_first else 1.0)

    def steadied(self) -> FeatureScaler:
        """Return a scaler rounded to seven digits of the spread, removing summation-order noise.

        A tree's split threshold can equal a feature value, so the last bit can change the branch.
        """
        spread = self.spread.astype(np.float32).astype(float)
        step = spread / 2**24
        return FeatureScaler(np.rint(self.center / step) * step, spread)

    def apply(self, features: str = "features", *, fill: bool) -> Column:
        """Return the scaled array. With ``fill``, nulls become 0, the scaled training mean."""
        scaled_exprs = [
            f"(get({features}, {index}) - {double_sql(center)}) / {double_sql(spread)}"
            for index, (center, spread) in enumerate(zip(self.center, self.spread))
        ]
        if fill:
            scaled_exprs = [f"coalesce({expr}, 0D)" for expr in scaled_exprs]
        return F.expr(isolate_codegen_sql(f"array({', '.join(scaled_exprs)})"))

    def filled(
        self, values: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Scale a matrix of the features at ``indices`` inside a task, replacing NaN with 0."""
        scaled = (values - self.center[indices]) / self.spread[indices]
        np.copyto(scaled, 0.0, where=np.isnan(scaled))
        return scaled

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature, for saving."""
        rows = [
            (feature_no, None if np.isnan(center) else center, spread)
            for feature_no, (center, spread) in enumerate(
                zip(self.center, self.spread), start=1
            )
        ]
        return small_table(
            spark, rows, "feature_no int, center double, spread double"
        ).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> FeatureScaler:
        """Load a scaler from the output of :meth:`to_table`."""
        rows = sorted(table.select("feature_no", "center", "spread").collect())
        _, center, spread = np.array(rows, dtype=float).T
        return cls(center, spread)
