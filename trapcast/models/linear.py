"""A fitted linear model with its feature scaling, persisted as a table of terms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.functions.arrays import isolate_codegen_sql
from trapcast.functions.numeric import double_sql
from trapcast.operators.scaling import FeatureScaler
from trapcast.runtime import small_table
from trapcast.schema import TABLE_SCHEMAS
from trapcast.sources.store import StoredTable
from trapcast.sources.tables import read_parquet

# Long sums are parenthesised in groups to keep the expression tree shallow.
_TERMS_PER_GROUP = 16


def probability_sql(terms: Sequence[str]) -> str:
    """Build SQL for the sigmoid of the sum of the log-odds terms, added in a fixed order."""
    groups = [
        f"({' + '.join(terms[start : start + _TERMS_PER_GROUP])})"
        for start in range(0, len(terms), _TERMS_PER_GROUP)
    ]
    return isolate_codegen_sql(f"1 / (1 + exp(-({' + '.join(groups)})))")


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model over scaled features, with the intercept as its first coefficient.

    ``coefficients`` is None if the training data was missing a class; such a model predicts null.
    """

    scaling: FeatureScaler
    coefficients: np.ndarray | None

    def score(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Add the ``probability`` of label 1 to a DataFrame of unscaled features.

        Null features contribute 0 to the log-odds, and equal features give identical probabilities.
        """
        if self.coefficients is None:
            return df.selectExpr("*", "double(NULL) AS probability")
        slopes = self.coefficients[1:] / self.scaling.spread
        terms = [
            f"coalesce((get({features}, {index}) - {double_sql(center)}) * {double_sql(slope)}, 0D)"
            for index, (center, slope) in enumerate(zip(self.scaling.center, slopes))
        ]
        probability = probability_sql([double_sql(self.coefficients[0]), *terms])
        return df.selectExpr("*", f"{probability} AS probability")

    def filling_with(self, fill_values: np.ndarray) -> LinearModel:
        """Return an equivalent model that imputes nulls with ``fill_values``, ignoring NaN ones."""
        center = np.where(np.isnan(fill_values), self.scaling.center, fill_values)
        scale = self.scaling.spread
        if self.coefficients is None:
            return LinearModel(FeatureScaler(center, scale), None)
        intercept = self.coefficients[0]
        weights = self.coefficients[1:]
        shift = weights @ np.nan_to_num((center - self.scaling.center) / scale)
        return LinearModel(
            FeatureScaler(center, scale), np.append(intercept + shift, weights)
        )

    def save(
        self, spark: SparkSession, path: str, feature_names: Sequence[str]
    ) -> DataFrame:
        """Atomically overwrite the model at ``path`` and return its terms read from storage."""
        names = ["intercept", *feature_names]
        weights = (
            [None] * len(names) if self.coefficients is None else self.coefficients
        )
        center = [0.0, *np.nan_to_num(self.scaling.center)]
        scale = [1.0, *self.scaling.spread]
        terms = zip(names, range(len(names)), center, scale, weights, strict=True)
        terms_df = small_table(spark, terms, TABLE_SCHEMAS["model_terms"])
        return StoredTable(spark, path).replace(terms_df.coalesce(1)).read()

    @classmethod
    def load(cls, spark: SparkSession, path: str, width: int) -> LinearModel:
        """Load a model with ``width`` features from :meth:`save` output or plain Parquet terms."""
        table = StoredTable(spark, path)
        if not table.exists():
            return cls.from_terms(read_parquet(spark, path, "model_terms"), width)
        terms_df = table.read()
        if (actual_width := terms_df.count() - 1) != width:
            raise ValueError(
                f"the model at {path} has {actual_width} features, not {width}"
            )
        return cls.from_terms(terms_df, width)

    @classmethod
    def from_terms(cls, terms: DataFrame, width: int) -> LinearModel:
        """Build a model from its terms, where ``feature_no`` 0 is the intercept.

        A ``spread`` of 0 is treated as 1. Terms out of range or with non-finite values are ignored.
        """
        center = np.zeros(width + 1)
        scale = np.ones(width + 1)
        weights = np.zeros(width + 1)
        for term in terms.filter(F.col("feature_no").between(0, width)).collect():
            if term.weight is None:
                raise ValueError(
                    "the model has no weights, as its training rows lacked a class"
                )
            if np.isfinite([term.center, term.spread, term.weight]).all():
                index = term.feature_no
                center[index], scale[index], weights[index] = (
                    term.center,
                    term.spread,
                    term.weight,
                )
        scale[scale == 0] = 1.0
        return cls(FeatureScaler(center[1:], scale[1:]), weights)
