"""Mergeable summary statistics of labelled rows, so folds can be combined without another scan."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trapcast.models.bundles import BundledMatrix
from trapcast.operators.scaling import FeatureScaler


class Summary(NamedTuple):
    """Row counts and weights by label, and each feature's moments over its non-null values."""

    class_rows: np.ndarray
    class_weights: np.ndarray
    known: np.ndarray
    mean: np.ndarray
    squared_deviations: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Summary:
        """Return an empty summary for ``width`` features."""
        return cls(*np.zeros((2, 2)), *np.zeros((3, width)))

    @classmethod
    def of(
        cls, labels: np.ndarray, weights: np.ndarray, matrix: BundledMatrix
    ) -> Summary:
        """Summarise a batch of rows within a task."""
        parts = [
            _moments(matrix.own, np.ones(len(labels))),
            _moments(matrix.shared, matrix.sizes),
        ]
        moments = np.hstack(parts)[:, np.argsort(matrix.places)]
        return cls(
            np.bincount(labels, minlength=2), np.bincount(labels, weights, 2), *moments
        )

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> Summary:
        """Unpack a summary from a vector of its concatenated fields."""
        return cls(*vector[:4].reshape(2, 2), *vector[4:].reshape(3, -1))

    def merged(self, other: Summary) -> Summary:
        """Return the combined summary of both sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.known + other.known
        ratio = other.known / np.maximum(count, 1)
        delta = other.mean - self.mean
        return Summary(
            self.class_rows + other.class_rows,
            self.class_weights + other.class_weights,
            count,
            self.mean + delta * ratio,
            self.squared_deviations
            + other.squared_deviations
            + self.known * ratio * delta * delta,
        )

    @property
    def rows(self) -> int:
        """The number of rows."""
        return int(self.class_rows.sum())

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes have positive weight, which is required to fit a classifier."""
        return bool((self.class_weights > 0).all())

    def scaling(self, *, fill_first: bool) -> FeatureScaler:
        """Build a standard scaler; ``fill_first`` computes the variance after mean imputation."""
        mean = np.where(self.known > 0, self.mean, np.nan)
        denominator = np.maximum(self.rows if fill_first else self.known, 1)
        return FeatureScaler.from_moments(
            mean, np.sqrt(self.squared_deviations / denominator)
        )


def _moments(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each column's count, mean and sum of squared deviations (exact if it is constant)."""
    is_nan = np.isnan(values)
    weights = weights.astype(float)
    count = weights @ ~is_nan
    minimum = np.nan_to_num(np.fmin.reduce(values, axis=0))
    mean = minimum + weights @ np.where(is_nan, 0.0, values - minimum) / np.maximum(
        count, 1
    )
    return np.array([count, mean, weights @ np.where(is_nan, 0.0, values - mean) ** 2])
