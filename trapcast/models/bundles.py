"""Group labelled rows into bundles that store their members' shared features only once.

All catches for a station and day share the same weather, which makes up most of their features.
Bundling before the weather join means those are built, stored and multiplied once per bundle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.functions.numeric import finite_sql

_MAX_MEMBERS = 1024


class Bundles(NamedTuple):
    """The output of :func:`bundle_rows` with an added ``shared`` array column.

    ``own_places`` holds the indices of the per-member features; shared features fill the rest.
    """

    table: DataFrame
    own_places: Sequence[int]


def bundle_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    own_cols: Sequence[str],
    key_col: str,
    label_col: str,
    fold: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Collect ``members`` by ``group_cols`` and ``fold``; large groups span several bundles."""
    member = F.struct(
        F.col(key_col).cast("bigint").alias("row_id"),
        F.col(label_col).cast("int").alias("label"),
        (F.lit(1) if weight is None else weight).cast("double").alias("weight"),
        *[
            F.expr(finite_sql(name)).alias(f"own_{index}")
            for index, name in enumerate(own_cols)
        ],
    )
    row_num = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {key_col})"
    )
    return (
        df.withColumns(
            {"fold": fold.cast("bigint"), "_part": F.ceil(row_num / _MAX_MEMBERS)}
        )
        .groupBy(*group_cols, "fold", "_part")
        .agg(F.collect_list(member).alias("members"))
        .drop("_part")
    )


class BundledMatrix(NamedTuple):
    """The feature matrix for a batch of bundles within a task, with nulls stored as NaN.

    ``own`` has one row per member and ``shared`` one per bundle. ``places`` maps the ``own``
    columns, followed by the ``shared`` columns, to their indices in the full feature vector.
    """

    own: np.ndarray
    shared: np.ndarray
    sizes: np.ndarray
    places: np.ndarray

    @classmethod
    def plain(cls, features: np.ndarray) -> BundledMatrix:
        """Wrap a dense matrix as a single bundle with no shared features."""
        num_rows, width = features.shape
        return cls(features, np.empty((1, 0)), np.array([num_rows]), np.arange(width))

    def rows(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the full feature vectors of the selected rows."""
        bundle_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)[indices]
        return np.hstack([self.own[indices], self.shared[bundle_ids]])[
            :, np.argsort(self.places)
        ]

    def columns(
        self,
        indices: np.ndarray,
        transform: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Return the selected features for all rows, mapped by ``transform(values, indices)``."""
        storage_indices = np.argsort(self.places)[indices]
        own_width = self.own.shape[1]
        is_own = storage_indices < own_width
        shared = transform(
            self.shared[:, storage_indices[~is_own] - own_width], indices[~is_own]
        )
        matrix = np.empty((len(shared), len(indices)), shared.dtype)
        matrix[:, ~is_own] = shared
        matrix = np.repeat(matrix, self.sizes, axis=0)
        matrix[:, is_own] = transform(
            self.own[:, storage_indices[is_own]], indices[is_own]
        )
        return matrix


class BundledDesign:
    """A design matrix that supports multiplication without expanding the shared features.

    It has an intercept column followed by the centered features, with NaN replaced by 0.
    """

    # Makes NumPy defer ``array @ design`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __init__(self, matrix: BundledMatrix, center: np.ndarray) -> None:
        self._matrix = matrix
        self._own = np.ones((1 + matrix.own.shape[1], len(matrix.own)))
        self._shared = np.empty(matrix.shared.shape)
        self._gaps = [
            np.flatnonzero(np.isnan(block)) for block in (matrix.own.T, matrix.shared)
        ]
        self._sizes = matrix.sizes
        self._starts = np.cumsum(matrix.sizes) - matrix.sizes
        self._places = np.append(0, 1 + matrix.places)
        self._back = np.argsort(self._places)
        self._center = None
        self.centered_on(center)

    def centered_on(self, center: np.ndarray) -> BundledDesign:
        """Recenter this design matrix in place and return it, reusing the cached NaN indices."""
        if center.tobytes() != self._center:
            self._center, matrix = center.tobytes(), self._matrix
            centers = np.split(center[matrix.places], [matrix.own.shape[1]])
            sources = (matrix.own, matrix.shared)
            blocks = (self._own[1:].T, self._shared)
            for source, block_center, missing, block in zip(
                sources, centers, self._gaps, blocks
            ):
                np.subtract(source, block_center, out=block)
                block.ravel("K")[missing] = 0.0
                block[:, np.isnan(block_center)] = 0.0
        return self

    def __matmul__(self, coefficients: np.ndarray) -> np.ndarray:
        own_coefs, shared_coefs = np.split(coefficients[self._places], [len(self._own)])
        return own_coefs @ self._own + np.repeat(
            self._shared @ shared_coefs, self._sizes
        )

    def __rmatmul__(self, weights: np.ndarray) -> np.ndarray:
        shared_sums = np.add.reduceat(weights, self._starts) @ self._shared
        return np.append(self._own @ weights, shared_sums)[self._back]

    def margins(self, coefficients: np.ndarray) -> np.ndarray:
        """Like ``@``, but with a fixed summation order so equal rows get identical results."""
        own_coefs, shared_coefs = np.split(coefficients[self._places], [len(self._own)])
        shared_margins = np.repeat(
            (self._shared * shared_coefs).sum(axis=1), self._sizes
        )
        return sum(
            (coef * values for coef, values in zip(own_coefs, self._own)),
            shared_margins,
        )

    def gram(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted Gram matrix, the weighted sum of the rows' outer products."""
        own = self._own
        shared = self._shared
        starts = self._starts
        if not weights.all():
            active_rows = np.flatnonzero(weights != 0)
            bounds = active_rows.searchsorted(np.append(starts, len(weights)))
            active_bundles = np.flatnonzero(np.diff(bounds))
            own = own.take(active_rows, axis=1)
            weights = weights.take(active_rows)
            shared = shared.take(active_bundles, axis=0)
            starts = bounds.take(active_bundles)
        weighted, n_own = own * weights, len(own)
        bundle_sums = np.add.reduceat(weighted, starts, axis=1)
        out = np.empty((len(self._back), len(self._back)))
        out[:n_own, :n_own], out[:n_own, n_own:] = (
            weighted @ own.T,
            bundle_sums @ shared,
        )
        out[n_own:, :n_own], out[n_own:, n_own:] = out[:n_own, n_own:].T, gram(
            shared, bundle_sums[0]
        )
        if (np.diff(self._back) > 0).all():
            return out
        return out.take(self._back, axis=0).take(self._back, axis=1)


def gram(design: np.ndarray | BundledDesign, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted Gram matrix, skipping zero-weight rows."""
    if isinstance(design, BundledDesign):
        return design.gram(weights)
    if not weights.all():
        design = design[weights != 0]
        weights = weights[weights != 0]
    if (weights < 0).any():
        return (design.T * weights) @ design
    sqrt_weighted = design * np.sqrt(weights)[:, None]
    return sqrt_weighted.T @ sqrt_weighted
