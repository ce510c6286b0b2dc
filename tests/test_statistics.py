"""Test feature scaling and classifier metrics against hand-computed values and pair counting."""

from __future__ import annotations

import math

import numpy as np
from pytest import approx

from tests.brute_force import auc
from trapcast.operators.scaling import FeatureScaler

SCORES_SCHEMA = "name string, score double, label int"


def test_scaler_handles_missing_constant_and_all_null_features(spark, table):
    features = [[1.0, 0.1, None], [None, 0.1, None], [3.0, 0.1, None]]
    train_df = table([[values] for values in features], "features array<double>")
    test_df = table([[[4.0, 0.1, 7.0]], [[None, 2.1, None]]], "features array<double>")

    restored_scaler = FeatureScaler.from_table(
        FeatureScaler.fit(train_df, 3, fill_first=True).to_table(spark)
    )
    imputed = [
        row[0] for row in test_df.select(restored_scaler.apply(fill=True)).collect()
    ]
    assert imputed == [[approx(2.449490), 0.0, 0.0], [0.0, approx(2.0), 0.0]]

    unimputed = test_df.select(
        FeatureScaler.fit(train_df, 3, fill_first=False).apply(fill=False)
    ).collect()
    assert [row[0] for row in unimputed] == [
        [2.0, 0.0, None],
        [None, approx(2.0), None],
    ]


def test_rounded_statistics_ignore_floating_point_noise():
    center = np.array([2010.37, 0.1, np.nan])
    scale = np.array([2.3, 1.0, 1.0])
    exact = FeatureScaler(center, scale).steadied()
    noisy = FeatureScaler(center * (1 + 1e-15), scale * (1 - 1e-15)).steadied()
    np.testing.assert_array_equal(
        [noisy.center, noisy.spread], [exact.center, exact.spread]
    )
    np.testing.assert_allclose(
        [exact.center, exact.spread], [center, scale], rtol=0, atol=1e-6
    )
