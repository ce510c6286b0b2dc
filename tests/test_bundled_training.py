"""Test that bundled design matrices match dense ones and cached training data is compressed."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.brute_force import auc
from trapcast.jobs import lagged
from trapcast.models import bundles
from trapcast.models.training import TrainingSet, to_training_examples

ROWS, WIDTH = 1800, 4


@pytest.fixture(scope="module")
def rows(spark):
    """Build rows skewed toward one day. Features 0 and 3 are per row; 1 and 2 are per day."""
    df = spark.range(0, ROWS, 1, 2).selectExpr("id", "if(id < 600, id % 60, 60) AS day")
    return df.selectExpr(
        "*",
        "if(id % 11 = 0, NULL, sin(id)) AS a",
        "100 * cos(3 * id) AS b",
        "array(if(day % 7 = 0, NULL, sin(day)), 30 + cos(day)) AS shared",
        "concat(array(a), shared, array(b)) AS features",
        "int(sin(id) + sin(day) + cos(17 * id) > 0.5) AS label",
        "id % 3 AS part",
        "id % 4 AS size",
    )


@pytest.fixture(scope="module")
def known(rows) -> tuple[np.ndarray, np.ndarray]:
    pdf = rows.toPandas()
    return np.array(pdf.features.tolist(), dtype=float), pdf.label.to_numpy()


@pytest.fixture(scope="module")
def bundled(rows) -> TrainingSet:
    bundle_args = (
        ["day", "shared"],
        ["a", "b"],
        "id",
        "label",
        F.col("part"),
        F.col("size"),
    )
    return TrainingSet.stored(
        bundles.Bundles(bundles.bundle_rows(rows, *bundle_args), [0, 3]), WIDTH
    )


@pytest.fixture
def passes(monkeypatch) -> list:
    calls, sum_by_key = [], TrainingSet.sum_by_key

    def spy_sum_by_key(*args):
        calls.append(args)
        return sum_by_key(*args)

    monkeypatch.setattr(TrainingSet, "sum_by_key", spy_sum_by_key)
    return calls


def scores_sorted_by_id(scored) -> np.ndarray:
    return scored.toArrow().sort_by("row_id")["score"].to_numpy()


def test_bundled_design_products_match_dense_matrix():
    rng = np.random.default_rng(1)
    row_features = rng.normal(size=(9, 2))
    shared_features = rng.normal(size=(3, 3))
    row_features[2, 0] = shared_features[1, 2] = np.nan
    matrix = bundles.BundledMatrix(
        row_features, shared_features, np.array([1, 5, 3]), np.array([0, 4, 1, 2, 3])
    )
    center = np.array([0.5, np.nan, 1, 2, 3])
    coefficients = rng.normal(size=6)
    dense = np.column_stack(
        [np.ones(9), np.nan_to_num(matrix.rows(slice(None)) - center)]
    )
    design = bundles.BundledDesign(matrix, center)
    assert design @ coefficients == approx(dense @ coefficients)
    assert design.margins(coefficients) == approx(dense @ coefficients)
    for weights in (
        rng.random(9),
        rng.normal(size=9) * (np.arange(9) > 5),
        np.zeros(9),
    ):
        assert weights @ design == approx(weights @ dense)
        assert design.gram(weights) == approx((dense.T * weights) @ dense)


def test_unbundled_rows_are_compressed_in_cache(spark):
    binary_features_df = spark.range(0, 5000, 1, 1).selectExpr(
        "id", "id % 2 AS label", "array_repeat(id % 2D, 12) AS features"
    )
    with TrainingSet.cached(
        to_training_examples(binary_features_df, "id", "label", F.lit(0)), 12
    ) as training:
        assert training.summary([0]).mean.tolist() == [0.5] * 12
        assert (
            training.rows([0]).selectExpr("sum(length(batch))").first()[0] < 5000 * 12
        )
