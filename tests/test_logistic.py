"""Test distributed logistic regression against a brute-force reference and MLlib."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.brute_force import ReferenceLogisticRegression
from trapcast.models.grouped import fit_by_group, score_by_group
from trapcast.models.linear import LinearModel
from trapcast.models.newton import centered_designs, fit_in_memory
from trapcast.models.training import TrainingSet, to_training_examples
from trapcast.operators.scaling import FeatureScaler

ROWS_SCHEMA = "id bigint, part int, label int, features array<double>"


@pytest.fixture(scope="module")
def sample() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features on very different scales (one constant), labels and skewed group IDs."""
    rng = np.random.default_rng(2)
    signal = rng.normal(size=(600, 3))
    labels = (signal @ [1.0, -2.0, 0.5] + rng.logistic(size=600) > 1).astype(int)
    features = np.column_stack([signal * [1, 1e3, 0.1] + [0, 0, 29], np.full(600, 0.1)])
    return features, labels, rng.choice(3, 600, p=[0.7, 0.2, 0.1])


def as_table(table, features, labels, group_ids):
    feature_rows = np.where(np.isnan(features), None, features).tolist()
    return table(zip(range(len(labels)), group_ids, labels, feature_rows), ROWS_SCHEMA)


def as_training_set(df) -> TrainingSet:
    return TrainingSet.stored(to_training_examples(df, "id", "label", F.col("part")), 4)


def test_distributed_sums_match_in_memory_sums(table, sample):
    features, labels, fold_ids = sample
    training_set = as_training_set(
        as_table(table, features, labels, fold_ids).repartition(5)
    )
    sums = training_set.sum_by_key(
        [0, 2], lambda batch: [(batch.fold, batch.labels @ batch.features)]
    )
    assert sums.keys() == {0, 2}
    for fold, total in sums.items():
        assert total == approx(labels[fold_ids == fold] @ features[fold_ids == fold])


@pytest.mark.parametrize("seed", range(6))
def test_solver_converges_with_outliers_and_separable_classes(seed):
    rng = np.random.default_rng(seed)
    features = rng.standard_cauchy((300, 4))
    labels = (features[:, 0] + seed * rng.logistic(size=300) > 3).astype(int)
    solver = fit_in_memory(features, labels, np.ones(300), 100)
    assert solver.objective == approx(
        ReferenceLogisticRegression(features, labels, 100, "none").objective, rel=1e-7
    )


def wide_sample(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate a sample with enough collinear, heavy-tailed features for the solver to use an anchor."""
    rng = np.random.default_rng(seed)
    features = rng.standard_t(2, (2000, 120)) + 3 * rng.normal(size=(2000, 1))
    return features, (features[:, 0] + 3 * rng.logistic(size=2000) > 4).astype(int)


@pytest.mark.parametrize("seed", range(3))
def test_anchored_solver_matches_reference_optimum(seed):
    features, labels = wide_sample(seed)
    solver = fit_in_memory(features, labels, np.ones(len(labels)), 1)
    assert solver.anchor is not None
    assert solver.objective == approx(
        ReferenceLogisticRegression(features, labels, 1, "none").objective, rel=1e-9
    )


def test_centered_designs_impute_missing_values_and_zero_features_with_nan_center():
    features = np.array([[1.0, np.nan], [np.nan, 5.0], [3.0, 7.0]])
    centers = [np.array([2.0, np.nan]), np.array([0.0, 6.0])]
    assert [design.tolist() for design in centered_designs(features, centers)] == [
        [[1, -1, 0], [1, 0, 0], [1, 1, 0]],
        [[1, 1, 0], [1, 0, -1], [1, 3, 1]],
    ]


def test_loading_model_without_weights_raises(spark, tmp_path):
    LinearModel(FeatureScaler(np.zeros(1), np.ones(1)), None).save(
        spark, str(tmp_path), ["a"]
    )
    with pytest.raises(ValueError, match="lacked a class"):
        LinearModel.load(spark, str(tmp_path), 1)


def test_small_and_large_groups_match_reference_optimum(table, sample):
    features, labels, group_ids = sample
    labels = labels * (group_ids != 2)
    df = as_table(table, features, labels, group_ids).coalesce(2)

    models_df = fit_by_group(
        df, "part", "id", "label", 4, 100, max_values_per_task=4 * 200
    )

    models_by_group = {row.part: row for row in models_df.collect()}
    sorted_scores = (
        score_by_group(df, models_df, "part", "id", 4).toArrow().sort_by("id")
    )
    probabilities = sorted_scores["probability"].to_numpy()
    assert models_by_group[0].row_count > 200 > models_by_group[1].row_count
    assert models_by_group[2][1:] == ((group_ids == 2).sum(), 0, None, None)
    assert np.isnan(probabilities[group_ids == 2]).all()
    for group_id in (0, 1):
        mask = group_ids == group_id
        expected = ReferenceLogisticRegression(
            features[mask], labels[mask], 100, "none"
        )
        assert models_by_group[group_id].objective == approx(expected.objective)
        assert probabilities[mask] == approx(
            expected.probability(features[mask]), rel=1e-4
        )
