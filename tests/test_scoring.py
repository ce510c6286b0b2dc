"""Test scoring with request-derived statistics against hand-computed values."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pytest import approx

from trapcast.jobs.scoring import with_request_statistics, predict_probabilities
from trapcast.models.linear import LinearModel
from trapcast.operators.scaling import FeatureScaler


# The first feature has values 2, 6 and null. Its mean is 4, and its standard deviation is 2 over
# the non-null values and sqrt(8/3) after imputation. The log-odds are 1 + 0.5 * the scaled feature.
@pytest.mark.parametrize(
    ("width", "scaled"),
    [
        (12, [2 - 10, 6 - 10, 4 - 10]),
        (57, [-(1.5**0.5), 1.5**0.5, 0]),
        (267, [-1, 1, 0]),
    ],
)
def test_imputation_and_scaling_match_training_for_each_feature_set(
    table, width, scaled
):
    rows = [
        (i, [value, *[None] * (width - 1)]) for i, value in enumerate([2.0, 6.0, None])
    ]
    requests_df = table(rows, "request_id bigint, features array<double>")
    training_scaler = FeatureScaler(np.full(width, 10.0), np.ones(width))
    model = LinearModel(training_scaler, np.append(1.0, np.full(width, 0.5)))

    predictions = sorted(
        predict_probabilities(
            requests_df, with_request_statistics(requests_df, model)
        ).collect()
    )

    log_odds = [
        math.log(probability / (1 - probability)) for _, probability in predictions
    ]
    assert log_odds == approx([1 + value / 2 for value in scaled])
