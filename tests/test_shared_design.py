"""Test that one design matrix can be reused to fit every fold."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from trapcast.models.bundles import BundledDesign, BundledMatrix
from trapcast.models.newton import loss_terms, term_count


@pytest.mark.parametrize("places", [[0, 1, 2, 3, 4], [0, 4, 1, 2, 3]])
@pytest.mark.parametrize("order", ["C", "F"])
def test_recentered_design_matches_dense_matrix(places, order):
    rng = np.random.default_rng(3)
    row_features = np.array(rng.normal(size=(9, 2)), order=order)
    shared_features = rng.normal(size=(3, 3))
    row_features[2, 0] = row_features[4, 1] = shared_features[1, 2] = np.nan
    matrix = BundledMatrix(
        row_features, shared_features, np.array([1, 5, 3]), np.array(places)
    )
    design = BundledDesign(matrix, np.zeros(5))
    labels = np.arange(9) % 2
    coefficients = rng.random(6)
    for center in np.array([[0.5, np.nan, 1, np.nan, 3], [np.nan, 1, 2, 3, 4]]):
        dense = np.column_stack(
            [np.ones(9), np.nan_to_num(matrix.rows(slice(None)) - center)]
        )
        for weights in (np.ones(9), np.array([2.0, 0, 0, 0, 0, 0, 1, 0, 3])):
            terms = loss_terms(
                design.centered_on(center), labels, weights, coefficients
            )
            assert len(terms) == term_count(5)
            assert terms == approx(loss_terms(dense, labels, weights, coefficients))
