"""Newton's method for L2-regularised logistic regression.

The loss and its derivatives are sums over rows, so tasks compute them per batch and Spark
aggregates the results. Only the small linear system is solved on a single node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

from trapcast.models.bundles import BundledDesign, gram

MAX_STEPS = 200

# The solver has converged once a step's predicted decrease in the objective is below this.
_TOLERANCE = 1e-6

# Relative floating-point error that can result from summing the loss in a different order.
_SUMMATION_NOISE = 1e-12

# A row misclassified by more than this margin, often an outlier, has a large gradient but almost
# no curvature, so the next step would overshoot. It is given curvature 1 / margin, for a step that
# just cancels its margin. This changes the path but not the optimum, which the gradient alone sets.
_LARGE_ERROR_MARGIN = 5.0

# With many features the Hessian dominates the cost of a pass, yet near the optimum only a few
# outliers still change it. Once the predicted decrease is a small fraction of the objective, that
# point becomes the anchor, and later passes update its Hessian only for rows whose curvature has
# since drifted past a relative threshold.
_MIN_WIDTH_FOR_ANCHOR = 100
_SMALL_GAIN_THRESHOLD = 1e-3
_CURVATURE_DRIFT = 0.1


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))


def softplus_and_sigmoid(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``log(1 + exp(margins))`` and its derivative with one exponential and no overflow."""
    exp_neg_abs = np.exp(-np.minimum(np.abs(margins), 700))
    softplus = np.maximum(margins, 0.0) + np.log1p(exp_neg_abs)
    return softplus, np.where(margins > 0, 1.0, exp_neg_abs) / (1.0 + exp_neg_abs)


def with_intercept(
    features: np.ndarray, center: np.ndarray | float = 0.0
) -> np.ndarray:
    """Center the features, replace NaN with 0 and prepend an intercept column."""
    return next(centered_designs(features, [center]))


def centered_designs(
    features: np.ndarray, centers: Iterable[np.ndarray | float]
) -> Iterator[np.ndarray]:
    """Yield the :func:`with_intercept` matrix for each center, overwriting the same buffer."""
    design = np.empty((len(features), 1 + features.shape[1]))
    design[:, 0] = 1.0
    nan_indices = np.flatnonzero(np.isnan(features))
    nan_indices += nan_indices // features.shape[1] + 1
    for center in centers:
        np.subtract(features, center, out=design[:, 1:])
        design.put(nan_indices, 0.0)
        design[:, 1 + np.flatnonzero(np.isnan(center))] = 0.0
        yield design


def loss_terms(
    design: np.ndarray | BundledDesign,
    labels: np.ndarray,
    weights: np.ndarray,
    coefficients: np.ndarray,
    anchor: np.ndarray | None = None,
) -> np.ndarray:
    """Return the total log loss, gradient and Hessian lower triangle as one summable vector.

    If ``anchor`` holds earlier coefficients, the last part is the Hessian's change since then. The
    loss and gradient always cover every row, so the optimum is unaffected.
    """
    signs = 1.0 - 2.0 * labels
    error_margins = signs * (design @ coefficients)
    losses, error_probs = softplus_and_sigmoid(error_margins)
    curvature = weights * _curvature(error_margins, error_probs)
    if anchor is not None:
        old_margins = signs * (design @ anchor)
        delta = curvature - weights * _curvature(
            old_margins, softplus_and_sigmoid(old_margins)[1]
        )
        curvature = np.where(np.abs(delta) > _CURVATURE_DRIFT * curvature, delta, 0.0)
    gradient = (weights * signs * error_probs) @ design
    return pack_loss_terms(weights @ losses, gradient, gram(design, curvature))


def pack_loss_terms(
    loss: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Pack a loss and its derivatives into the vector that :meth:`NewtonSearch.step` expects."""
    return np.concatenate(
        [[loss], gradient, hessian.take(_lower_triangle_indices(len(hessian)))]
    )


def term_count(width: int) -> int:
    """Return the :func:`pack_loss_terms` vector length for an intercept and ``width`` features."""
    return (width + 2) * (width + 3) // 2


def _curvature(margins: np.ndarray, probs: np.ndarray) -> np.ndarray:
    return np.divide(
        1.0, margins, out=probs * (1.0 - probs), where=margins > _LARGE_ERROR_MARGIN
    )


@cache
def _lower_triangle_indices(size: int) -> np.ndarray:
    return np.flatnonzero(np.tri(size, dtype=bool))


def solve_scaled(hessian: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve ``hessian @ x = rhs``, with diagonal scaling for accuracy on badly scaled features."""
    scale = 1 / np.sqrt(hessian.diagonal())
    return scale * np.linalg.solve(hessian * np.outer(scale, scale), scale * rhs)


class NewtonSearch:
    """A Newton solver that minimises ``penalty @ coefficients**2 / 2 + loss_factor * loss``.

    Call :meth:`step` with the :func:`loss_terms` of all rows at ``coefficients`` and ``anchor``
    until ``done``. The first coefficient is the intercept, initialised to the log-odds of the class
    weights. To warm start, set ``coefficients`` before the first step. ``gain`` is the last Newton
    step's predicted decrease in the objective.
    """

    def __init__(
        self, penalty: np.ndarray, loss_factor: float, class_weights: np.ndarray
    ) -> None:
        self.coefficients = np.zeros(len(penalty))
        self.coefficients[0] = np.log(class_weights[1] / class_weights[0])
        self.objective = self.gain = np.inf
        self.hessian = np.diag(penalty)
        self.anchor: np.ndarray | None = None
        self.done = False
        self._known_hessian = self.hessian
        self._penalty = penalty
        self._loss_factor = loss_factor
        self._accepted = self._accepted_gradient = np.zeros(len(penalty))
        self._steps = 0

    def step(self, terms: np.ndarray) -> None:
        """Take a Newton step, or backtrack if the previous step increased the objective."""
        self._steps += 1
        if self._steps > MAX_STEPS or not np.isfinite(terms).all():
            raise ArithmeticError(
                "logistic regression does not converge; check for huge features"
            )
        size = len(self._penalty)
        coefs = self.coefficients
        loss, gradient, lower_triangle = np.split(
            self._loss_factor * terms, [1, 1 + size]
        )
        objective = loss[0] + self._penalty @ coefs**2 / 2
        gradient = gradient + self._penalty * coefs
        if objective > self.objective * (1 + _SUMMATION_NOISE):
            self._step_back(objective, gradient)
            return

        hessian_update = np.zeros((size, size))
        hessian_update.put(_lower_triangle_indices(size), lower_triangle)
        self.hessian = (
            self._known_hessian + hessian_update + np.tril(hessian_update, -1).T
        )
        delta = solve_scaled(self.hessian, gradient)
        gain = self.gain = gradient @ delta / 2
        should_anchor = (
            size >= _MIN_WIDTH_FOR_ANCHOR and gain < _SMALL_GAIN_THRESHOLD * objective
        )
        if should_anchor and self.anchor is None:
            self.anchor, self._known_hessian = coefs, self.hessian
        self._accepted, self._accepted_gradient, self.coefficients = (
            coefs,
            gradient,
            coefs - delta,
        )
        self.done = gain < _TOLERANCE
        self.objective = objective - gain if self.done else objective

    def _step_back(self, objective: float, gradient: np.ndarray) -> None:
        """Backtrack to where the objective's tangents at the last step's endpoints intersect."""
        delta, self.gain = self.coefficients - self._accepted, np.inf
        start_slope = self._accepted_gradient @ delta
        end_slope = gradient @ delta
        step_size = (objective - self.objective - end_slope) / (start_slope - end_slope)
        self.coefficients = self._accepted + np.clip(step_size, 0.01, 0.5) * delta


def fit_in_memory(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, loss_factor: float
) -> NewtonSearch:
    """Fit a model with an unpenalised intercept and return the converged solver.

    The data must fit in memory and contain both classes.
    """
    design = with_intercept(features)
    penalty = np.append(0.0, np.ones(features.shape[1]))
    solver = NewtonSearch(penalty, loss_factor, np.bincount(labels, weights))
    while not solver.done:
        solver.step(
            loss_terms(design, labels, weights, solver.coefficients, solver.anchor)
        )
    return solver
