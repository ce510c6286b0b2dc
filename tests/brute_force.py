"""Single-node reference implementations of the statistics, independent of the library code."""

from __future__ import annotations

import numpy as np


def auc(scores: np.ndarray, labels: np.ndarray) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (
        ((diffs > 0).sum() + (diffs == 0).sum() / 2) / diffs.size
        if diffs.size
        else None
    )


class ReferenceLogisticRegression:
    """L2-regularized logistic regression, fitted with damped Newton steps on a dense matrix."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        loss_factor: float,
        scaling: str,
        weights: np.ndarray | float = 1.0,
        penalise_intercept: bool = False,
    ) -> None:
        observed = np.ma.masked_invalid(features)
        self.center = observed.mean(axis=0).filled(np.nan)
        stddev = {
            "none": np.ones(features.shape[1]),
            "known": observed.std(axis=0).filled(0),
            "filled": np.nan_to_num(features - self.center).std(axis=0),
        }[scaling]
        self.spread = np.where(stddev > 1e-12, stddev, 1)

        design = self._design(features)
        penalty = np.diag([float(penalise_intercept), *np.ones(features.shape[1])])
        loss_weights = loss_factor * weights

        def objective(beta: np.ndarray) -> float:
            margin = design @ beta
            loss = np.logaddexp(0, margin) - labels * margin
            return beta @ penalty @ beta / 2 + (loss_weights * loss).sum()

        beta, step = np.zeros(design.shape[1]), np.ones(1)
        while np.abs(step).max() > 1e-8:
            probs = _sigmoid(design @ beta)
            gradient = penalty @ beta + design.T @ (loss_weights * (probs - labels))
            hessian = (
                penalty + (design.T * (loss_weights * probs * (1 - probs))) @ design
            )
            step = np.linalg.solve(hessian, gradient)
            while objective(beta - step) > objective(beta):
                step /= 2
            beta = beta - step
        self.coefficients = beta
        self.objective = objective(beta)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return _sigmoid((self._design(features) * self.coefficients).sum(axis=1))

    def _design(self, features: np.ndarray) -> np.ndarray:
        scaled = np.nan_to_num((features - self.center) / self.spread)
        return np.column_stack([np.ones(len(features)), scaled])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin.clip(min=-700)))
