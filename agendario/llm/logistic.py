"""Logistic regression for the small, bounded training sets that operators collect to the driver."""

from __future__ import annotations

import numpy as np

_MAX_SWEEPS = 200
_TOLERANCE = 1e-2

# Clip each Newton step so it changes the affected rows' log odds by at most this much on average.
_MAX_STEP_SIZE = 2.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    prior_bias: float,
    *,
    ridge: float,
    cost: float | None = None,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to a sparse (row, feature, value) matrix by coordinate descent.

    ``targets`` are probabilities and ``sample_weights`` scales each row's loss. ``ridge`` is the
    strength of an L2 penalty centered on the priors, which are returned if there are no rows.
    Setting ``cost`` constrains the weights to be non-negative and adds an L1 penalty of that
    strength, which drives the weights of weak features to zero.
    """
    rows, features, values = entries
    order = np.argsort(features, kind="stable")
    col_ends = np.bincount(features, minlength=len(prior)).cumsum()
    columns = [
        (rows[indices], values[indices]) for indices in np.split(order, col_ends)[:-1]
    ]
    columns.append((np.arange(len(targets)), np.ones(len(targets))))

    prior_weights = np.append(prior, prior_bias).astype(float)
    weights = prior_weights.copy()
    log_odds = prior_bias + np.bincount(rows, values * weights[features], len(targets))
    for _ in range(_MAX_SWEEPS):
        max_change = 0.0
        for feature, (row_idx, col_values) in enumerate(columns):
            if not len(row_idx):
                continue
            apply_l1 = cost is not None and feature < len(prior)
            predicted = sigmoid(log_odds[row_idx])
            weighted = sample_weights[row_idx] * col_values
            gradient = (
                weighted @ (predicted - targets[row_idx])
                + ridge * (weights - prior_weights)[feature]
            )
            gradient += cost if apply_l1 else 0.0
            if apply_l1 and gradient >= 0 and weights[feature] == 0:
                continue
            curvature = (weighted * col_values) @ (predicted * (1 - predicted)) + ridge
            max_step = _MAX_STEP_SIZE / np.abs(col_values).mean()
            min_step = -min(max_step, weights[feature]) if apply_l1 else -max_step
            step = min(max(-gradient / curvature, min_step), max_step)
            weights[feature] += step
            log_odds[row_idx] += step * col_values
            max_change = max(max_change, abs(step))
        if max_change < _TOLERANCE:
            break
    return weights[:-1], float(weights[-1])
