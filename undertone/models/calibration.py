"""Platt scaling: fit a slope and an intercept that calibrate a model's logits against human labels.

A slope below 1 indicates overconfidence, and a nonzero intercept indicates bias. A direct fit would
scan all predictions on every Newton step. Instead, a single aggregation reduces them to a
fine-grained histogram of fixed size, on which each model is fitted in one task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_MARGIN = 10
# Each model has at most about 4 * MAX_MARGIN * BINS_PER_UNIT bins. Each bin stores three moments,
# so the approximation error of the loss is fourth order in slope / BINS_PER_UNIT.
BINS_PER_UNIT = 4096
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-12

_FIT_SCHEMA = """model_name string, n_labelled bigint, slope double, intercept double,
                 loss_before double, loss_after double"""


def calibrate(predictions: DataFrame) -> DataFrame:
    """Fit a logistic regression of ``is_positive`` on ``margin`` per model, with a unit L2 penalty."""
    clipped = predictions.withColumn(
        "margin", F.expr(f"least(greatest(margin, -{MAX_MARGIN}), {MAX_MARGIN})")
    )
    bin_no = F.expr(f"floor(margin * {BINS_PER_UNIT}) AS bin_no")
    bins = clipped.groupBy("model_name", "is_positive", bin_no).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(margin) AS mean"),
        F.expr("stddev_pop(margin) AS spread"),
        F.expr("coalesce(skewness(margin), 0) AS skewness"),
    )
    return bins.groupBy("model_name").applyInPandas(_fit_histogram, _FIT_SCHEMA)


def _compute_quadrature_points(bins: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return Gaussian quadrature margins and weights matching each bin's count and first three moments."""
    half_skew = np.where(
        bins["spread"] > _CONVERGENCE_TOLERANCE, bins["skewness"] / 2, 0
    )
    radius = np.hypot(1, half_skew)
    margins = [
        bins["mean"] + bins["spread"] * (half_skew + sign * radius) for sign in (-1, 1)
    ]
    weights = [bins["n"] * (1 - sign * half_skew / radius) / 2 for sign in (-1, 1)]
    return np.concatenate(margins), np.concatenate(weights)


def _fit_histogram(bins: pd.DataFrame) -> pd.DataFrame:
    margins, weights = _compute_quadrature_points(bins)
    sign = np.tile(np.where(bins["is_positive"], 1.0, -1.0), 2)
    features = np.column_stack([sign * margins, sign])

    fitted = _minimise_loss(features, weights)
    n_labelled = int(bins["n"].sum())
    losses = [
        _logistic_loss(features, weights, params) / n_labelled
        for params in (np.array([1.0, 0.0]), fitted)
    ]
    return pd.DataFrame([(bins["model_name"].iloc[0], n_labelled, *fitted, *losses)])


def _logistic_loss(
    features: np.ndarray, weights: np.ndarray, params: np.ndarray
) -> float:
    return float(weights @ np.logaddexp(0, -features @ params))


def _minimise_loss(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Minimise the penalised loss with Newton's method, halving any step that would increase it."""

    def objective(params: np.ndarray) -> float:
        return _logistic_loss(features, weights, params) + params @ params / 2

    params = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        p_error = np.exp(-np.logaddexp(0, features @ params))
        gradient = params - features.T @ (weights * p_error)
        hessian = (
            np.eye(2) + (features.T * (weights * p_error * (1 - p_error))) @ features
        )
        step = np.linalg.solve(hessian, gradient)
        max_loss = objective(params) * (1 + _CONVERGENCE_TOLERANCE)
        while objective(params - step) > max_loss:
            step /= 2
        params = params - step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return params
