"""Logistic regression using Newton's method, intended for up to a dozen features.

With so few features, a single aggregation computes both the gradient and the Hessian of the loss, and
the solver reaches the exact optimum in a few scans. Spark ML uses only the gradient, so it needs
several times as many passes, over a cached copy that is larger than the table.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

MAX_SCANS = 100
# Summation order causes floating-point noise of about this size, which must not count as a loss increase.
LOSS_TOLERANCE = 1e-10


class _LossEvaluation(NamedTuple):
    loss: float
    slope: np.ndarray
    curvature: np.ndarray


def fit_logistic(
    df: DataFrame,
    label_col: str,
    features: Sequence[Column],
    start: Sequence[float],
    penalty: float,
    tolerance: float,
) -> list[float]:
    """Return the intercept and weights that minimize mean log loss plus ``penalty`` times the sum of squared weights.

    Labels must be 0 or 1 with both classes present, and features must be non-null. The solver begins at
    ``start`` and stops once the step is below ``tolerance``, leaving an error of roughly its square.
    """
    terms = [lit(1.0), *features]
    train_df = df.select(
        col(label_col).alias("answer"),
        *(term.alias(f"x{i}") for i, term in enumerate(terms)),
    )
    penalties = np.array([0.0] + [penalty] * len(features))
    weights = np.array(start, dtype=float)
    step = np.zeros(len(terms))
    best_loss = np.inf
    for _ in range(MAX_SCANS):
        evaluation = _evaluate_loss(train_df, weights + step, penalties)
        if evaluation.loss > best_loss + LOSS_TOLERANCE:
            step /= 2
            continue
        weights = weights + step
        best_loss = evaluation.loss
        step = -np.linalg.lstsq(evaluation.curvature, evaluation.slope)[0]
        if np.abs(step).max() < tolerance:
            return (weights + step).tolist()
    raise RuntimeError(
        f"the regression of {label_col} did not converge in {MAX_SCANS} scans"
    )


def log_odds(rate: float) -> float:
    return float(np.log(rate / (1 - rate)))


def _evaluate_loss(
    train_df: DataFrame, weights: np.ndarray, penalties: np.ndarray
) -> _LossEvaluation:
    """Compute the L2-regularized loss, gradient and Hessian at ``weights`` in one scan."""
    indices = range(len(weights))
    triu_indices = np.triu_indices(len(weights))
    margin = " + ".join(
        f"{weight!r}D * x{i}" for i, weight in enumerate(weights.tolist())
    )
    n_rows, loss, gradient, hessian_triu = (
        train_df.selectExpr("*", f"{margin} AS margin")
        .selectExpr("*", "1 / (1 + exp(-margin)) AS chance")
        .selectExpr("*", "chance - answer AS error", "chance * (1 - chance) AS doubt")
        .selectExpr(
            "count(*)",
            "sum(greatest(margin, 0) - answer * margin - ln(greatest(chance, 1 - chance))) AS loss",
            f"array({', '.join(f'sum(error * x{i})' for i in indices)}) AS slope",
            f"array({', '.join(f'sum(doubt * x{i} * x{j})' for i, j in zip(*triu_indices))}) AS triangle",
        )
        .first()
    )
    hessian = np.zeros((len(weights), len(weights)))
    hessian[triu_indices] = hessian.T[triu_indices] = hessian_triu
    return _LossEvaluation(
        loss / n_rows + penalties @ weights**2,
        np.array(gradient) / n_rows + 2 * penalties * weights,
        hessian / n_rows + 2 * np.diag(penalties),
    )
