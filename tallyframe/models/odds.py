"""Unpenalised logistic regression, intended for interpreting coefficients rather than scoring.

MLlib returns its optimizer's last iterate even when no finite estimate exists. Newton's method detects that case, and
needs about six scans where quasi-Newton methods need dozens.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tallyframe.functions.columns import column, log_loss, as_double
from tallyframe.models import convergence
from tallyframe.models.linear import INTERCEPT, invert
from tallyframe.operators.gaps import filter_complete_rows, filter_finite_rows
from tallyframe.runtime import create_local_df, materialize

# Convergence is quadratic: once a step changes no row's log-odds by more than this, the remaining error is its square.
_STEP_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-10


class _StepResult(NamedTuple):
    """Likelihood statistics after a step, with the minimum signed and maximum absolute relative change in margin."""

    loss: float
    worst_margin: float
    least_gain: float
    largest_move: float
    gradient: np.ndarray
    information: np.ndarray


def fit_log_odds(df: DataFrame, predictors: Sequence[str], label_col: str) -> DataFrame:
    """Fit a maximum-likelihood logistic regression and return (term, coefficient, n) in the predictors' original units.

    The coefficients are null if the predictors are collinear or a linear combination of them separates the classes.
    A fit that fails for any other reason raises :class:`tallyframe.models.convergence.ConvergenceError`.
    """
    valid_df = materialize(
        filter_finite_rows(filter_complete_rows(df, [label_col]), predictors).select(
            *map(column, [label_col, *predictors])
        )
    )
    # The estimate is invariant to centring and scaling. Percentiles, unlike moments, are robust to outliers.
    percentile_exprs = [
        percentile_approx(as_double(name), [0.1, 0.5, 0.9]) for name in predictors
    ]
    n, *percentiles = valid_df.agg(count("*"), *percentile_exprs).first()
    coefficients = [None] * (len(predictors) + 1)
    if n:
        p10, medians, p90 = np.array(percentiles).T
        scales = np.where(p90 > p10, p90 - p10, 1.0)
        # Multiply features by the label sign so that a positive margin means a correct prediction.
        sign = when(column(label_col), 1.0).otherwise(-1.0)
        scaling_params = zip(predictors, medians.tolist(), scales.tolist())
        signed_features = [
            sign,
            *(
                sign * (as_double(name) - median) / scale
                for name, median, scale in scaling_params
            ),
        ]
        weights = _fit_newton(
            valid_df.select(
                *(value.alias(f"x{i}") for i, value in enumerate(signed_features))
            )
        )
        if weights is not None:
            slopes = weights[1:] / scales
            coefficients = [weights[0] - slopes @ medians, *slopes]
    estimates = [
        (term, value, n) for term, value in zip([INTERCEPT, *predictors], coefficients)
    ]
    return create_local_df(
        df.sparkSession, estimates, "term string, coefficient double, n long"
    )


def _fit_newton(features_df: DataFrame) -> np.ndarray | None:
    """Maximise the likelihood by Newton's method with step halving. Return None if there is no unique finite maximum.

    None is returned only on evidence of rank deficiency or separation (a direction that increases some margins and
    decreases none).
    """
    if not _has_full_rank(features_df):
        return None
    weights = step = np.zeros(len(features_df.columns))
    best_loss, is_exact_step = np.inf, False
    for _ in range(convergence.MAX_ITERATIONS):
        result = _try_step(features_df, weights, step)
        if result.worst_margin > 0 or result.least_gain >= -_ROUNDING_TOLERANCE:
            return None
        if is_exact_step and result.largest_move <= _STEP_TOLERANCE:
            return weights + step
        if result.loss > best_loss * (1 + _ROUNDING_TOLERANCE):
            step, is_exact_step = step / 2, False
            continue
        if not np.isfinite(result.information).all():
            break
        scales = np.sqrt(np.maximum(np.diag(result.information), np.finfo(float).tiny))
        scaled_step, _, rank, _ = np.linalg.lstsq(
            result.information / np.outer(scales, scales), result.gradient / scales
        )
        weights, best_loss, step, is_exact_step = (
            weights + step,
            result.loss,
            scaled_step / scales,
            rank == len(step),
        )
    raise convergence.ConvergenceError(
        "The log-odds did not settle, though the outcomes were not found to be separable."
    )


def _weighted_cross_products(columns: Sequence[str], weight_expr: str) -> Column:
    row_exprs = (
        ", ".join(f"sum({weight_expr} * {min(a, b)} * {max(a, b)})" for b in columns)
        for a in columns
    )
    return array(*(expr(f"array({row_expr})") for row_expr in row_exprs))


def _has_full_rank(features_df: DataFrame) -> bool:
    """Check for full column rank. Rows are scaled to unit norm, which preserves rank and stops any row dominating."""
    squared_norm = " + ".join(f"{name} * {name}" for name in features_df.columns)
    return (
        invert(
            np.array(
                features_df.agg(
                    _weighted_cross_products(
                        features_df.columns, f"1 / ({squared_norm})"
                    )
                ).first()[0]
            )
        )
        is not None
    )


def _try_step(
    features_df: DataFrame, weights: np.ndarray, step: np.ndarray
) -> _StepResult:
    features = [col(name) for name in features_df.columns]

    def dot_product(terms: Sequence[Column], coefficients: np.ndarray) -> Column:
        return sum(
            term * coefficient
            for term, coefficient in zip(terms, coefficients.tolist())
        )

    margin = col("margin")
    margin_delta = col("gain")
    scored = features_df.withColumns(
        {
            "margin": dot_product(features, weights + step),
            "gain": dot_product(features, step),
        }
    )
    scored = scored.withColumns(
        {"miss": 1 / (1 + exp(margin)), "hit": 1 / (1 + exp(-margin))}
    )
    margin_delta_bound = dot_product(
        [1 + F.abs(feature) for feature in features], np.abs(step)
    )
    *metrics, gradient, information = scored.agg(
        F.sum(log_loss(margin)),
        F.min(margin),
        coalesce(F.min(try_divide(margin_delta, margin_delta_bound)), lit(-1.0)),
        F.max(F.abs(margin_delta) / (1 + F.abs(margin))),
        array(*(F.sum(col("miss") * feature) for feature in features)),
        _weighted_cross_products(features_df.columns, "miss * hit"),
    ).first()
    return _StepResult(*metrics, np.array(gradient), np.array(information))
