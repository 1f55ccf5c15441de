"""Convergence checks for iterative fits, which raise an error rather than return an unconverged model."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

MAX_ITERATIONS = 1000


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not converge within the iteration limit."""


def fit_until_converged(estimator: Estimator, train: DataFrame) -> Model:
    """Fit an MLlib estimator, raising ``ConvergenceError`` at the iteration limit, where MLlib would stop silently."""
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(train)
    summary = model.summary
    if (
        summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
    ) >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"{type(estimator).__name__} did not settle within {MAX_ITERATIONS} iterations."
        )
    return model
