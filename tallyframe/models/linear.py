"""Ordinary least squares and PCA. Spark aggregates the rows into a small scatter matrix in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyframe.operators.comoments import pairwise_comoments
from tallyframe.operators.gaps import filter_finite_rows
from tallyframe.runtime import create_local_df

INTERCEPT = "intercept"

# A unit-diagonal matrix with an eigenvalue below this threshold is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ScatterStats:
    """The row count, means and centred cross-products of a set of measures."""

    n: int
    means: np.ndarray
    products: np.ndarray


def compute_scatter_stats(df: DataFrame, measures: Sequence[str]) -> ScatterStats:
    """Compute the row count, means and scatter matrix. Every row must have a finite value for every measure."""
    n = 0
    means = np.zeros(len(measures))
    products = np.zeros((len(measures), len(measures)))
    for pair in pairwise_comoments(df, measures).collect():
        n, means[pair.index_a] = pair.n, pair.mean_a
        if pair.squares_a and pair.squares_b:
            products[pair.index_a, pair.index_b] = products[
                pair.index_b, pair.index_a
            ] = pair.products
    return ScatterStats(n, means, products)


def _unit_diagonal_scales(matrix: np.ndarray) -> np.ndarray | None:
    """Return the element-wise divisors that scale a symmetric matrix to a unit diagonal, or None if there are none."""
    diagonal = np.diag(matrix)
    if not (np.isfinite(matrix).all() and (diagonal > 0).all()):
        return None
    return np.outer(np.sqrt(diagonal), np.sqrt(diagonal))


def invert(matrix: np.ndarray) -> np.ndarray | None:
    """Invert a cross-product matrix, or return None if it is singular. The singularity check is scale-invariant."""
    scales = _unit_diagonal_scales(matrix)
    if (
        scales is None
        or np.linalg.eigvalsh(matrix / scales)[0] < _SINGULARITY_TOLERANCE
    ):
        return None
    return np.linalg.inv(matrix / scales) / scales


def fit_least_squares(
    df: DataFrame, predictors: Sequence[str], target_col: str
) -> DataFrame:
    """Fit OLS with an intercept on the complete rows and return (term, coefficient, std_error, n, r_squared).

    Only term and n are populated if the solution is not unique or there are no residual degrees of freedom.
    """
    measures = [*predictors, target_col]
    scatter = compute_scatter_stats(filter_finite_rows(df, measures), measures)
    terms = [INTERCEPT, *predictors]
    schema = (
        "term string, coefficient double, std_error double, n long, r_squared double"
    )
    xtx_inv = invert(scatter.products[:-1, :-1]) if scatter.n > len(terms) else None
    if xtx_inv is None:
        return create_local_df(
            df.sparkSession,
            [(term, None, None, scatter.n, None) for term in terms],
            schema,
        )

    x_means = scatter.means[:-1]
    xty = scatter.products[:-1, -1]
    total_sum_sq = scatter.products[-1, -1]
    slopes = xtx_inv @ xty
    residual_sum_sq = max(total_sum_sq - slopes @ xty, 0.0)
    coefficients = [scatter.means[-1] - slopes @ x_means, *slopes]
    unscaled_variances = np.array(
        [1 / scatter.n + x_means @ xtx_inv @ x_means, *np.diag(xtx_inv)]
    )
    std_errors = np.sqrt(
        unscaled_variances * residual_sum_sq / (scatter.n - len(terms))
    )
    r_squared = 1 - residual_sum_sq / total_sum_sq if total_sum_sq else None
    rows = [
        (*estimate, scatter.n, r_squared)
        for estimate in zip(terms, coefficients, std_errors)
    ]
    return create_local_df(df.sparkSession, rows, schema)


def principal_components(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return (component, measure, loading, explained_share, n) from the correlation matrix of the complete rows.

    Components are numbered from 1 by descending explained variance, each signed so that its largest-magnitude loading
    is positive. The result is empty if any measure is constant.
    """
    scatter = compute_scatter_stats(filter_finite_rows(df, measures), measures)
    rows = []
    if (scales := _unit_diagonal_scales(scatter.products)) is not None:
        eigenvalues, eigenvectors = np.linalg.eigh(scatter.products / scales)
        for component, (eigenvalue, eigenvector) in enumerate(
            zip(eigenvalues[::-1], eigenvectors.T[::-1]), start=1
        ):
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            explained_share = max(eigenvalue, 0.0) / len(measures)
            rows += [
                (component, measure, loading, explained_share, scatter.n)
                for measure, loading in zip(measures, loadings)
            ]
    schema = (
        "component int, measure string, loading double, explained_share double, n long"
    )
    return create_local_df(df.sparkSession, rows, schema)
