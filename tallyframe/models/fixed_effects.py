"""Two-way (unit and period) fixed effects regression for a binary treatment in panel data.

There are many units, so their fixed effects are absorbed by demeaning within each unit. This leaves a small linear
system with one equation per period. A second pass aggregates residuals by unit for cluster-robust standard errors.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    count,
    explode,
    struct,
    zeroifnull,
)

from tallyframe.functions.columns import column, as_double
from tallyframe.functions.hashing import row_hash
from tallyframe.operators.gaps import filter_complete_rows
from tallyframe.runtime import create_local_df, materialize, register_module_by_value

register_module_by_value(__name__)

# The linear system for the period effects is solved in memory, so panels with more periods are rejected.
MAX_PERIODS = 1000
_MAX_CELLS_PER_BATCH = 1 << 16
# When the effect is identified, the residualised treatment has a sum of squares of at least about 1 / periods.
_VARIATION_TOLERANCE = 1e-7


def fit_two_way_fixed_effects(
    df: DataFrame,
    outcome_cols: Sequence[str],
    treatment_col: str,
    unit_col: str,
    period_cols: Sequence[str],
) -> DataFrame:
    """Return OLS estimates as (outcome, n, units, effect, std_error), with standard errors clustered by ``unit_col``.

    Each outcome uses the rows where it and all keys are present. Estimates are null if the treatment is collinear with
    the fixed effects. Rows are pre-aggregated by unit, period and treatment, so large units do not cause skew.
    """
    counts = array(*(count(as_double(name)).cast("double") for name in outcome_cols))
    sums = array(*(zeroifnull(F.sum(as_double(name))) for name in outcome_cols))
    period_key = row_hash(period_cols, seed=0).alias("period")
    treatment = column(treatment_col).cast("int").alias("flag")
    units = materialize(
        filter_complete_rows(df, [treatment_col, unit_col, *period_cols])
        .groupBy(column(unit_col).alias("unit"), period_key, treatment)
        .agg(concat(counts, sums).alias("figures"))
        .groupBy("unit")
        .agg(collect_list(struct("period", "flag", "figures")).alias("cells"))
        .select("cells")
    )
    periods = np.sort(
        [
            row[0]
            for row in units.select(explode("cells.period"))
            .distinct()
            .take(MAX_PERIODS + 1)
        ]
    )
    if len(periods) > MAX_PERIODS:
        raise ValueError(f"A panel may have at most {MAX_PERIODS} periods.")
    schema = "outcome string, n long, units long, effect double, std_error double"
    if not len(periods):
        return create_local_df(
            df.sparkSession, [(name, 0, 0, None, None) for name in outcome_cols], schema
        )

    products = _sum_over_units(units, partial(_centred_products, periods), len(periods))
    products = products.reshape(len(outcome_cols), len(periods) + 1, len(periods) + 2)
    trends = (
        np.linalg.pinv(products[:, :-1, :-2], rcond=1e-13, hermitian=True)
        @ products[:, :-1, -2:]
    )
    variation, covariation = (
        products[:, -1, -2:] - np.einsum("op,opv->ov", products[:, -1, :-2], trends)
    ).T
    effects = covariation / np.maximum(variation, _VARIATION_TOLERANCE)
    totals = _sum_over_units(
        units, partial(_residual_sums, periods, trends, effects), len(periods)
    ).reshape(-1, len(outcome_cols))

    def build_result_row(
        name: str,
        effect: float,
        n: float,
        num_units: float,
        treatment_sum_sq: float,
        score_sum_sq: float,
    ) -> tuple:
        is_defined = treatment_sum_sq > _VARIATION_TOLERANCE and np.isfinite(effect)
        return (
            name,
            int(n),
            int(num_units),
            *(
                (effect, score_sum_sq**0.5 / treatment_sum_sq)
                if is_defined
                else (None, None)
            ),
        )

    return create_local_df(
        df.sparkSession, map(build_result_row, outcome_cols, effects, *totals), schema
    )


def _sum_over_units(
    units: DataFrame,
    compute_stats: Callable[[pa.ListArray], np.ndarray],
    num_periods: int,
) -> np.ndarray:
    """Sum the output of ``compute_stats`` element-wise over all units and return it as a flat array."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _MAX_CELLS_PER_BATCH // num_periods
        total = sum(
            compute_stats(batch["cells"][i : i + chunk_size])
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )
        yield pa.record_batch(
            {"place": np.arange(np.size(total)), "value": np.ravel(total).astype(float)}
        )

    sums = (
        units.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
    )
    return sums.toArrow().sort_by("place")["value"].to_numpy()


def _build_cell_arrays(periods: np.ndarray, units: pa.ListArray) -> np.ndarray:
    """Convert cells to dense arrays of row counts and sums, each indexed by (outcome, unit, period, treatment)."""
    cells = units.flatten()
    cell_stats = cells.field("figures").flatten().to_numpy().reshape(len(cells), 2, -1)
    unit_indices = np.repeat(np.arange(len(units)), units.value_lengths().to_numpy())
    dense_stats = np.zeros((*cell_stats.shape[1:], len(units), len(periods), 2))
    period_indices = np.searchsorted(periods, cells.field("period").to_numpy())
    dense_stats[:, :, unit_indices, period_indices, cells.field("flag").to_numpy()] = (
        cell_stats.transpose(1, 2, 0)
    )
    return dense_stats


def _centred_products(periods: np.ndarray, units: pa.ListArray) -> np.ndarray:
    """Compute X'X and X'y for each outcome, demeaned within units, where X holds the period dummies and treatment."""
    counts, sums = _build_cell_arrays(periods, units)
    x_sums, xy_sums = (
        np.dstack([stats.sum(3), stats[..., 1].sum(2)]) for stats in (counts, sums)
    )
    raw_products = np.zeros((len(counts), len(periods) + 1, len(periods) + 2))
    diagonal = np.arange(len(periods) + 1)
    raw_products[:, :-1, -2] = raw_products[:, -1, :-2] = counts[..., 1].sum(1)
    raw_products[:, diagonal, diagonal], raw_products[:, :, -1] = x_sums.sum(
        1
    ), xy_sums.sum(1)
    x_means = x_sums / np.maximum(counts.sum((2, 3)), 1)[..., None]
    return raw_products - x_means.swapaxes(1, 2) @ np.concatenate(
        [x_sums, sums.sum((2, 3))[..., None]], axis=2
    )


def _residual_sums(
    periods: np.ndarray, trends: np.ndarray, effects: np.ndarray, units: pa.ListArray
) -> np.ndarray:
    """Return per-outcome row counts, unit counts, and sums of squared treatment residuals and squared unit scores."""
    counts, sums = _build_cell_arrays(periods, units)
    unit_sizes = counts.sum((2, 3), keepdims=True)

    def unit_mean(cell_sums: np.ndarray) -> np.ndarray:
        return cell_sums.sum((2, 3), keepdims=True) / np.maximum(unit_sizes, 1)

    treatment_residuals = np.arange(2) - trends[:, None, :, :1]
    treatment_residuals = treatment_residuals - unit_mean(counts * treatment_residuals)
    residuals = sums - counts * trends[:, None, :, 1:]
    residuals -= counts * (
        unit_mean(residuals) + effects[:, None, None, None] * treatment_residuals
    )
    scores = (treatment_residuals * residuals).sum((2, 3), keepdims=True)
    return np.array(
        [
            stat.sum((1, 2, 3))
            for stat in (
                unit_sizes,
                unit_sizes > 0,
                counts * treatment_residuals**2,
                scores**2,
            )
        ]
    )
