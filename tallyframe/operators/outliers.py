"""Outlier detection using IQR fences and z-scores. Missing values are never outliers.

Global statistics are computed first and embedded in the row-level plan as literals, so flagging needs no join and
also supports streaming. The input is scanned more than once and should be read from storage or materialized.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, when

from tallyframe.functions import aggregates
from tallyframe.functions.columns import (
    clip,
    double,
    null_to_false,
    map_lookup,
    as_double,
)
from tallyframe.operators.gaps import filter_complete_rows
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.quantiles import (
    OUTER_QUARTILES,
    QUARTILES,
    Quantiles,
    find_quantile_neighbours,
    column_quantiles,
    group_quantiles,
)
from tallyframe.operators.reshape import melt_measures
from tallyframe.operators.summary import aggregate_by_measure
from tallyframe.runtime import materialize

IQR_MULTIPLIER = 1.5
Z_SCORE_THRESHOLD = 3.0


@dataclass(frozen=True)
class Fences:
    """Lower and upper outlier bounds for a measure; both are None if it has no values."""

    lower: float | None
    upper: float | None

    @classmethod
    def around(
        cls, q1: float | None, q3: float | None, multiplier: float = IQR_MULTIPLIER
    ) -> "Fences":
        """Create fences ``multiplier`` interquartile ranges below ``q1`` and above ``q3``."""
        if q1 is None or q3 is None or math.isnan(q3 - q1):
            return cls(None, None)
        return cls(q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))

    def exclude(self, value: Column) -> Column:
        """Return whether a value is strictly outside the fences. The result is never null."""
        return null_to_false(
            (value < double(self.lower)) | (value > double(self.upper))
        )

    def cap(self, value: Column) -> Column:
        """Clip a value to the fences."""
        return clip(value, double(self.lower), double(self.upper))


def fences_from_quartiles(
    quartiles: Quantiles, multiplier: float = IQR_MULTIPLIER
) -> dict[str, Fences]:
    """Build the fences for each measure from precomputed quartiles."""
    return {
        measure: Fences.around(stats["q1"], stats["q3"], multiplier)
        for measure, stats in quartiles.items()
    }


def find_fences(
    df: DataFrame, measures: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> dict[str, Fences]:
    """Compute the fences for each measure from its exact quartiles."""
    return fences_from_quartiles(
        column_quantiles(df, measures, OUTER_QUARTILES), multiplier
    )


def fences_by_measure(fences: Mapping[str, Fences]) -> tuple[Column, Column]:
    """Return expressions that look up the lower and upper fence by the ``measure`` column."""
    lower = map_lookup(
        col("measure"), {measure: bounds.lower for measure, bounds in fences.items()}
    )
    upper = map_lookup(
        col("measure"), {measure: bounds.upper for measure, bounds in fences.items()}
    )
    return lower.cast("double"), upper.cast("double")


def with_capped_columns(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Add ``<measure>_capped`` for each measure, leaving the original columns unchanged."""
    return df.withColumns(
        {
            f"{measure}_capped": bounds.cap(as_double(measure))
            for measure, bounds in fences.items()
        }
    )


def cap_with_quartiles(
    df: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, Quantiles]:
    """Return ``df`` with capped columns added, plus the exact quartiles of the original and capped measures.

    Capping preserves sort order, so one quantile search yields both sets of quartiles.
    """
    quartiles, fences = {}, {}
    for measure, neighbours in find_quantile_neighbours(
        df, measures, QUARTILES
    ).items():
        quartiles[measure] = {name: pair.quantile for name, pair in neighbours.items()}
        fences[measure] = bounds = Fences.around(
            neighbours["q1"].quantile, neighbours["q3"].quantile
        )
        capped = {
            name: pair.clipped(bounds.lower, bounds.upper).quantile
            for name, pair in neighbours.items()
        }
        quartiles[f"{measure}_capped"] = capped
    return with_capped_columns(df, fences), quartiles


def summarise_capping(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Return each measure's fences, capped value count, and mean and standard deviation before and after capping."""
    value = col("value")
    lower, upper = fences_by_measure(fences)
    capped = clip(value, lower, upper)
    agg_exprs = [
        count(value).alias("n"),
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        count_if(capped != value).alias("capped_count"),
        aggregates.mean(value).alias("mean_before"),
        aggregates.deviation(value).alias("std_before"),
        aggregates.mean(capped).alias("mean_after"),
        aggregates.deviation(capped).alias("std_after"),
    ]
    return aggregate_by_measure(df, list(fences), agg_exprs)


def find_fence_outliers(
    df: DataFrame, fences: Mapping[str, Fences], keep: Sequence[str]
) -> DataFrame:
    """Return (``keep``..., measure, value, side, fence) for every value outside its fences. Supports streaming."""
    lower, upper = fences_by_measure(fences)
    is_low = col("value") < lower
    is_high = col("value") > upper
    outliers_df = melt_measures(df, list(fences), keep).filter(is_low | is_high)
    return outliers_df.withColumns(
        {
            "side": when(is_low, "low").otherwise("high"),
            "fence": when(is_low, lower).otherwise(upper),
        }
    )


def find_group_outliers(
    df: DataFrame,
    measure: str,
    by: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return rows more than ``tolerance`` outside their group's fences, with the group's ``q1`` and ``q3`` added.

    In small groups a value often equals a fence; the tolerance prevents false positives from floating-point error.
    """
    complete_df = filter_complete_rows(df, [*by, measure])
    quartiles_df = materialize(
        group_quantiles(melt_measures(complete_df, [measure], by), by, OUTER_QUARTILES)
    )
    value = as_double(measure)
    q1 = col("q1")
    q3 = col("q3")
    margin = multiplier * (q3 - q1)
    fence_distance = greatest((q1 - margin) - value, value - (q3 + margin))
    return join_lookup(complete_df, quartiles_df, by, "inner").filter(
        fence_distance > tolerance
    )


def z_score(df: DataFrame, measure: str) -> Column:
    """Return a measure's z-score over ``df``, using the sample standard deviation; null if the measure is constant."""
    value = as_double(measure)
    mean, std = df.agg(aggregates.mean(value), aggregates.deviation(value)).first()
    return (value - mean) / std if std and math.isfinite(std) else double(None)


def find_z_score_outliers(
    df: DataFrame, measure: str, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return rows whose absolute z-score strictly exceeds ``threshold``, with the signed score added as ``z``."""
    return df.withColumn("z", z_score(df, measure)).filter(F.abs("z") > threshold)
