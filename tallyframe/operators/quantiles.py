"""Compute exact quantiles without sorting a group or buffering its values in a single task.

Spark's ``percentile`` holds every distinct value of a group in one buffer. This module refines a histogram instead:

1. Count the values in order-preserving buckets. Cumulative counts identify the buckets containing the target ranks.
   Such a bucket is a *bracket*: ``_size`` values from ``_low`` to ``_high``, preceded by ``_below`` of the group's
   ``_n`` values.
2. A bracket with equal bounds is resolved. Any other is split into finer buckets and counted again.

Scores and counts resolve in one pass, monetary amounts in two and arbitrary doubles in at most four. Every pass uses
map-side aggregation, and window functions process one row per bucket regardless of group size.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    get,
    lit,
    nanvl,
    posexplode,
    when,
)

from tallyframe.functions.columns import as_double_array, quoted
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.reshape import union_by_name
from tallyframe.runtime import create_local_df, materialize

Quantiles = dict[str, dict[str, float | None]]

MEDIAN = {"median": 0.5}
OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_DOUBLES_PER_COARSE_BUCKET = 2.0**41
_FINE_BUCKETS = 2**16


class Neighbours(NamedTuple):
    """The sorted values on either side of a quantile's position, and the interpolation weight between them."""

    lower: float | None = None
    upper: float | None = None
    weight: float = 0.0

    @property
    def quantile(self) -> float | None:
        """Interpolate between the two values; None if there are no values."""
        return (
            self.lower
            if self.lower == self.upper
            else self.lower + (self.upper - self.lower) * self.weight
        )

    def clipped(self, min_val: float | None, max_val: float | None) -> "Neighbours":
        """Return the neighbours clipped to the given bounds. Clipping preserves sort order, so they remain valid."""
        if None in (self.lower, min_val, max_val):
            return self
        return Neighbours(
            *(min(max(value, min_val), max_val) for value in (self.lower, self.upper)),
            self.weight,
        )


def column_quantiles(
    df: DataFrame, measures: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> Quantiles:
    """Return ``{measure: {name: quantile}}`` over all rows; None where a measure has no values.

    Quantiles are interpolated linearly at the zero-based position (n - 1) * p. Each pass scans ``df`` once, so it
    should be read from storage or materialized.
    """
    neighbours = find_quantile_neighbours(df, measures, quantiles)
    return {
        measure: {name: pair.quantile for name, pair in pairs.items()}
        for measure, pairs in neighbours.items()
    }


def find_quantile_neighbours(
    df: DataFrame, measures: Sequence[str], quantiles: Mapping[str, float]
) -> dict[str, dict[str, Neighbours]]:
    """Find the values adjacent to each quantile. Each pass collects at most two brackets per measure and quantile."""
    fractions = _validate_fractions(quantiles.values())
    brackets_df = _find_initial_brackets(
        _melt_indexed_values(df, measures, range(len(measures))), ["place"], fractions
    )
    resolved = defaultdict(list)
    while True:
        unresolved = []
        for bracket in brackets_df.collect():
            (
                resolved[bracket["place"]]
                if bracket["_low"] == bracket["_high"]
                else unresolved
            ).append(bracket)
        if not unresolved:
            break
        values_df = _melt_indexed_values(
            df, measures, sorted({bracket["place"] for bracket in unresolved})
        )
        joined_df = values_df.join(
            broadcast(create_local_df(df.sparkSession, unresolved, brackets_df.schema)),
            "place",
        )
        brackets_df = _refine_brackets(joined_df, ["place"], fractions)
    return {
        measure: {
            name: _extract_neighbours(resolved[index], p)
            for name, p in quantiles.items()
        }
        for index, measure in enumerate(measures)
    }


def group_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return the named quantiles of the double column ``value`` for each group with a non-null value.

    Nothing is collected to the driver, so this scales to any number and size of groups. Null keys form their own group.
    """
    fractions = _validate_fractions(quantiles.values())
    group_cols = [quoted(key) for key in keys]
    df = df.select(*group_cols, "value").filter(col("value").isNotNull())
    is_resolved = col("_low") == col("_high")
    bracket_dfs = [materialize(_find_initial_brackets(df, group_cols, fractions))]
    while not (unresolved_df := bracket_dfs[-1].filter(~is_resolved)).isEmpty():
        joined_df = join_lookup(df, unresolved_df, keys, "inner")
        bracket_dfs.append(
            materialize(_refine_brackets(joined_df, group_cols, fractions))
        )
    resolved_df = union_by_name(*bracket_dfs).filter(is_resolved)
    return resolved_df.groupBy(*group_cols).agg(
        *(_interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )


def _validate_fractions(fractions: Iterable[float]) -> list[float]:
    fractions = [float(p) for p in fractions]
    if not fractions or not all(0 <= p <= 1 for p in fractions):
        raise ValueError(
            f"Expected one or more quantiles from 0 to 1, got {fractions}."
        )
    return fractions


def _melt_indexed_values(
    df: DataFrame, measures: Sequence[str], indices: Sequence[int]
) -> DataFrame:
    """Unpivot the measures at ``indices`` to (place, value), dropping missing values. No other columns are read."""
    values_df = df.select(
        posexplode(as_double_array([measures[index] for index in indices])).alias(
            "i", "value"
        )
    )
    return values_df.filter("value IS NOT NULL").select(
        get(lit(list(indices)), "i").alias("place"), "value"
    )


def _coarse_bucket(value: Column) -> Column:
    """Round to a few significant bits (Veltkamp splitting), which preserves order without needing the value range.

    This yields 2,048 buckets for each power of two that the values span. Scaling down first avoids overflow.
    Infinities get their own buckets, so every unresolved bracket has finite bounds.
    """
    scaled = value / (2 * _DOUBLES_PER_COARSE_BUCKET)
    product = scaled * (_DOUBLES_PER_COARSE_BUCKET + 1)
    return nanvl(product - (product - scaled), value)


def _count_buckets(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    return df.groupBy(*keys, bucket.alias("_bucket")).agg(
        count("*").alias("_size"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    )


def _count_preceding_values(keys: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_size").over(window) - col("_size")


def _find_initial_brackets(
    df: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    buckets_df = _count_buckets(df, keys, _coarse_bucket(col("value")))
    ranked_df = buckets_df.withColumns(
        {
            "_below": _count_preceding_values(keys),
            "_n": F.sum("_size").over(Window.partitionBy(*keys)),
        }
    )
    return _filter_quantile_buckets(ranked_df, keys, fractions)


def _refine_brackets(
    joined_df: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Split small brackets by value and large ones into equal-width buckets. Three splits isolate any double."""
    value = col("value")
    low = col("_low")
    high = col("_high")
    parent_keys = [*keys, "_n", "_below"]
    equal_width_bucket = floor((value - low) / (high - low) * _FINE_BUCKETS)
    bucket = when(col("_size") <= _FINE_BUCKETS, value).otherwise(equal_width_bucket)
    buckets_df = _count_buckets(
        joined_df.filter(value.between(low, high)), parent_keys, bucket
    )
    ranked_df = buckets_df.withColumn(
        "_below", col("_below") + _count_preceding_values(parent_keys)
    )
    return _filter_quantile_buckets(ranked_df, keys, fractions)


def _filter_quantile_buckets(
    buckets_df: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Keep the buckets containing the floor or ceiling rank of any quantile's position."""
    predicates = [
        f"((_n - 1) * {p!r}D > _below - 1 AND (_n - 1) * {p!r}D < _below + _size)"
        for p in fractions
    ]
    return buckets_df.filter(" OR ".join(predicates)).select(
        *keys, "_n", "_below", "_size", "_low", "_high"
    )


def _interpolate_quantile(p: float) -> Column:
    """Return an aggregate expression that interpolates one quantile from a group's resolved brackets."""
    position = (col("_n") - 1) * p
    lower = F.max(when(col("_below") <= floor(position), col("_low")))
    upper = F.max(when(col("_below") <= ceil(position), col("_low")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def _extract_neighbours(brackets: Sequence[Row], p: float) -> Neighbours:
    """Extract one quantile's neighbours from the resolved brackets collected for a measure."""
    if not brackets:
        return Neighbours()
    position = (brackets[0]["_n"] - 1) * p
    lower = max(
        bracket["_low"]
        for bracket in brackets
        if bracket["_below"] <= math.floor(position)
    )
    upper = max(
        bracket["_low"]
        for bracket in brackets
        if bracket["_below"] <= math.ceil(position)
    )
    return Neighbours(lower, upper, position % 1)
