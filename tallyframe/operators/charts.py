"""Compute data for histograms, box plots, jittered scatter plots and pair plots. Rendering is left to the caller."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tallyframe.functions.columns import map_lookup, as_double, quoted
from tallyframe.functions.hashing import uniform
from tallyframe.operators.outliers import (
    find_fence_outliers,
    fences_by_measure,
    fences_from_quartiles,
)
from tallyframe.operators.quantiles import Quantiles
from tallyframe.operators.reshape import melt_measures, union_by_name
from tallyframe.operators.summary import aggregate_by_measure, quartiles_by_measure
from tallyframe.runtime import create_local_df


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Return (measure, bin, lower_edge, upper_edge, row_count) for equal-width bins over each measure's range.

    Each bin includes its lower edge, and the last bin also includes its upper edge. Empty bins are returned. Only
    finite values are counted. ``df`` is scanned twice: once for the ranges and once for the counts.
    """
    if min(bins.values()) < 1:
        raise ValueError(f"Expected at least one bin per measure, got {dict(bins)}.")
    measure, value = col("measure"), col("value")
    values = melt_measures(df, list(bins)).filter(F.abs(value) < math.inf)
    ranges = {
        name: bounds
        for name, *bounds in values.groupBy(measure)
        .agg(F.min(value), F.max(value))
        .collect()
    }
    bin_edges = {
        name: _bin_edges(*ranges.get(name, (0.0, 1.0)), num_bins)
        for name, num_bins in bins.items()
    }

    start = map_lookup(measure, {name: edges[0] for name, edges in bin_edges.items()})
    width = map_lookup(
        measure,
        {
            name: (edges[-1] - edges[0]) / bins[name]
            for name, edges in bin_edges.items()
        },
    )
    with_params = values.withColumns(
        {"start": start, "width": width, "n": map_lookup(measure, bins)}
    )
    binned = with_params.select(
        measure,
        value,
        _bin_index(value, col("start"), col("width"), col("n")).alias("bin"),
    )

    bin_rows = [
        (name, i, edges[i], edges[i + 1])
        for name, edges in bin_edges.items()
        for i in range(bins[name])
    ]
    all_bins = create_local_df(
        df.sparkSession,
        bin_rows,
        "measure string, bin int, lower_edge double, upper_edge double",
    )
    edge_aggs = [F.max(edge).alias(edge) for edge in ("lower_edge", "upper_edge")]
    return (
        union_by_name(binned, all_bins)
        .groupBy(measure, "bin")
        .agg(*edge_aggs, count(value).alias("row_count"))
    )


def _bin_edges(low: float, high: float, num_bins: int) -> list[float]:
    if low == high:
        low, high = low - 0.5, high + 0.5
    return [low + i * ((high - low) / num_bins) for i in range(num_bins)] + [high]


def _bin_index(value: Column, start: Column, width: Column, num_bins: Column) -> Column:
    """Compute the bin index, correcting off-by-one errors from floating-point rounding at the bin edges."""
    estimate = floor(try_divide(value - start, width))
    correction = (
        when(value < start + estimate * width, -1)
        .when(value >= start + (estimate + 1) * width, 1)
        .otherwise(0)
    )
    return least(estimate + correction, num_bins - 1).cast("int")


def box_plots(df: DataFrame, quantiles: Quantiles) -> DataFrame:
    """Return (measure, n, q1, median, q3, whisker_low, whisker_high, below_count, above_count).

    ``quantiles`` holds the quartiles of the measures to plot. A whisker ends at the most extreme value inside the
    fences, but never inside the box.
    """
    value = col("value")
    quartiles = quartiles_by_measure(quantiles)
    lower, upper = fences_by_measure(fences_from_quartiles(quantiles))
    agg_exprs = [
        count(value).alias("n"),
        *(quartile.alias(name) for name, quartile in quartiles.items()),
        least(F.min(when(value >= lower, value)), quartiles["q1"]).alias("whisker_low"),
        greatest(F.max(when(value <= upper, value)), quartiles["q3"]).alias(
            "whisker_high"
        ),
        count_if(value < lower).alias("below_count"),
        count_if(value > upper).alias("above_count"),
    ]
    return aggregate_by_measure(df, list(quantiles), agg_exprs)


def box_fliers(df: DataFrame, quantiles: Quantiles) -> DataFrame:
    """Return (measure, value, side, row_count) for the outliers beyond the box plot whiskers."""
    outliers = find_fence_outliers(df, fences_from_quartiles(quantiles), keep=[])
    return outliers.groupBy("measure", "value", "side").agg(
        count("*").alias("row_count")
    )


def jitter(
    value: Column, key_cols: Sequence[str], max_offset: float, seed: int
) -> Column:
    """Add deterministic uniform noise within +/- ``max_offset`` to reduce overplotting."""
    return value + (2 * uniform(key_cols, seed) - 1) * max_offset


def pair_plot(
    sample: DataFrame, measures: Sequence[str], hue: str, bins: int = 20
) -> DataFrame:
    """Return (grid_row, grid_col, item, x, y, ``hue``) for a sample with row numbers in ``item``.

    Off the diagonal, each sampled row is a point with x from the grid column's measure and y from the grid row's.
    On the diagonal, each item is a histogram bin with its lower edge in x and its count in y.
    """
    grid_cells = [
        struct(
            lit(i).alias("grid_row"),
            lit(j).alias("grid_col"),
            as_double(x).alias("x"),
            as_double(y).alias("y"),
        )
        for i, y in enumerate(measures)
        for j, x in enumerate(measures)
        if i != j
    ]
    points = sample.select("item", quoted(hue), inline(array(*grid_cells)))
    measure_index = map_lookup(
        col("measure"), {name: i for i, name in enumerate(measures)}
    )
    bars = histograms(sample, dict.fromkeys(measures, bins)).select(
        measure_index.alias("grid_row"),
        measure_index.alias("grid_col"),
        col("bin").alias("item"),
        col("lower_edge").alias("x"),
        col("row_count").cast("double").alias("y"),
    )
    return union_by_name(points, bars).select(
        "grid_row", "grid_col", "item", "x", "y", quoted(hue)
    )
