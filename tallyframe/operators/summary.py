"""Descriptive statistics, with one row per measure or per group and measure. Missing values are skipped."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    stack,
    try_divide,
    when,
)

from tallyframe.functions import aggregates
from tallyframe.functions.columns import map_lookup, as_double, quoted
from tallyframe.operators.gaps import filter_complete_rows
from tallyframe.operators.joins import null_safe_join
from tallyframe.operators.quantiles import (
    QUARTILES,
    Quantiles,
    column_quantiles,
    group_quantiles,
)
from tallyframe.operators.reshape import melt_measures, with_placeholder_rows
from tallyframe.runtime import materialize

SUMMARY_STAT_COLUMNS = [
    "n",
    "mean",
    "std",
    "min_value",
    "q1",
    "median",
    "q3",
    "max_value",
]


def aggregate_by_measure(
    df: DataFrame,
    measures: Sequence[str],
    agg_exprs: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate aggregate expressions over the ``value`` column for every measure in one scan.

    Without ``by``, every measure gets a row even if ``df`` is empty. With ``by``, ``df`` may be a streaming DataFrame.
    """
    melted_df = melt_measures(df, measures, by)
    if not by:
        melted_df = with_placeholder_rows(melted_df, "measure", measures)
    return melted_df.groupBy(*map(quoted, by), "measure").agg(*agg_exprs)


def compute_summary_stats(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return (``by``..., measure, n, mean, std, min_value, max_value)."""
    return aggregate_by_measure(df, measures, aggregates.moments(col("value")), by)


def quartiles_by_measure(quartiles: Quantiles) -> dict[str, Column]:
    """Return expressions that look up ``q1``, ``median`` and ``q3`` by the ``measure`` column."""
    return {
        name: map_lookup(
            col("measure"), {measure: quartiles[measure][name] for measure in quartiles}
        ).cast("double")
        for name in QUARTILES
    }


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return (measure, n, mean, std, min_value, q1, median, q3, max_value, skewness) with exact quartiles."""
    value = col("value")
    quartiles = quartiles_by_measure(column_quantiles(df, measures, QUARTILES))
    stats_df = aggregate_by_measure(
        df,
        measures,
        [*aggregates.moments(value), aggregates.skewness(value).alias("skewness")],
    )
    return stats_df.withColumns(quartiles).select(
        "measure", *SUMMARY_STAT_COLUMNS, "skewness"
    )


def describe_groups(
    df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return summary statistics per group and measure, with exact quartiles. Rows with a null key are excluded."""
    complete_df = filter_complete_rows(df, by)
    keys = [*by, "measure"]
    quartiles_df = group_quantiles(
        melt_measures(complete_df, measures, by), keys, QUARTILES
    )
    return null_safe_join(
        compute_summary_stats(complete_df, measures, by), quartiles_df, keys, "left"
    ).select(*map(quoted, keys), *SUMMARY_STAT_COLUMNS)


def compare_ranges(df: DataFrame, measures: Sequence[str], kept: Column) -> DataFrame:
    """Return (measure, raw_min, raw_max, clean_min, clean_max): the range before and after filtering on ``kept``."""
    melted_df = with_placeholder_rows(
        melt_measures(df.withColumn("_kept", kept), measures, ["_kept"]),
        "measure",
        measures,
    )
    clean_value = when(col("_kept"), col("value"))
    return melted_df.groupBy("measure").agg(
        F.min("value").alias("raw_min"),
        F.max("value").alias("raw_max"),
        F.min(clean_value).alias("clean_min"),
        F.max(clean_value).alias("clean_max"),
    )


def compare_with_targets(
    df: DataFrame, targets: Mapping[str, str], by: Sequence[str]
) -> DataFrame:
    """Return (``by``..., measure, n, mean, target, share_above).

    ``targets`` maps each measure to its target column, which must be constant within a group.
    """
    stack_args = [
        arg
        for measure, target in targets.items()
        for arg in (lit(measure), as_double(measure), as_double(target))
    ]
    melted_df = df.select(
        *map(quoted, by),
        stack(lit(len(targets)), *stack_args).alias("measure", "value", "target")
    )
    return melted_df.groupBy(*map(quoted, by), "measure").agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        F.max("target").alias("target"),
        avg((col("value") > col("target")).cast("int")).alias("share_above"),
    )


def profile_groups(df: DataFrame, measures: Sequence[str], group: str) -> DataFrame:
    """Return (``group``, measure, mean, z), where z is the z-score of the mean among that measure's group means.

    Groups are weighted equally regardless of size. Rows with a null group are excluded.
    """
    mean = col("mean")
    group_mean = aggregates.mean(col("value")).alias("mean")
    means_df = materialize(
        aggregate_by_measure(
            filter_complete_rows(df, [group]), measures, [group_mean], [group]
        )
    )
    measure_stats_df = means_df.groupBy("measure").agg(
        aggregates.mean(mean).alias("_centre"),
        aggregates.deviation(mean).alias("_spread"),
    )
    z = try_divide(mean - col("_centre"), col("_spread"))
    return means_df.join(broadcast(measure_stats_df), "measure").select(
        quoted(group), "measure", mean, z.alias("z")
    )
