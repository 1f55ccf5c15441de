"""Counts, shares and rates per categorical level. Null levels are excluded, and strings must match exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    desc,
    first,
    grouping_id,
    lit,
    trim,
    try_divide,
)

from tallyframe.functions.columns import column, quoted
from tallyframe.operators.gaps import filter_complete_rows
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.ordering import with_position
from tallyframe.operators.reshape import melt_levels, union_by_name
from tallyframe.runtime import is_small_table, materialize


def value_counts(
    df: DataFrame, col_name: str, levels_from: DataFrame | None = None
) -> DataFrame:
    """Count the rows per value of a column. Values found only in ``levels_from`` are included with a count of 0."""
    values = df.select(quoted(col_name), lit(True).alias("_counted"))
    if levels_from is not None:
        values = union_by_name(values, levels_from.select(quoted(col_name)))
    return (
        filter_complete_rows(values, [col_name])
        .groupBy(quoted(col_name))
        .agg(count("_counted").alias("row_count"))
    )


def with_share(
    counts: DataFrame, count_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``share``: ``count_col`` divided by its group total, or by the grand total if ``within`` is empty."""
    counts = materialize(counts)
    group_cols = [quoted(name) for name in within]
    total = F.sum(column(count_col))
    if is_small_table(counts):
        with_total = counts.withColumn(
            "_total", total.over(Window.partitionBy(*group_cols))
        )
    elif within:
        with_total = join_lookup(
            counts,
            materialize(counts.groupBy(*group_cols).agg(total.alias("_total"))),
            within,
        )
    else:
        with_total = counts.withColumn("_total", counts.agg(total).scalar())
    return with_total.withColumn(
        "share", try_divide(column(count_col), col("_total"))
    ).drop("_total")


def _count_levels(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    return (
        melt_levels(df, categories)
        .groupBy("column_name", "level")
        .agg(count("*").alias("row_count"))
    )


def build_level_dictionary(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return (column_name, level, level_code, row_count), encoding each column's levels from 0 in code point order."""
    numbered = with_position(
        _count_levels(df, categories), ["level"], within=["column_name"]
    )
    return numbered.select(
        "column_name", "level", (col("position") - 1).alias("level_code"), "row_count"
    )


def find_spelling_variants(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return (column_name, level, row_count, usual_level, usual_count) for non-canonical spellings in each column.

    Levels are compared after trimming spaces (not tabs), using the case-insensitive Unicode collation, which also
    ignores normalisation forms and invisible control characters. The most frequent of the matching spellings is
    canonical, with ties broken by code point order.
    """
    spelling_window = Window.partitionBy(
        "column_name", collate(trim("level"), "UNICODE_CI")
    )
    by_frequency = spelling_window.orderBy(desc("row_count"), "level")
    canonical = {
        "usual_level": first("level").over(by_frequency),
        "usual_count": first("row_count").over(by_frequency),
    }
    return (
        _count_levels(df, categories)
        .withColumns(canonical)
        .filter(col("level") != col("usual_level"))
    )


def rate_aggregates(flag_col: str) -> list[Column]:
    """Return the aggregates ``row_count``, ``high_count`` (rows where the flag is true) and their ratio ``rate``."""
    row_count = count("*")
    high_count = count_if(column(flag_col))
    return [
        row_count.alias("row_count"),
        high_count.alias("high_count"),
        try_divide(high_count, row_count).alias("rate"),
    ]


def rate_by_group(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Return (``keys``..., row_count, high_count, rate) for each observed group. Supports streaming DataFrames."""
    return (
        filter_complete_rows(df, keys)
        .groupBy(*map(quoted, keys))
        .agg(*rate_aggregates(flag_col))
    )


def rate_by_level(df: DataFrame, categories: Sequence[str], flag_col: str) -> DataFrame:
    """Return (column_name, level, row_count, high_count, rate) for every level of ``categories`` in a single scan."""
    return rate_by_group(
        melt_levels(df, categories, keep=[flag_col]), ["column_name", "level"], flag_col
    )


def rate_cube(
    df: DataFrame, keys: Sequence[str], flag_col: str, measure: str
) -> DataFrame:
    """Return (summed_over, ``keys``..., row_count, rate, mean) for every subset of the keys.

    ``summed_over`` is the grouping ID, which distinguishes subtotals from null levels. It has one bit per key, with
    the first key as the most significant bit. Rows are pre-aggregated at the finest grain, so only the partial
    aggregates are replicated for each grouping set.
    """
    group_cols = [quoted(key) for key in keys]
    partials = df.groupBy(*group_cols).agg(
        count("*").alias("_rows"),
        count_if(column(flag_col)).alias("_high"),
        count(column(measure)).alias("_values"),
        F.sum(column(measure)).alias("_sum"),
    )
    cube = partials.cube(*group_cols).agg(
        grouping_id().cast("int").alias("summed_over"),
        F.sum("_rows").alias("row_count"),
        (F.sum("_high") / F.sum("_rows")).alias("rate"),
        try_divide(F.sum("_sum"), F.sum("_values")).alias("mean"),
    )
    return cube.select("summed_over", *group_cols, "row_count", "rate", "mean")
