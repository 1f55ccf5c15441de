"""Unpivot columns into rows, so that a single aggregation covers any number of columns in one scan."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, first, get, lit, posexplode, stack

from tallyframe.functions.columns import column, as_double_array, quoted


def melt_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to (``keep``..., measure, value). NaN is converted to null."""
    melted_df = df.select(
        *map(quoted, keep),
        posexplode(as_double_array(measures)).alias("_place", "value")
    )
    return melted_df.select(
        *map(quoted, keep), get(lit(list(measures)), "_place").alias("measure"), "value"
    )


def melt_levels(
    df: DataFrame, categories: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns to (``keep``..., column_name, level), dropping null levels."""
    stack_args = [
        arg for name in categories for arg in (lit(name), column(name).cast("string"))
    ]
    melted_df = df.select(
        *map(quoted, keep),
        stack(lit(len(categories)), *stack_args).alias("column_name", "level")
    )
    return melted_df.filter(col("level").isNotNull())


def as_matrix(
    cells: DataFrame, row: str, across: str, headings: Sequence, value: str
) -> DataFrame:
    """Pivot a long table on ``across``, with one row per ``row`` and one ``value`` column for each of ``headings``."""
    return (
        cells.groupBy(quoted(row))
        .pivot(quoted(across), list(headings))
        .agg(F.max(quoted(value)))
    )


def with_placeholder_rows(
    df: DataFrame, key: str, key_values: Sequence[str | int]
) -> DataFrame:
    """Append an otherwise null row per key value, so that grouping by ``key`` also includes keys with no data."""
    placeholders_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(key_values))).alias(key)
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)


def rename_conflicting_column(df: DataFrame, name: str) -> DataFrame:
    """Append underscores to any existing column called ``name`` to avoid a collision with a new column."""
    new_name = name
    existing_names = {col_name.lower() for col_name in df.columns}
    while new_name in existing_names:
        new_name += "_"
    return df.withColumnRenamed(name, new_name)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_tables(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames with at most one row each and disjoint column names into a single row."""
    union_df = union_by_name(*dfs)
    return union_df.agg(
        *(
            first(column(name), ignorenulls=True).alias(name)
            for name in union_df.columns
        )
    )
