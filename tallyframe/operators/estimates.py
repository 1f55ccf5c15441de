"""Single-pass estimates from mergeable sketches, for exploring tables too large to profile exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallyframe.functions.columns import as_double, quoted
from tallyframe.operators.gaps import filter_complete_rows, nan_to_null
from tallyframe.operators.outliers import fences_by_measure, fences_from_quartiles
from tallyframe.operators.quantiles import QUARTILES
from tallyframe.operators.reshape import union_by_name, with_placeholder_rows
from tallyframe.operators.summary import aggregate_by_measure, quartiles_by_measure

# A KLL sketch (Karnin, Lang and Liberty, 2016) of this size has a rank error below 0.04% of n with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14

# With a million tasks, this many buckets limit both merge stages to about a thousand sketches per task.
_MERGE_BUCKETS = 1024


def _group_by_merge_bucket(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and bucket for a two-stage merge, so no task has to read a sketch from every other task."""
    return df.withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS).groupBy(
        *keys, "_lane"
    )


def _sketch_columns(
    df: DataFrame, key: str, sketches: Mapping[str, Column]
) -> GroupedData:
    """Build one sketch struct per column and bucket in a single scan, grouped by the column name stored in ``key``."""
    buckets = _group_by_merge_bucket(df).agg(
        map_from_arrays(lit(list(sketches)), array(*sketches.values())).alias(
            "sketches"
        )
    )
    partials = buckets.select(explode("sketches").alias(key, "part")).select(
        key, "part.*"
    )
    return with_placeholder_rows(partials, key, list(sketches)).groupBy(key)


def estimate_quartiles(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return (measure, n, min_value, q1, median, q3, max_value). Only the quartiles are approximate."""
    sketch_sql = "struct(count({0}) AS n, min({0}) AS low, max({0}) AS high, kll_sketch_agg_double({0}, {1}) AS sketch)"
    sketches = {
        name: expr(sketch_sql.format(quoted(name), QUANTILE_SKETCH_SIZE))
        for name in measures
    }
    merged = _sketch_columns(
        df.select(*(as_double(name).alias(name) for name in measures)),
        "measure",
        sketches,
    ).agg(
        zeroifnull(F.sum("n")).alias("n"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quartiles = [
        when(col("n") > 0, kll_sketch_get_quantile_double("sketch", lit(p))).alias(name)
        for name, p in QUARTILES.items()
    ]
    return merged.select("measure", "n", "min_value", *quartiles, "max_value")


def count_outliers_with_estimated_fences(
    df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return (measure, n, q1, q3, lower_fence, upper_fence, flagged_count): exact counts against approximate fences."""
    estimates = {
        row["measure"]: row.asDict()
        for row in estimate_quartiles(df, measures).collect()
    }
    quartiles = quartiles_by_measure(estimates)
    lower, upper = fences_by_measure(fences_from_quartiles(estimates))
    agg_exprs = [
        count("value").alias("n"),
        quartiles["q1"].alias("q1"),
        quartiles["q3"].alias("q3"),
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        count_if((col("value") < lower) | (col("value") > upper)).alias(
            "flagged_count"
        ),
    ]
    return aggregate_by_measure(df, measures, agg_exprs)


def _to_sketch_input(name: str) -> Column:
    """Hash a column of any type to a long that the sketch accepts, preserving its name and nulls."""
    quoted_name = quoted(name)
    return expr(
        f"if({quoted_name} IS NULL, NULL, xxhash64({quoted_name})) AS {quoted_name}"
    )


def _distinct_sketch(name: str) -> Column:
    return expr(
        f"struct(count({quoted(name)}) AS n, hll_sketch_agg({quoted(name)}, {REGISTER_BITS}) AS sketch)"
    )


def _distinct_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate")


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return (column_name, non_null_count, distinct_estimate) for every column. The non-null count is exact."""
    hashes = nan_to_null(df).select(*map(_to_sketch_input, df.columns))
    by_column = _sketch_columns(
        hashes, "column_name", {name: _distinct_sketch(name) for name in df.columns}
    )
    return by_column.agg(
        zeroifnull(F.sum("n")).alias("non_null_count"), _distinct_estimate()
    )


def estimate_distinct_cube(
    df: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return (``keys``..., row_count, distinct_estimate) for every subset of the keys; a null key marks a total.

    Rows with a null key or value are excluded. Totals are unions of the finest-grained sketches, so the table is
    scanned once and a value in multiple groups is counted once. The grand total is returned even for empty input.
    """
    group_cols = [quoted(key) for key in keys]
    hashes = filter_complete_rows(df, [value_col, *keys]).select(
        *group_cols, _to_sketch_input(value_col)
    )
    partials = _group_by_merge_bucket(hashes, *group_cols).agg(
        _distinct_sketch(value_col).alias("part")
    )
    cube = (
        partials.select(*group_cols, "part.*")
        .cube(*group_cols)
        .agg(F.sum("n").alias("row_count"), _distinct_estimate())
    )
    with_total = union_by_name(
        cube, df.sparkSession.range(0, 1, 1, 1).select()
    ).groupBy(*group_cols)
    return with_total.agg(
        *(
            zeroifnull(F.max(name)).alias(name)
            for name in ("row_count", "distinct_estimate")
        )
    )
