"""Row numbering, ranking and top-N selection. Spark rows are unordered, so the sort order is always explicit."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from tallyframe.functions.columns import column, quoted
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.reshape import melt_measures, rename_conflicting_column
from tallyframe.runtime import is_small_table, materialize

# Sorting this many values takes about 200 MB of memory per task.
VALUES_PER_RANGE = 1_000_000


def global_row_number(*order_by: Column | str) -> Column:
    """Number rows from 1 in a single partition. Use only for results of bounded size, such as one row per column."""
    return row_number().over(Window.orderBy(*order_by))


def with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the column ``name`` with the running total of ``amount`` within each group, sorted by ``order_by``.

    A table too large for one task is range-partitioned. Each partition computes a local running total and offsets it
    by the group's total over the preceding partitions.
    """
    df = materialize(df)
    group_cols = [quoted(key) for key in within]

    def build_running_sum(*keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(amount).over(window)

    if is_small_table(df):
        return df.withColumn(name, build_running_sum(*group_cols))

    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals = partitioned.groupBy(*group_cols, "_range").agg(
        F.sum(amount).alias("_total")
    )
    offset = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("_total")
    offsets = materialize(totals.select(*group_cols, "_range", offset.alias("_before")))
    # Hash partitioning on so few range IDs would put several ranges in some partitions and leave others empty.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_offsets = join_lookup(
        partitioned, offsets, [*within, "_range"], "inner"
    ).repartitionById(num_partitions, "_range")
    local_totals = with_offsets.withColumn(
        name, build_running_sum(*group_cols, "_range")
    )
    return local_totals.withColumn(name, col("_before") + column(name)).drop(
        "_range", "_before"
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group sorted by ``order_by``. Scales to large tables."""
    numbered = with_running_total(df, "position", lit(1), order_by, within)
    return numbered.withColumn("position", col("position").cast("int"))


def mid_ranks(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace each measure with its 1-based rank, assigning the average rank to ties.

    Values are range-partitioned with the row ID as a tiebreaker, so a frequent value spans multiple partitions. Only
    a partition's minimum and maximum can have ties in other partitions; the rest are ranked locally. Nulls have no
    rank. The number of partitions grows with the table, so memory per task stays bounded.
    """
    indexed = materialize(
        df.select(monotonically_increasing_id().alias("_row"), *map(quoted, measures))
    )
    min_partitions = math.ceil(indexed.count() * len(measures) / VALUES_PER_RANGE)
    num_partitions = max(
        min_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    values = melt_measures(indexed, measures, keep=["_row"]).repartitionByRange(
        num_partitions, "measure", "value", "_row"
    )
    partitioned = materialize(values.withColumn("_range", spark_partition_id()))

    value = col("value")
    range_window = Window.partitionBy("_range", "measure").orderBy(
        value.asc_nulls_last()
    )
    local_rank = (
        col("before")
        + (rank().over(range_window) + F.count("*").over(range_window)) / 2
    )
    boundary_rank = when(value == col("low"), col("low_rank")).when(
        value == col("high"), col("high_rank")
    )
    # The broadcast table has one row per range, plus one for each measure that starts partway through a range.
    ranked = (
        partitioned.repartitionById(num_partitions, "_range")
        .join(
            broadcast(_summarise_range_bounds(partitioned)),
            ["_range", "measure"],
            "left",
        )
        .withColumn("rank", boundary_rank.when(value.isNotNull(), local_rank))
    )
    pivot_aggs = [
        F.max(when(col("measure") == name, col("rank"))).alias(name)
        for name in measures
    ]
    # A range rarely holds two values from the same row, so map-side aggregation would only waste memory.
    return (
        ranked.repartition(num_partitions, "_row")
        .groupBy("_row")
        .agg(*pivot_aggs)
        .drop("_row")
    )


def _summarise_range_bounds(partitioned: DataFrame) -> DataFrame:
    """Return the min, max, their ranks and the count of preceding values (``before``) for each range and measure."""
    keys = ["_range", "measure"]
    value = col("value")
    bounds = partitioned.groupBy(*keys).agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    bound_counts = [
        count_if(value == col(bound)).alias(f"at_{bound}") for bound in ("low", "high")
    ]
    offset = F.sum("size").over(Window.partitionBy("measure").orderBy("_range")) - col(
        "size"
    )
    stack_args = "low, before, at_low, high, before + size - at_high, at_high"
    tie_window = Window.partitionBy("measure", "value")
    return (
        partitioned.join(broadcast(bounds), keys)
        .groupBy(*keys, "low", "high")
        .agg(F.count(value).alias("size"), *bound_counts)
        .withColumn("before", offset)
        .selectExpr("*", f"stack(2, {stack_args}) AS (value, below, equal)")
        .withColumn(
            "rank",
            (
                F.min("below").over(tie_window)
                + 1
                + F.max(expr("below + equal")).over(tie_window)
            )
            / 2,
        )
        .groupBy(*keys, "before", "low", "high")
        .agg(F.min("rank").alias("low_rank"), F.max("rank").alias("high_rank"))
    )


def first_rows(df: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows with their ``position``, sorted by all columns in schema order, nulls first.

    Only the first column is scanned to find a cutoff, which lets the full-row scan skip most files.
    """
    df = rename_conflicting_column(df, "position")
    order_by = [quoted(name) for name in df.columns]
    first_col = column(df.columns[0])
    cutoff = (
        df.select(first_col)
        .orderBy(first_col)
        .limit(count)
        .agg(F.max(first_col))
        .first()[0]
    )
    top_rows = (
        df.filter(first_col.isNull() | (first_col <= lit(cutoff)))
        .orderBy(*order_by)
        .limit(count)
    )
    return top_rows.select(global_row_number(*order_by).alias("position"), "*")
