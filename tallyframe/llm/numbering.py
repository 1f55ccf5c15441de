"""Distributed running totals and row numbers that avoid moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from tallyframe.runtime import materialize_to_parquet

_MIN_BUCKET_BITS = 10


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_offset(
    df: DataFrame,
    group_col: str,
    hash_col: str,
    tiebreakers: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add ``offset``, the exclusive running total of ``amount`` per group, ordered by ``hash_col`` and ``tiebreakers``.

    ``hash_col`` is a 64-bit hash, so its leading bits bucket even the largest group evenly. Each bucket computes its
    own running total and adds the total of earlier buckets. ``group_col`` must not be null, and ``df`` is read twice.
    """
    bucket_bits = max(_MIN_BUCKET_BITS, (4 * get_shuffle_partitions(df)).bit_length())
    bucketed = df.withColumn("stretch", shiftright(hash_col, 64 - bucket_bits))
    bucket_totals = bucketed.groupBy(group_col, "stretch").agg(
        F.sum(amount).alias("amount")
    )
    bucket_offset = F.sum("amount").over(
        Window.partitionBy(group_col).orderBy("stretch")
    ) - col("amount")
    preceding_window = (
        Window.partitionBy(group_col, "stretch")
        .orderBy(hash_col, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.join(
            bucket_totals.select(
                group_col, "stretch", bucket_offset.alias("offset")
            ).hint("shuffle_hash"),
            [group_col, "stretch"],
        )
        .withColumn(
            "offset", col("offset") + zeroifnull(F.sum(amount).over(preceding_window))
        )
        .drop("stretch")
    )


def with_sparse_rank(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a 1-based rank with gaps. ``order_by`` must have no ties. Materialize the result before reusing it."""
    return df.orderBy(*order_by).withColumn(
        output_col, monotonically_increasing_id() + 1
    )


def with_index(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a contiguous 0-based ``index`` and the sort partition id as ``range``. ``order_by`` must have no ties."""
    sorted_df = materialize_to_parquet(
        df.orderBy(*order_by).withColumns(
            {"range": spark_partition_id(), "index": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("range").agg(
        count("*").alias("rows"), F.min("index").alias("first")
    )
    shift = F.sum("rows").over(Window.orderBy("range")) - col("rows") - col("first")
    # Small enough to broadcast: one row per shuffle partition.
    partition_shifts = broadcast(
        materialize_to_parquet(partition_stats.select("range", shift.alias("shift")))
    )
    return (
        sorted_df.join(partition_shifts, "range")
        .withColumn("index", col("index") + col("shift"))
        .drop("shift")
    )
