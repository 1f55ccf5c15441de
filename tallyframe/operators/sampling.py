"""Exact-size random sampling that is independent of row order and partitioning."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyframe.functions.columns import with_optimizer_barrier
from tallyframe.functions.hashing import row_hash, uniform
from tallyframe.operators.ordering import global_row_number
from tallyframe.operators.reshape import rename_conflicting_column
from tallyframe.runtime import materialize


def sample_distinct_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` distinct rows (or all, if there are fewer), numbered from 0 in the ``item`` column.

    The sample consists of the rows with the lowest seeded hashes. Candidates are prefiltered to the lowest fraction of
    the hash range, so only a small multiple of ``size`` rows is shuffled and sorted. Duplicates share a hash and are
    removed after that filter. If too few candidates remain, the fraction is increased, which does not change the
    result.
    """
    if size < 1:
        raise ValueError(f"Expected a sample size of at least 1, got {size}.")
    df = rename_conflicting_column(df, "item")
    target_count = 2 * size + 100
    row_count = df.count()
    fraction = target_count / row_count if row_count else math.inf
    hashed_df = df.withColumn(
        "_draw", with_optimizer_barrier(uniform(df.columns, seed))
    )
    while True:
        candidates_df = materialize(
            hashed_df.filter(col("_draw") <= fraction).distinct()
        )
        if fraction >= 1 or (candidate_count := candidates_df.count()) >= size:
            break
        fraction *= target_count / max(candidate_count, 1)
    order = [col("_draw"), row_hash(df.columns, seed + 1)]
    return (
        candidates_df.orderBy(*order)
        .limit(size)
        .withColumn("item", global_row_number(*order) - 1)
        .drop("_draw")
    )
