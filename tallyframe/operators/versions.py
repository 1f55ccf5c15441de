"""Deduplicate to the latest version per key, upsert new versions, and count changes between two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyframe.functions.columns import column, quoted
from tallyframe.functions.hashing import row_fingerprint
from tallyframe.operators.duplicates import split_duplicate_candidates
from tallyframe.operators.reshape import union_by_name


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Return the maximum row per key, comparing ``order_by`` and then the other columns in schema order, nulls lowest.

    This uses an aggregation rather than a window, so each task shuffles at most one row per key.

    With ``buckets``, each output partition holds one bucket of keys. Rows that :func:`split_duplicate_candidates`
    identifies as having a unique key are repartitioned directly, skipping the aggregation's two sorts.
    """
    if buckets:
        unique_df, candidates_df = split_duplicate_candidates(df, keys)
        return unique_df.union(
            get_max_row_per_key(candidates_df, keys, order_by)
        ).repartition(buckets, *map(quoted, keys))
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    max_rows_df = df.groupBy(*map(quoted, keys)).agg(
        F.max(struct(*map(quoted, sort_cols))).alias("_winner")
    )
    return max_rows_df.select(*map(quoted, keys), "_winner.*").select(
        *map(quoted, df.columns)
    )


def upsert_latest(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    version: str,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert into a table with one row per key, keeping the highest ``version`` and preferring the source row on ties.

    Keys must not be null. If ``target_df`` is bucketed by the key into ``buckets`` buckets, only the source rows are
    shuffled, and each output partition still holds one bucket.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            column(key).alias("key"),
            struct(*map(quoted, target_df.columns)).alias(name),
        )

    latest_df = pack_as_struct(
        get_max_row_per_key(source_df, [key], [version], buckets), "new"
    )
    joined_df = pack_as_struct(target_df, "held").join(latest_df, "key", "full")
    target, source = col("held"), col("new")
    keep_target = source.isNull() | coalesce(
        target[version] > source[version], target[version].isNotNull()
    )
    return joined_df.select(
        when(keep_target, target).otherwise(source).alias("winner")
    ).select("winner.*")


def count_changes(
    before_df: DataFrame, after_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Diff two tables on all columns, returning (``by``..., rows_before, rows_after, rows_added, rows_removed).

    A changed row counts as one removed and one added. Only the group keys and a fingerprint are shuffled.
    """
    group_cols = [quoted(key) for key in by]
    fingerprint = row_fingerprint(before_df.columns).alias("_row")
    union_df = union_by_name(
        before_df.select(*group_cols, fingerprint, lit(False).alias("_is_after")),
        after_df.select(*group_cols, fingerprint, lit(True).alias("_is_after")),
    )
    counts_df = union_df.groupBy(*group_cols, "_row").agg(
        count_if(~col("_is_after")).alias("_before"),
        count_if("_is_after").alias("_after"),
    )
    delta = col("_after") - col("_before")
    metrics = {
        "rows_before": col("_before"),
        "rows_after": col("_after"),
        "rows_added": greatest(delta, lit(0)),
        "rows_removed": greatest(-delta, lit(0)),
    }
    return counts_df.groupBy(*group_cols).agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    )
