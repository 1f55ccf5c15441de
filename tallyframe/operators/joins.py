"""Join a large, possibly skewed table to a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyframe.functions.columns import column, null_to_false
from tallyframe.operators.reshape import union_by_name
from tallyframe.runtime import is_small_table, materialize

# A key outside the 1,000 most frequent holds at most 0.1% of the rows, as does each salt bucket of a hot key.
MAX_HOT_KEYS = 1000
NUM_SALTS = 1000
# A small sample is enough to detect hot keys, and the choice of salted keys never affects the result.
_SAMPLE_FRACTION = 0.01


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's join key columns."""
    right_keys = {key: f"_right_{i}" for i, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a stored or materialized ``lookup``, handling skew in the join keys.

    The lookup's size is checked first, and it is broadcast if small. Otherwise both sides are shuffled, and hot keys
    are salted to spread their rows across tasks. ``how`` is "left", "inner", "semi" or "anti".
    """
    if is_small_table(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)

    key_hash = xxhash64(*map(column, keys))
    sampled = df.select(key_hash.alias("_hot")).sample(_SAMPLE_FRACTION, seed=0)
    frequencies = (
        sampled.groupBy("_hot")
        .count()
        .filter(col("count") > NUM_SALTS * _SAMPLE_FRACTION)
    )
    hot_keys = broadcast(
        materialize(
            frequencies.orderBy(desc("count")).limit(MAX_HOT_KEYS).select("_hot")
        )
    )

    def flag_hot_keys(input_df: DataFrame) -> DataFrame:
        return input_df.join(hot_keys, key_hash == col("_hot"), "left")

    # Salt by partition ID because it is stable across task retries, unlike a random number or row position.
    salt = when(col("_hot").isNull(), 0).otherwise(spark_partition_id() % NUM_SALTS)
    max_salt = when(col("_hot").isNull(), 0).otherwise(NUM_SALTS - 1)
    cast_lookup = lookup.withColumns(
        {key: column(key).cast(df.schema[key].dataType) for key in keys}
    )
    salted = flag_hot_keys(df).withColumn("_salt", salt).drop("_hot")
    replicated = (
        flag_hot_keys(cast_lookup)
        .withColumn("_salt", explode(sequence(lit(0), max_salt)))
        .drop("_hot")
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def enrich(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a lookup with one row per key and add a ``<key>_matched`` flag. Null keys never match."""
    matched_col = f"{key}_matched"
    valid_lookup = lookup.filter(column(key).isNotNull()).withColumn(
        matched_col, lit(True)
    )
    return join_lookup(df, valid_lookup, [key]).withColumn(
        matched_col, null_to_false(column(matched_col))
    )


def find_unmatched_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return (column_name, key_value, in_lookup, row_count) for the values of ``key`` present on only one side."""
    all_keys = union_by_name(
        df.select(column(key).alias("key_value"), lit(False).alias("listed")),
        lookup.select(column(key).alias("key_value"), lit(True).alias("listed")),
    )
    return (
        all_keys.filter(col("key_value").isNotNull())
        .groupBy(lit(key).alias("column_name"), "key_value")
        .agg(
            bool_or("listed").alias("in_lookup"),
            count_if(~col("listed")).alias("row_count"),
        )
        .filter(~col("in_lookup") | (col("row_count") == 0))
    )
