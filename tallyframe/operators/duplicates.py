"""Find and remove duplicate rows. Comparisons are null-safe, and strings must match exactly.

All operators use aggregations, so duplicates are combined map-side and a row repeated a billion times shuffles only
one row per task. Columns needed only for comparison are shuffled as a 128-bit fingerprint.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    shiftright,
    zeroifnull,
)

from tallyframe.functions.columns import column, null_to_false, quoted
from tallyframe.functions.hashing import row_fingerprint, row_hash
from tallyframe.operators.joins import join_lookup
from tallyframe.operators.reshape import with_placeholder_rows
from tallyframe.runtime import materialize

# Up to this many columns, shuffling full rows costs about the same as shuffling their hashes.
_NARROW_TABLE_COLUMNS = 3
# Maximum number of 64-bit words in the bitmap of duplicate hashes, which bounds the broadcast size.
BITMAP_WORDS = 2**20


def split_duplicate_candidates(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows guaranteed to be unique on ``columns`` and duplicate candidates.

    Only row hashes are shuffled. A unique row becomes a candidate if its hash maps to the same bit as a duplicate
    hash; the false positive rate is about 1.5% per million duplicate hashes. ``df`` is scanned by this call and again
    by each returned DataFrame, so it must be deterministic.
    """
    # Use random suffixes to avoid collisions with input column names.
    hash_col, word_col, bits_col = (
        f"_{name}_{uuid.uuid4().hex}" for name in ("hash", "word", "bits")
    )
    hashed = df.withColumn(hash_col, row_hash(columns, seed=0))
    word_index = pmod(shiftright(hash_col, 6), BITMAP_WORDS)
    bit_mask = expr(f"shiftleft(1L, int({hash_col} & 63))")
    duplicate_hashes = hashed.groupBy(hash_col).count().filter(col("count") > 1)
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index.alias(word_col)).agg(
            bit_or(bit_mask).alias(bits_col)
        )
    )
    joined = hashed.join(broadcast(bitmap), word_index == col(word_col), "left")
    is_candidate = null_to_false(col(bits_col).bitwiseAND(bit_mask) != 0)
    output_cols = [quoted(name) for name in df.columns]
    return joined.filter(~is_candidate).select(*output_cols), joined.filter(
        is_candidate
    ).select(*output_cols)


def distinct_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate rows on all columns.

    With ``keep``, only those columns are shuffled and returned, but rows are still compared on all columns.
    Otherwise, wide rows are shuffled and compared only if :func:`split_duplicate_candidates` flags them as candidates.
    """
    if keep is not None:
        return (
            df.select(*map(quoted, keep), row_fingerprint(df.columns).alias("_row"))
            .distinct()
            .drop("_row")
        )
    if len(df.columns) <= _NARROW_TABLE_COLUMNS:
        return df.distinct()
    unique_rows, candidates = split_duplicate_candidates(df, df.columns)
    # distinct() normalises -0.0 to 0.0. Adding zero does the same for the rows that bypass it.
    float_types = {
        name: dtype for name, dtype in df.dtypes if dtype in ("double", "float")
    }
    normalised = unique_rows.withColumns(
        {name: column(name) + lit(0).cast(dtype) for name, dtype in float_types.items()}
    )
    return normalised.union(candidates.distinct())


def count_duplicates(df: DataFrame, merged: bool = False) -> DataFrame:
    """Return one row with the total ``row_count`` and ``duplicate_rows``, which excludes first occurrences.

    With ``merged``, the counts describe the deduplicated table and are computed without shuffling full rows.
    """
    fingerprints = df.select(row_fingerprint(df.columns).alias("_row"))
    counts = (
        (distinct_rows(fingerprints) if merged else fingerprints)
        .groupBy("_row")
        .count()
    )
    row_count = zeroifnull(F.sum("count"))
    return counts.agg(
        row_count.alias("row_count"), (row_count - count("*")).alias("duplicate_rows")
    )


def count_key_versions(df: DataFrame, key: str) -> DataFrame:
    """Count rows (``row_count``), distinct rows (``versions``) and exact duplicates (``exact_repeats``) per key."""
    counts = df.groupBy(quoted(key), row_fingerprint(df.columns).alias("_row")).agg(
        count("*").alias("_copies")
    )
    return counts.groupBy(quoted(key)).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("versions"),
        (F.sum("_copies") - count("*")).alias("exact_repeats"),
    )


def find_redundant_rows(df: DataFrame, key: str) -> DataFrame:
    """Return (``key``, kept_as, rows_removed) for the rows that deduplicating on all non-key columns would remove.

    In each duplicate group, one row with the lowest key is treated as retained. Only groups with multiple rows are
    joined back.
    """
    fingerprint = row_fingerprint([name for name in df.columns if name != key]).alias(
        "_row"
    )
    # The key is hashed only to keep the generated code fast; see tallyframe.functions.hashing.
    hashed = df.select(fingerprint, row_hash([key], seed=0).alias("_key"), quoted(key))
    counts = materialize(
        hashed.groupBy("_row", "_key", quoted(key))
        .agg(count("*").alias("_copies"))
        .drop("_key")
    )
    groups = counts.groupBy("_row").agg(
        F.min(quoted(key)).alias("kept_as"), F.sum("_copies").alias("_rows")
    )
    duplicate_groups = materialize(groups.filter(col("_rows") > 1).drop("_rows"))
    removed_count = col("_copies") - column(key).eqNullSafe(col("kept_as")).cast("int")
    redundant_rows = join_lookup(counts, duplicate_groups, ["_row"], "inner").filter(
        removed_count > 0
    )
    return redundant_rows.groupBy(quoted(key), "kept_as").agg(
        F.sum(removed_count).alias("rows_removed")
    )


def count_column_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return (column_name, conflicting_keys), counting the keys with conflicting values in each non-key column.

    Keys with multiple versions are identified first so that only their rows are unpivoted.
    """
    value_cols = [name for name in df.columns if name != key]
    conflicting_keys = materialize(
        count_key_versions(df, key).filter(col("versions") > 1).select(quoted(key))
    )
    hashes = posexplode(
        array(*(row_hash([name], seed=0) for name in value_cols))
    ).alias("_place", "_cell")
    unpivoted = join_lookup(df, conflicting_keys, [key], "semi").select(
        quoted(key), hashes
    )
    by_key = unpivoted.groupBy(quoted(key), "_place").agg(
        (F.min("_cell") != F.max("_cell")).alias("disagree")
    )
    conflict_flags = by_key.select(
        get(lit(value_cols), "_place").alias("column_name"), "disagree"
    )
    by_column = with_placeholder_rows(
        conflict_flags, "column_name", value_cols
    ).groupBy("column_name")
    return by_column.agg(count_if("disagree").alias("conflicting_keys"))
