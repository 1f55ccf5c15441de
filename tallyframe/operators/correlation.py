"""Pearson correlations over pairwise-complete rows. r is null if either measure is constant over those rows."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_if,
    get,
    inline,
    isnull,
    lag,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyframe.functions.columns import clip, quoted, round_half_even
from tallyframe.operators.comoments import pairwise_comoments
from tallyframe.operators.gaps import filter_complete_rows
from tallyframe.operators.ordering import mid_ranks, global_row_number
from tallyframe.runtime import create_local_df

# Correlations within this tolerance differ only by rounding error and are treated as ties.
ROUNDING_TOLERANCE = 1e-14


def _correlations(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the upper triangle and diagonal. Without ``by``, pairs with no complete rows are also included."""
    pairs = pairwise_comoments(df, measures, by)
    if not by:
        index_pairs = combinations_with_replacement(range(len(measures)), 2)
        all_pairs = create_local_df(
            df.sparkSession, index_pairs, "index_a int, index_b int"
        )
        pairs = all_pairs.join(broadcast(pairs), ["index_a", "index_b"], "left")
    r = try_divide(col("products"), sqrt("squares_a") * sqrt("squares_b"))
    on_diagonal = (col("index_a") == col("index_b")) & r.isNotNull()
    measure_names = lit(list(measures))
    return pairs.select(
        *map(quoted, by),
        "index_a",
        "index_b",
        get(measure_names, "index_a").alias("measure_a"),
        get(measure_names, "index_b").alias("measure_b"),
        zeroifnull("n").alias("n"),
        when(on_diagonal, 1.0).otherwise(clip(r, lit(-1.0), lit(1.0))).alias("r"),
    )


def correlation_grid(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the full symmetric correlation matrix as (measure_a, measure_b, n, r, r_rounded)."""
    pair = struct("measure_a", "measure_b")
    swapped_pair = struct(
        col("measure_b").alias("measure_a"), col("measure_a").alias("measure_b")
    )
    symmetric_pairs = inline(array_distinct(array(pair, swapped_pair)))
    return _correlations(df, measures).select(
        symmetric_pairs, "n", "r", round_half_even(col("r")).alias("r_rounded")
    )


def spearman_correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the Spearman correlation matrix (Pearson correlation of the ranks), using only complete rows."""
    return correlation_grid(
        mid_ranks(filter_complete_rows(df, measures), measures), measures
    )


def rank_correlated_pairs(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return (measure_a, measure_b, n, r, position), ranked by descending absolute r, with each pair's names sorted."""
    pairs = _correlations(df, sorted(measures)).filter(col("index_a") < col("index_b"))
    abs_r_window = Window.orderBy(F.abs("r").desc_nulls_last())
    flagged = pairs.withColumn(
        "is_weaker",
        lag(F.abs("r")).over(abs_r_window) - F.abs("r") > ROUNDING_TOLERANCE,
    )
    tiered = flagged.withColumn("tier", count_if("is_weaker").over(abs_r_window))
    position = global_row_number(isnull("r"), "tier", "index_a", "index_b")
    return tiered.select("measure_a", "measure_b", "n", "r", position.alias("position"))


def find_most_correlated_pair(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    min_rows: int = 2,
    tie_margin: float = ROUNDING_TOLERANCE,
) -> DataFrame:
    """Return (``by``..., measure_a, measure_b, n, r) for the pair with the largest absolute r in each group.

    Pairs within ``tie_margin`` of the maximum are tied, and ties are broken by order in ``measures``. Rows with a null
    key are excluded, as are groups in which no pair has at least ``min_rows`` rows and a non-null r.
    """
    group_cols = [quoted(key) for key in by]
    pairs = _correlations(filter_complete_rows(df, by), measures, by).filter(
        (col("index_a") < col("index_b"))
        & (col("n") >= min_rows)
        & col("r").isNotNull()
    )
    group_window = Window.partitionBy(*group_cols)
    diff_from_max = F.max(F.abs("r")).over(group_window) - F.abs("r")
    top_pairs = pairs.withColumn("_shortfall", diff_from_max).filter(
        col("_shortfall") <= tie_margin
    )
    ranked = top_pairs.withColumn(
        "_place", row_number().over(group_window.orderBy("index_a", "index_b"))
    )
    return ranked.filter(col("_place") == 1).select(
        *group_cols, "measure_a", "measure_b", "n", "r"
    )
