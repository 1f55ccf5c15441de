"""Build a generalized suffix array and longest common prefix (LCP) array over integer sequences using only DataFrames.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). Only irreducible LCP values, which cannot be derived
from the suffix one position earlier, are computed symbol by symbol. This takes O(n log n) comparisons in total
(Kärkkäinen, Manzini and Puglisi, 2009).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    when,
    zip_with,
)

from tallyframe.llm.numbering import with_index, with_sparse_rank
from tallyframe.operators.joins import join_lookup
from tallyframe.runtime import materialize_to_parquet

_SUFFIX_POSITION_COLUMNS = ("sequence", "offset")


def _rank_by_prefix_doubling(symbols: DataFrame, max_length: int) -> DataFrame:
    """Add ``ranks``, where entry k ranks suffixes by their first 2 ** k symbols, until ``max_length`` is covered."""
    ranked = symbols.withColumn("ranks", array("symbol"))
    prefix_length = 1
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    rank = element_at("ranks", -1)
    while prefix_length < max_length:
        rank_pairs = ranked.withColumns(
            {"head": rank, "tail": lead(rank, prefix_length).over(sequence_window)}
        )
        rank_lookup = materialize_to_parquet(
            with_sparse_rank(
                rank_pairs.select("head", "tail").distinct(), "rank", "head", "tail"
            )
        )
        reranked = join_lookup(rank_pairs, rank_lookup, ["head", "tail"], "inner")
        ranked = materialize_to_parquet(
            reranked.select(
                *symbols.columns, array_append("ranks", col("rank")).alias("ranks")
            )
        )
        prefix_length *= 2
    return ranked


def _compute_common_prefix_lengths(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the LCP of each suffix pair. With k matching ranks, it lies between 2 ** (k - 1) and 2 ** k symbols."""
    n_matching_ranks = size(
        F.filter(
            zip_with("ranks", "prior.ranks", lambda left, right: left == right),
            lambda is_equal: is_equal,
        )
    )
    upper_bound = F.pow(lit(2), n_matching_ranks).cast("long")
    max_lcp = least(upper_bound - 1, "length", "prior.length")
    lcp_candidates = pairs.select(
        *_SUFFIX_POSITION_COLUMNS,
        col("prior.sequence").alias("other"),
        col("prior.offset").alias("other_offset"),
        explode(sequence(least(shiftright(upper_bound, 1), max_lcp), max_lcp)).alias(
            "lcp"
        ),
    )
    current_symbols = symbols.selectExpr(
        "sequence", "offset AS place", "symbol AS own_symbol"
    )
    prior_symbols = symbols.selectExpr(
        "sequence AS other", "offset AS other_place", "symbol AS other_symbol"
    )
    return (
        lcp_candidates.withColumns(
            {"place": expr("offset + lcp"), "other_place": expr("other_offset + lcp")}
        )
        .join(current_symbols, ["sequence", "place"], "left")
        .join(prior_symbols, ["other", "other_place"], "left")
        .filter(~coalesce(col("own_symbol") == col("other_symbol"), lit(False)))
        .groupBy(*_SUFFIX_POSITION_COLUMNS)
        .agg(F.min("lcp").alias("lcp"))
    )


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of materialized (sequence, symbols) rows. ``sequence`` is a unique numeric id that breaks ties.

    Returns (index, range, sequence, offset, length, symbol, lcp): the suffix array index and its sort partition, the
    suffix's position, length and first symbol, and its LCP with the previous suffix in sorted order.
    """
    exploded = sequences.selectExpr(
        "sequence", "size(symbols) AS size", "posexplode(symbols) AS (offset, symbol)"
    )
    symbols = exploded.selectExpr(
        *_SUFFIX_POSITION_COLUMNS, "size - offset AS length", "symbol"
    )
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    max_length = sequences.agg(F.max(size("symbols"))).first()[0] or 0
    ranked = _rank_by_prefix_doubling(symbols, max_length).withColumn(
        "preceding", lag("symbol").over(sequence_window)
    )
    sorted_suffixes = with_index(
        ranked, element_at("ranks", -1), *_SUFFIX_POSITION_COLUMNS
    )

    prior = struct(*_SUFFIX_POSITION_COLUMNS, "length", "ranks", "preceding").alias(
        "prior"
    )
    adjacent_pairs = sorted_suffixes.join(
        sorted_suffixes.select((col("index") + 1).alias("index"), prior),
        "index",
        "left",
    )
    is_reducible = coalesce((col("preceding") == col("prior.preceding")), lit(False))
    irreducible_lcps = _compute_common_prefix_lengths(
        adjacent_pairs.filter(col("prior").isNotNull() & ~is_reducible), symbols
    )
    # A reducible match ends at the same offset as that of the suffix one position earlier, so forward-fill the end.
    match_end = when(col("index") == 0, 0).otherwise(col("lcp")) + col("offset")
    lcp = last(match_end, ignorenulls=True).over(sequence_window) - col("offset")
    joined = sorted_suffixes.join(
        irreducible_lcps, list(_SUFFIX_POSITION_COLUMNS), "left"
    )
    return materialize_to_parquet(
        joined.select("index", "range", *symbols.columns, lcp.cast("int").alias("lcp"))
    )
