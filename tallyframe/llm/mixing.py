"""Mix sources to target weights by apportioning fixed-size word blocks with the Sainte-Lague method.

Each block is a seat in the apportionment: the next goes to the source with the highest target / (2 * blocks + 1).
Shards receive consecutive ranges of seats, so every shard has integer quotas close to the target mix. The blocks are
then filled: a source's documents are concatenated in a seeded order, once per epoch, and its quota is taken from that
stream.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tallyframe.llm.numbering import with_offset
from tallyframe.llm.text import words
from tallyframe.operators.joins import join_lookup
from tallyframe.runtime import create_local_df, materialize_to_parquet

# Apportionment holds a few numbers per source in driver memory. Exceeding this limit raises instead of truncating.
MAX_SOURCES = 1_000_000

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` by weight, redistributing any excess until no target exceeds its cap."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        targets = np.where(
            is_capped,
            caps,
            (budget - caps[is_capped].sum()) * weights / (uncapped_weight or 1),
        )
        if not (targets > caps).any():
            return targets
        is_capped |= targets > caps


def sainte_lague(weights: np.ndarray, num_seats: int) -> np.ndarray:
    """Allocate ``num_seats`` by highest quotient, weight / (2 * allocated seats + 1). Ties go to the lower index.

    The cutoff quotient is found by bisection, so the running time does not depend on the number of seats.
    """
    if num_seats == 0 or not weights.any():
        return np.zeros(len(weights), np.int64)

    def count_seats(quotient: float) -> np.ndarray:
        return np.floor((weights / quotient + 1) / 2).astype(np.int64)

    low = weights.max() / (2 * num_seats + 1)
    high = 2.0 * weights.max()
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high) if count_seats(middle).sum() >= num_seats else (low, middle)
        )
    allocation = count_seats(high)
    tied_indices = np.flatnonzero(count_seats(low * (1 - 1e-15)) > allocation)
    allocation[tied_indices[: num_seats - allocation.sum()]] += 1
    return allocation


@dataclass(frozen=True)
class MixPlan:
    """The per-source quotas and per-document allocations of a mix.

    ``sources`` has (source, source_size, target, quota_words, shard_ends), where ``shard_ends`` is the source's
    cumulative block count by shard. ``documents`` has (doc_id, source, size, source_size, target, taken, copies) for
    every input row: ``taken`` counts its words in the selected blocks, and ``copies`` is ``taken / size``, rounded.
    """

    sources: DataFrame
    placed: DataFrame
    block_words: int

    @property
    def documents(self) -> DataFrame:
        """Each document's contribution to the mix."""
        return self.placed.select(
            "doc_id", "source", "size", "source_size", "target", "taken", "copies"
        )

    def quotas(self) -> DataFrame:
        """Return the number of blocks each source contributes to each shard, as (source, shard, blocks)."""
        shard_ends = col("shard_ends")
        block_counts = transform(
            shard_ends, lambda end, shard: end - zeroifnull(get(shard_ends, shard - 1))
        )
        return self.sources.select(
            "source", posexplode(block_counts).alias("shard", "blocks")
        )

    def blocks(self) -> DataFrame:
        """Return the document slices in each selected block, as (shard, source, block, doc_id, first_word, n_words)."""
        block_size = self.block_words
        start = col("start")
        end = col("end")
        block = col("block")
        starts = sequence("offset", col("quota_words") - 1, "source_size")
        slice_start = greatest(start, block * block_size)
        return (
            self.placed.filter(col("taken") > 0)
            .withColumn("start", explode(starts))
            .withColumn("end", least(start + col("size"), "quota_words"))
            .withColumn(
                "block",
                explode(
                    expr(
                        f"sequence(start div {block_size}, (end - 1) div {block_size})"
                    )
                ),
            )
            .select(
                size(
                    F.filter("shard_ends", lambda shard_end: shard_end <= block)
                ).alias("shard"),
                "source",
                "block",
                "doc_id",
                (slice_start - start).alias("first_word"),
                (least(end, (block + 1) * block_size) - slice_start).alias("n_words"),
            )
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample the rows the mix was planned for, emitting each ``copies`` times with its columns unchanged.

        Texts are never truncated: the one document per source that crosses the end of the last block is rounded to a
        whole number of copies. Rows with the same id, source and text split their copies evenly.
        """
        copy_counts = self.placed.groupBy("identity").agg(
            F.sum("copies").alias("copies"), count("*").alias("rows")
        )
        keyed_docs = docs.select(_document_key(), struct("*").alias("row"))
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy(xxhash64(col("row").cast("string")))
        )
        row_copies = expr("cast((copies + rows - turn) div rows as int)")
        return (
            keyed_docs.join(
                copy_counts.filter(col("copies") > 0).hint("shuffle_hash"), "identity"
            )
            .withColumn("turn", row_number)
            .withColumn("copy", explode(array_repeat(lit(0), row_copies)))
            .select("row.*")
        )


def _document_key() -> Column:
    content_hash = xxhash64("source", isnull("source"), "text")
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias("identity")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 128,
    shards: int = 8,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of (doc_id, text, source) rows with a budget of ``budget_share`` times their total word count.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a function that computes weights from the
    list of all sources in code point order. Null is a separate source, sorted last. Null and empty texts have size 0
    and are never selected. A long text spans multiple blocks. Every row counts, even with a null or duplicate id. Tied
    quotients go to the earlier source. No word is used more than ``max_epochs`` times, and an exhausted source ends
    with a partial block.
    """
    if min(max_epochs, block_words, shards) < 1 or budget_share < 0:
        raise ValueError(
            "Epochs, block words and shards must be 1 or more, and the budget 0 or more."
        )
    doc_sizes = materialize_to_parquet(
        docs.select(
            "doc_id",
            "source",
            _document_key(),
            size(words("text")).cast("long").alias("size"),
        )
    )
    source_totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix has at most {MAX_SOURCES:,} sources; group them first."
        )
    source_totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in source_totals]
    sizes = np.array([row[1] for row in source_totals], np.int64)

    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("Weights must be finite and 0 or more.")
    targets = allocate_capped_targets(
        source_weights, max_epochs * sizes, budget_share * sizes.sum()
    )
    num_blocks = math.floor(targets.sum() / block_words + 0.5)
    # Increasing the total never reduces a source's allocation (house monotonicity), so these counts are non-decreasing.
    shard_ends = np.column_stack(
        [
            sainte_lague(targets, num_blocks * (shard + 1) // shards)
            for shard in range(shards)
        ]
    )
    quota_words = np.minimum(shard_ends[:, -1] * block_words, max_epochs * sizes)

    sources = create_local_df(
        docs.sparkSession,
        zip(
            names,
            range(len(names)),
            *(part.tolist() for part in (sizes, targets, quota_words, shard_ends)),
            strict=True,
        ),
        "source string, stream int, source_size long, target double, quota_words long, shard_ends array<long>",
    )
    docs_with_sort_key = join_lookup(doc_sizes, sources, ["source"]).withColumn(
        "draw", xxhash64(lit(seed), "identity")
    )
    doc_size = col("size")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = greatest(
        lit(0), least(doc_size, col("quota_words") % epoch_size - col("offset"))
    )
    doc_allocations = (
        with_offset(docs_with_sort_key, "stream", "draw", ["doc_id"], doc_size)
        .withColumn(
            "taken",
            call_function("div", col("quota_words"), epoch_size) * doc_size
            + partial_epoch_words,
        )
        .withColumn(
            "copies", zeroifnull(F.round(try_divide("taken", doc_size))).cast("int")
        )
    )
    return MixPlan(sources.drop("stream"), doc_allocations, block_words)
