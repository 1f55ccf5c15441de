"""Score documents by cross-entropy difference (Moore and Lewis, 2010): target loss minus background loss per token.

Both models are word bigram models that share the full corpus vocabulary and the same smoothing:

    P(w | h) = (c(h, w) + BIGRAM_PRIOR * P(w)) / (c(h) + BIGRAM_PRIOR)
    P(w)     = (c(w) + UNIGRAM_PRIOR) / (tokens + UNIGRAM_PRIOR * vocabulary)

The target model is fit on the target documents. The background model is fit on all documents, with counts scaled to
the target's size so that smoothing affects both equally. Scoring is leave-one-out: a document's tokens are excluded
from the counts, so it does not benefit from being in the training data. One boundary token marks both the start and
the end of every document.

Counts are never pruned, and the full models are never collected. Each distinct bigram of a document is shuffled to the
partition of its predicted word, which counts and scores the bigrams and returns per-document sums. Frequent words and
bigrams would cause partition skew, so their counts are broadcast instead: a frequent word's bigrams are also
partitioned by context, and frequent bigrams are scored map-side.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, nullif, try_divide

from tallyframe.llm.batches import (
    LETTERS_AND_DIGITS,
    counts_to_offsets,
    combine_hashes,
    chunk_batches,
    splitmix64,
    split_words,
)
from tallyframe.llm.numbering import get_shuffle_partitions
from tallyframe.operators.joins import join_lookup
from tallyframe.runtime import register_module_by_value, materialize_to_parquet

register_module_by_value(__name__)

BIGRAM_PRIOR = 100.0
UNIGRAM_PRIOR = 0.5
# Approximate maximum number of tokens per partition, regardless of corpus size.
PARTITION_TOKENS = 1 << 19
_MIN_PARTITIONS = 256
_CHUNK_BYTES = 1 << 22
_BOUNDARY = -1
# Losses are fixed-point integers with this many units per bit, so that sums are order-independent.
_FIXED_POINT_SCALE = 1 << 16
# Represents a null id in non-nullable arrays.
_NULL_ID_SENTINEL = -(2**63)

# A posting is one distinct (document, bigram) pair, with that document's bigram, word and total token counts.
Postings = dict[str, np.ndarray]
_POSTING_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("in_target", "?"),
        ("word", "<i8"),
        ("context", "<i8"),
        ("own_pairs", "<i4"),
        ("own_words", "<i4"),
        ("own_tokens", "<i4"),
    ]
)
_MODELS = ("target", "background")
_LOSS_SCHEMA = "doc_id long, n_tokens long, target long, background long"


@dataclass(frozen=True)
class _NgramCounts:
    """Word or bigram hashes with their counts: row 0 for the target documents, row 1 for all documents."""

    keys: np.ndarray
    counts: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if not found."""
        return self._index.get_indexer(keys)


@dataclass(frozen=True)
class _CorpusStats:
    """Statistics broadcast to every task: token totals for both models, vocabulary size and frequent n-grams."""

    tokens: np.ndarray
    vocabulary: int
    words: _NgramCounts
    pairs: _NgramCounts


def _hash_bigram(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return combine_hashes(context.view(np.uint64), word).view(np.int64)


def _tokenize(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word and preceding word of every token. Texts with no words produce no tokens."""
    words = split_words(chunk["text"], LETTERS_AND_DIGITS)
    has_words = words.counts > 0
    tokens = np.insert(
        words.hashes.view(np.int64), words.bounds[1:][has_words], _BOUNDARY
    )
    return (
        np.repeat(np.arange(len(chunk)), words.counts + has_words),
        tokens,
        np.roll(tokens, 1),
    )


def _count_keys(
    keys: np.ndarray, in_target: np.ndarray, freqs: np.ndarray | int = 1
) -> tuple[np.ndarray, _NgramCounts]:
    """Return each entry's index into the distinct keys, and the counts per distinct key."""
    codes, unique_keys = pd.factorize(keys)
    weights = (in_target * freqs, np.broadcast_to(freqs, len(keys)))
    return codes, _NgramCounts(
        unique_keys,
        np.array([np.bincount(codes, weight) for weight in weights], np.int64),
    )


def _count_ngrams(
    docs: DataFrame, bigram_filter: _NgramCounts | None = None
) -> DataFrame:
    """Count all words and the bigrams that are frequent within a chunk, or only those in ``bigram_filter`` if given."""
    filter_broadcast = docs.sparkSession.sparkContext.broadcast(bigram_filter)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_record_batch(
            ngrams: _NgramCounts, mask: np.ndarray, is_bigram: bool
        ) -> pa.RecordBatch:
            columns = [
                ngrams.keys[mask],
                np.full(mask.sum(), is_bigram),
                *ngrams.counts[:, mask],
            ]
            return pa.record_batch(columns, ["key", "is_pair", "target", "background"])

        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            rows, word, context = _tokenize(chunk)
            in_target = chunk["in_target"].to_numpy(zero_copy_only=False)[rows]
            _, bigrams = _count_keys(_hash_bigram(context, word), in_target)
            if filter_broadcast.value is not None:
                yield to_record_batch(
                    bigrams, filter_broadcast.value.find(bigrams.keys) >= 0, True
                )
                continue
            _, words = _count_keys(word, in_target)
            yield to_record_batch(words, words.counts[1] > 0, False)
            yield to_record_batch(bigrams, bigrams.counts[1] > 2, True)

    partial_counts = docs.mapInArrow(
        count_partition, "key long, is_pair boolean, target long, background long"
    )
    return partial_counts.groupBy("key", "is_pair").agg(
        *(F.sum(model).alias(model) for model in _MODELS)
    )


def _collect_most_frequent(counts: DataFrame, limit: int) -> _NgramCounts:
    table = counts.orderBy(desc("background"), "key").limit(limit).toArrow()
    return _NgramCounts(
        table["key"].to_numpy(),
        np.array([table["target"].to_numpy(), table["background"].to_numpy()]),
    )


def _compute_corpus_stats(docs: DataFrame, frequent: int) -> _CorpusStats:
    counts = materialize_to_parquet(_count_ngrams(docs))
    words = counts.where(~col("is_pair"))
    *token_counts, vocab_size = words.agg(
        F.sum("target"), F.sum("background"), F.count("*")
    ).first()
    bigrams = _count_ngrams(
        docs, _collect_most_frequent(counts.where("is_pair"), frequent)
    )
    totals = np.array([[total or 0] for total in token_counts])
    return _CorpusStats(
        totals,
        vocab_size,
        _collect_most_frequent(words, frequent),
        _collect_most_frequent(bigrams, frequent),
    )


def _build_postings(chunk: pa.RecordBatch) -> Postings:
    rows, word, context = _tokenize(chunk)
    word_codes, bigram_codes = (
        pd.factorize(_hash_bigram(keys, rows))[0]
        for keys in (word, _hash_bigram(context, word))
    )
    # Codes are assigned in order of appearance, so the running maximum increases at each key's first occurrence.
    first_idx = np.flatnonzero(np.diff(np.maximum.accumulate(bigram_codes), prepend=-1))
    posting_rows = rows[first_idx]
    return {
        "doc_id": chunk["doc_id"].to_numpy()[posting_rows],
        "in_target": chunk["in_target"].to_numpy(zero_copy_only=False)[posting_rows],
        "word": word[first_idx],
        "context": context[first_idx],
        "own_pairs": np.bincount(bigram_codes).astype(np.int32),
        "own_words": np.bincount(word_codes).astype(np.int32)[word_codes[first_idx]],
        "own_tokens": np.bincount(rows).astype(np.int32)[posting_rows],
    }


def _sum_document_losses(
    postings: Postings,
    bigram_counts: np.ndarray,
    word_counts: np.ndarray,
    stats: _CorpusStats,
) -> pa.RecordBatch:
    """Sum both models' losses per document.

    Every token occurs once as the predicted word and once as the context, so its loss term combines its own numerator
    with the next token's denominator.
    """
    in_model = np.array([postings["in_target"], np.ones_like(postings["in_target"])])
    scale = stats.tokens[0] / np.maximum(stats.tokens, 1)
    bigrams = scale * (bigram_counts - in_model * postings["own_pairs"])
    words = scale * (word_counts - in_model * postings["own_words"])
    tokens = scale * (stats.tokens - in_model * postings["own_tokens"])
    unigram_prob = (words + UNIGRAM_PRIOR) / (tokens + UNIGRAM_PRIOR * stats.vocabulary)
    losses = np.rint(
        _FIXED_POINT_SCALE
        * np.log2((words + BIGRAM_PRIOR) / (bigrams + BIGRAM_PRIOR * unigram_prob))
    )
    doc_codes, doc_ids = pd.factorize(postings["doc_id"])
    sums = [
        np.bincount(doc_codes, weight * postings["own_pairs"]).astype(np.int64)
        for weight in (1, *losses)
    ]
    return pa.record_batch(
        [doc_ids, *sums], ["doc_id", "n_tokens", "target", "background"]
    )


def _split_postings(
    chunk: pa.RecordBatch, stats: _CorpusStats, frequent: bool
) -> tuple[Postings, np.ndarray, np.ndarray]:
    """Return either the frequent postings (all counts broadcast) or the rest, with their bigram and word indices."""
    postings = _build_postings(chunk)
    bigram_idx = stats.pairs.find(_hash_bigram(postings["context"], postings["word"]))
    word_idx = stats.words.find(postings["word"])
    selected = np.flatnonzero(((bigram_idx >= 0) & (word_idx >= 0)) == frequent)
    return (
        {name: values[selected] for name, values in postings.items()},
        bigram_idx[selected],
        word_idx[selected],
    )


def _compute_frequent_losses(docs: DataFrame, stats_broadcast: Broadcast) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = stats_broadcast.value
        for chunk in chunk_batches(batches):
            postings, bigram_idx, word_idx = _split_postings(
                chunk, stats, frequent=True
            )
            losses = _sum_document_losses(
                postings,
                stats.pairs.counts[:, bigram_idx],
                stats.words.counts[:, word_idx],
                stats,
            )
            yield losses
            yield pa.record_batch(
                [chunk["doc_id"], *np.zeros((3, len(chunk)), np.int64)], losses.schema
            )

    return docs.mapInArrow(score_partition, _LOSS_SCHEMA)


def _compress_postings(records: np.ndarray) -> bytes:
    """Byte-shuffle postings before compressing them, since most byte positions vary little between records."""
    return pa.compress(
        records.view(np.uint8).reshape(len(records), -1).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_postings(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, count * _POSTING_DTYPE.itemsize, "zstd"), np.uint8
    )
    return byte_planes.reshape(-1, count).T.ravel().view(_POSTING_DTYPE)


def _compute_rare_losses(docs: DataFrame, stats_broadcast: Broadcast) -> DataFrame:
    """Shuffle and score the remaining postings. Frequent words are encoded by broadcast index instead of hash."""
    num_tasks = get_shuffle_partitions(docs)
    num_partitions = max(
        _MIN_PARTITIONS,
        num_tasks,
        stats_broadcast.value.tokens[1].item() // PARTITION_TOKENS,
    )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            postings, _, word_idx = _split_postings(
                chunk, stats_broadcast.value, frequent=False
            )
            partition_ids = (
                np.where(
                    word_idx >= 0,
                    _hash_bigram(postings["context"], postings["word"]),
                    postings["word"],
                )
                % num_partitions
            )
            for name, idx in (
                ("word", word_idx),
                ("context", stats_broadcast.value.words.find(postings["context"])),
            ):
                postings[name] = np.where(idx >= 0, idx, postings[name])
            order = np.argsort(
                partition_ids.astype(np.min_scalar_type(num_partitions)), kind="stable"
            )
            records = np.asarray(
                np.rec.fromarrays(
                    [postings[name][order] for name in _POSTING_DTYPE.names],
                    _POSTING_DTYPE,
                )
            )
            unique_ids, counts = np.unique(
                partition_ids.astype(np.int32), return_counts=True
            )
            packed = [
                _compress_postings(records[start:end])
                for start, end in pairwise(counts_to_offsets(counts))
            ]
            yield pa.record_batch(
                {
                    "part": unique_ids,
                    "count": counts,
                    "packed": pa.array(packed, pa.binary()),
                }
            )

    def score_partition(partition: pa.Table) -> pa.Table:
        stats = stats_broadcast.value
        records = np.concatenate(
            list(
                map(
                    _decompress_postings,
                    partition["packed"].to_pylist(),
                    partition["count"].to_pylist(),
                )
            )
        )
        postings = {name: records[name].copy() for name in _POSTING_DTYPE.names}
        count_args = postings["in_target"], postings["own_pairs"]
        bigram_idx, bigrams = _count_keys(
            _hash_bigram(splitmix64(postings["context"]), postings["word"]), *count_args
        )
        word_idx, words = _count_keys(postings["word"], *count_args)
        is_frequent = (words.keys >= 0) & (words.keys < len(stats.words.keys))
        words.counts[:, is_frequent] = stats.words.counts[:, words.keys[is_frequent]]
        return pa.table(
            _sum_document_losses(
                postings,
                bigrams.counts[:, bigram_idx],
                words.counts[:, word_idx],
                stats,
            )
        )

    packed_postings = docs.mapInArrow(
        partition_postings, "part int, count long, packed binary"
    )
    return (
        packed_postings.repartitionById(num_tasks, "part")
        .groupBy("part")
        .applyInArrow(score_partition, _LOSS_SCHEMA)
    )


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, frequent: int = 1 << 17
) -> DataFrame:
    """Score all documents against those whose ``doc_id`` is in ``target``; lower scores are closer to the target.

    Returns one row per id, including null: (doc_id, n_tokens, target_entropy, background_entropy, score), in bits per
    token. Rows with the same id are aggregated. Words are runs of letters and digits with ASCII case folding, and long
    texts are not truncated. A text that is null or has no words gets 0 tokens and null metrics. If the target has no
    words, every score is 0. ``frequent`` sets how many words and how many bigrams to broadcast; it does not affect the
    result.
    """
    target_ids = materialize_to_parquet(
        target.select("doc_id").dropna().distinct().withColumn("marked", lit(True))
    )
    flagged_docs = join_lookup(
        docs.select("doc_id", "text"), target_ids, ["doc_id"]
    ).select(
        coalesce("doc_id", lit(_NULL_ID_SENTINEL)).alias("doc_id"),
        "text",
        col("marked").isNotNull().alias("in_target"),
    )
    stats_broadcast = docs.sparkSession.sparkContext.broadcast(
        _compute_corpus_stats(flagged_docs, frequent)
    )
    losses = _compute_frequent_losses(flagged_docs, stats_broadcast).union(
        _compute_rare_losses(flagged_docs, stats_broadcast)
    )
    n_tokens = F.sum("n_tokens")
    entropies = [
        try_divide(F.sum(model), n_tokens * _FIXED_POINT_SCALE).alias(
            f"{model}_entropy"
        )
        for model in _MODELS
    ]
    doc_id = nullif("doc_id", lit(_NULL_ID_SENTINEL)).alias("doc_id")
    doc_entropies = losses.groupBy(doc_id).agg(n_tokens.alias("n_tokens"), *entropies)
    return doc_entropies.withColumn(
        "score", col("target_entropy") - col("background_entropy")
    )
