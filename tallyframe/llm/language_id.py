"""Identify languages with a byte-level bidirectional recurrent network.

Each text is split into windows that cover it completely. The network classifies every byte using its left and right
context within the window, and a document's probabilities are the mean over all its bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_position,
    col,
    element_at,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from tallyframe.functions.hashing import uniform
from tallyframe.llm.batches import (
    to_list_array,
    counts_to_offsets,
    chunk_batches,
    to_utf8_bytes,
)
from tallyframe.llm.byte_gru import PADDING, ByteGru
from tallyframe.llm.text import null_to_empty
from tallyframe.operators.joins import join_lookup
from tallyframe.runtime import register_module_by_value, materialize_to_parquet

register_module_by_value(__name__)

UNDETERMINED = "und"
WINDOW_BYTES = 64
# A training example is an excerpt of this size taken at a random offset in its document.
EXCERPT_BYTES = 1024
_WINDOWS_PER_STEP = 64
_WINDOWS_AT_ONCE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its languages, ordered by label index."""

    languages: tuple[str, ...]
    network: ByteGru


def _has_letter() -> Column:
    return null_to_empty("text").rlike(r"\p{L}")


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows, at least one per text. Return the windows and the count per text."""
    window_counts = np.array([max(1, -(-len(text) // WINDOW_BYTES)) for text in texts])
    padded = (
        text.ljust(count * WINDOW_BYTES, bytes([PADDING]))
        for text, count in zip(texts, window_counts, strict=True)
    )
    return (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES),
        window_counts,
    )


def _train(
    network: ByteGru,
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the network in place with Adam, sampling batches so that all languages are equally likely."""
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (steps, _WINDOWS_PER_STEP), p=sample_weights / sample_weights.sum()
    )
    moments = [
        np.zeros((2, *weights.shape), np.float32) for weights in network.parameters
    ]
    for step, batch in enumerate(batches, 1):
        learning_rate = (
            0.03 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[batch], labels[batch])
        for weights, grad, (first_moment, second_moment) in zip(
            network.parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sample_excerpts(docs: DataFrame, per_language: int, seed: int) -> DataFrame:
    """Sample the distinct excerpts with the lowest hashes per language, as (lang, excerpt, turn), ranked by ``turn``.

    Only a small fraction of the hash range, sized by a first pass, is shuffled, so the shuffle cost does not grow with
    the size of a language.
    """
    text_bytes = col("text").cast("binary")
    start = (
        pmod(
            xxhash64("text"), greatest(length(text_bytes) - EXCERPT_BYTES + 1, lit(1))
        ).cast("int")
        + 1
    )
    excerpts = (
        docs.filter(col("lang").isNotNull() & _has_letter())
        .select(
            "lang", substring(text_bytes, start, lit(EXCERPT_BYTES)).alias("excerpt")
        )
        .withColumn("draw", uniform(["excerpt"], seed))
    )
    excerpt_counts = materialize_to_parquet(
        excerpts.groupBy("lang").agg(approx_count_distinct("draw").alias("size"))
    )
    candidates = join_lookup(excerpts, excerpt_counts, ["lang"]).filter(
        col("draw") * col("size") <= 1.25 * per_language + 20
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.distinct()
        .select("lang", "excerpt", rank.alias("turn"))
        .filter(col("turn") <= per_language)
    )


def fit_language_model(
    docs: DataFrame,
    per_language: int = 1000,
    max_examples: int = 50_000,
    hidden_size: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on (text, lang), skipping rows with a null ``lang`` or no letters.

    Sampling is based on a hash of the text: at most ``per_language`` excerpts of ``EXCERPT_BYTES`` per language, and
    ``max_examples`` in total. The model is deterministic regardless of row order. Training on many languages needs a
    larger ``hidden_size`` and more ``steps``.
    """
    sample = (
        _sample_excerpts(docs, per_language, seed)
        .orderBy("turn", "lang")
        .limit(max_examples)
        .collect()
    )
    languages = sorted({row.lang for row in sample})
    rng = np.random.default_rng(seed)
    network = ByteGru.random(max(len(languages), 1), hidden_size, hidden_size // 2, rng)
    if len(languages) > 1:
        windows, window_counts = _split_into_windows(
            [bytes(row.excerpt) for row in sample]
        )
        _train(
            network,
            windows,
            np.repeat([languages.index(row.lang) for row in sample], window_counts),
            steps,
            rng,
        )
    return LanguageModel(tuple(languages), network)


def _pool_predictions(
    network: ByteGru, texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean probabilities and the fraction of its bytes assigned to each label."""
    windows, window_counts = _split_into_windows(texts)
    window_sums = []
    for start in range(0, len(windows), _WINDOWS_AT_ONCE):
        batch = windows[start : start + _WINDOWS_AT_ONCE]
        probabilities = network.label(batch)
        non_padding_mask = np.ascontiguousarray(batch.T != PADDING)[:, None]
        is_top_label = (
            probabilities == probabilities.max(axis=1, keepdims=True)
        ) & non_padding_mask
        window_sums.append(
            np.stack(
                [
                    (probabilities * non_padding_mask).sum(axis=0).T,
                    is_top_label.sum(axis=0).T,
                ]
            )
        )
    totals = np.add.reduceat(
        np.concatenate(window_sums, axis=1),
        counts_to_offsets(window_counts)[:-1],
        axis=1,
    )
    return tuple(totals / np.maximum(totals.sum(axis=2, keepdims=True), 1e-9))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score, byte_shares) for every row, including rows with a null or duplicate id.

    ``score`` is the pooled probability of the most likely language, with ties broken by code point order.
    ``byte_shares`` maps each language to the fraction of bytes assigned to it, which reveals mixed-language texts. Long
    texts are not truncated. A text that is null or has no letters gets "und", with score 0 and null ``byte_shares``;
    so does every text if the model was trained on no languages.
    """
    network = model.network

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            pooled = _pool_predictions(network, to_utf8_bytes(chunk["text"]))
            arrays = [
                to_list_array(part.round(5).ravel(), np.full(len(part), part.shape[1]))
                for part in pooled
            ]
            yield pa.record_batch(
                [chunk["doc_id"], chunk["known"], *arrays],
                ["doc_id", "known", "chances", "shares"],
            )

    is_identifiable = col("known")
    max_probability = array_max("chances")
    languages = lit(list(model.languages or [UNDETERMINED]))
    top_language = element_at(
        languages, array_position("chances", max_probability).cast("int")
    )
    return (
        docs.select(
            col("doc_id").cast("long"),
            "text",
            (_has_letter() & lit(bool(model.languages))).alias("known"),
        )
        .mapInArrow(
            predict_batches,
            "doc_id long, known boolean, chances array<double>, shares array<double>",
        )
        .select(
            "doc_id",
            when(is_identifiable, top_language)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(is_identifiable, max_probability).otherwise(0.0).alias("score"),
            when(is_identifiable, map_from_arrays(languages, "shares")).alias(
                "byte_shares"
            ),
        )
    )
