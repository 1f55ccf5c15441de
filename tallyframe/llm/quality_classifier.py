"""Grade texts by ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed text features produces a score, and ordered thresholds map it to grades:
P(grade > k) = sigmoid(score - threshold[k]). Binary word features let a single offensive word count in a text of any
length, and word shape frequencies capture all-caps text, stray symbols and consecutive repeated words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, xxhash64

from tallyframe.llm.batches import (
    PRESERVE_CASE,
    LETTERS_AND_DIGITS,
    to_list_array,
    counts_to_offsets,
    chunk_batches,
    splitmix64,
    split_words,
)
from tallyframe.llm.text import has_word, null_to_empty
from tallyframe.runtime import register_module_by_value, materialize_to_parquet

register_module_by_value(__name__)

FEATURE_BITS = 22
# Shape frequencies are at most 1, so scale them up to compete with the many active word features under one L1 penalty.
SHARE_SCALE = 8.0


def _byte_shape(byte: int) -> int:
    character = chr(byte)
    if byte >= 128 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.int64)


@dataclass(frozen=True)
class SparseFeatures:
    """A CSR-style sparse matrix: ``counts`` entries per row, feature indices in ``slots`` and data in ``values``."""

    counts: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``. Every row must have at least one feature."""
        return np.add.reduceat(
            weights[self.slots] * self.values, counts_to_offsets(self.counts)[:-1]
        )


def extract_hashed_features(texts: pa.Array) -> SparseFeatures:
    """Extract hashed features for each text: word presence, word shape frequencies and a log-scale length bucket."""

    def count_features(
        row_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        feature_indices = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        return np.unique(row_ids << FEATURE_BITS | feature_indices, return_counts=True)

    normalized_words = split_words(texts, LETTERS_AND_DIGITS)
    raw_words = split_words(texts, PRESERVE_CASE)
    row_ids = raw_words.rows
    shapes = (
        (raw_words.hashes == np.roll(raw_words.hashes, 1))
        & (np.diff(row_ids, prepend=-1) == 0)
    ).astype(np.int64)
    for positions in (
        raw_words.starts,
        (raw_words.starts + raw_words.ends) // 2,
        raw_words.ends - 1,
    ):
        shapes = shapes << 8 | _SHAPES[raw_words.data[positions]]
    word_keys, _ = count_features(normalized_words.rows, normalized_words.hashes)
    length_keys, _ = count_features(
        np.arange(len(texts)), splitmix64(-1 - np.frexp(raw_words.counts)[1])
    )
    shape_keys, shape_counts = count_features(row_ids, splitmix64(shapes))
    shape_freqs = (
        SHARE_SCALE * shape_counts / raw_words.counts[shape_keys >> FEATURE_BITS]
    )

    keys = np.concatenate([word_keys, length_keys, shape_keys])
    values = np.concatenate(
        [np.ones(len(keys) - len(shape_freqs)), shape_freqs]
    ).astype(np.float32)
    order = np.argsort(keys, kind="stable")
    feature_indices = (keys[order] & (1 << FEATURE_BITS) - 1).astype(np.int32)
    return SparseFeatures(
        np.bincount(keys >> FEATURE_BITS), feature_indices, values[order]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the sorted training grades, the thresholds between them and the non-zero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade, with one row per score."""
        edges = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return np.diff(_sigmoid(edges - scores[:, None]), axis=1)


def compute_loss_gradients(
    scores: np.ndarray, labels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to scores and thresholds. ``labels`` are 0-based."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    upper_cdf = _sigmoid(edges[labels + 1] - scores)
    lower_cdf = _sigmoid(edges[labels] - scores)
    gap_terms = np.exp(-np.diff(edges)) / -np.expm1(-np.diff(edges))
    upper_grad = np.bincount(labels, upper_cdf - 1 - gap_terms[labels], len(edges) - 1)
    lower_grad = np.bincount(labels, lower_cdf + gap_terms[labels], len(edges) - 1)
    return 1 - upper_cdf - lower_cdf, upper_grad[:-1] + lower_grad[1:]


def _run_proximal_adam(
    features: SparseFeatures, labels: np.ndarray, l1_penalty: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the L1-regularised loss using proximal Adam with learning rate warmup and decay.

    Thresholds are parameterised as the first threshold and the logarithms of the gaps, which keeps them ordered.
    """
    n_features = features.slots.max() + 1
    n_thresholds = labels.max()
    params, first_moment, second_moment = np.zeros(
        (3, n_features + n_thresholds), np.float32
    )

    def get_thresholds() -> np.ndarray:
        return np.cumsum(
            np.concatenate(
                [params[n_features : n_features + 1], np.exp(params[n_features + 1 :])]
            ),
            dtype=float,
        )

    for step in range(1, steps + 1):
        score_grad, threshold_grad = compute_loss_gradients(
            features.times(params), labels, get_thresholds()
        )
        grad = np.zeros_like(params)
        np.add.at(
            grad,
            features.slots,
            np.repeat(score_grad.astype(np.float32), features.counts) * features.values,
        )
        grad[n_features:] = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1], np.exp(params[n_features + 1 :])]
        )
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        step_size = (
            0.3
            * min(step / 20, 1 - step / (steps + 1))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + l1_penalty + 1e-6)
        )
        params -= step_size * first_moment
        params[:n_features] -= np.clip(
            params[:n_features],
            -l1_penalty * step_size[:n_features],
            l1_penalty * step_size[:n_features],
        )
    return params[:n_features], get_thresholds()


def _sample_training_examples(
    docs: DataFrame, ratings: DataFrame, max_examples: int
) -> pa.Table:
    """Sample training examples and collect them as (doc_id, grade, slots, values), sorted by id."""
    min_grades = (
        ratings.filter(col("grade").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("grade").cast("long").alias("grade"))
    )
    matched_grades = min_grades.join(docs.select("doc_id"), "doc_id", "semi")
    sample = broadcast(
        materialize_to_parquet(
            matched_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
    )
    texts = (
        docs.select("doc_id", "text")
        .filter(col("text").isNotNull())
        .join(sample, "doc_id")
    )
    examples = texts.groupBy(col("doc_id").cast("long"), "grade").agg(
        F.min("text").alias("text")
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            features = extract_hashed_features(chunk["text"])
            feature_columns = {
                "slots": to_list_array(features.slots, features.counts),
                "values": to_list_array(features.values, features.counts),
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "grade": chunk["grade"]} | feature_columns
            )

    schema = "doc_id long, grade long, slots array<int>, values array<float>"
    return examples.mapInArrow(featurize_batches, schema).toArrow().sort_by("doc_id")


def _fit(sample: pa.Table, l1_penalty: float, steps: int) -> OrdinalModel:
    grades, labels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            grades, np.empty(0), np.empty(0, np.int32), np.empty(0, np.float32)
        )
    encoded = pc.list_flatten(sample["slots"]).dictionary_encode().combine_chunks()
    counts = pc.list_value_length(sample["slots"])
    values = pc.list_flatten(sample["values"])
    features = SparseFeatures(
        counts.to_numpy(), encoded.indices.to_numpy(), values.to_numpy()
    )
    weights, thresholds = _run_proximal_adam(features, labels, l1_penalty, steps)
    return OrdinalModel(
        grades,
        thresholds,
        encoded.dictionary.to_numpy()[weights != 0],
        weights[weights != 0],
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 12_000,
    l1_penalty: float = 1.0,
    steps: int = 150,
) -> OrdinalModel:
    """Fit a model to the documents labelled in ``ratings`` (doc_id, grade), where higher integer grades are better.

    Up to ``max_examples`` rated documents are sampled by id hash, and features of their full texts are collected to
    the driver. Rows with a null id, grade or text are ignored. An id with multiple ratings uses the lowest grade, and
    an id with multiple texts contributes one example.
    """
    model = _fit(
        _sample_training_examples(docs, ratings, max_examples), l1_penalty, steps
    )
    # Arrow would otherwise retain the sample's memory for the rest of the job.
    pa.default_memory_pool().release_unused()
    return model


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return (doc_id, score, expected_grade, tail_probability, kept) per row, including null and duplicate ids.

    ``tail_probability`` is P(grade >= ``min_grade``), and a document is kept if it is at least ``min_probability``.
    Null, empty and blank texts get null predictions and are not kept; long texts are not truncated. A model trained on
    one grade always predicts it; one trained on no examples returns null predictions and keeps every non-blank text.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        weights = np.zeros(1 << FEATURE_BITS)
        weights[local_model.slots] = local_model.weights
        for chunk in chunk_batches(batches):
            scores = extract_hashed_features(chunk["text"]).times(weights)
            probs = local_model.probabilities(scores)[:, : len(local_model.grades)]
            null_mask = ~chunk["readable"].to_numpy(zero_copy_only=False) | (
                len(local_model.grades) == 0
            )
            predictions = (
                scores,
                probs @ local_model.grades,
                np.minimum(probs @ (local_model.grades >= min_grade), 1),
            )
            columns = [
                chunk["doc_id"],
                *(pa.array(values, mask=null_mask) for values in predictions),
                chunk["readable"],
            ]
            yield pa.record_batch(
                columns,
                ["doc_id", "score", "expected_grade", "tail_probability", "readable"],
            )

    texts = docs.select(
        col("doc_id").cast("long"),
        "text",
        has_word(null_to_empty("text")).alias("readable"),
    )
    schema = "doc_id long, score double, expected_grade double, tail_probability double, readable boolean"
    should_keep = coalesce(col("tail_probability") >= min_probability, "readable")
    return (
        texts.mapInArrow(predict_batches, schema)
        .withColumn("kept", should_keep)
        .drop("readable")
    )
