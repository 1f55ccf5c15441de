"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Within each window of words, only the k-gram with the minimum hash is kept as a fingerprint. Two texts that share a full
window select the same k-gram, so a join on fingerprints finds every shared window. Each candidate match is then
extended word by word in both directions, and is kept if it is at least one window long.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    sort_array,
    zip_with,
)

from tallyframe.llm.batches import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    to_list_array,
    combine_hashes,
    chunk_batches,
    positions_within_groups,
    split_words,
)
from tallyframe.llm.text import total_span_length, merge_spans, span
from tallyframe.operators.joins import join_lookup
from tallyframe.runtime import register_module_by_value, materialize_to_parquet

register_module_by_value(__name__)

# Number of address bits in the bitset (16 MiB) that prefilters document fingerprints before the join. A benchmark that
# saturates the bitset only lets more false positives through to the join.
PREFILTER_BITS = 27

_FINGERPRINT_SCHEMA = "struct<fingerprint: long, window: int, place: int, before: array<long>, onward: array<long>>"
_KGRAM_HASH_MULTIPLIER = np.uint64(0x9FB21C651E98DF25)


def choose_kgram_size(window: int) -> int:
    """Choose k: long enough that chance matches are rare, short enough that a window holds several k-grams."""
    return window // 2 + 1


def winnow(words: TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the minimum k-gram in each ``window``-word window, taking the last on ties."""
    k = choose_kgram_size(window)
    num_windows = len(words.hashes) - window + 1
    if num_windows < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    kgram_hashes = words.hashes[: num_windows + window - k].copy()
    for shift in range(1, k):
        kgram_hashes *= _KGRAM_HASH_MULTIPLIER
        kgram_hashes += words.hashes[shift : shift + len(kgram_hashes)]

    min_hashes = kgram_hashes[:num_windows].copy()
    offsets = np.zeros(num_windows, np.int32)
    for shift in range(1, window - k + 1):
        candidates = kgram_hashes[shift : shift + num_windows]
        np.maximum(offsets, (candidates <= min_hashes) * np.int32(shift), out=offsets)
        np.minimum(min_hashes, candidates, out=min_hashes)
    rows = words.rows
    valid_starts = np.flatnonzero(rows[:num_windows] == rows[window - 1 :])
    is_selected = np.zeros(len(kgram_hashes), bool)
    is_selected[valid_starts + offsets[valid_starts]] = True
    positions = np.flatnonzero(is_selected)
    return positions, combine_hashes(kgram_hashes[positions], np.array([window]))


def _get_context_hashes(
    words: TokenizedTexts, starts: np.ndarray, counts: np.ndarray, step: int
) -> pa.Array:
    return to_list_array(
        words.hashes[
            np.repeat(starts, counts) + step * positions_within_groups(counts)
        ].view(np.int64),
        counts,
    )


def _extract_fingerprints(
    words: TokenizedTexts, window_sizes: Sequence[int], prefilter: np.ndarray | None
) -> pa.Array:
    """Return each text's fingerprints, with enough context word hashes to cover any window containing the k-gram."""
    winnowed = [winnow(words, window) for window in window_sizes]
    positions, fingerprints = (
        np.concatenate(part) for part in zip(*winnowed, strict=True)
    )
    window = np.repeat(
        np.array(window_sizes, np.int32), [len(part) for part, _ in winnowed]
    )
    selected = np.arange(len(positions))
    if prefilter is not None:
        address = fingerprints >> np.uint64(64 - PREFILTER_BITS)
        selected = np.flatnonzero(
            prefilter[address >> np.uint64(6)] >> (address & np.uint64(63))
            & np.uint64(1)
        )
    selected = selected[np.argsort(positions[selected], kind="stable")]
    positions, fingerprints, window = (
        positions[selected],
        fingerprints[selected],
        window[selected],
    )

    rows = np.searchsorted(words.bounds, positions, "right") - 1
    positions_in_text = positions - words.bounds[rows]
    fields = {
        "fingerprint": pa.array(fingerprints.view(np.int64)),
        "window": pa.array(window),
        "place": pa.array(positions_in_text, pa.int32()),
        "before": _get_context_hashes(
            words,
            positions - 1,
            np.minimum(positions_in_text, window - choose_kgram_size(window)),
            -1,
        ),
        "onward": _get_context_hashes(
            words, positions, np.minimum(words.bounds[rows + 1] - positions, window), 1
        ),
    }
    fingerprint_structs = pa.StructArray.from_arrays(
        list(fields.values()), list(fields)
    )
    return to_list_array(
        fingerprint_structs, np.bincount(rows, minlength=len(words.counts))
    )


def _fingerprint_texts(
    texts: DataFrame,
    key: str,
    window_sizes: Sequence[int],
    prefilter: Broadcast | None = None,
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = split_words(chunk["text"], LETTERS_AND_DIGITS)
            fingerprints = _extract_fingerprints(
                words, window_sizes, prefilter.value if prefilter else None
            )
            yield pa.record_batch(
                {key: chunk[key], "n_words": words.counts, "marks": fingerprints}
            )

    schema = f"{key} {texts.schema[key].dataType.simpleString()}, n_words long, marks array<{_FINGERPRINT_SCHEMA}>"
    return texts.select(key, "text").mapInArrow(fingerprint_batches, schema)


def _broadcast_prefilter(index: DataFrame) -> Broadcast:
    addresses = index.select(
        shiftrightunsigned("fingerprint", 64 - PREFILTER_BITS).alias("address")
    )
    bit_mask = expr("shiftleft(1L, cast(address % 64 as int))")
    nonzero_blocks = (
        addresses.groupBy(shiftright("address", 6)).agg(bit_or(bit_mask)).toArrow()
    )
    bitset = np.zeros(1 << (PREFILTER_BITS - 6), np.int64)
    bitset[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return index.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure each document's overlap with a benchmark of (item_id, text) rows, which may be of any size.

    Words are runs of letters and digits, with ASCII case folding. A word matches if it is part of ``window``
    consecutive words shared with an item, or of a shorter item matched in full. Every input row, even with a null or
    duplicate id, yields (doc_id, n_words, n_hit, items, spans, contaminated). The last three hold the sorted item ids
    as strings, the ranges of matched words, and whether those make up at least ``min_percent`` of the text.

    Null and empty texts have no words and match nothing; long texts are not truncated. Duplicate items count once.
    An item with a null id still matches words but is not listed in ``items``.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.select(col("item_id").cast("string").alias("item"), "text")
    item_window_size = least("n_words", lit(window))
    size_rows = (
        _fingerprint_texts(items, "item", [window])
        .select(item_window_size)
        .distinct()
        .collect()
    )
    window_sizes = sorted({row[0] for row in size_rows} - {0}) or [window]

    item_fingerprints = _fingerprint_texts(items, "item", window_sizes).select(
        "item", "n_words", inline("marks")
    )
    index = materialize_to_parquet(
        item_fingerprints.filter(col("window") == item_window_size)
        .selectExpr(
            "fingerprint",
            "window",
            "item",
            "before AS item_before",
            "onward AS item_onward",
        )
        .distinct()
    )
    doc_fingerprints = _fingerprint_texts(
        docs, "doc_id", window_sizes, _broadcast_prefilter(index)
    )
    doc_fingerprints = materialize_to_parquet(
        doc_fingerprints.withColumn("row", monotonically_increasing_id())
    )

    position = col("place")
    match_span = span(
        position - _common_prefix_length("before", "item_before"),
        position + _common_prefix_length("onward", "item_onward"),
    )
    matches = (
        join_lookup(
            doc_fingerprints.select("row", inline("marks")),
            index,
            ["fingerprint", "window"],
            "inner",
        )
        .withColumn("match", match_span)
        .filter(col("match.end") - col("match.start") >= col("window"))
        .groupBy("row")
        .agg(
            sort_array(collect_set("item")).alias("items"),
            merge_spans(collect_set("match")).alias("spans"),
        )
    )
    n_hit = col("n_hit")
    return (
        doc_fingerprints.drop("marks")
        .join(matches, "row", "left")
        .withColumns({name: coalesce(name, array()) for name in ("items", "spans")})
        .select(
            "doc_id",
            "n_words",
            total_span_length(col("spans")).alias("n_hit"),
            "items",
            "spans",
        )
        .withColumn(
            "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
        )
    )
