"""HyperMinHash sketches of shingle sets (Yu and Weber, 2020), computed one batch of texts at a time.

The leading bits of a shingle's hash select a bucket. Each bucket's minimum hash is compressed into a 16-bit register
that stores only the leading zero count and the ten bits after the first set bit. An empty bucket's register is 0.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyframe.llm.batches import (
    LOWER_CASE,
    counts_to_offsets,
    combine_hashes,
    positions_within_groups,
    splitmix64,
    split_words,
)
from tallyframe.runtime import register_module_by_value

register_module_by_value(__name__)

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Registers of two unrelated sets of equal size collide with this probability, divided by 2 ** MANTISSA_BITS.
_COLLISION_RATE = 0.169919487159739
# Row i is the order in which buckets are probed for a non-empty register when bucket i is empty.
_DENSIFICATION_ORDER = np.argsort(
    splitmix64(np.arange(BUCKETS * BUCKETS)).reshape(BUCKETS, BUCKETS), axis=1
).astype(np.uint8)


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingle hashes, concatenated, and the number of hashes per text."""

    hashes: np.ndarray
    sizes: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Hash each text's distinct ``shingle_words``-word shingles. A shorter text has one, or none if it has no words."""
    words = split_words(texts, LOWER_CASE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = np.repeat(words.bounds[:-1], shingle_counts) + positions_within_groups(
        shingle_counts
    )
    word_counts = np.repeat(words.counts, shingle_counts)
    hashes = words.hashes[starts]
    for shift in range(1, shingle_words):
        hashes = combine_hashes(
            hashes,
            words.hashes.take(starts + shift, mode="clip") * (word_counts > shift),
        )

    offsets = counts_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        hashes[start:end].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return ShingleSets(
        hashes[is_first_occurrence],
        np.diff(counts_to_offsets(is_first_occurrence)[offsets]),
    )


def compute_registers(shingle_sets: ShingleSets) -> np.ndarray:
    """Compute each set's sketch as a row of ``BUCKETS`` registers."""
    register_indices = np.repeat(
        np.arange(len(shingle_sets.sizes)) * BUCKETS, shingle_sets.sizes
    )
    register_indices += (shingle_sets.hashes >> np.uint64(64 - BUCKET_BITS)).astype(
        np.int64
    )
    min_hashes = np.ones(len(shingle_sets.sizes) * BUCKETS)
    np.minimum.at(
        min_hashes,
        register_indices,
        ((shingle_sets.hashes & np.uint64(2**52 - 1)) + 0.5) / 2**52,
    )
    fraction, exponent = np.frexp(min_hashes)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (
        ((1 - exponent) << MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(-1, BUCKETS)
    )


def compute_band_keys(registers: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of ``band_rows`` registers into one LSH key.

    Sketches are densified first (Shrivastava, 2017): each empty bucket copies the register of a non-empty one, so that
    even short texts agree on a register with a probability equal to their similarity.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for attempt in range(BUCKETS):
        probed = registers[rows, _DENSIFICATION_ORDER[buckets, attempt]]
        densified[rows, buckets] = probed
        rows = rows[probed == 0]
        buckets = buckets[probed == 0]
        if not len(rows):
            break
    num_bands = BUCKETS // band_rows
    keys = splitmix64(np.arange(num_bands))
    for row in range(band_rows):
        keys = combine_hashes(
            keys, densified[:, row * num_bands : (row + 1) * num_bands]
        )
    return keys.view(np.int64)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to several others, corrected for collisions. No set may be empty."""
    is_occupied = sketch != 0
    matches = np.count_nonzero((other_sketches == sketch) & is_occupied, axis=1)
    occupied_in_either = np.count_nonzero(other_sketches | sketch, axis=1)
    occupied_in_both = (
        np.count_nonzero(other_sketches, axis=1)
        + is_occupied.sum()
        - occupied_in_either
    )
    size_ratio = other_sizes / size
    expected_collisions = (
        occupied_in_both
        * _COLLISION_RATE
        / 2**MANTISSA_BITS
        * 4
        * size_ratio
        / (1 + size_ratio) ** 2
    )
    return (matches - expected_collisions) / occupied_in_either
