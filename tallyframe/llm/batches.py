"""Turn Arrow batches of texts into NumPy arrays of 64-bit word hashes, inside a task."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyframe.runtime import register_module_by_value

register_module_by_value(__name__)

CHUNK_BYTES = 1 << 20
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if fold_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


# Byte translations that turn each separator into a space. Characters beyond ASCII are always part of a word.
PRESERVE_CASE = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
LETTERS_AND_DIGITS = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), fold_case=True
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, end to end. Text ``i`` has those from ``bounds[i]`` up to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], piece_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into pieces of about ``piece_bytes`` of ``text``, which bounds the working arrays."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        firsts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // piece_bytes, prepend=-1)
        )
        for first, count in zip(
            firsts, np.diff(firsts, append=len(sizes)), strict=True
        ):
            yield batch.slice(first, count)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Give the bytes of each text; a null text has none."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one to one onto 64-bit hashes, with the published constants of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs. ``first`` must be hashes already."""
    return splitmix64(
        first * np.uint64(0xD1342543DE82EF95) + second.astype(np.uint64, copy=False)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Give the borders of groups that lie end to end: [2, 3] becomes [0, 2, 5]."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Number the members of groups that lie end to end: [2, 3] becomes [0, 1, 0, 1, 2]."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Cut values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def split_words(texts: pa.Array, alphabet: bytes) -> TokenizedTexts:
    """Find and hash every word of every text. Words of any length are hashed whole, eight bytes at a time."""
    raw = to_utf8_bytes(texts)
    joined = b" ".join([b"", *raw, b" " * 8]).translate(alphabet)
    data = np.frombuffer(joined, np.uint8)
    inside = data != _SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts

    eights = np.ndarray(len(data) - 7, "<u8", joined, strides=(1,))
    hashes = splitmix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    longer = np.flatnonzero(lengths > 8)
    further = (lengths[longer] - 1) // 8
    word = np.repeat(longer, further)
    offset = 8 * (positions_within_groups(further) + 1)
    rest = (
        eights[starts[word] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
    )
    np.add.at(hashes, word, combine_hashes(splitmix64(rest), offset))

    bounds = np.searchsorted(
        starts, counts_to_offsets(np.array([len(text) + 1 for text in raw]))
    )
    return TokenizedTexts(combine_hashes(hashes, lengths), bounds, data, starts, ends)
