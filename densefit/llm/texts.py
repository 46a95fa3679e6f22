"""Executor-side helpers for vectorized word splitting and hashing over batches of texts.

Ragged arrays are stored as flat values plus offsets (``bounds``): row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from densefit.functions.hashing import scramble

# Lookup tables that flag which byte values can be part of a word.
NOT_WHITE_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Unicode scripts that are written without spaces between words.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 24


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as a contiguous byte buffer with row offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def marked(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes flagged in the 256-entry lookup table ``byte_class``."""
        return np.frombuffer(self.data.tobytes().translate(byte_class), bool)

    def words(self, byte_class: bytes = NOT_WHITE_SPACE) -> Words:
        """Split each text into words, defined as maximal runs of bytes in ``byte_class``."""
        in_word = self.marked(byte_class)
        continues = np.zeros(len(in_word) + 1, bool)
        continues[1:-1] = in_word[:-1] & in_word[1:]
        continues[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        ends = np.flatnonzero(in_word & ~continues[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))

    def cut(self, bounds: np.ndarray) -> pa.LargeStringArray:
        """Return a zero-copy array of the strings between consecutive byte offsets."""
        return pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self.data)
        )

    def spellings(self, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Normalize the words at byte offsets ``starts`` to lowercase letters and return (vocabulary, indices)."""
        raw_words = self.cut(np.append(starts, len(self.data))).dictionary_encode()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw_words.dictionary), r"\PL+", ""
        ).dictionary_encode()
        return (
            normalized.dictionary.cast(pa.string()),
            normalized.indices.take(raw_words.indices).to_numpy(),
        )

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), byte_offsets
        )


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch of texts, with ``bounds`` giving each text's range of words."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def cut_at(self, offsets: np.ndarray) -> Words:
        """Split words at the given byte offsets, which must be ascending and fall inside words."""
        word_indices = rows_at(self.starts, offsets)
        starts = np.insert(self.starts, word_indices + 1, offsets)
        ends = np.insert(self.ends, word_indices, offsets)
        return Words(
            self.texts, starts, ends, np.searchsorted(starts, self.texts.bounds)
        )

    def coded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words. Unlike hashes, dictionary indices cannot collide."""
        with_gaps = self.texts.cut(
            np.append(np.column_stack([self.starts, self.ends]), len(self.texts.data))
        )
        return (
            with_gaps.take(np.arange(0, len(with_gaps), 2))
            .cast(pa.string())
            .dictionary_encode()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Short words are hashed in vectorized passes of eight bytes."""
        padded = self.texts.data.tobytes() + bytes(8)
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = scramble(lengths.astype(np.uint64))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            block = (
                uint64_view[self.starts[active] + offset]
                & _LOW_BYTES[np.minimum(lengths[active] - offset, 8)]
            )
            hashes[active] = scramble(hashes[active] ^ block)
        for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                padded[self.starts[index] : self.ends[index]]
            )
        return hashes


def normalized_words(column: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, for comparisons that ignore case and punctuation.

    In scripts written without spaces, each character is treated as a word.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(column), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    if Texts.of(normalized).data.max(initial=0) >= 0xE0:
        normalized = pc.replace_substring_regex(normalized, _UNSPACED, r" \0 ")
    return Texts.of(normalized).words(NOT_PUNCTUATION)


def padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the flat code points and word offsets."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    code_points = np.frombuffer(
        Texts.of(padded).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, counts_to_bounds(pc.utf8_length(padded).to_numpy())


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of every sliding window of ``window_size`` values, indexed by start position.

    Each step doubles the covered length. Up to eight single-byte values are bit-packed before any hashing is needed.
    """
    hashes, covered = values.astype(np.uint64), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        covered += step
        if values.itemsize == 1 and covered <= 8:
            hashes = hashes[:-step] << 8 * step | hashes[step:]
        else:
            hashes = scramble(hashes[:-step]) + hashes[step:]
    return scramble(hashes)


def window_starts(
    bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of all sliding windows that fit within a row, and their row offsets."""
    counts = np.maximum(np.diff(bounds) - window_size + 1, 0)
    return concat_ranges(bounds[:-1], counts), counts_to_bounds(counts)


def counts_to_bounds(counts) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def rows_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index of each given position in the flat array."""
    return np.searchsorted(bounds, positions, "right") - 1


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    is_nonempty = np.diff(bounds) > 0
    sums = np.zeros(len(is_nonempty), dtype)
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def equal_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Group rows into consecutive ranges of about ``size`` elements, without splitting any row."""
    return pairwise(equal_run_bounds(bounds[:-1] // size).tolist())


class HashIndex:
    """Static lookup index over 64-bit hashes. A bitmap filter rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        prefix_bits = min(len(hashes).bit_length() + 5, 24)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as (ascending positions in ``hashes``, positions in the indexed array)."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._sorted, hashes[candidates])
        counts = np.searchsorted(self._sorted, hashes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]
