"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for a collection of texts.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Columns are processed from last to first, and each
iteration inserts one suffix per text, one symbol longer than the previous one. The partial BWT is kept in a file that
is only accessed sequentially, so an iteration holds just one segment and one position per text in memory.
Each iteration is a single pass that merges in the new suffixes and uses running symbol counts to position the next ones.
"""

from __future__ import annotations

import io
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from densefit.llm.texts import Texts, counts_to_bounds

SEGMENT_ENTRIES = 1 << 19
_SYMBOLS = np.arange(256, dtype=np.uint8)
_NO_BYTES = pa.scalar(b"")


@dataclass(frozen=True)
class CollectionIndex:
    """The BWT (``symbols``) and LCP array (``common``) over all suffixes in sorted order.

    Every text ends in a unique sentinel that sorts before all bytes. ``whole`` holds the position of each text's
    full-length suffix, whose BWT symbol is only a placeholder.
    """

    symbols: np.ndarray
    common: np.ndarray
    whole: np.ndarray

    def successors(self) -> np.ndarray:
        """Map each non-empty suffix's position to the position of the next shorter suffix of the same text."""
        keys = self.symbols.astype(np.uint16) + 1
        keys[self.whole] = 0
        return np.argsort(keys, kind="stable")


def build_index(texts: Texts, max_lcp: int, folder: str | None) -> CollectionIndex:
    """Build the index for one or more texts, capping LCP values at ``max_lcp``.

    Uses two anonymous temporary files in ``folder``, deleted on close, or in-memory buffers if no folder is given.
    """
    _raise_malloc_trim_threshold()
    by_length = np.argsort(-np.diff(texts.bounds), kind="stable")
    lengths = np.diff(texts.bounds)[by_length]
    starts = texts.bounds[by_length]
    record_dtype = np.min_scalar_type(max_lcp << 8 | 0xFF)
    with _open_temp_file(folder) as file_a, _open_temp_file(folder) as file_b:
        current_bwt, next_bwt = _TransformFile(file_a, record_dtype), _TransformFile(
            file_b, record_dtype
        )
        next_suffixes = _Suffixes(*np.empty((4, 0), np.int64))
        for column in range(lengths[0], -1, -1):
            # Insert each text's empty suffix at its own last column, so all texts finish in the same iteration.
            suffixes = next_suffixes.after_empty_ones(
                np.count_nonzero(lengths >= column)
            )
            symbols = (
                texts.data[starts[suffixes.texts] + column - 1]
                if column
                else np.zeros(len(suffixes.texts), np.uint8)
            )
            counts = _RunningCounts(len(symbols), max_lcp)
            next_bwt.write(
                counts.passed(*merged)
                for merged in _merge(current_bwt, suffixes, symbols)
            )
            current_bwt, next_bwt, next_suffixes = (
                next_bwt,
                current_bwt,
                counts.one_longer(suffixes.texts, symbols),
            )
        records = np.concatenate([segment for _, segment in current_bwt.segments()])
    return CollectionIndex(
        records.astype(np.uint8),
        records >> 8,
        suffixes.places[np.argsort(by_length[suffixes.texts])],
    )


class _Suffixes(NamedTuple):
    """One iteration's suffixes, sorted by ``places``, with their LCPs to the suffixes ``before`` and ``after``."""

    texts: np.ndarray
    places: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def after_empty_ones(self, num_texts: int) -> _Suffixes:
        """Prepend empty suffixes for newly active texts and shift existing positions by ``num_texts``."""
        new_text_ids = np.arange(len(self.texts), num_texts)
        empty_suffixes = new_text_ids, new_text_ids, 0 * new_text_ids, 0 * new_text_ids
        return _Suffixes(
            *map(
                np.append, empty_suffixes, self._replace(places=self.places + num_texts)
            )
        )


class _TransformFile:
    """A sequential file of records that pack the BWT symbol into the low byte and the LCP into the higher bytes."""

    def __init__(self, file: BinaryIO, record: np.dtype):
        self.file = file
        self.record = record
        self.size = 0

    def segments(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(offset, segment)`` pairs. The last segment is never full and may be empty."""
        self.file.seek(0)
        for offset in range(0, self.size + 1, SEGMENT_ENTRIES):
            segment = np.empty(min(SEGMENT_ENTRIES, self.size - offset), self.record)
            self.file.readinto(segment)
            yield offset, segment

    def write(self, segments: Iterator[np.ndarray]) -> None:
        self.file.seek(0)
        self.size = (
            sum(self.file.write(segment) for segment in segments)
            // self.record.itemsize
        )


def _raise_malloc_trim_threshold() -> None:
    """Allocate and free a large block so that glibc stops releasing each segment's memory to the OS.

    Otherwise, the resulting page faults take nearly as long as building the index itself.
    """
    np.empty(30 << 20, np.uint8)


def _open_temp_file(folder: str | None) -> BinaryIO:
    return tempfile.TemporaryFile(dir=folder) if folder else io.BytesIO()


class _RunningCounts:
    """Tracks symbol counts and LCP minima while a BWT is written, to position the next suffixes (LF mapping).

    Once a suffix is extended by its BWT symbol, its rank among suffixes starting with that symbol is the number of
    earlier occurrences of the symbol. Its LCP with each neighbor is one more than the minimum LCP back to the symbol's
    previous occurrence or up to its next one. If there is no such occurrence, the minimum is treated as -1.
    """

    def __init__(self, num_suffixes: int, max_lcp: int):
        self._done, self._max_common = 0, max_lcp
        self._ranks, self._before, self._after = np.full((3, num_suffixes + 1), -1)
        # Per symbol: count, minimum LCP since its last occurrence, and the new suffix there (or the dummy slot, -1).
        self._seen, (self._least_since, self._waiting) = np.zeros(
            256, np.int64
        ), np.full((2, 256), -1)

    def passed(self, segment: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Update the state from a segment and the ``positions`` of its new suffixes, and return it unchanged."""
        symbols = segment.astype(np.uint8)
        lcp = np.empty(len(segment) + 1, segment.dtype)
        np.right_shift(segment, 8, out=lcp[:-1])
        lcp[-1] = self._max_common
        runs = _SymbolRuns(symbols)
        bounds = runs.piles
        new_symbols = symbols[positions].astype(np.intp)

        symbol_counts = np.diff(runs.counted[bounds])
        present = np.flatnonzero(symbol_counts)
        first_positions = runs.starts(bounds[present])
        last_positions = runs.ends(bounds[present + 1] - 1) - 1
        self._least_since[present] = np.minimum(
            self._least_since[present], _prefix_minima(lcp, first_positions)
        )
        self._after[self._waiting[present]] = self._least_since[present]

        batch, (run_ids, n_before, n_after) = slice(
            self._done, self._done + len(positions)
        ), runs.locate(positions)
        self._ranks[batch] = (
            (self._seen - runs.counted[bounds[:-1]])[new_symbols]
            + runs.counted[run_ids]
            + n_before
        )
        # Within a run, the symbol's previous and next occurrences are the adjacent entries.
        lcp_before = self._before[batch]
        lcp_after = self._after[batch]
        lcp_before[:], lcp_after[:] = lcp[positions], lcp[positions + 1]
        is_first = (n_before == 0) & (run_ids == bounds[new_symbols])
        is_last = (n_after == 0) & (run_ids + 1 == bounds[1:][new_symbols])
        heads = np.flatnonzero((n_before == 0) & ~is_first)
        tails = np.flatnonzero((n_after == 0) & ~is_last)
        lcp_before[heads] = _range_minima(
            lcp, runs.ends(run_ids[heads] - 1), positions[heads] + 1
        )
        lcp_after[tails] = _range_minima(
            lcp, positions[tails] + 1, runs.starts(run_ids[tails] + 1) + 1
        )
        lcp_before[is_first], lcp_after[is_last] = (
            self._least_since[new_symbols[is_first]],
            -1,
        )

        np.minimum(self._least_since, lcp.min(), out=self._least_since)
        self._least_since[present], self._waiting[present] = (
            _suffix_minima(lcp, last_positions),
            -1,
        )
        self._waiting[new_symbols[is_last]] = self._done + np.flatnonzero(is_last)
        self._seen += symbol_counts
        self._done += len(positions)
        return segment

    def one_longer(self, text_ids: np.ndarray, symbols: np.ndarray) -> _Suffixes:
        """Return the next iteration's suffixes, with their positions among the non-empty suffixes."""
        order = _argsort_symbols(symbols)
        positions = counts_to_bounds(self._seen)[symbols[order]] + self._ranks[order]
        lcps = (
            np.minimum(min_lcp[order] + 1, self._max_common)
            for min_lcp in (self._before, self._after)
        )
        return _Suffixes(text_ids[order], positions, *lcps)


class _SymbolRuns:
    """Run-length encoding of a segment, with run IDs assigned in symbol order.

    Similar texts produce long runs, so there are far fewer runs to count than symbols. ``piles[s]`` is the first run ID
    for symbol ``s``, and ``counted[r]`` is the total length of all runs with an ID below ``r``.
    """

    def __init__(self, symbols: np.ndarray):
        is_boundary = np.ones(len(symbols) + 1, bool)
        np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
        self._edges = np.flatnonzero(is_boundary)
        run_symbols = symbols.take(self._edges[:-1], mode="wrap")
        self._order = _argsort_symbols(run_symbols)
        self.piles = np.append(
            run_symbols.searchsorted(_SYMBOLS, sorter=self._order), len(run_symbols)
        )
        self.counted = np.cumulative_sum(
            np.diff(self._edges).take(self._order, mode="wrap"), include_initial=True
        )

    def starts(self, run_ids: np.ndarray) -> np.ndarray:
        return self._edges[self._order[run_ids]]

    def ends(self, run_ids: np.ndarray) -> np.ndarray:
        return self._edges[self._order[run_ids] + 1]

    def locate(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's run ID and the number of symbols before and after it in that run."""
        run_ids = np.empty(len(self._order), np.int32)
        run_ids[self._order] = np.arange(len(run_ids), dtype=np.int32)
        runs = self._edges.searchsorted(positions, "right") - 1
        return (
            run_ids[runs].astype(np.intp),
            positions - self._edges[runs],
            self._edges[runs + 1] - 1 - positions,
        )


def _merge(
    bwt: _TransformFile, suffixes: _Suffixes, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge new suffixes into the BWT, yielding each segment with the positions of its inserted records."""
    records = suffixes.before << 8 | symbols
    insert_at = suffixes.places - np.arange(len(symbols))
    precedes_existing = insert_at < np.append(insert_at[1:], bwt.size)
    update_at = insert_at[precedes_existing]
    lcp_bits = suffixes.after[precedes_existing] << 8
    for offset, segment in bwt.segments():
        batch = slice(*np.searchsorted(update_at, [offset, offset + SEGMENT_ENTRIES]))
        segment[update_at[batch] - offset] = (
            segment[update_at[batch] - offset] & 0xFF | lcp_bits[batch]
        )
        low, high = np.searchsorted(insert_at, [offset, offset + SEGMENT_ENTRIES])
        if len(segment) or low < high:
            yield _insert_sorted(
                segment, insert_at[low:high] - offset, records[low:high]
            ), suffixes.places[low:high] - offset - low


def _insert_sorted(
    values: np.ndarray, before: np.ndarray, new_values: np.ndarray
) -> np.ndarray:
    """Like ``np.insert`` for ascending positions. Joining slices as strings copies them in bulk and avoids a mask."""

    def to_binary_slices(array: np.ndarray, split_points: np.ndarray) -> pa.Array:
        offsets = (
            np.concatenate([[0], split_points, [len(array)]]) * array.itemsize
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(split_points) + 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(array)],
        )

    insertions = to_binary_slices(
        new_values.astype(values.dtype), np.arange(1, len(new_values) + 1)
    )
    joined = pc.binary_join_element_wise(
        to_binary_slices(values, before), insertions, _NO_BYTES
    )
    return np.frombuffer(
        joined.buffers()[2], values.dtype, len(values) + len(new_values)
    )


def _argsort_symbols(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the symbols. NumPy uses a comparison-free radix sort for single bytes."""
    return np.argsort(symbols, kind="stable")


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range, given in ascending order. Reversing them makes ``reduceat`` skip the gaps."""
    return np.minimum.reduceat(values, np.column_stack([starts, ends])[::-1].ravel())[
        -2::-2
    ]


def _prefix_minima(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the minimum value up to and including each position. Positions must be distinct."""
    order = np.argsort(positions)
    minima = np.empty(len(order), np.int64)
    minima[order] = np.minimum.accumulate(
        np.minimum.reduceat(values, np.append(0, positions[order] + 1))[:-1]
    )
    return minima


def _suffix_minima(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the minimum value strictly after each position. Positions must be distinct."""
    order = np.argsort(positions)
    minima = np.empty(len(order), np.int64)
    minima[order[::-1]] = np.minimum.accumulate(
        np.minimum.reduceat(values, positions[order] + 1)[::-1]
    )
    return minima
