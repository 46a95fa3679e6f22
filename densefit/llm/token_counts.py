"""Count tokens with a finite-state transducer, without materializing them.

Running a transducer is sequential, since each state depends on the previous one. To parallelize it, texts are split
into short chunks. Each chunk produces a *state map* from every possible entry state to its exit state and the number
of tokens emitted. Map composition is associative, so a parallel prefix scan computes the cumulative count before each
chunk (Ladner and Fischer, 1980).
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from densefit.llm.documents import LARGE_CHUNK_BYTES, annotate, text_bytes
from densefit.llm.pieces import SPACE_MARK, load_model
from densefit.llm.texts import Texts, counts_to_bounds
from densefit.llm.transducer import END, FIRST_LETTER, START, PieceRules, Transducer

CHUNK_SYMBOLS = 128
CHUNKS_PER_SCAN = 1 << 13

# Each state takes about 1.5 KiB. Above this limit, a task clears its cached states and recompiles.
MAX_STATES = 100_000

_STATE_BITS = 32


class StateMaps(NamedTuple):
    """Transition tables with one row per chunk and one column per entry state.

    ``onward`` holds the index of the next chunk's entry state, and ``counts`` the number of tokens emitted.
    """

    onward: np.ndarray
    counts: np.ndarray

    def then(self, other: StateMaps) -> StateMaps:
        """Compose the maps row by row, applying ``self`` and then ``other``."""
        next_indices, counts = (
            np.take_along_axis(values, self.onward, axis=1) for values in other
        )
        return StateMaps(next_indices, self.counts + counts)

    def rows(self, row_slice: slice) -> StateMaps:
        return StateMaps(self.onward[row_slice], self.counts[row_slice])

    def scanned(self) -> StateMaps:
        """Compute the inclusive prefix scan in O(log n) steps: row ``i`` composes the maps of chunks 0 to ``i``."""
        if len(self.onward) == 1:
            return self
        odd = self.rows(np.s_[:-1:2]).then(self.rows(np.s_[1::2])).scanned()
        even = odd.rows(np.s_[: (len(self.onward) - 1) // 2]).then(
            self.rows(np.s_[2::2])
        )
        prefixes = StateMaps(self.onward.copy(), self.counts.copy())
        for values, odd_values, even_values in zip(prefixes, odd, even):
            values[1::2], values[2::2] = odd_values, even_values
        return prefixes


def count_tokens(
    documents: DataFrame, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` (matching SentencePiece's count) and ``over_limit`` (``n_tokens > limit``).

    BOS and EOS tokens aren't counted, and strings such as ``<s>`` are treated as ordinary text. Null or empty texts
    have zero bytes and tokens, and invalid UTF-8 is decoded as U+FFFD. Each text is counted in full regardless of
    length, using about twelve times its size in memory. Rows are independent, so duplicate rows are preserved and get
    identical results. Models other than plain BPE with byte fallback are rejected.
    """
    counted_df = annotate(
        documents, "n_tokens long", TokenCounter(model_path).count, LARGE_CHUNK_BYTES
    )
    n_bytes = length(text_bytes()).cast("long")
    return counted_df.withColumns(
        {"n_bytes": n_bytes, "over_limit": col("n_tokens") > limit}
    )


class TokenCounter:
    """Token counter compiled from a ``.model`` file. It is built once and serialized with the tasks."""

    def __init__(self, model_path: str | None = None):
        model, _ = load_model(model_path)
        self._prefix = model.prefix
        self._machine = Transducer(PieceRules(model.scores))
        # Byte fallback: an out-of-vocabulary character produces one token per byte.
        self._symbol_of = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], np.arange(sys.maxunicode + 1), "right"
        )
        self._symbol_of = self._symbol_of.astype(
            np.min_scalar_type(len(self._machine.joinable))
        )
        self._symbol_of[[ord(piece) for piece in model.scores if len(piece) == 1]] = 1
        alphabet = self._machine.rules.letters
        self._symbol_of[list(map(ord, alphabet))] = FIRST_LETTER + np.arange(
            len(alphabet)
        )
        self._symbol_of[ord(SPACE_MARK)] = self._symbol_of[ord(" ")]

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a single column with the token count of each text."""
        chunks, bounds = self._chunks(texts)
        cumulative_counts = np.zeros(len(chunks) + 1, np.int64)
        state = START
        for start in range(0, len(chunks), CHUNKS_PER_SCAN):
            if len(self._machine) > MAX_STATES:
                state = self._machine.forget(keep=state)
            maps, final_states = self._state_maps(
                chunks[start : start + CHUNKS_PER_SCAN], state
            )
            next_indices, counts = maps.scanned()
            cumulative_counts[start + 1 :][: len(counts)] = (
                cumulative_counts[start] + counts[:, 0]
            )
            state = final_states[next_indices[-1, 0]]
        return [np.diff(cumulative_counts[bounds])]

    def _chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return fixed-size symbol chunks and per-text chunk offsets, padding each text with at least one ``END``."""
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_join_element_wise(self._prefix, texts, ""),
        )
        lengths = pc.utf8_length(prefixed).to_numpy()
        bounds = counts_to_bounds(lengths // CHUNK_SYMBOLS + 1)
        run_lengths = np.column_stack(
            [lengths, CHUNK_SYMBOLS - lengths % CHUNK_SYMBOLS]
        ).ravel()
        symbols = np.full(bounds[-1] * CHUNK_SYMBOLS, END, self._symbol_of.dtype)
        code_points = np.frombuffer(
            str(Texts.of(prefixed).data, "utf-8").encode("utf-32-le"), "<u4"
        )
        symbols[np.repeat(np.tile([True, False], len(texts)), run_lengths)] = (
            self._symbol_of[code_points]
        )
        return symbols.reshape(-1, CHUNK_SYMBOLS), bounds

    def _state_maps(
        self, chunks: np.ndarray, state: int
    ) -> tuple[StateMaps, np.ndarray]:
        """Return the state maps of consecutive chunks starting in ``state``, and the last chunk's exit states.

        Each key packs a chunk index into the high bits and a state into the low bits. Keys are added until no new ones
        are reachable, so the maps include the actual path even if an entry state was mispredicted.
        """
        keys = targets = counts = np.empty(0, np.int64)
        frontier = np.unique(np.append(self._foreseen_ways(chunks), state))
        while len(frontier):
            chunk_indices, states = np.divmod(frontier, 1 << _STATE_BITS)
            states, emitted = self._machine.run(states, chunks[chunk_indices])
            next_keys = chunk_indices + 1 << _STATE_BITS | states
            keys = np.append(keys, frontier)
            targets = np.append(targets, next_keys)
            counts = np.append(counts, emitted)
            frontier = np.setdiff1d(next_keys[chunk_indices + 1 < len(chunks)], keys)

        all_keys = np.union1d(keys, targets)
        chunk_offsets = np.searchsorted(
            all_keys, np.arange(len(chunks) + 1) << _STATE_BITS
        )
        rows = keys >> _STATE_BITS
        columns = np.searchsorted(all_keys, keys) - chunk_offsets[rows]
        maps = StateMaps(*np.zeros((2, len(chunks), columns.max() + 1), np.int64))
        maps.onward[rows, columns] = (
            np.searchsorted(all_keys, targets) - chunk_offsets[rows + 1]
        )
        maps.counts[rows, columns] = counts
        return maps, all_keys[chunk_offsets[-1] :] % (1 << _STATE_BITS)

    def _foreseen_ways(self, chunks: np.ndarray) -> np.ndarray:
        """Predict packed (chunk index, entry state) keys for each chunk but the first, from the previous chunk's tail.

        After two adjacent symbols that no piece joins, the state is independent of earlier input. If the tail has no
        such pair, every possible token start is tried; there are as many as the longest piece has characters.
        """
        transducer = self._machine
        max_piece_len = self._machine.rules.longest
        tails = chunks[:-1, -max_piece_len:]
        is_ambiguous = transducer.joinable[tails[:, :-1], tails[:, 1:]].all(axis=1)
        resolved = np.flatnonzero(~is_ambiguous)
        ambiguous = np.flatnonzero(is_ambiguous).repeat(max_piece_len)
        candidates = chunks[ambiguous, -4 * max_piece_len :]
        candidates[
            np.arange(candidates.shape[1])
            < np.arange(len(candidates))[:, None] % max_piece_len
        ] = END
        states = [
            transducer.run(np.full(len(rows), START), rows)[0]
            for rows in (tails[resolved], candidates)
        ]
        return np.append(resolved, ambiguous) + 1 << _STATE_BITS | np.concatenate(
            states
        )
