"""Longest common extension (LCE) queries on a run-length grammar built by recompression (Jez, 2015).

Two kinds of round alternate. Block compression replaces each maximal run of a symbol with a rule ``X -> a^n``. Pair
compression partitions the alphabet into left and right sets, and replaces each adjacent left-right pair with a rule
``X -> ab``. Identical rules get the same id, assigned by sorting rather than hashing. Equal substrings are therefore
parsed identically in every round except at their ends, so comparing them takes one step per round up the derivation
tree and one back down (I, 2017).
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from densefit.functions.hashing import scramble
from densefit.llm.texts import equal_run_bounds


class Round(NamedTuple):
    """The input sequence of a compression round and the bounds of the spans that each become one symbol."""

    symbols: np.ndarray
    bounds: np.ndarray
    of_blocks: bool


class RunLengthGrammar:
    """A grammar of ``size`` distinct rules that derives a sequence of small non-negative integers from one symbol."""

    def __init__(self, sequence: np.ndarray):
        # A unique sentinel at each end keeps comparisons in bounds.
        self._terminals = int(sequence.max(initial=0)) + 3
        self._index = (
            np.int32 if len(sequence) + self._terminals < 1 << 30 else np.int64
        )
        symbols = np.concatenate([[0], sequence + 2, [1]], dtype=self._index)
        self.size, self.rounds = 0, []
        for seed in count():
            symbols = self._compress_pairs(self._compress_blocks(symbols), seed)
            if len(symbols) == 1:
                break

    def extensions(
        self, first: np.ndarray, second: np.ndarray, backward: bool = False
    ) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions.

        Matches start at the given positions or, if ``backward``, end just before them.
        """
        offset = int(backward)
        direction = -1 if backward else 1
        cursors = np.stack([first, second]).astype(self._index) + 1
        active = np.arange(len(first))
        active_by_round = []

        for symbols, bounds, _ in self.rounds:
            active = active[np.equal(*symbols[cursors[:, active] - offset])]
            if not len(active):
                break
            pos = cursors[:, active]
            parent = np.searchsorted(bounds, pos - offset, "right") - 1
            # Inside a rule, the remainder at both cursors is one or more copies of the same symbol.
            is_inside = (pos != bounds[parent + offset]).any(axis=0)
            remaining = np.abs(bounds[parent + 1 - offset] - pos) * is_inside
            ascends = np.equal(*remaining)
            cursors[:, active] = np.where(
                ascends,
                parent + offset + direction * is_inside,
                pos + direction * remaining.min(axis=0),
            )
            active = active[ascends]
            active_by_round.append(active)

        # The symbols at the two cursors now differ, but their expansions may share a prefix (a suffix if backward).
        for (symbols, bounds, is_block_round), descending in reversed(
            list(zip(self.rounds, active_by_round))
        ):
            parent_pos = cursors[:, descending]
            pos = bounds[parent_pos]
            match_length = (
                np.abs(bounds[parent_pos + direction] - pos).min(axis=0)
                if is_block_round
                else 1
            )
            cursors[:, descending] = pos + direction * match_length * np.equal(
                *symbols[pos - offset]
            )
        return direction * (cursors[0] - 1 - first)

    def _compress_blocks(self, symbols: np.ndarray) -> np.ndarray:
        if not (symbols[1:] == symbols[:-1]).any():
            return symbols
        bounds = equal_run_bounds(symbols)
        lengths = np.diff(bounds)
        blocks = np.flatnonzero(lengths > 1)
        return self._replace(Round(symbols, bounds, True), blocks, lengths[blocks])

    def _compress_pairs(self, symbols: np.ndarray, seed: int) -> np.ndarray:
        """Merge left-right pairs. Sides are randomized each round, so a quarter of adjacent pairs merge on average."""
        is_left = (
            scramble(symbols.astype(np.uint64) + np.uint64(seed << 40)).view(np.int64)
            < 0
        )
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~is_left[:-1] | is_left[1:]
        bounds = np.flatnonzero(is_boundary)
        pairs = np.flatnonzero(np.diff(bounds) > 1)
        return self._replace(
            Round(symbols, bounds, False), pairs, symbols[bounds[pairs] + 1]
        )

    def _replace(
        self, current_round: Round, span_idx: np.ndarray, operands: np.ndarray
    ) -> np.ndarray:
        """Replace spans with nonterminals keyed by first symbol and operand (a run length or a second symbol)."""
        compressed = current_round.symbols[current_round.bounds[:-1]]
        rules, rule_ids = np.unique(
            compressed[span_idx].astype(np.int64) << 32 | operands, return_inverse=True
        )
        compressed[span_idx] = self._terminals + self.size + rule_ids
        self.size += len(rules)
        self.rounds.append(
            current_round._replace(bounds=current_round.bounds.astype(self._index))
        )
        return compressed
