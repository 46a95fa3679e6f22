"""A byte-pair tokenizer compiled into a deterministic transducer whose transitions emit token counts.

BPE yields the unique sequence of pieces in which no merge crosses the boundary between adjacent pieces. A
nondeterministic automaton can therefore tokenize by choosing among the valid successors of the last piece and counting
each choice (Berglund, Martens and van der Merwe, 2024). The weighted subset construction (Mohri, 1997) determinizes it.
A state holds all active candidates, and a transition emits the token count that they have in common.

Texts use only a small fraction of the transitions, so each is compiled lazily on first use.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from itertools import groupby, pairwise

import numpy as np

# Symbol 0 separates texts. Symbols 1 to 4 represent characters that never merge and produce that many tokens.
END = 0
FIRST_LETTER = 5

# A table entry packs the next state in the high bits and the emitted count in the low bits; 0 means not yet compiled.
START = 1
COUNT_BITS = 8

# The prefix read so far, a bitmask of the pieces with that prefix that are valid here, and the pending token count.
MergeCandidate = tuple[str, int, int]

# The last piece and pending token count if the text ended here, followed by the candidates that need more input.
State = tuple[str, int, tuple[MergeCandidate, ...]]

_INITIAL_STATE: State = ("", 0, ())


class PieceRules:
    """The nondeterministic automaton, which defines the reachable pieces and their valid successors.

    Pieces with a common prefix are contiguous in sorted order, so they map to a range of bits.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._parts = {
            piece: parts for piece in scores if (parts := _last_merge(piece, scores))
        }
        self.letters = list(dict.fromkeys("".join(self._parts)))
        self.longest = max(map(len, self._parts), default=1)
        if not scores.keys() >= set(self.letters):
            raise ValueError("every character of a piece must be a piece too")
        if any(
            scores[part] < scores[piece]
            for piece, parts in self._parts.items()
            for part in parts
            if len(part) > 1
        ):
            raise ValueError("no piece may score above one of its parts")

        # Maps each prefix to its bit range: the offset within its parent prefix's range, and the number of bits.
        self._bits: dict[str, list[int]] = {}
        piece_masks = {}
        for _, pieces in groupby(
            sorted([*self.letters, *self._parts]), key=lambda piece: piece[0]
        ):
            for index, piece in enumerate(pieces):
                piece_masks[piece], offset = 1 << index, 0
                for end in range(1, len(piece) + 1):
                    bit_range = self._bits.setdefault(piece[:end], [offset, 0])
                    offset, bit_range[1] = bit_range[1], bit_range[1] + 1

        # Process merges from last to first. ``extension_masks`` maps a part to the pieces that start with it and merge
        # it no earlier than the current merge. The current merge consumes that part, which rules those pieces out.
        self._crossings: dict[tuple[str, str], list[tuple[float, int]]] = defaultdict(
            list
        )
        extension_masks = piece_masks
        reverse_merge_order = sorted(
            self._parts, key=lambda piece: (scores[piece], -len(piece))
        )
        for score, tied_merges in groupby(reverse_merge_order, key=scores.get):
            tied_merges = [(piece, *self._parts[piece]) for piece in tied_merges]
            for piece, left, _ in tied_merges:
                extension_masks[left] |= extension_masks[piece]
            for _, left, right in tied_merges:
                self._crossings[left, right[0]].append((score, extension_masks[right]))

    def joinable(self) -> np.ndarray:
        """Return a boolean matrix of the symbol pairs that are adjacent in at least one piece."""
        symbol_ids = {
            letter: symbol_id
            for symbol_id, letter in enumerate(self.letters, FIRST_LETTER)
        }
        table = np.zeros((FIRST_LETTER + len(symbol_ids),) * 2, bool)
        for left, right in self._parts.values():
            table[symbol_ids[left[-1]], symbol_ids[right[0]]] = True
        return table

    def step(self, state: State, symbol: int) -> tuple[State, int]:
        """Return the next state and emitted token count for a symbol. Exactly one candidate ends at each letter."""
        last_piece, pending, candidates = state
        if symbol < FIRST_LETTER:
            return _INITIAL_STATE, pending + symbol
        letter = self.letters[symbol - FIRST_LETTER]
        active = []
        for prefix, mask, count in (
            *candidates,
            ("", self._followers(last_piece, letter), pending + 1),
        ):
            prefix += letter
            offset, size = self._bits.get(prefix, (0, 0))
            mask = mask >> offset & (1 << size) - 1
            if mask & 1 and (len(prefix) == 1 or prefix in self._parts):
                last_piece = prefix
                pending = count
                mask = mask - 1
            if mask:
                active.append((prefix, mask, count))
        emitted = min([pending, *(count for _, _, count in active)])
        return (
            last_piece,
            pending - emitted,
            tuple((*candidate, count - emitted) for *candidate, count in active),
        ), emitted

    def _followers(self, piece: str, letter: str) -> int:
        """Return a bitmask of the pieces starting with ``letter`` that no merge with a suffix of ``piece`` blocks."""
        blocked_mask, parent_score = 0, -math.inf
        while True:
            for score, mask in self._crossings.get((piece, letter), ()):
                if score > parent_score:
                    blocked_mask |= mask
            if piece not in self._parts:
                return ~blocked_mask
            parent_score = self._scores[piece]
            piece = self._parts[piece][1]


class Transducer:
    """The deterministic transducer, backed by a lazily built transition table."""

    def __init__(self, rules: PieceRules):
        self.rules = rules
        self.joinable = rules.joinable()
        self.forget()

    def __len__(self) -> int:
        return len(self._numbers)

    def forget(self, keep: int = START) -> int:
        """Clear the compiled transitions and states, retaining state ``keep``, and return its new id."""
        retained_state = _INITIAL_STATE if keep == START else self._states[keep]
        self._states: list[State] = [_INITIAL_STATE, _INITIAL_STATE]
        self._numbers = {_INITIAL_STATE: START}
        self._table = np.zeros(1024 * len(self.joinable), np.int32)
        return self._number(retained_state)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process all rows of symbols in lockstep, each from its own state. Return final states and token counts."""
        states = states.astype(np.int64)
        counts = np.zeros(len(chunks), np.int32)
        for symbols in np.ascontiguousarray(chunks.T) if len(chunks) else ():
            states *= len(self.joinable)
            states += symbols
            entries = self._table.take(states)
            if not entries.all():
                is_missing = entries == 0
                self._compile(np.unique(states[is_missing]))
                entries[is_missing] = self._table.take(states[is_missing])
            counts += entries & (1 << COUNT_BITS) - 1
            np.right_shift(entries, COUNT_BITS, out=states)
        return states, counts

    def _compile(self, indices: np.ndarray) -> None:
        entries = []
        for index in indices.tolist():
            state_id, symbol = divmod(index, len(self.joinable))
            state, emitted = self.rules.step(self._states[state_id], symbol)
            entries.append(self._number(state) << COUNT_BITS | emitted)
        if (required_size := len(self._states) * len(self.joinable)) > len(self._table):
            resized_table = np.zeros(2 * required_size, np.int32)
            resized_table[: len(self._table)] = self._table
            self._table = resized_table
        self._table[indices] = entries

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id


def _last_merge(piece: str, scores: Mapping[str, float]) -> tuple[str, str] | None:
    """Return the two parts that merge into ``piece`` in any text, or ``None`` if no merge produces it."""
    parts = list(piece)
    while len(parts) > 2:
        pair_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(parts)
        ]
        best_index = pair_scores.index(max(pair_scores))
        if pair_scores[best_index] == -math.inf:
            return None
        parts[best_index] += parts.pop(best_index + 1)
    return tuple(parts) if len(parts) == 2 else None
