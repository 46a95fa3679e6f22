"""Hashes of NumPy arrays, for use inside tasks."""

from __future__ import annotations

import numpy as np

# Odd multipliers of the SplitMix64 generator.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which every output bit depends on every input bit."""
    values = values + _MULTIPLIERS[0]
    for shift, multiplier in zip((30, 27), _MULTIPLIERS[1:]):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of doubles, which depends on every value and on its position."""
    positions = scramble(np.arange(matrix.shape[1], dtype=np.uint64))
    return scramble(scramble(matrix.view(np.uint64) ^ positions).sum(axis=1))
