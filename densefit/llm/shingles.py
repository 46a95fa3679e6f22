"""Executor-side helpers for word shingling, MinHash signatures and set intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from densefit.functions.hashing import scramble
from densefit.llm.texts import (
    Texts,
    equal_run_bounds,
    chunk_ranges,
    row_numbers,
    window_hashes,
)

MAX_MATRIX_CELLS = 1 << 20


def shingle_sets(column: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text under ``shingle_size`` words forms one shingle."""
    words = Texts.of(column).words()
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, shingle_size)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            sets.append(window_hashes(word_hashes[start:end], end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return sets


def minhash_multipliers(num_perm: int, seed: int) -> np.ndarray:
    """Generate odd 32-bit multipliers, each defining a random permutation of the shingles."""
    seed_hash = scramble(np.array([seed]).view(np.uint64))
    return (
        scramble(seed_hash + np.arange(num_perm, dtype=np.uint64)).astype(np.uint32) | 1
    )


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a set's MinHash signature: 32 bits of its minimum shingle under each permutation.

    Two signatures match at a given position with probability equal to the Jaccard similarity of their sets.
    """
    keys = shingles.astype(np.uint32)
    step = max(1, MAX_MATRIX_CELLS // 8 // len(shingles))
    starts = range(0, len(multipliers), step)
    min_indices = np.concatenate(
        [
            (multipliers[start : start + step, None] * keys).argmin(axis=1)
            for start in starts
        ]
    )
    return (shingles[min_indices] >> 32).astype(np.int32)


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of each pair of sets indexed by ``left`` and ``right``.

    With few pairs, intersect each directly. Otherwise, multiply the incidence matrix by its transpose in chunks.
    """
    if len(left) <= 2 * len(sets):
        sizes = [
            np.intersect1d(sets[a], sets[b], assume_unique=True).size
            for a, b in zip(left, right)
        ]
        return np.array(sizes, np.int64)
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))[
        order
    ]
    counts = np.diff(equal_run_bounds(elements[order]))
    set_ids = set_ids[np.repeat(counts > 1, counts)]
    bounds = np.append(0, np.cumsum(counts[counts > 1]))

    sizes = np.zeros(len(left), np.int64)
    for start, end in chunk_ranges(
        np.arange(len(bounds)), max(1, 2 * MAX_MATRIX_CELLS // len(sets))
    ):
        incidence = np.zeros((end - start, len(sets)), np.float32)
        incidence[
            row_numbers(bounds[start : end + 1]), set_ids[bounds[start] : bounds[end]]
        ] = 1
        sizes += (incidence.T @ incidence)[left, right].astype(np.int64)
    return sizes
