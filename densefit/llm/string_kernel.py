"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002) and a support vector machine that uses it.

A word's features are its subsequences of ``LENGTH`` characters, including word boundaries. Each occurrence is weighted
by ``DECAY`` raised to the number of skipped characters, at most ``MAX_SKIPPED``. The kernel is the cosine similarity
of two words' feature vectors, which makes it robust to character insertions and deletions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa

from densefit.functions.hashing import scramble
from densefit.llm.texts import (
    HashIndex,
    equal_run_bounds,
    padded_code_points,
    chunk_ranges,
    row_numbers,
    window_starts,
)

LENGTH = 4
DECAY = 0.8
MAX_SKIPPED = 2

# Width in bits of the feature hash that identifies a subsequence.
_FEATURE_BITS = 22
_CHUNK_CHARACTERS = 1 << 14


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM with the decision function ``bias + sum(coefficients[i] * kernel(word, landmarks[i]))``."""

    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the decision value of each word.

        Landmarks are pre-aggregated by feature, so the cost per word is independent of the number of landmarks.
        """
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        for chunk, rows, features, values in _iter_sparse_features(self.landmarks):
            np.add.at(
                weights, features, np.float32(values * self.coefficients[chunk][rows])
            )
        margins = np.full(len(words), self.bias)
        for chunk, rows, features, values in _iter_sparse_features(words):
            margins[chunk] += np.bincount(
                rows, values * weights[features], chunk.stop - chunk.start
            )
        return margins


def fit_kernel_machine(
    words: pa.Array, labels: np.ndarray, costs: np.ndarray, landmarks: pa.Array
) -> KernelMachine:
    """Fit an SVM on words with ``labels`` of 1 or -1, in the Nystroem feature space spanned by the landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    is_significant = eigenvalues > 1e-6
    projection = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = np.column_stack(
        [kernel_matrix(words, landmarks) @ projection, np.ones(len(words))]
    )
    weights = minimize_squared_hinge(features, labels, costs)
    return KernelMachine(landmarks, projection @ weights[:-1], float(weights[-1]))


def kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the kernel between every word and every landmark. Requires at least one landmark."""
    coo = [
        (rows + chunk.start, features, values)
        for chunk, rows, features, values in _iter_sparse_features(landmarks)
    ]
    columns, landmark_features, landmark_values = map(np.concatenate, zip(*coo))
    index = HashIndex(scramble(landmark_features.view(np.uint64)))
    matrix = np.zeros((len(words), len(landmarks)))
    for chunk, rows, features, values in _iter_sparse_features(words):
        left, right = index.find(scramble(features.view(np.uint64)))
        cells = rows[left] * len(landmarks) + columns[right]
        products = values[left] * landmark_values[right]
        matrix[chunk] = np.bincount(cells, products, matrix[chunk].size).reshape(
            -1, len(landmarks)
        )
    return matrix


def minimize_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize ``|w|^2 + sum(costs * max(0, 1 - labels * features @ w)^2)`` by Newton's method until convergence."""

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return weights @ weights + costs @ np.maximum(1 - margins, 0) ** 2

    weights, margins = np.zeros(features.shape[1]), np.zeros(len(features))
    while True:
        sqrt_costs = np.sqrt(costs[margins < 1])
        scaled = features[margins < 1] * sqrt_costs[:, None]
        gram = scaled.T @ scaled + np.eye(len(weights))
        step = (
            np.linalg.solve(gram, scaled.T @ (labels[margins < 1] * sqrt_costs))
            - weights
        )
        margin_step = labels * (features @ step)
        candidates = [
            (weights + step / 2**halvings, margins + margin_step / 2**halvings)
            for halvings in range(10)
        ]
        best = min(candidates, key=lambda candidate: loss(*candidate))
        if loss(*best) >= loss(weights, margins) * (1 - 1e-4):
            return best[0]
        weights, margins = best


def _iter_sparse_features(
    words: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield L2-normalized sparse vectors in chunks, as (word slice, rows within the chunk, features, values)."""
    code_points, word_bounds = padded_code_points(words)
    for start, end in chunk_ranges(word_bounds, _CHUNK_CHARACTERS):
        characters = code_points[word_bounds[start] : word_bounds[end]].astype(
            np.uint64
        )
        hashes = np.stack(
            [scramble(characters * LENGTH + position) for position in range(LENGTH)]
        )
        codes = (hashes >> 64 - _FEATURE_BITS).view(np.int64)
        occurrences = []
        for skipped in range(MAX_SKIPPED + 1):
            last_offset = LENGTH + skipped - 1
            starts, bounds = window_starts(
                word_bounds[start : end + 1] - word_bounds[start], last_offset + 1
            )
            endpoint_keys = (
                row_numbers(bounds) << _FEATURE_BITS
                | codes[0][starts] ^ codes[-1][starts + last_offset]
            )
            for offsets in combinations(range(1, last_offset), LENGTH - 2):
                inner_codes = (
                    code[offset:][starts] for code, offset in zip(codes[1:], offsets)
                )
                occurrences.append(
                    reduce(np.bitwise_xor, inner_codes, endpoint_keys) << 3 | skipped
                )
        occurrences = np.sort(np.concatenate(occurrences))
        run_bounds = equal_run_bounds(occurrences >> 3)
        rows, features = np.divmod(
            occurrences[run_bounds[:-1]] >> 3, 1 << _FEATURE_BITS
        )
        values = np.bincount(
            row_numbers(run_bounds), (DECAY ** np.arange(8))[occurrences & 7]
        )
        yield slice(start, end), rows, features, values / np.sqrt(
            np.bincount(rows, values**2)
        )[rows]
