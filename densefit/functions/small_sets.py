"""Vectorized k-means over many small point sets within a single task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from densefit.functions.nearest import paired_distances, sums_by_label


class SetFits(NamedTuple):
    labels: np.ndarray
    centers: np.ndarray
    rounds: np.ndarray


def cluster_sets(
    points: np.ndarray, sizes: np.ndarray, k: int, tol: float, max_iter: int
) -> SetFits:
    """Run k-means independently on consecutive sets of the given sizes, initializing each from its first ``k`` points.

    Returns each point's final label, and each set's ``(k, dim)`` final centers and iteration count.
    """
    n_sets, dim = len(sizes), points.shape[1]
    set_ids = np.repeat(np.arange(n_sets), sizes)
    index_in_set = np.arange(len(points)) - (np.cumsum(sizes) - sizes)[set_ids]
    centers = np.full((n_sets, k, dim), np.nan)
    centers[set_ids[index_in_set < k], index_in_set[index_in_set < k]] = points[
        index_in_set < k
    ]

    labels = np.zeros(len(points), dtype=np.int32)
    iterations = np.zeros(n_sets, dtype=np.int32)
    is_active = np.ones(n_sets, dtype=bool)
    while is_active.any():
        rows = np.flatnonzero(is_active[set_ids])
        active_points, active_set_ids = points[rows], set_ids[rows]
        distances = np.column_stack(
            [
                paired_distances(active_points, centers[active_set_ids, cluster])
                for cluster in range(k)
            ]
        )
        labels[rows] = np.nanargmin(distances, axis=1)

        sums = sums_by_label(
            active_points, active_set_ids * k + labels[rows], n_sets * k
        ).reshape(n_sets, k, dim + 1)[is_active]
        means = sums[..., :-1] / np.where(sums[..., -1:] > 0, sums[..., -1:], np.nan)
        has_moved = (paired_distances(means, centers[is_active]) > tol).any(axis=1)
        centers[is_active] = means
        iterations[is_active] += 1
        is_active[is_active] = has_moved & (iterations[is_active] < max_iter)
    return SetFits(labels, centers, iterations)
