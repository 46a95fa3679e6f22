"""Exact nearest-center search that prunes most distance computations when there are thousands of centers.

Centers are partitioned into cells around pivots. Each point is first compared with the centers in the cell
of its nearest pivot. Another cell is searched only if its distance lower bound, computed along the line
between the two pivots, does not exceed the distance to the farthest current candidate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

from densefit.functions.matrices import positions_by_label
from densefit.functions.nearest import (
    SCORE_ERROR,
    active_cluster_ids,
    nearest_center,
    nearest_centers,
    paired_distances,
    sums_by_label,
    sums_by_nearest,
)

# Minimum number of centers at which the cell index outperforms brute-force search.
MIN_CENTERS_FOR_CELLS = 768

PIVOT_ROUNDS = 6
CENTERS_PER_CHUNK = 4096


def build_center_search(
    centers: np.ndarray,
) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """Return a ``nearest_centers`` equivalent that takes points and ``count``, using an index for large center sets."""
    if len(centers) >= MIN_CENTERS_FOR_CELLS:
        return CenterIndex(centers).nearest
    return partial(nearest_centers, centers=centers)


def build_cluster_sum_fn(
    center_sets: np.ndarray, search_fns: Sequence[Callable] = ()
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a ``sums_by_nearest`` equivalent for fixed centers. Large sets use ``search_fns``, built if omitted."""
    k = center_sets.shape[1]
    if k < MIN_CENTERS_FOR_CELLS:
        return partial(sums_by_nearest, center_sets=center_sets)
    search_fns = search_fns or [build_center_search(centers) for centers in center_sets]
    return lambda points: np.stack(
        [sums_by_label(points, fn(points, count=1)[0][:, 0], k) for fn in search_fns]
    )


class NearestCandidates:
    """Running top-k nearest centers for each point, stored as cluster IDs (``numbers``) and ``distances``."""

    def __init__(self, points: np.ndarray, count: int):
        self._points, self._count = points, count
        self.numbers = np.full((len(points), count), np.iinfo(np.int64).max)
        self.distances = np.full((len(points), count), np.inf)

    def offer(
        self, rows: np.ndarray, centers: np.ndarray, cluster_ids: np.ndarray
    ) -> None:
        """Update the candidates for the points at ``rows``. ``centers`` must be sorted by cluster ID."""
        ids, dists = nearest_centers(
            self._points[rows], centers, min(self._count, len(cluster_ids))
        )
        ids, dists = np.hstack([self.numbers[rows], cluster_ids[ids]]), np.hstack(
            [self.distances[rows], dists]
        )
        top_k = np.lexsort((ids, dists))[:, : self._count]
        self.numbers[rows], self.distances[rows] = (
            np.take_along_axis(values, top_k, 1) for values in (ids, dists)
        )


class CenterIndex:
    """Search index that partitions centers into cells. It is built once and serialized with the tasks."""

    def __init__(self, centers: np.ndarray):
        cluster_ids = active_cluster_ids(centers)
        self._origin = centers[cluster_ids].mean(axis=0)
        shifted = centers[cluster_ids] - self._origin
        self._pivots, cell_ids = _partition_centers(
            shifted, max(math.isqrt(len(cluster_ids) // 3), 1)
        )
        cell_rows = [rows for _, rows in positions_by_label(cell_ids)]
        self._cells = [
            (centers[cluster_ids[rows]], cluster_ids[rows]) for rows in cell_rows
        ]
        self._extent = np.square(shifted).sum(axis=1).max()

        # _lean[h, c] is the minimum of dist(x, pivot h)^2 - dist(x, pivot c)^2 over the centers x in cell c.
        self._lean = np.column_stack(
            [
                self._least_lean(shifted[rows], cell)
                for cell, rows in enumerate(cell_rows)
            ]
        )
        self._gaps = np.array(
            [paired_distances(self._pivots, pivot) for pivot in self._pivots]
        )

    def nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and distances of each point's ``count`` nearest centers, matching ``nearest_centers``."""
        candidates = NearestCandidates(points, count)
        with np.errstate(over="ignore", invalid="ignore"):
            shifted = points - self._origin
            scores = self._scores(shifted)
            nearest_cell = scores.argmin(axis=1)
            for cell, rows in positions_by_label(nearest_cell):
                candidates.offer(rows, *self._cells[cell])

            error_bound = SCORE_ERROR * (np.square(shifted).sum(axis=1) + self._extent)
            separation = (
                scores
                - (scores.min(axis=1) + error_bound)[:, None]
                + self._lean[nearest_cell]
            )
            search_mask = ~(
                separation > 2 * self._gaps[nearest_cell] * candidates.distances[:, -1:]
            )
        search_mask[np.arange(len(points)), nearest_cell] = False
        for cell in np.flatnonzero(search_mask.any(axis=0)):
            candidates.offer(np.flatnonzero(search_mask[:, cell]), *self._cells[cell])
        return candidates.numbers.astype(np.int32), candidates.distances

    def _least_lean(self, cell_centers: np.ndarray, cell: int) -> np.ndarray:
        chunks = np.array_split(
            cell_centers, math.ceil(len(cell_centers) / CENTERS_PER_CHUNK)
        )
        return np.min(
            [
                (scores - scores[:, cell, None]).min(axis=0)
                for scores in map(self._scores, chunks)
            ],
            axis=0,
        )

    def _scores(self, shifted: np.ndarray) -> np.ndarray:
        """Return squared distances to the pivots, minus a per-row constant."""
        return np.square(self._pivots).sum(axis=1) - 2 * shifted @ self._pivots.T


def _partition_centers(
    centers: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a few k-means iterations on the centers and return the pivots and cell assignments. No cell is empty."""
    pivots = centers[np.linspace(0, len(centers) - 1, num_cells).astype(int)]
    for _ in range(PIVOT_ROUNDS):
        nonempty_cells, cell_ids = np.unique(
            nearest_center(centers, pivots)[0], return_inverse=True
        )
        sums = sums_by_label(centers, cell_ids, len(nonempty_cells))
        pivots = sums[:, :-1] / sums[:, -1:]
    return pivots, cell_ids
