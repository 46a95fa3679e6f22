"""A k-d tree that aggregates a block of points by nearest center, for many center sets at once.

Each cell stores its bounding box and the sum of its points. If one center of a set is nearest throughout the box, the
sum is added to that center without scanning the points (Kanungo et al., 2002). Only sets with several candidate centers
descend into the child cells, with the other centers pruned. The totals match those of a brute-force scan.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from densefit.functions.nearest import SCORE_ERROR, SCORES_PER_CHUNK, sums_by_nearest

# Bounding-box tests cost more in higher dimensions, so leaf size scales with the dimension.
LEAF_POINTS_PER_DIM = 128

# Below this many distance computations, scanning a cell's points is faster than visiting its children.
MIN_DISTANCES_TO_DESCEND = 400_000


class _CandidateCenters(NamedTuple):
    """Candidates for the center ``sets``: ``(slots, sets)`` cluster ``numbers`` and ``(dim, slots, sets)`` centers."""

    sets: np.ndarray
    numbers: np.ndarray
    centers: np.ndarray

    def narrowed(
        self, is_candidate: np.ndarray, set_idx: np.ndarray
    ) -> _CandidateCenters:
        """Select the given sets and compact their candidates into as few slots as possible, preserving order."""
        is_candidate = is_candidate.take(set_idx, axis=1)
        max_candidates = is_candidate.sum(axis=0).max()
        slots = np.arange(len(is_candidate))[:, None]
        if max_candidates < len(slots):
            slots = np.sort(slots + len(slots) * ~is_candidate, axis=0)[
                :max_candidates
            ] % len(slots)
        flat_idx = slots * len(self.sets) + set_idx
        return _CandidateCenters(
            self.sets[set_idx],
            self.numbers.take(flat_idx),
            _flatten_centers(self.centers).take(flat_idx, axis=1),
        )


class PointTree:
    """A k-d tree stored as ``points``, ordered so each cell is a contiguous range, and one ``cells`` row per cell.

    Each row holds the index of the cell's first point, the index of its left child (0 for a leaf), the midpoint and
    half-widths of its bounding box, and the sum and count of its points.
    """

    def __init__(self, points: np.ndarray, cells: np.ndarray):
        self.points, self.cells = points, cells
        self._middles, self._radii, self._sums = np.split(
            cells[:, 2:], np.array([1, 2]) * points.shape[1], axis=1
        )

    @classmethod
    def of(cls, points: np.ndarray) -> PointTree:
        """Build a tree by repeatedly splitting the points at the mean of their highest-variance dimension."""
        columns = points.T.copy()
        spans = [(0, len(points))]
        cells = []
        with np.errstate(over="ignore", invalid="ignore"):
            for start, end in spans:
                coords, left_child = columns[:, start:end], 0
                low, high = coords.min(axis=1), coords.max(axis=1)
                midpoint = low / 2 + high / 2
                if end - start > LEAF_POINTS_PER_DIM * len(coords):
                    values = coords[coords.var(axis=1).argmax()]
                    is_left = values <= values.mean()
                    if start < (split := start + np.count_nonzero(is_left)) < end:
                        coords[:], left_child = np.hstack(
                            [coords[:, is_left], coords[:, ~is_left]]
                        ), len(spans)
                        spans += [(start, split), (split, end)]
                radii = np.maximum(high - midpoint, midpoint - low)
                cells.append(
                    np.concatenate(
                        [
                            [start, left_child],
                            midpoint,
                            radii,
                            coords.sum(axis=1),
                            [end - start],
                        ]
                    )
                )
        return cls(np.ascontiguousarray(columns.T), np.array(cells))

    @classmethod
    def from_matrix(cls, matrix: np.ndarray, n_cells: int) -> PointTree:
        """Deserialize a tree with ``n_cells`` cells from the output of :meth:`to_matrix`, without copying."""
        size = n_cells * (3 * matrix.shape[1] + 3)
        cells = matrix.ravel()[-size:].reshape(n_cells, -1)
        return cls(matrix[: int(cells[0, -1])], cells)

    def to_matrix(self) -> np.ndarray:
        """Serialize the tree as its points followed by the cell data, reshaped to the same width."""
        dim = self.points.shape[1]
        return np.vstack(
            [
                self.points,
                np.pad(self.cells.ravel(), (-self.cells.size % dim, 0)).reshape(
                    -1, dim
                ),
            ]
        )

    def sums_by_nearest(self, center_sets: np.ndarray) -> np.ndarray:
        """Compute the equivalent of :func:`densefit.functions.nearest.sums_by_nearest` for all points in the tree."""
        n_sets, k, dim = center_sets.shape
        totals = np.zeros((n_sets, k, dim + 1))
        stack = [
            (
                0,
                _CandidateCenters(
                    np.arange(n_sets),
                    np.indices((k, n_sets))[0],
                    np.ascontiguousarray(center_sets.T),
                ),
            )
        ]
        while stack:
            cell, candidates = stack.pop()
            start, left_child, size = self.cells[cell, [0, 1, -1]].astype(int).tolist()
            is_candidate = self._contenders(cell, candidates.centers)
            n_candidates = is_candidate.sum(axis=0)
            resolved = np.flatnonzero(n_candidates == 1)
            unresolved = np.flatnonzero(n_candidates > 1)
            totals[
                candidates.sets[resolved],
                candidates.numbers[is_candidate[:, resolved].argmax(axis=0), resolved],
            ] += self._sums[cell]
            if (
                left_child
                and size * n_candidates[unresolved].sum() > MIN_DISTANCES_TO_DESCEND
            ):
                remaining = candidates.narrowed(is_candidate, unresolved)
                stack += [(left_child, remaining), (left_child + 1, remaining)]
            elif len(unresolved):
                self._measure(
                    cell,
                    self.points[start : start + size],
                    candidates,
                    is_candidate,
                    totals,
                )
        return totals

    def _contenders(self, cell: int, centers: np.ndarray) -> np.ndarray:
        """Return a mask of the centers that may be as near to some box corner as the center nearest the midpoint."""
        radii = self._radii[cell]
        with np.errstate(over="ignore", invalid="ignore"):
            offsets = centers - self._middles[cell][:, None, None]
            sq_dists = np.einsum("dks,dks->ks", offsets, offsets)
            min_sq_dists = np.fmin.reduce(sq_dists, axis=0)
            nearest_idx = (sq_dists == min_sq_dists).argmax(axis=0) * len(
                min_sq_dists
            ) + np.arange(len(min_sq_dists))
            offsets -= _flatten_centers(offsets).take(nearest_idx, axis=1)[:, None]
            max_gain = 2 * (
                radii @ _flatten_centers(np.abs(offsets, out=offsets))
            ).reshape(sq_dists.shape)
            return ~(
                sq_dists - min_sq_dists
                > max_gain + SCORE_ERROR * (sq_dists + radii @ radii)
            ) & ~np.isnan(sq_dists)

    def _measure(
        self,
        cell: int,
        points: np.ndarray,
        candidates: _CandidateCenters,
        is_candidate: np.ndarray,
        totals,
    ) -> None:
        """Scan a cell's points and add them to the totals of the sets with more than one candidate center."""
        n_candidates = is_candidate.sum(axis=0)
        is_unresolved = n_candidates > 1
        pair_sets = np.flatnonzero(n_candidates == 2)
        if 0 < len(pair_sets) * len(points) <= 8 * SCORES_PER_CHUNK:
            pairs = candidates.narrowed(is_candidate, pair_sets)
            sums, is_unambiguous = self._sums_by_side(cell, points, pairs.centers)
            totals[
                pairs.sets[is_unambiguous], pairs.numbers[:, is_unambiguous]
            ] += sums[:, is_unambiguous]
            is_unresolved[pair_sets[is_unambiguous]] = False
        if is_unresolved.any():
            remaining = candidates.narrowed(is_candidate, np.flatnonzero(is_unresolved))
            totals[remaining.sets, remaining.numbers] += sums_by_nearest(
                points, remaining.centers.T
            ).swapaxes(0, 1)

    def _sums_by_side(
        self, cell: int, points: np.ndarray, center_pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the totals on each side of each pair's bisecting hyperplane, and whether the split is unambiguous."""
        midpoint = self._middles[cell]
        radii = self._radii[cell]
        with np.errstate(over="ignore", invalid="ignore"):
            offsets = center_pairs - midpoint[:, None, None]
            sq_dists = np.einsum("dks,dks->ks", offsets, offsets)
            projections = (offsets[:, 1] - offsets[:, 0]).T @ (points - midpoint).T
            threshold = (sq_dists[1] - sq_dists[0]) / 2
            error = SCORE_ERROR * (sq_dists.sum(axis=0) + radii @ radii)
            side_masks = (
                projections < (threshold - error)[:, None],
                projections > (threshold + error)[:, None],
            )
        points_with_ones = np.column_stack([points, np.ones(len(points))])
        sums = np.array(
            [
                np.multiply(mask, 1.0, out=projections) @ points_with_ones
                for mask in side_masks
            ]
        )
        return sums, sums[:, :, -1].sum(axis=0) == len(points)


def _flatten_centers(centers: np.ndarray) -> np.ndarray:
    return centers.reshape(len(centers), -1)
