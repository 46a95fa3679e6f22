"""Nearest-center kernels for one batch of points.

A center set is a ``(k, dim)`` matrix whose row index is the cluster ID; a row of NaN marks a dropped
cluster.

A matrix product scores all centers at once using ``|x - c|^2 = |x|^2 - 2 dot(x, c) + |c|^2``. That form is fast
but rounds differently from subtracting first, so it is used only where the nearest center is unambiguous.
Near ties are resolved by computing distances directly, and exact ties go to the lowest cluster ID.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Number of scores per chunk, sized to fit in the CPU cache.
SCORES_PER_CHUNK = 1 << 17

# Conservative bound on a score's rounding error, relative to the squared norms of its inputs.
SCORE_ERROR = 1e-10

# Squared distances below this fraction of the squared norm lose too much precision to cancellation and are recomputed.
CANCELLATION_TOLERANCE = 1e-5

# Tile size, in points and centers, for computing float32 scores.
TILE_POINTS, TILE_CENTERS = 128, 1024

# float32 is safe for squared norms between this limit and its reciprocal.
FLOAT32_SAFE_LIMIT = 1e30

MAX_DISTANCE = np.finfo(np.float64).max
UNREACHABLE_SCORE = MAX_DISTANCE / 4


def active_cluster_ids(centers: np.ndarray) -> np.ndarray:
    """Return the IDs of the clusters that have not been dropped."""
    return np.flatnonzero(~np.isnan(centers[:, 0]))


def paired_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances along the last axis, summing in dimension order for bitwise reproducibility."""
    with np.errstate(over="ignore"):
        sq_diffs = np.square(points - centers)
        return np.sqrt(np.cumsum(sq_diffs, axis=-1, out=sq_diffs)[..., -1])


def nearest_center(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster ID and distance of each point's nearest center."""
    cluster_ids, distances = nearest_centers(points, centers, 1)
    return cluster_ids[:, 0], distances[:, 0]


def nearest_centers(
    points: np.ndarray, centers: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster IDs and distances of each point's ``count`` nearest centers, nearest first."""
    candidate_ids = active_cluster_ids(centers)
    if count == 1:
        candidate_ids = candidate_ids[_unique_center_indices(centers[candidate_ids])]
    centers = centers[candidate_ids]
    with np.errstate(over="ignore", invalid="ignore"):
        augmented, weights, sq_norms = _scoring_terms(points, centers)
        indices = np.empty((len(points), count), dtype=np.intp)
        for chunk in _chunks(len(points), len(centers)):
            indices[chunk] = _select_nearest(
                augmented[chunk] @ weights.T,
                sq_norms[chunk],
                points[chunk],
                centers,
                count,
            )
    return candidate_ids[indices].astype(np.int32), paired_distances(
        points[:, None], centers[indices]
    )


def within_radius_masks(
    points: np.ndarray, radii: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the points that may have a center within their radius (inclusive), and of those centers.

    Scores use float32 with a rounding tolerance, so false positives are possible but false negatives are not.
    """
    dim, origin = centers.shape[1], centers[0]
    rel_error = 4 * (dim + 4) * float(np.finfo(np.float32).eps)
    augmented = np.ones((len(points), dim + 1), np.float32)
    weights = np.empty((len(centers), dim + 1), np.float32)
    point_mask = np.zeros(len(points), bool)
    center_mask = np.zeros(len(centers), bool)
    with np.errstate(over="ignore", invalid="ignore"):
        offsets = points - origin
        shifted = np.subtract(centers, origin, out=weights[:, :-1])
        sq_norms = np.einsum("ij,ij->i", offsets, offsets)
        center_sq_norms = np.einsum("ij,ij->i", shifted, shifted)
        augmented[:, :-1], weights[:, -1] = -2 * offsets, center_sq_norms * (
            1 - rel_error
        )
        limits = (
            radii**2 * (1 + rel_error)
            - sq_norms * (1 - rel_error)
            + 1 / FLOAT32_SAFE_LIMIT
        )
        limits[sq_norms + center_sq_norms.max() > FLOAT32_SAFE_LIMIT] = np.inf
        for rows in _slices(len(points), TILE_POINTS):
            tile_points, tile_limits = augmented[rows], limits[rows]
            for columns in _slices(
                len(centers), TILE_POINTS * TILE_CENTERS // len(tile_points)
            ):
                scores = tile_points @ weights[columns].T
                is_outside = scores.min(axis=1) > tile_limits
                if not is_outside.all():
                    point_mask[rows] |= ~is_outside
                    center_mask[columns] |= ~(
                        scores[~is_outside] > tile_limits[~is_outside, None]
                    ).all(axis=0)
    return point_mask, center_mask


def sums_by_label(points: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Return a ``(k, dim + 1)`` matrix with each cluster's coordinate sums followed by its point count."""
    sums = [np.bincount(labels, column, k) for column in points.T]
    return np.column_stack([*sums, np.bincount(labels, minlength=k)])


def sums_by_nearest(points: np.ndarray, center_sets: np.ndarray) -> np.ndarray:
    """Compute ``sums_by_label`` for each center set in a ``(sets, k, dim)`` array, without materializing labels."""
    n_sets, k, dim = center_sets.shape
    points_with_ones = _append_ones_column(points)
    sums = np.zeros((k * n_sets, dim + 1))
    with np.errstate(over="ignore", invalid="ignore"):
        augmented, weights, sq_norms = _scoring_terms(
            points, center_sets.swapaxes(0, 1).reshape(-1, dim)
        )
        for chunk in _chunks(len(points), k * n_sets):
            scores = (weights @ augmented[chunk].T).reshape(k, n_sets, -1)
            membership = ~(
                scores > _score_upper_bound(scores.min(axis=0), sq_norms[chunk])
            )
            if np.count_nonzero(membership) > membership[0].size:
                _resolve_near_ties(membership, points[chunk], center_sets)
            np.copyto(scores, membership)
            sums += scores.reshape(k * n_sets, -1) @ points_with_ones[chunk]
    return sums.reshape(k, n_sets, dim + 1).swapaxes(0, 1)


def distance_totals(points: np.ndarray, center_sets: np.ndarray) -> np.ndarray:
    """Return the sum and the sum of squares of the nearest-center distances for each center set."""
    n_sets, k, dim = center_sets.shape
    totals = np.zeros((n_sets, 2))
    with np.errstate(over="ignore", invalid="ignore"):
        augmented, weights, sq_norms = _scoring_terms(
            points, center_sets.swapaxes(0, 1).reshape(-1, dim)
        )
        for chunk in _chunks(len(points), k * n_sets):
            sq_dists = (weights @ augmented[chunk].T).reshape(k, n_sets, -1).min(
                axis=0
            ) + sq_norms[chunk]
            set_idx, point_idx = np.nonzero(
                ~(sq_dists > CANCELLATION_TOLERANCE * sq_norms[chunk])
            )
            distances = paired_distances(
                points[chunk][point_idx, None], center_sets[set_idx]
            )
            sq_dists[set_idx, point_idx] = np.square(np.fmin.reduce(distances, axis=1))
            totals += np.column_stack(
                [np.sqrt(sq_dists).sum(axis=1), sq_dists.sum(axis=1)]
            )
    return totals


def margin_lower_bounds(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return a lower bound on the gap between each point's two smallest center distances, or 0 if ambiguous."""
    margins = np.empty(len(points))
    with np.errstate(over="ignore", invalid="ignore"):
        augmented, weights, all_sq_norms = _scoring_terms(points, centers)
        for chunk in _chunks(len(points), len(centers)):
            scores, sq_norms = weights @ augmented[chunk].T, all_sq_norms[chunk]
            first, second = np.full((2, len(sq_norms)), UNREACHABLE_SCORE)
            for score in scores:
                np.minimum(second, np.maximum(first, score), out=second)
                np.minimum(first, score, out=first)
            margins[chunk] = np.sqrt(
                2 * second - _score_upper_bound(second, sq_norms) + sq_norms
            ) - np.sqrt(_score_upper_bound(first, sq_norms) + sq_norms)
    return np.where(np.isfinite(margins) & (margins > 0), margins, 0.0)


def _select_nearest(
    scores: np.ndarray,
    sq_norms: np.ndarray,
    points: np.ndarray,
    centers: np.ndarray,
    count: int,
):
    """Return the indices of each point's nearest centers by score, using direct distances for near ties."""
    rows = np.arange(len(scores))
    indices = np.empty((len(scores), count + 1), dtype=np.intp)
    lowest_scores = np.empty(indices.shape)
    for rank in range(count + 1):
        indices[:, rank] = scores.argmin(axis=1)
        lowest_scores[:, rank] = scores[rows, indices[:, rank]]
        scores[rows, indices[:, rank]] = np.inf
    upper_bounds = _score_upper_bound(lowest_scores[:, :-1], sq_norms[:, None])
    near_ties = np.flatnonzero(~(lowest_scores[:, 1:] > upper_bounds).all(axis=1))
    if len(near_ties):
        scores[rows[:, None], indices] = -np.inf
        tie_idx, center_idx = np.nonzero(
            ~(scores[near_ties] > upper_bounds[near_ties, -1:])
        )
        order = np.lexsort(
            (
                center_idx,
                paired_distances(points[near_ties[tie_idx]], centers[center_idx]),
                tie_idx,
            )
        )
        group_starts = np.searchsorted(tie_idx, np.arange(len(near_ties)))
        indices[near_ties, :count] = center_idx[order][
            group_starts[:, None] + np.arange(count)
        ]
    return indices[:, :count]


def _resolve_near_ties(
    membership: np.ndarray, points: np.ndarray, center_sets: np.ndarray
) -> None:
    """Update the ``(k, sets, points)`` membership mask in place so each point keeps only its nearest center per set."""
    set_idx, point_idx = np.nonzero(membership.sum(axis=0) > 1)
    center_idx, tie_idx = np.nonzero(
        membership[:, set_idx, point_idx] & ~np.isnan(center_sets[set_idx, :, 0]).T
    )
    distances = np.full((len(membership), len(point_idx)), np.inf)
    distances[center_idx, tie_idx] = paired_distances(
        points[point_idx[tie_idx]], center_sets[set_idx[tie_idx], center_idx]
    ).clip(max=MAX_DISTANCE)
    membership[:, set_idx, point_idx] = np.arange(len(membership))[
        :, None
    ] == distances.argmin(axis=0)


def _scoring_terms(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return two matrices whose product is ``|x - c|^2 - |x|^2``, and ``|x|^2``, with the centers' median as origin."""
    is_dropped = np.isnan(centers[:, 0])
    origin = np.sort(centers[~is_dropped], axis=0)[np.count_nonzero(~is_dropped) // 2]
    points = points - origin
    centers = np.where(is_dropped[:, None], 0.0, centers - origin)
    center_sq_norms = np.where(
        is_dropped, UNREACHABLE_SCORE, np.einsum("ij,ij->i", centers, centers)
    )
    return (
        _append_ones_column(points),
        np.column_stack([-2 * centers, center_sq_norms]),
        np.einsum("ij,ij->i", points, points),
    )


def _score_upper_bound(score: np.ndarray, sq_norm: np.ndarray) -> np.ndarray:
    """Return the highest score that an equally near or nearer center could have due to rounding error."""
    return score * (1 + SCORE_ERROR) + 2 * SCORE_ERROR * sq_norm


def _unique_center_indices(centers: np.ndarray) -> np.ndarray:
    records = np.ascontiguousarray(centers).view(
        f"V{centers.itemsize * centers.shape[1]}"
    )
    return np.sort(np.unique(records, return_index=True)[1])


def _append_ones_column(points: np.ndarray) -> np.ndarray:
    return np.column_stack([points, np.ones(len(points))])


def _chunks(points: int, centers: int) -> Iterator[slice]:
    return _slices(points, max(SCORES_PER_CHUNK // centers, 32))


def _slices(n_rows: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, n_rows, size))
