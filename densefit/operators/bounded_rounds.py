"""K-means iterations that use distance bounds to skip points whose assignment cannot change.

A point's *margin* is the distance to its second-nearest center minus the distance to its nearest. By the triangle
inequality, its label cannot change until the combined drift of its own center and another reaches it (Hamerly, 2010).

Updating the bounds every iteration would require re-caching them each time. Instead, they are computed once for a
snapshot of the centers (the *anchor*), and drift is measured from that snapshot. Points whose margin exceeds a
threshold (the *horizon*) are *settled* and pre-aggregated per cluster. Later iterations scan only the remaining *open*
points, and recompute distances only where the drift has reached the margin. The bounds are invalidated once the drift
exceeds the horizon. They depend only on the cached points and the anchor, so lost partitions can be recomputed.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

import numpy as np

from densefit.functions.cells import build_center_search, build_cluster_sum_fn
from densefit.functions.nearest import (
    SCORE_ERROR,
    active_cluster_ids,
    paired_distances,
    sums_by_label,
)
from densefit.models import KMeansModel
from densefit.operators.blocks import Blocks, Matrices

# Target fraction of points left open when choosing the horizon.
OPEN_SHARE = 1 / 3

# Computing bounds costs a few full iterations, so defer it until they should stay valid for this many iterations.
MIN_ROUNDS_PER_ANCHOR = 4

# A full iteration samples margins at this stride and builds a histogram of how many iterations they would last.
MARGIN_STRIDE = 32
MARGIN_BINS = 64

OPEN, SETTLED = 0, 1


class BoundedRounds(ExitStack):
    """Context manager for one k-means run over cached points. ``measured`` counts the points searched per iteration."""

    def __init__(self, points: Blocks):
        super().__init__()
        self.measured: list[int] = []
        self._points, self._horizon = points, 0.0
        self._anchor: np.ndarray | None = None
        self._bounded: Blocks | None = None

    def advance(self, model: KMeansModel, tol: float, rounds_left: int) -> KMeansModel:
        """Run one iteration and return the updated model. The result is identical to searching every point."""
        drift_rate = compute_margin_decrements(model.assigned_by, model.centers).max()
        if (
            self._anchor is not None
            and compute_margin_decrements(self._anchor, model.centers).max()
            > self._horizon
        ):
            self.close()
            self._anchor = None
        should_compute_bounds = (
            rounds_left >= MIN_ROUNDS_PER_ANCHOR
            and MIN_ROUNDS_PER_ANCHOR * drift_rate < self._horizon
        )
        needs_full_scan = self._anchor is None
        if needs_full_scan and should_compute_bounds:
            self._take_bounds(model.centers)

        if self._anchor is None:
            sums = self._plain_sums(model.centers, drift_rate)
            num_candidates = 0
        else:
            sums, num_candidates = self._bounded_sums(model.centers)
        self.measured.append(self._points.count if needs_full_scan else num_candidates)

        updated = model.moved(sums, tol)
        if (
            not updated.converged
            and np.array_equal(updated.sizes, model.sizes)
            and not self._reassigned(model)
        ):
            return model.unmoved()
        return updated

    def _plain_sums(self, centers: np.ndarray, drift_rate: float) -> np.ndarray:
        """Compute cluster sums with a full scan, and estimate the horizon as a multiple of ``drift_rate``."""
        search = build_center_search(centers)
        sums_size = centers.size + len(centers)
        sum_fn = build_cluster_sum_fn(centers[None], [search])
        has_margins = 0 < drift_rate < np.inf and len(active_cluster_ids(centers)) > 1

        def add_sums(points: np.ndarray, _: int, totals: np.ndarray) -> None:
            totals[:sums_size] += sum_fn(points).ravel()
            if has_margins:
                margins = _compute_labels_and_margins(points[::MARGIN_STRIDE], search)[
                    1
                ].clip(0, (MARGIN_BINS - 1) * drift_rate)
                totals[sums_size:] += np.bincount(
                    (margins / drift_rate).astype(int), minlength=MARGIN_BINS
                )

        totals = self._points.for_work(len(centers)).accumulate(
            add_sums, (sums_size + MARGIN_BINS,)
        )
        if has_margins:
            cumulative_counts = np.cumsum(totals[sums_size:])
            self._horizon = drift_rate * np.count_nonzero(
                cumulative_counts <= OPEN_SHARE * cumulative_counts[-1]
            )
        return totals[:sums_size].reshape(len(centers), -1)

    def _take_bounds(self, centers: np.ndarray) -> None:
        (k, dim), search, horizon = (
            centers.shape,
            build_center_search(centers),
            self._horizon,
        )

        def split_by_margin(blocks: Matrices) -> Matrices:
            """Yield open points with their margin and label, then the settled sum, count and label per cluster."""
            settled_sums = np.zeros((k, dim + 1))
            for points, _ in blocks:
                labels, margins = _compute_labels_and_margins(points, search)
                is_open = margins <= horizon
                settled_sums += sums_by_label(points[~is_open], labels[~is_open], k)
                yield np.column_stack(
                    [points[is_open], margins[is_open], labels[is_open]]
                ), OPEN
            yield np.column_stack([settled_sums, np.arange(k)])[
                settled_sums[:, -1] > 0
            ], SETTLED

        bounded_blocks = self._points.derived(
            split_by_margin, dim + 2, about=int(OPEN_SHARE * self._points.count)
        )
        self._anchor, self._bounded = centers, self.enter_context(bounded_blocks)

    def _bounded_sums(self, centers: np.ndarray) -> tuple[np.ndarray, int]:
        (k, dim), search, decrements = (
            centers.shape,
            build_center_search(centers),
            compute_margin_decrements(self._anchor, centers),
        )

        def add_sums(rows: np.ndarray, tag: int, totals: np.ndarray) -> None:
            labels = rows[:, -1].astype(int)
            if tag == SETTLED:
                totals[labels] += rows[:, :-1]
                return
            candidates = np.flatnonzero(rows[:, -2] <= decrements[labels])
            labels[candidates] = search(rows[candidates, :dim], count=1)[0][:, 0]
            totals[:k] += sums_by_label(rows[:, :dim], labels, k)
            totals[k, 0] += len(candidates)

        totals = self._bounded.for_work(k).accumulate(add_sums, (k + 1, dim + 1))
        return totals[:k], int(totals[k, 0])

    def _reassigned(self, model: KMeansModel) -> int:
        """Count the points whose label under the current centers differs from the previous iteration."""
        previous_search = build_center_search(model.assigned_by)
        current_search = build_center_search(model.centers)

        def add_changes(points: np.ndarray, _: int, total: np.ndarray) -> None:
            total += np.count_nonzero(
                previous_search(points, count=1)[0]
                != current_search(points, count=1)[0]
            )

        return int(self._points.accumulate(add_changes, (1,))[0])


def _compute_labels_and_margins(
    points: np.ndarray, search: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's label and margin, reduced to allow for rounding error. The margin is 0 on overflow."""
    cluster_ids, distances = search(points, count=2)
    distances[np.isinf(distances[:, 1])] = 0.0
    return cluster_ids[:, 0], distances[:, 1] * (1 - SCORE_ERROR) - distances[:, 0]


def compute_margin_decrements(anchor: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each cluster's upper bound on the margin lost to center drift, or infinity if the cluster was dropped."""
    drift = paired_distances(anchor, centers)
    drift[np.isnan(anchor[:, 0])] = 0.0
    drift[np.isnan(drift)] = np.inf
    second_max_drift, max_drift = np.sort(np.append(drift, 0.0))[-2:]
    return (drift + np.where(drift == max_drift, second_max_drift, max_drift)) * (
        1 + SCORE_ERROR
    )
