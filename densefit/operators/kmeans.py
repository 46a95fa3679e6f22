"""Lloyd's k-means.

Each round assigns every point to its nearest center and moves each center to the mean of its points. Empty clusters
are dropped permanently. A run stops once no center has moved more than ``tol``, or after ``max_iter`` rounds.

The points are cached once, and each round is a single pass that returns only a sum and a count per cluster. Once
center shifts are small, a round reads only the points near a cluster boundary. Every point must be finite and have
the expected dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from densefit.functions.cells import build_center_search, build_cluster_sum_fn
from densefit.functions.nearest import (
    active_cluster_ids,
    nearest_center,
    paired_distances,
    sums_by_label,
)
from densefit.models import KMeansModel, collect_center_matrix, centers_to_dataframe
from densefit.operators.assignment import Centers, assign_clusters, collect_if_small
from densefit.operators.blocks import Blocks, accumulate_once, cached_blocks
from densefit.operators.bounded_rounds import BoundedRounds
from densefit.operators.features import euclidean_distance
from densefit.operators.large_kmeans import StoredClustering, fit_large_kmeans
from densefit.operators.partitioning import repartition_if_small
from densefit.sources.journal import FitCheckpoint


@dataclass(frozen=True)
class Clustering:
    """A fitted model and its training points. ``measured`` holds the number of points evaluated in each round."""

    points: DataFrame
    model: KMeansModel
    measured: Sequence[int] = ()

    @property
    def centers(self) -> DataFrame:
        """A DataFrame of ``cluster_no``, the final ``center``, ``n_points``, ``rounds`` and ``converged``."""
        return self.model.to_frame(self.points.sparkSession)

    @property
    def assignments(self) -> DataFrame:
        """The points with the last round's ``cluster_no``, assigned before the final center update."""
        return assign_clusters(self.points, self.model.assigned_by).drop("distance")

    @property
    def distances(self) -> DataFrame:
        """The assignments with each point's ``distance`` to the final center of its cluster."""
        centers_df = broadcast(
            centers_to_dataframe(self.points.sparkSession, self.model.centers)
        )
        joined_df = self.assignments.join(centers_df, "cluster_no")
        return euclidean_distance(
            joined_df, "features", "center", dim=self.model.centers.shape[1]
        ).drop("center")


class RoundReport(NamedTuple):
    round_no: int
    cost: float
    n_clusters: int
    reassigned: int
    max_shift: float


def validate_stopping_criteria(tol: float, max_iter: int) -> None:
    """Raise ``ValueError`` if ``max_iter`` allows no rounds or ``tol`` makes convergence impossible."""
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    if not tol >= 0:
        raise ValueError("tol must not be negative")


def cached_point_blocks(points: DataFrame, dim: int) -> AbstractContextManager[Blocks]:
    """Return a context manager that caches the points as blocks, partitioned across all cores."""
    return cached_blocks(repartition_if_small(points.select("features")), dim)


def fit_kmeans(
    points: DataFrame,
    centers: Centers,
    tol: float = 1e-4,
    max_iter: int = 20,
    progress_path: str | None = None,
    pause_after: int | None = None,
    cached: Blocks | None = None,
) -> Clustering | StoredClustering:
    """Run k-means from the given initial centers.

    If ``progress_path`` is set, every round is checkpointed, and a later call with the same arguments resumes after
    the last completed round. ``pause_after`` stops early at that round. Pass ``cached`` to reuse existing blocks of
    the same points. If there are too many centers to broadcast, they stay in a table throughout; see
    :mod:`densefit.operators.large_kmeans`.
    """
    validate_stopping_criteria(tol, max_iter)
    initial_centers = collect_if_small(centers)
    last_round = max_iter if pause_after is None else min(max_iter, pause_after)
    if isinstance(initial_centers, DataFrame):
        return fit_large_kmeans(
            points, initial_centers, tol, max_iter, progress_path, last_round
        )
    model = KMeansModel.starting_at(initial_centers)
    checkpoint = None
    cache_context = (
        nullcontext(cached)
        if cached
        else cached_point_blocks(points, initial_centers.shape[1])
    )
    with cache_context as blocks, BoundedRounds(blocks) as rounds:
        if progress_path is not None:
            digest = hashlib.sha256(initial_centers.tobytes()).hexdigest()
            parameters = {
                "centers": digest,
                "tol": tol,
                "max_iter": max_iter,
                "points": blocks.count,
            }
            checkpoint = FitCheckpoint(
                points.sparkSession,
                progress_path,
                checksum=blocks.checksum(),
                **parameters,
            )
            if saved_state := checkpoint.latest():
                model = KMeansModel.from_dict(saved_state)
        while not model.is_finished(last_round):
            model = rounds.advance(model, tol, last_round - model.rounds)
            if checkpoint is not None:
                checkpoint.save(model.to_dict())
    return Clustering(points, model, rounds.measured)


def trace_kmeans(
    points: DataFrame, centers: Centers, tol: float = 1e-4, max_iter: int = 20
) -> list[RoundReport]:
    """Run k-means and report each round's squared error, non-empty clusters, reassignments and largest center shift.

    Previous labels are recomputed from the previous centers, so no per-point state is stored.
    """
    validate_stopping_criteria(tol, max_iter)
    model = KMeansModel.starting_at(collect_center_matrix(centers))
    reports = []
    with cached_point_blocks(points, model.centers.shape[1]) as blocks:
        while not model.is_finished(max_iter):
            model, cost, reassigned = _run_traced_round(blocks, model, tol)
            n_clusters = int(np.count_nonzero(model.sizes))
            reports.append(
                RoundReport(model.rounds, cost, n_clusters, reassigned, model.max_shift)
            )
    return reports


def compute_cluster_sums(points: DataFrame | Blocks, centers: np.ndarray) -> np.ndarray:
    """Compute one row per center, holding the sum of its assigned points followed by their count, in a single pass."""
    (k, dim), sum_fn = centers.shape, build_cluster_sum_fn(centers[None])

    def accumulate_sums(batch: np.ndarray, _: int, totals: np.ndarray) -> None:
        totals += sum_fn(batch)[0]

    if isinstance(points, Blocks):
        return points.accumulate(accumulate_sums, (k, dim + 1))
    return accumulate_once(points, dim, accumulate_sums, (k, dim + 1))


def _run_traced_round(
    blocks: Blocks, model: KMeansModel, tol: float
) -> tuple[KMeansModel, float, int]:
    centers, k = model.centers, len(model.centers)
    prev_centers = model.assigned_by if model.rounds else None
    radii = _compute_safe_radii(prev_centers, centers) if model.rounds else None

    def accumulate_round_stats(points: np.ndarray, _: int, totals: np.ndarray) -> None:
        labels, distances = nearest_center(points, centers)
        changed = np.ones(len(points), bool)
        if prev_centers is not None:
            changed = distances >= radii[labels]
            changed[changed] = (
                labels[changed] != nearest_center(points[changed], prev_centers)[0]
            )
        totals += sums_by_label(
            np.column_stack([distances**2, changed, points]), labels, k
        )

    totals = blocks.accumulate(accumulate_round_stats, (k, blocks.dim + 3))
    cost = float(totals[:, 0].sum())
    reassigned = int(totals[:, 1].sum())
    if reassigned == 0:
        return model.unmoved(), cost, 0
    return model.moved(totals[:, 2:], tol), cost, reassigned


def _compute_safe_radii(prev_centers: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return a radius per center within which labels can't have changed, so searching ``prev_centers`` is skipped."""
    active_ids = active_cluster_ids(prev_centers)
    neighbor_distances = np.full(len(prev_centers), np.inf)
    if len(active_ids) > 1:
        neighbor_distances[active_ids] = build_center_search(prev_centers)(
            prev_centers[active_ids], count=2
        )[1][:, 1]
    return 0.499 * neighbor_distances - paired_distances(centers, prev_centers)
