"""K-means with multiple restarts on the same points, using the semantics of :mod:`densefit.operators.kmeans`.

Points are cached once as k-d trees shared by all runs. Runs are processed in bounded batches (*waves*) that share each
pass over the data, so tasks and the driver hold at most one batch regardless of the number of runs. The last active
runs in a batch advance several iterations per pass using :mod:`densefit.operators.borders`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from densefit.errors import InvalidInputError
from densefit.frames import create_local_df
from densefit.functions.cells import MIN_CENTERS_FOR_CELLS, build_cluster_sum_fn
from densefit.functions.matrices import (
    BLOCKS_SCHEMA,
    buffer_batches,
    to_block,
    to_matrix,
)
from densefit.functions.nearest import distance_totals
from densefit.functions.point_tree import PointTree
from densefit.models import CENTERS_SCHEMA, KMeansModel, center_lists
from densefit.operators.blocks import Blocks, cached_as_blocks
from densefit.operators.borders import choose_border_fraction, find_borders
from densefit.operators.kmeans import validate_stopping_criteria
from densefit.operators.partitioning import repartition_if_small
from densefit.operators.seeding import sample_points
from densefit.sources.workspace import union_batch_results

# Maximum number of totals (2 MiB) a task accumulates per batch of runs. At this size a pass is CPU-bound, not I/O-bound.
MAX_WAVE_VALUES = 1 << 18

# Number of coordinates (16 MiB) per tree. Larger trees have a smaller fraction of points near a cluster border.
VALUES_PER_TREE = 1 << 21


class Run(NamedTuple):
    """Result of one restart, with the total distances from all points to their nearest final center."""

    run_no: int
    model: KMeansModel
    sum_distance: float
    sum_squared_distance: float


def fit_kmeans_restarts(
    points: DataFrame,
    dim: int,
    k: int,
    runs: int = 100,
    max_iter: int = 100,
    tol: float = 1e-4,
    seed: int = 0,
    id_col: str = "id",
) -> list[Run]:
    """Run k-means ``runs`` times, each initialized with ``k`` random points. Use :func:`best_run` to select one."""
    _validate_restart_params([k], runs, tol, max_iter)
    with cached_point_trees(points, dim) as trees:
        initial_centers = sample_points(
            points, dim, k, runs, seed, id_col, trees.count
        ).features
        return list(
            _enumerate_runs(run_to_completion(trees, initial_centers, tol, max_iter))
        )


def kmeans_cost_by_k(
    points: DataFrame,
    dim: int,
    k_values: Sequence[int],
    runs: int = 100,
    max_iter: int = 100,
    tol: float = 1e-4,
    seed: int = 0,
    id_col: str = "id",
) -> dict[int, Run]:
    """Return only the best of ``runs`` random restarts for each k. Runs with different k can share a batch."""
    _validate_restart_params(k_values, runs, tol, max_iter)
    with cached_point_trees(points, dim) as trees:
        initial_centers = sample_points(
            points, dim, max(k_values), runs, seed, id_col, trees.count
        ).features
        results = run_to_completion(
            trees,
            (start[:k] for k in k_values for start in initial_centers),
            tol,
            max_iter,
        )
        return {k: best_run(_enumerate_runs(islice(results, runs))) for k in k_values}


def compare_starts(
    points: DataFrame,
    start_batches: Iterable[Mapping[str, np.ndarray]],
    dim: int,
    tol: float,
    max_iter: int,
) -> DataFrame:
    """Run k-means from batches of named initial center sets and return one row per ``start`` and cluster.

    The output has the columns of ``Clustering.centers``, plus ``assigned_by`` (the center used in the last assignment
    step), ``cost`` (the run's sum of squared distances) and ``is_best`` (true for the lowest-cost run). Runs within a
    relative tolerance of 1e-9 of the lowest cost are tied, and the first by name is chosen.
    """

    def fit_batch(trees: Blocks, starts: Mapping[str, np.ndarray]) -> DataFrame:
        rows = [
            (name, cluster_id, *cluster, model.rounds, model.converged, cost)
            for name, (model, _, cost) in zip(
                starts, run_to_completion(trees, starts.values(), tol, max_iter)
            )
            for cluster_id, cluster in enumerate(
                zip(*map(center_lists, (model.centers, model.assigned_by)), model.sizes)
            )
        ]
        result_schema = "assigned_by array<double>, n_points long, rounds int, converged boolean, cost double"
        return create_local_df(
            points.sparkSession,
            rows,
            f"start string, {CENTERS_SCHEMA}, {result_schema}",
        )

    start_batches = filter(None, start_batches)
    with cached_point_trees(points, dim) as trees:
        if not trees.count or not (first_batch := next(start_batches, None)):
            raise InvalidInputError(
                f"there are no {'starting centers' if trees.count else 'points'}"
            )
        runs = union_batch_results(
            fit_batch(trees, starts) for starts in chain([first_batch], start_batches)
        )
    best_start = (
        runs.filter(col("cost") <= runs.agg(F.min("cost")).first()[0] * (1 + 1e-9))
        .agg(F.min("start"))
        .first()[0]
    )
    return runs.withColumn("is_best", col("start") == best_start)


def best_run(runs: Iterable[Run]) -> Run:
    """Return the run with the lowest sum of squared distances, breaking ties by the lowest run number."""
    return min(runs, key=lambda run: (run.sum_squared_distance, run.run_no))


def cached_point_trees(points: DataFrame, dim: int) -> AbstractContextManager[Blocks]:
    """Return a context manager that caches the points as one k-d tree per block, tagged with its cell count."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrices in buffer_batches(
            (to_matrix(batch["features"], dim) for batch in batches),
            VALUES_PER_TREE // dim,
        ):
            tree = PointTree.of(np.vstack(matrices))
            yield to_block(tree.to_matrix(), len(tree.cells), len(tree.points))

    return cached_as_blocks(
        repartition_if_small(points.select("features")).mapInArrow(
            build_trees, BLOCKS_SCHEMA
        ),
        dim,
    )


def run_to_completion(
    trees: Blocks, starts: Iterable[np.ndarray], tol: float, max_iter: int
) -> Iterator[tuple[KMeansModel, float, float]]:
    """Yield the final model and its :func:`compute_total_distances` totals for each start, in input order.

    Finished runs are excluded from the remaining iterations of their batch.
    """
    for batch in _batch_starts(starts):
        models = dict(enumerate(map(KMeansModel.starting_at, batch)))
        while active := {
            run_no: model
            for run_no, model in models.items()
            if not model.is_finished(max_iter)
        }:
            models.update(
                zip(
                    active, _after_one_pass(trees, list(active.values()), tol, max_iter)
                )
            )
        costs = compute_total_distances(
            trees, [model.centers for model in models.values()]
        )
        yield from ((model, *cost) for model, cost in zip(models.values(), costs))


def compute_total_distances(
    trees: Blocks, center_sets: Sequence[np.ndarray]
) -> list[list[float]]:
    """Sum the distances and squared distances from all points to their nearest center, for each center set.

    Many runs converge to the same centers in a different order, so center sets are deduplicated first. Totals are
    rounded to remove differences caused by summation order, so that equivalent runs tie exactly.
    """
    keys = [centers[np.lexsort(centers.T)].tobytes() for centers in center_sets]
    distinct_sets = dict(zip(keys, center_sets))
    stacked_centers = _stack_center_sets(list(distinct_sets.values()))

    def add_distances(block: np.ndarray, num_cells: int, totals: np.ndarray) -> None:
        totals += distance_totals(
            PointTree.from_matrix(block, num_cells).points, stacked_centers
        )

    totals = trees.for_work(stacked_centers.size // trees.dim).accumulate(
        add_distances, (len(stacked_centers), 2)
    )
    totals_by_key = dict(zip(distinct_sets, totals))
    return [[float(f"{total:.12g}") for total in totals_by_key[key]] for key in keys]


def _after_one_pass(
    trees: Blocks, models: list[KMeansModel], tol: float, max_iter: int
) -> list[KMeansModel]:
    """Advance each model by one iteration, or by as many as its border allows, in a single pass."""
    center_sets = [model.centers for model in models]
    if border_fraction := choose_border_fraction(trees, center_sets):
        borders = find_borders(trees, center_sets, border_fraction)
        return [
            border.advance(model, tol, max_iter)
            for border, model in zip(borders, models)
        ]
    sums = _compute_cluster_sums(trees, _stack_center_sets(center_sets))
    return [
        model.moved(model_sums[: len(model.centers)], tol)
        for model, model_sums in zip(models, sums)
    ]


def _compute_cluster_sums(trees: Blocks, stacked_centers: np.ndarray) -> np.ndarray:
    """Compute per-cluster coordinate sums and counts for each center set.

    For very large k, indexing the centers prunes more candidates than indexing the points.
    """
    num_sets, k, dim = stacked_centers.shape
    indexed_sum_fn = (
        build_cluster_sum_fn(stacked_centers) if k >= MIN_CENTERS_FOR_CELLS else None
    )

    def add_sums(block: np.ndarray, num_cells: int, totals: np.ndarray) -> None:
        tree = PointTree.from_matrix(block, num_cells)
        totals += (
            indexed_sum_fn(tree.points)
            if indexed_sum_fn
            else tree.sums_by_nearest(stacked_centers)
        )

    return trees.for_work(num_sets * k).accumulate(add_sums, (num_sets, k, dim + 1))


def _batch_starts(starts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Batch consecutive starts so their stacked totals fit in ``MAX_WAVE_VALUES``. An oversized start runs alone."""
    batch, max_width = [], 0
    for start in starts:
        width = start.size + len(start)
        if batch and (len(batch) + 1) * max(max_width, width) > MAX_WAVE_VALUES:
            yield batch
            batch, max_width = [], 0
        batch.append(start)
        max_width = max(max_width, width)
    if batch:
        yield batch


def _stack_center_sets(center_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Stack center sets into one array, padding smaller sets with NaN rows, which represent dropped clusters."""
    stacked_centers = np.full(
        (len(center_sets), *max(centers.shape for centers in center_sets)), np.nan
    )
    for padded, centers in zip(stacked_centers, center_sets):
        padded[: len(centers)] = centers
    return stacked_centers


def _enumerate_runs(results: Iterable[tuple]) -> Iterator[Run]:
    return (Run(run_no, *result) for run_no, result in enumerate(results))


def _validate_restart_params(
    k_values: Sequence[int], runs: int, tol: float, max_iter: int
) -> None:
    validate_stopping_criteria(tol, max_iter)
    if min(k_values) < 1 or runs < 1:
        raise ValueError("k and runs must be at least 1")
