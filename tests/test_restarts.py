"""Tests for k-means restarts that share k-d trees and run in batches of bounded size."""

import tracemalloc

import numpy as np
import pytest

import densefit
from densefit.functions import point_tree
from densefit.functions.nearest import sums_by_label
from densefit.functions.point_tree import PointTree
from densefit.operators import borders, restarts
from densefit.operators.blocks import Blocks
from densefit.operators.seeding import sample_points
from tests import brute_force as brute
from tests.support import create_points_df


def make_blobs(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(n, 2)) + 20 * rng.integers(0, 2, (n, 2))


def test_tree_prunes_most_distance_computations_in_large_block(monkeypatch):
    points = make_blobs(100_000)
    distance_counts = []
    original_measure = PointTree._measure
    center_sets = points[:400].reshape(100, 4, 2)

    def spy_measure(tree, cell, cell_points, candidates, candidate_mask, totals):
        candidate_counts = candidate_mask.sum(axis=0)
        distance_counts.append(
            len(cell_points) * candidate_counts[candidate_counts > 1].sum()
        )
        original_measure(tree, cell, cell_points, candidates, candidate_mask, totals)

    monkeypatch.setattr(PointTree, "_measure", spy_measure)
    sums = PointTree.of(points).sums_by_nearest(center_sets)
    assert sum(distance_counts) < 400 * len(points) / 4
    for actual, centers in zip(sums[::9], center_sets[::9]):
        assert actual == pytest.approx(
            sums_by_label(points, brute.distances(points, centers).argmin(axis=1), 4)
        )


def test_peak_memory_scales_with_batch_size_not_run_count(monkeypatch):
    monkeypatch.setattr(restarts, "MAX_WAVE_VALUES", 40_000)
    points = np.random.default_rng(0).random((3000, 16))
    batches = list(
        restarts._batch_starts(
            points[run : run + k] for k in (10, 500, 1000) for run in range(100)
        )
    )
    assert sum(map(len, batches)) == 300
    assert max(len(batch) * max(map(len, batch)) * 17 for batch in batches) <= 40_000

    tracemalloc.start()
    PointTree.of(points).sums_by_nearest(restarts._stack_center_sets(batches[-1]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    unbatched_bytes = 300 * 1000 * 17 * 8
    assert peak_bytes < unbatched_bytes / 4


@pytest.mark.parametrize("border_values", [0, 1000])
def test_best_run_matches_brute_force_with_small_batches_and_deep_trees(
    spark, monkeypatch, border_values
):
    points = make_blobs(600)
    shapes = []
    accumulate = Blocks.accumulate
    monkeypatch.setattr(borders, "MAX_BORDER_VALUES", border_values)
    monkeypatch.setattr(restarts, "MAX_WAVE_VALUES", 50)
    monkeypatch.setattr(point_tree, "LEAF_POINTS_PER_DIM", 2)
    monkeypatch.setattr(point_tree, "MIN_DISTANCES_TO_DESCEND", 0)
    monkeypatch.setattr(
        Blocks, "accumulate", lambda *args: shapes.append(args[-1]) or accumulate(*args)
    )
    points_df = create_points_df(spark, points)
    best_by_k = densefit.kmeans_cost_by_k(
        points_df, 2, [4, 1, 3], runs=5, max_iter=4, seed=7
    )

    assert max(map(np.prod, shapes)) <= 50
    initial_centers = sample_points(points_df, 2, 4, 5, 7, "id", len(points)).features
    assert list(best_by_k) == [4, 1, 3]
    for k, run in best_by_k.items():
        fits = [
            brute.kmeans(points, centers[:k], max_iter=4) for centers in initial_centers
        ]
        assert run.sum_squared_distance == pytest.approx(
            min(brute.squared_cost(points, fit.centers) for fit in fits)
        )
        assert run.model.rounds == fits[run.run_no].rounds
        np.testing.assert_allclose(run.model.centers, fits[run.run_no].centers)


def test_runs_with_large_k_use_dedicated_index(spark):
    points = make_blobs(2000)
    with restarts.cached_point_trees(create_points_df(spark, points), 2) as trees:
        results = list(
            restarts.run_to_completion(
                trees, [points[:800], points[:3]], tol=0, max_iter=2
            )
        )
    for (model, _, cost), k in zip(results, (800, 3), strict=True):
        np.testing.assert_allclose(
            model.centers, brute.kmeans(points, points[:k], max_iter=2).centers
        )
        assert cost == pytest.approx(brute.squared_cost(points, model.centers))


def test_center_sets_are_deduplicated_before_computing_cost(spark, monkeypatch):
    points = make_blobs(300)
    shapes = []
    accumulate = Blocks.accumulate
    monkeypatch.setattr(
        Blocks, "accumulate", lambda *args: shapes.append(args[-1]) or accumulate(*args)
    )
    center_sets = [points[:3], points[5:7], points[[2, 0, 1]], points[:2], points[:3]]
    with restarts.cached_point_trees(create_points_df(spark, points), 2) as trees:
        costs = [
            squared_cost
            for _, squared_cost in restarts.compute_total_distances(trees, center_sets)
        ]
    assert shapes == [(3, 2)]
    assert costs == pytest.approx(
        [brute.squared_cost(points, centers) for centers in center_sets]
    )
