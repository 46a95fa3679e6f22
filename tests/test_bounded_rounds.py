"""Tests that k-means with distance-bound pruning matches brute-force k-means."""

import numpy as np
import pytest

import densefit
from densefit.models import KMeansModel
from densefit.operators import bounded_rounds
from densefit.operators.bounded_rounds import BoundedRounds
from densefit.operators.kmeans import cached_point_blocks
from tests import brute_force as brute
from tests.support import assert_rows, create_points_df


def assert_same_fit(spark, points: np.ndarray, init_centers: np.ndarray, max_iter: int):
    fit = densefit.fit_kmeans(
        create_points_df(spark, points), init_centers, tol=0, max_iter=max_iter
    )
    expected = brute.kmeans(points, init_centers, tol=0, max_iter=max_iter)
    assert (fit.model.rounds, fit.model.converged) == (
        expected.rounds,
        expected.converged,
    )
    np.testing.assert_allclose(fit.model.centers, expected.centers, rtol=1e-11)
    assert (
        fit.model.sizes.tolist()
        == np.bincount(expected.labels, minlength=len(init_centers)).tolist()
    )
    assert_rows(fit.assignments.select("id", "cluster_no"), enumerate(expected.labels))
    return fit


def test_late_iterations_prune_most_points_without_affecting_convergence(spark):
    points = np.random.default_rng(0).random((8000, 2))
    fit = assert_same_fit(spark, points, points[:6], max_iter=100)
    late_counts = fit.measured[len(fit.measured) // 2 :]
    assert fit.measured[0] == len(points) and len(late_counts) > 5
    assert np.median(late_counts) < len(points) / 5
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("open_share", [0.2, 0.9])
def test_matches_brute_force_with_ties_dropped_clusters_and_eager_bound_refresh(
    spark, monkeypatch, open_share
):
    monkeypatch.setattr(bounded_rounds, "MIN_ROUNDS_PER_ANCHOR", 0.01)
    monkeypatch.setattr(bounded_rounds, "MARGIN_STRIDE", 1)
    monkeypatch.setattr(bounded_rounds, "OPEN_SHARE", open_share)
    points = np.random.default_rng(1).integers(0, 30, (1500, 2)) + 2.0**30
    init_centers = np.vstack([points[:5], points[:1], [[0, 0]]])
    assert min(
        assert_same_fit(spark, points, init_centers, max_iter=14).measured
    ) < len(points)


def test_bounds_are_recomputed_after_cache_is_cleared(spark):
    points = np.random.default_rng(2).random((3000, 2))
    model = KMeansModel.starting_at(
        brute.kmeans(points, points[:4], max_iter=6).centers
    )
    expected = brute.kmeans(points, model.centers, tol=0, max_iter=5)
    with cached_point_blocks(
        create_points_df(spark, points), 2
    ) as blocks, BoundedRounds(blocks) as runner:
        while not model.is_finished(5):
            if model.rounds == 4:
                spark.catalog.clearCache()
            model = runner.advance(model, 0, rounds_left=99)
    assert model.rounds == 5 and runner.measured[-1] < len(points)
    np.testing.assert_allclose(model.centers, expected.centers)


def test_rejects_checkpoint_when_input_values_are_permuted(spark, tmp_path):
    points = np.random.default_rng(3).random((50, 2)) * [100, 1]
    densefit.fit_kmeans(
        create_points_df(spark, points),
        points[:2],
        progress_path=str(tmp_path),
        pause_after=1,
    )
    for permuted in (points[:, ::-1], np.column_stack([points[:, 0], points[::-1, 1]])):
        with pytest.raises(densefit.ProgressMismatchError, match="checksum"):
            densefit.fit_kmeans(
                create_points_df(spark, permuted),
                points[:2],
                progress_path=str(tmp_path),
            )
