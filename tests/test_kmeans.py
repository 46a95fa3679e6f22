import math

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

import densefit
from densefit import frames
from densefit.models import centers_to_dataframe
from densefit.operators import blocks, grouped_kmeans, kmeans, restarts
from densefit.operators.codebook import fit_codebook, fit_minibatch_kmeans
from densefit.operators.seeding import init_kmeans_parallel
from tests import brute_force as brute
from tests.support import assert_rows, create_points_df


def make_collinear_points(values) -> np.ndarray:
    return np.array([[value, 0 * value] for value in values], dtype=float)


def make_blobs(n: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, 2)) + 20 * rng.integers(0, 2, (n, 2))


@pytest.mark.parametrize(
    "points, start, tol, max_iter, rounds, converged, labels, final, cost",
    [
        pytest.param(
            [0, 2, 10, 12],
            [0, 2],
            0,
            10,
            3,
            True,
            [0, 0, 1, 1],
            [1, 11],
            (4, 4),
            id="basic",
        ),
        pytest.param(
            [0, 2, 10, 12],
            [0, 2],
            0,
            1,
            1,
            False,
            [0, 1, 1, 1],
            [0, 8],
            (8, 24),
            id="labels lag",
        ),
        pytest.param(
            [0, 2, 10, 12],
            [0, 2],
            6,
            10,
            1,
            True,
            [0, 1, 1, 1],
            [0, 8],
            (8, 24),
            id="shift is tol",
        ),
        pytest.param(
            [0, 2, 10, 12],
            [0, 99, 12],
            0,
            9,
            2,
            True,
            [0, 0, 2, 2],
            [1, math.nan, 11],
            (4, 4),
            id="empty",
        ),
        pytest.param(
            [0, 2, 10, 12],
            [0, 0],
            0,
            9,
            2,
            True,
            [0, 0, 0, 0],
            [6, math.nan],
            (20, 104),
            id="copies",
        ),
        pytest.param(
            [0, 1, 2], [0, 2], 0, 10, 2, True, [0, 0, 1], [0.5, 2], (1, 0.5), id="tie"
        ),
        pytest.param(
            [0, 2, 10, 12],
            [0],
            0,
            10,
            2,
            True,
            [0, 0, 0, 0],
            [6],
            (20, 104),
            id="one center",
        ),
    ],
)
def test_small_fits(
    spark, points, start, tol, max_iter, rounds, converged, labels, final, cost
):
    df = create_points_df(spark, make_collinear_points(points))
    fit = densefit.fit_kmeans(
        df, centers_to_dataframe(spark, make_collinear_points(start)), tol, max_iter
    )
    assert (fit.model.rounds, fit.model.converged) == (rounds, converged)
    np.testing.assert_array_equal(fit.model.centers, make_collinear_points(final))
    assert_rows(fit.assignments.select("id", "cluster_no"), enumerate(labels))
    assert_rows(
        densefit.compute_clustering_cost(df, fit.centers), [(len(points), *cost)]
    )


@pytest.mark.parametrize("bad", [None, [1.0], [1.0, math.nan], [math.inf, 1.0]])
def test_invalid_point_raises(spark, bad):
    with pytest.raises(PySparkException, match="exactly 2 finite values"):
        densefit.fit_kmeans(
            create_points_df(spark, [[0.0, 0.0], bad]), make_collinear_points([0])
        )


def test_max_iter_below_one_raises(spark):
    with pytest.raises(ValueError, match="max_iter"):
        densefit.fit_kmeans(
            create_points_df(spark, make_collinear_points([0])),
            make_collinear_points([0]),
            max_iter=0,
        )


def test_fit_with_shuffle_aggregation_and_task_retries_matches_brute_force(
    spark, monkeypatch
):
    def fail_once(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 3
        ):
            raise OSError("lost")

    monkeypatch.setattr(blocks, "MAX_MODEL_VALUES", 0)
    points = make_blobs(500)
    df = create_points_df(spark, points).repartition(
        spark.sparkContext.defaultParallelism + 4
    )
    model = densefit.fit_kmeans(
        df.mapInArrow(fail_once, df.schema), points[:4], max_iter=4
    ).model
    np.testing.assert_allclose(
        model.centers, brute.kmeans(points, points[:4], max_iter=4).centers
    )


def test_evicted_blocks_are_recomputed_and_cache_is_released(spark):
    points = make_blobs(500)
    with restarts.cached_point_trees(
        create_points_df(spark, points), 2
    ) as cached_trees:
        (before,) = restarts.compute_total_distances(cached_trees, [points[:3]])
        spark.catalog.clearCache()
        (after,) = restarts.compute_total_distances(cached_trees, [points[:3]])
    assert after == pytest.approx(before)
    densefit.fit_kmeans(create_points_df(spark, points), points[:3], max_iter=1)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_resumes_from_last_complete_checkpoint(spark, tmp_path):
    points = np.random.default_rng(1).random((300, 2))
    init_centers = np.vstack([points[:3], [[99, 99]]])
    df = create_points_df(spark, points)

    def fit(frame=df, start=init_centers, **options):
        return densefit.fit_kmeans(
            frame, start, max_iter=6, progress_path=str(tmp_path), **options
        ).model

    assert fit(pause_after=3).rounds == 3
    # Write a truncated checkpoint to simulate a crash mid-write.
    (tmp_path / "000000004.json").write_text('{"parameters": ')
    for overrides in ({"tol": 0.5}, {"start": points[:4]}, {"frame": df.limit(9)}):
        with pytest.raises(densefit.ProgressMismatchError):
            fit(**overrides)
    resumed = fit()
    expected = brute.kmeans(points, init_centers, max_iter=6)
    np.testing.assert_allclose(resumed.centers, expected.centers)
    assert resumed.rounds == expected.rounds == len(list(tmp_path.glob("*.json"))) - 1


@pytest.mark.parametrize(
    "limit, sets_per_wave", [(None, 100), (50, 100), (50, 2), (1, 100)]
)
def test_single_task_and_distributed_group_fits_match(
    spark, monkeypatch, limit, sets_per_wave
):
    monkeypatch.setattr(grouped_kmeans, "max_model_rows", lambda _: sets_per_wave)
    groups = {
        -5: make_blobs(400),
        1: make_blobs(1),
        2: make_blobs(60, 1),
        3: np.ones((5, 2)),
        7: make_blobs(70, 2),
        2**40: make_blobs(2),
    }
    rows, labels, centers = [], [], []
    for key, points in groups.items():
        fit, ids = brute.kmeans(points, points[:3], max_iter=5), range(
            len(rows), len(rows) + len(points)
        )
        rows += [
            (point_id, key, point) for point_id, point in zip(ids, points.tolist())
        ]
        labels += [
            (point_id, key, label, fit.rounds)
            for point_id, label in zip(ids, fit.labels)
        ]
        centers += [
            (key, c, None if np.isnan(vec[0]) else vec, fit.rounds)
            for c, vec in enumerate(fit.centers)
        ]
    df = spark.createDataFrame(rows[::-1], "id long, g long, features array<double>")
    result = densefit.fit_kmeans_by_group(
        df, 2, 3, "g", max_iter=5, max_points_in_one_task=limit
    )
    assert_rows(result.assignments, labels)
    assert_rows(result.centers, centers)


def test_first_k_centers_are_ordered_by_id(spark):
    points_df = create_points_df(
        spark, make_collinear_points([5, 6, 7]), ids=[30, -1, 2]
    )
    assert_rows(
        densefit.first_k_centers(points_df, 2), [(0, -1, [6, 0]), (1, 2, [7, 0])]
    )


def test_random_centers_depend_on_seed_not_partitioning(spark):
    points_df = create_points_df(spark, make_blobs(12))
    baseline, repartitioned, reseeded = (
        densefit.random_centers(df, 2, 10, seed, runs=3).collect()
        for df, seed in [(points_df, 1), (points_df.repartition(3), 1), (points_df, 2)]
    )
    assert baseline == repartitioned != reseeded
    assert len({(row.run_no, row.id) for row in baseline}) == 30
    with pytest.raises(densefit.InvalidInputError, match="13 centers from 12 points"):
        densefit.random_centers(points_df, 2, 13, seed=1)


def test_restarts_recover_blobs_and_single_center_equals_mean(spark):
    points = make_blobs(200)
    best_by_k = densefit.kmeans_cost_by_k(
        create_points_df(spark, points), 2, [1, 4], runs=30
    )
    assert best_by_k[1].model.centers[0] == pytest.approx(points.mean(axis=0))
    expected_centers = brute.kmeans(
        points, np.array([[0.0, 0], [0, 20], [20, 0], [20, 20]])
    ).centers
    assert best_by_k[4].sum_squared_distance == pytest.approx(
        brute.squared_cost(points, expected_centers)
    )


def test_kmeans_parallel_init_selects_rare_points_among_duplicates(spark):
    points_df = create_points_df(spark, make_collinear_points([0] * 500 + [50, -70]))
    ids, centers = init_kmeans_parallel(points_df, 2, 4, seed=0)
    assert len(set(ids)) == 4
    assert set(centers[:, 0]) == {0, 50, -70}
    assert set(fit_codebook(points_df, 2, 4, seed=0)[:, 0]) == {0, 50, -70}


def test_minibatch_leaves_empty_cluster_center_unchanged(spark):
    centers = fit_minibatch_kmeans(
        create_points_df(spark, make_collinear_points([3] * 9)),
        make_collinear_points([0, 99]),
        0.1,
        0,
        rounds=8,
    )
    assert centers.tolist() == [[3, 0], [99, 0]]


def test_fit_above_model_size_limit_matches_in_memory_fit_and_resumes(
    spark, monkeypatch, tmp_path
):
    points = make_blobs(200)
    init_centers = np.array(
        [[1, 1], [1, 1], [19, 0], [500, 500], [0, 19], [12, 12]], dtype=float
    )
    points_df = create_points_df(spark, points).coalesce(2)
    centers_df = centers_to_dataframe(spark, init_centers)
    expected = densefit.fit_kmeans(points_df, centers_df)
    centers = expected.centers.collect()
    distances = expected.distances.select("id", "cluster_no", "distance").collect()

    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 8)
    paused = densefit.fit_kmeans(
        points_df, centers_df, progress_path=str(tmp_path), pause_after=1
    )
    assert not isinstance(paused, kmeans.Clustering)
    assert (paused.model.rounds, paused.model.converged) == (1, False)
    resumed = densefit.fit_kmeans(points_df, centers_df, progress_path=str(tmp_path))
    assert len(list(tmp_path.glob("centers-*"))) == 1 + expected.model.rounds
    assert_rows(resumed.centers, centers)
    assert_rows(resumed.distances.select("id", "cluster_no", "distance"), distances)
    with pytest.raises(densefit.ProgressMismatchError, match="centers"):
        densefit.fit_kmeans(
            points_df,
            centers_to_dataframe(spark, init_centers + 1),
            progress_path=str(tmp_path),
        )
    with pytest.raises(densefit.ProgressMismatchError, match="checksum"):
        densefit.fit_kmeans(
            create_points_df(spark, points + 1), centers_df, progress_path=str(tmp_path)
        )


def test_resume_rejects_changed_points_but_accepts_reordered_points(spark, tmp_path):
    points = make_blobs(100)
    centers = make_blobs(3, seed=1)
    path = str(tmp_path)
    densefit.fit_kmeans(
        create_points_df(spark, points), centers, progress_path=path, pause_after=1
    )
    with pytest.raises(densefit.ProgressMismatchError, match="checksum"):
        densefit.fit_kmeans(
            create_points_df(spark, make_blobs(100, seed=2)),
            centers,
            progress_path=path,
        )
    resumed = densefit.fit_kmeans(
        create_points_df(spark, points[::-1]).repartition(11),
        centers,
        progress_path=path,
    )
    np.testing.assert_allclose(
        resumed.model.centers, brute.kmeans(points, centers).centers
    )
