"""Test clustering queries that cannot be expressed in SQL against NumPy reference implementations."""

from collections import Counter

import numpy as np
import pytest

from densefit.plans.clustering import fits, quality, restarts, seeding, streams
from tests import brute_force as brute
from tests.support import assert_rows, to_center_matrix


@pytest.fixture(scope="module")
def measurements(data):
    return brute.measurements(data.rows("SELECT line_id, line FROM measure_lines"))


def to_center_rows(fit: brute.Fit, *extra_values) -> list[tuple]:
    sizes = np.bincount(fit.labels, minlength=len(fit.centers))
    return [
        (c, dim, value, sizes[c], *extra_values)
        for (c, dim), value in np.ndenumerate(fit.centers)
    ]


def to_coordinate_matrix(rows) -> np.ndarray:
    return np.array([[row.c0, row.c1, row.c2, row.c3] for row in rows], dtype=float)


def test_refine_codebook(spark, data):
    fit = brute.kmeans(data.points()[1], data.centers("codebook"))
    assert_rows(
        fits.refine_codebook(spark, data.path),
        to_center_rows(fit, fit.rounds, fit.converged),
    )


def test_cluster_radius_quantiles(spark, data):
    distances = brute.distances(data.points()[1], data.centers("live"))
    labels = distances.argmin(axis=1)
    radii = {
        cluster: distances[labels == cluster, cluster] for cluster in np.unique(labels)
    }
    result = quality.cluster_radius_quantiles(spark, data.path).collect()
    expected = [
        (cluster, len(cluster_radii), cluster_radii.max())
        for cluster, cluster_radii in radii.items()
    ]
    assert_rows([(row.cluster_no, row.n, row.max_distance) for row in result], expected)
    for row in result:
        for percentile in (50, 95, 99):
            brute.assert_percentile(
                radii[row.cluster_no], row[f"p{percentile}"], percentile / 100
            )


def test_cluster_silhouette(spark, data):
    _, points = data.points()
    labels = brute.distances(points, data.centers("live")).argmin(axis=1)
    clusters, sizes = np.unique(labels, return_counts=True)
    sq_norms = (points**2).sum(axis=1)
    membership = labels[:, None] == clusters
    batches = np.array_split(np.arange(len(points)), 200)
    totals = np.vstack(
        [
            (sq_norms[idx, None] - 2 * points[idx] @ points.T + sq_norms) @ membership
            for idx in batches
        ]
    )
    within = (totals / np.maximum(sizes - 1, 1))[membership]
    between = np.where(membership, np.inf, totals / sizes).min(axis=1)
    scores = np.where(
        membership @ sizes > 1, (between - within) / np.maximum(between, within), 0
    )
    assert_rows(
        quality.cluster_silhouette(spark, data.path),
        zip(clusters, sizes, scores @ membership / sizes),
    )


def test_random_centers(spark, data):
    ids = data.points()[0].point_id.to_numpy()
    sampled = np.array(sorted(seeding.random_centers(spark, data.path).collect()))
    assert sampled[:, :2].tolist() == [
        [run, cluster] for run in range(100) for cluster in range(10)
    ]
    assert np.isin(sampled[:, 2], ids).all()
    assert all(len(set(run)) == 10 for run in sampled[:, 2].reshape(100, 10))
    quartile_counts = np.bincount(4 * np.searchsorted(ids, sampled[:, 2]) // len(ids))
    assert ((180 <= quartile_counts) & (quartile_counts <= 320)).all()


def test_kmeans_parallel_init_has_lower_cost_than_uniform_sampling(spark, data):
    rows, points = data.points()
    result = sorted(seeding.spread_out_centers(spark, data.path).collect())
    centers = to_center_matrix(result, 10)
    ids = [row.point_id for row in result if row.dim == 0]
    assert len(set(ids)) == 10
    assert (centers == points[np.searchsorted(rows.point_id, ids)]).all()
    rng = np.random.default_rng(0)
    uniform_costs = [
        brute.squared_cost(points, rng.choice(points, 10, replace=False))
        for _ in range(20)
    ]
    assert brute.squared_cost(points, centers) < np.percentile(uniform_costs, 25)


def test_kmeans_resume_job(spark, data):
    fit = brute.kmeans(data.points()[1], data.centers("start"))
    assert_rows(
        fits.kmeans_resume_job(spark, data.path),
        to_center_rows(fit, fit.rounds, fit.converged),
    )


def test_kmeans_history(spark, data):
    assert_rows(
        fits.kmeans_history(spark, data.path),
        brute.kmeans(data.points()[1], data.centers("live")).history,
    )


def test_kmeans_by_set(spark, data):
    rows, points = data.points()
    expected = []
    for set_id, idx in rows.groupby("set_id").indices.items():
        fit = brute.kmeans(points[idx], points[idx[:3]])
        expected += [
            (point_id, set_id, label, fit.rounds)
            for point_id, label in zip(rows.point_id[idx], fit.labels)
        ]
    assert_rows(fits.kmeans_by_set(spark, data.path), expected)


def test_kmeans_embeddings(spark, data):
    rows, points = data.valid("embeddings", 64, vector="embedding")
    fit = brute.kmeans(points, points[:10], tol=1e-9, max_iter=100)
    distances = np.linalg.norm(points - fit.centers[fit.labels], axis=1)
    expected = [(*row, fit.rounds) for row in zip(rows.vec_id, fit.labels, distances)]
    assert_rows(fits.kmeans_embeddings(spark, data.path), expected)


def test_kmeans_standardized(spark, data):
    _, raw = data.valid("labeled_points", 10)
    points = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    fit = brute.kmeans(points, points[:4])
    assert_rows(
        fits.kmeans_standardized(spark, data.path), to_center_rows(fit, fit.rounds)
    )


def test_cluster_then_regress(spark, data):
    _, x, y = data.samples()
    labels = brute.kmeans(x, x[:4]).labels
    inputs = brute.add_intercept_column(x)
    expected = []
    for cluster in np.unique(labels):
        mask = labels == cluster
        local_mse = brute.mse(inputs[mask], y[mask]) if mask.sum() > 11 else None
        expected.append(
            (
                cluster,
                mask.sum(),
                local_mse,
                brute.mse(inputs[mask], y[mask], brute.fit_least_squares(inputs, y)),
            )
        )
    assert_rows(fits.cluster_then_regress(spark, data.path), expected)


def test_minibatch_kmeans(spark, data):
    _, points = data.points()
    result = fits.minibatch_kmeans(spark, data.path).collect()
    centers = to_center_matrix(result, 40)
    assert np.isfinite(centers).all()
    assert_rows(
        {(row.n, row.cost) for row in result},
        [(len(points), brute.squared_cost(points, centers))],
    )
    assert result[0].cost <= 1.1 * brute.squared_cost(
        points, brute.kmeans(points, data.centers("fine")).centers
    )


def test_train_codebook(spark, data):
    _, points = data.points()
    result = fits.train_codebook(spark, data.path).collect()
    centers = to_center_matrix(result, 128)
    assert np.isfinite(centers).all()
    assert_rows(
        {(row.n, row.cost) for row in result},
        [(len(points), brute.squared_cost(points, centers))],
    )
    baseline = brute.kmeans(points, points[:128], tol=0, max_iter=10)
    assert result[0].cost <= 1.15 * brute.squared_cost(points, baseline.centers)


def test_kmeans_restarts(spark, data, measurements):
    points = measurements[2]
    result = sorted(
        restarts.kmeans_restarts(spark, data.path).collect(), key=lambda row: row[:2]
    )
    assert [row[:2] for row in result] == [
        (run, cluster) for run in range(100) for cluster in range(5)
    ]
    for run, centers in zip(
        result[::5], to_coordinate_matrix(result).reshape(100, 5, 4)
    ):
        assert run.cost == pytest.approx(brute.squared_cost(points, centers), rel=1e-9)
        assert run.rounds == 100 or brute.kmeans(points, centers, tol=0.01).rounds == 1
    (best_run,) = [run for run in result[::5] if run.is_best]
    assert best_run.cost == min(row.cost for row in result)
    assert best_run.cost <= 1.01 * brute.best_kmeans_cost(points, 5)


def test_kmeans_cost_by_k(spark, data, measurements):
    points = measurements[2]
    result = restarts.kmeans_cost_by_k(spark, data.path).collect()
    for k in range(1, 8):
        center_rows = [row for row in result if row.k == k]
        assert sorted(row.cluster_no for row in center_rows) == list(range(k))
        min_distances = brute.distances(points, to_coordinate_matrix(center_rows)).min(
            axis=1
        )
        assert_rows(
            {row[-2:] for row in center_rows},
            [(min_distances.sum(), (min_distances**2).sum())],
        )
        assert center_rows[0].sum_squared_distance <= 1.1 * brute.best_kmeans_cost(
            points, k
        )
    assert to_coordinate_matrix([row for row in result if row.k == 1])[
        0
    ] == pytest.approx(points.mean(axis=0))


def test_cluster_class_agreement(spark, data, measurements):
    ids, class_names, points = measurements
    result = sorted(restarts.cluster_class_agreement(spark, data.path).collect())
    assert [row[:2] for row in result] == list(zip(ids, class_names))
    labels = np.array([row.cluster_no for row in result])
    cost = 0.0
    for cluster in range(5):
        idx = np.flatnonzero(labels == cluster)
        cost += len(idx) * points[idx].var(axis=0).sum()
        counts = Counter(class_names[i] for i in idx if class_names[i])
        assert {result[i].cluster_class for i in idx} == {
            min(counts, key=lambda n: (-counts[n], n), default=None)
        }
    assert cost <= 1.1 * brute.best_kmeans_cost(points, 5)


def test_stream_online_kmeans(spark, data):
    rows, points = data.points()
    centers, weights = brute.online_kmeans(
        points, brute.get_week_starts(rows.arrived_at), data.centers("live")
    )
    expected = [
        (cluster, dim, value, weights[cluster])
        for (cluster, dim), value in np.ndenumerate(centers)
    ]
    assert_rows(streams.stream_online_kmeans(spark, data.path), expected)
