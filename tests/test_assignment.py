"""Tests for assigning points to fixed centers and for the resulting cluster statistics and labels."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException

import densefit
from densefit import frames
from densefit.models import CENTERS_SCHEMA, collect_center_matrix, centers_to_dataframe
from densefit.operators.assignment import compare_center_sets
from densefit.operators.cluster_stats import (
    describe_clusters,
    find_cluster_outliers,
    compute_silhouettes,
)
from densefit.operators.labels import get_latest_labels, merge_labels
from tests import brute_force as brute
from tests.support import assert_rows, create_points_df

INVALID_VECTORS = [None, [], [1.0, 2.0], [None], [math.nan], [-math.inf]]


def column(*values) -> np.ndarray:
    return np.array(values, dtype=float)[:, None]


def test_invalid_points_yield_nulls_or_raise_in_strict_mode(spark):
    points_df = create_points_df(spark, [[1.0], *INVALID_VECTORS, [9.0]]).coalesce(1)
    lenient_df = densefit.assign_clusters(
        points_df, column(0, 2, 8, 8), strict=False
    ).drop("features")
    assert_rows(
        lenient_df, [(0, 0, 1), *[(i, None, None) for i in range(1, 7)], (7, 2, 1)]
    )
    assert_rows(
        densefit.point_errors(
            create_points_df(spark, INVALID_VECTORS), column(0), False
        ).select("distance"),
        [(None,)] * 6,
    )
    with pytest.raises(PySparkException, match=r"bad point \(missing\)"):
        densefit.assign_clusters(points_df, column(0)).collect()


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, None)],
        [(0, [1.0]), (0, [2.0])],
        [(-1, [1.0])],
        [(0, [1.0]), (1, [1.0, 2.0])],
        [(0, [math.nan])],
    ],
)
def test_rejects_invalid_center_table(spark, rows):
    with pytest.raises(densefit.InvalidInputError):
        densefit.assign_clusters(
            create_points_df(spark, [[1.0]]),
            spark.createDataFrame(rows, CENTERS_SCHEMA),
        )


def test_two_nearest_treats_duplicate_centers_as_distinct(spark):
    nearest_df = densefit.assign_two_nearest(
        create_points_df(spark, [[1.0], [9.0]]), column(2, 0, 8, 8, 8)
    )
    assert_rows(nearest_df.drop("features"), [(0, 0, 1, 1, 1), (1, 2, 1, 3, 1)])


def test_oversized_center_table_is_paginated(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 20)
    points, centers = np.split(
        np.random.default_rng(0).integers(0, 6, (125, 2)).astype(float), [100]
    )
    points_df = create_points_df(spark, [*points.tolist(), None])
    centers_df = centers_to_dataframe(spark, centers)
    distances = brute.distances(points, centers)
    expected = [
        *zip(range(100), distances.argmin(axis=1), distances.min(axis=1)),
        (100, None, None),
    ]
    assert_rows(
        densefit.assign_clusters(points_df, centers_df, strict=False).drop("features"),
        expected,
    )
    with pytest.raises(densefit.ModelTooLargeError):
        collect_center_matrix(centers_df)


def test_finds_two_nearest_across_pages_including_single_center_page(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 20)
    points, centers = np.split(
        np.random.default_rng(1).integers(0, 6, (121, 2)).astype(float), [100]
    )
    distances = brute.distances(points, centers)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :2]
    expected = [
        (i, a, distances[i, a], b, distances[i, b]) for i, (a, b) in enumerate(nearest)
    ] + [(100, *[None] * 4)]
    points_df = create_points_df(spark, [*points.tolist(), None])
    centers_df = centers_to_dataframe(spark, centers)
    assert_rows(
        densefit.assign_two_nearest(points_df, centers_df, strict=False).drop(
            "features"
        ),
        expected,
    )
    with pytest.raises(densefit.InvalidInputError, match="fewer than 2"):
        densefit.assign_two_nearest(points_df, centers_df.filter("cluster_no = 20"))


@pytest.mark.parametrize("dim", [3, 40])
def test_distance_is_identical_with_and_without_explicit_dim(spark, dim):
    pairs = np.random.default_rng(0).normal(size=(50, 2, dim)).tolist()
    zeros = [0.0] * dim
    pairs += [
        [None, zeros],
        [zeros[1:], zeros],
        [zeros, [*zeros, 0.0]],
        [[None, *zeros[1:]], zeros],
    ]
    rows = spark.createDataFrame(pairs, "a array<double>, b array<double>")
    rows = densefit.euclidean_distance(
        densefit.euclidean_distance(rows, "a", "b"), "a", "b", "known", dim
    ).collect()
    assert [row.known for row in rows] == [row.distance for row in rows]
    assert [row.known for row in rows] == [
        pytest.approx(math.dist(*pair)) for pair in pairs[:50]
    ] + [None] * 4


def test_center_update_keeps_row_for_empty_cluster(spark):
    old_centers_df = centers_to_dataframe(spark, column(0, 100, 12))
    assigned_df = densefit.assign_clusters(
        create_points_df(spark, column(0, 2, 10, 12)), old_centers_df
    )
    assert_rows(densefit.cluster_totals(assigned_df, 1), [(0, 2, [2]), (2, 2, [22])])
    new_centers_df = densefit.update_centers(assigned_df, old_centers_df, 1)
    shifts = [(0, 2, [2], [1], 1), (1, 0, [0], None, None), (2, 2, [22], [11], 1)]
    for tol, converged in ((1.0, True), (0.99, False)):
        assert_rows(
            densefit.center_shifts(old_centers_df, new_centers_df, tol),
            [(*row, converged) for row in shifts],
        )


def test_costs_are_zero_for_empty_input(spark):
    empty_df = create_points_df(spark, [])
    assert_rows(densefit.compute_clustering_cost(empty_df, column(1)), [(0, 0, 0)])
    assert_rows(
        compare_center_sets(empty_df, {"pair": column(1, math.nan, 2)}),
        [("pair", 2, 0, 0, 0, 2)],
    )


def test_silhouette_is_zero_for_singletons_and_null_with_one_cluster(spark):
    points_df = create_points_df(spark, column(0, 2, 10))
    expected = [(0, 2, ((100 - 4) / 100 + (64 - 4) / 64) / 2), (2, 1, 0)]
    assert_rows(
        compute_silhouettes(densefit.assign_clusters(points_df, column(1, 50, 10)), 1),
        expected,
    )
    assert_rows(
        compute_silhouettes(densefit.assign_clusters(points_df, column(1, 50)), 1),
        [(0, 3, None)],
    )


def test_cluster_of_identical_points_has_zero_variance_and_no_outliers(spark):
    assigned_df = densefit.assign_clusters(
        create_points_df(spark, column(*[0.1] * 70, *[9] * 20, 12)), column(0, 9)
    )
    assert_rows(
        find_cluster_outliers(assigned_df).select("id", "score"), [(90, math.sqrt(20))]
    )
    assert_rows(
        describe_clusters(assigned_df, 1).filter("cluster_no = 0"),
        [(0, 70, [0.1], [0], 0)],
    )


def test_latest_labels_break_timestamp_ties_by_lowest_cluster_no(spark):
    earlier = datetime(2025, 1, 1)
    later = datetime(2025, 1, 2)
    history = [
        (1, 0, earlier),
        (1, 7, later),
        (1, 5, later),
        (1, 5, later),
        (2, 3, earlier),
    ]
    labels_df = get_latest_labels(
        spark.createDataFrame(history, "id long, cluster_no int, assigned_at timestamp")
    )
    assert_rows(labels_df, [(1, 5), (2, 3)])


def test_merge_labels_is_idempotent(spark):
    target_df = spark.createDataFrame(
        [(i, 0, "kept") for i in (0, 1, 2, 9)],
        "id long, cluster_no int, outcome string",
    )
    batch_df = spark.createDataFrame(
        [(1, 0), (2, 5), (3, 5)], "id long, cluster_no int"
    )
    expected = [(0, 0, "kept"), (1, 0, "kept"), (2, 5, "updated"), (3, 5, "inserted")]
    merged_df = merge_labels(target_df, batch_df, spark.range(5))
    assert_rows(merged_df, expected)
    assert_rows(merge_labels(merged_df, batch_df, spark.range(5)), expected)
