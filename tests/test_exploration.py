"""Tests for PCA and hierarchical clustering."""

import math

import numpy as np
import pytest

import densefit
from densefit.cli import main
from densefit.plans.clustering import structure
from tests import brute_force as brute
from tests.support import assert_rows, create_points_df


def test_principal_components_job(spark, data, tmp_path):
    rows, points = data.points()
    variances, eigenvectors = np.linalg.eigh(np.cov(points.T))
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in eigenvectors.T[:-4:-1]]
    )
    labels = brute.distances(points, data.centers("live")).argmin(axis=1)
    projected = (points - points.mean(axis=0)) @ axes.T
    explained_ratio = variances[-3:].sum() / variances.sum()
    result = structure.principal_components_job(spark, data.path, str(tmp_path))
    assert_rows(
        result,
        [
            (*key, *coords, explained_ratio)
            for *key, coords in zip(rows.point_id, labels, projected)
        ],
        absolute=1e-9,
    )
    saved = densefit.PrincipalAxes.from_frame(spark.read.parquet(f"{tmp_path}/axes"))
    np.testing.assert_allclose(
        [saved.mean, *saved.axes], [points.mean(axis=0), *axes], atol=1e-9
    )


def test_pca_breaks_sign_ties_by_first_loading_and_rejects_identical_points(spark):
    points_df = create_points_df(spark, [[1e9 - 1, 1.0], [1e9 + 1, -1.0], None])
    axes = densefit.PrincipalAxes.fit(points_df, 2, 1)
    assert_rows(
        axes.transform(points_df).drop("features"),
        [(0, [-math.sqrt(2)]), (1, [math.sqrt(2)]), (2, None)],
    )
    with pytest.raises(densefit.InvalidInputError, match="two different"):
        densefit.PrincipalAxes.fit(create_points_df(spark, [[0.1, 0.7]] * 30), 2, 1)


def test_cluster_tree_job(spark, data, tmp_path):
    rows, points = data.points()
    nodes = brute.cluster_tree(points, leaves=12)
    is_leaf = [
        all(parent != node_no for parent, _ in nodes) for node_no in range(len(nodes))
    ]
    expected = [
        (
            node_no,
            dim,
            parent,
            is_leaf[node_no],
            len(idx),
            coordinate,
            len(idx) * points[idx].var(axis=0).sum(),
        )
        for node_no, (parent, idx) in enumerate(nodes)
        for dim, coordinate in enumerate(points[idx].mean(axis=0))
    ]
    assert_rows(structure.cluster_tree_job(spark, data.path, str(tmp_path)), expected)
    leaves = [
        (i, node_no)
        for node_no, (_, idx) in enumerate(nodes)
        if is_leaf[node_no]
        for i in rows.point_id[idx]
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/leaves"), leaves)


def test_cluster_tree_breaks_cost_ties_by_node_no_and_does_not_split_identical_points(
    spark, tmp_path
):
    values = [0.0, -0.0, 10.0, 10.0, 2.0, 2.0, 12.0, 12.0, math.nan]
    create_points_df(
        spark, [[value] for value in values], range(-(2**62), 9 - 2**62)
    ).write.parquet(f"{tmp_path}/points")
    main(
        [
            "cluster-tree",
            f"{tmp_path}/points",
            str(tmp_path),
            "--dim",
            "1",
            "--leaves",
            "9",
        ]
    )
    tree_df = spark.read.parquet(f"{tmp_path}/tree").selectExpr(
        "node_no", "parent_no", "center[0]", "cost"
    )
    leaves = [(3, 1, 0, 0), (4, 1, 2, 0), (5, 2, 10, 0), (6, 2, 12, 0)]
    assert_rows(tree_df, [(0, None, 6, 208), (1, 0, 1, 4), (2, 0, 11, 4), *leaves])
    with pytest.raises(densefit.InvalidInputError, match="no points"):
        densefit.fit_cluster_tree(create_points_df(spark, []), 1, leaves=2)
