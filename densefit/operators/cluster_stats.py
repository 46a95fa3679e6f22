"""Cluster statistics over assigned points with ``features``, ``cluster_no`` and optionally ``distance`` columns.

Only per-cluster partial aggregates are shuffled, so skewed cluster sizes are not a problem.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    transform,
    try_divide,
    var_pop,
)

from densefit.frames import collect_bounded
from densefit.functions.matrices import to_matrix
from densefit.functions.vectors import distance, aggregate_elementwise
from densefit.operators.features import deviation, euclidean_distance
from densefit.operators.partitioning import join_group_values, top_n_per_group
from densefit.sources.workspace import materialize


def cluster_totals(
    assigned: DataFrame,
    dim: int,
    group_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n_points``, the vector sum ``total`` and any ``extra_aggs`` for each cluster."""
    aggs = [
        count("*").alias("n_points"),
        aggregate_elementwise(F.sum, "features", dim).alias("total"),
    ]
    return assigned.groupBy(*group_cols, "cluster_no").agg(*aggs, *extra_aggs)


def compute_cluster_costs(assigned: DataFrame, dim: int) -> DataFrame:
    """Compute each cluster's ``n_points`` and ``cost`` (sum of squared distances to the mean) in a single pass."""
    variance = aggregate(
        aggregate_elementwise(var_pop, "features", dim),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return assigned.groupBy("cluster_no").agg(
        count("*").alias("n_points"), (count("*") * variance).alias("cost")
    )


def update_centers(assigned: DataFrame, centers: DataFrame, dim: int) -> DataFrame:
    """Return ``n_points``, ``total`` and the updated ``center`` (null for an empty cluster) for each given center."""
    totals = centers.select("cluster_no").join(
        cluster_totals(assigned, dim), "cluster_no", "left"
    )
    return totals.select(
        "cluster_no",
        coalesce("n_points", lit(0)).alias("n_points"),
        coalesce("total", array_repeat(lit(0.0), dim)).alias("total"),
        transform("total", lambda total: total / col("n_points")).alias("center"),
    )


def center_shifts(
    old_centers: DataFrame, new_centers: DataFrame, tol: float
) -> DataFrame:
    """Add each new center's ``shift`` from the old one, and a ``converged`` flag set if all are within ``tol``.

    Null centers have a null shift and are ignored by the convergence check.
    """
    joined = new_centers.join(
        old_centers.select("cluster_no", col("center").alias("_old")), "cluster_no"
    )
    shifts = materialize(
        euclidean_distance(joined, "_old", "center", "shift").drop("_old"),
        "center-shifts",
    )
    max_shift = shifts.agg(F.max("shift")).scalar()
    return shifts.withColumn("converged", coalesce(max_shift <= tol, lit(True)))


def describe_clusters(assigned: DataFrame, dim: int) -> DataFrame:
    """Compute each cluster's ``n_points``, mean ``center``, standard ``deviations`` and ``mean_distance`` to center.

    Scans ``assigned`` twice.
    """
    stats = assigned.groupBy("cluster_no").agg(
        count("*").alias("n"),
        aggregate_elementwise(avg, "features", dim).alias("center"),
        aggregate_elementwise(stddev_pop, "features", dim).alias("deviations"),
    )
    stats = materialize(stats, "cluster-shapes")
    members = join_group_values(
        assigned.select("cluster_no", "features"),
        stats.drop("deviations"),
        ["cluster_no"],
    )
    mean_distances = members.groupBy("cluster_no").agg(
        avg(distance("features", "center", dim)).alias("mean_distance")
    )
    return stats.withColumnRenamed("n", "n_points").join(mean_distances, "cluster_no")


def find_closest_members(assigned: DataFrame, n: int, id_col: str = "id") -> DataFrame:
    """Return the ``n`` members of each cluster nearest to its center, with their 1-based rank in ``place``."""
    return top_n_per_group(assigned, ["cluster_no"], ["distance", id_col], n, "place")


def find_cluster_outliers(assigned: DataFrame, limit: float = 3.0) -> DataFrame:
    """Return the points whose ``score``, the z-score of their distance within the cluster, exceeds ``limit``.

    Scans ``assigned`` twice.
    """
    distance_stats = assigned.groupBy("cluster_no").agg(
        count("*").alias("n"),
        avg("distance").alias("_mean"),
        deviation("distance").alias("_deviation"),
    )
    score = try_divide(col("distance") - col("_mean"), "_deviation").alias("score")
    scored = join_group_values(assigned, distance_stats, ["cluster_no"]).select(
        *assigned.columns, score
    )
    return scored.filter(col("score") > limit)


def compute_silhouettes(assigned: DataFrame, dim: int) -> DataFrame:
    """Compute each cluster's ``n_points`` and mean ``silhouette`` by squared distance (null with only one cluster).

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus the
    cluster's variance. Two passes therefore give the exact value without computing pairwise distances.
    """
    stats = assigned.groupBy("cluster_no").agg(
        count("*").alias("n"),
        aggregate_elementwise(avg, "features", dim).alias("mean"),
        aggregate_elementwise(var_pop, "features", dim).alias("variance"),
    )
    stats = collect_bounded(stats, 2 * dim, "clusters").sort_by("cluster_no")
    cluster_ids = stats["cluster_no"].to_numpy()
    sizes = stats["n"].to_numpy()
    means = to_matrix(stats["mean"], dim)
    variances = to_matrix(stats["variance"], dim).sum(axis=1)

    @arrow_udf("double")
    def silhouette(features: pa.Array, cluster_no: pa.Array) -> pa.Array:
        points = to_matrix(features, dim)
        cluster_indices = np.searchsorted(cluster_ids, cluster_no.to_numpy())
        intra_dist = np.zeros(len(points))
        inter_dist = np.full(len(points), np.inf)
        for index, (mean, variance) in enumerate(zip(means, variances)):
            offsets = points - mean
            mean_sq_dist = np.einsum("ij,ij->i", offsets, offsets) + variance
            np.copyto(intra_dist, mean_sq_dist, where=cluster_indices == index)
            np.minimum(
                inter_dist, mean_sq_dist, out=inter_dist, where=cluster_indices != index
            )
        intra_dist *= sizes[cluster_indices] / np.maximum(sizes[cluster_indices] - 1, 1)
        max_dist = np.maximum(intra_dist, inter_dist)
        return pa.array(
            (inter_dist - intra_dist)
            / np.where((sizes[cluster_indices] > 1) & (max_dist > 0), max_dist, np.inf)
        )

    score = (
        silhouette("features", "cluster_no")
        if len(cluster_ids) > 1
        else lit(None).cast("double")
    )
    scored = assigned.select("cluster_no", score.alias("silhouette"))
    return scored.groupBy("cluster_no").agg(
        count("*").alias("n_points"), avg("silhouette").alias("silhouette")
    )
