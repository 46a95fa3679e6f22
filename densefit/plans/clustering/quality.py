"""Quality metrics for the clusters defined by the ``live`` centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from densefit.operators.cluster_stats import (
    find_closest_members,
    find_cluster_outliers,
    compute_silhouettes,
)
from densefit.operators.quantiles import compute_group_percentiles
from densefit.plans.inputs import POINT_DIM, load_live_assignments
from densefit.sources.workspace import materialize


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five points in each cluster that are closest to its center."""
    closest = find_closest_members(
        load_live_assignments(spark, data_dir), 5, "point_id"
    )
    return closest.select("cluster_no", "place", "point_id", "distance")


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points whose distance to their center is more than three standard deviations above the cluster mean."""
    distances = load_live_assignments(spark, data_dir).select(
        "point_id", "set_id", "cluster_no", "distance"
    )
    return find_cluster_outliers(materialize(distances, "cluster_outliers"), limit=3.0)


def cluster_radius_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's p50, p95 and p99 distance to its center, for use as alert thresholds."""
    radii = compute_group_percentiles(
        load_live_assignments(spark, data_dir), "distance", ["cluster_no"], [50, 95, 99]
    )
    return radii.withColumnRenamed("maximum", "max_distance")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean silhouette score over all points in each cluster, as a measure of cluster separation."""
    return compute_silhouettes(load_live_assignments(spark, data_dir), POINT_DIM)
