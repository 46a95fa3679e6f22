"""Queries that select initial cluster centers from the points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from densefit.frames import create_local_df
from densefit.jobs.clustering import init_centers_per_set
from densefit.operators import seeding
from densefit.operators.features import explode_by_dimension
from densefit.plans import inputs
from densefit.plans.inputs import POINT_DIM, SEED
from densefit.sources.tables import read_table
from densefit.sources.workspace import new_scratch_path

K = 10


def first_k_centers(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Use the first ten valid points of each set as its centers. Sets with fewer are listed in ``short_sets``."""
    points = read_table(spark, data_dir, "points")
    output_dir = output_path or new_scratch_path(spark, "first_k_centers")
    centers = init_centers_per_set(
        points, output_dir, POINT_DIM, K, "set_id", "point_id"
    )
    coordinates = explode_by_dimension(centers, POINT_DIM, coordinate="center")
    return coordinates.select("set_id", "cluster_no", "dim", "point_id", "coordinate")


def random_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten initial centers for each of 100 k-means runs, using a fixed seed."""
    centers = seeding.random_centers(
        inputs.points(spark, data_dir), POINT_DIM, K, SEED, 100, "point_id"
    )
    return centers.drop("center")


def spread_out_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten well-separated initial centers with k-means||, so that k-means needs fewer restarts."""
    points = inputs.load_training_points(spark, data_dir)
    ids, features = seeding.init_kmeans_parallel(points, POINT_DIM, K, SEED, "point_id")
    centers = create_local_df(
        spark,
        zip(range(K), ids, features),
        "cluster_no int, point_id long, center array<double>",
    )
    coordinates = explode_by_dimension(centers, POINT_DIM, coordinate="center")
    return coordinates.select("cluster_no", "dim", "point_id", "coordinate")
