"""K-means fits initialized from given centers or the first k points.

Unless stated otherwise, a fit stops at a center shift tolerance of 0.0001 or after 20 iterations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from densefit.frames import create_local_df
from densefit.jobs.clustering import resumable_kmeans
from densefit.models import CENTERS_SCHEMA, MODEL_SCHEMA, centers_to_dataframe
from densefit.operators.assignment import compute_clustering_cost
from densefit.operators.codebook import fit_codebook, fit_minibatch_kmeans
from densefit.operators.features import Standardizer, explode_by_dimension, valid_points
from densefit.operators.grouped_kmeans import fit_kmeans_by_group
from densefit.operators.kmeans import fit_kmeans, trace_kmeans
from densefit.operators.model_selection import compare_local_fits
from densefit.operators.seeding import first_k_points
from densefit.operators.summaries import summarize_by
from densefit.plans import inputs
from densefit.plans.inputs import POINT_DIM, SAMPLE_DIM, SEED
from densefit.sources.model_files import save_model_table
from densefit.sources.tables import read_table
from densefit.sources.workspace import new_scratch_path, write_table

EMBEDDING_DIM = 64


def kmeans_resume_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit from the ``start`` centers, pause after iteration 3, and resume. The result matches an uninterrupted fit."""
    points = inputs.load_training_points(spark, data_dir)
    initial_centers = inputs.center_set(spark, data_dir, "start")
    output_dir = output_path or new_scratch_path(spark, "kmeans_resume_job")
    resumable_kmeans(
        points, initial_centers, output_dir, id_col="point_id", pause_after=3
    )
    clustering = resumable_kmeans(
        points, initial_centers, output_dir, id_col="point_id"
    )
    centers = explode_by_dimension(clustering.centers, POINT_DIM, coordinate="center")
    return centers.select(
        "cluster_no", "dim", "coordinate", "n_points", "rounds", "converged"
    )


def kmeans_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost, center shift and reassignment count per iteration of a fit from the ``live`` centers."""
    history = trace_kmeans(
        inputs.points(spark, data_dir), inputs.center_set(spark, data_dir, "live")
    )
    schema = (
        "round_no int, cost double, n_clusters int, reassigned long, max_shift double"
    )
    return create_local_df(spark, history, schema)


def kmeans_by_set(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit three clusters independently for each point set, initialized from its first three points."""
    clustering = fit_kmeans_by_group(
        inputs.points(spark, data_dir), POINT_DIM, 3, "set_id", id_col="point_id"
    )
    output_dir = output_path or new_scratch_path(spark, "kmeans_by_set")
    write_table(clustering.centers, output_dir)
    return clustering.assignments


def kmeans_embeddings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit ten clusters of embeddings, initialized from the first ten, until convergence or 100 iterations."""
    features = col("embedding").cast("array<double>").alias("features")
    points = valid_points(
        read_table(spark, data_dir, "embeddings").select("vec_id", features),
        EMBEDDING_DIM,
    )
    clustering = fit_kmeans(
        points,
        first_k_points(points, EMBEDDING_DIM, 10, "vec_id"),
        tol=1e-9,
        max_iter=100,
    )
    output_dir = output_path or new_scratch_path(spark, "kmeans_embeddings")
    save_model_table(clustering.centers, output_dir)
    rounds = lit(clustering.model.rounds).alias("rounds")
    return clustering.distances.select("vec_id", "cluster_no", "distance", rounds)


def kmeans_standardized(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit four clusters on standardized sample features so that no feature dominates because of its scale."""
    raw_points = valid_points(read_table(spark, data_dir, "labeled_points"), SAMPLE_DIM)
    scaler = Standardizer.fit(raw_points, SAMPLE_DIM)
    points = scaler.transform(raw_points)
    centers = fit_kmeans(
        points, first_k_points(points, SAMPLE_DIM, 4, "sample_id")
    ).centers
    scaler_cols = {
        "means": lit(np.array(scaler.means)),
        "deviations": lit(np.array(scaler.deviations)),
    }
    output_dir = output_path or new_scratch_path(spark, "kmeans_standardized")
    save_model_table(centers.withColumns(scaler_cols), output_dir)
    coordinates = explode_by_dimension(centers, SAMPLE_DIM, coordinate="center")
    return coordinates.select("cluster_no", "dim", "coordinate", "n_points", "rounds")


def cluster_then_regress(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Compare the MSE of per-cluster regressions with that of a single global regression."""
    samples = inputs.samples(spark, data_dir)
    clustering = fit_kmeans(
        samples, first_k_points(samples, SAMPLE_DIM, 4, "sample_id")
    )
    fits = compare_local_fits(
        summarize_by(clustering.assignments, SAMPLE_DIM, "cluster_no"), SAMPLE_DIM
    )
    rows = [
        (
            cluster_no,
            clustering.model.centers[cluster_no],
            model.weights,
            model.intercept,
            *metrics,
        )
        for cluster_no, (model, *metrics) in fits.items()
    ]
    schema = (
        f"{CENTERS_SCHEMA}, {MODEL_SCHEMA}, n long, local_mse double, global_mse double"
    )
    clusters = create_local_df(spark, rows, schema)
    output_dir = output_path or new_scratch_path(spark, "cluster_then_regress")
    save_model_table(clusters, output_dir)
    return clusters.select("cluster_no", "n", "local_mse", "global_mse")


def minibatch_kmeans(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Refine the ``fine`` centers using mini-batches of 10% of the points or about 1,000, whichever is larger."""
    points = inputs.load_training_points(spark, data_dir)
    initial_centers = inputs.center_set(spark, data_dir, "fine")
    batch_fraction = min(1.0, max(0.1, 1000 / max(points.count(), 1)))
    centers = fit_minibatch_kmeans(
        points, initial_centers, batch_fraction, SEED, id_col="point_id"
    )
    output_dir = output_path or new_scratch_path(spark, "minibatch_kmeans")
    return _publish_center_set(points, centers, "minibatch_kmeans", output_dir)


def train_codebook(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Train a 128-center codebook from scratch as a compact summary of the points."""
    points = inputs.load_training_points(spark, data_dir)
    centers = fit_codebook(points, POINT_DIM, 128, SEED, "point_id")
    output_dir = output_path or new_scratch_path(spark, "train_codebook")
    return _publish_center_set(points, centers, "train_codebook", output_dir)


def refine_codebook(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Refit the thousands of stored codebook centers to the current points, dropping empty clusters."""
    centers = fit_kmeans(
        inputs.points(spark, data_dir), inputs.center_set(spark, data_dir, "codebook")
    ).centers
    output_dir = output_path or new_scratch_path(spark, "refine_codebook")
    save_model_table(centers, output_dir)
    coordinates = explode_by_dimension(centers, POINT_DIM, coordinate="center")
    return coordinates.select(
        "cluster_no", "dim", "coordinate", "n_points", "rounds", "converged"
    )


def _publish_center_set(
    points: DataFrame, centers: np.ndarray, name: str, path: str
) -> DataFrame:
    """Save centers using the centers table schema and return them with the sum of squared distances over all points."""
    spark = points.sparkSession
    center_set = centers_to_dataframe(spark, centers)
    save_model_table(center_set.select(lit(name).alias("center_set"), "*"), path)
    n, _, cost = compute_clustering_cost(points, centers).first()
    coordinates = explode_by_dimension(center_set, POINT_DIM, coordinate="center")
    return coordinates.withColumns({"n": lit(n).cast("long"), "cost": lit(cost)})
