"""K-means on the measurement records with 100 random restarts of at most 100 iterations each."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, get, lit, lower, nullif

from densefit.frames import double_columns_ddl, create_local_df
from densefit.functions.text import strip
from densefit.operators import restarts
from densefit.operators.kmeans import Clustering
from densefit.operators.labels import get_majority_names
from densefit.plans import inputs
from densefit.plans.inputs import MEASURE_DIM, SEED
from densefit.sources.model_files import save_centers
from densefit.sources.workspace import materialize, new_scratch_path, write_table

NUM_CLASSES = 5
CENTER_COLUMNS = f"cluster_no int, {double_columns_ddl('c', MEASURE_DIM)}"


def kmeans_restarts(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return each run's five centers, iteration count and sum of squared distances.

    The best run is flagged with ``is_best`` and its centers are saved.
    """
    runs = _fit_restarts(_load_measurements(spark, data_dir))
    best_run = restarts.best_run(runs)
    output_dir = output_path or new_scratch_path(spark, "kmeans_restarts")
    save_centers(spark, best_run.model.centers, output_dir)
    rows = [
        (
            run.run_no,
            *center,
            run.model.rounds,
            run.sum_squared_distance,
            run is best_run,
        )
        for run in runs
        for center in _enumerate_centers(run)
    ]
    return create_local_df(
        spark,
        rows,
        f"run_no int, {CENTER_COLUMNS}, rounds int, cost double, is_best boolean",
    )


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best centers and their costs for each k from 1 to 7, to help choose the number of clusters."""
    points = _load_measurements(spark, data_dir)
    best_run_by_k = restarts.kmeans_cost_by_k(
        points, MEASURE_DIM, range(1, 8), seed=SEED, id_col="line_id"
    )
    rows = [
        (k, *center, run.sum_distance, run.sum_squared_distance)
        for k, run in best_run_by_k.items()
        for center in _enumerate_centers(run)
    ]
    return create_local_df(
        spark,
        rows,
        f"k int, {CENTER_COLUMNS}, sum_distance double, sum_squared_distance double",
    )


def cluster_class_agreement(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return each measurement's class alongside its cluster's majority class, to identify mislabeled records."""
    class_name = nullif(lower(strip(get("fields", MEASURE_DIM))), lit("")).alias(
        "class_name"
    )
    points = _load_measurements(spark, data_dir, class_name)
    assignments = Clustering(
        points, restarts.best_run(_fit_restarts(points)).model
    ).assignments.drop("features")
    class_counts = assignments.groupBy("cluster_no", "class_name").agg(
        count("*").alias("n_points")
    )
    output_dir = output_path or new_scratch_path(spark, "cluster_class_agreement")
    class_counts = write_table(class_counts, output_dir)
    majority_classes = get_majority_names(class_counts, "class_name").withColumnRenamed(
        "majority", "cluster_class"
    )
    joined = assignments.join(broadcast(majority_classes), "cluster_no", "left")
    return joined.select("line_id", "class_name", "cluster_no", "cluster_class")


def _load_measurements(
    spark: SparkSession, data_dir: str, *extra_cols: Column
) -> DataFrame:
    """Parse and materialize the measurements, since a fit with restarts scans them more than once."""
    parsed = inputs.measurements(spark, data_dir).select(
        "line_id", "features", *extra_cols
    )
    return materialize(parsed, "measurements")


def _fit_restarts(points: DataFrame) -> list[restarts.Run]:
    return restarts.fit_kmeans_restarts(
        points, MEASURE_DIM, NUM_CLASSES, seed=SEED, id_col="line_id"
    )


def _enumerate_centers(run: restarts.Run) -> Iterator[tuple]:
    return (
        (cluster_no, *center)
        for cluster_no, center in enumerate(run.model.centers.tolist())
    )
