"""Streaming clustering queries. Each processes all available point files and returns the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from densefit.functions.dates import day_of
from densefit.operators.features import explode_by_dimension
from densefit.plans import inputs
from densefit.plans.inputs import FILES_PER_BATCH, POINT_DIM
from densefit.sources.keyed_table import KeyedTable
from densefit.sources.quarantine import ValidatedTable
from densefit.sources.tables import stream_table
from densefit.sources.workspace import new_scratch_path
from densefit.streaming.ingest import validate_and_label_points
from densefit.streaming.monitors import daily_cluster_drift
from densefit.streaming.online import OnlineKMeans
from densefit.streaming.sinks import append_with_quarantine, upsert_updates


def stream_assign_clusters(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Assign incoming points to their nearest live center exactly once, and quarantine invalid points."""
    output_dir = output_path or new_scratch_path(spark, "stream_assign_clusters")
    points = stream_table(spark, data_dir, "points", FILES_PER_BATCH)
    points_with_date = points.select(
        "point_id", "set_id", day_of("arrived_at").alias("arrived_on"), "features"
    )
    labeled = validate_and_label_points(
        points_with_date, inputs.center_set(spark, data_dir, "live")
    )
    append_with_quarantine(labeled, output_dir).awaitTermination()
    return ValidatedTable.read(spark, output_dir, labeled.schema).clean.drop("features")


def stream_cluster_drift(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Track each live cluster's daily size, spread and offset from its center, upserting updates for late data."""
    points = stream_table(spark, data_dir, "points", FILES_PER_BATCH)
    drift = daily_cluster_drift(points, inputs.center_set(spark, data_dir, "live"))
    output_dir = output_path or new_scratch_path(spark, "stream_cluster_drift")
    table = KeyedTable(spark, output_dir, ["measured_on", "cluster_no"])
    upsert_updates(drift, table).awaitTermination()
    return table.read()


def stream_online_kmeans(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Update the live centers weekly with online k-means, halving the weight of older points each week.

    The table's files aren't in arrival order, so no week is finalized until all files have been read.
    """
    live_centers = inputs.center_set(spark, data_dir, "live")
    output_dir = output_path or new_scratch_path(spark, "stream_online_kmeans")
    learner = OnlineKMeans(spark, output_dir, live_centers, decay=0.5)
    learner.start(
        stream_table(spark, data_dir, "points", FILES_PER_BATCH)
    ).awaitTermination()
    learner.close_weeks()
    centers = explode_by_dimension(learner.centers(), POINT_DIM, coordinate="center")
    return centers.select("cluster_no", "dim", "coordinate", "mass")
