"""Queries over the cluster labels that previous runs wrote to the assignment log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from densefit.functions.dates import start_of_day
from densefit.functions.vectors import components
from densefit.jobs.convert import export_assignments
from densefit.operators.cluster_stats import compute_cluster_costs, describe_clusters
from densefit.operators.features import explode_by_dimension
from densefit.operators.labels import (
    attach_assignments,
    count_label_transitions,
    get_latest_labels,
    merge_labels,
)
from densefit.plans import inputs
from densefit.plans.inputs import POINT_DIM
from densefit.sources.bucketed_store import BucketedStore
from densefit.sources.keyed_table import KeyedTable
from densefit.sources.tables import read_table
from densefit.sources.text import read_assignments
from densefit.sources.workspace import materialize, new_scratch_path


def assignment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cluster transitions between the stored labels and the assignments to the ``live`` centers."""
    stored_labels = inputs.load_stored_labels(spark, data_dir)
    live_labels = inputs.load_live_assignments(spark, data_dir)
    return count_label_transitions(stored_labels, live_labels, "point_id")


def centers_from_stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each cluster's center and dispersion from the stored labels."""
    members = attach_assignments(
        inputs.points(spark, data_dir),
        inputs.load_stored_labels(spark, data_dir),
        "point_id",
    )
    members = materialize(
        members.select("cluster_no", "features"), "centers_from_stored_labels"
    )
    stats = explode_by_dimension(
        describe_clusters(members, POINT_DIM),
        POINT_DIM,
        coordinate="center",
        deviation="deviations",
    )
    return stats.select(
        "cluster_no", "dim", "n_points", "coordinate", "deviation", "mean_distance"
    )


def stored_label_costs(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Compute per-cluster costs for both the first load's labels and the latest labels.

    The points are written to a bucketed store if not already present, so joins with labels don't reshuffle them.
    """
    store = BucketedStore(
        spark, output_path or new_scratch_path(spark, "stored_label_costs"), "point_id"
    )
    if "points" not in store:
        store.write(
            "points", inputs.points(spark, data_dir).select("point_id", "features")
        )
    points = store.read("points")
    assignment_log = read_table(spark, data_dir, "assignment_log")

    def compute_costs(name: str, log_entries: DataFrame) -> DataFrame:
        members = attach_assignments(
            points,
            store.write(name, get_latest_labels(log_entries, "point_id")),
            "point_id",
        )
        return compute_cluster_costs(members, POINT_DIM).select(
            lit(name).alias("labels"), "*"
        )

    first_load_log = assignment_log.filter(
        col("assigned_at") < start_of_day(inputs.SECOND_LOAD_START)
    )
    return compute_costs("first_load", first_load_log).union(
        compute_costs("latest", assignment_log)
    )


def export_stored_assignments(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export the labeled points as tab-separated text sorted by id, then read them back."""
    output_dir = output_path or new_scratch_path(spark, "export_stored_assignments")
    export_assignments(
        inputs.points(spark, data_dir),
        inputs.load_stored_labels(spark, data_dir),
        output_dir,
        "point_id",
    )
    exported = read_assignments(
        spark, f"{output_dir}/assignments", POINT_DIM, "point_id"
    )
    return exported.select("point_id", *components("features", POINT_DIM), "cluster_no")


def upsert_assignments(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Upsert labels for recent points, delete labels of removed points, and return the updated table."""
    output_dir = output_path or new_scratch_path(spark, "upsert_assignments")
    table = KeyedTable(spark, output_dir, ["point_id"])
    if not table.exists():
        table.replace(
            inputs.load_stored_labels(spark, data_dir).withColumn(
                "outcome", lit("kept")
            )
        )
    updates = inputs.load_live_assignments(spark, data_dir).filter(
        inputs.in_second_load()
    )
    table.replace(
        merge_labels(
            table.read(), updates, read_table(spark, data_dir, "points"), "point_id"
        )
    )
    return table.read()
