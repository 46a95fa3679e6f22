"""Operations on cluster labels that are stored separately from their points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

NO_LABEL = -1


def get_latest_labels(
    assignment_log: DataFrame, id_col: str = "id", time_col: str = "assigned_at"
) -> DataFrame:
    """Return the latest ``cluster_no`` for each point, breaking ties by the lowest cluster number.

    Uses an aggregate rather than a window, so points with many log entries are partially aggregated before the shuffle.
    """
    latest = F.max(struct(time_col, bitwise_not("cluster_no").alias("reversed")))
    return assignment_log.groupBy(id_col).agg(
        bitwise_not(latest["reversed"]).alias("cluster_no")
    )


def attach_assignments(
    points: DataFrame, assignments: DataFrame, id_col: str = "id", how: str = "inner"
) -> DataFrame:
    """Join each point to its single stored ``cluster_no``, using join type ``how``.

    Points from a ``BucketedStore`` aren't shuffled. If the labels come from the same store, neither side is shuffled.
    """
    return points.join(assignments.select(id_col, "cluster_no"), id_col, how)


def count_label_transitions(
    old_labels: DataFrame, new_labels: DataFrame, id_col: str = "id"
) -> DataFrame:
    """Count the points in ``new_labels`` by ``old_cluster`` (-1 if previously unlabeled) and ``new_cluster``.

    ``fraction`` is each count divided by the total for its old cluster.
    """
    joined_df = attach_assignments(
        new_labels.select(id_col, col("cluster_no").alias("new_cluster")),
        old_labels,
        id_col,
        "left",
    )
    old_cluster = coalesce("cluster_no", lit(NO_LABEL)).alias("old_cluster")
    counts_df = joined_df.groupBy(old_cluster, "new_cluster").agg(
        count("*").alias("n_points")
    )
    old_cluster_total = F.sum("n_points").over(Window.partitionBy("old_cluster"))
    return counts_df.withColumn("fraction", col("n_points") / old_cluster_total)


def merge_labels(
    stored_labels: DataFrame,
    updates: DataFrame,
    current_points: DataFrame,
    id_col: str = "id",
) -> DataFrame:
    """Upsert ``updates`` into ``stored_labels`` and drop the labels of points not in ``current_points``.

    ``outcome`` is set to ``inserted`` for new labels and ``updated`` for changed ones. Other rows keep their stored
    value, so the merge is idempotent.
    """
    old_label = col("cluster_no")
    new_label = col("_new")
    joined_df = stored_labels.join(
        updates.select(id_col, old_label.alias("_new")), id_col, "full"
    )
    outcome = (
        when(old_label.isNull(), "inserted")
        .when(new_label != old_label, "updated")
        .otherwise(col("outcome"))
    )
    merged_df = joined_df.select(
        id_col,
        coalesce(new_label, old_label).alias("cluster_no"),
        outcome.alias("outcome"),
    )
    return merged_df.join(current_points.select(id_col), id_col, "left_semi")


def get_majority_names(counts: DataFrame, name_col: str) -> DataFrame:
    """Return the name with the highest ``n_points`` in each cluster as ``majority``, breaking ties by byte order."""
    majority = min_by(name_col, struct(-col("n_points"), name_col)).alias("majority")
    return counts.filter(isnotnull(name_col)).groupBy("cluster_no").agg(majority)
