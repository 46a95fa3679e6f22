"""Lloyd's k-means for models whose centers don't fit in driver or task memory.

The centers are kept in a table on shared storage. Each round joins the points to their nearest center, aggregates
them per cluster, and writes the updated centers to a new table. ``fit_kmeans`` switches to this implementation
automatically, with the same updates and stopping criteria.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from densefit.functions.vectors import distance
from densefit.models import CENTERS_SCHEMA, get_center_dimension
from densefit.operators.assignment import assign_clusters
from densefit.operators.cluster_stats import update_centers
from densefit.operators.partitioning import join_group_values
from densefit.sources.journal import FitCheckpoint, compute_content_checksum
from densefit.sources.workspace import new_scratch_path


@dataclass(frozen=True)
class StoredModel:
    """The state of a run after ``rounds`` rounds. ``centers`` and ``assigned_by`` are paths to Parquet tables."""

    centers: str
    assigned_by: str
    dim: int
    rounds: int = 0
    converged: bool = False

    def is_finished(self, max_iter: int) -> bool:
        return self.converged or self.rounds >= max_iter


@dataclass(frozen=True)
class StoredClustering:
    """Exposes the same DataFrames as ``Clustering``, for a model kept on shared storage."""

    points: DataFrame
    model: StoredModel

    @property
    def centers(self) -> DataFrame:
        status_columns = {
            "rounds": lit(self.model.rounds),
            "converged": lit(self.model.converged),
        }
        return _read(self.points.sparkSession, self.model.centers).withColumns(
            status_columns
        )

    @property
    def assignments(self) -> DataFrame:
        return assign_clusters(
            self.points, _read(self.points.sparkSession, self.model.assigned_by)
        ).drop("distance")

    @property
    def distances(self) -> DataFrame:
        assigned_df = self.assignments
        centers_df = self.centers.select(
            "cluster_no", "center", col("n_points").alias("n")
        )
        distance_expr = distance("features", "center", self.model.dim).alias("distance")
        return join_group_values(assigned_df, centers_df, ["cluster_no"]).select(
            *assigned_df.columns, distance_expr
        )


def fit_large_kmeans(
    points: DataFrame,
    centers: DataFrame,
    tol: float,
    max_iter: int,
    progress_path: str | None,
    last_round: int,
) -> StoredClustering:
    """Run k-means up to ``last_round``, resuming from the checkpoint at ``progress_path`` if there is one."""
    spark = points.sparkSession
    folder = progress_path or new_scratch_path(spark, "large-kmeans")
    initial_centers = centers.select(
        col("cluster_no").cast("int"), col("center").cast("array<double>")
    )
    checkpoint, saved_state = None, None
    if progress_path is not None:
        checksums = {
            "centers": compute_content_checksum(initial_centers),
            "checksum": compute_content_checksum(points.select("features")),
        }
        checkpoint = FitCheckpoint(
            spark, progress_path, tol=tol, max_iter=max_iter, **checksums
        )
        saved_state = checkpoint.latest()
    if saved_state:
        model = StoredModel(**saved_state)
    else:
        path = _store(
            initial_centers.withColumn("n_points", lit(0).cast("long")), folder
        )
        model = StoredModel(path, path, get_center_dimension(initial_centers))
    while not model.is_finished(last_round):
        model = _run_round(points.select("features"), model, tol, folder)
        if checkpoint is not None:
            checkpoint.save(asdict(model))
    return StoredClustering(points, model)


def _run_round(
    points: DataFrame, model: StoredModel, tol: float, folder: str
) -> StoredModel:
    prev_centers = _read(points.sparkSession, model.centers)
    path = _store(
        update_centers(assign_clusters(points, prev_centers), prev_centers, model.dim),
        folder,
    )
    new_centers = _read(points.sparkSession, path).select(
        "cluster_no", col("center").alias("moved")
    )
    (max_shift,) = (
        prev_centers.join(new_centers, "cluster_no")
        .agg(F.max(distance("center", "moved", model.dim)))
        .first()
    )
    return StoredModel(
        path, model.centers, model.dim, model.rounds + 1, (max_shift or 0.0) <= tol
    )


def _store(centers: DataFrame, folder: str) -> str:
    path = f"{folder}/centers-{uuid.uuid4().hex}"
    centers.select("cluster_no", "center", "n_points").write.parquet(path)
    return path


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{CENTERS_SCHEMA}, n_points long").parquet(path)
