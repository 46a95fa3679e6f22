"""Exploratory analysis jobs for a Parquet table of points. Invalid points are filtered out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from densefit.operators.assignment import assign_clusters
from densefit.operators.cluster_tree import fit_cluster_tree
from densefit.operators.features import valid_points
from densefit.operators.principal_components import PrincipalAxes
from densefit.sources.model_files import save_model_table
from densefit.sources.workspace import write_table


def principal_components(
    spark: SparkSession,
    points_path: str,
    centers_path: str,
    output_path: str,
    dim: int,
    components: int = 3,
    id_col: str = "id",
    center_set: str | None = None,
) -> DataFrame:
    """Project points onto their top principal components and add cluster labels for plotting.

    Each point is assigned to its nearest center in the original feature space. Use ``center_set`` to select one set
    when the centers table contains several. Writes ``axes`` (including the mean) and the projected ``points`` to a new
    output directory. Returns the projected points, with the total explained variance ratio in ``explained``.
    """
    points = valid_points(spark.read.parquet(points_path), dim).select(
        id_col, "features"
    )
    centers = spark.read.parquet(centers_path)
    axes = PrincipalAxes.fit(points, dim, components)
    save_model_table(axes.to_frame(spark), f"{output_path}/axes")
    selected_centers = (
        centers
        if center_set is None
        else centers.filter(col("center_set") == center_set)
    )
    projected = axes.transform(assign_clusters(points, selected_centers)).select(
        id_col, "cluster_no", "components"
    )
    return write_table(
        projected.withColumn("explained", lit(float(axes.shares.sum()))),
        f"{output_path}/points",
    )


def cluster_tree(
    spark: SparkSession,
    points_path: str,
    output_path: str,
    dim: int,
    leaves: int = 12,
    tol: float = 1e-4,
    max_iter: int = 20,
    id_col: str = "id",
) -> DataFrame:
    """Build a cluster hierarchy by bisecting the highest-cost cluster until there are ``leaves`` leaf clusters.

    Writes ``tree`` and ``leaves`` (each point's ``node_no``) to a new output directory, and returns the tree.
    """
    points = valid_points(spark.read.parquet(points_path), dim).select(
        id_col, "features"
    )
    tree = fit_cluster_tree(points, dim, leaves, tol, max_iter, id_col)
    nodes = write_table(tree.to_frame(spark).coalesce(1), f"{output_path}/tree")
    write_table(tree.assign(points).drop("features"), f"{output_path}/leaves")
    return nodes
