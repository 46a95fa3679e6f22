"""PCA and hierarchical clustering of the full point set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from densefit.functions.vectors import components
from densefit.jobs.exploration import cluster_tree, principal_components
from densefit.operators.features import explode_by_dimension
from densefit.plans.inputs import POINT_DIM
from densefit.sources.tables import table_path
from densefit.sources.workspace import new_scratch_path


def principal_components_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Return each point's live cluster and first three principal components, with their explained variance."""
    output_dir = output_path or new_scratch_path(spark, "principal_components_job")
    points_path = table_path(data_dir, "points")
    centers_path = table_path(data_dir, "centers")
    pca_df = principal_components(
        spark,
        points_path,
        centers_path,
        output_dir,
        POINT_DIM,
        3,
        "point_id",
        center_set="live",
    )
    return pca_df.select(
        "point_id", "cluster_no", *components("components", 3, "p"), "explained"
    )


def cluster_tree_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Build a cluster hierarchy with twelve leaves and return each node's size, centroid and cost."""
    output_dir = output_path or new_scratch_path(spark, "cluster_tree_job")
    nodes = cluster_tree(
        spark,
        table_path(data_dir, "points"),
        output_dir,
        POINT_DIM,
        leaves=12,
        id_col="point_id",
    )
    coordinates = explode_by_dimension(nodes, POINT_DIM, coordinate="center")
    return coordinates.select(
        "node_no", "dim", "parent_no", "is_leaf", "n_points", "coordinate", "cost"
    )
