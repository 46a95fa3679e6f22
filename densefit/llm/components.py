"""Distributed connected components using alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from densefit.llm.documents import stored
from densefit.operators.partitioning import join_group_values


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Input edges must satisfy ``root < node``. The algorithm of Kiveris et al. (2014) flattens even a long chain in a
    logarithmic number of iterations. Neighbors are pre-aggregated to their minimum before each shuffle, so the edges
    of a high-degree node never end up in a single task.
    """
    while True:
        edges = stored(edges.distinct(), "component-edges")
        reversed_edges = edges.select(
            col("root").alias("node"), col("node").alias("root")
        )
        neighbors = stored(
            _min_neighbor(edges.union(reversed_edges)), "component-neighbors"
        )
        if neighbors.filter((col("least") < col("node")) & (col("n") > 1)).isEmpty():
            return edges
        large_star = (
            join_group_values(reversed_edges, neighbors, ["node"])
            .select("root", "least")
            .toDF("node", "root")
        )
        small_star = join_group_values(large_star, _min_neighbor(large_star), ["node"])
        relinked_node = when(col("root") == col("least"), col("node")).otherwise(
            col("root")
        )
        edges = small_star.select(relinked_node, "least").toDF("node", "root")


def _min_neighbor(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        least("node", F.min("root")).alias("least"), count("*").alias("n")
    )
