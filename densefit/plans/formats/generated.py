"""Queries that write and read back uniform random point sets with the same row count as the points table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from densefit.functions.vectors import components
from densefit.jobs.clustering import packed_kmeans
from densefit.jobs.generate import generate_packed, generate_text
from densefit.plans.inputs import SEED
from densefit.sources.packed import read_binary_points
from densefit.sources.tables import read_table
from densefit.sources.text import read_assignments, read_written_lines
from densefit.sources.workspace import new_scratch_path

K = 10
KINDS = ("points", "centers")


def generate_text_points_job(
    spark: SparkSession, data_dir: str, dim: int = 8, output_path: str | None = None
) -> DataFrame:
    """Generate points and ten initial centers as text, and return each line with its row number."""
    output_dir = output_path or new_scratch_path(spark, "generate_text_points_job")
    generate_text(spark, output_dir, _count_points(spark, data_dir), dim, K, SEED)

    def read_generated_lines(kind: str) -> DataFrame:
        lines = read_written_lines(spark, f"{output_dir}/{kind}.txt")
        return lines.select(lit(kind).alias("kind"), col("id").alias("row_no"), "line")

    return reduce(DataFrame.union, map(read_generated_lines, KINDS))


def generate_packed_points_job(
    spark: SparkSession, data_dir: str, dim: int = 8, output_path: str | None = None
) -> DataFrame:
    """Generate packed points and ten initial centers in both byte orders, and return the decoded records."""
    n_points, dfs = _count_points(spark, data_dir), []
    base_dir = output_path or new_scratch_path(spark, "generate_packed_points_job")
    for big_endian, output_dir in (
        (True, f"{base_dir}/big_endian"),
        (False, f"{base_dir}/little_endian"),
    ):
        generate_packed(spark, output_dir, n_points, dim, K, SEED, big_endian)
        for kind in KINDS:
            records = read_binary_points(
                spark, f"{output_dir}/{kind}.bin", dim, big_endian
            )
            dfs.append(
                records.withColumns({"big_endian": lit(big_endian), "kind": lit(kind)})
            )
    records = reduce(DataFrame.union, dfs)
    return records.select(
        "big_endian", "kind", col("id").alias("row_no"), *components("features", dim)
    )


def generate_and_cluster_job(
    spark: SparkSession, data_dir: str, dim: int = 4, output_path: str | None = None
) -> DataFrame:
    """Generate packed point files, run k-means on them, and read back the saved cluster assignments."""
    output_dir = output_path or new_scratch_path(spark, "generate_and_cluster_job")
    generate_packed(spark, output_dir, _count_points(spark, data_dir), dim, K, SEED)
    clustering = packed_kmeans(
        spark,
        f"{output_dir}/points.bin",
        f"{output_dir}/centers.bin",
        output_dir,
        dim,
        K,
    )
    assignments = read_assignments(spark, f"{output_dir}/assignments", dim, "row_no")
    iterations_col = lit(clustering.model.rounds).alias("rounds")
    return assignments.select(
        "row_no", *components("features", dim), "cluster_no", iterations_col
    )


def _count_points(spark: SparkSession, data_dir: str) -> int:
    return read_table(spark, data_dir, "points").count()
