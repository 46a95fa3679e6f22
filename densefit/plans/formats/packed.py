"""Queries that validate packed binary point sets, convert them to and from text, and export them from a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lower

from densefit.functions.vectors import components
from densefit.jobs.convert import convert_packed_to_text
from densefit.operators.assignment import assign_clusters, compare_center_sets
from densefit.operators.features import euclidean_distance, valid_points
from densefit.operators.ordering import number_rows
from densefit.operators.partitioning import repartition_if_small
from densefit.operators.seeding import first_k_points
from densefit.plans import inputs
from densefit.plans.inputs import MEASURE_DIM, PACKED_DIM, POINT_DIM
from densefit.sources.packed import (
    PackedFolder,
    PackedPayloads,
    iter_file_center_batches,
    decode_payloads,
    read_binary_points,
)
from densefit.sources.packed_writer import write_binary_copies, write_binary_points
from densefit.sources.parsers import parse_delimited
from densefit.sources.quarantine import write_with_quarantine
from densefit.sources.tables import read_table
from densefit.sources.text import read_text_points, read_written_lines
from densefit.sources.workspace import new_scratch_path, union_batch_results

K = 10


def packed_to_text(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Convert the packed points to text with four decimal places, and return each row number with its output line."""
    packed = PackedPayloads(read_table(spark, data_dir, "point_files"), PACKED_DIM)
    output_dir = output_path or new_scratch_path(spark, "packed_to_text")
    row_numbers = convert_packed_to_text(packed, output_dir).select(
        col("id").alias("row_no")
    )
    lines = read_written_lines(spark, f"{output_dir}/points.txt")
    return (
        number_rows(row_numbers, ["row_no"], "id", in_ranges=True)
        .join(lines, "id")
        .select("row_no", "line")
    )


def text_rounding_check(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Measure the rounding error of a round trip through four-decimal text, before migrating packed points to text.

    Using the first ten points as centers, report each cluster's maximum displacement and reassigned point count.
    """
    output_dir = output_path or new_scratch_path(spark, "text_rounding_check")
    packed = PackedPayloads(read_table(spark, data_dir, "point_files"), PACKED_DIM)
    exact = number_rows(
        convert_packed_to_text(packed, output_dir), ["id"], "line_no", in_ranges=True
    )
    rounded = read_text_points(
        spark, f"{output_dir}/points.txt", PACKED_DIM, with_id=True
    )

    centers = first_k_points(exact, PACKED_DIM, K)
    rounded_labels = assign_clusters(rounded, centers).select(
        "id", "features", "cluster_no"
    )
    joined = assign_clusters(exact, centers).join(
        rounded_labels.toDF("line_no", "rounded", "rounded_no"), "line_no"
    )
    return (
        euclidean_distance(joined, "features", "rounded", "move", PACKED_DIM)
        .groupBy("cluster_no")
        .agg(
            count("*").alias("n_points"),
            F.max("move").alias("max_move"),
            count_if(col("cluster_no") != col("rounded_no")).alias("reassigned"),
        )
    )


def measurements_to_packed(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Convert valid measurement lines to packed k-means input, preserving line order, and read back the records."""
    output_dir = output_path or new_scratch_path(spark, "measurements_to_packed")
    parsed = parse_delimited(
        repartition_if_small(read_table(spark, data_dir, "measure_lines")), MEASURE_DIM
    )
    points = write_with_quarantine(parsed.drop("fields"), f"{output_dir}/lines").clean
    write_binary_points(
        points,
        f"{output_dir}/points.bin",
        MEASURE_DIM,
        big_endian=True,
        id_col="line_id",
    )
    records = read_binary_points(
        spark, f"{output_dir}/points.bin", MEASURE_DIM, big_endian=True
    )
    return records.select(
        col("id").alias("row_no"), *components("features", MEASURE_DIM)
    )


def export_packed_points(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export the valid points, sorted by id, in both byte orders, and read back each record's bytes as hex."""
    output_dir = output_path or new_scratch_path(spark, "export_packed_points")
    be_path = f"{output_dir}/big_endian"
    le_path = f"{output_dir}/little_endian"
    points = inputs.points(spark, data_dir)
    write_binary_copies(
        points, {be_path: True, le_path: False}, POINT_DIM, "point_id", overwrite=True
    )

    be_files = PackedFolder(spark, be_path, POINT_DIM, True)
    le_files = PackedFolder(spark, le_path, POINT_DIM, False)
    records = be_files.records(beside=le_files).toDF("row_no", "big", "little")
    return records.select(
        "row_no",
        *[lower(F.hex(name)).alias(f"{name}_hex") for name in ("big", "little")],
    )


def compare_center_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each center file starts with ten valid centers, and compute their cost on the packed points."""
    files = read_table(spark, data_dir, "center_files")
    records = decode_payloads(
        repartition_if_small(read_table(spark, data_dir, "point_files")), PACKED_DIM
    )
    batches = iter_file_center_batches(
        decode_payloads(files, PACKED_DIM), K, PACKED_DIM
    )
    costs = union_batch_results(
        compare_center_sets(valid_points(records, PACKED_DIM), centers)
        for centers in batches
    )
    return files.join(costs, col("file_name") == col("center_set"), "left").select(
        "file_name",
        isnotnull("center_set").alias("usable"),
        "n",
        "sum_distance",
        "sum_squared_distance",
    )
