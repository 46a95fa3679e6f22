"""Queries that parse text into typed tables. Invalid lines are quarantined with their raw text and failure reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, isnotnull, lit, posexplode

from densefit.functions.text import split_fields
from densefit.functions.vectors import OK, components
from densefit.operators.ordering import number_rows, preview
from densefit.operators.partitioning import repartition_if_small
from densefit.plans.inputs import MEASURE_DIM, WIDE_DIM
from densefit.sources.parsers import (
    drop_blank_lines,
    parse_delimited,
    parse_wide,
    parse_xy,
    split_lines,
)
from densefit.sources.quarantine import write_with_quarantine
from densefit.sources.tables import read_table
from densefit.sources.workspace import new_scratch_path


def ingest_xy_files(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Ingest the x-y files and return the line number, status and values of each non-blank line."""
    lines = repartition_if_small(
        drop_blank_lines(split_lines(read_table(spark, data_dir, "xy_files")))
    )
    output_dir = output_path or new_scratch_path(spark, "ingest_xy_files")
    table = write_with_quarantine(parse_xy(lines), output_dir)
    return table.rows.select("file_name", "line_no", "status", "x", "y")


def ingest_wide_lines(
    spark: SparkSession,
    data_dir: str,
    dim: int = WIDE_DIM,
    output_path: str | None = None,
) -> DataFrame:
    """Ingest lines of ``dim`` features and a label, and return each line's status and values."""
    parsed = parse_wide(
        repartition_if_small(read_table(spark, data_dir, "wide_lines")), dim
    )
    output_dir = output_path or new_scratch_path(spark, "ingest_wide_lines")
    table = write_with_quarantine(parsed, output_dir)
    return table.rows.select(
        "line_id", "status", *components("features", dim, "f"), "label"
    )


def ingest_measure_lines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Ingest measurement lines with their status and values, numbering valid lines consecutively in input order."""
    # Range partitioning needs an extra pass to sample boundaries, so repartition before parsing.
    lines = read_table(spark, data_dir, "measure_lines").repartitionByRange("line_id")
    parsed = parse_delimited(lines, MEASURE_DIM)
    with_field_count = parsed.withColumn(
        "n_fields", coalesce(array_size("fields"), lit(0))
    ).drop("fields")
    numbered = number_rows(
        with_field_count,
        ["line_id"],
        "row_no",
        where=col("status") == OK,
        in_ranges=True,
    )
    output_dir = output_path or new_scratch_path(spark, "ingest_measure_lines")
    table = write_with_quarantine(numbered, output_dir)
    return table.rows.select(
        "line_id",
        "n_fields",
        "status",
        "row_no",
        *components("features", MEASURE_DIM, "f"),
    )


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten non-null measurement lines, split into raw fields."""
    first_lines = preview(
        read_table(spark, data_dir, "measure_lines").filter(isnotnull("line")),
        10,
        "line_id",
    )
    return first_lines.select(
        "line_id", posexplode(split_fields("line")).alias("field_no", "token")
    )
