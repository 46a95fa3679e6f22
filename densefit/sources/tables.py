"""Read the Parquet tables in a data folder with explicit schemas. Timestamps are UTC, stored without a time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_TIMESTAMP_COLUMNS = "measured_at timestamp_ntz, arrived_at timestamp_ntz"
_PACKED_FILES_SCHEMA = "file_name string, big_endian boolean, payload binary"
_LINES_SCHEMA = "line_id long, file_name string, line string"

SCHEMAS = {
    "points": f"point_id long, set_id long, features array<double>, {_TIMESTAMP_COLUMNS}",
    "centers": "center_set string, cluster_no int, center array<double>",
    "assignment_log": "point_id long, cluster_no int, assigned_at timestamp_ntz",
    "point_files": _PACKED_FILES_SCHEMA,
    "center_files": _PACKED_FILES_SCHEMA,
    "labeled_points": f"sample_id long, dataset_id long, label double, features array<double>, {_TIMESTAMP_COLUMNS}",
    "linear_models": "model_name string, weights array<double>, intercept double",
    "xy_pairs": f"pair_id long, series_id long, x double, y double, {_TIMESTAMP_COLUMNS}",
    "xy_files": "file_name string, body string",
    "wide_lines": _LINES_SCHEMA,
    "labeled_lines": _LINES_SCHEMA,
    "measure_lines": _LINES_SCHEMA,
    "documents": "doc_id long, text string, lang string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "lineitem": "l_orderkey long, l_quantity double, l_discount double, l_extendedprice double",
    "orders": "o_orderkey long, o_custkey long, o_totalprice double, o_orderpriority string",
    "customer": "c_custkey long, c_nationkey long, c_mktsegment string",
    "nation": "n_nationkey long, n_name string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from a data folder. It may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a file stream. Without a limit, each micro-batch processes all available files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A literal path must be a folder; a glob with one alternative also allows a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
