"""Jobs that export models and point sets to external tools, and import models from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from densefit.errors import InvalidInputError
from densefit.sources.keyed_table import KeyedTable
from densefit.sources.mllib_models import export_mllib_models, import_mllib_models
from densefit.sources.packed import PackedFolder
from densefit.sources.packed_merge import PackedMerge
from densefit.sources.workspace import write_table


def export_models(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Export each model in a Parquet table as an MLlib model directory.

    The table has ``model_name``, ``weights`` and ``intercept`` columns. Writes ``models`` and ``not_exported`` (skipped
    models with their reasons) to a new output directory, and returns ``not_exported``.
    """
    skipped_models = export_mllib_models(
        spark.read.parquet(input_path), f"{output_path}/models"
    )
    return write_table(skipped_models, f"{output_path}/not_exported")


def import_models(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Import the MLlib model directories under a path into a new Parquet table, rejecting incompatible models."""
    return write_table(import_mllib_models(spark, input_path), output_path)


def merge_packed(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dim: int,
    k: int,
    big_endian: bool | DataFrame = True,
    output_big_endian: bool = True,
) -> DataFrame:
    """Merge packed files into a single ``points.bin``, and write its first ``k`` records to ``centers.bin``.

    Skips unreadable files and non-finite records, and overwrites existing output. Writes and returns the keyed table
    ``index``, which records the outcome for each input file.
    """
    merge = PackedMerge(PackedFolder(spark, input_path, dim, big_endian))
    if not 0 <= k <= merge.count:
        raise InvalidInputError(
            f"cannot take {k} centers from {merge.count} finite records"
        )
    merge.write(f"{output_path}/points.bin", output_big_endian)
    merge.write(f"{output_path}/centers.bin", output_big_endian, k)
    index = KeyedTable(spark, f"{output_path}/index", ["file_name"])
    index.replace(merge.index(f"{output_path}/points.bin"))
    return index.read()
