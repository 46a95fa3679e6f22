"""Import and export linear models in MLlib's ``LinearRegressionModel`` format, for use with other Spark applications.

A model folder has one line of JSON in ``metadata``, and one Parquet row of ``weights`` and ``intercept`` in ``data``.
MLlib runs several Spark jobs to save or load a single model. Here each task handles many models, which scales to one
model per group.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.mllib.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    isnull,
    left,
    lit,
    regexp_replace,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from densefit.functions.vectors import OK, is_finite, is_valid_vector
from densefit.models import MODEL_SCHEMA, LinearModel
from densefit.sources.files import (
    list_data_files,
    list_files,
    locate,
    qualify_path,
    read_file_if_exists,
    write_file_atomically,
)
from densefit.sources.quarantine import (
    get_invalid_rows,
    get_valid_rows,
    get_valid_rows_or_fail,
)

MODEL_CLASS = "org.apache.spark.mllib.regression.LinearRegressionModel"
FORMAT_VERSION = "1.0"
DATA_SCHEMA = (
    StructType().add("weights", VectorUDT()).add("intercept", "double", nullable=False)
)
SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"
SPARSE, DENSE = 0, 1

# Model names can contain characters that folder names can't, so the name is stored in this file, which MLlib ignores.
NAME_FILE = "_NAME"

MODELS_PER_TASK = 1000

IMPORTED_SCHEMA = f"folder string, model_name string, {MODEL_SCHEMA}, format_version string, status string"


def save_mllib_model(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Write one model to a new folder, readable by ``LinearRegressionModel.load`` and ``load_linear_model``."""
    _write_folder(
        *locate(_create_output_folder(spark, path)), model.weights, model.intercept
    )


def export_mllib_models(models_df: DataFrame, path: str) -> DataFrame:
    """Write each model to its own folder under a new ``path``. Each ``model_name`` must be unique.

    Returns the names of the models that can't be exported, with the reason as ``status``. Task retries are idempotent:
    they rewrite the same files.
    """
    status = (
        when(isnull("model_name"), "no_name")
        .when(coalesce(array_size("weights"), lit(0)) == 0, "no_weights")
        .when(~is_valid_vector("weights", array_size("weights")), "weights_not_finite")
        .when(~is_finite("intercept"), "intercept_not_finite")
        .otherwise(OK)
    )
    validated_df = models_df.withColumn("status", status)
    root = _create_output_folder(models_df.sparkSession, path)

    def write_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, fs_path = locate(root)
        for batch in batches:
            for folder, name, weights, intercept in zip(*batch.to_pydict().values()):
                _write_folder(
                    filesystem, f"{fs_path}/{folder}", weights, intercept, name
                )
            yield batch.select(["folder"])

    valid_df = get_valid_rows(validated_df).select(
        _folder_name().alias("folder"), "model_name", "weights", "intercept"
    )
    valid_df.mapInArrow(write_models, "folder string").write.save(
        format="noop", mode="append"
    )
    return get_invalid_rows(validated_df).select("model_name", "status")


def import_mllib_models(
    spark: SparkSession, path: str, strict: bool = True
) -> DataFrame:
    """Load all model folders at or under ``path`` as rows of ``IMPORTED_SCHEMA``.

    A model saved by MLlib is named after its ``folder``. An unexpected class or version, a feature count mismatch or
    missing files fail the job. With ``strict=False``, such a model is returned with the reason as ``status``.
    """
    listing = list_files(spark, path)
    part_pattern = r"(^|/)(data|metadata)/[^/]+$"
    parts_df = listing.files.where(col("file_name").rlike(part_pattern))
    folders_df = parts_df.select(
        regexp_replace("file_name", part_pattern, "").alias("folder")
    )
    folders_df = folders_df.repartition(
        listing.count // (3 * MODELS_PER_TASK) + 1, "folder"
    ).distinct()
    schema = StructType.fromDDL(IMPORTED_SCHEMA)
    models_df = folders_df.mapInArrow(
        partial(_read_folders, root=listing.folder, schema=to_arrow_schema(schema)),
        schema,
    )
    return get_valid_rows_or_fail(models_df) if strict else models_df


def _create_output_folder(spark: SparkSession, path: str) -> str:
    filesystem, fs_path = locate(uri := qualify_path(spark, path))
    if filesystem.get_file_info(fs_path).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    filesystem.create_dir(fs_path)
    return uri


def _folder_name() -> Column:
    """Build a short folder name without glob or path-list metacharacters that is unique even when case is ignored."""
    slug = left(regexp_replace("model_name", "[^A-Za-z0-9]+", "-"), lit(40))
    return concat_ws("-", lit("model"), slug, left(sha2("model_name", 256), lit(32)))


def _write_folder(
    filesystem: fs.FileSystem,
    folder: str,
    weights,
    intercept: float,
    name: str | None = None,
) -> None:
    row = {"weights": {"type": DENSE, "values": list(weights)}, "intercept": intercept}
    schema = to_arrow_schema(DATA_SCHEMA).with_metadata(
        {SPARK_SCHEMA_KEY: DATA_SCHEMA.json()}
    )
    parquet.write_table(
        pa.Table.from_pylist([row], schema), buffer := pa.BufferOutputStream()
    )
    metadata = json.dumps(
        {"class": MODEL_CLASS, "version": FORMAT_VERSION, "numFeatures": len(weights)}
    )
    for subfolder in ("data", "metadata"):
        filesystem.create_dir(f"{folder}/{subfolder}")
    if name is not None:
        write_file_atomically(filesystem, folder, NAME_FILE, name.encode())
    write_file_atomically(
        filesystem, f"{folder}/data", "part-00000.parquet", buffer.getvalue()
    )
    write_file_atomically(
        filesystem, f"{folder}/metadata", "part-00000", f"{metadata}\n".encode()
    )


def _read_folders(
    batches: Iterator[pa.RecordBatch], root: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = locate(root)

    def read_folder(folder: str) -> dict:
        path = f"{fs_path}/{folder}".rstrip("/")
        name = read_file_if_exists(filesystem, f"{path}/{NAME_FILE}")
        id_fields = {
            "folder": folder,
            "model_name": (
                folder or path.rpartition("/")[2] if name is None else name.decode()
            ),
        }
        try:
            return id_fields | _read_model(filesystem, path)
        except (ValueError, LookupError, TypeError):
            return id_fields | {"status": "unreadable"}

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(read_folder, batch["folder"].to_pylist())), schema
        )


def _read_model(filesystem: fs.FileSystem, folder: str) -> dict:
    def read_files(subfolder: str) -> list[bytes]:
        return [
            read_file_if_exists(filesystem, file.path)
            for file in list_data_files(filesystem, f"{folder}/{subfolder}")
        ]

    metadata = json.loads(b"".join(read_files("metadata")))
    for key, expected in (("class", MODEL_CLASS), ("version", FORMAT_VERSION)):
        if metadata[key] != expected:
            return {"status": f"wrong_{key}"}
    (row,) = (
        row
        for data in read_files("data")
        for row in parquet.ParquetFile(pa.py_buffer(data)).read().to_pylist()
    )
    vector = row["weights"]
    if (
        vector["size"] if vector["type"] == SPARSE else len(vector["values"])
    ) != metadata["numFeatures"]:
        return {"status": "wrong_feature_count"}
    weights = np.zeros(metadata["numFeatures"])
    weights[vector["indices"] if vector["type"] == SPARSE else slice(None)] = vector[
        "values"
    ]
    return {
        "weights": weights,
        "intercept": row["intercept"],
        "format_version": metadata["version"],
        "status": OK,
    }
