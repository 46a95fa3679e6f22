"""Save and load fitted models as Parquet folders."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from densefit.models import CENTERS_SCHEMA, LinearModel, centers_to_dataframe
from densefit.sources.outputs import output_folder


def save_linear_model(
    spark: SparkSession, model: LinearModel, path: str, overwrite: bool = False
) -> None:
    """Write a model as one row of ``weights`` and ``intercept``."""
    save_model_table(model.to_frame(spark), path, overwrite)


def load_linear_model(spark: SparkSession, path: str) -> LinearModel:
    """Load a folder written by :func:`save_linear_model` or by MLlib's ``LinearRegressionModel.save``."""
    model_df = spark.read.parquet(
        path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    if not isinstance(model_df.schema["weights"].dataType, ArrayType):
        model_df = model_df.withColumn("weights", vector_to_array("weights"))
    return LinearModel.from_frame(model_df)


def save_centers(
    spark: SparkSession, centers: np.ndarray, path: str, overwrite: bool = False
) -> None:
    """Write a center matrix as rows of ``cluster_no`` and ``center``."""
    save_model_table(centers_to_dataframe(spark, centers), path, overwrite)


def load_centers(spark: SparkSession, path: str) -> DataFrame:
    """Load the centers written by :func:`save_centers` or a k-means job."""
    return spark.read.schema(CENTERS_SCHEMA).parquet(path)


def save_model_table(model: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a model DataFrame as a single file if its data is local to the driver, otherwise in parallel."""
    output_df = model if model.inputFiles() else model.coalesce(1)
    with output_folder(model.sparkSession, path, overwrite) as folder:
        output_df.write.parquet(folder)
