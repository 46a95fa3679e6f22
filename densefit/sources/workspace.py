"""Scratch storage shared by all executors, so that intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from densefit.sources.outputs import output_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="densefit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/densefit/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitions and their order."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def write_table(frame: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it. ``overwrite`` replaces an existing table."""
    with output_folder(frame.sparkSession, path, overwrite) as folder:
        frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as a new scratch table, giving readers column pruning and accurate size statistics."""
    return write_table(frame, new_scratch_path(frame.sparkSession, prefix))


def union_batch_results(results: Iterable[DataFrame]) -> DataFrame:
    """Union all results, materializing the accumulated rows before each union to free the models their plan holds."""
    return reduce(lambda acc, df: materialize(acc, "turns").unionByName(df), results)
