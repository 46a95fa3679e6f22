"""Overwrite a job's output while keeping a backup of the previous output.

Spark's overwrite mode deletes the target folder before writing, so a failed write or a mistyped path loses the existing
data. Here the new output is first written to a sibling staging folder. Only when that succeeds does it replace the
previous output, which is moved to a hidden ``_superseded`` folder next to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"


def new_superseded_path() -> str:
    """Return a unique relative backup path for the output that a write replaces. These paths sort chronologically."""
    return f"{SUPERSEDED}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


@contextmanager
def output_folder(spark: SparkSession, path: str, overwrite: bool) -> Iterator[str]:
    """Yield a folder to write to in Spark's default save mode. Its contents are at ``path`` once the block exits.

    Without ``overwrite`` this yields ``path`` itself, so Spark raises an error if it exists. If the block fails,
    existing output is left unchanged.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    filesystem = (
        hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        if overwrite
        else None
    )
    if filesystem is None or not filesystem.exists(
        target := filesystem.makeQualified(hadoop_path(path))
    ):
        yield path
        return

    staging = hadoop_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
    try:
        yield staging.toString()
    except BaseException:
        filesystem.delete(staging, True)
        raise
    backup = hadoop_path(
        target.getParent(), f"{new_superseded_path()}/{target.getName()}"
    )
    if not (
        filesystem.mkdirs(backup.getParent())
        and filesystem.rename(target, backup)
        and filesystem.rename(staging, target)
    ):
        raise OSError(f"could not put {staging.toString()} in the place of {path}")
    spark.catalog.refreshByPath(path)
