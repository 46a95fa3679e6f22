"""Persist small amounts of state across runs as numbered JSON files on shared storage."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from densefit.errors import ProgressMismatchError

log = logging.getLogger(__name__)


class Journal:
    """An append-only, single-writer log of records. Partially written records are ignored.

    Uses the session's Hadoop file system, so it works wherever Spark itself can write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        if is_instance_of(
            spark.sparkContext._gateway,
            self._system,
            "org.apache.hadoop.fs.ChecksumFileSystem",
        ):
            # Bypass checksums, which would make a truncated record unreadable rather than just incomplete.
            self._system = self._system.getRawFileSystem()
        self._known_length: int | None = None

    def append(self, record: dict) -> None:
        staging_path = self._path(f"{self._folder}/_draft-{uuid.uuid4().hex}")
        with closing(self._system.create(staging_path)) as stream:
            stream.write(json.dumps(record).encode())
        if not self._system.rename(staging_path, self._record(self._length() + 1)):
            raise OSError(f"could not add a record to {self._folder}")

    def newest_first(self) -> Iterator[dict]:
        for sequence_number in range(self._length(), 0, -1):
            with closing(self._system.open(self._record(sequence_number))) as stream:
                content = stream.readAllBytes()
            try:
                record = json.loads(content)
            except ValueError:
                log.warning(
                    "ignoring the incomplete record %d in %s",
                    sequence_number,
                    self._folder,
                )
            else:
                yield record

    def latest(self) -> dict | None:
        return next(self.newest_first(), None)

    def _record(self, sequence_number: int):
        return self._path(f"{self._folder}/{sequence_number:09d}.json")

    def _length(self) -> int:
        """Return the last sequence number. The folder is listed only once, since later numbers are consecutive."""
        if self._known_length is None:
            record_files = self._system.globStatus(
                self._path(f"{self._folder}/{'[0-9]' * 9}.json")
            )
            self._known_length = (
                int(record_files[-1].getPath().getName()[:9]) if record_files else 0
            )
        while self._system.exists(self._record(self._known_length + 1)):
            self._known_length += 1
        return self._known_length


class FitCheckpoint:
    """Checkpointed states of an iterative fit, validated against the parameters it was started with."""

    def __init__(self, spark: SparkSession, path: str, **parameters):
        self._journal = Journal(spark, path)
        self._parameters = json.loads(json.dumps(parameters))

    def save(self, state: dict) -> None:
        self._journal.append({"parameters": self._parameters, "state": state})

    def newest_first(self) -> Iterator[dict]:
        for record in self._journal.newest_first():
            saved = record["parameters"]
            if saved != self._parameters:
                mismatched = sorted(
                    k
                    for k in saved | self._parameters
                    if saved.get(k) != self._parameters.get(k)
                )
                raise ProgressMismatchError(
                    f"progress was saved with another value of {', '.join(mismatched)}"
                )
            yield record["state"]

    def latest(self) -> dict | None:
        return next(self.newest_first(), None)


def compute_content_checksum(df: DataFrame) -> str:
    """Return a checksum of the row count and summed row hashes, independent of row order and partitioning."""
    return "{}:{}".format(
        *df.agg(count("*"), F.sum(xxhash64("*").cast("decimal(38)"))).first()
    )
