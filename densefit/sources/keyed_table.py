"""Atomic upserts on a plain Parquet table with one row per key."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from densefit.sources.journal import Journal

# Maximum number of change folders to merge on read before they are compacted into a new base.
MAX_CHANGE_FOLDERS = 16


class KeyedTable:
    """A merge-on-read table made up of a base folder and change folders, tracked in a journal.

    Each write goes to a new folder and is committed by a journal record. An upsert's cost is therefore proportional
    to its changes, and an interrupted write leaves either the old table or the new one. Superseded folders are
    retained, since a reader may still be using them. Keys must not be null, and concurrent writers aren't supported.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._journal = Journal(spark, f"{path}/journal")

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def has_load(self, load_id: str) -> bool:
        """Return whether an upsert with this id has been committed."""
        return load_id in self._state()["loads"]

    def read(self) -> DataFrame:
        state = self._journal.latest()
        if state is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._merge(state)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._journal.append(
            self._state()
            | {"folders": [self._write(df)], "schema": df.schema.jsonValue()}
        )

    def upsert(self, df: DataFrame, load_id: str | None = None) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        state = self._state()
        state.setdefault("schema", df.schema.jsonValue())
        state["folders"].append(
            self._write(df.to(StructType.fromJson(state["schema"]).toNullable()))
        )
        if load_id is not None:
            state["loads"].append(load_id)
        if len(state["folders"]) > 1 + MAX_CHANGE_FOLDERS:
            state["folders"] = [self._write(self._merge(state))]
        self._journal.append(state)

    def _state(self) -> dict:
        return self._journal.latest() or {"folders": [], "loads": []}

    def _write(self, df: DataFrame) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _merge(self, state: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(state["schema"]))
        base_df, *change_dfs = (
            reader.parquet(f"{self.path}/{folder}") for folder in state["folders"]
        )
        if not change_dfs:
            return base_df
        versioned_df = reduce(
            DataFrame.union,
            (df.withColumn("_version", lit(v)) for v, df in enumerate(change_dfs)),
        )
        latest_df = versioned_df.groupBy(*self.keys).agg(
            max_by(struct(*base_df.columns), "_version").alias("_row")
        )
        return latest_df.select("_row.*").unionByName(
            base_df.join(versioned_df, self.keys, "left_anti")
        )
