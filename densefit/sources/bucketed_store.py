"""Tables bucketed identically on a shared id column, so that they can be joined without a shuffle.

Points are large and rarely change, while their labels are small and regenerated by every run. Once the points are
stored here, joining them to any run's labels is a bucketed join, and the feature vectors are never shuffled again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from densefit.sources.files import qualify_path
from densefit.sources.journal import Journal


class BucketedStore:
    """Named Parquet tables in a directory, tracked in a journal so that any session can read them without a metastore.

    The bucket count is fixed at creation to ``buckets``, which defaults to the number of shuffle partitions. A write
    commits once the journal records its directory; old versions are not deleted. Concurrent writers are unsupported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_col: str = "id",
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.id_col = id_col
        self._journal = Journal(spark, f"{self.path}/journal")
        metadata = self._journal.latest() or {"id_col": id_col, "buckets": buckets}
        if metadata["id_col"] != id_col or buckets not in (None, metadata["buckets"]):
            raise ValueError(
                f"{path} has {metadata['buckets']} buckets of {metadata['id_col']}"
            )
        self.buckets = metadata["buckets"] or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def __contains__(self, name: str) -> bool:
        return name in self._tables()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace the named table from ``df``, with one sorted file per bucket, and return it.

        The id is cast to long, since equal values of different types would hash to different buckets.
        """
        df = df.withColumn(self.id_col, df[self.id_col].cast("long"))
        table_dir = f"data/{uuid.uuid4().hex}"
        writer = df.repartition(self.buckets, self.id_col).write.bucketBy(
            self.buckets, self.id_col
        )
        with self._passing_name() as temp_table:
            writer.sortBy(self.id_col).saveAsTable(
                temp_table, "parquet", path=f"{self.path}/{table_dir}"
            )
        tables = self._tables() | {
            name: {"folder": table_dir, "schema": df.schema.toNullable().toDDL()}
        }
        self._journal.append(
            {"id_col": self.id_col, "buckets": self.buckets, "tables": tables}
        )
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read the named table with its bucketing metadata available to Spark's planner."""
        if not (metadata := self._tables().get(name)):
            raise FileNotFoundError(f"{self.path} has no table {name!r}")
        bucket_spec = f"CLUSTERED BY (`{self.id_col}`) SORTED BY (`{self.id_col}`) INTO {self.buckets} BUCKETS"
        location = f"{self.path}/{metadata['folder']}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._passing_name() as temp_table:
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({metadata['schema']}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(temp_table)

    def _tables(self) -> dict:
        return (self._journal.latest() or {}).get("tables", {})

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. Dropping an external table does not affect its files
        or existing DataFrames that scan it.
        """
        temp_table = f"densefit_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
