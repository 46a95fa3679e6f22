"""Streaming sinks with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from densefit.settings import preferring
from densefit.sources.keyed_table import KeyedTable
from densefit.sources.quarantine import VERDICT, with_verdict

# These jobs must not drop late rows, so no watermark evicts their state. Use RocksDB to keep it on disk.
DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, output_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint location under ``output_path``."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        writer.option("checkpointLocation", f"{output_path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_with_quarantine(
    df: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append rows with a ``status`` to a ``ValidatedTable``. Each batch commits valid and invalid rows atomically."""
    writer = (
        with_verdict(df)
        .writeStream.format("parquet")
        .partitionBy(VERDICT)
        .option("path", path)
    )
    return start(writer, path, trigger_interval)


def upsert_updates(
    aggregated_df: DataFrame, table: KeyedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the groups updated by each micro-batch. Replaying a batch is idempotent."""
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    with preferring(aggregated_df.sparkSession, DISK_STATE_SETTINGS):
        return start(writer, table.path, trigger_interval)
