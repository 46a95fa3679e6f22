"""The ``packed_points`` Spark data source for packed point sets.

Partitions are row ranges rather than files, so they always contain whole records, a large file is split across many
tasks, and thousands of small files are combined into one task.

The reader does not support filter pushdown. Spark 4.1 would reuse the partitions pruned by one query's filter in every
later query on the same DataFrame, silently dropping rows. Row ranges are passed as options instead, and
``read_binary_points`` uses a different mechanism to avoid reading filtered rows.

Spark starts five Python processes per session to plan a Python data source, which takes longer than a small job. The
library's own functions therefore call the reader and writer directly; the format exists for SQL and ``spark.read``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from densefit.errors import InvalidInputError
from densefit.sources.files import list_top_level, locate
from densefit.sources.packed_commit import PackedWriter, require_committed
from densefit.sources.packed_records import (
    PIECES_SCHEMA,
    POINTS_SCHEMA,
    VIEWS,
    chunk_layout,
    record_bytes,
    row_range,
    with_payloads,
)

FORMAT = "packed_points"
INDEX_COLUMNS = ["file_name", "big_endian", "first_id", "end_id"]

# Minimum number of values per task (32 MiB) in a plan's size estimate, which exceeds the default broadcast threshold.
MIN_STATED_VALUES = 1 << 22


def register_packed_format(spark: SparkSession) -> str:
    """Register the data source for a session's readers, writers and SQL, and return the format name."""
    spark.dataSource.register(PackedPoints)
    return FORMAT


class FileIndex(NamedTuple):
    """Maps files to id ranges as rows of ``INDEX_COLUMNS``. ``files`` and ``records`` are total counts.

    A small index is held directly in ``table``. A large one is stored as Parquet files, and ``table`` maps each id
    range to the ``part`` file that covers it.
    """

    table: pa.Table
    files: int
    records: int

    @classmethod
    def of_listing(cls, listing: pa.Table, dim: int, big_endian: bool) -> FileIndex:
        listing = listing.sort_by("file_name")
        for name, size in zip(*listing.to_pydict().values()):
            if size is None or name.startswith(("_", ".")) or size % record_bytes(dim):
                raise InvalidInputError(f"{name} is no visible file of whole records")
        listing = listing.filter(pc.greater(listing["size"], 0))
        id_bounds = np.cumulative_sum(
            listing["size"].to_numpy() // record_bytes(dim), include_initial=True
        )
        columns = [
            listing["file_name"],
            np.full(len(listing), big_endian),
            id_bounds[:-1],
            id_bounds[1:],
        ]
        return cls(pa.table(columns, INDEX_COLUMNS), len(listing), int(id_bounds[-1]))

    def chunks(self, ids: range, dim: int) -> Iterator[pa.RecordBatch]:
        """Yield the pieces covering an id range, in order, ``ids.step`` records at a time."""
        files = self.table
        if "part" in files.column_names and ids:
            overlaps = (pc.field("first_id") < ids.stop) & (
                pc.field("end_id") > ids.start
            )
            parts = map(locate, files.filter(overlaps)["part"].to_pylist())
            files = pa.concat_tables(
                parquet.read_table(path, filesystem=fs, filters=overlaps)
                for fs, path in parts
            )
        files = files.sort_by("first_id").combine_chunks()
        starts = files["first_id"].to_numpy()
        ends = files["end_id"].to_numpy()
        for low in ids:
            high = min(low + ids.step, ids.stop)
            span = slice(
                np.searchsorted(ends, low, "right"), np.searchsorted(starts, high)
            )
            first_id = starts[span].clip(low)
            counts = ends[span].clip(max=high) - first_id
            offset = (first_id - starts[span]) * record_bytes(dim)
            file_columns = {
                name: files[name][span].combine_chunks()
                for name in ("file_name", "big_endian")
            }
            yield pa.record_batch(
                file_columns
                | {"first_id": first_id, "records": counts, "offset": offset}
            )


class PackedPoints(DataSource):
    """Data source for headerless files with ``dim`` doubles per record, big-endian unless ``bigEndian`` is false.

    Reading a file or a flat folder returns ``id``, ``file_name`` and ``features`` for all rows, or for ``count`` rows
    from ``start``, in at least ``minPartitions`` partitions if there is enough data. Writing takes ``features`` and
    preserves row order; append mode is rejected because it would depend on the names of existing files. The path must
    be a URI or an absolute path on a shared mount.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return POINTS_SCHEMA

    def reader(self, schema: StructType) -> PackedReader:
        (path, dim, big_endian), options = self._layout(), self.options
        folder, listing = list_top_level(path)
        require_committed(folder)
        index = FileIndex.of_listing(listing, dim, big_endian)
        ids = row_range(
            int(options.get("start", 0)),
            int(options.get("count", index.records)),
            index.records,
        )
        return PackedReader(
            folder, dim, index, ids, int(options.get("minPartitions", 1))
        )

    def writer(self, schema: StructType, overwrite: bool) -> PackedWriter:
        folder, dim, big_endian = self._layout()
        return PackedWriter({folder: big_endian}, dim, overwrite)

    def _layout(self) -> tuple[str, int, bool]:
        path = self.options.get("path", "").rstrip("/")
        flag = self.options.get("bigEndian", "true").lower()
        if (
            "dim" not in self.options
            or flag not in ("true", "false")
            or not (path.startswith("/") or ":/" in path)
        ):
            raise ValueError(
                f"{FORMAT} needs an absolute path, the option dim, and bigEndian as true or false"
            )
        return (
            f"file:{path}" if path.startswith("/") else path,
            int(self.options["dim"]),
            flag == "true",
        )


class PackedReader(DataSourceReader):
    """Reads an id range from a fully qualified folder as one of the ``VIEWS``, or only lists its ``pieces``.

    With the ``records`` view, ``beside`` may supply a second folder and its index, whose bytes are returned as
    ``other_record``. Chunks and tasks then get half as many rows to stay within their byte and file limits.
    """

    def __init__(
        self,
        folder: str,
        dim: int,
        index: FileIndex,
        ids: range,
        cores: int,
        view: str = "points",
        beside: tuple[str, FileIndex] | None = None,
    ):
        self._dim, self._ids, self._view = dim, ids, view
        self._sides = [(folder, index), beside] if beside else [(folder, index)]
        n_sides = len(self._sides)
        rows_per_file = min(idx.records / max(idx.files, 1) for _, idx in self._sides)
        self._chunk, chunks_per_task = chunk_layout(
            len(ids), dim * n_sides, cores * n_sides, rows_per_file / n_sides
        )
        self._firsts = ids[:: self._chunk * chunks_per_task] or range(
            ids.start, ids.start + 1
        )

    def partitions(self) -> list[InputPartition]:
        return list(map(InputPartition, self._firsts))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        scans = [self._read_side(partition, *side) for side in self._sides]
        if len(scans) == 1:
            return scans[0]
        # Batches are aligned by id across both folders, regardless of file boundaries.
        return (
            left.append_column("other_record", right["record"])
            for left, right in zip(*scans, strict=True)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the same scan as a plain DataFrame, driven by one seed row per task.

        Spark estimates a plan's size from its source, so a tiny source would cause the points to be broadcast in
        joins. The seed rows are therefore filtered from a range with one row for each value the tasks read.
        """
        n_tasks = len(self._firsts)
        stride = max(
            self._firsts.step * self._dim * len(self._sides), MIN_STATED_VALUES
        )

        def read_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for seed_id in [
                seed_id for batch in batches for seed_id in batch["id"].to_pylist()
            ]:
                yield from self.read(InputPartition(self._firsts[seed_id // stride]))

        seed_df = spark.range(0, n_tasks * stride, 1, n_tasks).filter(
            col("id") % stride == 0
        )
        schema = PIECES_SCHEMA if self._view == "pieces" else VIEWS[self._view].schema
        return seed_df.mapInArrow(
            read_partitions,
            schema if len(self._sides) == 1 else f"{schema}, other_record binary",
        )

    def _read_side(
        self, partition: InputPartition, folder: str, index: FileIndex
    ) -> Iterator[pa.RecordBatch]:
        end_id = min(partition.value + self._firsts.step, self._ids.stop)
        chunks = index.chunks(range(partition.value, end_id, self._chunk), self._dim)
        if self._view == "pieces":
            return chunks
        return VIEWS[self._view].decode(
            (with_payloads(chunk, folder, self._dim) for chunk in chunks), self._dim
        )
