"""Read packed point sets: headerless files whose records are ``dim`` IEEE-754 doubles in either byte order.

Ids aren't stored. A record's id is its zero-based row number across all files, including those in subfolders, sorted
bytewise by name. A file that ends in a partial record or has a hidden name is rejected entirely and is assigned no
ids. Spark lists, validates and indexes the files; :mod:`densefit.sources.packed_format` then scans them.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property, partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    isnull,
    least,
    length,
    lit,
    raise_error,
    sequence,
    substring,
    when,
)

from densefit.errors import InvalidInputError
from densefit.frames import collect_bounded
from densefit.functions.columns import with_pushdown_barrier
from densefit.functions.matrices import to_vectors
from densefit.functions.vectors import OK, is_valid_vector, vector_status
from densefit.models import iter_center_set_batches
from densefit.operators.ordering import MAX_FETCHED_ROWS, add_running_total
from densefit.sources.files import is_hidden, list_files
from densefit.sources.packed_commit import require_committed
from densefit.sources.packed_format import INDEX_COLUMNS, FileIndex, PackedReader
from densefit.sources.packed_records import (
    VIEWS,
    chunk_layout,
    record_bytes,
    row_range,
    decode_values,
    with_payloads,
)
from densefit.sources.quarantine import (
    get_invalid_rows,
    fail_on_invalid_rows,
    get_valid_rows,
    get_valid_rows_or_fail,
)
from densefit.sources.workspace import checkpoint, materialize

# Reads of records separated by at most this many bytes are coalesced into one request.
MAX_SKIPPED_BYTES = 4096


class PackedSet(ABC):
    """A packed point set: its ``files`` with their row ranges, and the total record ``count``."""

    def __init__(self, files: DataFrame, dim: int, count: int):
        self.files = files
        self.dim = dim
        self.count = count

    @property
    def rejected_files(self) -> DataFrame:
        """The ``file_name``, ``size`` and rejection reason (``status``) of each file that can't be read."""
        return get_invalid_rows(self.files).select("file_name", "size", "status")

    def points(self, start: int = 0, count: int | None = None) -> DataFrame:
        """Return ``id``, ``file_name`` and ``features`` for a row range, in id order. Only that range is read."""
        return self._scan("points", start, count)

    def finite_points(self, count: int | None = None) -> DataFrame:
        """Return ``id`` and ``features`` for the first ``count`` rows, excluding those with NaN or infinity."""
        return self._scan("finite", 0, count)

    def damaged_points(self, count: int | None = None) -> DataFrame:
        """Return the :meth:`points` among the first ``count`` rows that contain NaN or infinity.

        The decoder emits only these rows, so this costs little more than the read.
        """
        return self._scan("damaged", 0, count)

    def blocks(self, count: int | None = None) -> DataFrame:
        """Read finite and non-finite points in a single scan.

        Finite points are packed into blocks for a fit to cache. Each block lists its non-finite points in ``damaged``.
        """
        return self._scan("blocks", 0, count)

    def records(self, start: int = 0, count: int | None = None) -> DataFrame:
        """Return ``id`` and the raw ``record`` bytes for a row range."""
        return self._scan("records", start, count)

    @abstractmethod
    def _scan(self, view: str, start: int, count: int | None) -> DataFrame:
        """Scan a row range using one of the ``VIEWS``."""


class PackedFolder(PackedSet):
    """A packed point set stored in a ``folder`` of files, or in a single file.

    ``big_endian`` is the byte order of all files, or a manifest of ``file_name`` and ``big_endian``. A file
    that is only in the manifest is rejected, and reading one that is only in the folder fails.
    """

    def __init__(
        self, spark: SparkSession, path: str, dim: int, big_endian: bool | DataFrame
    ):
        listing = list_files(spark, path)
        self.folder = listing.folder
        self.file_count = listing.count
        files = listing.files
        require_committed(self.folder)
        if isinstance(big_endian, DataFrame):
            manifest_error = raise_error(
                format_string("the manifest has no byte order for %s", "file_name")
            )
            files = files.join(
                big_endian.select("file_name", "big_endian"), "file_name", "full"
            )
            files = files.withColumn(
                "big_endian", coalesce("big_endian", when(~is_hidden(), manifest_error))
            )
        else:
            files = files.withColumn("big_endian", lit(big_endian))
        validated_df = _check_files(files, dim, is_hidden())
        files, count = add_running_total(
            validated_df, ["file_name"], "records", "first_id", listing.count
        )
        super().__init__(files, dim, count)

    def records(
        self,
        start: int = 0,
        count: int | None = None,
        beside: PackedFolder | None = None,
    ) -> DataFrame:
        """Return ``id`` and ``record``. ``beside`` inner-joins a second folder on ``id``, adding ``other_record``.

        Ids are positional, so each task reads the same range from both folders and no shuffle is needed.
        """
        if beside and beside.dim != self.dim:
            raise ValueError("both folders must have the same dim")
        return self._scan("records", start, count, beside)

    def pieces(self, start: int = 0, count: int | None = None) -> DataFrame:
        """Return the bounded-size file splits that cover a row range, without opening any data file."""
        return self._scan("pieces", start, count)

    def points_on_demand(self, start: int = 0, count: int | None = None) -> DataFrame:
        """Return :meth:`points` with predicate pushdown: filters on ``id`` or ``file_name`` limit the bytes read.

        Ids are derived from file sizes, and a UDF fetches the features by file and offset. Spark pushes every
        filter that doesn't depend on the features below that UDF.
        """
        folder, dim = self.folder, self.dim

        @arrow_udf("array<double>")
        def fetch(
            file_names: pa.Array, big_endian: pa.Array, offsets: pa.Array
        ) -> pa.Array:
            return to_vectors(
                _read_records_at_offsets(
                    folder, dim, file_names, big_endian, offsets.to_numpy()
                )
            )

        ids = explode(sequence("first_id", col("first_id") + col("records") - 1))
        offset = col("offset") + (col("id") - col("first_id")) * record_bytes(dim)
        features = with_pushdown_barrier(
            fetch("file_name", "big_endian", offset)
        ).alias("features")
        return (
            self.pieces(start, count)
            .withColumn("id", ids)
            .select("id", "file_name", features)
        )

    def _scan(
        self,
        view: str,
        start: int,
        count: int | None,
        beside: PackedFolder | None = None,
    ) -> DataFrame:
        spark = self.files.sparkSession
        total = self.count
        other_source = None
        if beside:
            total = min(total, beside.count)
            other_source = (beside.folder, beside._index)
        ids = row_range(start, count, total)
        cores = spark.sparkContext.defaultParallelism
        return PackedReader(
            self.folder, self.dim, self._index, ids, cores, view, other_source
        ).to_frame(spark)

    @cached_property
    def _index(self) -> FileIndex:
        files = self.files.filter(col("records") > 0).withColumn(
            "end_id", col("first_id") + col("records")
        )
        if self.file_count <= MAX_FETCHED_ROWS:
            return FileIndex(
                files.select(INDEX_COLUMNS).toArrow(), self.file_count, self.count
            )
        index_df = materialize(
            files.select(INDEX_COLUMNS).orderBy("first_id"), "packed-index"
        )
        id_bounds = F.min("first_id").alias("first_id"), F.max("end_id").alias("end_id")
        parts = collect_bounded(
            index_df.groupBy(col("_metadata.file_path")).agg(*id_bounds),
            32,
            "index parts",
        )
        part_paths = pa.array(map(unquote, parts["file_path"].to_pylist()), pa.string())
        return FileIndex(
            parts.set_column(0, "part", part_paths), self.file_count, self.count
        )


class PackedPayloads(PackedSet):
    """Packed files stored as table rows of ``file_name``, ``big_endian`` and ``payload``."""

    def __init__(self, payloads_df: DataFrame, dim: int):
        self._payloads = payloads_df.select("file_name", "payload")
        self._dealt = {}
        sizes_df = payloads_df.select(
            "file_name", "big_endian", length("payload").cast("long").alias("size")
        )
        files, count = add_running_total(
            _check_files(sizes_df, dim), ["file_name"], "records", "first_id"
        )
        super().__init__(files, dim, count)

    def _scan(self, view: str, start: int, count: int | None) -> DataFrame:
        """Scan a row range. Its splits are cached, so each range is repartitioned only once."""
        ids = row_range(start, count, self.count)
        if ids not in self._dealt:
            self._dealt[ids] = self._deal(ids)
        return _decode_pieces(self._dealt[ids], view, self.dim)

    def _deal(self, ids: range) -> DataFrame:
        """Divide a row range into equal chunks, split payloads at chunk boundaries and repartition in row order."""
        cores = self.files.sparkSession.sparkContext.defaultParallelism
        record_size = record_bytes(self.dim)
        chunk_rows, chunks_per_task = chunk_layout(len(ids), self.dim, cores)
        start_id = greatest("first_id", lit(ids.start))
        end_id = least(col("first_id") + col("records"), lit(ids.stop))
        chunks = sequence(
            floor((start_id - ids.start) / chunk_rows),
            floor((end_id - 1 - ids.start) / chunk_rows),
        )
        first_id = greatest(start_id, col("chunk") * chunk_rows + ids.start)
        record_count = (
            least(end_id, (col("chunk") + 1) * chunk_rows + ids.start) - first_id
        )
        offset = (first_id - col("first_id")) * record_size
        payload_slice = substring(
            "payload",
            (offset + 1).cast("int"),
            (record_count * record_size).cast("int"),
        )

        splits_df = (
            get_valid_rows(self.files)
            .filter(start_id < end_id)
            .withColumn("chunk", explode(chunks))
        )
        splits_df = splits_df.join(self._payloads, "file_name")
        splits_df = splits_df.withColumns(
            {"first_id": first_id, "records": record_count, "payload": payload_slice}
        )
        num_tasks = math.ceil(len(ids) / (chunk_rows * chunks_per_task))
        task_id = col("chunk") / chunks_per_task
        return checkpoint(
            splits_df.repartitionById(
                num_tasks or 1, task_id.cast("int")
            ).sortWithinPartitions("first_id")
        )


def read_binary_points(
    spark: SparkSession,
    path: str,
    dim: int,
    big_endian: bool | DataFrame,
    start: int = 0,
    count: int | None = None,
) -> DataFrame:
    """Read ``id`` and ``features`` for ``count`` rows starting at row ``start``. Fails if any file is rejected.

    Downstream filters on ``id`` are pushed down, so excluded rows aren't read.
    """
    packed = PackedFolder(spark, path, dim, big_endian)
    fail_on_invalid_rows(packed.rejected_files)
    return packed.points_on_demand(start, count).drop("file_name")


def read_binary_centers(
    spark: SparkSession, path: str, k: int, dim: int, big_endian: bool | DataFrame
) -> DataFrame:
    """Read the first ``k`` records as centers 0 to ``k - 1``. They must exist and be finite."""
    packed = PackedFolder(spark, path, dim, big_endian)
    fail_on_invalid_rows(packed.rejected_files)
    if not 1 <= k <= packed.count:
        raise InvalidInputError(
            f"cannot take {k} centers from the {packed.count} records of {path}"
        )
    records_df = packed.points(0, k).withColumn(
        "status", vector_status("features", dim)
    )
    return get_valid_rows_or_fail(records_df).select(
        col("id").cast("int").alias("cluster_no"), col("features").alias("center")
    )


def read_leading_points(packed: PackedFolder, k: int) -> DataFrame:
    """Read the first ``k`` points of each file with at least ``k`` records, with ``id`` numbered per file."""
    folder = packed.folder
    dim = packed.dim
    view = VIEWS["points"]

    def fetch_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        )
        return view.decode((with_payloads(split, folder, dim) for split in splits), dim)

    split_cols = {"first_id": lit(0), "records": lit(k), "offset": lit(0)}
    return (
        packed.files.filter(col("records") >= k)
        .withColumns(split_cols)
        .mapInArrow(fetch_and_decode, view.schema)
    )


def decode_payloads(payloads_df: DataFrame, dim: int) -> DataFrame:
    """Decode the records of each valid payload, with ``id`` numbered per file. Requires no shuffle."""
    files = _check_files(payloads_df.withColumn("size", length("payload")), dim).filter(
        col("records") > 0
    )
    splits_df = files.select(
        "file_name", "big_endian", "payload", "records", lit(0).alias("first_id")
    )
    return _decode_pieces(splits_df, "points", dim)


def iter_file_center_batches(
    records: DataFrame, k: int, dim: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield batches of center matrices, one for each file that starts with ``k`` finite records.

    The ids in ``records`` must be numbered per file.
    """
    leading_df = records.filter((col("id") < k) & is_valid_vector("features", dim))
    for batch in iter_center_set_batches(
        leading_df.toDF("cluster_no", "file_name", "center"), "file_name", dim
    ):
        yield {
            name: matrix
            for name, matrix in batch.items()
            if np.isfinite(matrix).sum() == k * dim
        }


def _decode_pieces(splits_df: DataFrame, view: str, dim: int) -> DataFrame:
    return splits_df.mapInArrow(
        partial(VIEWS[view].decode, dim=dim), VIEWS[view].schema
    )


def _check_files(
    files: DataFrame, dim: int, hidden: Column | bool = False
) -> DataFrame:
    status = (
        when(isnull("size"), "missing")
        .when(lit(hidden), "hidden_file")
        .when(col("size") % record_bytes(dim) != 0, "partial_record")
        .otherwise(OK)
    )
    record_count = when(
        col("status") == OK, expr(f"size div {record_bytes(dim)}")
    ).otherwise(0)
    return files.withColumn("status", status).withColumn("records", record_count)


def _read_records_at_offsets(
    folder: str,
    dim: int,
    file_names: pa.Array,
    big_endian: pa.Array,
    offsets: np.ndarray,
) -> np.ndarray:
    """Read the records at the given byte offsets, coalescing nearby records in the same file into a single read."""
    record_size = record_bytes(dim)
    offset_deltas = np.diff(offsets, prepend=offsets[:1] + 1)
    is_new_file = (
        np.diff(file_names.dictionary_encode().indices.to_numpy(), prepend=0) != 0
    )
    is_split_start = (
        is_new_file
        | (offset_deltas < 0)
        | (offset_deltas > record_size + MAX_SKIPPED_BYTES)
    )
    starts = np.flatnonzero(is_split_start)
    split_ids = np.cumsum(is_split_start) - 1
    index_in_split = (offsets - offsets[starts][split_ids]) // record_size
    record_counts = np.maximum.reduceat(index_in_split, starts) + 1
    first_ids = np.cumsum(record_counts) - record_counts
    splits = {
        "file_name": file_names.take(starts),
        "big_endian": big_endian.take(starts),
        "offset": offsets[starts],
    }
    splits = with_payloads(
        pa.record_batch(splits | {"first_id": first_ids, "records": record_counts}),
        folder,
        dim,
    )
    return decode_values(splits, dim)[2][first_ids[split_ids] + index_in_split]
