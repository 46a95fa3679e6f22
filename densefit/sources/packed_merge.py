"""Merge packed files into one, for programs that accept only a single input file.

Records are fixed-size, so once the finite ones are counted, every task knows its output offset. All tasks then write
concurrently to one hidden staging file, and task retries are idempotent. The staging file replaces the existing file
only when complete, and the old file is moved to ``_superseded``. Random-access writes require a mounted file system.
"""

from __future__ import annotations

import hashlib
import math
import os
import uuid
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, when, zeroifnull

from densefit.functions.matrices import positions_by_label
from densefit.functions.vectors import OK
from densefit.operators.ordering import add_running_total
from densefit.sources.files import locate, qualify_path
from densefit.sources.outputs import new_superseded_path
from densefit.sources.packed import PackedFolder
from densefit.sources.packed_records import (
    MAX_BYTES_PER_CHUNK,
    PIECES_SCHEMA,
    chunk_layout,
    double_dtype,
    record_bytes,
    decode_values,
    with_payloads,
)


class PackedMerge:
    """The finite records of a packed folder, numbered consecutively in order. Computing ``count`` takes one scan."""

    def __init__(self, packed: PackedFolder):
        self._spark = packed.files.sparkSession
        self._packed = packed
        folder, dim = packed.folder, packed.dim

        def count_finite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pieces, piece_indices, _ in _iter_finite_records(batches, folder, dim):
                yield pieces.append_column(
                    "n_written",
                    pa.array(np.bincount(piece_indices, minlength=len(pieces))),
                )

        counts_df = packed.pieces().mapInArrow(
            count_finite, f"{PIECES_SCHEMA}, n_written long"
        )
        max_pieces = packed.file_count + packed.count // self._layout()[0] + 1
        result = add_running_total(
            counts_df,
            ["first_id"],
            "n_written",
            "first_row",
            max_pieces,
            in_ranges=True,
        )
        self._pieces, self.count = result

    def write(self, path: str, big_endian: bool, count: int | None = None) -> None:
        """Write all records, or the first ``count``, bit for bit to ``path``, replacing any existing file."""
        filesystem, target_path = locate(qualify_path(self._spark, path))
        if not isinstance(filesystem, fs.LocalFileSystem):
            raise ValueError(
                f"{path} is on no mounted file system; write parts with write_binary_points instead"
            )
        count = self.count if count is None else min(count, self.count)
        folder = self._packed.folder
        dim = self._packed.dim
        staging_path = f"{os.path.dirname(target_path)}/_draft-{uuid.uuid4().hex}"

        def write_at_offsets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pieces, _, values in _iter_finite_records(batches, folder, dim):
                first_row = pieces["first_row"][0].as_py()
                with open(staging_path, "r+b") as file:
                    file.seek(first_row * record_bytes(dim))
                    file.write(
                        values[: count - first_row]
                        .astype(double_dtype(big_endian))
                        .tobytes()
                    )
                yield pieces.select(["first_row"])

        pieces_df = self._dealt(
            self._pieces.filter((col("n_written") > 0) & (col("first_row") < count))
        )
        filesystem.create_dir(os.path.dirname(target_path))
        try:
            with open(staging_path, "xb") as file:
                file.truncate(count * record_bytes(dim))
            pieces_df.mapInArrow(write_at_offsets, "first_row long").write.save(
                format="noop", mode="append"
            )
            if os.path.lexists(target_path):
                os.makedirs(
                    backup_dir := f"{os.path.dirname(target_path)}/{new_superseded_path()}"
                )
                os.rename(target_path, f"{backup_dir}/{os.path.basename(target_path)}")
            os.rename(staging_path, target_path)
        finally:
            with suppress(FileNotFoundError):
                os.remove(staging_path)

    def index(self, path: str) -> DataFrame:
        """Return each input file's ``status``, ``n_written``, ``n_skipped`` and position in the merged file.

        ``first_row`` is where its records start, and ``digest`` is the SHA-256 of their bytes as read back from the
        merged file. Both are null if the input file contributed no records.
        """
        uri = qualify_path(self._spark, path)
        record_size = record_bytes(self._packed.dim)

        def hash_range(file: pa.NativeFile, first_row: int, n_rows: int) -> str:
            digest = hashlib.sha256()
            stream = file.get_stream(first_row * record_size, n_rows * record_size)
            while chunk := stream.read(MAX_BYTES_PER_CHUNK):
                digest.update(chunk)
            return digest.hexdigest()

        @arrow_udf("string")
        def compute_digests(first_rows: pa.Array, counts: pa.Array) -> pa.Array:
            filesystem, fs_path = locate(uri)
            with filesystem.open_input_file(fs_path) as file:
                return pa.array(
                    [
                        hash_range(file, *span)
                        for span in zip(first_rows.to_pylist(), counts.to_pylist())
                    ]
                )

        start_aggs = F.min("first_id").alias("first_id"), F.min("first_row").alias(
            "first_row"
        )
        per_file = self._pieces.filter(col("n_written") > 0).groupBy("file_name")
        per_file = self._dealt(
            per_file.agg(*start_aggs, F.sum("n_written").alias("n_written"))
        )
        per_file = per_file.withColumn(
            "digest", compute_digests("first_row", "n_written")
        )
        return self._packed.files.join(per_file, "file_name", "left").select(
            "file_name",
            when(col("status") == OK, "merged").otherwise("rejected").alias("status"),
            zeroifnull("n_written").alias("n_written"),
            (col("records") - zeroifnull("n_written")).alias("n_skipped"),
            "first_row",
            "digest",
        )

    def _layout(self) -> tuple[int, int]:
        packed = self._packed
        cores = self._spark.sparkContext.defaultParallelism
        return chunk_layout(
            packed.count, packed.dim, cores, packed.count / max(packed.file_count, 1)
        )

    def _dealt(self, ranges_df: DataFrame) -> DataFrame:
        """Repartition record ranges in id order, balancing tasks by the bytes covered rather than by row count."""
        rows_per_task = math.prod(self._layout())
        part_id = expr(f"int(first_id div {rows_per_task})")
        return ranges_df.repartitionById(
            self._packed.count // rows_per_task + 1, part_id
        ).sortWithinPartitions("first_id")


def _iter_finite_records(
    batches: Iterator[pa.RecordBatch], folder: str, dim: int
) -> Iterator[tuple]:
    """Yield bounded chunks of consecutive pieces, with the piece index and values of each finite record."""
    for batch in batches:
        for _, indices in positions_by_label(
            batch["first_id"].to_numpy() * record_bytes(dim) // MAX_BYTES_PER_CHUNK
        ):
            _, piece_indices, values = decode_values(
                with_payloads(pieces := batch.take(indices), folder, dim), dim
            )
            is_finite = np.isfinite(values).all(axis=1)
            yield pieces, piece_indices[is_finite], values[is_finite]
