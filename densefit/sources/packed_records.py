"""Decode packed records on executors. A record is ``dim`` IEEE-754 doubles in either byte order.

Decoders take batches of *pieces*: ranges of whole records within one file, each with a ``file_name``, ``big_endian``,
``first_id``, ``records`` count and ``payload``. Until its payload is read, a piece has a byte ``offset`` instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from densefit.errors import InvalidInputError
from densefit.functions.matrices import BLOCKS_SCHEMA, to_block, to_vectors
from densefit.operators.ordering import MAX_ORDERED_PARTS
from densefit.sources.files import FILES_PER_TASK, locate

BYTES_PER_VALUE = 8
MAX_BYTES_PER_TASK = 128 << 20
MAX_BYTES_PER_CHUNK = 16 << 20
MIN_BYTES_PER_TASK = 1 << 20
ROWS_PER_BATCH = 10_000

POINTS_SCHEMA = "id long, file_name string, features array<double>"
PIECES_SCHEMA = (
    "file_name string, big_endian boolean, first_id long, records long, offset long"
)

Batches = Iterable[pa.RecordBatch]


class RecordView(NamedTuple):
    """An output ``schema`` and the ``decode`` function that converts pieces to rows of that schema, given ``dim``."""

    schema: str
    decode: Callable[..., Batches]


def double_dtype(big_endian: bool) -> str:
    """Return the NumPy dtype for a double in the given byte order."""
    return ">f8" if big_endian else "<f8"


def record_bytes(dim: int) -> int:
    if dim < 1:
        raise ValueError("dim must be at least 1")
    return BYTES_PER_VALUE * dim


def row_range(start: int, count: int | None, total: int) -> range:
    """Return the ids of up to ``count`` rows from ``start``, or of all remaining rows if ``count`` is None."""
    if start < 0 or (count is not None and count < 0):
        raise ValueError("start and count must not be negative")
    return range(start, total if count is None else min(start + count, total))


def chunk_layout(
    n_rows: int, dim: int, cores: int, rows_per_file: float = math.inf
) -> tuple[int, int]:
    """Return the rows per decoded chunk and the chunks per task, limiting the bytes and files each task reads."""
    record_size = record_bytes(dim)
    target_rows = max(n_rows / cores, MIN_BYTES_PER_TASK // record_size)
    max_rows = min(MAX_BYTES_PER_TASK // record_size, FILES_PER_TASK * rows_per_file)
    rows_per_task = math.ceil(
        max(min(target_rows, max_rows), n_rows / MAX_ORDERED_PARTS, 1)
    )
    chunks_per_task = math.ceil(rows_per_task * record_size / MAX_BYTES_PER_CHUNK)
    return math.ceil(rows_per_task / chunks_per_task), chunks_per_task


def with_payloads(pieces: pa.RecordBatch, folder: str, dim: int) -> pa.RecordBatch:
    """Add a ``payload`` column, reading only the pieces' byte ranges from the files in a fully qualified folder."""
    filesystem, fs_path = locate(folder)
    bounds = np.cumulative_sum(
        pieces["records"].to_numpy(), include_initial=True
    ) * record_bytes(dim)
    buffer = np.empty(bounds[-1], np.uint8)
    locations = pieces.select(["file_name", "offset"]).to_pydict().values()
    for name, offset, payload in zip(*locations, np.split(buffer, bounds[1:-1])):
        with filesystem.open_input_file(f"{fs_path}/{name}") as file:
            file.seek(offset)
            if file.readinto(payload) != len(payload):
                raise InvalidInputError(f"{name} has shrunk since it was listed")
    payloads = pa.Array.from_buffers(
        pa.large_binary(), len(pieces), [None, *map(pa.py_buffer, (bounds, buffer))]
    )
    return pieces.append_column("payload", payloads)


def decode_values(
    pieces: pa.RecordBatch, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, piece index and bit-exact values of every record in ``pieces``."""
    ids, piece_indices, buffer = _flatten(pieces)
    bits = np.frombuffer(buffer, "<u8").reshape(-1, dim)
    big_endian = pieces["big_endian"].to_numpy(zero_copy_only=False)[piece_indices]
    return (
        ids,
        piece_indices,
        np.where(big_endian[:, None], bits.byteswap(), bits).view(np.float64),
    )


def _points(
    batches: Batches, dim: int, finite: bool | None = None
) -> Iterator[pa.RecordBatch]:
    """Decode points, optionally keeping only finite or non-finite records. ``finite=True`` omits ``file_name``."""
    for pieces in _slice_batches(batches, dim):
        ids, piece_indices, values = decode_values(pieces, dim)
        if finite is not None:
            mask = np.isfinite(values).all(axis=1) == finite
            ids = ids[mask]
            piece_indices = piece_indices[mask]
            values = values[mask]
        file_columns = (
            {} if finite else {"file_name": pieces["file_name"].take(piece_indices)}
        )
        yield from pa.table(
            {"id": ids, **file_columns, "features": to_vectors(values)}
        ).to_batches(ROWS_PER_BATCH)


def _decode_blocks(batches: Batches, dim: int) -> Iterator[pa.RecordBatch]:
    """Yield each batch's finite records as a matrix block, with its non-finite records listed in ``damaged``."""
    for points in _points(batches, dim):
        values = points["features"].flatten().to_numpy().reshape(-1, dim)
        is_finite = np.isfinite(values).all(axis=1)
        invalid = points.filter(~is_finite).to_struct_array()
        yield to_block(values[is_finite]).append_column(
            "damaged", pa.ListArray.from_arrays([0, len(invalid)], invalid)
        )


def _decode_records(batches: Batches, dim: int) -> Iterator[pa.RecordBatch]:
    for pieces in _slice_batches(batches, dim):
        ids, _, buffer = _flatten(pieces)
        records = pa.Array.from_buffers(
            pa.binary(record_bytes(dim)), len(ids), [None, pa.py_buffer(buffer)]
        )
        yield from pa.table(
            {"id": ids, "record": records.cast(pa.binary())}
        ).to_batches(ROWS_PER_BATCH)


def _slice_batches(batches: Batches, dim: int) -> Iterator[pa.RecordBatch]:
    """Split pieces into batches of at most ``ROWS_PER_BATCH`` records, because decoding makes several copies."""
    record_size = record_bytes(dim)
    for pieces in batches:
        offsets = np.cumulative_sum(pieces["records"].to_numpy(), include_initial=True)
        for low in range(0, offsets[-1], ROWS_PER_BATCH):
            high = min(low + ROWS_PER_BATCH, offsets[-1])
            first = np.searchsorted(offsets, low, "right") - 1
            stop = np.searchsorted(offsets, high)
            overlapping, bounds = pieces[first:stop], offsets[first : stop + 1].clip(
                low, high
            )
            skipped = bounds[:-1] - offsets[first:stop]
            counts = np.diff(bounds)
            slices = zip(
                overlapping["payload"], skipped * record_size, counts * record_size
            )
            payloads = [
                payload.as_buffer().slice(start, length).to_pybytes()
                for payload, start, length in slices
            ]
            columns = {
                "first_id": overlapping["first_id"].to_numpy() + skipped,
                "records": counts,
                "payload": payloads,
            }
            yield pa.record_batch(
                {name: overlapping[name] for name in ("file_name", "big_endian")}
                | columns
            )


def _flatten(pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, bytes]:
    counts = pieces["records"].to_numpy()
    piece_indices = np.repeat(np.arange(len(counts)), counts)
    shift = pieces["first_id"].to_numpy() - (np.cumsum(counts) - counts)
    return (
        np.arange(len(piece_indices)) + shift[piece_indices],
        piece_indices,
        b"".join(pieces["payload"].to_pylist()),
    )


VIEWS = {
    "points": RecordView(POINTS_SCHEMA, _points),
    "finite": RecordView(
        "id long, features array<double>", partial(_points, finite=True)
    ),
    "damaged": RecordView(POINTS_SCHEMA, partial(_points, finite=False)),
    "records": RecordView("id long, record binary", _decode_records),
    "blocks": RecordView(
        f"{BLOCKS_SCHEMA}, damaged array<struct<{POINTS_SCHEMA}>>", _decode_blocks
    ),
}
