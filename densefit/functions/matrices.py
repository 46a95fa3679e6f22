"""Moving vectors between Arrow batches and NumPy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from densefit.errors import InvalidInputError

BLOCKS_SCHEMA = "tag long, n long, block binary"


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """A list column as a matrix with one row per vector. Fails unless each holds ``dim`` finite values."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .astype(np.float64, copy=False)
    )
    if (lengths != dim).any() or not np.isfinite(values).all():
        raise InvalidInputError(f"every vector must hold exactly {dim} finite values")
    return values.reshape(-1, dim)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    count, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(count + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def restore_nulls(column: pa.Array, results: pa.Array) -> pa.Array:
    """Results for the entries of a column that aren't null, with nulls put back between them."""
    present = column.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(present) - 1, mask=~present))


def to_block(matrix: np.ndarray, tag: int = 0, n: int | None = None) -> pa.RecordBatch:
    """A matrix as one row of ``BLOCKS_SCHEMA``. It stands for ``n`` vectors, by default one per row."""
    return pa.record_batch(
        {
            "tag": [tag],
            "n": [len(matrix) if n is None else n],
            "block": [matrix.tobytes()],
        }
    )


def from_blocks(
    batches: Iterable[pa.RecordBatch], dim: int
) -> Iterator[tuple[np.ndarray, int]]:
    """The matrices that :func:`to_block` packed, with their tags and without a copy."""
    for batch in batches:
        for block, tag in zip(batch["block"], batch["tag"].to_pylist()):
            yield np.frombuffer(block.as_buffer()).reshape(-1, dim), tag


def split_ids(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors and the 64-bit ids that ``vectors.with_id`` has put together."""
    return rows[:, :-2], rows[:, -2].astype(np.int64) << 32 | rows[:, -1].astype(
        np.int64
    )


def buffer_batches(parts: Iterable[Sized], rows: int) -> Iterator[list]:
    """Consecutive batches or matrices that aren't empty, in lists that end once they have so many rows."""
    held, size = [], 0
    for part in filter(len, parts):
        held.append(part)
        size += len(part)
        if size >= rows:
            yield held
            held, size = [], 0
    if held:
        yield held


def group_rows(table: pa.Table, keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row positions arranged group after group, and the bounds of each group among them.

    Groups come in order of first appearance. Without keys, all rows form one group.
    """
    positions = np.arange(table.num_rows)
    if not keys:
        return positions, np.array([0, table.num_rows])
    keyed = table.select(keys).append_column("_row", pa.array(positions))
    groups = keyed.group_by(keys, use_threads=False).aggregate(
        [("_row", "list"), ("_row", "min")]
    )
    members = groups.sort_by("_row_min")["_row_list"].combine_chunks()
    return members.flatten().to_numpy(), members.offsets.to_numpy()


def positions_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct integer label with the positions that carry it, in ascending order."""
    order = np.argsort(labels, kind="stable")
    distinct, starts = np.unique(labels[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))
