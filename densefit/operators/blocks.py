"""Vectors cached as matrix blocks, for iterative algorithms that scan the same data many times.

Packing the vectors once avoids converting Spark rows to Arrow on every pass: tasks read each block as a
zero-copy NumPy matrix.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from densefit.frames import MAX_MODEL_VALUES
from densefit.functions.hashing import row_hashes
from densefit.functions.matrices import (
    BLOCKS_SCHEMA,
    from_blocks,
    positions_by_label,
    to_block,
    to_matrix,
)
from densefit.settings import preferring

# Takes a block and its tag, and updates the task's running totals in place.
Kernel = Callable[[np.ndarray, int, np.ndarray], None]

# The (block, tag) pairs of one task.
Matrices = Iterable[tuple[np.ndarray, int]]

TOTALS_SCHEMA = StructType().add("cell", "long").add("total", "double")

# A prime small enough that the remainders from nine million tasks sum exactly in a double.
CHECKSUM_MODULUS = 1_000_000_007

# Roughly the number of objects created by a Python worker's imports, and far more than a task creates.
GC_FREEZE_THRESHOLD = 50_000

# The cost of launching a task and of transferring one value to it, measured in multiplications.
TASK_COST = 6_000_000
VALUE_COST = 30

# Each block is a single row, so Spark's row limit alone would let one batch hold most of a partition.
BLOCK_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


@dataclass(frozen=True)
class Blocks:
    """``count`` vectors of dimension ``dim``, packed into the rows of ``frame``."""

    frame: DataFrame
    dim: int
    count: int
    partitions: int

    def checksum(self) -> int:
        """Return a checksum of the vectors that is independent of their order and partitioning."""

        def add_hashes(vectors: np.ndarray, _: int, total: np.ndarray) -> None:
            total[0] = (
                int(total[0]) + int((row_hashes(vectors) % CHECKSUM_MODULUS).sum())
            ) % CHECKSUM_MODULUS

        return int(self.accumulate(add_hashes, (1,))[0]) % CHECKSUM_MODULUS

    def accumulate(self, kernel: Kernel, shape: tuple[int, ...]) -> np.ndarray:
        """Run a kernel over all blocks and return the sum of all tasks' totals."""
        return _accumulate(
            self.frame,
            self.partitions,
            partial(from_blocks, dim=self.dim),
            kernel,
            shape,
        )

    def map(
        self, func: Callable[[Matrices], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition's blocks and return the resulting rows."""
        dim = self.dim
        return self.frame.mapInArrow(
            lambda batches: func(from_blocks(batches, dim)), schema
        )

    def for_work(self, multiplications_per_value: int) -> Blocks:
        """Coalesce the blocks if a pass does too little work to justify one task per partition."""
        num_tasks = (
            math.ceil(
                self.count
                * self.dim
                * (multiplications_per_value + VALUE_COST)
                / TASK_COST
            )
            or 1
        )
        return (
            self
            if num_tasks >= self.partitions
            else replace(
                self, frame=self.frame.coalesce(num_tasks), partitions=num_tasks
            )
        )

    @contextmanager
    def derived(
        self, transform: Callable[[Matrices], Matrices], dim: int, about: int
    ) -> Iterator[Blocks]:
        """Transform each partition's blocks and cache the result lazily. ``about`` is the estimated vector count."""
        frame = self.map(
            lambda blocks: (
                to_block(*block) for block in transform(blocks) if len(block[0])
            ),
            BLOCKS_SCHEMA,
        )
        with cached(frame):
            yield Blocks(frame, dim, about, self.partitions)


def accumulate_once(
    df: DataFrame, dim: int, kernel: Kernel, shape: tuple[int, ...]
) -> np.ndarray:
    """Like :meth:`Blocks.accumulate`, but scan the ``features`` column directly without caching."""

    def read_matrices(batches: Iterator[pa.RecordBatch]) -> Matrices:
        return ((to_matrix(batch["features"], dim), 0) for batch in batches)

    vectors = df.select("features")
    return _accumulate(
        vectors, vectors.rdd.getNumPartitions(), read_matrices, kernel, shape
    )


def cached_blocks(
    df: DataFrame, dim: int, vector: Column | str = "features", tag: str | None = None
) -> AbstractContextManager[Blocks]:
    """Pack and cache a vector column for the duration of a ``with`` block. Invalid vectors raise an error.

    Rows with different values in the integer column ``tag`` go to separate blocks.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["vector"], dim)
            for tag_value, row_indices in positions_by_label(batch["tag"].to_numpy()):
                yield to_block(
                    matrix if len(row_indices) == len(matrix) else matrix[row_indices],
                    tag_value,
                )

    tagged_df = df.select(tag or lit(0), vector).toDF("tag", "vector")
    return cached_as_blocks(tagged_df.mapInArrow(pack_batches, BLOCKS_SCHEMA), dim)


@contextmanager
def cached_as_blocks(packed: DataFrame, dim: int) -> Iterator[Blocks]:
    """Like :func:`cached_blocks`, but for rows that are already packed."""
    with cached(packed):
        block_sizes = packed.select("n", spark_partition_id().alias("partition"))
        count, max_partition_id = block_sizes.agg(
            F.sum("n"), F.max("partition")
        ).first()
        with preferring(packed.sparkSession, BLOCK_SETTINGS):
            yield Blocks(
                packed.select("tag", "block"),
                dim,
                count or 0,
                (max_partition_id or 0) + 1,
            )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield frame
    finally:
        frame.unpersist()


def _accumulate(
    frame: DataFrame,
    partitions: int,
    read_matrices: Callable,
    kernel: Kernel,
    shape: tuple[int, ...],
) -> np.ndarray:
    """Run a kernel over the tagged matrices from ``read_matrices`` and sum the per-task totals.

    Small partial results are collected and summed on the driver, which keeps the pass to a single stage. Larger
    ones are summed per cell in a shuffle, and only the final result is collected.
    """
    num_cells = int(np.prod(shape))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _freeze_gc_objects()
        totals = np.zeros(shape)
        for matrix, tag in read_matrices(batches):
            kernel(matrix, tag, totals)
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_cells, "total": totals.ravel()[nonzero_cells]}
        )

    partials = frame.mapInArrow(aggregate_partition, TOTALS_SCHEMA)
    if partitions * num_cells > MAX_MODEL_VALUES // 16:
        partials = partials.groupBy("cell").agg(F.sum("total").alias("total"))
    collected = partials.toArrow()
    return np.bincount(
        collected["cell"].to_numpy(), collected["total"].to_numpy(), num_cells
    ).reshape(shape)


def _freeze_gc_objects() -> None:
    """Freeze tracked objects so the Python worker's GC after each task does not take longer than a short pass."""
    if len(gc.get_objects()) > GC_FREEZE_THRESHOLD:
        gc.freeze()
