"""Global ordering and consecutive row numbers without moving all rows to a single partition.

Rows are range-partitioned by key and numbered within each partition. The driver collects one total per
partition and converts the totals to offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from densefit.operators.partitioning import position_in_partition
from densefit.sources.workspace import materialize

# Spark pads part numbers to five digits, so file names no longer sort correctly beyond this count.
MAX_ORDERED_PARTS = 100_000
MAX_FETCHED_ROWS = 10_000


def preview(frame: DataFrame, n: int = 10, order_by: str | None = None) -> DataFrame:
    """Return the first ``n`` rows. With ``order_by``, this runs a top-n per partition rather than a full sort."""
    return (frame if order_by is None else frame.orderBy(order_by)).limit(n)


def sort_by_id(df: DataFrame, id_col: str, presorted: bool = False) -> DataFrame:
    """Sort rows by id within and across partitions, for sinks that require ordered part files."""
    if presorted:
        num_partitions = df.rdd.getNumPartitions()
    else:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions > MAX_ORDERED_PARTS:
        return df.repartitionByRange(MAX_ORDERED_PARTS, id_col).sortWithinPartitions(
            id_col
        )
    return df if presorted else df.orderBy(id_col)


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    where: Column | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Add zero-based row numbers ordered by the unique key ``order``. Rows that don't match ``where`` get null.

    Set ``in_ranges`` to skip the shuffle when the input is already range-partitioned by that key.
    """
    is_counted = lit(True) if where is None else coalesce(where, lit(False))
    partitioned_df = (df if in_ranges else df.repartitionByRange(*order)).withColumn(
        "_counted", is_counted
    )
    indexed_df = partitioned_df.sortWithinPartitions(
        desc("_counted"), *order
    ).withColumns({"_range": spark_partition_id(), name: position_in_partition()})
    numbered_df, _ = _add_range_offsets(indexed_df, col("_counted").cast("long"), name)
    return numbered_df.withColumn(name, when(col("_counted"), col(name))).drop(
        "_counted"
    )


def add_running_total(
    df: DataFrame,
    order: Sequence[str],
    weight: str,
    name: str,
    count: int | None = None,
    in_ranges: bool = False,
) -> tuple[DataFrame, int]:
    """Add a running total of ``weight``, ordered by the unique key ``order`` and excluding the current row.

    Also returns the grand total. If both the estimated ``count`` and the actual row count are at most
    ``MAX_FETCHED_ROWS``, this runs one job and writes nothing to storage. See :func:`number_rows` for ``in_ranges``.
    """
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def add_partition_sums(partitioned_df: DataFrame) -> DataFrame:
        preceding_sum = zeroifnull(F.sum(weight).over(window))
        return partitioned_df.withColumn("_range", spark_partition_id()).withColumn(
            name, preceding_sum
        )

    if count is not None and count <= MAX_FETCHED_ROWS:
        summed_df = add_partition_sums(df.limit(MAX_FETCHED_ROWS + 1).coalesce(1)).drop(
            "_range"
        )
        if len(table := summed_df.toArrow()) <= MAX_FETCHED_ROWS:
            return (
                df.sparkSession.createDataFrame(table, summed_df.schema),
                pc.sum(table[weight], min_count=0).as_py(),
            )
    return _add_range_offsets(
        add_partition_sums(df if in_ranges else df.repartitionByRange(*order)),
        col(weight),
        name,
    )


def _add_range_offsets(
    df: DataFrame, weight: Column, name: str
) -> tuple[DataFrame, int]:
    # Range boundaries are sampled, so the partitions must be materialized before computing their totals.
    materialized_df = materialize(df, "row-numbers")
    totals = dict(materialized_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = np.cumsum(
        [0]
        + [
            totals.get(partition_id) or 0
            for partition_id in range(max(totals, default=0) + 1)
        ]
    )
    offset = get(lit(offsets), col("_range"))
    return materialized_df.withColumn(name, col(name) + offset).drop("_range"), int(
        offsets[-1]
    )
