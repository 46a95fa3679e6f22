"""Partitioning helpers for maintaining parallelism and handling data skew."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from densefit.sources.workspace import checkpoint, materialize

ROWS_PER_SHARD = 1_000_000
MAX_COPIED_GROUPS = 10_000
SHARD_SLOTS = 1 << 22
PARTITIONS_PER_LANE = 2048


def lane() -> Column:
    """Return a key that groups adjacent partitions into buckets (lanes) for two-stage aggregation.

    A very large group has a partial result in every partition. Merging within each lane first keeps a single
    task's input from growing with the data.
    """
    return floor(spark_partition_id() / PARTITIONS_PER_LANE)


def position_in_partition() -> Column:
    """Return the zero-based row index within a partition: the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def needs_tree_aggregation(df: DataFrame) -> bool:
    """Return whether a scan has too many partitions to aggregate in one stage."""
    return df.rdd.getNumPartitions() > PARTITIONS_PER_LANE


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input evenly across all cores before CPU-heavy work. Large inputs are not shuffled.

    Spark splits files into more partitions than there are cores only when each is full-sized. Below that,
    Parquet row groups often leave most of the partitions empty. Intended for scans: counting the partitions of
    a plan with shuffles executes those shuffles.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    is_balanced = num_partitions > num_cores or (
        num_partitions == num_cores and not df.inputFiles()
    )
    return df if is_balanced else df.repartition(num_cores)


def repartition_for_reuse(df: DataFrame) -> DataFrame:
    """Apply :func:`repartition_if_small`, checkpointing a repartitioned input so repeated reads shuffle only once."""
    repartitioned_df = repartition_if_small(df)
    return df if repartitioned_df is df else checkpoint(repartitioned_df)


def deduplicate_within_batches(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate rows by id within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` doesn't pre-aggregate as it does in batch mode, so it would send every
    duplicate of a hot key to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[id_col]), batch[id_col]))

    return df.mapInArrow(deduplicate, df.schema)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a one-based row number in column ``name``.

    Spark limits each partition to ``count`` rows per group before the shuffle, which handles skewed groups.
    If ``count`` is too high for that optimization, the limit is first applied per partition and then per lane.
    """
    if not _supports_window_group_limit(df, count):
        df = _filter_by_row_number(
            df.withColumn("_share", spark_partition_id()),
            [*by, "_share"],
            order,
            count,
            name,
        )
        df = df.withColumn("_share", floor(col("_share") / PARTITIONS_PER_LANE))
        df = _filter_by_row_number(df, [*by, "_share"], order, count, name).drop(
            "_share"
        )
    return _filter_by_row_number(df, by, order, count, name)


def top_n_rows(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first ``count`` rows overall, in order. Each partition emits at most ``count`` rows."""
    if needs_tree_aggregation(df):
        if not _supports_window_group_limit(df, count):
            df = df.sortWithinPartitions(*order).withColumn(
                "_place", position_in_partition()
            )
            df = df.filter(col("_place") < count)
        df = _filter_by_row_number(
            df.withColumn("_lane", lane()), ["_lane"], order, count, "_place"
        )
    return df.orderBy(*order).drop("_lane", "_place").limit(count)


def join_group_values(
    df: DataFrame, groups_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Inner-join ``df`` with ``groups_df``, which has one row per group and the group size in column ``n``.

    With few groups, a broadcast join avoids the shuffle. Otherwise, large groups are salted into shards, and only
    their values are replicated. The shard count is looked up by group hash in a fixed-size table, so a small group
    whose slot collides with a large one is salted unnecessarily.
    """
    groups_df = materialize(groups_df, "group-values")
    join_key = struct(*by).alias("_group")
    if groups_df.count() <= MAX_COPIED_GROUPS:
        return (
            df.select("*", join_key)
            .join(broadcast(groups_df.select("*", join_key).drop(*by)), "_group")
            .drop("_group")
        )

    slot = pmod(xxhash64(*by), lit(SHARD_SLOTS)).alias("_slot")
    large_groups_df = groups_df.filter(col("n") > ROWS_PER_SHARD)
    slots_df = broadcast(
        large_groups_df.groupBy(slot).agg(
            ceil(F.max("n") / ROWS_PER_SHARD).alias("_shards")
        )
    )
    num_shards = coalesce("_shards", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.select("*", join_key, slot)
            .join(slots_df, "_slot", "left")
            .withColumn("_salt", salt)
            .drop(*slots_df.columns)
        )

    # Include the partition id in the hash so that even exact duplicates are spread across shards.
    left_df = add_salt(
        df, pmod(xxhash64(spark_partition_id(), *df.columns), num_shards)
    )
    right_df = add_salt(groups_df, explode(sequence(lit(0), num_shards - 1))).drop(*by)
    return left_df.join(right_df, ["_group", "_salt"]).drop("_group", "_salt")


def _supports_window_group_limit(df: DataFrame, count: int) -> bool:
    return count <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def _filter_by_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= count)
