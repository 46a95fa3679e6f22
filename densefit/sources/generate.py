"""Synthetic point sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from densefit.functions.randomness import uniform
from densefit.functions.vectors import build_vector
from densefit.operators.ordering import MAX_ORDERED_PARTS

MAX_VALUES_PER_TASK = 1 << 24
MIN_ROWS_PER_TASK = 1024


def generate_points(
    spark: SparkSession, n: int, dim: int, seed: int, partitions: int | None = None
) -> DataFrame:
    """Generate ``n`` points in id order, starting at 0, with ``dim`` independent coordinates uniform on [0, 1).

    Each coordinate depends only on the seed, the id and its position. The first ``k`` points of a larger set
    therefore match a set generated with ``n=k``, regardless of partitioning.
    """
    if n < 0 or dim < 1:
        raise ValueError("n must not be negative and dim must be at least 1")
    if partitions is None:
        parallelism = min(spark.sparkContext.defaultParallelism, n // MIN_ROWS_PER_TASK)
        partitions = min(
            max(parallelism, n * dim // MAX_VALUES_PER_TASK + 1), MAX_ORDERED_PARTS
        )
    features = build_vector(lambda position: uniform(seed, "id", position), dim)
    return spark.range(0, n, 1, partitions).select("id", features.alias("features"))
