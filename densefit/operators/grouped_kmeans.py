"""Independent k-means for many point sets, including sets with heavily skewed sizes.

Set sizes are computed first. Small sets are hashed into bundles, and one task runs all rounds for a bundle in memory.
Large sets stay distributed and are fitted together, with one pass per round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from densefit.errors import InvalidInputError
from densefit.frames import create_local_df, max_model_rows
from densefit.functions.matrices import positions_by_label, to_matrix
from densefit.functions.nearest import nearest_center, sums_by_nearest
from densefit.functions.small_sets import cluster_sets
from densefit.models import KMeansModel, center_lists, collect_center_matrices
from densefit.operators.blocks import Blocks, cached_blocks
from densefit.operators.kmeans import validate_stopping_criteria
from densefit.operators.seeding import first_k_centers
from densefit.sources.workspace import new_scratch_path

# A set is large if it has more than half the average number of values per core, clamped to these bounds.
MIN_VALUES_IN_ONE_TASK = 1 << 19
MAX_VALUES_IN_ONE_TASK = 1 << 24

VALUES_PER_BUNDLE = 1 << 16

# A set's labels may span several result rows. Exactly one row per set holds its centers.
RESULT_SCHEMA = "set long, rounds int, centers array<array<double>>, ids array<long>, labels array<int>"
RESULT_TYPES = pa.schema(
    {
        "set": pa.int64(),
        "rounds": pa.int32(),
        "centers": pa.list_(pa.list_(pa.float64())),
        "ids": pa.list_(pa.int64()),
        "labels": pa.list_(pa.int32()),
    }
)


class GroupedClustering(NamedTuple):
    assignments: DataFrame
    centers: DataFrame


@dataclass(frozen=True)
class _Settings:
    dim: int
    k: int
    tol: float
    max_iter: int
    max_small_set: int
    bundles: int


def fit_kmeans_by_group(
    points: DataFrame,
    dim: int,
    k: int,
    by: str,
    tol: float = 1e-4,
    max_iter: int = 20,
    id_col: str = "id",
    max_points_in_one_task: int | None = None,
) -> GroupedClustering:
    """Fit k-means for each value of the integer column ``by``, using the set's first ``k`` points as initial centers.

    ``assignments`` has the id, the set key, ``cluster_no`` and the set's ``rounds``; ``centers`` has the set key,
    ``cluster_no``, the final ``center`` and ``rounds``. Updates and stopping criteria match ``fit_kmeans``.
    """
    validate_stopping_criteria(tol, max_iter)
    spark = points.sparkSession
    keyed_df = points.select(
        col(by).cast("long").alias("set"),
        col(id_col).cast("long").alias("id"),
        "features",
    )
    results_path = new_scratch_path(spark, "grouped-kmeans")

    sizes_df = keyed_df.groupBy("set").count().persist()
    try:
        total, null_key_count = sizes_df.agg(
            coalesce(F.sum("count"), lit(0)), count_if(isnull("set"))
        ).first()
        if null_key_count:
            raise InvalidInputError(f"{by} must not be null")
        limit = max_points_in_one_task or _max_points_per_task(
            total, dim, spark.sparkContext.defaultParallelism
        )
        settings = _Settings(
            dim, k, tol, max_iter, limit, bundles=total * dim // VALUES_PER_BUNDLE + 1
        )
        for batch_df, large_sizes in _iter_set_batches(
            keyed_df, sizes_df.filter(col("count") > limit), max_model_rows(k * dim)
        ):
            _cluster_set_batch(batch_df, large_sizes, settings).write.mode(
                "append"
            ).parquet(results_path)
    finally:
        sizes_df.unpersist()

    results_df = spark.read.schema(RESULT_SCHEMA).parquet(results_path)
    key = col("set").alias(by)
    labels_df = results_df.select(
        key, inline(arrays_zip("ids", "labels")).alias(id_col, "cluster_no"), "rounds"
    )
    centers_df = results_df.select(
        key, posexplode("centers").alias("cluster_no", "center"), "rounds"
    )
    return GroupedClustering(
        labels_df.select(id_col, by, "cluster_no", "rounds"), centers_df
    )


def _max_points_per_task(points: int, dim: int, cores: int) -> int:
    max_values = min(
        max(points * dim // (2 * cores), MIN_VALUES_IN_ONE_TASK), MAX_VALUES_IN_ONE_TASK
    )
    return max(max_values // dim, 1)


def _iter_set_batches(
    points: DataFrame, large_sets_df: DataFrame, batch_size: int
) -> Iterator[tuple[DataFrame, dict[int, int]]]:
    """Split the sets into key ranges so that the centers of each range's large sets fit in driver memory.

    Yields the points in each range and the sizes of its large sets.
    """
    while True:
        large_sizes = dict(large_sets_df.orderBy("set").take(batch_size))
        if len(large_sizes) < batch_size:
            yield points, large_sizes
            return
        in_batch = col("set") <= max(large_sizes)
        yield points.filter(in_batch), large_sizes
        points = points.filter(~in_batch)
        large_sets_df = large_sets_df.filter(~in_batch)


def _cluster_set_batch(
    points: DataFrame, large_sizes: dict[int, int], settings: _Settings
) -> DataFrame:
    if not large_sizes:
        return _cluster_small_sets(points, settings)
    large_sets_df = broadcast(
        create_local_df(points.sparkSession, large_sizes.items(), "set long, size long")
    )
    small_set_results = _cluster_small_sets(
        points.join(large_sets_df, "set", "left_anti"), settings
    )
    large_set_points = points.join(large_sets_df, "set")
    models = _fit_large_sets(large_set_points, sum(large_sizes.values()), settings)
    return small_set_results.union(
        _label_large_sets(large_set_points, models, settings.dim)
    )


def _cluster_small_sets(points: DataFrame, settings: _Settings) -> DataFrame:
    def cluster_bundle(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by([("set", "ascending"), ("id", "ascending")])
        keys, sizes = np.unique(bundle["set"].to_numpy(), return_counts=True)
        features = to_matrix(bundle["features"], settings.dim)
        fits = cluster_sets(
            features, sizes, settings.k, settings.tol, settings.max_iter
        )
        offsets = np.append(0, np.cumsum(sizes))
        ids, labels = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (bundle["id"].to_numpy(), fits.labels)
        )
        centers = [
            center_lists(set_centers[:size])
            for set_centers, size in zip(fits.centers, sizes)
        ]
        return pa.table([keys, fits.rounds, centers, ids, labels], schema=RESULT_TYPES)

    bundled_df = points.withColumn(
        "bundle", pmod(xxhash64("set"), lit(settings.bundles))
    )
    return bundled_df.groupBy("bundle").applyInArrow(cluster_bundle, RESULT_SCHEMA)


def _fit_large_sets(
    points: DataFrame, count: int, settings: _Settings
) -> dict[int, KMeansModel]:
    initial_centers = collect_center_matrices(
        first_k_centers(points, settings.k, by=["set"]), "set", settings.dim
    )
    models = {
        key: KMeansModel.starting_at(centers)
        for key, centers in initial_centers.items()
    }

    # Salt the partition key to colocate enough of a set's points to fill blocks without sending them all to one task.
    salt = pmod(xxhash64("id"), ceil(16 * col("size") / settings.max_small_set))
    num_partitions = max(
        count // settings.max_small_set,
        points.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_df = points.repartition(
        num_partitions, "set", salt
    ).sortWithinPartitions("set")
    with cached_blocks(partitioned_df, settings.dim, tag="set") as blocks:
        while active_centers := {
            key: m.centers
            for key, m in models.items()
            if not m.is_finished(settings.max_iter)
        }:
            for key, sums in zip(
                active_centers,
                _compute_sums_per_set(blocks, active_centers, settings.k),
            ):
                models[key] = models[key].moved(
                    sums[: len(active_centers[key])], settings.tol
                )
    return models


def _compute_sums_per_set(
    blocks: Blocks, centers: dict[int, np.ndarray], k: int
) -> np.ndarray:
    index_by_key = {key: index for index, key in enumerate(centers)}

    def accumulate_sums(points: np.ndarray, key: int, totals: np.ndarray) -> None:
        if key in index_by_key:
            totals[index_by_key[key], : len(centers[key])] += sums_by_nearest(
                points, centers[key][None]
            )[0]

    return blocks.accumulate(accumulate_sums, (len(index_by_key), k, blocks.dim + 1))


def _label_large_sets(
    points: DataFrame, models: dict[int, KMeansModel], dim: int
) -> DataFrame:
    def assign_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            features = to_matrix(batch["features"], dim)
            results = []
            for key, indices in positions_by_label(batch["set"].to_numpy()):
                labels, _ = nearest_center(features[indices], models[key].assigned_by)
                results.append(
                    {
                        "set": key,
                        "rounds": models[key].rounds,
                        "ids": ids[indices],
                        "labels": labels,
                    }
                )
            yield pa.RecordBatch.from_pylist(results, RESULT_TYPES)

    centers = [
        (key, model.rounds, center_lists(model.centers), None, None)
        for key, model in models.items()
    ]
    return points.mapInArrow(assign_labels, RESULT_SCHEMA).union(
        create_local_df(points.sparkSession, centers, RESULT_SCHEMA)
    )
