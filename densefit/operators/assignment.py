"""Assign points to their nearest centers.

Distances are Euclidean and ties go to the lowest ``cluster_no``. Centers within the size limit are serialized with the
tasks, so the points are never shuffled and streaming DataFrames are supported. Larger center tables are joined using
:mod:`densefit.operators.neighbors`, which returns the same rows in a different order. ``centers`` is a DataFrame of
``cluster_no`` and ``center``, or a matrix with one row per cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    when,
)

from densefit.errors import InvalidInputError
from densefit.frames import create_local_df, max_model_rows
from densefit.functions.cells import build_center_search
from densefit.functions.columns import with_pushdown_barrier
from densefit.functions.matrices import to_matrix, restore_nulls
from densefit.functions.nearest import active_cluster_ids
from densefit.functions.vectors import checked_vector, is_valid_vector
from densefit.models import get_center_dimension, collect_center_matrix
from densefit.operators.neighbors import nearest_neighbors

# The cluster id and distance columns for the nearest and second-nearest centers.
NEAREST_CENTER_COLUMNS = [("cluster_no", "distance"), ("second_no", "second_distance")]

Centers = DataFrame | np.ndarray


def assign_clusters(
    points: DataFrame, centers: Centers, strict: bool = True
) -> DataFrame:
    """Add the nearest center's ``cluster_no`` and the ``distance`` to it.

    A point without one finite value per dimension fails the job, or gets nulls if ``strict`` is false.
    """
    return _assign(points, centers, strict, count=1)


def assign_two_nearest(
    points: DataFrame, centers: Centers, strict: bool = True
) -> DataFrame:
    """Like :func:`assign_clusters`, but also add the second-nearest center as ``second_no`` and ``second_distance``."""
    return _assign(points, centers, strict, count=2)


def collect_if_small(centers: Centers) -> Centers:
    """Collect the centers into a matrix if they fit in a task's memory; otherwise return the DataFrame uncollected."""
    if not isinstance(centers, DataFrame):
        return collect_center_matrix(centers)
    max_index, dim = centers.agg(
        greatest(F.count("*") - 1, F.max("cluster_no")), F.max(array_size("center"))
    ).first()
    return (
        centers
        if dim and max_index >= max_model_rows(dim)
        else collect_center_matrix(centers, dim)
    )


def point_errors(points: DataFrame, centers: Centers, strict: bool = True) -> DataFrame:
    """Add each point's ``distance`` to its nearest center."""
    return assign_clusters(points, centers, strict).drop("cluster_no")


def compute_clustering_cost(
    points: DataFrame, centers: Centers, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's point count ``n`` and nearest-center ``sum_distance`` and ``sum_squared_distance``."""
    errors = point_errors(points.select(*by, "features"), centers)
    distance = col("distance")
    return errors.groupBy(*by).agg(
        F.count("*").alias("n"),
        coalesce(F.sum(distance), lit(0.0)).alias("sum_distance"),
        coalesce(F.sum(distance * distance), lit(0.0)).alias("sum_squared_distance"),
    )


def compare_center_sets(
    points: DataFrame, center_sets: Mapping[str, np.ndarray]
) -> DataFrame:
    """Like :func:`compute_clustering_cost` for several named sets in one pass, adding ``k`` and ``empty_clusters``."""
    searches = {
        name: (build_center_search(centers), centers.shape)
        for name, centers in center_sets.items()
    }

    def aggregate_by_cluster(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {name: np.zeros((3, k)) for name, (_, (k, _)) in searches.items()}
        for batch in batches:
            for name, (search, (k, dim)) in searches.items():
                cluster_ids, distances = map(
                    np.ravel, search(to_matrix(batch["features"], dim), count=1)
                )
                totals[name] += [
                    np.bincount(cluster_ids, weights, k)
                    for weights in (None, distances, distances**2)
                ]
        for name, (n, sum_distance, sum_squared) in totals.items():
            keys = {"center_set": [name] * len(n), "cluster_no": np.arange(len(n))}
            yield pa.record_batch(
                keys
                | {
                    "n": n.astype(np.int64),
                    "plain": sum_distance,
                    "squared": sum_squared,
                }
            ).filter(n > 0)

    partials = points.select("features").mapInArrow(
        aggregate_by_cluster,
        "center_set string, cluster_no long, n long, plain double, squared double",
    )
    costs = partials.groupBy("center_set").agg(
        F.sum("n").alias("n"),
        F.sum("plain").alias("sum_distance"),
        F.sum("squared").alias("sum_squared_distance"),
        count_distinct("cluster_no").cast("int").alias("used"),
    )
    sizes = [
        (name, len(active_cluster_ids(centers)))
        for name, centers in center_sets.items()
    ]
    sizes_df = create_local_df(points.sparkSession, sizes, "center_set string, k int")
    summary_df = sizes_df.join(costs, "center_set", "left").fillna(0)
    return summary_df.withColumn("empty_clusters", col("k") - col("used")).drop("used")


def _assign(points: DataFrame, centers: Centers, strict: bool, count: int) -> DataFrame:
    centers = collect_if_small(centers)
    column_pairs = NEAREST_CENTER_COLUMNS[:count]
    if isinstance(centers, DataFrame):
        return _assign_by_join(points, centers, strict, count)
    search = build_center_search(centers)
    dim = centers.shape[1]
    _require_centers(len(active_cluster_ids(centers)), count)

    @arrow_udf(
        ", ".join(
            f"{id_col} int, {distance_col} double"
            for id_col, distance_col in column_pairs
        )
    )
    def nearest(features: pa.Array) -> pa.Array:
        cluster_ids, distances = search(
            to_matrix(features.drop_null(), dim), count=count
        )
        fields = {}
        for rank, (id_col, distance_col) in enumerate(column_pairs):
            fields |= {id_col: cluster_ids[:, rank], distance_col: distances[:, rank]}
        return restore_nulls(features, pa.record_batch(fields).to_struct_array())

    assigned_df = points.withColumn(
        "_nearest",
        with_pushdown_barrier(nearest(checked_vector("features", dim, strict))),
    )
    return assigned_df.withColumns(
        {name: col("_nearest")[name] for pair in column_pairs for name in pair}
    ).drop("_nearest")


def _assign_by_join(
    points: DataFrame, centers: DataFrame, strict: bool, count: int
) -> DataFrame:
    dim = get_center_dimension(centers)
    cluster_id = col("cluster_no")
    has_valid_ids, active_count, valid_count = centers.agg(
        count_distinct(when(cluster_id >= 0, cluster_id)) == F.count("*"),
        F.count("center"),
        count_if(is_valid_vector("center", dim)),
    ).first()
    if not has_valid_ids:
        raise InvalidInputError("cluster numbers must be distinct and not negative")
    if valid_count < active_count:
        raise InvalidInputError(f"every vector must hold exactly {dim} finite values")
    _require_centers(active_count, count)

    candidates = centers.filter(isnotnull("center")).select(
        cluster_id, col("center").alias("features")
    )
    assigned_df = nearest_neighbors(
        points, candidates, dim, count, "cluster_no", strict
    )
    for rank, (id_col, distance_col) in enumerate(NEAREST_CENTER_COLUMNS[:count]):
        assigned_df = assigned_df.withColumn(
            id_col, get("neighbor_ids", rank).cast("int")
        )
        assigned_df = assigned_df.withColumn(
            distance_col, get("neighbor_distances", rank)
        )
    return assigned_df.drop("neighbor_ids", "neighbor_distances")


def _require_centers(available: int, count: int) -> None:
    if available < count:
        raise InvalidInputError(f"there are fewer than {count} centers")
