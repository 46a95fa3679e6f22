"""Cluster center initialization. Input points must be valid and have unique ids."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, log1p, try_divide

from densefit.errors import InvalidInputError, ModelTooLargeError
from densefit.frames import create_local_df, max_model_rows
from densefit.functions.matrices import to_matrix
from densefit.functions.randomness import uniform
from densefit.operators.assignment import assign_clusters, point_errors
from densefit.operators.partitioning import top_n_per_group, top_n_rows


class SampledPoints(NamedTuple):
    """Ids and feature vectors of sampled points. ``features`` has one more axis than ``ids``."""

    ids: np.ndarray
    features: np.ndarray


def first_k_centers(
    points: DataFrame, k: int, id_col: str = "id", by: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``k`` points with the lowest ids per group, as centers numbered from 0."""
    candidates = (
        points if by else top_n_rows(points.select(id_col, "features"), [id_col], k)
    )
    ranked = top_n_per_group(candidates, by, [id_col], k, "_place")
    return ranked.select(
        *by,
        (col("_place") - 1).alias("cluster_no"),
        id_col,
        col("features").alias("center"),
    )


def first_k_points(
    points: DataFrame, dim: int, k: int, id_col: str = "id"
) -> np.ndarray:
    """Return the ``k`` points with the lowest ids as a center matrix. Raise if there are fewer than ``k``."""
    centers = _take_lowest_by_key(points, col(id_col), k, dim, id_col).features
    _require_points(len(centers), k)
    return centers


def random_centers(
    points: DataFrame, dim: int, k: int, seed: int, runs: int = 1, id_col: str = "id"
) -> DataFrame:
    """Sample ``k`` points uniformly without replacement per ``run_no``, as ``cluster_no``, id and ``center``."""
    ids, features = sample_points(points, dim, k, runs, seed, id_col, points.count())
    rows = [(*index, int(ids[index]), features[index]) for index in np.ndindex(runs, k)]
    schema = f"run_no int, cluster_no int, `{id_col}` long, center array<double>"
    return create_local_df(points.sparkSession, rows, schema)


def sample_points(
    points: DataFrame, dim: int, k: int, runs: int, seed: int, id_col: str, n: int
) -> SampledPoints:
    """Draw ``runs`` independent samples of ``k`` out of ``n`` points without replacement, in one top-k pass.

    Each run samples ``k`` of ``n`` indices. The distinct indices across all runs are then mapped to the first
    points in a random ordering. This is equivalent to sampling the points directly, but hashes each only once.
    """
    _require_points(n, k)
    sampled_indices = [
        np.random.default_rng([seed, run]).choice(n, k, replace=False)
        for run in range(runs)
    ]
    distinct, inverse = np.unique(sampled_indices, return_inverse=True)

    # The probability that too few points pass this filter is less than 1e-40.
    sort_key = uniform(seed, id_col)
    pool = _take_lowest_by_key(
        points.filter(sort_key < (2 * len(distinct) + 200) / n),
        sort_key,
        len(distinct),
        dim,
        id_col,
    )
    return SampledPoints(pool.ids[inverse], pool.features[inverse])


def init_kmeans_parallel(
    points: DataFrame, dim: int, k: int, seed: int, id_col: str = "id", passes: int = 3
) -> SampledPoints:
    """Select ``k`` well-separated initial centers using k-means|| (Bahmani et al., 2012).

    Each pass samples ``2k`` more candidates with probability proportional to their squared distance from the
    existing candidates. The candidates are then weighted by their cluster sizes and reduced to ``k``.
    Duplicate centers occur only if there are fewer than ``k`` distinct points.
    """
    points = points.select(id_col, "features")
    pool = _take_lowest_by_key(points, uniform(seed, id_col), k, dim, id_col)
    _require_points(len(pool.ids), k)
    for pass_no in range(passes):
        distances = point_errors(points, pool.features)
        # Taking the lowest keys gives a weighted sample without replacement (Efraimidis and Spirakis, 2006).
        sort_key = try_divide(
            -log1p(-uniform(seed, lit(pass_no), id_col)), col("distance") ** 2
        )
        sampled = _take_lowest_by_key(distances, sort_key, 2 * k, dim, id_col)
        is_new = ~np.isin(sampled.ids, pool.ids)
        pool = SampledPoints(
            np.append(pool.ids, sampled.ids[is_new]),
            np.vstack([pool.features, sampled.features[is_new]]),
        )

    cluster_sizes = (
        assign_clusters(points, pool.features).groupBy("cluster_no").count().toArrow()
    )
    weights = np.bincount(
        cluster_sizes["cluster_no"].to_numpy(),
        cluster_sizes["count"].to_numpy(),
        len(pool.ids),
    )
    selected = _greedy_kmeans_plus_plus(
        pool.features, weights, k, np.random.default_rng(seed)
    )
    return SampledPoints(pool.ids[selected], pool.features[selected])


def _greedy_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[int]:
    """Run weighted k-means++, sampling a few candidates per step and keeping the one that lowers the cost most."""

    def squared_distances(index: int) -> np.ndarray:
        return np.square(candidates - candidates[index]).sum(axis=1)

    selected = [int(rng.choice(len(candidates), p=weights / weights.sum()))]
    min_sq_distances = squared_distances(selected[0])
    while len(selected) < k and (cost := weights @ min_sq_distances) > 0:
        trial_indices = rng.choice(
            len(candidates), 2 + int(math.log(k)), p=weights * min_sq_distances / cost
        )
        trial_sq_distances = np.minimum(
            min_sq_distances, [squared_distances(index) for index in trial_indices]
        )
        best = np.argmin(trial_sq_distances @ weights)
        selected.append(int(trial_indices[best]))
        min_sq_distances = trial_sq_distances[best]
    return (selected + sorted(set(range(len(candidates))) - set(selected)))[:k]


def _take_lowest_by_key(
    points: DataFrame, sort_key: Column, count: int, dim: int, id_col: str
) -> SampledPoints:
    if count > max_model_rows(dim + 1):
        raise ModelTooLargeError(f"{count:,} starting centers are too many to hold")
    keyed = points.select(id_col, "features", sort_key.alias("_key"))
    table = top_n_rows(keyed, [asc_nulls_last("_key"), id_col], count).toArrow()
    return SampledPoints(table[id_col].to_numpy(), to_matrix(table["features"], dim))


def _require_points(n: int, k: int) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")
    if n < k:
        raise InvalidInputError(f"cannot choose {k} centers from {n} points")
