"""Fast training of large codebooks, for when a low clustering cost matters but matching exact k-means does not.

Unlike in :mod:`densefit.operators.kmeans`, an empty cluster keeps its previous center.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, concat, lit

from densefit.functions.cells import build_cluster_sum_fn
from densefit.functions.columns import with_pushdown_barrier
from densefit.functions.randomness import uniform
from densefit.models import KMeansModel, collect_center_matrix
from densefit.operators.assignment import Centers
from densefit.operators.blocks import Blocks, cached_blocks
from densefit.operators.kmeans import (
    validate_stopping_criteria,
    compute_cluster_sums,
    cached_point_blocks,
)
from densefit.operators.partitioning import repartition_if_small
from densefit.operators.seeding import init_kmeans_parallel

# Each bitmask is stored as an extra coordinate of its point. A double represents this many bits exactly.
BITS_PER_MASK = 32


def fit_codebook(
    points: DataFrame,
    dim: int,
    k: int,
    seed: int,
    id_col: str = "id",
    tol: float = 1e-4,
    max_iter: int = 10,
) -> np.ndarray:
    """Fit ``k`` finite centers using k-means|| initialization followed by k-means iterations over all points."""
    validate_stopping_criteria(tol, max_iter)
    centers = init_kmeans_parallel(points, dim, k, seed, id_col, passes=1).features
    with cached_point_blocks(points, dim) as blocks:
        for _ in range(max_iter):
            updated = KMeansModel.starting_at(centers).moved(
                compute_cluster_sums(blocks, centers), tol
            )
            centers = np.where(np.isnan(updated.centers), centers, updated.centers)
            if updated.converged:
                break
    return centers


def fit_minibatch_kmeans(
    points: DataFrame,
    centers: Centers,
    fraction: float,
    seed: int,
    rounds: int = 20,
    id_col: str = "id",
) -> np.ndarray:
    """Refine the centers with mini-batch k-means, sampling a new random ``fraction`` of the points each iteration.

    A single pass samples all batches and caches each sampled point once, with a membership bit per iteration. Early
    iterations replace each center with its batch mean, which converges fastest. The last quarter of the iterations
    average their batch means to reduce sampling noise.
    """
    validate_stopping_criteria(0.0, rounds)
    centers = collect_center_matrix(centers)
    batch_flags = [
        (uniform(seed, id_col, lit(iteration)) < fraction).cast("double")
        for iteration in range(rounds)
    ]
    bits = [
        flag * 2 ** (iteration % BITS_PER_MASK)
        for iteration, flag in enumerate(batch_flags)
    ]
    masks = [
        sum(bits[start : start + BITS_PER_MASK])
        for start in range(0, rounds, BITS_PER_MASK)
    ]
    with_masks = repartition_if_small(points.select(id_col, "features")).withColumn(
        "_masks", with_pushdown_barrier(array(*masks))
    )
    weights = np.zeros(len(centers))
    width = centers.shape[1] + len(masks)
    with cached_blocks(
        with_masks.filter(array_max("_masks") > 0), width, concat("features", "_masks")
    ) as blocks:
        for iteration in range(rounds):
            sums = _compute_batch_sums(blocks, centers, iteration)
            decay = 1 - fraction if iteration >= rounds * 3 // 4 else 0.0
            centers, weights = apply_minibatch_update(
                centers,
                decay * weights,
                sums[:, :-1] / np.maximum(sums[:, -1:], 1),
                sums[:, -1],
            )
    return centers


def apply_minibatch_update(
    centers: np.ndarray,
    weights: np.ndarray,
    batch_means: np.ndarray,
    batch_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the batch means into the centers by weighted average, and return the updated centers and weights."""
    new_weights = weights + batch_counts
    return (
        centers
        + (batch_means - centers)
        * (batch_counts / np.where(batch_counts > 0, new_weights, 1))[:, None],
        new_weights,
    )


def _compute_batch_sums(
    blocks: Blocks, centers: np.ndarray, iteration: int
) -> np.ndarray:
    """Group this iteration's batch by nearest center, and return each group's vector sum followed by its count."""
    (k, dim), (mask_index, bit_index), sum_fn = (
        centers.shape,
        divmod(iteration, BITS_PER_MASK),
        build_cluster_sum_fn(centers[None]),
    )

    def add_sums(rows: np.ndarray, _: int, totals: np.ndarray) -> None:
        totals += sum_fn(
            rows[rows[:, dim + mask_index].astype(np.int64) >> bit_index & 1 == 1, :dim]
        )[0]

    return blocks.accumulate(add_sums, (k, dim + 1))
