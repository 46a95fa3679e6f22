"""Bisecting k-means: builds a cluster hierarchy by repeatedly splitting the highest-cost leaf in two.

A node's cost is the sum of its points' squared distances to their mean. Each split runs k-means with k=2, initialized
with the leaf's lowest-id point and the lowest-id point that differs from it, and keeps the final assignment.

A leaf's split is independent of the split order. All candidate leaves are therefore split in shared passes, so the
number of passes grows with the depth of the tree rather than with its size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from densefit.errors import InvalidInputError, ModelTooLargeError
from densefit.frames import create_local_df, max_model_rows
from densefit.functions.matrices import positions_by_label, split_ids, to_matrix
from densefit.functions.nearest import nearest_center, sums_by_nearest
from densefit.functions.vectors import with_id
from densefit.models import KMeansModel
from densefit.operators.blocks import Blocks, Matrices, cached_blocks
from densefit.operators.kmeans import validate_stopping_criteria
from densefit.operators.partitioning import repartition_if_small, top_n_per_group

NODES_SCHEMA = (
    "node_no int, parent_no int, is_leaf boolean, n_points long, center array<double>, cost double, "
    "assigned_by array<double>"
)


@dataclass
class Node:
    """A cluster of the parent's points that are nearer to this node's ``assigned_by`` center than to its sibling's."""

    parent_no: int | None
    n_points: int
    center: np.ndarray
    cost: float
    assigned_by: np.ndarray
    first_child: int | None = None


@dataclass
class ClusterTree:
    """A binary tree of clusters. Node 0 is the root with all points, and split s creates nodes 2s - 1 and 2s."""

    nodes: list[Node]

    @property
    def leaves(self) -> list[int]:
        """Leaf node numbers, sorted by descending cost and then by ascending node number."""
        leaf_ids = [
            node_no
            for node_no, node in enumerate(self.nodes)
            if node.first_child is None
        ]
        return sorted(leaf_ids, key=lambda node_no: -self.nodes[node_no].cost)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                node_no,
                node.parent_no,
                node.first_child is None,
                node.n_points,
                node.center,
                node.cost,
                node.assigned_by,
            )
            for node_no, node in enumerate(self.nodes)
        ]
        return create_local_df(spark, rows, NODES_SCHEMA)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the ``node_no`` of each point's leaf. Every point must be valid."""

        @arrow_udf("int")
        def find_leaf(features: pa.Array) -> pa.Array:
            return pa.array(
                self.leaves_of(to_matrix(features, len(self.nodes[0].center)))
            )

        return points.withColumn("node_no", find_leaf("features"))

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Traverse the tree from the root to find each point's leaf. Ties go to the first child."""
        leaves = np.empty(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node_no, row_indices = stack.pop()
            if (first_child := self.nodes[node_no].first_child) is None:
                leaves[row_indices] = node_no
            else:
                labels = nearest_center(
                    points[row_indices],
                    np.array(
                        [child.assigned_by for child in self.nodes[first_child:][:2]]
                    ),
                )[0]
                stack += [
                    (first_child + label, row_indices[positions])
                    for label, positions in positions_by_label(labels)
                ]
        return leaves


def fit_cluster_tree(
    points: DataFrame,
    dim: int,
    leaves: int,
    tol: float = 1e-4,
    max_iter: int = 20,
    id_col: str = "id",
) -> ClusterTree:
    """Grow a tree over valid points to so many ``leaves``, or until none holds two different points."""
    validate_stopping_criteria(tol, max_iter)
    if leaves < 1:
        raise ValueError("a tree has at least one leaf")
    if leaves > max_model_rows(8 * dim):
        raise ModelTooLargeError(f"{leaves:,} leaves are too many to hold")
    with cached_blocks(
        repartition_if_small(
            points.select(with_id("features", id_col).alias("features"))
        ),
        dim + 2,
    ) as blocks:
        if not blocks.count:
            raise InvalidInputError("there are no points")
        tree = ClusterTree(
            _fit_nodes(blocks, {0: np.zeros((1, dim))}, tol, max_iter=1)[0]
        )
        tree.nodes[0].parent_no = None

        # A leaf whose points are all identical cannot be split and maps to an empty list.
        children: dict[int, list[Node]] = {}
        while candidates := [leaf for leaf in tree.leaves if children.get(leaf, True)][
            : leaves - len(tree.leaves)
        ]:
            if candidates[0] in children:
                tree.nodes[candidates[0]].first_child = len(tree.nodes)
                tree.nodes += children.pop(candidates[0])
            else:
                children |= _bisect(
                    blocks,
                    tree,
                    [leaf for leaf in candidates if leaf not in children],
                    tol,
                    max_iter,
                )
    return tree


def _bisect(
    blocks: Blocks, tree: ClusterTree, leaves: Sequence[int], tol: float, max_iter: int
) -> dict:
    """Compute candidate children for ``leaves``. Their points are cached separately to avoid rescanning the rest."""

    def group_by_leaf(matrices: Matrices) -> Matrices:
        for rows, _ in matrices:
            leaf_positions = positions_by_label(tree.leaves_of(split_ids(rows)[0]))
            yield from (
                (rows[positions], leaf)
                for leaf, positions in leaf_positions
                if leaf in leaves
            )

    with blocks.derived(
        group_by_leaf,
        blocks.dim,
        about=sum(tree.nodes[leaf].n_points for leaf in leaves),
    ) as leaf_blocks:
        initial_centers = _get_initial_center_pairs(leaf_blocks)
        children = (
            _fit_nodes(leaf_blocks, initial_centers, tol, max_iter)
            if initial_centers
            else {}
        )
    return {leaf: children.get(leaf, []) for leaf in leaves}


def _get_initial_center_pairs(leaf_blocks: Blocks) -> dict[int, np.ndarray]:
    """For each leaf with two different points, the one with the lowest id and the lowest that differs from it."""

    def select_block_candidates(matrices: Matrices) -> Iterator[pa.RecordBatch]:
        for rows, leaf in matrices:
            points, ids = split_ids(rows[np.argsort(split_ids(rows)[1])])
            indices = [0, (points != points[0]).any(axis=1).argmax()]
            yield pa.record_batch(
                {
                    "leaf": [leaf] * 2,
                    "id": ids[indices],
                    "features": points[indices].tolist(),
                }
            )

    candidates = leaf_blocks.map(
        select_block_candidates, "leaf long, id long, features array<double>"
    )
    deduplicated = candidates.groupBy("leaf", "features").agg(F.min("id").alias("id"))
    first_two = top_n_per_group(deduplicated, ["leaf"], ["id"], 2, "place")
    centers = {(row.leaf, row.place): row.features for row in first_two.collect()}
    return {
        leaf: np.array([centers[leaf, 1], second])
        for (leaf, rank), second in sorted(centers.items())
        if rank == 2
    }


def _fit_nodes(
    leaf_blocks: Blocks,
    initial_centers: Mapping[int, np.ndarray],
    tol: float,
    max_iter: int,
) -> dict[int, list[Node]]:
    """Run k-means within each given leaf, sharing passes over the data, and return the clusters as nodes."""
    leaf_indices, (k, dim) = {
        leaf: index for index, leaf in enumerate(initial_centers)
    }, next(iter(initial_centers.values())).shape
    models, leaf_blocks = {
        leaf: KMeansModel.starting_at(centers)
        for leaf, centers in initial_centers.items()
    }, leaf_blocks.for_work(k)

    def add_sums(rows: np.ndarray, leaf: int, totals: np.ndarray) -> None:
        if leaf in active_centers:
            totals[leaf_indices[leaf]] += sums_by_nearest(
                rows[:, :dim], active_centers[leaf][None]
            )[0]

    def add_costs(rows: np.ndarray, leaf: int, totals: np.ndarray) -> None:
        if leaf in models:
            labels = nearest_center(rows[:, :dim], models[leaf].assigned_by)[0]
            squared_distances = np.square(
                rows[:, :dim] - models[leaf].centers[labels]
            ).sum(axis=1)
            totals[leaf_indices[leaf]] += np.bincount(labels, squared_distances, k)

    while active_centers := {
        leaf: model.centers
        for leaf, model in models.items()
        if not model.is_finished(max_iter)
    }:
        sums = leaf_blocks.accumulate(add_sums, (len(leaf_indices), k, dim + 1))
        models.update(
            {
                leaf: models[leaf].moved(sums[leaf_indices[leaf]], tol)
                for leaf in active_centers
            }
        )

    # Round off floating-point noise from the summation order so that leaves of equal cost tie.
    costs = [
        [float(f"{cost:.13g}") for cost in child_costs]
        for child_costs in leaf_blocks.accumulate(add_costs, (len(leaf_indices), k))
    ]
    return {
        leaf: [
            Node(leaf, *child)
            for child in zip(
                model.sizes.tolist(), model.centers, child_costs, model.assigned_by
            )
        ]
        for (leaf, model), child_costs in zip(models.items(), costs)
    }
