"""Multiple exact k-means iterations per pass, for slowly converging runs that continue after most others finish.

A pass collects the small fraction of points closest to a cluster border and aggregates the interior points. This is
enough to run further iterations as long as no interior point can have changed cluster (Jin, Goswami and Agrawal, 2006).
Border points have a fixed memory budget. If it covers too little of the data to be useful, regular passes are used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from densefit.functions.cells import MIN_CENTERS_FOR_CELLS
from densefit.functions.nearest import margin_lower_bounds, sums_by_nearest
from densefit.functions.point_tree import PointTree
from densefit.models import KMeansModel
from densefit.operators.blocks import Blocks, Matrices
from densefit.operators.bounded_rounds import compute_margin_decrements

# Maximum number of coordinates (8 MiB) collected per pass, across all runs.
MAX_BORDER_VALUES = 1 << 20

# Limits on the fraction of points in a run's border. A smaller border is only valid for an iteration or two.
MIN_BORDER_SHARE, MAX_BORDER_SHARE = 1 / 32, 1 / 8

# Approximate cost of extracting a border, relative to computing the distances for all points.
_BORDER_FILTER_COST = 8

_PARTS_SCHEMA = "run long, horizon double, settled binary, points binary"


class Border(NamedTuple):
    """The ``points`` with the smallest margins under the ``anchor`` centers, plus aggregates of the interior points.

    ``settled`` holds the per-cluster totals of the interior points, whose margins are all at least ``horizon``.
    """

    anchor: np.ndarray
    horizon: float
    settled: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, centers: np.ndarray, fraction: float) -> Border:
        """Build the border of one block from at most ``fraction`` of its points, even when margins tie."""
        margins = margin_lower_bounds(points, centers)
        size = int(fraction * len(points))
        order = np.argpartition(margins, size)
        border_points, interior_points = np.split(points.take(order, axis=0), [size])
        return cls(
            centers,
            margins[order[size]],
            sums_by_nearest(interior_points, centers[None])[0],
            border_points,
        )

    @classmethod
    def merged(cls, borders: Sequence[Border]) -> Border:
        """Merge per-block borders that were computed with the same centers."""
        anchors, horizons, interior_sums, points = zip(*borders)
        return cls(anchors[0], min(horizons), sum(interior_sums), np.vstack(points))

    def advance(self, model: KMeansModel, tol: float, max_iter: int) -> KMeansModel:
        """Iterate a model whose centers equal ``anchor`` once, then continue while the ``horizon`` bound holds."""
        while True:
            model = model.moved(
                self.settled + sums_by_nearest(self.points, model.centers[None])[0], tol
            )
            if (
                model.is_finished(max_iter)
                or compute_margin_decrements(self.anchor, model.centers).max()
                >= self.horizon
            ):
                return model


def choose_border_fraction(trees: Blocks, center_sets: Sequence[np.ndarray]) -> float:
    """Return the fraction of points that each run may collect, or 0 if a regular pass is preferable."""
    if not trees.count or max(map(len, center_sets)) >= MIN_CENTERS_FOR_CELLS:
        return 0.0
    partial_sums_size = trees.partitions * sum(
        centers.size + len(centers) for centers in center_sets
    )
    fraction = (MAX_BORDER_VALUES - partial_sums_size) / (
        len(center_sets) * trees.count * trees.dim
    )
    return min(fraction, MAX_BORDER_SHARE) if fraction >= MIN_BORDER_SHARE else 0.0


def find_borders(
    trees: Blocks, center_sets: Sequence[np.ndarray], fraction: float
) -> list[Border]:
    """Compute the border of each center set in one pass over the cached point trees."""
    dim = trees.dim

    def extract_borders(blocks: Matrices) -> Iterator[pa.RecordBatch]:
        for block, num_cells in blocks:
            points = PointTree.from_matrix(block, num_cells).points
            _, horizons, *matrices = zip(
                *(Border.of(points, centers, fraction) for centers in center_sets)
            )
            interior_sums, border_points = (
                [matrix.tobytes() for matrix in column] for column in matrices
            )
            yield pa.record_batch(
                {
                    "run": range(len(border_points)),
                    "horizon": horizons,
                    "settled": interior_sums,
                    "points": border_points,
                }
            )

    collected = (
        trees.for_work(_BORDER_FILTER_COST * sum(map(len, center_sets)))
        .map(extract_borders, _PARTS_SCHEMA)
        .toArrow()
    )
    borders_by_run = [[] for _ in center_sets]
    for run, horizon, interior_sums, border_points in zip(
        *collected.to_pydict().values()
    ):
        matrices = np.frombuffer(interior_sums).reshape(-1, dim + 1), np.frombuffer(
            border_points
        ).reshape(-1, dim)
        borders_by_run[run].append(Border(center_sets[run], horizon, *matrices))
    return list(map(Border.merged, borders_by_run))
