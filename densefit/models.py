"""Lightweight value objects for fitted models, with conversions to and from DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from densefit.errors import InvalidInputError, ModelTooLargeError
from densefit.frames import (
    collect_bounded,
    collect_model_batches,
    create_local_df,
    max_model_rows,
)
from densefit.functions.matrices import group_rows, to_matrix
from densefit.functions.nearest import paired_distances

MODEL_SCHEMA = "weights array<double>, intercept double"
CENTERS_SCHEMA = "cluster_no int, center array<double>"


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts ``dot(weights, features) + intercept``."""

    weights: tuple[float, ...]
    intercept: float = 0.0

    @classmethod
    def of(cls, weights, intercept=0.0) -> LinearModel:
        """Create a model from any sequence of numbers, such as a NumPy array."""
        return cls(tuple(float(weight) for weight in weights), float(intercept))

    @classmethod
    def from_frame(cls, frame: DataFrame) -> LinearModel:
        """Load a model from a single-row DataFrame of ``weights`` and ``intercept``."""
        rows = frame.select("weights", "intercept").take(2)
        if len(rows) != 1:
            raise InvalidInputError(
                f"expected one model, found {'several' if rows else 'none'}"
            )
        weights, intercept = rows[0]
        if (
            not weights
            or not np.isfinite(np.array([intercept, *weights], dtype=float)).all()
        ):
            raise InvalidInputError(
                "a model needs finite weights and a finite intercept"
            )
        return cls.of(weights, intercept)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, [(self.weights, self.intercept)], MODEL_SCHEMA)

    @property
    def dim(self) -> int:
        return len(self.weights)


@dataclass(frozen=True, eq=False)
class KMeansModel:
    """The state of one k-means run after ``rounds`` iterations.

    Row ``i`` of each array corresponds to cluster ``i``. A cluster that becomes empty gets a NaN center and is
    dropped permanently. ``assigned_by`` holds the centers used for the last assignment and ``sizes`` the resulting
    point counts. ``centers`` holds the updated means, and ``max_shift`` is the largest distance a center moved.
    """

    centers: np.ndarray
    assigned_by: np.ndarray
    sizes: np.ndarray
    rounds: int = 0
    max_shift: float = 0.0
    converged: bool = False

    @classmethod
    def starting_at(cls, centers: np.ndarray) -> KMeansModel:
        return cls(centers, centers, np.zeros(len(centers), dtype=np.int64))

    def moved(self, cluster_sums: np.ndarray, tol: float) -> KMeansModel:
        """Return the state after one more iteration, given each cluster's vector sum followed by its count."""
        sizes = cluster_sums[:, -1]
        centers = cluster_sums[:, :-1] / np.where(sizes > 0, sizes, np.nan)[:, None]
        shift = float(
            paired_distances(centers, self.centers)[sizes > 0].max(initial=0.0)
        )
        return KMeansModel(
            centers,
            self.centers,
            sizes.astype(np.int64),
            self.rounds + 1,
            shift,
            shift <= tol,
        )

    def unmoved(self) -> KMeansModel:
        """Return the converged state when no assignment changed. The means are the same regardless of point order."""
        return replace(
            self,
            assigned_by=self.centers,
            rounds=self.rounds + 1,
            max_shift=0.0,
            converged=True,
        )

    def is_finished(self, max_iter: int) -> bool:
        return self.converged or self.rounds >= max_iter

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster; ``center`` is null for dropped clusters."""
        clusters = enumerate(zip(center_lists(self.centers), self.sizes))
        rows = [
            (cluster_id, center, size, self.rounds, self.converged)
            for cluster_id, (center, size) in clusters
        ]
        return create_local_df(
            spark,
            rows,
            f"{CENTERS_SCHEMA}, n_points long, rounds int, converged boolean",
        )

    def to_dict(self) -> dict:
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @classmethod
    def from_dict(cls, state: dict) -> KMeansModel:
        return cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in state.items()
            }
        )


def center_lists(centers: np.ndarray) -> list[list[float] | None]:
    """Convert a center matrix to lists, with ``None`` for each dropped cluster."""
    return [None if np.isnan(center[0]) else center.tolist() for center in centers]


def centers_to_dataframe(spark: SparkSession, centers: np.ndarray) -> DataFrame:
    """Convert a center matrix to a DataFrame of ``cluster_no`` and ``center``."""
    return create_local_df(spark, enumerate(center_lists(centers)), CENTERS_SCHEMA)


def get_center_dimension(centers: DataFrame) -> int:
    """Return the vector dimension of a DataFrame of centers."""
    first_row = (
        centers.filter(col("center").isNotNull()).select(array_size("center")).first()
    )
    if first_row is None or not first_row[0]:
        raise InvalidInputError("there are no centers")
    return first_row[0]


def collect_center_matrix(
    centers: DataFrame | np.ndarray, dim: int | None = None
) -> np.ndarray:
    """Collect ``cluster_no`` and ``center`` rows into a matrix, with NaN for null centers and unused cluster ids.

    Passing ``dim`` avoids the Spark job that looks it up.
    """
    if not isinstance(centers, DataFrame):
        return np.asarray(centers, dtype=np.float64)
    dim = dim or get_center_dimension(centers)
    return _to_center_matrix(
        collect_bounded(centers.select("cluster_no", "center"), dim, "centers"), dim
    )


def collect_center_matrices(
    centers: DataFrame, by: str, dim: int
) -> dict[object, np.ndarray]:
    """Collect a DataFrame of several center sets into one matrix per value of ``by``."""
    return _split_center_sets(
        collect_bounded(centers.select(by, "cluster_no", "center"), dim, "centers"),
        by,
        dim,
    )


def iter_center_set_batches(
    centers: DataFrame, by: str, dim: int
) -> Iterator[dict[object, np.ndarray]]:
    """Like :func:`collect_center_matrices`, but yield any number of sets in batches that fit in a task's memory."""
    for table in collect_model_batches(
        centers.select(by, "cluster_no", "center"), by, dim, "centers"
    ):
        yield _split_center_sets(table, by, dim)


def _split_center_sets(
    centers: pa.Table, by: str, dim: int
) -> dict[object, np.ndarray]:
    order, bounds = group_rows(centers, [by])
    center_sets = (centers.take(order[start:stop]) for start, stop in pairwise(bounds))
    return {
        center_set[by][0].as_py(): _to_center_matrix(center_set, dim)
        for center_set in center_sets
    }


def _to_center_matrix(table: pa.Table, dim: int) -> np.ndarray:
    if table["center"].null_count == table.num_rows:
        raise InvalidInputError("there are no centers")
    cluster_ids = table["cluster_no"].to_numpy()
    if not (cluster_ids >= 0).all() or len(np.unique(cluster_ids)) < len(cluster_ids):
        raise InvalidInputError("cluster numbers must be distinct and not negative")
    if cluster_ids.max() >= max_model_rows(dim):
        raise ModelTooLargeError(f"cluster numbers reach {cluster_ids.max():,}")
    non_null_rows = table.filter(table["center"].is_valid())
    matrix = np.full((cluster_ids.max() + 1, dim), np.nan)
    matrix[non_null_rows["cluster_no"].to_numpy()] = to_matrix(
        non_null_rows["center"], dim
    )
    return matrix
