"""Principal component analysis (PCA).

Components come from the SVD of a triangular factor computed in one pass over the points. Avoiding the covariance matrix
preserves precision for small components and for points far from the origin.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from densefit.errors import InvalidInputError
from densefit.frames import create_local_df
from densefit.functions.matrices import to_matrix, to_vectors, restore_nulls
from densefit.functions.vectors import checked_vector
from densefit.operators.summaries import summarize

AXES_SCHEMA = "axis_no int, axis array<double>, share double, mean array<double>"


@dataclass(frozen=True, eq=False)
class PrincipalAxes:
    """Fitted PCA model: the ``mean``, orthonormal ``axes`` as rows, and explained variance ratios (``shares``)."""

    mean: np.ndarray
    axes: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, dim: int, count: int) -> PrincipalAxes:
        """Fit the top ``count`` principal axes on the valid points.

        Each axis is oriented so that its first entry of largest magnitude is positive.
        """
        if not 1 <= count <= dim:
            raise ValueError(f"cannot take {count} components of {dim} features")
        summary = summarize(points.select("features", lit(0.0).alias("label")), dim)
        _, singular_values, directions = np.linalg.svd(summary.centered[:, :dim])
        if not singular_values[0]:
            raise InvalidInputError("there are no two different points")
        axes = directions[:count]
        variances = np.square(singular_values / singular_values[0])
        # Use a tolerance so that rounding error doesn't break ties between entries of equal magnitude.
        max_indices = (
            np.abs(axes) >= np.abs(axes).max(axis=1, keepdims=True) * (1 - 1e-12)
        ).argmax(axis=1)
        signs = np.sign(axes[np.arange(count), max_indices])
        return cls(
            summary.means[:dim],
            axes * signs[:, None],
            variances[:count] / variances.sum(),
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> PrincipalAxes:
        axes, variance_ratios, means = map(
            np.array,
            zip(*df.orderBy("axis_no").select("axis", "share", "mean").collect()),
        )
        return cls(means[0], axes, variance_ratios)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (axis_no, *axis, self.mean)
            for axis_no, axis in enumerate(zip(self.axes, self.shares))
        ]
        return create_local_df(spark, rows, AXES_SCHEMA)

    def transform(self, points: DataFrame) -> DataFrame:
        """Add ``components``, the projection of each mean-centered point onto the axes. Invalid points get null."""

        @arrow_udf("array<double>")
        def project(features: pa.Array) -> pa.Array:
            centered = to_matrix(features.drop_null(), len(self.mean)) - self.mean
            return restore_nulls(features, to_vectors(centered @ self.axes.T))

        return points.withColumn(
            "components",
            project(checked_vector("features", len(self.mean), strict=False)),
        )
