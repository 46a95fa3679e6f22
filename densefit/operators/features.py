"""Feature vector assembly, validation and scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    explode,
    get,
    isnotnull,
    lit,
    sequence,
    stddev_pop,
    struct,
    when,
)

from densefit.errors import InvalidInputError
from densefit.functions.columns import as_column
from densefit.functions.vectors import (
    distance,
    is_finite,
    is_valid_vector,
    aggregate_elementwise,
    build_vector,
)


def assemble_features(df: DataFrame, cols: Sequence[Column | str]) -> DataFrame:
    """Cast scalar columns to double and assemble them into a ``features`` array."""
    return df.withColumn(
        "features", array(*[as_column(col).cast("double") for col in cols])
    )


def euclidean_distance(
    df: DataFrame,
    left_col: str,
    right_col: str,
    output_col: str = "distance",
    dim: int | None = None,
) -> DataFrame:
    """Add the Euclidean distance between two vector columns. Faster when their length ``dim`` is given."""
    return df.withColumn(output_col, distance(left_col, right_col, dim))


def valid_points(points: DataFrame, dim: int | Column) -> DataFrame:
    """Filter to rows with exactly ``dim`` features, all finite."""
    return points.filter(is_valid_vector("features", dim))


def valid_samples(samples: DataFrame, dim: int | Column) -> DataFrame:
    """Filter to rows with valid features and a finite label."""
    return valid_points(samples, dim).filter(is_finite("label"))


def get_most_common_dimension(
    points: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's row count ``n`` and most common feature vector length ``dim``. Ties go to the largest."""
    dim_counts = points.groupBy(
        *group_cols, array_size("features").alias("dim")
    ).count()
    most_common_dim = F.max(when(isnotnull("dim"), struct("count", "dim")))["dim"]
    return dim_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("n"), most_common_dim.alias("dim")
    )


def explode_by_dimension(df: DataFrame, dim: int, **vector_cols: str) -> DataFrame:
    """Explode each row into one row per index ``dim``, with the given vector columns' elements at that index.

    ``coordinate="center"`` replaces ``center`` with the scalar column ``coordinate``. A null vector yields nulls.
    """
    exploded = df.withColumn("dim", explode(sequence(lit(0), lit(dim - 1))))
    elements = {
        name: get(vector_col, F.col("dim")) for name, vector_col in vector_cols.items()
    }
    return exploded.withColumns(elements).drop(
        *(set(vector_cols.values()) - set(vector_cols))
    )


@dataclass(frozen=True)
class Standardizer:
    """Scales each feature to mean 0 and population standard deviation 1. Constant features become 0."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, points: DataFrame, dim: int) -> Standardizer:
        aggs = [
            aggregate_elementwise(agg_fn, "features", dim)
            for agg_fn in (avg, deviation)
        ]
        means, stddevs = points.agg(*aggs).first()
        if None in means:
            raise InvalidInputError("there are no points to standardize")
        return cls(tuple(means), tuple(stddevs))

    def transform(self, points: DataFrame) -> DataFrame:
        means = lit(np.array(self.means))
        divisors = lit(np.array([value or np.inf for value in self.deviations]))

        def standardize_element(index: Column) -> Column:
            return (get("features", index) - get(means, index)) / get(divisors, index)

        dim = len(self.means)
        return points.withColumn(
            "features",
            when(array_size("features") == dim, build_vector(standardize_element, dim)),
        )


def deviation(value: Column | str) -> Column:
    """Return a population standard deviation aggregate that is exactly 0 when all values are equal."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))
