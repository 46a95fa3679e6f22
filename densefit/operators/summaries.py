"""Sufficient statistics for least squares, computed in a single pass over any number of samples.

Each task reduces its samples to one small triangular QR factor per group, so only factors are shuffled. Fits,
scores, standard errors and cross-validation results are derived from the factors without rescanning the
samples. Unlike Gram matrices, the factors stay accurate when features are nearly collinear.

Only samples with a finite ``label`` and exactly ``dim`` finite ``features`` are included.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_size, col, concat, lit
from pyspark.sql.types import StructType

from densefit.errors import NoUniqueFitError
from densefit.frames import collect_bounded
from densefit.functions.factors import (
    RANK_TOLERANCE,
    centered_sum_of_squares,
    fit_factors,
    get_origins,
    reduce_stacks,
    translate_rows,
    triangular_factors,
    normalize_columns,
)
from densefit.models import LinearModel
from densefit.operators.features import valid_samples
from densefit.operators.partitioning import lane


@dataclass(frozen=True)
class LeastSquaresFit:
    """A model minimizing the sum of squared residuals, ``sse``. ``sst`` is centered even without an intercept."""

    model: LinearModel
    n: int
    sse: float
    sst: float
    unique: bool

    @property
    def mse(self) -> float | None:
        return self.sse / self.n if self.n else None

    @property
    def r2(self) -> float | None:
        return 1 - self.sse / self.sst if self.sst else None

    def or_fail(self) -> LeastSquaresFit:
        if not self.unique:
            raise NoUniqueFitError(
                f"no unique fit: the {self.model.dim} features are linearly dependent over {self.n} samples"
            )
        return self


@dataclass(frozen=True, eq=False)
class Summary:
    """Sufficient statistics for ``n`` samples. Adding two summaries merges them.

    ``relative`` is the R factor of ``[1, features, label] - origin``.
    """

    n: int
    relative: np.ndarray
    origin: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Summary:
        return cls(0, np.zeros((dim + 2, dim + 2)), np.zeros(dim + 2))

    def __add__(self, other: Summary) -> Summary:
        origin = self.origin if self.n else other.origin
        stacked = np.vstack([self.relative, other.relative_to(origin)])
        return Summary(self.n + other.n, np.linalg.qr(stacked, mode="r"), origin)

    def relative_to(self, origin: np.ndarray) -> np.ndarray:
        """Return the R factor of the samples relative to the given origin."""
        return translate_rows(self.relative, self.origin - origin)

    @property
    def factor(self) -> np.ndarray:
        """The R factor of the unshifted samples."""
        return translate_rows(self.relative, self.origin)

    @property
    def dim(self) -> int:
        return len(self.origin) - 2

    @property
    def means(self) -> np.ndarray:
        """The feature means followed by the label mean."""
        return self.origin[1:] + self.relative[0, 1:] / self.relative[0, 0]

    @property
    def centered(self) -> np.ndarray:
        """The R factor of the mean-centered ``[features, label]``. Constant columns are exactly 0."""
        return self.relative[1:, 1:]

    @property
    def sst(self) -> float:
        return float(centered_sum_of_squares(self.relative[:, -1]))

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps the columns ``[1, features] - origin`` to an orthonormal basis of their span."""
        normalized, norms = normalize_columns(self.relative[:, :-1])
        _, singular_values, vt = np.linalg.svd(normalized, full_matrices=False)
        rank_mask = singular_values > RANK_TOLERANCE
        return vt[rank_mask].T / singular_values[rank_mask] / norms[:, None]

    def model_of(self, coefficients: np.ndarray) -> LinearModel:
        """Build a model from an intercept and weights expressed relative to the origin."""
        return LinearModel.of(
            coefficients[1:],
            coefficients[0] + self.origin[-1] - coefficients @ self.origin[:-1],
        )

    def fit(self, fit_intercept: bool) -> LeastSquaresFit:
        (intercept, *weights), sse, is_unique = fit_factors(
            self.relative, self.origin, fit_intercept
        )
        return LeastSquaresFit(
            LinearModel.of(weights, intercept),
            self.n,
            float(sse),
            self.sst,
            bool(is_unique),
        )

    def mse(self, model: LinearModel) -> float | None:
        """Return the model's mean squared error, or None if there are no samples."""
        return (
            float(np.square(self._residuals(model)).sum() / self.n) if self.n else None
        )

    def mean_residual(self, model: LinearModel) -> float | None:
        """Return the mean of ``prediction - label``, or None if there are no samples."""
        return float(self._residuals(model)[0] / self.factor[0, 0]) if self.n else None

    def _residuals(self, model: LinearModel) -> np.ndarray:
        coefficients = np.array([model.intercept, *model.weights, -1.0])
        coefficients[0] += coefficients @ self.origin
        return self.relative @ coefficients


def summarize(samples: DataFrame, dim: int) -> Summary:
    """Compute a single summary over all samples."""
    return _collect_summaries(samples, dim, []).get((), Summary.empty(dim))


def summarize_by(samples: DataFrame, dim: int, key: str) -> dict[object, Summary]:
    """Compute one summary per value of a low-cardinality ``key``, such as fold or week."""
    return {
        value: summary
        for (value,), summary in _collect_summaries(samples, dim, [key]).items()
    }


def build_summary_table(
    samples: DataFrame, dim: int | None, by: Sequence[str]
) -> DataFrame:
    """Return one row of ``n``, ``origin`` and ``factor`` per group, for any number of groups.

    Use ``triangular_factors`` to unpack ``factor``. If ``dim`` is None, samples may have any number of features,
    and the feature count becomes an additional grouping key named ``dim``.
    """
    if dim is None:
        samples = samples.withColumn("dim", array_size("features"))
        by = ["dim", *by]
    partials = _tree_aggregate_summaries(samples, dim, by)
    return _reduce(
        (
            partials.repartition(*by).sortWithinPartitions(*by)
            if by
            else partials.repartition(1)
        ),
        dim,
        by,
    )


def build_keyed_schema(df: DataFrame, by: Sequence[str], values_ddl: str) -> StructType:
    """Build a schema from the key columns of ``df`` followed by the fields in ``values_ddl``."""
    return StructType(
        [df.schema[key] for key in by] + StructType.fromDDL(values_ddl).fields
    )


def _tree_aggregate_summaries(
    samples: DataFrame, dim: int | None, by: Sequence[str]
) -> DataFrame:
    augmented_row = concat(
        array(lit(1.0)), col("features").cast("array<double>"), array("label")
    )
    valid = valid_samples(samples, col("dim") if dim is None else dim)
    row_blocks = valid.select(
        *by, lit(1).cast("long").alias("n"), augmented_row.alias("factor")
    )
    partials = (
        _reduce(row_blocks, dim, by)
        .withColumn("_lane", lane())
        .repartition(*by, "_lane")
        .drop("_lane")
    )
    return _reduce(partials.sortWithinPartitions(*by) if by else partials, dim, by)


def _reduce(row_blocks: DataFrame, dim: int | None, by: Sequence[str]) -> DataFrame:
    schema = build_keyed_schema(
        row_blocks, by, "n long, factor array<double>, origin array<double>"
    )
    return row_blocks.mapInArrow(
        partial(reduce_stacks, keys=list(by), width=None if dim is None else dim + 2),
        schema,
    )


def _collect_summaries(
    samples: DataFrame, dim: int, by: Sequence[str]
) -> dict[tuple, Summary]:
    table = collect_bounded(
        build_summary_table(samples, dim, by), (dim + 2) ** 2, "regression summaries"
    )
    factors = triangular_factors(table["factor"].combine_chunks(), dim + 2)
    origins = get_origins(table, dim + 2)
    rows = table.select([*by, "n"]).to_pylist()
    return {
        tuple(map(row.get, by)): Summary(row["n"], *arrays)
        for row, *arrays in zip(rows, factors, origins)
    }
