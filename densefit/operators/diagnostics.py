"""Multiple regression diagnostics: standard errors, collinearity and influential samples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, try_divide, when

from densefit.functions.columns import with_pushdown_barrier
from densefit.functions.factors import solve, normalize_columns
from densefit.functions.matrices import to_matrix
from densefit.functions.moments import EXACT_FIT_TOLERANCE
from densefit.operators.features import valid_samples
from densefit.operators.model_selection import argmin_with_tolerance
from densefit.operators.scoring import residuals
from densefit.operators.summaries import Summary, summarize

# A sample with leverage this close to 1 fully determines a coefficient, so its influence is undefined.
FULL_LEVERAGE = 1 - 1e-10


class Term(NamedTuple):
    term: str
    coefficient: float
    std_error: float | None
    t_value: float | None


class Collinearity(NamedTuple):
    dim: int
    partner_dim: int | None = None
    correlation: float | None = None
    inflation: float | None = None


def compute_coefficient_errors(summary: Summary) -> list[Term]:
    """Return coefficients, standard errors and t-values for ``intercept``, ``f0``, ``f1``, ... of a unique fit."""
    fit = summary.fit(fit_intercept=True).or_fail()
    names = ["intercept", *(f"f{index}" for index in range(summary.dim))]
    coefficients = [fit.model.intercept, *fit.model.weights]
    dof = summary.n - len(names)
    scales = np.linalg.norm(np.linalg.inv(summary.factor[:-1, :-1]), axis=1)
    std_errors = [
        float(scale * np.sqrt(fit.sse / dof)) if dof > 0 else None for scale in scales
    ]
    return [
        Term(
            name, coefficient, std_error, coefficient / std_error if std_error else None
        )
        for name, coefficient, std_error in zip(names, coefficients, std_errors)
    ]


def compute_collinearity(summary: Summary) -> list[Collinearity]:
    """Return each feature's most strongly correlated feature and its variance inflation factor (VIF).

    Both are None for a constant feature. The VIF is also None for a feature perfectly collinear with the others.
    """
    normalized, _ = normalize_columns(summary.centered[:, :-1])
    nonconstant_dims = np.flatnonzero(normalized.any(axis=0)).tolist()

    def describe_feature(dim: int) -> Collinearity:
        other_dims = [other for other in nonconstant_dims if other != dim]
        if dim not in nonconstant_dims:
            return Collinearity(dim)
        if not other_dims:
            return Collinearity(dim, inflation=1.0)
        correlations = np.clip(normalized[:, dim] @ normalized[:, other_dims], -1, 1)
        max_corr_index = argmin_with_tolerance(-np.abs(correlations), scale=1.0)
        unexplained_variance = float(
            solve(normalized[:, other_dims], normalized[:, dim]).sse
        )
        vif = (
            1 / unexplained_variance
            if unexplained_variance >= EXACT_FIT_TOLERANCE
            else None
        )
        return Collinearity(
            dim, other_dims[max_corr_index], float(correlations[max_corr_index]), vif
        )

    return [describe_feature(dim) for dim in range(summary.dim)]


def find_influential_samples(
    samples: DataFrame, dim: int, cutoff: float = 4.0
) -> DataFrame:
    """Return the valid samples whose Cook's distance, ``influence``, exceeds ``cutoff / n``.

    Also adds ``residual`` and ``leverage``. One pass fits the model with an intercept, and a second
    scores each sample against it.
    """
    summary = summarize(samples, dim)
    fit = summary.fit(fit_intercept=True).or_fail()
    inverse = np.linalg.inv(summary.relative[:-1, :-1])
    origin = summary.origin[1:-1]
    dof = summary.n - (dim + 1)
    variance = fit.sse / dof if dof > 0 else 0.0

    @arrow_udf("double")
    def compute_leverage(features: pa.Array) -> pa.Array:
        return pa.array(
            np.square(
                inverse[0] + (to_matrix(features, dim) - origin) @ inverse[1:]
            ).sum(axis=1)
        )

    leverage = col("leverage")
    influence = try_divide(
        col("residual") ** 2 * leverage, (dim + 1) * variance * (1 - leverage) ** 2
    )
    return (
        residuals(valid_samples(samples, dim), fit.model)
        .withColumn("leverage", with_pushdown_barrier(compute_leverage("features")))
        .withColumn("influence", when(leverage < FULL_LEVERAGE, influence))
        .filter(col("influence") > cutoff / summary.n)
    )
