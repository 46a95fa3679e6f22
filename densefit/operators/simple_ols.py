"""Simple linear regression (OLS with one predictor) per group. Each operator is a single aggregation.

Pairs with a non-finite x or y are ignored. Undefined statistics are null: all fit statistics when x is
constant, R-squared when y is constant, and the standard errors when there are fewer than three pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from densefit.functions.columns import as_column
from densefit.functions.moments import LinearFit, pair_moments
from densefit.functions.vectors import is_finite

LINE_REPORT_COLUMNS = (
    "slope",
    "intercept",
    "r2",
    "se_slope",
    "se_intercept",
    "sst",
    "sse",
    "ssr",
)


def summarize_pairs(
    pairs: DataFrame,
    x: Column | str = "x",
    y: Column | str = "y",
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with its ``moments`` and any additional aggregates in ``also``."""
    is_valid = is_finite(x) & is_finite(y)
    masked = pairs.withColumns(
        {"_x": when(is_valid, as_column(x)), "_y": when(is_valid, as_column(y))}
    )
    return masked.groupBy(*by).agg(pair_moments("_x", "_y").alias("moments"), *also)


def compute_line_statistics(
    pairs: DataFrame,
    stat_names: Sequence[str],
    x: Column | str = "x",
    y: Column | str = "y",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n`` and the requested attributes of :class:`~densefit.functions.moments.LinearFit` per group."""
    return summarize_pairs(pairs, x, y, by).select(
        *by, *LinearFit().columns("n", *stat_names)
    )


def describe_pairs(pairs: DataFrame, x="x", y="y", by: Sequence[str] = ()) -> DataFrame:
    """Return the columns of both :func:`sums_and_means` and :func:`centered_moments`."""
    x_col = col("_x").cast("double")
    y_col = col("_y").cast("double")
    sums = [
        F.sum(x_col).alias("sum_x"),
        F.sum(x_col * x_col).alias("sum_xx"),
        F.sum(y_col).alias("sum_y"),
    ]
    n, *moments = LinearFit().columns("n", "mean_x", "mean_y", "sxx", "syy", "sxy")
    return summarize_pairs(pairs, x, y, by, sums).select(
        *by, n, "sum_x", "sum_xx", "sum_y", *moments
    )


def sums_and_means(pairs: DataFrame, x="x", y="y", by: Sequence[str] = ()) -> DataFrame:
    """Return the count, the sums of x, x^2 and y, and the means of x and y."""
    return describe_pairs(pairs, x, y, by).drop("sxx", "syy", "sxy")


def centered_moments(
    pairs: DataFrame, x="x", y="y", by: Sequence[str] = ()
) -> DataFrame:
    """Return the mean-centered sums of squares (``sxx``, ``syy``) and cross products (``sxy``)."""
    return compute_line_statistics(pairs, ["sxx", "syy", "sxy"], x, y, by)


def fit_simple_ols(pairs: DataFrame, x="x", y="y", by: Sequence[str] = ()) -> DataFrame:
    """Fit the slope and intercept. ``weights`` repeats the slope so each row can be loaded as a ``LinearModel``."""
    return compute_line_statistics(pairs, ["slope", "intercept", "weights"], x, y, by)


def simple_ols_anova(
    pairs: DataFrame, x="x", y="y", by: Sequence[str] = ()
) -> DataFrame:
    """Return the total, residual and explained sums of squares, and R-squared."""
    return compute_line_statistics(pairs, ["sst", "sse", "ssr", "r2"], x, y, by)


def simple_ols_std_errors(
    pairs: DataFrame, x="x", y="y", by: Sequence[str] = ()
) -> DataFrame:
    """Return the degrees of freedom, residual variance, and standard errors of the slope and intercept."""
    return compute_line_statistics(
        pairs, ["dof", "variance", "se_slope", "se_intercept"], x, y, by
    )
