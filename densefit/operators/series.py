"""Per-series linear regression of ``y`` on ``x``: predictions, outliers, rolling fits and diagnostics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lag,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
    zeroifnull,
)

from densefit.functions.matrices import group_rows
from densefit.functions.moments import EXACT_FIT_TOLERANCE, LinearFit, merge_moments
from densefit.functions.vectors import is_finite
from densefit.operators.partitioning import join_group_values
from densefit.operators.simple_ols import summarize_pairs
from densefit.operators.summaries import build_keyed_schema
from densefit.sources.workspace import materialize


def filter_valid_pairs(pairs: DataFrame) -> DataFrame:
    """Return the rows where both x and y are finite."""
    return pairs.filter(is_finite("x") & is_finite("y"))


def predict_from_lines(
    df: DataFrame, summaries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``predicted_y`` at each row's x, and ``se_prediction``, its standard error for a new observation.

    ``summaries`` is the output of ``summarize_pairs``. Rows with no matching summary are dropped.
    """
    fit, x = LinearFit(), col("x")
    joined = join_group_values(df, summaries.withColumn("n", fit.n), by)
    std_error = sqrt(fit.variance * (1 + fit.leverage(x)))
    return joined.select(
        *df.columns, fit.at(x).alias("predicted_y"), std_error.alias("se_prediction")
    )


def find_line_outliers(
    pairs: DataFrame, summaries: DataFrame, by: Sequence[str], limit: float = 3.0
) -> DataFrame:
    """Return the pairs more than ``limit`` residual standard deviations from their series' regression line.

    Adds ``fitted``, ``residual = fitted - y`` and ``score``, the residual in standard deviations. A series whose
    fit is undefined or exact has no outliers.
    """
    fit = LinearFit()
    inexact_fits = summaries.filter(fit.variance > 0).withColumns(
        {"n": fit.n, "_s": sqrt(fit.variance)}
    )
    return (
        join_group_values(filter_valid_pairs(pairs), inexact_fits, by)
        .withColumn("fitted", fit.at(col("x")))
        .withColumn("residual", col("fitted") - col("y"))
        .filter(F.abs("residual") > limit * col("_s"))
        .select(
            *pairs.columns,
            "fitted",
            "residual",
            (col("residual") / col("_s")).alias("score"),
        )
    )


def fit_rolling_lines(
    pairs: DataFrame, by: Sequence[str], date_col: str, days: int = 7
) -> DataFrame:
    """Fit a line over a trailing window of ``days`` days for each series and date that has a valid pair.

    Pairs are pre-aggregated to daily moments, so the window processes one row per day regardless of series size.
    """
    daily_moments = summarize_pairs(
        filter_valid_pairs(pairs).filter(col(date_col).isNotNull()), by=[*by, date_col]
    )
    trailing_window = (
        Window.partitionBy(*by).orderBy(unix_date(date_col)).rangeBetween(1 - days, 0)
    )
    null_moments = lit(None).cast(daily_moments.schema["moments"].dataType.toNullable())
    return (
        daily_moments.withColumn("_days", collect_list("moments").over(trailing_window))
        .withColumn("moments", aggregate("_days", null_moments, merge_moments))
        .select(*by, date_col, *LinearFit().columns("n", "slope", "intercept"))
    )


def compare_with_quadratic_fit(
    pairs: DataFrame, by: Sequence[str], min_pairs: int = 10
) -> DataFrame:
    """Return R-squared for each series' linear and quadratic fits, and the quadratic coefficient ``curvature``.

    Only includes series with at least ``min_pairs`` pairs, three distinct x values and two distinct y values.
    The curvature is the slope of the linear fit's residuals on x^2 after partialling out x (Frisch-Waugh theorem).
    """
    pairs = filter_valid_pairs(pairs).select(*by, "x", "y")
    fit = LinearFit()
    x = col("x")
    summaries = summarize_pairs(
        pairs, by=by, also=[F.max("x").alias("max_x")]
    ).withColumn("n", fit.n)
    summaries = summaries.filter((fit.n >= min_pairs) & (fit.sxx > 0) & (fit.syy > 0))
    residuals = join_group_values(pairs, summaries, by).select(
        *by,
        *fit.columns("sst", "r2"),
        fit.from_mean(x).alias("u"),
        (col("y") - fit.at(x)).alias("e"),
        ((x > col("moments.min_x")) & (x < col("max_x"))).alias("inner_x"),
    )

    u, e = col("u"), col("e")
    projection_slope = try_divide(regr_sxy(u * u, u), regr_sxx(u * u, u))
    stats = residuals.groupBy(*by).agg(
        count("*").alias("n"),
        F.max("sst").alias("sst"),
        F.max("r2").alias("r2_line"),
        bool_or("inner_x").alias("has_three_x"),
        (regr_syy(u * u, u) - projection_slope * regr_sxy(u * u, u)).alias("sqq"),
        (regr_sxy(e, u * u) - projection_slope * regr_sxy(e, u)).alias("sqe"),
    )
    curvature = when(col("r2_line") == 1, 0.0).otherwise(try_divide("sqe", "sqq"))
    r2_gain = coalesce(curvature * col("sqe") / col("sst"), lit(0.0))
    r2_parabola = least(col("r2_line") + greatest(r2_gain, lit(0.0)), lit(1.0))
    return stats.filter("has_three_x").select(
        *by,
        "n",
        curvature.alias("curvature"),
        "r2_line",
        r2_parabola.alias("r2_parabola"),
    )


def compute_residual_diagnostics(
    pairs: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute ``n`` and the Durbin-Watson and Breusch-Pagan statistics of each series' residuals.

    ``durbin_watson`` is far from 2 under autocorrelation, and ``breusch_pagan`` is large if the residual variance
    changes with x (heteroskedasticity). Both are null if the fit is undefined or exact.

    ``order_by`` must uniquely order the rows of a series. Scans the pairs twice.
    """
    pairs = filter_valid_pairs(pairs)
    fit = LinearFit()
    x = col("x")
    e = col("e")
    summaries = summarize_pairs(pairs, by=by).withColumn("n", fit.n)
    residual = when(
        fit.variance > 0, fit.slope * fit.from_mean(x) - (col("y") - fit.mean_y)
    )
    residuals = join_group_values(pairs, summaries, by).select(
        *by, *order_by, fit.from_mean(x).alias("u"), residual.alias("e")
    )
    residuals = materialize(residuals, "residuals")

    r2_terms = regr_sxy(e * e, "u") ** 2, regr_sxx(e * e, "u") * regr_syy(e * e, "u")
    breusch_pagan = count("*") * try_divide(*r2_terms)
    is_roundoff = (var_pop(e * e) < EXACT_FIT_TOLERANCE * avg(e * e) ** 2) | (
        breusch_pagan < EXACT_FIT_TOLERANCE
    )
    breusch_pagan = (
        when(is_roundoff, 0.0).otherwise(breusch_pagan).alias("breusch_pagan")
    )
    stats = residuals.groupBy(*by).agg(
        count("*").alias("n"), F.sum(e * e).alias("sse"), breusch_pagan
    )
    squared_diffs = _sum_squared_differences(
        residuals.filter(e.isNotNull()), by, order_by
    ).select(struct(*by).alias("_series"), "steps")
    return stats.join(squared_diffs, struct(*by) == col("_series"), "left").select(
        *by, "n", try_divide("steps", "sse").alias("durbin_watson"), "breusch_pagan"
    )


def _sum_squared_differences(
    residuals: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Sum the squared differences between consecutive ``e`` values in each series.

    Range partitioning splits a long series into segments that tasks aggregate independently. The window only
    has to add the differences across segment boundaries.
    """
    keys = [*by, *order_by]

    def aggregate_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, (_, bounds) = batch["e"].to_numpy(), group_rows(pa.table(batch), by)
            squared_diffs, starts = np.diff(values, prepend=0) ** 2, bounds[:-1]
            squared_diffs[starts] = 0
            stats = {
                "first": values[starts],
                "last": values[bounds[1:] - 1],
                "steps": np.add.reduceat(squared_diffs, starts),
            }
            yield pa.record_batch(
                {key: batch[key].take(starts) for key in keys} | stats
            )

    schema = build_keyed_schema(
        residuals, keys, "first double, last double, steps double"
    )
    segments = (
        residuals.select(*keys, "e")
        .orderBy(*keys)
        .mapInArrow(aggregate_segments, schema)
    )
    boundary_diff = zeroifnull(
        col("first") - lag("last").over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return (
        segments.withColumn("steps", col("steps") + boundary_diff**2)
        .groupBy(*by)
        .agg(F.sum("steps").alias("steps"))
    )
