"""Simple linear regression queries, with one fit per series or language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, octet_length, replace, when

from densefit.functions.dates import day_of
from densefit.functions.moments import LinearFit
from densefit.functions.vectors import is_finite
from densefit.jobs.stores import merge_series_moments
from densefit.operators.series import (
    compare_with_quadratic_fit,
    find_line_outliers,
    predict_from_lines,
    compute_residual_diagnostics,
    fit_rolling_lines,
    filter_valid_pairs,
)
from densefit.operators.simple_ols import (
    LINE_REPORT_COLUMNS,
    describe_pairs,
    compute_line_statistics,
    summarize_pairs,
)
from densefit.plans import inputs
from densefit.sources.keyed_table import KeyedTable
from densefit.sources.tables import read_table
from densefit.sources.workspace import materialize, new_scratch_path

SERIES = ["series_id"]


def chars_per_word_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress document character count on word count for each language, with standard errors."""
    documents = read_table(spark, data_dir, "documents").filter(
        isnotnull("text") & isnotnull("n_chars")
    )
    n_spaces = octet_length("text") - octet_length(replace("text", lit(" ")))
    doc_lengths = documents.select(
        "lang", (n_spaces + 1).alias("x"), col("n_chars").alias("y")
    )
    return compute_line_statistics(
        doc_lengths,
        ["slope", "intercept", "r2", "se_slope", "se_intercept"],
        by=["lang"],
    )


def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sums, means and centered second moments of each series."""
    return describe_pairs(filter_valid_pairs(inputs.pairs(spark, data_dir)), by=SERIES)


def series_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS for each series and report its sums of squares, R-squared and standard errors."""
    return compute_line_statistics(
        filter_valid_pairs(inputs.pairs(spark, data_dir)),
        LINE_REPORT_COLUMNS,
        by=SERIES,
    )


def predict_missing_y(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing response from its series' regression line, with the standard error of the prediction."""
    summaries = summarize_pairs(
        inputs.pairs(spark, data_dir).filter(is_finite("x")), by=SERIES
    )
    missing_y = read_table(spark, data_dir, "xy_pairs").filter(
        is_finite("x") & ~is_finite("y")
    )
    return predict_from_lines(
        missing_y.select("pair_id", "series_id", "x").distinct(), summaries, SERIES
    ).drop("x")


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations more than three residual standard deviations from their series' regression line."""
    summaries = summarize_pairs(
        filter_valid_pairs(inputs.pairs(spark, data_dir)), by=SERIES
    )
    # Deduplicating the few outliers is cheaper than deduplicating all pairs a second time.
    raw_pairs = read_table(spark, data_dir, "xy_pairs").select(
        "pair_id", "series_id", "x", "y"
    )
    return find_line_outliers(raw_pairs, summaries, SERIES).drop("x", "y").distinct()


def rolling_series_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each series over a trailing seven-day window, for every day on which it has measurements."""
    pairs = inputs.pairs(spark, data_dir, "measured_at").withColumn(
        "measured_on", day_of("measured_at")
    )
    return fit_rolling_lines(pairs, SERIES, "measured_on", days=7)


def quadratic_fit_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear and quadratic fits for each series to detect nonlinearity."""
    return compare_with_quadratic_fit(
        materialize(filter_valid_pairs(inputs.pairs(spark, data_dir)), "pairs"), SERIES
    )


def series_residual_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series' residuals for autocorrelation and heteroscedasticity, which bias its standard errors."""
    pairs = filter_valid_pairs(inputs.pairs(spark, data_dir, "measured_at")).filter(
        isnotnull("measured_at")
    )
    return compute_residual_diagnostics(
        materialize(pairs, "pairs"), SERIES, ["measured_at", "pair_id"]
    )


def merge_series_fits(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit each series incrementally by merging the second load into the stored summaries of the first."""
    pairs = inputs.pairs(spark, data_dir, "arrived_at")
    output_dir = output_path or new_scratch_path(spark, "merge_series_fits")
    store = KeyedTable(spark, output_dir, SERIES)
    merge_series_moments(store, pairs.filter(~inputs.in_second_load()), "first")
    merge_series_moments(store, pairs.filter(inputs.in_second_load()), "second")
    n, *fit_cols = LinearFit().columns("n", "slope", "intercept", "r2")
    n_new = when(col("last_load") == "second", col("n_added")).otherwise(0)
    return store.read().select(*SERIES, n, n_new.alias("n_new"), *fit_cols)
