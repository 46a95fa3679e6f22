import math
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.sql.functions import col, rand

import densefit
from densefit.operators.series import (
    compare_with_quadratic_fit,
    find_line_outliers,
    predict_from_lines,
    compute_residual_diagnostics,
    fit_rolling_lines,
)
from densefit.operators.simple_ols import compute_line_statistics, summarize_pairs
from tests.support import assert_rows

PAIRS = [(1, 2), (2, 4), (3, 5), (4, 4), (5, 5)]
INVALID_PAIRS = [(None, 9), (9, None), (math.nan, 1), (1, math.inf)]


def create_series_df(spark, series: dict):
    rows = [
        (name, *(v if v is None else float(v) for v in pair))
        for name, pairs in series.items()
        for pair in pairs
    ]
    return spark.createDataFrame(rows, "name string, x double, y double").repartition(5)


def test_ols_statistics_match_known_values(spark):
    pairs = create_series_df(spark, {"all": PAIRS + INVALID_PAIRS})
    assert_rows(densefit.sums_and_means(pairs), [(5, 15, 55, 20, 3, 4)])
    assert_rows(densefit.centered_moments(pairs), [(5, 10, 6, 6)])
    assert_rows(densefit.fit_simple_ols(pairs), [(5, 0.6, 2.2, [0.6])])
    assert_rows(densefit.simple_ols_anova(pairs), [(5, 6, 2.4, 3.6, 0.6)])
    assert_rows(
        densefit.simple_ols_std_errors(pairs), [(5, 3, 0.8, 0.2828427125, 0.938083152)]
    )


def test_undefined_statistics_are_null_and_zeros_are_exact(spark):
    series = {
        "constant x": [(0.1, y) for y in (1, 2, 3)],
        "constant y": [(x / 7, 0.1) for x in range(50)],
        "exact line": [(x, 2 * x + 1) for x in range(4)],
        "two": [(0, 0), (2, 4)],
        "one": [(1, 1)],
        None: INVALID_PAIRS,
    }
    result = compute_line_statistics(
        create_series_df(spark, series),
        ["slope", "r2", "se_slope", "sse", "sst"],
        by=["name"],
    )
    expected = [
        ("constant x", 3, None, None, None, None, 2),
        ("constant y", 50, 0, None, 0, 0, 0),
        ("exact line", 4, 2, 1, 0, 0, 20),
        ("two", 2, 2, 1, None, 0, 8),
        ("one", 1, None, None, None, None, 0),
        (None, 0, None, None, None, None, None),
    ]
    assert_rows(result, expected, absolute=0)


def test_large_x_offset_preserves_precision(spark):
    rng = np.random.default_rng(0)
    series = {}
    expected = []
    for offset in (0.0, 1.7e9, -1.7e9, 2.0**31, 2.0**31 + 2.0**16):
        deltas = rng.uniform(-1, 1, 40)
        series[str(offset)] = pairs = list(
            zip(offset + deltas, 3 * deltas + rng.normal(0, 0.1, 40))
        )
        x, y = np.array([[Fraction(value) for value in pair] for pair in pairs]).T
        dx, dy = x - x.sum() / 40, y - y.sum() / 40
        expected.append(
            (str(offset), 40, float(dx @ dx), float(dy @ dy), float(dx @ dy))
        )
    assert_rows(
        densefit.centered_moments(create_series_df(spark, series), by=["name"]),
        expected,
        rel=1e-10,
    )


def test_no_pairs_are_dropped_at_x_shift_threshold(spark):
    boundaries = [sign * 2.0**power for sign in (-1, 1) for power in (15, 16, 17)]
    endpoints = sorted(
        boundary + delta for boundary in [0.0, *boundaries] for delta in (-1, 0, 1)
    )
    series = {}
    expected = []
    for low, high in combinations(endpoints, 2):
        x = np.linspace(low, high, 9)
        y = np.arange(9.0) ** 2
        series[f"{low} to {high}"] = list(zip(x, y))
        dx, dy = x - x.mean(), y - y.mean()
        expected.append((f"{low} to {high}", 9, x.mean(), dx @ dx, dx @ dy))
    result = compute_line_statistics(
        create_series_df(spark, series), ["mean_x", "sxx", "sxy"], by=["name"]
    )
    assert_rows(result, expected, rel=1e-10)


def test_small_x_omits_shifted_sums_from_shuffle(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})

    def measure_shuffle_bytes(offset: float) -> int:
        columns = {"g": col("id") % 1000, "x": rand(1) * 100 + offset, "y": rand(2)}
        fits = densefit.fit_simple_ols(
            spark.range(0, 10_000, 1, 2).withColumns(columns), by=["g"]
        )
        fits.collect()
        node = fits._jdf.queryExecution().executedPlan()
        while node.nodeName() != "Exchange":
            node = node.children().head()
        return node.longMetric("shuffleBytesWritten").value()

    assert measure_shuffle_bytes(0.0) < 0.75 * measure_shuffle_bytes(1.7e9)


def test_rolling_regression_window_spans_seven_calendar_days(spark):
    start_date = date(2025, 1, 1)
    observations = [
        (0, 0.0, 0.0),
        (6, 1.0, 1.0),
        (7, 2.0, 3.0),
        (20, 3.0, 9.0),
        (21, 3.0, 8.0),
        (22, 4.0, None),
    ]
    rows = [
        ("a", start_date + timedelta(days), 1.7e9 + x, y) for days, x, y in observations
    ] + [("a", None, 1.0, 1.0)]
    fits = fit_rolling_lines(
        spark.createDataFrame(rows, "name string, day date, x double, y double"),
        ["name"],
        "day",
    )
    expected = [(0, 1, None), (6, 2, 1), (7, 2, 2), (20, 1, None), (21, 2, None)]
    assert_rows(
        [((row.day - start_date).days, row.n, row.slope) for row in fits.collect()],
        expected,
    )


def test_quadratic_fit_requires_three_distinct_x_and_is_shift_invariant(spark):
    series = {
        "curved": [(1.7e9 + x, 2 * x * x) for x in range(-5, 6)],
        None: [(x, 0.1 * x) for x in range(10)],
        "two x": [(x % 2, x) for x in range(10)],
        "flat": [(x, 1) for x in range(10)],
        "short": [(x, x * x) for x in range(9)] + INVALID_PAIRS,
    }
    result = compare_with_quadratic_fit(create_series_df(spark, series), ["name"])
    assert_rows(result, [("curved", 11, 2, 0, 1), (None, 10, 0, 1, 1)])


def test_outliers_and_predictions_are_computed_per_series(spark):
    spiked = [(x, 100 if x == 0 else 0) for x in range(-10, 11)]
    pairs = create_series_df(
        spark,
        {"spiked": spiked, "exact": [(x, x / 3) for x in range(30)], "few": PAIRS[:2]},
    )
    summaries = summarize_pairs(pairs, by=["name"])
    assert_rows(
        find_line_outliers(pairs, summaries, ["name"]).select("name", "residual"),
        [("spiked", 100 / 21 - 100)],
    )
    unlabeled_df = create_series_df(spark, {"exact": [(60, None)], "few": [(3, None)]})
    expected = [("exact", 60, None, 20, 0), ("few", 3, None, 6, None)]
    assert_rows(predict_from_lines(unlabeled_df, summaries, ["name"]), expected)


def test_residual_diagnostics_preserve_order_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [
        (None, time, 1.7e9 + time, time + error)
        for time, error in enumerate([1.0, -1.0, -1.0, 1.0])
    ]
    rows += [(1, time, float(time), 2.0 * time) for time in range(5)] + [
        (2, 0, 1.0, 1.0)
    ]
    pairs = spark.createDataFrame(rows[::-1], "g long, time long, x double, y double")
    assert_rows(
        compute_residual_diagnostics(pairs, ["g"], ["time"]),
        [(None, 4, 2, 0), (1, 5, None, None), (2, 1, None, None)],
    )
