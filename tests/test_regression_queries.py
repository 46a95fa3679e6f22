"""Tests that compare regression queries with NumPy references where no SQL equivalent exists."""

import numpy as np
import pytest

from densefit.plans.regression import descent, fits, selection, series, streams
from tests import brute_force as brute
from tests.support import assert_rows


def get_coefficients(row) -> np.ndarray:
    return np.array([row.intercept, *(row[f"w{dim}"] for dim in range(10))])


def test_quadratic_fit_by_series(spark, data):
    pairs_sql = "SELECT DISTINCT * FROM xy_pairs WHERE isfinite(x) AND isfinite(y)"
    expected = []
    for series_id, pairs in data.rows(
        f"SELECT series_id, list([x, y]) FROM ({pairs_sql}) GROUP BY series_id"
    ):
        x, y = np.array(pairs).T
        if len(x) >= 10 and len(set(x)) >= 3 and len(set(y)) >= 2:
            powers = np.vander((x - np.median(x)) / np.ptp(x), 3, increasing=True)
            linear_r2 = brute.r2(powers[:, :2], y)
            quadratic_r2 = brute.r2(powers, y)
            curvature = (
                0.0
                if 1 - linear_r2 < 1e-9
                else brute.fit_least_squares(powers, y)[2] / np.ptp(x) ** 2
            )
            expected.append((series_id, len(x), curvature, linear_r2, quadratic_r2))
    result = series.quadratic_fit_by_series(spark, data.path).collect()
    assert_rows(result, expected, rel=1e-7)
    assert_rows(
        [row[:3] for row in result], [row[:3] for row in expected], rel=1e-7, absolute=0
    )


def test_least_squares_with_errors(spark, data):
    _, x, y = data.samples()
    design = brute.add_intercept_column(x)
    coefs = brute.fit_least_squares(design, y)
    std_errors = np.sqrt(
        brute.sse(design, y) / (len(y) - 11) * np.diag(np.linalg.inv(design.T @ design))
    )
    terms = zip(
        ["intercept", *(f"f{dim}" for dim in range(10))],
        coefs,
        std_errors,
        coefs / std_errors,
    )
    expected = [(*term, len(y), brute.r2(design, y)) for term in terms]
    assert_rows(fits.least_squares_with_errors(spark, data.path), expected)


def test_least_squares_by_dataset(spark, data):
    samples, x, y = data.samples()
    expected = []
    for dataset_id, indices in samples.groupby("dataset_id").indices.items():
        if brute.is_full_rank(x[indices]):
            fit = (
                "ok",
                *brute.fit_least_squares(x[indices], y[indices]),
                brute.r2(x[indices], y[indices]),
            )
        else:
            fit = ("too_few" if len(indices) < 10 else "dependent", *[None] * 11)
        expected.append((dataset_id, len(indices), *fit))
    assert_rows(fits.least_squares_by_dataset(spark, data.path), expected)


def test_refresh_model_store(spark, data):
    samples, x, y = data.samples()
    is_old = (samples.arrived_at < "2025-02-01").to_numpy()
    expected = []
    for dataset_id, indices in samples.groupby("dataset_id").indices.items():
        if brute.is_full_rank(x[indices]):
            refitted = (
                brute.is_full_rank(x[indices[is_old[indices]]])
                and not is_old[indices].all()
            )
            expected.append(
                (
                    dataset_id,
                    2 if refitted else 1,
                    len(indices),
                    *brute.fit_least_squares(x[indices], y[indices]),
                )
            )
    assert_rows(fits.refresh_model_store(spark, data.path), expected)


def test_sampled_least_squares(spark, data):
    _, x, y = data.samples()
    (row,), n = fits.sampled_least_squares(spark, data.path).collect(), len(y)
    fraction = min(1, max(0.1, 3000 / n))
    assert row.n == n
    assert abs(row.n_drawn - n * fraction) <= 5 * np.sqrt(n * fraction * (1 - fraction))
    assert row.mse == pytest.approx(
        brute.mse(brute.add_intercept_column(x), y, get_coefficients(row)), rel=1e-9
    )
    assert row.mse <= 1.03 * brute.mse(brute.add_intercept_column(x), y)


def test_robust_regression(spark, data):
    _, x, y = data.samples()
    (row,) = fits.robust_regression(spark, data.path).collect()
    assert row.n == len(y)
    assert row.mean_loss == pytest.approx(
        brute.huber_loss(brute.add_intercept_column(x), y, get_coefficients(row)),
        rel=1e-10,
    )
    assert row.mean_loss <= (1 + 1e-8) * brute.min_huber_loss(
        brute.add_intercept_column(x), y
    )


def test_feature_collinearity(spark, data):
    _, x, _ = data.samples()
    correlations = np.corrcoef(x.T) - np.eye(10)
    most_correlated = np.abs(correlations).argmax(axis=1)
    r2_scores = [
        brute.r2(brute.add_intercept_column(np.delete(x, dim, axis=1)), x[:, dim])
        for dim in range(10)
    ]
    expected = [
        (
            d,
            most_correlated[d],
            correlations[d, most_correlated[d]],
            1 / (1 - r2_scores[d]),
        )
        for d in range(10)
    ]
    assert_rows(selection.feature_collinearity(spark, data.path), expected)


def test_forward_feature_selection(spark, data):
    _, x, y = data.samples()
    selected, expected, n = [], [], len(y)
    for step in range(1, 11):
        sse, dim = min(
            (brute.sse(brute.add_intercept_column(x[:, [*selected, d]]), y), d)
            for d in range(10)
            if d not in selected
        )
        selected.append(dim)
        r2 = 1 - sse / (n * y.var())
        expected.append((step, dim, sse, r2, 1 - (1 - r2) * (n - 1) / (n - step - 1)))
    assert_rows(selection.forward_feature_selection(spark, data.path), expected)


def test_influential_samples(spark, data):
    samples, x, y = data.samples()
    design, n = brute.add_intercept_column(x), len(y)
    residual = design @ brute.fit_least_squares(design, y) - y
    leverage = ((design @ np.linalg.inv(design.T @ design)) * design).sum(axis=1)
    cooks_distance = (
        residual**2
        * leverage
        / (11 * (residual**2).sum() / (n - 11) * (1 - leverage) ** 2)
    )
    diagnostics = zip(
        samples.sample_id, samples.dataset_id, residual, leverage, cooks_distance
    )
    assert_rows(
        selection.influential_samples(spark, data.path),
        [row for row in diagnostics if row[-1] > 4 / n],
    )


def test_cross_validate_least_squares(spark, data):
    samples, x, y = data.samples()
    expected = []
    for fold in range(5):
        test = (samples.sample_id % 5 == fold).to_numpy()
        for has_intercept, design in (
            (False, x),
            (True, brute.add_intercept_column(x)),
        ):
            coefs = brute.fit_least_squares(design[~test], y[~test])
            errors = [brute.mse(design[mask], y[mask], coefs) for mask in (~test, test)]
            expected.append((fold, has_intercept, (~test).sum(), test.sum(), *errors))
    assert_rows(selection.cross_validate_least_squares(spark, data.path), expected)


def test_weekly_backtest(spark, data):
    samples, x, y = data.samples()
    design = brute.add_intercept_column(x)
    weeks = brute.get_week_starts(samples.arrived_at)
    expected = []
    for week in set(weeks):
        train = weeks < week
        test = weeks == week
        errors = (None, None)
        if brute.is_full_rank(design[train]):
            residual = (
                design[test] @ brute.fit_least_squares(design[train], y[train])
                - y[test]
            )
            errors = ((residual**2).mean(), residual.mean())
        expected.append((week, train.sum(), test.sum(), *errors))
    assert_rows(selection.weekly_backtest(spark, data.path), expected)


def test_ridge_path(spark, data):
    samples, x, y = data.samples()
    design = brute.add_intercept_column(x)
    train = (samples.sample_id % 5 != 0).to_numpy()
    path_rows = []
    for exponent in range(-4, 2):
        penalty = train.sum() * 10.0**exponent * np.diag([0] + [1] * 10)
        coefs = np.linalg.solve(
            design[train].T @ design[train] + penalty, design[train].T @ y[train]
        )
        path_rows.append(
            (
                exponent,
                *coefs[1:],
                coefs[0],
                *(brute.mse(design[mask], y[mask], coefs) for mask in (train, ~train)),
            )
        )
    best = min(path_rows, key=lambda row: row[-1])
    assert_rows(
        selection.ridge_path(spark, data.path),
        [(*row, row is best) for row in path_rows],
    )


def test_gradient_descent_resume_job(spark, data):
    _, x, y = data.samples()
    weights, iterations = brute.gradient_descent(x, y, 0.1)
    expected = [
        (dim, weights[dim], iterations, len(y), brute.mse(x, y, weights))
        for dim in range(10)
    ]
    assert_rows(descent.gradient_descent_resume_job(spark, data.path), expected)


def test_gradient_step_search(spark, data):
    _, x, y = data.samples()
    runs = {
        exponent: brute.gradient_descent(x, y, 10.0**exponent)
        for exponent in (-8, -4, -3, -2, -1, 0)
    }
    errors = {
        exponent: brute.mse(x, y, weights) for exponent, (weights, _) in runs.items()
    }
    expected = [
        (e, runs[e][1], errors[e], e == min(errors, key=errors.get)) for e in runs
    ]
    assert_rows(descent.gradient_step_search(spark, data.path), expected)


def test_minibatch_gradient_descent(spark, data):
    samples, x, y = data.samples()
    design = brute.add_intercept_column(x)
    train = (samples.sample_id % 5 != 0).to_numpy()
    (row,) = descent.minibatch_gradient_descent(spark, data.path).collect()
    assert (row.n_train, row.n_test) == (train.sum(), (~train).sum())
    assert row.train_mse == pytest.approx(
        brute.mse(design[train], y[train], get_coefficients(row)), rel=1e-9
    )
    assert row.test_mse == pytest.approx(
        brute.mse(design[~train], y[~train], get_coefficients(row)), rel=1e-9
    )
    assert row.train_mse <= 1.01 * brute.mse(design[train], y[train])


def test_stream_online_gradient_descent(spark, data):
    samples, x, y = data.samples()
    expected = brute.online_gradient_descent(
        x, y, brute.get_week_starts(samples.arrived_at)
    )
    assert_rows(streams.stream_online_gradient_descent(spark, data.path), expected)


def test_fixed_effects_regression(spark, data):
    samples, x, y = data.samples()
    dataset_ids, group_indices, counts = np.unique(
        samples.dataset_id, return_inverse=True, return_counts=True
    )
    values = np.column_stack([x, y])
    means = np.array(
        [
            values[group_indices == group].mean(axis=0)
            for group in range(len(dataset_ids))
        ]
    )
    within_x, within_y = np.hsplit(values - means[group_indices], [10])
    weights = brute.fit_least_squares(within_x, within_y[:, 0])
    r2 = 1 - brute.sse(within_x, within_y) / np.sum(within_y**2)
    expected = [
        (*row, *weights, r2)
        for row in zip(dataset_ids, counts, means[:, -1] - means[:, :-1] @ weights)
    ]
    assert_rows(fits.fixed_effects_regression(spark, data.path), expected)


def test_categorical_regression_job(spark, data):
    orders = (
        data.sql(
            """SELECT o_totalprice AS price, o_orderpriority AS priority, c_mktsegment AS segment, n_name AS nation,
            (SELECT coalesce(sum(l_quantity), 0) FROM lineitem WHERE l_orderkey = o_orderkey AND isfinite(l_quantity)) q
        FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
        WHERE isfinite(o_totalprice)"""
        )
        .df()
        .dropna()
    )
    columns, baselines = {
        ("intercept", ""): np.ones(len(orders)),
        ("quantity", ""): orders.q,
    }, []
    counts = dict.fromkeys(columns, len(orders))
    for name in ("priority", "segment", "nation"):
        (baseline, n), *other_levels = sorted(
            orders[name].value_counts().items(), key=lambda kv: (-kv[1], kv[0].encode())
        )
        baselines.append((name, baseline, 0, n))
        columns |= {(name, level): orders[name] == level for level, _ in other_levels}
        counts |= {(name, level): n for level, n in other_levels}
    x = np.column_stack(list(columns.values())).astype(float)
    y = orders.price.to_numpy()
    terms = [
        *baselines,
        *(
            (*key, coef, counts[key])
            for key, coef in zip(columns, brute.fit_least_squares(x, y))
        ),
    ]
    r2 = brute.r2(x, y)
    assert_rows(
        fits.categorical_regression_job(spark, data.path),
        [(*term, r2) for term in terms],
        rel=1e-7,
    )
