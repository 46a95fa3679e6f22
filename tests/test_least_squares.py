import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

import densefit
from densefit import LinearModel, frames
from densefit.operators import partitioning
from densefit.operators.diagnostics import (
    compute_coefficient_errors,
    compute_collinearity,
    find_influential_samples,
)
from densefit.operators.model_selection import (
    cross_validate,
    screen_features,
    select_forward,
    summarize_folds,
)
from densefit.operators.robust import fit_huber
from densefit.operators.summaries import summarize
from tests import brute_force as brute
from tests.support import assert_rows, create_samples_df

CORNERS = [[0, 0], [1, 0], [0, 1], [1, 1]]
LABELS = [1, 3, 4, 7]


@pytest.fixture
def corners(spark):
    """Return a DataFrame with four valid samples and six invalid ones."""
    valid_df = create_samples_df(spark, CORNERS, LABELS)
    invalid = [(None, 1.0), ([1.0], 1.0), ([1.0, None], 1.0), ([math.inf, 1.0], 1.0)]
    invalid += [([1.0, 2.0], None), ([1.0, 2.0], math.nan)]
    return valid_df.union(
        spark.createDataFrame(
            [(10 + i, 0, *row) for i, row in enumerate(invalid)], valid_df.schema
        )
    )


def make_noisy_samples(
    n: int, dim: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n, dim))
    return features, features @ np.arange(1, dim + 1) + 5 + rng.normal(size=n)


def test_ols_matches_spark_ml(spark):
    df = create_samples_df(spark, *make_noisy_samples(300, 4))
    expected = LinearRegression(solver="normal").fit(
        df.withColumn("features", array_to_vector("features"))
    )
    model = densefit.fit_multiple_ols(df.repartition(13), 4, fit_intercept=True).model
    assert [*model.weights, model.intercept] == pytest.approx(
        [*expected.coefficients, expected.intercept]
    )


def test_ols_is_accurate_on_nearly_collinear_unscaled_features(spark):
    x, _ = make_noisy_samples(3000, 3)
    x = np.column_stack([x[:, 0], x[:, 0] + 1e-8 * x[:, 1], 1e9 * x[:, 2]])
    fit = densefit.fit_multiple_ols(create_samples_df(spark, x, x @ [1, 2, 3e-9]), 3)
    assert fit.model.weights == pytest.approx([1, 2, 3e-9], rel=1e-6)


@pytest.mark.parametrize(
    "features", [[[1, 1], [2, 2], [3, 3]], [[1, 0], [2, 0], [3, 0]], [[1, 2]], []]
)
def test_rank_deficient_input_raises(spark, features):
    with pytest.raises(densefit.NoUniqueFitError):
        densefit.fit_multiple_ols(
            create_samples_df(spark, features, range(len(features))), 2
        )


def test_groups_of_any_size_are_fitted_independently(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    x, y = make_noisy_samples(9000, 3)
    groups = np.array([None] * 40 + [1] * 2 + [2] * 30 + [3] * 30 + [4] * 8898)
    x[groups == 2, 2], y[groups == 3] = (
        0.1 * x[groups == 2, 0] + 0.3 * x[groups == 2, 1],
        0.7,
    )
    fits_df = densefit.fit_ols_by_group(
        create_samples_df(spark, x, y, groups).repartition(5), 3, ["g"]
    )
    expected = [(1, 2, "too_few", None, None), (2, 30, "dependent", None, None)]
    for key in (None, 3, 4):
        mask = np.equal(groups, key)
        expected.append(
            (
                key,
                mask.sum(),
                "ok",
                brute.fit_least_squares(x[mask], y[mask]),
                brute.r2(x[mask], y[mask]),
            )
        )
    assert_rows(fits_df.select("g", "n", "status", "weights", "r2"), expected)


def test_extreme_values_in_one_group_do_not_affect_other_groups(spark):
    x = [[1e200], [2e200], [1e-200], [2e-200], *[[1.7e308]] * 9]
    fits_df = densefit.fit_ols_by_group(
        create_samples_df(spark, x, [1, 2, 1, 2] + [1] * 9, [0, 0, 1, 1] + [2] * 9),
        1,
        ["g"],
    )
    assert_rows(
        fits_df.select("g", "weights"),
        [(0, [1e-200]), (1, [1e200]), (2, None)],
        absolute=0,
    )


def test_detects_duplicate_and_constant_features(spark):
    x, y = make_noisy_samples(200, 2)
    summary = summarize(
        create_samples_df(spark, np.column_stack([x, x[:, 1], np.full(200, 0.1)]), y), 4
    )
    corr = np.corrcoef(x.T)[0, 1]
    expected = [
        (0, 1, corr, 1 / (1 - corr**2)),
        (1, 2, 1, None),
        (2, 1, 1, None),
        (3, None, None, None),
    ]
    assert_rows(compute_collinearity(summary), expected)
    steps = select_forward(summary)
    assert [step.dim for step in steps] == [1, 0, 2, 3]
    assert [step.sse for step in steps[1:]] == pytest.approx(
        [brute.sse(brute.add_intercept_column(x), y)] * 3
    )


def test_exact_fit_has_no_t_values_or_influential_samples(spark):
    x, _ = make_noisy_samples(20, 2)
    df = create_samples_df(spark, x, x @ [1, 2] + 3)
    assert [term[2:] for term in compute_coefficient_errors(summarize(df, 2))] == [
        (0, None)
    ] * 3
    assert find_influential_samples(df, 2).count() == 0


def test_unit_leverage_sample_is_not_reported_as_influential(spark):
    x, y = make_noisy_samples(50, 2)
    x[1:, 1] = 0
    assert (
        find_influential_samples(create_samples_df(spark, x, y), 2, cutoff=0)
        .select("id")
        .toPandas()
        .id.min()
        == 1
    )


def test_cross_validation_handles_negative_ids_and_empty_folds(spark):
    df = create_samples_df(spark, *make_noisy_samples(30, 2))
    folds = summarize_folds(df.withColumn("id", -5 * df.id - 1), 2, 5)
    scores = cross_validate(folds, fit_intercept=True)
    assert [(s.n_test, s.train_mse is None, s.test_mse) for s in scores] == [
        (0, False, None)
    ] * 4 + [(30, True, None)]


@pytest.mark.parametrize("noise, gross", [(1, 1e3), (1, 1e7), (300, 0), (0.01, 0)])
def test_huber_minimizes_loss_with_outliers_and_duplicate_feature(spark, noise, gross):
    x, y = make_noisy_samples(400, 3)
    y = noise * y + gross * (np.arange(400) < 40)
    fit = fit_huber(
        create_samples_df(spark, np.column_stack([x * [1, 1e4, 1e-3], x[:, 0]]), y), 4
    )
    assert fit.passes < 40
    assert fit.mean_loss == pytest.approx(
        brute.min_huber_loss(brute.add_intercept_column(x), y, iterations=3000),
        rel=1e-8,
    )


def test_huber_raises_when_not_converged(spark):
    x, y = make_noisy_samples(400, 3)
    with pytest.raises(densefit.NotConvergedError, match="after 2 passes"):
        fit_huber(
            create_samples_df(spark, x, y + 1e7 * (np.arange(400) < 40)),
            3,
            max_passes=2,
        )


def test_large_feature_offset_changes_only_intercept(spark):
    x, y = make_noisy_samples(2000, 2)
    x = np.column_stack([np.rint(5 * x[:, 0]), x[:, 0] + 0.2 * x[:, 1]])
    baseline, shifted = (
        summarize(create_samples_df(spark, x + [shift, 0], y), 2)
        for shift in (0, 1.7e12)
    )
    assert_rows(
        compute_collinearity(shifted), compute_collinearity(baseline), rel=1e-12
    )
    assert_rows(
        compute_coefficient_errors(shifted)[1:],
        compute_coefficient_errors(baseline)[1:],
        rel=1e-12,
    )


def test_rescaled_duplicate_features_are_ranked_in_index_order(spark):
    x, y = make_noisy_samples(500, 2)
    features = np.column_stack(
        [np.ones(500), x[:, :1] * [1, 3, 0.7, 1e6, 1e-5, 11, 0.3], x[:, 1]]
    )
    ranks_df = screen_features(create_samples_df(spark, features, y), 9).select(
        "dim", "place"
    )
    assert_rows(ranks_df, enumerate([9, 2, 3, 4, 5, 6, 7, 8, 1]))


def test_partial_aggregates_exceeding_driver_limit_are_merged_on_executors(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "PARTITIONS_PER_LANE", 1)
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 402**2)
    x, y = make_noisy_samples(450, 400)
    fit = densefit.fit_multiple_ols(create_samples_df(spark, x, y), 400)
    assert fit.model.weights == pytest.approx(brute.fit_least_squares(x, y))


def test_fixed_effects_share_slope_and_reject_feature_constant_within_groups(spark):
    x = [[0], [2], [10], [11], [5]]
    y = [1, 5, 100, 107, 0]
    groups = [1, 1, 2, 2, None]
    shared_stats = ([3], 1 - 10 / 32.5)
    fits_df = densefit.fit_fixed_effects(
        create_samples_df(spark, x, y, groups), 1, ["g"]
    )
    assert_rows(
        fits_df,
        [
            (1, 2, 0, *shared_stats),
            (2, 2, 72, *shared_stats),
            (None, 1, -15, *shared_stats),
        ],
    )
    with pytest.raises(densefit.NoUniqueFitError):
        densefit.fit_fixed_effects(
            create_samples_df(spark, [[0.1], [0.1], [0.7], [0.7], [5]], y, groups),
            1,
            ["g"],
        )
