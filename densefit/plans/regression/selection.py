"""Feature selection, diagnostics and model selection for multiple regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from densefit.errors import InvalidInputError
from densefit.frames import double_columns_ddl, create_local_df
from densefit.functions.dates import week_start
from densefit.operators.diagnostics import (
    compute_collinearity,
    find_influential_samples,
)
from densefit.operators.model_selection import (
    backtest,
    cross_validate,
    fit_ridge,
    split_train_test,
    screen_features,
    select_forward,
    summarize_folds,
    evaluate_model,
)
from densefit.operators.summaries import summarize, summarize_by
from densefit.plans import inputs
from densefit.plans.inputs import FOLDS, SAMPLE_DIM
from densefit.sources.model_files import save_linear_model
from densefit.sources.workspace import new_scratch_path

PENALTY_EXPONENTS = range(-4, 2)


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a univariate regression of the label on each feature and rank the features by R-squared."""
    return screen_features(inputs.samples(spark, data_dir), SAMPLE_DIM)


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feature, return the most correlated other feature and the variance inflation factor (VIF)."""
    rows = compute_collinearity(summarize(inputs.samples(spark, data_dir), SAMPLE_DIM))
    return create_local_df(
        spark, rows, "dim int, partner_dim int, correlation double, inflation double"
    )


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward stepwise selection and report the fit at each step, to show how many features are needed."""
    steps = select_forward(summarize(inputs.samples(spark, data_dir), SAMPLE_DIM))
    return create_local_df(
        spark, steps, "step_no int, dim int, sse double, r2 double, adjusted_r2 double"
    )


def influential_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the influential samples, defined as those with a Cook's distance above 4/n."""
    influential = find_influential_samples(inputs.samples(spark, data_dir), SAMPLE_DIM)
    return influential.select(
        "sample_id", "dataset_id", "residual", "leverage", "influence"
    )


def cross_validate_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare OLS with and without an intercept using five-fold cross-validation."""
    fold_summaries = summarize_folds(
        inputs.samples(spark, data_dir), SAMPLE_DIM, FOLDS, "sample_id"
    )
    rows = [
        (
            fold,
            has_intercept,
            result.n_train,
            result.n_test,
            result.train_mse,
            result.test_mse,
        )
        for has_intercept in (False, True)
        for fold, result in enumerate(cross_validate(fold_summaries, has_intercept))
    ]
    schema = "fold int, has_intercept boolean, n_train long, n_test long, train_mse double, test_mse double"
    return create_local_df(spark, rows, schema)


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining: fit on all samples that arrived before each week and evaluate on that week."""
    samples = inputs.samples(spark, data_dir).withColumn(
        "week", week_start("arrived_at")
    )
    results = backtest(summarize_by(samples, SAMPLE_DIM, "week"), SAMPLE_DIM)
    return create_local_df(
        spark,
        [
            (week, r.n_train, r.n_test, r.test_mse, r.mean_residual)
            for week, r in results.items()
        ],
        "week_start date, n_train long, n_test long, test_mse double, mean_residual double",
    )


def ridge_path(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit ridge models with penalties from 0.0001 to 10 and save the one with the lowest MSE on a 20% holdout."""
    train, test = split_train_test(
        summarize_folds(
            inputs.samples(spark, data_dir), SAMPLE_DIM, FOLDS, "sample_id"
        ),
        0,
    )
    if not test.n:
        raise InvalidInputError("no samples are held out")
    results = {
        exponent: evaluate_model(fit_ridge(train, 10.0**exponent), train, test)
        for exponent in PENALTY_EXPONENTS
    }
    best_exponent = min(results, key=lambda exponent: results[exponent].test_mse)
    output_dir = output_path or new_scratch_path(spark, "ridge_path")
    save_linear_model(spark, results[best_exponent].model, output_dir)
    rows = [
        (
            exponent,
            *r.model.weights,
            r.model.intercept,
            r.train_mse,
            r.test_mse,
            exponent == best_exponent,
        )
        for exponent, r in results.items()
    ]
    coef_ddl = f"{double_columns_ddl('w', SAMPLE_DIM)}, intercept double"
    schema = f"penalty_exponent int, {coef_ddl}, train_mse double, test_mse double, is_best boolean"
    return create_local_df(spark, rows, schema)
