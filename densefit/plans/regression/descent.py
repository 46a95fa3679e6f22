"""Linear models trained by gradient descent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from densefit.frames import double_columns_ddl, create_local_df
from densefit.jobs.regression import resumable_gradient_descent
from densefit.operators.gradient_descent import (
    fit_minibatch_descent,
    evaluate_step_sizes,
)
from densefit.operators.scoring import mean_squared_error
from densefit.operators.summaries import summarize
from densefit.plans import inputs
from densefit.plans.inputs import FOLDS, SAMPLE_DIM, SEED
from densefit.sources.model_files import save_linear_model
from densefit.sources.workspace import new_scratch_path

STEP_EXPONENTS = (-8, -4, -3, -2, -1, 0)


def gradient_descent_resume_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Pause training after iteration 10 and resume it, producing the same model as an uninterrupted run."""
    samples = inputs.samples(spark, data_dir)
    output_dir = output_path or new_scratch_path(spark, "gradient_descent_resume_job")
    resumable_gradient_descent(
        samples, output_dir, SAMPLE_DIM, step=0.1, pause_after=10
    )
    return resumable_gradient_descent(samples, output_dir, SAMPLE_DIM, step=0.1)


def gradient_step_search(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Compare the training MSE of six step sizes and save the best model."""
    summary = summarize(inputs.samples(spark, data_dir), SAMPLE_DIM)
    results = dict(
        zip(
            STEP_EXPONENTS,
            evaluate_step_sizes(
                summary, [10.0**exponent for exponent in STEP_EXPONENTS]
            ),
        )
    )
    mse_by_exponent = {
        exponent: mse for exponent, (_, mse) in results.items() if mse is not None
    }
    best_exponent = min(mse_by_exponent, key=mse_by_exponent.get, default=None)
    if best_exponent is not None:
        output_dir = output_path or new_scratch_path(spark, "gradient_step_search")
        save_linear_model(spark, results[best_exponent][0].model, output_dir)
    rows = [
        (
            exponent,
            fit.iterations if exponent in mse_by_exponent else None,
            mse,
            exponent == best_exponent,
        )
        for exponent, (fit, mse) in results.items()
    ]
    return create_local_df(
        spark, rows, "step_exponent int, iterations int, mse double, is_best boolean"
    )


def minibatch_gradient_descent(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Train a model with mini-batch gradient descent and report its MSE on the training set and a 20% holdout."""
    samples = inputs.samples(spark, data_dir).withColumn(
        "held_out", col("sample_id") % FOLDS == 0
    )
    model = fit_minibatch_descent(
        samples.filter(~col("held_out")), SAMPLE_DIM, SEED, "sample_id"
    )
    output_dir = output_path or new_scratch_path(spark, "minibatch_gradient_descent")
    save_linear_model(spark, model, output_dir)
    metrics = {
        held_out: (n, mse)
        for held_out, n, mse in mean_squared_error(
            samples, model, ["held_out"]
        ).collect()
    }
    (n_train, train_mse), (n_test, test_mse) = metrics[False], metrics.get(
        True, (0, None)
    )
    row = (n_train, n_test, *model.weights, model.intercept, train_mse, test_mse)
    coef_ddl = f"{double_columns_ddl('w', SAMPLE_DIM)}, intercept double"
    return create_local_df(
        spark,
        [row],
        f"n_train long, n_test long, {coef_ddl}, train_mse double, test_mse double",
    )
