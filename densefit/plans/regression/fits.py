"""Multiple linear regression queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from densefit.frames import double_columns_ddl, create_local_df
from densefit.functions.vectors import components, is_finite
from densefit.jobs.regression import categorical_regression
from densefit.jobs.stores import refresh_models
from densefit.operators.diagnostics import compute_coefficient_errors
from densefit.operators.features import assemble_features
from densefit.operators.least_squares import (
    fit_fixed_effects,
    fit_ols_by_group,
    fit_on_random_sample,
)
from densefit.operators.robust import fit_huber
from densefit.operators.scoring import mean_squared_error
from densefit.operators.summaries import summarize
from densefit.plans import inputs
from densefit.plans.inputs import SAMPLE_DIM, SEED
from densefit.sources.keyed_table import KeyedTable
from densefit.sources.model_files import save_linear_model
from densefit.sources.tables import read_table
from densefit.sources.workspace import new_scratch_path, write_table

WEIGHT_COLUMNS = double_columns_ddl("w", SAMPLE_DIM)


def price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress extended price on quantity and discount, with and without an intercept, in a single pass."""
    line_items = read_table(spark, data_dir, "lineitem").withColumnRenamed(
        "l_extendedprice", "label"
    )
    summary = summarize(
        assemble_features(line_items, ["l_quantity", "l_discount"]), dim=2
    )
    rows = []
    for has_intercept in (False, True):
        fit = summary.fit(has_intercept)
        values = (fit.model.intercept, *fit.model.weights, fit.mse, fit.r2)
        rows.append(
            (has_intercept, fit.n, *(value if fit.unique else None for value in values))
        )
    coef_ddl = "intercept double, w_quantity double, w_discount double"
    return create_local_df(
        spark, rows, f"has_intercept boolean, n long, {coef_ddl}, mse double, r2 double"
    )


def categorical_regression_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Estimate the effect of each priority, market segment and nation on order price, controlling for quantity."""
    items, orders, customers, nations = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "customer", "nation")
    )
    quantities = (
        items.filter(is_finite("l_quantity"))
        .groupBy("l_orderkey")
        .agg(F.sum("l_quantity").alias("quantity"))
    )
    customers_with_nation = customers.join(
        nations, col("c_nationkey") == col("n_nationkey")
    )
    samples = (
        orders.join(customers_with_nation, col("o_custkey") == col("c_custkey"))
        .join(quantities, col("o_orderkey") == col("l_orderkey"), "left")
        .withColumn("quantity", zeroifnull("quantity"))
        .withColumnsRenamed(
            {
                "o_orderpriority": "priority",
                "c_mktsegment": "segment",
                "n_name": "nation",
            }
        )
    )
    output_dir = output_path or new_scratch_path(spark, "categorical_regression_job")
    categorical_cols = ["priority", "segment", "nation"]
    model = categorical_regression(
        spark, samples, output_dir, "o_totalprice", ["quantity"], categorical_cols
    )
    return model.fillna("", "level").drop("term_no")


def least_squares_with_errors(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit OLS with an intercept on all samples and report each coefficient's standard error and t-statistic."""
    summary = summarize(inputs.samples(spark, data_dir), SAMPLE_DIM)
    fit = summary.fit(fit_intercept=True).or_fail()
    output_dir = output_path or new_scratch_path(spark, "least_squares_with_errors")
    save_linear_model(spark, fit.model, output_dir)
    return create_local_df(
        spark,
        [(*term, fit.n, fit.r2) for term in compute_coefficient_errors(summary)],
        "term string, coefficient double, std_error double, t_value double, n long, r2 double",
    )


def least_squares_by_dataset(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit OLS without an intercept for each dataset, flagging datasets with no unique solution."""
    fits = fit_ols_by_group(inputs.samples(spark, data_dir), SAMPLE_DIM, ["dataset_id"])
    output_dir = output_path or new_scratch_path(spark, "least_squares_by_dataset")
    models = write_table(fits, output_dir)
    return models.select(
        "dataset_id", "n", "status", *components("weights", SAMPLE_DIM, "w"), "r2"
    )


def fixed_effects_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit shared weights with a per-dataset intercept, so that even very small datasets get a model."""
    fits = fit_fixed_effects(
        inputs.samples(spark, data_dir), SAMPLE_DIM, ["dataset_id"]
    )
    return fits.select(
        "dataset_id",
        "n",
        "intercept",
        *components("weights", SAMPLE_DIM, "w"),
        "r2_within",
    )


def refresh_model_store(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Refresh the per-dataset model store in two loads. The second refits only datasets with new samples."""
    samples = inputs.samples(spark, data_dir)
    output_dir = output_path or new_scratch_path(spark, "refresh_model_store")
    store = KeyedTable(spark, output_dir, ["dataset_id"])
    refresh_models(store, samples.filter(~inputs.in_second_load()), SAMPLE_DIM)
    refresh_models(
        store, samples, SAMPLE_DIM, new_samples=samples.filter(inputs.in_second_load())
    )
    return store.read().select(
        "dataset_id", "revision", "n", *components("weights", SAMPLE_DIM, "w")
    )


def sampled_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on a 10% random sample, or about 3,000 rows if that is larger, and report the MSE on all samples."""
    samples = inputs.samples(spark, data_dir)
    fraction = min(1.0, max(0.1, 3000 / max(samples.count(), 1)))
    fit = fit_on_random_sample(samples, SAMPLE_DIM, fraction, SEED, "sample_id")
    n, mse = mean_squared_error(samples, fit.model).first()
    row = (n, fit.n, *fit.model.weights, fit.model.intercept, mse)
    return create_local_df(
        spark,
        [row],
        f"n long, n_drawn long, {WEIGHT_COLUMNS}, intercept double, mse double",
    )


def robust_regression(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit a model by minimizing the Huber loss, which is linear for absolute residuals above 2."""
    fit = fit_huber(inputs.samples(spark, data_dir), SAMPLE_DIM, delta=2.0)
    output_dir = output_path or new_scratch_path(spark, "robust_regression")
    save_linear_model(spark, fit.model, output_dir)
    row = (fit.n, *fit.model.weights, fit.model.intercept, fit.mean_loss)
    return create_local_df(
        spark, [row], f"n long, {WEIGHT_COLUMNS}, intercept double, mean_loss double"
    )
