"""Tests for the data that queries write to ``output_path``."""

import numpy as np
import pytest

import densefit
from densefit.plans.clustering import fits as clustering
from densefit.plans.clustering import labels, restarts
from densefit.plans.clustering import streams as clustering_streams
from densefit.plans.regression import descent, fits, selection, series
from densefit.plans.regression import streams as regression_streams
from tests.support import assert_rows

COEFFICIENT_NAMES = [*(f"w{dim}" for dim in range(10)), "intercept"]


@pytest.fixture
def run(spark, data, tmp_path):
    """Provide a function that runs a query and returns its result and saved output."""

    def run_query(query):
        result_df = query(spark, data.path, output_path=f"{tmp_path}/saved")
        return result_df, spark.read.parquet(f"{tmp_path}/saved")

    return run_query


@pytest.mark.parametrize(
    "query",
    [selection.ridge_path, fits.robust_regression, descent.minibatch_gradient_descent],
)
def test_saves_reported_model(run, query):
    result_df, saved_df = run(query)
    reported_df = (
        result_df.where("is_best") if "is_best" in result_df.columns else result_df
    )
    assert_rows(
        reported_df.select(*COEFFICIENT_NAMES),
        [(*row.weights, row.intercept) for row in saved_df.collect()],
    )


def test_least_squares_with_errors_saves_coefficients(run):
    result_df, saved_df = run(fits.least_squares_with_errors)
    model = densefit.LinearModel.from_frame(saved_df)
    assert [row.coefficient for row in result_df.orderBy("term").collect()] == [
        *model.weights,
        model.intercept,
    ]


def test_saves_model_for_best_step_size(data, run):
    result_df, saved_df = run(descent.gradient_step_search)
    _, x, y = data.samples()
    assert np.mean((x @ saved_df.first().weights - y) ** 2) == pytest.approx(
        result_df.where("is_best").first().mse
    )


@pytest.mark.parametrize(
    "query",
    [
        clustering.minibatch_kmeans,
        clustering.train_codebook,
        clustering.kmeans_standardized,
    ],
)
def test_saves_reported_centers(run, query):
    result_df, saved_df = run(query)
    coordinates = saved_df.selectExpr("cluster_no", "posexplode(center)").collect()
    assert_rows(
        result_df.select("cluster_no", "dim", "coordinate").dropna(), coordinates
    )


def test_saves_centers_of_best_restart(run):
    result_df, saved_df = run(restarts.kmeans_restarts)
    assert_rows(
        saved_df,
        result_df.where("is_best")
        .selectExpr("cluster_no", "array(c0, c1, c2, c3)")
        .collect(),
    )


def test_saved_embedding_centers_match_cluster_means(data, run):
    result_df, saved_df = run(clustering.kmeans_embeddings)
    _, vectors = data.valid("embeddings", 64, vector="embedding")
    assignments = result_df.orderBy("vec_id").toPandas().cluster_no.to_numpy()
    assert_rows(
        saved_df.select("cluster_no", "center"),
        [(i, vectors[assignments == i].mean(axis=0)) for i in range(10)],
    )


def test_saved_centers_match_cluster_means_per_set(data, run):
    result_df, saved_df = run(clustering.kmeans_by_set)
    assignments = (
        result_df.orderBy("point_id").toPandas().assign(first=data.points()[1][:, 0])
    )
    means = assignments.groupby(["set_id", "cluster_no"], as_index=False)[
        "first"
    ].mean()
    assert_rows(
        saved_df.selectExpr("set_id", "cluster_no", "center[0]").dropna(),
        means.itertuples(index=False),
    )


def test_saves_per_cluster_models_with_centers(run):
    result_df, saved_df = run(clustering.cluster_then_regress)
    assert_rows(
        saved_df.where("size(center) = 10 AND size(weights) = 10").select(
            *result_df.columns
        ),
        result_df.collect(),
    )


def test_saves_class_counts_per_cluster(run):
    result_df, saved_df = run(restarts.cluster_class_agreement)
    assert_rows(
        saved_df, result_df.groupBy("cluster_no", "class_name").count().collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        clustering.kmeans_resume_job,
        descent.gradient_descent_resume_job,
        labels.upsert_assignments,
        fits.refresh_model_store,
        series.merge_series_fits,
        clustering_streams.stream_assign_clusters,
        clustering_streams.stream_online_kmeans,
        regression_streams.stream_model_error,
    ],
)
def test_rerun_with_same_output_path_is_idempotent(spark, data, tmp_path, query):
    first_run_rows = query(spark, data.path, output_path=str(tmp_path)).collect()
    assert_rows(query(spark, data.path, output_path=str(tmp_path)), first_run_rows)
