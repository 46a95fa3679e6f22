"""Streaming aggregations, intended to be written to a table with ``upsert_updates``.

No watermark is set, so a row updates its group no matter how late it arrives. Every aggregation also
works on batch DataFrames and gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    least,
    transform,
)

from densefit.functions.dates import day_of
from densefit.functions.vectors import distance
from densefit.models import LinearModel, collect_center_matrix, centers_to_dataframe
from densefit.operators.assignment import Centers, assign_clusters
from densefit.operators.cluster_stats import cluster_totals
from densefit.operators.features import valid_points, valid_samples
from densefit.operators.partitioning import deduplicate_within_batches
from densefit.operators.scoring import residuals
from densefit.operators.series import filter_valid_pairs
from densefit.operators.simple_ols import compute_line_statistics


def daily_cluster_drift(points: DataFrame, centers: Centers) -> DataFrame:
    """Compute ``n_points``, ``mean_distance`` and centroid ``drift`` per ``measured_on`` date and cluster."""
    centers = collect_center_matrix(centers)
    dim = centers.shape[1]
    assigned = assign_clusters(
        _with_measurement_date(valid_points(points, dim)), centers
    )
    totals = cluster_totals(
        assigned, dim, ["measured_on"], [avg("distance").alias("mean_distance")]
    )
    drift = distance(
        transform("total", lambda total: total / col("n_points")), "center"
    )
    # The mean distance is an upper bound on the drift, but rounding error could push the drift above it.
    bounded_drift = least(drift, col("mean_distance")).alias("drift")
    with_centers = totals.join(
        broadcast(centers_to_dataframe(points.sparkSession, centers)), "cluster_no"
    )
    return with_centers.select(
        "measured_on", "cluster_no", "n_points", "mean_distance", bounded_drift
    )


def daily_model_error(
    samples: DataFrame,
    model: LinearModel,
    by: Sequence[str],
    late_after: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Compute the sample count, late sample count, MSE and mean residual per group and ``measured_on`` date."""
    residual = col("residual")
    return (
        residuals(_with_measurement_date(valid_samples(samples, model.dim)), model)
        .groupBy(*by, "measured_on")
        .agg(
            count("*").alias("n"),
            count_if(col("arrived_at") > col("measured_at") + late_after).alias(
                "n_late"
            ),
            avg(residual * residual).alias("mse"),
            avg(residual).alias("mean_residual"),
        )
    )


def running_series_regression(
    pairs: DataFrame, by: Sequence[str], id_col: str = "id"
) -> DataFrame:
    """Compute the running ``slope``, ``intercept`` and ``r2`` of each series, deduplicating pairs on ``id_col``."""
    batch_deduplicated = deduplicate_within_batches(
        filter_valid_pairs(pairs).select(id_col, *by, "x", "y"), id_col
    )
    return compute_line_statistics(
        batch_deduplicated.dropDuplicates([id_col]), ["slope", "intercept", "r2"], by=by
    )


def _with_measurement_date(df: DataFrame) -> DataFrame:
    return df.filter(isnotnull("measured_at")).withColumn(
        "measured_on", day_of("measured_at")
    )
