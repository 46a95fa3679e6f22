"""Streaming regression queries. Each processes all available files in its table and returns the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from densefit.functions.vectors import OK, components
from densefit.plans import inputs
from densefit.plans.inputs import FILES_PER_BATCH, LABELED_DIM, SAMPLE_DIM
from densefit.sources.keyed_table import KeyedTable
from densefit.sources.quarantine import ValidatedTable
from densefit.sources.tables import stream_table
from densefit.sources.workspace import new_scratch_path
from densefit.streaming.ingest import validate_labeled_lines
from densefit.streaming.monitors import daily_model_error, running_series_regression
from densefit.streaming.online import OnlineGradientDescent
from densefit.streaming.sinks import append_with_quarantine, upsert_updates


def stream_ingest_labeled_lines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Parse a stream of labeled text, appending valid samples to a table and quarantining invalid lines."""
    output_dir = output_path or new_scratch_path(spark, "stream_ingest_labeled_lines")
    parsed = validate_labeled_lines(
        stream_table(spark, data_dir, "labeled_lines", FILES_PER_BATCH), LABELED_DIM
    )
    append_with_quarantine(parsed, output_dir).awaitTermination()
    status = when(col("status") == OK, OK).otherwise("bad").alias("status")
    lines = ValidatedTable.read(spark, output_dir, parsed.schema).rows
    return lines.select(
        "line_id", status, "label", *components("features", LABELED_DIM, "f")
    )


def stream_series_regression(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Maintain a running regression per series over a stream with duplicate and late-arriving records."""
    fits = running_series_regression(
        stream_table(spark, data_dir, "xy_pairs", FILES_PER_BATCH),
        ["series_id"],
        "pair_id",
    )
    output_dir = output_path or new_scratch_path(spark, "stream_series_regression")
    table = KeyedTable(spark, output_dir, ["series_id"])
    upsert_updates(fits, table).awaitTermination()
    return table.read()


def stream_model_error(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Track the current model's daily error and bias per dataset, upserting updates for late data."""
    samples = stream_table(spark, data_dir, "labeled_points", FILES_PER_BATCH)
    errors = daily_model_error(
        samples, inputs.load_current_model(spark, data_dir), ["dataset_id"]
    )
    output_dir = output_path or new_scratch_path(spark, "stream_model_error")
    table = KeyedTable(spark, output_dir, ["dataset_id", "measured_on"])
    upsert_updates(errors, table).awaitTermination()
    return table.read()


def stream_online_gradient_descent(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Train a model with weekly online updates and return each week's error before and after its update.

    The table's files aren't in arrival order, so no week is finalized until all files have been read.
    """
    output_dir = output_path or new_scratch_path(
        spark, "stream_online_gradient_descent"
    )
    learner = OnlineGradientDescent(spark, output_dir, SAMPLE_DIM)
    learner.start(
        stream_table(spark, data_dir, "labeled_points", FILES_PER_BATCH)
    ).awaitTermination()
    learner.close_weeks()
    return learner.history()
