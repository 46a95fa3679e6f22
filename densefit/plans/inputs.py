"""Input loaders and constants shared by the queries."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from densefit.functions.dates import start_of_day
from densefit.models import LinearModel, collect_center_matrix
from densefit.operators.assignment import assign_clusters
from densefit.operators.features import valid_points, valid_samples
from densefit.operators.labels import get_latest_labels
from densefit.operators.partitioning import repartition_if_small, repartition_for_reuse
from densefit.sources.parsers import parse_delimited
from densefit.sources.quarantine import get_valid_rows
from densefit.sources.tables import read_table

# The number of features in points, labeled_points, point_files, and the three tables of text lines.
POINT_DIM = 16
SAMPLE_DIM = 10
PACKED_DIM = 8
WIDE_DIM = 10
LABELED_DIM = 8
MEASURE_DIM = 4

SEED = 42

# Samples are assigned to folds by id modulo FOLDS. Fold 0 is the holdout set.
FOLDS = 5

# Incremental queries treat rows that arrived on or after this date as their second load.
SECOND_LOAD_START = date(2025, 2, 1)

FILES_PER_BATCH = 10_000


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid points."""
    return valid_points(read_table(spark, data_dir, "points"), POINT_DIM)


def load_training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids and features of the valid points, partitioned for reuse across multiple passes."""
    return repartition_for_reuse(points(spark, data_dir).select("point_id", "features"))


def center_set(spark: SparkSession, data_dir: str, name: str) -> np.ndarray:
    """Load the named center set as a matrix with one row per cluster."""
    return collect_center_matrix(
        read_table(spark, data_dir, "centers").filter(col("center_set") == name),
        POINT_DIM,
    )


def load_live_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid points and assign each to its nearest center in the ``live`` set."""
    return assign_clusters(points(spark, data_dir), center_set(spark, data_dir, "live"))


def load_stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest label for each point id from the assignment log."""
    return get_latest_labels(read_table(spark, data_dir, "assignment_log"), "point_id")


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``line_id``, ``features`` and ``fields`` for measurement lines that start with four numeric fields."""
    parsed = parse_delimited(
        repartition_if_small(read_table(spark, data_dir, "measure_lines")), MEASURE_DIM
    )
    return get_valid_rows(parsed).select("line_id", "features", "fields")


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid labeled samples."""
    return valid_samples(read_table(spark, data_dir, "labeled_points"), SAMPLE_DIM)


def load_current_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Load the active linear model, named ``current``."""
    models = read_table(spark, data_dir, "linear_models")
    return LinearModel.from_frame(models.filter(col("model_name") == "current"))


def pairs(spark: SparkSession, data_dir: str, *time_cols: str) -> DataFrame:
    """Load deduplicated x-y pairs with the given time columns. Redelivered rows are identical in every column."""
    return (
        read_table(spark, data_dir, "xy_pairs")
        .select("pair_id", "series_id", "x", "y", *time_cols)
        .distinct()
    )


def in_second_load() -> Column:
    """Return a predicate for rows that arrived on or after ``SECOND_LOAD_START``."""
    return col("arrived_at") >= start_of_day(SECOND_LOAD_START)
