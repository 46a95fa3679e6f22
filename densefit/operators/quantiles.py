"""Approximate per-group quantiles using mergeable sketches, so no large group is fully sorted or held in memory."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)

from densefit.functions.columns import as_column
from densefit.operators.partitioning import lane

SKETCH_ACCURACY = 5000
POINTS_PER_MERGE_BUCKET = 1000


def compute_group_percentiles(
    df: DataFrame, value_col: Column | str, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return each group's exact ``n`` and ``maximum``, plus one column per percentile, such as ``p50``.

    Groups with only null values are omitted. Each percentile is an actual value from the group, with a rank error of
    at most ``n / 1000 + 1``. Each bucket of partitions (lane) is summarized by evenly spaced quantile points, whose
    cumulative weights give ranks within the group.
    """
    midpoints = lit(
        (np.arange(POINTS_PER_MERGE_BUCKET) + 0.5) / POINTS_PER_MERGE_BUCKET
    )
    values_df = df.select(
        *by, as_column(value_col).alias("_value"), lane().alias("_lane")
    )
    sketches_df = values_df.groupBy(*by, "_lane").agg(
        count("_value").alias("n"),
        percentile_approx("_value", midpoints, SKETCH_ACCURACY).alias("_points"),
        F.max("_value").alias("maximum"),
    )
    sketches_df = sketches_df.filter(col("n") > 0)
    num_points = least("n", lit(POINTS_PER_MERGE_BUCKET))
    point = get(
        "_points",
        ((col("_step") - 0.5) * POINTS_PER_MERGE_BUCKET / num_points).cast("int"),
    )
    weight = floor(col("_step") * col("n") / num_points) - floor(
        (col("_step") - 1) * col("n") / num_points
    )
    points_df = sketches_df.withColumn(
        "_step", explode(sequence(lit(1), num_points))
    ).select(*by, "maximum", point.alias("_value"), weight.alias("_weight"))

    window = Window.partitionBy(*by)
    rank_cols = {
        "_rank": F.sum("_weight").over(window.orderBy("_value")),
        "n": F.sum("_weight").over(window),
    }
    percentile_cols = [
        F.min(when(100 * col("_rank") >= percent * col("n"), col("_value"))).alias(
            f"p{percent}"
        )
        for percent in percents
    ]
    return (
        points_df.withColumns(rank_cols)
        .groupBy(*by, "n")
        .agg(*percentile_cols, F.max("maximum").alias("maximum"))
    )
