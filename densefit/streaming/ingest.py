"""Validate streaming rows for appending to the clean or quarantine partition of a ``ValidatedTable``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from densefit.functions.vectors import OK, vector_status
from densefit.models import collect_center_matrix
from densefit.operators.assignment import Centers, assign_clusters
from densefit.sources.parsers import drop_blank_lines, parse_labeled


def validate_labeled_lines(lines: DataFrame, dim: int) -> DataFrame:
    """Parse and validate ``label,f0 f1 ...`` lines for ``append_with_quarantine``. Blank lines are dropped."""
    return parse_labeled(drop_blank_lines(lines), dim)


def validate_and_label_points(points: DataFrame, centers: Centers) -> DataFrame:
    """Validate incoming points and assign each to its nearest center, for ``append_with_quarantine``.

    Only invalid points keep their ``features``, so that quarantined rows can be debugged.
    """
    centers = collect_center_matrix(centers)
    labeled_df = assign_clusters(points, centers, strict=False)
    validated_df = labeled_df.withColumn(
        "status", vector_status("features", centers.shape[1])
    )
    return validated_df.withColumn(
        "features", when(col("status") != OK, col("features"))
    )
