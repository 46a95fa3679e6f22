"""Jobs that generate uniform random points and write the first ``k`` as initial centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from densefit.sources.generate import generate_points
from densefit.sources.packed_writer import write_binary_points
from densefit.sources.text import write_text_points


def generate_text(
    spark: SparkSession, output_path: str, n: int, dim: int, k: int, seed: int
) -> None:
    """Write the ``points.txt`` and ``centers.txt`` directories as comma-separated text with four decimal places."""
    for name, points in _points_and_centers(spark, n, dim, k, seed).items():
        write_text_points(
            points, f"{output_path}/{name}.txt", presorted=True, overwrite=True
        )


def generate_packed(
    spark: SparkSession,
    output_path: str,
    n: int,
    dim: int,
    k: int,
    seed: int,
    big_endian: bool = True,
) -> None:
    """Write the ``points.bin`` and ``centers.bin`` directories as packed doubles."""
    for name, points in _points_and_centers(spark, n, dim, k, seed).items():
        write_binary_points(
            points,
            f"{output_path}/{name}.bin",
            dim,
            big_endian,
            presorted=True,
            overwrite=True,
        )


def _points_and_centers(
    spark: SparkSession, n: int, dim: int, k: int, seed: int
) -> dict[str, DataFrame]:
    if not 0 <= k <= n:
        raise ValueError(f"cannot take {k} centers from {n} points")
    return {
        "points": generate_points(spark, n, dim, seed),
        "centers": generate_points(spark, k, dim, seed),
    }
