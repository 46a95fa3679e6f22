"""Least squares on thousands of features, where the full R factor is too large for a single row or the driver.

Each task reduces its samples to strips (row blocks of the R factor); see :mod:`densefit.functions.panels`. A tree
reduction merges a few factors at a time, shuffling one strip per row, and the final task solves the system. Each
task holds one triangular factor (100 MB for 5,000 features), and only the coefficients and fit statistics are collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, desc, spark_partition_id

from densefit.functions.factors import RANK_TOLERANCE, centered_sum_of_squares
from densefit.functions.matrices import to_matrix
from densefit.functions.panels import PANEL_COLUMNS, IncrementalQR
from densefit.models import LinearModel
from densefit.operators.features import valid_samples
from densefit.operators.summaries import LeastSquaresFit

FACTORS_PER_MERGE = 4

# ``n`` holds the sample count on the widest strip of each factor and is 0 on the other strips.
STRIPS_SCHEMA = "n long, width long, strip binary"


def fit_by_panels(
    samples: DataFrame, dim: int, fit_intercept: bool = False
) -> LeastSquaresFit:
    """Fit least squares on the valid samples. If the fit isn't ``unique``, all model coefficients are zero."""
    rows = valid_samples(samples, dim).select(
        concat(col("features").cast("array<double>"), array("label"))
    )
    if (first_row := rows.first()) is None:
        return LeastSquaresFit(LinearModel.of([0] * dim), 0, 0.0, 0.0, False)
    origin = np.array(first_row[0])
    num_inputs = dim + fit_intercept
    strips = compute_merged_strips(rows, origin, fit_intercept)
    schema = (
        "coefficients array<double>, n long, sse double, sst double, unique boolean"
    )
    ((coefficients, *fit_stats),) = strips.mapInArrow(
        partial(_solve, inputs=num_inputs), schema
    ).collect()
    weights = np.array(coefficients[-dim:])
    intercept = (
        coefficients[0] + origin[-1] - weights @ origin[:-1]
        if fit_intercept and fit_stats[-1]
        else 0.0
    )
    return LeastSquaresFit(LinearModel.of(weights, intercept), *fit_stats)


def compute_merged_strips(
    rows: DataFrame, origin: np.ndarray, fit_intercept: bool
) -> DataFrame:
    """Reduce rows of features and label to the strips of at most ``FACTORS_PER_MERGE`` factors, widest first.

    The matrix columns are the inputs, the label, and two columns used to compute ``sst``: a constant 1 and the
    label relative to the origin. With an intercept, the inputs start with a constant 1 and all values are taken
    relative to the origin to preserve precision.
    """
    width = len(origin) + 2 + fit_intercept

    def augment(samples: np.ndarray) -> np.ndarray:
        ones = np.ones(len(samples))
        shifted = samples - origin
        return np.column_stack(
            [*([ones, shifted] if fit_intercept else [samples]), ones, shifted[:, -1]]
        )

    def reduce_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(PANEL_COLUMNS)
        )
        return _to_record_batches(
            *_build_strip_factor(
                (
                    (len(chunk), augment(to_matrix(chunk[0], len(origin))))
                    for chunk in chunks
                ),
                width,
            )
        )

    strips = rows.mapInArrow(reduce_samples, STRIPS_SCHEMA)
    num_factors = rows.rdd.getNumPartitions()
    target_partition = (spark_partition_id() / FACTORS_PER_MERGE).cast("int")
    while True:
        num_factors = math.ceil(num_factors / FACTORS_PER_MERGE)
        strips = strips.withColumn("merger", target_partition).repartitionById(
            num_factors, "merger"
        )
        strips = strips.sortWithinPartitions(desc("width"))
        if num_factors == 1:
            return strips.drop("merger")
        strips = strips.mapInArrow(
            lambda batches: _to_record_batches(
                *_build_strip_factor(_from_record_batches(batches), width)
            ),
            STRIPS_SCHEMA,
        )


def _build_strip_factor(
    blocks: Iterator[tuple[int, np.ndarray]], width: int
) -> tuple[IncrementalQR, int]:
    factor, num_samples = IncrementalQR(width), 0

    def iter_blocks_and_count() -> Iterator[np.ndarray]:
        nonlocal num_samples
        for n, block in blocks:
            num_samples += n
            yield block

    factor.take_in(iter_blocks_and_count())
    return factor, num_samples


def _to_record_batches(factor: IncrementalQR, n: int) -> Iterator[pa.RecordBatch]:
    for width, strip in factor.strips.items():
        yield pa.record_batch(
            {
                "n": [n * (width == factor.width)],
                "width": [width],
                "strip": [strip.tobytes()],
            }
        )


def _from_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for n, width, strip in zip(
            batch["n"].to_pylist(), batch["width"].to_pylist(), batch["strip"]
        ):
            yield n, np.frombuffer(strip.as_buffer()).reshape(-1, width)


def _solve(batches: Iterator[pa.RecordBatch], inputs: int) -> Iterator[pa.RecordBatch]:
    factor, n = _build_strip_factor(_from_record_batches(batches), inputs + 3)
    is_unique = bool(
        (factor.diagonal() > RANK_TOLERANCE * factor.column_lengths())[:inputs].all()
    )
    label_cols = factor.last_columns(3)
    sse = np.square(label_cols[inputs:, 0]).sum()
    sst = centered_sum_of_squares(np.linalg.qr(label_cols[:, 1:], mode="r")[:, 1])
    coefficients = factor.solve(inputs) if is_unique else np.zeros(inputs)
    result = {
        "coefficients": coefficients,
        "n": n,
        "sse": float(sse),
        "sst": float(sst),
        "unique": is_unique,
    }
    yield pa.record_batch({name: [value] for name, value in result.items()})
