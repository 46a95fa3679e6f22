"""Conversions between DataFrames and small, driver-side model data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from densefit.errors import ModelTooLargeError

# Maximum number of doubles (128 MiB) that may be collected to the driver or broadcast to tasks.
MAX_MODEL_VALUES = 1 << 24


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, converting NaN to null. Scanning it requires no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(schema)
    types = to_arrow_schema(schema).types
    arrays = [
        pa.array(values, dtype, from_pandas=True)
        for values, dtype in zip(columns, types, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema.names), schema)


def double_columns_ddl(prefix: str, count: int) -> str:
    """Return the DDL for numbered double columns, such as ``w0 double, w1 double``."""
    return ", ".join(f"{prefix}{i} double" for i in range(count))


def max_model_rows(values_per_row: int) -> int:
    """Return the row limit implied by ``MAX_MODEL_VALUES`` for the given row width."""
    return max(1, MAX_MODEL_VALUES // values_per_row)


def collect_bounded(
    frame: DataFrame, values_per_row: int, description: str
) -> pa.Table:
    """Collect a DataFrame as an Arrow table. If it exceeds the model size limit, raise without fetching it in full."""
    limit = max_model_rows(values_per_row)
    table = frame.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ModelTooLargeError(f"more than {limit:,} {description}")
    return table


def collect_model_batches(
    frame: DataFrame, key: str, values_per_row: int, description: str
) -> Iterator[pa.Table]:
    """Collect independent models in size-limited batches, hash-bucketed by ``key`` so that no model is split."""
    pending_buckets = [(0, 1)]
    while pending_buckets:
        remainder, modulus = pending_buckets.pop()
        bucket_df = frame.where(pmod(xxhash64(key), lit(modulus)) == remainder)
        try:
            table = collect_bounded(bucket_df, values_per_row, description)
        except ModelTooLargeError:
            if bucket_df.select(key).distinct().limit(2).count() == 1:
                raise
            pending_buckets += [
                (remainder, 2 * modulus),
                (remainder + modulus, 2 * modulus),
            ]
        else:
            yield table
