"""Quarantine invalid records separately from valid ones, without dropping any.

Parsers and validators give every row a ``status``: ``ok``, or the reason the row is invalid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    left,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from densefit.errors import InvalidInputError
from densefit.functions.vectors import OK
from densefit.sources.outputs import output_folder

VERDICT = "verdict"
MAX_QUOTED_CHARACTERS = 500


@dataclass(frozen=True)
class ValidatedTable:
    """A Parquet table partitioned into ``verdict=clean`` and ``verdict=quarantine``.

    Both partitions are written in a single pass over the input and committed together.
    """

    rows: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> ValidatedTable:
        """Read the table. ``schema`` is required only if the table may be empty."""
        if schema is None:
            return cls(spark.read.parquet(path))
        return cls(
            spark.read.schema(StructType(list(schema)).add(VERDICT, "string")).parquet(
                path
            )
        )

    @property
    def clean(self) -> DataFrame:
        return self.rows.filter(col(VERDICT) == "clean").drop(VERDICT, "status", "line")

    @property
    def quarantined(self) -> DataFrame:
        return self.rows.filter(col(VERDICT) == "quarantine").drop(VERDICT)


def with_verdict(df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column based on ``status``. The raw ``line``, if present, is kept only for invalid rows."""
    is_valid = col("status") == OK
    routed_df = df.withColumn(VERDICT, when(is_valid, "clean").otherwise("quarantine"))
    return (
        routed_df.withColumn("line", when(~is_valid, col("line")))
        if "line" in df.columns
        else routed_df
    )


def write_with_quarantine(
    df: DataFrame, path: str, strict: bool = False, overwrite: bool = False
) -> ValidatedTable:
    """Write rows partitioned by validity. In strict mode, an invalid row fails the job before anything is replaced."""
    if strict:
        fail_on_invalid_rows(df)
    with output_folder(df.sparkSession, path, overwrite) as folder:
        with_verdict(df).write.partitionBy(VERDICT).parquet(folder)
    return ValidatedTable.read(df.sparkSession, path, df.schema)


def get_invalid_rows(df: DataFrame) -> DataFrame:
    """Return the invalid rows, with the failure reason in ``status``."""
    return df.filter(col("status") != OK)


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the valid rows without the ``status`` column."""
    return df.filter(col("status") == OK).drop("status")


def fail_on_invalid_rows(df: DataFrame) -> None:
    """Eagerly check for invalid rows and raise an error that includes the first one found."""
    bad_row = get_invalid_rows(df).first()
    if bad_row is not None:
        raise InvalidInputError(
            f"bad record ({bad_row.status}): {str(bad_row.asDict())[:MAX_QUOTED_CHARACTERS]}"
        )


def get_valid_rows_or_fail(df: DataFrame) -> DataFrame:
    """Return the rows without ``status``. The check is lazy: an invalid row fails the job at execution time."""
    record_json = left(to_json(struct(*df.columns)), lit(MAX_QUOTED_CHARACTERS))
    error_expr = raise_error(
        format_string("bad record (%s): %s", "status", record_json)
    )
    return df.filter(when(col("status") == OK, True).otherwise(error_expr)).drop(
        "status"
    )
