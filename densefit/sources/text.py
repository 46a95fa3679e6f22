"""Read and write text files. A path is either a single file or a folder, which is read recursively.

Readers skip blank lines and are strict by default, failing on an invalid line. With ``strict=False`` they keep invalid
lines, with the ``line`` and ``status`` columns described in :mod:`densefit.sources.parsers`. A hidden file is not read
and is reported as one invalid line with status ``hidden_file``. U+FEFF is treated as data wherever it appears.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from densefit.functions.text import join_fixed_decimals, split_fields
from densefit.operators.ordering import sort_by_id, add_running_total
from densefit.sources.files import is_hidden, is_arrow_accessible, list_files
from densefit.sources.outputs import output_folder
from densefit.sources.parsers import (
    drop_blank_lines,
    parse_delimited,
    parse_labeled,
    parse_wide,
    parse_xy,
)
from densefit.sources.quarantine import get_valid_rows_or_fail
from densefit.sources.workspace import materialize

_SPLIT_KEY_COLUMNS = ["file_name", "file_block_start"]
_URI_PREFIX = "^[^/]*(?://[^/]*)?"


class TextFiles:
    """The text files at a path. If only Spark can access them, ``listing`` is None and Spark's defaults apply."""

    def __init__(self, spark: SparkSession, path: str):
        self.listing = (
            list_files(spark, path) if is_arrow_accessible(spark, path) else None
        )
        self._lines = _scan(
            spark,
            path,
            self.listing.folder if self.listing and self.listing.is_nested else None,
        )
        if (
            self.listing
            and (bom_files := self.listing.starting_with(codecs.BOM_UTF8)) is not None
        ):
            self._lines = _restore_byte_order_marks(self._lines, bom_files)

    def lines(self, with_id: bool = False) -> DataFrame:
        """Return ``file_name`` and ``line`` for every line, whether it ends in LF, CR or CRLF.

        ``with_id`` adds a sequential 0-based ``id``, ordered by file name and position. This takes an extra
        pass to count the lines in each file split, but does not sort the lines.
        """
        return (
            _add_line_ids(self._lines)
            if with_id
            else self._lines.select("file_name", "line")
        )

    def parsed(
        self,
        parse: Callable[[DataFrame], DataFrame],
        strict: bool = False,
        with_id: bool = False,
    ) -> DataFrame:
        """Apply a parser to the non-blank lines."""
        parsed_df = parse(drop_blank_lines(self.lines(with_id)))
        if self.listing and self.listing.has_hidden:
            hidden_df = self.listing.files.filter(is_hidden()).select(
                "file_name", lit("hidden_file").alias("status")
            )
            parsed_df = parsed_df.unionByName(hidden_df, allowMissingColumns=True)
        return get_valid_rows_or_fail(parsed_df).drop("line") if strict else parsed_df


def read_lines(spark: SparkSession, path: str, with_id: bool = False) -> DataFrame:
    """Read all lines at a path. See :meth:`TextFiles.lines`."""
    return TextFiles(spark, path).lines(with_id)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with ids from a folder written by this library, which needs no file listing."""
    return _add_line_ids(_scan(spark, path))


def read_xy_text(
    spark: SparkSession, path: str, strict: bool = True, with_id: bool = False
) -> DataFrame:
    """Read whitespace-separated ``x`` and ``y`` pairs."""
    return TextFiles(spark, path).parsed(parse_xy, strict, with_id)


def read_wide_text(
    spark: SparkSession,
    path: str,
    dim: int = 10,
    strict: bool = True,
    with_id: bool = False,
) -> DataFrame:
    """Read ``label`` and ``features`` from lines of ``dim`` features followed by the label."""
    return TextFiles(spark, path).parsed(partial(parse_wide, dim=dim), strict, with_id)


def read_labeled_points(
    spark: SparkSession,
    path: str,
    dim: int | None = None,
    strict: bool = True,
    with_id: bool = False,
) -> DataFrame:
    """Read ``label`` and ``features`` from ``label,f0 f1 ...`` lines, requiring ``dim`` features if it is given."""
    return TextFiles(spark, path).parsed(
        partial(parse_labeled, dim=dim), strict, with_id
    )


def read_text_points(
    spark: SparkSession,
    path: str,
    dim: int,
    sep: str = ",",
    strict: bool = True,
    with_id: bool = False,
) -> DataFrame:
    """Read delimited lines as string ``fields``, parsing the first ``dim`` as ``features``."""
    return TextFiles(spark, path).parsed(
        partial(parse_delimited, dim=dim, sep=sep), strict, with_id
    )


def read_delimited(
    spark: SparkSession, path: str, sep: str = ",", with_id: bool = False
) -> DataFrame:
    """Read every ``line``, including blank ones, with its string ``fields``. Headers and quoting are not supported."""
    return read_lines(spark, path, with_id).withColumn(
        "fields", split_fields("line", sep)
    )


def read_assignments(
    spark: SparkSession, path: str, dim: int, id_col: str = "id"
) -> DataFrame:
    """Read the id, ``features`` and ``cluster_no`` written by :func:`write_assignments`."""
    feature_columns = [f"_c{i}" for i in range(dim)]
    schema = ", ".join(
        [
            f"`{id_col}` long",
            *(f"{name} double" for name in feature_columns),
            "cluster_no int",
        ]
    )
    csv_df = spark.read.csv(path, schema, sep="\t", mode="FAILFAST", maxColumns=dim + 3)
    return csv_df.select(
        id_col, array(*feature_columns).alias("features"), "cluster_no"
    )


def write_text_points(
    points: DataFrame,
    path: str,
    id_col: str = "id",
    presorted: bool = False,
    overwrite: bool = False,
) -> None:
    """Write ``features`` as comma-separated values with four decimal places, in id order across part files.

    ``presorted`` skips the sort when rows are already ordered by id within and across partitions.
    """
    _write_lines(
        sort_by_id(points, id_col, presorted),
        join_fixed_decimals("features"),
        path,
        overwrite,
    )


def write_assignments(
    assignments: DataFrame,
    path: str,
    id_col: str = "id",
    presorted: bool = False,
    overwrite: bool = False,
) -> None:
    """Write id, unrounded coordinates and ``cluster_no``, separated by tabs, in id order across part files."""
    line = concat_ws("\t", id_col, col("features").cast("array<string>"), "cluster_no")
    error_expr = raise_error(format_string("point %s has no cluster", id_col))
    validated_line = when(col("cluster_no").isNotNull(), line).otherwise(error_expr)
    _write_lines(
        sort_by_id(assignments, id_col, presorted), validated_line, path, overwrite
    )


def _scan(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame:
    """Read each ``line`` with its file split and a ``serial`` that is consecutive within the split."""
    encoded_name = col("_metadata.file_name")
    if base_path:
        depth = re.sub(_URI_PREFIX, "", base_path).count("/")
        encoded_name = regexp_replace(
            "_metadata.file_path", f"{_URI_PREFIX}(?:/[^/]+){{{depth}}}/", ""
        )
    file_name = url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias(
        "file_name"
    )
    df = spark.read.schema("line string").text(path, recursiveFileLookup=True)
    return df.select(
        file_name,
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("serial"),
        "line",
    )


def _add_line_ids(lines: DataFrame) -> DataFrame:
    splits = lines.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        count("*").alias("lines"), F.min("serial").alias("first_serial")
    )
    splits, _ = add_running_total(splits, _SPLIT_KEY_COLUMNS, "lines", "first_id")
    line_id = col("first_id") + (col("serial") - col("first_serial"))
    return lines.join(splits, _SPLIT_KEY_COLUMNS).select(
        line_id.alias("id"), "file_name", "line"
    )


def _restore_byte_order_marks(lines: DataFrame, bom_files: DataFrame) -> DataFrame:
    """Restore the U+FEFF that Spark strips from the start of a file, so a line parses the same at any position."""
    first_lines = (
        lines.filter(col("file_block_start") == 0)
        .groupBy("file_name")
        .agg(F.min("serial").alias("serial"))
    )
    bom_df = first_lines.join(bom_files, "file_name").select(
        "serial", lit("\ufeff").alias("mark")
    )
    joined_df = lines.join(materialize(bom_df, "byte-order-marks"), "serial", "left")
    return joined_df.withColumn("line", concat_ws("", "mark", "line")).drop("mark")


def _write_lines(df: DataFrame, line: Column, path: str, overwrite: bool) -> None:
    with output_folder(df.sparkSession, path, overwrite) as folder:
        df.select(line.alias("line")).write.text(folder, lineSep="\n")
