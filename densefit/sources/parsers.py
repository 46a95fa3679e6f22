"""Line parsers. Each takes a batch or streaming DataFrame with a ``line`` column and preserves all rows.

A parser adds the typed values, which are null for invalid lines, and a ``status``:

==============  =====================================================
``ok``          the line was parsed successfully
``blank``       it is null or contains only ASCII whitespace
``too_few``     it has fewer values than the format requires
``too_many``    it has more values than the format allows
``not_number``  a required value is not a finite ASCII decimal
==============  =====================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    posexplode,
    split,
    substring_index,
    when,
)

from densefit.functions.columns import with_pushdown_barrier
from densefit.functions.text import (
    is_blank,
    parse_decimals,
    split_fields,
    split_tokens,
    strip,
)
from densefit.functions.vectors import OK, is_valid_vector


def split_lines(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Explode file contents into rows of 1-based ``line_no`` and ``line``. Lines end in LF, CR or CRLF."""
    other_columns = [name for name in files.columns if name != body_col]
    lines = files.select(
        *other_columns,
        posexplode(split(body_col, r"\r\n?|\n", -1)).alias("line_no", "line"),
    )
    return lines.withColumn("line_no", col("line_no").cast("long") + 1)


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank("line"))


def parse_xy(lines: DataFrame) -> DataFrame:
    """Parse whitespace-separated ``x`` and ``y``. Extra tokens are ignored."""
    parsed_df = _parse_numbers(lines, split_tokens("line"), 2)
    return parsed_df.withColumns(
        {"x": get("_numbers", 0), "y": get("_numbers", 1)}
    ).drop("_numbers")


def parse_wide(lines: DataFrame, dim: int) -> DataFrame:
    """Parse ``dim`` features followed by the label, separated by whitespace. Extra tokens are ignored."""
    parsed_df = _parse_numbers(lines, split_tokens("line"), dim + 1)
    sample_columns = {
        "label": get("_numbers", dim),
        "features": F.slice("_numbers", 1, dim),
    }
    return parsed_df.withColumns(sample_columns).drop("_numbers")


def parse_labeled(lines: DataFrame, dim: int | None = None) -> DataFrame:
    """Parse ``label,f0 f1 ...`` lines with exactly ``dim`` features, or at least one if ``dim`` is None.

    Features are separated by single spaces. Anything after a second comma is treated as a comment.
    """
    split_df = lines.withColumn(
        "_halves", split_fields(strip(substring_index("line", ",", 2)))
    )
    features = coalesce(split_fields(get("_halves", 1), " "), array())
    n_expected = greatest(array_size("_tokens"), lit(2)) if dim is None else dim + 1
    parsed_df = _parse_numbers(
        split_df, concat(F.slice("_halves", 1, 1), features), n_expected, exact=True
    )
    sample_columns = {
        "label": get("_numbers", 0),
        "features": F.slice("_numbers", 2, array_size("_numbers")),
    }
    return parsed_df.withColumns(sample_columns).drop("_halves", "_numbers")


def parse_delimited(lines: DataFrame, dim: int, sep: str = ",") -> DataFrame:
    """Split each line into string ``fields`` and parse the first ``dim``, which may be padded, as ``features``."""
    split_df = lines.withColumn("fields", split_fields("line", sep))
    return _parse_numbers(split_df, col("fields"), dim, padded=True).withColumnRenamed(
        "_numbers", "features"
    )


def _parse_numbers(
    lines: DataFrame,
    tokens: Column,
    n_expected: int | Column,
    exact: bool = False,
    padded: bool = False,
) -> DataFrame:
    numbers = with_pushdown_barrier(
        parse_decimals(F.slice("_tokens", 1, n_expected), padded)
    )
    n_tokens = array_size("_tokens")
    status = (
        when(lit(exact) & (n_tokens > n_expected), "too_many")
        .when(is_valid_vector("_numbers", n_expected), OK)
        .when(is_blank("line"), "blank")
        .when(n_tokens < n_expected, "too_few")
        .otherwise("not_number")
    )
    return (
        lines.withColumn("_tokens", tokens)
        .withColumn("_numbers", numbers)
        .withColumn("status", status)
        .withColumn("_numbers", when(col("status") == OK, col("_numbers")))
        .drop("_tokens")
    )
