"""Column expressions for parsing and formatting numeric text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    isnull,
    lit,
    regexp_extract_all,
    split,
    when,
)

from densefit.errors import InvalidInputError
from densefit.functions.columns import as_column

ASCII_SPACE = " \t\n\x0b\f\r"
DECIMAL_CHARACTERS = "0123456789+-.eE"


def strip(text: Column | str) -> Column:
    """Trim ASCII whitespace from both ends. Non-breaking spaces are preserved."""
    return btrim(text, lit(ASCII_SPACE))


def is_blank(line: Column | str) -> Column:
    return isnull(line) | (strip(line) == "")


def split_tokens(line: Column | str) -> Column:
    """Split a line into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(line, lit(r"\S+"), 0)


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split a line on every separator, without quote handling. Empty fields are kept, including trailing ones."""
    return split(line, re.escape(sep), -1)


def parse_decimals(tokens: Column | str, allow_whitespace: bool = False) -> Column:
    """Parse string tokens as ASCII decimals with an optional sign and exponent.

    The result passes ``is_valid_vector`` only if every token is such a number and fits in a double. A cast
    alone would also accept ``1d`` and ``0x1p3``, so the characters are checked against an allowlist first.
    With ``allow_whitespace``, tokens may have leading or trailing whitespace.
    """
    allowed_chars = re.escape(
        DECIMAL_CHARACTERS + (ASCII_SPACE if allow_whitespace else "")
    )
    # An anchored pattern without ranges costs one table lookup per character, several times faster than a search.
    has_valid_chars = array_join(tokens, "").rlike(rf"\A[{allowed_chars}]*\z")
    return when(has_valid_chars, as_column(tokens).try_cast("array<double>"))


def join_fixed_decimals(
    vector: Column | str, decimals: int = 4, sep: str = ","
) -> Column:
    """Format a vector as delimited text, rounding each exact binary value half-even to ``decimals`` places.

    Spark's built-in formatters round the shortest decimal representation instead, so ``format_number`` turns 0.00005,
    whose double lies above the midpoint, into 0.0000.
    """

    @arrow_udf("string")
    def fixed_decimals(vectors: pa.Array) -> pa.Array:
        values = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64, copy=False)
        )
        if vectors.null_count or not np.isfinite(values).all():
            raise InvalidInputError("only finite vectors can be written as decimals")
        offsets = pc.subtract(vectors.offsets, vectors.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, format_fixed(values, decimals)), sep
        )

    return fixed_decimals(vector)


def format_fixed(values: np.ndarray, decimals: int) -> pa.Array:
    """Format an array of finite values, as a vectorized equivalent of ``f"{value:.{decimals}f}"``."""
    exact_limit = 2.0**52
    scaled = np.minimum(
        np.minimum(np.abs(values), exact_limit) * 10.0**decimals, exact_limit
    )
    rounded = np.rint(scaled)
    digits = pc.ascii_lpad(
        pa.array(rounded.astype(np.int64)).cast(pa.string()), decimals + 1, "0"
    )
    unsigned = pc.binary_replace_slice(digits, -decimals, -decimals, ".")
    text = pc.binary_join_element_wise(
        pc.if_else(np.signbit(values), "-", ""), unsigned, ""
    )

    # Scaling adds rounding error, which matters only if the result is a midpoint or has no fractional bits.
    needs_fallback = (np.abs(scaled - rounded) == 0.5) | (scaled == exact_limit)
    fallback_text = pa.array(
        [f"{value:.{decimals}f}" for value in values[needs_fallback]], pa.string()
    )
    return pc.replace_with_mask(text, needs_fallback, fallback_text)
