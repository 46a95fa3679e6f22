"""Column expressions over dense ``array<double>`` vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    format_string,
    get,
    isnull,
    lit,
    raise_error,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    transform,
    when,
    zip_with,
)

from densefit.functions.columns import as_column

OK = "ok"

# Unrolling a longer sum exceeds the JVM's method size limit for compilation.
MAX_UNROLLED_TERMS = 32


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark orders NaN above infinity."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_valid_vector(vector: Column | str, dim: int | Column) -> Column:
    """Return whether the vector has exactly ``dim`` values, all finite. The result is never null.

    Avoids higher-order functions to stay within codegen: ``array_max`` detects NaN and positive infinity,
    and ``array_contains`` returns null if it finds no match and an element is null.
    """
    all_finite = (array_max(vector) < math.inf) & ~array_contains(vector, -math.inf)
    return coalesce((array_size(vector) == dim) & all_finite, lit(False))


def vector_status(vector: Column | str, dim: int) -> Column:
    """Return ``ok`` or the first validation error: ``missing``, ``wrong_length``, ``null_value`` or ``not_finite``."""
    min_nulls_first = get(sort_array(vector), 0)
    return (
        when(is_valid_vector(vector, dim), OK)
        .when(isnull(vector), "missing")
        .when(array_size(vector) != dim, "wrong_length")
        .when(min_nulls_first.isNull(), "null_value")
        .otherwise("not_finite")
    )


def checked_vector(vector: str, dim: int, strict: bool) -> Column:
    """Return the vector if valid. Otherwise fail the job with its validation error if ``strict``, or return null."""
    error_message = format_string(
        "bad point (%s): %s", vector_status(vector, dim), col(vector).cast("string")
    )
    validated = when(is_valid_vector(vector, dim), col(vector))
    return validated.otherwise(raise_error(error_message)) if strict else validated


def with_id(vector: Column | str, id_col: Column | str) -> Column:
    """Append the high and low 32 bits of a 64-bit ID to the vector. Each half is exactly representable as a double."""
    long_id = as_column(id_col).cast("long")
    id_halves = array(shiftright(long_id, 32), long_id.bitwiseAND((1 << 32) - 1))
    return concat(
        as_column(vector).cast("array<double>"), id_halves.cast("array<double>")
    )


def components(vector: Column | str, dim: int, prefix: str = "c") -> list[Column]:
    """Split a vector into scalar columns named ``c0``, ``c1``, ...; missing elements become null."""
    return [
        get(vector, position).alias(f"{prefix}{position}") for position in range(dim)
    ]


def aggregate_elementwise(agg_func, vector: Column | str, dim: int) -> Column:
    """Apply a scalar aggregate such as ``F.sum`` element-wise, producing one vector per group."""
    return array(*[agg_func(get(vector, position)) for position in range(dim)])


def dot(vector: Column | str, weights: Sequence[float]) -> Column:
    """Compute the dot product with constant weights, summing in index order."""
    weights = [float(weight) for weight in weights]
    if len(weights) > MAX_UNROLLED_TERMS:
        return aggregate(
            zip_with(vector, lit(weights), lambda v, w: v * w), lit(0.0), _add
        )
    return reduce(
        add, (get(vector, position) * weight for position, weight in enumerate(weights))
    )


def build_vector(element_func: Callable[[Column], Column], dim: int) -> Column:
    """Build a vector from ``element_func(position)``. Short vectors are unrolled to stay within codegen."""
    if dim > MAX_UNROLLED_TERMS:
        return transform(sequence(lit(0), lit(dim - 1)), element_func)
    return array(*[element_func(lit(position)) for position in range(dim)])


def distance(a: Column | str, b: Column | str, dim: int | None = None) -> Column:
    """Return the Euclidean distance between two vectors, or null if either is null or their lengths differ.

    If ``dim`` is given, both must have that length, and short sums are unrolled to stay within codegen.
    """
    if dim is None or dim > MAX_UNROLLED_TERMS:
        sq_dist = aggregate(
            zip_with(a, b, lambda u, v: (u - v) * (u - v)), lit(0.0), _add
        )
    else:
        sq_dist = reduce(
            add, ((get(a, position) - get(b, position)) ** 2 for position in range(dim))
        )
    if dim is None:
        return sqrt(sq_dist)
    return when((array_size(a) == dim) & (array_size(b) == dim), sqrt(sq_dist))


def _add(total: Column, term: Column) -> Column:
    return total + term
