"""Kernels for tall-skinny QR factorization (Demmel, Grigori, Hoemmen and Langou, 2012).

Any number of ``[1, features, label]`` rows can be replaced by their square R factor without changing the
least-squares result, and stacked factors can be reduced again. A *stack table* contains the group keys, the sample
count ``n``, and ``factor``: a stack of such rows, flattened in row-major order and expressed relative to ``origin``.
A raw sample is a single-row stack with no origin.

The origin is one of the group's own samples. This preserves precision for features far from 0 and makes
constant features exactly 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from densefit.functions.matrices import group_rows, positions_by_label, to_vectors

# A unit-norm column is considered linearly dependent on others if it lies within this distance of their span.
RANK_TOLERANCE = 1e-11

MAX_HELD_BYTES = 4 << 20
MAX_UNPACKED_VALUES = 1 << 21


class LeastSquaresSolution(NamedTuple):
    """Least-squares coefficients, the sum of squared errors, and whether the solution is unique."""

    coefficients: np.ndarray
    sse: np.ndarray
    unique: np.ndarray


def reduce_stacks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], width: int | None
) -> Iterator[pa.RecordBatch]:
    """Merge stacks by key using bounded memory. Input sorted by key yields one stack per key.

    If ``width`` is None, stacks may have different widths, and the first key must hold the feature count.
    """
    buffered: list[pa.Table] = []
    for batch in batches:
        if "origin" not in batch.column_names:
            # Add the column here: Spark transfers a column of null lists many times slower than the samples.
            batch = batch.append_column(
                "origin", pa.nulls(batch.num_rows, pa.list_(pa.float64()))
            )
        if batch.num_rows:
            stacks = pa.concat_tables(
                [*buffered, pa.table(batch)], promote_options="permissive"
            )
            merged = (
                _merge(stacks, keys, width)
                if width
                else _merge_mixed_dims(stacks, keys)
            )
            if merged.nbytes > MAX_HELD_BYTES:
                yield from merged[:-1].to_batches()
                merged = merged[-1:]
            buffered = [merged]
    for table in buffered:
        yield from table.to_batches()


def iter_factor_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of a reduced stack table along with their ``triangular_factors``.

    Even a single-sample group unpacks to a full square matrix, so wider rows mean fewer groups per slice.
    """
    groups_per_slice = max(MAX_UNPACKED_VALUES // width**2, 1)
    for batch in batches:
        for start in range(0, batch.num_rows, groups_per_slice):
            batch_slice = batch.slice(start, groups_per_slice)
            yield batch_slice, triangular_factors(batch_slice["factor"], width)


def triangular_factors(stacks: pa.ListArray, width: int) -> np.ndarray:
    """Convert reduced stacks to a ``(groups, width, width)`` array of upper triangular matrices."""
    row_counts = stacks.value_lengths().to_numpy() // width
    padded = np.zeros((len(stacks), width, width))
    padded[np.arange(width) < row_counts[:, None]] = (
        stacks.flatten().to_numpy().reshape(-1, width)
    )
    return np.linalg.qr(padded, mode="r")


def get_origins(stacks: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """Return the origin of each reduced stack as a ``[0, features, label]`` row."""
    return pc.list_flatten(stacks["origin"]).to_numpy().reshape(-1, width)


def translate_rows(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Translate the rows of a stack or factor, as if ``offsets`` were added to each underlying sample."""
    with np.errstate(over="ignore", invalid="ignore"):
        return rows + rows[..., :1] * offsets


def fit_factors(
    factors: np.ndarray, origins: np.ndarray, fit_intercept: bool
) -> LeastSquaresSolution:
    """Fit least squares to one or more factors. Coefficients are the intercept (0 if not fitted), then the weights."""
    if not fit_intercept:
        factors = translate_rows(factors, origins[..., None, :])
        weights, sse, unique = solve(factors[..., 1:-1], factors[..., -1])
        return LeastSquaresSolution(np.insert(weights, 0, 0.0, axis=-1), sse, unique)
    solution = solve(factors[..., :-1], factors[..., -1])
    solution.coefficients[..., 0] += origins[..., -1] - np.vecdot(
        solution.coefficients, origins[..., :-1]
    )
    return solution


def solve(inputs: np.ndarray, target: np.ndarray) -> LeastSquaresSolution:
    """Solve the least-squares regression of ``target`` on ``inputs`` via SVD, batched over any leading axes.

    Columns are normalized first so that the rank test is scale-invariant. If the solution is not unique,
    return the minimum-norm solution in the normalized space; ``sse`` is the same for all solutions.
    """
    normalized, norms = normalize_columns(inputs)
    u, s, vh = np.linalg.svd(normalized, full_matrices=False)
    rank_mask = s > RANK_TOLERANCE
    projection = np.where(rank_mask, np.einsum("...ij,...i->...j", u, target), 0.0)
    coefficients = (
        np.einsum("...ji,...j->...i", vh, projection / np.where(rank_mask, s, 1.0))
        / norms
    )
    residual = target - np.einsum("...ij,...j->...i", u, projection)
    return LeastSquaresSolution(
        coefficients,
        _thresholded_sum_of_squares(residual, target),
        rank_mask.sum(axis=-1) == inputs.shape[-1],
    )


def normalize_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns scaled to unit norm, and the divisors. Columns with a zero or non-finite norm become 0."""
    norms = np.hypot.reduce(matrix, axis=-2)
    is_valid = (norms > 0) & np.isfinite(norms)
    norms = np.where(is_valid, norms, 1.0)
    return np.where(is_valid[..., None, :], matrix / norms[..., None, :], 0.0), norms


def centered_sum_of_squares(column: np.ndarray) -> np.ndarray:
    """Compute ``sum((v - mean(v)) ** 2)`` from a triangular factor's column. A constant variable gives exactly 0."""
    return _thresholded_sum_of_squares(column[..., 1:], column)


def _thresholded_sum_of_squares(
    values: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    sum_squares = np.square(values).sum(axis=-1)
    return np.where(
        sum_squares > RANK_TOLERANCE**2 * np.square(reference).sum(axis=-1),
        sum_squares,
        0.0,
    )


def _merge_mixed_dims(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    rows_by_dim = positions_by_label(table[keys[0]].to_numpy())
    return pa.concat_tables(
        _merge(table.take(rows), keys, dim + 2) for dim, rows in rows_by_dim
    ).combine_chunks()


def _merge(table: pa.Table, keys: Sequence[str], width: int) -> pa.Table:
    order, bounds = group_rows(table, keys)
    stacks = table["factor"].take(order).combine_chunks()
    rows = stacks.flatten().to_numpy().reshape(-1, width)
    stack_row_bounds = stacks.offsets.to_numpy() // width
    group_row_bounds = stack_row_bounds[bounds]
    row_counts = np.diff(group_row_bounds)

    is_raw = table["origin"].is_null().to_numpy()[order]
    offsets = np.zeros((len(order), width))
    offsets[~is_raw] = get_origins(table.select(["origin"]).take(order[~is_raw]), width)
    origins = np.where(
        is_raw[bounds[:-1], None], rows[group_row_bounds[:-1]], offsets[bounds[:-1]]
    )
    origins[:, 0] = 0
    offsets -= np.repeat(origins, np.diff(bounds), axis=0)
    rows = translate_rows(rows, np.repeat(offsets, np.diff(stack_row_bounds), axis=0))

    keep_mask = np.ones(len(rows), dtype=bool)
    for group in np.flatnonzero(row_counts > width):
        start = group_row_bounds[group]
        end = group_row_bounds[group + 1]
        # Reverse the rows to reduce rounding error: small new values are summed before the large accumulated factor.
        rows[start : start + width] = np.linalg.qr(rows[start:end][::-1], mode="r")
        keep_mask[start + width : end] = False

    list_offsets = np.append(
        0, np.cumsum(np.minimum(row_counts, width) * width)
    ).astype(np.int32)
    merged = {key: table[key].take(order[bounds[:-1]]) for key in keys}
    merged["n"] = np.add.reduceat(table["n"].to_numpy()[order], bounds[:-1])
    merged["factor"] = pa.ListArray.from_arrays(list_offsets, rows[keep_mask].ravel())
    merged["origin"] = to_vectors(origins)
    return pa.table(merged)
