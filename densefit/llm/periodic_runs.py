"""Detect and collapse periodic runs of words (tandem repeats), such as repetition loops in generated text.

In a run with period q, every word except the last q equals the word q positions later. Longer periods therefore need
fewer probes: about n / q for a text of n words, which gives a harmonic sum over all periods. At each probe, two longest
common extension queries on a run-length grammar determine exactly how far the period extends in each direction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from densefit.llm.documents import annotate
from densefit.llm.recompression import RunLengthGrammar
from densefit.llm.texts import (
    Texts,
    counts_to_bounds,
    equal_run_bounds,
    concat_ranges,
    row_numbers,
    rows_at,
)

RUN_FIELDS = ["start", "length", "period"]
RUN_TYPE = "struct<start: long, length: long, period: long>"

CHUNK_BYTES = 1 << 21
CANDIDATES_AT_ONCE = 1 << 18


def find_periodic_runs(
    documents: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add the ``n_words``, ``runs`` (sorted by start, then period) and ``collapsed`` columns.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Each run is maximal and has a ``start``, a
    minimal ``period`` and a ``length`` of at least ``min_words`` words and ``min_repeats`` periods. Runs may overlap or
    nest, but never cross document boundaries. ``collapsed`` drops the words after the first period of every run and
    joins the remaining words with single spaces.

    Null or empty text has no words or runs and collapses to an empty string. Each text is searched in full regardless
    of length, using about 150 bytes of memory per word. Rows are processed independently, so duplicate rows are
    preserved and get identical results.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2")

    def detect_runs(texts: pa.Array) -> list:
        words = Texts.of(texts).words()
        tokens = words.coded()
        starts, ends, periods = _find_runs(
            tokens.indices.to_numpy(), words.bounds, min_repeats, min_words
        )
        fields = [
            starts - words.bounds[rows_at(words.bounds, starts)],
            ends - starts,
            periods,
        ]
        runs = pa.StructArray.from_arrays(fields, RUN_FIELDS)

        deltas = np.bincount(starts + periods, minlength=len(tokens) + 1) - np.bincount(
            ends, minlength=len(tokens) + 1
        )
        keep_idx = np.flatnonzero(np.cumsum(deltas[:-1]) == 0)
        collapsed_words = _group_by_text(
            tokens.take(keep_idx).dictionary_decode(), keep_idx, words.bounds
        )
        return [
            np.diff(words.bounds),
            _group_by_text(runs, starts, words.bounds),
            pc.binary_join(collapsed_words, " "),
        ]

    return annotate(
        documents,
        f"n_words long, runs array<{RUN_TYPE}>, collapsed string",
        detect_runs,
        CHUNK_BYTES,
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def pick_best(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_best)


def _find_runs(
    codes: np.ndarray, bounds: np.ndarray, min_repeats: int, min_words: int
) -> np.ndarray:
    """Return the starts, ends and periods of all runs in the concatenated texts, sorted by start, then period."""
    grammar = RunLengthGrammar(codes)
    run_batches = [np.empty((3, 0), np.int64)]
    for probes, periods in _find_candidates(codes, bounds, min_repeats, min_words):
        rows = rows_at(bounds, probes)
        starts = np.maximum(
            probes - grammar.extensions(probes, probes + periods, backward=True),
            bounds[rows],
        )
        ends = np.minimum(
            probes + periods + grammar.extensions(probes, probes + periods),
            bounds[rows + 1],
        )
        is_run = ends - starts >= np.maximum(min_words, min_repeats * periods)
        run_batches.append(
            _deduplicate_runs(np.stack([starts, ends, periods])[:, is_run])
        )
    runs = _deduplicate_runs(np.hstack(run_batches))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_candidates(
    codes: np.ndarray, bounds: np.ndarray, min_repeats: int, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of probe positions and periods for which the word recurs one period later.

    Probes lie on a grid per text and period, with a stride small enough that no run is missed.
    """
    sizes = np.diff(bounds)
    rows = row_numbers(counts_to_bounds(sizes // min_repeats))
    periods = concat_ranges(np.ones_like(sizes), sizes // min_repeats)
    strides = np.maximum(min_words, min_repeats * periods) - periods
    grid_bounds = counts_to_bounds((sizes[rows] - periods) // strides)
    origins = bounds[rows] - 1 - (grid_bounds[:-1] - 1) * strides
    for low in range(0, grid_bounds[-1], CANDIDATES_AT_ONCE):
        high = min(low + CANDIDATES_AT_ONCE, grid_bounds[-1])
        first_grid, last_grid = rows_at(grid_bounds, [low, high - 1])
        grid_ids = first_grid + row_numbers(
            grid_bounds[first_grid : last_grid + 2].clip(low, high)
        )
        probes = origins[grid_ids] + np.arange(low, high) * strides[grid_ids]
        probe_periods = periods[grid_ids]
        matched_idx = np.flatnonzero(codes[probes] == codes[probes + probe_periods])
        yield probes[matched_idx], probe_periods[matched_idx]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by (start, end), keeping the smallest period.

    A run detected with a multiple of its minimal period is always detected with the minimal period as well.
    """
    sorted_runs = runs[:, np.lexsort(runs[::-1])]
    return sorted_runs[:, equal_run_bounds(sorted_runs[0], sorted_runs[1])[:-1]]


def _group_by_text(
    values: pa.Array, positions: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, bounds).astype(np.int32), values
    )
