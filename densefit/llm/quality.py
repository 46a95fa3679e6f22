"""Document quality filters with adaptive thresholds per language and source.

Typical values vary by group: German words are long, and forum posts repeat lines. Each document is therefore compared
with its peer group's quartiles, estimated from mergeable sketches. Unlike a percentile cutoff, interquartile range
(IQR) thresholds reject nothing when there are no outliers. A minimum IQR keeps the thresholds from becoming too tight
in low-variance groups.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    count_if,
    explode,
    get,
    greatest,
    grouping_id,
    lit,
    percentile,
    percentile_approx,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from densefit.llm.documents import annotate, stored
from densefit.llm.texts import (
    Texts,
    row_numbers,
    row_sums,
    window_hashes,
    window_starts,
)
from densefit.operators.partitioning import (
    join_group_values,
    lane,
    needs_tree_aggregation,
)

GROUP_COLUMNS = ["lang", "source"]
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
]
REPEAT_WINDOW = 3
SKETCH_ACCURACY = 2000
QUARTILES = [0.25, 0.75]
# Number of evenly spaced quantiles that each lane (a bucket of partitions) emits during tree aggregation.
LANE_QUANTILES = 500

# Signal name -> (numerator column, denominator column, minimum IQR, whether low values are also outliers).
SIGNALS = {
    "word_length": ("word_chars", "n_words", 0.75, True),
    "symbols": ("n_symbols", "n_words", 0.025, False),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.125, False),
    "repeated_words": ("n_repeat_words", "n_words", 0.1, False),
    "capitals": ("n_capitals", "word_chars", 0.05, False),
    "digits": ("n_digits", "word_chars", 0.075, False),
}

_SYMBOLS = bytes(chr(byte) in "#*$%&|<>" for byte in range(256))
_CAPITALS = bytes(chr(byte) in string.ascii_uppercase for byte in range(256))
_DIGITS = bytes(chr(byte) in string.digits for byte in range(256))
_WORD_CHAR_LEAD_BYTES = bytes(
    chr(byte) not in string.whitespace and byte & 0xC0 != 0x80 for byte in range(256)
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of them
    are repeated. It is an outlier on any of the ``SIGNALS`` that lies more than ``reach`` IQRs outside its peer group's
    quartiles. A value exactly on a threshold is not an outlier.

    The peer group consists of the documents with the same language and source that pass the base rules. Groups with
    fewer than ``min_peers`` documents fall back to the whole language, then to the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 4.0
    min_peers: int = 30


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns ``doc_id``, ``lang``, ``source``, the ``COUNT_COLUMNS``, ``base_failed``, ``outliers`` and ``kept``.

    A null language or source forms its own group, and a null text has no words. Duplicate rows are all counted and get
    identical results. Texts are read once without truncation, and only their counts are persisted.
    """
    counts = stored(
        _apply_base_rules(documents, rules, F.col("doc_id")), "quality-counts"
    )
    return _apply_outlier_rules(counts, peer_quartiles(counts, rules.min_peers), rules)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the original rows that pass :func:`evaluate_quality`. Computes counts twice to avoid shuffling text."""
    counts = _apply_base_rules(documents, rules, struct("*").alias("row"))
    return (
        _apply_outlier_rules(counts, peer_quartiles(counts, rules.min_peers), rules)
        .filter("kept")
        .select("row.*")
    )


def text_counts(documents: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``. Words are delimited by ASCII whitespace, and blank lines are ignored.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts duplicates of earlier lines, and
    ``n_repeat_words`` counts words covered by a trigram that repeats within the text. Capitals and digits are ASCII.
    """
    return annotate(
        documents, ", ".join(f"{name} long" for name in COUNT_COLUMNS), _count
    )


def peer_quartiles(counts: DataFrame, min_peers: int) -> DataFrame:
    """Return the row count ``n`` and each signal's lower and upper peer ``quartiles`` per language and source.

    All three rollup levels are aggregated map-side, so even a very large source shuffles only sketches.
    """
    is_eligible = (F.col("peers") >= min_peers) | (F.col("level") == 3)
    rollup = _sketch_quartiles(counts).withColumn(
        "quartiles", when(is_eligible, struct(*SIGNALS))
    )
    rollup = stored(
        rollup.select(*GROUP_COLUMNS, "level", "n", "quartiles"), "quality-quartiles"
    )
    groups, languages, corpus = (
        rollup.filter(F.col("level") == level) for level in (0, 1, 3)
    )
    languages = languages.select(
        F.col("lang").alias("language"), F.col("quartiles").alias("of_language")
    )
    quartiles = coalesce(
        "quartiles", "of_language", corpus.select("quartiles").scalar()
    )
    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("language")))
    return joined.select(*GROUP_COLUMNS, "n", quartiles.alias("quartiles"))


def _sketch_quartiles(counts: DataFrame) -> DataFrame:
    """Compute the row count ``n``, peer count ``peers`` and approximate peer quartiles per rollup ``level`` and group.

    Inputs with many partitions use tree aggregation so that no single task merges every sketch. Each lane reduces its
    sketches to quantiles, which are then weighted by the lane's peer count. This adds about 0.1% of rank error.
    """
    is_peer = ~F.col("base_failed")

    def build_aggs(probs: list[float]) -> list[Column]:
        base_aggs = [
            grouping_id().alias("level"),
            count("*").alias("n"),
            count_if(is_peer).alias("peers"),
        ]
        signals = {name: when(is_peer, _signal(name)) for name in SIGNALS}
        return base_aggs + [
            percentile_approx(col, probs, SKETCH_ACCURACY).alias(name)
            for name, col in signals.items()
        ]

    if not needs_tree_aggregation(counts):
        return counts.rollup(*GROUP_COLUMNS).agg(*build_aggs(QUARTILES))
    keys = ["lane", *GROUP_COLUMNS]
    probs = [(i + 0.5) / LANE_QUANTILES for i in range(LANE_QUANTILES)]
    lanes = (
        counts.withColumn("lane", lane())
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(*build_aggs(probs))
    )
    exploded = lanes.withColumn(
        "place", explode(sequence(lit(0), lit(LANE_QUANTILES - 1)))
    )
    totals = [
        F.sum(when(F.col("place") == 0, F.col(name))).alias(name)
        for name in ("n", "peers")
    ]
    quartiles = [
        percentile(get(name, "place"), QUARTILES, F.col("peers")).alias(name)
        for name in SIGNALS
    ]
    return exploded.groupBy(*GROUP_COLUMNS, "level").agg(*totals, *quartiles)


def _apply_base_rules(
    documents: DataFrame, rules: QualityRules, passthrough: Column
) -> DataFrame:
    counts = text_counts(
        documents.select(
            passthrough, *(F.col(name).cast("string") for name in GROUP_COLUMNS), "text"
        )
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return counts.drop("text").withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )


def _apply_outlier_rules(
    counts: DataFrame, quartiles: DataFrame, rules: QualityRules
) -> DataFrame:
    outliers = array_compact(
        array(*(when(_is_outlier(name, rules.reach), lit(name)) for name in SIGNALS))
    )
    evaluated = join_group_values(counts, quartiles, GROUP_COLUMNS).select(
        *counts.columns, outliers.alias("outliers")
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & (size("outliers") == 0))


def _signal(name: str) -> Column:
    return try_divide(*SIGNALS[name][:2])


def _is_outlier(name: str, iqr_multiplier: float) -> Column:
    *_, min_iqr, two_sided = SIGNALS[name]
    q1, q3 = (F.col("quartiles")[name][i] for i in (0, 1))
    margin = iqr_multiplier * greatest(q3 - q1, lit(min_iqr))
    return (_signal(name) > q3 + margin) | (
        lit(two_sided) & (_signal(name) < q1 - margin)
    )


def _count(column: pa.Array) -> list[np.ndarray]:
    texts = Texts.of(column)
    words = texts.words()
    word_chars, symbols, capitals, digits = (
        row_sums(texts.marked(byte_class), texts.bounds)
        for byte_class in (_WORD_CHAR_LEAD_BYTES, _SYMBOLS, _CAPITALS, _DIGITS)
    )
    lines, distinct_lines = np.array(
        [_line_counts(text) for text in column.cast(pa.binary()).to_pylist()]
    ).T
    repeated_words = row_sums(
        _in_repeated_window(words.hashes(), words.bounds), words.bounds
    )
    return [
        np.diff(words.bounds),
        word_chars,
        symbols,
        lines - distinct_lines,
        repeated_words,
        lines,
        capitals,
        digits,
    ]


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines), len(set(lines))


def _in_repeated_window(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    starts, window_bounds = window_starts(bounds, REPEAT_WINDOW)
    window_keys = window_hashes(hashes, REPEAT_WINDOW)[starts] + row_numbers(
        window_bounds
    ).view(np.uint64)
    order = np.argsort(window_keys)
    duplicate_idx = np.flatnonzero(np.diff(window_keys[order]) == 0)
    covered = np.zeros(len(hashes), bool)
    covered[
        starts[order[np.append(duplicate_idx, duplicate_idx + 1)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return covered
