"""Group potentially duplicate passages of a corpus into blocks of bounded size.

A corpus-wide index does not fit in a single task, so the search for duplicate windows is partitioned without losing
matches. The blocking key is a window's anchor (its minimizer): the minimum hash of its shorter n-grams. It depends only
on the window's content, so identical windows have the same anchor. Consecutive windows with the same anchor form a
passage, and all passages with the same anchor form a block.

Blocking does not shuffle the text. 128-bit fingerprints identify singleton passages (the common case) and exact
duplicates, which need only one representative. Only the remaining passages are extracted and indexed. Oversized blocks,
such as those at boilerplate boundaries, are split again using longer anchors, down to single windows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_and,
    col,
    collect_set,
    count,
    lit,
    substring,
    xxhash64,
)

from densefit.functions.hashing import scramble
from densefit.llm.documents import (
    ROW_KEY,
    arrow_schema,
    select_keyed_text,
    map_groups,
    stored,
    text_chunks,
)
from densefit.llm.texts import (
    Texts,
    equal_run_bounds,
    concat_ranges,
    row_numbers,
    row_sums,
    rows_at,
    window_hashes,
)
from densefit.operators.partitioning import (
    join_group_values,
    lane,
    needs_tree_aggregation,
)

MAX_BLOCK_PASSAGES = 1024
# Maximum passages per anchor that each batch routes to the anchor's task. Any others are known to need indexing.
MAX_ROUTED_PASSAGES = 4
# Computing anchors takes dozens of passes, so use tiles small enough to stay in the CPU cache.
_TILE_UNITS = 1 << 14

# Takes a batch of passages and its block bounds; returns passage indices and the begin and end byte offsets to remove.
Comparison = Callable[
    [pa.RecordBatch, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

# A piece is a whole document, or a passage from an oversized block starting at byte offset ``base`` in its document.
_PIECE_KEY = [*ROW_KEY, "base"]
_PASSAGES_SCHEMA = (
    "row_id long, row_hash long, base int, begin int, end int, anchor long, digest long, "
    "repeated boolean, stands_in boolean, contested boolean"
)


@dataclass(frozen=True)
class RepeatRule:
    """Deduplication settings for windows of ``length`` words or bytes.

    With ``keep_first``, a window is a duplicate only if it also occurs in a document with a smaller doc_id.
    """

    length: int
    of_words: bool
    keep_first: bool


def remove_repeats(
    documents: DataFrame, rule: RepeatRule, compare: Comparison
) -> DataFrame:
    """Remove duplicate spans from each document.

    Each output row has ``doc_id``, ``n_units``, ``n_removed``, the maximal removed byte ``spans`` and ``kept`` bytes.
    """
    if rule.length < 1:
        raise ValueError("a window needs a length of at least 1")
    texts = select_keyed_text(documents)
    pieces = texts.select(*ROW_KEY, lit(0).alias("base"), "text")
    begin, end = (col("base") + col(name) for name in ("begin", "end"))
    spans = []
    for anchor_length in sorted(
        {rule.length // 3 + 1, rule.length + 1 - math.isqrt(rule.length), rule.length}
    ):
        passages = stored(
            _shared_passages(pieces, rule, anchor_length), "shared-passages"
        )
        spans.append(
            passages.filter("repeated").select(
                *ROW_KEY, begin.alias("begin"), end.alias("end")
            )
        )
        if anchor_length == rule.length:
            break
        candidates = stored(
            _passages_to_pieces(passages.filter("contested"), pieces),
            "contested-passages",
        )
        spans.append(
            _compare_blocks(candidates.filter("NOT crowded").drop("crowded"), compare)
        )
        pieces = candidates.filter("crowded").select(*_PIECE_KEY, "text")
        if pieces.isEmpty():
            break
    sorted_spans = array_sort(
        collect_set(array("begin", "end")), lambda left, right: left[0] - right[0]
    )
    spans = stored(
        reduce(DataFrame.union, spans)
        .groupBy(*ROW_KEY)
        .agg(sorted_spans.alias("spans")),
        "repeated-spans",
    )
    return _remove_spans(
        texts.join(spans, ROW_KEY, "left").select("doc_id", "text", "spans"), rule
    )


def _shared_passages(
    pieces: DataFrame, rule: RepeatRule, anchor_length: int
) -> DataFrame:
    """Return passages that are exact duplicates (``repeated``) or need comparing within their block (``contested``)."""
    routed_ddl = f"{_PASSAGES_SCHEMA}, route long"
    routed_schema = arrow_schema(routed_ddl)
    schema = arrow_schema(_PASSAGES_SCHEMA)
    limit = MAX_ROUTED_PASSAGES if anchor_length < rule.length else math.inf

    def fingerprint_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                pa.record_batch(_extract_passages(chunk, rule, anchor_length), schema)
                for chunk in text_chunks([batch])
            ]
            passages = _flag_duplicate_passages(pa.concat_batches(chunks), rule)
            yield pa.record_batch(
                [*passages.columns, _shuffle_keys(passages, limit)], routed_schema
            )

    def flag_and_reroute(routed: pa.RecordBatch, _: np.ndarray) -> Iterator[list]:
        passages = _flag_duplicate_passages(routed.drop_columns("route"), rule)
        yield [*passages.columns, _shuffle_keys(passages, limit)]

    def flag_and_filter(routed: pa.RecordBatch, _: np.ndarray) -> Iterator[list]:
        passages = _flag_duplicate_passages(routed.drop_columns("route"), rule)
        yield passages.filter(
            np.asarray(passages["repeated"]) | np.asarray(passages["contested"])
        ).columns

    # Shuffle keys depend on batch composition. Sort first so that routing is deterministic across task retries.
    routed = pieces.sortWithinPartitions(*_PIECE_KEY).mapInArrow(
        fingerprint_passages, routed_ddl
    )
    if needs_tree_aggregation(pieces):
        # A hot anchor appears in every batch. Salt and pre-aggregate so its task gets only a few rows per salt value.
        salted = routed.withColumn("route", xxhash64("route", lane()))
        routed = map_groups(
            salted, "route", flag_and_reroute, routed_ddl, order=schema.names
        )
    return map_groups(routed, "route", flag_and_filter, _PASSAGES_SCHEMA).drop(
        "digest", "stands_in"
    )


def _extract_passages(
    pieces: pa.RecordBatch, rule: RepeatRule, anchor_length: int
) -> list:
    """Split pieces into passages and return their columns, with each passage initially its own representative."""
    texts = Texts.of(pieces["text"])
    words = texts.words() if rule.of_words else None
    units, bounds = (
        (words.hashes(), words.bounds) if words else (texts.data, texts.bounds)
    )
    n_ngrams = rule.length - anchor_length + 1
    tiles = (
        units[start : start + _TILE_UNITS + rule.length - 1]
        for start in range(0, len(units) + 1, _TILE_UNITS)
    )
    anchors = np.concatenate(
        [
            _sliding_minimum(window_hashes(tile, anchor_length), n_ngrams)
            for tile in tiles
        ]
    )

    past_last_window = np.maximum(bounds[1:] - rule.length + 1, bounds[:-1])
    edges = np.unique(
        np.concatenate([equal_run_bounds(anchors), bounds, past_last_window])
    )
    in_bounds = edges[:-1] < past_last_window[rows_at(bounds, edges[:-1])]
    run_starts = edges[:-1][in_bounds]
    run_ends = edges[1:][in_bounds]
    # Periodic text can keep the same anchor indefinitely, so split its runs at the normal maximum passage length.
    n_splits = -((run_starts - run_ends) // n_ngrams)
    starts = np.repeat(run_starts, n_splits) + n_ngrams * concat_ranges(
        np.zeros_like(n_splits), n_splits
    )
    stops = (
        np.minimum(starts + n_ngrams, np.repeat(run_ends, n_splits)) + rule.length - 1
    )

    data = units.tobytes()
    rows = rows_at(bounds, starts)
    contents = [
        data[a:b]
        for a, b in zip(
            (starts * units.itemsize).tolist(), (stops * units.itemsize).tolist()
        )
    ]
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64)
    begin, end = (
        (words.starts[starts], words.ends[stops - 1]) if words else (starts, stops)
    )
    offsets = [
        (position - texts.bounds[rows]).astype(np.int32) for position in (begin, end)
    ]
    all_false = np.zeros(len(starts), bool)
    is_candidate = (
        all_false
        if rule.keep_first
        else _may_have_internal_repeats(contents, rule.length * units.itemsize)
    )
    keys = pieces.select(_PIECE_KEY).take(rows).columns
    return [
        *keys,
        *offsets,
        anchors[starts].view(np.int64),
        digests.view(np.int64),
        all_false,
        ~all_false,
        is_candidate,
    ]


def _may_have_internal_repeats(passages: list[bytes], window: int) -> np.ndarray:
    """Flag passages that may contain two identical windows.

    In such a passage, the substring shared by all of its windows must occur again at a later offset.
    """
    return np.array(
        [
            passage.rfind(passage[-window:window]) > len(passage) - window
            for passage in passages
        ],
        bool,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _flag_duplicate_passages(
    passages: pa.RecordBatch, rule: RepeatRule
) -> pa.RecordBatch:
    """Sort passages by anchor and update their flags. This is valid on any subset, so it also runs map-side."""
    anchors, digests, ids = (
        np.asarray(passages[name]) for name in ("anchor", "digest", "row_id")
    )
    order = np.lexsort((ids, ~np.asarray(passages["stands_in"]), digests, anchors))
    passages, anchors, digests, ids = (
        passages.take(order),
        anchors[order],
        digests[order],
        ids[order],
    )
    is_duplicate, is_representative, is_candidate = (
        np.asarray(passages[c]) for c in ("repeated", "stands_in", "contested")
    )

    digest_bounds = equal_run_bounds(anchors, digests)
    first_idx = digest_bounds[row_numbers(digest_bounds)]
    if rule.keep_first:
        is_duplicate = is_duplicate | (ids > ids[first_idx])
        is_representative = is_representative & ~is_duplicate
    else:
        is_duplicate = (
            is_duplicate | (np.diff(digest_bounds) > 1)[row_numbers(digest_bounds)]
        )
        is_representative = is_representative & (first_idx == np.arange(len(ids)))
    block_bounds = equal_run_bounds(anchors)
    needs_comparison = (row_sums(is_representative, block_bounds) > 1) | (
        row_sums(is_candidate, block_bounds) > 0
    )
    flags = [
        is_duplicate,
        is_representative,
        is_representative & needs_comparison[row_numbers(block_bounds)],
    ]
    return pa.record_batch([*passages.columns[: -len(flags)], *flags], passages.schema)


def _shuffle_keys(passages: pa.RecordBatch, limit: float) -> np.ndarray:
    """Return shuffle keys for sorted, flagged passages.

    The first ``limit`` representatives of each anchor are keyed by that anchor. The rest are hashed across tasks.
    """
    anchors, digests, is_representative = (
        np.asarray(passages[name]) for name in ("anchor", "digest", "stands_in")
    )
    keys = scramble(
        (digests + np.asarray(passages["row_hash"]) + np.arange(len(anchors))).view(
            np.uint64
        )
    )
    representatives = np.flatnonzero(is_representative)
    block_bounds = equal_run_bounds(anchors[representatives])
    routed_idx = representatives[
        np.arange(len(representatives)) - block_bounds[row_numbers(block_bounds)]
        < limit
    ]
    keys = keys.view(np.int64)
    keys[routed_idx] = anchors[routed_idx]
    return keys


def _passages_to_pieces(candidates: DataFrame, pieces: DataFrame) -> DataFrame:
    """Convert passages to pieces with their ``anchor``, skipping blocks in which every passage is already removed."""
    blocks = candidates.groupBy("anchor").agg(
        count("*").alias("n"), bool_and("repeated").alias("settled")
    )
    unresolved = join_group_values(
        candidates, blocks.filter("NOT settled").drop("settled"), ["anchor"]
    )
    # Duplicate rows would fan out in the join; both distinct steps reuse its partitioning. Keep pieces on the left so
    # that a long text is deserialized once rather than once per passage.
    joined = pieces.join(unresolved.repartition(*_PIECE_KEY).distinct(), _PIECE_KEY)
    text = substring("text", col("begin") + 1, col("end") - col("begin"))
    return (
        joined.withColumn("text", text)
        .distinct()
        .withColumns(
            {
                "base": col("base") + col("begin"),
                "crowded": col("n") > MAX_BLOCK_PASSAGES,
            }
        )
        .select(*_PIECE_KEY, "text", "anchor", "crowded")
    )


def _compare_blocks(passages: DataFrame, compare: Comparison) -> DataFrame:
    def find_duplicate_spans(
        blocks: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[list]:
        indices, begin, end = compare(blocks, bounds)
        *keys, base = blocks.select(_PIECE_KEY).take(indices).columns
        yield [
            *keys,
            *(
                (base.to_numpy() + position).astype(np.int32)
                for position in (begin, end)
            ),
        ]

    return map_groups(
        passages,
        "anchor",
        find_duplicate_spans,
        "row_id long, row_hash long, begin int, end int",
    )


def _remove_spans(documents: DataFrame, rule: RepeatRule) -> DataFrame:
    ddl = "doc_id long, n_units long, n_removed long, spans array<struct<begin: int, end: int>>, kept binary"
    schema = arrow_schema(ddl)

    def count_units(column: pa.Array) -> np.ndarray:
        texts = Texts.of(column)
        return np.diff(texts.words().bounds if rule.of_words else texts.bounds)

    def strip_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            spans = [_merge_spans(spans or ()) for spans in chunk["spans"].to_pylist()]
            deduped = pa.array(
                map(_bytes_outside_spans, chunk["text"].to_pylist(), spans), pa.binary()
            )
            n_units = count_units(chunk["text"])
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    n_units,
                    n_units - count_units(deduped),
                    spans,
                    deduped,
                ],
                schema,
            )

    return documents.mapInArrow(strip_spans, ddl)


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged = []
    for begin, end in spans:
        if merged and begin <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((begin, end))
    return merged


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[begin:end] for begin, end in zip(edges[::2], edges[1::2]))
