"""Detect benchmark items in training text, including edited copies, using rare n-gram seeds and local alignment.

Matching ignores case and punctuation. A first pass counts the benchmark's words in the corpus. N-gram rarity is
estimated from word frequencies, assuming independence, so an item stays rare however often it is copied. An item's
seeds are its shortest rare n-grams, down to unigrams, which are likely to survive even heavy editing. Each task joins
its documents' n-grams to the seeds and aligns the passage around each hit with the item. Passages that share too few
words with the item to reach the score threshold are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from densefit.functions.hashing import scramble
from densefit.llm.documents import (
    annotate,
    annotate_sequentially,
    text_chunks,
    sanitized_text,
)
from densefit.llm.texts import (
    HashIndex,
    counts_to_bounds,
    equal_run_bounds,
    normalized_words,
    chunk_ranges,
    concat_ranges,
    row_numbers,
    rows_at,
    window_starts,
)

# Alignment scores per word.
MATCH, MISMATCH, GAP = 2, -1, -1
# Approximate amount of benchmark text shipped to each task. Larger benchmarks are processed one page at a time.
PAGE_BYTES = 1 << 22

# An n-gram is rare if its expected corpus frequency is at most RARE_SHARE or its expected count is at most RARE_COUNT.
RARE_SHARE, RARE_COUNT = 2e-7, 16
# Number of hash bits that select a word's bucket in the count table.
WORD_BITS = 22

# Approximate batch size for seed hits and passage words.
_ENTRIES_AT_ONCE = 1 << 17
_MATCHES = (
    "array<struct<item_id: long, similarity: double, first_word: int, end_word: int>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    min_words: int = 8,
    enough_words: int = 25,
    seed_words: int = 3,
) -> DataFrame:
    """Add a ``leaks`` column of the ``benchmark`` items (``item_id``, ``text``) found in each text, sorted by item_id.

    Each leak reports its best Smith-Waterman alignment: ``similarity`` (the score divided by that of a verbatim copy),
    ``first_word`` and the exclusive ``end_word``. Ties go to the earliest alignment. An item has leaked if its
    similarity is at least ``min_similarity`` or its score reaches that of ``enough_words`` matching words. A partial
    match must reach the score of ``min_words`` matching words. Every match must contain a seed: a rare n-gram of up to
    ``seed_words`` words, or one from the rarer half of the item's n-grams of exactly that length. Items shorter than
    ``seed_words`` are only detected if they are rare.

    Null and empty texts never match, and duplicate items count once. Duplicate documents are kept and get identical
    results. Each text is searched by a single task, regardless of length. After the counting pass, the corpus is
    scanned once per benchmark page. With a single page the corpus is never shuffled; with several, each page's leaks
    are materialized and joined back to the documents at the end.
    """
    items = benchmark.select(
        col("item_id").cast("long"), sanitized_text().alias("text")
    )
    num_pages = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / PAGE_BYTES
    )
    counts = WordCounts.of(documents, among=WordCounts.of(items).cells > 0)

    def build_index(page: int) -> _ItemIndex:
        is_on_page = (pmod(xxhash64("item_id", "text"), lit(num_pages)) == page) & (
            col("text") != ""
        )
        index = _ItemIndex(
            items.filter(is_on_page).distinct().toArrow(), seed_words, counts
        )
        index.require(min_similarity, min_words, enough_words)
        return index

    rows = documents.select(struct("*").alias("row"), "text")
    if num_pages == 1:
        annotated = annotate(rows, f"leaks {_MATCHES}", build_index(0).search)
    else:
        annotated = annotate_sequentially(
            rows, "leaks", _MATCHES, (build_index(i).search for i in range(num_pages))
        )
    return annotated.select(
        col("row").withField("leaks", array_sort("leaks")).alias("row")
    ).select("row.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags with ``options``, leaving the rest unchanged."""
    annotated = find_contamination(
        documents.select(struct("*").alias("document"), "text"), benchmark, **options
    )
    return annotated.filter(size("leaks") == 0).select("document.*")


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score, and that alignment's start and end in the passage.

    Each cell packs its score times ``scale`` with the alignment's start column, so no traceback is needed.
    Gap penalties are linear, so the gaps along a row reduce to a running maximum.
    """
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    gap_offsets = -GAP * scale * initial_row
    row, best = initial_row, initial_row.copy()
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_offsets) - gap_offsets
        np.maximum(best, row, out=best)
    end = int(np.argmax(best // scale))
    return *divmod(int(best[end]), scale), end


@dataclass(frozen=True)
class WordCounts:
    """Word counts per hash bucket (``cells``) and the ``total`` number of words."""

    cells: np.ndarray
    total: int

    @classmethod
    def of(cls, documents: DataFrame, among: np.ndarray | None = None) -> WordCounts:
        """Count words, optionally only for buckets set in the ``among`` mask. Each task pre-aggregates its counts."""
        num_buckets = 1 << WORD_BITS
        packed_mask = np.packbits(
            np.ones(num_buckets + 1, bool) if among is None else np.append(among, True)
        )

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            is_selected = np.unpackbits(packed_mask).view(bool)
            totals = np.zeros(num_buckets + 1, np.int64)
            for chunk in text_chunks(batches):
                buckets = cls.cells_of(normalized_words(chunk["text"]).hashes())
                np.add.at(totals, buckets[is_selected[buckets]], 1)
                totals[num_buckets] += len(buckets)
            buckets = np.flatnonzero(totals)
            yield pa.record_batch({"cell": buckets, "n": totals[buckets]})

        partial_counts = documents.select(sanitized_text().alias("text")).mapInArrow(
            count_words, "cell long, n long"
        )
        bucket_counts = partial_counts.groupBy("cell").sum("n").toArrow()
        totals = np.bincount(
            bucket_counts[0].to_numpy(), bucket_counts[1].to_numpy(), num_buckets + 1
        )
        return cls(totals[:num_buckets], int(totals[num_buckets]))

    @staticmethod
    def cells_of(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - WORD_BITS).view(np.int64)

    def shares(self, hashes: np.ndarray) -> np.ndarray:
        return self.cells[self.cells_of(hashes)] / max(self.total, 1)

    def rare_share(self) -> float:
        return max(RARE_SHARE, RARE_COUNT / max(self.total, 1))


def _gram_hashes(word_hashes: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every position, for each length from 1 to ``max_length``."""
    yield (ngrams := word_hashes)
    for length in range(2, max_length + 1):
        yield (ngrams := scramble(ngrams[:-1]) + word_hashes[length - 1 :])


class _ItemIndex:
    """Search index over the words and seeds of one page of benchmark items."""

    def __init__(self, items: pa.Table, seed_words: int, counts: WordCounts):
        words = normalized_words(items["text"].combine_chunks())
        self.item_ids = items["item_id"].to_pylist()
        self.seed_words = seed_words
        self.words = words.hashes()
        self.bounds = words.bounds
        self.lengths = np.diff(words.bounds)
        word_keys, self.repeats = np.unique(
            self.words + row_numbers(self.bounds).view(np.uint64), return_counts=True
        )
        self.held = HashIndex(scramble(word_keys))

        ngrams, starts = map(np.concatenate, zip(*self._rare_grams(counts)))
        items = rows_at(self.bounds, starts)
        seed_idx = np.unique(ngrams + items.view(np.uint64), return_index=True)[1]
        seed_idx = seed_idx[np.argsort(starts[seed_idx])]
        self.seeds = ngrams[seed_idx]
        self.seed_items = items[seed_idx]
        self.seed_offsets = starts[seed_idx] - self.bounds[items[seed_idx]]
        self.known = HashIndex(np.unique(ngrams))

    def _rare_grams(
        self, counts: WordCounts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield seed hashes and start positions for each length, skipping n-grams that contain a shorter seed."""
        word_freqs = counts.shares(self.words)
        probs = np.ones(len(word_freqs) + 1)
        contains_seed = np.zeros(len(word_freqs) + 1, bool)
        for length, ngrams in enumerate(_gram_hashes(self.words, self.seed_words), 1):
            probs = probs[:-1] * word_freqs[length - 1 :]
            contains_seed = contains_seed[:-1] | contains_seed[1:]
            starts, bounds = window_starts(self.bounds, length)
            is_rare = probs[starts] <= counts.rare_share()
            items = row_numbers(bounds)
            if length == self.seed_words:
                rarest_first = np.lexsort((probs[starts], items))
                is_rare[
                    rarest_first[
                        2 * np.arange(len(starts)) < (bounds[:-1] + bounds[1:])[items]
                    ]
                ] = True
            seed_starts = starts[is_rare & ~contains_seed[starts]]
            contains_seed[seed_starts] = True
            yield ngrams[seed_starts], seed_starts

    def require(self, min_similarity: float, min_words: int, enough_words: int) -> None:
        """Set the minimum alignment score at which each item counts as leaked."""
        required_words = np.minimum(
            np.clip(min_similarity * self.lengths, min_words, enough_words),
            self.lengths,
        )
        self.min_scores = MATCH * required_words

    def search(self, column: pa.Array) -> list[list]:
        """Return a single result column listing the leaks found in each text."""
        words = normalized_words(column)
        hashes = words.hashes()
        best = [{} for _ in range(len(column))]
        for row, item, first, last in self._seeded_passages(hashes, words.bounds):
            item_words = self.words[self.bounds[item] : self.bounds[item + 1]]
            score, start, end = local_alignment(item_words, hashes[first:last])
            similarity = score / (MATCH * self.lengths[item])
            offset = first - words.bounds[row]
            if score >= self.min_scores[item] and (
                item not in best[row] or similarity > best[row][item][1]
            ):
                best[row][item] = (
                    self.item_ids[item],
                    similarity,
                    offset + start,
                    offset + end,
                )
        return [[list(leaks.values()) for leaks in best]]

    def _seeded_passages(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield the row, item and word range of each candidate passage around the seed hits.

        Ranges are padded to allow for insertions, and overlapping ranges are merged.
        """
        for rows, items, item_starts in self._hits(hashes, bounds):
            order = np.lexsort((item_starts, items, rows))
            rows = rows[order]
            items = items[order]
            item_starts = item_starts[order]
            first = np.maximum(item_starts - self.lengths[items], bounds[rows])
            last = np.minimum(item_starts + 2 * self.lengths[items], bounds[rows + 1])
            merged = equal_run_bounds(rows, items, np.cumsum(first > np.roll(last, 1)))
            passages = np.stack(
                [
                    rows[merged[:-1]],
                    items[merged[:-1]],
                    first[merged[:-1]],
                    last[merged[1:] - 1],
                ]
            )
            for start, end in chunk_ranges(
                counts_to_bounds(passages[3] - passages[2]), _ENTRIES_AT_ONCE
            ):
                batch = passages[:, start:end]
                yield from batch.T[
                    self._score_limits(hashes, *batch[1:]) >= self.min_scores[batch[1]]
                ].tolist()

    def _hits(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row, item and implied item start of every seed hit, in batches that never split an item."""
        matches = []
        for length, ngrams in enumerate(_gram_hashes(hashes, self.seed_words), 1):
            positions = self.known.find(ngrams)[0]
            positions = positions[
                positions + length <= bounds[rows_at(bounds, positions) + 1]
            ]
            matches.append((ngrams[positions], positions))
        ngrams, positions = map(np.concatenate, zip(*matches))
        order = np.argsort(ngrams)
        ngrams = ngrams[order]
        positions = positions[order]
        rows = rows_at(bounds, positions)
        ngram_bounds = equal_run_bounds(ngrams)
        seeds, idx = HashIndex(ngrams[ngram_bounds[:-1]]).find(self.seeds)
        counts = np.diff(ngram_bounds)[idx]
        item_bounds = equal_run_bounds(self.seed_items[seeds])
        for start, end in chunk_ranges(
            counts_to_bounds(counts)[item_bounds], _ENTRIES_AT_ONCE
        ):
            span = slice(item_bounds[start], item_bounds[end])
            hits = concat_ranges(ngram_bounds[idx[span]], counts[span])
            hit_seeds = np.repeat(seeds[span], counts[span])
            yield rows[hits], self.seed_items[hit_seeds], positions[
                hits
            ] - self.seed_offsets[hit_seeds]

    def _score_limits(
        self, hashes: np.ndarray, items: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the alignment score of each passage against its item.

        A word can match at most as many times as it occurs in both. In addition, between two shared words, every
        passage word that is absent from the item costs a mismatch or a gap.
        """
        passages = row_numbers(counts_to_bounds(last - first))
        positions, words = self.held.find(
            scramble(
                hashes[concat_ranges(first, last - first)]
                + items[passages].view(np.uint64)
            )
        )
        passages = passages[positions]
        pairs, counts = np.unique(passages << 32 | words, return_counts=True)
        max_matches = np.bincount(
            pairs >> 32,
            np.minimum(counts, self.repeats[pairs & 0xFFFFFFFF]),
            len(items),
        )

        # Maximum subarray sum. The prefix sums drop far enough between passages that no best segment spans two.
        prior_hits = np.arange(len(positions))
        prefix_sums = MATCH * (prior_hits - len(positions) * passages) + max(
            MISMATCH, GAP
        ) * (positions - prior_hits)
        max_segment_scores = np.zeros(len(items), np.int64)
        np.maximum.at(
            max_segment_scores,
            passages,
            prefix_sums - np.minimum.accumulate(prefix_sums) + MATCH,
        )
        return np.minimum(MATCH * max_matches, max_segment_scores)
