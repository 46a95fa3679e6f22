"""Exact counts of frequent word n-grams in a corpus, using Rabin-Karp fingerprints.

Nearly all n-grams are rare, so their text is only materialized once their fingerprint is known to be frequent:

1. Texts are persisted once as *blocks*: size-bounded, single-language chunks of dictionary-encoded words.
2. A polynomial rolling hash fingerprints every n-gram in a block. Occurrences with equal fingerprints are compared
   word by word, and matches are aggregated into one *entry*: a fingerprint, a count and a pointer to one occurrence.
3. A shuffle sums the counts by fingerprint, and the frequent entries are routed back to their blocks.
4. The pointers are decoded to text, and a second shuffle sums the counts by phrase.

A hash collision can only produce a false positive, which the last step filters out, so the result is always exact.
Entries are packed into one row per block and fingerprint *shard*. Only frequent phrases get their own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftright,
)

from densefit.functions.hashing import scramble
from densefit.llm.documents import map_groups, stored, text_chunks, sanitized_text
from densefit.llm.texts import Texts, counts_to_bounds, equal_run_bounds, concat_ranges

# Phrase delimiters: a phrase never spans these bytes. Spaces and tabs only delimit words.
BREAKS = b".,;:!?\n\v\f\r"
IS_BREAK = bytes(byte in BREAKS for byte in range(256))
IS_WORD_BYTE = bytes(byte not in BREAKS + b" \t" for byte in range(256))

UNKNOWN_LANGUAGE = "und"

BLOCK_BYTES = 12 << 20

# The high 32 bits of a fingerprint select its shard, and the low 32 bits are its key within that shard. Shards grow
# in number rather than size, so the collision rate is independent of corpus size.
ENTRIES_PER_SHARD = 1 << 21

# Must be odd to be invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15

BLOCKS_SCHEMA = "lang string, n long, vocabulary binary, codes binary"
POINTERS_SCHEMA = "shard long, block long, places binary, counts binary"
ENTRIES_SCHEMA = f"{POINTERS_SCHEMA}, fingerprints binary"
DECODED_SCHEMA = "shard long, lang string, lines string, counts binary"
PHRASES_SCHEMA = "lang string, phrase string, count long"


class PhraseCounts(NamedTuple):
    """``phrases`` has ``lang``, ``phrase`` and ``count``; ``totals`` has the word count ``n`` per ``lang``."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    documents: DataFrame, min_count: int = 30, max_words: int = 4
) -> PhraseCounts:
    """Count the n-grams of 1 to ``max_words`` words that occur at least ``min_count`` times in each ``lang``.

    ASCII letters are lowercased and words are joined by single spaces. Phrases never span documents, line breaks or
    any of ``.,;:!?``. A null lang becomes ``und``, and a null or empty text has no words. Texts are never truncated,
    and each needs about 15 times its size in memory. Overlapping occurrences and duplicate rows are all counted.
    Only the text and lang columns are read.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = documents.select(
        make_valid_utf8(lang).alias("lang"), sanitized_text().alias("text")
    )
    blocks = texts.sortWithinPartitions("lang").mapInArrow(
        _encode_blocks, BLOCKS_SCHEMA
    )
    blocks = stored(
        blocks.withColumn("block", monotonically_increasing_id()), "phrase-blocks"
    )

    n_words = blocks.agg(F.sum("n")).first()[0] or 0
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = n_partitions * (n_words // (n_partitions * ENTRIES_PER_SHARD) + 1)

    def filter_shards(rows: DataFrame, filter_fn: Callable, schema: str) -> DataFrame:
        def filter_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[list]:
            return (
                filter_fn(batch[start:end], min_count)
                for start, end in pairwise(bounds)
            )

        return map_groups(rows, "shard", filter_batch, schema, in_turn_by=col("shard"))

    # Process one n-gram size at a time to limit the disk space used by shuffle files.
    def build_pointers(size: int) -> DataFrame:
        entries = blocks.mapInArrow(
            partial(_emit_shard_entries, size=size, shards=n_shards), ENTRIES_SCHEMA
        )
        frequent = filter_shards(entries, _frequent_entries, POINTERS_SCHEMA)
        return stored(frequent, "phrase-pointers").withColumn("size", lit(size))

    pointers = reduce(DataFrame.union, map(build_pointers, range(1, max_words + 1)))
    with_pointers = blocks.unionByName(pointers, allowMissingColumns=True)
    partition_id = shiftright("block", 33)
    decoded = map_groups(
        with_pointers, "block", _decode_phrases, DECODED_SCHEMA, in_turn_by=partition_id
    )
    phrases = stored(
        filter_shards(decoded, _frequent_phrases, PHRASES_SCHEMA), "phrases"
    )
    return PhraseCounts(phrases, blocks.groupBy("lang").agg(F.sum("n").alias("n")))


def fingerprints(values: np.ndarray, size: int) -> np.ndarray:
    """Hash each window of ``size`` values as ``sum(window[j] * BASE**j) % 2**64``, using prefix sums."""
    terms = np.cumprod(np.full(len(values), BASE, np.uint64))
    terms *= values
    prefix_sums = np.cumulative_sum(terms, include_initial=True)
    hashes = prefix_sums[size:] - prefix_sums[:-size]
    hashes *= np.cumprod(np.full(len(hashes), pow(BASE, -1, 1 << 64), np.uint64))
    return hashes


@dataclass(frozen=True)
class _Block:
    """Dictionary-encoded text. ``words`` indexes ``vocabulary``; ``is_last`` flags words before a phrase boundary."""

    lang: str
    vocabulary: pa.Array
    words: np.ndarray
    is_last: np.ndarray

    @classmethod
    def of_texts(cls, lang: str, column: pa.Array) -> _Block:
        texts = Texts.of(pc.ascii_lower(column))
        words = texts.words(IS_WORD_BYTE)
        is_last = np.zeros(len(words.starts) + 1, bool)
        is_last[
            np.searchsorted(words.starts, np.flatnonzero(texts.marked(IS_BREAK)))
        ] = True
        is_last[words.bounds] = True
        encoded = words.coded()
        return cls(lang, encoded.dictionary, encoded.indices.to_numpy(), is_last[1:])

    @classmethod
    def of_row(cls, rows: pa.RecordBatch, row_idx: int) -> _Block:
        codes = np.frombuffer(rows["codes"][row_idx].as_buffer(), "<i4")
        vocabulary = pc.split_pattern(rows["vocabulary"][row_idx], " ").values.cast(
            pa.string()
        )
        return cls(
            rows["lang"][row_idx].as_py(),
            vocabulary,
            codes >> 1,
            (codes & 1).astype(bool),
        )

    def to_row(self) -> pa.RecordBatch:
        vocabulary = _join_strings(self.vocabulary, [0, len(self.vocabulary)], " ")
        codes = (self.words << 1 | self.is_last).astype("<i4").tobytes()
        payload = {"vocabulary": vocabulary.cast(pa.binary()), "codes": [codes]}
        return pa.record_batch({"lang": [self.lang], "n": [len(self.words)]} | payload)

    def entries(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint, one position and the count of each n-gram of ``size`` words.

        Entries are sorted by the fingerprint's high 32 bits. If colliding n-grams are interleaved, an n-gram's count
        is split across several entries.
        """
        seed = np.uint64(xxhash.xxh3_64_intdigest(self.lang.encode()))
        hashes = fingerprints(
            scramble(Texts.of(self.vocabulary).words(IS_WORD_BYTE).hashes() ^ seed)[
                self.words
            ],
            size,
        )
        crosses_boundary = np.zeros(len(hashes), bool)
        for offset in range(size - 1):
            crosses_boundary |= self.is_last[offset:][: len(hashes)]

        # Pack each position into the low bits of its sort key so it can be recovered after sorting.
        position_mask = np.uint64((1 << len(self.words).bit_length()) - 1)
        keys = (hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64))[
            ~crosses_boundary
        ]
        keys.sort()
        positions = (keys & position_mask).view(np.int64)
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = (keys[1:] ^ keys[:-1]) > position_mask
        for offset in range(size):
            words = self.words[offset:][positions]
            is_group_start[1:-1] |= words[1:] != words[:-1]
        bounds = np.flatnonzero(is_group_start)
        positions = positions[bounds[:-1]]
        return hashes[positions], positions, np.diff(bounds)

    def phrases_at(self, places: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return _join_strings(
            self.vocabulary.take(self.words[concat_ranges(places, sizes)]),
            counts_to_bounds(sizes),
            " ",
        )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode texts into single-language blocks. The input must be sorted by lang."""
    lang, buffer, buffered_bytes = None, [], 0
    for chunk in text_chunks(batches):
        for start, end in pairwise(
            equal_run_bounds(chunk["lang"].dictionary_encode().indices.to_numpy())
        ):
            if buffer and (
                buffered_bytes >= BLOCK_BYTES or chunk["lang"][start].as_py() != lang
            ):
                yield _Block.of_texts(lang, pa.concat_arrays(buffer)).to_row()
                buffer, buffered_bytes = [], 0
            lang = chunk["lang"][start].as_py()
            buffer.append(chunk["text"][start:end])
            buffered_bytes += buffer[-1].nbytes
    if buffer:
        yield _Block.of_texts(lang, pa.concat_arrays(buffer)).to_row()


def _emit_shard_entries(
    batches: Iterator[pa.RecordBatch], size: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block and shard, with its entries packed as 32-bit integers."""
    for batch in batches:
        for row_idx, block_id in enumerate(batch["block"].to_pylist()):
            hashes, positions, counts = _Block.of_row(batch, row_idx).entries(size)
            shard_ids = ((hashes >> 32) * shards >> 32).view(np.int64)
            bounds = equal_run_bounds(shard_ids)
            keys = {
                "shard": shard_ids[bounds[:-1]],
                "block": np.full(len(bounds) - 1, block_id),
            }
            entries = {"places": positions, "counts": counts, "fingerprints": hashes}
            yield pa.record_batch(
                keys | {name: _pack(values, bounds) for name, values in entries.items()}
            )


def _frequent_entries(shard: pa.RecordBatch, min_count: int) -> list:
    """Filter a shard to the entries whose fingerprint has a total count of at least ``min_count``."""
    hashes, positions, counts = (
        _unpack(shard[name]) for name in ("fingerprints", "places", "counts")
    )
    keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    order = keys.astype(np.uint32)
    group_bounds = equal_run_bounds(keys >> 32)
    totals = np.diff(counts_to_bounds(counts[order])[group_bounds])
    frequent_idx = np.sort(order[np.repeat(totals >= min_count, np.diff(group_bounds))])
    bounds = np.searchsorted(frequent_idx, _entry_bounds(shard))
    columns = (
        shard["shard"],
        shard["block"],
        _pack(positions[frequent_idx], bounds),
        _pack(counts[frequent_idx], bounds),
    )
    return [column.filter(np.diff(bounds) > 0) for column in columns]


def _decode_phrases(rows: pa.RecordBatch, block_bounds: np.ndarray) -> Iterator[list]:
    """Decode pointers into newline-delimited phrases, with one row per block and shard."""
    for start, end in pairwise(block_bounds):
        block_rows = rows[start:end].sort_by("shard")
        block = _Block.of_row(block_rows, len(block_rows) - 1)
        pointers = block_rows[:-1]
        bounds = _entry_bounds(pointers)
        shard_bounds = equal_run_bounds(pointers["shard"].to_numpy())
        phrases = block.phrases_at(
            _unpack(pointers["places"]),
            pointers["size"].to_numpy().repeat(np.diff(bounds)),
        )
        lines = _join_strings(phrases, bounds[shard_bounds], "\n")
        counts = _pack(_unpack(pointers["counts"]), bounds[shard_bounds])
        yield [
            pointers["shard"].take(shard_bounds[:-1]),
            pa.repeat(block.lang, len(lines)),
            lines,
            counts,
        ]


def _frequent_phrases(shard: pa.RecordBatch, min_count: int) -> list:
    lines = pc.split_pattern(shard["lines"], "\n")
    langs = shard["lang"].take(lines.value_parent_indices())
    counts = _unpack(shard["counts"]).astype(np.int64)
    entries = pa.table({"lang": langs, "phrase": lines.flatten(), "count": counts})
    totals = entries.group_by(["lang", "phrase"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    frequent = totals.filter(pc.greater_equal(totals["count_sum"], min_count))
    return [frequent[name].combine_chunks() for name in ("lang", "phrase", "count_sum")]


def _entry_bounds(rows: pa.RecordBatch) -> np.ndarray:
    return counts_to_bounds(pc.binary_length(rows["counts"]).to_numpy() // 4)


def _join_strings(strings: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.asarray(bounds, np.int32), strings), separator
    )


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of each value into a binary column, split into rows at ``bounds``."""
    return (
        Texts(values.astype("<u4").view(np.uint8), 4 * bounds)
        .cut(4 * bounds)
        .cast(pa.binary())
    )


def _unpack(column: pa.Array) -> np.ndarray:
    return Texts.of(column).data.view("<u4")
