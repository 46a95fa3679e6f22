"""Language identification with span-level labels for mixed-language text.

Text is split into words at whitespace and script changes. A word's candidate languages are those that use its script.
Each candidate is scored from character n-gram frequencies, and Viterbi decoding picks the label sequence with the best
total score, with a penalty for each language switch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct

from densefit.frames import collect_bounded, max_model_rows
from densefit.llm.documents import (
    LARGE_CHUNK_BYTES,
    annotate,
    text_chunks,
    sanitized_text,
)
from densefit.llm.texts import (
    Texts,
    Words,
    equal_run_bounds,
    padded_code_points,
    concat_ranges,
    row_numbers,
    row_sums,
    rows_at,
    window_hashes,
    window_starts,
)

UNDETERMINED = "und"

# Inclusive Unicode code point ranges for each script. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
SCRIPTS = len(SCRIPT_RANGES) + 1

GRAM_LENGTHS = (1, 2, 3, 4)
# N-gram hash width in bits. Models with more languages use fewer bits to keep their size bounded.
MIN_GRAM_BITS, MAX_GRAM_BITS = 10, 16
# A language is considered to use a script if at least this fraction of its words are written in it.
MIN_SCRIPT_SHARE = 0.02
# Cap on one word's cost for a candidate language, so that a name or loanword doesn't start a new span.
MAX_WORD_COST = 6.0


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-frequencies and a script mask for each language, in alphabetical order of language."""

    languages: tuple[str, ...]
    log_frequencies: np.ndarray
    scripts: np.ndarray

    def word_scores(self, vocab: pa.Array) -> np.ndarray:
        """Return each language's log-probability for each word, or -inf if it doesn't use the word's script."""
        code_points, bounds = padded_code_points(vocab)
        scores = np.zeros((len(self.languages), len(vocab)), np.float32)
        for buckets, ngram_bounds in _hashed_ngrams(
            code_points, bounds, self.log_frequencies.shape[1]
        ):
            for lang_scores, log_freqs in zip(scores, self.log_frequencies):
                lang_scores += row_sums(
                    log_freqs[buckets], ngram_bounds, np.float32
                ) / len(GRAM_LENGTHS)
        is_candidate = self.scripts[:, _word_scripts(code_points, bounds)]
        log_norm = np.logaddexp.reduce(np.where(is_candidate, scores, -np.inf), axis=0)
        return np.ascontiguousarray(
            np.where(
                is_candidate, np.maximum(scores - log_norm, -MAX_WORD_COST), -np.inf
            ).T
        )


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model by counting n-grams and scripts per ``lang``. Rows with a null lang or no letters are ignored.

    Each task pre-aggregates its counts, so only model-sized tables are shuffled. At most 16,384 languages are allowed.
    """
    labelled = documents.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).filter("lang IS NOT NULL")
    distinct_langs = collect_bounded(
        labelled.select("lang").distinct(), 1 << MIN_GRAM_BITS, "languages"
    )
    languages = sorted(distinct_langs["lang"].to_pylist())
    num_buckets = 1 << min(
        max_model_rows(len(languages) or 1).bit_length() - 1, MAX_GRAM_BITS
    )
    width = num_buckets + SCRIPTS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), width))
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                for chunk in text_chunks(
                    [batch.filter(pc.equal(batch["lang"], language))], LARGE_CHUNK_BYTES
                ):
                    totals[languages.index(language.as_py())] += _count_features(
                        chunk["text"], num_buckets
                    )
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_idx, "total": totals.ravel()[nonzero_idx]}
        )

    totals = (
        labelled.mapInArrow(count_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    counts = np.bincount(
        *(column.to_numpy() for column in totals.columns), len(languages) * width
    ).reshape(-1, width)
    has_data = counts.any(axis=1)
    ngram_freqs, script_freqs = (
        x / x.sum(axis=1, keepdims=True)
        for x in np.hsplit(counts[has_data], [num_buckets])
    )
    # Smooth after normalizing so that an unseen n-gram costs the same in every language, regardless of training size.
    log_frequencies = np.log(ngram_freqs + 0.01 / num_buckets).astype(np.float32)
    trained_languages = tuple(
        language for language, is_trained in zip(languages, has_data) if is_trained
    )
    return LanguageModel(
        trained_languages, log_frequencies, script_freqs >= MIN_SCRIPT_SHARE
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` columns, computed from the full text and no other column.

    Each span has a ``lang``, a ``start`` and an exclusive ``end`` in code points. ``lang_pred`` is the language whose
    spans contain the most letters, with ties broken alphabetically. ``score`` is the fraction of all letters in those
    spans, each weighted by that language's probability for its word. It is low for mixed text and 0 for an unknown
    script.

    If the text is null or has no letters, or the model has no languages, the result is ``und`` with score 0 and no
    spans. Each text is labelled by a single task, regardless of length. Rows are processed independently, so
    duplicates are kept and get identical results.
    """
    ddl = "lang_pred string, score double, lang_spans array<struct<lang: string, start: int, end: int>>"
    return annotate(
        documents,
        ddl,
        lambda texts: _identify(texts, model, switch_penalty),
        LARGE_CHUNK_BYTES,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep the documents that have a detected language scoring at least ``min_score``, leaving them unchanged.

    The default accepts an even mix of four known languages. If the model has no languages, nothing is filtered out.
    """
    if not model.languages:
        return documents
    identified = identify_languages(
        documents.select(struct("*").alias("row"), "text"), model
    )
    return identified.filter(
        (size("lang_spans") > 0) & (col("score") >= min_score)
    ).select("row.*")


def viterbi_decode(
    scores: np.ndarray, word_ids: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi path for each sequence of ``word_ids``, which index ``scores``. Vectorized over sequences."""
    lengths = np.diff(bounds)
    starts = bounds[np.argsort(-lengths)]
    active_counts = (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
    # Path scores are relative to each sequence's best, so switching to any label starts from -penalty.
    path_scores = np.zeros((len(lengths), scores.shape[1]), np.float32)
    backpointers = []
    for step, num_active in enumerate(active_counts):
        active = path_scores[:num_active]
        backpointers.append((active >= -penalty, active.argmax(axis=1)))
        np.maximum(active, -penalty, out=active)
        active += scores[word_ids[starts[:num_active] + step]]
        active -= active.max(axis=1, keepdims=True)

    labels = np.empty(len(word_ids), np.int16)
    current = path_scores.argmax(axis=1)
    rows = np.arange(len(lengths))
    for step, num_active in reversed(list(enumerate(active_counts))):
        keeps_label, best = backpointers.pop()
        labels[starts[:num_active] + step] = current[:num_active]
        current[:num_active] = np.where(
            keeps_label[rows[:num_active], current[:num_active]],
            current[:num_active],
            best,
        )
    return labels


def _identify(column: pa.Array, model: LanguageModel, penalty: float) -> list:
    num_rows = len(column)
    num_langs = len(model.languages)
    if not num_langs:
        return [[UNDETERMINED] * num_rows, np.zeros(num_rows), [[]] * num_rows]
    texts = Texts.of(column)
    words = _single_script_words(texts)
    vocab, word_ids = texts.spellings(words.starts)
    word_lengths = pc.utf8_length(vocab).to_numpy()
    nonempty_idx = np.flatnonzero(word_lengths[word_ids])
    word_ids, bounds = word_ids[nonempty_idx], np.searchsorted(
        nonempty_idx, words.bounds
    )

    scores = model.word_scores(vocab)
    is_known = np.isfinite(scores).any(axis=1, keepdims=True)
    labels = viterbi_decode(np.where(is_known, scores, 0), word_ids, bounds, penalty)

    rows = row_numbers(bounds)
    span_bounds = equal_run_bounds(rows, labels)
    first = span_bounds[:-1]
    last = span_bounds[1:] - 1
    flat_idx = rows[first] * num_langs + labels[first]
    letter_counts, weighted_counts = (
        np.bincount(
            flat_idx, row_sums(weights, span_bounds, float), num_rows * num_langs
        ).reshape(num_rows, num_langs)
        for weights in (
            word_lengths[word_ids],
            word_lengths[word_ids] * np.exp(scores[word_ids, labels]),
        )
    )
    best_lang = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    score = np.minimum(
        weighted_counts[np.arange(num_rows), best_lang] / np.maximum(total_letters, 1),
        1,
    )

    names = pa.array([*model.languages, UNDETERMINED])
    offsets = np.stack(
        [
            texts.bounds[rows[first]],
            words.starts[nonempty_idx[first]],
            words.ends[nonempty_idx[last]],
        ]
    )
    text_start, start, end = texts.code_points_before(offsets).astype(np.int32)
    fields = pa.record_batch(
        {
            "lang": names.take(labels[first]),
            "start": start - text_start,
            "end": end - text_start,
        }
    )
    lang_spans = pa.ListArray.from_arrays(
        np.searchsorted(first, bounds).astype(np.int32), fields.to_struct_array()
    )
    return [
        names.take(np.where(total_letters > 0, best_lang, num_langs)),
        score,
        lang_spans,
    ]


def _count_features(column: pa.Array, num_buckets: int) -> np.ndarray:
    """Return the texts' n-gram counts per hash bucket, followed by their word counts per script."""
    texts = Texts.of(column)
    vocab, word_ids = texts.spellings(_single_script_words(texts).starts)
    code_points, bounds = padded_code_points(vocab)
    counts = np.bincount(word_ids, minlength=len(vocab)) * (np.diff(bounds) > 2)
    ngrams = (
        np.bincount(ids, counts[row_numbers(rows)], num_buckets)
        for ids, rows in _hashed_ngrams(code_points, bounds, num_buckets)
    )
    return np.append(
        sum(ngrams), np.bincount(_word_scripts(code_points, bounds), counts, SCRIPTS)
    )


def _hashed_ngrams(
    code_points: np.ndarray, bounds: np.ndarray, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for length in GRAM_LENGTHS:
        starts, ngram_bounds = window_starts(bounds, length)
        yield (
            window_hashes(code_points, length)[starts] >> 65 - num_buckets.bit_length()
        ).view(np.int64), ngram_bounds


def _single_script_words(texts: Texts) -> Words:
    """Tokenize the texts, also splitting words wherever the script changes from one letter to the next."""
    words = texts.words()
    non_latin = np.flatnonzero(
        texts.data >= chr(SCRIPT_RANGES["Greek"][0][0]).encode()[0]
    )
    if not len(non_latin):
        return words
    candidates = np.unique(rows_at(words.starts, non_latin))
    offsets = concat_ranges(
        words.starts[candidates], words.ends[candidates] - words.starts[candidates]
    )
    code_points = np.frombuffer(
        texts.data[offsets].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    letters = [
        cp
        for cp in np.unique(code_points).tolist()
        if unicodedata.category(chr(cp)) in ("Lu", "Ll", "Lo")
    ]
    is_letter = np.isin(code_points, letters)
    offsets = offsets[texts.data[offsets] & 0xC0 != 0x80][is_letter]
    scripts = _scripts(code_points[is_letter])
    return words.cut_at(
        offsets[1:][
            (np.diff(scripts) != 0) & (np.diff(rows_at(words.starts, offsets)) == 0)
        ]
    )


def _word_scripts(code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return _scripts(code_points[(bounds[:-1] + bounds[1:]) // 2])


def _scripts(code_points: np.ndarray) -> np.ndarray:
    blocks = [
        (*block, script)
        for script, ranges in enumerate(SCRIPT_RANGES.values())
        for block in ranges
    ]
    first, last, script = np.array(sorted(blocks)).T
    block = np.searchsorted(first, code_points, "right") - 1
    return np.where(
        (block >= 0) & (code_points <= last[block]), script[block], SCRIPTS - 1
    )
