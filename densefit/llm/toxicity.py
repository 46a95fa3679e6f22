"""Toxicity scoring with a support vector machine (SVM) over the subsequence string kernel.

Training uses multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002): every sentence of a clean text is
labelled clean, the most toxic sentence of a toxic text is labelled toxic, and each sentence is represented by its most
toxic word. Training alternates between selecting those words and fitting the SVM.

A text is scored by pooling its top few word margins, so an insult is not diluted in a long text. The pooling weights
are also learned: if clean texts occasionally contain a borderline word, a second one is needed to classify a text as
toxic. A single word is sufficient if it scores above those borderline words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, lit, octet_length, xxhash64

from densefit.frames import create_local_df
from densefit.llm.documents import LARGE_CHUNK_BYTES, annotate, stored, sanitized_text
from densefit.llm.string_kernel import (
    KernelMachine,
    fit_kernel_machine,
    minimize_squared_hinge,
)
from densefit.llm.texts import (
    Texts,
    counts_to_bounds,
    equal_run_bounds,
    padded_code_points,
    concat_ranges,
    row_numbers,
    window_hashes,
    window_starts,
)
from densefit.operators.partitioning import top_n_rows

SENTENCE_BREAK = re.compile(r"\n|(?<=\S\S[.!?])\s")
# Minimum number of consecutive single characters that are treated as one spaced-out word.
MIN_SPACED_LETTERS = 4
# Longer runs without whitespace are scored in chunks of this size.
MAX_WORD_BYTES = 48
# Hard negatives added per training round: the clean words that the current model scores as most toxic.
HARD_WORDS_PER_ROUND = 1500
# Texts larger than this fraction of the sample's byte budget are only considered after the shorter ones.
OVERSIZED_SHARE = 1 / 16
PRIOR_NGRAM_LENGTHS = (4, 5, 6)
MIN_TOXIC_ODDS_RATIO = 20
POOLED_WORDS = 3
# Lower margins are clipped to this value. It also pads texts with fewer than POOLED_WORDS words.
CLEAN_MARGIN = -1.0
# A single toxic word flags a text if its margin exceeds, by this lead, that of all but this fraction of clean texts.
LONE_WORD_LEAD, LONE_WORD_SHARE = 0.1, 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM (``machine``) and the parameters for pooling a text's top margins."""

    machine: KernelMachine
    weights: np.ndarray
    bias: float
    lone_margin: float = 0.0

    def pooled(self, top_margins: np.ndarray) -> np.ndarray:
        """Return, per text, the greater of its linear pooling score and its top margin minus ``lone_margin``."""
        return np.maximum(
            top_margins @ self.weights + self.bias, top_margins[:, 0] - self.lone_margin
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
    **options,
) -> ToxicityModel:
    """Train on a sample of the documents with a ``toxic`` label, passing ``options`` to :func:`fit_sentences`.

    Samples up to half of ``max_rows`` per class by a hash of ``doc_id``, then keeps as many whole texts as fit in
    ``max_bytes``. Raises ``ValueError`` if that eliminates a class. Null labels and ids are ignored, rows are
    deduplicated, and a document with both labels is treated as toxic.
    """
    sample_key = xxhash64(lit(seed), "doc_id")
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    clean, toxic = (
        top_n_rows(
            valid_labels.filter(col("toxic") == label), [sample_key], max_rows // 2
        )
        for label in (False, True)
    )
    sample = documents.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    sample = stored(
        sample.select(
            xxhash64(sample_key, "text").alias("draw"), "text", "toxic"
        ).distinct(),
        "toxic-sample",
    )

    candidates = (
        sample.select("draw", "toxic", octet_length("text").alias("size"))
        .orderBy("draw")
        .take(max_rows)
    )
    selected, remaining_bytes = [], max_bytes
    for row in sorted(
        candidates, key=lambda row: row.size > OVERSIZED_SHARE * max_bytes
    ):
        if row.size <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.size
    if {row.toxic for row in selected} != {row.toxic for row in candidates}:
        raise ValueError(
            f"max_bytes={max_bytes} leaves no room for any text of one class"
        )
    selected_keys = create_local_df(
        documents.sparkSession, [(row.draw,) for row in selected], "draw long"
    )
    rows = (
        sample.join(broadcast(selected_keys), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    return fit_sentences(
        rows["text"].to_pylist(), rows["toxic"].to_numpy(), seed=seed, **options
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, with the decision boundary at 0.5) and ``worst_word``, based only on the text.

    Words are normalized to lowercase letters, and spaced-out letters are joined. Ties for ``worst_word`` go to the
    first word. A text that is null or has no letters gets a score of 0 and a null ``worst_word``. Each text is scored
    in full by one task, regardless of length. Duplicate rows are preserved and get identical results.
    """

    def score_batch(column: pa.Array) -> list:
        vocab, word_ids, bounds = _dictionary_encode_words(column)
        margins = model.machine.margins(vocab)
        has_words = np.diff(bounds) > 0
        worst_ids = np.zeros(len(column), np.int64)
        worst_ids[has_words] = _most_toxic_words(margins, word_ids, bounds)
        scores = np.zeros(len(column))
        scores[has_words] = (
            1 + np.tanh(model.pooled(_highest_margins(margins, word_ids, bounds)))
        ) / 2
        return [scores, vocab.take(pa.array(worst_ids, mask=~has_words))]

    return annotate(
        documents, "score double, worst_word string", score_batch, LARGE_CHUNK_BYTES
    )


def fit_sentences(
    texts: Sequence[str],
    toxic: np.ndarray,
    landmarks: int = 512,
    cost: float = 10.0,
    rounds: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Train on labelled sentences, or longer texts, that fit in memory.

    Each round uses the most frequent toxic words and the hardest negatives as ``landmarks``. Toxic words are augmented
    by inserting a random letter. Unless both classes have words, the model always predicts the class that it saw.
    """
    sentences = [SENTENCE_BREAK.split(text) for text in texts]
    vocab, word_ids, bounds = _dictionary_encode_words(
        pa.array([sentence for text in sentences for sentence in text], pa.string())
    )
    sentence_bounds = counts_to_bounds(list(map(len, sentences)))
    toxic = np.asarray(toxic, bool)
    text_bounds = bounds[sentence_bounds]
    is_toxic_text = toxic[np.diff(text_bounds) > 0]
    is_clean_sentence = ~toxic[row_numbers(sentence_bounds)][np.diff(bounds) > 0]
    svm = KernelMachine(vocab[:0], np.zeros(0), 1.0 if is_toxic_text.any() else -1.0)
    if is_toxic_text.all() or not is_toxic_text.any():
        return ToxicityModel(svm, np.zeros(POOLED_WORDS), svm.bias)

    rng = np.random.default_rng(seed)
    margins, seed_word_ids = _initial_word_scores(vocab, word_ids, text_bounds, toxic)
    clean_ids = np.zeros(0, np.int64)
    for _ in range(rounds):
        worst_ids = _most_toxic_words(margins, word_ids, text_bounds)[is_toxic_text]
        toxic_ids, toxic_counts = np.unique(
            np.append(worst_ids, seed_word_ids), return_counts=True
        )
        new_clean_ids = rng.permutation(
            np.setdiff1d(
                _most_toxic_words(margins, word_ids, bounds)[is_clean_sentence],
                clean_ids,
            )
        )
        clean_ids = np.append(
            clean_ids,
            _top_k(new_clean_ids, margins[new_clean_ids], HARD_WORDS_PER_ROUND),
        )
        landmark_ids = _top_k(toxic_ids, toxic_counts, landmarks // 2)
        landmark_ids = np.union1d(
            landmark_ids,
            _top_k(clean_ids, margins[clean_ids], landmarks - len(landmark_ids)),
        )

        words = pa.concat_arrays(
            [
                vocab.take(toxic_ids),
                _insert_random_letters(vocab.take(toxic_ids), rng),
                vocab.take(clean_ids),
            ]
        )
        signs = np.repeat([1.0, -1.0], [2 * len(toxic_ids), len(clean_ids)])
        costs = cost * np.concatenate(
            [np.sqrt(toxic_counts), np.sqrt(toxic_counts) / 2, np.ones(len(clean_ids))]
        )
        svm = fit_kernel_machine(words, signs, costs, vocab.take(landmark_ids))
        margins = svm.margins(vocab)
    return _fit_pooling(
        svm, _highest_margins(margins, word_ids, text_bounds), is_toxic_text
    )


def _fit_pooling(
    svm: KernelMachine, top_margins: np.ndarray, toxic: np.ndarray
) -> ToxicityModel:
    """Fit a linear SVM on the top margins of labelled texts and return the complete model."""
    features = np.column_stack([top_margins, np.ones(len(top_margins))])
    weights = minimize_squared_hinge(
        features, np.where(toxic, 1.0, -1.0), np.ones(len(features))
    )
    single_word_threshold = max(
        0.0,
        float(np.quantile(top_margins[~toxic, 0], 1 - LONE_WORD_SHARE))
        + LONE_WORD_LEAD,
    )
    return ToxicityModel(svm, weights[:-1], float(weights[-1]), single_word_threshold)


def _dictionary_encode_words(
    column: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the id of each word that contains letters, and each text's offsets into those ids."""
    texts = Texts.of(column)
    words = texts.words()
    lengths = words.ends - words.starts
    run_bounds = equal_run_bounds(lengths == 1, row_numbers(words.bounds))
    is_continuation = (lengths == 1) & np.repeat(
        np.diff(run_bounds) >= MIN_SPACED_LETTERS, np.diff(run_bounds)
    )
    is_continuation[run_bounds[:-1]] = False

    long_indices = np.flatnonzero(lengths > MAX_WORD_BYTES)
    split_counts = (lengths[long_indices] - 1) // MAX_WORD_BYTES
    split_offsets = np.repeat(
        words.starts[long_indices], split_counts
    ) + MAX_WORD_BYTES * concat_ranges(np.ones_like(split_counts), split_counts)
    while (is_mid_character := texts.data[split_offsets] & 0xC0 == 0x80).any():
        split_offsets -= is_mid_character

    starts = words.starts[~is_continuation]
    starts = np.insert(starts, np.searchsorted(starts, split_offsets), split_offsets)
    vocab, word_ids = texts.spellings(starts)
    has_letters = pc.binary_length(vocab).to_numpy()[word_ids] > 0
    return (
        vocab,
        word_ids[has_letters],
        np.searchsorted(starts[has_letters], texts.bounds),
    )


def _most_toxic_words(
    margins: np.ndarray, word_ids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the id of the highest-margin word in each non-empty row. Ties go to the first word."""
    return word_ids[_argmax_per_row(margins[word_ids], bounds)]


def _highest_margins(
    margins: np.ndarray, word_ids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the top ``POOLED_WORDS`` margins of each non-empty row, in descending order."""
    values = np.maximum(margins, CLEAN_MARGIN)[word_ids]
    columns = []
    for _ in range(POOLED_WORDS):
        max_indices = _argmax_per_row(values, bounds)
        columns.append(values[max_indices])
        values[max_indices] = CLEAN_MARGIN
    return np.column_stack(columns)


def _argmax_per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts = bounds[:-1][np.diff(bounds) > 0]
    row_maxima = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    max_indices = np.flatnonzero(values == row_maxima)
    return max_indices[np.searchsorted(max_indices, starts)]


def _initial_word_scores(
    vocab: pa.Array, word_ids: np.ndarray, bounds: np.ndarray, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's initial score and the seed words that the labels alone identify as toxic.

    The score is the highest log-ratio of toxic to clean document frequency among a word's character n-grams, averaged
    over several n-gram lengths. Texts are deduplicated by their minimum shingle hash; otherwise every word of a heavily
    duplicated text would look toxic.
    """
    unique_texts = {}
    for label, (start, end) in zip(toxic.astype(int), pairwise(bounds)):
        if start < end:
            unique_texts[
                label, window_hashes(word_ids[start:end], min(end - start, 4)).min()
            ] = np.unique(word_ids[start:end])

    def compute_smoothed_doc_freqs(
        features: np.ndarray, feature_bounds: np.ndarray
    ) -> np.ndarray:
        counts = np.ones((2, features.max(initial=0) + 1))
        sizes = np.diff(feature_bounds)
        for (label, _), words in unique_texts.items():
            counts[
                label, features[concat_ranges(feature_bounds[words], sizes[words])]
            ] += 1
        return counts[:, features]

    code_points, word_bounds = padded_code_points(vocab)
    prior = np.log(np.mean(toxic) / np.mean(~toxic))
    scores = np.zeros((len(PRIOR_NGRAM_LENGTHS), len(vocab)))
    for max_log_ratios, length in zip(scores, PRIOR_NGRAM_LENGTHS):
        starts, ngram_bounds = window_starts(word_bounds, length)
        clean_freqs, toxic_freqs = compute_smoothed_doc_freqs(
            np.unique(window_hashes(code_points, length)[starts], return_inverse=True)[
                1
            ],
            ngram_bounds,
        )
        np.maximum.at(
            max_log_ratios,
            row_numbers(ngram_bounds),
            np.log(toxic_freqs / clean_freqs) - prior,
        )
    counts = (
        compute_smoothed_doc_freqs(np.arange(len(vocab)), np.arange(len(vocab) + 1)) - 1
    )
    return scores.mean(axis=0), _find_toxic_seed_words(
        counts, np.bincount([label for label, _ in unique_texts])
    )


def _find_toxic_seed_words(
    doc_freqs: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Return the words that are strongly overrepresented in toxic texts, given per-class document frequencies.

    The odds ratio must exceed ``MIN_TOXIC_ODDS_RATIO`` and be statistically significant under the Chernoff bound.
    """
    expected = np.outer(
        class_sizes / class_sizes.sum(), np.maximum(doc_freqs.sum(axis=0), 1)
    )
    log_likelihood_ratio = (
        doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)
    ).sum(axis=0)
    clean_rates, toxic_rates = doc_freqs / class_sizes[:, None]
    return np.flatnonzero(
        (toxic_rates > MIN_TOXIC_ODDS_RATIO * clean_rates)
        & (log_likelihood_ratio > np.log(doc_freqs.shape[1]))
    )


def _top_k(items: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return items[np.argsort(-scores, kind="stable")[:k]]


def _insert_random_letters(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Insert one random letter into each word."""
    positions = rng.integers(1, pc.utf8_length(words).to_numpy() + 1)
    letters = map(chr, rng.integers(ord("a"), ord("z") + 1, len(words)))
    return pa.array(
        [
            word[:pos] + letter + word[pos:]
            for word, pos, letter in zip(words.to_pylist(), positions, letters)
        ]
    )
