import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from densefit.llm import string_kernel
from densefit.llm.toxicity import (
    CLEAN_MARGIN,
    POOLED_WORDS,
    fit_sentences,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import documents, generate_text, words

# The insulting sentences in this file are synthetic test data.
INSULTS = ["blockhead", "dimwit", "nincompoop", "halfwit"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_sentences(seed: int, insult: str | None = None) -> str:
    rng = random.Random(seed)
    sentences = [words(8, 10 * seed + i) for i in range(3)]
    if insult:
        rng.choice(sentences).insert(rng.randrange(8), insult)
    return ". ".join(map(" ".join, sentences))


def make_corpus(ids: range) -> list[tuple]:
    return [
        (i, generate_sentences(i, INSULTS[i // 3 % 4] if i % 3 == 0 else None))
        for i in ids
    ]


def scores(spark, model, texts) -> list:
    return sorted(score_toxicity(documents(spark, enumerate(texts)), model).collect())


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i % 3 == 0)) for i in range(240)] + [
        (0, 1),
        (0, 0),
        (None, 1),
        (1, None),
        (999, 1),
        (-1, 1),
    ]
    rows = (
        make_corpus(range(240)) + make_corpus(range(5)) + [(-1, None), (None, "word")]
    )
    return train_toxicity_model(
        documents(spark, rows),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        landmarks=96,
    )


def test_classifies_held_out_sentences(spark, model):
    rows = scores(spark, model, [text for _, text in make_corpus(range(300, 420))])
    assert [row.score >= 0.5 for row in rows] == [i % 3 == 0 for i in range(300, 420)]


def test_detects_obfuscated_insults_and_insult_in_long_text(spark, model):
    insults = [
        "BLOCK-HEAD!",
        "d.i.m.w.i.t",
        "h a l f w i t",
        "nincoompoop",
        "blockxhead",
        "dim7wit",
        "nincmpoop",
    ]
    texts = [generate_sentences(500, insult) for insult in insults] + [
        generate_text(40_000, 1) + " dimwit"
    ]
    rows = scores(spark, model, texts)
    assert all(row.score > 0.5 for row in rows)
    assert rows[2].worst_word == "halfwit"


def test_flags_single_insult_but_ambiguous_word_only_when_repeated(spark):
    def ambiguous_text(seed: int, count: int) -> str:
        return generate_sentences(seed) + ". rubbish" * count

    toxic = [ambiguous_text(i, 2 + i % 2) for i in range(80)] + [
        f"{generate_sentences(i, 'dimwit')}. dimwit" for i in range(80, 240)
    ]
    clean = [ambiguous_text(i, int(i < 244)) for i in range(240, 640)]
    labels_df = spark.createDataFrame(
        [(i, int(i < len(toxic))) for i in range(640)], LABEL_SCHEMA
    )
    model = train_toxicity_model(
        documents(spark, enumerate(toxic + clean)), labels_df, landmarks=96
    )
    rows = scores(
        spark,
        model,
        [
            ambiguous_text(900, 0),
            ambiguous_text(901, 1),
            ambiguous_text(902, 3),
            generate_sentences(903, "dimwit"),
        ],
    )
    assert [row.score >= 0.5 for row in rows] == [False, False, True, True]


def test_texts_without_letters_score_zero(spark, model):
    rows = scores(spark, model, [None, "", "12 ?", "é😀" * 50_000])
    assert [(row.score, row.worst_word) for row in rows[:3]] == [(0.0, None)] * 3
    assert rows[3].score < 0.5
    assert scores(spark, model, [None])[0].score == 0
    assert scores(spark, model, []) == []


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity_model(
        documents(spark, make_corpus(range(3))), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert scores(spark, model, ["dimwit"])[0].score < 0.5


def test_kernel_matrix_and_margins_match_brute_force():
    def extract_features(word: str) -> Counter:
        padded, counts = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), string_kernel.LENGTH):
            if (
                skipped := indices[-1] - indices[0] + 1 - len(indices)
            ) <= string_kernel.MAX_SKIPPED:
                counts["".join(padded[index] for index in indices)] += (
                    string_kernel.DECAY**skipped
                )
        return Counter(
            {
                key: value / np.linalg.norm(list(counts.values()))
                for key, value in counts.items()
            }
        )

    tokens = ["dimwit", "dimxwit", "aaaaaa", "aa", "a", "", "éçà", "wit"]
    vectors = list(map(extract_features, tokens))
    expected = np.array(
        [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    )
    token_array = pa.array(tokens)
    coefficients = np.arange(8.0)
    np.testing.assert_allclose(
        string_kernel.kernel_matrix(token_array, token_array), expected
    )
    margins = string_kernel.KernelMachine(token_array, coefficients, -1.0).margins(
        token_array
    )
    np.testing.assert_allclose(margins, expected @ coefficients - 1, atol=1e-5)


def test_training_skips_oversized_texts_and_raises_if_a_class_becomes_empty(
    spark, model
):
    rows = (
        make_corpus(range(240))
        + [(-1, None)]
        + [(i, generate_text(30_000, i)) for i in range(240, 250)]
    )
    df = documents(spark, rows)
    labels = [(i, int(i % 3 == 0 or i < 0)) for i, _ in rows]
    capped = train_toxicity_model(
        df, spark.createDataFrame(labels, LABEL_SCHEMA), max_bytes=100_000, landmarks=96
    )
    texts = [text for _, text in make_corpus(range(300, 330))]
    assert scores(spark, capped, texts) == scores(spark, model, texts)
    with pytest.raises(ValueError, match="one class"):
        train_toxicity_model(
            df,
            spark.createDataFrame([(1, 0), (240, 1)], LABEL_SCHEMA),
            max_bytes=100_000,
        )


def test_worst_word_ties_resolve_to_first_word(spark):
    constant_model = fit_sentences(["dimwit"], np.array([True]))
    rows = scores(spark, constant_model, ["zebra apple mango", "42 mango zebra"])
    assert [row.worst_word for row in rows] == ["zebra", "mango"]


def test_scores_match_per_word_reference(spark, model):
    texts = [text for _, text in make_corpus(range(600, 640))]
    for text, row in zip(texts, scores(spark, model, texts), strict=True):
        tokens = text.replace(".", "").split()
        margins = [model.machine.margins(pa.array([word]))[0] for word in tokens]
        top_margins = sorted(margins + [CLEAN_MARGIN] * POOLED_WORDS, reverse=True)[
            :POOLED_WORDS
        ]
        pooled_margin = max(
            np.dot(top_margins, model.weights) + model.bias,
            top_margins[0] - model.lone_margin,
        )
        assert row.score == pytest.approx((1 + np.tanh(pooled_margin)) / 2, abs=1e-4)
        assert margins[tokens.index(row.worst_word)] == pytest.approx(
            max(margins), abs=1e-4
        )
