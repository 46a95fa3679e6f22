import re
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from densefit.llm.language import (
    viterbi_decode,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from densefit.llm.texts import counts_to_bounds
from tests.llm.support import SYLLABLES, assert_same_rows, documents, generate_text

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(200, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    invalid_rows = [
        (None, None, "aa"),
        (1, generate_text(900, 0, "bb"), None),
        (2, "123", "digits"),
    ]
    return train_language_model(documents(spark, rows + invalid_rows, SCHEMA))


def collect_language_predictions(spark, model, texts) -> list:
    return sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )


def test_predicts_language_of_held_out_texts(spark, model):
    assert model.languages == ("aa", "bb", "cc", "ru")
    cases = [
        (generate_text(size, 100 + size, lang).title(), lang)
        for lang in SYLLABLES
        for size in (2, 30, 30, 8000)
    ]
    rows = collect_language_predictions(spark, model, [text for text, _ in cases])
    assert [row.lang_pred for row in rows] == [lang for _, lang in cases]
    assert all(0.9 < row.score <= 1 and len(row.lang_spans) == 1 for row in rows)


def test_new_span_requires_foreign_passage_or_script_change(spark, model):
    parts = [
        f"{generate_text(20, 7, 'cc')} {generate_text(1, 7, 'aa')} {generate_text(20, 8, 'cc')}",
        generate_text(10, 7, "bb"),
        generate_text(1, 7, "ru"),
    ]
    (row,) = collect_language_predictions(spark, model, [" 12 ".join(parts)])
    assert [(lang, row.text[start:end]) for lang, start, end in row.lang_spans] == [
        *zip(["cc", "bb", "ru"], parts)
    ]
    assert row.lang_pred == "cc"
    assert 0.6 < row.score < 0.85


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    rows = collect_language_predictions(spark, model, [None, "", " 12 ?! 😀", "日本語"])
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0.0)] * 3 + [
        ("aa", 0.0)
    ]
    assert [
        row.lang_pred for row in collect_language_predictions(spark, model, [None])
    ] == ["und"]


def test_filter_preserves_known_and_mixed_language_texts(spark, model):
    mixed_text = " ".join(generate_text(30, 9, lang) for lang in SYLLABLES)
    df = documents(
        spark, enumerate([generate_text(30, 9), mixed_text, None, "42", "日本語"])
    )
    assert_same_rows(
        filter_by_language_score(df, model), df.filter("doc_id < 2").collect()
    )


def test_training_and_prediction_handle_empty_input(spark, model):
    untrained_model = train_language_model(documents(spark, [], SCHEMA))
    assert [
        row.lang_pred
        for row in collect_language_predictions(spark, untrained_model, ["word"])
    ] == ["und"]
    assert collect_language_predictions(spark, model, []) == []


def test_viterbi_decode_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    scores = -5 * rng.random((20, 3), np.float32)
    bounds = counts_to_bounds(rng.integers(0, 7, 40))
    word_ids = rng.integers(20, size=bounds[-1])
    labels = viterbi_decode(scores, word_ids, bounds, penalty=1.5)
    for start, end in pairwise(bounds):
        paths = list(product(range(3), repeat=end - start))
        path_scores = [
            scores[word_ids[start:end], list(path)].sum()
            - 1.5 * np.count_nonzero(np.diff(path))
            for path in paths
        ]
        assert path_scores[paths.index(tuple(labels[start:end]))] == pytest.approx(
            max(path_scores), abs=1e-4
        )


def reference_identify_language(text: str, model, penalty: float = 10.0) -> tuple:
    """Return the language, score and spans of Latin/Cyrillic text, tracking the best path ending in each language."""
    words = [
        word for word in re.finditer(r"\S+", text) if any(map(str.isalpha, word[0]))
    ]
    normalized_words = ["".join(filter(str.isalpha, word[0].lower())) for word in words]
    scores, paths = model.word_scores(pa.array(normalized_words)).astype(float), [
        (0.0, [])
    ]
    for word_scores in scores:
        paths = [
            max(
                (
                    total + score - penalty * (path[-1:] not in ([], [label])),
                    [*path, label],
                )
                for total, path in paths
            )
            for label, score in enumerate(word_scores)
        ]
    labels = max(paths)[1]
    letter_counts = Counter()
    weighted_probs = Counter()
    for normalized_word, word_scores, label in zip(normalized_words, scores, labels):
        letter_counts[label] += len(normalized_word)
        weighted_probs[label] += len(normalized_word) * np.exp(word_scores[label])
    best_label = max(sorted(letter_counts), key=letter_counts.get)
    runs = [list(run) for _, run in groupby(range(len(words)), labels.__getitem__)]
    spans = [
        (model.languages[labels[run[0]]], words[run[0]].start(), words[run[-1]].end())
        for run in runs
    ]
    return (
        model.languages[best_label],
        pytest.approx(weighted_probs[best_label] / letter_counts.total(), abs=1e-5),
        spans,
    )


def test_mixed_language_predictions_match_reference(spark, model):
    rng = np.random.default_rng(0)
    languages = list(SYLLABLES)

    def generate_passage() -> str:
        words = generate_text(
            int(rng.integers(1, 15)),
            int(rng.integers(1000, 9999)),
            rng.choice(languages),
        )
        return words.capitalize() + rng.choice([".", " 42", ",\n", " -"])

    texts = [
        " ".join(generate_passage() for _ in range(rng.integers(1, 7)))
        for _ in range(80)
    ]
    actual = [
        (row.lang_pred, row.score, row.lang_spans)
        for row in collect_language_predictions(spark, model, texts)
    ]
    assert actual == [reference_identify_language(text, model) for text in texts]
    assert sum(len(spans) > 2 for *_, spans in actual) > 20


def test_latin_word_in_unspaced_chinese_text_gets_separate_span(spark):
    chinese = "今天的天气很好，我们一起去公园散步。" * 6
    model = train_language_model(
        documents(spark, [(1, chinese, "zh"), (2, generate_text(200, 1), "aa")], SCHEMA)
    )
    mixed_row, tied_row = collect_language_predictions(
        spark, model, [f"{chinese}Windows{chinese}", "天气he"]
    )
    size = len(chinese)
    assert mixed_row.lang_spans == [
        ("zh", 0, size),
        ("aa", size, size + 7),
        ("zh", size + 7, 2 * size + 7),
    ]
    assert (mixed_row.lang_pred, tied_row.lang_pred, tied_row.score) == (
        "zh",
        "aa",
        0.5,
    )
    assert mixed_row.score > 0.9


def test_model_supports_hundreds_of_languages(spark):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(map("".join, rng.choice([*"abcdefghijklmnopqrstuvwxyz"], (9, 7))))
        for _ in range(300)
    ]
    model = train_language_model(
        documents(spark, [(i, text, f"l{i}") for i, text in enumerate(texts)], SCHEMA)
    )
    assert [
        row.lang_pred for row in collect_language_predictions(spark, model, texts[::30])
    ] == [f"l{i}" for i in range(0, 300, 30)]
