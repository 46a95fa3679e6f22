import random
import re

import numpy as np
import pytest

from densefit.llm.quality import (
    SIGNALS,
    drop_low_quality,
    evaluate_quality,
    text_counts,
)
from densefit.operators import partitioning
from tests.llm import brute_force
from tests.llm.support import assert_same_rows, documents, generate_text, words

SCHEMA = "doc_id long, text string, lang string, source string"


def generate_table_text(seed: int) -> str:
    return " | ".join(words(60, seed))


def test_text_counts_match_brute_force(spark):
    texts = [None, "", " \n\n", "a a a", "a a a a", "a b c\na b c\n \n \na b c \n"]
    texts += ["é\xa0😀 #*$\x0b%&|<>\x1c!", "a b", "c a b c"]
    texts += [
        "x" * 30 + "1 y z " + "x" * 30 + "2 y z",
        generate_text(30_000, 1, "cc"),
        "a a a a",
    ]
    counts_df = text_counts(documents(spark, [(None, text) for text in texts]))
    actual_df = counts_df.select(
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        actual_df, [(text, *brute_force.quality_counts(text)) for text in texts]
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    rows = [(i, generate_text(80, i), "aa", "news") for i in range(150)]
    rows += [(150 + i, generate_table_text(i), "aa", None) for i in range(30)]
    rows += [(180 + i, generate_table_text(i), None, f"sheet{i}") for i in range(30)]
    rows += [(210 + i, generate_text(80, i), "bb", "news") for i in range(60)]
    edge_cases = [
        (-1, generate_table_text(0), "aa", "news"),
        (-2, generate_table_text(0), "aa", "tiny"),
        (-3, generate_table_text(0), "zz", "tiny"),
    ]
    edge_cases += [
        (-4, generate_text(80, 0).upper(), "aa", "news"),
        (-5, generate_text(49, 0), "aa", "news"),
    ]
    edge_cases += [(-6, "spam " * 90, "aa", "news")]
    edge_cases += [
        (None, None, None, None),
        (None, None, None, None),
        (500, generate_text(50, 0), "aa", "news"),
    ]
    df = documents(spark, rows + edge_cases, SCHEMA)
    assert_same_rows(drop_low_quality(df), df.filter("doc_id >= 0").collect())
    evaluated_rows = evaluate_quality(df).collect()
    assert len(evaluated_rows) == len(rows + edge_cases)
    assert {
        row.doc_id: (row.base_failed, row.outliers)
        for row in evaluated_rows
        if not row.kept
    } == {
        -1: (False, ["symbols"]),
        -2: (False, ["symbols"]),
        -3: (False, ["symbols"]),
        -4: (False, ["capitals"]),
        -5: (True, []),
        -6: (True, ["repeated_words"]),
        None: (True, []),
    }


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [], SCHEMA)).collect() == []


def test_value_at_threshold_is_not_an_outlier(spark):
    rows = [
        (i, generate_text(80, i) + "#" * {0: 8, 1: 9}.get(i, 0), "aa", "news")
        for i in range(40)
    ]
    assert_same_rows(
        evaluate_quality(documents(spark, rows, SCHEMA))
        .filter("NOT kept")
        .select("doc_id"),
        [(1,)],
    )


def reference_quality_signals(text: str | None) -> np.ndarray | None:
    """Return the text's quality signals in SIGNALS order, or None if it fails the base rules."""
    n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = (
        brute_force.quality_counts(text)
    )
    if n_words < 50 or 2 * n_repeat_words > n_words:
        return None
    n_lines = sum(1 for line in text.split("\n") if line.strip())
    n_capitals, n_digits = (
        len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[0-9]")
    )
    numerators = np.array(
        [n_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals, n_digits]
    )
    return numerators / [n_words, n_words, n_lines, n_words, n_chars, n_chars]


@pytest.mark.parametrize("partitions_per_lane", [2048, 1])
def test_quality_flags_match_exact_quartile_reference(
    spark, monkeypatch, partitions_per_lane
):
    monkeypatch.setattr(partitioning, "PARTITIONS_PER_LANE", partitions_per_lane)
    rng, rows = random.Random(0), [(-1, None, "cc", "void")]
    rows += [
        (-2, generate_text(80, 1) + "#" * 100, "aa", "code"),
        (-3, generate_text(80, 1) + "#" * 100, "aa", "news"),
    ]
    for i in range(600):
        lang, source = rng.choices(
            [("aa", "news"), ("aa", "code"), (None, None), ("aa", "rare")], [9, 9, 5, 1]
        )[0]
        n_symbols = (
            rng.choice([30, 100, 400])
            if i % 12 == 0
            else rng.randrange(60 if source == "code" else 3)
        )
        rows.append(
            (
                i,
                generate_text(rng.choice([40, 80, 80, 80]), i) + "#" * n_symbols,
                lang if i % 50 else "zz",
                source,
            )
        )

    candidates = [
        (row, signals)
        for row in rows
        if (signals := reference_quality_signals(row[1])) is not None
    ]
    *_, min_iqrs, two_sided = map(np.array, zip(*SIGNALS.values()))
    retained_ids = set()
    for row, row_signals in candidates:
        peer_groups = (
            [signals for other, signals in candidates if other[2:end] == row[2:end]]
            for end in (4, 3, 2)
        )
        peer_signals = next(group for group in peer_groups if len(group) >= 30)
        q1, q3 = np.quantile(peer_signals, [0.25, 0.75], axis=0, method="inverted_cdf")
        margin = 4 * np.maximum(q3 - q1, min_iqrs)
        if not (
            (row_signals > q3 + margin) | (two_sided & (row_signals < q1 - margin))
        ).any():
            retained_ids.add(row[0])
    assert retained_ids & {-2, -3} == {-2}
    evaluated_df = evaluate_quality(documents(spark, rows, SCHEMA))
    assert_same_rows(
        evaluated_df.select("doc_id", "kept"),
        [(row[0], row[0] in retained_ids) for row in rows],
    )
