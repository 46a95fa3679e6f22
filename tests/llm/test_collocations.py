import random

import numpy as np
import pytest

from densefit.llm import collocations, phrases
from densefit.llm.collocations import mine_collocations
from densefit.llm.phrases import PhraseCounts, count_phrases, fingerprints
from tests.llm import brute_force
from tests.llm.support import assert_same_rows, documents

SCHEMA = "lang string, text string"


def generate_random_text(n_terms: int, seed: int) -> str:
    rng = random.Random(seed)
    terms = [
        *"abCéÉ\uffee😀",
        "x\u00a0y",
        "New York",
        "as well as",
        "on the other hand now",
        "ha ha ha",
    ]
    separators = [*" " * 20, *"\t.,;:!?\n\v\f\r", " . "]
    return "".join(rng.choice(terms) + rng.choice(separators) for _ in range(n_terms))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    edge_cases = [
        ("aa", None),
        ("aa", ""),
        ("none", " ... "),
        ("few", "a b"),
        ("", "z " * 9),
        *[("bb", "the same row")] * 6,
    ]
    langs = ["aa", "aa", "aa", "bb", None, "und"]
    return [
        *edge_cases,
        ("aa", generate_random_text(4000, 0)),
        *((langs[seed % 6], generate_random_text(60, seed)) for seed in range(60)),
    ]


def test_fingerprints_match_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(0, 1 << 64, 50, np.uint64)
    for size in (1, 4, 50, 51, 60):
        windows = brute_force.sliding_windows(values.tolist(), size)
        expected = [
            sum(value * phrases.BASE**power for power, value in enumerate(window))
            % 2**64
            for window in windows
        ]
        assert fingerprints(values, size).tolist() == expected


def test_collocations_match_brute_force(spark, rows):
    result_df = mine_collocations(documents(spark, rows, SCHEMA), min_count=4, top=150)
    assert result_df.dtypes == [
        ("lang", "string"),
        ("rank", "bigint"),
        ("phrase", "string"),
    ] + [(name, "bigint") for name in ("a", "l", "r", "n", "score")]
    assert_same_rows(
        result_df, brute_force.rank_collocations(rows, min_count=4, top=150)
    )


def test_counts_are_exact_with_small_blocks_and_hash_collisions(
    spark, rows, monkeypatch
):
    hash_mask = np.uint64(0xC000_0000_0000_0003)
    monkeypatch.setattr(phrases, "scramble", lambda values: values & hash_mask)
    monkeypatch.setattr(phrases, "BASE", 1)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 1000)
    actual = count_phrases(documents(spark, rows, SCHEMA), 5, 3)
    expected = brute_force.phrase_counts(rows, 3)
    expected_rows = [
        (lang, " ".join(words), count)
        for lang, counts in expected.items()
        for words, count in counts.items()
    ]
    assert_same_rows(actual.phrases, [row for row in expected_rows if row[-1] >= 5])
    assert_same_rows(
        actual.totals,
        [
            (lang, counts.total())
            for lang, counts in brute_force.phrase_counts(rows, 1).items()
        ],
    )


def test_ranking_handles_threshold_boundaries_ties_and_large_counts(spark, monkeypatch):
    scale = 10**16
    counts = {"a": 100, "b": 100, "c": 100, "a b": 100, "b c": 100, "a b c": 80}
    counts |= {"x": 100, "y": 100, "z": 100, "x y": 100, "y z": 100, "x y z": 79}
    counts = {phrase: count * scale for phrase, count in counts.items()} | {
        "x": 100 * scale + 1,
        "z": 100 * scale + 2,
    }
    phrases_df = spark.createDataFrame(
        [("aa", *row) for row in counts.items()], phrases.PHRASES_SCHEMA
    )
    totals_df = spark.createDataFrame([("aa", 1)], "lang string, n long")
    monkeypatch.setattr(
        collocations, "count_phrases", lambda *_: PhraseCounts(phrases_df, totals_df)
    )
    assert sorted(
        mine_collocations(None).select("rank", "phrase", "l", "r", "score").collect()
    ) == [
        (1, "x y", 100 * scale + 1, 100 * scale, 999_999),
        (2, "y z", 100 * scale, 100 * scale + 2, 999_999),
        (3, "a b c", 100 * scale, 100 * scale, 800_000),
        (4, "x y z", 100 * scale + 1, 100 * scale, 789_999),
    ]


@pytest.mark.parametrize("few", [[], [(None, None)], [("aa", "one word too rare")]])
def test_returns_no_rows_without_frequent_phrases(spark, few):
    assert mine_collocations(documents(spark, few, SCHEMA), max_words=2).count() == 0
