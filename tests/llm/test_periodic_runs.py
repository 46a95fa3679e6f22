import random
from itertools import permutations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from densefit.llm import periodic_runs
from densefit.llm.periodic_runs import find_periodic_runs
from densefit.llm.queries import periodic_run_report
from densefit.llm.recompression import RunLengthGrammar
from tests.llm import brute_force
from tests.llm.support import assert_same_rows, documents, words


def fibonacci_word(steps: int) -> str:
    return (
        "b"
        if steps == 0
        else (
            "a" if steps == 1 else fibonacci_word(steps - 1) + fibonacci_word(steps - 2)
        )
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


@settings(max_examples=120, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=4), st.integers(1, 6)),
        max_size=6,
    )
)
def test_longest_common_extensions_match_brute_force(repeats):
    sequence = [symbol for pattern, count in repeats for symbol in pattern * count]
    pairs = list(permutations(range(len(sequence) + 1), 2))
    grammar, (first, second) = (
        RunLengthGrammar(np.array(sequence, int)),
        np.array(pairs, int).reshape(-1, 2).T,
    )
    expected_forward = [
        len(commonprefix([sequence[i:], sequence[j:]])) for i, j in pairs
    ]
    expected_backward = [
        len(commonprefix([sequence[:i][::-1], sequence[:j][::-1]])) for i, j in pairs
    ]
    assert grammar.extensions(first, second).tolist() == expected_forward
    assert (
        grammar.extensions(first, second, backward=True).tolist() == expected_backward
    )


def test_repetitive_sequence_has_small_and_shallow_grammar():
    sequence = np.frombuffer(fibonacci_word(25).encode(), np.uint8).astype(int)
    grammar = RunLengthGrammar(sequence)
    assert len(sequence) > 100_000
    assert max(grammar.size, len(grammar.rounds)) < 200


def test_finds_and_collapses_runs_in_known_example(spark):
    text = "say no no no no no no\tgo on\ngo on go on go on go home"
    (row,) = (
        find_periodic_runs(documents(spark, [(1, text)]))
        .select("n_words", "runs", "collapsed")
        .collect()
    )
    assert row == (17, [(1, 6, 1), (7, 9, 2)], "say no go on home")


@pytest.mark.parametrize(("min_repeats", "min_words"), [(4, 6), (2, 1), (3, 20)])
def test_runs_match_brute_force(spark, monkeypatch, min_repeats, min_words):
    monkeypatch.setattr(periodic_runs, "CANDIDATES_AT_ONCE", 997)
    rng = random.Random(min_words)
    texts = [
        list(fibonacci_word(13)),
        *(
            generate_nested_repeats(rng, depth)
            for depth in (1, 2, 3)
            for _ in range(60)
        ),
    ]
    actual = find_periodic_runs(
        documents(spark, enumerate(map(" ".join, texts))), min_repeats, min_words
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        expected_runs = brute_force.periodic_runs(
            texts[row.doc_id], min_repeats, min_words
        )
        assert (row.runs, row.collapsed) == (
            expected_runs,
            brute_force.collapsed(texts[row.doc_id], expected_runs),
        )


def test_report_handles_edge_cases_ties_and_document_boundaries(spark):
    tie = "a b " * 6 + "c " * 6
    near_tie = " ".join(
        words(1000, 1) * 4 + words(1, 1) + ["x"] + words(999, 2) * 4 + words(1, 2)
    )
    texts = [
        None,
        "",
        " \n",
        "a a a",
        "a a a",
        "a a a a a",
        "a a a a a a",
        "A a A a A a A",
        "é\xa0 " * 7,
        near_tie,
    ]
    rows = [*enumerate(texts), (None, tie), (3, "a a a")]
    expected = [
        brute_force.summarize_periodic_runs(doc_id, brute_force.split_words(text))
        for doc_id, text in rows
    ]
    assert_same_rows(periodic_run_report(documents(spark, rows)), expected)
    assert_same_rows(periodic_run_report(documents(spark, rows[:1])), expected[:1])
    assert periodic_run_report(documents(spark, [])).count() == 0


def test_long_runs_and_periods_are_not_truncated(spark):
    pattern = [f"w{i}" for i in range(50_000)]
    text = " ".join(["start", *pattern * 4, *["ha"] * 300_000, "end"])
    (row,) = find_periodic_runs(documents(spark, [(1, text)])).collect()
    assert row.runs == [(1, 200_000, 50_000), (200_001, 300_000, 1)]
    assert row.collapsed == " ".join(["start", *pattern, "ha", "end"])
