import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from densefit.llm import token_counts
from densefit.llm.token_counts import StateMaps, TokenCounter, count_tokens
from densefit.llm.transducer import PieceRules
from tests.llm.support import assert_same_rows, documents, generate_text
from tests.support import get_executed_plan

SMALL_ALPHABETS = ["a", "ab", " a", "-*=", "inth"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces  ",
    "\t\n\r\0",
    "<s> </s> <unk> <0x41>",
    "\N{LOWER ONE EIGHTH BLOCK}x",
    "é漢字🦩֐",
    "a" * 127,
    "a" * 128,
    "b" + "a" * 1000,
    " " * 1001 + "x",
    "-=" * 700,
    "thethe" * 300,
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def counter():
    return TokenCounter()


def assert_token_counts_match(counter, library, texts):
    (counts,) = counter.count(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(ids) for ids in library.encode(texts)]


def test_counts_match_sentencepiece_for_edge_case_long_and_duplicate_rows(
    spark, library
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(300_000, 1)),
        (7, "twice"),
        (7, "twice"),
    ]
    counts_df = count_tokens(documents(spark, rows))
    assert "Exchange" not in get_executed_plan(counts_df)
    counts = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    expected = [(*row, row[-1] > 4096, 7) for row in counts]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit", "score"),
        expected,
    )
    assert count_tokens(documents(spark, [])).count() == 0


def test_text_at_token_limit_is_not_flagged(spark):
    counts_df = count_tokens(
        documents(spark, [(1, "the the the"), (2, "the the the the")]), limit=3
    )
    assert_same_rows(
        counts_df.select("n_tokens", "over_limit"), [(3, False), (4, True)]
    )


def test_counts_match_sentencepiece_for_all_pieces_and_random_concatenations(
    counter, library
):
    pieces = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    rng = random.Random(0)
    assert_token_counts_match(
        counter,
        library,
        pieces + ["".join(rng.choices(pieces, k=40)) for _ in range(1500)],
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(), *(st.text(chars, max_size=600) for chars in SMALL_ALPHABETS)
        ),
        min_size=1,
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert_token_counts_match(counter, library, texts)


def test_counts_match_with_multiple_scans_state_eviction_and_unpredicted_states(
    counter, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "CHUNK_SYMBOLS", 3)
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 37)
    monkeypatch.setattr(token_counts, "MAX_STATES", 20)
    assert_token_counts_match(
        counter, library, [generate_text(300, 2, "bb"), *EDGE_CASE_TEXTS[1:]]
    )


@pytest.mark.parametrize("chunks", [1, 2, 3, 8, 77])
def test_prefix_scan_matches_sequential_composition(chunks):
    maps = StateMaps(*np.random.default_rng(chunks).integers(0, 5, (2, chunks, 5)))
    scanned = maps.scanned()
    states = np.arange(5)
    counts = 0
    for row in range(chunks):
        states, counts = maps.onward[row, states], counts + maps.counts[row, states]
        assert (scanned.onward[row].tolist(), scanned.counts[row].tolist()) == (
            states.tolist(),
            counts.tolist(),
        )


@pytest.mark.parametrize(
    "scores", [{"a": 0, "ab": -1}, {"a": 0, "b": 0, "ab": -2, "abb": -1}]
)
def test_rejects_uncompilable_vocabulary(scores):
    with pytest.raises(ValueError, match="piece"):
        PieceRules(scores)
