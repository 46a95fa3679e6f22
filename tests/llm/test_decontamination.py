import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from densefit.llm import decontamination
from densefit.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    local_alignment,
)
from tests.llm import brute_force
from tests.llm.support import (
    assert_same_rows,
    documents,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import get_executed_plan

ITEMS = [
    (1, generate_text(40, 1)),
    (2, generate_text(16, 2, "cc")),
    (3, generate_text(300, 3)),
    (4, "too short"),
    (5, None),
    (1, generate_text(40, 1)),
]
SCHEMA = "item_id long, text string"


def embed_in_text(passage: str, before: int = 50) -> str:
    return f"{generate_text(before, 90)} {passage} {generate_text(50, 91)}"


@pytest.mark.parametrize("page_bytes", [1 << 22, 1000])
def test_detects_exact_and_edited_copies_but_not_fragments(
    spark, monkeypatch, page_bytes
):
    monkeypatch.setattr(decontamination, "PAGE_BYTES", page_bytes)
    item_words = words(40, 1)
    cases = [
        (embed_in_text(ITEMS[0][1], before=30_000), [1]),
        (embed_in_text(replace_random_words(ITEMS[0][1], 10, 0)), [1]),
        (
            embed_in_text(
                " ".join(
                    [
                        *item_words[:10],
                        "a",
                        "b",
                        "c",
                        *item_words[10:25],
                        *item_words[29:],
                    ]
                )
            ),
            [1],
        ),
        (f"“{ITEMS[1][1].upper().replace(' ', ', ')}” {ITEMS[0][1]}", [1, 2]),
        (embed_in_text(" ".join(words(300, 3)[100:130])), [3]),
        (embed_in_text(" ".join(item_words[:9])), []),
        (" ".join(sorted(item_words)), []),
        ("too short", [4]),
        ("", []),
        (None, []),
    ]
    df = documents(spark, enumerate(text for text, _ in cases * 2))
    rows = sorted(
        find_contamination(df, spark.createDataFrame(ITEMS, SCHEMA)).collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        item_ids for _, item_ids in cases * 2
    ]
    assert tuple(rows[0].leaks[0]) == (1, 1.0, 30_000, 30_040)


def test_paged_search_truncates_lineage_and_preserves_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "PAGE_BYTES", 2000)
    contaminated = f"{ITEMS[0][1]} {ITEMS[1][1]}"
    rows = [
        (1, contaminated),
        (1, contaminated),
        (None, contaminated),
        (1, generate_text(30, 8)),
        (None, None),
    ]
    result_df = find_contamination(
        documents(spark, rows), spark.createDataFrame(ITEMS, SCHEMA)
    )
    assert "Python" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df.selectExpr("doc_id", "size(leaks)"),
        [(1, 2), (1, 2), (None, 2), (1, 0), (None, 0)],
    )


def test_detects_item_present_in_most_documents(spark):
    clean_rows = [(None, generate_text(60, 7)), (0, None)]
    df = documents(
        spark, [(i, embed_in_text(ITEMS[0][1], i)) for i in range(200)] + clean_rows
    )
    result_df = drop_contaminated(df, spark.createDataFrame(ITEMS, SCHEMA))
    assert result_df.columns == df.columns
    assert_same_rows(result_df.select("doc_id", "text"), clean_rows)


def test_detects_copy_that_shares_only_common_ngrams(spark):
    # Every n-gram in the second half of this synthetic item has a rare word. The copy replaces only those words.
    item = [f"rare{i}" if i >= 18 and i % 3 == 0 else f"common{i}" for i in range(40)]
    copy = ["swapped" if word.startswith("rare") else word for word in item]
    df = documents(spark, [(1, embed_in_text(" ".join(copy)))])
    result_df = find_contamination(
        df, spark.createDataFrame([(1, " ".join(item))], SCHEMA)
    )
    assert result_df.first().leaks == [
        (1, brute_force.alignment_score(item, copy) / 80, 50, 89)
    ]


@pytest.mark.parametrize("entries_at_once", [1 << 17, 5])
def test_search_matches_all_pairs_alignment_when_all_words_are_rare(
    monkeypatch, entries_at_once
):
    monkeypatch.setattr(decontamination, "_ENTRIES_AT_ONCE", entries_at_once)
    rng = np.random.default_rng(0)
    items = [tuple(rng.choice([*"abcd"], rng.integers(16, 24))) for _ in range(20)]
    texts = [
        tuple(rng.choice([*"abcd" * 3, "e"], rng.integers(14, 20))) for _ in range(150)
    ]

    def is_leak(item: tuple, text: tuple) -> bool:
        return brute_force.alignment_score(item, text) >= len(item)

    zero_counts = decontamination.WordCounts(
        np.zeros(1 << decontamination.WORD_BITS), 0
    )
    index = decontamination._ItemIndex(
        pa.table({"item_id": range(20), "text": list(map(" ".join, items))}),
        3,
        zero_counts,
    )
    index.require(0.5, 8, 25)
    [actual] = index.search(pa.array(map(" ".join, texts)))
    expected = [
        [item_id for item_id, item in enumerate(items) if is_leak(item, text)]
        for text in texts
    ]
    assert [sorted(leak[0] for leak in leaks) for leaks in actual] == expected
    assert 20 < expected.count([]) < 130


@pytest.mark.parametrize("items", [[], [(1, "?!")]])
def test_empty_tables(spark, items):
    benchmark_df = spark.createDataFrame(items, SCHEMA)
    assert (
        find_contamination(documents(spark, [(1, "some plain text")]), benchmark_df)
        .first()
        .leaks
        == []
    )
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=10), st.lists(st.integers(0, 3), max_size=20)
)
def test_local_alignment_matches_brute_force(item, passage):
    score, start, end = local_alignment(np.array(item), np.array(passage))
    assert (
        score
        == brute_force.alignment_score(item, passage)
        == brute_force.alignment_score(item, passage[start:end])
    )


def test_detects_unsegmented_and_rare_short_items_but_not_common_words(spark):
    # The question is synthetic test data.
    question = "一个苹果三元，买五个要多少钱？"
    benchmark_df = spark.createDataFrame(
        [(1, question), (2, "Zugzwang"), (3, "the")], SCHEMA
    )
    texts = [
        f"今天的作业是{question}请写出过程",
        embed_in_text("a zugzwang"),
        "the " * 50,
    ]
    rows = sorted(
        find_contamination(documents(spark, enumerate(texts)), benchmark_df).collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [[1], [2], []]


def test_reports_first_of_two_identical_copies(spark):
    df = documents(spark, [(1, embed_in_text(ITEMS[0][1]) * 2)])
    assert find_contamination(
        df, spark.createDataFrame(ITEMS[:1], SCHEMA)
    ).first().leaks == [(1, 1.0, 50, 90)]


def test_seeded_search_recalls_90_percent_of_edited_copies_accepted_by_full_alignment(
    spark, data
):
    copies = []
    for item_id, text in data.rows("SELECT item_id, text FROM benchmark"):
        item = re.findall(r"\w+", text.lower())
        every_third_replaced = [
            "x" if index % 3 == 2 else word for index, word in enumerate(item)
        ]
        for kind, copy in enumerate(
            [
                every_third_replaced,
                replace_random_words(" ".join(item), len(item) // 3, item_id).split(),
            ]
        ):
            if brute_force.alignment_score(item, copy) >= min(len(item), 50):
                copies.append((item_id, kind, " ".join(copy)))
    corpus_df = spark.read.parquet(f"{data.path}/documents.parquet").select("text")
    df = spark.createDataFrame(
        copies, "origin long, kind int, text string"
    ).unionByName(corpus_df, True)
    result_df = find_contamination(
        df, spark.read.parquet(f"{data.path}/benchmark.parquet")
    ).filter("kind IS NOT NULL")
    recall_df = (
        result_df.selectExpr(
            "kind", "int(array_contains(leaks.item_id, origin)) AS hit"
        )
        .groupBy("kind")
        .avg("hit")
    )
    assert [recall >= 0.9 for _, recall in recall_df.collect()] == [True, True]
