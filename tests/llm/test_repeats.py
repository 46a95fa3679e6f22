"""Removal of repeated bytes and words."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from densefit.llm import bwt, passages
from densefit.llm.substring_dedup import ReferenceBlock, remove_repeated_words
from densefit.llm.suffix_dedup import remove_repeated_bytes
from densefit.llm.texts import Texts
from densefit.operators import partitioning
from tests.llm import brute_force
from tests.llm.support import (
    assert_same_rows,
    documents,
    replace_random_words,
    generate_text,
)


def check_bytes(spark, rows, length):
    result = remove_repeated_bytes(documents(spark, rows), length).withColumn(
        "spans", size("spans")
    )
    assert_same_rows(result, brute_force.without_repeated_bytes(rows, length))


def check_words(spark, rows, length):
    result = remove_repeated_words(documents(spark, rows), length).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(brute_force.split_words(row.kept)),
        )
        for row in result
    ]
    assert_same_rows(actual, brute_force.without_repeated_words(rows, length))


def make_edge_case_corpus() -> list[tuple]:
    base = generate_text(400, 1)
    accented = generate_text(300, 2, "cc")
    long = generate_text(30_000, 3)
    texts = [
        None,
        "",
        " \n",
        "short",
        "short",
        base,
        base,
        base.replace(" ", "\t\r\n "),
        accented,
        long,
    ]
    texts += [replace_random_words(base, edits, edits) for edits in range(1, 12)] + [
        accented[101:902] + " " + long[5000:5700]
    ]
    texts += [
        generate_text(9, 4) + " ab" * 69,
        "z" * 200,
        "y" * 201,
        "la " * 3000,
        "la " * 60,
        (generate_text(60, 5) + " ") * 2,
    ]
    texts += [
        long[9000:9199],
        long[9500:9700],
        long[20_000:20_100],
        long[20_100:20_250],
    ]
    texts += [
        " ".join(long.split()[start:end]) for start, end in ((7000, 7049), (8000, 8050))
    ]
    same_id = [(900, generate_text(80, 6))] * 3 + [
        (901, generate_text(80, 7)),
        (901, generate_text(70, 7)),
    ]
    return [
        *enumerate(texts, -7),
        *same_id,
        (None, base),
        (None, generate_text(90, 8)),
        (None, generate_text(85, 8)),
    ]


@pytest.mark.parametrize(("check", "length"), [(check_bytes, 200), (check_words, 50)])
def test_odd_rows_match_brute_force(spark, check, length):
    check(spark, make_edge_case_corpus(), length)


@pytest.mark.parametrize(("check", "length"), [(check_bytes, 26), (check_words, 12)])
def test_crowded_blocks_are_divided_without_losing_a_match(
    spark, monkeypatch, configure, check, length
):
    monkeypatch.setattr(passages, "MAX_BLOCK_PASSAGES", 5)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"})
    draw = random.Random(0)
    check(
        spark,
        [
            (i // 2, " ".join(draw.choices("ab", k=draw.randint(5, 60))))
            for i in range(60)
        ],
        length,
    )


@pytest.mark.parametrize(("check", "length"), [(check_bytes, 200), (check_words, 50)])
def test_a_hot_anchor_sends_its_task_only_a_few_rows_per_lane(
    spark, monkeypatch, configure, check, length
):
    largest, map_groups = [], passages.map_groups

    def measuring(rows, key, compute, ddl, **options):
        if compute.__name__ == "shared":
            largest.append(rows.groupBy(key).count().agg(F.max("count")).first()[0])
        return map_groups(rows, key, compute, ddl, **options)

    monkeypatch.setattr(passages, "map_groups", measuring)
    monkeypatch.setattr(partitioning, "PARTITIONS_PER_LANE", 2)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [
        (
            i // 2,
            f"{generate_text(8, i)} {generate_text(70, 500)} {generate_text(8, -i % 7)}",
        )
        for i in range(90)
    ]
    check(spark, rows + rows[:2], length)
    assert max(largest) <= 2 * passages.MAX_ROUTED_PASSAGES


@pytest.mark.parametrize("check", [check_bytes, check_words])
def test_an_empty_table_gives_no_rows(spark, check):
    check(spark, [], 50)


@settings(max_examples=80, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=14).map(bytes),
        min_size=1,
        max_size=6,
    ),
    st.sampled_from([3, 8, 1000]),
    st.sampled_from([2, 300]),
)
def test_the_index_equals_sorted_suffixes(texts, segment_entries, max_common):
    ranked = sorted(texts, key=len, reverse=True)
    suffixes = sorted(
        (text[at:], rank, at)
        for rank, text in enumerate(ranked)
        for at in range(len(text) + 1)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bwt, "SEGMENT_ENTRIES", segment_entries)
        index = bwt.build_index(Texts.of(pa.array(texts)), max_common, None)
    assert index.symbols.tolist() == [
        ranked[rank][at - 1] if at else 0 for _, rank, at in suffixes
    ]
    common = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert index.common.tolist() == [0, *(min(length, max_common) for length in common)]
    assert [suffixes[place][0] for place in index.whole] == texts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", max_size=16), max_size=3),
    st.text("aabbc", max_size=24),
    st.integers(1, 6),
)
def test_factors_and_their_boundaries_cover_every_long_match(references, text, least):
    block = ReferenceBlock()
    for reference in references:
        block.add(list(reference))
    found = {
        place
        for start, end in block.long_matches(list(text), least)
        for place in range(start, end)
    }
    repeats = [
        any(window in reference for reference in references)
        for window in brute_force.sliding_windows(text, least)
    ]
    assert [
        place in found for place in range(len(text))
    ] == brute_force.build_repeat_mask(len(text), least, repeats)
