"""Tests for large clusters of near-duplicate documents."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from densefit.llm import chosen_path, jaccard_join
from densefit.llm.crowds import in_core
from tests.llm import brute_force
from tests.llm.support import (
    assert_same_rows,
    documents,
    replace_random_words,
    generate_text,
)

EDITS = st.lists(st.sets(st.integers(0, 29), max_size=5), min_size=1, max_size=12)


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(chosen_path, "PART_LOAD", 20 * chosen_path.MIN_LOAD)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of rows each join passes to the tiled comparison."""
    counts, original_screen = [], jaccard_join._screen
    monkeypatch.setattr(
        jaccard_join,
        "_screen",
        lambda *args: counts.append(args[0].count()) or original_screen(*args),
    )
    return counts


@settings(max_examples=300, deadline=None)
@given(EDITS, st.sampled_from([0.5, 0.8, 0.9, 1.0]))
def test_all_core_pairs_meet_jaccard_threshold(edits, threshold):
    sets = [set(range(20)) ^ edit for edit in edits]
    arrays = [np.array(sorted(shingles)) for shingles in sets]
    core = [
        shingles
        for shingles, is_core in zip(
            sets, in_core(arrays, arrays[:5], threshold, cliques=True)
        )
        if is_core
    ]
    assert all(len(a & b) / len(a | b) >= threshold for a, b in combinations(core, 2))


def test_templated_documents_all_match_without_tiling_their_buckets(
    spark, small_parts, tile_rows
):
    rows = [
        (seed, replace_random_words(generate_text(300, 1), 1, seed))
        for seed in range(1000)
    ]
    assert_same_rows(
        jaccard_join.jaccard_classes(documents(spark, rows)),
        [(seed, 0, 999) for seed in range(1000)],
    )
    # Only small buckets remain. Tiling even one large bucket would produce about 50 rows per document.
    assert tile_rows[0] < len(rows)


def test_keeps_one_row_per_class_for_loose_cluster_with_outliers_and_nearby_cluster(
    spark, small_parts
):
    base = generate_text(200, 1)
    neighbor = replace_random_words(generate_text(200, 1), 12, 1000)
    texts = [replace_random_words(base, 1 + seed % 6, seed) for seed in range(120)]
    texts += [replace_random_words(neighbor, 1, seed) for seed in range(40)]
    rows = list(enumerate([*texts, replace_random_words(texts[3], 2, 7), None]))
    expected = {(class_id,) for _, class_id, _ in brute_force.cluster_by_jaccard(rows)}
    assert 10 < len(expected) < 100
    assert_same_rows(
        jaccard_join.drop_near_duplicates(documents(spark, rows + rows[:30])).select(
            "doc_id"
        ),
        expected,
    )
