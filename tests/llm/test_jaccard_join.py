import numpy as np
import pyarrow as pa
import pytest

from densefit.llm import chosen_path
from densefit.llm.components import component_roots
from densefit.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from densefit.llm.shingles import (
    intersection_sizes,
    minhash_multipliers,
    minhash_signature,
    shingle_sets,
)
from tests.llm import brute_force
from tests.llm.support import (
    assert_same_rows,
    documents,
    replace_random_words,
    generate_text,
    words,
)


def make_edge_case_corpus() -> list[tuple]:
    base_text = generate_text(200, 1)
    long_text = generate_text(20_000, 2)
    chain_words = words(400, 3)
    texts = [
        None,
        None,
        "",
        " ",
        "two words",
        "two\twords",
        "words two",
        base_text,
        base_text,
        long_text,
        replace_random_words(long_text, 100, 0),
    ]
    texts += [replace_random_words(base_text, 1 + seed % 6, seed) for seed in range(30)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    return [
        *enumerate(texts, -3),
        (500, generate_text(40, 4)),
        (500, generate_text(40, 4)),
        (None, base_text),
        (None, generate_text(30, 5)),
    ]


def test_edge_cases_match_brute_force(spark):
    rows = make_edge_case_corpus()
    assert_same_rows(
        jaccard_classes(documents(spark, rows)), brute_force.cluster_by_jaccard(rows)
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    rows = [
        (3 * seed + offset, generate_text(size, seed))
        for seed in range(150)
        for offset, size in enumerate((104, 84, 130))
    ]
    link_counts = [
        row.n_links
        for row in jaccard_classes(documents(spark, rows)).orderBy("doc_id").collect()
    ]
    assert link_counts == [1, 1, 0] * 150


def test_splitting_and_tiling_skewed_buckets_counts_each_link_once(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(chosen_path, "PART_LOAD", 12 * chosen_path.MIN_LOAD)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    texts = [
        replace_random_words(generate_text(150, 1), 1 + seed % 3, seed)
        for seed in range(70)
    ] + [generate_text(150, 1)] * 30
    rows = list(
        enumerate(
            texts
            + [
                f"{generate_text(40, 2)} {generate_text(40, seed)}"
                for seed in range(10, 70)
            ]
        )
    )
    assert_same_rows(
        jaccard_classes(documents(spark, rows)), brute_force.cluster_by_jaccard(rows)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base_text = generate_text(200, 1)
    rows = [
        (5, base_text),
        (3, replace_random_words(base_text, 1, 0)),
        (3, replace_random_words(base_text, 1, 0)),
        (None, base_text),
        (8, None),
        (9, generate_text(50, 2)),
    ]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[4], rows[5]]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(documents(spark, [])).collect() == []


def test_shuffled_path_graph_resolves_to_single_root(spark):
    nodes = np.random.default_rng(0).permutation(40).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(51, 50)]
    roots_df = component_roots(spark.createDataFrame(edges, "node long, root long"))
    assert_same_rows(roots_df, [(node, 0) for node in range(1, 40)] + [(51, 50)])


def test_minhash_agreement_estimates_jaccard_similarity():
    multipliers = minhash_multipliers(128, seed=0)
    pairs = (
        shingle_sets(pa.array([generate_text(104, seed), generate_text(84, seed)]), 5)
        for seed in range(300)
    )
    agreement = np.array(
        [
            np.mean(
                minhash_signature(a, multipliers) == minhash_signature(b, multipliers)
            )
            for a, b in pairs
        ]
    )
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.15)


def test_higher_recall_requires_more_runs():
    assert chosen_path.runs_for_recall(1.0, 0.9999) == 1
    assert chosen_path.runs_for_recall(0.8, 0.9) < chosen_path.runs_for_recall(
        0.8, 0.9999
    )


@pytest.mark.parametrize("pairs", [3, 200])
def test_intersection_sizes_are_exact_for_few_and_many_pairs(pairs):
    rng = np.random.default_rng(0)
    sets = [rng.choice(50, size, replace=False) for size in range(12)]
    left = rng.integers(12, size=pairs)
    right = (left + rng.integers(1, 12, size=pairs)) % 12
    assert intersection_sizes(sets, left, right).tolist() == [
        len({*sets[a]} & {*sets[b]}) for a, b in zip(left, right)
    ]
