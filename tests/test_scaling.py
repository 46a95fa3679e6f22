"""Scalability tests for operators on large and skewed data."""

import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

import densefit
from densefit.functions import factors
from densefit.functions.cells import CenterIndex
from densefit.operators import ordering, partitioning
from densefit.operators.blocks import cached_blocks
from densefit.operators.quantiles import compute_group_percentiles
from densefit.plans import inputs
from densefit.plans.clustering import labels, quality
from densefit.plans.formats import text
from densefit.plans.regression import series
from densefit.settings import preferring
from densefit.sources import files
from densefit.sources.workspace import CHECKPOINT_SETTING, materialize, get_shared_root
from tests import brute_force as brute
from tests.support import assert_rows, get_executed_plan, create_samples_df


def test_assignment_uses_no_shuffle_and_one_python_udf_evaluation(spark, data):
    recent_df = inputs.load_live_assignments(spark, data.path).filter(
        inputs.in_second_load()
    )
    plan = get_executed_plan(
        recent_df.filter("cluster_no > 1").select("cluster_no", "distance")
    )
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "GreaterThanOrEqual(arrived_at" in plan
    assert "ReadSchema: struct<features:array<double>,arrived_at:timestamp_ntz>" in plan


def test_cached_blocks_are_read_in_bounded_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    with cached_blocks(
        densefit.generate_points(spark, 500_000, 4, seed=0, partitions=1), 4
    ) as blocks:
        max_bytes, total_bytes = (
            blocks.frame.mapInArrow(get_batch_sizes, "size long")
            .agg(F.max("size"), F.sum("size"))
            .first()
        )
    assert total_bytes >= 500_000 * 4 * 8 and max_bytes < total_bytes / 4
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_simple_regression_runs_as_one_jvm_aggregation(spark, data):
    plan = get_executed_plan(series.chars_per_word_by_language(spark, data.path))
    assert (plan.count("Exchange"), plan.count("HashAggregate")) == (1, 2)
    assert "Python" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, data):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(quality.cluster_representatives(spark, data.path)),
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        text.preview_records(spark, data.path)
    )


def test_first_k_centers_avoids_single_task_sort_for_large_k(spark, monkeypatch):
    shuffled_id = "id * 7919 % 9000"
    points = spark.range(0, 9000, 1, 5).selectExpr(
        f"{shuffled_id} AS id", "array(double(id)) AS features"
    )
    points = points.withColumn("g", when(col("id") % 10 == 0, 1))
    grouped_centers = densefit.first_k_centers(points, 1500, by=["g"]).drop("center")
    hot_key_ids = [i for i in range(9000) if i % 10][:1500]
    assert (
        "_share"
        in re.findall(r"Exchange \w+\(.*", get_executed_plan(grouped_centers))[-1]
    )
    assert_rows(
        grouped_centers,
        [(None, *indexed_id) for indexed_id in enumerate(hot_key_ids)]
        + [(1, i, 10 * i) for i in range(900)],
    )

    for partitions_per_lane in (2048, 2):
        monkeypatch.setattr(partitioning, "PARTITIONS_PER_LANE", partitions_per_lane)
        centers = densefit.first_k_centers(points, 1500).drop("center")
        assert "TakeOrderedAndProject" in get_executed_plan(centers)
        assert_rows(centers, enumerate(range(1500)))


def test_generate_points_uses_codegen_and_is_consistent_across_dimensions(spark):
    narrow_df, wide_df = (
        densefit.generate_points(spark, 20, dim, seed=1) for dim in (8, 40)
    )
    assert "lambdafunction" not in get_executed_plan(narrow_df)
    assert [row.features for row in narrow_df.collect()] == [
        row.features[:8] for row in wide_df.collect()
    ]


def test_filtering_parsed_lines_does_not_parse_them_again(spark, data):
    assert get_executed_plan(inputs.measurements(spark, data.path)).count("RLIKE") == 1


def test_center_index_memory_is_linear_in_number_of_centers():
    points, centers = np.split(np.random.default_rng(0).random((100_020, 2)), [20])
    tracemalloc.start()
    index = CenterIndex(centers)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * centers.nbytes
    assert (
        index.nearest(points, 1)[0][:, 0]
        == brute.distances(points, centers).argmin(axis=1)
    ).all()


def test_factors_of_small_wide_groups_are_unpacked_in_bounded_batches():
    rows = np.random.default_rng(0).normal(size=(120, 200))
    batches = list(
        factors.iter_factor_batches([pa.record_batch({"factor": rows.tolist()})], 200)
    )
    assert max(matrices.size for _, matrices in batches) <= factors.MAX_UNPACKED_VALUES
    np.testing.assert_array_equal(
        np.concatenate([matrices[:, 0] for _, matrices in batches]), rows
    )


def test_skewed_join_key_is_spread_across_tasks(spark, monkeypatch, configure):
    monkeypatch.setattr(partitioning, "ROWS_PER_SHARD", 100)
    monkeypatch.setattr(partitioning, "MAX_COPIED_GROUPS", 100)
    monkeypatch.setattr(partitioning, "SHARD_SLOTS", 16)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(9000).selectExpr("id", "if(id < 6000, NULL, id % 500) AS g")
    counts_df = df.groupBy("g").agg(F.count("*").alias("n"))
    joined_rows = (
        partitioning.join_group_values(df, counts_df, ["g"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.id, row.n) for row in joined_rows) == [
        (i, 6000 if i < 6000 else 6) for i in range(9000)
    ]
    assert np.bincount([row.task for row in joined_rows if row.g is None]).max() < 2000


def test_small_cluster_tables_are_broadcast(spark, data, monkeypatch, configure):
    monkeypatch.setattr(partitioning, "ROWS_PER_SHARD", 100)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Exchange hash" not in get_executed_plan(
        quality.cluster_outliers(spark, data.path)
    )
    plan = get_executed_plan(labels.centers_from_stored_labels(spark, data.path))
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {"cluster_no"}


def test_deduplicates_within_batches_without_shuffle(spark):
    df = spark.range(0, 9000, 1, 3).selectExpr("if(id % 1000 = 1, id, 0) AS id")
    deduplicated_df = partitioning.deduplicate_within_batches(df, "id")
    assert_rows(deduplicated_df, zip([0, 0, 0, *range(1, 9000, 1000)]))
    assert "Exchange" not in get_executed_plan(deduplicated_df)


def test_multi_stage_merge_matches_reference_results(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "PARTITIONS_PER_LANE", 2)
    rng = np.random.default_rng(0)
    groups = rng.permutation(np.repeat(np.arange(5), [1, 7, 300, 1700, 30_000]))
    x = rng.normal(size=(len(groups), 2))
    y = np.sort(rng.exponential(size=len(groups)))
    samples = create_samples_df(spark, x, y, groups.tolist()).repartitionByRange(
        7, "id"
    )

    for row in compute_group_percentiles(
        samples, "label", ["g"], [50, 90, 99]
    ).collect():
        group_labels = y[groups == row.g]
        assert (row.n, row.maximum) == (len(group_labels), group_labels.max())
        for percent in (50, 90, 99):
            brute.assert_percentile(group_labels, row[f"p{percent}"], percent / 100)
    assert [
        row.label
        for row in partitioning.top_n_rows(samples, [desc("label")], 5).collect()
    ] == list(y[:-6:-1])
    assert densefit.fit_multiple_ols(samples, 2).model.weights == pytest.approx(
        brute.fit_least_squares(x, y)
    )
    fits = (
        densefit.fit_ols_by_group(samples, 2, ["g"])
        .filter("g > 0")
        .select("g", "weights")
    )
    assert_rows(
        fits,
        [
            (g, brute.fit_least_squares(x[groups == g], y[groups == g]))
            for g in range(1, 5)
        ],
    )


def test_row_numbers_are_consecutive_for_arbitrary_keys(spark):
    keys = sorted(
        {
            -(2**63),
            2**63 - 1,
            *np.random.default_rng(0).integers(-(10**15), 10**15, 700).tolist(),
        }
    )
    df = spark.createDataFrame(
        [(key, i % 3) for i, key in enumerate(keys)][::-1], "key long, w long"
    )
    numbered_df = ordering.number_rows(df, ["key"], "no", where=col("w") == 0)
    assert_rows(
        numbered_df.drop("w"),
        [(key, None if i % 3 else i // 3) for i, key in enumerate(keys)],
    )


@pytest.mark.parametrize(("count", "max_fetched"), [(None, 1000), (700, 1000), (5, 10)])
def test_running_totals_are_correct_for_any_row_count_estimate(
    spark, monkeypatch, count, max_fetched
):
    monkeypatch.setattr(ordering, "MAX_FETCHED_ROWS", max_fetched)
    keys = sorted(
        {
            -(2**63),
            2**63 - 1,
            *np.random.default_rng(0).integers(-(10**15), 10**15, 700).tolist(),
        }
    )
    df = spark.createDataFrame(
        [(key, i % 3) for i, key in enumerate(keys)][::-1], "key long, w long"
    )
    expected_totals = np.cumsum([0] + [i % 3 for i in range(len(keys))])
    result, total = ordering.add_running_total(df, ["key"], "w", "before", count)
    assert_rows(result.drop("w"), zip(keys, expected_totals))
    assert total == expected_totals[-1]
    assert (
        ordering.add_running_total(df.limit(0), ["key"], "w", "before", count)[1] == 0
    )


@pytest.mark.parametrize(
    ("files_per_task", "in_tasks"), [(5, False), (4, True), (1, True)]
)
def test_driver_and_distributed_file_listings_match(
    spark, tmp_path, monkeypatch, files_per_task, in_tasks
):
    monkeypatch.setattr(files, "FILES_PER_TASK", files_per_task)
    for name, content in {
        "a": b"xy",
        "b c": b"yx",
        "empty": b"",
        "_hidden": b"x",
        "_SUCCESS": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    listing = files.list_files(spark, str(tmp_path))
    assert (listing.count, listing.has_hidden, listing.few is None) == (
        4,
        True,
        in_tasks,
    )
    assert_rows(listing.files, [("a", 2), ("b c", 2), ("empty", 0), ("_hidden", 1)])
    assert_rows(listing.starting_with(b"x"), [("a",), ("_hidden",)])
    assert listing.starting_with(b"z") is None


def test_sort_by_id_caps_partition_count_and_preserves_order(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_ORDERED_PARTS", 3)
    sorted_df = ordering.sort_by_id(spark.range(0, 50, 1, 10), "id", presorted=True)
    assert sorted_df.rdd.getNumPartitions() == 3
    assert [row.id for row in sorted_df.collect()] == list(range(50))


def test_preferred_settings_respect_user_config_and_are_unset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with preferring(spark, {user_key: "99", unset_key: "1k"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "1k")
    assert spark.conf.get(unset_key, None) is None


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    written_files = materialize(spark.range(3), "test").inputFiles()
    assert written_files and all(
        checkpoint_dir.removeprefix("file:") in file for file in written_files
    )


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
