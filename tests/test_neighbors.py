"""Tests for the nearest-neighbor join between two large tables."""

import math
import uuid

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

import densefit
from densefit import frames, models
from densefit.functions import cells, nearest
from densefit.operators import neighbors
from densefit.operators.neighbors import CellIndex
from tests import brute_force as brute
from tests.support import assert_rows, get_executed_plan, create_points_df


@pytest.fixture(autouse=True)
def small_pages(monkeypatch):
    monkeypatch.setattr(neighbors, "MIN_PAGE_ROWS", 1)


def nearest_by_brute_force(
    points: np.ndarray, candidates: np.ndarray, ids: np.ndarray, count: int
) -> list[tuple]:
    distances = brute.distances(points, candidates)
    nearest_indices = np.lexsort((np.broadcast_to(ids, distances.shape), distances))[
        :, :count
    ]
    return [
        (row, ids[indices], distances[row, indices])
        for row, indices in enumerate(nearest_indices)
    ]


@pytest.mark.filterwarnings("ignore:overflow:RuntimeWarning:tests.brute_force")
def test_matches_brute_force_with_ties_duplicates_outliers_and_arbitrary_ids(spark):
    rng = np.random.default_rng(0)
    points, candidates = np.split(rng.integers(0, 9, (900, 3)) / 10 + 1.7e9, [300])
    points[:2], candidates[:200], candidates[-1] = (
        [[1e200] * 3, [0] * 3],
        candidates[0],
        -1e12,
    )
    ids = rng.integers(-(2**63), 2**63, len(candidates))
    points_df = create_points_df(spark, [*points.tolist(), None, [1.0]])
    candidates_df = create_points_df(spark, candidates, ids)
    result_df = densefit.nearest_neighbors(
        points_df, candidates_df, 3, count=3, strict=False
    ).drop("features")
    expected = [
        *nearest_by_brute_force(points, candidates, ids, 3),
        (300, None, None),
        (301, None, None),
    ]
    assert_rows(result_df, expected, rel=0)


def test_tasks_read_subset_of_pages_and_skewed_cell_is_split(
    spark, monkeypatch, tmp_path
):
    page_reader = CellIndex.page_reader

    def logging_reader(index):
        read_page = page_reader(index)

        def read(page):
            (tmp_path / f"{TaskContext.get().partitionId()} {page}").touch()
            return read_page(page)

        return read

    monkeypatch.setattr(CellIndex, "page_reader", logging_reader)
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 4000)
    monkeypatch.setattr(models, "collect_bounded", None)
    points, centers = np.split(np.random.default_rng(1).random((9000, 2)), [3000])
    points[::3] = points[0]
    assigned_df = densefit.assign_clusters(
        create_points_df(spark, points), models.centers_to_dataframe(spark, centers)
    )
    assert get_executed_plan(assigned_df).count(
        "Exchange"
    ) == 1 and "Broadcast" not in get_executed_plan(assigned_df)

    rows = assigned_df.withColumn("task", spark_partition_id()).collect()
    assert_rows(
        [(row.id, row.cluster_no) for row in rows],
        enumerate(brute.distances(points, centers).argmin(axis=1)),
    )
    tasks, pages = np.array([file.name.split() for file in tmp_path.iterdir()], int).T
    assert np.bincount(tasks).max() < len(set(pages)) / 2
    assert np.bincount([row.task for row in rows]).max() < len(points) / 4


def test_cells_are_balanced_and_only_pivots_are_collected(spark):
    vectors = np.random.default_rng(2).exponential(size=(10_000, 2)) ** 3
    index = CellIndex(create_points_df(spark, vectors), 2, "id")
    cell_sizes = np.bincount(brute.distances(vectors, index.pivots).argmin(axis=1))
    assert len(cell_sizes) < 200 and cell_sizes.max() < 1000


def test_search_reads_each_page_at_most_twice(spark):
    points, candidates = np.split(
        np.random.default_rng(4).normal(size=(3200, 16)), [200]
    )
    index = CellIndex(create_points_df(spark, candidates), 16, "id")
    pages_read = []
    read_page = index.page_reader()
    ids, _ = index.nearest(
        points, 2, lambda page: pages_read.append(page) or read_page(page)
    )
    assert np.array_equal(
        ids, brute.distances(points, candidates).argsort(axis=1)[:, :2]
    )
    assert np.bincount(pages_read).max() <= 2


def test_pivots_are_fitted_on_sample_but_all_vectors_are_indexed(spark, monkeypatch):
    cell_moments = neighbors._cell_moments
    sample_sizes = []

    def spy_cell_moments(blocks, pivots):
        moments = cell_moments(blocks, pivots)
        sample_sizes.append(moments[:, -1].sum())
        return moments

    monkeypatch.setattr(neighbors, "_cell_moments", spy_cell_moments)
    monkeypatch.setattr(cells, "MIN_CENTERS_FOR_CELLS", 50)
    vectors = np.random.default_rng(5).random((50_000, 2))
    index = CellIndex(create_points_df(spark, vectors), 2, "id")
    ids, distances = index.nearest(vectors, 1, index.page_reader())
    assert np.array_equal(ids[:, 0], np.arange(len(vectors))) and not distances.any()
    assert max(sample_sizes) < len(vectors) / 2


def test_pages_limit_duplicate_vectors_to_max_copies(spark):
    index = CellIndex(
        create_points_df(spark, np.ones((2000, 2))), 2, "id", max_copies=3
    )
    sizes = []
    read_page = index.page_reader()
    ids, _ = index.nearest(
        np.ones((1, 2)),
        3,
        lambda page: sizes.append(len(read_page(page)[1])) or read_page(page),
    )
    assert ids.tolist() == [[0, 1, 2]] and max(sizes) == 3


def test_outliers_are_colocated_in_one_partition(spark):
    points, candidates = np.split(
        np.random.default_rng(6).normal(size=(4000, 8)), [1000]
    )
    points[::50] *= 100
    result_df = densefit.nearest_neighbors(
        create_points_df(spark, points), create_points_df(spark, candidates), 8
    )
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    assert {row.task for row in rows if row.id % 50 == 0} == {0}


def test_search_prunes_distant_cluster_despite_noisy_candidates(spark):
    rng = np.random.default_rng(8)
    points, noise = np.split(rng.uniform(-1, 1, (250, 16)), [50])
    candidates = np.vstack([noise, rng.normal(0, 0.01, (10_000, 16))])
    index = CellIndex(create_points_df(spark, candidates), 16, "id")
    sizes = []
    dists, read_page = brute.distances(points, candidates), index.page_reader()
    points, dists = (
        values[dists.min(axis=1) < np.linalg.norm(points, axis=1) - 0.3]
        for values in (points, dists)
    )
    for point, expected in zip(points, dists.argmin(axis=1)):
        ids, _ = index.nearest(
            point[None],
            1,
            lambda page: sizes.append(len(read_page(page)[1])) or read_page(page),
        )
        assert ids[0, 0] == expected
    assert sum(sizes) / len(points) < len(candidates) / 20


@pytest.mark.parametrize("scale", [1e-170, 1e-22, 1e-12, 1.0, 1e14, 1e20, 1e160])
@pytest.mark.parametrize("outlier", [1.0, 1e4, 1e25])
def test_single_precision_radius_filter_has_no_false_negatives(scale, outlier):
    points, centers = np.split(
        np.random.default_rng(7).normal(size=(1500, 16)) * scale, [200]
    )
    centers[0] *= outlier
    dists = nearest.paired_distances(points[:, None], centers)
    point_mask, center_mask = nearest.within_radius_masks(
        points, dists.min(axis=1), centers
    )
    assert point_mask.all() and center_mask[dists.argmin(axis=1)].all()
    if scale == outlier == 1:
        assert not any(
            mask.any()
            for mask in nearest.within_radius_masks(
                points, 0.99 * dists.min(axis=1), centers
            )
        )


def test_supports_streaming_input(spark, tmp_path):
    points, candidates = np.split(np.random.default_rng(3).random((60, 2)), [20])
    create_points_df(spark, points).write.parquet(f"{tmp_path}/points")
    stream_df = spark.readStream.schema("id long, features array<double>").parquet(
        f"{tmp_path}/points"
    )
    result_df = densefit.nearest_neighbors(
        stream_df, create_points_df(spark, candidates), 2
    )
    query_name = f"t{uuid.uuid4().hex}"
    writer = result_df.writeStream.format("memory").option(
        "checkpointLocation", f"{tmp_path}/state"
    )
    writer.queryName(query_name).trigger(availableNow=True).start().awaitTermination()
    assert_rows(
        spark.table(query_name).drop("features"),
        nearest_by_brute_force(points, candidates, np.arange(40), 1),
    )


def test_rejects_too_few_candidates_and_invalid_points(spark):
    single_point_df = create_points_df(spark, [[1.0]])
    with pytest.raises(densefit.InvalidInputError, match="1 among 0"):
        densefit.nearest_neighbors(single_point_df, single_point_df.limit(0), 1)
    with pytest.raises(PySparkException, match=r"bad point \(not_finite\)"):
        densefit.nearest_neighbors(
            create_points_df(spark, [[math.nan]]), single_point_df, 1
        ).collect()


@pytest.mark.parametrize(
    "rows",
    [
        [(0, [1.0]), (0, [2.0])],
        [(-1, [1.0]), (1, [1.0])],
        [(0, [1.0]), (1, [math.nan])],
    ],
)
def test_rejects_invalid_centers_table_regardless_of_size(spark, monkeypatch, rows):
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 1)
    with pytest.raises(densefit.InvalidInputError):
        densefit.assign_clusters(
            create_points_df(spark, [[1.0]]),
            spark.createDataFrame(rows, models.CENTERS_SCHEMA),
        )
