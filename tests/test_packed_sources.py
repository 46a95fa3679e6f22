"""Tests for generating, writing and reading packed points. The truncated files are synthetic test data."""

import math
import struct
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

import densefit
from densefit.operators import ordering
from densefit.sources import files, packed, packed_commit, packed_records
from densefit.sources.packed import PackedFolder, PackedPayloads, PackedSet
from tests.support import (
    assert_rows,
    read_folder_bytes,
    get_executed_plan,
    create_points_df,
)

VALUES = np.arange(120.0).reshape(60, 2)
FILES = [
    ("B.bin", True, VALUES[:3].astype(">f8").tobytes()),
    ("a cut.bin", True, bytes(17)),
    ("a empty.bin", True, b""),
    ("a gone.bin", True, None),
    ("a.bin", False, VALUES[3:58].astype("<f8").tobytes()),
    ("é.gz", True, VALUES[58:].astype(">f8").tobytes()),
]


@pytest.fixture(params=["folder", "large folder", "payloads"])
def packed_set(request, spark, tmp_path, monkeypatch) -> PackedSet:
    monkeypatch.setattr(packed_records, "MAX_BYTES_PER_TASK", 7 * 16)
    files_df = spark.createDataFrame(
        FILES[::-1], "file_name string, big_endian boolean, payload binary"
    )
    if request.param == "payloads":
        return PackedPayloads(files_df, 2)
    if request.param == "large folder":
        for module, limit in (
            (files, "FILES_PER_TASK"),
            (ordering, "MAX_FETCHED_ROWS"),
            (packed, "MAX_FETCHED_ROWS"),
        ):
            monkeypatch.setattr(module, limit, 2)
    for name, _, payload in FILES:
        if payload is not None:
            (tmp_path / name).write_bytes(payload)
    return PackedFolder(spark, str(tmp_path), 2, files_df)


def test_ids_are_sequential_across_files_and_large_file_is_split(packed_set):
    rows = packed_set.points().withColumn("task", spark_partition_id()).collect()
    assert [(row.id, row.features) for row in rows] == list(enumerate(VALUES.tolist()))
    assert len({row.task for row in rows if row.file_name == "a.bin"}) == 9
    assert_rows(
        packed_set.rejected_files,
        [("a cut.bin", 17, "partial_record"), ("a gone.bin", None, "missing")],
    )


@pytest.mark.parametrize("chunk_bytes", [10, 3 * 16, 1000])
def test_adjacent_ranges_have_no_overlaps_or_gaps(packed_set, monkeypatch, chunk_bytes):
    monkeypatch.setattr(packed_records, "MAX_BYTES_PER_CHUNK", chunk_bytes)
    ranges = [(0, 2), (2, 0), (2, 30), (32, 100), (70, 5)]
    rows = [
        row
        for start, count in ranges
        for row in packed_set.points(start, count).collect()
    ]
    assert [(row.id, row.features) for row in rows] == list(enumerate(VALUES.tolist()))


@pytest.mark.parametrize("view", packed_records.VIEWS)
def test_decoding_has_low_memory_overhead(tmp_path, view):
    size = (tmp_path / "a.bin").write_bytes(bytes(16 << 20))
    split = {
        "file_name": ["a.bin"],
        "big_endian": [True],
        "first_id": [0],
        "records": [size // 32],
        "offset": [0],
    }
    baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        splits = packed_records.with_payloads(
            pa.record_batch(split), f"file:{tmp_path}", 4
        )
        arrow_bytes = [
            pa.total_allocated_bytes() - baseline
            for _ in packed_records.VIEWS[view].decode([splits], 4)
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes + max(arrow_bytes, default=0) < 1.5 * size


@pytest.mark.parametrize("rows", [1, 3, 7, 58, 100])
def test_decoding_handles_batch_boundaries_within_and_between_files(
    tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(packed_records, "ROWS_PER_BATCH", rows)
    names, big_endian_flags, payloads = zip(FILES[0], *FILES[4:])
    for name, payload in zip(names, payloads):
        (tmp_path / name).write_bytes(payload)
    ranges = {"first_id": [0, 5, 58], "records": [3, 53, 2], "offset": [0, 32, 0]}
    splits = pa.record_batch(
        {"file_name": names, "big_endian": big_endian_flags} | ranges
    )
    batches = packed_records.VIEWS["points"].decode(
        [packed_records.with_payloads(splits, f"file:{tmp_path}", 2)], 2
    )
    expected = [
        (row, names[(row >= 3) + (row >= 58)], VALUES[row].tolist())
        for row in range(60)
        if row not in (3, 4)
    ]
    assert [
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    ] == expected


@pytest.mark.parametrize("max_fetched", [1000, 2])
def test_paired_read_matches_join_regardless_of_file_boundaries(
    spark, tmp_path, monkeypatch, max_fetched
):
    monkeypatch.setattr(packed, "MAX_FETCHED_ROWS", max_fetched)
    monkeypatch.setattr(packed_records, "MAX_BYTES_PER_TASK", 20 * 16)
    monkeypatch.setattr(packed_records, "MAX_BYTES_PER_CHUNK", 10 * 16)

    def create_folder(
        name: str, values: np.ndarray, boundaries: list[int]
    ) -> PackedFolder:
        (tmp_path / name).mkdir()
        for index, part in enumerate(np.split(values, boundaries)):
            (tmp_path / name / f"{index}.bin").write_bytes(part.tobytes())
        return PackedFolder(spark, str(tmp_path / name), values.shape[1], False)

    left = create_folder("long", VALUES, [3, 3, 58])
    right = create_folder("short", -VALUES[:47], [1, 21, 22, 40])
    joined_rows = sorted(left.records().join(right.records(), "id").collect())
    rows = left.records(beside=right).withColumn("task", spark_partition_id()).collect()
    assert [row[:3] for row in rows] == joined_rows and len(rows) == 47
    assert np.bincount([row.task for row in rows]).max() == 10
    assert left.records(19, 5, beside=right).collect() == joined_rows[19:24]
    assert left.records(50, beside=right).collect() == []
    with pytest.raises(ValueError, match="same dim"):
        left.records(beside=create_folder("narrow", VALUES[:, :1], []))


def test_packed_points_are_not_auto_broadcast(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(bytes(16))
    points_df = densefit.read_binary_points(spark, str(tmp_path), 2, True)
    assert "Broadcast" not in get_executed_plan(
        points_df.join(spark.range(10**9), "id")
    )


def test_read_fails_on_unknown_byte_order(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(bytes(16))
    manifest_df = spark.createDataFrame([], "file_name string, big_endian boolean")
    with pytest.raises(PySparkException, match="no byte order for a.bin"):
        densefit.read_binary_points(spark, str(tmp_path), 2, manifest_df).collect()


@pytest.mark.parametrize(
    "big_endian, expected",
    [
        (True, "3ff0000000000000c004000000000000"),
        (False, "000000000000f03f00000000000004c0"),
    ],
)
def test_byte_order(spark, tmp_path, big_endian, expected):
    densefit.write_binary_points(
        create_points_df(spark, [[1.0, -2.5]]), str(tmp_path), 2, big_endian
    )
    assert read_folder_bytes(tmp_path).hex() == expected
    assert_rows(
        densefit.read_binary_points(spark, f"file://{tmp_path}", 2, big_endian),
        [(0, [1.0, -2.5])],
    )


def test_overwrite_is_bit_exact_and_leaves_no_stale_data(spark, tmp_path):
    densefit.write_binary_points(
        densefit.generate_points(spark, 900, 2, 1, partitions=9), str(tmp_path), 2, True
    )
    points_df = create_points_df(
        spark, [[5e-324, 1.7976931348623157e308], [-0.0, 0.1]], ids=[2**62, -1]
    )
    with pytest.raises(FileExistsError):
        densefit.write_binary_points(points_df, str(tmp_path), 2, True)
    densefit.write_binary_points(points_df, str(tmp_path), 2, True, overwrite=True)
    assert read_folder_bytes(tmp_path) == struct.pack(
        ">4d", -0.0, 0.1, 5e-324, 1.7976931348623157e308
    )


def test_overwrite_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        densefit.write_binary_points(
            create_points_df(spark, [[1.0]]), str(tmp_path), 1, True, overwrite=True
        )
    assert read_folder_bytes(tmp_path) == b"keep"


def test_failed_write_preserves_existing_output(spark, tmp_path):
    densefit.write_binary_points(
        create_points_df(spark, [[1.0]]), str(tmp_path), 1, True
    )
    with pytest.raises(PySparkException, match="finite"):
        densefit.write_binary_points(
            create_points_df(spark, [[2.0], [math.nan]]),
            str(tmp_path),
            1,
            True,
            overwrite=True,
        )
    assert read_folder_bytes(tmp_path) == struct.pack(">d", 1.0)


def test_retried_task_writes_rows_exactly_once(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    points_df = densefit.generate_points(spark, 60_000, 2, seed=3, partitions=2)
    flaky_df = points_df.mapInArrow(fail_first_attempt, points_df.schema)
    densefit.write_binary_points(flaky_df, str(tmp_path), 2, False, presorted=True)
    assert (
        read_folder_bytes(tmp_path)
        == np.array([row.features for row in points_df.collect()], "<f8").tobytes()
    )
    assert not list(tmp_path.glob("_draft-*"))


@pytest.mark.parametrize("by_format", [False, True])
def test_aborted_write_preserves_existing_output_and_removes_staging_files(
    spark, tmp_path, configure, by_format
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})

    def fail_after_other_tasks_finish(batches):
        yield from batches
        if TaskContext.get().partitionId() == 19:
            while (
                sum(
                    staging_file.stat().st_size == 48
                    for staging_file in tmp_path.glob("_draft-*")
                )
                < 19
            ):
                time.sleep(0.05)
            raise OSError("the disk is full")

    points_df = spark.range(0, 60, 1, 20).selectExpr(
        "id", "array(2d * id, 2d * id + 1) AS features"
    )
    densefit.write_binary_points(
        points_df, str(tmp_path), 2, big_endian=True, presorted=True
    )
    original_files = {file.name: file.read_bytes() for file in tmp_path.iterdir()}
    failing_df = points_df.mapInArrow(fail_after_other_tasks_finish, points_df.schema)
    with pytest.raises(PySparkException, match="disk is full"):
        if by_format:
            failing_df.write.save(
                str(tmp_path),
                densefit.register_packed_format(spark),
                "overwrite",
                dim=2,
            )
        else:
            densefit.write_binary_points(
                failing_df,
                str(tmp_path),
                2,
                big_endian=False,
                presorted=True,
                overwrite=True,
            )
    assert {
        file.name: file.read_bytes() for file in tmp_path.iterdir()
    } == original_files
    assert read_folder_bytes(tmp_path) == VALUES.astype(">f8").tobytes()
    assert_rows(
        densefit.read_binary_points(spark, str(tmp_path), 2, True), enumerate(VALUES)
    )


def test_data_source_supports_dataframe_writer_reader_and_sql(spark, tmp_path):
    format_name = densefit.register_packed_format(spark)
    options = {"dim": 2, "bigEndian": False}
    writer = (
        create_points_df(spark, VALUES).write.format(format_name).options(**options)
    )
    writer.save(str(tmp_path), mode="append")
    with pytest.raises(PySparkException, match="already holds"):
        writer.save(str(tmp_path), mode="append")
    assert read_folder_bytes(tmp_path) == VALUES.astype("<f8").tobytes()
    assert_rows(
        spark.read.load(str(tmp_path), format_name, **options).drop("file_name"),
        enumerate(VALUES),
    )

    sql_options = f"path '{tmp_path}', dim 2, bigEndian false, start 58, count 1"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW some_points USING {format_name} OPTIONS ({sql_options})"
    )
    assert_rows(spark.sql("SELECT id, features FROM some_points"), [(58, VALUES[58])])
    with pytest.raises(PySparkException, match="whole records"):
        spark.read.load(str(tmp_path), format_name, dim=11).collect()


def test_id_filter_is_pushed_down_without_affecting_later_queries(
    spark, tmp_path, monkeypatch
):
    values = np.arange(20_000.0).reshape(-1, 2)
    log_path = tmp_path / "log"
    with_payloads = packed.with_payloads

    def logging_fetch(splits, folder, dim):
        with log_path.open("a") as file:
            print(*splits["records"].to_pylist(), file=file)
        return with_payloads(splits, folder, dim)

    monkeypatch.setattr(packed, "with_payloads", logging_fetch)
    (tmp_path / "in").mkdir()
    for name, part in zip("abc", np.split(values, [3000, 3005])):
        (tmp_path / "in" / name).write_bytes(part.astype(">f8").tobytes())
    points_df = densefit.read_binary_points(spark, f"{tmp_path}/in", 2, True)
    noncontiguous_df = points_df.filter("id IN (7, 9, 9999) AND features[0] > 0").union(
        points_df.filter("id = 5000")
    )
    for query_df, ids, records_read in [
        (points_df.filter("id BETWEEN 2990 AND 3009"), range(2990, 3010), 20),
        (noncontiguous_df, [7, 9, 5000, 9999], 5),
        (points_df, range(10_000), 10_000),
    ]:
        log_path.write_text("")
        assert_rows(query_df, [(i, values[i]) for i in ids])
        assert sum(map(int, log_path.read_text().split())) == records_read


def test_read_rejects_partially_overwritten_folder(spark, tmp_path):
    (tmp_path / packed_commit.STATE_FILE).write_bytes(packed_commit.BEING_REPLACED)
    with pytest.raises(densefit.InvalidInputError, match="not finished"):
        densefit.read_binary_points(spark, str(tmp_path), 2, True)


def test_centers_are_read_from_first_records_and_validated(spark, tmp_path):
    file = tmp_path / "centers.bin"
    file.write_bytes(struct.pack(">6d", 1, 2, 3, 4, math.nan, 6))
    assert_rows(
        densefit.read_binary_centers(spark, str(file), 2, 2, True),
        [(0, [1, 2]), (1, [3, 4])],
    )
    with pytest.raises(PySparkException, match="not_finite"):
        densefit.read_binary_centers(spark, str(file), 3, 2, True).collect()
    with pytest.raises(
        densefit.InvalidInputError, match="4 centers from the 3 records"
    ):
        densefit.read_binary_centers(spark, str(file), 4, 2, True)
    with pytest.raises(densefit.InvalidInputError, match="partial_record"):
        densefit.read_binary_points(spark, str(file), 4, True)


def test_skips_center_files_without_enough_leading_finite_records(spark):
    payloads = {
        "good": [1, 2, math.nan],
        "short": [1],
        "gap": [math.inf, 2, 3],
        "empty": [],
    }
    rows = [
        (name, False, np.array(values, "<f8").tobytes())
        for name, values in payloads.items()
    ]
    files_df = spark.createDataFrame(
        [*rows, *FILES[1:4]], "file_name string, big_endian boolean, payload binary"
    )
    (centers_by_file,) = packed.iter_file_center_batches(
        packed.decode_payloads(files_df, 1), 2, 1
    )
    assert {name: centers.tolist() for name, centers in centers_by_file.items()} == {
        "good": [[1], [2]]
    }
    assert list(
        packed.iter_file_center_batches(
            packed.decode_payloads(files_df.limit(0), 1), 2, 1
        )
    ) == [{}]


def test_reads_nested_files_and_rejects_hidden_files(spark, tmp_path):
    for value, name in enumerate(
        ["a.bin", "_b.bin", "day2/c.bin", "day2/x/d.bin", ".old/e.bin", "_SUCCESS"]
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(struct.pack(">d", value))
    folder = PackedFolder(spark, str(tmp_path), 1, True)
    assert_rows(
        folder.points(),
        [(0, "a.bin", [0]), (1, "day2/c.bin", [2]), (2, "day2/x/d.bin", [3])],
    )
    assert_rows(
        folder.rejected_files,
        [("_b.bin", 8, "hidden_file"), (".old/e.bin", 8, "hidden_file")],
    )
    with pytest.raises(densefit.InvalidInputError, match="hidden_file"):
        densefit.read_binary_points(spark, str(tmp_path), 1, True)


def test_range_is_partitioned_once_across_views(packed_set, monkeypatch):
    assert packed_set.damaged_points().count() == 0
    monkeypatch.setattr(packed, "checkpoint", None)
    assert packed_set.finite_points().count() == 60


def test_generated_points_depend_only_on_seed(spark):
    single_partition_rows, multi_partition_rows, other_seed_rows = (
        densefit.generate_points(spark, 200, 3, seed, partitions).collect()
        for seed, partitions in [(1, 1), (1, 7), (2, 1)]
    )
    assert single_partition_rows == multi_partition_rows != other_seed_rows
    assert (
        densefit.generate_points(spark, 5, 3, 1).collect() == single_partition_rows[:5]
    )
    assert all(
        0 <= value < 1 for row in single_partition_rows for value in row.features
    )
