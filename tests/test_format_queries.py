"""Test the point file generation and conversion queries against ``struct`` and NumPy."""

import re
import struct

import numpy as np

from densefit.plans.formats import generated, packed
from tests import brute_force as brute
from tests.support import assert_rows, get_executed_plan


def assert_uniform(points: np.ndarray, data) -> None:
    n, dim = points.shape
    assert [(n,)] == data.rows("SELECT count(*) FROM points")
    assert np.abs(points.mean(axis=0) - 1 / 2).max() <= 1.5 / np.sqrt(n)
    assert np.abs(points.var(axis=0) - 1 / 12).max() <= 0.4 / np.sqrt(n)
    assert np.abs(np.corrcoef(points.T) - np.eye(dim)).max() <= 5 / np.sqrt(n)


def test_packed_to_text(spark, data):
    _, records = brute.decode_packed_records(data.rows("SELECT * FROM point_files"))
    lines = [
        (i, ",".join(f"{v:.4f}" for v in record))
        for i, record in enumerate(records)
        if np.isfinite(record).all()
    ]
    assert_rows(packed.packed_to_text(spark, data.path), lines)


def test_text_rounding_check(spark, data):
    _, records = brute.decode_packed_records(data.rows("SELECT * FROM point_files"))
    exact = records[np.isfinite(records).all(axis=1)]
    rounded = np.char.mod("%.4f", exact).astype(float)
    before, after = (
        brute.distances(points, exact[:10]).argmin(axis=1)
        for points in (exact, rounded)
    )
    shifts = np.linalg.norm(exact - rounded, axis=1)
    cluster_masks = {cluster: before == cluster for cluster in np.unique(before)}
    expected = [
        (c, mask.sum(), shifts[mask].max(), (after[mask] != c).sum())
        for c, mask in cluster_masks.items()
    ]
    assert_rows(packed.text_rounding_check(spark, data.path), expected)


def test_export_packed_points(spark, data):
    _, points = data.points()
    expected = [
        (i, struct.pack(">16d", *p).hex(), struct.pack("<16d", *p).hex())
        for i, p in enumerate(points)
    ]
    assert_rows(packed.export_packed_points(spark, data.path), expected)


def test_export_is_read_back_without_join_or_shuffle(spark, data):
    assert not re.search(
        "Join|Exchange",
        get_executed_plan(packed.export_packed_points(spark, data.path)),
    )


def test_export_keeps_null_and_duplicate_ids_and_allows_empty_output(spark, tmp_path):
    invalid = [(1, None), (2, [1.0]), (3, [np.nan] * 16), (4, [None] * 16)]
    valid = [(9, [2.0] * 16), (5, [-0.0] * 16), (None, [1.0] * 16), (5, [-0.0] * 16)]
    for name, rows, values in (
        ("odd", valid + invalid, [1.0, -0.0, -0.0, 2.0]),
        ("empty", invalid, []),
    ):
        points_df = spark.createDataFrame(rows, "point_id long, features array<double>")
        points_df.write.parquet(f"{tmp_path}/{name}/points.parquet")
        expected = [
            (i, struct.pack(">d", v).hex() * 16, struct.pack("<d", v).hex() * 16)
            for i, v in enumerate(values)
        ]
        assert_rows(
            packed.export_packed_points(
                spark, f"{tmp_path}/{name}", f"{tmp_path}/output"
            ),
            expected,
        )


def test_compare_center_files(spark, data):
    _, records = brute.decode_packed_records(data.rows("SELECT * FROM point_files"))
    points = records[np.isfinite(records).all(axis=1)]
    expected = []
    for file in data.rows("SELECT * FROM center_files"):
        centers = brute.decode_packed_records([file])[1][:10]
        if len(centers) == 10 and np.isfinite(centers).all():
            min_distances = brute.distances(points, centers).min(axis=1)
            expected.append(
                (
                    file[0],
                    True,
                    len(points),
                    min_distances.sum(),
                    (min_distances**2).sum(),
                )
            )
        else:
            expected.append((file[0], False, None, None, None))
    assert_rows(packed.compare_center_files(spark, data.path), expected)


def test_generate_text_points_job(spark, data):
    result = sorted(generated.generate_text_points_job(spark, data.path).collect())
    centers, points = result[:10], result[10:]
    assert [row[:2] for row in points] == [
        ("points", row_no) for row_no in range(len(points))
    ]
    assert centers == [("centers", *row[1:]) for row in points[:10]]
    assert all(re.fullmatch(r"\d\.\d{4}(,\d\.\d{4}){7}", row.line) for row in points)
    assert_uniform(np.array([row.line.split(",") for row in points], dtype=float), data)


def test_generate_packed_points_job(spark, data):
    result = sorted(generated.generate_packed_points_job(spark, data.path).collect())
    points = [row[2:] for row in result if row.big_endian and row.kind == "points"]
    assert [row[0] for row in points] == list(range(len(points)))
    outputs = [("centers", *row) for row in points[:10]] + [
        ("points", *row) for row in points
    ]
    assert result == [
        (big_endian, *row) for big_endian in (False, True) for row in outputs
    ]
    assert_uniform(np.array(points)[:, 1:], data)


def test_generate_and_cluster_job(spark, data):
    result = sorted(generated.generate_and_cluster_job(spark, data.path).collect())
    points = np.array([row[1:5] for row in result])
    assert_uniform(points, data)
    fit = brute.kmeans(points, points[:10])
    assert [(r.row_no, r.cluster_no, r.rounds) for r in result] == [
        (*r, fit.rounds) for r in enumerate(fit.labels)
    ]
