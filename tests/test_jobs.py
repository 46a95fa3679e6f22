"""Test the file-based jobs through the CLI. All malformed input is synthetic test data."""

import logging
import math
import struct

import numpy as np
import pytest

import densefit
from densefit import frames
from densefit.cli import main
from densefit.jobs.clustering import packed_kmeans, init_centers_per_set
from densefit.jobs.convert import (
    convert_packed_to_text,
    export_assignments,
    ingest_packed,
)
from densefit.sources import packed_format
from densefit.sources.packed import PackedFolder
from densefit.sources.quarantine import ValidatedTable
from tests import brute_force as brute
from tests.support import assert_rows, read_folder_bytes, create_points_df


@pytest.fixture
def source(tmp_path):
    (tmp_path / "input").mkdir()
    return tmp_path / "input"


@pytest.fixture
def output(spark, tmp_path):
    return tmp_path / "output"


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_simple_regression_reports_every_file_and_strict_failure_keeps_previous_report(
    spark, source, output
):
    (source / "a b.txt").write_bytes(b"1\t2\r2\t4\r3\t5\r\rNA 1\r4\t4\r5\t5")
    (source / "empty.txt").write_bytes(b"")
    (source / "junk.txt").write_bytes(b"junk\n")
    run("simple-regression", source, output)
    with pytest.raises(densefit.InvalidInputError, match="bad record"):
        run("simple-regression", source, output, "--strict")

    fitted_row = (
        "a b.txt",
        5,
        1,
        0.6,
        2.2,
        0.6,
        0.2828427125,
        0.938083152,
        6,
        2.4,
        3.6,
    )
    unfitted_rows = [("empty.txt", 0, 0, *[None] * 8), ("junk.txt", 0, 1, *[None] * 8)]
    assert_rows(spark.read.parquet(f"{output}/report"), [fitted_row, *unfitted_rows])
    quarantined_df = ValidatedTable.read(spark, f"{output}/lines").quarantined.select(
        "file_name", "line", "status"
    )
    assert_rows(
        quarantined_df,
        [("a b.txt", "NA 1", "not_number"), ("junk.txt", "junk", "too_few")],
    )

    run("simple-regression", source / "empty.txt", output)
    assert_rows(spark.read.parquet(f"{output}/report"), unfitted_rows[:1])


def test_multiple_regression_saves_model_or_raises_on_dependent_features(
    spark, source, output
):
    (source / "wide.txt").write_text("x1 x2 y\n0 0 1\n1 0 3\n\n0 1 4\n1 1 7 note\n")
    run("multiple-regression", source, output, "--dim", 2)
    assert densefit.load_linear_model(
        spark, f"{output}/model"
    ).weights == pytest.approx([3, 4])
    assert_rows(
        spark.read.parquet(f"{output}/model").select("n", "bad_lines", "r2"),
        [(4, 1, 1 - 1 / 18.75)],
    )
    (source / "wide.txt").write_text("1 1 1\n2 2 3\n3 3 4\n")
    with pytest.raises(densefit.NoUniqueFitError, match="linearly dependent"):
        run("multiple-regression", source, output, "--dim", 2)


def test_gradient_descent_saves_model_and_prints_mse(spark, source, output, capsys):
    (source / "labeled.txt").write_text("1,0 0\n3,1 0\n4,0 1\n7,1 1\n")
    run("gradient-descent", source, output, "--step", 1, "--iterations", 1, "--strict")
    assert densefit.load_linear_model(
        spark, f"{output}/model"
    ).weights == pytest.approx([2.5, 2.75])
    assert "1.4687" in capsys.readouterr().out


def test_random_start_kmeans_logs_records_and_reports_both_costs(
    spark, source, output, caplog
):
    (source / "flowers.csv").write_text(
        "a,b,c,d,name\n1.0,2.0,3.0,4.0,a\n3.0,2.0,3.0,4.0,a\n8.0,2.0,3.0,4.0,b\n"
    )
    with caplog.at_level(logging.INFO, "densefit"):
        run("random-start-kmeans", source, output)
    assert "['8.0', '2.0', '3.0', '4.0', 'b']" in caplog.text
    assert_rows(
        spark.read.parquet(f"{output}/centers"), [(0, [4, 2, 3, 4], 3, 1, 8, 26)]
    )
    run("random-start-kmeans", source, output, "--k", 2, "--runs", 9, "--seed", 5)
    assert_rows(
        spark.read.parquet(f"{output}/centers").selectExpr("center[0]", "sum_distance"),
        [(2, 2), (8, 2)],
    )


def test_generate_text_uses_first_k_points_as_centers(output):
    run("generate-text", output, "--n", 9000, "--dim", 3, "--k", 9, "--seed", 1)
    run("generate-text", output, "--n", 50, "--dim", 3, "--k", 4, "--seed", 1)
    points = read_folder_bytes(output / "points.txt")
    assert len(points) == 50 * 21
    assert read_folder_bytes(output / "centers.txt") == points[: 4 * 21]
    with pytest.raises(ValueError, match="4 centers from 3 points"):
        run("generate-text", output, "--n", 3, "--dim", 3, "--k", 4, "--seed", 1)


def test_generated_packed_points_can_be_clustered(spark, source, output):
    run(
        "generate-packed",
        source,
        "--n",
        5000,
        "--dim",
        3,
        "--k",
        4,
        "--seed",
        1,
        "--little-endian",
    )
    points = np.frombuffer(read_folder_bytes(source / "points.bin"), "<f8").reshape(
        5000, 3
    )
    assert read_folder_bytes(source / "centers.bin") == points[:4].tobytes()

    options = [
        "--dim",
        3,
        "--k",
        4,
        "--n",
        4500,
        "--max-iter",
        3,
        "--little-endian",
        "--strict",
    ]
    run(
        "packed-kmeans", source / "points.bin", source / "centers.bin", output, *options
    )
    fit = brute.kmeans(points[:4500], points[:4], max_iter=3)
    assignments = np.loadtxt(
        read_folder_bytes(output / "assignments").splitlines(), delimiter="\t"
    )
    assert (
        assignments == np.column_stack([np.arange(4500), points[:4500], fit.labels])
    ).all()
    assert_rows(
        densefit.load_centers(spark, f"{output}/centers"), enumerate(fit.centers)
    )


def test_packed_jobs_report_rejected_files_and_skipped_records(spark, source, output):
    (source / "a.bin").write_bytes(struct.pack(">3d", 1, math.nan, 0.03125))
    with pytest.raises(densefit.InvalidInputError, match="not_finite"):
        run(
            "packed-kmeans",
            source,
            source / "a.bin",
            output,
            "--dim",
            1,
            "--k",
            1,
            "--strict",
        )
    (source / "b.bin").write_bytes(b"cut")
    with pytest.raises(densefit.InvalidInputError, match="partial_record"):
        run(
            "packed-kmeans",
            source,
            source / "a.bin",
            output,
            "--dim",
            1,
            "--k",
            1,
            "--strict",
        )

    run("packed-kmeans", source, source / "a.bin", output, "--dim", 1, "--k", 1)
    assert read_folder_bytes(output / "assignments") == b"0\t1.0\t0\n2\t0.03125\t0\n"
    assert_rows(
        spark.read.parquet(f"{output}/rejected_files"), [("b.bin", 3, "partial_record")]
    )
    assert_rows(
        spark.read.parquet(f"{output}/skipped_records").drop("features"),
        [(1, "a.bin", "not_finite")],
    )

    packed = PackedFolder(spark, str(source), 1, True)
    convert_packed_to_text(packed, str(output))
    assert read_folder_bytes(output / "points.txt") == b"1.0000\n0.0312\n"
    assert_rows(
        ingest_packed(packed, f"{output}/new").clean.select("id", "features"),
        [(0, [1]), (2, [0.03125])],
    )


def test_export_assignments_counts_unmatched_rows(spark, output):
    labels_df = spark.createDataFrame([(1, 7), (8, 0)], "id long, cluster_no int")
    coverage = export_assignments(
        create_points_df(spark, [[0.5], [1.5], [2.5]]), labels_df, str(output)
    )
    assert_rows(coverage, [(1, 2, 1)])
    assert read_folder_bytes(output / "assignments") == b"1\t1.5\t7\n"


def test_init_centers_skips_and_reports_sets_with_too_few_valid_points(spark, output):
    rows = [
        (5, 1, [5.0]),
        (3, 1, None),
        (4, 1, [4.0]),
        (9, 1, [9.0]),
        (6, 2, [6.0]),
        (7, 3, [math.nan]),
    ]
    points_df = spark.createDataFrame(rows, "id long, g long, features array<double>")
    assert_rows(
        init_centers_per_set(points_df, str(output), 1, 2, "g"),
        [(1, 0, 4, [4]), (1, 1, 5, [5])],
    )
    assert_rows(spark.read.parquet(f"{output}/short_sets"), [(2, 1), (3, 0)])


def test_packed_kmeans_rerun_skips_completed_iterations(spark, source, output):
    run("generate-packed", source, "--n", 300, "--dim", 2, "--k", 3, "--seed", 1)
    options = [
        "--dim",
        2,
        "--k",
        3,
        "--max-iter",
        3,
        "--progress-path",
        output / "progress",
    ]
    assignments = []
    for _ in range(2):
        run(
            "packed-kmeans",
            source / "points.bin",
            source / "centers.bin",
            output,
            *options,
        )
        assignments.append(read_folder_bytes(output / "assignments"))
        assert len(list(output.glob("progress/*.json"))) == 3
    assert assignments[0] == assignments[1]


def test_packed_kmeans_reads_points_twice(spark, source, output, tmp_path, monkeypatch):
    log_path = tmp_path / "log"
    with_payloads = packed_format.with_payloads

    def with_payloads_spy(splits, folder, dim):
        with log_path.open("a") as file:
            print(*splits["file_name"].to_pylist(), file=file)
        return with_payloads(splits, folder, dim)

    (source / "points").write_bytes(struct.pack(">5d", 0, 2, math.nan, 10, 12))
    (source / "centers").write_bytes(struct.pack(">2d", 0, 2))
    monkeypatch.setattr(packed_format, "with_payloads", with_payloads_spy)
    packed_kmeans(
        spark, f"{source}/points", f"{source}/centers", str(output), dim=1, k=2
    )
    assert log_path.read_text().split().count("points") == 2


def test_assignment_order_is_preserved_when_centers_exceed_model_size_limit(
    source, output, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_MODEL_VALUES", 2)
    (source / "a.bin").write_bytes(struct.pack(">6d", 90, 0, 50, 1, 91, 51))
    run("packed-kmeans", source, source, output, "--dim", 1, "--k", 3, "--max-iter", 1)
    assignments = np.loadtxt(
        read_folder_bytes(output / "assignments").splitlines(), delimiter="\t"
    )
    assert assignments[:, [0, 2]].tolist() == [
        [0, 0],
        [1, 1],
        [2, 2],
        [3, 1],
        [4, 0],
        [5, 2],
    ]


def test_no_assignments_flag_skips_assignment_output(spark, source, output):
    (source / "a.bin").write_bytes(struct.pack(">2d", 1, 3))
    run(
        "packed-kmeans",
        source,
        source / "a.bin",
        output,
        "--dim",
        1,
        "--k",
        1,
        "--no-assignments",
    )
    assert_rows(densefit.load_centers(spark, f"{output}/centers"), [(0, [2])])
    assert not (output / "assignments").exists()


def test_packed_best_start_selects_lowest_cost_and_reports_unusable_files(
    spark, source, output, tmp_path
):
    files = {
        "a twins": [0, 0],
        "b": [0, 2],
        "c": [12, 0, 5],
        "nan": [math.nan, 1],
        "short": [1],
    }
    for name, values in files.items():
        (source / name).write_bytes(struct.pack(f">{len(values)}d", *values))
    (source / "cut").write_bytes(b"cut")
    (tmp_path / "points").write_bytes(struct.pack(">4d", 0, 2, 10, 12))
    options = ["--dim", 1, "--k", 2, "--assignments-path", tmp_path / "labels"]
    run("packed-best-start", tmp_path / "points", source, output, *options)

    runs = (
        spark.read.parquet(f"{output}/runs")
        .filter("cluster_no = 1")
        .select("file_name", "center", "cost", "is_best")
    )
    assert_rows(
        runs,
        [("a twins", None, 104, False), ("b", [11], 4, True), ("c", [1], 4, False)],
    )
    assert_rows(
        densefit.load_centers(spark, f"{output}/centers"), [(0, [1]), (1, [11])]
    )
    unusable = [
        ("cut", 3, "partial_record"),
        ("nan", 16, "not_finite"),
        ("short", 8, "too_few"),
    ]
    assert_rows(spark.read.parquet(f"{output}/unusable_center_files"), unusable)
    assert (
        read_folder_bytes(tmp_path / "labels")
        == b"0\t0.0\t0\n1\t2.0\t0\n2\t10.0\t1\n3\t12.0\t1\n"
    )


def test_gradient_descent_infers_feature_count_per_file(spark, source, output):
    for name, text in {
        "one": "2,1\n4,2\n9,1 1\n\n",
        "tie": "1,1\n3,1 2,note\nNA,1 1 1\n",
        "none": "1,\n",
    }.items():
        (source / name).write_text(text)
    run("gradient-descent-by-file", source, output, "--step", 0.1, "--iterations", 1)
    models_df = spark.read.parquet(f"{output}/models").select(
        "file_name", "weights", "n", "bad_lines", "mse"
    )
    assert_rows(
        models_df, [("one", [0.5], 2, 1, 5.625), ("tie", [0.3, 0.6], 1, 2, 2.25)]
    )
    quarantined_df = ValidatedTable.read(spark, f"{output}/lines").quarantined.select(
        "line", "status"
    )
    reasons = {
        "9,1 1": "too_many",
        "1,1": "too_few",
        "NA,1 1 1": "not_number",
        "1,": "not_number",
    }
    assert_rows(quarantined_df, reasons.items())


def test_choose_k_selects_elbow_of_cost_curve(spark, source, output):
    (source / "values.csv").write_text("0\n0\n10\n10\nNA\n")
    run("choose-k", source, output, "--dim", 1, "--max-k", 3, "--runs", 20)
    costs_df = (
        spark.read.parquet(f"{output}/costs")
        .select("k", "n", "bad_lines", "cost", "chosen_k")
        .distinct()
    )
    assert_rows(costs_df, [(1, 4, 1, 100, 2), (2, 4, 1, 0, 2), (3, 4, 1, 0, 2)])
    assert_rows(
        densefit.load_centers(spark, f"{output}/centers").select("center"),
        [([0],), ([10],)],
    )
