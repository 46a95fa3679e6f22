"""Tests for text parsers, readers and writers. All malformed lines are synthetic."""

import math

import pytest
from pyspark.errors import PySparkException

import densefit
from densefit.sources.parsers import (
    parse_delimited,
    parse_labeled,
    parse_wide,
    parse_xy,
    split_lines,
)
from densefit.sources.text import read_lines
from tests.support import assert_rows, read_folder_bytes, create_points_df

VALID_NUMBERS = ["7", "+7.", ".5", "-1.5E-3", "007", "1e-999", "1" * 300]
INVALID_NUMBERS = [
    "NA",
    "NaN",
    "Infinity",
    "inf",
    "1e999",
    "1,5",
    "４.２",
    "−1",
    "1d",
    "1f",
    "0x1p3",
    "1e",
    ".",
]
INVALID_NUMBERS += [
    "-",
    "--1",
    "1.2.3",
    "e5",
    "1_0",
    "1 2",
    " 1",
    "1\x00",
    "\x1f1",
    "1 ",
]


def parse(spark, parser, lines, *columns):
    df = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    return [
        tuple(row)
        for row in parser(df).orderBy("id").select("status", *columns).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_finite_ascii_decimals_parse_as_numbers(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    parsed = parse(
        spark,
        parse_xy,
        [f"{token} 1" for token in VALID_NUMBERS + INVALID_NUMBERS],
        "x",
    )
    assert parsed == [("ok", float(token)) for token in VALID_NUMBERS] + [
        ("not_number", None)
    ] * len(INVALID_NUMBERS)


def test_parse_xy_extracts_pairs_and_flags_invalid_lines(spark):
    parsed = parse(
        spark, parse_xy, [" 1\t 2 note", None, " \t\x0c", " ", "NA", "1 NA"], "x", "y"
    )
    invalid_rows = [
        (status, None, None)
        for status in ("blank", "blank", "too_few", "too_few", "not_number")
    ]
    assert parsed == [("ok", 1.0, 2.0), *invalid_rows]


def test_parse_wide_reads_label_after_features(spark):
    lines = ["1 2 3 4 5 6 7 8 9 10 11", "1 2 3 4 5 6 7 8 9 10"]
    parsed = parse(spark, lambda df: parse_wide(df, 10), lines, "features", "label")
    assert parsed == [("ok", list(range(1, 11)), 11.0), ("too_few", None, None)]


def test_parse_labeled_keeps_last_feature_and_rejects_extra_inner_whitespace(spark):
    valid_lines = ["1,2 3", " 1,2 3\t", "1,2 3 ,a note, and more"]
    invalid_lines = {
        "1 2 3": "too_few",
        "1,": "too_few",
        "1,2  3": "too_many",
        "1,2 3 4": "too_many",
        None: "blank",
    }
    invalid_lines |= {
        "1 ,2 3": "not_number",
        "1,2\t 3": "not_number",
        ",2 3": "not_number",
        "1, 2": "not_number",
    }
    parsed = parse(
        spark,
        lambda df: parse_labeled(df, 2),
        [*valid_lines, *invalid_lines],
        "label",
        "features",
    )
    assert parsed == [("ok", 1.0, [2.0, 3.0])] * 3 + [
        (status, None, None) for status in invalid_lines.values()
    ]


def test_parse_delimited_allows_padding_and_rejects_quoted_numbers(spark):
    lines = [" 1,\t2\x0b,name,", '"1","2"', "1,,2", "1 2,3", "1;2", ","]
    parsed = parse(
        spark, lambda df: parse_delimited(df, 2), lines, "features", "fields"
    )
    assert parsed[0] == ("ok", [1.0, 2.0], [" 1", "\t2\x0b", "name", ""])
    assert [row[0] for row in parsed[1:]] == [
        "not_number",
        "not_number",
        "not_number",
        "too_few",
        "not_number",
    ]


def test_split_lines_handles_lf_cr_and_crlf(spark):
    files_df = spark.createDataFrame(
        [("a", "1\r\n2\r\r3\n4 5"), ("b", None)], "file_name string, body string"
    )
    assert_rows(
        split_lines(files_df),
        [("a", *line) for line in enumerate(["1", "2", "", "3", "4 5"], 1)],
    )


@pytest.mark.parametrize("ending", ["\n", "\r", "\r\n"])
def test_read_xy_text_handles_lf_cr_and_crlf(spark, tmp_path, ending):
    (tmp_path / "xy.txt").write_bytes(
        ending.join(["1\t2", "", "  2 4 note", "3 5"]).encode()
    )
    pairs = densefit.read_xy_text(spark, str(tmp_path / "xy.txt"))
    assert_rows(
        pairs, [("xy.txt", 1.0, 2.0), ("xy.txt", 2.0, 4.0), ("xy.txt", 3.0, 5.0)]
    )


@pytest.mark.parametrize(
    "reader",
    [densefit.read_wide_text, densefit.read_labeled_points, densefit.read_text_points],
)
def test_strict_readers_include_malformed_line_in_error(spark, tmp_path, reader):
    (tmp_path / "input.txt").write_text("garbled\n")
    with pytest.raises(PySparkException, match="too_few.*input.txt.*garbled"):
        reader(spark, str(tmp_path), 2).count()


def test_line_ids_are_ordered_by_file_name_and_position_across_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    line_counts = {"a b+c%20.txt": 3, "empty": 0, "long": 900, "é": 40}
    for name, count in line_counts.items():
        (tmp_path / name).write_bytes("".join(f"{i}\r" for i in range(count)).encode())
    lines = [
        (name, str(i)) for name, count in line_counts.items() for i in range(count)
    ]
    numbered_df = read_lines(spark, str(tmp_path), with_id=True)
    assert_rows(numbered_df, [(line_id, *line) for line_id, line in enumerate(lines)])
    assert_rows(
        numbered_df.filter("line = '39' AND file_name <> 'long'"), [(942, "é", "39")]
    )


def test_assembles_features_from_delimited_records(spark, tmp_path):
    (tmp_path / "input.csv").write_text("1.0,2.0,a\n3.0,4.0,b\n8.0,9.0,c\n")
    preview_df = densefit.preview(
        densefit.read_delimited(spark, str(tmp_path), with_id=True), 2, "id"
    )
    points = densefit.assemble_features(
        preview_df, [preview_df.fields[0], preview_df.fields[1]]
    )
    assert_rows(points.select("id", "features"), [(0, [1.0, 2.0]), (1, [3.0, 4.0])])


def test_text_points_are_rounded_half_even_and_written_in_id_order(spark, tmp_path):
    path = tmp_path / "points"
    densefit.write_text_points(
        densefit.generate_points(spark, 500, 3, seed=1), str(path)
    )
    points = create_points_df(
        spark, [[0.00005, -0.00001, 1234.5], [0.03125, 0.09375, 0.99996]], ids=[9, -4]
    )
    with pytest.raises(PySparkException, match="already exists"):
        densefit.write_text_points(points, str(path))
    densefit.write_text_points(points, str(path), overwrite=True)
    assert (
        read_folder_bytes(path) == b"0.0312,0.0938,1.0000\n0.0001,-0.0000,1234.5000\n"
    )


def test_assignments_round_trip_exactly_in_id_order(spark, tmp_path):
    rows = [(2**40 - i, [1e-4 * i, math.pi**-i], i % 3) for i in range(300)]
    assignments_df = spark.createDataFrame(
        [*rows, (2, [10.0, 0.0], 1)], "id long, features array<double>, cluster_no int"
    )
    densefit.write_assignments(assignments_df.repartition(5), str(tmp_path / "out"))
    lines = read_folder_bytes(tmp_path / "out").decode().splitlines()
    assert lines[0] == "2\t10.0\t0.0\t1"
    assert [int(line.split("\t")[0]) for line in lines[1:]] == sorted(
        row[0] for row in rows
    )
    assert_rows(
        densefit.read_assignments(spark, str(tmp_path / "out"), 2),
        assignments_df.collect(),
        rel=0,
        absolute=0,
    )


def test_line_with_byte_order_mark_is_invalid_anywhere_in_file(spark, tmp_path):
    lines = ["\ufeff9 9", "1 2"]
    for name, file_lines in {"first": lines, "last": lines[::-1]}.items():
        (tmp_path / name).write_text("\n".join(file_lines), encoding="utf-8")
    parsed = densefit.read_xy_text(spark, str(tmp_path), strict=False).select(
        "line", "status"
    )
    assert_rows(parsed, [*zip(lines, ["not_number", "ok"])] * 2)


def test_reads_nested_files_and_flags_hidden_files_as_invalid(spark, tmp_path):
    input_dir = tmp_path / "in put"
    (input_dir / "day=2 x").mkdir(parents=True)
    for name in ("a", "_b", "day=2 x/a", "_SUCCESS"):
        (input_dir / name).write_text("1 2")
    parsed = densefit.read_xy_text(spark, str(input_dir), strict=False).select(
        "file_name", "status"
    )
    assert_rows(parsed, [("a", "ok"), ("_b", "hidden_file"), ("day=2 x/a", "ok")])
    with pytest.raises(PySparkException, match="hidden_file"):
        densefit.read_xy_text(spark, str(input_dir)).collect()
