"""Tests for model import/export and single-file output. The corrupt directories and files are synthetic test data."""

import hashlib
import json
import math
import struct

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.mllib.linalg import SparseVector
from pyspark.mllib.regression import LinearRegressionModel

import densefit
from densefit.cli import main
from densefit.jobs.exchange import merge_packed
from densefit.models import MODEL_SCHEMA
from densefit.operators import ordering
from densefit.sources import packed_merge, packed_records
from tests.support import assert_rows


def test_exported_models_load_in_mllib_and_names_round_trip(spark, tmp_path):
    valid = [
        (name, [0.1 * i, -5e-324], 3.0)
        for i, name in enumerate(["a", "A", "", "_../é,*[x]" * 40])
    ]
    invalid = [
        ("none", [], 0.0),
        ("nan", [math.nan], 0.0),
        ("hole", [None], 0.0),
        ("inf", [1.0], math.inf),
    ]
    models_df = spark.createDataFrame(
        valid + invalid, f"model_name string, {MODEL_SCHEMA}"
    )
    reasons = [
        "no_weights",
        "weights_not_finite",
        "weights_not_finite",
        "intercept_not_finite",
    ]
    assert_rows(
        densefit.export_mllib_models(models_df, f"{tmp_path}/out"),
        zip([row[0] for row in invalid], reasons),
    )
    with pytest.raises(FileExistsError):
        densefit.export_mllib_models(models_df, f"{tmp_path}/out")

    imported = densefit.import_mllib_models(spark, f"{tmp_path}/out").collect()
    assert_rows([row[1:4] for row in imported], valid, rel=0, absolute=0)
    loaded = LinearRegressionModel.load(
        spark.sparkContext, f"{tmp_path}/out/{imported[0].folder}"
    )
    assert (list(loaded.weights), loaded.intercept) == (imported[0].weights, 3.0)


def test_imports_mllib_models_and_rejects_invalid_metadata(spark, tmp_path):
    LinearRegressionModel(SparseVector(3, {1: 2.5}), 1.0).save(
        spark.sparkContext, f"{tmp_path}/day/ok"
    )
    overrides = {
        "wrong_class": {"class": "Other"},
        "wrong_version": {"version": "2.0"},
        "wrong_feature_count": {"numFeatures": 9},
    }
    for name in [*overrides, "unreadable"]:
        densefit.save_mllib_model(
            spark, densefit.LinearModel((1.0,)), f"{tmp_path}/{name}"
        )
        file = tmp_path / name / "metadata" / "part-00000"
        file.write_text(
            json.dumps(json.loads(file.read_text()) | overrides[name])
            if name in overrides
            else "{"
        )

    lenient_df = densefit.import_mllib_models(
        spark, str(tmp_path), strict=False
    ).select("model_name", "status")
    assert_rows(
        lenient_df,
        [("day/ok", "ok"), *((name, name) for name in [*overrides, "unreadable"])],
    )
    with pytest.raises(PySparkException, match="bad record"):
        densefit.import_mllib_models(spark, str(tmp_path)).collect()
    assert_rows(
        densefit.import_mllib_models(spark, f"{tmp_path}/day/ok"),
        [("", "ok", [0, 2.5, 0], 1, "1.0")],
    )
    assert densefit.load_linear_model(
        spark, f"{tmp_path}/unreadable"
    ) == densefit.LinearModel((1.0,))


def test_parallel_merge_writes_single_file_and_overwrite_leaves_no_stale_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(packed_records, "MAX_BYTES_PER_TASK", 9 * 16)
    monkeypatch.setattr(packed_merge, "MAX_BYTES_PER_CHUNK", 4 * 16)
    monkeypatch.setattr(ordering, "MAX_FETCHED_ROWS", 6)
    values, (source, output) = np.arange(80.0).reshape(40, 2), (
        tmp_path / "in",
        tmp_path / "out",
    )
    values[[0, 1, 17, 30], 1], values[5] = [math.nan, math.inf, -math.inf, math.nan], [
        -0.0,
        5e-324,
    ]
    files = {
        "a": (True, values[:2]),
        "b": (False, values[2:35]),
        "c": (True, values[:0]),
        "d": (True, values[35:]),
    }
    source.mkdir()
    for name, (big_endian, records) in files.items():
        (source / name).write_bytes(
            records.astype(">f8" if big_endian else "<f8").tobytes()
        )
    (source / "cut").write_bytes(b"cut")
    byte_orders = [
        *((name, big_endian) for name, (big_endian, _) in files.items()),
        ("cut", True),
        ("gone", True),
    ]

    manifest_df = spark.createDataFrame(byte_orders, ["file_name", "big_endian"])
    index = merge_packed(spark, str(source), str(output), 2, 3, manifest_df)
    merged = values[np.isfinite(values).all(axis=1)].astype(">f8").tobytes()
    assert (
        (output / "points.bin").read_bytes(),
        (output / "centers.bin").read_bytes(),
    ) == (merged, merged[:48])
    digest_b, digest_d = (
        hashlib.sha256(segment).hexdigest()
        for segment in (merged[: 31 * 16], merged[31 * 16 :])
    )
    empty_entries = [
        ("a", "merged", 0, 2),
        ("c", "merged", 0, 0),
        ("cut", "rejected", 0, 0),
        ("gone", "rejected", 0, 0),
    ]
    nonempty_entries = [
        ("b", "merged", 31, 2, 0, digest_b),
        ("d", "merged", 5, 0, 31, digest_d),
    ]
    assert_rows(index, nonempty_entries + [(*row, None, None) for row in empty_entries])

    with pytest.raises(densefit.InvalidInputError, match="1 centers from 0"):
        merge_packed(spark, str(source / "a"), str(output), 2, 1)
    main(
        [
            "merge-packed",
            str(source / "d"),
            str(output),
            "--dim",
            "2",
            "--k",
            "1",
            "--little-endian-output",
        ]
    )
    assert (output / "points.bin").read_bytes() == struct.pack("<10d", *range(70, 80))
    assert sorted(file.name for file in output.iterdir()) == [
        "_superseded",
        "centers.bin",
        "index",
        "points.bin",
    ]
    assert [file.read_bytes() for file in output.glob("_superseded/*/points.bin")] == [
        merged
    ]
