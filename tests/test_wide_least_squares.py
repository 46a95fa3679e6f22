"""Tests for least squares using panel QR factorization and one-hot encoded categorical features."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, bit_get, concat, length, lit, upper

import densefit
from densefit.cli import main
from densefit.functions import panels
from densefit.functions.matrices import to_vectors
from densefit.operators import categorical, least_squares, wide_least_squares
from tests import brute_force as brute
from tests.support import assert_rows, create_samples_df


@settings(deadline=None, max_examples=100)
@given(st.integers(1, 40), st.integers(2, 20), st.integers(1, 7))
def test_merged_strips_form_r_factor_of_full_matrix(n, width, panel_columns):
    rows = np.random.default_rng(n).integers(-2, 3, (n, width)).astype(float)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(panels, "PANEL_COLUMNS", panel_columns)
        patch.setattr(panels, "VALUES_PER_UPDATE", 50)
        merged_qr = panels.IncrementalQR(width)
        partial_qr = panels.IncrementalQR(width)
        merged_qr.take_in(rows[::2, None])
        partial_qr.take_in(rows[1::2, None])
        merged_qr.take_in(partial_qr.strips.values())
    factor = merged_qr.last_columns(width)
    assert len(factor) <= min(n, width) and not np.tril(factor, -1).any()
    np.testing.assert_allclose(factor.T @ factor, rows.T @ rows, atol=1e-10)


@pytest.mark.parametrize("fit_intercept", [False, True])
def test_tree_merge_matches_reference_fit(spark, monkeypatch, fit_intercept):
    monkeypatch.setattr(least_squares, "MAX_DIM_OF_SQUARE_FACTOR", 0)
    monkeypatch.setattr(wide_least_squares, "FACTORS_PER_MERGE", 2)
    monkeypatch.setattr(panels, "PANEL_COLUMNS", 5)
    rng = np.random.default_rng(0)
    x = rng.integers(0, 99, (200, 14)).astype(float)
    y = rng.normal(size=200)
    shift = np.eye(14)[3] * 1.7e9 * fit_intercept
    samples = create_samples_df(spark, [*(x + shift), [np.nan] * 14], [*y, 0.0])

    fit = densefit.fit_multiple_ols(samples, 14, fit_intercept)
    design_matrix = brute.add_intercept_column(x) if fit_intercept else x
    *intercept, weights = np.split(brute.fit_least_squares(design_matrix, y), [-14])
    assert fit.model.weights == pytest.approx(weights)
    assert fit.model.intercept == pytest.approx(np.sum(intercept) - weights @ shift)
    assert (fit.n, fit.sse, fit.sst) == pytest.approx(
        (200, brute.sse(design_matrix, y), 200 * y.var())
    )


@pytest.mark.parametrize("n", [0, 5, 60])
def test_fit_raises_on_collinear_features_or_too_few_samples(spark, monkeypatch, n):
    monkeypatch.setattr(least_squares, "MAX_DIM_OF_SQUARE_FACTOR", 0)
    monkeypatch.setattr(panels, "PANEL_COLUMNS", 4)
    x = np.random.default_rng(1).normal(size=(n, 9))
    x[:, 8] = x[:, 0] - 3 * x[:, 5]
    with pytest.raises(densefit.NoUniqueFitError):
        densefit.fit_multiple_ols(
            create_samples_df(spark, x, x[:, 1] + 1).coalesce(2), 9
        )


def create_noiseless_samples_df(spark, n: int, dim: int):
    def generate_samples(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            for chunk_ids in np.array_split(ids, 10):
                x = np.random.default_rng(chunk_ids[0]).random((len(chunk_ids), dim))
                yield pa.record_batch(
                    {"features": to_vectors(x), "label": x @ np.arange(dim) + 7}
                )

    return spark.range(0, n, 1, 3).mapInArrow(
        generate_samples, "features array<double>, label double"
    )


def test_factor_strip_size_is_bounded_by_one_panel(spark):
    df = create_noiseless_samples_df(spark, 2400, 700).select(
        concat("features", array("label"))
    )
    strip_sizes = (
        wide_least_squares.compute_merged_strips(df, np.zeros(701), False)
        .select(length("strip"))
        .collect()
    )
    assert max(strip_sizes)[0] == 8 * panels.PANEL_COLUMNS * 703


def test_fits_five_thousand_features(spark):
    fit = densefit.fit_multiple_ols(
        create_noiseless_samples_df(spark, 5100, 5000), 5000, fit_intercept=True
    )
    np.testing.assert_allclose(
        [fit.model.intercept, *fit.model.weights], [7, *range(5000)], atol=1e-4
    )


def test_categorical_model_infers_levels_and_predicts_after_reload(spark, tmp_path):
    rows = [
        (1.0, "a", "x"),
        (2.0, "a", "x"),
        (0.0, "B", "x"),
        (5.0, "B", "x"),
        (3.0, "", "x"),
    ]
    rows = [(*row, 10 + 2 * row[0] + {"a": 1, "B": 0, "": -4}[row[1]]) for row in rows]
    rows += [
        (1.0, None, "x", 0.0),
        (None, "a", "x", 0.0),
        (1.0, "new", "x", float("inf")),
    ]
    df = spark.createDataFrame(
        rows, "size double, kind string, same string, price double"
    )
    df.write.parquet(f"{tmp_path}/rows")
    options = ["--label", "price", "--numeric", "size", "--categorical", "kind", "same"]
    main(["categorical-regression", f"{tmp_path}/rows", str(tmp_path), *options])

    model = densefit.CategoricalModel.from_frame(
        spark.read.parquet(f"{tmp_path}/model")
    )
    effects = [
        ("kind", "B", 0, 2),
        ("kind", "a", 1, 2),
        ("kind", "", -4, 1),
        ("same", "x", 0, 5),
    ]
    assert_rows(
        model.terms, [("intercept", None, 10, 5), ("size", None, 2, 5), *effects]
    )
    assert_rows(
        model.predict(df).select("prediction"),
        [*(row[-1:] for row in rows[:5]), *[(None,)] * 3],
    )
    with pytest.raises(densefit.NoUniqueFitError):
        densefit.fit_categorical(
            df.withColumn("twin", upper("kind")), "price", categorical=["kind", "twin"]
        )


@pytest.mark.parametrize("categories", [3, 6])
def test_one_hot_encoding_codegen_stays_within_jit_method_size_limit(
    spark, monkeypatch, capsys, categories
):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    method_sizes = []

    def fit_and_record_method_size(samples, dim, fit_intercept):
        densefit.valid_samples(samples, dim).explain("codegen")
        max_method_size = max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )
        method_sizes.append(min(max_method_size, int(spark.conf.get(config_key))))
        return densefit.fit_multiple_ols(samples, dim, fit_intercept)

    monkeypatch.setattr(categorical, "fit_multiple_ols", fit_and_record_method_size)
    bit_columns = {
        f"bit{i}": bit_get("id", lit(i)).cast("string") for i in range(categories)
    }
    model = densefit.fit_categorical(
        spark.range(2**categories).withColumns(bit_columns),
        "id",
        categorical=list(bit_columns),
    )
    assert [
        term.coefficient for term in model.terms if term.level == "1"
    ] == pytest.approx(2 ** np.arange(categories))
    assert max(method_sizes) <= 8000
    assert spark.conf.get(config_key, None) is None


def test_fit_with_multiple_categorical_columns_counts_duplicates_and_skips_invalid_rows(
    spark,
):
    rows = [
        (float(i % 5), "ab"[i % 2], "cd"[i // 2 % 2], "ef"[i // 4 % 2])
        for i in range(8)
    ] * 2
    rows = [
        (*row, 1 + 2 * row[0] + 3 * ("b" in row) + 4 * ("d" in row) + 5 * ("f" in row))
        for row in rows
    ]
    rows += [
        (1.0, "a", None, "e", 0.0),
        (np.nan, "a", "c", "new", 0.0),
        (1.0, "a", "c", "e", None),
    ]
    df = spark.createDataFrame(
        rows, "size double, u string, v string, w string, price double"
    )
    effects = [
        (name, level, effect, 8)
        for name, level, effect in zip("uuvvww", "abcdef", [0, 3, 0, 4, 0, 5])
    ]
    model = densefit.fit_categorical(df, "price", ["size"], ["u", "v", "w"])
    assert_rows(
        model.terms, [("intercept", None, 1, 16), ("size", None, 2, 16), *effects]
    )
    with pytest.raises(densefit.NoUniqueFitError):
        densefit.fit_categorical(df.limit(0), "price", ["size"], ["u", "v", "w"])
