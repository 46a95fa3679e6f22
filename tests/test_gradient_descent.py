import math

import numpy as np
import pytest
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD

import densefit
from densefit.functions import factors
from densefit.operators import gradient_descent
from densefit.operators.summaries import summarize
from tests import brute_force as brute
from tests.support import assert_rows, get_executed_plan, create_samples_df

CORNERS = [[0, 0], [1, 0], [0, 1], [1, 1]]
LABELS = [1, 3, 4, 7]


@pytest.fixture
def corners(spark):
    return create_samples_df(spark, CORNERS, LABELS)


@pytest.mark.parametrize(
    "step, limit, iterations, weights",
    [
        (1, 1, 1, [2.5, 2.75]),
        (1, 2, 2, [2.897747564, 3.280330086]),
        (1, 100, 22, [3.057445309, 3.939236383]),
        (1e-8, 100, 2, [4.267766939e-8, 4.694543634e-8]),
    ],
)
def test_iterations_and_weights_match_known_values(
    corners, step, limit, iterations, weights
):
    fit = densefit.fit_gradient_descent(corners, 2, limit, step)
    assert (fit.iterations, fit.weights) == (
        iterations,
        pytest.approx(weights, rel=1e-8, abs=0),
    )


def test_per_iteration_scan_for_wide_features_gives_same_weights(corners, monkeypatch):
    monkeypatch.setattr(gradient_descent, "MAX_SUMMARIZED_DIM", 1)
    fit = densefit.fit_gradient_descent(corners, 2, 100, 1.0)
    assert (fit.iterations, fit.weights) == (
        22,
        pytest.approx([3.057445309, 3.939236383]),
    )


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_weights_match_mllib_and_both_model_formats_load(spark, corners, tmp_path):
    points_rdd = spark.sparkContext.parallelize(map(LabeledPoint, LABELS, CORNERS), 1)
    LinearRegressionWithSGD.train(points_rdd, 100, 0.5).save(
        spark.sparkContext, str(tmp_path / "mllib")
    )
    model = densefit.fit_gradient_descent(corners, 2, 100, 0.5).model
    densefit.save_linear_model(spark, model, str(tmp_path / "own"))
    assert densefit.load_linear_model(spark, str(tmp_path / "own")) == model
    assert densefit.load_linear_model(
        spark, str(tmp_path / "mllib")
    ).weights == pytest.approx(model.weights)


@pytest.mark.parametrize("save_every, records", [(1, 23), (4, 7)])
def test_resumes_from_last_complete_checkpoint(corners, tmp_path, save_every, records):
    def train(**overrides):
        options = {
            "step": 1.0,
            "progress_path": str(tmp_path),
            "save_every": save_every,
        }
        return densefit.fit_gradient_descent(corners, 2, **options | overrides)

    assert train(pause_after=10).iterations == 10
    # Write a truncated checkpoint to simulate a crash mid-write.
    (tmp_path / f"{math.ceil(10 / save_every) + 1:09d}.json").write_text(
        '{"parameters": {"dim"'
    )
    with pytest.raises(densefit.ProgressMismatchError, match="step"):
        train(step=0.5)
    resumed = train()
    assert (resumed.iterations, resumed.weights) == (
        22,
        pytest.approx([3.057445309, 3.939236383]),
    )
    assert len(list(tmp_path.glob("*.json"))) == records


def test_mse_is_none_for_overflowing_step_sizes(corners):
    results = gradient_descent.evaluate_step_sizes(
        summarize(corners, 2), [1.0, 1e3, 1e9]
    )
    assert [mse for _, mse in results] == [pytest.approx(0.251750798), None, None]


def test_empty_input_raises(corners):
    with pytest.raises(densefit.InvalidInputError):
        densefit.fit_gradient_descent(corners.limit(0), 2)


def test_minibatch_handles_unscaled_and_constant_features(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 4)) * [1e4, 1e-3, 1, 0] + [1e6, 0, 5, 0.1]
    y = x @ [1e-3, 2e3, -1, 0] + rng.normal(size=600)
    df = create_samples_df(spark, x, y)
    model, repartitioned_model = (
        gradient_descent.fit_minibatch_descent(s, 4, seed=1)
        for s in (df, df.repartition(3))
    )
    assert model.weights == pytest.approx(repartitioned_model.weights)
    mse = brute.mse(
        brute.add_intercept_column(x), y, np.array([model.intercept, *model.weights])
    )
    assert mse <= 1.001 * brute.mse(brute.add_intercept_column(x[:, :3]), y)


@pytest.mark.parametrize("gap, noise", [(0.01, 0.3), (1e-6, 0.3), (0.01, 0)])
def test_minibatch_minimizes_mse_on_nearly_collinear_features(spark, gap, noise):
    base, z, other, errors = np.random.default_rng(0).normal(size=(4, 2000))
    x = np.column_stack([base, base + gap * z, other])
    y = z + other + noise * errors
    model = gradient_descent.fit_minibatch_descent(
        create_samples_df(spark, x, y), 3, seed=1
    )
    mse = brute.mse(
        brute.add_intercept_column(x), y, np.array([model.intercept, *model.weights])
    )
    assert mse <= 1.001 * brute.mse(brute.add_intercept_column(x), y) + 1e-18


def test_resume_rejects_changed_samples_but_accepts_reordered_samples(
    spark, corners, tmp_path
):
    options = {"step": 1.0, "progress_path": str(tmp_path)}
    densefit.fit_gradient_descent(corners, 2, pause_after=10, **options)
    with pytest.raises(densefit.ProgressMismatchError, match="checksum"):
        densefit.fit_gradient_descent(
            create_samples_df(spark, CORNERS, LABELS[::-1]), 2, **options
        )
    reordered_df = create_samples_df(spark, CORNERS[::-1], LABELS[::-1])
    assert densefit.fit_gradient_descent(reordered_df, 2, **options).iterations == 22


def test_groups_with_different_feature_counts_share_one_plan(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(factors, "MAX_HELD_BYTES", 0)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = np.random.default_rng(0)
    groups = {
        f"g{i}": rng.normal(size=(rng.integers(1, 60), i % 24 + 2)) for i in range(40)
    }
    rows = [
        (name, row[:-1], row[-1]) for name, xy in groups.items() for row in xy.tolist()
    ]
    rows = [
        *(rows[i] for i in rng.permutation(len(rows))),
        ("g0", None, 1.0),
        ("g0", [math.nan], 1.0),
    ]
    df = spark.createDataFrame(rows, "g string, features array<double>, label double")
    fits_df = gradient_descent.fit_descent_by_group(df, ["g"], step=0.05)
    assert get_executed_plan(fits_df).count(
        "Exchange"
    ) == 2 and "Union" not in get_executed_plan(fits_df)
    expected = [
        (g, len(xy), *brute.gradient_descent(xy[:, :-1], xy[:, -1], 0.05))
        for g, xy in groups.items()
    ]
    assert_rows(fits_df.drop("mse"), expected)
