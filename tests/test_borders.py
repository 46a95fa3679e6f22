"""Tests for running multiple exact k-means iterations in a single pass over the data."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from densefit.functions.nearest import margin_lower_bounds
from densefit.models import KMeansModel
from densefit.operators import borders, restarts
from densefit.operators.blocks import Blocks
from densefit.operators.borders import Border
from tests import brute_force as brute
from tests.support import create_points_df


def run_on_borders(
    blocks: list[np.ndarray], init_centers: np.ndarray, max_iter: int
) -> KMeansModel:
    model = KMeansModel.starting_at(init_centers)
    while not model.is_finished(max_iter):
        border = Border.merged(
            [Border.of(block, model.centers, 1 / 8) for block in blocks]
        )
        model = border.advance(model, 1e-4, max_iter)
    return model


def grid_points(max_points: int) -> st.SearchStrategy:
    return arrays(
        float,
        st.tuples(st.integers(2, max_points), st.just(3)),
        elements=st.integers(-3, 3),
    )


@settings(max_examples=150, deadline=None)
@given(
    grid_points(30),
    grid_points(5),
    st.sampled_from([1e-9, 1, 1e9]),
    st.sampled_from([0, 1.7e12]),
)
def test_margin_lower_bounds_never_exceed_true_margins(points, centers, scale, offset):
    points = points * scale + offset
    centers = centers * scale + offset
    nearest, second_nearest = np.sort(brute.distances(points, centers), axis=1)[:, :2].T
    margins = margin_lower_bounds(points, centers)
    assert (margins <= second_nearest - nearest).all()
    assert margins == pytest.approx(second_nearest - nearest, abs=1e-3 * scale)


def test_margin_is_zero_on_overflow_and_ignores_dropped_clusters():
    centers = np.array([[0.0], [np.nan], [4.0]])
    assert margin_lower_bounds(np.array([[1e308], [1.0]]), centers) == pytest.approx(
        [0, 2]
    )


@pytest.mark.parametrize("decimals", [0, 1, 8])
@pytest.mark.parametrize("k", [1, 2, 6])
def test_border_iterations_match_brute_force_with_ties_and_small_blocks(k, decimals):
    points = np.random.default_rng(k).normal(size=(4000, 2)).round(decimals)
    init = np.vstack([points[:k], points[:1]])
    model = run_on_borders(np.split(points, [3, 1500]), init, 60)
    expected = brute.kmeans(points, init, max_iter=60)
    assert model.rounds == expected.rounds
    np.testing.assert_allclose(model.centers, expected.centers, atol=1e-12)


def test_border_size_is_bounded_when_all_margins_tie():
    border = Border.of(np.ones((800, 1)), np.array([[0.0], [2.0]]), 1 / 8)
    assert (len(border.points), border.horizon, border.settled.tolist()) == (
        100,
        0,
        [[700, 700], [0, 0]],
    )


@pytest.mark.parametrize("runs", [1, 40, 700])
@pytest.mark.parametrize(
    ("count", "partitions"),
    [(0, 1), (100, 8), (30_000, 8), (30_000, 50_000), (10**12, 10**6)],
)
def test_border_fraction_respects_limits_for_any_input_size(count, partitions, runs):
    fraction = borders.choose_border_fraction(
        Blocks(None, 4, count, partitions), [np.zeros((7, 4))] * runs
    )
    assert fraction <= borders.MAX_BORDER_SHARE
    assert (
        not fraction
        or runs * (fraction * count * 4 + partitions * 7 * 5)
        <= borders.MAX_BORDER_VALUES + 1
    )


def test_slowly_converging_runs_need_far_fewer_passes_than_iterations(
    spark, monkeypatch
):
    points = np.random.default_rng(0).normal(size=(8000, 2))
    passes = []
    run_pass = restarts._after_one_pass
    monkeypatch.setattr(
        restarts,
        "_after_one_pass",
        lambda *args: passes.append(args) or run_pass(*args),
    )
    init_center_sets = [points[:2], points[2:5], points[5:9]]
    with restarts.cached_point_trees(create_points_df(spark, points), 2) as trees:
        models = [
            model
            for model, *_ in restarts.run_to_completion(
                trees, init_center_sets, tol=1e-4, max_iter=100
            )
        ]

    for model, init_centers in zip(models, init_center_sets, strict=True):
        expected = brute.kmeans(points, init_centers, max_iter=100)
        assert model.rounds == expected.rounds
        np.testing.assert_allclose(model.centers, expected.centers)
    assert len(passes) < max(model.rounds for model in models) / 2
