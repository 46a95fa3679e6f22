"""Test the NumPy kernels on inputs designed to trigger ties and rounding errors."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from densefit.errors import InvalidInputError
from densefit.functions import factors, point_tree
from densefit.functions.cells import CenterIndex
from densefit.functions.matrices import group_rows, to_matrix, to_vectors
from densefit.functions.nearest import (
    distance_totals,
    nearest_centers,
    sums_by_label,
    sums_by_nearest,
)
from densefit.functions.text import format_fixed
from tests import brute_force as brute

thorough_settings = settings(
    deadline=None, max_examples=150, derandomize=True, database=None
)
offsets = st.sampled_from([0.0, 0.1, 1.7e9])
scales = st.sampled_from([1.0, 0.1, 1e-6, 1e100])


def grid_points(min_rows: int, max_rows: int):
    """Return a strategy for points on a small grid, where distance ties are common."""
    shapes = st.tuples(st.integers(min_rows, max_rows), st.just(3))
    return arrays(float, shapes, elements=st.integers(-3, 3), fill=st.nothing())


def assert_nearest(actual, points, centers, n_neighbors) -> None:
    distances = brute.distances(points, centers)
    assert (
        actual[0] == np.argsort(distances, axis=1, kind="stable")[:, :n_neighbors]
    ).all()
    assert (actual[1] == np.sort(distances, axis=1)[:, :n_neighbors]).all()


@thorough_settings
@given(grid_points(0, 40), grid_points(2, 60), offsets, scales, st.integers(1, 2))
def test_nearest_center_searches_match_brute_force(
    points, centers, offset, scale, n_neighbors
):
    points = points * scale + offset
    centers = centers * scale + offset
    assert_nearest(
        nearest_centers(points, centers, n_neighbors), points, centers, n_neighbors
    )
    assert_nearest(
        CenterIndex(centers).nearest(points, n_neighbors), points, centers, n_neighbors
    )


@thorough_settings
@given(grid_points(1, 40), grid_points(12, 12), offsets, scales)
def test_multi_run_sums_match_brute_force(points, centers, offset, scale):
    points = points * scale + offset
    stacked_centers = (centers * scale + offset).reshape(3, 4, 3)
    stacked_centers[1, 0] = np.nan
    for actual, run_centers in zip(
        sums_by_nearest(points, stacked_centers), stacked_centers
    ):
        expected = sums_by_label(
            points, brute.distances(points, run_centers).argmin(axis=1), 4
        )
        assert (actual[:, -1] == expected[:, -1]).all()
        assert actual == pytest.approx(expected, rel=1e-12, abs=1e-12 * scale)
    for actual, run_centers in zip(
        distance_totals(points, stacked_centers), stacked_centers
    ):
        min_distances = brute.distances(points, run_centers).min(axis=1)
        assert actual == pytest.approx(
            [min_distances.sum(), (min_distances**2).sum()], rel=1e-10, abs=0
        )


@thorough_settings
@given(grid_points(1, 60), grid_points(12, 12), offsets, scales, st.integers(2, 4))
def test_point_tree_sums_match_brute_force(points, centers, offset, scale, k):
    points = points * scale + offset
    stacked_centers = (centers * scale + offset).reshape(-1, k, 3)
    stacked_centers[1, 0] = np.nan
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(point_tree, "LEAF_POINTS_PER_DIM", 1)
        patch.setattr(point_tree, "MIN_DISTANCES_TO_DESCEND", 0)
        tree = point_tree.PointTree.of(points)
        sums = tree.from_matrix(tree.to_matrix(), len(tree.cells)).sums_by_nearest(
            stacked_centers
        )
    for actual, run_centers in zip(sums, stacked_centers):
        expected = sums_by_label(
            points, brute.distances(points, run_centers).argmin(axis=1), k
        )
        assert (actual[:, -1] == expected[:, -1]).all()
        assert actual == pytest.approx(expected, rel=1e-12, abs=1e-12 * scale)


@pytest.mark.filterwarnings("ignore:overflow:RuntimeWarning:tests.brute_force")
def test_searches_handle_dropped_centers_outliers_and_overflow():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 5))
    centers = rng.normal(size=(900, 5))
    points[:2], centers[5], centers[7], centers[9] = (
        [[1e200] * 5, [-1e12] * 5],
        np.nan,
        1e9,
        centers[8],
    )
    assert_nearest(nearest_centers(points, centers, 2), points, centers, 2)
    assert_nearest(CenterIndex(centers).nearest(points, 2), points, centers, 2)
    counts = np.bincount(
        brute.distances(points, centers).argmin(axis=1), minlength=len(centers)
    )
    assert (
        point_tree.PointTree.of(points).sums_by_nearest(centers[None])[0, :, -1]
        == counts
    ).all()


midpoints = st.integers(-(10**6), 10**6).map(lambda units: (units + 0.5) / 10**4)


@thorough_settings
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False) | midpoints))
def test_format_fixed_matches_python_formatting(values):
    values = [*values, 0.03125, 0.09375, 0.99996, 0.00005, -1e-9, -0.0, 1e23]
    assert format_fixed(np.array(values), 4).to_pylist() == [
        f"{value:.4f}" for value in values
    ]


@pytest.mark.parametrize(
    "bad",
    [None, [], [1.0], [1.0, 2.0, 3.0], [1.0, None], [np.nan, 1.0], [1.0, -np.inf]],
)
def test_to_matrix_rejects_invalid_vectors(bad):
    with pytest.raises(InvalidInputError):
        to_matrix(pa.array([[0.0, 0.0], bad]), 2)


def test_group_rows_preserves_first_seen_order_and_allows_null_keys():
    order, bounds = group_rows(pa.table({"key": ["b", None, "a", "b", None]}), ["key"])
    assert (order.tolist(), bounds.tolist()) == ([0, 3, 1, 4, 2], [0, 2, 4, 5])


def make_raw_factor_columns(rows: np.ndarray) -> dict:
    vectors = to_vectors(rows)
    return {
        "n": np.ones(len(rows), dtype=int),
        "factor": vectors,
        "origin": pa.nulls(len(rows), vectors.type),
    }


def test_sorted_stacks_reduce_to_one_factor_per_key_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(factors, "MAX_HELD_BYTES", 0)
    keys = np.repeat(np.arange(6), [1, 50, 2, 3, 4, 40])
    rows = np.random.default_rng(0).normal(size=(100, 3))
    rows[:, 0] = 1
    table = pa.table({"key": keys} | make_raw_factor_columns(rows))
    reduced = pa.Table.from_batches(
        factors.reduce_stacks(table.to_batches(7), ["key"], 3)
    )
    assert reduced["n"].to_pylist() == [1, 50, 2, 3, 4, 40]
    shifted_factors = factors.triangular_factors(reduced["factor"].combine_chunks(), 3)
    for key, factor in enumerate(
        factors.translate_rows(
            shifted_factors, factors.get_origins(reduced, 3)[:, None]
        )
    ):
        assert factor.T @ factor == pytest.approx(
            rows[keys == key].T @ rows[keys == key]
        )


def test_constant_columns_have_exactly_zero_variance_across_batches():
    rows = np.tile([1.0, 0.1, 0.7], (10_000, 1))
    batch = pa.record_batch(make_raw_factor_columns(rows))
    (reduced,) = factors.reduce_stacks([batch] * 500, [], 3)
    (factor,) = factors.triangular_factors(reduced["factor"], 3)
    assert not factor[1:].any()
