"""Naive single-machine reference implementations used to verify the library's results."""

from __future__ import annotations

import math
import re
import struct
from typing import NamedTuple

import numpy as np

DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
ASCII_WHITESPACE = " \t\n\r\f\v"


class Fit(NamedTuple):
    centers: np.ndarray
    labels: np.ndarray
    rounds: int
    converged: bool
    history: list[tuple]


def distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    squared_distances = sum(
        (points[:, None, dim] - centers[None, :, dim]) ** 2
        for dim in range(points.shape[1])
    )
    return np.where(np.isnan(squared_distances), np.inf, np.sqrt(squared_distances))


def squared_cost(points: np.ndarray, centers: np.ndarray) -> float:
    return float((distances(points, centers).min(axis=1) ** 2).sum())


def kmeans(
    points: np.ndarray, centers: np.ndarray, tol: float = 1e-4, max_iter: int = 20
) -> Fit:
    labels, history = np.full(len(points), -1), []
    for iteration in range(1, max_iter + 1):
        distance_matrix = distances(points, centers)
        previous_labels = labels
        labels = distance_matrix.argmin(axis=1)
        means = np.full(centers.shape, np.nan)
        for cluster in np.unique(labels):
            means[cluster] = points[labels == cluster].mean(axis=0)
        shift = np.nanmax(np.linalg.norm(means - centers, axis=1))
        cost = (distance_matrix.min(axis=1) ** 2).sum()
        history.append(
            (
                iteration,
                cost,
                len(np.unique(labels)),
                (labels != previous_labels).sum(),
                shift,
            )
        )
        centers = means
        if shift <= tol:
            break
    return Fit(centers, labels, iteration, bool(shift <= tol), history)


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int = 100) -> float:
    rng = np.random.default_rng(7)
    initializations = (rng.choice(points, k, replace=False) for _ in range(n_init))
    return min(
        squared_cost(points, kmeans(points, centers, max_iter=100).centers)
        for centers in initializations
    )


def cluster_tree(
    points: np.ndarray, leaves: int
) -> list[tuple[int | None, np.ndarray]]:
    """Run bisecting k-means on points sorted by id, and return each node's parent and point indices."""
    nodes, leaf_ids = [(None, np.arange(len(points)))], [0]
    while len(leaf_ids) < leaves and (
        splittable := [i for i in leaf_ids if np.ptp(points[nodes[i][1]], axis=0).any()]
    ):
        parent_id = max(
            splittable,
            key=lambda i: len(nodes[i][1]) * points[nodes[i][1]].var(axis=0).sum(),
        )
        subset = points[members := nodes[parent_id][1]]
        labels = kmeans(
            subset, np.array([subset[0], subset[(subset != subset[0]).any(axis=1)][0]])
        ).labels
        leaf_ids = [
            *(i for i in leaf_ids if i != parent_id),
            len(nodes),
            len(nodes) + 1,
        ]
        nodes += [(parent_id, members[labels == label]) for label in (0, 1)]
    return nodes


def add_intercept_column(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def fit_least_squares(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(inputs, labels)[0]


def is_full_rank(inputs: np.ndarray) -> bool:
    return len(inputs) > 0 and np.linalg.matrix_rank(inputs) == inputs.shape[1]


def sse(
    inputs: np.ndarray, labels: np.ndarray, coefficients: np.ndarray | None = None
) -> float:
    coefficients = (
        fit_least_squares(inputs, labels) if coefficients is None else coefficients
    )
    return float(((inputs @ coefficients - labels) ** 2).sum())


def mse(
    inputs: np.ndarray, labels: np.ndarray, coefficients: np.ndarray | None = None
) -> float:
    return sse(inputs, labels, coefficients) / len(labels)


def r2(inputs: np.ndarray, labels: np.ndarray) -> float | None:
    return 1 - mse(inputs, labels) / labels.var() if np.ptp(labels) else None


def gradient_descent(
    features, labels, step, iterations=100, tol=1e-3, weights=None
) -> tuple[np.ndarray, int]:
    weights = np.zeros(features.shape[1]) if weights is None else weights
    for t in range(1, iterations + 1):
        update = (
            step
            / math.sqrt(t)
            * ((features @ weights - labels)[:, None] * features).mean(axis=0)
        )
        weights = weights - update
        if t >= 2 and np.linalg.norm(update) < tol * max(np.linalg.norm(weights), 1):
            break
    return weights, t


def huber_loss(inputs, labels, coefficients, delta: float = 2.0) -> float:
    abs_residuals = np.abs(inputs @ coefficients - labels)
    return float(
        np.where(
            abs_residuals <= delta,
            abs_residuals**2 / 2,
            delta * abs_residuals - delta**2 / 2,
        ).mean()
    )


def min_huber_loss(inputs, labels, delta: float = 2.0, iterations: int = 300) -> float:
    coefficients = fit_least_squares(inputs, labels)
    for _ in range(iterations):
        sqrt_weights = np.sqrt(
            delta / np.maximum(np.abs(inputs @ coefficients - labels), delta)
        )
        coefficients = fit_least_squares(
            inputs * sqrt_weights[:, None], labels * sqrt_weights
        )
    return huber_loss(inputs, labels, coefficients, delta)


def online_kmeans(points, weeks, centers) -> tuple[np.ndarray, np.ndarray]:
    centers, masses = centers.copy(), np.zeros(len(centers))
    for week in sorted(set(weeks)):
        batch = points[weeks == week]
        labels = distances(batch, centers).argmin(axis=1)
        masses /= 2
        for cluster in np.unique(labels):
            members = batch[labels == cluster]
            centers[cluster] = (
                masses[cluster] * centers[cluster] + members.sum(axis=0)
            ) / (masses[cluster] + len(members))
            masses[cluster] += len(members)
    return centers, masses


def online_gradient_descent(features, labels, weeks) -> list[tuple]:
    weights, history = np.zeros(features.shape[1]), []
    for week in sorted(set(weeks)):
        x = features[weeks == week]
        y = labels[weeks == week]
        mse_before = mse(x, y, weights)
        weights, _ = gradient_descent(x, y, 0.1, iterations=10, tol=0, weights=weights)
        history.append((week, len(y), mse_before, mse(x, y, weights)))
    return history


def get_week_starts(timestamps) -> np.ndarray:
    return timestamps.dt.to_period("W-SUN").dt.start_time.dt.date.to_numpy()


def is_decimal(token: str) -> bool:
    return bool(DECIMAL_PATTERN.fullmatch(token)) and math.isfinite(float(token))


def measurements(lines: list[tuple]) -> tuple[list[int], list[str | None], np.ndarray]:
    """Parse ``(line_id, line)`` rows into ids, class names and points, skipping invalid lines."""
    parsed = (
        (line_id, [field.strip(ASCII_WHITESPACE) for field in (line or "").split(",")])
        for line_id, line in lines
    )
    valid_rows = sorted(
        (i, fields)
        for i, fields in parsed
        if len(fields) >= 4 and all(map(is_decimal, fields[:4]))
    )
    class_names = ["".join(fields[4:5]).lower() or None for _, fields in valid_rows]
    return (
        [i for i, _ in valid_rows],
        class_names,
        np.array([fields[:4] for _, fields in valid_rows], dtype=float),
    )


def decode_packed_records(
    files: list[tuple], dim: int = 8
) -> tuple[list[str], np.ndarray]:
    """Decode ``(file_name, big_endian, payload)`` rows to each record's file name and values, by file and offset."""
    names, records = [], []
    for name, big_endian, payload in sorted(files, key=lambda file: file[0].encode()):
        if payload is not None and len(payload) % (8 * dim) == 0:
            file_records = list(
                struct.iter_unpack(f"{'>' if big_endian else '<'}{dim}d", payload)
            )
            names += [name] * len(file_records)
            records += file_records
    return names, np.array(records).reshape(-1, dim)


def assert_percentile(values: np.ndarray, estimate: float, quantile: float) -> None:
    """Assert that the estimate is one of the values and is within 0.002 * n + 1 ranks of the exact percentile."""
    ranks = (
        np.flatnonzero(np.isclose(np.sort(values), estimate, rtol=1e-10, atol=1e-12))
        + 1
    )
    assert np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
