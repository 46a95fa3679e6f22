"""Huber regression, which is robust to label outliers (Huber, 1964)."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from densefit.errors import InvalidInputError, NotConvergedError
from densefit.models import LinearModel
from densefit.operators.blocks import Blocks
from densefit.operators.gradient_descent import sample_blocks
from densefit.operators.summaries import summarize

MIN_DAMPING, MAX_DAMPING = 1e-12, 10.0


class HuberFit(NamedTuple):
    model: LinearModel
    n: int
    mean_loss: float
    passes: int


class _LossSurface(NamedTuple):
    """Total loss, gradient and curvature at given coefficients, with separate inlier and outlier curvature terms."""

    loss: float
    gradient: np.ndarray
    inliers: np.ndarray
    outliers: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        return -np.linalg.lstsq(
            self.inliers + damping * self.outliers, self.gradient, rcond=0
        )[0]


def fit_huber(
    samples: DataFrame,
    dim: int,
    delta: float = 2.0,
    tol: float = 1e-9,
    max_passes: int | None = None,
) -> HuberFit:
    """Minimize the mean Huber loss, which is r^2/2 for residuals up to ``delta`` and linear beyond that.

    Starts from the least-squares fit and takes one damped Newton step per pass. A fully damped step is a reweighted
    least-squares update, which can't increase the loss. An undamped step is a Newton step, which reaches the minimum
    once the outliers are identified. Stops when that step's estimated relative improvement is at most ``tol``.

    Raises ``NotConvergedError`` instead of returning an unconverged fit if rounding error stalls progress or
    ``max_passes`` is reached.
    """
    summary = summarize(samples, dim)
    if not summary.n:
        raise InvalidInputError("there are no samples to fit")
    initial_fit = summary.fit(fit_intercept=True)
    if initial_fit.sse == 0:
        return HuberFit(initial_fit.model, summary.n, 0.0, 0)
    basis = summary.whitening()
    coefficients = basis @ (
        summary.relative[:, -1] @ (summary.relative[:, :-1] @ basis)
    )

    with sample_blocks(samples, dim) as blocks:
        evaluate = partial(_measure, blocks, summary.origin[1:], basis, delta)
        surface, damping, passes = evaluate(coefficients), 0.01, 1
        while (
            gain := -surface.gradient @ surface.step(MIN_DAMPING)
        ) > tol * surface.loss:
            if passes == max_passes or damping > MAX_DAMPING:
                raise NotConvergedError(
                    f"after {passes} passes, {gain / surface.loss:.1e} of the loss may still go"
                )
            candidate = coefficients + basis @ surface.step(damping)
            candidate_surface, passes = evaluate(candidate), passes + 1
            if candidate_surface.loss < surface.loss:
                coefficients, surface, damping = (
                    candidate,
                    candidate_surface,
                    max(damping / 10, MIN_DAMPING),
                )
            else:
                damping *= 10
    return HuberFit(
        summary.model_of(coefficients), summary.n, surface.loss / summary.n, passes
    )


def _measure(
    blocks: Blocks,
    origin: np.ndarray,
    basis: np.ndarray,
    delta: float,
    coefficients: np.ndarray,
) -> _LossSurface:
    rank = basis.shape[1]

    def add_loss_terms(rows: np.ndarray, _: int, totals: np.ndarray) -> None:
        rows = rows - origin
        inputs = basis[0] + rows[:, :-1] @ basis[1:]
        residual = coefficients[0] + rows[:, :-1] @ coefficients[1:] - rows[:, -1]
        clipped_residual = np.clip(residual, -delta, delta)
        is_outlier = clipped_residual != residual
        inliers = inputs[~is_outlier]
        outliers = inputs[is_outlier]
        totals[0, 0] += clipped_residual @ (residual - clipped_residual / 2)
        totals[1] += clipped_residual @ inputs
        totals[2 : 2 + rank] += inliers.T @ inliers
        totals[2 + rank :] += (
            outliers.T * (delta / np.abs(residual[is_outlier])) @ outliers
        )

    totals = blocks.accumulate(add_loss_terms, (2 + 2 * rank, rank))
    return _LossSurface(
        float(totals[0, 0]), totals[1], totals[2 : 2 + rank], totals[2 + rank :]
    )
