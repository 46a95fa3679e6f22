"""Least squares by gradient descent.

Iteration t subtracts ``step / √t`` times the mean of ``(weights · features − label) · features``. From the
second iteration on, descent stops once the weights change by less than ``tol · max(|weights|, 1)``. The update rule
and convergence check match MLlib's ``LinearRegressionWithSGD`` and produce the same weights.

The gradient is linear in the weights, so it can be computed exactly from a summary of the samples, and training
needs only one pass over the data. Above ``MAX_SUMMARIZED_DIM`` features, it falls back to one pass per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, lit, pmod

from densefit.errors import InvalidInputError, NotConvergedError
from densefit.functions.factors import RANK_TOLERANCE
from densefit.functions.randomness import seeded_hash
from densefit.models import LinearModel
from densefit.operators.blocks import Blocks, cached_blocks
from densefit.operators.features import valid_samples
from densefit.operators.partitioning import repartition_if_small
from densefit.operators.summaries import (
    Summary,
    build_keyed_schema,
    summarize,
    summarize_by,
    build_summary_table,
)
from densefit.sources.journal import FitCheckpoint, compute_content_checksum

# Summarizing costs O(dim²) per sample. Above this dimension, one pass per iteration is cheaper.
MAX_SUMMARIZED_DIM = 400

GROUP_DESCENT_TYPES = {
    "weights": pa.list_(pa.float64()),
    "iterations": pa.int32(),
    "mse": pa.float64(),
}

Gradient = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DescentState:
    """The current weights and progress of a gradient descent run. The model has no intercept."""

    weights: Sequence[float]
    iterations: int = 0
    converged: bool = False

    @property
    def model(self) -> LinearModel:
        return LinearModel.of(self.weights)

    @property
    def diverged(self) -> bool:
        return not np.isfinite(self.weights).all()

    def is_finished(self, limit: int) -> bool:
        return self.converged or self.diverged or self.iterations >= limit


def fit_gradient_descent(
    samples: DataFrame,
    dim: int,
    iterations: int = 100,
    step: float = 1e-8,
    tol: float = 1e-3,
    progress_path: str | None = None,
    save_every: int = 10,
    pause_after: int | None = None,
) -> DescentState:
    """Run gradient descent on the valid samples, starting from zero weights, for at most ``iterations`` iterations.

    If ``progress_path`` is set, the state is checkpointed every ``save_every`` iterations and at the end. A later call
    with the same arguments and samples, in any row order, resumes from the checkpoint. ``pause_after`` stops early at
    that iteration.
    """
    if iterations < 1 or save_every < 1:
        raise ValueError("iterations and save_every must be at least 1")
    last_iter = iterations if pause_after is None else min(iterations, pause_after)
    state = DescentState([0.0] * dim)
    with _gradient_context(samples, dim) as (gradient_fn, n):
        if not n:
            raise InvalidInputError("there are no samples to train on")
        if progress_path is None:
            return run_gradient_descent(gradient_fn, state, last_iter, step, tol)

        checksum = compute_content_checksum(
            valid_samples(samples, dim).select("features", "label")
        )
        parameters = {
            "dim": dim,
            "iterations": iterations,
            "step": step,
            "tol": tol,
            "checksum": checksum,
        }
        checkpoint = FitCheckpoint(samples.sparkSession, progress_path, **parameters)
        if saved_state := checkpoint.latest():
            state = DescentState(**saved_state)
        while not state.is_finished(last_iter):
            state = run_gradient_descent(
                gradient_fn,
                state,
                min(last_iter, state.iterations + save_every),
                step,
                tol,
            )
            checkpoint.save(asdict(state))
        return state


def run_gradient_descent(
    gradient_fn: Gradient, state: DescentState, iterations: int, step: float, tol: float
) -> DescentState:
    """Iterate from ``state`` until it converges, diverges or reaches iteration ``iterations``."""
    while not state.is_finished(iterations):
        t = state.iterations + 1
        weights = np.array(state.weights)
        with np.errstate(over="ignore", invalid="ignore"):
            update = step / math.sqrt(t) * gradient_fn(weights)
            weights = weights - update
        converged = t >= 2 and math.hypot(*update) < tol * max(
            math.hypot(*weights), 1.0
        )
        state = DescentState(weights.tolist(), t, converged)
    return state


def make_gradient_from_summary(summary: Summary) -> Gradient:
    """Return the gradient over all summarized samples as a function of the weights."""
    features = summary.factor[:, 1:-1]
    labels = summary.factor[:, -1]
    return lambda weights: (features @ weights - labels) @ features / summary.n


def evaluate_step_sizes(
    summary: Summary, steps: Sequence[float], iterations: int = 100, tol: float = 1e-3
) -> list[tuple[DescentState, float | None]]:
    """Train from zero weights with each step size and return its state and training MSE (``None`` on overflow)."""
    if not summary.n:
        raise InvalidInputError("there are no samples to train on")
    results = []
    for step in steps:
        state = run_gradient_descent(
            make_gradient_from_summary(summary),
            DescentState([0.0] * summary.dim),
            iterations,
            step,
            tol,
        )
        with np.errstate(over="ignore", invalid="ignore"):
            mse = summary.mse(state.model)
        results.append((state, mse if math.isfinite(mse) else None))
    return results


def fit_descent_by_group(
    samples: DataFrame,
    by: Sequence[str],
    iterations: int = 100,
    step: float = 1e-8,
    tol: float = 1e-3,
) -> DataFrame:
    """Run gradient descent per group and return ``n``, ``weights``, ``iterations`` and the training ``mse``.

    Executors train on per-group summaries, so this scales to many or very large groups. The feature dimension is
    inferred from the samples, and one query plan handles all dimensions. A group with mixed dimensions gets one fit
    per dimension. Overflow fails the job.
    """

    def fit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for n, factor, origin in zip(
                batch["n"].to_pylist(), batch["factor"], batch["origin"]
            ):
                summary = Summary(
                    n,
                    factor.values.to_numpy().reshape(-1, len(origin)),
                    origin.values.to_numpy(),
                )
                ((state, mse),) = evaluate_step_sizes(summary, [step], iterations, tol)
                if mse is None:
                    raise OverflowError(
                        f"the weights overflowed in iteration {state.iterations}; use a smaller step"
                    )
                fits.append((state.weights, state.iterations, mse))
            fit_columns = pa.array(fits, pa.struct(GROUP_DESCENT_TYPES)).flatten()
            yield pa.record_batch(
                [*batch.select([*by, "n"]).columns, *fit_columns],
                [*by, "n", *GROUP_DESCENT_TYPES],
            )

    schema = build_keyed_schema(
        samples, by, "n long, weights array<double>, iterations int, mse double"
    )
    return build_summary_table(samples, None, by).mapInArrow(fit_groups, schema)


def fit_minibatch_descent(
    samples: DataFrame,
    dim: int,
    seed: int,
    id_col: str = "id",
    num_batches: int = 16,
    tol: float = 1e-6,
) -> LinearModel:
    """Fit weights and an intercept by mini-batch gradient descent, until the error is within ``tol`` of the minimum.

    One pass assigns the samples to random batches and summarizes each. Every epoch visits all batches in random order,
    correcting each gradient by the batch's deviation from the mean gradient at the start of the epoch (SVRG; Johnson
    and Zhang, 2013). Updates use whitened coordinates, where correlated features don't slow convergence and the squared
    gradient norm equals the excess squared error over the minimum.
    """
    batched_df = samples.withColumn(
        "_batch", pmod(seeded_hash(seed, id_col), lit(num_batches))
    )
    summaries = [
        summary
        for _, summary in sorted(summarize_by(batched_df, dim, "_batch").items())
    ]
    if not summaries:
        raise InvalidInputError("there are no samples to train on")
    combined = sum(summaries, Summary.empty(dim))
    factors = np.array([summary.relative_to(combined.origin) for summary in summaries])
    whitening = combined.whitening()
    inputs = factors[:, :, :-1] @ whitening
    labels = factors[:, :, -1]

    def compute_gradients(coefficients: np.ndarray) -> np.ndarray:
        return np.einsum("bi,bij->bj", inputs @ coefficients - labels, inputs)

    def compute_excess_sse(coefficients: np.ndarray) -> float:
        return np.square(compute_gradients(coefficients).sum(axis=0)).sum()

    # Initialize at the mean label so the optimization path is independent of the origin.
    coefficients = combined.relative[0, -1] * (combined.relative[0, :-1] @ whitening)
    rng = np.random.default_rng(seed)
    step = 1.0
    noise_floor = RANK_TOLERANCE**2 * np.square(labels).sum()
    while (
        compute_excess_sse(coefficients)
        > tol * np.square(inputs @ coefficients - labels).sum() + noise_floor
    ):
        candidate = coefficients.copy()
        corrections = compute_gradients(coefficients)
        corrections -= corrections.mean(axis=0)
        for batch in rng.permutation(len(summaries)):
            candidate -= step * (
                (inputs[batch] @ candidate - labels[batch]) @ inputs[batch]
                - corrections[batch]
            )
        if compute_excess_sse(candidate) < compute_excess_sse(coefficients):
            coefficients = candidate
        elif (step := step / 2) < RANK_TOLERANCE:
            raise NotConvergedError("no step lowers the error any further")
    return combined.model_of(whitening @ coefficients)


@contextmanager
def sample_blocks(samples: DataFrame, dim: int) -> Iterator[Blocks]:
    """Yield the valid samples as cached blocks, where each row holds the features followed by the label."""
    rows_df = valid_samples(samples, dim).select(
        concat("features", array("label")).alias("row")
    )
    with cached_blocks(repartition_if_small(rows_df), dim + 1, "row") as blocks:
        yield blocks


@contextmanager
def _gradient_context(samples: DataFrame, dim: int) -> Iterator[tuple[Gradient, int]]:
    if dim <= MAX_SUMMARIZED_DIM:
        summary = summarize(samples, dim)
        yield make_gradient_from_summary(summary), summary.n
    else:
        with sample_blocks(samples, dim) as blocks:
            yield partial(_compute_gradient_from_blocks, blocks), blocks.count


def _compute_gradient_from_blocks(blocks: Blocks, weights: np.ndarray) -> np.ndarray:
    def accumulate_gradient(rows: np.ndarray, _: int, total: np.ndarray) -> None:
        total += (rows[:, :-1] @ weights - rows[:, -1]) @ rows[:, :-1]

    return blocks.accumulate(accumulate_gradient, weights.shape) / blocks.count
