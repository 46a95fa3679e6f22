"""Feature selection, regularization tuning and out-of-sample evaluation.

Every fold, period, penalty and feature subset is evaluated from summaries, so each analysis needs only one
pass over the samples to build them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_last,
    isnull,
    lag,
    lit,
    pmod,
    posexplode,
    row_number,
)

from densefit.errors import InvalidInputError
from densefit.functions.factors import solve
from densefit.models import LinearModel
from densefit.operators.features import valid_samples
from densefit.operators.simple_ols import compute_line_statistics
from densefit.operators.summaries import Summary, summarize_by

# Scores that differ by less than this fraction of their scale are treated as tied.
TIE_TOLERANCE = 1e-13


class EvaluationResult(NamedTuple):
    """A model with its training and test metrics. The metrics are ``None`` if there is no model."""

    n_train: int
    n_test: int
    model: LinearModel | None = None
    train_mse: float | None = None
    test_mse: float | None = None
    mean_residual: float | None = None


class LocalFit(NamedTuple):
    """A group's local model and its MSE, along with the global model's MSE on the same samples."""

    model: LinearModel
    n: int
    local_mse: float | None
    global_mse: float


class SelectionStep(NamedTuple):
    step_no: int
    dim: int
    sse: float
    r2: float | None
    adjusted_r2: float | None


def argmin_with_tolerance(scores: Sequence[float], scale: float) -> int:
    """Return the index of the first score within rounding tolerance of the minimum."""
    scores = np.asarray(scores)
    return int(np.argmax(scores <= scores.min() + TIE_TOLERANCE * scale))


def summarize_folds(
    samples: DataFrame, dim: int, num_folds: int, id_col: str = "id"
) -> list[Summary]:
    """Return one summary per fold. A sample's fold is its id modulo ``num_folds``."""
    summaries = summarize_by(
        samples.withColumn("_fold", pmod(id_col, lit(num_folds))), dim, "_fold"
    )
    return [summaries.get(fold, Summary.empty(dim)) for fold in range(num_folds)]


def split_train_test(
    folds: Sequence[Summary], test_fold: int
) -> tuple[Summary, Summary]:
    """Return the training and test summaries, holding out ``test_fold`` and merging the other folds."""
    train_folds = (summary for index, summary in enumerate(folds) if index != test_fold)
    return sum(train_folds, Summary.empty(folds[test_fold].dim)), folds[test_fold]


def evaluate_model(
    model: LinearModel | None, train: Summary, test: Summary
) -> EvaluationResult:
    """Compute a model's training MSE, test MSE and mean test residual."""
    if model is None:
        return EvaluationResult(train.n, test.n)
    return EvaluationResult(
        train.n,
        test.n,
        model,
        train.mse(model),
        test.mse(model),
        test.mean_residual(model),
    )


def cross_validate(
    folds: Sequence[Summary], fit_intercept: bool
) -> list[EvaluationResult]:
    """For each fold, fit OLS on the other folds and evaluate it on the held-out fold."""
    return [
        _evaluate_least_squares(*split_train_test(folds, fold), fit_intercept)
        for fold in range(len(folds))
    ]


def backtest(
    periods: Mapping[object, Summary], dim: int
) -> dict[object, EvaluationResult]:
    """Backtest OLS with an intercept over an expanding window: test on each period after training on all prior ones."""
    results, train = {}, Summary.empty(dim)
    for period in sorted(periods):
        results[period] = _evaluate_least_squares(
            train, periods[period], fit_intercept=True
        )
        train += periods[period]
    return results


def compare_local_fits(
    groups: Mapping[object, Summary], dim: int
) -> dict[object, LocalFit]:
    """Compare each group's OLS fit with a global fit on all groups. Both include an intercept.

    A group with no more samples than coefficients falls back to the global model and has no ``local_mse``.
    """
    global_model = (
        sum(groups.values(), Summary.empty(dim)).fit(fit_intercept=True).model
    )

    def compare_to_global(group: Summary) -> LocalFit:
        global_mse = group.mse(global_model)
        if group.n <= dim + 1:
            return LocalFit(global_model, group.n, None, global_mse)
        local_fit = group.fit(fit_intercept=True)
        return LocalFit(
            local_fit.model, group.n, min(local_fit.mse, global_mse), global_mse
        )

    return {key: compare_to_global(groups[key]) for key in sorted(groups)}


def fit_ridge(summary: Summary, penalty: float) -> LinearModel:
    """Minimize the mean squared error plus ``penalty · |weights|²``. The intercept isn't penalized."""
    if not summary.n:
        raise InvalidInputError("there are no samples to fit")
    penalty_rows = np.sqrt(summary.n * penalty) * np.eye(summary.dim, summary.dim + 1)
    augmented = np.vstack([summary.centered, penalty_rows])
    weights = solve(augmented[:, :-1], augmented[:, -1]).coefficients
    return LinearModel.of(weights, summary.means[-1] - summary.means[:-1] @ weights)


def select_forward(summary: Summary) -> list[SelectionStep]:
    """Run forward selection from an intercept-only model, adding the feature that reduces the SSE most at each step."""
    centered = summary.centered
    n = summary.n
    sst = summary.sst
    selected = []
    remaining = list(range(summary.dim))
    steps = []
    sse = sst
    while remaining:
        candidate_sse = [
            float(solve(centered[:, [*selected, dim]], centered[:, -1]).sse)
            for dim in remaining
        ]
        best_index = argmin_with_tolerance(candidate_sse, scale=sst)
        selected.append(remaining.pop(best_index))
        sse = min(sse, candidate_sse[best_index])
        dof = n - len(selected) - 1
        r2 = 1 - sse / sst if sst else None
        adjusted_r2 = 1 - (1 - r2) * (n - 1) / dof if sst and dof > 0 else None
        steps.append(SelectionStep(len(selected), selected[-1], sse, r2, adjusted_r2))
    return steps


def screen_features(samples: DataFrame, dim: int) -> DataFrame:
    """Fit a univariate regression of the label on each feature. ``place`` ranks the features by descending R²."""
    exploded_df = valid_samples(samples, dim).select(
        "label", posexplode("features").alias("dim", "x")
    )
    fits_df = compute_line_statistics(
        exploded_df, ["slope", "intercept", "r2"], y="label", by=["dim"]
    )
    # These unpartitioned windows hold only one row per feature. Scores within rounding tolerance share a tier.
    r2_window = Window.orderBy(desc_nulls_last("r2"))
    starts_new_tier = lag("r2").over(r2_window) - col("r2") > TIE_TOLERANCE
    tiered_df = fits_df.withColumn("_worse", starts_new_tier).withColumn(
        "_tier", count_if("_worse").over(r2_window)
    )
    rank = row_number().over(Window.orderBy(isnull("r2"), "_tier", "dim"))
    return tiered_df.select(*fits_df.columns, rank.alias("place"))


def _evaluate_least_squares(
    train: Summary, test: Summary, fit_intercept: bool
) -> EvaluationResult:
    fit = train.fit(fit_intercept)
    return evaluate_model(fit.model if fit.unique else None, train, test)
