"""Multiple regression by least squares: on all samples, per group, with fixed effects, or on a random subset."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, get, lit

from densefit.functions.factors import (
    centered_sum_of_squares,
    fit_factors,
    get_origins,
    iter_factor_batches,
)
from densefit.functions.matrices import to_vectors
from densefit.functions.randomness import uniform
from densefit.functions.vectors import dot
from densefit.operators.summaries import (
    LeastSquaresFit,
    build_keyed_schema,
    summarize,
    build_summary_table,
)
from densefit.operators.wide_least_squares import fit_by_panels
from densefit.sources.workspace import materialize

# Above this many features, a square factor exceeds 2 MiB and is transferred in panels instead.
MAX_DIM_OF_SQUARE_FACTOR = 510

GROUP_FIT_COLUMNS = "n long, status string, weights array<double>, intercept double, sse double, r2 double"


def fit_multiple_ols(
    samples: DataFrame, dim: int, fit_intercept: bool = False
) -> LeastSquaresFit:
    """Minimize Σ(prediction − label)² over the valid samples. Fails if the solution isn't unique."""
    if dim > MAX_DIM_OF_SQUARE_FACTOR:
        return fit_by_panels(samples, dim, fit_intercept).or_fail()
    return summarize(samples, dim).fit(fit_intercept).or_fail()


def fit_on_random_sample(
    samples: DataFrame, dim: int, fraction: float, seed: int, id_col: str = "id"
) -> LeastSquaresFit:
    """Fit OLS with an intercept on a Bernoulli sample that includes each row with probability ``fraction``.

    Sampling may miss a rare feature entirely, so a non-unique solution is flagged instead of raising an error.
    """
    return summarize(samples.filter(uniform(seed, id_col) < fraction), dim).fit(
        fit_intercept=True
    )


def fit_ols_by_group(
    samples: DataFrame, dim: int, by: Sequence[str], fit_intercept: bool = False
) -> DataFrame:
    """Fit one OLS model per group, for any number of groups of any size.

    ``status`` is ``ok``, ``too_few`` for fewer samples than coefficients, or ``dependent`` for linearly
    dependent features. Only ``ok`` groups have a model, and a group that can't be fitted doesn't fail the job.
    """

    def fit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, factors in iter_factor_batches(batches, dim + 2):
            coefficients, sse, is_unique = fit_factors(
                factors, get_origins(batch, dim + 2), fit_intercept
            )
            sst = centered_sum_of_squares(factors[:, :, -1])
            too_few_samples = batch["n"].to_numpy() < dim + fit_intercept
            fit_columns = {
                "status": np.select(
                    [too_few_samples, ~is_unique], ["too_few", "dependent"], "ok"
                ),
                "weights": pc.if_else(
                    is_unique, to_vectors(coefficients[:, -dim:]), None
                ),
                "intercept": pa.array(coefficients[:, 0], mask=~is_unique),
                "sse": pa.array(sse, mask=~is_unique),
                "r2": pa.array(
                    1 - sse / np.where(sst > 0, sst, np.nan),
                    mask=~is_unique | (sst == 0),
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in [*by, "n"]} | fit_columns
            )

    return build_summary_table(samples, dim, by).mapInArrow(
        fit_groups, build_keyed_schema(samples, by, GROUP_FIT_COLUMNS)
    )


def fit_fixed_effects(samples: DataFrame, dim: int, by: Sequence[str]) -> DataFrame:
    """Fit a fixed-effects model, returning per-group ``n`` and ``intercept`` with shared ``weights`` and ``r2_within``.

    The first row of a group's factor encodes its means, and the remaining rows represent its demeaned samples. The
    weights are fitted by least squares on those rows, pooled across groups, so the samples are read once. Fails if the
    solution isn't unique.
    """

    def split_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, factors in iter_factor_batches(batches, dim + 2):
            means = (
                get_origins(batch, dim + 2)[:, 1:]
                + factors[:, 0, 1:] / factors[:, 0, :1]
            )
            row_counts = np.minimum(batch["n"].to_numpy() - 1, dim + 1)
            rows = to_vectors(
                factors[:, 1:, 1:][np.arange(dim + 1) < row_counts[:, None]]
            )
            within = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(row_counts)).astype(np.int32), rows
            )
            yield batch.select([*by, "n"]).append_column(
                "means", to_vectors(means)
            ).append_column("within", within)

    schema = build_keyed_schema(
        samples, by, "n long, means array<double>, within array<array<double>>"
    )
    groups_df = materialize(
        build_summary_table(samples, dim, by).mapInArrow(split_factors, schema),
        "group-factors",
    )
    within_df = groups_df.select(explode("within").alias("row"))
    pooled = summarize(
        within_df.select(
            F.slice("row", 1, dim).alias("features"), get("row", dim).alias("label")
        ),
        dim,
    )
    fit = pooled.fit(fit_intercept=False).or_fail()
    sst_within = float(np.square(pooled.factor[:, -1]).sum())
    return groups_df.select(
        *by,
        "n",
        (get("means", dim) - dot(F.slice("means", 1, dim), fit.model.weights)).alias(
            "intercept"
        ),
        lit(np.array(fit.model.weights)).alias("weights"),
        lit(1 - fit.sse / sst_within if sst_within else None)
        .cast("double")
        .alias("r2_within"),
    )
