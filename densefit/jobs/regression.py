"""Regression jobs.

Jobs with text input parse it once, write the result to ``lines`` and quarantine malformed lines. In ``strict`` mode, a
malformed line fails the job instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from densefit.errors import InvalidInputError
from densefit.frames import create_local_df
from densefit.functions.moments import LinearFit
from densefit.functions.vectors import OK
from densefit.operators.blocks import cached
from densefit.operators.categorical import fit_categorical
from densefit.operators.features import explode_by_dimension, get_most_common_dimension
from densefit.operators.gradient_descent import (
    DescentState,
    fit_descent_by_group,
    fit_gradient_descent,
)
from densefit.operators.least_squares import fit_multiple_ols
from densefit.operators.partitioning import join_group_values
from densefit.operators.scoring import mean_squared_error
from densefit.operators.simple_ols import LINE_REPORT_COLUMNS, summarize_pairs
from densefit.settings import preferring
from densefit.sources.model_files import (
    load_linear_model,
    save_linear_model,
    save_model_table,
)
from densefit.sources.parsers import parse_labeled, parse_xy
from densefit.sources.quarantine import write_with_quarantine
from densefit.sources.text import TextFiles, read_labeled_points, read_wide_text
from densefit.sources.workspace import write_table

# With the default open cost, Spark packs only a few dozen files into each task, no matter how small they are.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "16k"}


def simple_regression(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Fit a line to each x-y text file and write one row per file to ``report``, including empty files."""
    with preferring(spark, SMALL_FILE_SETTINGS):
        files = TextFiles(spark, input_path)
        lines = write_with_quarantine(
            files.parsed(parse_xy), f"{output_path}/lines", strict, overwrite=True
        )

    bad_line_count = count_if(col("status") != OK).alias("bad_lines")
    n, *statistics = LinearFit().columns("n", *LINE_REPORT_COLUMNS)
    fits = summarize_pairs(lines.rows, by=["file_name"], also=[bad_line_count])
    report = fits.select("file_name", n, "bad_lines", *statistics)
    if files.listing:
        report = (
            files.listing.files.select("file_name")
            .join(report, "file_name", "full")
            .fillna(0, ["n", "bad_lines"])
        )
    return write_table(report, f"{output_path}/report", overwrite=True)


def multiple_regression(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dim: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Fit a least squares model with no intercept to lines containing ``dim`` features and a label.

    Writes the weights and fit statistics to ``model``, and returns them with one row per feature.
    """
    parsed = read_wide_text(spark, input_path, dim, strict=False)
    lines = write_with_quarantine(
        parsed, f"{output_path}/lines", strict, overwrite=True
    )
    fit = fit_multiple_ols(lines.clean, dim)
    model = create_local_df(
        spark,
        [
            (
                fit.model.weights,
                fit.model.intercept,
                fit.n,
                lines.quarantined.count(),
                fit.sse,
                fit.sst,
                fit.r2,
            )
        ],
        "weights array<double>, intercept double, n long, bad_lines long, sse double, sst double, r2 double",
    )
    save_model_table(model, f"{output_path}/model", overwrite=True)
    return explode_by_dimension(model, dim, weight="weights").select(
        "dim", "weight", "n", "bad_lines", "sse", "sst", "r2"
    )


def categorical_regression(
    spark: SparkSession,
    input_path: str | DataFrame,
    output_path: str,
    label: str,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Regress ``label`` on the numeric and categorical columns of a Parquet table or DataFrame.

    Writes ``model`` to a new output directory, with one row per term and level, and returns the saved table.
    """
    df = (
        input_path
        if isinstance(input_path, DataFrame)
        else spark.read.parquet(input_path)
    )
    model = fit_categorical(df, label, numeric, categorical)
    return write_table(model.to_frame(spark).coalesce(1), f"{output_path}/model")


def gradient_descent(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dim: int | None = None,
    step: float = 1e-8,
    iterations: int = 100,
    strict: bool = False,
) -> DataFrame:
    """Train on ``label,f0 f1 ...`` lines, save to ``model``, and report the reloaded model's training error.

    If ``dim`` is omitted, an extra pass infers it from the most common feature count.
    """
    files = TextFiles(spark, input_path)
    dim = dim or get_most_common_dimension(files.parsed(parse_labeled)).first().dim
    if dim is None:
        raise InvalidInputError(f"no line of {input_path} has the form label,f0 f1 ...")
    parsed = files.parsed(partial(parse_labeled, dim=dim))
    samples = write_with_quarantine(
        parsed, f"{output_path}/lines", strict, overwrite=True
    ).clean
    return _publish(
        fit_gradient_descent(samples, dim, iterations, step), samples, output_path
    )


def gradient_descent_by_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    step: float = 1e-8,
    iterations: int = 100,
    strict: bool = False,
) -> DataFrame:
    """Train one model per file of ``label,f0 f1 ...`` lines, using each file's most common feature count.

    Lines with a different feature count are quarantined as ``too_few`` or ``too_many``. Writes ``models`` to a new
    output directory, with one row per file that has samples, and returns the saved table.
    """
    with preferring(spark, SMALL_FILE_SETTINGS), cached(
        read_labeled_points(spark, input_path, strict=False)
    ) as parsed:
        with_dim = join_group_values(
            parsed, get_most_common_dimension(parsed, ["file_name"]), ["file_name"]
        )
        dim_diff = array_size("features") - col("dim")
        status = (
            when(dim_diff < 0, "too_few")
            .when(dim_diff > 0, "too_many")
            .otherwise(col("status"))
        )
        lines = write_with_quarantine(
            with_dim.withColumn("status", status).drop("n"),
            f"{output_path}/lines",
            strict,
        )

    fits = fit_descent_by_group(lines.clean, ["file_name"], iterations, step)
    bad_line_counts = lines.quarantined.groupBy("file_name").agg(
        count("*").alias("bad_lines")
    )
    models = fits.join(bad_line_counts, "file_name", "left").fillna(0, "bad_lines")
    return write_table(
        models.withColumn("intercept", lit(0.0)), f"{output_path}/models"
    )


def resumable_gradient_descent(
    samples: DataFrame,
    output_path: str,
    dim: int,
    step: float,
    iterations: int = 100,
    pause_after: int | None = None,
) -> DataFrame | None:
    """Train with checkpoints in ``progress``, resuming from an existing checkpoint if there is one.

    Publishes the model like :func:`gradient_descent` once training finishes. Returns ``None`` if training is paused.
    """
    state = fit_gradient_descent(
        samples,
        dim,
        iterations,
        step,
        progress_path=f"{output_path}/progress",
        pause_after=pause_after,
    )
    return (
        _publish(state, samples, output_path) if state.is_finished(iterations) else None
    )


def _publish(state: DescentState, samples: DataFrame, output_path: str) -> DataFrame:
    if state.diverged:
        raise OverflowError(
            f"the weights overflowed in iteration {state.iterations}; use a smaller step"
        )
    spark = samples.sparkSession
    save_linear_model(spark, state.model, f"{output_path}/model", overwrite=True)
    model = load_linear_model(spark, f"{output_path}/model")
    weights = posexplode(lit(list(model.weights))).alias("dim", "weight")
    return mean_squared_error(samples, model).select(
        weights, lit(state.iterations).alias("iterations"), "n", "mse"
    )
