"""K-means jobs."""

from __future__ import annotations

import logging
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from densefit.frames import create_local_df
from densefit.functions.vectors import OK
from densefit.jobs.convert import write_rejects, validate_packed, screened_blocks
from densefit.models import CENTERS_SCHEMA, center_lists
from densefit.operators.assignment import Centers, assign_clusters, collect_if_small
from densefit.operators.features import valid_points
from densefit.operators.kmeans import Clustering, validate_stopping_criteria, fit_kmeans
from densefit.operators.large_kmeans import StoredClustering
from densefit.operators.ordering import preview
from densefit.operators.restarts import (
    best_run,
    compare_starts,
    fit_kmeans_restarts,
    kmeans_cost_by_k,
)
from densefit.operators.seeding import first_k_centers
from densefit.sources.model_files import save_centers, save_model_table
from densefit.sources.packed import (
    PackedFolder,
    iter_file_center_batches,
    read_leading_points,
    read_binary_centers,
)
from densefit.sources.quarantine import ValidatedTable, write_with_quarantine
from densefit.sources.text import read_text_points, write_assignments
from densefit.sources.workspace import materialize, write_table

log = logging.getLogger(__name__)


def packed_kmeans(
    spark: SparkSession,
    points_path: str,
    centers_path: str,
    output_path: str,
    dim: int,
    k: int,
    tol: float = 1e-4,
    max_iter: int = 20,
    big_endian: bool | DataFrame = True,
    centers_big_endian: bool | DataFrame | None = None,
    n: int | None = None,
    strict: bool = False,
    progress_path: str | None = None,
    assignments: bool = True,
) -> Clustering | StoredClustering:
    """Cluster packed points (all or the first ``n``), initialized from the first ``k`` records of a packed center file.

    Writes the final ``centers`` and, unless disabled, tab-separated ``assignments`` in row order. Unreadable files
    and non-finite records are listed in ``rejected_files`` and ``skipped_records``, and fail the job if
    ``strict``. The centers use the points' byte order unless ``centers_big_endian`` overrides it. With
    ``progress_path``, every iteration is checkpointed and an interrupted job resumes from there on restart.
    """
    validate_stopping_criteria(tol, max_iter)
    center_byte_order = big_endian if centers_big_endian is None else centers_big_endian
    initial_centers = collect_if_small(
        read_binary_centers(spark, centers_path, k, dim, center_byte_order)
    )
    packed = PackedFolder(spark, points_path, dim, big_endian)
    with screened_blocks(packed, output_path, strict, n, overwrite=True) as blocks:
        clustering = fit_kmeans(
            packed.finite_points(n),
            initial_centers,
            tol,
            max_iter,
            progress_path,
            cached=blocks,
        )
    if assignments:
        is_presorted = isinstance(clustering, Clustering)
        write_assignments(
            clustering.assignments,
            f"{output_path}/assignments",
            presorted=is_presorted,
            overwrite=True,
        )
    save_model_table(clustering.centers, f"{output_path}/centers", overwrite=True)
    return clustering


def packed_best_start(
    spark: SparkSession,
    points_path: str,
    centers_path: str,
    output_path: str,
    dim: int,
    k: int,
    tol: float = 1e-4,
    max_iter: int = 1000,
    big_endian: bool | DataFrame = True,
    centers_big_endian: bool | DataFrame | None = None,
    strict: bool = False,
    assignments_path: str | None = None,
) -> DataFrame:
    """Cluster packed points once per center file that starts with ``k`` finite records, and select the best run.

    Writes all ``runs``, the best run's ``centers``, and the reject tables ``rejected_files``, ``skipped_records`` and
    ``unusable_center_files`` to a new output directory, and returns ``runs``. The best run's assignments are written
    only if ``assignments_path`` is set.
    """
    validate_stopping_criteria(tol, max_iter)
    packed_centers = PackedFolder(
        spark,
        centers_path,
        dim,
        big_endian if centers_big_endian is None else centers_big_endian,
    )
    initial_centers = materialize(
        valid_points(read_leading_points(packed_centers, k), dim), "leading-centers"
    )
    valid_files = initial_centers.groupBy("file_name").count().filter(col("count") == k)
    reason = coalesce(
        nullif("status", lit(OK)),
        when(col("records") < k, "too_few").otherwise("not_finite"),
    )
    invalid_files = packed_centers.files.join(
        valid_files, "file_name", "left_anti"
    ).select("file_name", "size", reason.alias("status"))
    write_rejects(invalid_files, f"{output_path}/unusable_center_files", strict)

    points = validate_packed(
        PackedFolder(spark, points_path, dim, big_endian), output_path, strict
    )
    runs = compare_starts(
        points, iter_file_center_batches(initial_centers, k, dim), dim, tol, max_iter
    )
    runs = write_table(
        runs.withColumnRenamed("start", "file_name"), f"{output_path}/runs"
    )
    save_model_table(
        runs.filter("is_best").drop("is_best", "assigned_by"), f"{output_path}/centers"
    )
    if assignments_path:
        assignment_centers = runs.filter("is_best").select(
            "cluster_no", col("assigned_by").alias("center")
        )
        write_assignments(
            assign_clusters(points, assignment_centers),
            assignments_path,
            presorted=True,
        )
    return runs


def random_start_kmeans(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dim: int = 4,
    k: int = 1,
    runs: int = 100,
    max_iter: int = 100,
    seed: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Cluster the first ``dim`` fields of comma-separated lines with random restarts, and select the best run.

    Logs the first ten records, writes the parsed ``lines`` with invalid ones quarantined, and writes and returns the
    best run's ``centers`` with its costs.
    """
    lines = _read_measurements(
        spark, input_path, output_path, dim, strict, overwrite=True
    )
    best = best_run(fit_kmeans_restarts(lines.clean, dim, k, runs, max_iter, seed=seed))
    metrics = (
        best.model.sizes.sum(),
        lines.quarantined.count(),
        best.sum_distance,
        best.sum_squared_distance,
    )
    centers = create_local_df(
        spark,
        [
            (cluster_id, center, *metrics)
            for cluster_id, center in enumerate(center_lists(best.model.centers))
        ],
        f"{CENTERS_SCHEMA}, n long, bad_lines long, sum_distance double, sum_squared_distance double",
    )
    save_model_table(centers, f"{output_path}/centers", overwrite=True)
    return centers


def choose_k(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dim: int = 4,
    min_k: int = 1,
    max_k: int = 7,
    runs: int = 100,
    max_iter: int = 100,
    seed: int = 0,
    min_gain: float = 0.2,
    strict: bool = False,
) -> DataFrame:
    """Cluster comma-separated lines for a range of k, and select k with the elbow method.

    Selects the smallest k where one more cluster reduces the squared cost by a fraction of at most ``min_gain``,
    falling back to ``max_k``. Writes the parsed ``lines``, the selected ``centers``, and ``costs`` (the best centers
    and their costs for every k) to a new output directory, and returns ``costs``.
    """
    lines = _read_measurements(spark, input_path, output_path, dim, strict)
    best_by_k = kmeans_cost_by_k(
        lines.clean, dim, range(min_k, max_k + 1), runs, max_iter, seed=seed
    )
    costs = {k: run.sum_squared_distance for k, run in best_by_k.items()}
    chosen_k = next(
        (
            k
            for k, next_k in pairwise(costs)
            if costs[next_k] >= (1 - min_gain) * costs[k]
        ),
        max_k,
    )
    save_centers(spark, best_by_k[chosen_k].model.centers, f"{output_path}/centers")

    counts = best_by_k[chosen_k].model.sizes.sum(), lines.quarantined.count()
    rows = [
        (k, *center, *counts, run.sum_distance, costs[k], chosen_k)
        for k, run in best_by_k.items()
        for center in enumerate(center_lists(run.model.centers))
    ]
    schema = f"k int, {CENTERS_SCHEMA}, n long, bad_lines long, sum_distance double, cost double, chosen_k int"
    return write_table(
        create_local_df(spark, rows, schema).coalesce(1), f"{output_path}/costs"
    )


def resumable_kmeans(
    points: DataFrame,
    centers: Centers,
    output_path: str,
    tol: float = 1e-4,
    max_iter: int = 20,
    id_col: str = "id",
    pause_after: int | None = None,
) -> Clustering | StoredClustering:
    """Run k-means, checkpointing every iteration to ``progress`` and resuming from any existing checkpoint.

    ``centers`` and ``assignments`` are written only when the fit finishes, not when it is paused.
    """
    clustering = fit_kmeans(
        points, centers, tol, max_iter, f"{output_path}/progress", pause_after
    )
    if clustering.model.is_finished(max_iter):
        write_table(
            clustering.assignments.select(id_col, "cluster_no"),
            f"{output_path}/assignments",
            overwrite=True,
        )
        save_model_table(clustering.centers, f"{output_path}/centers", overwrite=True)
    return clustering


def init_centers_per_set(
    points: DataFrame,
    output_path: str,
    dim: int,
    k: int,
    group_col: str,
    id_col: str = "id",
) -> DataFrame:
    """Write and return each set's first ``k`` valid points as ``centers``. Sets with fewer go to ``short_sets``."""
    centers = first_k_centers(valid_points(points, dim), k, id_col, [group_col])
    centers = materialize(
        centers.withColumn("n_points", count("*").over(Window.partitionBy(group_col))),
        "first-points",
    )

    sizes = centers.filter(col("cluster_no") == 0).select(group_col, "n_points")
    all_sizes = (
        points.select(group_col)
        .distinct()
        .join(sizes, group_col, "left")
        .fillna(0, "n_points")
    )
    write_table(all_sizes.filter(col("n_points") < k), f"{output_path}/short_sets")
    return write_table(
        centers.filter(col("n_points") == k).drop("n_points"), f"{output_path}/centers"
    )


def _read_measurements(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dim: int,
    strict: bool,
    overwrite: bool = False,
) -> ValidatedTable:
    """Parse the lines in one pass and log the first ten. IDs increase within each file split but are not consecutive."""
    parsed = read_text_points(spark, input_path, dim, strict=False).withColumn(
        "id", monotonically_increasing_id()
    )
    lines = write_with_quarantine(parsed, f"{output_path}/lines", strict, overwrite)
    records = lines.rows.select(struct("file_name", "id").alias("place"), "fields")
    for index, record in enumerate(preview(records, order_by="place").collect()):
        log.info("record %d: %s", index, record.fields)
    return lines
