"""Jobs that convert point sets between tables, packed files and text."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, inline, isnotnull, isnull, lit

from densefit.functions.vectors import vector_status
from densefit.operators.blocks import Blocks, cached_as_blocks
from densefit.operators.labels import attach_assignments
from densefit.sources.packed import PackedSet
from densefit.sources.quarantine import (
    ValidatedTable,
    fail_on_invalid_rows,
    write_with_quarantine,
)
from densefit.sources.text import write_assignments, write_text_points
from densefit.sources.workspace import materialize, write_table


def ingest_packed(
    packed: PackedSet, output_path: str, strict: bool = False
) -> ValidatedTable:
    """Decode packed files into ``records``, quarantine non-finite records, and write ``rejected_files``."""
    write_rejects(packed.rejected_files, f"{output_path}/rejected_files", strict)
    return write_with_quarantine(
        _with_status(packed.points(), packed.dim), f"{output_path}/records", strict
    )


def validate_packed(
    packed: PackedSet,
    output_path: str,
    strict: bool = False,
    n: int | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Return the finite records in row order, and write rejects to ``rejected_files`` and ``skipped_records``."""
    write_rejects(
        packed.rejected_files, f"{output_path}/rejected_files", strict, overwrite
    )
    write_rejects(
        _with_status(packed.damaged_points(n), packed.dim),
        f"{output_path}/skipped_records",
        strict,
        overwrite,
    )
    return packed.finite_points(n)


@contextmanager
def screened_blocks(
    packed: PackedSet,
    output_path: str,
    strict: bool = False,
    n: int | None = None,
    overwrite: bool = False,
) -> Iterator[Blocks]:
    """Validate like :func:`validate_packed` and yield the finite records as cached blocks, using a single scan."""
    write_rejects(
        packed.rejected_files, f"{output_path}/rejected_files", strict, overwrite
    )
    blocks_df = packed.blocks(n)
    with cached_as_blocks(blocks_df, packed.dim) as blocks:
        invalid_records = _with_status(blocks_df.select(inline("damaged")), packed.dim)
        write_rejects(
            invalid_records, f"{output_path}/skipped_records", strict, overwrite
        )
        yield blocks


def write_rejects(
    rejects: DataFrame, path: str, strict: bool, overwrite: bool = False
) -> None:
    """Write the rejected rows, then fail the job if there are any and ``strict`` is set."""
    saved_rejects = write_table(rejects, path, overwrite)
    if strict:
        fail_on_invalid_rows(saved_rejects)


def convert_packed_to_text(
    packed: PackedSet, output_path: str, strict: bool = False
) -> DataFrame:
    """Write the finite records, in order, to ``points.txt`` with four decimal places, and return them."""
    points = validate_packed(packed, output_path, strict, overwrite=True)
    write_text_points(
        points, f"{output_path}/points.txt", presorted=True, overwrite=True
    )
    return points


def export_assignments(
    points: DataFrame, labels: DataFrame, output_path: str, id_col: str = "id"
) -> DataFrame:
    """Write each point that has a stored label to ``assignments`` as tab-separated text in ID order.

    Writes and returns ``coverage``, which counts the exported lines, unlabeled points and unmatched labels.
    """
    points = points.select(id_col, "features", lit(True).alias("is_point"))
    joined = materialize(
        attach_assignments(points, labels, id_col, "full"), "paired-labels"
    )
    labeled_points = joined.dropna(subset=["is_point", "cluster_no"])
    write_assignments(
        labeled_points, f"{output_path}/assignments", id_col, overwrite=True
    )
    coverage = joined.agg(
        count_if(isnotnull("is_point") & isnotnull("cluster_no")).alias("lines"),
        count_if(isnull("cluster_no")).alias("points_without_label"),
        count_if(isnull("is_point")).alias("labels_without_point"),
    )
    return write_table(coverage, f"{output_path}/coverage", overwrite=True)


def _with_status(records: DataFrame, dim: int) -> DataFrame:
    return records.withColumn("status", vector_status("features", dim))
