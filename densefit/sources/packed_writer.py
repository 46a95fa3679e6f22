"""Writing packed point sets as folders of part files that hold whole records and sort by name into id order.

:mod:`densefit.sources.packed_commit` sees to it that a failed or retried task leaves no trace.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from densefit.sources.files import qualify_path
from densefit.sources.packed_commit import PackedWriter


def write_binary_points(
    points: DataFrame,
    path: str,
    dim: int,
    big_endian: bool,
    id_col: str = "id",
    presorted: bool = False,
    overwrite: bool = False,
) -> None:
    """Write ``features`` bit for bit as records of ``dim`` doubles, in id order. Ids are not stored.

    ``presorted`` skips the sort when rows are already ordered by id within and across partitions.
    ``overwrite`` replaces the part files of a previous write, moving them to the ``_superseded`` subfolder. A folder
    containing any other data file is rejected.
    """
    write_binary_copies(points, {path: big_endian}, dim, id_col, presorted, overwrite)


def write_binary_copies(
    points: DataFrame,
    byte_orders: Mapping[str, bool],
    dim: int,
    id_col: str = "id",
    presorted: bool = False,
    overwrite: bool = False,
) -> None:
    """Like :func:`write_binary_points`, but write to several paths in one pass. Map a path to True for big-endian."""
    folders = {
        qualify_path(points.sparkSession, path): big_endian
        for path, big_endian in byte_orders.items()
    }
    PackedWriter(folders, dim, overwrite).save(
        (points if presorted else points.orderBy(id_col)).select("features")
    )
