"""Direct file access for listings, byte-range reads and raw files that Spark has no source or sink for.

Uses ``pyarrow.fs``, which works the same way on the driver and on executors.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from densefit.frames import create_local_df
from densefit.sources.outputs import SUPERSEDED
from densefit.sources.workspace import materialize

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Metadata and temporary files that Spark and this library write alongside the data.
METADATA_FILE_PATTERN = re.compile(
    rf"_SUCCESS|_STATE|{SUPERSEDED}|_temporary|_spark_metadata|_draft-[0-9a-f]{{32}}|\..+\.crc"
)

FILES_PER_TASK = 4096
FILES_SCHEMA = "file_name string, size long"


@dataclass(frozen=True)
class FileListing:
    """A listing of the ``count`` files under a qualified ``folder``, with their relative ``file_name`` and ``size``.

    ``few`` holds the same rows as an Arrow table if they were listed on the driver (at most ``FILES_PER_TASK`` files).
    """

    folder: str
    files: DataFrame
    count: int
    has_hidden: bool
    is_nested: bool = False
    few: pa.Table | None = None

    def starting_with(self, prefix: bytes) -> DataFrame | None:
        """Return the ``file_name`` of each file whose content starts with ``prefix``, or ``None`` if none match."""
        filter_batches = partial(_filter_by_prefix, folder=self.folder, prefix=prefix)
        if self.few is not None and not any(
            map(len, filter_batches(self.few.to_batches()))
        ):
            return None
        names_df = self.files.select("file_name")
        if self.count > FILES_PER_TASK:
            names_df = names_df.repartition(self.count // FILES_PER_TASK + 1)
        matched_df = names_df.mapInArrow(filter_batches, names_df.schema)
        return matched_df if matched_df.take(1) else None


def is_hidden() -> Column:
    """Return whether Spark's readers skip a ``file_name`` because a path component starts with ``_`` or ``.``."""
    return col("file_name").rlike(r"(^|/)(\.|_[^=/]*(/|$))")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a bare path with Spark's default file system, so that every node resolves it to the same file."""
    path = os.fspath(path)
    if re.match(r"[A-Za-z][\w+.-]*:/", path):
        return path.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(
            f"{path!r} must be absolute or a URI when the default file system is {default_fs}"
        )
    return (default_fs.rstrip("/") + path).rstrip("/")


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to its Arrow file system and the path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def list_data_files(filesystem: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    """List a folder's files non-recursively, skipping names that start with ``_`` or ``.`` as Spark does."""
    entries = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [
        entry
        for entry in entries
        if entry.is_file and not entry.base_name.startswith(("_", "."))
    ]


def is_arrow_accessible(spark: SparkSession, path: str) -> bool:
    """Return whether Arrow can access a path's file system. Some file systems are only accessible to Spark."""
    try:
        filesystem, fs_path = locate(qualify_path(spark, path))
        filesystem.get_file_info(fs_path)
    except (OSError, ValueError):
        return False
    return True


def list_files(spark: SparkSession, path: str) -> FileListing:
    """List a folder recursively, or a single file. Unlike Spark's listing, this includes empty and hidden files.

    Tasks list one directory level at a time, and the result is materialized on shared storage. Only a single file, or
    a flat folder known to hold at most ``FILES_PER_TASK`` files, is listed on the driver.
    """
    uri = qualify_path(spark, path)
    filesystem, fs_path = locate(uri)
    if filesystem.get_file_info(
        fs_path
    ).type != fs.FileType.Directory or _is_small_and_flat(filesystem, fs_path):
        return _build_local_listing(spark, *list_top_level(uri))
    return _list_files_distributed(spark, uri)


def list_top_level(uri: str) -> tuple[str, pa.Table]:
    """Return the folder at a qualified URI and its direct children or, for a file, its parent folder and its entry."""
    filesystem, fs_path = locate(uri)
    root = filesystem.get_file_info(fs_path)
    if root.type == fs.FileType.NotFound:
        raise FileNotFoundError(uri)
    return (
        (uri.rpartition("/")[0], _build_entry_table([root]))
        if root.is_file
        else (uri, _list_folder_entries(filesystem, fs_path))
    )


def write_file_atomically(
    filesystem: fs.FileSystem, folder: str, name: str, content: bytes
) -> None:
    """Write to a hidden staging file and rename it, so that readers never see a partial write."""
    staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(staging_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(staging_path, f"{folder}/{name}")


def read_file_if_exists(filesystem: fs.FileSystem, path: str) -> bytes | None:
    """Return the content of a small file, or ``None`` if it doesn't exist."""
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


def _list_files_distributed(spark: SparkSession, uri: str) -> FileListing:
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, fs_path = locate(uri)
        for batch in batches:
            for prefix in batch["file_name"].to_pylist():
                yield from _list_folder_entries(filesystem, fs_path, prefix).to_batches(
                    FILES_PER_TASK
                )

    is_folder = col("file_name").endswith("/")
    conditions = {
        "folders": is_folder,
        "files": ~is_folder,
        "hidden": ~is_folder & is_hidden(),
    }
    folders_df = create_local_df(spark, [("",)], "file_name string")
    level_dfs = []
    totals = Counter()
    while True:
        observation = Observation()
        entries_df = folders_df.mapInArrow(list_folders, FILES_SCHEMA)
        entries_df = entries_df.observe(
            observation,
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        level_dfs.append(materialize(entries_df, "listing"))
        totals.update(observation.get)
        if not observation.get["folders"]:
            files_df = reduce(DataFrame.union, level_dfs).filter(~is_folder)
            return FileListing(
                uri, files_df, totals["files"], totals["hidden"] > 0, len(level_dfs) > 1
            )
        folders_df = (
            level_dfs[-1]
            .filter(is_folder)
            .repartition(spark.sparkContext.defaultParallelism)
        )


def _build_local_listing(
    spark: SparkSession, folder: str, entries: pa.Table
) -> FileListing:
    has_hidden = any(
        name.startswith(("_", ".")) for name in entries["file_name"].to_pylist()
    )
    return FileListing(
        folder, spark.createDataFrame(entries), len(entries), has_hidden, few=entries
    )


def _is_small_and_flat(filesystem: fs.FileSystem, folder: str) -> bool:
    """Return whether a folder has at most ``FILES_PER_TASK`` entries, all of them files.

    Always false for non-local file systems, whose listings can't be stopped early.
    """
    if not isinstance(filesystem, fs.LocalFileSystem):
        return False
    with os.scandir(folder) as scan:
        entries = list(islice(scan, FILES_PER_TASK + 1))
    return len(entries) <= FILES_PER_TASK and all(entry.is_file() for entry in entries)


def _list_folder_entries(
    filesystem: fs.FileSystem, root: str, prefix: str = ""
) -> pa.Table:
    entries = filesystem.get_file_info(fs.FileSelector(f"{root}/{prefix}"))
    return _build_entry_table(
        [
            entry
            for entry in entries
            if not METADATA_FILE_PATTERN.fullmatch(entry.base_name)
        ],
        prefix,
    )


def _build_entry_table(entries: list[fs.FileInfo], prefix: str = "") -> pa.Table:
    """Build a table of ``file_name`` and ``size``. Subfolder names get a trailing slash."""
    names = [
        prefix + entry.base_name + ("" if entry.is_file else "/") for entry in entries
    ]
    sizes = [entry.size for entry in entries]
    return pa.table(
        {"file_name": pa.array(names, pa.string()), "size": pa.array(sizes, pa.int64())}
    )


def _filter_by_prefix(
    batches: Iterable[pa.RecordBatch], folder: str, prefix: bytes
) -> Iterator[pa.RecordBatch]:
    filesystem, fs_path = locate(folder)

    def has_prefix(name: str) -> bool:
        with filesystem.open_input_file(f"{fs_path}/{name}") as file:
            return file.read(len(prefix)) == prefix

    for batch in batches:
        yield batch.filter(
            pa.array(map(has_prefix, batch["file_name"].to_pylist()), pa.bool_())
        )
