"""Write packed files using Spark's commit protocol.

Each task attempt writes its own hidden staging file. Spark commits one attempt per task, and only after all tasks have
succeeded, so a retry can't duplicate rows. If the job fails, its staging files are removed and existing output is left
unchanged. While staging files are being renamed to part files, a marker file makes readers reject the folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSourceArrowWriter, WriterCommitMessage

from densefit.errors import InvalidInputError
from densefit.functions.matrices import to_matrix
from densefit.sources.files import (
    list_data_files,
    locate,
    read_file_if_exists,
    write_file_atomically,
)
from densefit.sources.outputs import new_superseded_path
from densefit.sources.packed_records import double_dtype

PART_NAME = "part-{:09d}.bin"
PART_PATTERN = re.compile(r"part-\d{9}\.bin")

# The marker file, and its content while a writer is replacing the folder's part files.
STATE_FILE = "_STATE"
BEING_REPLACED = b"being replaced\n"

# Object stores implement rename as a server-side copy and can run many of them concurrently.
CONCURRENT_RENAMES = 64


def require_committed(folder: str) -> None:
    """Raise if a qualified folder has an unfinished commit, as its part files may come from two different writes."""
    if read_file_if_exists(*locate(f"{folder}/{STATE_FILE}")) == BEING_REPLACED:
        raise InvalidInputError(f"a write to {folder} has not finished")


@dataclass
class StagedPart(WriterCommitMessage):
    """Commit message identifying a task's staging file. ``name`` is ``None`` if the task had no rows."""

    task: int
    name: str | None = None


class PackedWriter(DataSourceArrowWriter):
    """Writes ``features`` as packed files. ``folders`` maps each qualified folder to whether it is big-endian."""

    def __init__(self, folders: Mapping[str, bool], dim: int, overwrite: bool):
        self._folders = dict(folders)
        self._dim = dim
        self._prefix = f"_draft-{uuid.uuid4().hex[:16]}"
        for folder in folders:
            filesystem, fs_path = locate(folder)
            for file in list_data_files(filesystem, fs_path):
                if not (overwrite and PART_PATTERN.fullmatch(file.base_name)):
                    raise FileExistsError(f"{folder} already holds {file.base_name}")
            filesystem.create_dir(fs_path)

    def save(self, df: DataFrame) -> None:
        """Write ``df`` and then commit or abort, as Spark does for the ``packed_points`` format."""

        def stage_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (part := self.write(batches)).name:
                yield pa.record_batch({"task": [part.task], "name": [part.name]})

        try:
            staged_parts = df.mapInArrow(
                stage_partition, "task long, name string"
            ).collect()
        except BaseException:
            self.abort([])
            raise
        self.commit([StagedPart(*part) for part in staged_parts])

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedPart:
        partition_id = TaskContext.get().partitionId()
        first_batch = next(iterator, None)
        if first_batch is None:
            return StagedPart(partition_id)
        name = self._prefix + uuid.uuid4().hex[:16]
        with ExitStack() as stack:
            outputs = []
            for folder, big_endian in self._folders.items():
                filesystem, fs_path = locate(folder)
                stream = stack.enter_context(
                    filesystem.open_output_stream(f"{fs_path}/{name}", compression=None)
                )
                outputs.append((stream, double_dtype(big_endian)))
            for batch in chain([first_batch], iterator):
                matrix = to_matrix(batch["features"], self._dim)
                for stream, dtype in outputs:
                    stream.write(matrix.astype(dtype).tobytes())
        return StagedPart(partition_id, name)

    def commit(self, messages: list[StagedPart | None]) -> None:
        """Rename staging files to part files in task order. Existing part files are backed up in a hidden subfolder."""
        staged_names = [
            part.name
            for part in sorted(messages, key=lambda part: part.task)
            if part.name
        ]
        for filesystem, fs_path in map(locate, self._folders):
            staged_by_target = {
                f"{fs_path}/{PART_NAME.format(i)}": f"{fs_path}/{name}"
                for i, name in enumerate(staged_names)
            }
            old_parts = [
                file.base_name
                for file in list_data_files(filesystem, fs_path)
                if PART_PATTERN.fullmatch(file.base_name)
            ]
            backup = f"{fs_path}/{new_superseded_path()}"
            if old_parts:
                filesystem.create_dir(backup)
            write_file_atomically(filesystem, fs_path, STATE_FILE, BEING_REPLACED)
            with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
                list(
                    pool.map(
                        filesystem.move,
                        *(
                            [f"{folder}/{name}" for name in old_parts]
                            for folder in (fs_path, backup)
                        ),
                    )
                )
                list(
                    pool.map(
                        filesystem.move, staged_by_target.values(), staged_by_target
                    )
                )
            write_file_atomically(filesystem, fs_path, STATE_FILE, b"")
        self._remove_own_drafts()

    def abort(self, messages: list[StagedPart | None]) -> None:
        self._remove_own_drafts()

    def _remove_own_drafts(self) -> None:
        """Delete this write's staging files by their random prefix, since failed attempts send no commit message."""
        for filesystem, fs_path in map(locate, self._folders):
            for file in filesystem.get_file_info(fs.FileSelector(fs_path)):
                if file.base_name.startswith(self._prefix):
                    with suppress(FileNotFoundError):
                        filesystem.delete_file(file.path)
