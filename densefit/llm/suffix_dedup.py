"""Remove all long duplicate byte substrings by comparing adjacent suffixes in sorted order."""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from densefit.llm.bwt import build_index
from densefit.llm.passages import RepeatRule, remove_repeats
from densefit.llm.texts import Texts
from densefit.sources.workspace import get_shared_root


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the
    ``kept`` bytes, which may start or end mid-character. All occurrences are removed, including overlapping ones
    within a text, and matches never span texts. The corpus is partitioned into blocks that co-locate all occurrences
    of a substring, and tasks sort each block's suffixes by building its Burrows-Wheeler transform column by column.

    Null or empty texts have no bytes, and texts shorter than ``min_bytes`` are unchanged. ``doc_id`` does not affect
    matching and may be null or non-unique; a duplicate row counts as another occurrence. Each text is loaded in full
    by a single task, regardless of length.
    """
    folder = _mounted_shared_folder(documents.sparkSession)

    def find_duplicates(
        passages: pa.RecordBatch, _: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        if folder:
            os.makedirs(folder, exist_ok=True)
        return _repeated_ranges(Texts.of(passages["text"]), min_bytes, folder)

    rule = RepeatRule(min_bytes, of_words=False, keep_first=False)
    return remove_repeats(documents, rule, find_duplicates).withColumnRenamed(
        "n_units", "n_bytes"
    )


def _repeated_ranges(
    passages: Texts, min_bytes: int, folder: str | None
) -> tuple[np.ndarray, ...]:
    """Return the indices and byte ranges of passages that contain duplicate windows.

    A single range from the first duplicate to the last is enough because all windows in a passage overlap.
    """
    index = build_index(passages, min_bytes, folder)
    equals_previous = index.common >= min_bytes
    is_duplicate = equals_previous | np.append(equals_previous[1:], False)
    successors = index.successors()
    suffix_ranks = index.whole
    window_counts = np.diff(passages.bounds) - min_bytes + 1
    starts = np.full(len(window_counts), -1)
    ends = np.zeros(len(window_counts), np.int64)
    for offset in range(window_counts.max()):
        has_match = is_duplicate[suffix_ranks] & (offset < window_counts)
        starts[has_match & (starts < 0)] = offset
        ends[has_match] = offset + min_bytes
        suffix_ranks = successors[suffix_ranks]
    passage_indices = np.flatnonzero(ends)
    return passage_indices, starts[passage_indices], ends[passage_indices]


def _mounted_shared_folder(spark: SparkSession) -> str | None:
    """Return the shared root if it is a mounted path, else ``None``. Object stores are too slow for per-column files."""
    location = urlparse(get_shared_root(spark))
    return unquote(location.path) if location.scheme in ("", "file") else None
