"""Shared helpers for corpus operators: deriving columns from text, building row keys and processing groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from densefit.llm.texts import counts_to_bounds, equal_run_bounds, chunk_ranges
from densefit.settings import preferring
from densefit.sources.workspace import materialize

# Approximate chunk sizes for text processing. Small chunks keep intermediate arrays in the CPU cache;
# large chunks are faster when work is done once per distinct word.
SMALL_CHUNK_BYTES = 1 << 19
LARGE_CHUNK_BYTES = 1 << 22

# Composite row key. Two rows share a key only if both doc_id and text are equal.
ROW_KEY = ["row_id", "row_hash"]
NULL_ID_SENTINEL = (1 << 63) - 1

# Salting spreads the duplicates of a text over up to this many tasks when joining search results back.
NUM_SALTS = 1 << 20

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_bytes() -> Column:
    """Return ``text`` as binary, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def select_keyed_text(documents: DataFrame) -> DataFrame:
    """Select ``ROW_KEY``, ``doc_id`` and binary ``text``. ``row_id`` is the doc_id, or ``NULL_ID_SENTINEL`` if null."""
    return documents.select(
        *row_key(), col("doc_id").cast("long"), text_bytes().alias("text")
    )


def row_key() -> list[Column]:
    """Return the column expressions for a document's ``ROW_KEY``."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(NULL_ID_SENTINEL)).alias("row_id"),
        xxhash64(doc_id, text_bytes()).alias("row_hash"),
    ]


def stored(df: DataFrame, step_name: str) -> DataFrame:
    """Materialize a step's result to shared storage and let Spark clean up its shuffle files."""
    with preferring(df.sparkSession, _STEP_SETTINGS):
        return materialize(df, step_name)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def annotate(
    documents: DataFrame,
    ddl: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_size: int = SMALL_CHUNK_BYTES,
    source: Column | None = None,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``compute`` to chunks of ``text``, or of ``source`` if given.

    Values are never split across chunks. Only the input column is sent to Python, and there is no shuffle.
    """
    schema = arrow_schema(ddl)

    def compute_annotations(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start, end in _chunk_rows(column, chunk_size):
                yield pa.record_batch(
                    list(compute(column[start:end])), schema=schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it in every filter on its result.
    annotate_udf = arrow_udf(
        compute_annotations, StructType.fromDDL(ddl)
    ).asNondeterministic()
    struct_col = schema.names[0]
    annotated = documents.withColumn(
        struct_col, annotate_udf(sanitized_text() if source is None else source)
    )
    return annotated.withColumns({name: col(struct_col)[name] for name in schema.names})


def annotate_sequentially(
    rows: DataFrame,
    output_col: str,
    array_type: str,
    search_fns: Iterable[Callable[[pa.Array], Sequence]],
) -> DataFrame:
    """Add an array column with the distinct results of all ``search_fns``, running one search per query plan.

    ``rows`` must have a ``row`` struct and its ``text``. Each search scans the texts once and materializes its matches.
    These are joined back on the text digest, salted with a hash of the row to avoid skew from heavily duplicated texts.
    """
    empty_array = array().cast(array_type)
    join_key = {
        "digest": sha2(sanitized_text(), 256),
        "salt": pmod(xxhash64(to_json("row")), lit(NUM_SALTS)),
    }
    rows = rows.withColumns(join_key)
    results = (
        annotate(rows, f"{output_col} {array_type}", search_fn)
        for search_fn in search_fns
    )
    matches = [
        stored(
            df.select(*join_key, explode(output_col).alias("find")),
            f"turn-{output_col}",
        )
        for df in results
    ]
    if not matches:
        return rows.withColumn(output_col, empty_array)
    matches_by_key = (
        reduce(DataFrame.union, matches)
        .groupBy(*join_key)
        .agg(collect_set("find").alias(output_col))
    )
    return rows.join(matches_by_key, list(join_key), "left").withColumn(
        output_col, coalesce(output_col, empty_array)
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = SMALL_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes of ``text``."""
    for batch in batches:
        for start, end in _chunk_rows(batch["text"], size):
            yield batch[start:end]


def map_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]],
    ddl: str,
    in_turn_by: Column | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compute`` to batches of complete groups. It takes the rows and group bounds, and yields result columns.

    Intended for millions of small groups, where per-group call overhead would dominate. The caller must limit group
    size. If there are too few groups for hash partitioning to balance, pass ``in_turn_by``, an integer derived from the
    key, to assign groups to partitions round-robin. Within a group, rows are sorted by the columns in ``order``.
    """
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            for columns in compute(batch, equal_run_bounds(batch[key].to_numpy())):
                yield pa.record_batch(list(columns), schema=schema)

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to process.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if in_turn_by is None:
        partitioned = rows.repartition(num_partitions, key)
    else:
        partitioned = rows.repartitionById(num_partitions, in_turn_by.cast("int"))
    return partitioned.sortWithinPartitions(key, *order).mapInArrow(
        process_partition, ddl
    )


def _chunk_rows(column: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return chunk_ranges(counts_to_bounds(lengths.to_numpy()), size)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        pending_end = (
            int(np.searchsorted(keys, pending[0][key][0].as_py(), "right"))
            if pending
            else 0
        )
        if pending_end == len(keys):
            pending.append(batch)
            continue
        if pending:
            yield pa.concat_batches([*pending, batch[:pending_end]])
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if pending_end < last_group_start:
            yield batch[pending_end:last_group_start]
        pending = [batch[last_group_start:]]
    if pending:
        yield pa.concat_batches(pending)
