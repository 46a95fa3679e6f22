"""Resolve large groups of near-duplicates with one comparison per member instead of an all-pairs comparison.

Templated pages produce buckets that no path can split. Oversized buckets that share sets form a group (``crowd``),
whose *template* consists of the shingles found in a majority of sampled members. Jaccard distance is a metric, so all
sets within half the maximum distance of the template match each other. These form the group's *core*, within which
pairwise comparisons can be skipped.

When only connected components are needed, the core widens to all sets that match one representative member. In both
cases the template affects only performance, since every pair that isn't within a single core is still compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from densefit.llm.chosen_path import num_parts_for_load
from densefit.llm.documents import ROW_KEY, map_groups, stored
from densefit.llm.shingles import shingle_sets
from densefit.operators.partitioning import join_group_values, top_n_per_group

# Number of members sampled from each group to build its template.
TEMPLATE_SAMPLE_SIZE = 15
# Prevents floating-point error from including a set that lies just outside a core.
_MARGIN = 1e-12


def crowd_cores(
    heavy_buckets: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    cliques: bool,
) -> DataFrame:
    """Return the sets that belong to a ``core``, assigning each set to at most one.

    ``heavy_buckets`` has one row per set and oversized bucket, with ``path`` and ``load``. Each core is connected, and
    is a clique if ``cliques`` is true. Groups are processed in shards of bounded load. The sampled texts are replicated
    to every shard of a group, so all of them compute the same template.
    """
    members = stored(_assign_bucket_groups(heavy_buckets), "crowd-members")
    num_shards = num_parts_for_load(F.sum("load"), count("*")).alias("shards")
    members = join_group_values(
        members,
        members.groupBy("crowd").agg(count("*").alias("n"), num_shards),
        ["crowd"],
    )
    samples = top_n_per_group(
        members, ["crowd"], ["row_hash", "row_id"], TEMPLATE_SAMPLE_SIZE, "vote"
    )
    samples = samples.select(
        *ROW_KEY, "crowd", "vote", explode(sequence(lit(0), col("shards") - 1))
    )
    candidates = members.select(
        *ROW_KEY,
        "crowd",
        lit(0).alias("vote"),
        pmod("row_hash", "shards").alias("shard"),
    )
    sharded = candidates.union(samples).withColumn("shard", xxhash64("crowd", "shard"))

    def find_core_members(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[list]:
        for start, end in pairwise(bounds.tolist()):
            shard = batch[start:end].sort_by("vote")
            num_candidates = np.count_nonzero(shard["vote"].to_numpy() == 0)
            sets = shingle_sets(shard["text"], shingle_words)
            core_mask = in_core(
                sets[:num_candidates], sets[num_candidates:], threshold, cliques
            )
            yield shard[:num_candidates].select([*ROW_KEY, "crowd"]).filter(
                core_mask
            ).columns

    # Deduplicate the matches from repeated input rows. distinct() reuses the join's partitioning.
    with_texts = sharded.hint("merge").join(texts.drop("doc_id"), ROW_KEY).distinct()
    return map_groups(
        with_texts, "shard", find_core_members, "row_id long, row_hash long, core long"
    )


def in_core(
    sets: Sequence[np.ndarray],
    samples: Sequence[np.ndarray],
    threshold: float,
    cliques: bool,
) -> np.ndarray:
    """Return a boolean mask of the sets that belong to the core.

    With ``cliques``, sets are compared to the samples' template; otherwise, to the sample most similar to it.
    """
    shingles, counts = np.unique(np.concatenate(samples), return_counts=True)
    template = shingles[2 * counts > len(samples)]
    if cliques:
        return _jaccard_similarities(sets, template) >= (1 + threshold) / 2 + _MARGIN
    return (
        _jaccard_similarities(
            sets, samples[_jaccard_similarities(samples, template).argmax()]
        )
        >= threshold
    )


def core_links(sets: DataFrame) -> DataFrame:
    """Return ``n_links`` (row count of the core's other sets) and ``root`` (its minimum key) for each core member."""
    members = sets.filter("core IS NOT NULL").select(
        *ROW_KEY, "core", col("n").alias("own")
    )
    aggregates = (
        count("*").alias("n"),
        F.sum("own").alias("rows"),
        F.min(struct(*ROW_KEY)).alias("root"),
    )
    members = join_group_values(
        members, members.groupBy("core").agg(*aggregates), ["core"]
    )
    return members.select(*ROW_KEY, (col("rows") - col("own")).alias("n_links"), "root")


def partition_heavy_buckets(heavy_buckets: DataFrame) -> DataFrame:
    """Split oversized buckets into partitions for pairwise comparison.

    Each set is assigned to partition ``own`` and compared with the bucket's first ``meets`` partitions. Sets in the
    bucket's largest ``core`` go into the last partitions, which are not compared with each other.
    """
    core_stats = heavy_buckets.groupBy("path", "core").agg(
        F.sum("load").alias("load"), count("*").alias("n")
    )
    largest_core = F.max(when(col("core").isNotNull(), struct("load", "n", "core")))
    core_load = zeroifnull(largest_core["load"])
    core_size = zeroifnull(largest_core["n"])
    bucket_stats = core_stats.groupBy("path").agg(
        largest_core["core"].alias("largest"),
        num_parts_for_load(core_load, core_size).alias("inner"),
        num_parts_for_load(F.sum("load") - core_load, F.sum("n") - core_size).alias(
            "outer"
        ),
        F.sum("n").alias("n"),
    )
    in_largest_core = col("core") == col("largest")
    core_parts = col("inner")
    other_parts = col("outer")
    part_id = when(
        in_largest_core, other_parts + pmod("row_hash", core_parts)
    ).otherwise(pmod("row_hash", other_parts))
    parts_to_compare = when(in_largest_core, other_parts).otherwise(
        other_parts + core_parts
    )
    joined = join_group_values(heavy_buckets, bucket_stats, ["path"])
    return joined.select(
        *ROW_KEY,
        "path",
        part_id.cast("int").alias("own"),
        parts_to_compare.alias("meets"),
    ).filter("meets > 0")


def _assign_bucket_groups(heavy_buckets: DataFrame) -> DataFrame:
    """Assign each set to one group (``crowd``): the minimum path across all members of its lowest-path bucket."""
    set_paths = heavy_buckets.groupBy(*ROW_KEY, "load").agg(
        F.min("path").alias("path"), collect_list("path").alias("paths")
    )
    labels = set_paths.select(
        col("path").alias("home"), explode("paths").alias("path")
    ).groupBy("path")
    labels = labels.agg(F.min("home").alias("crowd"), count("*").alias("n"))
    return join_group_values(set_paths.drop("paths"), labels, ["path"]).select(
        *ROW_KEY, "load", "crowd"
    )


def _jaccard_similarities(
    sets: Sequence[np.ndarray], reference: np.ndarray
) -> np.ndarray:
    intersection_sizes = np.array(
        [
            np.intersect1d(shingles, reference, assume_unique=True).size
            for shingles in sets
        ]
    )
    return intersection_sizes / (
        np.array(list(map(len, sets))) + len(reference) - intersection_sizes
    )
