"""Bucketing for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. An oversized bucket samples ``1 / threshold`` token positions on average,
and sets with the same token at a sampled position form a child bucket. Two sets at the threshold therefore share one
child in expectation, while less similar sets are quickly separated. A bucket is compared by brute force once it is
small enough, or so dense that splitting it would prune few of its pairs.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_get,
    ceil,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from densefit.llm.documents import ROW_KEY, stored
from densefit.operators.partitioning import join_group_values

PATH_TOKENS = 64
MAX_DEPTH = 4
# A set's load is its text size in bytes, floored at MIN_LOAD. This bounds both bytes and sets per bucket partition.
MIN_LOAD = 1 << 13
PART_LOAD = 1 << 23
# A bucket is dense if the mean similarity of its sets reaches this fraction of the threshold.
DENSE_FRACTION = 0.75
DENSITY_TOKENS = 30


def runs_for_recall(threshold: float, recall: float) -> int:
    """Return the number of runs for a pair at the threshold to collide with probability ``recall`` at maximum depth."""
    match_rate = np.arange(PATH_TOKENS + 1) / PATH_TOKENS
    extra_branch_prob, branches = math.modf(1 / threshold)
    survival_prob = np.ones(PATH_TOKENS + 1)
    for _ in range(MAX_DEPTH):
        survival_prob = 1 - (1 - match_rate * survival_prob) ** branches * (
            1 - extra_branch_prob * match_rate * survival_prob
        )
    match_pmf = binomial_pmf(PATH_TOKENS, threshold)
    if match_pmf[0] >= 1 - recall:
        raise ValueError(
            f"a recall of {recall} is out of reach at a threshold of {threshold}"
        )
    runs = 1
    while match_pmf @ (1 - survival_prob) ** runs > 1 - recall:
        runs += 1
    return runs


def binomial_pmf(trials: int, p: float) -> np.ndarray:
    """Return the probability of each number of successes from 0 to ``trials``."""
    return np.array(
        [
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(trials + 1)
        ]
    )


def num_parts_for_load(load: Column, num_sets: Column) -> Column:
    """Return the number of partitions needed for a total load, capped at the number of sets."""
    return least(ceil(load / PART_LOAD), num_sets).cast("int")


def leaf_buckets(sets: DataFrame, threshold: float, runs: int, seed: int) -> DataFrame:
    """Return one row per set and leaf bucket, with the bucket's ``path`` and partition count (``parts``).

    ``sets`` must have ``tokens`` and ``load`` columns. All runs are processed together, one level per iteration, and
    singleton buckets are dropped. An oversized bucket that is dense or at maximum depth becomes a leaf whose
    partitions are compared pairwise.
    """
    members = sets.withColumn("run", explode(sequence(lit(1), lit(runs))))
    members = members.withColumn("path", xxhash64(lit(seed), "run"))
    leaves = []
    for depth in range(1, MAX_DEPTH + 1):
        # The first level has nearly one bucket per set and run, too many to materialize or check for density.
        children = _child_buckets(members, threshold)
        children = (
            children.drop("probe") if depth == 1 else stored(children, "path-children")
        )
        is_dense = (
            lit(False)
            if depth == 1
            else _mean_similarity() >= DENSE_FRACTION * threshold
        )
        num_parts = num_parts_for_load(F.sum("load"), count("*"))
        is_leaf = (num_parts == 1) | is_dense | lit(depth == MAX_DEPTH)
        buckets = children.groupBy("path").agg(
            count("*").alias("n"), num_parts.alias("parts"), is_leaf.alias("is_leaf")
        )
        assignments = join_group_values(
            children.select(*ROW_KEY, "path"), buckets.filter("n > 1"), ["path"]
        ).drop("n")
        assignments = stored(assignments, "path-buckets")
        leaves.append(assignments.filter("is_leaf"))
        if assignments.filter("NOT is_leaf").isEmpty():
            break
        members = assignments.filter("NOT is_leaf").join(sets, ROW_KEY)
    return reduce(DataFrame.unionByName, leaves)


def _mean_similarity() -> Column:
    """Return an aggregate expression that estimates the mean similarity within a bucket.

    The low bits of different tokens match only by chance, so the bit's bias indicates how often tokens are equal.
    """
    biases = (
        2 * avg(bit_get("probe", lit(bit_index))) - 1
        for bit_index in range(DENSITY_TOKENS)
    )
    return sum(bias**2 for bias in biases) / DENSITY_TOKENS


def _child_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign sets to child buckets. Sampling is derived from the bucket's path, so rows need no coordination."""
    uniform_draw = pmod(xxhash64("path"), lit(1 << 30)) / (1 << 30)
    branches = members.withColumn(
        "branch", explode(sequence(lit(1), floor(1 / threshold + uniform_draw)))
    )
    position = pmod(xxhash64("path", "branch"), lit(PATH_TOKENS)).cast("int")
    path = xxhash64("path", "branch", get("tokens", position))
    low_bits = aggregate(
        F.slice("tokens", 1, DENSITY_TOKENS),
        lit(0),
        lambda acc, t: 2 * acc + t.bitwiseAND(1),
    )
    return branches.select(
        *ROW_KEY, "load", path.alias("path"), low_bits.alias("probe")
    )
