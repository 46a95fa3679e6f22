"""Deterministic random numbers derived from a seed and row keys, independent of partitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a seeded 64-bit hash of the keys. Ordering by it gives a random permutation."""
    return xxhash64(lit(seed).cast("long"), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a double uniformly distributed on [0, 1), derived from the top 53 bits of the hash."""
    return shiftrightunsigned(seeded_hash(seed, *keys), 11) * 2.0**-53
