"""Synthetic text generators and helpers for the corpus tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators add or use internally.
CONFLICTING_COLUMN_NAMES = [
    "row_id",
    "row_hash",
    "row",
    "n",
    "anchor",
    "base",
    "spans",
    "kept",
    "digest",
    "root",
    "place",
    "size",
    "score",
    "secrets",
    "masked",
    "leaks",
    "more",
    "document",
    "notices",
    "ids",
    "n_tokens",
    "n_words",
    "lang_pred",
    "a.b c",
    "n_bytes",
    "over_limit",
    "runs",
    "collapsed",
    "best",
    "block",
    "phrase",
    "count",
    "rank",
]
SYLLABLES = {
    "aa": ["th", "er", "an", "ing", "ou", "st", "he"],
    "bb": ["sch", "ung", "keit", "zu", "pf", "ä", "ge"],
    "cc": ["eau", "é", "oi", "que", "ç", "ier", "vi"],
    "ru": ["пр", "ов", "ка", "ни", "ст", "ы", "ле"],
}


def words(n_words: int, seed: int, lang: str = "aa") -> list[str]:
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int, lang: str = "aa") -> str:
    return " ".join(words(n_words, seed, lang))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns that collide with the operators' columns."""
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .select("*", *map(lit(7).alias, CONFLICTING_COLUMN_NAMES))
    )


def assert_same_rows(actual, expected) -> None:
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    assert Counter(map(tuple, rows)) == Counter(map(tuple, expected))
