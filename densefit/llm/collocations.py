"""Collocation mining: find phrases whose parts rarely occur separately, such as names, idioms and boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    col,
    desc,
    explode,
    flatten,
    inline,
    isnull,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
)

from densefit.llm.phrases import count_phrases
from densefit.operators.partitioning import top_n_per_group


def mine_collocations(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    top: int = 2000,
    max_subsumed_percent: int = 80,
) -> DataFrame:
    """Return each language's ``top`` phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    For a phrase with count ``a``, split into parts with counts ``l`` and ``r``, the Dice coefficient in millionths is
    ``floor(2_000_000 * a / (l + r))``. The ``score`` is the minimum over all splits, with ties going to the first split.
    A phrase is dropped if a longer frequent phrase containing it has at least ``max_subsumed_percent`` percent of its
    count.

    The result has ``lang``, a 1-based ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's word count) and
    ``score``. Ties are broken by ``a`` descending, then by the phrase's bytes. All arithmetic is exact. Languages with
    no frequent phrases produce no rows. See ``count_phrases`` for tokenization and the handling of nulls, empty and
    long texts, duplicate rows and other columns.
    """
    phrases, totals = count_phrases(documents, min_count, max_words)
    with_size = phrases.withColumn("size", F.size(split("phrase", " ")))
    candidates = _drop_subsumed_phrases(
        with_size, max_subsumed_percent
    ).withColumnRenamed("count", "a")
    order = [desc("score"), desc("a"), col("phrase")]
    ranked = top_n_per_group(
        _score_weakest_splits(candidates, phrases, max_words),
        ["lang"],
        order,
        top,
        "rank",
    )
    return ranked.join(totals, "lang").select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Return the multi-word phrases that are not subsumed by a longer phrase.

    A phrase never occurs more often than its parts, so only phrases one word longer need to be checked.
    """
    size = col("size")
    subphrase = explode(array(_slice_words(size - 1), _slice_words(1 - size))).alias(
        "phrase"
    )
    parent_counts = phrases.filter(size > 2).select("lang", subphrase, "count")
    max_parent_counts = parent_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("inside")
    )
    joined = phrases.filter(size > 1).join(
        max_parent_counts, ["lang", "phrase"], "left"
    )
    return joined.filter(
        isnull("inside")
        | (100 * _to_decimal("inside") < percent * _to_decimal("count"))
    ).drop("inside")


def _score_weakest_splits(
    candidates: DataFrame, phrases: DataFrame, max_words: int
) -> DataFrame:
    """Score each candidate by the split with the lowest Dice coefficient.

    All part counts are looked up in a single join. Adaptive query execution handles the skew from common words.
    """

    def split_phrase(split_at: Column) -> Column:
        left_part = struct(split_at.alias("side"), _slice_words(split_at).alias("part"))
        return array(
            left_part,
            struct(
                (-split_at).alias("side"),
                _slice_words(split_at - col("size")).alias("part"),
            ),
        )

    def score_split(split_at: int) -> Column:
        left, right = (
            F.max(when(col("side") == side, col("count")))
            for side in (split_at, -split_at)
        )
        score = call_function(
            "div", 2_000_000 * _to_decimal("a"), _to_decimal(left) + right
        )
        return when(
            left.isNotNull(),
            struct(
                score.alias("score"), lit(split_at), left.alias("l"), right.alias("r")
            ),
        )

    parts = inline(flatten(transform(sequence(lit(1), col("size") - 1), split_phrase)))
    part_counts = candidates.select("lang", "phrase", "a", parts).join(
        phrases.withColumnRenamed("phrase", "part"), ["lang", "part"]
    )
    weakest_split = array_min(
        array(*map(score_split, range(1, max(max_words, 2))))
    ).alias("cut")
    scored = part_counts.groupBy("lang", "phrase", "a").agg(weakest_split)
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _slice_words(count: Column) -> Column:
    """Return ``count`` words from the start of the phrase, or from the end if ``count`` is negative."""
    return call_function("substring_index", col("phrase"), lit(" "), count)


def _to_decimal(count: Column | str) -> Column:
    return (col(count) if isinstance(count, str) else count).cast("decimal(20)")
