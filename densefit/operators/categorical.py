"""Least squares regression with dummy-encoded categorical predictors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    concat,
    desc,
    get,
    isnotnull,
    lit,
    posexplode,
)

from densefit.errors import ModelTooLargeError
from densefit.frames import create_local_df
from densefit.functions.vectors import is_finite
from densefit.operators.least_squares import fit_multiple_ols
from densefit.settings import preferring
from densefit.sources.workspace import materialize

INTERCEPT = "intercept"
TERMS_SCHEMA = "predictor string, level string, coefficient double, n long"

# Each level becomes a feature. Use ``fit_fixed_effects`` for predictors with higher cardinality.
MAX_LEVELS = 10_000

# Spark inlines the encoding into each of the fit's validity checks, and whole-stage codegen fuses all copies into one
# method. The JVM does not JIT-compile methods over 8,000 bytes. With this limit set, Spark generates small methods
# that share the encoding.
ENCODING_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class Term(NamedTuple):
    """A coefficient and its sample count. ``level`` is None for the intercept and numeric predictors."""

    predictor: str
    level: str | None
    coefficient: float
    n: int


@dataclass(frozen=True)
class CategoricalModel:
    """A fitted model's ``terms``, with the intercept first, and its ``r2``."""

    terms: Sequence[Term]
    r2: float | None

    @classmethod
    def from_frame(cls, frame: DataFrame) -> CategoricalModel:
        rows = frame.orderBy("term_no").take(2 * MAX_LEVELS)
        return cls(
            [Term(*(row[name] for name in Term._fields)) for row in rows], rows[0].r2
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(term_no, *term, self.r2) for term_no, term in enumerate(self.terms)]
        return create_local_df(spark, rows, f"term_no int, {TERMS_SCHEMA}, r2 double")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, which is null where a predictor is null or has a level unseen during training."""
        intercept, *terms = self.terms
        contributions = [
            col(term.predictor) * term.coefficient
            for term in terms
            if term.level is None
        ]
        for name in dict.fromkeys(
            term.predictor for term in terms if term.level is not None
        ):
            _, levels, effects, _ = zip(
                *(
                    term
                    for term in terms
                    if term.predictor == name and term.level is not None
                )
            )
            contributions.append(
                get(lit(np.array(effects)), _level_index(name, levels))
            )
        return df.withColumn(
            "prediction", reduce(add, contributions, lit(intercept.coefficient))
        )


def fit_categorical(
    df: DataFrame,
    label: str,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
) -> CategoricalModel:
    """Regress ``label`` on an intercept, numeric columns and dummy-encoded categorical columns.

    Only rows with finite numeric values and non-null categories are used. Levels come from those rows and are compared
    bytewise. Each column's most frequent level is its reference level, with coefficient 0; ties go to the first in byte
    order. Raises ``NoUniqueFitError`` if the predictors are linearly dependent.
    """
    if not numeric and not categorical:
        raise ValueError("there must be at least one predictor")
    validity_checks = [
        *(is_finite(col(name).cast("double")) for name in [label, *numeric]),
        *map(isnotnull, categorical),
    ]
    samples = materialize(
        df.filter(reduce(and_, validity_checks)).select(label, *numeric, *categorical),
        "categorical-samples",
    )
    level_counts = _count_levels(samples, categorical)

    numeric_features = array(*numeric).cast("array<double>")
    features = concat(
        numeric_features,
        *(
            _dummy_encode(name, list(levels))
            for name, levels in level_counts.items()
            if levels
        ),
    )
    dim = len(numeric) + sum(
        len(levels) - 1 for levels in level_counts.values() if levels
    )
    encoded = samples.select(
        features.alias("features"), col(label).cast("double").alias("label")
    )
    with preferring(df.sparkSession, ENCODING_SETTINGS):
        fit = fit_multiple_ols(encoded, dim, fit_intercept=True)

    weights = iter(fit.model.weights)
    terms = [Term(INTERCEPT, None, fit.model.intercept, fit.n)]
    terms += [Term(name, None, next(weights), fit.n) for name in numeric]
    for name, levels in level_counts.items():
        terms += [
            Term(name, level, next(weights) if index else 0.0, n)
            for index, (level, n) in enumerate(levels.items())
        ]
    return CategoricalModel(terms, fit.r2)


def _count_levels(
    samples: DataFrame, categorical: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Count the samples per level of every categorical column in a single pass, most frequent level first."""
    levels = samples.select(
        posexplode(array(*(col(name).cast("string") for name in categorical)))
    )
    counts = (
        levels.groupBy("pos", "col")
        .count()
        .orderBy(desc("count"), "col")
        .take(MAX_LEVELS + 1)
    )
    if len(counts) > MAX_LEVELS:
        raise ModelTooLargeError(f"more than {MAX_LEVELS:,} levels")
    return {
        name: {level: n for pos, level, n in counts if pos == index}
        for index, name in enumerate(categorical)
    }


def _level_index(name: str, levels: Sequence[str]) -> Column:
    return (array_position(lit(list(levels)), col(name).cast("string")) - 1).cast("int")


def _dummy_encode(name: str, levels: Sequence[str]) -> Column:
    """One-hot encode a column, dropping the first level."""
    index = _level_index(name, levels)
    zero = lit(0.0)
    one_hot = concat(
        array_repeat(zero, index),
        array(lit(1.0)),
        array_repeat(zero, len(levels) - index),
    )
    return F.slice(one_hot, 2, len(levels) - 1)
