"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_pushdown_barrier(col: Column) -> Column:
    """Wrap a ``withColumn`` expression to block predicate pushdown through it.

    Spark pushes down a filter on a derived column, even one inferred from a join, by evaluating the expression
    a second time. Generator output is exempt from this, and filters on other columns are still pushed down.
    """
    return explode(array(col))
