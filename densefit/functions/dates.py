"""Date bucketing for timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, trunc

from densefit.functions.columns import as_column


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(day_of(timestamp), "week")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal, so that filters using it can be pushed down to the file scan."""
    return lit(day.isoformat()).cast("timestamp_ntz")
