"""Mergeable sufficient statistics for simple linear regression, stored as a struct column.

The fields are ``n``, ``min_x``, ``offset_x``, ``mean_y`` and the centered sums ``sxx``, ``syy`` and ``sxy``.
The mean of x is stored in two parts, ``min_x + offset_x``, so that deviations from it retain precision when
x is large and its spread is small, as with epoch seconds. Any centered sum involving a constant variable is
exactly 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

from densefit.functions.columns import as_column

# A residual sum of squares below this fraction of the total sum of squares is rounding error and is treated as 0.
EXACT_FIT_TOLERANCE = 1e-9

GRID_STEP = 2.0**17


def pair_moments(x: Column | str, y: Column | str) -> Column:
    """Aggregate the moments of (x, y) pairs in one pass. In each row, x and y must both be finite or both be null.

    A running mean of large, similar values loses precision, so the nearest point of a coarse grid is first
    subtracted from x. This is a constant shift if the whole group rounds to the same point. Two staggered
    grids ensure that a group with a narrow range does so on one of them; a wide range needs no shift.

    Values near 0 need no shift either. They are excluded from the grid aggregates, making those cheap to shuffle.
    """
    x, y = as_column(x).cast("double"), as_column(y).cast("double")
    min_x, max_x = F.min(x), F.max(x)
    constant_x = min_x == max_x
    constant_y = F.min(y) == F.max(y)

    grids = []
    for grid_offset in (0.5, 0.0):
        origin = _grid_point(min_x, grid_offset)
        grids.append(
            (
                origin == _grid_point(max_x, grid_offset),
                x - _grid_point(x, grid_offset),
                min_x - origin,
            )
        )

    def agg_shifted(agg_fn: Callable[[Column, Column], Column]) -> Column:
        result = agg_fn(x, min_x)
        for same_grid_point, shifted_x, shifted_min in grids:
            result = when(same_grid_point, agg_fn(shifted_x, shifted_min)).otherwise(
                result
            )
        return result

    return struct(
        count(x).alias("n"),
        min_x.alias("min_x"),
        when(constant_x, 0.0)
        .otherwise(agg_shifted(lambda u, min_u: avg(u) - min_u))
        .alias("offset_x"),
        when(constant_y, F.min(y)).otherwise(avg(y)).alias("mean_y"),
        when(constant_x, 0.0)
        .otherwise(agg_shifted(lambda u, _: regr_sxx(y, u)))
        .alias("sxx"),
        when(constant_y, 0.0).otherwise(regr_syy(y, x)).alias("syy"),
        when(constant_x | constant_y, 0.0)
        .otherwise(agg_shifted(lambda u, _: regr_sxy(y, u)))
        .alias("sxy"),
    )


def merge_moments(a: Column, b: Column) -> Column:
    """Merge the moments of two disjoint sets of pairs (Chan, Golub and LeVeque). Either input may be null."""
    n = a["n"] + b["n"]
    fraction_b = b["n"] / n
    weight = a["n"] * fraction_b
    dx = (b["min_x"] - a["min_x"]) + (b["offset_x"] - a["offset_x"])
    dy = b["mean_y"] - a["mean_y"]
    min_x = least(a["min_x"], b["min_x"])
    merged = struct(
        n.alias("n"),
        min_x.alias("min_x"),
        ((a["min_x"] - min_x) + a["offset_x"] + dx * fraction_b).alias("offset_x"),
        (a["mean_y"] + dy * fraction_b).alias("mean_y"),
        (a["sxx"] + b["sxx"] + dx * dx * weight).alias("sxx"),
        (a["syy"] + b["syy"] + dy * dy * weight).alias("syy"),
        (a["sxy"] + b["sxy"] + dx * dy * weight).alias("sxy"),
    )
    return when(a.isNull(), b).when(b.isNull(), a).otherwise(merged)


class LinearFit:
    """Simple linear regression computed from a moments column. Each attribute is a Column, null where undefined."""

    def __init__(self, moments: Column | str = "moments"):
        self._moments = moments = as_column(moments)
        self.n = moments["n"]
        self.mean_y = moments["mean_y"]
        self.sxx = moments["sxx"]
        self.syy = moments["syy"]
        self.sxy = moments["sxy"]
        self.mean_x = moments["min_x"] + moments["offset_x"]

        self.slope = try_divide(self.sxy, self.sxx)
        self.intercept = self.mean_y - self.slope * self.mean_x
        self.weights = array(self.slope)

        self.sst = self.syy
        explained_ss = self.slope * self.sxy
        self.ssr = when(
            explained_ss > (1 - EXACT_FIT_TOLERANCE) * self.sst, self.sst
        ).otherwise(explained_ss)
        self.sse = self.sst - self.ssr
        self.r2 = try_divide(self.ssr, self.sst)

        self.dof = self.n - 2
        self.variance = when(self.n > 2, try_divide(self.sse, self.dof))
        self.se_slope = sqrt(try_divide(self.variance, self.sxx))
        self.se_intercept = sqrt(self.variance * self.leverage(lit(0.0)))

    def columns(self, *names: str) -> list[Column]:
        return [getattr(self, name).alias(name) for name in names]

    def from_mean(self, x: Column) -> Column:
        return (x - self._moments["min_x"]) - self._moments["offset_x"]

    def at(self, x: Column) -> Column:
        return self.mean_y + self.slope * self.from_mean(x)

    def leverage(self, x: Column) -> Column:
        """Return the variance of the fitted value at ``x``, divided by the residual variance."""
        return try_divide(lit(1.0), self.n) + try_divide(
            self.from_mean(x) ** 2, self.sxx
        )


def _grid_point(x: Column, grid_offset: float) -> Column:
    """Return the nearest grid point, or null if 0 is at least as close and shifting would not improve precision."""
    min_positive_point = (1 - grid_offset) * GRID_STEP
    return when(
        F.abs(x) > min_positive_point / 2,
        (rint(x * (1 / GRID_STEP) - grid_offset) + grid_offset) * GRID_STEP,
    )
