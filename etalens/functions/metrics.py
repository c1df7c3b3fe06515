"""Aggregate expressions: accuracy and service-level metrics as Columns.

Each function returns an aggregate Column, so a report is just
``groupBy(keys).agg(metric, ...)`` and every metric of a report is computed in
one pass with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from etalens.functions.expressions import col_


def as_flag(cond: Column) -> Column:
    """1.0 when the condition holds, 0.0 when it is false or NULL."""
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def rate_pct(cond: Column) -> Column:
    """Percent of rows where ``cond`` holds; NULL counts as false and stays in the denominator."""
    return F.avg(as_flag(cond)) * F.lit(100.0)


def rate_within_pct(cond: Column, scope: Column) -> Column:
    """Percent of the rows in ``scope`` where ``cond`` holds; NULL when no row is in scope."""
    return F.avg(F.when(scope, as_flag(cond))) * F.lit(100.0)


def mae(err: str | Column) -> Column:
    """Mean absolute error, skipping missing errors."""
    return F.avg(F.abs(col_(err)))


def mape_pct(err: str | Column, actual: str | Column) -> Column:
    """Mean of |err| / actual x 100 over rows with both present and a non-zero actual."""
    actual = col_(actual)
    return F.avg(F.try_divide(F.abs(col_(err)), F.nullif(actual, F.lit(0.0)))) * F.lit(100.0)


def on_time(err: str | Column, tolerance: float, symmetric: bool = True) -> Column:
    """Row predicate: delivered within ``tolerance`` minutes of the estimate."""
    err = col_(err)
    return (F.abs(err) <= F.lit(tolerance)) if symmetric else (err <= F.lit(tolerance))


def breach(err: str | Column, threshold: float) -> Column:
    """Row predicate: more than ``threshold`` minutes late."""
    return col_(err) > F.lit(threshold)


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are present.

    NULL when either side is constant or fewer than two rows remain, where
    Spark's own ``corr`` would divide by zero.
    """
    x, y = col_(x), col_(y)
    both = x.isNotNull() & y.isNotNull()
    # rounding leaves a constant column a tiny variance, so its range decides
    varied = [F.min(F.when(both, c)) < F.max(F.when(both, c)) for c in (x, y)]
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(varied[0] & varied[1], r)


def exact_median(c: str | Column) -> Column:
    """Exact median, interpolated between the two middle values."""
    return F.percentile(col_(c), 0.5)
