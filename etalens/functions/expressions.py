"""Column expressions shared by the operators.

All of these are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from etalens import config


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    A nudge of 1e-9 towards the value's sign makes a half that the double
    cannot represent exactly (1.005 is stored as 1.00499999...) round away
    from zero however the engine turns the double into a decimal.  Adding
    0.0 turns a negative zero into zero.
    """
    c = col_(c)
    return F.round(c + F.signum(c) * F.lit(1e-9), digits) + F.lit(0.0)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Time from ``start`` to ``end`` in minutes, fractions of a second included.

    Times without zone are subtracted as they stand, so a clock change in the session's time
    zone alters nothing.
    """
    seconds = (col_(end) - col_(start)).cast("interval second").cast("decimal(20,6)")
    return seconds.cast("double") / F.lit(60.0)


def nan_to_null(c: str | Column) -> Column:
    """NaN is missing, as it is for pandas; Spark would treat it as a number."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; a missing value stays missing."""
    c = col_(c)
    return F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi))).otherwise(c)


def right_closed_band(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the bin (edges[i], edges[i+1]] holding the value; NULL outside all bins."""
    c = col_(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def range_band(c: str | Column, ranges: Sequence[tuple[float, float, str]], default: str) -> Column:
    """Label of the first inclusive range [lo, hi] holding the value, else ``default``.

    NULL, values between ranges and values outside them all take the default.
    """
    c = col_(c)
    expr = None
    for lo, hi, label in ranges:
        cond = c.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def threshold_band(c: str | Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first ``value < bound`` that holds; the last label otherwise (NULL included)."""
    c = col_(c)
    expr = None
    for bound, label in zip(bounds, labels):
        cond = c < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[len(bounds)]))


def label_order(c: str | Column, labels: Sequence[str]) -> Column:
    """1-based position of a label in ``labels``; NULL for anything else."""
    c = col_(c)
    expr = None
    for i, label in enumerate(labels, start=1):
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def decode(c: str | Column, mapping: Mapping[int, str], default: str) -> Column:
    """Map codes to names; codes not in ``mapping`` (and NULL) give ``default``."""
    c = col_(c)
    expr = None
    for code, name in mapping.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def weekday_index(ts: str | Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(col_(ts)) + F.lit(1)


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name (the pattern's text is locale-independent in Spark)."""
    return F.date_format(col_(ts), "EEEE")


def stored_weekday_order(c: str | Column) -> Column:
    """Sort key of a stored weekday text: Monday..Saturday are 1..6, anything else 7."""
    c = col_(c)
    expr = None
    for i, name in enumerate(config.WEEKDAYS[:6], start=1):
        cond = c == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(7))


def in_hours(hour: str | Column, hours: Sequence[int]) -> Column:
    return col_(hour).isin(*hours)


def key_normal(key: str | Column, seed: int) -> Column:
    """A standard normal draw derived from a row key, stable under repartitioning.

    The md5 of ``'<seed>:<key>'`` gives two 32-bit unsigned integers (hex digits
    1-8 and 9-16); u = (h + 0.5) / 2^32 lies strictly inside (0, 1), and the
    Box-Muller transform turns (u1, u2) into z.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_(key).cast("string")))
    two32 = float(2**32)
    u1 = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / two32
    u2 = (F.conv(F.substring(digest, 9, 8), 16, 10).cast("double") + 0.5) / two32
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
