"""Derived columns: durations, estimates, calendar parts, flags, bands.

Each function adds columns to a DataFrame and leaves its rows alone; they
compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalens import config
from etalens.functions.expressions import (
    in_hours,
    minutes_between,
    right_closed_band,
    weekday_name,
)
from etalens.functions.metrics import breach, on_time
from etalens.schemas import DRIVE_COLUMN, PLACE_COLUMN, WAREHOUSE_COLUMNS


def actual_duration(df: DataFrame, name: str = "actual_duration_mins") -> DataFrame:
    """Delivery time minus order time, in fractional minutes."""
    return df.withColumn(name, minutes_between("created_at", "actual_delivery_time"))


def estimated_duration(df: DataFrame, name: str = "estimated_total_mins") -> DataFrame:
    """Placing estimate plus drive estimate, in minutes; a missing drive estimate counts as 0."""
    total = F.col(PLACE_COLUMN) + F.coalesce(F.col(DRIVE_COLUMN), F.lit(0.0))
    return df.withColumn(name, total / F.lit(60.0))


def eta_error(
    df: DataFrame,
    actual: str = "actual_duration_mins",
    estimate: str = "estimated_total_mins",
    name: str = "eta_error_mins",
    abs_name: str | None = "abs_error",
) -> DataFrame:
    """Actual minus estimate in minutes (positive = late), and its absolute value."""
    df = df.withColumn(name, F.col(actual) - F.col(estimate))
    if abs_name:
        df = df.withColumn(abs_name, F.abs(F.col(name)))
    return df


def calendar_features(df: DataFrame, ts: str = "created_at") -> DataFrame:
    """Hour 0-23, full English weekday, month number and short month name of the order time."""
    return (
        df.withColumn("hour_of_day", F.hour(ts))
        .withColumn("day_of_week", weekday_name(ts))
        .withColumn("month", F.month(ts))
        .withColumn("month_name", F.date_format(F.col(ts), "MMM"))
    )


def peak_flag(
    df: DataFrame, hours: Sequence[int] = config.PEAK_HOURS_STORED, name: str = "is_peak"
) -> DataFrame:
    """True when the order hour is one of ``hours``."""
    return df.withColumn(name, in_hours("hour_of_day", hours))


def weekend_flag(df: DataFrame, ts: str = "created_at", name: str = "is_weekend") -> DataFrame:
    """True for orders placed on a Saturday or Sunday."""
    return df.withColumn(name, F.weekday(ts) >= 5)


def utilization_smoothed(
    df: DataFrame, eps: float = config.UTILIZATION_EPS, name: str = "dasher_utilization"
) -> DataFrame:
    """Busy / (on shift + eps): never divides by zero, and is uncapped (3 busy, 0 on shift -> 3000)."""
    ratio = F.try_divide(F.col("total_busy_dashers"), F.col("total_onshift_dashers") + F.lit(eps))
    return df.withColumn(name, ratio)


def utilization_ratio(df: DataFrame, name: str = "dasher_util_ratio") -> DataFrame:
    """Busy / on shift; NULL when on shift is 0 or missing."""
    return df.withColumn(
        name, F.try_divide(F.col("total_busy_dashers"), F.col("total_onshift_dashers"))
    )


def sla_flags(
    df: DataFrame,
    err: str = "eta_error_min",
    tolerance: float = config.ON_TIME_TOLERANCE_MIN,
    breach_min: float = config.BREACH_THRESHOLD_MIN,
    symmetric: bool = True,
    on_time_name: str = "is_on_time",
    breach_name: str = "is_eta_breach",
) -> DataFrame:
    """On time: within ``tolerance`` minutes of the estimate; breach: more than ``breach_min`` late.

    An order can be neither.  ``symmetric=False`` counts every early order as on time.
    """
    return df.withColumn(on_time_name, on_time(err, tolerance, symmetric)).withColumn(
        breach_name, breach(err, breach_min)
    )


def order_value_band(
    df: DataFrame,
    edges: Sequence[float] = config.ORDER_VALUE_EDGES,
    labels: Sequence[str] = config.ORDER_VALUE_LABELS,
    name: str = "order_value_band",
) -> DataFrame:
    """Right-closed bands of subtotal in cents; 0 and out-of-range values get NULL."""
    return df.withColumn(name, right_closed_band("subtotal", edges, labels))


def order_load_band(
    df: DataFrame,
    edges: Sequence[float] = config.ORDER_LOAD_EDGES,
    labels: Sequence[str] = config.ORDER_LOAD_LABELS,
    name: str = "order_load_band",
) -> DataFrame:
    """Right-closed bands of outstanding orders; -1 and below, and NULL, get NULL."""
    return df.withColumn(name, right_closed_band("total_outstanding_orders", edges, labels))


def warehouse_measures(clean: DataFrame) -> DataFrame:
    """The warehouse's stored columns computed from cleaned rows (everything but ``id``).

    Renames the cleaned table's features to the warehouse vocabulary and adds
    the weekend flag, the plain utilisation ratio and the two SLA flags.
    """
    df = (
        clean.withColumnRenamed("actual_duration_mins", "actual_duration_min")
        .withColumnRenamed("estimated_total_mins", "estimated_total_duration")
        .withColumnRenamed("eta_error_mins", "eta_error_min")
        .withColumnRenamed("is_peak", "is_peak_hour")
        .transform(weekend_flag)
        .transform(utilization_ratio)
        .transform(sla_flags)
    )
    if "id" not in df.columns:
        df = df.withColumn("id", F.lit(None).cast("bigint"))
    return df.select(*WAREHOUSE_COLUMNS)


def to_warehouse(clean_with_ids: DataFrame) -> DataFrame:
    """The 27 warehouse columns from cleaned rows that already carry a surrogate ``id``."""
    if "id" not in clean_with_ids.columns:
        raise ValueError("to_warehouse needs an 'id' column; see etalens.operators.ranking.assign_ids")
    return warehouse_measures(clean_with_ids)


def recompute_stored_columns(rows: DataFrame) -> DataFrame:
    """Warehouse rows with their ten stored columns computed anew from the raw ones, whatever they held.

    A column is NULL when a value it needs is; only a missing drive estimate counts as 0.
    """
    return (
        rows.transform(actual_duration, name="actual_duration_min")
        .transform(estimated_duration, name="estimated_total_duration")
        .transform(eta_error, "actual_duration_min", "estimated_total_duration", "eta_error_min", None)
        .withColumn("hour_of_day", F.hour("created_at"))
        .withColumn("day_of_week", weekday_name("created_at"))
        .transform(weekend_flag)
        .transform(peak_flag, name="is_peak_hour")
        .transform(utilization_ratio)
        .transform(sla_flags)
    )
