"""Warehouse KPI reports over the 27-column deliveries table.

Stored columns are trusted as they are: a NULL flag counts as false and
stays in the denominator, means skip NULLs.  Every measure other than a count
is rounded to 2 dp, halves away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalens import config
from etalens.functions.expressions import (
    label_order,
    round_half_away,
    stored_weekday_order,
    threshold_band,
)
from etalens.functions.metrics import (
    breach,
    exact_median,
    mae,
    mape_pct,
    on_time,
    rate_pct,
    rate_within_pct,
)
from etalens.operators.ranking import chronological_rank, split_midpoint

ERR = "eta_error_min"
ACTUAL = "actual_duration_min"


def _r2(c: Column) -> Column:
    return round_half_away(c, 2)


def _orders() -> Column:
    return F.count(F.lit(1)).alias("total_orders")


def _avg_actual() -> Column:
    return _r2(F.avg(ACTUAL)).alias("avg_actual_min")


def _mae(name: str = "mae") -> Column:
    return _r2(mae(ERR)).alias(name)


def _mape() -> Column:
    return _r2(mape_pct(ERR, ACTUAL)).alias("mape_pct")


def _flag_pct(flag: str, name: str) -> Column:
    return _r2(rate_pct(F.col(flag))).alias(name)


def _util_pct(name: str = "avg_util_pct") -> Column:
    return _r2(F.avg("dasher_util_ratio") * F.lit(100.0)).alias(name)


def _peak_on_time(name: str = "peak_on_time_pct") -> Column:
    return _r2(rate_within_pct(F.col("is_on_time"), F.col("is_peak_hour"))).alias(name)


def kpi_overall(wh: DataFrame) -> DataFrame:
    """One row of headline KPIs over every stored row."""
    return wh.agg(
        _orders(),
        _avg_actual(),
        _r2(F.avg("estimated_total_duration")).alias("avg_estimated_min"),
        _mae("mae_minutes"),
        _mape(),
        _flag_pct("is_on_time", "on_time_rate_pct"),
        _flag_pct("is_eta_breach", "breach_rate_pct"),
        _peak_on_time(),
        _util_pct("avg_dasher_util_pct"),
        _r2(exact_median(ACTUAL)).alias("median_delivery_min"),
    )


def kpi_by_market(wh: DataFrame) -> DataFrame:
    """KPIs per market (NULL is a market of its own), busiest first."""
    return (
        wh.groupBy("market_id")
        .agg(
            _orders(),
            _avg_actual(),
            _mae(),
            _mape(),
            _flag_pct("is_on_time", "on_time_pct"),
            _flag_pct("is_eta_breach", "breach_pct"),
            _util_pct(),
        )
        .orderBy(F.col("total_orders").desc(), F.col("market_id").asc_nulls_last())
    )


def kpi_by_peak(wh: DataFrame) -> DataFrame:
    """KPIs for peak and off-peak orders by the stored flag; NULL flag first, then peak, then off-peak."""
    return (
        wh.groupBy("is_peak_hour")
        .agg(
            _orders(),
            _avg_actual(),
            _mae(),
            _flag_pct("is_on_time", "on_time_pct"),
            _flag_pct("is_eta_breach", "breach_pct"),
            _util_pct(),
        )
        .select(
            "is_peak_hour",
            F.when(F.col("is_peak_hour"), F.lit("Peak Hour")).otherwise(F.lit("Off-Peak")).alias("period"),
            "total_orders",
            "avg_actual_min",
            "mae",
            "on_time_pct",
            "breach_pct",
            "avg_util_pct",
        )
        .orderBy(F.col("is_peak_hour").desc_nulls_first())
    )


def kpi_by_hour(wh: DataFrame) -> DataFrame:
    """KPIs per stored hour of day, NULL hour last."""
    return (
        wh.groupBy("hour_of_day")
        .agg(
            _orders(),
            _avg_actual(),
            _mae(),
            _flag_pct("is_on_time", "on_time_pct"),
            _util_pct(),
        )
        .orderBy(F.col("hour_of_day").asc_nulls_last())
    )


def kpi_top_categories(wh: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` busiest categories (exact text, NULL a category) with speed, accuracy and order value."""
    return (
        wh.groupBy("store_primary_category")
        .agg(
            _orders(),
            _r2(F.avg(ACTUAL)).alias("avg_delivery_min"),
            _mae(),
            _flag_pct("is_on_time", "on_time_pct"),
            _r2(F.avg(F.col("subtotal") / F.lit(100.0))).alias("avg_order_value"),
        )
        .orderBy(F.col("total_orders").desc(), F.col("store_primary_category").asc_nulls_last())
        .limit(k)
    )


def kpi_by_utilization(wh: DataFrame) -> DataFrame:
    """Accuracy and breach rate per courier-utilisation bucket, in bucket order."""
    bucket = threshold_band("dasher_util_ratio", config.UTILIZATION_BOUNDS, config.UTILIZATION_LABELS)
    return (
        wh.groupBy(bucket.alias("util_bucket"))
        .agg(
            _orders(),
            _mae(),
            _flag_pct("is_eta_breach", "breach_pct"),
            _avg_actual(),
        )
        .orderBy(label_order("util_bucket", config.UTILIZATION_LABELS))
    )


def kpi_by_market_hour(wh: DataFrame) -> DataFrame:
    """KPIs per (market, stored hour of day): where and when congestion hurts accuracy.

    NULL market and NULL hour are groups of their own; markets ascending,
    hours ascending, NULLs last.
    """
    return (
        wh.groupBy("market_id", "hour_of_day")
        .agg(
            _orders(),
            _avg_actual(),
            _mae(),
            _flag_pct("is_on_time", "on_time_pct"),
            _flag_pct("is_eta_breach", "breach_pct"),
            _util_pct(),
        )
        .orderBy(F.col("market_id").asc_nulls_last(), F.col("hour_of_day").asc_nulls_last())
    )


def category_hour_breach(wh: DataFrame) -> DataFrame:
    """Breach and on-time rates and MAE per (store category, stored hour): which kitchens slip at which hours.

    Category is the exact stored text; NULL category and NULL hour are groups
    of their own.  Categories ascending, hours ascending, NULLs last.
    """
    return (
        wh.groupBy("store_primary_category", "hour_of_day")
        .agg(
            _orders(),
            _flag_pct("is_eta_breach", "breach_pct"),
            _flag_pct("is_on_time", "on_time_pct"),
            _mae(),
        )
        .orderBy(
            F.col("store_primary_category").asc_nulls_last(), F.col("hour_of_day").asc_nulls_last()
        )
    )


def store_sla_outliers(
    wh: DataFrame,
    min_orders: int = config.SLA_OUTLIER_MIN_ORDERS,
    min_z: float = config.SLA_OUTLIER_MIN_Z,
) -> DataFrame:
    """Stores whose ETA breach rate is far above their market's, with enough orders to matter.

    A store is compared within each market it serves, against the breach rate
    of every order in that market (NULL market a market of its own; orders
    without a store count toward the market only).  "Far above" is a
    binomial z-score: (store rate - market rate) / sqrt(p (1 - p) / n) of at
    least ``min_z``, for stores with at least ``min_orders`` orders.  Rates
    are percent; rates, excess and z are rounded to 2 dp after the test.
    Worst first.

    The rows are reduced once to one row per (market, store); market totals
    are summed from those, so only store-level partials ever shuffle and no
    task holds a whole market.
    """
    flag = F.when(F.col("is_eta_breach"), F.lit(1)).otherwise(F.lit(0))
    per_store = wh.groupBy("market_id", "store_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(flag).alias("breaches")
    )
    per_market = per_store.groupBy(F.col("market_id").alias("m_market")).agg(
        (F.sum("breaches") / F.sum("orders")).alias("market_rate")
    )
    store_rate = F.col("breaches") / F.col("orders")
    # A market where every order (or none) breached has no spread to exceed.
    # Rows without a store get no score here rather than a filter before the
    # join, so that both sides read the one store-level shuffle.
    spread = F.col("market_rate") * (F.lit(1.0) - F.col("market_rate"))
    z = F.when(
        F.col("store_id").isNotNull() & (spread > F.lit(0.0)),
        (store_rate - F.col("market_rate")) / F.sqrt(spread / F.col("orders")),
    )
    return (
        per_store.filter(F.col("orders") >= F.lit(min_orders))
        .join(per_market, F.col("market_id").eqNullSafe(F.col("m_market")))
        .withColumn("z", z)
        .filter(F.col("z") >= F.lit(min_z))
        .select(
            "market_id",
            "store_id",
            "orders",
            "breaches",
            _r2(store_rate * F.lit(100.0)).alias("breach_pct"),
            _r2(F.col("market_rate") * F.lit(100.0)).alias("market_breach_pct"),
            _r2((store_rate - F.col("market_rate")) * F.lit(100.0)).alias("excess_pct"),
            _r2(F.col("z")).alias("z_score"),
            F.col("z").alias("__z"),
        )
        .orderBy(F.col("__z").desc(), F.col("market_id").asc_nulls_last(), F.col("store_id"))
        .drop("__z")
    )


def kpi_by_weekday(wh: DataFrame) -> DataFrame:
    """KPIs per stored weekday text, Monday..Saturday first, then other values by text."""
    return (
        wh.groupBy("day_of_week")
        .agg(_orders(), _avg_actual(), _mae(), _flag_pct("is_on_time", "on_time_pct"))
        .orderBy(stored_weekday_order("day_of_week"), F.col("day_of_week").asc_nulls_last())
    )


def kpi_by_load(wh: DataFrame) -> DataFrame:
    """Accuracy per outstanding-order bucket, in bucket order: where accuracy degrades with load."""
    bucket = threshold_band(
        "total_outstanding_orders", config.WAREHOUSE_LOAD_BOUNDS, config.WAREHOUSE_LOAD_LABELS
    )
    return (
        wh.groupBy(bucket.alias("load_bucket"))
        .agg(
            _orders(),
            _avg_actual(),
            _mae(),
            _flag_pct("is_eta_breach", "breach_pct"),
        )
        .orderBy(label_order("load_bucket", config.WAREHOUSE_LOAD_LABELS))
    )


def kpi_pre_post(wh: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """KPIs of the earlier and the later half of orders (by order time, ties by id), Pre first."""
    ranked = chronological_rank(
        wh.select("id", "created_at", ACTUAL, ERR, "is_on_time", "is_peak_hour"),
        num_ranges=num_ranges,
    )
    halves = split_midpoint(ranked)
    return (
        halves.groupBy("phase")
        .agg(_orders(), _avg_actual(), _mae(), _mape(), _peak_on_time())
        .orderBy(label_order("phase", config.MIDPOINT_PHASES))
    )


def kpi_top_stores(wh: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest (store, category) pairs and how well they meet ETAs."""
    return (
        wh.groupBy("store_id", "store_primary_category")
        .agg(_orders(), _avg_actual(), _mae(), _flag_pct("is_on_time", "on_time_pct"))
        .orderBy(
            F.col("total_orders").desc(),
            F.col("store_id").asc_nulls_last(),
            F.col("store_primary_category").asc_nulls_last(),
        )
        .limit(k)
    )


def kpi_summary(
    df: DataFrame,
    by: Sequence[str] = (),
    error_col: str = "eta_error_mins",
    actual_col: str = "actual_duration_mins",
    peak_col: str = "is_peak",
    digits: int | None = 1,
) -> DataFrame:
    """The six-metric accuracy bundle for any grouping and error column.

    orders, MAE, MAPE, on-time percent (|error| <= 10), breach percent
    (error > 15) and on-time percent among peak rows, per group of ``by``.
    """
    def rnd(c: Column) -> Column:
        return c if digits is None else round_half_away(c, digits)

    err = F.col(error_col)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("orders"),
        rnd(mae(err)).alias("mae"),
        rnd(mape_pct(err, actual_col)).alias("mape"),
        rnd(rate_pct(on_time(err, config.ON_TIME_TOLERANCE_MIN))).alias("on_time_pct"),
        rnd(rate_pct(breach(err, config.BREACH_THRESHOLD_MIN))).alias("breach_pct"),
        rnd(rate_within_pct(on_time(err, config.ON_TIME_TOLERANCE_MIN), F.col(peak_col))).alias(
            "peak_on_time_pct"
        ),
    )
