"""ETA accuracy reports over the cleaned table (the analysis' SQL reports).

They measure the platform's own estimate: ``eta_error_mins`` = actual minus
estimate.  Minutes are rounded to 2 dp and percentages to 1 dp, halves away
from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalens import config
from etalens.functions.expressions import decode, in_hours, range_band, round_half_away
from etalens.functions.metrics import breach, mae, mape_pct, on_time, rate_pct

ERR = "eta_error_mins"
ACTUAL = "actual_duration_mins"


def _on_time_pct():
    return rate_pct(on_time(ERR, config.ON_TIME_TOLERANCE_MIN))


def accuracy_overall(clean: DataFrame) -> DataFrame:
    """One row: orders, mean time, MAE, MAPE, on-time and breach rates."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_orders"),
        round_half_away(F.avg(ACTUAL), 2).alias("avg_actual_mins"),
        round_half_away(mae(ERR), 2).alias("mae_mins"),
        round_half_away(mape_pct(ERR, ACTUAL), 1).alias("mape_pct"),
        round_half_away(_on_time_pct(), 1).alias("on_time_pct"),
        round_half_away(rate_pct(breach(ERR, config.BREACH_THRESHOLD_MIN)), 1).alias("breach_rate_pct"),
    )


def accuracy_by_hour(
    clean: DataFrame, peak_hours: Sequence[int] = config.PEAK_HOURS_DOCUMENTED
) -> DataFrame:
    """Per hour of the order time: orders, mean time, MAE, on-time percent and a peak label."""
    hour = F.hour("created_at").cast("int")
    return (
        clean.groupBy(hour.alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_away(F.avg(ACTUAL), 2).alias("avg_delivery_mins"),
            round_half_away(mae(ERR), 2).alias("mae"),
            round_half_away(_on_time_pct(), 1).alias("on_time_pct"),
        )
        .withColumn(
            "period",
            F.when(in_hours("hour_of_day", peak_hours), F.lit("Peak")).otherwise(F.lit("Off-Peak")),
        )
        .orderBy("hour_of_day")
    )


def accuracy_by_load(clean: DataFrame) -> DataFrame:
    """Per inclusive-range load band of outstanding orders: orders, mean time, MAE, on-time percent."""
    band = range_band("total_outstanding_orders", config.NOTEBOOK_LOAD_RANGES, config.NOTEBOOK_LOAD_DEFAULT)
    return (
        clean.groupBy(band.alias("load_band"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_away(F.avg(ACTUAL), 1).alias("avg_delivery"),
            round_half_away(mae(ERR), 2).alias("mae"),
            round_half_away(_on_time_pct(), 1).alias("on_time_pct"),
        )
        .orderBy("load_band")
    )


def accuracy_by_protocol(clean: DataFrame) -> DataFrame:
    """Per order channel code: its name, orders, mean time and MAE; fastest channel first."""
    return (
        clean.groupBy("order_protocol")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_away(F.avg(ACTUAL), 2).alias("avg_delivery_mins"),
            round_half_away(mae(ERR), 2).alias("mae"),
        )
        .select(
            "order_protocol",
            decode("order_protocol", config.PROTOCOL_NAMES, config.PROTOCOL_UNKNOWN).alias("protocol_name"),
            "orders",
            "avg_delivery_mins",
            "mae",
        )
        .orderBy(F.col("avg_delivery_mins").asc(), F.col("order_protocol").asc())
    )


def accuracy_by_peak(clean: DataFrame) -> DataFrame:
    """Peak versus off-peak by the stored peak flag: orders, mean time, MAE, on-time percent."""
    return clean.groupBy("is_peak").agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_away(F.avg(ACTUAL), 2).alias("avg_delivery"),
        round_half_away(mae(ERR), 2).alias("mae"),
        round_half_away(_on_time_pct(), 1).alias("on_time_pct"),
    ).select(
        F.when(F.col("is_peak"), F.lit("Peak Hours")).otherwise(F.lit("Off-Peak")).alias("period"),
        "orders",
        "avg_delivery",
        "mae",
        "on_time_pct",
    )


def sql_over_view(df: DataFrame, sql: str, name: str = "fact_deliveries") -> DataFrame:
    """Expose ``df`` to SQL under ``name`` (a session temp view) and return the query's result."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


CUBE_DIMENSIONS = ("market_id", "day_of_week", "hour_of_day", "store_primary_category", "order_load_band")


def accuracy_cube(clean: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """ETA accuracy for every combination of the dimensions, and for every subset of them.

    ``level`` names the dimensions of a row, or is 'total'; the others are NULL.  Orders are first
    summed per full combination, and only these sums are repeated for the subtotals.
    """
    error = F.col("eta_error_mins")
    sums = {
        "orders": F.count(F.lit(1)),
        "minutes": F.sum("actual_duration_mins"),
        "errors": F.count("abs_error"),
        "error_minutes": F.sum("abs_error"),
        "on_time": F.count_if(on_time(error, config.ON_TIME_TOLERANCE_MIN)),
        "late": F.count_if(breach(error, config.BREACH_THRESHOLD_MIN)),
    }
    cells = clean.groupBy(*dimensions).agg(*[value.alias(name) for name, value in sums.items()])
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in dimensions])
    levels = cells.cube(*dimensions).agg(level.alias("level"), *[F.sum(name).alias(name) for name in sums])
    return levels.select(
        F.when(F.col("level") == "", F.lit("total")).otherwise(F.col("level")).alias("level"),
        *dimensions,
        "orders",
        (F.col("minutes") / F.col("orders")).alias("avg_delivery_mins"),
        F.try_divide("error_minutes", "errors").alias("mae"),
        (F.col("on_time") * 100 / F.col("orders")).alias("on_time_pct"),
        (F.col("late") * 100 / F.col("orders")).alias("breach_pct"),
    )
