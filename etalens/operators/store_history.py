"""The state of each order's store when the order was placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SUMS = ("placed", "delivered", "minutes", "errors", "error_minutes")


def _events(orders: DataFrame, at: str, placed: bool) -> DataFrame:
    """What happens at the times ``at``: orders are placed, or delivered with their duration and error."""
    def delivered(value: Column) -> Column:
        return F.lit(0).cast("double") if placed else F.coalesce(value, F.lit(0.0))

    error = F.col("eta_error_mins")
    return orders.select(
        "store_id",
        F.col(at).alias("at"),
        F.lit(int(placed)).alias("placed"),
        F.lit(int(not placed)).alias("delivered"),
        delivered(F.col("actual_duration_mins")).alias("minutes"),
        delivered(error.isNotNull().cast("double")).alias("errors"),
        delivered(error).alias("error_minutes"),
    )


def store_history(orders: DataFrame) -> DataFrame:
    """Open and delivered orders of the store before each order, and how its deliveries went.

    ``orders`` are cleaned rows with their id.  The history of an order are those of the same store
    placed before it.  As no order is delivered before it is placed, counts of what was placed
    before and of what was delivered until then tell everything.  These are running sums per store
    and day, to which the sums of the store's earlier days are added: a busy store is never in one task.
    """
    events = _events(orders, "created_at", True).union(_events(orders, "actual_delivery_time", False))
    moments = events.groupBy("store_id", "at").agg(*[F.sum(c).alias(c) for c in _SUMS]).withColumn("day", F.to_date("at"))

    by_day = moments.groupBy("store_id", "day").agg(*[F.sum(c).alias(c) for c in _SUMS])
    before = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_day.select("store_id", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in _SUMS])

    until = Window.partitionBy("store_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = (
        moments.select("store_id", "day", "at", F.col("placed").alias("now"), *[F.sum(c).over(until).alias(c) for c in _SUMS])
        .filter("now > 0")
        .join(earlier, ["store_id", "day"])
        .select("store_id", F.col("at").alias("created_at"), "now", *[(F.col(c) + F.col(f"earlier_{c}")).alias(c) for c in _SUMS])
    )
    return orders.select("id", "store_id", "created_at").join(state, ["store_id", "created_at"]).select(
        "id",
        "store_id",
        "created_at",
        (F.col("placed") - F.col("now") - F.col("delivered")).alias("open_orders"),
        F.col("delivered").alias("delivered_orders"),
        F.try_divide("minutes", "delivered").alias("avg_delivery_mins"),
        F.try_divide("error_minutes", "errors").alias("avg_eta_error_mins"),
    )
