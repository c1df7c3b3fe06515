"""When and where open orders pile up: overload episodes and the load at which service breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etalens import config
from etalens.functions.expressions import nan_to_null
from etalens.functions.metrics import on_time
from etalens.operators.cleaning import kept_rows, parse_timestamps

LOAD = "total_outstanding_orders"


def overload_episodes(raw: DataFrame, limit: float = config.OVERLOAD_LIMIT) -> DataFrame:
    """The longest runs of moments at which a market has more than ``limit`` open orders.

    Each order is a reading of its market's load when it was placed; the highest reading of a
    second counts.  Time without readings ends no episode.

    Runs are found per market and day, so no task sorts a whole market.  Only the runs that touch
    the first or last moment of a day, two for each day at most, are then joined across days.
    """
    readings = parse_timestamps(raw, ["created_at"]).select("market_id", "created_at", nan_to_null(LOAD).alias("load")).dropna()
    moments = readings.groupBy("market_id", "created_at").agg(F.count(F.lit(1)).alias("orders"), F.max("load").alias("load"))
    of_day = Window.partitionBy("market_id", "day").orderBy("created_at")
    over = F.col("load") > F.lit(float(limit))
    placed = moments.withColumn("day", F.to_date("created_at")).select(
        "*",
        over.alias("over"),
        F.count_if(~over).over(of_day).alias("calm_before"),
        F.lag("load").over(of_day).isNull().alias("opens_day"),
        F.lead("load").over(of_day).isNull().alias("closes_day"),
    )
    runs = placed.filter("over").groupBy("market_id", "day", "calm_before").agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.sum("orders").alias("orders"),
        F.max("load").alias("peak_outstanding"),
        F.bool_or("opens_day").alias("opens_day"),
        F.bool_or("closes_day").alias("closes_day"),
    )
    columns = ["market_id", "started_at", "ended_at", "orders", "peak_outstanding"]
    at_border = F.col("opens_day") | F.col("closes_day")

    days = Window.partitionBy("market_id").orderBy("day")
    ends = placed.filter("closes_day").select("market_id", "day", F.lag("over").over(days).alias("was_over"))
    in_order = Window.partitionBy("market_id").orderBy("started_at")
    starts = ~(F.col("opens_day") & F.coalesce("was_over", F.lit(False)))
    joined = (
        runs.filter(at_border)
        .join(ends, ["market_id", "day"])
        .withColumn("episode", F.count_if(starts).over(in_order))
        .groupBy("market_id", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("orders").alias("orders"),
            F.max("peak_outstanding").alias("peak_outstanding"),
        )
    )
    return runs.filter(~at_border).select(*columns).union(joined.select(*columns))


def load_threshold(raw: DataFrame, tolerance: float = config.ON_TIME_TOLERANCE_MIN) -> DataFrame:
    """For each market, the number of open orders above which on-time delivery drops most clearly.

    Every load that occurs splits a market's orders in two, and the z score of the difference
    between their on-time shares says how clear the split is.  Orders are first counted per market and
    load, so what is sorted are loads, not orders.  The columns are NULL where no split has a
    positive score.
    """
    error = F.col("actual_duration_mins") - F.col("estimated_total_mins")
    orders = kept_rows(raw).select("market_id", F.col(LOAD).alias("load"), error.alias("error")).dropna()
    counts = orders.groupBy("market_id", "load").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(on_time("error", tolerance)).alias("k")
    )
    market = Window.partitionBy("market_id")
    upto = market.orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    splits = counts.select(
        "market_id",
        "load",
        F.sum("n").over(upto).alias("low"),
        F.sum("k").over(upto).alias("low_on_time"),
        F.sum("n").over(market).alias("all"),
        F.sum("k").over(market).alias("all_on_time"),
    ).withColumn("high", F.col("all") - F.col("low")).withColumn("high_on_time", F.col("all_on_time") - F.col("low_on_time"))
    share = F.col("all_on_time") / F.col("all")
    spread = F.sqrt(share * (1 - share) * (1 / F.col("low") + F.try_divide(F.lit(1), F.col("high"))))
    low_share, high_share = F.col("low_on_time") / F.col("low"), F.try_divide("high_on_time", "high")
    scored = splits.select(
        "market_id",
        F.col("load").alias("threshold"),
        F.col("low").alias("orders_low"),
        F.col("high").alias("orders_high"),
        (low_share * 100).alias("on_time_low_pct"),
        (high_share * 100).alias("on_time_high_pct"),
        F.try_divide(low_share - high_share, spread).alias("z"),
    )
    found = [c for c in scored.columns if c != "market_id"]
    best = F.col("z") >= F.max("z").over(market) * (1 - config.EQUAL_SCORES)
    chosen = scored.withColumn("best", best & (F.col("z") > 0)).groupBy("market_id").agg(
        F.min(F.when(F.col("best"), F.struct(*found))).alias("s")
    )
    return chosen.select("market_id", "s.*")
