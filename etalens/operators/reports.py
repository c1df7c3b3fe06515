"""Analytical reports over the cleaned delivery table.

All reports aggregate with partial (map-side) aggregation and shuffle only
group states; the small fixed domains (60 histogram bins, 7 weekdays) are
generated by Spark and joined to the aggregated groups, never to fact rows.
Table-wide values (histogram bounds, overall MAE) are scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etalens import config
from etalens.functions.expressions import (
    clip,
    in_hours,
    label_order,
    round_half_away,
    weekday_index,
)
from etalens.functions.metrics import breach, exact_median, mae, on_time, pearson, rate_pct

CORRELATION_FEATURES = (
    "actual_duration_mins",
    "estimated_total_mins",
    "total_items",
    "subtotal",
    "total_onshift_dashers",
    "total_busy_dashers",
    "total_outstanding_orders",
    "dasher_utilization",
    "abs_error",
)


def _on_time_pct(err: str = "abs_error"):
    return rate_pct(on_time(err, config.ON_TIME_TOLERANCE_MIN))


def _weekdays(spark) -> DataFrame:
    """The seven weekdays, Monday = 1."""
    names = F.array(*[F.lit(n) for n in config.WEEKDAYS])
    return spark.range(1, 8).select(
        F.col("id").cast("int").alias("day_index"),
        F.element_at(names, F.col("id").cast("int")).alias("day_of_week"),
    )


def histogram(df: DataFrame, x: str, bins: int = 60, extra: dict | None = None) -> DataFrame:
    """Equal-width histogram of column ``x`` from its observed min to max.

    Bins are left-closed and the last is closed on both sides; empty bins have
    count 0; a constant column uses the range +-0.5.  ``extra`` maps output
    names to aggregate Columns over all rows (such as the mean), repeated on
    every bin.  No rows for an empty input.
    """
    bounds_aggs = [F.min(x).alias("lo"), F.max(x).alias("hi")]
    extra = extra or {}
    bounds_aggs += [agg.alias(name) for name, agg in extra.items()]
    bounds = df.agg(*bounds_aggs)
    raw_lo, raw_hi = F.col("lo"), F.col("hi")
    same = raw_lo == raw_hi
    bounds = bounds.select(
        F.when(same, raw_lo - 0.5).otherwise(raw_lo).alias("lo"),
        F.when(same, raw_hi + 0.5).otherwise(raw_hi).alias("hi"),
        *extra.keys(),
    )
    # The one-row bounds are attached once per side as a struct column, so the
    # plan holds one scalar subquery per side rather than one per reference.
    b = bounds.select(F.struct(*bounds.columns).alias("b")).scalar()
    lo, hi = F.col("__b.lo"), F.col("__b.hi")
    index = F.least(F.floor((F.col(x) - lo) * F.lit(bins) / (hi - lo)), F.lit(bins - 1)).cast("int")
    counts = (
        df.filter(F.col(x).isNotNull())
        .select(x)
        .withColumn("__b", b)
        .select(index.alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    domain = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).withColumn("__b", b)
    width = (hi - lo) / F.lit(float(bins))
    out = (
        domain.filter(lo.isNotNull())
        .join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("bin_lo"),
            (lo + F.col("bin") * width + width).alias("bin_hi"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
            *[F.col(f"__b.{name}").alias(name) for name in extra],
        )
    )
    return out.orderBy("bin")


def duration_histogram(clean: DataFrame, bins: int = 60) -> DataFrame:
    """Delivery-duration distribution, with the overall mean and exact median."""
    return histogram(
        clean,
        "actual_duration_mins",
        bins,
        {
            "mean_mins": F.avg("actual_duration_mins"),
            "median_mins": exact_median("actual_duration_mins"),
        },
    )


def error_histogram(
    clean: DataFrame, bins: int = 60, lo: float = -40.0, hi: float = 60.0
) -> DataFrame:
    """Distribution of the signed ETA error clipped to [lo, hi]; the mean is of the unclipped error."""
    df = clean.select(
        clip("eta_error_mins", lo, hi).alias("clipped"), F.col("eta_error_mins").alias("err")
    )
    return histogram(df, "clipped", bins, {"mean_error": F.avg("err")})


def volume_by_hour(clean: DataFrame, hours: Sequence[int] = config.PEAK_HOURS_STORED) -> DataFrame:
    """Orders per observed hour of day, with the peak flag."""
    return (
        clean.groupBy("hour_of_day")
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn("is_peak", in_hours("hour_of_day", hours))
        .orderBy("hour_of_day")
    )


def volume_by_weekday(clean: DataFrame) -> DataFrame:
    """Orders per weekday, always seven rows, Monday first; a day without orders has NULL."""
    counts = clean.groupBy(weekday_index("created_at").alias("day_index")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return (
        _weekdays(clean.sparkSession)
        .join(F.broadcast(counts), "day_index", "left")
        .select("day_index", "day_of_week", "orders")
        .orderBy("day_index")
    )


def correlation_matrix(clean: DataFrame, cols: Sequence[str] = CORRELATION_FEATURES) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` in long form ``(x, y, r)``.

    Each row yields one (pair, x, y) entry per unordered pair, and a group-by
    on the pair computes the correlations with map-side partial aggregation:
    a few aggregate fields per pair keep the aggregation inside generated
    code, where one wide aggregate over every pair would not.  Each pair is
    computed once and mirrored, so r(x, y) equals r(y, x) exactly.
    """
    cols = list(cols)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.array(
        *[
            F.struct(
                F.lit(k).alias("pair"),
                F.col(cols[i]).cast("double").alias("a"),
                F.col(cols[j]).cast("double").alias("b"),
            )
            for k, (i, j) in enumerate(pairs)
        ]
    )
    stats = clean.select(F.inline(entries)).groupBy("pair").agg(pearson("a", "b").alias("r"))
    index = {pair: k for k, pair in enumerate(pairs)}
    layout = F.array(
        *[
            F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.lit(index[(min(i, j), max(i, j))]).alias("pair"))
            for i, a in enumerate(cols)
            for j, b in enumerate(cols)
        ]
    )
    grid = clean.sparkSession.range(1).select(F.inline(layout))
    return grid.join(F.broadcast(stats), "pair", "left").select("x", "y", "r")


def top_correlations(
    clean: DataFrame,
    target: str = "actual_duration_mins",
    cols: Sequence[str] = CORRELATION_FEATURES,
) -> DataFrame:
    """The other features ranked by |r| with ``target`` (ties by name, NULL last); r to 3 dp."""
    others = [c for c in cols if c != target]
    stats = clean.agg(
        *[pearson(F.col(c).cast("double"), F.col(target).cast("double")).alias(f"r{i}") for i, c in enumerate(others)]
    )
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"r{i}").alias("r")) for i, c in enumerate(others)]
    rows = stats.select(F.inline(F.array(*entries)))
    ranking = Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("feature").asc())
    return rows.select(
        F.row_number().over(ranking).cast("int").alias("rank"),
        "feature",
        round_half_away("r", 3).alias("r"),
    ).orderBy("rank")


def mae_by_hour(clean: DataFrame, hours: Sequence[int] = config.PEAK_HOURS_STORED) -> DataFrame:
    """MAE per observed hour, the peak flag, and the row-weighted overall MAE."""
    overall = clean.select(mae("eta_error_mins")).scalar()
    return (
        clean.groupBy("hour_of_day")
        .agg(F.avg("abs_error").alias("mae"))
        .select(
            "hour_of_day",
            "mae",
            in_hours("hour_of_day", hours).alias("is_peak"),
            overall.alias("overall_mae"),
        )
        .orderBy("hour_of_day")
    )


def weekday_hour_pivot(clean: DataFrame) -> DataFrame:
    """Mean duration per weekday (rows, Monday first) and hour (24 columns h00..h23)."""
    grid = (
        clean.groupBy(weekday_index("created_at").alias("day_index"))
        .pivot("hour_of_day", list(range(24)))
        .agg(F.avg("actual_duration_mins"))
    )
    grid = grid.select("day_index", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])
    return (
        _weekdays(clean.sparkSession)
        .join(F.broadcast(grid), "day_index", "left")
        .select("day_index", "day_of_week", *[f"h{h:02d}" for h in range(24)])
        .orderBy("day_index")
    )


def load_band_stats(clean: DataFrame) -> DataFrame:
    """Orders, MAE, mean duration and on-time percent per observed load band, in band order.

    Rows without a band are left out of the groups but not out of ``overall_mae``, which is
    summed up from the bands, so the orders are read once for both.
    """
    # A handful of rows: one per band, and one for the orders without a band.
    every_band = Window.partitionBy()
    return (
        clean.groupBy("order_load_band")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("abs_error").alias("mae"),
            F.avg("actual_duration_mins").alias("avg_delivery"),
            _on_time_pct().alias("on_time"),
            F.sum("abs_error").alias("error_sum"),
            F.count("abs_error").alias("error_count"),
        )
        .withColumn(
            "overall_mae",
            F.try_divide(F.sum("error_sum").over(every_band), F.sum("error_count").over(every_band)),
        )
        .filter(F.col("order_load_band").isNotNull())
        .select(
            label_order("order_load_band", config.ORDER_LOAD_LABELS).alias("band_order"),
            "order_load_band",
            "orders",
            "mae",
            "avg_delivery",
            "on_time",
            "overall_mae",
        )
        .orderBy("band_order")
    )


def value_band_stats(clean: DataFrame) -> DataFrame:
    """Delivery time and ETA accuracy per order-value band, in band order.

    Shows whether larger baskets (more to prepare and carry) miss their
    promised time more often.  Rows without a band (a zero or out-of-range
    subtotal) are left out.  orders, mean duration, MAE, on-time and breach
    percent, and the mean subtotal in dollars.
    """
    return (
        clean.filter(F.col("order_value_band").isNotNull())
        .groupBy("order_value_band")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("actual_duration_mins").alias("avg_delivery"),
            F.avg("abs_error").alias("mae"),
            _on_time_pct().alias("on_time_pct"),
            rate_pct(breach("eta_error_mins", config.BREACH_THRESHOLD_MIN)).alias("breach_pct"),
            (F.avg("subtotal") / F.lit(100.0)).alias("avg_order_value"),
        )
        .select(
            label_order("order_value_band", config.ORDER_VALUE_LABELS).alias("band_order"),
            "order_value_band",
            "orders",
            "avg_delivery",
            "mae",
            "on_time_pct",
            "breach_pct",
            "avg_order_value",
        )
        .orderBy("band_order")
    )


def top_groups(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` values of ``col`` with most rows (ties by value ascending, NULL last) and their counts."""
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias("__n"))
        .orderBy(F.col("__n").desc(), F.col(col).asc_nulls_last())
        .limit(k)
    )


def top_category_stats(clean: DataFrame, k: int = 12) -> DataFrame:
    """Speed and accuracy of the ``k`` commonest categories, fastest first."""
    stats = (
        clean.groupBy("store_primary_category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("actual_duration_mins").alias("avg_time"),
            F.avg("abs_error").alias("mae"),
            _on_time_pct().alias("on_time"),
        )
        .orderBy(F.col("orders").desc(), F.col("store_primary_category").asc_nulls_last())
        .limit(k)
    )
    return stats.orderBy(F.col("avg_time").asc(), F.col("store_primary_category").asc())


def keep_top_groups(clean: DataFrame, col: str = "store_primary_category", k: int = 12) -> DataFrame:
    """Rows whose ``col`` is among the ``k`` commonest values.

    The chosen values are at most ``k`` rows, so the semi join broadcasts a
    side whose size is bounded by ``k``.
    """
    chosen = top_groups(clean, col, k).select(col)
    return clean.join(F.broadcast(chosen), on=col, how="left_semi").select(*clean.columns)


def market_stats(clean: DataFrame) -> DataFrame:
    """Orders, mean duration, MAE, on-time percent and mean utilisation (a ratio) per market."""
    return (
        clean.groupBy("market_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("actual_duration_mins").alias("avg_time"),
            F.avg("abs_error").alias("mae"),
            _on_time_pct().alias("on_time"),
            F.avg("dasher_utilization").alias("avg_util"),
        )
        .orderBy(F.col("market_id").asc_nulls_last())
    )


def hourly_summary(clean: DataFrame) -> DataFrame:
    """Orders, MAE and mean duration per observed hour, 2 dp."""
    return (
        clean.groupBy("hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_away(F.avg("abs_error"), 2).alias("mae"),
            round_half_away(F.avg("actual_duration_mins"), 2).alias("avg_delivery"),
        )
        .orderBy("hour_of_day")
    )


def peak_share(clean: DataFrame, hours: Sequence[int] = config.PEAK_HOURS_DOCUMENTED) -> DataFrame:
    """Orders in the given peak hours and their share of all orders (percent, unrounded)."""
    peak = in_hours(F.hour("created_at"), hours)
    return clean.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(peak).alias("peak_orders"),
    ).withColumn(
        "peak_share_pct",
        F.try_divide(F.col("peak_orders").cast("double"), F.col("total_orders")) * F.lit(100.0),
    )


def extreme_hours(clean: DataFrame) -> DataFrame:
    """Slowest and fastest hour by mean duration; a tie goes to the smaller hour."""
    hourly = clean.groupBy("hour_of_day").agg(F.avg("actual_duration_mins").alias("m"))
    slow = F.max(F.struct(F.col("m"), (-F.col("hour_of_day")).alias("neg_hour")))
    fast = F.min(F.struct(F.col("m"), F.col("hour_of_day").alias("hour")))
    return hourly.agg(slow.alias("s"), fast.alias("f")).select(
        (-F.col("s.neg_hour")).cast("int").alias("slowest_hour"),
        F.col("s.m").alias("slowest_mins"),
        F.col("f.hour").cast("int").alias("fastest_hour"),
        F.col("f.m").alias("fastest_mins"),
    )


def weekday_hour_volume(clean: DataFrame) -> DataFrame:
    """Orders per (weekday, hour) cell that has orders."""
    return (
        clean.groupBy(
            weekday_index("created_at").alias("day_index"),
            F.col("day_of_week"),
            F.col("hour_of_day"),
        )
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("day_index", "hour_of_day")
    )


def approx_duration_quantiles(
    clean: DataFrame,
    by: str = "market_id",
    probs: Sequence[float] = (0.5, 0.9, 0.95, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate duration quantiles per group, for tables too large for exact ranks.

    Spark's quantile sketch keeps a bounded summary per group and merges
    partial summaries, so memory does not grow with the group; the rank error
    is at most n / ``accuracy``.  Values are actual data points.
    """
    q = F.percentile_approx("actual_duration_mins", list(probs), accuracy)
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    return (
        clean.groupBy(by)
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
        .select(by, "orders", *[F.col("__q").getItem(i).alias(n) for i, n in enumerate(names)])
        .orderBy(F.col(by).asc_nulls_last())
    )
