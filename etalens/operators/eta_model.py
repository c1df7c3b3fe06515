"""A model of the whole delivery time, preparation included, learned from earlier orders.

The platform's estimate covers placing and driving only.  A linear model corrects it by what is
known when an order is placed: the basket, the couriers and open orders of the market, hour,
weekday and channel, and how late past orders of the same store and the same category were.  The
history of a store or category is drawn towards the overall mean, the more so the fewer its orders.

The fit needs a fixed number of passes over the orders, each of which sends only sums to the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalens import config
from etalens.functions.expressions import clip, nan_to_null
from etalens.schemas import DRIVE_COLUMN, PLACE_COLUMN
from etalens.sources.files import run_dir

# Orders that a store or category needs for its own history to weigh as much as the overall mean.
HISTORY_WEIGHT = {"store_id": 20.0, "store_primary_category": 50.0}
CHANNELS = range(1, 8)
RIDGE = 1e-3


def _number(value: Column, most: float) -> Column:
    """A measure as the model sees it: missing as 0, outliers at the limit."""
    return F.coalesce(clip(nan_to_null(value), 0, most), F.lit(0.0))


def known_features(orders: DataFrame) -> DataFrame:
    """Add the columns ``f_*``: what is known about an order when it is placed."""
    couriers = _number(F.col("total_onshift_dashers"), 1e4)
    busy, open_orders = _number(F.col("total_busy_dashers"), 1e4), _number(F.col("total_outstanding_orders"), 1e4)
    features = {
        "place": _number(F.col(PLACE_COLUMN) / 60.0, 60),
        "place_missing": F.col(PLACE_COLUMN).isNull().cast("double"),
        "drive": _number(F.col(DRIVE_COLUMN) / 60.0, 60),
        "items": _number(F.col("total_items").cast("double"), 50),
        "distinct_items": _number(F.col("num_distinct_items").cast("double"), 30),
        "value": _number(F.col("subtotal") / 100.0, 300),
        "log_value": F.log1p(_number(F.col("subtotal") / 100.0, 1e4)),
        "dearest_item": _number(F.col("max_item_price") / 100.0, 100),
        "couriers": couriers,
        "busy": busy,
        "open_orders": open_orders,
        "busy_share": clip(busy / (couriers + 1), 0, 3),
        "orders_per_courier": clip(open_orders / (couriers + 1), 0, 5),
        **{f"hour_{k}": (F.col("hour_of_day") == k).cast("double") for k in range(24)},
        **{f"{day}": (F.col("day_of_week") == day).cast("double") for day in config.WEEKDAYS},
        **{f"channel_{k}": F.coalesce((F.col("order_protocol") == k).cast("double"), F.lit(0.0)) for k in CHANNELS},
    }
    return orders.select("*", *[value.alias(f"f_{name}") for name, value in features.items()])


def with_history(orders: DataFrame, learned_from: Column, target: str = "actual_duration_mins") -> DataFrame:
    """Add ``f_past_<key>``, the mean delivery time of the other orders of the same store and category.

    Only orders where ``learned_from`` holds count, and an order never counts for itself.  A task
    holds the histories of its stores in memory and streams the orders past them, however many.
    """
    rows = orders.withColumn("__value", F.when(learned_from, F.col(target)))
    mean = rows.agg(F.avg("__value")).scalar()
    out = rows.withColumn("__mean", F.coalesce(mean, F.lit(0.0)))
    for key, weight in HISTORY_WEIGHT.items():
        past = rows.filter(F.col("__value").isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(
            F.count("__value").alias("__n"), F.sum("__value").alias("__sum")
        )
        if key == "store_id":
            past = past.hint("shuffle_hash")
        own = F.coalesce("__value", F.lit(0.0))
        others = F.coalesce("__n", F.lit(0)) - F.col("__value").isNotNull().cast("int")
        total = F.coalesce("__sum", F.lit(0.0)) - own
        # a row without the key has no history, its own value included
        kept = F.when(F.col("__n").isNull(), F.col("__mean")).otherwise((total + weight * F.col("__mean")) / (others + weight))
        out = out.join(past, key, "left").withColumn(f"f_past_{key}", kept).drop("__n", "__sum")
    return out.drop("__value", "__mean")


def predict_delivery_times(orders: DataFrame, phases: tuple[str, str] = config.FRACTION_PHASES) -> DataFrame:
    """``id``, ``actual_duration_mins`` and ``eta_mins`` of every order of the second phase.

    ``orders`` are cleaned rows with ``id`` and ``phase``; the model is fitted on all of the first
    phase.  Predictions lie within the durations that cleaning keeps.  The model's error is centred on
    its median, which makes the mean absolute error least.  Without orders to learn from, the
    platform's estimate stands.
    """
    spark = orders.sparkSession
    first = F.col("phase") == F.lit(phases[0])
    path = run_dir(spark, "eta_features")
    # the many features come after the joins, which would shuffle them
    prepared = known_features(with_history(orders.withColumn("known", first), F.col("known")))
    inputs = sorted((c for c in prepared.columns if c.startswith("f_")), key=lambda c: c.startswith("f_past_"))
    prepared.select("id", "known", "actual_duration_mins", "estimated_total_mins", *inputs).write.parquet(path)
    stored = VectorAssembler(inputCols=inputs, outputCol="features").transform(spark.read.parquet(path))
    known, later = stored.filter("known"), stored.filter(~F.col("known"))
    if known.isEmpty():
        eta = F.coalesce(F.col("estimated_total_mins"), F.lit(config.MIN_DURATION_MIN))
    else:
        model = LinearRegression(labelCol="actual_duration_mins", predictionCol="eta", solver="normal", regParam=RIDGE).fit(known)
        error = F.col("actual_duration_mins") - F.col("eta")
        shift = model.transform(known).agg(F.percentile_approx(error, 0.5, 10_000)).first()[0]
        later, eta = model.transform(later), F.col("eta") + F.lit(shift)
    within = clip(eta, config.MIN_DURATION_MIN, config.MAX_DURATION_MIN)
    return later.select("id", "actual_duration_mins", within.alias("eta_mins"))
