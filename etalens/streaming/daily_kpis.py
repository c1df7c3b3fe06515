"""ETA KPIs per market and order day, brought up to date with every arrival of export files.

Each micro-batch of the export feed adds the orders that no earlier batch had.  A record that is
sent again adds nothing, and one that comes late is counted on the day of its order, however old.

Two datasets grow under the output folder, both by micro-batch:

* ``orders_counted``: one row per counted order, sorted by day, so that the search for orders
  counted before reads little more than the days that the new files touch;
* ``daily_totals``: after each batch, the sums of all days so far.  They follow from those of the
  batch before and the new orders alone, and give the KPIs by division.

A restarted stream repeats the batch it left unfinished.  That batch writes its own folders anew and
reads only those of earlier ones, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from etalens import config
from etalens.functions.metrics import breach, on_time
from etalens.operators import cleaning, features
from etalens.sources.loads import distinct_records
from etalens.streaming import feed_stream

COUNTED = "orders_counted"
TOTALS = "daily_totals"
COUNTED_SCHEMA = "market_id int, order_day date, fingerprint string, actual_duration_mins double, eta_error_mins double, batch_id bigint"
TOTALS_SCHEMA = (
    "market_id int, order_day date, orders bigint, delivery_seconds double, with_error bigint, "
    "error_seconds double, on_time bigint, breaches bigint, batch_id bigint"
)


def delivered_orders(records: DataFrame) -> DataFrame:
    """The orders among ``records`` delivered within 5 to 120 minutes, each once, with day, duration and ETA error."""
    measured = (
        distinct_records(records)
        .transform(features.actual_duration)
        .transform(features.estimated_duration)
        .transform(features.eta_error)
        .transform(cleaning.filter_duration)
    )
    return measured.select(
        "market_id", F.to_date("created_at").alias("order_day"), "fingerprint", "actual_duration_mins", "eta_error_mins"
    )


def _seconds(minutes: Column) -> Column:
    """Times are whole seconds as a rule, whose sums are exact and so the same in any order of arrival."""
    return F.round(minutes * F.lit(60.0), 3)


def _daily_totals(orders: DataFrame) -> DataFrame:
    err = F.col("eta_error_mins")
    return orders.groupBy("market_id", "order_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(_seconds(F.col("actual_duration_mins"))).alias("delivery_seconds"),
        F.count(err).alias("with_error"),
        F.sum(_seconds(F.abs(err))).alias("error_seconds"),
        F.count_if(on_time(err, config.ON_TIME_TOLERANCE_MIN)).alias("on_time"),
        F.count_if(breach(err, config.BREACH_THRESHOLD_MIN)).alias("breaches"),
    )


def _of_earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") < F.lit(batch_id))


def not_counted(orders: DataFrame, before: DataFrame) -> DataFrame:
    """The ``orders`` that are not among those counted ``before``, ranged and sorted by day.

    What was counted before grows with every arrival, so it is merged where it lies and never gathered
    for a broadcast.  The ranges are found from a sample of days and short hashes, not of fingerprints.
    """
    key = ["order_day", "fingerprint"]
    return (
        orders.join(before.select(*key).hint("merge"), key, "left_anti")
        .repartitionByRange("order_day", F.xxhash64("fingerprint"))
        .sortWithinPartitions(*key)
    )


def add_arrivals(records: DataFrame, output_dir: str, batch_id: int) -> None:
    """Count the orders of micro-batch ``batch_id`` that are new, and write the totals that hold after it."""
    spark = records.sparkSession
    counted, totals = f"{output_dir}/{COUNTED}", f"{output_dir}/{TOTALS}"
    orders = delivered_orders(records)
    # a batch touches a few days; there are never more than the calendar has
    days = [r["order_day"] for r in orders.select("order_day").distinct().collect()]
    before = _of_earlier_batches(spark, counted, COUNTED_SCHEMA, batch_id).filter(F.col("order_day").isin(days))
    not_counted(orders, before).write.mode("overwrite").parquet(f"{counted}/batch_id={batch_id}")
    added = _daily_totals(spark.read.schema(COUNTED_SCHEMA).parquet(f"{counted}/batch_id={batch_id}"))
    last = _of_earlier_batches(spark, totals, TOTALS_SCHEMA, batch_id).filter(F.col("batch_id") == F.lit(batch_id - 1))
    sums = [c for c in added.columns if c not in ("market_id", "order_day")]
    (
        last.drop("batch_id")
        .unionByName(added)
        .groupBy("market_id", "order_day")
        .agg(*[F.sum(c).alias(c) for c in sums])
        # one row per market and day: a single file, which readers see whole or not at all
        .coalesce(1)
        .write.mode("overwrite")
        .parquet(f"{totals}/batch_id={batch_id}")
    )


def start_daily_kpis(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, **options
) -> StreamingQuery:
    """Ingest the files that land in ``landing_dir`` and keep the KPIs current; returns the running query.

    ``options`` are those of :func:`etalens.streaming.feed_stream.start_feed_stream`, which stores the
    ingested orders in the same output folder.  ``output_dir`` and ``checkpoint_dir`` belong together.
    """
    def count(records: DataFrame, batch_id: int) -> None:
        add_arrivals(records, output_dir, batch_id)

    return feed_stream.start_feed_stream(spark, landing_dir, output_dir, checkpoint_dir, on_orders=count, **options)


def daily_kpis(spark: SparkSession, output_dir: str) -> DataFrame:
    """The KPIs per market and order day after the last finished batch; a missing market is a group of its own."""
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{output_dir}/{TOTALS}")
    latest = totals.filter(F.col("batch_id") == totals.agg(F.max("batch_id")).scalar())
    percent = F.lit(100.0) / F.col("orders")
    return latest.select(
        "market_id",
        "order_day",
        "orders",
        (F.col("delivery_seconds") / F.col("orders") / F.lit(60.0)).alias("avg_delivery_mins"),
        (F.try_divide(F.col("error_seconds"), F.col("with_error")) / F.lit(60.0)).alias("mae"),
        (F.col("on_time") * percent).alias("on_time_pct"),
        (F.col("breaches") * percent).alias("breach_pct"),
    )
