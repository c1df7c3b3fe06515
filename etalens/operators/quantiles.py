"""Exact quantiles of several columns at once, without one task holding a column's values.

The columns are unpivoted to (column_name, value) and reduced to value counts
(a hot value collapses to one row in the map-side combine).  The counts are
range-partitioned on (column_name, value), sorted, and stored with their
range index and position in one write; each range is then summed locally and
offset by the weight of the earlier ranges of its column (one row per range
and column, broadcast).  Every value thus knows the ranks [start, end) it
covers, and the order statistics a quantile needs are picked by a filter.

Interpolation is linear between order statistics: with n values and
h = p x (n - 1), the quantile is x[floor(h)] + (h - floor(h)) x (x[ceil(h)] - x[floor(h)]).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etalens.sources.files import run_dir

_RANGE = "__range"
_POS = "__pos"


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    num_ranges: int | None = None,
) -> DataFrame:
    """Rows (column_name, p, value): the exact interpolated quantile p of each column, nulls skipped.

    A column with no values has no rows.
    """
    spark = df.sparkSession
    ranges = int(num_ranges or spark.conf.get("spark.sql.shuffle.partitions"))
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    counts = (
        df.select(F.inline(entries))
        .where(F.col("v").isNotNull())
        .groupBy("column_name", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    path = run_dir(spark, "quantiles")
    (
        counts.repartitionByRange(ranges, "column_name", "v")
        .sortWithinPartitions("column_name", "v")
        .withColumn(_RANGE, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .write.parquet(path)
    )
    stored = spark.read.parquet(path)

    running = Window.partitionBy(_RANGE, "column_name").orderBy(_POS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = stored.withColumn("__cum", F.sum("c").over(running))
    per_range = stored.groupBy(_RANGE, "column_name").agg(F.sum("c").alias("__w"))
    earlier = Window.partitionBy("column_name").orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        _RANGE,
        "column_name",
        F.coalesce(F.sum("__w").over(earlier), F.lit(0)).alias("__off"),
        F.sum("__w").over(Window.partitionBy("column_name")).alias("__n"),
    )
    ranked = local.join(F.broadcast(offsets), [_RANGE, "column_name"]).select(
        "column_name",
        "v",
        (F.col("__off") + F.col("__cum") - F.col("c")).alias("__start"),
        (F.col("__off") + F.col("__cum")).alias("__end"),
        "__n",
    )
    wanted = F.array(*[F.lit(float(p)) for p in probs])
    h = F.col("p") * (F.col("__n") - F.lit(1))
    lo, hi = F.floor(h), F.ceil(h)
    covers_lo = (lo >= F.col("__start")) & (lo < F.col("__end"))
    covers_hi = (hi >= F.col("__start")) & (hi < F.col("__end"))
    picked = (
        ranked.select("*", F.explode(wanted).alias("p"))
        .where(covers_lo | covers_hi)
        .select("column_name", "p", h.alias("h"), F.when(covers_lo, F.col("v")).alias("v_lo"),
                F.when(covers_hi, F.col("v")).alias("v_hi"))
    )
    return (
        picked.groupBy("column_name", "p")
        .agg(F.max("h").alias("h"), F.max("v_lo").alias("v_lo"), F.max("v_hi").alias("v_hi"))
        .select(
            "column_name",
            "p",
            (F.col("v_lo") + (F.col("h") - F.floor("h")) * (F.col("v_hi") - F.col("v_lo"))).alias("value"),
        )
    )
