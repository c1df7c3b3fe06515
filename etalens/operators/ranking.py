"""Exact global ordering at scale: surrogate ids, chronological ranks and splits.

A global ``row_number()`` over an unpartitioned window moves every row into a
single task.  Instead the rows are range-partitioned on the sort key (Spark
samples the key to pick balanced boundaries), sorted within each range, and
numbered locally; a range's offset is the number of rows in all earlier
ranges.  The offsets table has one row per range, so its size is bounded by
the number of ranges chosen here, never by the data, and it is broadcast.

A unique tie-breaker taken from the scan position is appended to the key, so
that even a heavy group of identical keys (say a third of all rows sharing one
order time) is spread over several ranges instead of landing in one task.

Each row's range and position within it are computed in the task that sorts
the range and stored with the row, in one write to the shared folder.
Counting and numbering then read those stored values, so they agree even
when a shuffle is re-executed or adaptively coalesced, and the write cuts the
lineage: a lost executor recomputes from the stored rows, not from the
source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etalens import config
from etalens.functions.expressions import col_
from etalens.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from etalens.sources.files import run_dir

_TIE = "__tie"
_RANGE = "__range"
_POS = "__pos"
_COUNT = "__count"
_OFFSET = "__offset"
_TOTAL = "__total"


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return int(num_ranges)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "rn",
    total_name: str | None = None,
    num_ranges: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n in the order of ``order_by`` (ascending, nulls first unless the Column says otherwise).

    Rows that tie on every key are numbered consecutively in scan order.  With
    ``total_name`` the row count n is added too.  The sorted rows are written
    once to a fresh folder under the session's checkpoint directory, with the
    columns ``keep`` alone if these are given.
    """
    spark = df.sparkSession
    kept = df.columns if keep is None else list(keep)
    keys = [col_(c) for c in order_by] + [F.col(_TIE)]
    path = run_dir(spark, "numbering")
    (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(_num_ranges(df, num_ranges), *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_RANGE, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_RANGE).cast("bigint"), 33))
        .select(*kept, _RANGE, _POS)
        .write.parquet(path)
    )
    stored = spark.read.parquet(path)
    counts = stored.groupBy(_RANGE).agg(F.count(F.lit(1)).alias(_COUNT))
    every_range = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        F.col(_RANGE),
        (F.sum(_COUNT).over(every_range) - F.col(_COUNT)).alias(_OFFSET),
        F.sum(_COUNT).over(Window.partitionBy()).alias(_TOTAL),
    )
    out = stored.join(F.broadcast(offsets), _RANGE).withColumn(name, F.col(_OFFSET) + F.col(_POS) + F.lit(1))
    if total_name:
        out = out.withColumn(total_name, F.col(_TOTAL))
    return out.select(*kept, name, *([total_name] if total_name else []))


def assign_ids(clean: DataFrame, num_ranges: int | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Dense surrogate ``id`` 1..n by order time, then the raw columns in file order (nulls first).

    Identical rows take consecutive ids.  The result does not depend on how
    the input is partitioned.  ``keep`` names the columns to return beside
    the id, by default all.
    """
    # a filled drive time can equal a genuine one; the estimate then still tells the rows apart
    order = ["created_at", *RAW_COLUMNS, *(c for c in ["estimated_total_mins"] if c in clean.columns)]
    out = global_row_number(clean, order, name="id", num_ranges=num_ranges, keep=keep)
    return out.select("id", *(clean.columns if keep is None else keep))


def chronological_rank(
    df: DataFrame,
    order_by: Sequence[str] = ("created_at", "id"),
    num_ranges: int | None = None,
) -> DataFrame:
    """``rn`` = global position by order time (ties by id), and ``total`` = n on every row."""
    return global_row_number(df, order_by, name="rn", total_name="total", num_ranges=num_ranges)


def rank_of_chronological_ids(ids: DataFrame) -> DataFrame:
    """``rn`` and ``total`` for rows whose ``id`` came from :func:`assign_ids`.

    Those ids are dense and follow order time first, so the position by
    (order time, id) is the id itself and n is the largest id: no second
    sort is needed, and n is one scalar aggregate.
    """
    total = ids.agg(F.max("id")).scalar()
    return ids.withColumn("rn", F.col("id")).withColumn("total", total)


def split_midpoint(ranked: DataFrame, phases: Sequence[str] = config.MIDPOINT_PHASES) -> DataFrame:
    """``phase`` = first label for rn <= floor(n / 2), else the second (an odd middle row goes second)."""
    cut = F.floor(F.col("total") / F.lit(2))
    return ranked.withColumn(
        "phase", F.when(F.col("rn") <= cut, F.lit(phases[0])).otherwise(F.lit(phases[1]))
    )


def split_fraction(
    ranked: DataFrame,
    fraction: float = 0.6,
    phases: Sequence[str] = config.FRACTION_PHASES,
) -> DataFrame:
    """``phase`` = first label for the first floor(fraction x n) rows, else the second."""
    cut = F.floor(F.col("total") * F.lit(float(fraction)))
    return ranked.withColumn(
        "phase", F.when(F.col("rn") <= cut, F.lit(phases[0])).otherwise(F.lit(phases[1]))
    )


def clean_with_ids(clean: DataFrame, num_ranges: int | None = None, keep: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Cleaned rows with their surrogate id, columns: id then those of ``keep``, by default all 28."""
    return assign_ids(clean.select(*CLEAN_COLUMNS), num_ranges, keep)
