"""Orders that the warehouse holds several times under different ids, merged into one row each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalens.operators.features import recompute_stored_columns
from etalens.schemas import RAW_COLUMNS

# Rows that agree in these columns are one order; the others may differ between loads.
ORDER_IDENTITY = (
    "store_id",
    "created_at",
    "actual_delivery_time",
    "total_items",
    "subtotal",
    "num_distinct_items",
    "min_item_price",
    "max_item_price",
    "estimated_order_place_duration",
)


def merge_double_loads(rows: DataFrame) -> DataFrame:
    """One row per order, with the columns of ``rows``.

    NULLs equal each other.  An order held once keeps its row.  Of several copies the lowest id
    stays, each other raw column takes its first value in id order that is not NULL, and the stored
    columns are computed from the merged ones.
    """
    others = [c for c in RAW_COLUMNS if c not in ORDER_IDENTITY]
    stored = [c for c in rows.columns if c not in RAW_COLUMNS and c != "id"]
    merged = rows.groupBy(*ORDER_IDENTITY).agg(
        F.count(F.lit(1)).alias("__copies"),
        F.min("id").alias("id"),
        F.min_by(F.struct(*stored), "id").alias("__stored"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in others],
    )
    once = F.col("__copies") == 1
    return recompute_stored_columns(merged).select(
        *[F.when(once, F.col(f"__stored.{c}")).otherwise(F.col(c)).alias(c) if c in stored else c for c in rows.columns]
    )
