"""Helpers for tests: building raw export rows and comparing results."""

from __future__ import annotations

import math

from etalens.schemas import RAW_COLUMNS, RAW_SCHEMA

_DEFAULTS = {
    "market_id": 1,
    "created_at": "2015-02-02 12:00:00",
    "actual_delivery_time": "2015-02-02 12:40:00",
    "store_id": 100,
    "store_primary_category": "pizza",
    "order_protocol": 1,
    "total_items": 2,
    "subtotal": 2000,
    "num_distinct_items": 2,
    "min_item_price": 500,
    "max_item_price": 1500,
    "total_onshift_dashers": 10.0,
    "total_busy_dashers": 5.0,
    "total_outstanding_orders": 8.0,
    "estimated_order_place_duration": 300,
    "estimated_store_to_consumer_driving_duration": 600.0,
}


def raw_row(**changes):
    """One export row: plausible defaults with ``changes`` applied."""
    row = dict(_DEFAULTS)
    row.update(changes)
    return tuple(row[c] for c in RAW_COLUMNS)


def write_raw(spark, folder, rows):
    """Write ``rows`` as the table delivery_orders under ``folder``."""
    spark.createDataFrame(rows, RAW_SCHEMA).write.mode("overwrite").parquet(f"{folder}/delivery_orders.parquet")


def close(a, b, rel=1e-6):
    """Values equal, floats within a relative tolerance."""
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_close(got, expected):
    """Two lists of rows equal as multisets, floats within tolerance."""
    def key(r):
        return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in r)

    got_s, exp_s = sorted(map(tuple, got), key=key), sorted(map(tuple, expected), key=key)
    if len(got_s) != len(exp_s):
        return False
    return all(len(g) == len(e) and all(close(x, y) for x, y in zip(g, e)) for g, e in zip(got_s, exp_s))
