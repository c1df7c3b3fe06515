"""Schemas of the order tables: raw export, cleaned table and warehouse table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of the platform's order export, in file order.
RAW_FIELDS = (
    ("market_id", T.IntegerType()),
    ("created_at", T.StringType()),
    ("actual_delivery_time", T.StringType()),
    ("store_id", T.IntegerType()),
    ("store_primary_category", T.StringType()),
    ("order_protocol", T.IntegerType()),
    ("total_items", T.IntegerType()),
    ("subtotal", T.IntegerType()),
    ("num_distinct_items", T.IntegerType()),
    ("min_item_price", T.IntegerType()),
    ("max_item_price", T.IntegerType()),
    ("total_onshift_dashers", T.DoubleType()),
    ("total_busy_dashers", T.DoubleType()),
    ("total_outstanding_orders", T.DoubleType()),
    ("estimated_order_place_duration", T.IntegerType()),
    ("estimated_store_to_consumer_driving_duration", T.DoubleType()),
)
RAW_COLUMNS = tuple(name for name, _ in RAW_FIELDS)
TIME_COLUMNS = ("created_at", "actual_delivery_time")

# The export as text times (how it is read from CSV).
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# The export with both times typed as timestamps without zone.
RAW_TYPED_SCHEMA = T.StructType(
    [T.StructField(n, T.TimestampNTZType() if n in TIME_COLUMNS else t, True) for n, t in RAW_FIELDS]
)

INT_COLUMNS = tuple(n for n, t in RAW_FIELDS if isinstance(t, T.IntegerType))
DOUBLE_COLUMNS = tuple(n for n, t in RAW_FIELDS if isinstance(t, T.DoubleType))
COURIER_COLUMNS = ("total_onshift_dashers", "total_busy_dashers", "total_outstanding_orders")
DRIVE_COLUMN = "estimated_store_to_consumer_driving_duration"
PLACE_COLUMN = "estimated_order_place_duration"

# The 13 numeric columns summarised before cleaning.
NUMERIC_PROFILE_COLUMNS = (
    "market_id",
    "store_id",
    "order_protocol",
    "total_items",
    "subtotal",
    "num_distinct_items",
    "min_item_price",
    "max_item_price",
    "total_onshift_dashers",
    "total_busy_dashers",
    "total_outstanding_orders",
    "estimated_order_place_duration",
    "estimated_store_to_consumer_driving_duration",
)

# Columns the cleaning job adds, in output order.
CLEAN_FEATURE_FIELDS = (
    ("actual_duration_mins", T.DoubleType()),
    ("estimated_total_mins", T.DoubleType()),
    ("hour_of_day", T.IntegerType()),
    ("day_of_week", T.StringType()),
    ("month", T.IntegerType()),
    ("month_name", T.StringType()),
    ("is_peak", T.BooleanType()),
    ("dasher_utilization", T.DoubleType()),
    ("eta_error_mins", T.DoubleType()),
    ("abs_error", T.DoubleType()),
    ("order_value_band", T.StringType()),
    ("order_load_band", T.StringType()),
)
CLEAN_SCHEMA = T.StructType(
    list(RAW_TYPED_SCHEMA.fields) + [T.StructField(n, t, True) for n, t in CLEAN_FEATURE_FIELDS]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

# The 27-column warehouse table "deliveries".
WAREHOUSE_FIELDS = (
    ("id", T.LongType()),
    ("market_id", T.IntegerType()),
    ("created_at", T.TimestampNTZType()),
    ("actual_delivery_time", T.TimestampNTZType()),
    ("store_id", T.IntegerType()),
    ("store_primary_category", T.StringType()),
    ("order_protocol", T.IntegerType()),
    ("total_items", T.IntegerType()),
    ("subtotal", T.IntegerType()),
    ("num_distinct_items", T.IntegerType()),
    ("min_item_price", T.IntegerType()),
    ("max_item_price", T.IntegerType()),
    ("total_onshift_dashers", T.DoubleType()),
    ("total_busy_dashers", T.DoubleType()),
    ("total_outstanding_orders", T.DoubleType()),
    ("estimated_order_place_duration", T.IntegerType()),
    ("estimated_store_to_consumer_driving_duration", T.DoubleType()),
    ("actual_duration_min", T.DoubleType()),
    ("estimated_total_duration", T.DoubleType()),
    ("eta_error_min", T.DoubleType()),
    ("hour_of_day", T.IntegerType()),
    ("day_of_week", T.StringType()),
    ("is_weekend", T.BooleanType()),
    ("is_peak_hour", T.BooleanType()),
    ("dasher_util_ratio", T.DoubleType()),
    ("is_on_time", T.BooleanType()),
    ("is_eta_breach", T.BooleanType()),
)
WAREHOUSE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in WAREHOUSE_FIELDS])
WAREHOUSE_COLUMNS = tuple(n for n, _ in WAREHOUSE_FIELDS)

# The same columns in the order in which the loaded table stores them.
LOADED_COLUMNS = ("id", "market_id", "store_id", "store_primary_category", "order_protocol", *TIME_COLUMNS) + tuple(
    n for n, _ in WAREHOUSE_FIELDS[7:]
)
LOADED_SCHEMA = T.StructType([WAREHOUSE_SCHEMA[n] for n in LOADED_COLUMNS])

# Lines of the daily export files.
FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Parsed feed records: where they came from, then the typed export columns.
FEED_ORDER_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
    + list(RAW_TYPED_SCHEMA.fields)
)

# Records of the feed that did not parse.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("record", T.StringType(), True),
    ]
)


def type_name(data_type: T.DataType) -> str:
    """Short SQL type name, such as 'int', 'double' or 'timestamp_ntz'."""
    return data_type.simpleString()
