"""The three order tables as the jobs read them, and the cleaned table built from the export.

Every job takes the folder that holds the tables (``<name>.parquet`` each),
so the same job runs on any copy of the data.  Columns are selected by
name, never by position, and cast to the declared types, so a table written
with another column order or a narrower type reads the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etalens.operators import cleaning, ranking
from etalens.operators.features import to_warehouse, warehouse_measures
from etalens.schemas import CLEAN_COLUMNS, FEED_LINES_SCHEMA, RAW_SCHEMA, WAREHOUSE_SCHEMA
from etalens.sources.files import read_table

RAW_TABLE = "delivery_orders"
WAREHOUSE_TABLE = "warehouse_deliveries"
FEED_TABLE = "order_feed_lines"


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order export: 16 columns in file order, times still text."""
    return _typed(read_table(spark, data_dir, RAW_TABLE), RAW_SCHEMA)


def warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded warehouse table, 27 columns in declared order."""
    return _typed(read_table(spark, data_dir, WAREHOUSE_TABLE), WAREHOUSE_SCHEMA)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the daily export files."""
    return _typed(read_table(spark, data_dir, FEED_TABLE), FEED_LINES_SCHEMA)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned 28-column delivery table of the raw export."""
    return cleaning.clean_deliveries(raw_orders(spark, data_dir))


def cleaned_with_ids(spark: SparkSession, data_dir: str, keep: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Cleaned rows with their dense chronological surrogate id; only the columns ``keep`` are stored."""
    return ranking.clean_with_ids(cleaned(spark, data_dir), keep=keep)


def built_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-column warehouse rows built from the raw export, ids included."""
    return to_warehouse(cleaned_with_ids(spark, data_dir))


def built_warehouse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse rows built from the raw export without ids, for reports that never read ``id``.

    Numbering rows needs a global range shuffle; reports that only group
    and average the stored measures skip it.
    """
    return warehouse_measures(cleaned(spark, data_dir))
