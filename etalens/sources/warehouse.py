"""The warehouse table "deliveries": replacing it whole, constraint audit, defaults and lookup layout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etalens.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA

# The longest category and weekday that the table takes, in characters.
MAX_CATEGORY_CHARS = 100
MAX_WEEKDAY_CHARS = 15

# What the audit of the declared constraints reads, beside the id.
AUDITED_COLUMNS = ("store_id", "created_at", "store_primary_category", "day_of_week")

# Declared defaults of the table for columns a source does not have at all.
COLUMN_DEFAULTS = {
    "store_primary_category": ("Unknown", T.StringType()),
    "total_items": (0, T.IntegerType()),
    "subtotal": (0, T.IntegerType()),
    "num_distinct_items": (0, T.IntegerType()),
    "min_item_price": (0, T.IntegerType()),
    "max_item_price": (0, T.IntegerType()),
}


def cast_to_schema(df: DataFrame, schema: T.StructType = WAREHOUSE_SCHEMA) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_replace(df: DataFrame, name: str, path: str, schema: T.StructType = WAREHOUSE_SCHEMA) -> DataFrame:
    """Replace the rows and columns of the catalog table ``name``; returns the table.

    The rows are written to the new folder ``path``, and only then does the catalog point the
    table there.  Until that moment the table keeps its earlier rows, which ``df`` may read, and a
    failed run leaves them in place.  The folder of the earlier rows stays for those still reading it.
    """
    spark = df.sparkSession
    cast_to_schema(df, schema).write.parquet(path)
    wanted = [(f.name, f.dataType) for f in schema.fields]
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema.fields] == wanted:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{column}` {kind.simpleString()}" for column, kind in wanted)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")
    return spark.table(name)


def apply_defaults(df: DataFrame, defaults: Mapping[str, tuple] = COLUMN_DEFAULTS) -> DataFrame:
    """Add each column of ``defaults`` that ``df`` lacks entirely, set to its default.

    A column that is present keeps its values, NULLs included: a default
    applies to an omitted column, not to an explicit NULL.
    """
    out = df
    for name, (value, dtype) in defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, F.lit(value).cast(dtype))
    return out


def constraint_violations(wh: DataFrame) -> DataFrame:
    """Violations of the table's declared constraints, one row per rule (all six, 0 when none)."""
    cat_len = F.char_length(F.col("store_primary_category"))
    day_len = F.char_length(F.col("day_of_week"))
    stats = wh.agg(
        F.count_if(F.col("id").isNull()).alias("id_not_null"),
        (F.count("id") - F.count_distinct("id")).alias("id_unique"),
        F.count_if(F.col("store_id").isNull()).alias("store_id_not_null"),
        F.count_if(F.col("created_at").isNull()).alias("created_at_not_null"),
        F.count_if(cat_len > MAX_CATEGORY_CHARS).alias("category_max_100"),
        F.count_if(day_len > MAX_WEEKDAY_CHARS).alias("day_of_week_max_15"),
    )
    rules = stats.columns
    return stats.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules]
            )
        )
    )


def layout_for_lookup(
    wh: DataFrame,
    path: str,
    num_ranges: int | None = None,
    bloom_columns: tuple[str, ...] = ("store_id", "store_primary_category"),
) -> None:
    """Write the warehouse rows so that lookups read only what they need.

    Files are partitioned by market (a market filter prunes whole folders);
    within a market rows are range-partitioned and sorted by order time, so
    each file and row group covers a narrow time span and Parquet min/max
    statistics skip row groups for time, hour and peak filters.  The id is
    the last key, so many orders of one market and time spread over files.  Bloom
    filters on store and category let point lookups skip row groups too.
    """
    spark = wh.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        wh.repartitionByRange(n, "market_id", "created_at", "id")
        .sortWithinPartitions("market_id", "created_at")
        .write.mode("overwrite")
        .partitionBy("market_id")
    )
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset written by :func:`layout_for_lookup` back into the warehouse schema and column order."""
    df = spark.read.schema(WAREHOUSE_SCHEMA).parquet(path)
    return df.select(*WAREHOUSE_COLUMNS)
