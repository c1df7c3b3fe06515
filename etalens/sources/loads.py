"""Loading new orders into the warehouse table, each exactly once.

A ledger table beside the warehouse remembers every record that was loaded, by a fingerprint of
its 16 fields, so a record that is sent again adds nothing.

New rows are first stored with their final ids.  Then the table's property ``etalens.pending`` names
their folder, and the rows that the table lacks are appended, by id.  A load that stops before the
property is set has changed nothing; one that stops later is completed by the next load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etalens.operators import cleaning, ranking
from etalens.operators.features import to_warehouse
from etalens.schemas import DOUBLE_COLUMNS, RAW_COLUMNS
from etalens.sources.warehouse import MAX_CATEGORY_CHARS, cast_to_schema, table_replace

PENDING = "etalens.pending"
LEDGER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("fingerprint", "load")])


def ledger_name(name: str) -> str:
    return f"{name}_ledger"


def start_ledger(spark: SparkSession, name: str, path: str) -> None:
    """An empty ledger for the table ``name``, in place of any earlier one."""
    table_replace(spark.createDataFrame([], LEDGER_SCHEMA), ledger_name(name), path, LEDGER_SCHEMA)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per set of equal records, with its ``fingerprint``; NULLs equal each other."""
    # adding 0.0 makes a negative zero a plain one, which it equals
    fields = [(F.col(c) + F.lit(0.0)).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in RAW_COLUMNS]
    once = records.select(*fields).distinct()
    return once.withColumn("fingerprint", F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256))


def _pending(spark: SparkSession, name: str) -> str:
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return properties.get(PENDING, "")


def _append_missing(rows: DataFrame, name: str, key: str, scope) -> None:
    """Append the rows whose ``key`` the table's rows in ``scope`` lack."""
    table = rows.sparkSession.table(name)
    rows.join(table.filter(scope).select(key), key, "left_anti").select(*table.columns).write.insertInto(name)


def finish_pending_load(spark: SparkSession, name: str) -> None:
    """Append what a stored load has not yet added to the table and the ledger; does nothing if none is open."""
    load = _pending(spark, name)
    if not load:
        return
    rows = spark.read.parquet(f"{load}/rows")
    first = rows.agg(F.min("id")).first()[0]
    if first is not None:
        _append_missing(rows, name, "id", F.col("id") >= first)
    _append_missing(spark.read.parquet(f"{load}/seen"), ledger_name(name), "fingerprint", F.col("load") == load)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{PENDING}' = '')")


def stage_load(spark: SparkSession, records: DataFrame, name: str, path: str) -> None:
    """Store under ``path`` what ``records`` add to the table: ``rows``, ``rejected`` and the records ``seen``.

    Records that the ledger does not hold are cleaned together, with fill values of their own.
    Orders whose category is longer than the table allows are rejected, not cut.  The others get the
    ids after the table's highest, by order time.
    """
    known = spark.table(ledger_name(name)).select("fingerprint")
    distinct_records(records).join(known, "fingerprint", "left_anti").withColumn("load", F.lit(path)).write.parquet(f"{path}/seen")
    cleaning.clean_deliveries(spark.read.parquet(f"{path}/seen").select(*RAW_COLUMNS)).write.parquet(f"{path}/cleaned")
    cleaned = spark.read.parquet(f"{path}/cleaned")
    too_long = F.char_length("store_primary_category") > MAX_CATEGORY_CHARS
    cleaned.filter(too_long).write.parquet(f"{path}/rejected")
    table = spark.table(name)
    highest = table.agg(F.max("id")).first()[0] or 0
    rows = to_warehouse(ranking.clean_with_ids(cleaned.filter(~too_long))).withColumn("id", F.col("id") + F.lit(highest))
    cast_to_schema(rows, table.schema).write.parquet(f"{path}/rows")


def load_orders(spark: SparkSession, records: DataFrame, name: str, path: str) -> DataFrame:
    """Add to the table ``name`` the orders among ``records`` that it has not yet loaded; returns the table.

    ``path`` is a new folder for this load.  Loads of one table run one after the other.
    """
    finish_pending_load(spark, name)
    stage_load(spark, records, name, path)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{PENDING}' = '{path}')")
    finish_pending_load(spark, name)
    return spark.table(name)
