"""Replacing and extending the warehouse table: nothing is lost when a run stops, and nothing is added twice."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from etalens.operators.cleaning import parse_timestamps
from etalens.operators.double_loads import ORDER_IDENTITY, merge_double_loads
from etalens.operators.features import recompute_stored_columns
from etalens.plans import jobs, tables
from etalens.schemas import LOADED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from etalens.sources import files, loads, warehouse

from helpers import raw_row


def _records(spark, *rows):
    return parse_timestamps(spark.createDataFrame(rows, RAW_SCHEMA))


@pytest.fixture()
def table(spark):
    """An empty warehouse table with its ledger."""
    name = f"loads_{id(object())}"
    warehouse.table_replace(spark.createDataFrame([], LOADED_SCHEMA), name, files.run_dir(spark, name), LOADED_SCHEMA)
    loads.start_ledger(spark, name, files.run_dir(spark, name))
    yield name
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"DROP TABLE {loads.ledger_name(name)}")


def _load(spark, table, *rows):
    return loads.load_orders(spark, _records(spark, *rows), table, files.run_dir(spark, "load"))


def test_a_failed_replacement_leaves_the_earlier_rows(spark, table):
    _load(spark, table, raw_row())
    broken = spark.table(table).withColumn("id", F.raise_error(F.lit("made to fail")).cast("bigint"))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.table_replace(broken, table, files.run_dir(spark, "broken"), LOADED_SCHEMA)
    assert spark.table(table).count() == 1


def test_a_table_can_be_replaced_from_its_own_rows(spark, table):
    _load(spark, table, raw_row(), raw_row(store_id=7))
    for _ in range(2):
        rows = recompute_stored_columns(spark.table(table).withColumn("is_on_time", F.lit(None).cast("boolean")))
        out = warehouse.table_replace(rows, table, files.run_dir(spark, "again"), LOADED_SCHEMA)
        assert [(r.id, r.is_on_time) for r in out.orderBy("id").collect()] == [(1, False), (2, False)]


def test_records_are_loaded_once_and_ids_continue(spark, table):
    first = [raw_row(), raw_row(), raw_row(created_at="2015-02-02 11:00:00", actual_delivery_time="2015-02-02 11:30:00", market_id=None)]
    rejected, outlier = raw_row(store_primary_category="é" * 101), raw_row(actual_delivery_time="2015-02-02 12:01:00")
    _load(spark, table, *first, rejected, outlier)
    kept = raw_row(store_primary_category="é" * 100)
    out = _load(spark, table, outlier, kept, *first[::-1], rejected)
    got = [(r.id, r.created_at.hour, r.market_id, len(r.store_primary_category)) for r in out.orderBy("id").collect()]
    assert got == [(1, 11, 1, 5), (2, 12, 1, 5), (3, 12, 1, 100)]


@pytest.mark.parametrize("appended", [0, 1, 2])
def test_a_load_that_stopped_is_completed_by_the_next(spark, table, appended):
    """The load stops after its property is set, with some of its rows already in the table."""
    records = _records(spark, raw_row(), raw_row(store_id=7))
    path = files.run_dir(spark, "stopped")
    loads.stage_load(spark, records, table, path)
    assert spark.table(table).count() == 0
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{loads.PENDING}' = '{path}')")
    spark.read.parquet(f"{path}/rows").filter(F.col("id") <= appended).select(*spark.table(table).columns).write.insertInto(table)
    out = loads.load_orders(spark, records, table, files.run_dir(spark, "next"))
    assert sorted((r.id, r.store_id) for r in out.collect()) == [(1, 7), (2, 100)]


def test_the_feed_adds_its_distinct_orders_to_the_loaded_rows(spark, tiny_dir):
    before = tables.warehouse_rows(spark, tiny_dir).select(*LOADED_SCHEMA.names)
    out = jobs.feed_to_warehouse(spark, tiny_dir, "feed_test")
    assert out.columns == LOADED_SCHEMA.names
    highest = before.agg(F.max("id")).first()[0]
    assert before.exceptAll(out).count() == 0
    new = [r.id for r in out.filter(F.col("id") > highest).orderBy("id").collect()]
    assert new == list(range(highest + 1, highest + 1 + out.count() - before.count()))
    minutes = (F.unix_timestamp(F.col("actual_delivery_time").cast("timestamp")) - F.unix_timestamp(F.col("created_at").cast("timestamp"))) / 60
    good = jobs.feed_ingest(spark, tiny_dir).select(*RAW_COLUMNS).distinct()
    fits = (F.char_length("store_primary_category") <= 100) | F.col("store_primary_category").isNull()
    assert len(new) == good.filter(minutes.between(5, 120) & fits).count()


def test_merging_leaves_one_row_per_order(spark, tiny_dir):
    merged = merge_double_loads(tables.warehouse_rows(spark, tiny_dir))
    assert max(Counter(tuple(r[c] for c in ORDER_IDENTITY) for r in merged.collect()).values()) == 1
    again = merge_double_loads(merged)
    assert again.exceptAll(merged).count() == merged.exceptAll(again).count() == 0
