"""Cleaning rules on hand-built rows, including the odd ones."""

import pytest
from pyspark.errors import PySparkException

from etalens.plans import jobs

from helpers import raw_row, write_raw


def _rows():
    t0 = "2015-02-02 12:00:00"
    return [
        raw_row(actual_delivery_time="2015-02-02 12:05:00"),  # exactly 5 minutes: kept
        raw_row(actual_delivery_time="2015-02-02 14:00:00"),  # exactly 120 minutes: kept
        raw_row(actual_delivery_time="2015-02-02 12:04:59"),  # just under 5: outlier
        raw_row(actual_delivery_time="2015-02-02 14:00:01"),  # just over 120: outlier
        raw_row(actual_delivery_time="2015-02-02 11:30:00"),  # negative: outlier
        raw_row(actual_delivery_time=None),  # missing time: dropped
        raw_row(created_at=t0, market_id=None, store_primary_category="NA", total_onshift_dashers=None,
                total_busy_dashers=None, total_outstanding_orders=None),
        raw_row(market_id=2, store_primary_category=" pizza ", order_protocol=None,
                estimated_store_to_consumer_driving_duration=None),
        raw_row(market_id=2, store_primary_category=None, total_onshift_dashers=0.0, total_busy_dashers=3.0),
        raw_row(market_id=1, store_primary_category="crêpes", total_onshift_dashers=30.0),
    ]


def test_funnel_counts_every_row(spark, table_dir):
    write_raw(spark, table_dir, _rows())
    row = jobs.cleaning_funnel(spark, table_dir).first()
    assert (row.rows_in, row.dropped_missing_time, row.dropped_outlier, row.rows_out) == (10, 1, 3, 6)
    assert jobs.clean_deliveries(spark, table_dir).count() == 6


def test_fill_values_fitted_on_kept_rows(spark, table_dir):
    write_raw(spark, table_dir, _rows())
    report = {r.column_name: r for r in jobs.imputation_report(spark, table_dir).collect()}
    # market_id: 1 appears three times among kept rows (one null), 2 twice -> mode 1
    assert report["market_id"].fill_value == 1.0 and report["market_id"].filled == 1
    # on shift among kept rows: 10, 10, 10, 0, 30 -> median 10
    assert report["total_onshift_dashers"].fill_value == 10.0
    assert report["estimated_store_to_consumer_driving_duration"].filled == 1
    assert all(r.nulls_after == 0 for r in report.values())


def test_mode_tie_goes_to_smallest_value(spark, table_dir):
    rows = [raw_row(market_id=3), raw_row(market_id=3), raw_row(market_id=2), raw_row(market_id=2),
            raw_row(market_id=None)]
    write_raw(spark, table_dir, rows)
    report = {r.column_name: r for r in jobs.imputation_report(spark, table_dir).collect()}
    assert report["market_id"].fill_value == 2.0


def test_categories_and_features(spark, table_dir):
    write_raw(spark, table_dir, _rows())
    clean = jobs.clean_deliveries(spark, table_dir).collect()
    cats = sorted(r.store_primary_category for r in clean)
    # 'NA' and null become 'Unknown'; spaces and accents are kept as they are
    assert cats == sorted(["pizza", "pizza", "Unknown", " pizza ", "Unknown", "crêpes"])
    zero_shift = [r for r in clean if r.total_onshift_dashers == 0.0][0]
    assert zero_shift.dasher_utilization == pytest.approx(3.0 / 0.001)
    no_drive = [r for r in clean if r.store_primary_category == " pizza "][0]
    # the estimate uses the raw drive time, a missing one as 0, before filling
    assert no_drive.estimated_total_mins == pytest.approx(300 / 60)
    assert no_drive.estimated_store_to_consumer_driving_duration == 600.0
    assert {r.day_of_week for r in clean} == {"Monday"} and {r.month_name for r in clean} == {"Feb"}


def test_bad_time_text_fails_the_job(spark, table_dir):
    write_raw(spark, table_dir, [raw_row(), raw_row(created_at="2015-02-30 12:00:00")])
    with pytest.raises(PySparkException):
        jobs.parse_timestamps(spark, table_dir).collect()


def test_clean_csv_round_trip_keeps_values(spark, table_dir):
    write_raw(spark, table_dir, _rows())
    written = jobs.clean_deliveries(spark, table_dir)
    from etalens.plans import tables

    direct = tables.cleaned(spark, table_dir)
    assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0


def test_durations_ignore_the_session_time_zone(spark):
    """An hour is skipped in New York that night; the times have no zone."""
    from etalens.functions.expressions import minutes_between

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        times = spark.sql("SELECT TIMESTAMP_NTZ'2015-03-08 01:45:00' AS a, TIMESTAMP_NTZ'2015-03-08 03:15:00' AS b")
        assert times.select(minutes_between("a", "b")).first()[0] == 90
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_constant_column_has_no_correlation(spark):
    from etalens.functions.metrics import pearson

    rows = spark.range(0, 1000, 1, 7).selectExpr("5 / 10.001D AS a", "CAST(id AS DOUBLE) AS b")
    assert rows.select(pearson("a", "b"), pearson("a", "a")).first() == (None, None)


def test_empty_text_survives_the_csv_round_trip(spark, table_dir):
    from etalens.sources.files import csv_sink, read_csv_dataset

    rows = spark.createDataFrame([(1, ""), (2, None), (3, "NA")], "k int, v string")
    csv_sink(rows, f"{table_dir}/out")
    assert sorted(map(tuple, read_csv_dataset(spark, f"{table_dir}/out", rows.schema).collect())) == [(1, ""), (2, None), (3, "NA")]


def test_times_survive_the_csv_round_trip(spark, table_dir):
    from etalens.sources.files import csv_sink, read_csv_dataset

    times = ["0001-01-01 00:00:00", "1582-10-10 01:02:03.4", "2015-03-08 02:30:00.000001", "9999-12-31 23:59:59.999999",
             "+10000-01-01 00:00:00", None]
    rows = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("CAST(t AS TIMESTAMP_NTZ) AS t")
    csv_sink(rows, f"{table_dir}/out")
    back = read_csv_dataset(spark, f"{table_dir}/out", rows.schema)
    assert back.exceptAll(rows).count() == rows.exceptAll(back).count() == 0 and back.dropna().count() == 5
