"""Jobs whose result SQL cannot state exactly: checked by brute force, round trips and laws."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from etalens.plans import jobs, tables
from etalens.sources import files, jdbc, warehouse

from helpers import rows_close


def test_approx_quantiles_within_one_percent_rank(spark, tiny_dir):
    clean = tables.cleaned(spark, tiny_dir).select("market_id", "actual_duration_mins").collect()
    by_market = {}
    for r in clean:
        by_market.setdefault(r.market_id, []).append(r.actual_duration_mins)
    for row in jobs.approx_duration_quantiles(spark, tiny_dir).collect():
        values = sorted(by_market[row.market_id])
        n = len(values)
        assert row.orders == n
        for p, got in ((0.5, row.p50), (0.9, row.p90), (0.95, row.p95), (0.99, row.p99)):
            assert got in values
            lo, hi = bisect.bisect_left(values, got) + 1, bisect.bisect_right(values, got)
            target = p * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


def test_histogram_laws(spark, tiny_dir):
    n = tables.cleaned(spark, tiny_dir).count()
    hist = jobs.duration_histogram(spark, tiny_dir).orderBy("bin").collect()
    assert [r.bin for r in hist] == list(range(60))
    assert sum(r.orders for r in hist) == n
    assert all(abs(a.bin_hi - b.bin_lo) < 1e-9 for a, b in zip(hist, hist[1:]))


def test_load_rider_data_replaces_the_table(spark, tiny_dir):
    with pytest.raises(ValueError, match=jdbc.URL_SETTING):
        jobs.load_rider_data(spark, tiny_dir)
    # an in-memory database inside this process
    spark.conf.set(jdbc.URL_SETTING, "jdbc:derby:memory:etalens_test;create=true")
    spark.conf.set(jdbc.DRIVER_SETTING, "org.apache.derby.iapi.jdbc.AutoloadedDriver")
    clean = tables.cleaned(spark, tiny_dir)
    try:
        jobs.load_rider_data(spark, tiny_dir)
        again = jobs.load_rider_data(spark, tiny_dir)
    finally:
        spark.conf.unset(jdbc.URL_SETTING)
        spark.conf.unset(jdbc.DRIVER_SETTING)
    assert again.rdd.getNumPartitions() == 8
    assert again.count() == clean.count()
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def test_layout_for_lookup_round_trip_and_pruning(spark, tiny_dir):
    out = jobs.layout_for_lookup(spark, tiny_dir)
    stored = tables.warehouse_rows(spark, tiny_dir)
    assert out.exceptAll(stored).count() == 0 and stored.exceptAll(out).count() == 0
    plan = out.filter(F.col("market_id") == 3)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "market_id" in plan


def test_build_warehouse_table_replaces_a_catalog_table(spark, tiny_dir):
    first = jobs.build_warehouse_table(spark, tiny_dir, name="deliveries_test")
    second = jobs.build_warehouse_table(spark, tiny_dir, name="deliveries_test")
    n = tables.cleaned(spark, tiny_dir).count()
    assert first.count() == second.count() == n
    ids = sorted(r.id for r in second.select("id").collect())
    assert ids == list(range(1, n + 1))


def test_export_reports_writes_four_datasets(spark, tiny_dir):
    written = {r.report: r.rows for r in jobs.export_reports(spark, tiny_dir).collect()}
    assert set(written) == {"KPI_Scorecard", "Hourly_MAE", "Market_Summary", "Category_Summary"}
    assert written["KPI_Scorecard"] == 2 and written["Hourly_MAE"] == 24
    assert written["Category_Summary"] == 12


def test_sql_over_view_runs_ad_hoc_sql(spark, tiny_dir):
    got = jobs.sql_over_view(spark, tiny_dir, "SELECT count(*) AS n FROM fact_deliveries").first().n
    assert got == tables.cleaned(spark, tiny_dir).count()
    hourly = jobs.sql_over_view(spark, tiny_dir).collect()
    expected = (
        tables.cleaned(spark, tiny_dir)
        .groupBy("hour_of_day")
        .agg(F.count(F.lit(1)), F.avg("abs_error"), F.avg("actual_duration_mins"))
        .collect()
    )
    assert rows_close(hourly, expected)


def test_kpi_summary_any_grouping(spark, tiny_dir):
    by_market = jobs.kpi_summary(spark, tiny_dir, by=("market_id",)).collect()
    overall = jobs.kpi_summary(spark, tiny_dir, by=()).first()
    assert sum(r.orders for r in by_market) == overall.orders
    assert all(0 <= r.on_time_pct <= 100 for r in by_market)


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    path = files.run_dir(spark, "probe")
    assert path.startswith(files.shared_dir(spark).rstrip("/")) and not os.path.exists(path)


def test_orders_of_one_market_and_time_spread_over_files(spark, tiny_dir, tmp_path):
    busy = tables.warehouse_rows(spark, tiny_dir).withColumn("market_id", F.lit(1)).withColumn("created_at", F.lit("2015-02-01 12:00:00").cast("timestamp_ntz"))
    warehouse.layout_for_lookup(busy, str(tmp_path / "layout"), num_ranges=4)
    per_file = warehouse.read_layout(spark, str(tmp_path / "layout")).groupBy(F.input_file_name()).count().collect()
    assert len(per_file) == 4 and max(r["count"] for r in per_file) < busy.count() / 2
