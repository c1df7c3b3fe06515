"""Accuracy per load band, with orders that have no band or no estimate."""

from etalens.operators.reports import load_band_stats

COLUMNS = "order_load_band string, abs_error double, actual_duration_mins double"


def _stats(spark, rows):
    return [tuple(r) for r in load_band_stats(spark.createDataFrame(rows, COLUMNS)).collect()]


def test_orders_without_a_band_count_in_the_overall_error_only(spark):
    rows = [("High (11-20)", 20.0, 50.0), ("Low (1-5)", 4.0, 30.0), ("Low (1-5)", None, 40.0), (None, 30.0, 60.0)]
    assert _stats(spark, rows) == [
        (1, "Low (1-5)", 2, 4.0, 35.0, 50.0, 18.0),
        (3, "High (11-20)", 1, 20.0, 50.0, 0.0, 18.0),
    ]


def test_without_any_error_the_means_are_missing(spark):
    assert _stats(spark, [("Low (1-5)", None, 40.0)]) == [(1, "Low (1-5)", 1, None, 40.0, 0.0, None)]
    assert _stats(spark, [(None, 3.0, 40.0)]) == _stats(spark, []) == []


def test_the_orders_are_read_once(spark, table_dir):
    spark.createDataFrame([("Low (1-5)", 4.0, 30.0)], COLUMNS).write.parquet(f"{table_dir}/clean")
    stats = load_band_stats(spark.read.parquet(f"{table_dir}/clean"))
    assert stats._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
