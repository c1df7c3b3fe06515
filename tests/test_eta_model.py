"""The ETA model: better than correcting the platform's estimate per category, and blind to later deliveries."""

import os

import pytest
from pyspark.sql import functions as F

from etalens.operators.eta_model import predict_delivery_times, with_history
from etalens.operators.ranking import rank_of_chronological_ids, split_fraction
from etalens.plans import tables

BEFORE, AFTER = "Before Optimization", "After Optimization"


@pytest.fixture(scope="module")
def orders(spark, data_root):
    return split_fraction(rank_of_chronological_ids(tables.cleaned_with_ids(spark, os.path.join(data_root, "sf0.01"))))


def test_the_model_beats_a_correction_per_category(orders):
    got = predict_delivery_times(orders).toPandas().set_index("id")
    assert got["eta_mins"].between(5, 120).all()
    rows = orders.select("id", "phase", "store_primary_category", "estimated_total_mins", "eta_error_mins").toPandas().set_index("id")
    past, later = rows[rows["phase"] == BEFORE], rows[rows["phase"] == AFTER]
    assert sorted(got.index) == sorted(later.index)
    late = later["store_primary_category"].map(past.groupby("store_primary_category")["eta_error_mins"].mean())
    plain = later["estimated_total_mins"] + late.fillna(past["eta_error_mins"].mean())
    actual, known = got["actual_duration_mins"], later["estimated_total_mins"].notna()
    assert (actual - got["eta_mins"])[known].abs().mean() < (actual - plain)[known].abs().mean()


def test_later_deliveries_change_no_prediction(orders):
    sample = orders.filter("id % 10 = 0")
    other = sample.withColumn("actual_duration_mins", F.when(F.col("phase") == AFTER, F.lit(119.0)).otherwise(F.col("actual_duration_mins")))
    first, second = ({r["id"]: r["eta_mins"] for r in predict_delivery_times(x).collect()} for x in (sample, other))
    assert first.keys() == second.keys() and all(abs(first[k] - second[k]) < 1e-6 for k in first)


def test_unknown_stores_missing_values_and_nothing_to_learn_from(orders):
    missing = ["store_id", "store_primary_category", "estimated_total_mins", "total_busy_dashers", "order_protocol", "subtotal"]
    changed = orders.filter("id % 50 = 0")
    for c in missing:
        changed = changed.withColumn(c, F.when(F.col("phase") == BEFORE, F.col(c)))
    assert all(5 <= r["eta_mins"] <= 120 for r in predict_delivery_times(changed).collect())
    alone = predict_delivery_times(changed.filter(F.col("phase") == AFTER))
    assert {r["eta_mins"] for r in alone.collect()} == {5.0}


def test_orders_are_not_sorted_to_find_the_history_of_their_store(spark):
    rows = [(1, 7, "pizza", 30.0), (2, 7, "pizza", 50.0), (3, 8, None, 40.0), (4, None, "thai", 20.0)]
    orders = spark.createDataFrame(rows, "id long, store_id int, store_primary_category string, actual_duration_mins double")
    got = with_history(orders, F.col("id") < 3)
    past = {r["id"]: r["f_past_store_id"] for r in got.collect()}
    assert past == pytest.approx({1: 850 / 21, 2: 830 / 21, 3: 40.0, 4: 40.0})
    assert "ShuffledHashJoin [store_id" in got._jdf.queryExecution().executedPlan().toString()
