"""Global numbering against a brute-force sort, with a heavy tied key and any input partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from etalens.operators.cleaning import clean_deliveries
from etalens.operators.ranking import assign_ids, chronological_rank, global_row_number, split_fraction
from etalens.schemas import RAW_SCHEMA

from helpers import raw_row


def _skewed(spark, partitions):
    base = dt.datetime(2015, 2, 1, 12, 0, 0)
    rows = []
    for i in range(300):
        # a third of all rows share one order time
        ts = base if i % 3 == 0 else base + dt.timedelta(minutes=i)
        rows.append((i, ts))
    return spark.createDataFrame(rows, "id long, created_at timestamp_ntz").repartition(partitions)


def test_ranks_are_dense_and_ordered(spark):
    for parts in (1, 5, 13):
        df = _skewed(spark, parts)
        got = {r.id: (r.rn, r.total) for r in chronological_rank(df, num_ranges=7).collect()}
        expected = sorted((r.created_at, r.id) for r in df.collect())
        assert [got[i][0] for _, i in expected] == list(range(1, 301))
        assert {t for _, t in got.values()} == {300}


def test_ties_on_every_key_still_get_distinct_numbers(spark):
    df = spark.range(200).select(F.lit(1).alias("k"))
    out = global_row_number(df, ["k"], num_ranges=4).select("rn").collect()
    assert sorted(r.rn for r in out) == list(range(1, 201))


def test_split_fraction_cut(spark):
    df = _skewed(spark, 3)
    phases = split_fraction(chronological_rank(df)).groupBy("phase").count().collect()
    assert {r.phase: r["count"] for r in phases} == {"Before Optimization": 180, "After Optimization": 120}


def test_ids_do_not_depend_on_the_order_of_the_input(spark):
    # the missing drive time is filled with the median, which other orders really have
    drive = "estimated_store_to_consumer_driving_duration"
    rows = [raw_row(), raw_row(**{drive: None}), raw_row(), raw_row(**{drive: 500.0}), raw_row(**{drive: 700.0})]
    seen = []
    for given in (rows, rows[::-1], rows[2:] + rows[:2]):
        ids = assign_ids(clean_deliveries(spark.createDataFrame(given, RAW_SCHEMA).coalesce(1)), num_ranges=3)
        seen.append(sorted(tuple(r) for r in ids.collect()))
    assert [r[0] for r in seen[0]] == [1, 2, 3, 4, 5]
    assert len({r[1:] for r in seen[0]}) == 4
    assert seen[0] == seen[1] == seen[2]
