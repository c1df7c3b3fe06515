"""KPIs kept current over arriving export files equal a plain count of the distinct orders."""

import datetime as dt
import os

from etalens.schemas import FEED_LINES_SCHEMA
from etalens.streaming import daily_kpis


def _line(market, day, minutes, store=1, place="600", drive="600.0"):
    """A made-up export record of an order at noon, delivered after ``minutes``."""
    start = dt.datetime.fromisoformat(f"{day} 12:00:00")
    end = start + dt.timedelta(minutes=minutes)
    return f"{market},{start},{end},{store},pizza,1,2,1500,2,500,1000,10.0,5.0,7.0,{place},{drive}"


def _expected(arrivals):
    days = {}
    for text in {line.replace("NA,", ",") for files in arrivals for lines in files.values() for line in lines[1:]}:
        f = text.split(",")
        start, end = (dt.datetime.fromisoformat(x) for x in f[1:3])
        minutes = (end - start).total_seconds() / 60
        error = minutes - (int(f[14]) + float(f[15] or 0)) / 60 if f[14] else None
        if 5 <= minutes <= 120:
            days.setdefault((int(f[0]) if f[0] else None, start.date()), []).append((minutes, error))
    rows = []
    for key, orders in days.items():
        errors = [e for _, e in orders if e is not None]
        rows.append((
            *key,
            len(orders),
            sum(m for m, _ in orders) / len(orders),
            sum(map(abs, errors)) / len(errors) if errors else None,
            100 * sum(abs(e) <= 10 for e in errors) / len(orders),
            100 * sum(e > 15 for e in errors) / len(orders),
        ))
    return rows


def _arrive(spark, files, landing):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, FEED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_orders_counted_before_are_not_gathered_on_the_driver(spark):
    rows = [(1, dt.date(2015, 1, day), mark, 30.0, None) for day, mark in [(21, "a"), (21, "b"), (22, "a")]]
    orders = spark.createDataFrame(rows, daily_kpis.COUNTED_SCHEMA.removesuffix(", batch_id bigint"))
    new = daily_kpis.not_counted(orders, orders.filter("order_day = DATE'2015-01-21' AND fingerprint = 'a'"))
    assert [(r["order_day"].day, r["fingerprint"]) for r in new.collect()] == [(21, "b"), (22, "a")]
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
