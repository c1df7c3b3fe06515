"""Overload episodes over made-up readings, and the law that every overloaded reading lies in one episode."""

import random

from etalens.operators.congestion import load_threshold, overload_episodes

from helpers import raw_row, write_raw
from etalens.plans import tables


def _plain(rows):
    loads = {}
    for market, at, load in rows:
        if market is not None and load is not None:
            highest, n = loads.setdefault(market, {}).get(at, (load, 0))
            loads[market][at] = (max(highest, load), n + 1)
    found = []
    for market, moments in loads.items():
        run = []
        for at in [*sorted(moments), None]:
            if at is not None and moments[at][0] > 40:
                run.append(at)
            elif run:
                found.append((market, run[0], run[-1], sum(moments[a][1] for a in run), max(moments[a][0] for a in run)))
                run = []
    return sorted(found)


def test_episodes_cross_days_and_readings_of_one_second_count_together(spark, table_dir):
    pick = random.Random(3)
    rows = []
    for market in (1, 2, None):
        busy = True
        for day in range(1, 12):
            for _ in range(pick.choice((0, 1, 2, 9))):
                busy = busy if pick.random() < 0.7 else not busy
                at = f"2015-02-{day:02d} {pick.randrange(24):02d}:{pick.choice(('00', '30'))}:00"
                rows += [(market, at, pick.choice((41.0, 55.0) if busy else (40.0, -1.0, None)))] * pick.choice((1, 1, 3))
    rows += [(3, "2015-02-03 23:59:59", 50.0), (3, "2015-02-04 00:00:00", 60.0), (3, "2015-02-09 00:00:00", 45.0), (4, "2015-02-04 00:00:00", 3.0)]
    pick.shuffle(rows)
    write_raw(spark, table_dir, [raw_row(market_id=m, created_at=at, total_outstanding_orders=load) for m, at, load in rows])
    got = overload_episodes(tables.raw_orders(spark, table_dir)).collect()
    assert sorted((r[0], str(r[1]), str(r[2]), r[3], r[4]) for r in got) == _plain(rows)


def test_no_threshold_where_load_makes_no_difference(spark, table_dir):
    write_raw(spark, table_dir, [
        *[raw_row(market_id=1, total_outstanding_orders=float(k), actual_delivery_time="2015-02-02 12:20:00") for k in range(4)],
        *[raw_row(market_id=2, total_outstanding_orders=float(k), actual_delivery_time=f"2015-02-02 12:{20 if k < 3 else 50}:00") for k in range(6)],
        raw_row(market_id=None), raw_row(market_id=3, total_outstanding_orders=None)])
    got = {r[0]: tuple(r)[1:6] for r in load_threshold(tables.raw_orders(spark, table_dir)).collect()}
    assert got == {1: (None,) * 5, 2: (2.0, 3, 3, 100.0, 0.0)}
