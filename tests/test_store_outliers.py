"""Store SLA outliers on small built rows, against a brute-force count in Python."""

import math

from pyspark.sql import types as T

from etalens.operators.kpis import store_sla_outliers

SCHEMA = T.StructType(
    [
        T.StructField("market_id", T.IntegerType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("is_eta_breach", T.BooleanType()),
    ]
)


def _rows():
    rows = []
    # Market 1: a bad store, an average store, a bad store with too few orders,
    # and orders without a store, which count toward the market only.
    rows += [(1, 10, i < 28) for i in range(30)]
    rows += [(1, 11, i % 2 == 0) for i in range(200)]
    rows += [(1, 12, True) for _ in range(5)]
    rows += [(1, None, i < 30) for i in range(40)]
    # A NULL market is a market of its own; a NULL flag counts as no breach.
    rows += [(None, 20, True) for _ in range(25)]
    rows += [(None, 21, None) for _ in range(100)]
    rows += [(None, 21, False) for _ in range(100)]
    # Every order in market 3 breached: no spread, so no outlier.
    rows += [(3, 30, True) for _ in range(50)]
    # Store 10 also serves market 4, where it is compared on its own orders there.
    rows += [(4, 10, False) for _ in range(30)] + [(4, 40, i < 10) for i in range(100)]
    return rows


def _brute(rows, min_orders, min_z):
    markets, stores = {}, {}
    for m, s, b in rows:
        n, k = markets.get(m, (0, 0))
        markets[m] = (n + 1, k + (1 if b else 0))
        if s is not None:
            n, k = stores.get((m, s), (0, 0))
            stores[(m, s)] = (n + 1, k + (1 if b else 0))
    out = set()
    for (m, s), (n, k) in stores.items():
        mn, mk = markets[m]
        p = mk / mn
        if n < min_orders or p * (1 - p) <= 0:
            continue
        z = (k / n - p) / math.sqrt(p * (1 - p) / n)
        if z >= min_z:
            out.add((m, s, n, k, round(z, 2)))
    return out


def test_store_sla_outliers_matches_brute_force(spark):
    rows = _rows()
    wh = spark.createDataFrame(rows, SCHEMA)
    for min_orders, min_z in ((20, 3.0), (20, 1.0), (1, 0.5)):
        got = store_sla_outliers(wh, min_orders=min_orders, min_z=min_z).collect()
        assert {(r.market_id, r.store_id, r.orders, r.breaches, r.z_score) for r in got} == _brute(
            rows, min_orders, min_z
        )
        assert [r.z_score for r in got] == sorted((r.z_score for r in got), reverse=True)


def test_store_sla_outliers_default_finds_the_bad_stores(spark):
    got = store_sla_outliers(spark.createDataFrame(_rows(), SCHEMA)).collect()
    assert [(r.market_id, r.store_id) for r in got] == [(None, 20), (1, 10)]
    top = got[0]
    assert top.breach_pct == 100.0
    assert top.market_breach_pct == round(25 / 225 * 100, 2)
