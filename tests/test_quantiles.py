"""Distributed exact quantiles against numpy, with a hot value, nulls and tiny columns."""

import numpy as np

from etalens.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    n = 3000
    a = rng.normal(40, 12, n).round(2)
    a[::3] = 44.0  # a third of all values on one hot value
    b = rng.integers(0, 50, n).astype(float)
    rows = []
    for i in range(n):
        rows.append((float(a[i]), None if i % 10 == 0 else float(b[i]), 5.0 if i == 0 else None, None))
    df = spark.createDataFrame(rows, "a double, b double, single double, empty double").repartition(7)
    probs = (0.0, 0.25, 0.5, 0.75, 0.99, 1.0)
    got = {(r.column_name, r.p): r.value for r in exact_quantiles(df, ["a", "b", "single", "empty"], probs, 5).collect()}
    b_values = np.array([r[1] for r in rows if r[1] is not None])
    for p in probs:
        assert abs(got[("a", p)] - np.quantile(a, p)) < 1e-9
        assert abs(got[("b", p)] - np.quantile(b_values, p)) < 1e-9
        assert got[("single", p)] == 5.0
    assert not any(c == "empty" for c, _ in got)
