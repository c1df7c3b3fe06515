"""Every job with reference SQL returns what the SQL states, on the smallest copy and the odd-rows copy."""

import math
import os

import duckdb
import pytest

from etalens.plans import jobs
from etalens.plans.reference_sql import all_reference_sql

from helpers import close

TABLES = ("delivery_orders", "warehouse_deliveries", "order_feed_lines")
REFERENCE = all_reference_sql()


def _rounded(v):
    return isinstance(v, float) and not math.isnan(v) and round(v, 2) == v


def _same(a, b):
    if close(a, b):
        return True
    # A value rounded to 2 dp may land one unit apart when the unrounded mean
    # sits on a rounding tie and the two engines sum in different orders.
    return _rounded(a) and _rounded(b) and abs(a - b) <= 0.0100001


def _key(r):
    return tuple((v is None, f"{v:.4f}" if isinstance(v, float) else str(v)) for v in r)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def copy_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} copy of the tables")
    return path


@pytest.fixture(scope="module")
def duck(copy_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{copy_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, copy_dir, duck, job):
    expected = duck.execute(REFERENCE[job]).fetchall()
    result = getattr(jobs, job)(spark, copy_dir)
    got = [tuple(r) for r in result.collect()]
    assert len(got) == len(expected)
    got_s, exp_s = sorted(got, key=_key), sorted(expected, key=_key)
    for g, e in zip(got_s, exp_s):
        assert len(g) == len(e)
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)


def test_reference_sql_covers_the_registered_reports():
    for job in REFERENCE:
        assert hasattr(jobs, job)
