"""Approximate queries checked against exact answers within their error bounds."""

from __future__ import annotations

import duckdb
import pytest

from laneflow.plans import traffic
from tests.conftest import data_dir


def _exact(tables, sql):
    return duckdb.sql(sql.replace("position_reports", f"read_parquet('{tables}/position_reports.parquet')")).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_vehicles_per_hour_estimate_within_5_percent(spark, scale):
    tables = data_dir(scale)
    exact = {(h, x): (n, v) for h, x, n, v in _exact(tables, """
        SELECT 3600 * ("time" // 3600), xway, count(*), count(DISTINCT vid)
        FROM (SELECT DISTINCT * FROM position_reports) GROUP BY 1, 2""")}
    got = traffic.vehicles_per_hour_approx_query(spark, tables).collect()
    assert {(r.hour_start, r.xway) for r in got} == set(exact)
    for r in got:
        n, v = exact[(r.hour_start, r.xway)]
        assert r.n_reports == n and abs(r.n_vehicles_est - v) <= 0.05 * v


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_heavy_hitters(spark, scale):
    tables = data_dir(scale)
    rows = _exact(tables, "SELECT vid, count(DISTINCT report_seq) FROM position_reports GROUP BY vid")
    total = sum(c for _, c in rows)
    counts = dict(rows)
    got = {r.vid: r.n_reports_est for r in traffic.top_reporting_vehicles_approx_query(spark, tables).collect()}
    assert {v for v, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[v] >= 0.005 * total for v in got)
    assert all(abs(est - counts[v]) <= 0.01 * counts[v] for v, est in got.items())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_speed_quantiles_rank_error(spark, scale):
    tables = data_dir(scale)
    speeds = {}
    for seg, d, spd in _exact(tables, "SELECT seg, dir, spd FROM (SELECT DISTINCT * FROM position_reports)"):
        speeds.setdefault((seg, d), []).append(spd)
    got = traffic.segment_speed_quantiles_approx_query(spark, tables).collect()
    assert {(r.seg, r.dir) for r in got} == set(speeds)
    for r in got:
        s = sorted(speeds[(r.seg, r.dir)])
        n = len(s)
        assert r.n_reports == n
        for value, q in ((r.p50_spd, 0.5), (r.p85_spd, 0.85)):
            lo, hi = s.index(value), n - 1 - s[::-1].index(value)
            assert lo <= (q + 0.01) * n and hi + 1 >= (q - 0.01) * n, (value, q, lo, hi, n)
