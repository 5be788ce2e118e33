"""Approximate summaries, the audit sample and the load and export jobs,
against brute force computed by DuckDB on the same files."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from depotflow.operators import approx
from depotflow.operators._sql import CURRENT_ATTEMPTS_CTE
from depotflow.operators.attempts import current_attempts
from depotflow.plans import jobs, loading, reports
from depotflow.sources.tables import load_tables
from tests.conftest import data_root, duck_connect


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _within_rank_error(values, v, q):
    """Whether ``v`` is a q-quantile of ``values`` up to percentile_approx's rank error."""
    n = len(values)
    slack = n / approx.QUANTILE_ACCURACY + 1
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return at_most >= q * n - slack and below <= q * n + slack


def test_route_overrun_quantiles(spark, folder):
    con = duck_connect(folder)
    rows = con.execute("""
        SELECT s.station_code, (r.actual_duration_min::DOUBLE / r.planned_duration_min - 1) * 100
        FROM routes r JOIN delivery_stations s ON s.station_id = r.station_id
        WHERE r.actual_duration_min IS NOT NULL AND r.planned_duration_min > 0""").fetchall()
    by_station = {}
    for code, v in rows:
        by_station.setdefault(code, []).append(v)
    got = jobs.approx_route_overrun_quantiles(spark, folder).collect()
    assert {r.station_code for r in got} == set(by_station)
    for r in got:
        values = by_station[r.station_code]
        assert r.routes == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank_error(values, v, q), (r.station_code, q, v)


def test_feed_lateness_quantiles(spark, folder):
    con = duck_connect(folder)
    rows = con.execute("""
        SELECT CAST(attempt_time AS DATE), date_sub('minute', attempt_time, recorded_at)
        FROM (SELECT DISTINCT * FROM delivery_attempts)
        WHERE attempt_time IS NOT NULL""").fetchall()
    by_day = {}
    for day, v in rows:
        by_day.setdefault(day, []).append(v)
    got = jobs.approx_feed_lateness_quantiles(spark, folder).collect()
    assert {r.attempt_date for r in got} == set(by_day)
    for r in got:
        values = by_day[r.attempt_date]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _within_rank_error(values, v, q), (r.attempt_date, q, v)


def test_heavy_hitter_zips_are_exactly_the_zips_over_the_share(spark, folder):
    con = duck_connect(folder)
    counts = dict(con.execute(f"""
        WITH {CURRENT_ATTEMPTS_CTE}
        SELECT p.dest_zip, count(*) FROM cur a JOIN packages p ON p.package_id = a.package_id
        WHERE a.attempt_number = 1 AND a.status = 'failed' AND p.dest_zip IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(counts.values())
    want = {z: n for z, n in counts.items() if n >= 0.01 * total}
    got = {r.dest_zip: r.approx_failures for r in jobs.heavy_hitter_failure_zips(spark, folder).collect()}
    assert got == want


def test_audit_sample_is_a_repeatable_sample_of_eligible_rows(spark, folder):
    con = duck_connect(folder)
    eligible = {}
    for code, attempt_id in con.execute(f"""
            WITH {CURRENT_ATTEMPTS_CTE}
            SELECT s.station_code, a.attempt_id FROM cur a JOIN packages p ON p.package_id = a.package_id
            JOIN routes r ON r.route_id = p.route_id JOIN delivery_stations s ON s.station_id = r.station_id
            WHERE a.attempt_number = 1 AND a.status = 'failed'""").fetchall():
        eligible.setdefault(code, set()).add(attempt_id)
    sample = jobs.audit_sample_failed_attempts(spark, folder).collect()
    picked = {}
    for r in sample:
        picked.setdefault(r.station_code, []).append(r.attempt_id)
    assert set(picked) == set(eligible)
    for code, ids in picked.items():
        assert len(ids) == len(set(ids)) == min(50, len(eligible[code]))
        assert set(ids) <= eligible[code]
    again = {r.attempt_id for r in jobs.audit_sample_failed_attempts(spark, folder).collect()}
    assert again == {r.attempt_id for r in sample}
    t = load_tables(spark, folder)
    other_seed = approx.audit_sample_failed_attempts(jobs._current(t), t.packages, t.routes, t.delivery_stations,
                                                     seed=7)
    assert {r.attempt_id for r in other_seed.collect()} != again


def test_typed_load_round_trip(spark, folder):
    con = duck_connect(folder)
    got = {r.table_name: r.rows for r in loading.load_typed_tables(spark, folder).collect()}
    want = {name: n for name, n in con.execute("""
        SELECT 'delivery_stations', count(*) FROM delivery_stations UNION ALL
        SELECT 'drivers', count(*) FROM drivers UNION ALL
        SELECT 'routes', count(*) FROM routes UNION ALL
        SELECT 'packages', count(*) FROM packages UNION ALL
        SELECT 'delivery_attempts', count(DISTINCT attempt_id) FROM delivery_attempts""").fetchall()}
    assert got == want


def test_report_export_writes_every_analysis(spark, folder):
    target = tempfile.mkdtemp(prefix="depotflow-test-")
    tables = load_tables(spark, folder)
    written = reports.export_reports(spark, tables, target).collect()
    assert len(written) == sum(len(a) for a in reports.REPORTS.values())
    expected = {
        "station_scorecard": jobs.station_scorecard(spark, folder).count(),
        "kpi_weekly_volume": jobs.kpi_weekly_volume(spark, folder).count(),
        "capacity_runway": jobs.capacity_runway(spark, folder).count(),
    }
    for r in written:
        assert os.path.isdir(os.path.join(target, r.report, r.analysis))
        if r.analysis in expected:
            assert r.rows == expected[r.analysis]
    assert not any(math.isnan(r.rows) for r in written)


def test_join_layout_needs_no_shuffle_on_its_keys(spark, folder):
    from depotflow.sources import writers

    target = tempfile.mkdtemp(prefix="depotflow-test-")
    t = load_tables(spark, folder)
    counts = {r.table_name: (r.rows, r.partitions)
              for r in writers.write_join_layout(t.routes, t.packages, t.delivery_attempts, target).collect()}
    con = duck_connect(folder)
    assert counts["routes"] == con.execute("SELECT count(*), count(DISTINCT route_date) FROM routes").fetchone()
    assert counts["packages"][0] == con.execute("SELECT count(*) FROM packages").fetchone()[0]
    assert counts["delivery_attempts"][0] == con.execute(
        "SELECT count(DISTINCT attempt_id) FROM delivery_attempts").fetchone()[0]
    suffix = os.path.basename(target).replace("-", "_")
    for table, key in ((f"packages_by_route_{suffix}", "route_id"), (f"attempts_by_package_{suffix}", "package_id")):
        plan = spark.table(table).groupBy(key).count()._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, plan
    stored = {
        "routes": spark.read.parquet(os.path.join(target, "routes")),
        "packages": spark.table(f"packages_by_route_{suffix}"),
        "delivery_attempts": spark.table(f"attempts_by_package_{suffix}"),
    }
    for name, given in (("routes", t.routes), ("packages", t.packages),
                        ("delivery_attempts", current_attempts(t.delivery_attempts))):
        back = stored[name].select(*given.columns)
        assert back.exceptAll(given).isEmpty() and given.exceptAll(back).isEmpty(), name
