"""Writing jobs on a small made-up feed: appends, merges and the incremental
dashboard, each stopped part way and resumed, against the batch results
over the same rows.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from depotflow.operators import stations as station_ops
from depotflow.operators.attempts import current_attempts
from depotflow.plans.incremental import maintain_station_daily_kpis
from depotflow.schema import DELIVERY_ATTEMPTS, DELIVERY_STATIONS, DRIVERS, PACKAGES, ROUTES
from depotflow.sources import writers
from depotflow.sources.tables import Tables, load_tables


def _ts(day, hour):
    return dt.datetime(2026, 1, day, hour)


@pytest.fixture(scope="module")
def feed(spark):
    """Two stations over three route days; the feed spans five recorded days."""
    stations = [(1, "AAA-1", "Town", "urban", 10, dt.date(2020, 1, 1)),
                (2, "BBB-2", "Village", "rural", 5, dt.date(2020, 1, 1))]
    drivers = [(7, "Ann Example", 1, dt.date(2025, 12, 1)), (8, "Bo Example", 2, dt.date(2024, 1, 1))]
    routes, packages, attempts = [], [], []
    route_id, package_id, attempt_id = 10, 100, 1000
    for day in (5, 6, 7):
        for station, driver, count in ((1, 7, 6), (2, 8, 4)):
            route_id += 1
            routes.append((route_id, station, driver, dt.date(2026, 1, day), count, 60, 70))
            for i in range(count):
                package_id += 1
                attempt_id += 1
                packages.append((package_id, route_id, "01234", "standard", dt.date(2026, 1, day)))
                failed = i % 3 == 0
                attempts.append((attempt_id, package_id, 1, _ts(day, 9 + i), "failed" if failed else "delivered",
                                 "customer_not_home" if failed else None, _ts(day, 18), None))
                if failed:
                    attempt_id += 1
                    attempts.append((attempt_id, package_id, 2, _ts(day + 1, 10), "delivered", None,
                                     _ts(day + 1, 18), None))
    # Odd rows: corrections a day and three days later (the second changes a
    # first attempt of 2026-01-05, so an old station-day must be rewritten), an
    # exact repeat of a row, and an attempt on the placeholder package id.
    first = attempts[0]
    attempts.append((first[0], first[1], 1, first[3], "delivered", None, _ts(6, 20), "status corrected"))
    late = next(a for a in attempts if a[1] == 103 and a[2] == 1)
    attempts.append((late[0], late[1], 1, late[3], "failed", "access_problem", _ts(8, 7), "status corrected"))
    attempts.append(attempts[3])
    attempts.append((5000, 999999999999, 1, _ts(6, 12), "failed", "address_issue", _ts(6, 13), None))
    return Tables(
        delivery_stations=spark.createDataFrame(stations, DELIVERY_STATIONS),
        drivers=spark.createDataFrame(drivers, DRIVERS),
        routes=spark.createDataFrame(routes, ROUTES),
        packages=spark.createDataFrame(packages, PACKAGES),
        delivery_attempts=spark.createDataFrame(attempts, DELIVERY_ATTEMPTS),
    )


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _target():
    return tempfile.mkdtemp(prefix="depotflow-test-")


def test_daily_append_resumes_to_the_whole_feed(spark, feed):
    target = _target()
    writers.daily_attempt_append(feed.delivery_attempts, target, stop_after=2)
    assert writers.read_appended(spark, target).count() < feed.delivery_attempts.count()
    log = writers.daily_attempt_append(feed.delivery_attempts, target).orderBy("batch_date").collect()
    assert _rows(writers.read_appended(spark, target)) == _rows(feed.delivery_attempts)
    assert log[-1].total_rows == feed.delivery_attempts.count()
    assert len(log) == feed.delivery_attempts.selectExpr("to_date(recorded_at)").distinct().count()


def test_upsert_resumes_to_current_attempts(spark, feed):
    target = _target()
    writers.upsert_attempts(feed.delivery_attempts, target, fold_every=2, stop_after=2)
    merged = writers.upsert_attempts(feed.delivery_attempts, target, fold_every=2)
    assert _rows(merged) == _rows(current_attempts(feed.delivery_attempts))
    # Merging the whole feed again changes nothing.
    again = writers.upsert_attempts(feed.delivery_attempts, _target(), fold_every=2)
    assert _rows(again) == _rows(merged)


def test_replace_is_repeatable_and_append_adds(spark, feed):
    target = _target()
    first = dict(writers.write_replace(feed, target))
    assert dict(writers.write_replace(feed, target)) == first
    for name, stored in load_tables(spark, target).items():
        assert _rows(stored) == _rows(getattr(feed, name)), name
    target = _target()
    once = dict(writers.write_append(feed, target))
    twice = dict(writers.write_append(feed, target))
    assert first == once
    assert twice == {name: 2 * n for name, n in once.items()}


def test_typed_load_keeps_every_row_and_the_latest_attempts(spark, feed):
    source, target = _target(), _target()
    writers.write_replace(feed, source)
    writers.load_typed_tables(spark, source, target)
    want = feed.replace(delivery_attempts=current_attempts(feed.delivery_attempts))
    for name, stored in load_tables(spark, target).items():
        assert stored.dtypes == getattr(want, name).dtypes
        assert _rows(stored) == _rows(getattr(want, name)), name


def _files(path):
    return {os.path.join(root, n): os.path.getmtime(os.path.join(root, n)) for root, _, names in os.walk(path) for n in names}


def test_upsert_writes_a_cut_batch_again_and_leaves_the_others(spark, feed):
    target = _target()
    writers.upsert_attempts(feed.delivery_attempts, target, fold_every=100, stop_after=3)
    stored = _files(os.path.join(target, "versions"))
    # A stop between writing a batch and committing it: files are there, the commit marker is not.
    os.remove(os.path.join(target, "versions", "2026-01-07", "_SUCCESS"))
    merged = writers.upsert_attempts(feed.delivery_attempts, target, fold_every=100)
    assert _rows(merged) == _rows(current_attempts(feed.delivery_attempts))
    kept = _files(os.path.join(target, "versions"))
    assert all(kept[f] == t for f, t in stored.items() if "2026-01-07" not in f)


def test_incremental_dashboard_equals_the_batch_dashboard(spark, feed):
    target = _target()
    maintain_station_daily_kpis(feed, target, stop_after=3)
    before = _files(os.path.join(target, "batches"))
    # The fourth recorded day (2026-01-08) carries second attempts of the
    # 2026-01-07 packages and the late correction of a 2026-01-05 package.
    maintain_station_daily_kpis(feed, target, stop_after=1)
    after = _files(os.path.join(target, "batches"))
    assert {f: t for f, t in after.items() if f in before} == before
    written = spark.read.parquet(os.path.join(target, "batches", "2026-01-08"))
    assert {(str(r.route_date), r.station_id) for r in written.collect()} == {
        ("2026-01-05", 1), ("2026-01-07", 1), ("2026-01-07", 2)}
    # A stop between writing the batch and committing it.
    os.remove(os.path.join(target, "batches", "2026-01-08", "_SUCCESS"))

    result = maintain_station_daily_kpis(feed, target)
    want = station_ops.station_daily_kpis(feed.delivery_stations, feed.routes, feed.packages,
                                          current_attempts(feed.delivery_attempts))
    assert result.dtypes == want.dtypes
    assert _rows(result) == _rows(want)
