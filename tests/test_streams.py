"""Streams over files made up for these tests, landing out of order."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from depotflow.schema import DELIVERY_ATTEMPTS, DELIVERY_STATIONS, PACKAGES, ROUTES
from depotflow.streaming import feed, jobs, retries


def test_ingest_keeps_files_that_land_late(spark):
    base = tempfile.mkdtemp(prefix="depotflow-stream-")
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    rows = [(day * 10 + i, i, 1, at(day, 9), "delivered", None, at(day, 10 + i), None) for day in (5, 6, 7) for i in range(4)]
    for day in (7, 5, 6):  # the newest day first, and each with a copy of a row
        own = [r for r in rows if r[6].day == day]
        spark.createDataFrame(own + own[:1], DELIVERY_ATTEMPTS).coalesce(1).write.parquet(os.path.join(base, "landing", f"day-{day}"))
        got = jobs.stream_attempt_ingest(spark, os.path.join(base, "landing", "*"), os.path.join(base, "work"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)


def test_streams_of_an_empty_feed_have_no_rows(spark):
    base = tempfile.mkdtemp(prefix="depotflow-stream-")
    landing = os.path.join(base, "landing")
    spark.createDataFrame([], DELIVERY_ATTEMPTS).write.parquet(landing)
    for job in (jobs.stream_failure_reason_counts, jobs.stream_placeholder_rate_hourly, jobs.stream_late_rows_side_output):
        assert job(spark, landing, os.path.join(base, job.__name__)).isEmpty()


def test_alerts_wait_until_their_hour_is_closed_and_come_once(spark):
    base = tempfile.mkdtemp(prefix="depotflow-stream-")
    start = dt.datetime(2026, 1, 5, 9, 30)
    stations = spark.createDataFrame([(1, "AAA-1", "Aton", "urban", 9, None)], DELIVERY_STATIONS)
    routes = spark.createDataFrame([(1, 1, 1, start.date(), 9, 60, 60)], ROUTES)
    packages = spark.createDataFrame([(p, 1, "04100", "standard", None) for p in range(12)], PACKAGES)
    tries = lambda ids, at, failed: [
        (i, i, 1, at, "failed" if i in failed else "delivered", "out_of_time" if i in failed else None, at, None) for i in ids]
    landings = [  # attempts land, then nothing happens to that hour but time passing
        (tries(range(4), start, {1, 2}), 0),
        (tries([4], start + dt.timedelta(hours=47), ()), 0),
        (tries([5], start + dt.timedelta(hours=49), ()), 1),
        (tries([6], start + dt.timedelta(hours=60), ()), 1),
    ]
    for number, (rows, alerts) in enumerate(landings):
        spark.createDataFrame(rows, DELIVERY_ATTEMPTS).coalesce(1).write.parquet(os.path.join(base, "landing", f"part-{number}"))
        got = jobs.stream_station_hourly_failure_alerts(
            spark, os.path.join(base, "landing", "*"), os.path.join(base, "work"), packages, routes, stations, min_attempts=4)
        assert got.count() == alerts
    assert tuple(got.first()) == ("AAA-1", dt.datetime(2026, 1, 5, 9), 4, 2, 50.0)


def _land(spark, base, number, rows):
    spark.createDataFrame(rows, DELIVERY_ATTEMPTS).coalesce(1).write.parquet(os.path.join(base, "landing", f"part-{number}"))


def _network(spark, packages):
    day = dt.date(2026, 1, 5)
    return (spark.createDataFrame([(p, 99 if p == 5 else 1, "04100", "standard", None) for p in packages], PACKAGES),
            spark.createDataFrame([(1, 1, 1, day, 9, 60, 60)], ROUTES),
            spark.createDataFrame([(1, "AAA-1", "Aton", "urban", 9, None)], DELIVERY_STATIONS))


def test_attempts_count_by_their_first_row_alone(spark):
    """Corrections that bring a missing time, or move the time to another day, land later and change no count."""
    base = tempfile.mkdtemp(prefix="depotflow-stream-")
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    _land(spark, base, 0, [(1, 1, 1, None, "failed", "out_of_time", at(5, 9), None), (2, 2, 1, at(5, 9), "failed", "out_of_time", at(5, 9), None),
                           (3, 3, 2, at(5, 9), "delivered", None, at(5, 9), None)])
    packages, routes, stations = _network(spark, range(9))
    tables = {jobs.stream_failure_reason_counts: (), jobs.stream_placeholder_rate_hourly: (), jobs.stream_driver_shift_sessions: (packages, routes)}
    located = (jobs.stream_first_attempt_success_by_station_day, jobs.stream_reattempt_cost_running, jobs.stream_station_hourly_failure_alerts)
    tables |= dict.fromkeys(located, (packages, routes, stations))
    options = {jobs.stream_station_hourly_failure_alerts: {"min_attempts": 1, "feed_complete": True}}
    run = lambda job: sorted(map(tuple, job(spark, os.path.join(base, "landing", "*"), os.path.join(base, job.__name__),
                                            *tables[job], **options.get(job, {})).collect()))
    before = {job: run(job) for job in tables}
    assert before[jobs.stream_failure_reason_counts] == [(at(5, 9).date(), "out_of_time", 1)]
    _land(spark, base, 1, [(1, 1, 1, at(5, 9), "failed", "out_of_time", at(5, 20), None), (2, 2, 1, at(6, 9), "failed", "out_of_time", at(6, 9), None),
                           (3, 3, 2, at(6, 9), "delivered", None, at(6, 9), None)])
    assert {job: run(job) for job in tables} == before


def test_a_missed_retry_is_reported_once_and_only_when_none_can_count(spark):
    base = tempfile.mkdtemp(prefix="depotflow-stream-")
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    failed = lambda attempt, package, when, number=1: (attempt, package, number, when, "failed", "out_of_time", when, None)
    packages, routes, _ = _network(spark, range(1, 7))
    landings = [
        ([failed(i, i, at(5, 9)) for i in (1, 2, 3, 4, 5)] + [failed(9, 777, at(5, 9))], set()),  # package 777 is unknown
        # Package 2 is tried on the next day, package 4 too late. The retry of package 3 arrives a day after it was made.
        ([failed(12, 2, at(6, 9), 2), failed(14, 4, at(7, 9), 2), (13, 3, 2, at(6, 23), "delivered", None, at(7, 23), None)], set()),
        ([failed(6, 6, at(8, 23))], set()),  # a retry made on the 6th can still arrive for an hour
        ([failed(7, 6, at(9, 0), 2)], {1, 4, 5}),
        ([failed(8, 777, at(9, 1))], {1, 4, 5}),
    ]
    for number, (rows, want) in enumerate(landings):
        _land(spark, base, number, rows)
        got = retries.stream_missed_retries(spark, os.path.join(base, "landing", "*"), os.path.join(base, "work"), packages, routes).collect()
        assert sorted(r.attempt_id for r in got) == sorted(want)
    assert {(r.package_id, r.station_id, r.failed_at, r.due_date) for r in got} == {
        (p, None if p == 5 else 1, at(5, 9), at(6, 0).date()) for p in (1, 4, 5)}


def test_each_attempt_moves_once_to_find_missed_retries(spark):
    counted = spark.createDataFrame([], DELIVERY_ATTEMPTS).withColumn("attempt_date", F.to_date("attempt_time"))
    missed = retries.missed_retries(counted, spark.createDataFrame([], PACKAGES), spark.createDataFrame([], ROUTES), 1, None, dt.date(2026, 1, 9))
    plan = missed._jdf.queryExecution().analyzed().toString()
    repeated = [line for line in plan.splitlines() if "explode" in line]
    assert repeated and all("failed_at" in line for line in repeated)


def test_a_batch_is_shuffled_once_to_leave_out_counted_attempts(spark, tmp_path, monkeypatch):
    plans, write = [], feed.replace_batch
    monkeypatch.setattr(feed, "replace_batch", lambda df, *to: (plans.append(df._jdf.queryExecution().analyzed().toString()), write(df, *to)))
    at = dt.datetime(2026, 1, 5, 9)
    count = feed.FirstVersionCounter(str(tmp_path / "seen"), lambda rows, batch_id: None)
    for batch_id, attempts in enumerate([(1, 2), (2, 3)]):
        count(spark.createDataFrame([(a, 11, 1, at, "failed", None, at, None) for a in attempts], DELIVERY_ATTEMPTS), batch_id)
    assert sorted(r.attempt_id for r in feed.counted_attempts(spark, count.store).collect()) == [1, 2, 3]
    assert plans[1].count("Join") == 1
