"""The nightly close against a plain loop over the nights."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from depotflow.plans import nightly
from depotflow.schema import DELIVERY_ATTEMPTS, PACKAGES, ROUTES
from depotflow.sources.tables import load_tables
from tests.conftest import data_root


def closed_by_loop(attempts, packages, routes):
    """Log, current attempts and station-day figures, with all figures counted anew each night."""
    day_of = {r.route_id: (r.station_id, r.route_date) for r in routes}
    route_of = {p.package_id: p.route_id for p in packages}
    nights = {}
    for row in attempts:
        nights.setdefault(row.recorded_at.date(), []).append(row)
    current, figures, counted, log = {}, {}, set(), []
    for night, rows in sorted(nights.items()):
        kept = set(rows)
        good = sorted((r for r in kept if r.attempt_time is not None and r.package_id in route_of), key=lambda r: r.recorded_at)
        new = len({r.attempt_id for r in good} - set(current))
        current.update((r.attempt_id, r) for r in good)
        before, figures = figures, {}
        for r in current.values():
            day = day_of.get(route_of[r.package_id])
            if r.attempt_number == 1 and day:
                first, delivered = figures.get(day, (0, 0))
                figures[day] = (first + 1, delivered + (r.status == "delivered"))
        restated = sum(figures.get(day) != before.get(day) for day in counted)
        counted |= set(figures)
        log.append((night, len(rows), len(rows) - len(kept), len(kept) - len(good), new, len(good) - new, restated))
    return log, set(current.values()), {(*day, *both) for day, both in figures.items()}


def assert_closed(spark, target, log, attempts, packages, routes):
    want_log, want_current, want_figures = closed_by_loop(attempts.collect(), packages.collect(), routes.collect())
    assert sorted(map(tuple, log.collect())) == want_log
    assert set(nightly.closed_attempts(spark, target).collect()) == want_current
    assert {tuple(r) for r in nightly.station_day_figures(spark, target).collect()} == want_figures


@pytest.fixture(scope="module")
def feed(spark):
    """Made-up rows: a copy, corrections on the same and on later nights, a package read wrongly at first, rows to set
    aside, an attempt accepted only once corrected, and a package whose route is unknown."""
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    row = lambda attempt, package, number, status, recorded, time=at(5, 9): (attempt, package, number, time, status, None, recorded, None)
    attempts = [
        row(1, 11, 1, "failed", at(5, 18)), row(1, 11, 1, "failed", at(5, 18)), row(1, 11, 1, "delivered", at(5, 20)),
        row(2, 12, 1, "failed", at(5, 18)), row(2, 12, 1, "delivered", at(7, 8)), row(2, 12, 1, "failed", at(7, 9)),
        row(3, 12, 1, "delivered", at(5, 19)), row(3, 13, 1, "delivered", at(6, 7)), row(3, 12, 1, "delivered", at(8, 7)),
        row(4, 13, 1, "delivered", at(5, 19), None), row(4, 13, 1, "delivered", at(6, 19)),
        row(5, 999, 1, "failed", at(6, 19)), row(6, 14, 1, "failed", at(6, 19)), row(7, 11, 2, "delivered", at(6, 20)),
        row(1, 11, 1, "failed", at(8, 20)),
    ]
    day = dt.date(2026, 1, 5)
    routes = [(21, 1, 1, day, 5, 60, 70), (22, 2, 1, day, 5, 60, 70)]
    packages = [(11, 21, "01234", "standard", day), (12, 21, "01234", "standard", day), (13, 22, "01234", "standard", day),
                (14, 99, "01234", "standard", day)]
    return (spark.createDataFrame(attempts, DELIVERY_ATTEMPTS), spark.createDataFrame(packages, PACKAGES),
            spark.createDataFrame(routes, ROUTES))


def test_nights_closed_together_one_by_one_and_again(spark, feed, tmp_path):
    together, single = str(tmp_path / "together"), str(tmp_path / "single")
    assert_closed(spark, together, nightly.close_nights(*feed, together), *feed)
    for day in (5, 6, 7, 8, 8):
        log = nightly.close_nights(*feed, single, until=dt.date(2026, 1, day))
    assert_closed(spark, single, log, *feed)
    reasons = {(r.attempt_id, r.reason) for r in nightly.read_part(spark, single, "set_aside").collect()}
    assert reasons == {(4, "no attempt time"), (5, "unknown package")}


def test_a_close_cut_short_is_taken_again(spark, feed, tmp_path, monkeypatch):
    target = str(tmp_path)
    nightly.close_nights(*feed, target, until=dt.date(2026, 1, 5))
    with monkeypatch.context() as patch:
        patch.setattr(nightly, "_changes", lambda versions: versions.select("no_such_column"))
        with pytest.raises(Exception, match="no_such_column"):
            nightly.close_nights(*feed, target)
    assert_closed(spark, target, nightly.close_nights(*feed, target), *feed)


def test_an_empty_feed_closes_nothing(spark, feed, tmp_path):
    attempts, packages, routes = feed
    assert nightly.close_nights(attempts.filter(F.lit(False)), packages, routes, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_generated_feed(spark, name, tmp_path):
    tables = load_tables(spark, os.path.join(data_root(), name))
    own = (tables.delivery_attempts, tables.packages, tables.routes)
    nights = sorted(r[0] for r in own[0].select(F.to_date("recorded_at")).distinct().collect())
    nightly.close_nights(*own, str(tmp_path), until=nights[len(nights) // 2])
    assert_closed(spark, str(tmp_path), nightly.close_nights(*own, str(tmp_path)), *own)


def test_rows_are_dealt_out_by_attempt_only_once(spark, feed, tmp_path):
    nightly.close_nights(*feed, str(tmp_path))
    batch = spark.read.parquet(str(tmp_path / "received" / "*"))
    plan = nightly._changes(batch.filter("reason IS NULL"))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange" in line]
    assert shuffles and not any("attempt_id" in line for line in shuffles)
