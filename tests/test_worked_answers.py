"""The report analyses on eleven made-up packages, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from depotflow.operators import approx, drivers, failures, quality
from depotflow.plans.reports import REPORTS
from depotflow.schema import SCHEMAS, TENURE_LABELS
from depotflow.sources.tables import Tables

DAY = dt.date.fromisoformat

STATIONS = [
    (1, "AAA-1", "Aton", "urban", 2, DAY("2021-01-01")),
    (2, "BBB-1", "Bton", "rural", 11, DAY("2022-01-01")),
    (3, "CCC-1", "Cton", "suburban", 5, DAY("2023-01-01")),  # never has a route
]
DRIVERS = [(1, "Ann", 1, DAY("2026-01-01")), (2, "Bo", 2, DAY("2025-03-30")), (3, "Ann", 1, DAY("2026-04-10"))]
ROUTES = [
    (1, 1, 1, DAY("2026-03-30"), 100, 200, 220),
    (2, 1, 1, DAY("2026-04-06"), 101, 200, 260),
    (3, 1, 3, DAY("2026-04-07"), 90, 100, 105),
    (4, 2, 2, DAY("2026-03-30"), 80, 100, 100),
    (5, 2, 2, DAY("2026-04-11"), 81, 400, 440),
]
PACKAGES_OF_ROUTE = {1: [1, 2], 2: [3, 4, 5], 3: [6], 4: [7, 8], 5: [9, 10, 11]}
# package -> (reason of the failed first attempt, reason of the retry a day later or None if that delivered)
RETRIED = {2: ("customer_not_home", None), 4: ("access_problem", "out_of_time"), 10: ("customer_not_home", None)}


def _packages_and_attempts():
    packages, attempts = [], []
    for route_id, _, _, date, *_ in ROUTES:
        for package in PACKAGES_OF_ROUTE[route_id]:
            packages.append((package, route_id, "04100", "standard", date))
            reasons = RETRIED.get(package, (None,))
            for number, reason in enumerate(reasons, start=1):
                at = dt.datetime.combine(date, dt.time(10)) + dt.timedelta(days=number - 1)
                attempts.append((package * 10 + number, package, number, at, "failed" if reason else "delivered", reason, at, None))
    return packages, attempts


@pytest.fixture(scope="module")
def tables(spark):
    packages, attempts = _packages_and_attempts()
    rows = dict(zip(SCHEMAS, (STATIONS, DRIVERS, ROUTES, packages, attempts)))
    return Tables(**{name: spark.createDataFrame(rows[name], schema) for name, schema in SCHEMAS.items()})


ANSWERS = {
    "dq_row_counts": [("delivery_stations", 3), ("drivers", 3), ("routes", 5), ("packages", 11), ("delivery_attempts", 14)],
    "dq_orphan_packages": [(0,)],
    "dq_packages_without_attempts": [(0,)],
    "dq_status_reason_consistency": [(0, 0)],
    "dq_duplicate_attempts": [],
    "kpi_first_attempt_success": [(11, 72.73)],
    "kpi_on_time_rate": [(10, 80.0)],
    "kpi_weekly_volume": [("2026-13", 4), ("2026-14", 7)],
    "kpi_undelivered_rate": [(11, 1, 9.09)],
    "station_scorecard": [("AAA-1", "Aton", "urban", 6, 66.67, 97.0, 15.0), ("BBB-1", "Bton", "rural", 5, 80.0, 81.0, 5.0)],
    "station_capacity_utilization": [("AAA-1", 2, 2.0, 100.0, 150.0), ("BBB-1", 11, 3.0, 22.7, 27.3)],
    "failure_reason_share": [("customer_not_home", 2, 66.7), ("access_problem", 1, 33.3)],
    "failure_reasons_by_zone": [("urban", 2, 1, 1, 0, 0, 0), ("rural", 1, 1, 0, 0, 0, 0)],
    "failure_rate_by_weekday": [("Mon", 7, 28.57), ("Tue", 1, 0.0), ("Sat", 3, 33.33)],
    "reattempt_cost_by_station": [("AAA-1", 2, 5.0), ("BBB-1", 1, 3.0)],
    "success_by_tenure_bucket": [(TENURE_LABELS[0], 3, 66.67), (TENURE_LABELS[1], 3, 66.67), (TENURE_LABELS[2], 5, 80.0)],
    "driver_top_bottom_by_station": [],  # nobody has 500 first attempts
    "station_wow_growth": [("AAA-1", 100.0), ("BBB-1", 50.0)],
    "capacity_runway": [("AAA-1", 2, 2.0, 100.0, 100.0, 0), ("BBB-1", 11, 3.0, 22.7, 50.0, 3)],
}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("report,name", [(report, name) for report, analyses in REPORTS.items() for name in analyses])
def test_report_analysis(tables, report, name):
    assert _rows(REPORTS[report][name](tables, tables.delivery_attempts)) == sorted(ANSWERS[name], key=repr)


def test_one_driver_can_be_best_and_another_of_the_same_name_worst(tables):
    got = drivers.driver_top_bottom_by_station(tables.delivery_attempts, tables.packages, tables.routes, tables.drivers,
                                               tables.delivery_stations, min_attempts=1, k=1)
    assert list(map(tuple, got.collect())) == [
        ("AAA-1", "top 1", 3, "Ann", 1, 100.0), ("AAA-1", "bottom 1", 1, "Ann", 5, 60.0), ("BBB-1", "top 1", 2, "Bo", 5, 80.0)]


@pytest.fixture(scope="module")
def tied(spark):
    """One station and seven drivers with four packages each; delivered at first: 4, 3, 3, 2, 1, 1 and 1 of them."""
    day, at = DAY("2026-03-30"), dt.datetime(2026, 3, 30, 10)
    packages, attempts = [], []
    for driver, delivered in enumerate((4, 3, 3, 2, 1, 1, 1), start=1):
        for i in range(4):
            package, ok = driver * 10 + i, i < delivered
            packages.append((package, driver, f"0000{driver}", "standard", day))
            attempts.append((package, package, 1, at, "delivered" if ok else "failed", None if ok else "out_of_time", at, None))
    rows = dict(zip(SCHEMAS, (STATIONS[:1], [(d, f"D{d}", 1, day) for d in range(1, 8)],
                              [(d, 1, d, day, 4, 60, 60) for d in range(1, 8)], packages, attempts)))
    return Tables(**{name: spark.createDataFrame(rows[name], schema) for name, schema in SCHEMAS.items()})


@pytest.mark.parametrize("ranking,top,bottom", [
    (drivers.driver_top_bottom_by_station, {1, 2, 3}, {5, 6, 7}),
    (drivers.driver_top_bottom_row_number, {1, 2}, {5, 6}),
])
def test_ties_at_the_last_place(tied, ranking, top, bottom):
    got = ranking(tied.delivery_attempts, tied.packages, tied.routes, tied.drivers, tied.delivery_stations, min_attempts=4, k=2)
    cohorts = {cohort: {r.driver_id for r in got.collect() if r.cohort == cohort} for cohort in ("top 2", "bottom 2")}
    assert cohorts == {"top 2": top, "bottom 2": bottom}


def test_hotspots_stop_at_k(tied):
    got = failures.zip_failure_hotspots(tied.packages, tied.delivery_attempts, min_first_attempts=4, k=2)
    assert _rows(got) == [("00005", 4, 3, 75.0, 1), ("00006", 4, 3, 75.0, 2)]


def test_distinct_zips(tied):
    assert _rows(approx.approx_distinct_zips_by_station(tied.packages, tied.routes, tied.delivery_stations)) == [("AAA-1", 7)]


def test_repeated_station_code_is_reported(tables):
    stations = tables.delivery_stations
    assert _rows(quality.check_unique(stations)) == []
    assert _rows(quality.check_unique(stations.union(stations.where("station_id = 2")))) == [("BBB-1", 2)]
