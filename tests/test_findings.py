"""Searches for causes, shifts and patterns, on rows made up for these tests, against answers found by trying everything."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from depotflow.operators import conditions, failure_rise, level_shifts, survival
from depotflow.schema import DELIVERY_ATTEMPTS, DELIVERY_STATIONS, DRIVERS, PACKAGES, ROUTES

MONDAY = dt.date(2026, 1, 5)
STATIONS = [(1, "AAA-1", "Aton", "urban", 9, None), (2, "BBB-1", "Bton", "urban", 300, None), (3, "CCC-1", "Cton", "rural", 300, None)]
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


@pytest.fixture(scope="module")
def network(spark):
    """Six weeks of three stations; in the last week, same-day packages fail more often in urban stations on Tuesdays."""
    draw = random.Random(7)
    routes, packages, attempts = [], [], []
    for day in range(42):
        date = MONDAY + dt.timedelta(days=day)
        if date.weekday() == 6:
            continue
        for station in (1, 2, 3):
            route = len(routes)
            routes.append((route, station, station, date, 9, 60, 60))
            for _ in range(50):
                package, service = len(packages), draw.choice(["standard", "prime_same_day"])
                packages.append((package, route, "04100", service, date))
                cause = day >= 35 and date.weekday() == 1 and station < 3 and service == "prime_same_day"
                failed = draw.random() < (0.9 if cause else 0.08)
                at = dt.datetime.combine(date, dt.time(draw.choice([9, 15])))
                attempts.append((package, package, 1, at, "failed" if failed else "delivered",
                                 draw.choice(["out_of_time", "access_problem", None]) if failed else None, at, None))
    drivers = [(1, "Ann", 1, dt.date(2020, 1, 1)), (2, "Bo", 2, dt.date(2025, 12, 20)), (3, "Cy", 3, None)]
    frames = {name: spark.createDataFrame(rows, schema) for name, rows, schema in (
        ("attempts", attempts, DELIVERY_ATTEMPTS), ("packages", packages, PACKAGES), ("routes", routes, ROUTES),
        ("stations", STATIONS, DELIVERY_STATIONS), ("drivers", drivers, DRIVERS))}
    return frames, routes, packages, attempts


def _score(rows):
    """The likelihood ratio of failed and other attempts, now and before, from (now, failed) pairs."""
    seen = Counter(rows)
    total, failed = sum(seen.values()), seen[True, True] + seen[False, True]
    now = seen[True, True] + seen[True, False]
    if now in (0, total) or seen[True, True] / now <= seen[False, True] / (total - now):
        return 0.0
    expected = lambda period, bad: (now if period else total - now) * (failed if bad else total - failed) / total
    return 2 * sum(n * math.log(n / expected(*key)) for key, n in seen.items())


def test_a_rise_is_explained_by_its_cause_alone(network):
    frames, routes, packages, attempts = network
    rows = [r for r in failure_rise.failure_rise_explained(frames["attempts"], frames["packages"], frames["routes"], frames["stations"]).collect()]
    last = [r for r in rows if r.week_start == MONDAY + dt.timedelta(days=35)]
    assert [tuple(last[0][c] for c in failure_rise.FACTORS)] == [("urban", "prime_same_day", "Tue", None)] and len(last) == 1


def test_rises_equal_a_search_of_all_conditions(network):
    frames, routes, packages, attempts = network
    station = {s[0]: (s[3], s[1]) for s in STATIONS}
    examples = []
    for _, package, _, _, status, *_ in attempts:
        route = routes[packages[package][1]]
        zone, code = station[route[1]]
        examples.append((route[3], (zone, packages[package][3], WEEKDAYS[route[3].weekday()], code), status == "failed"))
    want = set()
    for week in {date - dt.timedelta(days=date.weekday()) for date, *_ in examples}:
        left = [(date >= week, factors, failed) for date, factors, failed in examples if -28 <= (date - week).days < 7]
        rank = 0
        while left:
            groups = defaultdict(list)
            for now, factors, failed in left:
                for size in range(5):
                    for kept in combinations(range(4), size):
                        groups[tuple(factors[k] if k in kept else None for k in range(4))].append((now, failed))
            best = min(groups, key=lambda c: (-round(_score(groups[c]), 9), sum(x is not None for x in c), [(x is None, x or "") for x in c]))
            if _score(groups[best]) < 3:
                break
            rank += 1
            want.add((week, rank, *best, round(_score(groups[best]), 6)))
            left = [x for x in left if any(b is not None and a != b for a, b in zip(x[1], best))]
    got = failure_rise.failure_rise_explained(*(frames[n] for n in ("attempts", "packages", "routes", "stations")), min_score=3.0)
    assert len(want) > 6
    assert {(r.week_start, r["rank"], *(r[c] for c in failure_rise.FACTORS), round(r.score, 6)) for r in got.collect()} == want


def test_patterns_equal_counts_of_all_sets(network):
    frames, routes, packages, attempts = network
    station, hired = {s[0]: s for s in STATIONS}, {1: "experienced", 2: "rookie"}
    sets, singles, total = Counter(), Counter(), 0
    for _, package, _, at, status, reason, *_ in attempts:
        if status != "failed":
            continue
        route = routes[packages[package][1]]
        values = {"failure_reason": reason, "service_type": packages[package][3], "zone_type": station[route[1]][3],
                  "weekday": WEEKDAYS[route[3].weekday()], "hour": f"{at.hour:02}", "tenure": hired.get(route[2]),
                  "over_capacity": "yes" if 50 > station[route[1]][4] else "no"}
        held = sorted(f"{k}={v}" for k, v in values.items() if v is not None)
        total += 1
        singles.update(held)
        sets.update(c for size in range(2, 8) for c in combinations(held, size))
    want = {c: (n, round(n / total / math.prod(singles[x] / total for x in c), 9)) for c, n in sets.items() if n >= 0.02 * total}
    got = conditions.failure_condition_patterns(*(frames[n] for n in ("attempts", "packages", "routes", "stations", "drivers")))
    assert {tuple(r.conditions): (r.failures, round(r.lift, 9)) for r in got.collect()} == want


def test_no_failures_have_no_patterns_and_no_rise(network, spark):
    frames, *_ = network
    none = frames["attempts"].where("status = 'lost'")
    rest = [frames[n] for n in ("packages", "routes", "stations")]
    assert conditions.failure_condition_patterns(none, *rest, frames["drivers"]).isEmpty()
    assert failure_rise.failure_rise_explained(none, *rest).isEmpty()


def test_survival_counts_open_packages_until_the_feed_ends(spark):
    """Five packages: delivered on day 0, day 1 and before their route date, never tried, and failed on day 0."""
    day = lambda n: dt.datetime(2026, 1, 5 + n, 12)
    routes = spark.createDataFrame([(1, 1, 1, day(0).date(), 9, 60, 60), (2, 1, 1, day(2).date(), 9, 60, 60)], ROUTES)
    packages = spark.createDataFrame([(p, 2 if p in (3, 4) else 1, None, "standard", None) for p in range(1, 7)] + [(7, 99, None, "standard", None)], PACKAGES)
    tries = [(1, 1, 1, day(0), "delivered"), (2, 2, 1, day(1), "delivered"), (3, 3, 1, day(1), "delivered"), (5, 5, 1, day(3), "failed"),
             (6, 6, 1, None, "delivered")]  # the last one's time is unknown, so it is left out
    attempts = spark.createDataFrame([(*t, None, day(3), None) for t in tries], DELIVERY_ATTEMPTS)
    got = survival.delivery_time_survival(attempts, packages, routes).orderBy("days").collect()
    # At the end of the feed (day 3), package 4 is open for 1 day and package 5 for 3 days.
    assert [tuple(r)[1:4] for r in got] == [(0, 5, 2), (1, 3, 1)]
    assert [round(r.undelivered_pct, 9) for r in got] == [60.0, 40.0]


def test_cuts_equal_the_best_of_all_ways_to_cut():
    draw = np.random.default_rng(3)
    for size, penalty in [(3, 0.1), (8, 0.01), (12, 0.1), (14, 0.3), (15, 5.0)] * 4:
        y = draw.normal(size=size) * 0.2 + np.repeat([0, 1], [size // 2, size - size // 2]) * draw.integers(0, 2)
        cost = lambda cuts: sum(((run - run.mean()) ** 2).sum() for run in np.split(y, cuts)) + penalty * len(cuts)
        ways = [c for n in range(5) for c in combinations(range(1, size), n) if min(np.diff([0, *c, size])) >= 3]
        assert cost(level_shifts.best_cuts(y, 3, penalty)) == pytest.approx(min(map(cost, ways)))


def test_a_shift_is_found_whatever_the_station_size(spark):
    dates = [MONDAY + dt.timedelta(days=d) for d in range(40) if d % 7 < 6]
    routes, packages = [], []
    for station, size in ((1, 10), (2, 30), (3, 10)):
        for k, date in enumerate(dates[:20] if station == 3 else dates):  # the third one has too few dates for two levels
            count = size * (2 if date.weekday() == 0 else 1) * (2 if k >= 15 else 1)
            packages += [(len(packages) + n, len(routes), None, "standard", None) for n in range(count)]
            routes.append((len(routes), station, 1, date, 9, 60, 60))
    got = level_shifts.volume_level_shifts(spark.createDataFrame(routes, ROUTES), spark.createDataFrame(packages, PACKAGES)).collect()
    assert {(r.station_id, r.shift_date) for r in got} == {(1, dates[15]), (2, dates[15])}
    assert all(r.packages_after > 1.9 * r.packages_before for r in got)
