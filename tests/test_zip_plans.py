"""Similar zips, serving regions and planned routes, on rows made up for these tests, against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from depotflow.operators import route_plans, zips
from depotflow.schema import DELIVERY_ATTEMPTS, FAILURE_REASONS, PACKAGES, ROUTES

DAY = dt.date(2026, 1, 5)


def test_similar_zips_equal_a_search_of_all_pairs(spark):
    draw, packages, attempts, seen = random.Random(5), [], [], defaultdict(Counter)
    for place in range(40):
        for _ in range(20 if place else 5):  # the first zip has too few attempts
            reason = draw.choice([None, None, *FAILURE_REASONS[:1 + place % 5]])
            packages.append((len(packages), 1, f" {1000 + place}", "standard", None))
            attempts.append((len(attempts), len(attempts), 1, None, "failed" if reason else "delivered", reason, dt.datetime(2026, 1, 5), None))
            seen[f"0{1000 + place}"][reason] += 1
    profile = {z: np.array([c[r] for r in FAILURE_REASONS]) / c.total() for z, c in seen.items() if c.total() >= 10}
    frames = spark.createDataFrame(attempts, DELIVERY_ATTEMPTS), spark.createDataFrame(packages, PACKAGES)
    got = defaultdict(dict)
    for r in zips.similar_zips(*frames, min_first_attempts=10, k=4).collect():
        assert r.distance == pytest.approx(np.linalg.norm(profile[r.dest_zip] - profile[r.similar_zip]))
        got[r.dest_zip][r["rank"]] = r
    assert got.keys() == profile.keys()
    for name, rows in got.items():
        best = sorted(np.linalg.norm(profile[name] - p) for z, p in profile.items() if z != name)[:4]
        assert [rows[k].distance for k in range(1, 5)] == pytest.approx(best)
        assert len({r.similar_zip for r in rows.values()} - {name}) == 4
    assert zips.similar_zips(*frames, min_first_attempts=1000).isEmpty()


def _quality(routes: dict, region: dict) -> float:
    """Share of package pairs within a region, less the squared shares of their ends; pairs are listed one by one."""
    within, ends = 0, Counter()
    for held in routes.values():
        for a, b in combinations(held, 2):
            within += region[a] == region[b]
            ends.update([region[a], region[b]])
    return within / (ends.total() / 2) - sum((n / ends.total()) ** 2 for n in ends.values())


def test_the_fullest_route_is_as_small_as_any_way_to_cut_allows():
    draw = np.random.default_rng(1)
    for _ in range(200):
        sizes, routes = draw.integers(1, 9, draw.integers(1, 9)), int(draw.integers(1, 5))
        ways = [c for n in range(min(routes, len(sizes))) for c in combinations(range(1, len(sizes)), n)]
        limit = route_plans.smallest_limit(sizes, routes)
        assert limit == min(max(run.sum() for run in np.split(sizes, c)) for c in ways)
        runs = np.split(sizes, route_plans.deal(sizes, limit)[1:])
        assert len(runs) <= routes and max(run.sum() for run in runs) == limit
        assert all(run.sum() + following[0] > limit for run, following in zip(runs, runs[1:]))


def test_planned_routes_keep_all_packages_and_split_no_zip(spark):
    draw = random.Random(4)
    routes = [(r, r % 2, r, DAY, 9, 60, 60) for r in range(6)]
    packages = [(k, draw.randrange(7), draw.choice(["1000", "01000", "20000", "30000", "x", None]), "standard", None) for k in range(80)]
    frames = spark.createDataFrame(routes, ROUTES), spark.createDataFrame(packages, PACKAGES)
    plan = route_plans.plan_zips(*frames)
    placed = {r.package_id: (r.station_id, r.route_no) for r in route_plans.planned_packages(plan, *frames).collect()}
    assert placed.keys() == {p[0] for p in packages if p[1] < 6} and all(placed[p[0]][0] == p[1] % 2 for p in packages if p[1] < 6)
    got = route_plans.planned_routes(plan).collect()
    assert {(r.station_id, r.route_no): r.packages for r in got} == Counter(placed.values())
    for station in (0, 1):
        ordered = sorted((r for r in got if r.station_id == station), key=lambda r: r.route_no)
        assert sum(r.zips for r in ordered) == 4  # two spellings are one zip, and unreadable ones share one
        assert all(a.last_zip < b.first_zip for a, b in zip(ordered, ordered[1:])) and len(ordered) <= 3
