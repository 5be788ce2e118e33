"""Rezoning, failure effects and route minutes, held against the rules they promise."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotflow.operators.effects import fit_ridge_logistic
from depotflow.operators.rezoning import rezone_stations
from depotflow.plans import jobs
from depotflow.schema import DELIVERY_STATIONS, PACKAGES, ROUTES
from depotflow.sources.tables import load_tables
from tests.conftest import data_root


def _check_plan(moves, load, capacity, recent, served):
    """The rules of a plan, checked move by move; ``recent`` and ``served`` are keyed by (station, zip)."""
    room = {s: 6 * c for s, c in capacity.items()}
    givers = {s for s in capacity if load[s] > room[s]}
    after = dict(load)
    moved = set()
    for giver, zip_code, receiver, packages in moves:
        assert giver in givers and receiver not in givers and (receiver, zip_code) in served
        assert packages == recent[giver, zip_code] > 0 and (giver, zip_code) not in moved
        moved.add((giver, zip_code))
        after[giver] -= packages
        after[receiver] += packages
    assert all(after[s] <= room[s] for s in capacity if s not in givers or load[s] <= room[s])
    assert all(after[giver] + packages > room[giver] for giver, _, _, packages in moves)
    for (giver, zip_code), packages in recent.items():
        if giver in givers and after[giver] > room[giver] and (giver, zip_code) not in moved and packages:
            assert not any(after[s] + packages <= room[s] for s in capacity if s not in givers and (s, zip_code) in served)


@pytest.mark.parametrize("seed", [1, 2])
def test_rezoning_keeps_its_rules(spark, seed):
    rng = random.Random(seed)
    capacity = {s: rng.choice([4, 9, 15, 30]) for s in range(1, 8)}
    routes, packages, load, recent, served = [], [], defaultdict(int), defaultdict(int), set()
    for day in range(1, 9):
        for station in capacity:
            route = day * 100 + station
            routes.append((route, station, 1, dt.date(2026, 1, day), 10, 60, 60))
            for _ in range(rng.randint(5, 20)):
                zip_code = f"{int(10 * rng.random() ** 2):05d}"
                stored = rng.choice([zip_code, f" {zip_code}", zip_code[1:]])
                packages.append((len(packages), route, stored, "standard", None))
                served.add((station, zip_code))
                if day > 2:
                    load[station] += 1
                    recent[station, zip_code] += 1
    moves = rezone_stations(
        spark.createDataFrame([(s, f"S-{s}", "Town", "urban", c, None) for s, c in capacity.items()], DELIVERY_STATIONS),
        spark.createDataFrame(routes, ROUTES), spark.createDataFrame(packages, PACKAGES)).collect()
    assert moves
    _check_plan([tuple(m) for m in moves], load, capacity, recent, served)


def test_ridge_logistic_fit_has_no_slope_left():
    rng = np.random.default_rng(3)
    x = (rng.random((40, 5)) < 0.3).astype(float)
    n = rng.integers(1, 500, 40).astype(float)
    f = rng.binomial(n.astype(int), 0.1).astype(float)
    b = fit_ridge_logistic(x, n, f)
    p = 1 / (1 + np.exp(-(b[0] + x @ b[1:])))
    assert np.abs(x.T @ (f - n * p) - b[1:]).max() < 1e-8 and abs((f - n * p).sum()) < 1e-8


def test_failure_effects_count_every_example_once_per_factor(spark):
    rows = jobs.first_attempt_failure_effects(spark, os.path.join(data_root(), "sf0.001")).toPandas()
    assert rows.groupby("factor")["examples"].sum().nunique() == rows.groupby("factor")["failures"].sum().nunique() == 1
    baselines = rows[rows["is_baseline"]]
    assert len(baselines) == 5 and (baselines["odds_ratio"] == 1).all() and (rows["odds_ratio"] > 0).all()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_route_minutes_beat_the_scaled_plan(spark, name):
    folder = os.path.join(data_root(), name)
    routes = load_tables(spark, folder).routes
    later = F.col("route_date") >= F.lit("2026-01-19").cast("date")
    ratio = (routes.where(~later & (F.col("planned_duration_min") > 0))
             .agg(F.avg(F.col("actual_duration_min") / F.col("planned_duration_min"))).first()[0])
    scored = routes.where(later).join(jobs.route_minutes_model(spark, folder), "route_id", "left").toPandas()
    assert (scored["expected_minutes"] > 0).all()
    closed = scored[scored["actual_duration_min"].notna()]
    error = (closed["expected_minutes"] - closed["actual_duration_min"]).abs().mean()
    assert error <= (closed["planned_duration_min"] * ratio - closed["actual_duration_min"]).abs().mean()
