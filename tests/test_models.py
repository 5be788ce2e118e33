"""The shrinkage prior fit and the failure-risk model.

The prior fit is checked against a brute-force grid search over a likelihood
written independently with math.lgamma; the Spark job is checked on a few
hand-built rows; the risk model must beat the training failure rate on the
held-out examples, measured by log loss.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotflow.operators import models
from depotflow.operators.attempts import current_attempts
from depotflow.plans import jobs
from depotflow.schema import DELIVERY_ATTEMPTS, DELIVERY_STATIONS, PACKAGES, ROUTES
from depotflow.sources.tables import load_tables
from tests.conftest import data_root


def _direct_loglik(alpha, beta, pairs):
    total = 0.0
    for s, n in pairs:
        total += (math.lgamma(s + alpha) + math.lgamma(n - s + beta) - math.lgamma(n + alpha + beta)
                  + math.lgamma(alpha + beta) - math.lgamma(alpha) - math.lgamma(beta))
    return total


def test_log_rising_factorial_matches_sum_of_logs():
    for x, k in [(1e-6, 3), (0.5, 1), (3.3, 40), (12.0, 7), (424.3, 900), (2.5e8, 1500), (7.0, 0)]:
        exact = sum(math.log(x + j) for j in range(k))
        assert models.log_rising_factorial(x, k) == pytest.approx(exact, rel=1e-12, abs=1e-9)


def test_prior_fit_beats_a_dense_grid():
    # Made-up driver records: success rates spread well beyond binomial noise.
    pairs = [(45, 50), (30, 50), (48, 50), (20, 40), (95, 100), (60, 100), (9, 10), (3, 10), (70, 80)]
    s, n = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
    alpha, beta = models.fit_beta_binomial(s, n, np.ones(len(pairs)))
    best = _direct_loglik(alpha, beta, pairs)
    assert best == pytest.approx(models.beta_binomial_loglik(alpha, beta, s, n, np.ones(len(pairs))), abs=1e-8)
    grid_best = max(
        _direct_loglik(k * m, k * (1 - m), pairs)
        for k in np.exp(np.linspace(-2, 8, 120))
        for m in np.linspace(0.02, 0.98, 97)
    )
    assert best >= grid_best - 1e-9
    for da, db in [(1.02, 1.0), (0.98, 1.0), (1.0, 1.02), (1.0, 0.98)]:
        assert best >= _direct_loglik(alpha * da, beta * db, pairs)


def test_prior_fit_counts_histogram_weights():
    s, n = np.array([45, 30, 48, 20]), np.array([50, 50, 50, 40])
    repeated = models.fit_beta_binomial(np.repeat(s, 3), np.repeat(n, 3), np.ones(12))
    weighted = models.fit_beta_binomial(s, n, np.full(4, 3.0))
    assert weighted == pytest.approx(repeated, rel=1e-6)


def test_no_finite_prior_when_rates_agree():
    # Every made-up driver succeeds at exactly the same rate: less spread than
    # binomial noise, so the likelihood keeps rising with the prior strength.
    assert models.fit_beta_binomial(np.array([90, 45, 9, 180]), np.array([100, 50, 10, 200]), np.ones(4)) is None
    # A single record carries no information on spread either.
    assert models.fit_beta_binomial(np.array([7]), np.array([10]), np.ones(1)) is None


def _ts(day, hour=10):
    return dt.datetime(2026, 1, day, hour)


@pytest.fixture(scope="module")
def small_tables(spark):
    stations = spark.createDataFrame(
        [(1, "SPREAD-1", "Town", "urban", 100, dt.date(2020, 1, 1)),
         (2, "EVEN-2", "Town", "rural", 100, dt.date(2020, 1, 1))], DELIVERY_STATIONS)
    # Station 1: drivers 10..14 with very different success; station 2: two
    # drivers with identical rates, and one route with no driver.
    per_driver = {(1, 10): (45, 50), (1, 11): (20, 50), (1, 12): (49, 50), (1, 13): (5, 20), (1, 14): (30, 30),
                  (2, 20): (18, 20), (2, 21): (9, 10), (2, None): (4, 5)}
    routes, packages, attempts = [], [], []
    route_id, package_id, attempt_id = 100, 1000, 50000
    corrected = None
    for (station, driver), (s, n) in per_driver.items():
        route_id += 1
        routes.append((route_id, station, driver, dt.date(2026, 1, 5), 40, 300, 310))
        for i in range(n):
            package_id += 1
            attempt_id += 1
            packages.append((package_id, route_id, "12345", "standard", dt.date(2026, 1, 5)))
            status = "delivered" if i < s else "failed"
            reason = None if i < s else "customer_not_home"
            attempts.append((attempt_id, package_id, 1, _ts(5), status, reason, _ts(5, 11), None))
            if driver == 11 and status == "failed" and corrected is None:
                corrected = (attempt_id, package_id)
    # Odd rows: a correction that turns one of driver 11's failures into a
    # delivery, a repeated row, a second attempt (not counted) and an attempt
    # on the placeholder package id, which matches no package.
    attempts.append((corrected[0], corrected[1], 1, _ts(5), "delivered", None, _ts(6, 9), "fixed"))
    attempts.append(attempts[0])
    attempts.append((90001, corrected[1], 2, _ts(6), "delivered", None, _ts(6, 12), None))
    attempts.append((90002, 999999999999, 1, _ts(5), "failed", "address_issue", _ts(5, 12), None))
    expected = dict(per_driver)
    expected[(1, 11)] = (per_driver[(1, 11)][0] + 1, per_driver[(1, 11)][1])
    return (
        stations,
        spark.createDataFrame(routes, ROUTES),
        spark.createDataFrame(packages, PACKAGES),
        spark.createDataFrame(attempts, DELIVERY_ATTEMPTS),
        expected,
    )


def test_shrinkage_job_on_built_rows(small_tables):
    stations, routes, packages, attempts, expected = small_tables
    got = {(r.station_code, r.driver_id): r for r in models.driver_success_shrinkage(
        current_attempts(attempts), packages, routes, stations).collect()}
    assert len(got) == len(expected)

    spread = [v for (st, _), v in expected.items() if st == 1]
    alpha, beta = models.fit_beta_binomial(np.array([p[0] for p in spread]), np.array([p[1] for p in spread]),
                                           np.ones(len(spread)))
    for (station, driver), (s, n) in expected.items():
        row = got[("SPREAD-1" if station == 1 else "EVEN-2", driver)]
        assert (row.attempts, row.successes) == (n, s)
        if station == 1:
            assert row.prior_alpha == pytest.approx(alpha, rel=1e-9)
            assert row.prior_beta == pytest.approx(beta, rel=1e-9)
            assert row.shrunk_success_pct == pytest.approx(100 * (s + alpha) / (n + alpha + beta), rel=1e-9)
        else:
            assert row.prior_alpha is None and row.prior_beta is None
            assert row.shrunk_success_pct == pytest.approx(100 * 31 / 35)


def _log_loss(p, y):
    p = np.clip(p, 1e-15, 1 - 1e-15)
    return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_failure_model_beats_the_training_rate(spark, name):
    folder = os.path.join(data_root(), name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    scored = jobs.first_attempt_failure_model(spark, folder)
    assert scored.columns == ["attempt_id", "p_fail"]

    t = load_tables(spark, folder)
    examples = models.failure_examples(current_attempts(t.delivery_attempts), t.packages, t.routes, t.drivers,
                                       t.delivery_stations)
    cutoff = F.lit("2026-01-19").cast("date")
    train_rate = examples.where(F.col("route_date") < cutoff).agg(F.avg("label")).first()[0]
    held_out = examples.where(~F.coalesce(F.col("route_date") < cutoff, F.lit(False))).select("attempt_id", "label")
    joined = held_out.join(scored, "attempt_id", "left").toPandas()
    assert scored.count() == len(joined) == held_out.count()
    assert joined["p_fail"].notna().all()
    assert joined["p_fail"].between(0, 1).all()
    y = joined["label"].to_numpy(dtype=float)
    model_loss = _log_loss(joined["p_fail"].to_numpy(), y)
    baseline_loss = _log_loss(np.full(len(y), train_rate), y)
    assert model_loss < baseline_loss


def test_station_day_failure_risk_sums_the_scores(spark):
    folder = os.path.join(data_root(), "sf0.01")
    result = jobs.station_day_failure_risk(spark, folder).collect()
    t = load_tables(spark, folder)
    examples = models.failure_examples(current_attempts(t.delivery_attempts), t.packages, t.routes, t.drivers,
                                       t.delivery_stations)
    held_out = (examples.where(~F.coalesce(F.col("route_date") < F.lit("2026-01-19").cast("date"), F.lit(False)))
                .join(t.delivery_stations.select("station_id", "station_code"), "station_id")
                .groupBy("station_code", "route_date")
                .agg(F.count(F.lit(1)).alias("n"), (F.avg("label") * 100).alias("y"))
                .collect())
    want = {(r.station_code, r.route_date): (r.n, r.y) for r in held_out}
    got = {(r.station_code, r.route_date): r for r in result}
    assert set(got) == set(want)
    for key, (n, y) in want.items():
        row = got[key]
        assert row.first_attempts == n
        assert row.actual_failure_pct == pytest.approx(y, abs=1e-9)
        assert 0.0 <= row.predicted_failure_pct <= 100.0
    # Weighted by first attempts, the predicted rates average to the mean score.
    scores = jobs.first_attempt_failure_model(spark, folder).agg(F.avg("p_fail")).first()[0]
    total = sum(r.first_attempts for r in result)
    weighted = sum(r.predicted_failure_pct * r.first_attempts for r in result) / total
    assert weighted == pytest.approx(100 * scores, abs=1e-6)


@pytest.mark.parametrize("k", [1, 2])
def test_driver_shrunk_rank_matches_a_sort(small_tables, k):
    stations, routes, packages, attempts, _ = small_tables
    shrunk = models.driver_success_shrinkage(current_attempts(attempts), packages, routes, stations).collect()
    want = set()
    for code in {r.station_code for r in shrunk}:
        rows = [r for r in shrunk if r.station_code == code]

        def order(r, sign):
            return (sign * r.shrunk_success_pct, r.driver_id is None, r.driver_id or 0)

        best = sorted(rows, key=lambda r: order(r, -1))[:k]
        worst = sorted(rows, key=lambda r: order(r, 1))[:k]
        best_ids = {r.driver_id for r in best}
        want |= {(code, "best", i + 1, r.driver_id) for i, r in enumerate(best)}
        want |= {(code, "worst", i + 1, r.driver_id) for i, r in enumerate(worst) if r.driver_id not in best_ids}
    got = models.driver_shrunk_rank(current_attempts(attempts), packages, routes, stations, k=k).collect()
    assert len(got) == len(want)
    assert {(r.station_code, r.cohort, r.rank, r.driver_id) for r in got} == want
