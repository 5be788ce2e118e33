"""Statistical models: driver success shrunk toward a fitted station prior,
and a dispatch-time model of first-attempt failure risk.

Both keep the heavy work in Spark. The shrinkage fit reduces each station to
a histogram of (attempts, successes) pairs before any Python runs, so a
fitting task holds at most one row per distinct driver record of one station,
however many attempts stand behind it. The risk model assembles its examples
with joins and aggregates, cuts their lineage with a reliable checkpoint, and
trains Spark ML's logistic regression, which aggregates gradients across the
cluster.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.expressions import failed_flag, tenure_bucket
from depotflow.operators.failures import clean_zip
from depotflow.operators.grains import days_with_packages, first_attempt_metrics, route_attempt_counts
from depotflow.plans.workspace import ensure_checkpoint_dir

# ---------------------------------------------------------------------------
# Beta-binomial shrinkage of driver success
# ---------------------------------------------------------------------------

# Search range of the prior strength alpha + beta, as natural logs, and the
# grid step of the first pass; the best grid cell is then refined.
LOG_STRENGTH_RANGE = (-9.0, 35.0)
LOG_STRENGTH_STEP = 0.5
# Search range of the prior mean alpha / (alpha + beta), as log-odds.
LOGIT_MEAN_RANGE = (-14.0, 14.0)
# Arguments are shifted by this much before the asymptotic series is used.
_SHIFT = 10
_SHIFT_STEPS = np.arange(_SHIFT, dtype=float)


def _stirling_tail(z: np.ndarray) -> np.ndarray:
    """Correction terms of Stirling's series for log-gamma (accurate for z >= 10)."""
    return 1.0 / (12.0 * z) - 1.0 / (360.0 * z**3) + 1.0 / (1260.0 * z**5)


def log_rising_factorial(x: np.ndarray, k: np.ndarray) -> np.ndarray:
    """log Gamma(x + k) - log Gamma(x) for x > 0, k >= 0, vectorised.

    Subtracting two log-gamma values loses all precision once x is large
    (both are about x log x), which is exactly where a weak prior's
    likelihood has to be compared with a strong one's. Here the difference
    is formed directly: shift x up by ``_SHIFT`` with the recurrence, then
    take Stirling's series of the difference, whose leading part is written
    with ``log1p`` so it stays exact to rounding for any x.
    """
    x = np.asarray(x, dtype=float)
    k = np.asarray(k, dtype=float)
    shift = np.log1p(k[..., None] / (x[..., None] + _SHIFT_STEPS)).sum(axis=-1)
    y = x + _SHIFT
    series = (y - 0.5) * np.log1p(k / y) + k * np.log(y + k) - k + _stirling_tail(y + k) - _stirling_tail(y)
    return series - shift


def beta_binomial_loglik(alpha: float, beta: float, s: np.ndarray, n: np.ndarray, w: np.ndarray) -> float:
    """Log-likelihood of success counts ``s`` out of ``n`` (each pair seen ``w``
    times) under a beta(alpha, beta) prior, without the binomial coefficients,
    which do not depend on the prior."""
    per_pair = (log_rising_factorial(alpha, s) + log_rising_factorial(beta, n - s)
                - log_rising_factorial(alpha + beta, n))
    return float(np.sum(w * per_pair))


def _golden_max(f, lo: float, hi: float, iterations: int = 60) -> tuple[float, float]:
    """Maximise a unimodal ``f`` on [lo, hi] by golden-section search."""
    ratio = (math.sqrt(5.0) - 1.0) / 2.0
    a, b = lo, hi
    c, d = b - ratio * (b - a), a + ratio * (b - a)
    fc, fd = f(c), f(d)
    for _ in range(iterations):
        if fc >= fd:
            b, d, fd = d, c, fc
            c = b - ratio * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + ratio * (b - a)
            fd = f(d)
    return (c, fc) if fc >= fd else (d, fd)


def _grid_then_refine(f, lo: float, hi: float, step: float, iterations: int) -> tuple[float, float]:
    """Maximise ``f`` on [lo, hi]: evaluate a grid, then refine around its best cell."""
    grid = np.arange(lo, hi + step / 2, step)
    values = np.array([f(x) for x in grid])
    best = int(np.argmax(values))
    left, right = grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
    x, fx = _golden_max(f, left, right, iterations)
    return (float(grid[best]), float(values[best])) if values[best] > fx else (float(x), float(fx))


def _rising_slopes(x: float, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of ``log_rising_factorial(x, k)`` by x, from the same shifted series."""
    low, high = x + _SHIFT_STEPS, x + k[..., None] + _SHIFT_STEPS
    y, z = x + _SHIFT, x + k + _SHIFT
    first = (np.log1p(k / y) + k / (2 * y * z) + (1 / y**2 - 1 / z**2) / 12 - (1 / y**4 - 1 / z**4) / 120
             + (1 / y**6 - 1 / z**6) / 252 + (k[..., None] / (low * high)).sum(axis=-1))
    second = (1 / z - 1 / y + (1 / z**2 - 1 / y**2) / 2 + (1 / z**3 - 1 / y**3) / 6 - (1 / z**5 - 1 / y**5) / 30
              + (1 / z**7 - 1 / y**7) / 42 + (1 / high**2 - 1 / low**2).sum(axis=-1))
    return first, second


def _newton(alpha: float, beta: float, s: np.ndarray, n: np.ndarray, w: np.ndarray) -> tuple[float, float]:
    """Finish a maximum of the likelihood on its derivatives, by the logs of alpha and beta.

    Near a maximum the likelihood is flat, so its value alone fixes the prior to half the digits only.
    """
    point = np.log([alpha, beta])
    for _ in range(50):
        a, b = np.exp(point)
        (sa, saa), (sb, sbb), (sn, snn) = _rising_slopes(a, s), _rising_slopes(b, n - s), _rising_slopes(a + b, n)
        slope = np.array([a * np.sum(w * (sa - sn)), b * np.sum(w * (sb - sn))])
        across = -a * b * np.sum(w * snn)
        curve = np.array([[a * a * np.sum(w * (saa - snn)) + slope[0], across],
                          [across, b * b * np.sum(w * (sbb - snn)) + slope[1]]])
        if curve[0, 0] >= 0 or np.linalg.det(curve) <= 0:
            break  # not at a maximum: keep what the search found
        step = np.clip(np.linalg.solve(curve, slope), -1, 1)
        point = point - step
        if np.abs(step).max() < 1e-14:
            break
    return float(np.exp(point[0])), float(np.exp(point[1]))


def fit_beta_binomial(s: np.ndarray, n: np.ndarray, w: np.ndarray) -> tuple[float, float] | None:
    """Maximum-likelihood beta prior (alpha, beta) of success counts.

    Returns None when the counts show no more spread than a single shared rate explains: the likelihood then rises
    with the prior's strength for ever. Its slope towards an infinite strength tells that exactly. Otherwise the
    likelihood is searched over strength alpha + beta and mean, and Newton steps finish the maximum found. Rows are
    sorted first, so their order does not matter.
    """
    s, n, w = (np.asarray(v, dtype=float) for v in (s, n, w))
    order = np.lexsort((w, s, n))
    s, n, w = s[order], n[order], w[order]
    rate = float(np.sum(w * s) / np.sum(w * n)) if np.sum(w * n) else 0.0
    if not 0 < rate < 1:
        return None
    if np.sum(w * (s * (s - 1) / rate + (n - s) * (n - s - 1) / (1 - rate) - n * (n - 1))) <= 0:
        return None

    def best_mean(log_k: float) -> tuple[float, float]:
        k = math.exp(log_k)

        def at(logit_m: float) -> float:
            m = 1.0 / (1.0 + math.exp(-logit_m))
            return beta_binomial_loglik(k * m, k * (1.0 - m), s, n, w)

        return _grid_then_refine(at, *LOGIT_MEAN_RANGE, step=1.0, iterations=25)

    log_k, _ = _grid_then_refine(lambda x: best_mean(x)[1], *LOG_STRENGTH_RANGE, step=LOG_STRENGTH_STEP, iterations=25)
    k, m = math.exp(log_k), 1.0 / (1.0 + math.exp(-best_mean(log_k)[0]))
    return _newton(k * m, k * (1.0 - m), s, n, w)


PRIOR_SCHEMA = "station_id bigint, prior_alpha double, prior_beta double"


def _fit_station(histogram: pd.DataFrame) -> pd.DataFrame:
    """One station's (n, s, drivers) histogram -> its fitted prior."""
    fitted = fit_beta_binomial(histogram["s"].to_numpy(), histogram["n"].to_numpy(), histogram["drivers"].to_numpy())
    alpha, beta = fitted if fitted else (None, None)
    return pd.DataFrame({"station_id": [histogram["station_id"].iloc[0]], "prior_alpha": [alpha], "prior_beta": [beta]})


def driver_success_shrinkage(attempts: DataFrame, packages: DataFrame, routes: DataFrame,
                             stations: DataFrame) -> DataFrame:
    """First-attempt success per (station, route driver) shrunk toward the
    station's fitted beta-binomial prior: 100 (s + alpha) / (n + alpha + beta).

    Where no finite prior fits, alpha and beta are null and every driver of
    the station gets the pooled station rate.
    """
    per_route = route_attempt_counts(attempts.where(F.col("attempt_number") == 1), packages, routes,
                                     first_attempt_metrics(), route_columns=("station_id", "driver_id"))
    # A route without a station matches no station row, so it is dropped here,
    # before the fit, rather than at the final join.
    per_driver = per_route.where(F.col("station_id").isNotNull()).groupBy("station_id", "driver_id").agg(
        F.sum("n").cast("long").alias("n"), F.sum("s").cast("long").alias("s"))
    histogram = per_driver.groupBy("station_id", "n", "s").agg(F.count(F.lit(1)).alias("drivers"))
    # The fit runs in Python workers. Pickling this module's functions by
    # value ships the fit with the task, so executors need numpy and pandas
    # but not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    priors = histogram.groupBy("station_id").applyInPandas(_fit_station, PRIOR_SCHEMA)
    pooled = per_driver.groupBy("station_id").agg((F.sum("s") * 100.0 / F.sum("n")).alias("pooled_pct"))
    shrunk = 100.0 * (F.col("s") + F.col("prior_alpha")) / (F.col("n") + F.col("prior_alpha") + F.col("prior_beta"))
    return (
        per_driver.join(priors, "station_id").join(pooled, "station_id")
        .join(stations.select("station_id", "station_code"), "station_id")
        .select(
            "station_code",
            "driver_id",
            F.col("n").alias("attempts"),
            F.col("s").alias("successes"),
            "prior_alpha",
            "prior_beta",
            F.when(F.col("prior_alpha").isNull(), F.col("pooled_pct")).otherwise(shrunk).alias("shrunk_success_pct"),
        )
    )


def driver_shrunk_rank(attempts: DataFrame, packages: DataFrame, routes: DataFrame, stations: DataFrame,
                       k: int = 5) -> DataFrame:
    """Per station, the k best and k worst drivers by shrunk first-attempt
    success (ties cut by lower driver_id), with no minimum-attempts cut: the
    shrinkage already keeps a driver with few attempts near the station norm.

    A driver in both sets appears once, as best. Each side is a row-number
    filter per station, which Spark runs with a partial limit before the
    shuffle.
    """
    # Both sides read the rates: store them, so that the priors are fitted once.
    ensure_checkpoint_dir(attempts.sparkSession)
    shrunk = driver_success_shrinkage(attempts, packages, routes, stations).checkpoint()
    best = Window.partitionBy("station_code").orderBy(F.desc("shrunk_success_pct"), F.asc_nulls_last("driver_id"))
    worst = Window.partitionBy("station_code").orderBy(F.asc("shrunk_success_pct"), F.asc_nulls_last("driver_id"))
    columns = ["station_code", "cohort", "rank", "driver_id", "attempts", "successes", "shrunk_success_pct"]
    top = shrunk.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    bottom = shrunk.withColumn("rank", F.row_number().over(worst)).where(F.col("rank") <= k)
    bottom_only = bottom.join(top.select("station_code", "driver_id"), ["station_code", "driver_id"], "left_anti")
    return (
        top.withColumn("cohort", F.lit("best")).select(*columns)
        .unionByName(bottom_only.withColumn("cohort", F.lit("worst")).select(*columns))
    )


# ---------------------------------------------------------------------------
# First-attempt failure risk at dispatch
# ---------------------------------------------------------------------------

# Features of the risk model. Every one of them is known when the route is
# dispatched: package, route, station and driver attributes and the
# station-day package count, never attempt columns. Ids and categories are
# hashed into one sparse vector, so no per-id table is built or joined.
CATEGORICAL_FEATURES = ("zip", "driver_id", "station_id", "zone_type", "service_type", "weekday", "tenure")
NUMERIC_FEATURES = ("load", "over_capacity", "urban_weekday", "slack_days", "minutes_per_stop")
HASH_SLOTS = 1 << 14
# How strongly a coefficient is pulled to zero, in examples' worth of
# evidence: an id seen in few training examples stays near zero.
COEFFICIENT_PRECISION = 60.0


def failure_examples(attempts: DataFrame, packages: DataFrame, routes: DataFrame, drivers: DataFrame,
                     stations: DataFrame) -> DataFrame:
    """First attempts joined to package and route (unmatched drop), with the
    label (1 when status is 'failed') and raw dispatch-time attributes."""
    day_volume = days_with_packages(routes, packages).withColumnRenamed("packages", "station_day_packages")
    return (
        attempts.where(F.col("attempt_number") == 1)
        .select("attempt_id", "package_id", failed_flag().alias("label"))
        .join(packages.select("package_id", "route_id", "dest_zip", "service_type", "promised_date"), "package_id")
        .join(routes.select("route_id", "station_id", "driver_id", "route_date", "planned_stops",
                            "planned_duration_min"), "route_id")
        .join(stations.select("station_id", "zone_type", "daily_capacity"), "station_id", "left")
        .join(drivers.select("driver_id", "hire_date"), "driver_id", "left")
        .join(day_volume, ["station_id", "route_date"], "left")
        .withColumn("zip", F.coalesce(clean_zip(F.col("dest_zip")), F.lit("unknown")))
    )


def _features(examples: DataFrame) -> DataFrame:
    tenure = F.datediff("route_date", "hire_date")
    load = F.coalesce(F.try_divide("station_day_packages", "daily_capacity"), F.lit(0.0))
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for c in CATEGORICAL_FEATURES[:5]}
    return examples.select(
        "attempt_id", "label", "route_date", F.col("station_id").alias("route_station_id"),
        *[c.alias(name) for name, c in text.items()],
        F.coalesce(F.dayofweek("route_date").cast("string"), F.lit("unknown")).alias("weekday"),
        F.coalesce(tenure_bucket(tenure), F.lit("unknown")).alias("tenure"),
        F.least(load, F.lit(3.0)).alias("load"),
        (load > 1).cast("double").alias("over_capacity"),
        F.coalesce(((F.col("zone_type") == "urban") & (F.weekday("route_date") < 5)).cast("double"), F.lit(0.0))
        .alias("urban_weekday"),
        F.coalesce(F.datediff("promised_date", "route_date").cast("double"), F.lit(0.0)).alias("slack_days"),
        F.least(F.coalesce(F.try_divide("planned_duration_min", "planned_stops"), F.lit(0.0)), F.lit(10.0))
        .alias("minutes_per_stop"),
    )


def score_failure_risk(attempts: DataFrame, packages: DataFrame, routes: DataFrame, drivers: DataFrame,
                       stations: DataFrame, cutoff: str = "2026-01-19") -> DataFrame:
    """Train a logistic model of first-attempt failure on examples routed
    before ``cutoff`` and score every other example.

    Returns (attempt_id, station_id, route_date, label, p_fail) per scored
    example. Coefficients are penalised alike whatever a feature's spread, so
    rare ids, and ids unseen in training, leave the score to the other features.
    """
    ensure_checkpoint_dir(attempts.sparkSession)
    examples = _features(failure_examples(attempts, packages, routes, drivers, stations)).checkpoint()
    is_train = F.coalesce(F.col("route_date") < F.lit(cutoff).cast("date"), F.lit(False))
    training_rows = examples.where(is_train).count()
    if not training_rows:
        raise ValueError(f"no first attempts routed before {cutoff} to train on")
    model = Pipeline(stages=[
        FeatureHasher(inputCols=list(CATEGORICAL_FEATURES), outputCol="hashed", numFeatures=HASH_SLOTS),
        VectorAssembler(inputCols=["hashed", *NUMERIC_FEATURES], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=25, standardization=False,
                           regParam=COEFFICIENT_PRECISION / training_rows),
    ]).fit(examples.where(is_train))
    return model.transform(examples.where(~is_train)).select(
        "attempt_id", F.col("route_station_id").alias("station_id"), "route_date", "label",
        vector_to_array("probability")[1].alias("p_fail"))


def first_attempt_failure_model(attempts: DataFrame, packages: DataFrame, routes: DataFrame, drivers: DataFrame,
                                stations: DataFrame, cutoff: str = "2026-01-19") -> DataFrame:
    """(attempt_id, p_fail) for every first attempt routed on or after ``cutoff``,
    from a model trained on the first attempts routed before it."""
    return score_failure_risk(attempts, packages, routes, drivers, stations, cutoff).select("attempt_id", "p_fail")


def station_day_failure_risk(attempts: DataFrame, packages: DataFrame, routes: DataFrame, drivers: DataFrame,
                             stations: DataFrame, cutoff: str = "2026-01-19") -> DataFrame:
    """Per scored station and route date: first attempts, the model's mean
    predicted failure risk and the realised failure rate, both in percent.

    Shows where the dispatch-time model over- or under-states risk, at the
    grain dispatchers plan at. The scores are aggregated on the executors;
    one row per station-day leaves them.
    """
    return (
        score_failure_risk(attempts, packages, routes, drivers, stations, cutoff)
        .groupBy("station_id", "route_date")
        .agg(F.count(F.lit(1)).alias("first_attempts"), F.avg("p_fail").alias("_p"), F.avg("label").alias("_y"))
        .join(stations.select("station_id", "station_code"), "station_id")
        .select(
            "station_code",
            "route_date",
            "first_attempts",
            (F.col("_p") * 100.0).alias("predicted_failure_pct"),
            (F.col("_y") * 100.0).alias("actual_failure_pct"),
        )
    )
