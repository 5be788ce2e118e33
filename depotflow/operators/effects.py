"""How much each condition of a route raises the odds that a first attempt fails."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.expressions import failed_flag, weekday_label
from depotflow.operators.grains import days_with_packages
from depotflow.schema import TENURE_BOUNDS

FACTORS = ("zone_type", "service_type", "weekday", "over_capacity", "tenure")


def failure_cells(attempts: DataFrame, packages: DataFrame, routes: DataFrame, drivers: DataFrame,
                  stations: DataFrame) -> DataFrame:
    """First attempts and failures (``n``, ``f``) per combination of factor levels.

    Attempts are counted per package and per route before the joins, so the feed is shuffled once and a package id
    that many attempts share is one row.
    """
    per_package = attempts.where("attempt_number = 1").groupBy("package_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(failed_flag()).alias("f"))
    per_route = (
        per_package.join(packages.select("package_id", "route_id", "service_type"), "package_id")
        .groupBy("route_id", "service_type").agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
    )
    tenure = F.datediff("route_date", "hire_date")
    rookie, developing = TENURE_BOUNDS
    return (
        per_route.join(routes.select("route_id", "station_id", "driver_id", "route_date"), "route_id")
        .join(stations.select("station_id", "zone_type", "daily_capacity"), "station_id")
        .join(days_with_packages(routes, packages), ["station_id", "route_date"])
        .join(drivers.select("driver_id", "hire_date"), "driver_id", "left")
        .groupBy(
            "zone_type", "service_type", weekday_label("route_date").alias("weekday"),
            (F.col("packages") > F.col("daily_capacity")).cast("string").alias("over_capacity"),
            F.when(tenure < rookie, "rookie").when(tenure < developing, "developing")
            .when(tenure.isNotNull(), "experienced").otherwise("unknown").alias("tenure"))
        .agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
    )


def fit_ridge_logistic(x: np.ndarray, n: np.ndarray, f: np.ndarray) -> np.ndarray:
    """Coefficients, intercept first, that maximise the log likelihood of ``f`` failures in ``n`` trials per row of
    ``x`` minus half the sum of squared coefficients without the intercept. Newton steps, halved where they overshoot.
    """
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.r_[0.0, np.ones(x.shape[1] - 1)]

    def objective(b: np.ndarray) -> float:
        return float(f @ (x @ b) - n @ np.logaddexp(0, x @ b) - penalty @ b**2 / 2)

    b = np.zeros(x.shape[1])
    b[0] = np.log(f.sum() / (n.sum() - f.sum()))
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ b)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (f - n * p) - penalty * b)
        if np.abs(step).max() < 1e-12:
            break
        while objective(b + step) < objective(b) and np.abs(step).max() > 1e-9:
            step /= 2
        b = b + step
    return b


def first_attempt_failure_effects(attempts: DataFrame, packages: DataFrame, routes: DataFrame, drivers: DataFrame,
                                  stations: DataFrame) -> DataFrame:
    """Per factor and level: examples, failures and the odds ratio against the factor's most frequent level.

    The ratios come from one logistic model of all factors, so each is free of the others' influence. Spark reduces
    the attempts to one row per combination of levels, whose number does not grow with the attempts; the model is
    fitted on those. Ratios are null when every example failed or none did.
    """
    spark = attempts.sparkSession
    cells = failure_cells(attempts, packages, routes, drivers, stations).toPandas()
    schema = "factor string, level string, examples bigint, failures bigint, is_baseline boolean, odds_ratio double"
    n, f = cells["n"].to_numpy(dtype=float), cells["f"].to_numpy(dtype=float)
    rows, columns = [], []
    for factor in FACTORS:
        levels = cells.groupby(factor)[["n", "f"]].sum().reset_index().sort_values(["n", factor], ascending=[False, True])
        for i, (level, examples, failures) in enumerate(levels.itertuples(index=False)):
            rows.append([factor, level, int(examples), int(failures), i == 0, 1.0 if i == 0 else None])
            if i:
                columns.append((len(rows) - 1, (cells[factor] == level).to_numpy(dtype=float)))
    if not 0 < f.sum() < n.sum():
        return spark.createDataFrame([(*row[:5], None) for row in rows], schema)
    coefficients = fit_ridge_logistic(np.column_stack([c for _, c in columns]) if columns else np.empty((len(n), 0)), n, f)
    for (row, _), b in zip(columns, coefficients[1:]):
        rows[row][5] = float(np.exp(b))
    return spark.createDataFrame([tuple(row) for row in rows], schema)
