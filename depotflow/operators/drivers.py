"""Driver analyses: success by tenure, best and worst drivers per station,
driver scorecards, daily load and the rookie gap.

The driver of an attempt is the driver of its package's route, so a retry on
a later day counts for the driver who carried the package first. Tenure is
measured on the route date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.expressions import overrun_pct, pct, round_half_away, tenure_bucket
from depotflow.operators._sql import CURRENT_ATTEMPTS_CTE, rnd
from depotflow.operators.grains import first_attempt_metrics, packages_per_route, route_attempt_counts
from depotflow.schema import TENURE_BOUNDS, TENURE_LABELS


def _first(attempts: DataFrame) -> DataFrame:
    return attempts.where(F.col("attempt_number") == 1)


def success_by_tenure_bucket(attempts: DataFrame, packages: DataFrame, routes: DataFrame, drivers: DataFrame,
                             bounds: tuple[int, int] = TENURE_BOUNDS) -> DataFrame:
    """First-attempt success per tenure bucket on the route date."""
    per_route = route_attempt_counts(_first(attempts), packages, routes, first_attempt_metrics(),
                                     route_columns=("driver_id", "route_date"))
    return (
        per_route.join(drivers.select("driver_id", "hire_date"), "driver_id")
        .groupBy(tenure_bucket(F.datediff("route_date", "hire_date"), bounds).alias("tenure_bucket"))
        .agg(F.sum("n").cast("long").alias("first_attempts"), F.sum("s").alias("s"))
        .select("tenure_bucket", "first_attempts", round_half_away(pct("s", "first_attempts"), 2).alias("success_pct"))
        .orderBy(F.asc_nulls_last("tenure_bucket"))
    )


SUCCESS_BY_TENURE_BUCKET_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
t AS (
    SELECT a.status, r.route_date - d.hire_date AS tenure
    FROM cur a JOIN packages p ON a.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
    JOIN drivers d ON d.driver_id = r.driver_id WHERE a.attempt_number = 1
)
SELECT CASE WHEN tenure IS NULL THEN NULL WHEN tenure < 90 THEN '{TENURE_LABELS[0]}'
            WHEN tenure < 365 THEN '{TENURE_LABELS[1]}' ELSE '{TENURE_LABELS[2]}' END AS tenure_bucket,
       count(*)::BIGINT AS first_attempts,
       {rnd("100.0 * count_if(status = 'delivered') / count(*)", 2)} AS success_pct
FROM t GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def driver_station_success(attempts: DataFrame, packages: DataFrame, routes: DataFrame, drivers: DataFrame,
                           stations: DataFrame, min_attempts: int) -> DataFrame:
    """Per (route station, driver) with at least ``min_attempts`` first attempts:
    attempts and rounded success_pct, with station_code and driver_name."""
    per_route = route_attempt_counts(_first(attempts), packages, routes, first_attempt_metrics(),
                                     route_columns=("station_id", "driver_id"))
    per_driver = per_route.groupBy("station_id", "driver_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return (
        per_driver.where(F.col("n") >= min_attempts)
        .join(drivers.select("driver_id", "driver_name"), "driver_id")
        .join(stations.select("station_id", "station_code"), "station_id")
        .select(
            "station_id",
            "station_code",
            "driver_id",
            "driver_name",
            F.col("n").cast("long").alias("attempts"),
            round_half_away(pct("s", "n"), 2).alias("success_pct"),
        )
    )


def _top_bottom(ranked: DataFrame, rank_fn, k: int, tie_break: bool) -> DataFrame:
    """Keep drivers within the k best or k worst of their station.

    Each side is its own rank filter, which Spark executes with a partial
    group limit before the shuffle, so a station sends at most about k rows
    per map task. A driver on both sides is labelled as top.
    """
    extra = [F.col("driver_id")] if tie_break else []
    best = Window.partitionBy("station_id").orderBy(F.desc("success_pct"), *extra)
    worst = Window.partitionBy("station_id").orderBy(F.asc("success_pct"), *extra)
    top = ranked.withColumn("_r", rank_fn().over(best)).where(F.col("_r") <= k).drop("_r")
    bottom = ranked.withColumn("_r", rank_fn().over(worst)).where(F.col("_r") <= k).drop("_r")
    bottom_only = bottom.join(top.select("station_id", "driver_id"), ["station_id", "driver_id"], "left_anti")
    columns = ["station_code", "cohort", "driver_id", "driver_name", "attempts", "success_pct"]
    return (
        top.withColumn("cohort", F.lit(f"top {k}")).select(*columns)
        .unionByName(bottom_only.withColumn("cohort", F.lit(f"bottom {k}")).select(*columns))
        .orderBy("station_code", F.desc("success_pct"), "driver_id")
    )


def driver_top_bottom_by_station(attempts: DataFrame, packages: DataFrame, routes: DataFrame, drivers: DataFrame,
                                 stations: DataFrame, min_attempts: int = 500, k: int = 5) -> DataFrame:
    """Per station, the k best and k worst drivers by rounded success; ties kept."""
    ranked = driver_station_success(attempts, packages, routes, drivers, stations, min_attempts)
    return _top_bottom(ranked, F.rank, k, tie_break=False)


def driver_top_bottom_row_number(attempts: DataFrame, packages: DataFrame, routes: DataFrame, drivers: DataFrame,
                                 stations: DataFrame, min_attempts: int = 500, k: int = 5) -> DataFrame:
    """Per station, exactly the k best and k worst drivers; ties cut by lower driver_id."""
    ranked = driver_station_success(attempts, packages, routes, drivers, stations, min_attempts)
    return _top_bottom(ranked, F.row_number, k, tie_break=True)


def driver_scorecard(routes: DataFrame, packages: DataFrame, attempts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver in routes: routes, days worked, packages, first-attempt success, overrun."""
    route_side = (
        routes.join(packages_per_route(packages), "route_id", "left")
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("routes"),
            F.count_distinct("route_date").alias("route_days"),
            F.coalesce(F.sum("packages"), F.lit(0)).cast("long").alias("packages"),
            F.avg(overrun_pct()).alias("overrun"),
        )
    )
    attempt_side = (
        route_attempt_counts(_first(attempts), packages, routes, first_attempt_metrics(), route_columns=("driver_id",))
        .groupBy("driver_id")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    return (
        route_side.join(attempt_side, "driver_id", "left")
        .join(drivers.select("driver_id", "driver_name", "home_station_id"), "driver_id", "left")
        .select(
            "driver_id",
            "driver_name",
            "home_station_id",
            "routes",
            "route_days",
            "packages",
            F.coalesce("n", F.lit(0)).cast("long").alias("first_attempts"),
            round_half_away(pct("s", "n"), 2).alias("success_pct"),
            round_half_away("overrun", 1).alias("avg_route_overrun_pct"),
        )
    )


DRIVER_SCORECARD_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
pr AS (SELECT route_id, count(*) AS n FROM packages GROUP BY 1),
rs AS (
    SELECT r.driver_id, count(*) AS routes, count(DISTINCT r.route_date) AS route_days,
           coalesce(sum(pr.n), 0) AS packages,
           avg((r.actual_duration_min * 1.0 / nullif(r.planned_duration_min, 0) - 1) * 100) AS overrun
    FROM routes r LEFT JOIN pr ON pr.route_id = r.route_id GROUP BY 1
),
fa AS (
    SELECT r.driver_id, count(*) AS n, count_if(a.status = 'delivered') AS s
    FROM cur a JOIN packages p ON a.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
    WHERE a.attempt_number = 1 GROUP BY 1
)
SELECT rs.driver_id, d.driver_name, d.home_station_id, rs.routes::BIGINT AS routes,
       rs.route_days::BIGINT AS route_days, rs.packages::BIGINT AS packages,
       coalesce(fa.n, 0)::BIGINT AS first_attempts, {rnd("100.0 * fa.s / nullif(fa.n, 0)", 2)} AS success_pct,
       {rnd("rs.overrun", 1)} AS avg_route_overrun_pct
FROM rs LEFT JOIN fa ON fa.driver_id = rs.driver_id LEFT JOIN drivers d ON d.driver_id = rs.driver_id
"""


def driver_daily_load(routes: DataFrame, packages: DataFrame) -> DataFrame:
    """Per driver and route date: routes, packages, planned stops and minutes."""
    return (
        routes.join(packages_per_route(packages), "route_id", "left")
        .groupBy("driver_id", "route_date")
        .agg(
            F.count(F.lit(1)).alias("routes"),
            F.coalesce(F.sum("packages"), F.lit(0)).cast("long").alias("packages"),
            F.sum("planned_stops").alias("planned_stops"),
            F.sum("planned_duration_min").alias("planned_minutes"),
            F.sum("actual_duration_min").alias("_actual"),
            F.max(F.col("actual_duration_min").isNull()).alias("_missing"),
        )
        .select(
            "driver_id", "route_date", "routes", "packages", "planned_stops", "planned_minutes",
            F.when(~F.col("_missing"), F.col("_actual")).alias("actual_minutes"),
            (F.col("routes") > 1).alias("multi_route"),
        )
    )


DRIVER_DAILY_LOAD_SQL = """
WITH pr AS (SELECT route_id, count(*) AS n FROM packages GROUP BY 1)
SELECT r.driver_id, r.route_date, count(*)::BIGINT AS routes, coalesce(sum(pr.n), 0)::BIGINT AS packages,
       sum(r.planned_stops)::BIGINT AS planned_stops, sum(r.planned_duration_min)::BIGINT AS planned_minutes,
       CASE WHEN count(r.actual_duration_min) = count(*) THEN sum(r.actual_duration_min) END::BIGINT AS actual_minutes,
       count(*) > 1 AS multi_route
FROM routes r LEFT JOIN pr ON pr.route_id = r.route_id GROUP BY 1, 2
"""


def rookie_gap_by_station(stations: DataFrame, routes: DataFrame, packages: DataFrame, attempts: DataFrame,
                          drivers: DataFrame, bounds: tuple[int, int] = TENURE_BOUNDS) -> DataFrame:
    """Per station: first-attempt success of rookies and experienced drivers and the gap."""
    lo, hi = bounds
    per_route = route_attempt_counts(_first(attempts), packages, routes, first_attempt_metrics(),
                                     route_columns=("station_id", "driver_id", "route_date"))
    tenure = F.datediff("route_date", "hire_date")
    rookie = tenure < lo
    veteran = tenure >= hi
    per_station = (
        per_route.join(drivers.select("driver_id", "hire_date"), "driver_id")
        .join(stations.select("station_id", "station_code"), "station_id")
        .where(rookie | veteran)
        .groupBy("station_code")
        .agg(
            F.sum(F.when(rookie, F.col("n")).otherwise(0)).alias("rn"),
            F.sum(F.when(rookie, F.col("s")).otherwise(0)).alias("rs"),
            F.sum(F.when(veteran, F.col("n")).otherwise(0)).alias("en"),
            F.sum(F.when(veteran, F.col("s")).otherwise(0)).alias("es"),
        )
    )
    rookie_rate = pct("rs", "rn")
    veteran_rate = pct("es", "en")
    return per_station.select(
        "station_code",
        F.col("rn").cast("long").alias("rookie_attempts"),
        round_half_away(rookie_rate, 2).alias("rookie_success_pct"),
        F.col("en").cast("long").alias("experienced_attempts"),
        round_half_away(veteran_rate, 2).alias("experienced_success_pct"),
        round_half_away(veteran_rate - rookie_rate, 2).alias("gap_points"),
    )


ROOKIE_GAP_BY_STATION_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
t AS (
    SELECT s.station_code, a.status, r.route_date - d.hire_date AS tenure
    FROM cur a JOIN packages p ON a.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
    JOIN drivers d ON d.driver_id = r.driver_id JOIN delivery_stations s ON s.station_id = r.station_id
    WHERE a.attempt_number = 1 AND (r.route_date - d.hire_date < 90 OR r.route_date - d.hire_date >= 365)
),
g AS (
    SELECT station_code, count_if(tenure < 90) AS rn, count_if(tenure < 90 AND status = 'delivered') AS rs,
           count_if(tenure >= 365) AS en, count_if(tenure >= 365 AND status = 'delivered') AS es
    FROM t GROUP BY 1
)
SELECT station_code, rn::BIGINT AS rookie_attempts, {rnd("100.0 * rs / nullif(rn, 0)", 2)} AS rookie_success_pct,
       en::BIGINT AS experienced_attempts, {rnd("100.0 * es / nullif(en, 0)", 2)} AS experienced_success_pct,
       {rnd("100.0 * es / nullif(en, 0) - 100.0 * rs / nullif(rn, 0)", 2)} AS gap_points
FROM g
"""
