"""Station performance: scorecards, utilization, daily dashboard, success
intervals, over-capacity impact and on-time rate by service.

Route-level measures (stops, overrun) and attempt-level measures (success)
are aggregated separately and joined at the station grain, so that a route
column is never weighted by how many packages the route carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.expressions import (
    delivered_flag,
    overrun_pct,
    pct,
    round_half_away,
    year_week,
)
from depotflow.operators._sql import CURRENT_ATTEMPTS_CTE, rnd, year_week as sql_year_week
from depotflow.operators.grains import (
    days_with_packages,
    first_attempt_metrics,
    route_attempt_counts,
)
from depotflow.operators.kpis import delivered_dates

WILSON_Z_95 = 1.959964


def first_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.where(F.col("attempt_number") == 1)


def station_scorecard(stations: DataFrame, routes: DataFrame, packages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per station: first-attempt volume and success, mean planned stops and
    mean route overrun; worst success first."""
    package_side = (
        route_attempt_counts(first_attempts(attempts), packages, routes, first_attempt_metrics(), route_columns=("station_id",))
        .groupBy("station_id")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    route_side = routes.groupBy("station_id").agg(
        F.avg("planned_stops").alias("stops"),
        F.avg(overrun_pct()).alias("overrun"),
    )
    return (
        package_side.join(route_side, "station_id")
        .join(stations.select("station_id", "station_code", "city", "zone_type"), "station_id")
        .select(
            "station_code",
            "city",
            "zone_type",
            F.col("n").cast("long").alias("packages"),
            round_half_away(pct("s", "n"), 2).alias("first_attempt_success_pct"),
            round_half_away("stops", 0).alias("avg_stops_per_route"),
            round_half_away("overrun", 1).alias("avg_route_overrun_pct"),
        )
        .orderBy(F.asc_nulls_first("first_attempt_success_pct"), "station_code")
    )


STATION_SCORECARD_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
pk AS (
    SELECT r.station_id, count(*) AS n, sum(CASE WHEN a.status = 'delivered' THEN 1 ELSE 0 END) AS s
    FROM cur a JOIN packages p ON a.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
    WHERE a.attempt_number = 1 GROUP BY r.station_id
),
rt AS (
    SELECT station_id, avg(planned_stops) AS stops,
           avg((actual_duration_min * 1.0 / nullif(planned_duration_min, 0) - 1) * 100) AS overrun
    FROM routes GROUP BY station_id
)
SELECT s.station_code, s.city, s.zone_type, pk.n::BIGINT AS packages,
       {rnd("100.0 * pk.s / pk.n", 2)} AS first_attempt_success_pct,
       {rnd("rt.stops", 0)} AS avg_stops_per_route, {rnd("rt.overrun", 1)} AS avg_route_overrun_pct
FROM pk JOIN rt ON pk.station_id = rt.station_id JOIN delivery_stations s ON s.station_id = pk.station_id
ORDER BY first_attempt_success_pct NULLS FIRST, station_code
"""


def station_capacity_utilization(stations: DataFrame, routes: DataFrame, packages: DataFrame) -> DataFrame:
    """Mean and peak packages per day with packages, against daily capacity."""
    daily = days_with_packages(routes, packages)
    return (
        daily.join(stations.select("station_id", "station_code", "daily_capacity"), "station_id")
        .groupBy("station_code", "daily_capacity")
        .agg(F.avg("packages").alias("avg_pk"), F.max("packages").alias("max_pk"))
        .select(
            "station_code",
            "daily_capacity",
            round_half_away("avg_pk", 0).alias("avg_daily_pkgs"),
            round_half_away(pct("avg_pk", "daily_capacity"), 1).alias("avg_utilization_pct"),
            round_half_away(pct("max_pk", "daily_capacity"), 1).alias("peak_utilization_pct"),
        )
        .orderBy(F.desc_nulls_last("avg_utilization_pct"), "station_code")
    )


STATION_CAPACITY_UTILIZATION_SQL = f"""
WITH d AS (
    SELECT r.station_id, r.route_date, count(*) AS n
    FROM packages p JOIN routes r ON p.route_id = r.route_id GROUP BY 1, 2
)
SELECT s.station_code, s.daily_capacity, {rnd("avg(d.n)", 0)} AS avg_daily_pkgs,
       {rnd("100.0 * avg(d.n) / nullif(s.daily_capacity, 0)", 1)} AS avg_utilization_pct,
       {rnd("100.0 * max(d.n) / nullif(s.daily_capacity, 0)", 1)} AS peak_utilization_pct
FROM d JOIN delivery_stations s ON s.station_id = d.station_id
GROUP BY s.station_code, s.daily_capacity
ORDER BY avg_utilization_pct DESC NULLS LAST, station_code
"""


def station_day_metrics() -> dict:
    """Per-attempt counters of the daily dashboard: first, delivered first, second."""
    return {
        "n1": F.when(F.col("attempt_number") == 1, 1).otherwise(0),
        "s1": F.when(F.col("attempt_number") == 1, delivered_flag()).otherwise(0),
        "n2": F.when(F.col("attempt_number") == 2, 1).otherwise(0),
    }


def station_day_attempt_columns() -> list:
    """The dashboard's attempt columns from the counters n1, s1 and n2."""
    return [
        F.coalesce("n1", F.lit(0)).cast("long").alias("first_attempts"),
        round_half_away(pct("s1", "n1"), 2).alias("first_attempt_success_pct"),
        F.coalesce("n2", F.lit(0)).cast("long").alias("second_attempts"),
    ]


def station_day_kpis(daily: DataFrame, attempt_counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Assemble the daily dashboard from its grains.

    ``daily`` holds (station_id, route_date, packages) for days with packages;
    ``attempt_counts`` holds (station_id, route_date, n1, s1, n2): first
    attempts, delivered first attempts and second attempts of those
    packages, counted on the package's route date.
    """
    return (
        daily.join(attempt_counts, ["station_id", "route_date"], "left")
        .join(stations.select("station_id", "station_code", "daily_capacity"), "station_id")
        .select(
            "station_id",
            "route_date",
            "station_code",
            F.col("packages").cast("long").alias("packages"),
            round_half_away(pct("packages", "daily_capacity"), 1).alias("utilization_pct"),
            *station_day_attempt_columns(),
        )
    )


def station_daily_kpis(stations: DataFrame, routes: DataFrame, packages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per station and route date with packages: volume, utilization, first-attempt
    success and second attempts. Attempts count on their package's route date."""
    metrics = station_day_metrics()
    attempt_side = (
        route_attempt_counts(attempts, packages, routes, metrics, route_columns=("station_id", "route_date"))
        .groupBy("station_id", "route_date")
        .agg(*[F.sum(c).alias(c) for c in metrics])
    )
    return station_day_kpis(days_with_packages(routes, packages), attempt_side, stations)


STATION_DAILY_KPIS_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
pk AS (SELECT p.package_id, r.station_id, r.route_date FROM packages p JOIN routes r ON p.route_id = r.route_id),
d AS (SELECT station_id, route_date, count(*) AS packages FROM pk GROUP BY 1, 2),
a AS (
    SELECT pk.station_id, pk.route_date,
           sum(CASE WHEN c.attempt_number = 1 THEN 1 ELSE 0 END) AS n1,
           sum(CASE WHEN c.attempt_number = 1 AND c.status = 'delivered' THEN 1 ELSE 0 END) AS s1,
           sum(CASE WHEN c.attempt_number = 2 THEN 1 ELSE 0 END) AS n2
    FROM cur c JOIN pk ON c.package_id = pk.package_id GROUP BY 1, 2
)
SELECT d.station_id, d.route_date, s.station_code, d.packages::BIGINT AS packages,
       {rnd("100.0 * d.packages / nullif(s.daily_capacity, 0)", 1)} AS utilization_pct,
       coalesce(a.n1, 0)::BIGINT AS first_attempts,
       {rnd("100.0 * a.s1 / nullif(a.n1, 0)", 2)} AS first_attempt_success_pct,
       coalesce(a.n2, 0)::BIGINT AS second_attempts
FROM d JOIN delivery_stations s ON s.station_id = d.station_id
LEFT JOIN a ON a.station_id = d.station_id AND a.route_date = d.route_date
"""


def station_week_scorecard(stations: DataFrame, routes: DataFrame, packages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per station and year-week of route date: packages, first-attempt success
    and mean route overrun, each grain aggregated separately."""
    wk = year_week("route_date").alias("year_week")
    route_side = routes.groupBy("station_id", wk).agg(F.avg(overrun_pct()).alias("overrun"))
    pk_side = (
        days_with_packages(routes, packages)
        .groupBy("station_id", year_week("route_date").alias("year_week"))
        .agg(F.sum("packages").alias("packages"))
    )
    att_side = (
        route_attempt_counts(first_attempts(attempts), packages, routes, first_attempt_metrics(), route_columns=("station_id", "route_date"))
        .groupBy("station_id", year_week("route_date").alias("year_week"))
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    return (
        route_side.join(pk_side, ["station_id", "year_week"], "left")
        .join(att_side, ["station_id", "year_week"], "left")
        .join(stations.select("station_id", "station_code"), "station_id")
        .select(
            "station_code",
            "year_week",
            F.coalesce("packages", F.lit(0)).cast("long").alias("packages"),
            round_half_away(pct("s", "n"), 2).alias("first_attempt_success_pct"),
            round_half_away("overrun", 1).alias("avg_route_overrun_pct"),
        )
    )


STATION_WEEK_SCORECARD_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
rt AS (
    SELECT station_id, {sql_year_week('route_date')} AS year_week,
           avg((actual_duration_min * 1.0 / nullif(planned_duration_min, 0) - 1) * 100) AS overrun
    FROM routes GROUP BY 1, 2
),
pk AS (
    SELECT r.station_id, {sql_year_week('r.route_date')} AS year_week, count(*) AS packages
    FROM packages p JOIN routes r ON p.route_id = r.route_id GROUP BY 1, 2
),
fa AS (
    SELECT r.station_id, {sql_year_week('r.route_date')} AS year_week, count(*) AS n,
           sum(CASE WHEN a.status = 'delivered' THEN 1 ELSE 0 END) AS s
    FROM cur a JOIN packages p ON a.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
    WHERE a.attempt_number = 1 GROUP BY 1, 2
)
SELECT s.station_code, rt.year_week, coalesce(pk.packages, 0)::BIGINT AS packages,
       {rnd("100.0 * fa.s / nullif(fa.n, 0)", 2)} AS first_attempt_success_pct,
       {rnd("rt.overrun", 1)} AS avg_route_overrun_pct
FROM rt LEFT JOIN pk ON pk.station_id = rt.station_id AND pk.year_week = rt.year_week
LEFT JOIN fa ON fa.station_id = rt.station_id AND fa.year_week = rt.year_week
JOIN delivery_stations s ON s.station_id = rt.station_id
"""


def station_success_interval(stations: DataFrame, routes: DataFrame, packages: DataFrame, attempts: DataFrame,
                             z: float = WILSON_Z_95) -> DataFrame:
    """First-attempt success per station with a Wilson score interval (unrounded)."""
    counts = (
        route_attempt_counts(first_attempts(attempts), packages, routes, first_attempt_metrics(), route_columns=("station_id",))
        .join(stations.select("station_id", "station_code"), "station_id")
        .groupBy("station_code")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    n = F.col("n").cast("double")
    p = F.col("s") / n
    z2 = z * z
    centre = p + F.lit(z2) / (2 * n)
    spread = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n))
    denom = 1 + F.lit(z2) / n
    return counts.select(
        "station_code",
        F.col("n").cast("long").alias("first_attempts"),
        (p * 100).alias("success_pct"),
        ((centre - spread) / denom * 100).alias("lower_pct"),
        ((centre + spread) / denom * 100).alias("upper_pct"),
    )


STATION_SUCCESS_INTERVAL_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
c AS (
    SELECT s.station_code, count(*)::DOUBLE AS n, sum(CASE WHEN a.status = 'delivered' THEN 1 ELSE 0 END) AS s
    FROM cur a JOIN packages p ON a.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
    JOIN delivery_stations s ON s.station_id = r.station_id
    WHERE a.attempt_number = 1 GROUP BY 1
),
q AS (SELECT station_code, n, s / n AS p, {WILSON_Z_95} AS z FROM c)
SELECT station_code, n::BIGINT AS first_attempts, p * 100 AS success_pct,
       (p + z*z/(2*n) - z * sqrt(p*(1-p)/n + z*z/(4*n*n))) / (1 + z*z/n) * 100 AS lower_pct,
       (p + z*z/(2*n) + z * sqrt(p*(1-p)/n + z*z/(4*n*n))) / (1 + z*z/n) * 100 AS upper_pct
FROM q
"""


def overcapacity_impact(stations: DataFrame, routes: DataFrame, packages: DataFrame, attempts: DataFrame) -> DataFrame:
    """First-attempt success on a station's over-capacity days versus its other days."""
    daily = days_with_packages(routes, packages)
    att = (
        route_attempt_counts(first_attempts(attempts), packages, routes, first_attempt_metrics(), route_columns=("station_id", "route_date"))
        .groupBy("station_id", "route_date")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    return (
        daily.join(att, ["station_id", "route_date"], "left")
        .join(stations.select("station_id", "station_code", "daily_capacity"), "station_id")
        .groupBy("station_code", (F.col("packages") > F.col("daily_capacity")).alias("over_capacity"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("first_attempts"),
            F.sum("s").alias("s"),
        )
        .select(
            "station_code",
            "over_capacity",
            "days",
            "first_attempts",
            round_half_away(pct("s", "first_attempts"), 2).alias("success_pct"),
        )
    )


OVERCAPACITY_IMPACT_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
d AS (
    SELECT r.station_id, r.route_date, count(*) AS packages
    FROM packages p JOIN routes r ON p.route_id = r.route_id GROUP BY 1, 2
),
a AS (
    SELECT r.station_id, r.route_date, count(*) AS n, sum(CASE WHEN c.status = 'delivered' THEN 1 ELSE 0 END) AS s
    FROM cur c JOIN packages p ON c.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
    WHERE c.attempt_number = 1 GROUP BY 1, 2
)
SELECT s.station_code, d.packages > s.daily_capacity AS over_capacity, count(*)::BIGINT AS days,
       coalesce(sum(a.n), 0)::BIGINT AS first_attempts,
       {rnd("100.0 * sum(a.s) / nullif(sum(a.n), 0)", 2)} AS success_pct
FROM d JOIN delivery_stations s ON s.station_id = d.station_id
LEFT JOIN a ON a.station_id = d.station_id AND a.route_date = d.route_date
GROUP BY 1, 2
"""


def on_time_by_station_service(stations: DataFrame, routes: DataFrame, packages: DataFrame, attempts: DataFrame) -> DataFrame:
    """On-time delivery rate per station and service type over delivered packages."""
    on_time = F.coalesce(F.col("delivered_date") <= F.col("promised_date"), F.lit(False))
    per_route = (
        delivered_dates(attempts)
        .join(packages.select("package_id", "route_id", "service_type", "promised_date"), "package_id")
        .groupBy("route_id", "service_type")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(on_time, 1).otherwise(0)).alias("on_time"))
    )
    return (
        per_route.join(routes.select("route_id", "station_id"), "route_id")
        .join(stations.select("station_id", "station_code"), "station_id")
        .groupBy("station_code", "service_type")
        .agg(F.sum("n").cast("long").alias("delivered_packages"), F.sum("on_time").alias("on_time"))
        .select("station_code", "service_type", "delivered_packages",
                round_half_away(pct("on_time", "delivered_packages"), 2).alias("on_time_pct"))
    )


ON_TIME_BY_STATION_SERVICE_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
d AS (SELECT package_id, min(CAST(attempt_time AS DATE)) AS dd FROM cur WHERE status = 'delivered' GROUP BY 1)
SELECT s.station_code, p.service_type, count(*)::BIGINT AS delivered_packages,
       {rnd("100.0 * sum(CASE WHEN d.dd <= p.promised_date THEN 1 ELSE 0 END) / count(*)", 2)} AS on_time_pct
FROM d JOIN packages p ON p.package_id = d.package_id JOIN routes r ON r.route_id = p.route_id
JOIN delivery_stations s ON s.station_id = r.station_id
GROUP BY 1, 2
"""


def station_workload_by_day(stations: DataFrame, routes: DataFrame, packages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per station and calendar day: attempts really made, retries among them, load against capacity, and packages
    left waiting overnight for another try.

    Attempts count on the day they were made, not on the route date. Days between a station's first and last attempt
    appear even without attempts. A package waits from its first try until it is delivered or last tried, whichever
    comes first, so it changes the number waiting on two days only, and a running total over a station's days gives
    the rest.
    """
    package_station = (
        packages.select("package_id", "route_id").join(routes.select("route_id", "station_id"), "route_id")
        .join(stations.select("station_id"), "station_id").select("package_id", "station_id")
    )
    tries = (
        attempts.where(F.col("attempt_time").isNotNull())
        .groupBy("package_id", F.to_date("attempt_time").alias("work_date"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.sum(F.when(F.col("attempt_number") > 1, 1).otherwise(0)).alias("retries"),
             F.max(delivered_flag()).alias("delivered"))
        .join(package_station, "package_id")
    )
    package = Window.partitionBy("package_id")
    waits_from = F.min("work_date").over(package)
    waits_until = F.coalesce(F.min(F.when(F.col("delivered") == 1, F.col("work_date"))).over(package),
                             F.max("work_date").over(package))
    change = (F.col("work_date") == waits_from).cast("int") - (F.col("work_date") == waits_until).cast("int")
    worked = tries.withColumn("change", change).groupBy("station_id", "work_date").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("attempts", "retries", "change")])
    days = worked.groupBy("station_id").agg(
        F.explode(F.sequence(F.min("work_date"), F.max("work_date"))).alias("work_date"))
    so_far = Window.partitionBy("station_id").orderBy("work_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(worked, ["station_id", "work_date"], "left").fillna(0, ["attempts", "retries", "change"])
        .withColumn("waiting", F.sum("change").over(so_far))
        .join(stations.select("station_id", "station_code", "daily_capacity"), "station_id")
        .select("station_id", "work_date", "station_code", "attempts", "retries",
                round_half_away(pct("attempts", "daily_capacity"), 1).alias("load_pct"), "waiting")
    )


STATION_WORKLOAD_BY_DAY_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
tries AS (
    SELECT s.station_id, c.package_id, c.attempt_number, c.status, CAST(c.attempt_time AS DATE) AS d
    FROM cur c JOIN packages p ON p.package_id = c.package_id JOIN routes r ON r.route_id = p.route_id
    JOIN delivery_stations s ON s.station_id = r.station_id WHERE c.attempt_time IS NOT NULL
),
days AS (
    SELECT station_id, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS work_date
    FROM tries GROUP BY 1
),
made AS (SELECT station_id, d, count(*) AS n, count_if(attempt_number > 1) AS retries FROM tries GROUP BY 1, 2),
package AS (SELECT station_id, package_id, min(d) AS first_try, max(d) AS last_try,
                   min(d) FILTER (status = 'delivered') AS delivered FROM tries GROUP BY 1, 2),
waits AS (
    SELECT y.station_id, y.work_date, count(*) AS n FROM days y JOIN package k ON k.station_id = y.station_id
        AND k.first_try <= y.work_date AND k.last_try > y.work_date
        AND (k.delivered IS NULL OR k.delivered > y.work_date) GROUP BY 1, 2
)
SELECT y.station_id, y.work_date, s.station_code, coalesce(m.n, 0)::BIGINT AS attempts,
       coalesce(m.retries, 0)::BIGINT AS retries,
       {rnd("100.0 * coalesce(m.n, 0) / nullif(s.daily_capacity, 0)", 1)} AS load_pct, coalesce(w.n, 0)::BIGINT AS waiting
FROM days y JOIN delivery_stations s ON s.station_id = y.station_id
LEFT JOIN made m ON m.station_id = y.station_id AND m.d = y.work_date
LEFT JOIN waits w ON w.station_id = y.station_id AND w.work_date = y.work_date
"""
