"""Shared grains: daily and weekly station volume, per-route attempt counts,
package outcomes and the enriched attempt table.

Most analyses need attempt counts at some route-level grain (station, driver,
day, week). Instead of joining every attempt to its package and route and
aggregating afterwards, ``route_attempt_counts`` aggregates attempts per
package, joins packages, aggregates per route and only then joins routes.
Sums distribute over joins, so the result equals join-then-aggregate, but the
largest table is shuffled once, on package_id, and the hot placeholder
package id collapses to one row per map task in the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.expressions import delivered_flag, year_week
from depotflow.operators._sql import CURRENT_ATTEMPTS_CTE, year_week as sql_year_week
from depotflow.schema import DELIVERED


def route_attempt_counts(
    attempts: DataFrame,
    packages: DataFrame,
    routes: DataFrame,
    metrics: dict[str, Column],
    keys: tuple[str, ...] = (),
    route_columns: tuple[str, ...] = ("station_id", "driver_id", "route_date"),
) -> DataFrame:
    """Sum per-attempt metrics to one row per (route, *keys) with route attributes.

    ``metrics`` maps an output name to a per-attempt integer expression (use
    ``F.lit(1)`` for a count). ``keys`` are attempt columns kept as grouping
    keys, for example ``failure_reason``. Attempts whose package or route is
    missing drop, as in an inner join.
    """
    names = list(metrics)
    per_package = attempts.groupBy("package_id", *keys).agg(
        *[F.sum(expr).alias(name) for name, expr in metrics.items()]
    )
    per_route = (
        per_package.join(packages.select("package_id", "route_id"), "package_id")
        .groupBy("route_id", *keys)
        .agg(*[F.sum(n).alias(n) for n in names])
    )
    return per_route.join(routes.select("route_id", *route_columns), "route_id")


def first_attempt_metrics() -> dict[str, Column]:
    """Count and delivered count of attempts (apply to first attempts)."""
    return {"n": F.lit(1), "s": delivered_flag()}


def packages_per_route(packages: DataFrame) -> DataFrame:
    """route_id -> number of package rows naming it."""
    return packages.groupBy("route_id").agg(F.count(F.lit(1)).alias("packages"))


def daily_station_volume(routes: DataFrame, packages: DataFrame) -> DataFrame:
    """Routes and packages per (station_id, route_date) that has a route.

    Packages are counted per route first, so only one row per route meets the
    routes table; days whose routes are all empty keep 0 packages.
    """
    per_route = packages_per_route(packages)
    return (
        routes.select("route_id", "station_id", "route_date")
        .join(per_route, "route_id", "left")
        .groupBy("station_id", "route_date")
        .agg(
            F.count(F.lit(1)).alias("routes"),
            F.coalesce(F.sum("packages"), F.lit(0)).cast("long").alias("packages"),
        )
    )


DAILY_STATION_VOLUME_SQL = """
SELECT r.station_id, r.route_date, count(DISTINCT r.route_id)::BIGINT AS routes,
       count(p.package_id)::BIGINT AS packages
FROM routes r LEFT JOIN packages p ON p.route_id = r.route_id
GROUP BY r.station_id, r.route_date
"""


def days_with_packages(routes: DataFrame, packages: DataFrame) -> DataFrame:
    """(station_id, route_date, packages) for days that carry packages."""
    per_route = packages_per_route(packages)
    return (
        per_route.join(routes.select("route_id", "station_id", "route_date"), "route_id")
        .groupBy("station_id", "route_date")
        .agg(F.sum("packages").cast("long").alias("packages"))
    )


def weekly_from_daily(daily: DataFrame) -> DataFrame:
    """(station_id, year_week, packages, days_with_packages) from days with packages."""
    return daily.groupBy("station_id", year_week("route_date").alias("year_week")).agg(
        F.sum("packages").cast("long").alias("packages"),
        F.count(F.lit(1)).alias("days_with_packages"),
    )


def weekly_station_volume(routes: DataFrame, packages: DataFrame) -> DataFrame:
    """Packages and active days per station and year-week of the route date."""
    return weekly_from_daily(days_with_packages(routes, packages))


WEEKLY_STATION_VOLUME_SQL = f"""
SELECT r.station_id, {sql_year_week('r.route_date')} AS year_week,
       count(*)::BIGINT AS packages, count(DISTINCT r.route_date)::BIGINT AS days_with_packages
FROM packages p JOIN routes r ON p.route_id = r.route_id
GROUP BY 1, 2
"""


def package_outcomes(packages: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per package with its attempt count and delivery outcome.

    ``attempts`` are current attempts. One aggregation per package_id gives
    every measure: the first attempt is the attempt-number-1 row with the
    earliest attempt_time (null times last, then lowest attempt_id), found as
    the minimum of a sortable struct.
    """
    is_first = F.col("attempt_number") == 1
    first_key = F.struct(
        F.col("attempt_time").isNull().alias("t_null"),
        F.col("attempt_time").alias("t"),
        F.col("attempt_id").alias("id"),
        F.col("status").alias("status"),
    )
    is_delivered = F.col("status") == DELIVERED
    per_package = attempts.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(is_first, first_key)).alias("_first"),
        F.bool_or(F.coalesce(is_delivered, F.lit(False))).alias("ever_delivered"),
        F.min(F.when(is_delivered, F.to_date("attempt_time"))).alias("delivered_date"),
    )
    return (
        packages.select("package_id", "route_id", "service_type", "promised_date")
        .join(per_package, "package_id", "left")
        .select(
            "package_id",
            "route_id",
            "service_type",
            "promised_date",
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            F.col("_first.status").alias("first_status"),
            F.coalesce("ever_delivered", F.lit(False)).alias("ever_delivered"),
            "delivered_date",
            (F.col("delivered_date") <= F.col("promised_date")).alias("on_time"),
        )
    )


PACKAGE_OUTCOMES_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
firsts AS (
    SELECT package_id, status FROM cur WHERE attempt_number = 1
    QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY attempt_time ASC NULLS LAST, attempt_id) = 1
),
agg AS (
    SELECT package_id, count(*) AS attempts,
           bool_or(coalesce(status = 'delivered', false)) AS ever_delivered,
           min(CASE WHEN status = 'delivered' THEN CAST(attempt_time AS DATE) END) AS delivered_date
    FROM cur GROUP BY package_id
)
SELECT p.package_id, p.route_id, p.service_type, p.promised_date,
       coalesce(a.attempts, 0)::BIGINT AS attempts, f.status AS first_status,
       coalesce(a.ever_delivered, false) AS ever_delivered, a.delivered_date,
       a.delivered_date <= p.promised_date AS on_time
FROM packages p LEFT JOIN agg a ON a.package_id = p.package_id
LEFT JOIN firsts f ON f.package_id = p.package_id
"""


def attempts_enriched(
    attempts: DataFrame,
    packages: DataFrame,
    routes: DataFrame,
    stations: DataFrame,
    drivers: DataFrame,
) -> DataFrame:
    """Current attempts with package, route, station and driver attributes.

    Attempts must match a package and the package a route; station and driver
    attributes are left-joined and null when missing. Packages are joined to
    routes first (one row per package), so the attempt feed meets a single
    table and is shuffled once, on package_id. Adaptive execution splits the
    skewed placeholder-id partition of that join.
    """
    package_routes = (
        packages.select("package_id", "route_id", "service_type", "promised_date")
        .join(routes.select("route_id", "route_date", "station_id", "driver_id"), "route_id")
        .join(stations.select("station_id", "station_code", "zone_type"), "station_id", "left")
        .join(drivers.select("driver_id", "driver_name", "hire_date"), "driver_id", "left")
    )
    return attempts.join(package_routes, "package_id").select(
        "attempt_id",
        "package_id",
        "attempt_number",
        "attempt_time",
        "status",
        "failure_reason",
        "service_type",
        "promised_date",
        "route_id",
        "route_date",
        "station_id",
        "station_code",
        "zone_type",
        "driver_id",
        "driver_name",
        F.datediff("route_date", "hire_date").alias("tenure_days"),
    )


ATTEMPTS_ENRICHED_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE}
SELECT a.attempt_id, a.package_id, a.attempt_number, a.attempt_time, a.status, a.failure_reason,
       p.service_type, p.promised_date, p.route_id, r.route_date, r.station_id, s.station_code,
       s.zone_type, r.driver_id, d.driver_name, CAST(r.route_date - d.hire_date AS INTEGER) AS tenure_days
FROM cur a JOIN packages p ON a.package_id = p.package_id
JOIN routes r ON p.route_id = r.route_id
LEFT JOIN delivery_stations s ON s.station_id = r.station_id
LEFT JOIN drivers d ON d.driver_id = r.driver_id
"""
