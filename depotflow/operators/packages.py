"""Package-level follow-up lists and delivery-delay distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.expressions import pct, round_half_away
from depotflow.operators._sql import CURRENT_ATTEMPTS_CTE, rnd
from depotflow.operators.kpis import delivered_dates
from depotflow.schema import DELIVERED


def _with_route_and_station(df: DataFrame, routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Left-join route_date, station_id and station_code onto rows carrying route_id."""
    return (
        df.join(routes.select("route_id", "route_date", "station_id"), "route_id", "left")
        .join(stations.select("station_id", "station_code"), "station_id", "left")
    )


def never_delivered_packages(packages: DataFrame, routes: DataFrame, stations: DataFrame,
                             attempts: DataFrame) -> DataFrame:
    """Attempted packages with no delivered attempt, with their station and last attempt.

    One aggregation per package gives the count, whether any attempt was
    delivered, the latest time and the reason of the latest attempt (greatest
    time, then highest attempt_id, null times lowest) as the maximum of a
    sortable struct.
    """
    t = F.col("attempt_time")
    last_key = F.struct(t.isNotNull().alias("has_t"), t.alias("t"), F.col("attempt_id").alias("id"),
                        F.col("failure_reason").alias("reason"))
    per_package = attempts.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(F.col("status") == DELIVERED, 1).otherwise(0)).alias("_d"),
        F.max(t).alias("last_attempt_time"),
        F.max(last_key).alias("_last"),
    )
    never = per_package.where(F.col("_d") == 0).join(packages.select("package_id", "route_id"), "package_id")
    return _with_route_and_station(never, routes, stations).select(
        "package_id", "route_date", "station_code", "attempts", "last_attempt_time",
        F.col("_last.reason").alias("last_failure_reason"),
    )


NEVER_DELIVERED_PACKAGES_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
g AS (
    SELECT package_id, count(*)::BIGINT AS attempts, max(attempt_time) AS last_attempt_time,
           max(CASE WHEN status = 'delivered' THEN 1 ELSE 0 END) AS d
    FROM cur GROUP BY 1
),
l AS (
    SELECT package_id, failure_reason FROM cur
    QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY attempt_time DESC NULLS LAST, attempt_id DESC) = 1
)
SELECT p.package_id, r.route_date, s.station_code, g.attempts, g.last_attempt_time,
       l.failure_reason AS last_failure_reason
FROM packages p JOIN g ON g.package_id = p.package_id JOIN l ON l.package_id = p.package_id
LEFT JOIN routes r ON r.route_id = p.route_id LEFT JOIN delivery_stations s ON s.station_id = r.station_id
WHERE g.d = 0
"""


def unattempted_packages(packages: DataFrame, routes: DataFrame, stations: DataFrame,
                         attempts: DataFrame) -> DataFrame:
    """Packages with no attempt row at all (raw feed, any version or status)."""
    attempted = attempts.select("package_id").distinct()
    missing = packages.select("package_id", "route_id", "service_type").join(attempted, "package_id", "left_anti")
    return _with_route_and_station(missing, routes, stations).select(
        "package_id", "route_id", "route_date", "station_code", "service_type"
    )


UNATTEMPTED_PACKAGES_SQL = """
SELECT p.package_id, p.route_id, r.route_date, s.station_code, p.service_type
FROM packages p LEFT JOIN routes r ON r.route_id = p.route_id
LEFT JOIN delivery_stations s ON s.station_id = r.station_id
WHERE NOT EXISTS (SELECT 1 FROM delivery_attempts a WHERE a.package_id = p.package_id)
"""


def delivery_delay_distribution(packages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Days from promised date to first successful delivery, as a distribution."""
    kept = (
        delivered_dates(attempts)
        .join(packages.select("package_id", "promised_date"), "package_id")
        .where(F.col("delivered_date").isNotNull() & F.col("promised_date").isNotNull())
    )
    counts = kept.groupBy(F.datediff("delivered_date", "promised_date").cast("int").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("packages")
    )
    total = counts.agg(F.sum("packages")).scalar()
    return counts.select("delay_days", "packages", round_half_away(pct("packages", total), 2).alias("pct_of_packages"))


DELIVERY_DELAY_DISTRIBUTION_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
d AS (SELECT package_id, min(CAST(attempt_time AS DATE)) AS dd FROM cur WHERE status = 'delivered' GROUP BY 1),
k AS (SELECT CAST(d.dd - p.promised_date AS INTEGER) AS delay_days, count(*) AS n
      FROM d JOIN packages p ON p.package_id = d.package_id
      WHERE d.dd IS NOT NULL AND p.promised_date IS NOT NULL GROUP BY 1)
SELECT delay_days, n::BIGINT AS packages, {rnd("100.0 * n / sum(n) OVER ()", 2)} AS pct_of_packages FROM k
"""
