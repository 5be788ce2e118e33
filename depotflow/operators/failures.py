"""Failure analyses: reasons, zones, weekdays, hours, service types, re-attempt
cost, retry behaviour and zip hot spots.

Attempts are current attempts. Aggregates that only need route-level
attributes go through ``route_attempt_counts``, which reduces the attempt
feed to one row per package before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.expressions import (
    failed_flag,
    pct,
    round_half_away,
    weekday_label_of,
    year_week,
)
from depotflow.operators._sql import CURRENT_ATTEMPTS_CTE, rnd, year_week as sql_year_week
from depotflow.operators.grains import route_attempt_counts
from depotflow.schema import DELIVERED, FAILED, FAILURE_REASONS, REATTEMPT_UNIT_COST_EUR

# Output column of the failure-by-zone report for each known reason.
ZONE_REASON_COLUMNS = (
    ("not_home", "customer_not_home"),
    ("access_problem", "access_problem"),
    ("address_issue", "address_issue"),
    ("out_of_time", "out_of_time"),
    ("damaged", "package_damaged"),
)


def _failed_first(attempts: DataFrame) -> DataFrame:
    return attempts.where((F.col("attempt_number") == 1) & (F.col("status") == FAILED))


def _first(attempts: DataFrame) -> DataFrame:
    return attempts.where(F.col("attempt_number") == 1)


def failure_reason_share(attempts: DataFrame) -> DataFrame:
    """Failed first attempts per reason as stored, with the share of all of them.

    The total is a scalar subquery over the grouped counts, so the share needs
    neither a cross join nor a window over one partition.
    """
    counts = _failed_first(attempts).groupBy("failure_reason").agg(F.count(F.lit(1)).alias("failures"))
    total = counts.agg(F.sum("failures")).scalar()
    return counts.select(
        "failure_reason", "failures", round_half_away(pct("failures", total), 1).alias("pct_of_failures")
    ).orderBy(F.desc("failures"), F.asc_nulls_last("failure_reason"))


FAILURE_REASON_SHARE_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
c AS (SELECT failure_reason, count(*) AS failures FROM cur WHERE attempt_number = 1 AND status = 'failed' GROUP BY 1)
SELECT failure_reason, failures::BIGINT AS failures,
       {rnd("100.0 * failures / sum(failures) OVER ()", 1)} AS pct_of_failures
FROM c ORDER BY failures DESC
"""


def failure_reasons_by_zone(attempts: DataFrame, packages: DataFrame, routes: DataFrame,
                            stations: DataFrame) -> DataFrame:
    """Failed first attempts per zone type, one count column per known reason."""
    metrics = {"total_failures": F.lit(1)}
    for column, reason in ZONE_REASON_COLUMNS:
        metrics[column] = F.when(F.col("failure_reason") == reason, 1).otherwise(0)
    per_route = route_attempt_counts(_failed_first(attempts), packages, routes, metrics, route_columns=("station_id",))
    return (
        per_route.join(stations.select("station_id", "zone_type"), "station_id")
        .groupBy("zone_type")
        .agg(*[F.sum(c).cast("long").alias(c) for c in metrics])
        .orderBy(F.desc("total_failures"), F.asc_nulls_last("zone_type"))
    )


FAILURE_REASONS_BY_ZONE_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE}
SELECT s.zone_type, count(*)::BIGINT AS total_failures,
       count_if(a.failure_reason = 'customer_not_home')::BIGINT AS not_home,
       count_if(a.failure_reason = 'access_problem')::BIGINT AS access_problem,
       count_if(a.failure_reason = 'address_issue')::BIGINT AS address_issue,
       count_if(a.failure_reason = 'out_of_time')::BIGINT AS out_of_time,
       count_if(a.failure_reason = 'package_damaged')::BIGINT AS damaged
FROM cur a JOIN packages p ON a.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
JOIN delivery_stations s ON s.station_id = r.station_id
WHERE a.attempt_number = 1 AND a.status = 'failed'
GROUP BY s.zone_type ORDER BY total_failures DESC
"""


def failure_rate_by_weekday(attempts: DataFrame) -> DataFrame:
    """Failure share of first attempts per weekday of attempt_time, Sunday first."""
    dow = F.dayofweek("attempt_time")
    return (
        _first(attempts)
        .groupBy(dow.alias("_dow"))
        .agg(F.count(F.lit(1)).alias("first_attempts"), F.sum(failed_flag()).alias("f"))
        .orderBy(F.asc_nulls_last("_dow"))
        .select(
            weekday_label_of("_dow").alias("weekday"),
            "first_attempts",
            round_half_away(pct("f", "first_attempts"), 2).alias("failure_rate_pct"),
        )
    )


FAILURE_RATE_BY_WEEKDAY_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE}
SELECT CASE dayofweek(attempt_time) WHEN 0 THEN 'Sun' WHEN 1 THEN 'Mon' WHEN 2 THEN 'Tue' WHEN 3 THEN 'Wed'
            WHEN 4 THEN 'Thu' WHEN 5 THEN 'Fri' WHEN 6 THEN 'Sat' END AS weekday,
       count(*)::BIGINT AS first_attempts,
       {rnd("100.0 * count_if(status = 'failed') / count(*)", 2)} AS failure_rate_pct
FROM cur WHERE attempt_number = 1
GROUP BY dayofweek(attempt_time) ORDER BY dayofweek(attempt_time) NULLS LAST
"""


def reattempt_cost_by_station(attempts: DataFrame, packages: DataFrame, routes: DataFrame,
                              stations: DataFrame, unit_cost: float = REATTEMPT_UNIT_COST_EUR) -> DataFrame:
    """Attempts numbered exactly 2, any status, per station, costed per re-attempt."""
    second = attempts.where(F.col("attempt_number") == 2)
    per_route = route_attempt_counts(second, packages, routes, {"n": F.lit(1)}, route_columns=("station_id",))
    return (
        per_route.join(stations.select("station_id", "station_code"), "station_id")
        .groupBy("station_code")
        .agg(F.sum("n").cast("long").alias("second_attempts"))
        .select("station_code", "second_attempts",
                round_half_away(F.col("second_attempts") * F.lit(float(unit_cost)), 0).alias("est_reattempt_cost_eur"))
        .orderBy(F.desc("second_attempts"), "station_code")
    )


REATTEMPT_COST_BY_STATION_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE}
SELECT s.station_code, count(*)::BIGINT AS second_attempts, {rnd("count(*) * 2.5", 0)} AS est_reattempt_cost_eur
FROM cur a JOIN packages p ON a.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
JOIN delivery_stations s ON s.station_id = r.station_id
WHERE a.attempt_number = 2 GROUP BY 1 ORDER BY 2 DESC
"""


def reattempt_cost_by_station_week(attempts: DataFrame, packages: DataFrame, routes: DataFrame,
                                   stations: DataFrame, unit_cost: float = REATTEMPT_UNIT_COST_EUR) -> DataFrame:
    """Second attempts and their cost per station and year-week of the package's route date."""
    second = attempts.where(F.col("attempt_number") == 2)
    per_route = route_attempt_counts(second, packages, routes, {"n": F.lit(1)}, route_columns=("station_id", "route_date"))
    return (
        per_route.join(stations.select("station_id", "station_code"), "station_id")
        .groupBy("station_code", year_week("route_date").alias("year_week"))
        .agg(F.sum("n").cast("long").alias("second_attempts"))
        .select("station_code", "year_week", "second_attempts",
                round_half_away(F.col("second_attempts") * F.lit(float(unit_cost)), 0).alias("est_reattempt_cost_eur"))
    )


REATTEMPT_COST_BY_STATION_WEEK_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE}
SELECT s.station_code, {sql_year_week('r.route_date')} AS year_week, count(*)::BIGINT AS second_attempts,
       {rnd("count(*) * 2.5", 0)} AS est_reattempt_cost_eur
FROM cur a JOIN packages p ON a.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
JOIN delivery_stations s ON s.station_id = r.station_id
WHERE a.attempt_number = 2 GROUP BY 1, 2
"""


def failure_rate_by_service_type(attempts: DataFrame, packages: DataFrame) -> DataFrame:
    """Failure share of first attempts per package service type as stored."""
    per_package = _first(attempts).groupBy("package_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(failed_flag()).alias("f")
    )
    return (
        per_package.join(packages.select("package_id", "service_type"), "package_id")
        .groupBy("service_type")
        .agg(F.sum("n").cast("long").alias("first_attempts"), F.sum("f").alias("f"))
        .select("service_type", "first_attempts",
                round_half_away(pct("f", "first_attempts"), 2).alias("failure_rate_pct"))
    )


FAILURE_RATE_BY_SERVICE_TYPE_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE}
SELECT p.service_type, count(*)::BIGINT AS first_attempts,
       {rnd("100.0 * count_if(a.status = 'failed') / count(*)", 2)} AS failure_rate_pct
FROM cur a JOIN packages p ON a.package_id = p.package_id
WHERE a.attempt_number = 1 GROUP BY 1
"""


def failure_rate_by_zone_weekday(attempts: DataFrame, packages: DataFrame, routes: DataFrame,
                                 stations: DataFrame) -> DataFrame:
    """First-attempt failure share per zone type and weekday of the attempt."""
    with_dow = _first(attempts).withColumn("_dow", F.dayofweek("attempt_time"))
    per_route = route_attempt_counts(with_dow, packages, routes, {"n": F.lit(1), "f": failed_flag()},
                                     keys=("_dow",), route_columns=("station_id",))
    return (
        per_route.join(stations.select("station_id", "zone_type"), "station_id")
        .groupBy("zone_type", "_dow")
        .agg(F.sum("n").cast("long").alias("first_attempts"), F.sum("f").alias("f"))
        .select(
            "zone_type",
            weekday_label_of("_dow").alias("weekday"),
            "first_attempts",
            round_half_away(pct("f", "first_attempts"), 2).alias("failure_rate_pct"),
        )
    )


FAILURE_RATE_BY_ZONE_WEEKDAY_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE}
SELECT s.zone_type,
       CASE dayofweek(a.attempt_time) WHEN 0 THEN 'Sun' WHEN 1 THEN 'Mon' WHEN 2 THEN 'Tue' WHEN 3 THEN 'Wed'
            WHEN 4 THEN 'Thu' WHEN 5 THEN 'Fri' WHEN 6 THEN 'Sat' END AS weekday,
       count(*)::BIGINT AS first_attempts,
       {rnd("100.0 * count_if(a.status = 'failed') / count(*)", 2)} AS failure_rate_pct
FROM cur a JOIN packages p ON a.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
JOIN delivery_stations s ON s.station_id = r.station_id
WHERE a.attempt_number = 1 GROUP BY 1, 2
"""


def success_by_attempt_hour(attempts: DataFrame) -> DataFrame:
    """First-attempt success per hour of day of attempt_time (null its own group)."""
    return (
        _first(attempts)
        .groupBy(F.hour("attempt_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("first_attempts"), F.sum(F.when(F.col("status") == DELIVERED, 1).otherwise(0)).alias("s"))
        .select(F.col("hour").cast("int").alias("hour"), "first_attempts",
                round_half_away(pct("s", "first_attempts"), 2).alias("success_pct"))
        .orderBy(F.asc_nulls_last("hour"))
    )


SUCCESS_BY_ATTEMPT_HOUR_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE}
SELECT CAST(hour(attempt_time) AS INTEGER) AS hour, count(*)::BIGINT AS first_attempts,
       {rnd("100.0 * count_if(status = 'delivered') / count(*)", 2)} AS success_pct
FROM cur WHERE attempt_number = 1 GROUP BY 1
"""


def top_failure_reason_by_station(attempts: DataFrame, packages: DataFrame, routes: DataFrame,
                                  stations: DataFrame) -> DataFrame:
    """Most frequent non-null reason of failed first attempts per station, ties kept."""
    kept = _failed_first(attempts).where(F.col("failure_reason").isNotNull())
    per_route = route_attempt_counts(kept, packages, routes, {"n": F.lit(1)}, keys=("failure_reason",),
                                     route_columns=("station_id",))
    counts = (
        per_route.join(stations.select("station_id", "station_code"), "station_id")
        .groupBy("station_code", "failure_reason")
        .agg(F.sum("n").cast("long").alias("failures"))
    )
    per_station = counts.groupBy("station_code").agg(F.max("failures").alias("top"), F.sum("failures").alias("all"))
    return (
        counts.join(per_station, "station_code")
        .where(F.col("failures") == F.col("top"))
        .select("station_code", "failure_reason", "failures",
                round_half_away(pct("failures", "all"), 1).alias("pct_of_station_failures"))
    )


TOP_FAILURE_REASON_BY_STATION_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
c AS (
    SELECT s.station_code, a.failure_reason, count(*) AS failures
    FROM cur a JOIN packages p ON a.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
    JOIN delivery_stations s ON s.station_id = r.station_id
    WHERE a.attempt_number = 1 AND a.status = 'failed' AND a.failure_reason IS NOT NULL GROUP BY 1, 2
),
t AS (SELECT *, max(failures) OVER (PARTITION BY station_code) AS top,
             sum(failures) OVER (PARTITION BY station_code) AS total FROM c)
SELECT station_code, failure_reason, failures::BIGINT AS failures,
       {rnd("100.0 * failures / total", 1)} AS pct_of_station_failures
FROM t WHERE failures = top
"""


def failure_reasons_by_station_week(attempts: DataFrame, packages: DataFrame, routes: DataFrame,
                                    stations: DataFrame) -> DataFrame:
    """Failed first attempts per station, year-week of route date and reason, long form."""
    per_route = route_attempt_counts(_failed_first(attempts), packages, routes, {"n": F.lit(1)},
                                     keys=("failure_reason",), route_columns=("station_id", "route_date"))
    return (
        per_route.join(stations.select("station_id", "station_code"), "station_id")
        .groupBy("station_code", year_week("route_date").alias("year_week"), "failure_reason")
        .agg(F.sum("n").cast("long").alias("failures"))
    )


FAILURE_REASONS_BY_STATION_WEEK_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE}
SELECT s.station_code, {sql_year_week('r.route_date')} AS year_week, a.failure_reason, count(*)::BIGINT AS failures
FROM cur a JOIN packages p ON a.package_id = p.package_id JOIN routes r ON p.route_id = r.route_id
JOIN delivery_stations s ON s.station_id = r.station_id
WHERE a.attempt_number = 1 AND a.status = 'failed' GROUP BY 1, 2, 3
"""


def _first_and_retry(attempts: DataFrame, packages: DataFrame, null_times_last: bool) -> DataFrame:
    """Per package found in packages: its first attempt and its first retry.

    The first attempt is the attempt-number-1 row with the earliest
    attempt_time, ties by lowest attempt_id; with ``null_times_last`` rows
    without a time rank after all others, otherwise they are ignored. The
    retry is the earliest attempt-number-2 row with a time. Both come from
    one aggregation per package_id as minima of sortable structs.
    """
    t = F.col("attempt_time")
    first_key = F.struct(t.isNull().alias("t_null"), t.alias("t"), F.col("attempt_id").alias("id"),
                         F.col("status").alias("status"), F.col("failure_reason").alias("reason"))
    first_ok = F.col("attempt_number") == 1
    if not null_times_last:
        first_ok = first_ok & t.isNotNull()
    retry_key = F.struct(t.alias("t"), F.col("attempt_id").alias("id"))
    is_delivered = F.col("status") == DELIVERED
    per_package = attempts.groupBy("package_id").agg(
        F.min(F.when(first_ok, first_key)).alias("first"),
        F.min(F.when((F.col("attempt_number") == 2) & t.isNotNull(), retry_key)).alias("retry"),
        F.max(F.when(F.col("attempt_number") == 2, 1).otherwise(0)).alias("has_second"),
        F.max(F.when((F.col("attempt_number") == 2) & is_delivered, 1).otherwise(0)).alias("second_delivered"),
        F.max(F.when(is_delivered, 1).otherwise(0)).alias("ever_delivered"),
    )
    return per_package.join(packages.select("package_id"), "package_id", "left_semi")


def retry_delay_distribution(packages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Days from a failed first attempt to its retry, as a distribution."""
    kept = _first_and_retry(attempts, packages, null_times_last=False).where(
        (F.col("first.status") == FAILED) & F.col("retry").isNotNull()
    )
    counts = kept.groupBy(
        F.datediff(F.to_date("retry.t"), F.to_date("first.t")).cast("int").alias("delay_days")
    ).agg(F.count(F.lit(1)).alias("packages"))
    total = counts.agg(F.sum("packages")).scalar()
    return counts.select("delay_days", "packages", round_half_away(pct("packages", total), 2).alias("pct_of_retried"))


RETRY_DELAY_DISTRIBUTION_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
c AS (SELECT * FROM cur WHERE package_id IN (SELECT package_id FROM packages) AND attempt_time IS NOT NULL),
f AS (SELECT package_id, status, attempt_time FROM c WHERE attempt_number = 1
      QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY attempt_time, attempt_id) = 1),
r AS (SELECT package_id, attempt_time FROM c WHERE attempt_number = 2
      QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY attempt_time, attempt_id) = 1),
d AS (SELECT CAST(CAST(r.attempt_time AS DATE) - CAST(f.attempt_time AS DATE) AS INTEGER) AS delay_days, count(*) AS n
      FROM f JOIN r ON f.package_id = r.package_id WHERE f.status = 'failed' GROUP BY 1)
SELECT delay_days, n::BIGINT AS packages, {rnd("100.0 * n / sum(n) OVER ()", 2)} AS pct_of_retried FROM d
"""


def retry_outcome_by_reason(packages: DataFrame, attempts: DataFrame) -> DataFrame:
    """For packages whose first attempt failed: retries and their success, by first reason."""
    kept = _first_and_retry(attempts, packages, null_times_last=True).where(F.col("first.status") == FAILED)
    return (
        kept.groupBy(F.col("first.reason").alias("failure_reason"))
        .agg(
            F.count(F.lit(1)).alias("failed_first"),
            F.sum("has_second").cast("long").alias("retried"),
            F.sum("second_delivered").alias("_ok"),
            F.sum(1 - F.col("ever_delivered")).cast("long").alias("never_delivered"),
        )
        .select("failure_reason", "failed_first", "retried",
                round_half_away(pct("_ok", "retried"), 2).alias("retry_success_pct"), "never_delivered")
    )


RETRY_OUTCOME_BY_REASON_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
c AS (SELECT * FROM cur WHERE package_id IN (SELECT package_id FROM packages)),
f AS (SELECT package_id, status, failure_reason FROM c WHERE attempt_number = 1
      QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY attempt_time NULLS LAST, attempt_id) = 1),
g AS (SELECT package_id, max(CASE WHEN attempt_number = 2 THEN 1 ELSE 0 END) AS retried,
             max(CASE WHEN attempt_number = 2 AND status = 'delivered' THEN 1 ELSE 0 END) AS ok,
             max(CASE WHEN status = 'delivered' THEN 1 ELSE 0 END) AS delivered
      FROM c GROUP BY 1)
SELECT f.failure_reason, count(*)::BIGINT AS failed_first, sum(g.retried)::BIGINT AS retried,
       {rnd("100.0 * sum(g.ok) / nullif(sum(g.retried), 0)", 2)} AS retry_success_pct,
       sum(1 - g.delivered)::BIGINT AS never_delivered
FROM f JOIN g ON f.package_id = g.package_id WHERE f.status = 'failed' GROUP BY 1
"""


def clean_zip(z):
    """Trim surrounding spaces and restore a lost leading zero of a four-digit zip.

    Returns null unless the result is exactly five digits.
    """
    t = F.trim(z)
    fixed = F.when(F.length(t) == 4, F.concat(F.lit("0"), t)).otherwise(t)
    return F.when(fixed.rlike("^[0-9]{5}$"), fixed)


def zip_failure_hotspots(packages: DataFrame, attempts: DataFrame, min_first_attempts: int = 200,
                         k: int = 20) -> DataFrame:
    """The k zips with the highest first-attempt failure rate among busy zips.

    The final ordering is a top-k (``orderBy`` + ``limit``), which Spark runs
    as a per-partition top-k merged on the driver: k rows per partition, never
    a global sort.
    """
    per_package = _first(attempts).groupBy("package_id").agg(F.count(F.lit(1)).alias("n"), F.sum(failed_flag()).alias("f"))
    per_zip = (
        per_package.join(packages.select("package_id", clean_zip(F.col("dest_zip")).alias("dest_zip")), "package_id")
        .where(F.col("dest_zip").isNotNull())
        .groupBy("dest_zip")
        .agg(F.sum("n").cast("long").alias("first_attempts"), F.sum("f").cast("long").alias("failures"))
        .where(F.col("first_attempts") >= min_first_attempts)
        .withColumn("_rate", F.col("failures") / F.col("first_attempts"))
    )
    top = per_zip.orderBy(F.desc("_rate"), "dest_zip").limit(k)
    ranked = Window.orderBy(F.desc("_rate"), "dest_zip")
    return top.select(
        "dest_zip", "first_attempts", "failures",
        round_half_away(pct("failures", "first_attempts"), 2).alias("failure_rate_pct"),
        F.row_number().over(ranked).alias("rank"),
    )


ZIP_FAILURE_HOTSPOTS_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
z AS (
    SELECT CASE WHEN length(trim(p.dest_zip)) = 4 THEN '0' || trim(p.dest_zip) ELSE trim(p.dest_zip) END AS zip,
           a.status
    FROM cur a JOIN packages p ON a.package_id = p.package_id WHERE a.attempt_number = 1
),
g AS (
    SELECT zip AS dest_zip, count(*) AS n, count_if(status = 'failed') AS f FROM z
    WHERE regexp_full_match(zip, '[0-9]{{5}}') GROUP BY 1 HAVING count(*) >= 200
)
SELECT dest_zip, n::BIGINT AS first_attempts, f::BIGINT AS failures, {rnd("100.0 * f / n", 2)} AS failure_rate_pct,
       CAST(row_number() OVER (ORDER BY f * 1.0 / n DESC, dest_zip) AS INTEGER) AS rank
FROM g ORDER BY rank LIMIT 20
"""
