"""Network-wide KPIs: first-attempt success, on-time rate, weekly volume,
undelivered share and the weekly network dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.expressions import delivered_flag, pct, round_half_away, year_week
from depotflow.operators._sql import CURRENT_ATTEMPTS_CTE, rnd, year_week as sql_year_week
from depotflow.operators.grains import packages_per_route
from depotflow.schema import DELIVERED


def kpi_first_attempt_success(attempts: DataFrame) -> DataFrame:
    """Share of first attempts delivered, over current attempts of any package id.

    Returns (0, null) when there are no first attempts.
    """
    return (
        attempts.where(F.col("attempt_number") == 1)
        .agg(F.count(F.lit(1)).alias("first_attempts"), F.sum(delivered_flag()).alias("s"))
        .select("first_attempts", round_half_away(pct("s", "first_attempts"), 2).alias("first_attempt_success_pct"))
    )


KPI_FIRST_ATTEMPT_SUCCESS_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE}
SELECT count(*)::BIGINT AS first_attempts,
       {rnd("100.0 * sum(CASE WHEN status = 'delivered' THEN 1 ELSE 0 END) / nullif(count(*), 0)", 2)}
           AS first_attempt_success_pct
FROM cur WHERE attempt_number = 1
"""


def delivered_dates(attempts: DataFrame) -> DataFrame:
    """package_id -> earliest calendar date of a 'delivered' attempt (nulls ignored)."""
    return (
        attempts.where(F.col("status") == DELIVERED)
        .groupBy("package_id")
        .agg(F.min(F.to_date("attempt_time")).alias("delivered_date"))
    )


def kpi_on_time_rate(attempts: DataFrame, packages: DataFrame) -> DataFrame:
    """Share of delivered packages whose earliest delivery is on or before the promise."""
    on_time = F.coalesce(F.col("delivered_date") <= F.col("promised_date"), F.lit(False))
    return (
        delivered_dates(attempts)
        .join(packages.select("package_id", "promised_date"), "package_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_packages"),
            F.sum(F.when(on_time, 1).otherwise(0)).alias("on_time"),
        )
        .select("delivered_packages", round_half_away(pct("on_time", "delivered_packages"), 2).alias("on_time_pct"))
    )


KPI_ON_TIME_RATE_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
d AS (SELECT package_id, min(CAST(attempt_time AS DATE)) AS dd FROM cur WHERE status = 'delivered' GROUP BY package_id)
SELECT count(*)::BIGINT AS delivered_packages,
       {rnd("100.0 * sum(CASE WHEN d.dd <= p.promised_date THEN 1 ELSE 0 END) / nullif(count(*), 0)", 2)} AS on_time_pct
FROM d JOIN packages p ON p.package_id = d.package_id
"""


def kpi_weekly_volume(packages: DataFrame, routes: DataFrame) -> DataFrame:
    """Packages per Monday-based year-week of their route date, week ascending."""
    return (
        packages_per_route(packages)
        .join(routes.select("route_id", "route_date"), "route_id")
        .groupBy(year_week("route_date").alias("year_week"))
        .agg(F.sum("packages").cast("long").alias("packages"))
        .orderBy("year_week")
    )


KPI_WEEKLY_VOLUME_SQL = f"""
SELECT {sql_year_week('r.route_date')} AS year_week, count(*)::BIGINT AS packages
FROM packages p JOIN routes r ON p.route_id = r.route_id
GROUP BY 1 ORDER BY 1
"""


def kpi_undelivered_rate(attempts: DataFrame) -> DataFrame:
    """Among distinct attempted package ids, the share never delivered.

    Returns (0, null, null) when there are no attempts.
    """
    per_package = attempts.groupBy("package_id").agg(F.max(delivered_flag()).alias("d"))
    return per_package.agg(
        F.count(F.lit(1)).alias("total_packages"),
        F.sum(1 - F.col("d")).alias("undelivered"),
    ).select(
        "total_packages",
        F.col("undelivered").cast("long").alias("undelivered"),
        round_half_away(pct("undelivered", "total_packages"), 2).alias("undelivered_pct"),
    )


KPI_UNDELIVERED_RATE_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
p AS (SELECT package_id, max(CASE WHEN status = 'delivered' THEN 1 ELSE 0 END) AS d FROM cur GROUP BY package_id)
SELECT count(*)::BIGINT AS total_packages, sum(1 - d)::BIGINT AS undelivered,
       {rnd("100.0 * sum(1 - d) / nullif(count(*), 0)", 2)} AS undelivered_pct
FROM p
"""


def network_weekly_kpis(routes: DataFrame, packages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per year-week of route date: volume, first-attempt success, on-time and
    never-delivered shares.

    Every measure is first reduced to one row per package (one aggregation
    of the attempt feed), then packages are counted per route and routes per
    week, so the attempt feed is shuffled once.
    """
    is_delivered = F.col("status") == DELIVERED
    per_package = attempts.groupBy("package_id").agg(
        F.sum(F.when(F.col("attempt_number") == 1, 1).otherwise(0)).alias("first_n"),
        F.sum(F.when((F.col("attempt_number") == 1) & is_delivered, 1).otherwise(0)).alias("first_s"),
        F.max(F.when(is_delivered, 1).otherwise(0)).alias("delivered"),
        F.min(F.when(is_delivered, F.to_date("attempt_time"))).alias("delivered_date"),
    )
    on_time = F.coalesce(F.col("delivered_date") <= F.col("promised_date"), F.lit(False))
    per_route = (
        packages.select("package_id", "route_id", "promised_date")
        .join(per_package, "package_id", "left")
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("packages"),
            F.sum("first_n").alias("first_n"),
            F.sum("first_s").alias("first_s"),
            F.sum("delivered").alias("delivered"),
            F.sum(F.when((F.col("delivered") == 1) & on_time, 1).otherwise(0)).alias("on_time"),
            F.count("delivered").alias("attempted"),
        )
    )
    weekly = (
        per_route.join(routes.select("route_id", "route_date"), "route_id")
        .groupBy(year_week("route_date").alias("year_week"))
        .agg(*[F.sum(c).alias(c) for c in ("packages", "first_n", "first_s", "delivered", "on_time", "attempted")])
    )
    return weekly.select(
        "year_week",
        F.col("packages").cast("long").alias("packages"),
        F.coalesce(F.col("first_n"), F.lit(0)).cast("long").alias("first_attempts"),
        round_half_away(pct("first_s", "first_n"), 2).alias("first_attempt_success_pct"),
        F.coalesce(F.col("delivered"), F.lit(0)).cast("long").alias("delivered_packages"),
        round_half_away(pct("on_time", "delivered"), 2).alias("on_time_pct"),
        round_half_away(pct(F.col("attempted") - F.col("delivered"), "attempted"), 2).alias("undelivered_pct"),
    )


NETWORK_WEEKLY_KPIS_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
pk AS (
    SELECT p.package_id, p.promised_date, {sql_year_week('r.route_date')} AS year_week
    FROM packages p JOIN routes r ON p.route_id = r.route_id
),
f AS (
    SELECT pk.year_week, count(*) AS n, sum(CASE WHEN a.status = 'delivered' THEN 1 ELSE 0 END) AS s
    FROM cur a JOIN pk ON a.package_id = pk.package_id WHERE a.attempt_number = 1 GROUP BY 1
),
o AS (
    SELECT package_id, max(CASE WHEN status = 'delivered' THEN 1 ELSE 0 END) AS d,
           min(CASE WHEN status = 'delivered' THEN CAST(attempt_time AS DATE) END) AS dd
    FROM cur GROUP BY package_id
),
w AS (
    SELECT pk.year_week, count(*) AS packages, count(o.package_id) AS attempted,
           sum(coalesce(o.d, 0)) AS delivered,
           sum(CASE WHEN o.d = 1 AND o.dd <= pk.promised_date THEN 1 ELSE 0 END) AS on_time
    FROM pk LEFT JOIN o ON o.package_id = pk.package_id GROUP BY 1
)
SELECT w.year_week, w.packages::BIGINT AS packages, coalesce(f.n, 0)::BIGINT AS first_attempts,
       {rnd("100.0 * f.s / nullif(f.n, 0)", 2)} AS first_attempt_success_pct,
       w.delivered::BIGINT AS delivered_packages,
       {rnd("100.0 * w.on_time / nullif(w.delivered, 0)", 2)} AS on_time_pct,
       {rnd("100.0 * (w.attempted - w.delivered) / nullif(w.attempted, 0)", 2)} AS undelivered_pct
FROM w LEFT JOIN f ON f.year_week = w.year_week
"""


# Days after the route date at which its success is reported again.
RESTATEMENT_DAYS = (0, 1, 3, 7)


def restated_first_attempt_success(feed: DataFrame, packages: DataFrame, routes: DataFrame) -> DataFrame:
    """Each route date's first-attempt success as known some days later, next to the final figure.

    ``feed`` is the raw feed: a version of an attempt holds from the day it was recorded until the day the next one
    is. A report made on a day counts the versions that hold on it, so one pass over the feed serves every report day,
    and copies cancel out. Versions are counted per package and pair of days before the joins, which collapses the
    placeholder package id. Reports dated after the feed's last day are left out.
    """
    following = F.lead("recorded_at").over(Window.partitionBy("attempt_id").orderBy("recorded_at"))
    held = (
        feed.select("attempt_id", "package_id", "attempt_number", "status", F.to_date("recorded_at").alias("known_from"),
                    following.isNull().alias("is_final"), F.to_date(following).alias("known_until"))
        .where("attempt_number = 1 AND (is_final OR known_from < known_until)")
        .groupBy("package_id", "known_from", "known_until")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(delivered_flag()).alias("s"))
        .join(packages.select("package_id", "route_id"), "package_id")
        .join(routes.select("route_id", "route_date"), "route_id")
    )
    cells = {"final": F.col("known_until").isNull()}
    for days in RESTATEMENT_DAYS:
        report_day = F.date_add("route_date", days)
        cells[str(days)] = (F.col("known_from") <= report_day) & (
            F.col("known_until").isNull() | (F.col("known_until") > report_day))
    per_date = held.groupBy("route_date").agg(
        *[F.sum(F.when(holds, F.col(c)).otherwise(0)).alias(f"{c}_{name}") for name, holds in cells.items() for c in "ns"])
    reports = F.explode(F.array(*[
        F.struct(F.lit(d).alias("days_after"), F.col(f"n_{d}").alias("n"), F.col(f"s_{d}").alias("s"))
        for d in RESTATEMENT_DAYS]))
    last_day = feed.agg(F.to_date(F.max("recorded_at"))).scalar()
    return (
        per_date.where("n_final > 0").select("route_date", "n_final", "s_final", reports.alias("r"))
        .where(F.date_add("route_date", F.col("r.days_after")) <= last_day)
        .select(
            "route_date",
            "r.days_after",
            F.col("r.n").alias("known_first_attempts"),
            round_half_away(pct("r.s", "r.n"), 2).alias("known_success_pct"),
            F.col("n_final").alias("final_first_attempts"),
            round_half_away(pct("s_final", "n_final"), 2).alias("final_success_pct"),
        )
    )


RESTATED_FIRST_ATTEMPT_SUCCESS_SQL = f"""
WITH report AS (
    SELECT route_date, days_after, route_date + days_after AS known_by
    FROM (SELECT DISTINCT route_date FROM routes), (VALUES (0), (1), (3), (7), (99999)) d(days_after)
),
latest AS (
    SELECT route_date, days_after, f.* FROM report JOIN delivery_attempts f ON CAST(f.recorded_at AS DATE) <= known_by
    QUALIFY row_number() OVER (PARTITION BY route_date, days_after, attempt_id ORDER BY recorded_at DESC) = 1
),
counted AS (
    SELECT l.route_date, l.days_after, count(*) AS n, count_if(l.status = 'delivered') AS s
    FROM latest l JOIN packages p ON p.package_id = l.package_id
    JOIN routes r ON r.route_id = p.route_id AND r.route_date = l.route_date
    WHERE l.attempt_number = 1 GROUP BY 1, 2
)
SELECT f.route_date, r.days_after, coalesce(k.n, 0)::BIGINT AS known_first_attempts,
       {rnd("100.0 * k.s / k.n", 2)} AS known_success_pct, f.n::BIGINT AS final_first_attempts,
       {rnd("100.0 * f.s / f.n", 2)} AS final_success_pct
FROM counted f JOIN report r ON r.route_date = f.route_date AND r.days_after < 99999
LEFT JOIN counted k ON k.route_date = r.route_date AND k.days_after = r.days_after
WHERE f.days_after = 99999 AND r.known_by <= (SELECT max(CAST(recorded_at AS DATE)) FROM delivery_attempts)
"""
