"""Package outcomes that can be shown to outsiders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.expressions import delivered_flag, monday_of
from depotflow.operators._sql import CURRENT_ATTEMPTS_CTE
from depotflow.operators.failures import clean_zip

DIGITS = 5


def safe_areas(zips: DataFrame, k: int) -> DataFrame:
    """``week_start, service_type, dest_zip, area`` from packages per week, service and zip (column ``n``).

    A group starts as one area, the empty prefix. An area is split by its next digit if each part that holds packages
    holds at least ``k``. So a zip's area is the shortest of its prefixes that has a part too small. Groups of fewer
    than ``k`` packages have no areas.
    """
    group = ("week_start", "service_type")
    # All windows below lie within a group, so this is the only shuffle. A group has at most 100,000 zips.
    rows = zips.repartition(*group).withColumn("total", F.sum("n").over(Window.partitionBy(*group))).where(F.col("total") >= k)
    depth = F.lit(DIGITS)
    for digits in range(DIGITS, 0, -1):
        part, whole = (Window.partitionBy(*group, F.substring("dest_zip", 1, d)) for d in (digits, digits - 1))
        rows = rows.withColumn("part", F.sum("n").over(part)).withColumn(f"smallest{digits}", F.min("part").over(whole))
        depth = F.when(F.col(f"smallest{digits}") < k, digits - 1).otherwise(depth)
    return rows.select(*group, "dest_zip", F.col("dest_zip").substr(F.lit(1), depth).alias("area"))


def share_safe_extract(packages: DataFrame, routes: DataFrame, attempts: DataFrame, k: int = 10) -> DataFrame:
    """One row per package without ids, names or notes: week, service, area, attempts and whether it was delivered.

    ``attempts`` are current attempts. Each combination of week, service and area occurs on at least ``k`` rows.
    """
    placed = (
        packages.select("package_id", "route_id", "service_type", clean_zip(F.col("dest_zip")).alias("dest_zip")).where("dest_zip IS NOT NULL")
        .join(routes.select("route_id", monday_of("route_date").alias("week_start")), "route_id").drop("route_id")
    )
    key = ["week_start", "service_type", "dest_zip"]
    areas = safe_areas(placed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")), k)
    outcome = attempts.groupBy("package_id").agg(F.count(F.lit(1)).alias("attempts"), (F.max(delivered_flag()) == 1).alias("delivered"))
    return placed.join(areas, key).join(outcome, "package_id", "left").select(
        "week_start", "service_type", "area", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("delivered", F.lit(False)).alias("delivered"))


SHARE_SAFE_EXTRACT_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
zips AS (SELECT *, CASE WHEN length(trim(dest_zip)) = 4 THEN '0' ELSE '' END || trim(dest_zip) AS zip FROM packages),
placed AS (
    SELECT package_id, date_trunc('week', route_date)::DATE AS week_start, service_type, zip
    FROM zips JOIN routes USING (route_id) WHERE regexp_full_match(zip, '[0-9]{{5}}')
),
parts AS (
    SELECT week_start, service_type, digits, left(zip, digits) AS part, count(*) AS n FROM placed, range(6) t(digits) GROUP BY ALL
),
whole AS (SELECT DISTINCT week_start, service_type, digits - 1 AS digits, left(part, digits - 1) AS area FROM parts WHERE n < 10),
placed_areas AS (
    SELECT p.package_id, p.week_start, p.service_type, left(zip, coalesce(min(digits), 5)) AS area
    FROM placed p LEFT JOIN whole w
      ON w.week_start = p.week_start AND w.service_type = p.service_type AND w.digits >= 0 AND w.area = left(zip, w.digits)
    WHERE (p.week_start, p.service_type) NOT IN (SELECT (week_start, service_type) FROM whole WHERE digits < 0)
    GROUP BY p.package_id, p.week_start, p.service_type, zip
),
tried AS (SELECT package_id, count(*) AS attempts, bool_or(coalesce(status = 'delivered', false)) AS delivered FROM cur GROUP BY 1)
SELECT week_start, service_type, area, coalesce(attempts, 0) AS attempts, coalesce(delivered, false) AS delivered
FROM placed_areas LEFT JOIN tried USING (package_id)
"""
