"""How long packages stay undelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.expressions import delivered_flag
from depotflow.operators._sql import CURRENT_ATTEMPTS_CTE


def delivery_time_survival(attempts: DataFrame, packages: DataFrame, routes: DataFrame) -> DataFrame:
    """Share of packages still undelivered n days after their route date, per service type (Kaplan-Meier estimate).

    ``attempts`` are current attempts. A package still open when the feed ends counts as at risk until then, so recent
    packages neither lower nor raise the share. Packages delivered at an unknown time are left out.
    """
    last_day = attempts.agg(F.max(F.to_date("attempt_time"))).first()[0]
    delivered = attempts.groupBy("package_id").agg(
        F.max(delivered_flag()).alias("delivered"),
        F.min(F.when(delivered_flag() == 1, F.to_date("attempt_time"))).alias("delivered_on"),
    )
    followed = (
        packages.select("package_id", "route_id", "service_type")
        .join(routes.select("route_id", "route_date"), "route_id")
        .join(delivered, "package_id", "left")
        .where("delivered_on IS NOT NULL OR coalesce(delivered, 0) = 0")
    )
    days = F.greatest(F.lit(0), F.datediff(F.coalesce("delivered_on", F.lit(last_day)), "route_date"))
    # From here on a row is a day of a service type.
    by_day = followed.groupBy("service_type", days.alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("delivered_on").alias("delivered"))
    from_here = Window.partitionBy("service_type").orderBy(F.desc("days"))
    to_here = Window.partitionBy("service_type").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        by_day.withColumn("at_risk", F.sum("ended").over(from_here))
        .where("delivered > 0")
        .withColumn("undelivered_pct", 100.0 * F.product(1 - F.col("delivered") / F.col("at_risk")).over(to_here))
        .select("service_type", "days", "at_risk", "delivered", "undelivered_pct")
    )


DELIVERY_TIME_SURVIVAL_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
done AS (SELECT package_id, min(attempt_time) AS first_time FROM cur WHERE status = 'delivered' GROUP BY 1),
followed AS (
    SELECT service_type, d.first_time IS NOT NULL AS delivered,
           greatest(0, coalesce(CAST(d.first_time AS DATE), (SELECT max(CAST(attempt_time AS DATE)) FROM cur)) - r.route_date) AS days
    FROM packages p JOIN routes r ON r.route_id = p.route_id LEFT JOIN done d ON d.package_id = p.package_id
    WHERE d.package_id IS NULL OR d.first_time IS NOT NULL
),
points AS (SELECT service_type, days, count(*) AS delivered FROM followed WHERE delivered GROUP BY 1, 2),
risks AS (
    SELECT *, (SELECT count(*) FROM followed f WHERE f.service_type = points.service_type AND f.days >= points.days) AS at_risk
    FROM points
)
SELECT service_type, days::INTEGER AS days, at_risk, delivered,
       100 * (SELECT product(1 - e.delivered / e.at_risk) FROM risks e
              WHERE e.service_type = risks.service_type AND e.days <= risks.days) AS undelivered_pct
FROM risks
"""
