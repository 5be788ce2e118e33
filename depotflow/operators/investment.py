"""Where extra station capacity helps most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.expressions import monday_of, round_half_away
from depotflow.operators.grains import daily_station_volume


def expected_volumes(routes: DataFrame, packages: DataFrame, weeks_ahead: int = 8, recent_dates: int = 24) -> DataFrame:
    """``station_id, expected``: packages of each of the latest route dates, grown by the station's weekly trend."""
    daily = daily_station_volume(routes, packages).where("packages > 0")
    weekly = daily.groupBy("station_id", monday_of("route_date").alias("week")).agg(F.sum("packages").alias("packages"))
    week_number = F.datediff("week", F.lit("1970-01-05").cast("date")) / 7
    trend = weekly.groupBy("station_id").agg(F.coalesce(F.regr_slope(F.log("packages"), week_number), F.lit(0.0)).alias("growth"))
    recent = daily.select("route_date").distinct().orderBy(F.desc("route_date")).limit(recent_dates)
    grown = F.col("packages") * F.exp(F.col("growth") * weeks_ahead)
    return daily.join(F.broadcast(recent), "route_date").join(trend, "station_id").select(
        "station_id", round_half_away(grown, 0).cast("long").alias("expected"))


def capacity_investment_plan(stations: DataFrame, routes: DataFrame, packages: DataFrame, weeks_ahead: int = 8,
                             budget_pct: float = 10) -> DataFrame:
    """Split ``budget_pct`` percent more daily capacity over the stations so that the fewest packages exceed it.

    One more package a day lowers a station's excess by the number of dates still above capacity, which only falls as
    capacity is added. So the best split gives out capacity in steps: first all that helps on most dates, then all that
    helps on one date less, and so on, to stations in order of id within a step.
    """
    budget = stations.agg(F.floor(F.sum("daily_capacity") * F.lit(budget_pct) / 100)).first()[0] or 0
    capacity = stations.select("station_id", "daily_capacity")
    above = capacity.join(expected_volumes(routes, packages, weeks_ahead), "station_id").withColumn(
        "excess", F.col("expected") - F.col("daily_capacity")).where("excess > 0").select("station_id", "excess")

    fullest_first = Window.partitionBy("station_id").orderBy(F.desc("excess"))
    steps = above.select("station_id", F.row_number().over(fullest_first).alias("dates"),
                         (F.col("excess") - F.lead("excess", 1, 0).over(fullest_first)).alias("width"))
    # At most one row for each of the recent dates.
    levels = steps.groupBy("dates").agg(F.sum("width").alias("level_width")).select(
        "dates", (F.sum("level_width").over(Window.orderBy(F.desc("dates"))) - F.col("level_width")).alias("before_level"))
    in_level = F.sum("width").over(Window.partitionBy("dates").orderBy("station_id")) - F.col("width")
    left = F.lit(budget) - F.col("before_level") - F.col("before")
    added = (
        steps.withColumn("before", in_level).join(levels, "dates")
        .groupBy("station_id").agg(F.sum(F.greatest(F.lit(0), F.least("width", left))).alias("added_capacity"))
    )
    totals = above.join(added, "station_id").groupBy("station_id", "added_capacity").agg(
        F.sum("excess").alias("excess_before"), F.sum(F.greatest(F.lit(0), F.col("excess") - F.col("added_capacity"))).alias("excess_after"))
    return capacity.join(totals, "station_id", "left").fillna(0, ["added_capacity", "excess_before", "excess_after"]).select(
        "station_id", "daily_capacity", "added_capacity", "excess_before", "excess_after")


CAPACITY_INVESTMENT_PLAN_SQL = """
WITH daily AS (SELECT station_id, route_date, count(*) AS n FROM packages JOIN routes USING (route_id) GROUP BY ALL),
weekly AS (SELECT station_id, date_trunc('week', route_date)::DATE AS week, sum(n) AS n FROM daily GROUP BY ALL),
trend AS (SELECT station_id, CASE WHEN count(*) > 1 THEN regr_slope(ln(n), (week - DATE '1970-01-05') / 7) ELSE 0 END AS b FROM weekly GROUP BY 1),
volumes AS (
    SELECT station_id, floor(n * exp(8 * b) + 0.5)::BIGINT AS v FROM daily JOIN trend USING (station_id)
    WHERE route_date IN (SELECT DISTINCT route_date FROM daily ORDER BY 1 DESC LIMIT 24)
),
over_by AS (SELECT station_id, v - daily_capacity AS e FROM volumes JOIN delivery_stations USING (station_id) WHERE v > daily_capacity),
units AS (SELECT station_id, unnest(range(max(e))) AS unit FROM over_by GROUP BY 1),
gains AS (SELECT u.station_id, unit, count(*) AS gain FROM units u JOIN over_by o ON o.station_id = u.station_id AND o.e > unit GROUP BY ALL),
given AS (
    SELECT station_id, count(*) AS added
    FROM (SELECT *, row_number() OVER (ORDER BY gain DESC, station_id, unit) AS place FROM gains)
    WHERE place <= (SELECT floor(sum(daily_capacity) * 10 / 100) FROM delivery_stations) GROUP BY 1
)
SELECT s.station_id, daily_capacity, coalesce(any_value(added), 0)::BIGINT AS added_capacity, coalesce(sum(e), 0)::BIGINT AS excess_before,
       coalesce(sum(greatest(0, e - coalesce(added, 0))), 0)::BIGINT AS excess_after
FROM delivery_stations s LEFT JOIN over_by o ON o.station_id = s.station_id LEFT JOIN given g ON g.station_id = s.station_id
GROUP BY ALL
"""
