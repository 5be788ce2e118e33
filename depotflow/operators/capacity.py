"""Capacity planning: week-on-week growth, weeks of runway left until a
station's daily volume reaches its capacity, a replay of that runway week by
week, and an exponential trend forecast.

All series are built from days and weeks that carry packages; gaps are
skipped, not zero-filled. Windows run over one row per station and day or
week, never over raw attempts or packages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.expressions import monday_of, pct, round_half_away, year_week
from depotflow.operators._sql import rnd, year_week as sql_year_week
from depotflow.operators.grains import days_with_packages, weekly_from_daily


def _weekly_growth(weekly: DataFrame) -> DataFrame:
    """Adds ``growth``, volume over the previous week with data minus 1."""
    by_week = Window.partitionBy("station_id").orderBy("year_week")
    return weekly.withColumn(
        "growth", F.try_divide(F.col("packages").cast("double"), F.lag("packages").over(by_week)) - 1.0
    )


def station_wow_growth(stations: DataFrame, routes: DataFrame, packages: DataFrame) -> DataFrame:
    """Mean week-on-week volume growth per station, each week rounded first.

    Rounded growths are averaged as integer hundredths, so the order in which
    they are summed cannot change the result.
    """
    growth = _weekly_growth(weekly_from_daily(days_with_packages(routes, packages)))
    hundredths = F.floor(F.abs(F.col("growth") * 100.0) * 100.0 + 0.5) * F.signum("growth")
    per_station = (
        growth.where(F.col("growth").isNotNull())
        .groupBy("station_id")
        .agg(F.sum(hundredths.cast("long")).alias("h"), F.count(F.lit(1)).alias("weeks"))
    )
    return (
        per_station.join(stations.select("station_id", "station_code"), "station_id")
        .select("station_code", (round_half_away(F.col("h") / F.col("weeks"), 0) / 100.0).alias("avg_wow_growth_pct"))
        .orderBy(F.desc("avg_wow_growth_pct"), "station_code")
    )


STATION_WOW_GROWTH_SQL = f"""
WITH w AS (
    SELECT r.station_id, {sql_year_week('r.route_date')} AS yw, count(*) AS n
    FROM packages p JOIN routes r ON p.route_id = r.route_id GROUP BY 1, 2
),
g AS (
    SELECT station_id, {rnd("(n * 1.0 / lag(n) OVER (PARTITION BY station_id ORDER BY yw) - 1) * 100", 2)} AS growth
    FROM w
)
SELECT s.station_code, {rnd("avg(g.growth)", 2)} AS avg_wow_growth_pct
FROM g JOIN delivery_stations s ON s.station_id = g.station_id
WHERE g.growth IS NOT NULL GROUP BY s.station_code ORDER BY 2 DESC
"""


def runway_weeks(cur: Column, capacity: Column, growth: Column) -> Column:
    """Whole weeks until ``cur`` reaches ``capacity`` growing by ``growth`` a week.

    0 when already at or over capacity; null when growth is not positive;
    otherwise the integer part of (ln capacity - ln cur) / ln(1 + growth).
    """
    weeks = F.try_divide(F.log(capacity.cast("double")) - F.log(cur), F.log1p(growth))
    return (
        F.when(cur >= capacity, F.lit(0).cast("long"))
        .when(growth <= 0, F.lit(None).cast("long"))
        .otherwise(F.floor(weeks).cast("long"))
    )


def capacity_runway(stations: DataFrame, routes: DataFrame, packages: DataFrame, recent_days: int = 6) -> DataFrame:
    """Current daily volume against capacity and weeks of runway per station."""
    daily = days_with_packages(routes, packages)
    latest_first = Window.partitionBy("station_id").orderBy(F.desc("route_date"))
    current = (
        daily.withColumn("_rn", F.row_number().over(latest_first))
        .where(F.col("_rn") <= recent_days)
        .groupBy("station_id")
        .agg(F.avg("packages").alias("cur"))
    )
    growth = (
        _weekly_growth(weekly_from_daily(daily))
        .where(F.col("growth").isNotNull())
        .groupBy("station_id")
        .agg(F.avg("growth").alias("g"))
    )
    cap = F.col("daily_capacity")
    return (
        current.join(growth, "station_id")
        .join(stations.select("station_id", "station_code", "daily_capacity"), "station_id")
        .select(
            "station_code",
            "daily_capacity",
            round_half_away("cur", 0).alias("current_avg_daily"),
            round_half_away(pct("cur", cap), 1).alias("current_utilization_pct"),
            round_half_away(F.col("g") * 100.0, 2).alias("avg_weekly_growth_pct"),
            runway_weeks(F.col("cur"), cap, F.col("g")).alias("weeks_until_capacity"),
        )
        .orderBy(F.asc_nulls_first("weeks_until_capacity"), "station_code")
    )


CAPACITY_RUNWAY_SQL = f"""
WITH d AS (
    SELECT r.station_id, r.route_date, count(*) AS n
    FROM packages p JOIN routes r ON p.route_id = r.route_id GROUP BY 1, 2
),
c AS (
    SELECT station_id, avg(n) AS cur FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY route_date DESC) AS rn FROM d
    ) WHERE rn <= 6 GROUP BY 1
),
w AS (SELECT station_id, {sql_year_week('route_date')} AS yw, sum(n) AS n FROM d GROUP BY 1, 2),
g AS (
    SELECT station_id, avg(gr) AS g FROM (
        SELECT station_id, n * 1.0 / lag(n) OVER (PARTITION BY station_id ORDER BY yw) - 1 AS gr FROM w
    ) WHERE gr IS NOT NULL GROUP BY 1
)
SELECT s.station_code, s.daily_capacity, {rnd("c.cur", 0)} AS current_avg_daily,
       {rnd("100.0 * c.cur / nullif(s.daily_capacity, 0)", 1)} AS current_utilization_pct,
       {rnd("g.g * 100", 2)} AS avg_weekly_growth_pct,
       CASE WHEN c.cur >= s.daily_capacity THEN 0 WHEN g.g <= 0 THEN NULL
            ELSE CAST(trunc((ln(s.daily_capacity) - ln(c.cur)) / ln(1 + g.g)) AS BIGINT) END AS weeks_until_capacity
FROM c JOIN g ON c.station_id = g.station_id JOIN delivery_stations s ON s.station_id = c.station_id
ORDER BY weeks_until_capacity NULLS FIRST, station_code
"""


def capacity_runway_as_of_week(stations: DataFrame, routes: DataFrame, packages: DataFrame,
                               recent_days: int = 6) -> DataFrame:
    """The capacity runway replayed at the end of every year-week in the data.

    For a station, the state after its day or week with data is carried
    forward to every later week until its next week with data: running
    windows give the mean of the latest days and the running mean growth, and
    each station-week row is expanded over the global weeks it stays current
    for. The list of weeks in the data is one small array (one entry per
    calendar week), read through a scalar subquery; no cross join is needed.
    """
    daily = days_with_packages(routes, packages).withColumn("year_week", year_week("route_date"))
    by_day = Window.partitionBy("station_id").orderBy("route_date")
    recent = by_day.rowsBetween(-(recent_days - 1), Window.currentRow)
    daily_state = daily.withColumn("cur", F.avg("packages").over(recent)).withColumn(
        "_last_in_week",
        F.row_number().over(Window.partitionBy("station_id", "year_week").orderBy(F.desc("route_date"))),
    )
    week_cur = daily_state.where(F.col("_last_in_week") == 1).select("station_id", "year_week", "cur")

    by_week = Window.partitionBy("station_id").orderBy("year_week")
    so_far = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weeks = (
        _weekly_growth(weekly_from_daily(daily.drop("year_week")))
        .withColumn("g", F.avg("growth").over(so_far))
        .withColumn("n_weeks", F.count(F.lit(1)).over(so_far))
        .withColumn("next_week", F.lead("year_week").over(by_week))
        .join(week_cur, ["station_id", "year_week"])
    )
    all_weeks = daily.agg(F.sort_array(F.collect_set("year_week"))).scalar()
    held = F.filter(
        "_all_weeks",
        lambda w: (w >= F.col("year_week")) & (F.col("next_week").isNull() | (w < F.col("next_week"))),
    )
    cap = F.col("daily_capacity")
    return (
        weeks.where(F.col("n_weeks") >= 2)
        .withColumn("_all_weeks", all_weeks)
        .select("station_id", "cur", "g", F.explode(held).alias("as_of_week"))
        .join(stations.select("station_id", "station_code", "daily_capacity"), "station_id")
        .select(
            "as_of_week",
            "station_code",
            round_half_away("cur", 0).alias("current_avg_daily"),
            round_half_away(F.col("g") * 100.0, 2).alias("avg_weekly_growth_pct"),
            runway_weeks(F.col("cur"), cap, F.col("g")).alias("weeks_until_capacity"),
        )
    )


CAPACITY_RUNWAY_AS_OF_WEEK_SQL = f"""
WITH d AS (
    SELECT r.station_id, r.route_date, {sql_year_week('r.route_date')} AS yw, count(*) AS n
    FROM packages p JOIN routes r ON p.route_id = r.route_id GROUP BY 1, 2, 3
),
weeks AS (SELECT DISTINCT yw AS as_of FROM d),
dd AS (SELECT weeks.as_of, d.* FROM weeks JOIN d ON d.yw <= weeks.as_of),
c AS (
    SELECT as_of, station_id, avg(n) AS cur FROM (
        SELECT *, row_number() OVER (PARTITION BY as_of, station_id ORDER BY route_date DESC) AS rn FROM dd
    ) WHERE rn <= 6 GROUP BY 1, 2
),
w AS (SELECT as_of, station_id, yw, sum(n) AS n FROM dd GROUP BY 1, 2, 3),
g AS (
    SELECT as_of, station_id, avg(gr) AS g FROM (
        SELECT as_of, station_id, n * 1.0 / lag(n) OVER (PARTITION BY as_of, station_id ORDER BY yw) - 1 AS gr FROM w
    ) WHERE gr IS NOT NULL GROUP BY 1, 2
)
SELECT c.as_of AS as_of_week, s.station_code, {rnd("c.cur", 0)} AS current_avg_daily,
       {rnd("g.g * 100", 2)} AS avg_weekly_growth_pct,
       CASE WHEN c.cur >= s.daily_capacity THEN 0 WHEN g.g <= 0 THEN NULL
            ELSE CAST(trunc((ln(s.daily_capacity) - ln(c.cur)) / ln(1 + g.g)) AS BIGINT) END AS weeks_until_capacity
FROM c JOIN g ON c.station_id = g.station_id AND c.as_of = g.as_of
JOIN delivery_stations s ON s.station_id = c.station_id
"""


def station_volume_trend_forecast(stations: DataFrame, routes: DataFrame, packages: DataFrame,
                                  horizons: int = 8) -> DataFrame:
    """Least-squares exponential trend of weekly volume and an 8-week forecast.

    Weeks run Monday to Sunday without a New Year split; t counts weeks from
    the Monday of the earliest route date. The fit needs only five sums per
    station (n, sum t, sum y, sum t^2, sum t*y with y = ln volume), so it is
    one aggregation, whatever the number of weeks.
    """
    origin = routes.agg(F.min(monday_of("route_date"))).scalar()
    daily = days_with_packages(routes, packages)
    weekly = daily.groupBy(
        "station_id", (F.datediff(monday_of("route_date"), origin) / 7).cast("long").alias("t")
    ).agg(F.sum("packages").alias("v"))
    t = F.col("t").cast("double")
    y = F.log(F.col("v").cast("double"))
    fit = (
        weekly.groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(t).alias("st"),
            F.sum(y).alias("sy"),
            F.sum(t * t).alias("stt"),
            F.sum(t * y).alias("sty"),
            F.max("t").alias("last_t"),
        )
        .where(F.col("n") >= 2)
    )
    slope = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / (F.col("n") * F.col("stt") - F.col("st") * F.col("st"))
    fitted = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    forecast = F.exp(F.col("a") + F.col("b") * (F.col("last_t") + F.col("horizon")))
    return (
        fitted.join(stations.select("station_id", "station_code", "daily_capacity"), "station_id")
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon"))
        .select(
            "station_code",
            F.col("horizon").cast("int").alias("horizon"),
            ((F.exp("b") - 1.0) * 100.0).alias("weekly_growth_pct"),
            forecast.alias("forecast_weekly_packages"),
            (forecast / 6.0).alias("forecast_daily_packages"),
            (forecast / 6.0 > F.col("daily_capacity")).alias("over_capacity"),
        )
    )


STATION_VOLUME_TREND_FORECAST_SQL = """
WITH o AS (SELECT min(route_date - CAST(isodow(route_date) - 1 AS INTEGER)) AS m FROM routes),
w AS (
    SELECT r.station_id, CAST((r.route_date - CAST(isodow(r.route_date) - 1 AS INTEGER) - o.m) / 7 AS BIGINT) AS t,
           count(*) AS v
    FROM packages p JOIN routes r ON p.route_id = r.route_id, o GROUP BY 1, 2
),
f AS (
    SELECT station_id, regr_slope(ln(v), t) AS b, regr_intercept(ln(v), t) AS a, max(t) AS last_t, count(*) AS n
    FROM w GROUP BY 1 HAVING count(*) >= 2
),
h AS (SELECT unnest(range(1, 9)) AS horizon)
SELECT s.station_code, CAST(h.horizon AS INTEGER) AS horizon, (exp(f.b) - 1) * 100 AS weekly_growth_pct,
       exp(f.a + f.b * (f.last_t + h.horizon)) AS forecast_weekly_packages,
       exp(f.a + f.b * (f.last_t + h.horizon)) / 6 AS forecast_daily_packages,
       exp(f.a + f.b * (f.last_t + h.horizon)) / 6 > s.daily_capacity AS over_capacity
FROM f JOIN delivery_stations s ON s.station_id = f.station_id, h
"""
