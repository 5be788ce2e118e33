"""Conditions that occur together in failed first attempts."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.expressions import tenure_bucket, weekday_label
from depotflow.operators.grains import daily_station_volume
from depotflow.schema import FAILED, TENURE_LABELS

TENURE_NAMES = dict(zip(TENURE_LABELS, ("rookie", "developing", "experienced")))


def failure_conditions(attempts: DataFrame, packages: DataFrame, routes: DataFrame, stations: DataFrame, drivers: DataFrame) -> DataFrame:
    """``conditions`` of each failed first attempt, such as ``weekday=Mon``. Unknown values give none."""
    failed = attempts.where((F.col("attempt_number") == 1) & (F.col("status") == FAILED)).select("package_id", "attempt_time", "failure_reason")
    full = daily_station_volume(routes, packages).join(stations, "station_id").select(
        "station_id", "route_date", "zone_type", F.when(F.col("packages") > F.col("daily_capacity"), "yes").otherwise("no").alias("over_capacity"))
    trips = (
        routes.select("route_id", "station_id", "driver_id", "route_date").join(full, ["station_id", "route_date"])
        .join(drivers.select("driver_id", "hire_date"), "driver_id", "left")
        .withColumn("tenure", tenure_bucket(F.datediff("route_date", "hire_date")))
        .replace(TENURE_NAMES, subset=["tenure"])
        .withColumn("weekday", weekday_label("route_date"))
    )
    rows = failed.join(packages.select("package_id", "route_id", "service_type"), "package_id").join(trips, "route_id").withColumn(
        "hour", F.date_format("attempt_time", "HH"))
    factors = ("failure_reason", "service_type", "zone_type", "weekday", "hour", "tenure", "over_capacity")
    return rows.select(F.array_compact(F.array(*(F.concat(F.lit(f"{name}="), name) for name in factors))).alias("conditions"))


def failure_condition_patterns(attempts: DataFrame, packages: DataFrame, routes: DataFrame, stations: DataFrame, drivers: DataFrame,
                               min_share: float = 0.02) -> DataFrame:
    """Sets of two or more conditions that at least ``min_share`` of all failed first attempts have together.

    ``attempts`` are current attempts. ``lift`` compares their share with what it were if the conditions fell together
    by chance only: 2 means twice as often.
    """
    rows = failure_conditions(attempts, packages, routes, stations, drivers)
    total = rows.count()
    if not total:
        return rows.sparkSession.createDataFrame([], "conditions array<string>, failures bigint, share_pct double, lift double")
    # Slightly below the limit, so that rounding in the miner loses no set; the exact limit follows.
    sets = FPGrowth(itemsCol="conditions", minSupport=min_share * 0.999).fit(rows).freqItemsets
    sets = sets.where(F.col("freq") >= F.lit(min_share) * total).select(F.sort_array("items").alias("conditions"), F.col("freq").alias("failures"))
    # At most 1 / min_share values of each factor are frequent.
    single = sets.where(F.size("conditions") == 1).select(F.col("conditions")[0].alias("condition"), (F.col("failures") / total).alias("share"))
    several = sets.where(F.size("conditions") > 1)
    by_chance = several.select("conditions", F.explode("conditions").alias("condition")).join(F.broadcast(single), "condition").groupBy(
        "conditions").agg(F.product("share").alias("by_chance"))
    share = F.col("failures") / total
    return several.join(by_chance, "conditions").select("conditions", "failures", (100 * share).alias("share_pct"), (share / F.col("by_chance")).alias("lift"))
