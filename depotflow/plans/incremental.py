"""Keeping the daily station dashboard current as feed batches arrive.

Under the target folder lie:

* ``days``: station code, packages and utilization of every station-day with packages, which attempts never change;
* ``feed``: the attempt feed with each row's station-day and the day a later version replaced it, partitioned by route
  date and written once;
* ``batches/<date>``: for each recorded day, the attempt counts of the station-days that its rows touch.

A batch recounts the touched station-days from the feed rows that were current on its day, reading only their route
dates, and writes them to a folder of its own. Rows are counted where they are read, and only counts are shuffled. The dashboard is the latest count of each station-day, joined to ``days``. So a
batch is one small write, rows it does not touch stay as stored, and a batch counts only once its write has committed:
one cut short is written again by a restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.operators.grains import days_with_packages
from depotflow.operators.stations import station_day_attempt_columns, station_day_kpis, station_day_metrics
from depotflow.plans.workspace import run_folder
from depotflow.sources.tables import Tables, load_tables
from depotflow.sources.writers import committed

STATION_DAY = ["station_id", "route_date"]
DAYS_SCHEMA = "station_id bigint, route_date date, station_code string, packages bigint, utilization_pct double"
COUNTS_SCHEMA = "station_id bigint, route_date date, n1 bigint, s1 bigint, n2 bigint, batch_date date"


def stage_feed(tables: Tables, target: str) -> tuple[DataFrame, DataFrame]:
    """Write ``days`` and ``feed`` unless an earlier run has, and return them."""
    spark = tables.delivery_attempts.sparkSession
    days_path, feed_path = os.path.join(target, "days"), os.path.join(target, "feed")
    if not committed(spark, days_path):
        none = spark.createDataFrame([], "station_id bigint, route_date date, n1 bigint, s1 bigint, n2 bigint")
        days = station_day_kpis(days_with_packages(tables.routes, tables.packages), none, tables.delivery_stations)
        days.select("station_id", "route_date", "station_code", "packages", "utilization_pct").write.mode("overwrite").parquet(days_path)
    if not committed(spark, feed_path):
        station_days = tables.packages.select("package_id", "route_id").join(
            tables.routes.select("route_id", *STATION_DAY), "route_id").drop("route_id")
        # An inner join drops rows without a known package before they are shuffled to their route date.
        versions = Window.partitionBy("attempt_id").orderBy("recorded_at")
        (tables.delivery_attempts.select("attempt_id", "package_id", "attempt_number", "status", "recorded_at")
         .join(station_days, "package_id").withColumn("batch_date", F.to_date("recorded_at"))
         .withColumn("replaced_on", F.lead("batch_date").over(versions))
         .select(*STATION_DAY, "attempt_number", "status", "batch_date", "replaced_on").hint("rebalance", "route_date")
         .write.mode("overwrite").partitionBy("route_date").parquet(feed_path))
    return spark.read.schema(DAYS_SCHEMA).parquet(days_path), spark.read.parquet(feed_path)


def maintain_station_daily_kpis(tables: Tables, target: str, stop_after: int | None = None) -> DataFrame:
    """Apply the attempt feed batch by batch and return the maintained KPI table."""
    spark = tables.delivery_attempts.sparkSession
    days, feed = stage_feed(tables, target)
    touched: dict = {}  # route dates by recorded day: a few for each
    for day, route_date in feed.select("batch_date", "route_date").distinct().collect():
        touched.setdefault(day, []).append(route_date)
    done, applied = [], 0
    for day in sorted(touched):
        path = os.path.join(target, "batches", str(day))
        if not committed(spark, path):
            if stop_after is not None and applied >= stop_after:
                break
            current = (F.col("batch_date") <= F.lit(day)) & (F.col("replaced_on").isNull() | (F.col("replaced_on") > F.lit(day)))
            # A row of this batch is the latest version of its attempt, so a touched station-day has one among these.
            counts = feed.where(F.col("route_date").isin(touched[day]) & current).groupBy(*STATION_DAY).agg(
                *[F.sum(e).cast("long").alias(n) for n, e in station_day_metrics().items()], F.max("batch_date").alias("batch_date"))
            counts.where(F.col("batch_date") == F.lit(day)).write.mode("overwrite").parquet(path)
            applied += 1
        done.append(path)
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(*done) if done else spark.createDataFrame([], COUNTS_SCHEMA)
    latest = counts.groupBy(*STATION_DAY).agg(F.max_by(F.struct("n1", "s1", "n2"), "batch_date").alias("c"))
    return days.join(latest.select(*STATION_DAY, "c.*"), STATION_DAY, "left").select(*days.columns, *station_day_attempt_columns())


def incremental_station_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Job: maintain the dashboard over the feed, stopping half way and resuming."""
    tables = load_tables(spark, folder)
    target = run_folder(spark, "incremental_station_daily_kpis")
    days = tables.delivery_attempts.selectExpr("to_date(recorded_at)").distinct().count()
    maintain_station_daily_kpis(tables, target, stop_after=days // 2)
    return maintain_station_daily_kpis(tables, target)
