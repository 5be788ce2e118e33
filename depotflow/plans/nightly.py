"""Closing the attempt feed night by night.

A close takes all nights after the last closed one, be it one night or a backlog, and works out each night's changes in
one pass. It reads the new feed rows and the stored versions of the attempts they touch, and never rewrites what earlier
closes stored. Under the target folder lie:

* ``log``: one row per closed night, with the name of the close it belongs to;
* ``attempts/<close>``: the version of each touched attempt that was current at the end of the close;
* ``set_aside/<close>``: the rows that were not accepted, with the reason;
* ``station_days/<close>``: by how much each night changed the figures of a station-day.

The log is written last, as a single file. A close that was cut short has no log rows: readers pass over its folders,
and the next close takes its nights again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.operators.attempts import current_attempts
from depotflow.plans.workspace import run_folder
from depotflow.schema import DELIVERED, DELIVERY_ATTEMPTS
from depotflow.sources.tables import load_tables
from depotflow.sources.writers import committed

STATION_DAY = ["station_id", "route_date"]
FIGURES = ["first_attempts", "delivered"]
COUNTS = ["received", "copies", "set_aside", "new_attempts", "corrections", "restated"]

_ROW = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DELIVERY_ATTEMPTS)
LOG_SCHEMA = "night date, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", close string"
PART_SCHEMAS = {
    "attempts": f"{_ROW}, night date, station_id bigint, route_date date",
    "set_aside": f"{_ROW}, night date, reason string",
    "station_days": "station_id bigint, route_date date, night date, first_attempts bigint, delivered bigint",
}


def read_log(spark: SparkSession, target: str) -> DataFrame:
    """The closed nights of ``target``."""
    path = os.path.join(target, "log")
    return spark.read.schema(LOG_SCHEMA).parquet(path) if committed(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def read_part(spark: SparkSession, target: str, part: str) -> DataFrame:
    """What all finished closes stored of ``attempts``, ``set_aside`` or ``station_days``."""
    closes = [r.close for r in read_log(spark, target).select("close").distinct().collect()]
    paths = [os.path.join(target, part, close) for close in closes]
    return spark.read.schema(PART_SCHEMAS[part]).parquet(*paths) if paths else spark.createDataFrame([], PART_SCHEMAS[part])


def closed_attempts(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every accepted attempt."""
    return current_attempts(read_part(spark, target, "attempts")).select(*DELIVERY_ATTEMPTS.fieldNames())


def station_day_figures(spark: SparkSession, target: str) -> DataFrame:
    """First attempts and delivered ones per station and route date, as of the last closed night."""
    changes = read_part(spark, target, "station_days")
    return changes.groupBy(*STATION_DAY).agg(*(F.sum(c).alias(c) for c in FIGURES)).filter("first_attempts > 0")


def _figures() -> Column:
    """The station-day that a version counts for and whether it was delivered; null if it counts for none."""
    counted = (F.col("attempt_number") == 1) & F.col("station_id").isNotNull()
    return F.when(counted, F.struct(*STATION_DAY, (F.col("status") == DELIVERED).cast("long").alias("delivered")))


def _classified(rows: DataFrame, packages: DataFrame, routes: DataFrame, stored: DataFrame) -> DataFrame:
    """Each different row once, with how often it came, its night and station-day, and the reason if it is set aside.

    Accepted rows also get their place among the versions of their attempt, the night of the next version and, as
    ``before``, what the attempt counted for when their night began. ``stored`` holds the versions of earlier closes, which
    are all older. Rows meet their packages first and are then dealt out by attempt once, for all that follows.
    """
    station_days = packages.select("package_id", "route_id").join(routes.select("route_id", *STATION_DAY), "route_id", "left")
    known = station_days.select("package_id", *STATION_DAY, F.lit(True).alias("known"))
    reason = F.when(F.col("attempt_time").isNull(), "no attempt time").when(F.col("known").isNull(), "unknown package")
    placed = rows.join(known, "package_id", "left").select(*rows.columns, *STATION_DAY, reason.alias("reason"))
    once = placed.repartition("attempt_id").groupBy(*placed.columns).agg(F.count(F.lit(1)).alias("times"))

    touched = stored.join(rows.select("attempt_id").distinct(), "attempt_id", "left_semi")
    earlier = current_attempts(touched).select("attempt_id", F.struct(_figures().alias("figures")).alias("earlier"))
    versions = Window.partitionBy("attempt_id", F.col("reason").isNull())
    by_time, nights_before = versions.orderBy("recorded_at"), versions.orderBy(F.unix_date("night")).rangeBetween(Window.unboundedPreceding, -1)
    last_before = F.max(F.struct("recorded_at", _figures().alias("figures"))).over(nights_before)
    return (
        once.withColumn("night", F.to_date("recorded_at")).join(earlier, "attempt_id", "left")
        .withColumn("place", F.row_number().over(by_time) + F.col("earlier").isNotNull().cast("int"))
        .withColumn("next_night", F.lead("night").over(by_time))
        .withColumn("last_before", last_before)
        .withColumn("before", F.when(F.col("last_before").isNull(), F.col("earlier.figures")).otherwise(F.col("last_before.figures")))
        .drop("earlier", "last_before")
    )


def _changes(accepted: DataFrame) -> DataFrame:
    """``station_id, route_date, night`` and the change in figures, from each attempt's last version of each night."""
    last = accepted.filter("next_night IS NULL OR next_night > night").withColumn("after", _figures())
    step = lambda side, sign: F.struct(F.col(side).alias("place"), F.lit(sign).cast("long").alias("sign"))
    moved = last.select("night", F.explode(F.array(step("after", 1), step("before", -1))).alias("step")).filter("step.place IS NOT NULL")
    sums = moved.groupBy("step.place.station_id", "step.place.route_date", "night").agg(
        F.sum("step.sign").alias("first_attempts"), F.sum(F.col("step.sign") * F.col("step.place.delivered")).alias("delivered"))
    return sums.filter("first_attempts <> 0 OR delivered <> 0")


def close_nights(attempts: DataFrame, packages: DataFrame, routes: DataFrame, target: str, until=None) -> DataFrame:
    """Close the nights of the feed after the last closed one, up to the date ``until`` if given, and return the log.

    A night is the calendar date of ``recorded_at``. Of identical rows one is kept. Rows without an attempt time or with
    an unknown package are set aside, and the others accepted; an attempt's latest accepted row is current. The log
    counts, per night, all rows received, copies, rows set aside, new attempts, corrections, and station-days counted
    on an earlier night whose first attempts or deliveries changed. Closing a night again changes nothing.
    """
    spark = attempts.sparkSession
    night = F.to_date("recorded_at")
    last_closed = read_log(spark, target).agg(F.max("night")).first()[0]
    rows = attempts.select(*DELIVERY_ATTEMPTS.fieldNames())
    if last_closed is not None:  # compared as a time too, so that the scan can skip older row groups
        rows = rows.filter((F.col("recorded_at") >= F.lit(last_closed).cast("timestamp")) & (night > F.lit(last_closed)))
    if until is not None:
        rows = rows.filter(night <= F.lit(until))

    close = f"close-{uuid.uuid4().hex[:12]}"

    def written(frame: DataFrame, part: str) -> DataFrame:
        path = os.path.join(target, part, close)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    batch = written(_classified(rows, packages, routes, read_part(spark, target, "attempts")), "received")
    if batch.isEmpty():
        return read_log(spark, target).select("night", *COUNTS)
    written(batch.filter("reason IS NOT NULL").select(*rows.columns, "night", "reason"), "set_aside")
    accepted = batch.filter("reason IS NULL")
    written(accepted.filter("next_night IS NULL").select(*rows.columns, "night", *STATION_DAY), "attempts")

    earlier = read_part(spark, target, "station_days").groupBy(*STATION_DAY).agg(F.min("night").alias("counted_since"))
    changes = written(_changes(accepted).select(*STATION_DAY, "night", *FIGURES), "station_days")
    since = earlier.unionByName(changes.select(*STATION_DAY, F.col("night").alias("counted_since")))
    since = since.groupBy(*STATION_DAY).agg(F.min("counted_since").alias("counted_since"))
    restated = changes.join(since, STATION_DAY).filter("night > counted_since").groupBy("night").agg(F.count(F.lit(1)).alias("restated"))

    kept = F.col("reason").isNull()
    received = batch.groupBy("night").agg(
        F.sum("times").alias("received"), F.sum(F.col("times") - 1).alias("copies"), F.count("reason").alias("set_aside"),
        F.count_if(kept & (F.col("place") == 1)).alias("new_attempts"), F.count_if(kept & (F.col("place") > 1)).alias("corrections"))
    log = received.join(restated, "night", "left").fillna(0, COUNTS)
    log.select("night", *COUNTS, F.lit(close).alias("close")).coalesce(1).write.mode("append").parquet(os.path.join(target, "log"))
    return read_log(spark, target).select("night", *COUNTS)


def nightly_close(spark: SparkSession, folder: str) -> DataFrame:
    """Job: close the first half of the feed's days, then resume and close the rest."""
    tables = load_tables(spark, folder)
    target = run_folder(spark, "nightly_close")
    first, last = tables.delivery_attempts.agg(F.to_date(F.min("recorded_at")), F.to_date(F.max("recorded_at"))).first()
    own = (tables.delivery_attempts, tables.packages, tables.routes, target)
    if first is not None:
        close_nights(*own, until=first + (last - first) / 2)
    return close_nights(*own)
