"""Stream jobs over a landing folder of attempt-feed files.

Each function runs its stream until it has caught up with the landing
folder and returns the result so far; calling it again with the same
``workdir`` after more files have landed resumes from the checkpoint.
Metric streams write per-batch increments (additive counts) partitioned by
batch_id, and their result sums the increments, so it is exact whatever the
batch sizes or restart points.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.expressions import minutes_between, pct, round_half_away
from depotflow.schema import DELIVERED, DELIVERY_ATTEMPTS, FAILED, PLACEHOLDER_PACKAGE_ID, REATTEMPT_UNIT_COST_EUR
from depotflow.streaming.feed import (
    MAX_DELAY_HOURS,
    counted_attempts,
    counting_stream,
    read_feed_stream,
    replace_batch,
    run_until_caught_up,
    table_or_none,
    within_delay,
)


def _append_once(spark: SparkSession, rows: DataFrame, target: str, workdir: str) -> None:
    """Append each (attempt_id, recorded_at) of a stream once, in whatever order its files land.

    A batch is compared with the stored rows of its own recorded days, so nothing is dropped for being late and no
    state grows with the feed. A batch that is run again replaces its own rows.
    """
    key = ["attempt_id", "recorded_at"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh, stored = batch.dropDuplicates(key), table_or_none(spark, target)
        if stored is not None:
            first, last = batch.agg(F.min(F.to_date("recorded_at")), F.date_add(F.max(F.to_date("recorded_at")), 1)).first()
            days = [F.lit(day).cast("timestamp_ntz") for day in (first, last)]
            seen = stored.where((F.col("batch_id") != batch_id) & (F.col("recorded_at") >= days[0]) & (F.col("recorded_at") < days[1]))
            fresh = fresh.join(seen.select(*key), key, "left_anti")
        replace_batch(fresh.withColumn("batch_id", F.lit(batch_id)), target, "batch_id")

    run_until_caught_up(rows.writeStream.foreachBatch(on_batch), os.path.join(workdir, "_checkpoint"))


def stream_attempt_ingest(spark: SparkSession, landing: str, workdir: str) -> DataFrame:
    """Append each distinct (attempt_id, recorded_at) row once to a typed Parquet table.

    Corrections (later recorded_at) are further rows. The checkpoint and
    replaceable batches make restarts exactly-once.
    """
    target = os.path.join(workdir, "attempts")
    _append_once(spark, read_feed_stream(spark, landing).select(*DELIVERY_ATTEMPTS.fieldNames()), target, workdir)
    stored = table_or_none(spark, target)
    return spark.createDataFrame([], DELIVERY_ATTEMPTS) if stored is None else stored.select(*DELIVERY_ATTEMPTS.fieldNames())


def stream_late_rows_side_output(spark: SparkSession, landing: str, workdir: str,
                                 max_delay_hours: float = MAX_DELAY_HOURS) -> DataFrame:
    """Distinct feed rows too late to count (no scan time, or recorded after max_delay)."""
    target = os.path.join(workdir, "late_rows")
    late = (
        read_feed_stream(spark, landing)
        .where(~within_delay(max_delay_hours))
        .select("attempt_id", "recorded_at", "attempt_time",
                minutes_between("recorded_at", "attempt_time").alias("delay_minutes"))
    )
    _append_once(spark, late, target, workdir)
    stored = table_or_none(spark, target)
    return spark.createDataFrame([], late.schema) if stored is None else stored.select(*late.columns)


def _per_station(rows: DataFrame, packages: DataFrame, routes: DataFrame, stations: DataFrame, key: str,
                 **counts: Column) -> DataFrame:
    """Sums of ``counts`` over ``rows`` per station_code and ``key``.

    Rows are first summed per package, so that the many attempts on the placeholder package are one row in the joins,
    and the joins start from the batch: routes and stations meet only the packages that it touches.
    """
    per_package = rows.groupBy("package_id", key).agg(*[F.sum(c).alias(name) for name, c in counts.items()])
    return (
        per_package.join(packages.select("package_id", "route_id"), "package_id")
        .join(routes.select("route_id", "station_id"), "route_id")
        .join(stations.select("station_id", "station_code"), "station_id")
        .groupBy("station_code", key)
        .agg(*[F.sum(name).cast("long").alias(name) for name in counts])
    )


def _increments_writer(path: str, build):
    def on_new(rows: DataFrame, batch_id: int) -> None:
        replace_batch(build(rows).withColumn("batch_id", F.lit(batch_id)), path, "batch_id")
    return on_new


KEY_TYPES = {"station_code": "string", "attempt_date": "date", "failure_reason": "string", "window_start": "timestamp_ntz"}


def _summed(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Totals of the increments stored so far; no rows before anything was counted."""
    increments = table_or_none(spark, path)
    if increments is None:
        columns = [f"{k} {KEY_TYPES[k]}" for k in keys] + [f"{v} bigint" for v in values]
        increments = spark.createDataFrame([], ", ".join(columns))
    return increments.groupBy(*keys).agg(*[F.sum(v).cast("long").alias(v) for v in values])


def stream_first_attempt_success_by_station_day(spark: SparkSession, landing: str, workdir: str,
                                                packages: DataFrame, routes: DataFrame, stations: DataFrame,
                                                max_delay_hours: float = MAX_DELAY_HOURS) -> DataFrame:
    """First-attempt success per station and attempt day, counted as attempts arrive."""
    path = os.path.join(workdir, "increments")

    def build(rows: DataFrame) -> DataFrame:
        return _per_station(rows.where(F.col("attempt_number") == 1), packages, routes, stations, "attempt_date",
                            first_attempts=F.lit(1), delivered=F.when(F.col("status") == DELIVERED, 1).otherwise(0))

    counting_stream(spark, landing, workdir, _increments_writer(path, build), max_delay_hours)
    totals = _summed(spark, path, ["station_code", "attempt_date"], ["first_attempts", "delivered"])
    return totals.select("station_code", "attempt_date", "first_attempts", "delivered",
                         round_half_away(pct("delivered", "first_attempts"), 2).alias("success_pct"))


def stream_failure_reason_counts(spark: SparkSession, landing: str, workdir: str,
                                 max_delay_hours: float = MAX_DELAY_HOURS) -> DataFrame:
    """Failed attempts per attempt day and failure reason, counted as attempts arrive."""
    path = os.path.join(workdir, "increments")

    def build(rows: DataFrame) -> DataFrame:
        return (
            rows.where(F.col("status") == FAILED)
            .groupBy("attempt_date", "failure_reason")
            .agg(F.count(F.lit(1)).alias("failures"))
        )

    counting_stream(spark, landing, workdir, _increments_writer(path, build), max_delay_hours)
    return _summed(spark, path, ["attempt_date", "failure_reason"], ["failures"])


def stream_reattempt_cost_running(spark: SparkSession, landing: str, workdir: str,
                                  packages: DataFrame, routes: DataFrame, stations: DataFrame,
                                  unit_cost: float = REATTEMPT_UNIT_COST_EUR,
                                  max_delay_hours: float = MAX_DELAY_HOURS) -> DataFrame:
    """Second attempts per station and day with the station's running total and cost."""
    path = os.path.join(workdir, "increments")

    def build(rows: DataFrame) -> DataFrame:
        return _per_station(rows.where(F.col("attempt_number") == 2), packages, routes, stations, "attempt_date",
                            second_attempts=F.lit(1))

    counting_stream(spark, landing, workdir, _increments_writer(path, build), max_delay_hours)
    daily = _summed(spark, path, ["station_code", "attempt_date"], ["second_attempts"])
    # One row per station and day: the running window is small per station.
    to_date = Window.partitionBy("station_code").orderBy("attempt_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("second_attempts_to_date", F.sum("second_attempts").over(to_date)).select(
        "station_code", "attempt_date", "second_attempts", "second_attempts_to_date",
        round_half_away(F.col("second_attempts_to_date") * F.lit(float(unit_cost)), 0).alias("cost_to_date_eur"),
    )


def stream_placeholder_rate_hourly(spark: SparkSession, landing: str, workdir: str,
                                   placeholder_id: int = PLACEHOLDER_PACKAGE_ID,
                                   max_delay_hours: float = MAX_DELAY_HOURS) -> DataFrame:
    """Hourly share of counted attempts keyed with the placeholder package id."""
    path = os.path.join(workdir, "increments")

    def build(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(F.date_trunc("hour", "attempt_time").cast("timestamp_ntz").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.sum(F.when(F.col("package_id") == F.lit(placeholder_id), 1).otherwise(0)).alias("placeholder_attempts"))
        )

    counting_stream(spark, landing, workdir, _increments_writer(path, build), max_delay_hours)
    totals = _summed(spark, path, ["window_start"], ["attempts", "placeholder_attempts"])
    return totals.select("window_start", "attempts", "placeholder_attempts",
                         round_half_away(pct("placeholder_attempts", "attempts"), 2).alias("placeholder_pct"))


def stream_station_hourly_failure_alerts(spark: SparkSession, landing: str, workdir: str,
                                         packages: DataFrame, routes: DataFrame, stations: DataFrame,
                                         min_attempts: int = 20, threshold_pct: float = 15.0,
                                         max_delay_hours: float = MAX_DELAY_HOURS,
                                         feed_complete: bool = False) -> DataFrame:
    """Alerts for station-hours whose first-attempt failure share reaches a threshold.

    An hour is final once the feed has progressed max_delay past its end, as
    no in-time row for it can arrive later; each batch emits the alerts of
    hours that became final, once. Set ``feed_complete`` on the last run only:
    no further row can come then, so the hours still open are final too.
    """
    increments = os.path.join(workdir, "increments")
    alerts = os.path.join(workdir, "alerts")
    delay = F.expr(f"INTERVAL {int(max_delay_hours * 3600)} SECONDS")

    def totals() -> DataFrame:
        return _summed(spark, increments, ["station_code", "window_start"], ["first_attempts", "failures"])

    def emit(final_hours: DataFrame, batch_id: int) -> None:
        hot = final_hours.where(
            (F.col("first_attempts") >= min_attempts)
            & (F.col("failures") * 100.0 >= F.lit(threshold_pct) * F.col("first_attempts"))
        )
        done = table_or_none(spark, alerts)
        if done is not None:
            hot = hot.join(done.where(F.col("batch_id") != batch_id).select("station_code", "window_start"),
                           ["station_code", "window_start"], "left_anti")
        replace_batch(hot.withColumn("batch_id", F.lit(batch_id)), alerts, "batch_id")

    def on_new(rows: DataFrame, batch_id: int) -> None:
        first = rows.where(F.col("attempt_number") == 1).withColumn(
            "window_start", F.date_trunc("hour", "attempt_time").cast("timestamp_ntz"))
        inc = _per_station(first, packages, routes, stations, "window_start",
                           first_attempts=F.lit(1), failures=F.when(F.col("status") == FAILED, 1).otherwise(0))
        replace_batch(inc.withColumn("batch_id", F.lit(batch_id)), increments, "batch_id")
        progress = rows.agg(F.max("recorded_at")).first()[0]
        if progress is not None:
            ends = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + delay
            emit(totals().where(ends <= F.lit(progress)), batch_id)

    counting_stream(spark, landing, workdir, on_new, max_delay_hours)
    if feed_complete and table_or_none(spark, increments) is not None:
        emit(totals(), -1)
    done = table_or_none(spark, alerts)
    if done is None:
        return spark.createDataFrame([], "station_code string, window_start timestamp_ntz, first_attempts bigint, "
                                         "failures bigint, failure_rate_pct double")
    return done.select("station_code", "window_start", "first_attempts", "failures",
                       round_half_away(pct("failures", "first_attempts"), 2).alias("failure_rate_pct"))


def stream_driver_shift_sessions(spark: SparkSession, landing: str, workdir: str,
                                 packages: DataFrame, routes: DataFrame, gap_minutes: int = 45,
                                 max_delay_hours: float = MAX_DELAY_HOURS) -> DataFrame:
    """Driver sessions: runs of counted attempts with no gap above ``gap_minutes``.

    The stream keeps the counted attempts; sessions are cut over them per
    driver with a lag window (one driver's attempts form one window
    partition), so late-arriving rows simply join the session they belong to.
    """
    store = counting_stream(spark, landing, workdir, lambda rows, batch_id: None, max_delay_hours)
    counted = counted_attempts(spark, store)
    if counted is None:
        counted = spark.createDataFrame([], DELIVERY_ATTEMPTS)
    rows = (counted.select("package_id", "attempt_time", "status")
            .join(packages.select("package_id", "route_id"), "package_id")
            .join(routes.select("route_id", "driver_id"), "route_id"))
    by_time = Window.partitionBy("driver_id").orderBy("attempt_time")
    gap = F.expr(f"INTERVAL {int(gap_minutes) * 60} SECONDS")
    starts = F.when(
        F.lag("attempt_time").over(by_time).isNull() | (F.col("attempt_time") > F.lag("attempt_time").over(by_time) + gap), 1
    ).otherwise(0)
    sessions = rows.withColumn("_start", starts).withColumn(
        "_session", F.sum("_start").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return sessions.groupBy("driver_id", "_session").agg(
        F.min("attempt_time").alias("session_start"),
        F.max("attempt_time").alias("session_end"),
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("status") == DELIVERED, 1).otherwise(0)).cast("long").alias("delivered"),
    ).drop("_session")
