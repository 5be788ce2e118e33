"""Alerts for failed packages that nobody tried again in time."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.schema import FAILED
from depotflow.streaming.feed import (
    MAX_DELAY_HOURS,
    FirstVersionCounter,
    counted_attempts,
    read_feed_stream,
    replace_batch,
    run_until_caught_up,
    table_or_none,
)


def missed_retries(attempts: DataFrame, packages: DataFrame, routes: DataFrame, retry_days: int,
                   after: date | None, until: date) -> DataFrame:
    """First attempts that failed and were due again after ``after`` and by ``until``, without a later attempt in time.

    ``attempts`` are counted attempts with their ``attempt_date``. A retry is due on the ``retry_days``-th day after
    the failure, and any later attempt of the package up to the end of that day will do.
    """
    due_now = F.col("due_date") <= F.lit(until)
    if after is not None:
        due_now &= F.col("due_date") > F.lit(after)
        attempts = attempts.where(F.col("attempt_date") > F.lit(after - timedelta(days=retry_days)))
    attempts = attempts.where(F.col("attempt_date") <= F.lit(until))
    failed = attempts.where((F.col("attempt_number") == 1) & (F.col("status") == FAILED)).select(
        "attempt_id", "package_id", F.col("attempt_time").alias("failed_at"), F.date_add("attempt_date", retry_days).alias("due_date"))
    # The last try of each day: the many attempts on the placeholder package are summed before they move. The few failures
    # look it up for every day up to the due date.
    tries = attempts.groupBy("package_id", F.col("attempt_date").alias("day")).agg(F.max("attempt_time").alias("last_try"))
    columns = ["attempt_id", "package_id", "route_id", "failed_at", "due_date"]
    return (
        failed.where(due_now)
        .join(packages.select("package_id", "route_id"), "package_id")
        .select(*columns, F.explode(F.sequence(F.to_date("failed_at"), "due_date")).alias("day"))
        .join(tries, ["package_id", "day"])
        .groupBy(*columns).agg(F.max("last_try").alias("last_try"))
        .where("last_try = failed_at")
        .join(routes.select("route_id", "station_id"), "route_id", "left")
        .select("attempt_id", "package_id", "station_id", "failed_at", "due_date")
    )


def stream_missed_retries(spark: SparkSession, landing: str, workdir: str, packages: DataFrame, routes: DataFrame,
                          retry_days: int = 1, max_delay_hours: float = MAX_DELAY_HOURS) -> DataFrame:
    """Alert once for each package whose first attempt failed and that got no further attempt by the due date.

    A due date is closed when the feed has gone ``max_delay`` past its end, as no retry of that day can count any
    more. Each batch sends the alerts of the due dates that it closes. It notes how far the feed has come, so a
    stream that stops resumes with the dates still open, and a batch run again replaces its own alerts.
    """
    store, alerts, clock = (os.path.join(workdir, name) for name in ("attempts_seen", "alerts", "clock"))
    count = FirstVersionCounter(store, lambda rows, batch_id: None, max_delay_hours)

    def last_closed(latest: datetime | None) -> date | None:
        return None if latest is None else (latest - timedelta(hours=max_delay_hours)).date() - timedelta(days=1)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        count(batch, batch_id)
        replace_batch(batch.agg(F.max("recorded_at").alias("latest")).withColumn("batch_id", F.lit(batch_id)), clock, "batch_id")
        times = spark.read.schema("latest timestamp_ntz, batch_id long").parquet(clock)
        before, now = times.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))), F.max("latest")).first()
        counted = counted_attempts(spark, store)
        after, until = last_closed(before), last_closed(now)
        if counted is None or until is None or until == after:
            return
        missed = missed_retries(counted, packages, routes, retry_days, after, until)
        replace_batch(missed.withColumn("batch_id", F.lit(batch_id)), alerts, "batch_id")

    run_until_caught_up(read_feed_stream(spark, landing).writeStream.foreachBatch(on_batch), os.path.join(workdir, "_checkpoint"))
    sent = table_or_none(spark, alerts)
    if sent is None:
        return spark.createDataFrame([], "attempt_id bigint, package_id bigint, station_id bigint, failed_at timestamp_ntz, due_date date")
    return sent.drop("batch_id")
