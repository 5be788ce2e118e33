"""Reading the attempt feed as a stream, and the shared counting stage.

The feed arrives as Parquet files in a landing folder, in recorded_at order.
Two kinds of stream jobs run over it:

* Row sinks (typed ingest, late-row side output) append each row once,
  compared with the stored rows of the same recorded days.
* Metric streams count each attempt once, with the values of its earliest
  recorded row, and only if that row arrived within ``max_delay`` of the
  scan. ``FirstVersionCounter`` does this per micro-batch: it keeps the
  earliest row of each attempt_id in the batch, drops ids that earlier
  batches have seen and stores the new ones, counted or not. So an attempt
  whose first row had no time, or came late, is not counted when a correction
  arrives. Each batch writes its own partition with dynamic partition
  overwrite, so a batch replayed after a failure replaces its earlier output
  and nothing is counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.schema import DELIVERY_ATTEMPTS

MAX_DELAY_HOURS = 48


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The attempt feed as a stream of Parquet files with the declared schema.

    A batch takes every file that has landed, or at most ``files_per_batch``. Only without a limit may files of one
    landing hold versions of the same attempt in any order.
    """
    reader = spark.readStream.schema(DELIVERY_ATTEMPTS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def within_delay(max_delay_hours: float = MAX_DELAY_HOURS) -> F.Column:
    """Rows with a scan time, recorded at most ``max_delay_hours`` after it."""
    seconds = int(max_delay_hours * 3600)
    return F.col("attempt_time").isNotNull() & (
        F.col("recorded_at") <= F.col("attempt_time") + F.expr(f"INTERVAL {seconds} SECONDS")
    )


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Process everything in the landing folder, then stop; resumes from ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def replace_batch(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` into the partitions it covers, replacing them (idempotent per batch)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


class FirstVersionCounter:
    """foreachBatch handler that passes on each attempt_id once, at its earliest row.

    ``on_new(rows, batch_id)`` receives the newly counted rows of a batch (the
    eight feed columns plus attempt_date) after they are committed to the
    store, and writes whatever the stream maintains.
    """

    def __init__(self, store: str, on_new: Callable[[DataFrame, int], None],
                 max_delay_hours: float = MAX_DELAY_HOURS):
        self.store = store
        self.on_new = on_new
        self.max_delay_hours = max_delay_hours

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        earliest_first = Window.partitionBy("attempt_id").orderBy("recorded_at")
        new = (
            batch.withColumn("_v", F.row_number().over(earliest_first))
            .where("_v = 1")
            .drop("_v")
            .withColumn("attempt_date", F.to_date("attempt_time"))
            .withColumn("counted", within_delay(self.max_delay_hours))
        )
        seen = table_or_none(batch.sparkSession, self.store)
        if seen is not None:
            # Only the ids of all earlier attempts are read.
            new = new.join(seen.where(F.col("batch_id") != batch_id).select("attempt_id"), "attempt_id", "left_anti")
        replace_batch(new.withColumn("batch_id", F.lit(batch_id)), self.store, "batch_id")
        counted = counted_attempts(batch.sparkSession, self.store)
        if counted is not None:
            self.on_new(counted.where(F.col("batch_id") == batch_id).drop("batch_id"), batch_id)


def counted_attempts(spark: SparkSession, store: str) -> DataFrame | None:
    """The attempts counted so far, with ``attempt_date`` and the ``batch_id`` that brought them."""
    seen = table_or_none(spark, store)
    return None if seen is None else seen.where("counted").drop("counted")


def counting_stream(spark: SparkSession, landing: str, workdir: str, on_new: Callable[[DataFrame, int], None],
                    max_delay_hours: float = MAX_DELAY_HOURS, files_per_batch: int | None = None) -> str:
    """Run a metric stream over the landing folder until it has caught up.

    Returns the store's path, to be read with ``counted_attempts``. Running it again later processes only
    files that arrived since, resuming from the checkpoint in ``workdir``.
    """
    store = os.path.join(workdir, "attempts_seen")
    handler = FirstVersionCounter(store, on_new, max_delay_hours)
    writer = read_feed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(handler)
    run_until_caught_up(writer, os.path.join(workdir, "_checkpoint"))
    return store
