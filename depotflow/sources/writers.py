"""Writing the delivery tables: typed loads, repeatable replaces, day-by-day
appends, merges keyed by attempt_id and join-friendly layouts.

Every write goes through Spark's file commit protocol, so a table is either
fully written or not visible. Jobs that work in batches write each batch to
a place of its own and, on restart, skip those whose write has committed; a
batch that is redone replaces itself, so replaying one never duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.operators.attempts import current_attempts
from depotflow.schema import DELIVERY_ATTEMPTS, TABLE_NAMES
from depotflow.sources.tables import Tables, read_table, table_path


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: tuple[str, ...] = (), replace_partitions: bool = False) -> None:
    """Write ``df`` to ``path``; ``mode`` is Spark's save mode.

    With ``replace_partitions`` an overwrite replaces only the partitions that
    ``df`` holds rows for (dynamic partition overwrite) and keeps the rest.
    """
    writer = df.write.mode(mode).format(fmt)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_back_count(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> int:
    return read_table(spark, path, name, fmt).count()


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """(table_name, rows) rows as a DataFrame; a handful of rows, one per table."""
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def load_typed_tables(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                      keep_versions: bool = False) -> DataFrame:
    """Read the five tables with declared schemas and write one typed Parquet table each.

    Attempts are written as current attempts (latest version per
    attempt_id), or with all versions and copies if ``keep_versions``. Writes replace the target, so a rerun gives the same tables.
    Returns (table_name, rows) counted from the written tables.
    """
    counts = []
    for name in TABLE_NAMES:
        df = read_table(spark, table_path(source, name, fmt), name, fmt)
        if name == "delivery_attempts" and not keep_versions:
            df = current_attempts(df)
        out = table_path(target, name)
        write_table(df, out)
        counts.append((name, read_back_count(spark, out, name)))
    return counts_frame(spark, counts)


def write_replace(tables: Tables, target: str) -> list[tuple[str, int]]:
    """Rewrite each table in full under ``target``, replacing what it held."""
    spark = tables.delivery_stations.sparkSession
    counts = []
    for name, df in tables.items():
        out = table_path(target, name)
        write_table(df, out, mode="overwrite")
        counts.append((name, read_back_count(spark, out, name)))
    return counts


def write_append(tables: Tables, target: str) -> list[tuple[str, int]]:
    """Append each table to its table under ``target``, dimensions first, and
    count what each holds afterwards.

    An append adds files beside those already there, so running it twice on
    the same target doubles every table; a repeatable load uses
    ``write_replace`` instead.
    """
    spark = tables.delivery_stations.sparkSession
    counts = []
    for name, df in tables.items():
        out = table_path(target, name)
        write_table(df, out, mode="append")
        counts.append((name, read_back_count(spark, out, name)))
    return counts


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished: Spark then leaves a ``_SUCCESS`` file."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def stage_by_recorded_date(attempts: DataFrame, staging: str) -> DataFrame:
    """Write the feed partitioned by calendar date of recorded_at, unless an earlier run of the same load has.

    Later batches then read one date partition each (partition pruning)
    instead of scanning the whole feed per batch.
    """
    if not committed(attempts.sparkSession, staging):
        # Few files a day, but large days are spread over several tasks.
        dated = attempts.withColumn("batch_date", F.to_date("recorded_at")).hint("rebalance", "batch_date")
        write_table(dated, staging, mode="overwrite", partition_by=("batch_date",))
    return attempts.sparkSession.read.parquet(staging)


def batch_sizes(staged: DataFrame) -> list[tuple]:
    """(batch_date, rows) per recorded day, in date order: one small row per day."""
    return [tuple(r) for r in staged.groupBy("batch_date").count().orderBy("batch_date").collect()]


def daily_attempt_append(attempts: DataFrame, target: str, stop_after: int | None = None) -> DataFrame:
    """Append the feed to ``target`` one recorded day at a time.

    The target is partitioned by batch_date, and each day is one write job
    with dynamic partition overwrite: the day's partition becomes visible
    only when its job commits, and a day written again replaces itself
    instead of adding rows. The committed days are therefore the partitions
    the target holds, and a restart skips them. ``stop_after`` stops after
    that many new batches (to exercise restarts).
    Returns batch_date, rows_appended and total_rows (rows in the target
    after that batch), counted from the target.
    """
    spark = attempts.sparkSession
    data_path = os.path.join(target, "data")
    staged = stage_by_recorded_date(attempts, os.path.join(target, "_staging"))
    done = set()
    if _exists(spark, data_path):
        done = {r[0] for r in spark.read.parquet(data_path).select("batch_date").distinct().collect()}
    applied = 0
    for day, _ in batch_sizes(staged):
        if day in done:
            continue
        if stop_after is not None and applied >= stop_after:
            break
        batch = staged.where(F.col("batch_date") == F.lit(day))
        write_table(batch, data_path, mode="overwrite", partition_by=("batch_date",), replace_partitions=True)
        applied += 1
    return appended_batches(spark, target)


def appended_batches(spark: SparkSession, target: str) -> DataFrame:
    """Per committed batch: rows it appended and the target's size after it."""
    per_batch = (
        spark.read.parquet(os.path.join(target, "data"))
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("rows_appended"))
    )
    # One row per recorded day, so this running total runs over a small input.
    so_far = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.withColumn("total_rows", F.sum("rows_appended").over(so_far))


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """The attempt rows appended so far, in the feed's eight columns."""
    return spark.read.parquet(os.path.join(target, "data")).select(*DELIVERY_ATTEMPTS.fieldNames())


def stage_latest_by_recorded_date(attempts: DataFrame, staging: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """Like ``stage_by_recorded_date``, with only the latest version of each attempt per day.

    A day is dealt to several tasks by attempt_id, so that one shuffle serves both the comparison and the layout.
    """
    if not committed(attempts.sparkSession, staging):
        dated = attempts.withColumn("batch_date", F.to_date("recorded_at"))
        rows, days = dated.agg(F.count(F.lit(1)), F.count_distinct("batch_date")).first()
        share = F.pmod(F.xxhash64("attempt_id"), F.lit(1 + rows // (rows_per_task * max(1, days))))
        dealt = dated.withColumn("_share", share).repartition("batch_date", "_share")
        latest = current_attempts(dealt, within=("batch_date", "_share")).drop("_share")
        write_table(latest, staging, mode="overwrite", partition_by=("batch_date",))
    return attempts.sparkSession.read.parquet(staging)


def upsert_attempts(attempts: DataFrame, target: str, fold_every: int = 30, stop_after: int | None = None) -> DataFrame:
    """Merge the feed into ``target`` keyed by attempt_id, one recorded day per batch.

    A batch writes the latest version of each of its attempts to a folder of its own, and readers merge: of all
    committed versions the one with the greatest recorded_at is current. So no batch rewrites what earlier ones stored.
    The versions of every ``fold_every`` batches are folded into one table, so that a reader merges few. Earlier folds
    stay as they are, so each version is folded once however long the feed. A
    folder counts once its write has committed; one cut short is written again by a restart, which resumes after the
    last committed batch. Returns the target's current rows.
    """
    spark = attempts.sparkSession
    staged = stage_latest_by_recorded_date(attempts, os.path.join(target, "_staging"))
    days = [day for day, _ in batch_sizes(staged)]
    version = {day: os.path.join(target, "versions", str(day)) for day in days}
    fold = {day: os.path.join(target, "folds", str(day)) for day in days[fold_every - 1::fold_every]}

    def current(start: int, until: int) -> DataFrame:
        """Merge of the batches from ``start`` up to ``until``, read from their folds where these are committed."""
        paths = []
        for first in range(start, until, fold_every):
            span = days[first:min(first + fold_every, until)]
            folded = span[-1] in fold and committed(spark, fold[span[-1]])
            paths += [fold[span[-1]]] if folded else [version[day] for day in span]
        return current_attempts(spark.read.schema(DELIVERY_ATTEMPTS).parquet(*paths))

    applied = 0
    for i, day in enumerate(days):
        if not committed(spark, version[day]):
            if stop_after is not None and applied >= stop_after:
                days = days[:i]
                break
            batch = staged.where(F.col("batch_date") == F.lit(day)).select(*DELIVERY_ATTEMPTS.fieldNames())
            write_table(batch, version[day], mode="overwrite")
            applied += 1
        if day in fold and not committed(spark, fold[day]):
            write_table(current(i + 1 - fold_every, i + 1), fold[day], mode="overwrite")
    return current(0, len(days)) if days else spark.createDataFrame([], DELIVERY_ATTEMPTS)


def write_join_layout(routes: DataFrame, packages: DataFrame, attempts: DataFrame, target: str,
                      rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Write routes, packages and current attempts laid out for their joins.

    Routes are partitioned by route_date and sorted by station_id within each
    date. Packages are bucketed by route_id and attempts by package_id, each
    sorted on its key, and registered as tables, so that a join on those keys
    plans without an exchange of the stored table. Buckets grow in number with
    the tables, to about ``rows_per_bucket`` rows each. Attempts on unknown
    packages (many share the placeholder id) lie in a partition of their own,
    ``known_package = false``: joins to packages can leave out that hot bucket.
    Returns table_name, rows read back and the number of route_date partitions
    (null for the bucketed tables).
    """
    spark = routes.sparkSession
    routes_path = os.path.join(target, "routes")
    # Ranges split a large date over several tasks and keep its stations in order.
    (routes.repartitionByRange("route_date", "station_id").sortWithinPartitions("route_date", "station_id")
     .write.mode("overwrite").partitionBy("route_date").parquet(routes_path))

    suffix = os.path.basename(target.rstrip("/")).replace("-", "_")

    def write_bucketed(df: DataFrame, rows: int, key: str, spread: Column, name: str, table: str, *partitions: str) -> None:
        buckets = 1 << max(3, (rows // rows_per_bucket).bit_length())
        writer = df.repartition(buckets, spread).write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer.option("path", os.path.join(target, name)).saveAsTable(table)

    known = packages.select("package_id", F.lit(True).alias("known_package"))
    flagged = current_attempts(attempts).join(known, "package_id", "left").fillna(False, ["known_package"])
    # A task writes one bucket of known packages; the rows of unknown ones are spread over all tasks.
    spread = F.when(F.col("known_package"), F.col("package_id")).otherwise(F.col("attempt_id"))
    by_route, by_package = f"packages_by_route_{suffix}", f"attempts_by_package_{suffix}"
    write_bucketed(packages, packages.count(), "route_id", F.col("route_id"), "packages", by_route)
    write_bucketed(flagged, attempts.count(), "package_id", spread, "delivery_attempts", by_package, "known_package")
    stored_routes = spark.read.parquet(routes_path)
    rows = [
        ("routes", stored_routes.count(), stored_routes.select("route_date").distinct().count()),
        ("packages", spark.table(by_route).count(), None),
        ("delivery_attempts", spark.table(by_package).count(), None),
    ]
    return spark.createDataFrame(rows, "table_name string, rows bigint, partitions bigint")
