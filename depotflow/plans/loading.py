"""Loading and writing jobs over a folder of delivery tables.

Each job writes into a fresh run folder under the session's shared
checkpoint folder and returns what it reads back, so a run can be checked
against its input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.quality import (
    TEXT_DOMAINS,
    conform_table,
    quarantined,
    validate_attempts,
    values_outside_domains,
)
from depotflow.plans.workspace import ensure_checkpoint_dir, run_folder
from depotflow.sources import writers
from depotflow.sources.tables import load_tables, table_path


def load_typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Typed copy of the five tables, attempts reduced to current; read-back counts."""
    return writers.load_typed_tables(spark, folder, run_folder(spark, "load_typed_tables"))


def write_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Write all five tables to one target twice; the second run must replace the first."""
    target = run_folder(spark, "write_replace")
    tables = load_tables(spark, folder)
    writers.write_replace(tables, target)
    return writers.counts_frame(spark, writers.write_replace(tables, target))


def write_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all five tables, dimensions first, into an empty target; read-back counts."""
    target = run_folder(spark, "write_append")
    return writers.counts_frame(spark, writers.write_append(load_tables(spark, folder), target))


def daily_attempt_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed day by day; the run stops half way and restarts from its log."""
    target = run_folder(spark, "daily_attempt_append")
    attempts = load_tables(spark, folder).delivery_attempts
    days = attempts.selectExpr("to_date(recorded_at) AS d").distinct().count()
    writers.daily_attempt_append(attempts, target, stop_after=days // 2)
    return writers.daily_attempt_append(attempts, target)


def upsert_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed day by day into a target keyed by attempt_id, with a restart half way."""
    ensure_checkpoint_dir(spark)
    target = run_folder(spark, "upsert_attempts")
    attempts = load_tables(spark, folder).delivery_attempts
    days = attempts.selectExpr("to_date(recorded_at) AS d").distinct().count()
    writers.upsert_attempts(attempts, target, stop_after=days // 2)
    return writers.upsert_attempts(attempts, target)


def write_join_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Routes by date, packages bucketed by route, attempts bucketed by package."""
    t = load_tables(spark, folder)
    return writers.write_join_layout(t.routes, t.packages, t.delivery_attempts, run_folder(spark, "write_join_layout"))


def quarantine_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Split distinct feed rows into a clean table and a quarantine table with the broken rule.

    One write puts every row in the part it belongs to, so the feed is checked once.
    """
    target = run_folder(spark, "quarantine_attempts")
    t = load_tables(spark, folder)
    part = F.when(F.col("rule").isNull(), "clean").otherwise("quarantine")
    validate_attempts(t.delivery_attempts, t.packages).withColumn("part", part).write.partitionBy("part").parquet(target)
    columns = t.delivery_attempts.schema.add("rule", "string").add("part", "string")
    return quarantined(spark.read.schema(columns).parquet(target).where("part = 'quarantine'"))


def conform_domain_values(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables that have documented text domains anew, misspelt values repaired; report what was outside."""
    target = run_folder(spark, "conform_domain_values")
    tables = load_tables(spark, folder)
    reports = []
    for name, domains in TEXT_DOMAINS.items():
        table = getattr(tables, name)
        writers.write_table(conform_table(table, domains), table_path(target, name))
        reports.append(values_outside_domains(table, name, domains))
    return reduce(DataFrame.unionByName, reports)
