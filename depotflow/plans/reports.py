"""The six analysis reports, run together and written out.

The attempt feed is reduced to current attempts once, written to the run
folder and read back, so all nineteen analyses share that work and none
depends on a long lineage; every result is then written under its report.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators import capacity, drivers, failures, kpis, quality, stations
from depotflow.operators.attempts import current_attempts
from depotflow.plans.workspace import run_folder
from depotflow.sources.tables import Tables, load_tables

Analysis = Callable[[Tables, DataFrame], DataFrame]

# Report -> analyses, in the order they are run. Each analysis receives the
# raw tables and the shared current attempts.
REPORTS: dict[str, dict[str, Analysis]] = {
    "quality": {
        "dq_row_counts": lambda t, cur: quality.dq_row_counts(t),
        "dq_orphan_packages": lambda t, cur: quality.dq_orphan_packages(t.packages, t.routes),
        "dq_packages_without_attempts": lambda t, cur: quality.dq_packages_without_attempts(t.packages, t.delivery_attempts),
        "dq_status_reason_consistency": lambda t, cur: quality.dq_status_reason_consistency(t.delivery_attempts),
        "dq_duplicate_attempts": lambda t, cur: quality.dq_duplicate_attempts(t.delivery_attempts),
    },
    "network": {
        "kpi_first_attempt_success": lambda t, cur: kpis.kpi_first_attempt_success(cur),
        "kpi_on_time_rate": lambda t, cur: kpis.kpi_on_time_rate(cur, t.packages),
        "kpi_weekly_volume": lambda t, cur: kpis.kpi_weekly_volume(t.packages, t.routes),
        "kpi_undelivered_rate": lambda t, cur: kpis.kpi_undelivered_rate(cur),
    },
    "stations": {
        "station_scorecard": lambda t, cur: stations.station_scorecard(t.delivery_stations, t.routes, t.packages, cur),
        "station_capacity_utilization": lambda t, cur: stations.station_capacity_utilization(
            t.delivery_stations, t.routes, t.packages),
    },
    "failures": {
        "failure_reason_share": lambda t, cur: failures.failure_reason_share(cur),
        "failure_reasons_by_zone": lambda t, cur: failures.failure_reasons_by_zone(
            cur, t.packages, t.routes, t.delivery_stations),
        "failure_rate_by_weekday": lambda t, cur: failures.failure_rate_by_weekday(cur),
        "reattempt_cost_by_station": lambda t, cur: failures.reattempt_cost_by_station(
            cur, t.packages, t.routes, t.delivery_stations),
    },
    "drivers": {
        "success_by_tenure_bucket": lambda t, cur: drivers.success_by_tenure_bucket(cur, t.packages, t.routes, t.drivers),
        "driver_top_bottom_by_station": lambda t, cur: drivers.driver_top_bottom_by_station(
            cur, t.packages, t.routes, t.drivers, t.delivery_stations),
    },
    "capacity": {
        "station_wow_growth": lambda t, cur: capacity.station_wow_growth(t.delivery_stations, t.routes, t.packages),
        "capacity_runway": lambda t, cur: capacity.capacity_runway(t.delivery_stations, t.routes, t.packages),
    },
}


def export_reports(spark: SparkSession, tables: Tables, target: str, fmt: str = "parquet") -> DataFrame:
    """Run every report over ``tables`` and write each result to ``target/report/analysis``.

    Returns (report, analysis, rows), rows counted from the written result.
    """
    shared = os.path.join(target, "_current_attempts")
    current_attempts(tables.delivery_attempts).write.mode("overwrite").parquet(shared)
    cur = spark.read.parquet(shared)
    counts = []
    for report, analyses in REPORTS.items():
        for name, analysis in analyses.items():
            out = os.path.join(target, report, name)
            analysis(tables, cur).write.mode("overwrite").format(fmt).save(out)
            counts.append((report, name, spark.read.format(fmt).load(out).count()))
    return spark.createDataFrame(counts, "report string, analysis string, rows bigint")


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Job: all six reports over the tables in ``folder``, written to a fresh run folder."""
    return export_reports(spark, load_tables(spark, folder), run_folder(spark, "report_export"))
