"""Analysis jobs: each reads the delivery tables in ``folder`` and returns one result.

Every job has the signature ``job(spark, folder) -> DataFrame`` and reads
``{folder}/{table}.parquet`` with the declared schemas. Jobs over the attempt
feed reduce it to current attempts first (latest version per attempt_id).
See the operator each job calls for what the result holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators import (
    approx,
    attempts,
    capacity,
    conditions,
    drivers,
    effects,
    extracts,
    failure_rise,
    failures,
    grains,
    investment,
    kpis,
    level_shifts,
    models,
    packages,
    quality,
    regions,
    rezoning,
    route_minutes,
    route_plans,
    stations,
    survival,
    zips,
)
from depotflow.plans.workspace import run_folder
from depotflow.sources.tables import Tables, load_tables


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of its own run folder and return the table read back."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _current(t: Tables) -> DataFrame:
    return attempts.current_attempts(t.delivery_attempts)


def current_attempts(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return attempts.current_attempts(t.delivery_attempts)


def attempt_corrections(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return attempts.attempt_corrections(t.delivery_attempts)


def daily_station_volume(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return _written(grains.daily_station_volume(t.routes, t.packages), "daily_station_volume")


def weekly_station_volume(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return _written(grains.weekly_station_volume(t.routes, t.packages), "weekly_station_volume")


def package_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return _written(grains.package_outcomes(t.packages, _current(t)), "package_outcomes")


def attempts_enriched(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return _written(grains.attempts_enriched(_current(t), t.packages, t.routes, t.delivery_stations, t.drivers), "attempts_enriched")


def kpi_first_attempt_success(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return kpis.kpi_first_attempt_success(_current(t))


def kpi_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return kpis.kpi_on_time_rate(_current(t), t.packages)


def kpi_weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return kpis.kpi_weekly_volume(t.packages, t.routes)


def kpi_undelivered_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return kpis.kpi_undelivered_rate(_current(t))


def network_weekly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return kpis.network_weekly_kpis(t.routes, t.packages, _current(t))


def station_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return stations.station_scorecard(t.delivery_stations, t.routes, t.packages, _current(t))


def station_capacity_utilization(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return stations.station_capacity_utilization(t.delivery_stations, t.routes, t.packages)


def station_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return stations.station_daily_kpis(t.delivery_stations, t.routes, t.packages, _current(t))


def station_week_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return stations.station_week_scorecard(t.delivery_stations, t.routes, t.packages, _current(t))


def station_success_interval(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return stations.station_success_interval(t.delivery_stations, t.routes, t.packages, _current(t))


def overcapacity_impact(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return stations.overcapacity_impact(t.delivery_stations, t.routes, t.packages, _current(t))


def on_time_by_station_service(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return stations.on_time_by_station_service(t.delivery_stations, t.routes, t.packages, _current(t))


def failure_reason_share(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.failure_reason_share(_current(t))


def failure_reasons_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.failure_reasons_by_zone(_current(t), t.packages, t.routes, t.delivery_stations)


def failure_rate_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.failure_rate_by_weekday(_current(t))


def reattempt_cost_by_station(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.reattempt_cost_by_station(_current(t), t.packages, t.routes, t.delivery_stations)


def reattempt_cost_by_station_week(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.reattempt_cost_by_station_week(_current(t), t.packages, t.routes, t.delivery_stations)


def failure_rate_by_service_type(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.failure_rate_by_service_type(_current(t), t.packages)


def failure_rate_by_zone_weekday(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.failure_rate_by_zone_weekday(_current(t), t.packages, t.routes, t.delivery_stations)


def success_by_attempt_hour(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.success_by_attempt_hour(_current(t))


def top_failure_reason_by_station(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.top_failure_reason_by_station(_current(t), t.packages, t.routes, t.delivery_stations)


def failure_reasons_by_station_week(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.failure_reasons_by_station_week(_current(t), t.packages, t.routes, t.delivery_stations)


def retry_delay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.retry_delay_distribution(t.packages, _current(t))


def retry_outcome_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.retry_outcome_by_reason(t.packages, _current(t))


def zip_failure_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failures.zip_failure_hotspots(t.packages, _current(t))


def success_by_tenure_bucket(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return drivers.success_by_tenure_bucket(_current(t), t.packages, t.routes, t.drivers)


def driver_top_bottom_by_station(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return drivers.driver_top_bottom_by_station(_current(t), t.packages, t.routes, t.drivers, t.delivery_stations)


def driver_top_bottom_row_number(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return drivers.driver_top_bottom_row_number(_current(t), t.packages, t.routes, t.drivers, t.delivery_stations)


def driver_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return drivers.driver_scorecard(t.routes, t.packages, _current(t), t.drivers)


def driver_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return drivers.driver_daily_load(t.routes, t.packages)


def rookie_gap_by_station(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return drivers.rookie_gap_by_station(t.delivery_stations, t.routes, t.packages, _current(t), t.drivers)


def station_wow_growth(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return capacity.station_wow_growth(t.delivery_stations, t.routes, t.packages)


def capacity_runway(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return capacity.capacity_runway(t.delivery_stations, t.routes, t.packages)


def capacity_runway_as_of_week(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return capacity.capacity_runway_as_of_week(t.delivery_stations, t.routes, t.packages)


def station_volume_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return capacity.station_volume_trend_forecast(t.delivery_stations, t.routes, t.packages)


def dq_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.dq_row_counts(t)


def dq_orphan_packages(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.dq_orphan_packages(t.packages, t.routes)


def dq_packages_without_attempts(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.dq_packages_without_attempts(t.packages, t.delivery_attempts)


def dq_status_reason_consistency(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.dq_status_reason_consistency(t.delivery_attempts)


def dq_duplicate_attempts(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.dq_duplicate_attempts(t.delivery_attempts)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.check_primary_keys(t)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.check_unique(t.delivery_stations)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.check_not_null(t)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.check_foreign_keys(t)


def check_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.check_value_domains(t)


def feed_lateness_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.feed_lateness_by_day(t.delivery_attempts)


def placeholder_label_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.placeholder_label_rate_by_day(_current(t))


def never_delivered_packages(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return packages.never_delivered_packages(t.packages, t.routes, t.delivery_stations, _current(t))


def unattempted_packages(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return packages.unattempted_packages(t.packages, t.routes, t.delivery_stations, t.delivery_attempts)


def delivery_delay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return packages.delivery_delay_distribution(t.packages, _current(t))


def approx_distinct_zips_by_station(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return approx.approx_distinct_zips_by_station(t.packages, t.routes, t.delivery_stations)


def approx_route_overrun_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return approx.approx_route_overrun_quantiles(t.routes, t.delivery_stations)


def approx_feed_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return approx.approx_feed_lateness_quantiles(t.delivery_attempts)


def heavy_hitter_failure_zips(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return approx.heavy_hitter_failure_zips(t.packages, _current(t))


def audit_sample_failed_attempts(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return approx.audit_sample_failed_attempts(_current(t), t.packages, t.routes, t.delivery_stations)


def driver_success_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return models.driver_success_shrinkage(_current(t), t.packages, t.routes, t.delivery_stations)


def first_attempt_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return models.first_attempt_failure_model(_current(t), t.packages, t.routes, t.drivers, t.delivery_stations)


def station_day_failure_risk(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return models.station_day_failure_risk(_current(t), t.packages, t.routes, t.drivers, t.delivery_stations)


def driver_shrunk_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return models.driver_shrunk_rank(_current(t), t.packages, t.routes, t.delivery_stations)


def attempt_sequence_breaks(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return attempts.attempt_sequence_breaks(_current(t), t.packages)


def restated_first_attempt_success(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return kpis.restated_first_attempt_success(t.delivery_attempts, t.packages, t.routes)


def station_workload_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return stations.station_workload_by_day(t.delivery_stations, t.routes, t.packages, _current(t))


def first_attempt_failure_effects(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return effects.first_attempt_failure_effects(_current(t), t.packages, t.routes, t.drivers, t.delivery_stations)


def route_minutes_model(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return route_minutes.route_minutes_model(t.routes, t.packages, t.drivers, t.delivery_stations)


def rezone_stations(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return rezoning.rezone_stations(t.delivery_stations, t.routes, t.packages)


def delivery_time_survival(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return survival.delivery_time_survival(_current(t), t.packages, t.routes)


def volume_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return level_shifts.volume_level_shifts(t.routes, t.packages)


def failure_rise_explained(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return failure_rise.failure_rise_explained(_current(t), t.packages, t.routes, t.delivery_stations)


def failure_condition_patterns(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return conditions.failure_condition_patterns(_current(t), t.packages, t.routes, t.delivery_stations, t.drivers)


def similar_zips(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return zips.similar_zips(_current(t), t.packages)


def serving_regions(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return regions.serving_regions(t.routes, t.packages)


def standing_remarks_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return zips.standing_remarks_by_zip(_current(t), t.packages)


def capacity_investment_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return investment.capacity_investment_plan(t.delivery_stations, t.routes, t.packages)


def share_safe_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the extract as a table of its own and return it."""
    t = load_tables(spark, folder)
    return _written(extracts.share_safe_extract(t.packages, t.routes, _current(t)), "share_safe_extract")


def replan_routes_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Write which planned route each package goes to, and return the planned routes."""
    t = load_tables(spark, folder)
    plan = _written(route_plans.plan_zips(t.routes, t.packages), "planned_zips")
    _written(route_plans.planned_packages(plan, t.routes, t.packages), "planned_packages")
    return route_plans.planned_routes(plan)
