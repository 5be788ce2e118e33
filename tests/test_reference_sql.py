"""Each analysis job against its reference SQL, run by DuckDB on the same files.

Runs on the sf0.01 tables and on the small 'odd' copy, which holds nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from depotflow.operators import (
    attempts,
    capacity,
    drivers,
    extracts,
    failures,
    grains,
    investment,
    kpis,
    packages,
    quality,
    stations,
    survival,
    zips,
)
from depotflow.plans import jobs, loading
from tests.conftest import assert_same_rows, data_root, duck_connect

CASES = [
    (jobs.current_attempts, attempts.CURRENT_ATTEMPTS_SQL),
    (jobs.attempt_corrections, attempts.ATTEMPT_CORRECTIONS_SQL),
    (jobs.daily_station_volume, grains.DAILY_STATION_VOLUME_SQL),
    (jobs.weekly_station_volume, grains.WEEKLY_STATION_VOLUME_SQL),
    (jobs.package_outcomes, grains.PACKAGE_OUTCOMES_SQL),
    (jobs.attempts_enriched, grains.ATTEMPTS_ENRICHED_SQL),
    (jobs.kpi_first_attempt_success, kpis.KPI_FIRST_ATTEMPT_SUCCESS_SQL),
    (jobs.kpi_on_time_rate, kpis.KPI_ON_TIME_RATE_SQL),
    (jobs.kpi_weekly_volume, kpis.KPI_WEEKLY_VOLUME_SQL),
    (jobs.kpi_undelivered_rate, kpis.KPI_UNDELIVERED_RATE_SQL),
    (jobs.network_weekly_kpis, kpis.NETWORK_WEEKLY_KPIS_SQL),
    (jobs.station_scorecard, stations.STATION_SCORECARD_SQL),
    (jobs.station_capacity_utilization, stations.STATION_CAPACITY_UTILIZATION_SQL),
    (jobs.station_daily_kpis, stations.STATION_DAILY_KPIS_SQL),
    (jobs.station_week_scorecard, stations.STATION_WEEK_SCORECARD_SQL),
    (jobs.station_success_interval, stations.STATION_SUCCESS_INTERVAL_SQL),
    (jobs.overcapacity_impact, stations.OVERCAPACITY_IMPACT_SQL),
    (jobs.on_time_by_station_service, stations.ON_TIME_BY_STATION_SERVICE_SQL),
    (jobs.failure_reason_share, failures.FAILURE_REASON_SHARE_SQL),
    (jobs.failure_reasons_by_zone, failures.FAILURE_REASONS_BY_ZONE_SQL),
    (jobs.failure_rate_by_weekday, failures.FAILURE_RATE_BY_WEEKDAY_SQL),
    (jobs.reattempt_cost_by_station, failures.REATTEMPT_COST_BY_STATION_SQL),
    (jobs.reattempt_cost_by_station_week, failures.REATTEMPT_COST_BY_STATION_WEEK_SQL),
    (jobs.failure_rate_by_service_type, failures.FAILURE_RATE_BY_SERVICE_TYPE_SQL),
    (jobs.failure_rate_by_zone_weekday, failures.FAILURE_RATE_BY_ZONE_WEEKDAY_SQL),
    (jobs.success_by_attempt_hour, failures.SUCCESS_BY_ATTEMPT_HOUR_SQL),
    (jobs.top_failure_reason_by_station, failures.TOP_FAILURE_REASON_BY_STATION_SQL),
    (jobs.failure_reasons_by_station_week, failures.FAILURE_REASONS_BY_STATION_WEEK_SQL),
    (jobs.retry_delay_distribution, failures.RETRY_DELAY_DISTRIBUTION_SQL),
    (jobs.retry_outcome_by_reason, failures.RETRY_OUTCOME_BY_REASON_SQL),
    (jobs.zip_failure_hotspots, failures.ZIP_FAILURE_HOTSPOTS_SQL),
    (jobs.success_by_tenure_bucket, drivers.SUCCESS_BY_TENURE_BUCKET_SQL),
    (jobs.driver_scorecard, drivers.DRIVER_SCORECARD_SQL),
    (jobs.driver_daily_load, drivers.DRIVER_DAILY_LOAD_SQL),
    (jobs.rookie_gap_by_station, drivers.ROOKIE_GAP_BY_STATION_SQL),
    (jobs.station_wow_growth, capacity.STATION_WOW_GROWTH_SQL),
    (jobs.capacity_runway, capacity.CAPACITY_RUNWAY_SQL),
    (jobs.capacity_runway_as_of_week, capacity.CAPACITY_RUNWAY_AS_OF_WEEK_SQL),
    (jobs.station_volume_trend_forecast, capacity.STATION_VOLUME_TREND_FORECAST_SQL),
    (jobs.dq_row_counts, quality.DQ_ROW_COUNTS_SQL),
    (jobs.dq_orphan_packages, quality.DQ_ORPHAN_PACKAGES_SQL),
    (jobs.dq_packages_without_attempts, quality.DQ_PACKAGES_WITHOUT_ATTEMPTS_SQL),
    (jobs.dq_status_reason_consistency, quality.DQ_STATUS_REASON_CONSISTENCY_SQL),
    (jobs.dq_duplicate_attempts, quality.DQ_DUPLICATE_ATTEMPTS_SQL),
    (jobs.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (jobs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (jobs.check_value_domains, quality.CHECK_VALUE_DOMAINS_SQL),
    (jobs.feed_lateness_by_day, quality.FEED_LATENESS_BY_DAY_SQL),
    (jobs.placeholder_label_rate_by_day, quality.PLACEHOLDER_LABEL_RATE_BY_DAY_SQL),
    (jobs.never_delivered_packages, packages.NEVER_DELIVERED_PACKAGES_SQL),
    (jobs.unattempted_packages, packages.UNATTEMPTED_PACKAGES_SQL),
    (jobs.delivery_delay_distribution, packages.DELIVERY_DELAY_DISTRIBUTION_SQL),
    (jobs.attempt_sequence_breaks, attempts.ATTEMPT_SEQUENCE_BREAKS_SQL),
    (jobs.restated_first_attempt_success, kpis.RESTATED_FIRST_ATTEMPT_SUCCESS_SQL),
    (jobs.station_workload_by_day, stations.STATION_WORKLOAD_BY_DAY_SQL),
    (jobs.delivery_time_survival, survival.DELIVERY_TIME_SURVIVAL_SQL),
    (jobs.standing_remarks_by_zip, zips.STANDING_REMARKS_BY_ZIP_SQL),
    (jobs.capacity_investment_plan, investment.CAPACITY_INVESTMENT_PLAN_SQL),
    (jobs.share_safe_extract, extracts.SHARE_SAFE_EXTRACT_SQL),
    (loading.conform_domain_values, quality.CONFORM_DOMAIN_VALUES_SQL),
    (loading.quarantine_attempts, quality.QUARANTINE_ATTEMPTS_SQL),
    (loading.write_append, quality.DQ_ROW_COUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_duck(request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, duck_connect(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, folder_and_duck, job, sql):
    folder, con = folder_and_duck
    assert_same_rows(job(spark, folder), con, sql)
