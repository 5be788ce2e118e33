"""Declared schemas, keys, value domains and constants of the delivery tables.

Files are always read with these schemas, never inferred, so that a column
that drifts in type is caught at load time rather than deep inside a join.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DELIVERY_STATIONS = StructType(
    [
        StructField("station_id", LongType()),
        StructField("station_code", StringType()),
        StructField("city", StringType()),
        StructField("zone_type", StringType()),
        StructField("daily_capacity", LongType()),
        StructField("opened_date", DateType()),
    ]
)

DRIVERS = StructType(
    [
        StructField("driver_id", LongType()),
        StructField("driver_name", StringType()),
        StructField("home_station_id", LongType()),
        StructField("hire_date", DateType()),
    ]
)

ROUTES = StructType(
    [
        StructField("route_id", LongType()),
        StructField("station_id", LongType()),
        StructField("driver_id", LongType()),
        StructField("route_date", DateType()),
        StructField("planned_stops", LongType()),
        StructField("planned_duration_min", LongType()),
        StructField("actual_duration_min", LongType()),
    ]
)

PACKAGES = StructType(
    [
        StructField("package_id", LongType()),
        StructField("route_id", LongType()),
        StructField("dest_zip", StringType()),
        StructField("service_type", StringType()),
        StructField("promised_date", DateType()),
    ]
)

DELIVERY_ATTEMPTS = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("package_id", LongType()),
        StructField("attempt_number", LongType()),
        StructField("attempt_time", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("failure_reason", StringType()),
        StructField("recorded_at", TimestampNTZType()),
        StructField("note", StringType()),
    ]
)

# Table name -> declared schema, in dependency order (dimensions first).
SCHEMAS: dict[str, StructType] = {
    "delivery_stations": DELIVERY_STATIONS,
    "drivers": DRIVERS,
    "routes": ROUTES,
    "packages": PACKAGES,
    "delivery_attempts": DELIVERY_ATTEMPTS,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Key column of each table.
PRIMARY_KEYS: dict[str, str] = {
    "delivery_stations": "station_id",
    "drivers": "driver_id",
    "routes": "route_id",
    "packages": "package_id",
    "delivery_attempts": "attempt_id",
}

# Referring column -> (referenced table, referenced column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("drivers", "home_station_id", "delivery_stations", "station_id"),
    ("routes", "station_id", "delivery_stations", "station_id"),
    ("routes", "driver_id", "drivers", "driver_id"),
    ("packages", "route_id", "routes", "route_id"),
    ("delivery_attempts", "package_id", "packages", "package_id"),
)

# Columns that may legitimately hold nulls and so are exempt from the
# not-null check (besides each table's key, which the key check covers).
NULLABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "delivery_attempts": ("failure_reason", "note"),
}

# Documented value domains.
ZONE_TYPES = ("urban", "suburban", "rural")
SERVICE_TYPES = ("standard", "prime_same_day")
ATTEMPT_NUMBERS = (1, 2)
STATUSES = ("delivered", "failed")
# Failure reasons, in the order the failure-by-zone report lays them out.
FAILURE_REASONS = (
    "customer_not_home",
    "access_problem",
    "address_issue",
    "package_damaged",
    "out_of_time",
)

VALUE_DOMAINS: tuple[tuple[str, str, tuple], ...] = (
    ("delivery_stations", "zone_type", ZONE_TYPES),
    ("packages", "service_type", SERVICE_TYPES),
    ("delivery_attempts", "attempt_number", ATTEMPT_NUMBERS),
    ("delivery_attempts", "status", STATUSES),
    ("delivery_attempts", "failure_reason", FAILURE_REASONS),
)

DELIVERED = "delivered"
FAILED = "failed"

# Package id typed in by drivers when a label cannot be read.
PLACEHOLDER_PACKAGE_ID = 999999999999

# Cost of one re-attempt, in euros.
REATTEMPT_UNIT_COST_EUR = 2.50

# Tenure bucket bounds in days and their labels.
TENURE_BOUNDS = (90, 365)
TENURE_LABELS = ("1: rookie (<90d)", "2: developing (90-365d)", "3: experienced (>1y)")
