"""Data-quality checks and schema constraints.

Spark's file sources enforce neither keys, uniqueness nor references, so
each declared constraint becomes a counting job. The checks read the tables
as given: copies and corrections of attempts count as separate rows.

Joins against the attempt feed first reduce it to one row per distinct
package_id (with its row count where needed), so the placeholder package id,
which can hold a large share of the feed, is collapsed by map-side partial
aggregation before any shuffle.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.expressions import minutes_between, pct, round_half_away
from depotflow.operators._sql import CURRENT_ATTEMPTS_CTE, rnd
from depotflow.schema import (
    DELIVERED,
    FAILED,
    FAILURE_REASONS,
    FOREIGN_KEYS,
    NULLABLE_COLUMNS,
    PLACEHOLDER_PACKAGE_ID,
    PRIMARY_KEYS,
    SCHEMAS,
    SERVICE_TYPES,
    STATUSES,
    TABLE_NAMES,
    VALUE_DOMAINS,
    ZONE_TYPES,
)
from depotflow.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def dq_row_counts(tables: Tables) -> DataFrame:
    """Row count of each of the five tables; an empty table gives 0."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
         for name, df in tables.items()]
    )


DQ_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS \"rows\" FROM {n}" for n in TABLE_NAMES
)


def dq_orphan_packages(packages: DataFrame, routes: DataFrame) -> DataFrame:
    """Package rows whose route_id names no route; a null route_id is an orphan."""
    route_ids = routes.select("route_id").distinct()
    return packages.select("route_id").join(route_ids, "route_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_packages")
    )


DQ_ORPHAN_PACKAGES_SQL = """
SELECT count(*)::BIGINT AS orphan_packages FROM packages p
WHERE p.route_id IS NULL OR NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_id = p.route_id)
"""


def dq_packages_without_attempts(packages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Package rows whose package_id appears in no attempt row."""
    attempted = attempts.select("package_id").distinct()
    return packages.select("package_id").join(attempted, "package_id", "left_anti").agg(
        F.count(F.lit(1)).alias("packages_without_attempts")
    )


DQ_PACKAGES_WITHOUT_ATTEMPTS_SQL = """
SELECT count(*)::BIGINT AS packages_without_attempts FROM packages p
WHERE p.package_id IS NULL OR NOT EXISTS (SELECT 1 FROM delivery_attempts a WHERE a.package_id = p.package_id)
"""


def dq_status_reason_consistency(attempts: DataFrame) -> DataFrame:
    """Delivered rows with a reason and failed rows without one; null on empty input."""
    return attempts.agg(
        F.sum(F.when((F.col("status") == DELIVERED) & F.col("failure_reason").isNotNull(), 1).otherwise(0))
        .cast("long").alias("delivered_with_reason"),
        F.sum(F.when((F.col("status") == FAILED) & F.col("failure_reason").isNull(), 1).otherwise(0))
        .cast("long").alias("failed_without_reason"),
    )


DQ_STATUS_REASON_CONSISTENCY_SQL = """
SELECT sum(CASE WHEN status = 'delivered' AND failure_reason IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS delivered_with_reason,
       sum(CASE WHEN status = 'failed' AND failure_reason IS NULL THEN 1 ELSE 0 END)::BIGINT AS failed_without_reason
FROM delivery_attempts
"""


def repeated_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Value combinations of ``columns`` held by two or more rows, with their count n.

    Nulls group together, as in GROUP BY.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def dq_duplicate_attempts(attempts: DataFrame) -> DataFrame:
    """(package_id, attempt_number) pairs held by more than one attempt row."""
    return repeated_values(attempts, ["package_id", "attempt_number"])


DQ_DUPLICATE_ATTEMPTS_SQL = """
SELECT package_id, attempt_number, count(*)::BIGINT AS n FROM delivery_attempts
GROUP BY 1, 2 HAVING count(*) > 1
"""


def check_unique(stations: DataFrame, columns: tuple[str, ...] = ("station_code",)) -> DataFrame:
    """Values of a unique column (station_code by default) held by two or more rows."""
    return repeated_values(stations, list(columns))


CHECK_UNIQUE_SQL = """
SELECT station_code, count(*)::BIGINT AS n FROM delivery_stations GROUP BY 1 HAVING count(*) > 1
"""


def check_primary_keys(tables: Tables) -> DataFrame:
    """Per table key: null keys plus surplus rows of repeated keys.

    Equals row count minus distinct non-null keys; the distinct count is a
    two-phase aggregation, partial per map task.
    """
    frames = []
    for name, df in tables.items():
        key = PRIMARY_KEYS[name]
        frames.append(
            df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), "violations"
            )
        )
    return _union(frames)


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{k}' AS column_name, (count(*) - count(DISTINCT {k}))::BIGINT AS violations FROM {n}"
    for n, k in PRIMARY_KEYS.items()
)


def not_null_columns(tables: Tables) -> list[tuple[str, str]]:
    """(table, column) pairs declared not null, keys and nullable columns excluded."""
    pairs = []
    for name, df in tables.items():
        skip = {PRIMARY_KEYS[name], *NULLABLE_COLUMNS.get(name, ())}
        pairs.extend((name, c) for c in df.columns if c not in skip)
    return pairs


def check_not_null(tables: Tables) -> DataFrame:
    """Nulls per checked column: one aggregation per table, unpivoted to rows."""
    frames = []
    checked = not_null_columns(tables)
    for name, df in tables.items():
        cols = [c for t, c in checked if t == name]
        counts = df.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(c) for c in cols])
        counts = counts.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in cols])
        frames.append(
            counts.unpivot([], cols, "column_name", "violations").select(
                F.lit(name).alias("table_name"), "column_name", "violations"
            )
        )
    return _union(frames)


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count_if({f.name} IS NULL)::BIGINT AS violations FROM {t}"
    for t, schema in SCHEMAS.items()
    for f in schema.fields
    if f.name != PRIMARY_KEYS[t] and f.name not in NULLABLE_COLUMNS.get(t, ())
)


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Rows whose non-null reference matches no row of the referenced key.

    The referring side is first counted per distinct value, so only distinct
    values meet the anti join and a hot value costs one row.
    """
    frames = []
    for table, column, ref_table, ref_column in FOREIGN_KEYS:
        refs = (
            getattr(tables, table).where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        )
        targets = getattr(tables, ref_table).select(F.col(ref_column).alias("_k")).distinct()
        frames.append(
            refs.join(targets, "_k", "left_anti")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations")
        )
    return _union(frames)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS violations FROM {t} x "
    f"WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {rt} y WHERE y.{rc} = x.{c})"
    for t, c, rt, rc in FOREIGN_KEYS
)


def check_value_domains(tables: Tables) -> DataFrame:
    """Non-null values outside each documented domain (exact comparison), one pass per table."""
    frames = []
    for table in dict.fromkeys(t for t, _, _ in VALUE_DOMAINS):
        domains = {column: allowed for t, column, allowed in VALUE_DOMAINS if t == table}
        counts = getattr(tables, table).agg(*[
            F.count(F.when(~F.col(c).isin(*allowed), 1)).alias(c) for c, allowed in domains.items()])
        frames.append(counts.unpivot([], list(domains), "column_name", "violations")
                      .select(F.lit(table).alias("table_name"), "column_name", "violations"))
    return _union(frames)


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)


CHECK_VALUE_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count_if({c} IS NOT NULL AND {c} NOT IN ({_in_list(v)}))::BIGINT AS violations FROM {t}"
    for t, c, v in VALUE_DOMAINS
)


# Quarantine rules, in the order they are checked; the first broken one is reported.
QUARANTINE_RULES = ("unknown_package", "missing_time", "bad_attempt_number", "bad_status", "bad_reason")


def validate_attempts(attempts: DataFrame, packages: DataFrame) -> DataFrame:
    """Each distinct feed row with ``rule``, the first validation rule it breaks (null if none).

    Packages are joined as they are read: Spark splits the rows of an id that
    many attempts share over several tasks only if nothing stands between a
    join and the shuffles below it. So copies collapse after the join.
    """
    known = packages.select("package_id", F.lit(True).alias("_known"))
    rows = attempts.join(known, "package_id", "left").select(*attempts.columns, "_known").dropDuplicates(["attempt_id", "recorded_at"])
    status = F.col("status")
    reason = F.col("failure_reason")
    bad_reason = ((status == DELIVERED) & reason.isNotNull()) | (
        (status == FAILED) & (reason.isNull() | ~reason.isin(*FAILURE_REASONS))
    )
    rule = (
        F.when(F.col("_known").isNull(), F.lit("unknown_package"))
        .when(F.col("attempt_time").isNull(), F.lit("missing_time"))
        .when(~F.coalesce(F.col("attempt_number").isin(1, 2), F.lit(False)), F.lit("bad_attempt_number"))
        .when(~F.coalesce(status.isin(DELIVERED, FAILED), F.lit(False)), F.lit("bad_status"))
        .when(bad_reason, F.lit("bad_reason"))
    )
    return rows.withColumn("rule", rule).drop("_known")


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("rule").isNotNull()).select("attempt_id", "recorded_at", "rule")


QUARANTINE_ATTEMPTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM delivery_attempts),
k AS (SELECT DISTINCT package_id FROM packages)
SELECT attempt_id, recorded_at,
       CASE WHEN d.package_id NOT IN (SELECT package_id FROM k WHERE package_id IS NOT NULL) OR d.package_id IS NULL
                 THEN 'unknown_package'
            WHEN attempt_time IS NULL THEN 'missing_time'
            WHEN attempt_number IS NULL OR attempt_number NOT IN (1, 2) THEN 'bad_attempt_number'
            WHEN status IS NULL OR status NOT IN ('delivered', 'failed') THEN 'bad_status'
            WHEN (status = 'delivered' AND failure_reason IS NOT NULL)
              OR (status = 'failed' AND (failure_reason IS NULL OR failure_reason NOT IN ({_in_list(FAILURE_REASONS)})))
                 THEN 'bad_reason'
       END AS rule
FROM d WHERE rule IS NOT NULL
"""


def feed_lateness_by_day(attempts: DataFrame, late_after_minutes: int = 120) -> DataFrame:
    """Per attempt day: distinct feed rows, late rows and the greatest lateness in minutes."""
    rows = attempts.dropDuplicates(["attempt_id", "recorded_at"]).where(F.col("attempt_time").isNotNull())
    late = minutes_between("recorded_at", "attempt_time")
    return (
        rows.groupBy(F.to_date("attempt_time").alias("attempt_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(late > late_after_minutes, 1).otherwise(0)).cast("long").alias("late_rows"),
            F.max(late).cast("long").alias("max_lateness_minutes"),
        )
        .select("attempt_date", "rows", "late_rows", round_half_away(pct("late_rows", "rows"), 2).alias("late_pct"),
                "max_lateness_minutes")
    )


FEED_LATENESS_BY_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT attempt_id, recorded_at, attempt_time FROM delivery_attempts WHERE attempt_time IS NOT NULL),
l AS (SELECT CAST(attempt_time AS DATE) AS attempt_date,
             CAST(trunc(epoch_us(recorded_at - attempt_time) / 60000000.0) AS BIGINT) AS m FROM d)
SELECT attempt_date, count(*)::BIGINT AS "rows", count_if(m > 120)::BIGINT AS late_rows,
       {rnd("100.0 * count_if(m > 120) / count(*)", 2)} AS late_pct,
       max(m) AS max_lateness_minutes
FROM l GROUP BY 1
"""


def placeholder_label_rate_by_day(attempts: DataFrame, placeholder_id: int | None = None) -> DataFrame:
    """Per attempt day, the share of current attempts keyed with the placeholder id."""
    pid = PLACEHOLDER_PACKAGE_ID if placeholder_id is None else placeholder_id
    return (
        attempts.where(F.col("attempt_time").isNotNull())
        .groupBy(F.to_date("attempt_time").alias("attempt_date"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sum(F.when(F.col("package_id") == F.lit(pid), 1).otherwise(0)).cast("long").alias("placeholder_attempts"),
        )
        .select("attempt_date", "attempts", "placeholder_attempts",
                round_half_away(pct("placeholder_attempts", "attempts"), 2).alias("placeholder_pct"))
    )


PLACEHOLDER_LABEL_RATE_BY_DAY_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE}
SELECT CAST(attempt_time AS DATE) AS attempt_date, count(*)::BIGINT AS attempts,
       count_if(package_id = 999999999999)::BIGINT AS placeholder_attempts,
       {rnd("100.0 * count_if(package_id = 999999999999) / count(*)", 2)} AS placeholder_pct
FROM cur WHERE attempt_time IS NOT NULL GROUP BY 1
"""


# Text columns with a documented domain, by table.
TEXT_DOMAINS = {
    "delivery_stations": {"zone_type": ZONE_TYPES},
    "packages": {"service_type": SERVICE_TYPES},
    "delivery_attempts": {"status": STATUSES, "failure_reason": FAILURE_REASONS},
}


def conformed(column: str, domain: tuple[str, ...]) -> Column:
    """The domain value that a stored one misspells by case or white space; null if there is none."""
    trimmed = F.regexp_replace(column, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    value = F.translate(F.regexp_replace(trimmed, r"\p{IsWhite_Space}+", "_"), ascii_uppercase, ascii_lowercase)
    return F.when(value.isin(*domain), value)


def conform_table(df: DataFrame, domains: dict[str, tuple[str, ...]]) -> DataFrame:
    """``df`` with misspelt values of the given columns repaired; all other values, rows and copies stay."""
    return df.withColumns({c: F.coalesce(conformed(c, domain), F.col(c)) for c, domain in domains.items()})


def values_outside_domains(df: DataFrame, name: str, domains: dict[str, tuple[str, ...]]) -> DataFrame:
    """Each distinct stored value of ``df`` outside its column's domain, what it conforms to, and its rows.

    Rows are first counted per combination of the columns, so one pass over the table serves all of them.
    """
    combinations = df.groupBy(*domains).agg(F.count(F.lit(1)).alias("n"))
    found = F.explode(F.array_compact(F.array(*[
        F.when(~F.col(c).isin(*domain), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value"),
                                                 conformed(c, domain).alias("conformed_value")))
        for c, domain in domains.items()])))
    return (
        combinations.select(found.alias("v"), "n").select(F.lit(name).alias("table_name"), "v.*", "n")
        .groupBy("table_name", "column_name", "stored_value", "conformed_value").agg(F.sum("n").alias("rows"))
    )


_CONFORMED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS stored_value, "
    rf"translate(regexp_replace(regexp_replace({c}, '^[\s\pZ\x{{85}}\x0B]+|[\s\pZ\x{{85}}\x0B]+$', '', 'g'), "
    rf"'[\s\pZ\x{{85}}\x0B]+', '_', 'g'), '{ascii_uppercase}', '{ascii_lowercase}') AS v, [{_in_list(d)}] AS domain FROM {t}"
    for t, columns in TEXT_DOMAINS.items() for c, d in columns.items()
)
CONFORM_DOMAIN_VALUES_SQL = f"""
SELECT table_name, column_name, stored_value, CASE WHEN list_contains(domain, v) THEN v END AS conformed_value,
       count(*)::BIGINT AS "rows"
FROM ({_CONFORMED_VALUES_SQL}) WHERE stored_value IS NOT NULL AND NOT list_contains(domain, stored_value)
GROUP BY ALL
"""
