"""Reductions of the delivery-attempt feed.

The feed holds re-sent exact copies and later corrections of the same
attempt. Almost every analysis works on *current attempts*: per attempt_id,
the row with the latest recorded_at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators._sql import CURRENT_ATTEMPTS_CTE
from depotflow.schema import DELIVERED


def current_attempts(attempts: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per attempt_id: the version with the greatest recorded_at.

    Rows sharing attempt_id and recorded_at are identical copies, so which
    one wins a tie does not matter. The filter on row_number() = 1 lets Spark
    plan a partial group limit before the shuffle, so each map task sends at
    most one row per attempt_id, however many copies the feed repeats.
    Columns the caller does not use are pruned below the window.

    ``within`` names columns that are functions of attempt_id (such as a
    storage bucket); the window is then clustered by them as well, so data
    already partitioned by those columns is not shuffled again.
    """
    latest_first = Window.partitionBy(*within, "attempt_id").orderBy(F.col("recorded_at").desc())
    return attempts.withColumn("_version", F.row_number().over(latest_first)).where("_version = 1").drop("_version")


CURRENT_ATTEMPTS_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE}
SELECT * FROM cur
"""


def distinct_rows(attempts: DataFrame) -> DataFrame:
    """Feed rows with exact copies collapsed.

    Rows equal in attempt_id and recorded_at are copies, so those two columns
    identify a row; deduplicating on them shuffles only the key, not the
    whole row, for the comparison.
    """
    return attempts.dropDuplicates(["attempt_id", "recorded_at"])


def attempt_corrections(attempts: DataFrame) -> DataFrame:
    """Attempts that arrived in two or more versions, with first and current values.

    Input is the raw feed. Aggregates min/max of a (recorded_at, status,
    reason) struct per attempt_id; partial aggregation keeps the shuffle at
    one row per attempt_id per map task.
    """
    version = F.struct("recorded_at", "status", "failure_reason")
    per_attempt = attempts.groupBy("attempt_id").agg(
        F.count_distinct("recorded_at").alias("versions"),
        F.min(version).alias("_first"),
        F.max(version).alias("_last"),
    )
    return per_attempt.where("versions >= 2").select(
        "attempt_id",
        "versions",
        F.col("_first.recorded_at").alias("first_recorded_at"),
        F.col("_last.recorded_at").alias("last_recorded_at"),
        F.col("_first.status").alias("first_status"),
        F.col("_first.failure_reason").alias("first_reason"),
        F.col("_last.status").alias("current_status"),
        F.col("_last.failure_reason").alias("current_reason"),
    )


ATTEMPT_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT attempt_id, recorded_at, status, failure_reason FROM delivery_attempts),
r AS (
    SELECT *, row_number() OVER (PARTITION BY attempt_id ORDER BY recorded_at) AS a,
              row_number() OVER (PARTITION BY attempt_id ORDER BY recorded_at DESC) AS z,
              count(*) OVER (PARTITION BY attempt_id) AS versions
    FROM d
)
SELECT f.attempt_id, f.versions::BIGINT AS versions,
       f.recorded_at AS first_recorded_at, l.recorded_at AS last_recorded_at,
       f.status AS first_status, f.failure_reason AS first_reason,
       l.status AS current_status, l.failure_reason AS current_reason
FROM r f JOIN r l ON f.attempt_id = l.attempt_id AND f.a = 1 AND l.z = 1
WHERE f.versions >= 2
"""


def attempt_sequence_breaks(attempts: DataFrame, packages: DataFrame) -> DataFrame:
    """Current attempts that can't follow from the other attempts of their package, one row per rule broken.

    A package is tried again only after a failure, with numbers rising by one and in order of time:
    ``missing_previous`` (no attempt has the number one lower), ``after_delivery`` (a lower number was delivered),
    ``time_reversed`` (a lower number has a later time). Attempts with equal numbers are not compared, which the
    windows' value ranges say directly. Attempts on unknown packages drop before anything is sorted, and with them
    the placeholder id that so many attempts share.
    """
    by_number = Window.partitionBy("package_id").orderBy("attempt_number")
    lower = by_number.rangeBetween(Window.unboundedPreceding, -1)
    previous = F.count(F.lit(1)).over(by_number.rangeBetween(-1, -1))
    rules = F.array(
        F.when((F.col("attempt_number") > 1) & (previous == 0), "missing_previous"),
        F.when(F.max(F.col("status") == DELIVERED).over(lower), "after_delivery"),
        F.when(F.max("attempt_time").over(lower) > F.col("attempt_time"), "time_reversed"),
    )
    return (
        attempts.join(packages.select("package_id"), "package_id", "left_semi")
        .withColumn("rules", F.array_compact(rules))
        .select("attempt_id", F.explode("rules").alias("rule"), "package_id", "attempt_number")
    )


ATTEMPT_SEQUENCE_BREAKS_SQL = f"""
WITH {CURRENT_ATTEMPTS_CTE},
known AS (SELECT * FROM cur WHERE package_id IN (SELECT package_id FROM packages)),
earlier AS (
    SELECT a.attempt_id, b.attempt_number = a.attempt_number - 1 AS is_previous, b.status = 'delivered' AS delivered,
           b.attempt_time > a.attempt_time AS later
    FROM known a JOIN known b ON b.package_id = a.package_id AND b.attempt_number < a.attempt_number
),
broken AS (
    SELECT attempt_id, 'missing_previous' AS rule FROM known WHERE attempt_number > 1
        AND attempt_id NOT IN (SELECT attempt_id FROM earlier WHERE is_previous)
    UNION ALL SELECT DISTINCT attempt_id, 'after_delivery' FROM earlier WHERE delivered
    UNION ALL SELECT DISTINCT attempt_id, 'time_reversed' FROM earlier WHERE later
)
SELECT attempt_id, rule, package_id, attempt_number FROM broken JOIN known USING (attempt_id)
"""
