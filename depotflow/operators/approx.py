"""Approximate and sampled summaries: distinct zips, overrun and lateness
quantiles, heavy-hitter zips and a per-station audit sample.

All are mergeable aggregates (sketches or partial counts) or per-group
limits, so each map task ships a bounded summary rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.expressions import minutes_between, overrun_pct
from depotflow.schema import FAILED

# HLL sketch size (log2 of buckets): relative error about 0.4%, and sketches
# stay in exact list/set mode for small cardinalities.
HLL_LG_K = 16
# Rank accuracy of percentile_approx: error at most n / accuracy ranks.
QUANTILE_ACCURACY = 10000


def approx_distinct_zips_by_station(packages: DataFrame, routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimated distinct non-null dest_zip values per station (exact text).

    Each map task sketches its own packages per route, so sketches are shuffled rather than packages, and merged
    per station.
    """
    per_route = (packages.where(F.col("dest_zip").isNotNull()).groupBy("route_id")
                 .agg(F.hll_sketch_agg("dest_zip", HLL_LG_K).alias("zips")))
    return (
        per_route.join(routes.select("route_id", "station_id"), "route_id")
        .join(stations.select("station_id", "station_code"), "station_id")
        .groupBy("station_code")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("zips")).alias("approx_distinct_zips"))
    )


APPROX_DISTINCT_ZIPS_BY_STATION_SQL = """
SELECT s.station_code, count(DISTINCT p.dest_zip)::BIGINT AS approx_distinct_zips
FROM packages p JOIN routes r ON r.route_id = p.route_id JOIN delivery_stations s ON s.station_id = r.station_id
WHERE p.dest_zip IS NOT NULL GROUP BY 1
"""


def approx_route_overrun_quantiles(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of route overrun per station."""
    kept = routes.where(F.col("actual_duration_min").isNotNull() & (F.col("planned_duration_min") > 0))
    q = F.percentile_approx(overrun_pct(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        kept.join(stations.select("station_id", "station_code"), "station_id")
        .groupBy("station_code")
        .agg(F.count(F.lit(1)).alias("routes"), q.alias("_q"))
        .select("station_code", "routes", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_feed_lateness_quantiles(attempts: DataFrame) -> DataFrame:
    """Approximate p50, p95 and p99 of feed lateness (whole minutes, truncated)
    per attempt day; exact copies of a row count once (rows equal in
    attempt_id and recorded_at are copies)."""
    rows = attempts.dropDuplicates(["attempt_id", "recorded_at"]).where(F.col("attempt_time").isNotNull())
    q = F.percentile_approx(minutes_between("recorded_at", "attempt_time"), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy(F.to_date("attempt_time").alias("attempt_date"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("attempt_date", "rows",
                *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p95", "p99"))])
    )


def heavy_hitter_failure_zips(packages: DataFrame, attempts: DataFrame, share: float = 0.01) -> DataFrame:
    """Zips holding at least ``share`` of failed first attempts, with their counts.

    Counts per zip are combined map-side (a mergeable frequency summary), and
    the threshold share * F is a scalar subquery. The counts are exact, which
    meets every error bound an approximate heavy-hitter sketch would promise.
    """
    failed = attempts.where((F.col("attempt_number") == 1) & (F.col("status") == FAILED))
    per_package = failed.groupBy("package_id").agg(F.count(F.lit(1)).alias("n"))
    per_zip = (
        per_package.join(packages.select("package_id", "dest_zip").where(F.col("dest_zip").isNotNull()), "package_id")
        .groupBy("dest_zip")
        .agg(F.sum("n").cast("long").alias("approx_failures"))
    )
    total = per_zip.agg(F.sum("approx_failures")).scalar()
    return per_zip.where(F.col("approx_failures") >= F.lit(share) * total)


def audit_sample_failed_attempts(attempts: DataFrame, packages: DataFrame, routes: DataFrame,
                                 stations: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """Uniform sample without replacement of n failed first attempts per station.

    Each eligible attempt gets a pseudo-random key, a seeded hash of its
    attempt_id, and the n smallest keys per station are kept. The key does not
    depend on partitioning or row order, so the same seed and input always
    give the same sample, and the per-station limit runs as a partial group
    limit before the shuffle.
    """
    eligible = (
        attempts.where((F.col("attempt_number") == 1) & (F.col("status") == FAILED))
        .select("attempt_id", "package_id", "attempt_time", "failure_reason")
        .join(packages.select("package_id", "route_id"), "package_id")
        .join(routes.select("route_id", "station_id"), "route_id")
        .join(stations.select("station_id", "station_code"), "station_id")
        .withColumn("_key", F.xxhash64(F.col("attempt_id"), F.lit(seed)))
    )
    pick = Window.partitionBy("station_code").orderBy("_key", "attempt_id")
    return (
        eligible.withColumn("_rn", F.row_number().over(pick))
        .where(F.col("_rn") <= n)
        .select("station_code", "attempt_id", "package_id", "attempt_time", "failure_reason")
    )
