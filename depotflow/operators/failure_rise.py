"""What lies behind a rise in failed first attempts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.expressions import failed_flag, monday_of, weekday_label
from depotflow.plans.workspace import ensure_checkpoint_dir

FACTORS = ("zone_type", "service_type", "weekday", "station_code")
COUNTS = ("attempts", "failures", "attempts_before", "failures_before")

_COLUMNS = ("week_start date, zone_type string, service_type string, weekday string, station_code string, "
            "attempts bigint, failures bigint, attempts_before bigint, failures_before bigint, score double")


def rise_score() -> Column:
    """How surely the failure rate rose (a likelihood-ratio statistic of ``COUNTS``); 0 if it didn't."""
    now, failed, before, failed_before = (F.col(c).cast("double") for c in COUNTS)
    rate = (failed + failed_before) / (now + before)
    terms = [(failed, now * rate), (now - failed, now * (1 - rate)), (failed_before, before * rate), (before - failed_before, before * (1 - rate))]
    score = 2 * sum((F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0) for seen, expected in terms), F.lit(0.0))
    return F.when(failed * before > failed_before * now, score).otherwise(0.0)


def weekly_comparison(attempts: DataFrame, packages: DataFrame, routes: DataFrame, stations: DataFrame, weeks: int = 4) -> DataFrame:
    """First attempts per week and combination of ``FACTORS``, with those of the ``weeks`` weeks before.

    Counted per package, then per route, before each join. A combination is a single row from then on, however many
    attempts it had.
    """
    per_package = attempts.where("attempt_number = 1").groupBy("package_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(failed_flag()).alias("f"))
    per_route = (per_package.join(packages.select("package_id", "route_id", "service_type"), "package_id")
                 .groupBy("route_id", "service_type").agg(F.sum("n").alias("n"), F.sum("f").alias("f")))
    own = (per_route.join(routes.select("route_id", "station_id", "route_date"), "route_id")
           .join(stations.select("station_id", "zone_type", "station_code"), "station_id")
           .groupBy(monday_of("route_date").alias("own_week"), weekday_label("route_date").alias("weekday"), "zone_type", "service_type", "station_code")
           .agg(F.sum("n").alias("n"), F.sum("f").alias("f")))
    # A week counts for itself and as one of the weeks before the next ones.
    later = own.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    part = lambda now, count, name: F.sum(F.when((F.col("ahead") == 0) == F.lit(now), F.col(count)).otherwise(0)).alias(name)
    return later.groupBy(F.expr("date_add(own_week, 7 * ahead)").alias("week_start"), *FACTORS).agg(
        part(True, "n", "attempts"), part(True, "f", "failures"), part(False, "n", "attempts_before"), part(False, "f", "failures_before"))


def failure_rise_explained(attempts: DataFrame, packages: DataFrame, routes: DataFrame, stations: DataFrame,
                           min_score: float = 20.0) -> DataFrame:
    """For each week whose first attempts failed more often than in the four before: the conditions behind it, by rank.

    ``attempts`` are current attempts. A condition fixes some of ``FACTORS`` and leaves the others null. The condition
    with the surest rise comes first; its attempts are then set aside and the rest is searched anew, so a cause isn't
    listed again under every group that overlaps it. Conditions of equal score: the one with fewer factors, then the
    lowest text.

    All weeks are searched at once, and a round finds one condition for each week that still has one. Only the findings
    reach the driver.
    """
    ensure_checkpoint_dir(attempts.sparkSession)
    spark, cells = attempts.sparkSession, weekly_comparison(attempts, packages, routes, stations).checkpoint()
    choices = [list(kept) for size in range(len(FACTORS) + 1) for kept in combinations(FACTORS, size)]
    order = [(-F.col("score")).alias("loss"), sum((F.col(f).isNotNull().cast("int") for f in FACTORS), F.lit(0)).alias("factors")]
    for factor in FACTORS:
        order += [F.col(factor).isNull().alias(f"any_{factor}"), F.col(factor)]
    found, ranks = [], {}
    left = cells
    while True:
        sums = left.groupingSets([["week_start", *kept] for kept in choices], "week_start", *FACTORS).agg(*(F.sum(c).alias(c) for c in COUNTS))
        best = (sums.withColumn("score", rise_score()).where(F.col("score") >= min_score)
                .groupBy("week_start").agg(F.min(F.struct(*order, *COUNTS, "score")).alias("best")))
        new = [tuple(r) for r in best.select("week_start", *(f"best.{c}" for c in (*FACTORS, *COUNTS, "score"))).collect()]
        if not new:
            break
        for row in new:
            ranks[row[0]] = ranks.get(row[0], 0) + 1
            found.append((*row, ranks[row[0]]))
        # Weeks without a finding are done. In the others, all cells that a finding covers are set aside.
        taken = spark.createDataFrame([row[:10] for row in found], _COLUMNS).select("week_start", *FACTORS).alias("taken")
        covered = F.col("taken.week_start") == F.col("cells.week_start")
        for factor in FACTORS:
            covered &= F.col(f"taken.{factor}").isNull() | (F.col(f"taken.{factor}") == F.col(f"cells.{factor}"))
        left = cells.where(F.col("week_start").isin([row[0] for row in new])).alias("cells").join(taken, covered, "left_anti")
    return spark.createDataFrame(found, f"{_COLUMNS}, rank int").select("week_start", "rank", *FACTORS, *COUNTS, "score")
