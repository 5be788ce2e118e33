"""A model of how long routes really take, from what is known at dispatch."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.expressions import tenure_bucket
from depotflow.operators.grains import days_with_packages, packages_per_route

CATEGORICAL_FEATURES = ("driver_id", "station_id", "zone_type", "weekday", "tenure")
NUMERIC_FEATURES = ("load", "over_capacity", "packages_per_stop")
# Small enough for the one-pass solver, which sums a square matrix of this size.
HASH_SLOTS = 1 << 10
# How strongly a coefficient is pulled to zero, in routes' worth of evidence.
COEFFICIENT_PRECISION = 10.0


def _features(routes: DataFrame, packages: DataFrame, drivers: DataFrame, stations: DataFrame) -> DataFrame:
    load = F.coalesce(F.try_divide("packages", "daily_capacity"), F.lit(0.0))
    return (
        routes
        .join(packages_per_route(packages).withColumnRenamed("packages", "own_packages"), "route_id", "left")
        .join(days_with_packages(routes, packages), ["station_id", "route_date"], "left")
        .join(stations.select("station_id", "zone_type", "daily_capacity"), "station_id", "left")
        .join(drivers.select("driver_id", "hire_date"), "driver_id", "left")
        .select(
            "route_id", "route_date", "planned_stops", "planned_duration_min", "actual_duration_min",
            *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in CATEGORICAL_FEATURES[:3]],
            F.weekday("route_date").cast("string").alias("weekday"),
            F.coalesce(tenure_bucket(F.datediff("route_date", "hire_date")), F.lit("unknown")).alias("tenure"),
            F.least(load, F.lit(3.0)).alias("load"),
            (load > 1).cast("double").alias("over_capacity"),
            F.least(F.coalesce(F.try_divide("own_packages", "planned_stops"), F.lit(0.0)), F.lit(3.0))
            .alias("packages_per_stop"),
        )
    )


def route_minutes_model(routes: DataFrame, packages: DataFrame, drivers: DataFrame, stations: DataFrame,
                        cutoff: str = "2026-01-19") -> DataFrame:
    """(route_id, expected_minutes) of every route from ``cutoff`` on, learned from the closed routes before it.

    The model predicts the ratio of actual to planned minutes, by ridge regression in one pass. A route without a plan takes as its plan the training routes' minutes per stop, or their mean minutes if it has
    no stops either. No score falls below a tenth of the plan.
    """
    rows = _features(routes, packages, drivers, stations)
    before = F.col("route_date") < F.lit(cutoff).cast("date")
    training = (rows.where(before & (F.col("planned_duration_min") > 0) & F.col("actual_duration_min").isNotNull())
                .withColumn("ratio", F.col("actual_duration_min") / F.col("planned_duration_min")))
    count, minutes, stops = training.agg(
        F.count(F.lit(1)), F.avg("planned_duration_min"), F.avg("planned_stops")).first()
    if not count:
        raise ValueError(f"no closed routes before {cutoff} to train on")
    model = Pipeline(stages=[
        FeatureHasher(inputCols=list(CATEGORICAL_FEATURES), outputCol="hashed", numFeatures=HASH_SLOTS),
        VectorAssembler(inputCols=["hashed", *NUMERIC_FEATURES], outputCol="features"),
        LinearRegression(labelCol="ratio", solver="normal", standardization=False, regParam=COEFFICIENT_PRECISION / count),
    ]).fit(training)
    per_stop = minutes / stops if stops else 0.0
    plan = (F.when(F.col("planned_duration_min") > 0, F.col("planned_duration_min").cast("double"))
            .when((F.col("planned_stops") > 0) & F.lit(per_stop > 0), F.col("planned_stops") * per_stop).otherwise(minutes))
    return model.transform(rows.where(~before)).select(
        "route_id", (plan * F.greatest("prediction", F.lit(0.1))).alias("expected_minutes"))
