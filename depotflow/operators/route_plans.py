"""Daily routes planned anew, so that every zip goes to one driver."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.failures import clean_zip

STATION_DAY = ["station_id", "route_date"]


def deal(sizes: np.ndarray, limit: int) -> np.ndarray:
    """Where each route starts if zips are dealt in order and none may lift a route above ``limit``."""
    until, starts = np.cumsum(sizes), [0]
    while True:
        carried = until[starts[-1] - 1] if starts[-1] else 0
        following = int(np.searchsorted(until, carried + limit, "right"))
        if following >= len(sizes):
            return np.array(starts)
        starts.append(following)


def smallest_limit(sizes: np.ndarray, routes: int) -> int:
    """The smallest limit, no less than any zip's packages, with which ``routes`` routes suffice."""
    low, high = int(sizes.max()), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if len(deal(sizes, middle)) <= routes:
            high = middle
        else:
            low = middle + 1
    return low


def _known_zip():
    """The cleaned zip; packages without one share the empty zip."""
    return F.coalesce(clean_zip(F.col("dest_zip")), F.lit("")).alias("dest_zip")


def plan_zips(routes: DataFrame, packages: DataFrame) -> DataFrame:
    """``station_id, route_date, dest_zip, packages, route_no``: the planned route of each zip of a station's day.

    As many routes as carried packages that day share the zips in text order, and the fullest is as small as it can be.
    """
    carried = packages.groupBy("route_id", _known_zip()).agg(F.count(F.lit(1)).alias("packages")).join(
        routes.select("route_id", *STATION_DAY), "route_id")
    used = carried.groupBy(*STATION_DAY).agg(F.count_distinct("route_id").alias("routes"))
    by_zip = carried.groupBy(*STATION_DAY, "dest_zip").agg(F.sum("packages").alias("packages")).join(used, STATION_DAY)

    def plan(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("dest_zip", ignore_index=True)
        sizes = day["packages"].to_numpy()
        starts = deal(sizes, smallest_limit(sizes, int(day["routes"].iloc[0])))
        return day.drop(columns="routes").assign(route_no=np.searchsorted(starts, np.arange(len(day)), "right"))

    # A group is the zips of one station's day.
    return by_zip.groupBy(*STATION_DAY).applyInPandas(
        plan, "station_id bigint, route_date date, dest_zip string, packages bigint, route_no int")


def planned_packages(plan: DataFrame, routes: DataFrame, packages: DataFrame) -> DataFrame:
    """``package_id, station_id, route_date, route_no``: the planned route of every package."""
    placed = packages.select("package_id", "route_id", _known_zip()).join(routes.select("route_id", *STATION_DAY), "route_id")
    return placed.join(plan, [*STATION_DAY, "dest_zip"]).select("package_id", *STATION_DAY, "route_no")


def planned_routes(plan: DataFrame) -> DataFrame:
    """One row per planned route: its first and last zip, how many it has, and its packages."""
    return plan.groupBy(*STATION_DAY, "route_no").agg(
        F.min("dest_zip").alias("first_zip"), F.max("dest_zip").alias("last_zip"), F.count(F.lit(1)).alias("zips"), F.sum("packages").alias("packages"))
