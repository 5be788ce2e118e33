"""Days on which a station's volume moved to another level for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.grains import packages_per_route


def best_cuts(y: np.ndarray, min_length: int, penalty: float) -> list[int]:
    """Where to cut ``y`` into runs of at least ``min_length``, so that squared distances from the runs' means plus
    ``penalty`` for each cut are smallest: the first place of each run but the first.

    The best way to cut a beginning is built from those of shorter beginnings.
    """
    size = len(y)
    total, square = np.append(0, np.cumsum(y)), np.append(0, np.cumsum(y * y))
    cost, start = np.full(size + 1, np.inf), np.zeros(size + 1, int)
    cost[0] = -penalty
    for end in range(min_length, size + 1):
        a = np.arange(end - min_length + 1)  # where the last run can start; infinite cost rules out short ones before it
        spread = square[end] - square[a] - (total[end] - total[a]) ** 2 / (end - a)
        all_costs = cost[a] + spread + penalty
        start[end] = all_costs.argmin()
        cost[end] = all_costs[start[end]]
    cuts, end = [], size if size >= min_length else 0
    while start[end]:
        end = start[end]
        cuts.append(int(end))
    return cuts[::-1]


def volume_level_shifts(routes: DataFrame, packages: DataFrame, min_dates: int = 12, penalty: float = 0.25) -> DataFrame:
    """Per station, the dates from which its daily packages stay at a higher or lower level, with the means around them.

    Levels are compared on a log scale after taking out each weekday's own mean, so busy weekdays and a station's size
    don't matter. A level lasts at least ``min_dates`` dates with packages.
    """
    daily = (
        routes.select("route_id", "station_id", "route_date").join(packages_per_route(packages), "route_id")
        .groupBy("station_id", "route_date").agg(F.sum("packages").alias("packages"))
    )

    def shifts(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values("route_date", ignore_index=True)
        level = np.log(station["packages"])
        level -= level.groupby(pd.to_datetime(station["route_date"]).dt.weekday).transform("mean")
        cuts = best_cuts(level.to_numpy(), min_dates, penalty)
        means = [run.mean() for run in np.split(station["packages"].to_numpy(float), cuts)]
        return pd.DataFrame({"station_id": station["station_id"].iloc[0], "shift_date": station["route_date"].iloc[cuts],
                             "packages_before": means[:-1], "packages_after": means[1:]})

    # A group is one station's dates: a few hundred rows a year.
    return daily.groupBy("station_id").applyInPandas(
        shifts, "station_id bigint, shift_date date, packages_before double, packages_after double")
