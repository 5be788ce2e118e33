"""Plan which zips stations over capacity hand to stations with room."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.failures import clean_zip
from depotflow.plans.workspace import ensure_checkpoint_dir

MOVE_COLUMNS = "from_station_id bigint, dest_zip string, to_station_id bigint, packages bigint"


def _proposals(open_zips: DataFrame, stations: DataFrame, served: DataFrame) -> DataFrame:
    """What each giver would move next: (from, zip, to, packages, turn), its largest zips first.

    Each zip goes to the permitted station with the most room. If some zip alone ends the giver's excess, the smallest
    such zip is proposed and nothing else; otherwise its largest zips, as long as their sum stays within the excess.
    """
    givers = stations.where("excess > 0").select(F.col("station_id").alias("from_station_id"), "excess")
    options = (
        open_zips.join(givers, "from_station_id").join(served, "dest_zip")
        .join(stations.select(F.col("station_id").alias("to_station_id"), (-F.col("excess")).alias("free")), "to_station_id")
        .where("packages <= free")
        .groupBy("from_station_id", "dest_zip", "packages", "excess")
        .agg(F.max_by("to_station_id", F.struct("free", "to_station_id")).alias("to_station_id"))
    )
    largest_first = Window.partitionBy("from_station_id").orderBy(F.desc("packages"), "dest_zip")
    ends_it = F.min(F.when(F.col("packages") >= F.col("excess"), F.struct("packages", "dest_zip"))).over(
        Window.partitionBy("from_station_id"))
    return (
        options.withColumn("turn", F.row_number().over(largest_first))
        .withColumn("moved", F.sum("packages").over(largest_first))
        .withColumn("last", ends_it.getField("dest_zip"))
        .where("last = dest_zip OR (last IS NULL AND moved <= excess)")
        .withColumn("turn", F.when(F.col("last").isNotNull(), 1).otherwise(F.col("turn")))
        .select("from_station_id", "dest_zip", "to_station_id", "packages", "turn")
    )


def _accepted(proposals: DataFrame, stations: DataFrame) -> DataFrame:
    """The proposals that fit: a station takes them by turn while it has room, and a giver's moves stop at its first
    refusal, so that they stay its largest possible ones."""
    arrival = Window.partitionBy("to_station_id").orderBy("turn", "from_station_id")
    refused = F.min(F.when(F.col("taken") > F.col("free"), F.col("turn"))).over(Window.partitionBy("from_station_id"))
    return (
        proposals.withColumn("taken", F.sum("packages").over(arrival))
        .join(stations.select(F.col("station_id").alias("to_station_id"), (-F.col("excess")).alias("free")), "to_station_id")
        .withColumn("refused", refused).where("refused IS NULL OR turn < refused")
        .select("from_station_id", "dest_zip", "to_station_id", "packages")
    )


def rezone_stations(stations: DataFrame, routes: DataFrame, packages: DataFrame, recent_days: int = 6) -> DataFrame:
    """Moves of whole zips from stations over capacity to stations that have carried the zip and have room.

    Load is a station's packages over the latest ``recent_days`` route dates with packages, room its capacity over as
    many days. No station ends above its room by receiving, no move could be undone without putting its giver back
    above its room, and a giver ends above its room only when none of its other zips fits anywhere.

    Stations propose and accept in rounds over one row per station and zip, much smaller than the packages. A giver
    always moves the largest zip that fits somewhere until one zip ends its excess, then the smallest such one: room
    only shrinks, so every earlier move is at least as large as the last and none is needless. Each round's first
    proposals to a station fit, so the rounds come to an end.
    """
    ensure_checkpoint_dir(stations.sparkSession)
    carried = (
        packages.groupBy("route_id", clean_zip(F.col("dest_zip")).alias("dest_zip")).agg(F.count(F.lit(1)).alias("n"))
        .join(routes.select("route_id", "station_id", "route_date"), "route_id")
        .groupBy("station_id", "route_date", "dest_zip").agg(F.sum("n").alias("n"))
    )
    recent = carried.select("route_date").distinct().orderBy(F.desc("route_date")).limit(recent_days)
    by_zip = carried.join(recent.withColumn("recent", F.lit(True)), "route_date", "left").groupBy("station_id", "dest_zip").agg(
        F.coalesce(F.sum(F.when(F.col("recent"), F.col("n"))), F.lit(0)).alias("packages")).checkpoint()
    loads = by_zip.groupBy("station_id").agg(F.sum("packages").alias("load"))
    start = (
        stations.join(loads, "station_id", "left")
        .select("station_id", (F.coalesce("load", F.lit(0)) - recent_days * F.col("daily_capacity")).alias("excess"))
        .checkpoint()
    )
    known = by_zip.where("dest_zip IS NOT NULL")
    givers = start.where("excess > 0").select("station_id")
    served = known.join(givers, "station_id", "left_anti").select("dest_zip", F.col("station_id").alias("to_station_id"))
    movable = known.where("packages > 0").join(givers, "station_id").select(
        F.col("station_id").alias("from_station_id"), "dest_zip", "packages")

    moves = stations.sparkSession.createDataFrame([], MOVE_COLUMNS)
    while True:
        changes = moves.select(F.explode(F.array(
            F.struct(F.col("from_station_id").alias("station_id"), (-F.col("packages")).alias("change")),
            F.struct(F.col("to_station_id").alias("station_id"), F.col("packages").alias("change")))).alias("c"))
        change = changes.groupBy("c.station_id").agg(F.sum("c.change").alias("change"))
        now = start.join(change, "station_id", "left").select(
            "station_id", (F.col("excess") + F.coalesce("change", F.lit(0))).alias("excess"))
        unmoved = movable.join(moves, ["from_station_id", "dest_zip"], "left_anti")
        accepted = _accepted(_proposals(unmoved, now, served), now).checkpoint()
        if accepted.isEmpty():
            return moves
        moves = moves.unionByName(accepted)
