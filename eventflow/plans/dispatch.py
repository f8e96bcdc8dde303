"""How well taxis are dispatched: the free taxi that stood nearest to each pickup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.geo import CITY, ride_in_box
from eventflow.functions.timecols import micros_bucket
from eventflow.operators import latest as L
from eventflow.operators.nearest import add_nearest
from eventflow.operators.ordered import running_max
from eventflow.plans.grid import BOX_SQL, LATEST_RIDE_EVENTS_SQL
from eventflow.session import stored
from eventflow.sources.tables import read_table

MINUTE = 60 * 1_000_000
# Sides in degrees of the squares in which taxis are looked up, and where these begin: the first square holds the whole city.
SQUARES = (1.0, 0.1, 0.01)
WEST, SOUTH = CITY.lon_west - 0.2, CITY.lat_south - 0.2


def free_spells(rides: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """(free_taxi, since, until, lon, lat): when each taxi waits for its next ride, and where, in microseconds.

    A taxi is free from a drop-off until the earliest start among its rides that end later, at most ``idle_minutes``.
    Spells whose ride has a place outside the city are left out.
    """
    drop = F.struct("ride_id", ride_in_box().alias("known"), F.col("end_lon").alias("lon"), F.col("end_lat").alias("lat"))
    ends = rides.groupBy("taxi_id", "end_time").agg(F.max(drop).alias("drop"), F.min(F.unix_micros("start_time")).alias("start"))
    ends = ends.select("taxi_id", F.unix_micros("end_time").alias("since"), "drop", "start").withColumn("backwards", -F.col("since"))
    later = running_max(ends, ["taxi_id"], ["backwards"], F.floor(F.col("backwards") / (60 * MINUTE)), -F.col("start"), "next", inclusive=False)
    until = F.least(F.col("since") + idle_minutes * MINUTE, -F.col("next"))  # least passes over null
    spells = later.where("drop.known AND taxi_id IS NOT NULL").select(F.col("taxi_id").alias("free_taxi"), "since", until.alias("until"), "drop.lon", "drop.lat")
    return spells.where("until >= since")


def nearest_taxis(pickups: DataFrame, spells: DataFrame, crowd: int = 200_000) -> DataFrame:
    """Each pickup in the city (ride_id, taxi_id, start_time, start_lon, start_lat) with the nearest taxi free then, and its distance.

    Pickups meet the taxis of their half hour and square. The squares are the largest in which at most ``crowd`` pickups
    of a half hour come together: mostly the whole city. Smaller ones also hold the taxis just outside, and pickups without
    a taxi that near look again in larger squares.
    """
    def place(c: str, low: float, side: float, beyond: float = 0):
        return F.floor((F.col(c).cast("double") - low + beyond) / side)

    def squares(side: float):
        return [micros_bucket("start_time", 30 * MINUTE).alias("block"), place("start_lon", WEST, side).alias("x"), place("start_lat", SOUTH, side).alias("y")]

    def fullest(side: float) -> int:
        return pickups.groupBy(*squares(side)).count().agg(F.max("count")).first()[0] or 0

    first = next((i for i, side in enumerate(SQUARES) if fullest(side) <= crowd), len(SQUARES) - 1)
    spells = stored(spells) if first else spells
    result, open_ones, settled = "ride_id long, taxi_id long, start_time timestamp, start_lon float, start_lat float, nearest_taxi_id long, distance double", pickups, []
    for side in reversed(SQUARES[: first + 1]):
        edge = side / 8
        asked = open_ones.select(*open_ones.columns, F.unix_micros("start_time").alias("at"), F.cos(F.col("start_lat").cast("double")).alias("factor"), *squares(side))
        free = spells.withColumn("block", F.explode(F.sequence(F.floor(F.col("since") / (30 * MINUTE)), F.floor(F.col("until") / (30 * MINUTE)))))
        for name, c, low in (("x", "lon", WEST), ("y", "lat", SOUTH)):
            free = free.withColumn(name, F.explode(F.sequence(place(c, low, side, -edge), place(c, low, side, edge))))
        found = asked.groupBy("block", "x", "y").cogroup(free.groupBy("block", "x", "y")).applyInArrow(add_nearest, result)
        if side == SQUARES[0]:
            settled.append(found)
            break
        # Single-precision places take off a little.
        reach = F.lit(CITY.km_per_degree * edge * 0.999) * F.abs(F.cos(F.col("start_lat").cast("double")))
        looked = stored(found.withColumn("sure", F.coalesce(F.col("distance") < reach, F.lit(False))))
        settled.append(looked.where("sure").drop("sure"))
        open_ones = looked.where("NOT sure").select(*pickups.columns)
    return reduce(DataFrame.unionByName, settled).drop("start_lon", "start_lat")


def nearest_free_taxi(spark: SparkSession, data_dir: str, idle_minutes: int = 30) -> DataFrame:
    """For each ride, the free taxi that stood nearest to the pickup, to judge how well taxis are dispatched."""
    known = L.latest_ends(read_table(spark, data_dir, "ride_events")).where("end_time > start_time")
    rides = stored(known.select("ride_id", "taxi_id", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat"))
    pickups = rides.where(ride_in_box()).select("ride_id", "taxi_id", "start_time", "start_lon", "start_lat")
    return nearest_taxis(pickups, free_spells(rides, idle_minutes))


NEAREST_FREE_TAXI_SQL = f"""
WITH e AS (SELECT * FROM ({LATEST_RIDE_EVENTS_SQL}) WHERE NOT is_start AND end_time > start_time),
q AS (SELECT * FROM e WHERE {BOX_SQL}),
last AS (
  SELECT q.ride_id, q.start_time AS t, q.start_lon AS lon, q.start_lat AS lat, r.taxi_id AS free_taxi, max((r.end_time, r.ride_id)) AS l
  FROM q JOIN e r ON r.end_time <= q.start_time AND r.end_time >= q.start_time - INTERVAL 30 MINUTES GROUP BY ALL),
free AS (
  SELECT last.*, b.end_lon, b.end_lat FROM last JOIN q b ON b.ride_id = l[2]
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.taxi_id = free_taxi AND e.start_time < t AND e.end_time > t)),
apart AS (
  SELECT ride_id, free_taxi, 110.25 * sqrt(CAST(end_lat - lat AS DOUBLE) ** 2 + (CAST(end_lon - lon AS DOUBLE) * cos(CAST(lat AS DOUBLE))) ** 2) AS distance FROM free),
best AS (SELECT ride_id, min((distance, free_taxi)) AS b FROM apart GROUP BY 1)
SELECT q.ride_id, q.taxi_id, q.start_time, b[2] AS nearest_taxi_id, b[1] AS distance FROM q LEFT JOIN best USING (ride_id)
"""
