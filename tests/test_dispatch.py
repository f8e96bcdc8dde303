"""Free taxis on made-up rides: how long a taxi stays free, where it stands, and which one is nearest."""

from __future__ import annotations

from pyspark.sql import functions as F

from cases import at, ride
from eventflow.functions.geo import flat_distance
from eventflow.plans import dispatch
from eventflow.operators.latest import latest_ends
from eventflow.sources.tables import SCHEMAS

MINUTE = 60


def nearest(spark, rows):
    rides = latest_ends(spark.createDataFrame(rows, SCHEMAS["ride_events"]))
    pickups = rides.select("ride_id", "taxi_id", "start_time", "start_lon", "start_lat")
    return {r.ride_id: r.nearest_taxi_id for r in dispatch.nearest_taxis(pickups, dispatch.free_spells(rides)).collect()}


def trip(ride_id, taxi, start, end, start_lon=-73.9, end_lon=-73.9):
    return ride(ride_id, False, at(start * MINUTE), at(end * MINUTE), at(end * MINUTE), lon1=start_lon, lat1=40.7, lon2=end_lon, lat2=40.7, taxi=taxi)


def test_a_taxi_is_free_from_its_drop_off_until_it_starts_again_or_has_waited_long(spark):
    first = trip(1, 1, 0, 10)
    # The asking rides are numbered by their minute and have taxis of their own, busy to the end.
    got = nearest(spark, [first, *[trip(m, m, m, 500) for m in (9, 10, 40, 41)]])
    assert {m: got[m] for m in (9, 10, 40, 41)} == {9: None, 10: 1, 40: 1, 41: None}
    got = nearest(spark, [first, trip(3, 1, 20, 30), *[trip(m, m, m, 500) for m in (21, 30)]])
    assert {m: got[m] for m in (3, 21, 30)} == {3: 1, 21: None, 30: 1}
    assert nearest(spark, [first, trip(3, 1, 5, 60), trip(2, 2, 15, 500)])[2] is None  # still on an overlapping ride


def test_the_nearest_wins_near_and_far_and_the_lowest_id_on_equal_distance(spark):
    taxis = [trip(5, 5, 0, 10, end_lon=-73.72), trip(6, 6, 0, 10, end_lon=-73.901), trip(7, 7, 0, 10, end_lon=-73.901), trip(8, 8, 0, 10, end_lon=-73.96)]
    rows = taxis + [trip(20, 20, 12, 500), trip(21, 21, 12, 500, start_lon=-74.04), trip(22, 22, 12, 500, start_lon=-73.8)]
    got = nearest(spark, rows)
    assert (got[20], got[21], got[22]) == (6, 8, 5)
    outside = nearest(spark, [trip(1, 1, 0, 10, end_lon=-75.0), trip(2, 2, 12, 500)])
    assert outside[2] is None


def test_a_crowd_of_taxis_and_pickups_costs_no_row_per_pair(spark):
    places = spark.range(20_000).selectExpr("id", "float(-73.98 + id % 200 * 1e-4) AS lon", "float(40.7 + id div 200 * 1e-4) AS lat")
    spells = places.selectExpr("id AS free_taxi", "0L AS since", "600000000L AS until", "lon", "lat")
    pickups = places.selectExpr("id AS ride_id", "-id AS taxi_id", "timestamp_seconds(300) AS start_time", "lon AS start_lon", "lat AS start_lat")
    found = dispatch.nearest_taxis(pickups, spells)  # 400 million pairs would have to be sorted
    assert found.where("nearest_taxi_id = ride_id AND distance = 0").count() == 20_000


def test_small_squares_find_the_same_taxis_as_the_whole_city(spark):
    point = "float(-74.04 + pmod(hash(id, {0}), 3300) * 1e-4) AS {1}lon", "float(40.51 + pmod(hash({0}, id), 4800) * 1e-4) AS {1}lat"
    spells = spark.range(300).selectExpr("id AS free_taxi", "id * 10000000 AS since", "id * 10000000 + 1500000000 AS until", *[p.format(1, "") for p in point])
    pickups = spark.range(200).selectExpr("id AS ride_id", "id AS taxi_id", "timestamp_seconds(id * 25) AS start_time", *[p.format(2, "start_") for p in point])
    whole, split = (sorted(dispatch.nearest_taxis(pickups, spells, crowd).collect()) for crowd in (1000, 5))
    assert whole == split
    pairs = pickups.join(spells, F.expr("unix_micros(start_time) BETWEEN since AND until")).withColumn("apart", flat_distance("lon", "lat", "start_lon", "start_lat"))
    best = pairs.groupBy("ride_id").agg(F.min(F.struct("apart", "free_taxi")).alias("b")).select("ride_id", "b.free_taxi", "b.apart").collect()
    assert {r.ride_id: (r.nearest_taxi_id, r.distance) for r in whole if r.distance is not None} == {r.ride_id: (r.free_taxi, r.apart) for r in best}
