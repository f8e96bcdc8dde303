"""Anonymous rides: made-up rides that each level hides, and no small group in what is published."""

from __future__ import annotations

from pyspark.sql import functions as F

from cases import at, fare, ride
from eventflow.plans import publishing
from eventflow.sources.tables import SCHEMAS, read_table


def test_each_ride_takes_the_first_level_that_hides_it(spark):
    hour, far = 3600, dict(lon2=-73.75, lat2=40.55)
    same_hour = [ride(i, True, at(i), None, at(i), driver=i) for i in range(5)]
    one_driver = [ride(10 + i, True, at(hour * 2 + i), None, at(0), driver=1) for i in range(6)]
    over_the_day = [ride(20 + i, True, at(hour * (3 + i)), None, at(0), driver=30 + i) for i in range(4)]
    elsewhere = [ride(30 + i, True, at(i), None, at(0), driver=50 + i, lon2=-73.75 - i / 40, lat2=40.55) for i in range(5)]
    next_day = [ride(40, True, at(hour * 24), None, at(0), driver=9, **far)]
    rides = spark.createDataFrame(same_hour + one_driver + over_the_day + elsewhere + next_day, SCHEMAS["ride_events"])
    fares = spark.createDataFrame([fare(0, at(0), at(0), total=7.5)], SCHEMAS["fare_events"])
    judged = publishing.anonymous_rides(rides, fares)
    assert {r.level: r["count"] for r in judged.groupBy("level").count().collect()} == {1: 5, 2: 10, 3: 5, None: 1}
    assert judged.where("level = 3 AND dropoff_area IS NOT NULL").count() == 0
    assert [(r.level, r.total_fare) for r in judged.where("total_fare IS NOT NULL").collect()] == [(1, 7.5)]
    assert tuple(publishing.withheld_rides(judged).first()) == (20, 1)


def test_every_ride_is_published_or_withheld_once(spark, mid_dir):
    from eventflow.plans.grid import pickup_heatmap

    judged = publishing.anonymous_rides(read_table(spark, mid_dir, "ride_events"), read_table(spark, mid_dir, "fare_events"))
    assert judged.count() == pickup_heatmap(spark, mid_dir).agg(F.sum("rides")).first()[0]
