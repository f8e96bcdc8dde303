"""Work shifts of drivers, and taxis that were on two rides at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timecols import MICROS_PER_MINUTE, MICROS_PER_SECOND, micros_bucket
from eventflow.operators.latest import latest_ends, latest_fares
from eventflow.operators.ordered import running_max, running_sum, running_sums
from eventflow.plans.fares import LATEST_FARES_SQL, LATEST_RIDE_EVENTS_SQL
from eventflow.sources.tables import read_table


def shifts(rides: DataFrame, fares: DataFrame, pause_seconds: int = 4 * 3600) -> DataFrame:
    """Shifts per driver, split where a ride starts more than the pause after all earlier rides have ended.

    ``rides`` has one row per ride, none ending before it starts; ``fares`` has at most one. Rides of a driver that start
    in the same stretch of one pause always share a shift, so they are summed up first: a driver has one row per stretch
    however many rides there are. Only for pauses under a minute are the stretches of a driver split into time blocks.
    """
    money = fares.select("ride_id", F.col("total_fare").cast("double").alias("fare"), F.col("tip").cast("double").alias("tip"))
    stretch = micros_bucket("start_time", max(pause_seconds * MICROS_PER_SECOND, 1))
    worked = rides.join(money, "ride_id", "left").groupBy("driver_id", stretch.alias("stretch")).agg(
        F.min("start_time").alias("begin"), F.max("end_time").alias("end"), F.count(F.lit(1)).alias("n"), F.sum("fare").alias("fare"), F.sum("tip").alias("tip"),
    )
    order, block = ["stretch"], micros_bucket("begin", MICROS_PER_MINUTE) if pause_seconds < 60 else None
    seen = running_max(worked, ["driver_id"], order, block, F.col("end"), "free_since", inclusive=False)
    pause = F.unix_micros("begin") - F.unix_micros("free_since")
    begins = F.when(F.col("free_since").isNull() | (pause > pause_seconds * MICROS_PER_SECOND), 1).otherwise(0)
    return running_sum(seen, ["driver_id"], order, block, begins, "shift").groupBy("driver_id", "shift").agg(
        F.min("begin").alias("shift_start"), F.max("end").alias("shift_end"), F.sum("n").alias("rides"),
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("fares"), F.coalesce(F.sum("tip"), F.lit(0.0)).alias("tips"),
    ).drop("shift")


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's shifts with time on duty, rides, fares and tips."""
    rides = latest_ends(read_table(spark, data_dir, "ride_events")).where("end_time >= start_time")
    return shifts(rides, latest_fares(read_table(spark, data_dir, "fare_events"), ["total_fare", "tip"]))


DRIVER_SHIFTS_SQL = f"""
WITH r AS (SELECT ride_id, driver_id, start_time, end_time FROM ({LATEST_RIDE_EVENTS_SQL}) WHERE NOT is_start AND end_time >= start_time),
f AS (SELECT ride_id, CAST(total_fare AS DOUBLE) AS fare, CAST(tip AS DOUBLE) AS tip FROM ({LATEST_FARES_SQL})),
b AS (SELECT *, max(end_time) OVER (PARTITION BY driver_id ORDER BY start_time, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free FROM r),
n AS (SELECT *, count(*) FILTER (WHERE free IS NULL OR start_time > free + INTERVAL 4 HOUR)
                OVER (PARTITION BY driver_id ORDER BY start_time, ride_id ROWS UNBOUNDED PRECEDING) AS shift FROM b)
SELECT driver_id, min(start_time) AS shift_start, max(end_time) AS shift_end, count(*) AS rides,
       coalesce(sum(fare), 0) AS fares, coalesce(sum(tip), 0) AS tips
FROM n LEFT JOIN f USING (ride_id) GROUP BY driver_id, shift
"""


def overlapping_rides(rides: DataFrame) -> DataFrame:
    """Rides during which the same taxi was on others, with their number; ``rides`` has one row per ride.

    A ride overlaps all that start before it ends, but for those that end by its start and itself. Both
    numbers are running counts over the taxi's starts and ends in time order, so no pairs are made. A start or
    end carries its own time only; the ride gets both back when its two counts meet.
    """
    ride = ["ride_id", "taxi_id", "driver_id"]
    ends = [F.struct(F.col(at).alias("at"), F.lit(opens).alias("opens")) for at, opens in (("start_time", 1), ("end_time", 0))]
    points = rides.where("end_time > start_time").select(*ride, F.inline(F.array(*ends)))
    # At equal times ends come first: a ride that starts as another ends does not overlap it.
    counted = running_sums(
        points, ["taxi_id"], ["at", "opens"], micros_bucket("at", MICROS_PER_MINUTE), {"begun": F.col("opens"), "over": 1 - F.col("opens")}
    )
    others = F.sum(F.when(F.col("opens") == 1, -F.col("over")).otherwise(F.col("begun"))) - 1
    return counted.groupBy(*ride).agg(
        F.min("at").alias("start_time"), F.max("at").alias("end_time"), others.alias("overlaps")
    ).where("overlaps > 0")


def double_booked_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose taxi was on another ride at the same time, a sign of wrong or forged records."""
    return overlapping_rides(latest_ends(read_table(spark, data_dir, "ride_events")))


DOUBLE_BOOKED_RIDES_SQL = f"""
WITH r AS (SELECT ride_id, taxi_id, driver_id, start_time, end_time FROM ({LATEST_RIDE_EVENTS_SQL}) WHERE NOT is_start AND end_time > start_time)
SELECT a.ride_id, a.taxi_id, a.driver_id, a.start_time, a.end_time, count(*) AS overlaps
FROM r a JOIN r b ON a.taxi_id = b.taxi_id AND a.ride_id <> b.ride_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
"""
