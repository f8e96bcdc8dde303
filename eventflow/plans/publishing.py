"""Ride tables that can leave the house: no passenger or driver stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import latest as L
from eventflow.operators import rides as R
from eventflow.plans.demand import area_of
from eventflow.plans.fares import LATEST_FARES_SQL
from eventflow.plans.grid import LATEST_CLEAN_STARTS_SQL
from eventflow.session import stored
from eventflow.sources.tables import read_table

# What each level tells of a ride, from the most to the least.
LEVELS = [
    (("pickup_area", "dropoff_area"), "hour"),
    (("pickup_area", "dropoff_area"), "day"),
    (("pickup_area",), "day"),
]


def anonymous_rides(rides: DataFrame, fares: DataFrame, drivers: int = 5) -> DataFrame:
    """Rides with areas and periods for places and times, told no more closely than hides them among ``drivers`` drivers.

    Each ride takes the first level at which the rides not yet hidden that look the same have that many drivers.
    ``level`` is null for rides that no level hides; withhold those.
    """
    starts = R.with_cells(R.cleanse_rides(L.latest_starts(rides)))
    paid = L.latest_fares(fares).select("ride_id", "total_fare")
    left = stored(starts.select("ride_id", "driver_id", "start_time", "passenger_cnt", area_of("start_cell").alias("pickup_area"), area_of("end_cell").alias("dropoff_area")).join(paid, "ride_id", "left"))
    shown = ["pickup_area", "dropoff_area", "period_start", "passenger_cnt", "total_fare"]
    told = []
    for level, (areas, period) in enumerate(LEVELS, 1):
        seen = left.withColumn("period_start", F.date_trunc(period, "start_time"))
        groups = seen.groupBy(*areas, "period_start").agg((F.count_distinct("driver_id") >= drivers).alias("hidden"))
        judged = stored(seen.join(groups, [*areas, "period_start"], "left"))
        hidden = judged.where("hidden").withColumn("level", F.lit(level))
        told.append(hidden if "dropoff_area" in areas else hidden.withColumn("dropoff_area", F.lit(None).cast("int")))
        left = judged.where("hidden IS NOT TRUE").drop("hidden", "period_start")
    told.append(left.withColumns({"level": F.lit(None).cast("int"), "period_start": F.lit(None).cast("timestamp")}))
    result = told[0].select("level", *shown)
    for part in told[1:]:
        result = result.unionByName(part.select("level", *shown))
    return result


def withheld_rides(judged: DataFrame) -> DataFrame:
    """One row: how many rides are published and how many withheld."""
    return judged.agg(F.count("level").alias("published"), F.count_if(F.col("level").isNull()).alias("withheld"))


def publish_anonymous_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides fit for publication: without ids, exact times or places, each alike for at least five drivers."""
    judged = anonymous_rides(read_table(spark, data_dir, "ride_events"), read_table(spark, data_dir, "fare_events"))
    return judged.where(F.col("level").isNotNull())


def _area_sql(cell: str) -> str:
    return f"CAST({cell} % 250 // 10 + 25 * ({cell} // 250 // 10) AS INTEGER)"


PUBLISH_ANONYMOUS_RIDES_SQL = f"""
WITH r AS (
  SELECT s.ride_id, s.driver_id, s.start_time, s.passenger_cnt, f.total_fare, {_area_sql('start_cell')} AS p, {_area_sql('end_cell')} AS d
  FROM ({LATEST_CLEAN_STARTS_SQL}) s LEFT JOIN (SELECT ride_id, total_fare FROM ({LATEST_FARES_SQL})) f USING (ride_id)),
one AS (SELECT p, d, date_trunc('hour', start_time) AS t FROM r GROUP BY ALL HAVING count(DISTINCT driver_id) >= 5),
r1 AS (SELECT r.*, date_trunc('hour', start_time) AS t FROM r),
r2 AS (SELECT * REPLACE (date_trunc('day', start_time) AS t) FROM r1 WHERE (p, d, t) NOT IN (SELECT (p, d, t) FROM one)),
two AS (SELECT p, d, t FROM r2 GROUP BY ALL HAVING count(DISTINCT driver_id) >= 5),
r3 AS (SELECT * FROM r2 WHERE (p, d, t) NOT IN (SELECT (p, d, t) FROM two)),
three AS (SELECT p, t FROM r3 GROUP BY ALL HAVING count(DISTINCT driver_id) >= 5)
SELECT 1 AS level, p AS pickup_area, d AS dropoff_area, t AS period_start, passenger_cnt, total_fare FROM r1 JOIN one USING (p, d, t)
UNION ALL SELECT 2, p, d, t, passenger_cnt, total_fare FROM r2 JOIN two USING (p, d, t)
UNION ALL SELECT 3, p, NULL, t, passenger_cnt, total_fare FROM r3 JOIN three USING (p, t)
"""
