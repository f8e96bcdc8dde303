"""Where and when rides are wanted: zones of busy pickup cells, the coming day's pickups, and fares out of line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.geo import CITY, Grid
from eventflow.functions.timecols import whole_minutes
from eventflow.operators import latest as L
from eventflow.operators import rides as R
from eventflow.plans.fares import LATEST_FARES_SQL
from eventflow.plans.grid import LATEST_CLEAN_ENDS_SQL, LATEST_CLEAN_STARTS_SQL
from eventflow.session import stored
from eventflow.sources.tables import read_table

#: Cells along each side of an area.
AREA = 10
#: Days of history that a forecast learns from.
HISTORY = 6


def _pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell and start time of each ride's latest START inside the city box."""
    starts = R.with_cells(R.cleanse_rides(L.latest_starts(read_table(spark, data_dir, "ride_events"))))
    return starts.select(F.col("start_cell").alias("cell"), "start_time")


def linked_cells(cells: DataFrame, grid: Grid = CITY) -> DataFrame:
    """(cell, zone): the smallest cell that each cell reaches through neighbouring cells of the table, diagonals included.

    Each round takes the smallest zone among a cell's neighbours and then that zone's own zone, so a chain of
    cells shortens by half or more. The grid bounds the table, whatever the number of rides.
    """
    width = grid.cells_per_row
    x, steps = F.pmod(F.col("cell"), F.lit(width)), [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    around = F.array(*[F.when((x + dx >= 0) & (x + dx < width), F.col("cell") + dx + dy * width) for dx, dy in steps])
    near = cells.select("cell", F.explode(F.array_compact(around)).alias("other"))
    links = stored(near.join(cells.select(F.col("cell").alias("other")), "other"))
    zones = stored(cells.select("cell", F.col("cell").alias("zone")))
    before = None
    while before != (now := zones.agg(F.sum("zone")).first()[0]):
        before = now
        lowest = links.join(zones.select(F.col("cell").alias("other"), "zone"), "other").groupBy("cell").agg(F.min("zone").alias("zone"))
        further = zones.select(F.col("cell").alias("zone"), F.col("zone").alias("beyond"))
        zones = stored(lowest.join(further, "zone").select("cell", F.least("zone", "beyond").alias("zone")))
    return zones


def pickup_zones(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Busy pickup cells (more than ``factor`` times the mean of all used cells) joined into zones of neighbours."""
    counts = _pickups(spark, data_dir).groupBy("cell").agg(F.count(F.lit(1)).alias("rides"))
    mean = counts.agg(F.sum("rides") / F.count(F.lit(1))).first()[0] or 0.0
    busy = counts.where(F.col("rides") > factor * mean)
    return linked_cells(busy.select("cell")).join(busy, "cell").select("cell", "zone", "rides")


def area_of(cell: str = "cell", grid: Grid = CITY) -> Column:
    """Number of the square of cells that a cell lies in."""
    x, y = F.pmod(F.col(cell), F.lit(grid.cells_per_row)), F.floor(F.col(cell) / grid.cells_per_row)
    return (F.floor(x / AREA) + grid.cells_per_row // AREA * F.floor(y / AREA)).cast("int")


def fit_demand(pickups: DataFrame, day: str) -> DataFrame:
    """(area, hour, predicted, baseline): pickups expected on ``day``, learned from the six days before it.

    ``baseline`` is the area's mean for the hour. Where an hour has few rides that mean is mostly chance, so the
    forecast mixes it with the area's daily mean spread over the day as the whole city's rides are. The share of each
    is the one that would have forecast every one of the six days best from the other five.
    """
    ago = F.datediff(F.lit(day).cast("date"), F.to_date("start_time"))
    known = pickups.where((ago >= 1) & (ago <= HISTORY)).groupBy(area_of().alias("area"), F.hour("start_time").alias("hour"), ago.alias("ago")).agg(F.count(F.lit(1)).alias("n"))
    # Every area, hour and day, also those without a ride; the grid bounds the areas.
    every = known.select("area").distinct().select("area", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).select("*", F.explode(F.sequence(F.lit(1), F.lit(HISTORY))).alias("ago"))
    counts = every.join(known, ["area", "hour", "ago"], "left").fillna(0, ["n"])

    city = known.agg(F.sum("n")).first()[0] or 0

    def over(*keys: str):
        return F.sum("n").over(Window.partitionBy(*keys))

    sums = counts.select(
        "*", over("area", "hour").alias("own"), over("area").alias("area_all"), over("area", "ago").alias("area_day"),
        over("hour").alias("hour_all"), over("hour", "ago").alias("hour_day"), F.lit(city).alias("city"), over("ago").alias("city_day"),
    )
    others = HISTORY - 1
    mean = (F.col("own") - F.col("n")) / others
    spread = F.coalesce(F.try_divide((F.col("area_all") - F.col("area_day")) * (F.col("hour_all") - F.col("hour_day")), others * (F.col("city") - F.col("city_day"))), F.lit(0.0))
    gap = mean - spread
    best = sums.agg(F.try_divide(F.sum((F.col("n") - spread) * gap), F.sum(gap * gap))).first()[0]
    share = min(1.0, max(0.0, best if best is not None else 1.0))
    baseline, spread = F.col("own") / HISTORY, F.col("area_all") * F.col("hour_all") / (HISTORY * F.col("city"))
    return sums.where("ago = 1").select("area", "hour", (share * baseline + (1 - share) * spread).alias("predicted"), baseline.alias("baseline"))


def forecast_beside_actual(pickups: DataFrame, model: DataFrame, day: str) -> DataFrame:
    """The forecast for each area and hour of ``day`` with the pickups that there were."""
    seen = pickups.where(F.to_date("start_time") == F.lit(day).cast("date")).groupBy(area_of().alias("area"), F.hour("start_time").alias("hour")).agg(F.count(F.lit(1)).alias("actual"))
    hour_start = F.timestamp_seconds(F.unix_timestamp(F.lit(day).cast("timestamp")) + F.col("hour") * 3600)
    return model.join(seen, ["area", "hour"], "left").fillna(0, ["actual"]).select("area", hour_start.alias("hour_start"), "predicted", "actual", "baseline")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Sum of squared errors of the forecast and of the baseline, in one row."""
    return forecast.agg(*[F.sum((F.col(c) - F.col("actual")) ** 2).alias(f"{c}_error") for c in ("predicted", "baseline")])


def demand_forecast(spark: SparkSession, data_dir: str, day: str = "2026-03-08") -> DataFrame:
    """Expected and actual pickups per area and hour of a day, from a model of the six days before it."""
    pickups = _pickups(spark, data_dir)
    return forecast_beside_actual(pickups, fit_demand(pickups, day), day).drop("baseline")


def fares_out_of_line(rides: DataFrame, fares: DataFrame, least: int = 20, times: int = 10) -> DataFrame:
    """Finished rides whose fare is more than ``times`` the usual spread off the median of rides as long in time and distance.

    The fare leaves out tip and tolls. Rides with fewer than ``least`` like them are not judged. Medians
    count equal amounts together, so a group takes no more room than its distinct amounts.
    """
    cents = F.round((F.col("total_fare").cast("double") - F.col("tip").cast("double") - F.col("tolls").cast("double")) * 100)
    charged = L.latest_fares(fares).select("ride_id", cents.alias("cents")).where("not isnan(cents) and abs(cents) <= 100000000")
    trips = R.with_distance(R.finished_rides(rides)).join(charged, "ride_id").select(
        "ride_id", "taxi_id", "driver_id", whole_minutes().alias("minutes"), F.col("distance").cast("bigint").alias("km"), F.col("cents").cast("bigint").alias("fare_cents")
    )

    def median(c: str, name: str):
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("bigint").alias(name)

    group = ["minutes", "km"]
    typical = trips.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), median("fare_cents", "typical_cents")).where(F.col("n") >= least)
    apart = trips.join(typical, group).withColumn("apart", F.abs(F.col("fare_cents") - F.col("typical_cents")))
    spread = apart.groupBy(*group).agg(median("apart", "spread_cents"))
    return apart.join(spread, group).where(F.col("apart") > times * F.col("spread_cents")).select("ride_id", "taxi_id", "driver_id", "minutes", "fare_cents", "typical_cents", "spread_cents")


def unusual_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose fare is far from what comparable rides cost, as signs of faulty meters or fraud."""
    return fares_out_of_line(read_table(spark, data_dir, "ride_events"), read_table(spark, data_dir, "fare_events"))


UNUSUAL_FARES_SQL = f"""
WITH charged AS (
  SELECT ride_id, round((CAST(total_fare AS DOUBLE) - CAST(tip AS DOUBLE) - CAST(tolls AS DOUBLE)) * 100) AS cents FROM ({LATEST_FARES_SQL})),
trips AS (
  SELECT ride_id, taxi_id, driver_id, (epoch_us(end_time) - epoch_us(start_time)) // 60000000 AS minutes,
         CAST(trunc(distance) AS BIGINT) AS km, CAST(cents AS BIGINT) AS fare_cents
  FROM (SELECT * FROM ({LATEST_CLEAN_ENDS_SQL}) WHERE end_time >= start_time) JOIN (SELECT * FROM charged WHERE CAST(cents AS VARCHAR) NOT LIKE '%nan' AND abs(cents) <= 100000000) USING (ride_id)),
typical AS (SELECT minutes, km, list_sort(list(fare_cents))[(count(*) + 1) // 2] AS typical_cents FROM trips GROUP BY 1, 2 HAVING count(*) >= 20),
apart AS (SELECT *, abs(fare_cents - typical_cents) AS apart FROM trips JOIN typical USING (minutes, km)),
spread AS (SELECT minutes, km, list_sort(list(apart))[(count(*) + 1) // 2] AS spread_cents FROM apart GROUP BY 1, 2)
SELECT ride_id, taxi_id, driver_id, minutes, fare_cents, typical_cents, spread_cents FROM apart JOIN spread USING (minutes, km)
WHERE apart > 10 * spread_cents
"""


PICKUP_ZONES_SQL = f"""
WITH RECURSIVE counts AS (SELECT start_cell AS cell, count(*) AS rides FROM ({LATEST_CLEAN_STARTS_SQL}) GROUP BY 1),
busy AS (SELECT * FROM counts WHERE rides > 3 * (SELECT sum(rides) / count(*) FROM counts)),
reach AS (
  SELECT cell, cell AS zone FROM busy
  UNION SELECT b.cell, r.zone FROM reach r JOIN busy b
    ON abs(b.cell % 250 - r.cell % 250) <= 1 AND abs(b.cell // 250 - r.cell // 250) <= 1)
SELECT busy.cell, min(zone) AS zone, any_value(rides) AS rides FROM busy JOIN reach USING (cell) GROUP BY 1
"""
