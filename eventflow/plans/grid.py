"""Grid jobs: cleansing and cell tagging, cell centres, distances, headings, demand and routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import geo
from eventflow.operators import aggregates as A
from eventflow.operators import latest as L
from eventflow.operators import rides as R
from eventflow.operators.routes import route_cells as walk_routes
from eventflow.plans.fares import LATEST_FARES_SQL, LATEST_RIDE_EVENTS_SQL
from eventflow.sources.tables import read_table


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events")


# DuckDB forms of the box test and cell formula, for the SQL statements below.
BOX_SQL = """(CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
 AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
 AND CAST(start_lon AS VARCHAR) NOT LIKE '%nan' AND CAST(start_lat AS VARCHAR) NOT LIKE '%nan' AND CAST(end_lon AS VARCHAR) NOT LIKE '%nan' AND CAST(end_lat AS VARCHAR) NOT LIKE '%nan')"""


def cell_sql(lon: str, lat: str) -> str:
    return (
        f"CAST(floor((74.05::DOUBLE - abs(CAST({lon} AS DOUBLE))) / 0.0014::DOUBLE) "
        f"+ 250 * floor((41.0::DOUBLE - CAST({lat} AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER)"
    )


def centre_sql(cell: str) -> tuple[str, str]:
    lon = f"CAST(-(74.05::DOUBLE - ({cell} % 250) * 0.0014::DOUBLE - 0.0007::DOUBLE) AS FLOAT)"
    lat = f"CAST(41.0::DOUBLE - ({cell} // 250) * 0.00125::DOUBLE - 0.000625::DOUBLE AS FLOAT)"
    return lon, lat


def cleansed_ride_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events with both endpoints in the city box, tagged with their grid cells."""
    return R.cleansed_ride_cells(_rides(spark, data_dir))


CLEANSED_RIDE_CELLS_SQL = f"""
SELECT *, {cell_sql('start_lon', 'start_lat')} AS start_cell, {cell_sql('end_lon', 'end_lat')} AS end_cell
FROM ride_events WHERE {BOX_SQL}
"""


def with_centre(df: DataFrame, cell: str = "cell") -> DataFrame:
    return df.withColumn("lon", geo.cell_lon(cell)).withColumn("lat", geo.cell_lat(cell))


def locate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre point of every cell used by a cleansed ride endpoint."""
    kept = R.cleansed_ride_cells(_rides(spark, data_dir))
    cells = kept.select(F.explode(F.array("start_cell", "end_cell")).alias("cell")).distinct()
    return with_centre(cells).select("cell", "lon", "lat")


_LON, _LAT = centre_sql("cell")
LOCATE_CELLS_SQL = f"""
WITH k AS ({CLEANSED_RIDE_CELLS_SQL}),
c AS (SELECT start_cell AS cell FROM k UNION SELECT end_cell FROM k)
SELECT cell, {_LON} AS lon, {_LAT} AS lat FROM c
"""


def ride_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup to drop-off distance of each cleansed END event."""
    ends = R.cleanse_rides(R.select_ride_events(_rides(spark, data_dir), starts=False))
    return R.with_distance(ends).select("ride_id", "arrived_at", "distance")


DISTANCE_SQL = """110.25 * sqrt(CAST(start_lat - end_lat AS DOUBLE) * CAST(start_lat - end_lat AS DOUBLE)
  + (CAST(start_lon - end_lon AS DOUBLE) * cos(CAST(end_lat AS DOUBLE)))
  * (CAST(start_lon - end_lon AS DOUBLE) * cos(CAST(end_lat AS DOUBLE))))"""

RIDE_DISTANCES_SQL = f"""
SELECT ride_id, arrived_at, {DISTANCE_SQL} AS distance
FROM ride_events WHERE NOT is_start AND {BOX_SQL}
"""


def ride_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading and 45-degree bucket of each cleansed END event."""
    ends = R.cleanse_rides(R.select_ride_events(_rides(spark, data_dir), starts=False))
    return R.with_direction(ends).select("ride_id", "arrived_at", "direction", "bucket")


DIRECTION_SQL = """CAST(trunc(degrees(atan2(CAST(end_lat - start_lat AS DOUBLE),
  CAST(end_lon - start_lon AS DOUBLE) * cos(CAST(start_lat AS DOUBLE))))) AS INTEGER) + 179"""

RIDE_DIRECTIONS_SQL = f"""
SELECT ride_id, arrived_at, direction, CAST(trunc(direction / 45) AS INTEGER) AS bucket FROM (
  SELECT ride_id, arrived_at, {DIRECTION_SQL} AS direction
  FROM ride_events WHERE NOT is_start AND {BOX_SQL})
"""


def _cleansed_latest_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = L.latest_starts(_rides(spark, data_dir))
    return R.with_cells(R.cleanse_rides(starts))


def pickup_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides started per cell and UTC hour with the cell's centre, by each ride's latest START."""
    starts = _cleansed_latest_starts(spark, data_dir)
    counts = starts.groupBy(F.date_trunc("hour", "start_time").alias("hour_start"), F.col("start_cell").alias("cell")).agg(
        F.count(F.lit(1)).alias("rides")
    )
    return with_centre(counts).select("hour_start", "cell", "lon", "lat", "rides")


LATEST_CLEAN_STARTS_SQL = f"""
SELECT *, {cell_sql('start_lon', 'start_lat')} AS start_cell, {cell_sql('end_lon', 'end_lat')} AS end_cell
FROM ({LATEST_RIDE_EVENTS_SQL}) WHERE is_start AND {BOX_SQL}
"""

PICKUP_HEATMAP_SQL = f"""
SELECT hour_start, cell, {_LON} AS lon, {_LAT} AS lat, rides FROM (
  SELECT date_trunc('hour', start_time) AS hour_start, start_cell AS cell, count(*) AS rides
  FROM ({LATEST_CLEAN_STARTS_SQL}) GROUP BY 1, 2)
"""


def sliding_cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides started per pickup cell in one-hour windows sliding every 15 minutes."""
    starts = _cleansed_latest_starts(spark, data_dir)
    counts = starts.groupBy(F.window("start_time", "1 hour", "15 minutes").alias("w"), F.col("start_cell").alias("cell")).agg(
        F.count(F.lit(1)).alias("rides")
    )
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cell", "rides")


SLIDING_CELL_DEMAND_SQL = f"""
WITH s AS (SELECT start_cell AS cell, epoch_us(start_time) AS us FROM ({LATEST_CLEAN_STARTS_SQL})),
w AS (SELECT cell, (us // 900000000 - k) * 900000000 AS ws FROM s, range(0, 4) r(k))
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 3600000000) AS window_end, cell,
       count(*) AS rides
FROM w GROUP BY ws, cell
"""


def hourly_direction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished rides per UTC hour of end time and heading bucket, by each ride's latest END."""
    ends = R.with_direction(R.cleanse_rides(L.latest_ends(_rides(spark, data_dir))))
    return ends.groupBy(F.date_trunc("hour", "end_time").alias("hour_start"), "bucket").agg(F.count(F.lit(1)).alias("rides"))


LATEST_CLEAN_ENDS_SQL = f"""
SELECT *, {cell_sql('start_lon', 'start_lat')} AS start_cell, {cell_sql('end_lon', 'end_lat')} AS end_cell,
       {DISTANCE_SQL} AS distance, {DIRECTION_SQL} AS direction
FROM ({LATEST_RIDE_EVENTS_SQL}) WHERE NOT is_start AND {BOX_SQL}
"""

HOURLY_DIRECTION_MIX_SQL = f"""
SELECT date_trunc('hour', end_time) AS hour_start, CAST(trunc(direction / 45) AS INTEGER) AS bucket,
       count(*) AS rides
FROM ({LATEST_CLEAN_ENDS_SQL}) GROUP BY 1, 2
"""


def route_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells along each cleansed ride's straight path, from its latest START, walked west to east."""
    starts = R.cleanse_rides(L.latest_starts(_rides(spark, data_dir)))
    return walk_routes(starts)


def route_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose path crosses each cell, with the cell's centre.

    A path never revisits a cell (each step moves east or further along its
    one vertical direction), so counting path rows per cell counts rides.
    """
    paths = route_cells(spark, data_dir)
    counts = paths.groupBy("cell").agg(F.count(F.lit(1)).alias("rides"))
    return with_centre(counts).select("cell", "lon", "lat", "rides")


def fare_per_distance_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average fare per nominal kilometre of rides starting in each cell."""
    ends = R.with_distance(R.with_cells(R.cleanse_rides(L.latest_ends(_rides(spark, data_dir)))))
    fares = L.latest_fares(read_table(spark, data_dir, "fare_events")).select("ride_id", "total_fare")
    rides = ends.join(fares, "ride_id").where(F.col("distance") != 0)
    agg = rides.groupBy(F.col("start_cell").alias("cell")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum(F.col("total_fare").cast("double")).alias("fare_total"),
        F.sum("distance").alias("distance_total"),
    )
    return agg.withColumn("fare_per_km", F.col("fare_total") / F.col("distance_total"))


FARE_PER_DISTANCE_BY_CELL_SQL = f"""
SELECT start_cell AS cell, count(*) AS rides, sum(CAST(f.total_fare AS DOUBLE)) AS fare_total,
       sum(distance) AS distance_total, sum(CAST(f.total_fare AS DOUBLE)) / sum(distance) AS fare_per_km
FROM ({LATEST_CLEAN_ENDS_SQL}) e JOIN ({LATEST_FARES_SQL}) f USING (ride_id)
WHERE distance <> 0 GROUP BY start_cell
"""


def approx_top_pickup_cells(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest pickup cells per UTC day, by each ride's latest START.

    Counts are exact: the grid bounds the number of (day, cell) groups, so a
    grouped count plus an exact two-stage top-k costs no more than a sketch.
    """
    starts = _cleansed_latest_starts(spark, data_dir)
    counts = starts.groupBy(F.to_date("start_time").alias("start_date"), F.col("start_cell").alias("cell")).agg(
        F.count(F.lit(1)).alias("rides")
    )
    top = A.top_k(counts, ["start_date"], [F.col("rides").desc(), F.col("cell").asc()], k, "cell")
    return top.select("start_date", "place", "cell", "rides")


def _x_sql(lon: str) -> str:
    return f"CAST(floor((74.05::DOUBLE - abs(CAST({lon} AS DOUBLE))) / 0.0014::DOUBLE) AS BIGINT)"


def _y_sql(lat: str) -> str:
    return f"CAST(floor((41.0::DOUBLE - CAST({lat} AS DOUBLE)) / 0.00125::DOUBLE) AS BIGINT)"


ROUTE_CELLS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT ride_id, {_x_sql('start_lon')} AS px, {_y_sql('start_lat')} AS py, {_x_sql('end_lon')} AS qx, {_y_sql('end_lat')} AS qy
  FROM ({LATEST_CLEAN_STARTS_SQL})),
o AS (
  SELECT ride_id,
         CASE WHEN px <= qx THEN px ELSE qx END AS sx, CASE WHEN px <= qx THEN py ELSE qy END AS sy,
         CASE WHEN px <= qx THEN qx ELSE px END AS ex, CASE WHEN px <= qx THEN qy ELSE py END AS ey
  FROM e),
walk(ride_id, step, cx, cy, sx, sy, ex, ey, s) AS (
  SELECT ride_id, 1, sx, sy, sx, sy, ex, ey, CAST(ey - sy AS DOUBLE) / (CAST(ex - sx AS DOUBLE) + 1e-8) FROM o
  UNION ALL
  SELECT ride_id, step + 1,
         CASE WHEN s > 0 THEN cx + CASE WHEN diag OR t < cy THEN 1 ELSE 0 END
              ELSE cx + CASE WHEN diag THEN 1 ELSE 0 END + CASE WHEN t > y1 THEN 1 ELSE 0 END END,
         CASE WHEN s > 0 THEN cy + CASE WHEN diag OR NOT (t < cy) THEN 1 ELSE 0 END
              ELSE y1 - CASE WHEN t > y1 THEN 0 ELSE 1 END END,
         sx, sy, ex, ey, s
  FROM (SELECT *, abs(t - cy) < 0.05 AS diag, cy - CASE WHEN s <= 0 AND abs(t - cy) < 0.05 THEN 1 ELSE 0 END AS y1
        FROM (SELECT *, (cx - sx + 0.5) * s + sy + CASE WHEN s > 0 THEN -0.5 ELSE 0.5 END AS t
              FROM walk WHERE cx < ex OR cy <> ey)))
SELECT ride_id, CAST(step AS INTEGER) AS step, CAST(cx + 250 * cy AS INTEGER) AS cell FROM walk
"""

ROUTE_CELL_TRAFFIC_SQL = f"""
SELECT cell, {_LON} AS lon, {_LAT} AS lat, count(DISTINCT ride_id) AS rides FROM ({ROUTE_CELLS_SQL}) GROUP BY cell
"""

APPROX_TOP_PICKUP_CELLS_SQL = f"""
SELECT start_date, CAST(place AS INTEGER) AS place, cell, rides FROM (
  SELECT *, row_number() OVER (PARTITION BY start_date ORDER BY rides DESC, cell) AS place FROM (
    SELECT CAST(start_time AS DATE) AS start_date, start_cell AS cell, count(*) AS rides
    FROM ({LATEST_CLEAN_STARTS_SQL}) GROUP BY 1, 2))
WHERE place <= 10
"""


def od_cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per pickup cell and drop-off cell per UTC day, by each ride's latest START inside the box.

    An origin-destination matrix for the grid; one grouped count with partial
    aggregation, bounded by days times occupied cell pairs.
    """
    starts = _cleansed_latest_starts(spark, data_dir)
    return starts.groupBy(F.to_date("start_time").alias("ride_date"), "start_cell", "end_cell").agg(
        F.count(F.lit(1)).alias("rides")
    )


OD_CELL_FLOWS_SQL = f"""
SELECT CAST(start_time AS DATE) AS ride_date, start_cell, end_cell, count(*) AS rides
FROM ({LATEST_CLEAN_STARTS_SQL}) GROUP BY 1, 2, 3
"""
