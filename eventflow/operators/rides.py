"""Row-level ride operators: selection, cleansing, grid tagging, durations and geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions import geo
from eventflow.functions.timecols import ride_event_time, seconds_between, whole_minutes
from eventflow.operators.latest import latest_ends


def select_ride_events(rides: DataFrame, starts: bool = True, skip_every: int | None = None) -> DataFrame:
    """Keep STARTs (or ENDs); optionally withhold rides whose id is divisible by ``skip_every``."""
    cond = F.col("is_start") if starts else ~F.col("is_start")
    if skip_every:
        cond = cond & (F.pmod(F.col("ride_id"), F.lit(skip_every)) != 0)
    return rides.where(cond)


def cleanse_rides(rides: DataFrame, grid: geo.Grid = geo.CITY) -> DataFrame:
    """Keep rows whose pickup and drop-off both lie in the city box."""
    return rides.where(geo.ride_in_box(grid))


def with_cells(rides: DataFrame, grid: geo.Grid = geo.CITY) -> DataFrame:
    """Add ``start_cell`` and ``end_cell`` grid cells."""
    return rides.withColumns(
        {
            "start_cell": geo.cell_id("start_lon", "start_lat", grid),
            "end_cell": geo.cell_id("end_lon", "end_lat", grid),
        }
    )


def cleansed_ride_cells(rides: DataFrame, grid: geo.Grid = geo.CITY) -> DataFrame:
    return with_cells(cleanse_rides(rides, grid), grid)


def with_event_time(rides: DataFrame) -> DataFrame:
    return rides.withColumn("ts", ride_event_time())


def ride_event_lag(rides: DataFrame) -> DataFrame:
    """Event time and how many whole seconds after it the row arrived."""
    return with_event_time(rides).withColumn("lag_seconds", seconds_between(F.col("ts"), F.col("arrived_at")))


def ride_durations(rides: DataFrame) -> DataFrame:
    """END rows with their whole-minute duration (null when the end precedes the start)."""
    return select_ride_events(rides, starts=False).withColumn("minutes", whole_minutes())


def with_distance(rides: DataFrame, corrected: bool = False) -> DataFrame:
    """Pickup to drop-off distance in nominal kilometres."""
    return rides.withColumn("distance", geo.flat_distance("start_lon", "start_lat", "end_lon", "end_lat", corrected=corrected))


def with_distance_from(rides: DataFrame, lon: float, lat: float) -> DataFrame:
    """Distance from a fixed point to each event's own location: pickup for a START, drop-off for an END."""
    here_lon = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    here_lat = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    point = rides.withColumns(
        {"_p_lon": F.lit(lon).cast("float"), "_p_lat": F.lit(lat).cast("float"), "_e_lon": here_lon, "_e_lat": here_lat}
    )
    return point.withColumn("distance", geo.flat_distance("_p_lon", "_p_lat", "_e_lon", "_e_lat")).drop(
        "_p_lon", "_p_lat", "_e_lon", "_e_lat"
    )


def with_direction(rides: DataFrame, corrected: bool = False) -> DataFrame:
    """Heading from pickup to drop-off and its 45-degree bucket."""
    d = geo.heading("start_lon", "start_lat", "end_lon", "end_lat", corrected=corrected)
    return rides.withColumn("direction", d).withColumn("bucket", geo.heading_bucket("direction"))


def finished_rides(rides: DataFrame, grid: geo.Grid = geo.CITY) -> DataFrame:
    """Each ride's latest END, inside the box and not before its start."""
    return cleanse_rides(latest_ends(rides), grid).where(F.col("end_time") >= F.col("start_time"))


def travel_trips(rides: DataFrame, grid: geo.Grid = geo.CITY) -> DataFrame:
    """Trips for the travel-time model: each ride's latest END, inside the box, not ending before it starts.

    Columns: ride_id, arrived_at, start_time, end_time, end_cell, distance (x),
    minutes (y) and bucket.
    """
    trips = with_direction(with_distance(finished_rides(rides, grid)))
    return trips.select(
        "ride_id", "arrived_at", "start_time", "end_time",
        geo.cell_id("end_lon", "end_lat", grid).alias("end_cell"),
        "distance", whole_minutes().alias("minutes"), "bucket",
    )
