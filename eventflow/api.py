"""The library's operations as plain DataFrame functions, in one place.

Each function takes and returns DataFrames (or streams, where noted), so it
composes with any source; the named jobs in ``eventflow.plans`` are built
from these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.geo import CITY, Grid
from eventflow.operators.aggregates import hourly_tips, top_k, top_one
from eventflow.operators.latest import latest_fares, latest_ride_events, merge_ride_state, ride_state, ride_state_view
from eventflow.operators.matching import pair_and_clear, reconcile, unmatched_fares, waiting_records
from eventflow.operators.ordered import (
    next_in_order,
    position_in_order,
    previous_in_order,
    running_max,
    running_sum,
    running_sums,
)
from eventflow.operators.rides import (
    cleanse_rides,
    ride_durations,
    select_ride_events,
    travel_trips,
    with_cells,
    with_direction,
    with_distance,
    with_distance_from,
    with_event_time,
)
from eventflow.operators.routes import route_cells
from eventflow.operators.windows import watermark_trace
from eventflow.plans.customers import enrich_asof, merge_version_history, trades_per_tier, version_history
from eventflow.plans.grid import with_centre
from eventflow.plans.ingest import top_driver_per_hour
from eventflow.plans.rides import alerts_for_long_rides, ride_quality
from eventflow.plans.fares import fare_quality
from eventflow.plans.sensors import fault_latch, fault_onsets, window_readings, window_sorted_times, window_stats, window_summary
from eventflow.plans.telemetry import gap_sessions, segment_stats_by, segment_stats_by_hour, stop_segments
from eventflow.plans.travel import fit_model, predict
from eventflow.sources.export import decode_ride_messages, encode_ride_messages, ride_records, write_records, write_ride_records
from eventflow.sources.logs import ingest_car_events, ingest_fares, ingest_rides, ingest_sensor_readings, ingest_ticks


def filter_adults(people: DataFrame, min_age: int = 18) -> DataFrame:
    """People aged ``min_age`` or more; null ages dropped, names kept as written."""
    return people.where(F.col("age") >= min_age)


def ride_event_counts(rides: DataFrame) -> DataFrame:
    """Ride events per driver; a finished ride counts twice."""
    return rides.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n"))


def max_duration_by_driver(rides: DataFrame) -> DataFrame:
    """Longest whole-minute ride per driver over END events."""
    return ride_durations(rides).groupBy("driver_id").agg(F.max("minutes").alias("minutes"))


def locate_cells(df: DataFrame, cell: str = "cell") -> DataFrame:
    """Add the centre point (lon, lat) of a cell column."""
    return with_centre(df, cell)


def cleansed_ride_cells(rides: DataFrame, grid: Grid = CITY) -> DataFrame:
    """Ride rows inside the city box, tagged with their grid cells."""
    return with_cells(cleanse_rides(rides, grid), grid)


def bound_lateness(stream: DataFrame, ts: str, delay: str) -> DataFrame:
    """Let event-time windows and joins wait ``delay`` for disordered rows, then close them."""
    return stream.withWatermark(ts, delay)


__all__ = [
    "CITY", "Grid", "alerts_for_long_rides", "bound_lateness", "cleanse_rides", "cleansed_ride_cells",
    "decode_ride_messages", "encode_ride_messages", "enrich_asof", "fare_quality", "fault_latch", "fault_onsets",
    "filter_adults", "fit_model", "gap_sessions", "hourly_tips", "ingest_car_events", "ingest_fares", "ingest_rides",
    "ingest_sensor_readings", "ingest_ticks", "latest_fares", "latest_ride_events", "locate_cells",
    "max_duration_by_driver", "merge_ride_state", "merge_version_history", "next_in_order",
    "pair_and_clear", "position_in_order", "predict", "previous_in_order", "reconcile", "ride_durations",
    "ride_event_counts", "ride_quality", "ride_records", "ride_state", "ride_state_view", "route_cells",
    "running_max", "running_sum", "running_sums", "segment_stats_by", "segment_stats_by_hour", "select_ride_events", "stop_segments",
    "top_driver_per_hour", "top_k", "top_one", "trades_per_tier", "travel_trips", "unmatched_fares",
    "version_history", "waiting_records", "watermark_trace", "window_readings", "window_sorted_times", "window_stats",
    "window_summary", "with_cells", "with_direction", "with_distance", "with_distance_from", "with_event_time",
    "write_records", "write_ride_records",
]
