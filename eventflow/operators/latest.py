"""Collapse repeated and re-sent deliveries to the latest version of each record.

A later delivery replaces an earlier one. The latest row is picked with one
grouped ``max`` over a struct whose leading fields are the ordering, so Spark
aggregates partially before the shuffle and no key needs all its rows in one
place. Exact repeats collapse for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RIDE_FIELDS = [
    "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat", "end_lon",
    "end_lat", "passenger_cnt", "taxi_id", "driver_id", "arrived_at",
]
# Tie-break order among deliveries of one ride event sharing arrived_at.
RIDE_TIE_ORDER = [
    "passenger_cnt", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat",
    "taxi_id", "driver_id",
]
FARE_FIELDS = [
    "ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare",
    "arrived_at",
]
# Tie-break order among deliveries of one fare sharing arrived_at.
FARE_TIE_ORDER = ["total_fare", "tip", "tolls", "payment_type", "start_time", "taxi_id", "driver_id"]


def ride_version():
    """Struct ordering ride deliveries: latest arrival first, then the tie-break fields."""
    order = ["arrived_at", *RIDE_TIE_ORDER]
    rest = [c for c in RIDE_FIELDS if c not in order]
    return F.struct(*[F.col(c) for c in order + rest])


def _latest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row per key that comes last by ``order``, with these columns only."""
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("v"))
    return best.select(*keys, *[F.col("v." + c).alias(c) for c in order])


def latest_ride_events(rides: DataFrame) -> DataFrame:
    """One row per (ride_id, is_start): the latest delivery (NaN ranks above every number)."""
    return _latest(rides, ["ride_id", "is_start"], ["arrived_at", *RIDE_TIE_ORDER]).select(RIDE_FIELDS)


def _latest_of_kind(rides: DataFrame, starts: bool) -> DataFrame:
    """Latest STARTs or ENDs, laid out by ride_id alone so that a join on it needs no further shuffle."""
    kind = rides.where(F.col("is_start") if starts else ~F.col("is_start"))
    return _latest(kind, ["ride_id"], ["arrived_at", *RIDE_TIE_ORDER]).withColumn("is_start", F.lit(starts)).select(RIDE_FIELDS)


def latest_starts(rides: DataFrame) -> DataFrame:
    return _latest_of_kind(rides, starts=True)


def latest_ends(rides: DataFrame) -> DataFrame:
    return _latest_of_kind(rides, starts=False)


def latest_fares(fares: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ride_id: the latest fare delivery, ties by total, tip, tolls, type, ...

    With ``columns``, only ride_id and these are returned; fields that rank after the last of them can't change them
    and aren't shuffled.
    """
    order = ["arrived_at", *FARE_TIE_ORDER]
    if columns:
        order = order[: max(order.index(c) for c in columns) + 1]
    return _latest(fares, ["ride_id"], order).select(["ride_id", *columns] if columns else FARE_FIELDS)


def ride_state(rides: DataFrame) -> DataFrame:
    """Per ride_id: latest START and latest END as structs, and the last arrival.

    The state merges by taking maxima, so merging batches in any order, or
    replaying one, gives the same table as one pass over all rows.
    """
    version = ride_version()
    return rides.groupBy("ride_id").agg(
        F.max(F.when(F.col("is_start"), version)).alias("start"),
        F.max(F.when(~F.col("is_start"), version)).alias("end"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def merge_ride_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold new ride deliveries into an existing ride state table."""
    return (
        state.unionByName(ride_state(updates))
        .groupBy("ride_id")
        .agg(
            F.max("start").alias("start"),
            F.max("end").alias("end"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )
    )


def ride_state_view(state: DataFrame) -> DataFrame:
    """Current row per ride from the ride state: status and the fields of its latest events."""
    s, e = F.col("start"), F.col("end")
    status = (
        F.when(s.isNotNull() & e.isNotNull(), F.lit("closed"))
        .when(s.isNotNull(), F.lit("open"))
        .otherwise(F.lit("end_only"))
    )

    def pick(c: str):
        return F.coalesce(F.col("start." + c), F.col("end." + c))

    return state.select(
        "ride_id",
        status.alias("status"),
        pick("start_time").alias("start_time"),
        F.col("end.end_time").alias("end_time"),
        pick("taxi_id").alias("taxi_id"),
        pick("driver_id").alias("driver_id"),
        pick("passenger_cnt").alias("passenger_cnt"),
        "last_arrived_at",
    )
