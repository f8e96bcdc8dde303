"""Matching rides with fares: pair-and-clear enrichment, reconciliation and as-of joins.

Pair-and-clear semantics per ride_id, records taken in arrival order (a ride
before a fare on equal times): each side holds at most one waiting record, a
new record replaces its side's waiting one, and when both sides hold one the
pair is emitted and both are cleared.

Written as window functions over a ride's deliveries instead of a per-key
loop. After a record of the same side as the one before it, a record always
waits ("open"); a record of the other side toggles that state, making a pair
where one waited. The first record waits. So record i leaves one waiting iff
(i - a) is even, a being the last record up to i that follows one of its own
side (or the first record if none does).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.rides import select_ride_events

RIDE_SIDE = ["start_time", "taxi_id", "driver_id", "passenger_cnt", "arrived_at"]
FARE_SIDE = ["start_time", "payment_type", "tip", "tolls", "total_fare", "arrived_at"]


def record_sequence(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """START rows and fares as one table of records: ride_id, side, arrived_at and the record in ``r`` or ``f``."""
    ride_rec = F.struct(*[F.col(c) for c in RIDE_SIDE])
    fare_rec = F.struct(*[F.col(c) for c in FARE_SIDE])
    r = rides.select(
        "ride_id", F.lit(0).alias("side"), "arrived_at", ride_rec.alias("r"), F.lit(None).cast(fare_rec_type(fares)).alias("f")
    )
    f = fares.select(
        "ride_id", F.lit(1).alias("side"), "arrived_at", F.lit(None).cast(ride_rec_type(rides)).alias("r"), fare_rec.alias("f")
    )
    events = r.unionByName(f)
    # Same-side records arriving together may be taken in any order; a hash makes the choice repeatable.
    return events.withColumn("_tb", F.xxhash64("r", "f"))


def ride_rec_type(rides: DataFrame) -> str:
    return "struct<" + ",".join(f"{c}:{rides.schema[c].dataType.simpleString()}" for c in RIDE_SIDE) + ">"


def fare_rec_type(fares: DataFrame) -> str:
    return "struct<" + ",".join(f"{c}:{fares.schema[c].dataType.simpleString()}" for c in FARE_SIDE) + ">"


def side_runs(events: DataFrame) -> DataFrame:
    """Records with whether they begin a run of same-side records, and whether a record waits after them."""
    order = Window.partitionBy("ride_id").orderBy("arrived_at", "side", "_tb")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    with_place = events.select(
        "*", F.row_number().over(order).alias("_place"), F.coalesce(F.lag("side").over(order) != F.col("side"), F.lit(True)).alias("_new")
    )
    anchor = F.coalesce(F.max(F.when(~F.col("_new"), F.col("_place"))).over(upto), F.lit(1))
    with_open = with_place.withColumn("_open", (F.col("_place") - anchor) % 2 == 0).drop("_place")
    return with_open.select(
        "*",
        F.lag("_open").over(order).alias("_prev_open"),
        F.lag("r").over(order).alias("_prev_r"),
        F.lag("f").over(order).alias("_prev_f"),
        F.lead(F.lit(1)).over(order).isNull().alias("_is_last"),
    )


def pair_and_clear(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Pairs emitted by pair-and-clear matching of START rows and fares per ride_id."""
    return paired(side_runs(record_sequence(rides, fares)))


def _completes_pair() -> Column:
    return F.col("_new") & F.coalesce(F.col("_prev_open"), F.lit(False))


def _waits_at_end() -> Column:
    return F.col("_is_last") & F.col("_open")


def decided(runs: DataFrame) -> DataFrame:
    """The records that complete a pair or wait at the end: all that ``paired`` and ``still_waiting`` take from the runs."""
    return runs.where(_completes_pair() | _waits_at_end())


def paired(runs: DataFrame) -> DataFrame:
    """The pair that each run's first record completes, where the run before it left one waiting."""
    pairs = runs.where(_completes_pair())
    ride = F.when(F.col("side") == 0, F.col("r")).otherwise(F.col("_prev_r"))
    fare = F.when(F.col("side") == 1, F.col("f")).otherwise(F.col("_prev_f"))
    return pairs.select("ride_id", ride.alias("ride"), fare.alias("fare")).select(
        "ride_id",
        F.col("ride.start_time").alias("start_time"),
        F.col("ride.taxi_id").alias("taxi_id"),
        F.col("ride.driver_id").alias("driver_id"),
        F.col("ride.passenger_cnt").alias("passenger_cnt"),
        F.col("ride.arrived_at").alias("ride_arrived_at"),
        F.col("fare.start_time").alias("fare_start_time"),
        F.col("fare.payment_type").alias("payment_type"),
        F.col("fare.tip").alias("tip"),
        F.col("fare.tolls").alias("tolls"),
        F.col("fare.total_fare").alias("total_fare"),
        F.col("fare.arrived_at").alias("fare_arrived_at"),
    )


def waiting_records(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Records still waiting for a partner after pair-and-clear has consumed both inputs."""
    return waiting_view(still_waiting(side_runs(record_sequence(rides, fares))))


def still_waiting(runs: DataFrame) -> DataFrame:
    """The records that wait at the end, as records of the sequence."""
    return runs.where(_waits_at_end()).select("ride_id", "side", "arrived_at", "r", "f", "_tb")


def waiting_view(waiting: DataFrame) -> DataFrame:
    """Waiting records with the columns of their side filled."""
    return waiting.select(
        "ride_id",
        F.when(F.col("side") == 0, F.lit("ride")).otherwise(F.lit("fare")).alias("waiting"),
        F.col("r.arrived_at").alias("ride_arrived_at"),
        F.col("r.start_time").alias("start_time"),
        F.col("r.passenger_cnt").alias("passenger_cnt"),
        F.col("f.arrived_at").alias("fare_arrived_at"),
        F.col("f.payment_type").alias("payment_type"),
        F.col("f.tip").alias("tip"),
        F.col("f.total_fare").alias("total_fare"),
    )


def reconcile(rides: DataFrame, fares: DataFrame, tolerance_seconds: int = 0) -> DataFrame:
    """Full outer match of rides and fares on ride_id and start times within a tolerance.

    Matched pairs (repeats multiply), plus every ride and every fare that
    matched nothing, tagged by ``status``.
    """
    r = rides.select(
        F.col("ride_id").alias("r_id"), F.col("arrived_at").alias("ride_arrived_at"), F.col("start_time").alias("ride_start_time")
    )
    f = fares.select(
        F.col("ride_id").alias("f_id"), F.col("arrived_at").alias("fare_arrived_at"),
        F.col("start_time").alias("fare_start_time"), "tip", "total_fare",
    )
    cond: Column = F.col("r_id") == F.col("f_id")
    if tolerance_seconds:
        gap = F.abs(F.unix_micros("ride_start_time") - F.unix_micros("fare_start_time"))
        cond = cond & (gap <= F.lit(int(tolerance_seconds) * 1_000_000))
    else:
        cond = cond & (F.col("ride_start_time") == F.col("fare_start_time"))
    joined = r.join(f, cond, "full_outer")
    status = (
        F.when(F.col("r_id").isNull(), F.lit("unmatched_fare"))
        .when(F.col("f_id").isNull(), F.lit("unmatched_ride"))
        .otherwise(F.lit("matched"))
    )
    return joined.select(
        status.alias("status"), F.coalesce("r_id", "f_id").alias("ride_id"), "ride_arrived_at", "ride_start_time",
        "fare_arrived_at", "fare_start_time", "tip", "total_fare",
    )


def unmatched_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Fares with no ride of the same ride_id and start time."""
    keys = rides.select("ride_id", "start_time")
    return fares.join(keys, ["ride_id", "start_time"], "left_anti").select(*fares.columns)


def feed_records(rides: DataFrame, fares: DataFrame, skip_every: int | None = 1000) -> DataFrame:
    """STARTs (ids divisible by ``skip_every`` withheld) and fares as one table: feed, ride_id, start_time, arrived_at."""
    columns = ["ride_id", "start_time", "arrived_at"]
    ride_part = select_ride_events(rides, starts=True, skip_every=skip_every).select(F.lit("ride").alias("feed"), *columns)
    return ride_part.unionByName(fares.select(F.lit("fare").alias("feed"), *columns))


def came_late(wait: str) -> Column:
    """Whether a record arrived more than ``wait`` after its start time."""
    return F.col("arrived_at") > F.col("start_time") + F.expr(f"INTERVAL {wait}")


def has_partner(counts: Column) -> Column:
    """Whether both feeds have a record that ``counts`` for the same ride id and start time."""
    same = Window.partitionBy("ride_id", "start_time")
    return F.bool_or(counts & (F.col("feed") == "ride")).over(same) & F.bool_or(counts & (F.col("feed") == "fare")).over(same)


def account_for_records(records: DataFrame, wait: str) -> DataFrame:
    """Each record of both feeds with its status: late, or matched or unmatched among those in time."""
    late = came_late(wait)
    status = F.when(late, "late").when(has_partner(~late), "matched").otherwise("unmatched")
    return records.withColumn("status", status)
