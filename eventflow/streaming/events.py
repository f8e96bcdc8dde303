"""Event-time streaming jobs: reconciliation, sensor latches and windows.

Joins between streams are bounded in time on both sides, so Spark evicts
state once the watermark passes; unmatched rows of outer joins are emitted
exactly then. The sensor latch keeps a table of the sensors that have tripped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators import latest as L
from eventflow.operators import matching as M
from eventflow.operators import rides as R
from eventflow.plans.sensors import latched, trips, window_readings, window_stats
from eventflow.sources import logs
from eventflow.streaming.steps import output, start_steps

TAXI_DELAY = "60 seconds"


def _sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, partition_by: list[str] | None = None):
    from eventflow.streaming.jobs import file_sink

    return file_sink(df, path, checkpoint, trigger, partition_by=partition_by)


def reconcile_stream(rides: DataFrame, fares: DataFrame, skip_every: int | None = 1000, delay: str = TAXI_DELAY) -> DataFrame:
    """START rides and fares matched on ride id and start time, with unmatched ones on each side.

    A full outer stream-stream join whose keys include the watermarked start
    time: matches come out at once, and a record still alone when the
    watermark passes its start time comes out as unmatched. Records that arrive
    more than ``delay`` after their start time take no part and come out as late.
    """
    late = M.came_late(delay)
    starts = R.select_ride_events(rides, starts=True, skip_every=skip_every)
    r = starts.where(~late).select(
        F.col("ride_id").alias("r_id"), F.col("arrived_at").alias("ride_arrived_at"),
        F.col("start_time").alias("ride_start_time"),
    ).withWatermark("ride_start_time", delay)
    f = fares.where(~late).select(
        F.col("ride_id").alias("f_id"), F.col("arrived_at").alias("fare_arrived_at"),
        F.col("start_time").alias("fare_start_time"), "tip", "total_fare",
    ).withWatermark("fare_start_time", delay)
    cond = (F.col("r_id") == F.col("f_id")) & (F.col("ride_start_time") == F.col("fare_start_time"))
    joined = r.join(f, cond, "fullOuter")
    status = (
        F.when(F.col("r_id").isNull(), F.lit("unmatched_fare"))
        .when(F.col("f_id").isNull(), F.lit("unmatched_ride"))
        .otherwise(F.lit("matched"))
    )
    told = joined.select(
        status.alias("status"), F.coalesce("r_id", "f_id").alias("ride_id"), "ride_arrived_at", "ride_start_time",
        "fare_arrived_at", "fare_start_time", "tip", "total_fare",
    )
    late_rides = starts.where(late).select(F.lit("late_ride").alias("status"), "ride_id", F.col("arrived_at").alias("ride_arrived_at"), F.col("start_time").alias("ride_start_time"))
    late_fares = fares.where(late).select(
        F.lit("late_fare").alias("status"), "ride_id", F.col("arrived_at").alias("fare_arrived_at"), F.col("start_time").alias("fare_start_time"), "tip", "total_fare"
    )
    return told.unionByName(late_rides, allowMissingColumns=True).unionByName(late_fares, allowMissingColumns=True)


def start_reconcile(
    rides: DataFrame, fares: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, delay: str = TAXI_DELAY
) -> StreamingQuery:
    """Reconciliation into one folder per status: matched, unmatched_ride, unmatched_fare, late_ride and late_fare.

    ``delay`` is how late a record may arrive and still find its partner.
    """
    return _sink(reconcile_stream(rides, fares, delay=delay), out, checkpoint, trigger, partition_by=["status"])


def start_sensor_latch(readings: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Latch status per reading; ``onset`` marks the reading that tripped its sensor (an alert).

    The sensors that have tripped are kept from one micro-batch to the next. Read the result with ``latch_readings``.
    """

    def step(batch: DataFrame, kept: dict[str, DataFrame]) -> dict[str, DataFrame]:
        known = kept["tripped"].withColumn("before", F.lit(True))
        rows = latched(batch).join(known, "id", "left")
        status = F.when(F.col("before") | F.col("tripped_at").isNotNull(), F.lit("abnormal")).otherwise(F.lit("normal"))
        onset = F.col("before").isNull() & F.coalesce(F.col("tripped_at") == F.col("seq"), F.lit(False))
        tripped = kept["tripped"].unionByName(batch.where(trips()).select("id")).distinct()
        return {"readings": rows.select("seq", "id", "temperature", "ts", status.alias("status"), onset.alias("onset")), "tripped": tripped}

    return start_steps(readings.select("seq", "id", "temperature", "ts"), step, {"tripped": "id int"}, folder, checkpoint, trigger)


def latch_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All readings that the latch has judged."""
    return output(spark, folder, "readings")


def start_sensor_windows(
    sensor_lines: DataFrame, out: str, checkpoint: str, delay: str = "5 seconds", stats: bool = False, trigger: dict | None = None
) -> StreamingQuery:
    """Parse the sensor feed and write each finished 10-second window (readings, or statistics)."""
    readings = logs.ingest_sensor_readings(sensor_lines).withWatermark("ts", delay)
    windows = window_stats(readings) if stats else window_readings(readings)
    return _sink(windows, out, checkpoint, trigger)


def start_tick_windows(
    tick_lines: DataFrame, out: str, checkpoint: str, delay: str = "10 seconds", sorted_times: bool = False,
    trigger: dict | None = None,
):
    """Parse the tick feed and write each finished 3-second window: count, first and last time,
    or with ``sorted_times`` all tick times in ascending order."""
    from eventflow.plans.sensors import window_sorted_times, window_summary

    ticks = logs.ingest_ticks(tick_lines).withWatermark("ts", delay)
    windows = window_sorted_times(ticks) if sorted_times else window_summary(ticks)
    return _sink(windows, out, checkpoint, trigger)


def start_raw_ride_cleansing(
    ride_lines: DataFrame, out: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Raw ride lines to cleansed, grid-tagged rows partitioned by event date, plus a quarantine."""
    parsed = logs.parse_ride_lines(ride_lines)
    kept = R.cleansed_ride_cells(logs.accepted(parsed, ["file_name", "line_no"], logs.RIDE_COLUMNS))
    kept = kept.withColumn("event_date", F.to_date(R.ride_event_time()))
    bad = logs.quarantined(parsed, ["file_name", "line_no"])
    return [
        _sink(kept, out, checkpoint.rstrip("/") + "/cleansed", trigger, partition_by=["event_date"]),
        _sink(bad, quarantine, checkpoint.rstrip("/") + "/quarantine", trigger),
    ]


def merge_latest_fares(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge fare deliveries into a latest-fare table keyed by ride_id; replaying a batch changes nothing."""
    return L.latest_fares(table.unionByName(updates.select(*table.columns)))


def start_window_table(
    windows: DataFrame, keys: list[str], out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a windowed aggregate current in an update table, late rows included.

    ``windows`` is an aggregation over a stream watermarked with the longest
    lateness to honour. Update mode emits the windows a micro-batch changed
    (a late row re-emits its own window); windows older than the watermark
    leave the state. Read with ``jobs.read_update_table(spark, out, keys)``.
    """
    from eventflow.streaming.jobs import start_update_table

    return start_update_table(windows, out, checkpoint, trigger)


def start_tick_window_table(
    tick_lines: DataFrame, out: str, checkpoint: str, lateness: str = "10 minutes", sorted_times: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Tick windows kept current while ticks up to ``lateness`` late still arrive."""
    from eventflow.plans.sensors import window_sorted_times, window_summary

    ticks = logs.ingest_ticks(tick_lines).withWatermark("ts", lateness)
    windows = window_sorted_times(ticks) if sorted_times else window_summary(ticks)
    return start_window_table(windows, ["code", "window_start"], out, checkpoint, trigger)


def start_sensor_window_table(
    sensor_lines: DataFrame, out: str, checkpoint: str, lateness: str = "1 hour", stats: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Sensor windows (readings or statistics) kept current while readings up to ``lateness`` late arrive."""
    readings = logs.ingest_sensor_readings(sensor_lines).withWatermark("ts", lateness)
    windows = window_stats(readings) if stats else window_readings(readings)
    return start_window_table(windows, ["id", "window_start"], out, checkpoint, trigger)


def start_longest_line_table(text_lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Longest line per first character, kept current; state is one row per first character."""
    from eventflow.plans.text import non_blank
    from eventflow.streaming.jobs import start_update_table

    best = non_blank(text_lines).groupBy("initial").agg(
        F.max(F.struct("length", (-F.col("seq")).alias("neg_seq"), "line")).alias("b")
    ).select("initial", (-F.col("b.neg_seq")).alias("seq"), F.col("b.line").alias("line"), F.col("b.length").alias("length"))
    return start_update_table(best, out, checkpoint, trigger)


def start_gap_sessions(
    car_lines: DataFrame, out: str, checkpoint: str, lateness: str = "1 hour", gap: str = "15 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Driving sessions per car, split by more than ``gap`` of silence, written when they close.

    Session windows under a watermark of the feed's worst lateness: a session
    is final once the watermark passes its last event plus the gap.
    """
    from eventflow.plans.telemetry import stats_aggs, style

    events = logs.ingest_car_events(car_lines).withWatermark("ts", lateness)
    sessions = events.groupBy("car_id", F.session_window("ts", gap).alias("s")).agg(*stats_aggs())
    return _sink(
        sessions.withColumn("style", style()).select(
            "car_id", "start_time", "end_time", "length", "max_speed", "erraticness", "style"
        ),
        out, checkpoint, trigger,
    )


def unmatched_fares_stream(rides: DataFrame, fares: DataFrame, skip_every: int | None = 1000, delay: str = TAXI_DELAY) -> DataFrame:
    """Fare rows for which no START of the same ride id and start time arrived within the wait, and those later than it.

    ``status`` is unmatched or late.
    """
    late = M.came_late(delay)
    starts = R.select_ride_events(rides, starts=True, skip_every=skip_every).where(~late).select(
        F.col("ride_id").alias("r_id"), F.col("start_time").alias("r_start")
    ).withWatermark("r_start", delay)
    watermarked = fares.where(~late).withWatermark("start_time", delay)
    cond = (F.col("ride_id") == F.col("r_id")) & (F.col("start_time") == F.col("r_start"))
    joined = watermarked.join(starts, cond, "leftOuter")
    alone = joined.where(F.col("r_id").isNull()).select(*fares.columns, F.lit("unmatched").alias("status"))
    return alone.unionByName(fares.where(late).withColumn("status", F.lit("late")))


def start_unmatched_fares(
    rides: DataFrame, fares: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, delay: str = TAXI_DELAY
) -> StreamingQuery:
    """Fares that never found their ride, written once their wait, ``delay``, has passed; late fares have their own folder."""
    return _sink(unmatched_fares_stream(rides, fares, delay=delay), out, checkpoint, trigger, partition_by=["status"])
