"""Ride event jobs: selections, counts, running histories, ride state, alerts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.geo import in_box
from eventflow.functions.timecols import MICROS_PER_MINUTE, micros_bucket, whole_minutes
from eventflow.functions.timecols import ride_event_time as event_time_of
from eventflow.operators import latest as L
from eventflow.operators import rides as R
from eventflow.operators.alerts import judged_rides, ride_facts, sent_alerts
from eventflow.operators.ordered import position_in_order, running_max
from eventflow.plans.fares import LATEST_RIDE_EVENTS_SQL, copies_if, reason_rows, with_copies
from eventflow.sources.tables import read_table

# Width of the time blocks that split one driver's or taxi's order: a minute keeps even a
# key holding a tenth of a very large feed to about a gigabyte per block task.
BLOCK_MICROS = 60 * 1_000_000


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events")


def cleansed_ride_cells_batch(rides_df: DataFrame) -> DataFrame:
    """Cleansed, grid-tagged rows of a ride DataFrame (the batch form of the streaming sink)."""
    return R.cleansed_ride_cells(rides_df)


def select_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """START events, withholding rides whose id is divisible by 1000 (the expiring join's feed)."""
    return R.select_ride_events(_rides(spark, data_dir), starts=True, skip_every=1000)


SELECT_RIDE_EVENTS_SQL = "SELECT * FROM ride_events WHERE is_start AND ride_id % 1000 <> 0"


def ride_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-minute duration of every END event."""
    return R.ride_durations(_rides(spark, data_dir)).select(
        "ride_id", "driver_id", "start_time", "end_time", "arrived_at", "minutes"
    )


RIDE_DURATIONS_SQL = """
SELECT ride_id, driver_id, start_time, end_time, arrived_at,
       CASE WHEN end_time >= start_time THEN (epoch_us(end_time) - epoch_us(start_time)) // 60000000 END AS minutes
FROM ride_events WHERE NOT is_start
"""


def ride_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's own time and its delivery lag in whole seconds."""
    return R.ride_event_lag(_rides(spark, data_dir)).select(
        "ride_id", "is_start", "driver_id", "arrived_at", "ts", "lag_seconds"
    )


RIDE_EVENT_TIME_SQL = """
SELECT ride_id, is_start, driver_id, arrived_at, ts,
       CAST(trunc((epoch_us(arrived_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS ts FROM ride_events)
"""


def max_ride_minutes_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest whole-minute ride per driver over END events."""
    return R.ride_durations(_rides(spark, data_dir)).groupBy("driver_id").agg(F.max("minutes").alias("minutes"))


MAX_RIDE_MINUTES_BY_DRIVER_SQL = f"""
SELECT driver_id, max(minutes) AS minutes FROM ({RIDE_DURATIONS_SQL}) GROUP BY driver_id
"""


def driver_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events per driver; a finished ride counts twice."""
    return _rides(spark, data_dir).groupBy("driver_id").agg(F.count(F.lit(1)).alias("n"))


DRIVER_EVENT_COUNTS_SQL = "SELECT driver_id, count(*) AS n FROM ride_events GROUP BY driver_id"


def _arrival_order(rides: DataFrame) -> DataFrame:
    """Derived ascending sort column: START before END among equal arrival and ride."""
    return rides.withColumn("_end_first", F.when(F.col("is_start"), 0).otherwise(1))


def driver_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with its driver's running event count in arrival order."""
    rides = _arrival_order(_rides(spark, data_dir))
    out = position_in_order(
        rides, ["driver_id"], ["arrived_at", "ride_id", "_end_first"], micros_bucket("arrived_at", BLOCK_MICROS), "n"
    )
    return out.select("driver_id", "ride_id", "is_start", "arrived_at", "n")


DRIVER_RUNNING_COUNTS_SQL = """
SELECT driver_id, ride_id, is_start, arrived_at,
       row_number() OVER (PARTITION BY driver_id ORDER BY arrived_at, ride_id, is_start DESC) AS n
FROM ride_events
"""


def running_longest_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each END, the driver's longest ride so far in arrival order (earliest wins ties)."""
    ends = R.ride_durations(_rides(spark, data_dir)).withColumn("_neg_arr", -F.unix_micros("arrived_at")).withColumn(
        "_neg_id", -F.col("ride_id")
    )
    best = F.when(
        F.col("minutes").isNotNull(), F.struct("minutes", "_neg_arr", "_neg_id", F.col("ride_id").alias("rid"))
    )
    out = running_max(
        ends, ["driver_id"], ["arrived_at", "ride_id"], micros_bucket("arrived_at", BLOCK_MICROS), best, "_best"
    )
    return out.select(
        "driver_id", "ride_id", "arrived_at",
        F.col("_best.rid").alias("best_ride_id"), F.col("_best.minutes").alias("best_minutes"),
    )


def order_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each taxi's events by event time, START before END, then ride id."""
    rides = _arrival_order(R.with_event_time(_rides(spark, data_dir)))
    out = position_in_order(
        rides, ["taxi_id"], ["ts", "_end_first", "ride_id"], micros_bucket("ts", BLOCK_MICROS), "place"
    )
    return out.select("taxi_id", "ride_id", "is_start", "ts", "place")


ORDER_BY_EVENT_TIME_SQL = """
SELECT taxi_id, ride_id, is_start, ts,
       row_number() OVER (PARTITION BY taxi_id ORDER BY ts, is_start DESC, ride_id) AS place
FROM (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS ts FROM ride_events)
"""


def latest_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest START and latest END delivery of each ride."""
    return L.latest_ride_events(_rides(spark, data_dir))


def ride_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per ride merged from its START and END deliveries."""
    return L.ride_state_view(L.ride_state(_rides(spark, data_dir)))


RIDE_STATE_UPSERT_SQL = f"""
WITH lr AS ({LATEST_RIDE_EVENTS_SQL}),
st AS (SELECT * FROM lr WHERE is_start), en AS (SELECT * FROM lr WHERE NOT is_start),
la AS (SELECT ride_id, max(arrived_at) AS last_arrived_at FROM ride_events GROUP BY ride_id)
SELECT la.ride_id,
       CASE WHEN st.ride_id IS NOT NULL AND en.ride_id IS NOT NULL THEN 'closed'
            WHEN st.ride_id IS NOT NULL THEN 'open' ELSE 'end_only' END AS status,
       coalesce(st.start_time, en.start_time) AS start_time, en.end_time AS end_time,
       coalesce(st.taxi_id, en.taxi_id) AS taxi_id, coalesce(st.driver_id, en.driver_id) AS driver_id,
       coalesce(st.passenger_cnt, en.passenger_cnt) AS passenger_cnt, la.last_arrived_at
FROM la LEFT JOIN st USING (ride_id) LEFT JOIN en USING (ride_id)
"""


def passenger_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per day and passenger count, by each ride's latest START."""
    starts = L.latest_starts(_rides(spark, data_dir))
    return starts.groupBy(F.to_date("start_time").alias("ride_date"), "passenger_cnt").agg(
        F.count(F.lit(1)).alias("rides")
    )


PASSENGER_MIX_SQL = f"""
SELECT CAST(start_time AS DATE) AS ride_date, passenger_cnt, count(*) AS rides
FROM ({LATEST_RIDE_EVENTS_SQL}) WHERE is_start GROUP BY 1, 2
"""


def concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides in progress in each UTC minute, by each ride's latest END.

    A ride adds +1 at the minute holding its start and -1 at the first
    minute starting at or after its end. Deltas are summed per minute with
    partial aggregation, a running sum over the distinct minutes (a table
    bounded by the time span, not the row count) gives the level, and each
    level is expanded over the minutes until the next change.
    """
    ends = L.latest_ends(_rides(spark, data_dir)).where(F.col("end_time") > F.col("start_time"))
    s = F.unix_micros("start_time")
    e = F.unix_micros("end_time")
    first = F.floor(s / F.lit(MICROS_PER_MINUTE))
    after = F.ceil(e / F.lit(MICROS_PER_MINUTE))
    deltas = ends.select(F.explode(F.array(F.struct(first.alias("m"), F.lit(1).alias("d")), F.struct(after.alias("m"), F.lit(-1).alias("d")))).alias("x"))
    per_minute = deltas.groupBy(F.col("x.m").alias("m")).agg(F.sum("x.d").alias("d"))
    w = Window.orderBy("m")
    levels = per_minute.select(
        "m",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rides"),
        F.lead("m").over(w).alias("next_m"),
    ).where((F.col("rides") > 0) & F.col("next_m").isNotNull())
    minutes = levels.select(F.explode(F.sequence(F.col("m"), F.col("next_m") - 1)).alias("m"), "rides")
    return minutes.select(F.timestamp_micros(F.col("m") * MICROS_PER_MINUTE).alias("minute_start"), F.col("rides").cast("bigint"))


CONCURRENT_RIDES_SQL = f"""
WITH en AS (SELECT * FROM ({LATEST_RIDE_EVENTS_SQL}) WHERE NOT is_start AND end_time > start_time),
mins AS (
  SELECT unnest(range(epoch_us(start_time) // 60000000,
                      CAST(ceil(epoch_us(end_time) / 60000000.0) AS BIGINT))) AS m FROM en)
SELECT make_timestamptz(m * 60000000) AS minute_start, count(*) AS rides FROM mins GROUP BY m
"""


def taxi_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each taxi waits between the end of a ride and the start of its next ride."""
    from eventflow.operators.ordered import next_in_order

    ends = L.latest_ends(_rides(spark, data_dir)).where(F.col("end_time") >= F.col("start_time"))
    ends = ends.select("taxi_id", "ride_id", "start_time", "end_time")
    out = next_in_order(
        ends, ["taxi_id"], ["start_time", "ride_id"], micros_bucket("start_time", 24 * BLOCK_MICROS),
        ["ride_id", "start_time"],
    )
    out = out.where(F.col("next_ride_id").isNotNull())
    idle = ((F.unix_micros("next_start_time") - F.unix_micros("end_time")) / F.lit(1_000_000)).cast("bigint")
    return out.select("taxi_id", "ride_id", "next_ride_id", idle.alias("idle_seconds"))


TAXI_IDLE_GAPS_SQL = f"""
WITH en AS (SELECT * FROM ({LATEST_RIDE_EVENTS_SQL}) WHERE NOT is_start AND end_time >= start_time),
o AS (SELECT taxi_id, ride_id, end_time,
             lead(ride_id) OVER (PARTITION BY taxi_id ORDER BY start_time, ride_id) AS next_ride_id,
             lead(start_time) OVER (PARTITION BY taxi_id ORDER BY start_time, ride_id) AS next_start
      FROM en)
SELECT taxi_id, ride_id, next_ride_id,
       CAST(trunc((epoch_us(next_start) - epoch_us(end_time)) / 1000000.0) AS BIGINT) AS idle_seconds
FROM o WHERE next_ride_id IS NOT NULL
"""

RIDE_QUALITY_REASONS = [
    "repeat", "zero_coords", "nan_coords", "outside_box", "end_before_start", "no_end", "no_start", "late",
]


def ride_quality(rides: DataFrame) -> DataFrame:
    """Count ride deliveries by quality problem; a row may count under several reasons.

    Equal deliveries are folded into one row with their number, and these into one row a ride.
    """
    coords = ["start_lon", "start_lat", "end_lon", "end_lat"]
    any_zero = F.lit(False)
    any_nan = F.lit(False)
    for c in coords:
        any_zero = any_zero | (F.col(c) == 0.0)
        any_nan = any_nan | F.isnan(F.col(c))
    inside = in_box("start_lon", "start_lat") & in_box("end_lon", "end_lat")
    late = F.unix_micros("arrived_at") - F.unix_micros(event_time_of()) > F.lit(60_000_000)
    per_ride = with_copies(rides).groupBy("ride_id").agg(
        F.sum(F.col("copies") - 1).alias("repeat"),
        copies_if(any_zero).alias("zero_coords"),
        copies_if(any_nan).alias("nan_coords"),
        copies_if(~any_zero & ~any_nan & ~inside).alias("outside_box"),
        copies_if(~F.col("is_start") & (F.col("end_time") < F.col("start_time"))).alias("end_before_start"),
        copies_if(F.col("is_start")).alias("starts"),
        copies_if(~F.col("is_start")).alias("ends"),
        copies_if(late).alias("late"),
    )
    alone = {"no_end": F.when(F.col("ends") == 0, F.col("starts")), "no_start": F.when(F.col("starts") == 0, F.col("ends"))}
    return reason_rows(per_ride.agg(*[F.sum(alone.get(r, F.col(r))).alias(r) for r in RIDE_QUALITY_REASONS]), RIDE_QUALITY_REASONS)


def ride_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride deliveries counted per data quality problem."""
    return ride_quality(_rides(spark, data_dir))


RIDE_QUALITY_REPORT_SQL = """
WITH s AS (SELECT ride_id, bool_or(is_start) AS has_start, bool_or(NOT is_start) AS has_end
           FROM ride_events GROUP BY ride_id),
r AS (SELECT e.*, s.has_start, s.has_end,
        (start_lon = 0 OR start_lat = 0 OR end_lon = 0 OR end_lat = 0) AS zero,
        (CAST(start_lon AS VARCHAR) LIKE '%nan' OR CAST(start_lat AS VARCHAR) LIKE '%nan' OR CAST(end_lon AS VARCHAR) LIKE '%nan' OR CAST(end_lat AS VARCHAR) LIKE '%nan') AS nan,
        (CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
         AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
         AND CAST(start_lon AS VARCHAR) NOT LIKE '%nan' AND CAST(start_lat AS VARCHAR) NOT LIKE '%nan' AND CAST(end_lon AS VARCHAR) NOT LIKE '%nan' AND CAST(end_lat AS VARCHAR) NOT LIKE '%nan')
          AS inside
      FROM ride_events e JOIN s USING (ride_id)),
c AS (SELECT
    count(*) FILTER (WHERE zero) AS zero_coords,
    count(*) FILTER (WHERE nan) AS nan_coords,
    count(*) FILTER (WHERE NOT zero AND NOT nan AND NOT inside) AS outside_box,
    count(*) FILTER (WHERE NOT is_start AND end_time < start_time) AS end_before_start,
    count(*) FILTER (WHERE is_start AND NOT has_end) AS no_end,
    count(*) FILTER (WHERE NOT is_start AND NOT has_start) AS no_start,
    count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(CASE WHEN is_start THEN start_time ELSE end_time END)
                     > 60000000) AS late
  FROM r),
rep AS (SELECT coalesce(sum(n - 1), 0) AS rep FROM (SELECT count(*) AS n FROM ride_events GROUP BY ride_id, is_start, start_time, end_time, start_lon, start_lat,
     end_lon, end_lat, passenger_cnt, taxi_id, driver_id, arrived_at))
SELECT * FROM (
  SELECT 'repeat' AS reason, CAST((SELECT rep FROM rep) AS BIGINT) AS n
  UNION ALL SELECT 'zero_coords', zero_coords FROM c
  UNION ALL SELECT 'nan_coords', nan_coords FROM c
  UNION ALL SELECT 'outside_box', outside_box FROM c
  UNION ALL SELECT 'end_before_start', end_before_start FROM c
  UNION ALL SELECT 'no_end', no_end FROM c
  UNION ALL SELECT 'no_start', no_start FROM c
  UNION ALL SELECT 'late', late FROM c)
"""


def long_ride_alerts(spark: SparkSession, data_dir: str, limit_hours: int = 2) -> DataFrame:
    """Rides whose latest START has no END within ``limit_hours`` of it (inclusive), or no END at all."""
    return alerts_for_long_rides(_rides(spark, data_dir), limit_hours)


def alerts_for_long_rides(rides: DataFrame, limit_hours: int = 2) -> DataFrame:
    """Latest STARTs with no END in [start, start + limit], flagged never_ended when the ride has no END."""
    starts = L.latest_starts(rides).select("ride_id", "start_time", "taxi_id", "driver_id")
    ends = rides.where(~F.col("is_start")).select(F.col("ride_id").alias("e_id"), F.col("end_time").alias("e_end"))
    in_time = (
        (F.col("ride_id") == F.col("e_id"))
        & (F.col("e_end") >= F.col("start_time"))
        & (F.col("e_end") <= F.col("start_time") + F.expr(f"INTERVAL {limit_hours} HOURS"))
    )
    alerts = starts.join(ends, in_time, "left_anti")
    ended = rides.where(~F.col("is_start")).select("ride_id").distinct().withColumn("_ended", F.lit(True))
    return alerts.join(ended, "ride_id", "left").select(
        "ride_id", "start_time", "taxi_id", "driver_id", F.col("_ended").isNull().alias("never_ended")
    )


LONG_RIDE_ALERTS_SQL = f"""
WITH st AS (SELECT * FROM ({LATEST_RIDE_EVENTS_SQL}) WHERE is_start),
en AS (SELECT ride_id, end_time FROM ride_events WHERE NOT is_start)
SELECT st.ride_id, st.start_time, st.taxi_id, st.driver_id,
       NOT EXISTS (SELECT 1 FROM en WHERE en.ride_id = st.ride_id) AS never_ended
FROM st
WHERE NOT EXISTS (SELECT 1 FROM en WHERE en.ride_id = st.ride_id AND en.end_time >= st.start_time
                  AND en.end_time <= st.start_time + INTERVAL 2 HOUR)
"""


def stream_long_ride_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-ride alerts as sent when each ride's two hours had passed, and whether a late END withdrew them."""
    return sent_alerts(judged_rides(ride_facts(_rides(spark, data_dir))))


STREAM_LONG_RIDE_ALERTS_SQL = """
WITH st AS (SELECT *, greatest(start_time + INTERVAL 121 MINUTE, arrived_at) AS alerted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at, start_time, taxi_id, driver_id) AS rn
  FROM ride_events WHERE is_start) WHERE rn = 1),
cl AS (SELECT st.ride_id, min(e.arrived_at) AS first_end, max(e.arrived_at) AS last_end
  FROM st JOIN ride_events e ON e.ride_id = st.ride_id AND NOT e.is_start
    AND e.end_time >= st.start_time AND e.end_time <= st.start_time + INTERVAL 2 HOUR GROUP BY 1)
SELECT ride_id, start_time, taxi_id, driver_id, alerted_at, coalesce(last_end > alerted_at, false) AS withdrawn
FROM st LEFT JOIN cl USING (ride_id) WHERE first_end IS NULL OR first_end > alerted_at
"""


def approx_active_taxis(spark: SparkSession, data_dir: str, rsd: float | None = None) -> DataFrame:
    """Distinct taxis per UTC hour of event time, and the exact row count.

    By default the count is exact: distinct (hour, taxi) pairs number at most
    taxis times hours, so the extra aggregation level is small. With ``rsd``
    a HyperLogLog++ sketch of that relative error replaces it, for feeds with
    very many distinct ids per hour.
    """
    rides = R.with_event_time(_rides(spark, data_dir))
    taxis = F.countDistinct("taxi_id") if rsd is None else F.approx_count_distinct("taxi_id", rsd)
    return rides.groupBy(F.date_trunc("hour", "ts").alias("hour_start")).agg(
        taxis.cast("bigint").alias("taxis"),
        F.count(F.lit(1)).alias("events"),
    )


APPROX_ACTIVE_TAXIS_SQL = """
SELECT date_trunc('hour', CASE WHEN is_start THEN start_time ELSE end_time END) AS hour_start,
       count(DISTINCT taxi_id) AS taxis, count(*) AS events
FROM ride_events GROUP BY 1
"""


def approx_ride_minute_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of whole-minute durations per end date."""
    ends = L.latest_ends(_rides(spark, data_dir)).where(F.col("end_time") >= F.col("start_time"))
    q = ends.groupBy(F.to_date("end_time").alias("end_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(whole_minutes(), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "end_date", "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def ride_lateness_audit(spark: SparkSession, data_dir: str, delay_seconds: int = 60, block_seconds: int = 1) -> DataFrame:
    """Trace the feed's watermark per delivery in arrival order and flag late and dropped rows.

    watermark = greatest event time among earlier deliveries minus the delay;
    a row is late when its event time is at or behind it, and dropped when its
    hourly window would already have closed.
    """
    from eventflow.operators.windows import watermark_trace

    rides = _arrival_order(R.with_event_time(_rides(spark, data_dir)))
    traced = watermark_trace(
        rides, ["arrived_at", "ride_id", "_end_first"], micros_bucket("arrived_at", block_seconds * 1_000_000),
        "ts", delay_seconds, "1 hour",
    )
    return traced.select("ride_id", "is_start", "arrived_at", "ts", "watermark", "is_late", "is_dropped")


RIDE_LATENESS_AUDIT_SQL = """
SELECT ride_id, is_start, arrived_at, ts, wm AS watermark, ts <= wm AS is_late,
       date_trunc('hour', ts) + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND <= wm AS is_dropped
FROM (SELECT *, greatest(coalesce(prev, TIMESTAMPTZ '1970-01-01 00:00:00+00'), TIMESTAMPTZ '1970-01-01 00:00:00+00')
                - INTERVAL 60 SECOND AS wm
      FROM (SELECT *, max(ts) OVER (ORDER BY arrived_at, ride_id, is_start DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
            FROM (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS ts FROM ride_events)))
"""


RUNNING_LONGEST_RIDE_SQL = f"""
SELECT driver_id, ride_id, arrived_at, best.rid AS best_ride_id, best.minutes AS best_minutes FROM (
  SELECT driver_id, ride_id, arrived_at,
         max(CASE WHEN minutes IS NOT NULL
                  THEN {{'minutes': minutes, 'neg_arr': -epoch_us(arrived_at), 'neg_id': -ride_id, 'rid': ride_id}} END)
           OVER (PARTITION BY driver_id ORDER BY arrived_at, ride_id ROWS UNBOUNDED PRECEDING) AS best
  FROM ({RIDE_DURATIONS_SQL}))
"""
