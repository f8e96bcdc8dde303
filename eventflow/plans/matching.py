"""Ride and fare matching jobs: enrichment, waiting records, reconciliation and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import latest as L
from eventflow.operators import matching as M
from eventflow.operators.rides import select_ride_events
from eventflow.plans import ingest
from eventflow.plans.fares import LATEST_FARES_SQL, LATEST_RIDE_EVENTS_SQL
from eventflow.session import new_checkpoint_location
from eventflow.sources import logs
from eventflow.sources.tables import read_table, read_table_stream


def _starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_ride_events(read_table(spark, data_dir, "ride_events"), starts=True)


def ride_fare_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each ride's START with its fare in arrival order, a match consuming both."""
    return M.pair_and_clear(_starts(spark, data_dir), read_table(spark, data_dir, "fare_events"))


def pending_ride_fare_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records still waiting for a partner, read from what the streaming enrichment saved after consuming both feeds."""
    from eventflow.streaming.enrichment import pending_from_state, start_enrichment

    folder = new_checkpoint_location(spark, "enrichment")
    feeds = [read_table_stream(spark, data_dir, name) for name in ("ride_events", "fare_events")]
    start_enrichment(*feeds, f"{folder}/tables", f"{folder}/checkpoint", {"availableNow": True}).awaitTermination()
    return pending_from_state(spark, f"{folder}/tables")


def expiring_join_side_outputs(spark: SparkSession, data_dir: str, wait: str = "60 seconds") -> DataFrame:
    """Every START and fare record as matched in time, unmatched, or too late to be waited for."""
    records = M.feed_records(read_table(spark, data_dir, "ride_events"), read_table(spark, data_dir, "fare_events"))
    return M.account_for_records(records, wait)


EXPIRING_JOIN_SIDE_OUTPUTS_SQL = """
WITH records AS (
  SELECT 'ride' AS feed, ride_id, start_time, arrived_at FROM ride_events WHERE is_start AND ride_id % 1000 <> 0
  UNION ALL SELECT 'fare', ride_id, start_time, arrived_at FROM fare_events),
in_time AS (SELECT DISTINCT feed, ride_id, start_time FROM records WHERE arrived_at <= start_time + INTERVAL 60 SECOND)
SELECT *, CASE WHEN arrived_at > start_time + INTERVAL 60 SECOND THEN 'late'
  WHEN EXISTS (SELECT 1 FROM in_time i WHERE i.feed <> r.feed AND i.ride_id = r.ride_id AND i.start_time = r.start_time) THEN 'matched'
  ELSE 'unmatched' END AS status
FROM records r
"""


def reconcile_rides_fares(spark: SparkSession, data_dir: str, tolerance_seconds: int = 0) -> DataFrame:
    """Match STARTs (ids not divisible by 1000 withheld) to fares by id and start time."""
    rides = select_ride_events(read_table(spark, data_dir, "ride_events"), starts=True, skip_every=1000)
    return M.reconcile(rides, read_table(spark, data_dir, "fare_events"), tolerance_seconds)


RECONCILE_RIDES_FARES_SQL = """
WITH r AS (SELECT * FROM ride_events WHERE is_start AND ride_id % 1000 <> 0)
SELECT CASE WHEN r.ride_id IS NULL THEN 'unmatched_fare' WHEN f.ride_id IS NULL THEN 'unmatched_ride'
            ELSE 'matched' END AS status,
       coalesce(r.ride_id, f.ride_id) AS ride_id, r.arrived_at AS ride_arrived_at, r.start_time AS ride_start_time,
       f.arrived_at AS fare_arrived_at, f.start_time AS fare_start_time, f.tip, f.total_fare
FROM r FULL OUTER JOIN fare_events f ON r.ride_id = f.ride_id AND r.start_time = f.start_time
"""


def unmatched_fare_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares that never found their START (ids divisible by 1000 withheld), as delivered."""
    rides = select_ride_events(read_table(spark, data_dir, "ride_events"), starts=True, skip_every=1000)
    return M.unmatched_fares(rides, read_table(spark, data_dir, "fare_events"))


UNMATCHED_FARE_REPORT_SQL = """
SELECT * FROM fare_events f WHERE NOT EXISTS (
  SELECT 1 FROM ride_events r WHERE r.is_start AND r.ride_id % 1000 <> 0
    AND r.ride_id = f.ride_id AND r.start_time = f.start_time)
"""


def ride_fare_join_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's latest START joined with its latest fare."""
    starts = L.latest_starts(read_table(spark, data_dir, "ride_events")).select(
        "ride_id", "start_time", "taxi_id", "driver_id", "passenger_cnt"
    )
    fares = L.latest_fares(read_table(spark, data_dir, "fare_events")).select(
        "ride_id", F.col("start_time").alias("fare_start_time"), "payment_type", "tip", "tolls", "total_fare"
    )
    return starts.join(fares, "ride_id")


RIDE_FARE_JOIN_LATEST_SQL = f"""
SELECT s.ride_id, s.start_time, s.taxi_id, s.driver_id, s.passenger_cnt, f.start_time AS fare_start_time,
       f.payment_type, f.tip, f.tolls, f.total_fare
FROM (SELECT * FROM ({LATEST_RIDE_EVENTS_SQL}) WHERE is_start) s JOIN ({LATEST_FARES_SQL}) f USING (ride_id)
"""


def pair_landed_rides_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Pair parsed ride STARTs and fares; per ride_id the last of each side in (file, line) order."""
    r = rides.where(F.col("is_start")).groupBy("ride_id").agg(
        F.max(F.struct("file_name", "line_no", "start_time", "taxi_id", "driver_id", "passenger_cnt")).alias("r")
    )
    f = fares.groupBy("ride_id").agg(
        F.max(F.struct("file_name", "line_no", "payment_type", "tip", "tolls", "total_fare")).alias("f")
    )
    return r.join(f, "ride_id").select(
        "ride_id", "r.start_time", "r.taxi_id", "r.driver_id", "r.passenger_cnt",
        "f.payment_type", "f.tip", "f.tolls", "f.total_fare",
        F.col("r.file_name").alias("ride_file"), F.col("r.line_no").alias("ride_line"),
        F.col("f.file_name").alias("fare_file"), F.col("f.line_no").alias("fare_line"),
    )


def raw_rides_fares_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw ride and fare log lines to rides paired with their fares."""
    rides = logs.ingest_rides(read_table(spark, data_dir, "ride_lines"))
    fares = logs.ingest_fares(read_table(spark, data_dir, "fare_lines"))
    return pair_landed_rides_fares(rides, fares)


RAW_RIDES_FARES_ENRICHMENT_SQL = f"""
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY file_name DESC, line_no DESC) AS rn
                          FROM ({ingest.INGEST_RIDE_LOG_SQL}) WHERE is_start) WHERE rn = 1),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY file_name DESC, line_no DESC) AS rn
                     FROM ({ingest.INGEST_FARE_LOG_SQL})) WHERE rn = 1)
SELECT r.ride_id, r.start_time, r.taxi_id, r.driver_id, r.passenger_cnt, f.payment_type, f.tip, f.tolls, f.total_fare,
       r.file_name AS ride_file, r.line_no AS ride_line, f.file_name AS fare_file, f.line_no AS fare_line
FROM r JOIN f USING (ride_id)
"""
