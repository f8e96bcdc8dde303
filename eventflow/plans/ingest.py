"""Landing jobs: parse raw log lines, export ride records, transcode messages, run raw files end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import aggregates as A
from eventflow.operators import rides as R
from eventflow.plans import telemetry
from eventflow.sources import export, logs, runs
from eventflow.sources.tables import read_table

#: What identifies a landing line.
LINE = ["file_name", "line_no"]


def ingest_ride_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ride events from the ride log lines that parse."""
    return logs.ingest_rides(read_table(spark, data_dir, "ride_lines"))


def ingest_fare_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fares from the fare log lines that parse."""
    return logs.ingest_fares(read_table(spark, data_dir, "fare_lines"))


def ingest_car_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed car events from the telemetry lines that parse."""
    return logs.ingest_car_events(read_table(spark, data_dir, "car_lines"))


# The car log reader as DuckDB SQL; the segment jobs build on the same statement.
INGEST_CAR_LOG_SQL = telemetry.INGEST_CAR_LOG_SQL


def ingest_sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed temperature readings from the sensor socket lines."""
    return logs.ingest_sensor_readings(read_table(spark, data_dir, "sensor_lines"))


def ingest_tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and event time of each tick line that parses."""
    return logs.ingest_ticks(read_table(spark, data_dir, "tick_lines"))


def export_ride_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events as ride log lines with their event date (write with ``export.write_ride_records``)."""
    return export.ride_records(read_table(spark, data_dir, "ride_events"))


def recover_quarantined_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ride events from ride log lines that the reader rejects but for white space, case or a ``T`` in a time."""
    rejected = logs.quarantined(logs.parse_ride_lines(read_table(spark, data_dir, "ride_lines")), LINE)
    return logs.accepted(logs.reread_ride_lines(rejected), LINE, logs.RIDE_COLUMNS)


def recover_into(spark: SparkSession, quarantine: str, table: str) -> None:
    """Read a quarantine of ride log lines again, add the rides it yields to ``table`` and keep the other lines.

    ``quarantine`` is a table written by ``runs.write_run``, ``table`` one written by ``runs.append_new``. A
    rerun, also one after a run that was cut short, adds no line twice.
    """
    parsed = logs.reread_ride_lines(runs.read_current(spark, quarantine))
    runs.append_new(logs.accepted(parsed, LINE, logs.RIDE_COLUMNS), table, LINE)
    runs.write_run(logs.quarantined(parsed, LINE), quarantine)


def export_text_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-tagged rides, car events and driving segments as text lines (write with ``export.write_text_layouts``)."""
    rides = R.cleansed_ride_cells(read_table(spark, data_dir, "ride_events"))
    return export.text_layouts(rides, ingest_car_log(spark, data_dir), telemetry.gap_segments(spark, data_dir))


def transcode_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events encoded as binary message values and decoded back."""
    rides = read_table(spark, data_dir, "ride_events")
    return export.decode_ride_messages(export.encode_ride_messages(rides))


def cleanse_landed_rides(rides: DataFrame) -> DataFrame:
    """Parsed ride log rows inside the city box, tagged with their cells."""
    return R.cleansed_ride_cells(rides)


def raw_ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw ride log lines to cleansed, grid-tagged ride events."""
    return cleanse_landed_rides(logs.ingest_rides(read_table(spark, data_dir, "ride_lines")))


def top_driver_per_hour(fares: DataFrame) -> DataFrame:
    """Top-tipped driver of each hour of fare start time (lowest id on equal sums)."""
    tips = A.hourly_tips(fares)
    return A.top_one(tips, ["window_end"], "tips", "driver_id").select("window_end", "driver_id", "tips")


def raw_fares_hourly_top_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw fare log lines to the top-tipped driver of each hour."""
    return top_driver_per_hour(logs.ingest_fares(read_table(spark, data_dir, "fare_lines")))


# Landing feeds with their parser and the columns that identify a line.
LANDING_FEEDS = [
    ("ride_lines", logs.parse_ride_lines, ["file_name", "line_no"]),
    ("fare_lines", logs.parse_fare_lines, ["file_name", "line_no"]),
    ("car_lines", logs.parse_car_lines, ["file_name", "line_no"]),
    ("sensor_lines", logs.parse_sensor_lines, ["seq"]),
    ("tick_lines", logs.parse_tick_lines, ["seq"]),
]


def landing_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per landing feed and outcome: accepted, silently dropped, or the reason for rejection.

    One grouped count per feed over its single parse; the lines of a feed add
    up to its table, which is the check a landing job's operators watch.
    """
    report = None
    for table, parse, _ in LANDING_FEEDS:
        parsed = parse(read_table(spark, data_dir, table))
        outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
        counts = parsed.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))
        counts = counts.select(F.lit(table).alias("feed"), "outcome", "lines")
        report = counts if report is None else report.unionByName(counts)
    return report


def _float_sql(field: str, empty_zero: bool) -> str:
    grammar = r"'^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$'"
    parsed = f"CASE WHEN regexp_matches({field}, {grammar}) THEN TRY_CAST(regexp_replace({field}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS FLOAT) END"
    return f"CASE WHEN {field} = '' THEN CAST(0 AS FLOAT) ELSE {parsed} END" if empty_zero else parsed


def _int_sql(field: str, type_name: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_matches({field}, '^-?[0-9]+$') THEN TRY_CAST({field} AS {type_name}) END"


def _clock_sql(field: str) -> str:
    return (
        f"CASE WHEN regexp_matches({field}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({field}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' END"
    )


def _fields_sql(table: str) -> str:
    return f"""SELECT file_name, line_no,
  CASE WHEN rtrim(value, ',') = '' THEN [] ELSE string_split(rtrim(value, ','), ',') END AS p FROM {table}"""


INGEST_RIDE_LOG_SQL = f"""
SELECT file_name, line_no, ride_id, is_start,
       CASE WHEN is_start THEN own ELSE other END AS start_time, CASE WHEN is_start THEN other ELSE own END AS end_time,
       start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id
FROM (
  SELECT file_name, line_no, len(p) AS nf, p[2] AS tag, p[2] = 'START' AS is_start,
         {_int_sql('p[1]')} AS ride_id, {_clock_sql('p[3]')} AS own, {_clock_sql('p[4]')} AS other,
         {_float_sql('p[5]', True)} AS start_lon, {_float_sql('p[6]', True)} AS start_lat,
         {_float_sql('p[7]', True)} AS end_lon, {_float_sql('p[8]', True)} AS end_lat,
         {_int_sql('p[9]', 'SMALLINT')} AS passenger_cnt, {_int_sql('p[10]')} AS taxi_id, {_int_sql('p[11]')} AS driver_id
  FROM ({_fields_sql('ride_lines')}))
WHERE nf = 11 AND tag IN ('START', 'END') AND ride_id IS NOT NULL AND own IS NOT NULL AND other IS NOT NULL
  AND start_lon IS NOT NULL AND start_lat IS NOT NULL AND end_lon IS NOT NULL AND end_lat IS NOT NULL
  AND passenger_cnt IS NOT NULL AND taxi_id IS NOT NULL AND driver_id IS NOT NULL
"""

INGEST_FARE_LOG_SQL = f"""
SELECT file_name, line_no, ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare FROM (
  SELECT file_name, line_no, len(p) AS nf, {_int_sql('p[1]')} AS ride_id, {_int_sql('p[2]')} AS taxi_id,
         {_int_sql('p[3]')} AS driver_id, {_clock_sql('p[4]')} AS start_time, p[5] AS payment_type,
         {_float_sql('p[6]', True)} AS tip, {_float_sql('p[7]', True)} AS tolls, {_float_sql('p[8]', False)} AS total_fare
  FROM ({_fields_sql('fare_lines')}))
WHERE nf = 8 AND ride_id IS NOT NULL AND taxi_id IS NOT NULL AND driver_id IS NOT NULL AND start_time IS NOT NULL
  AND tip IS NOT NULL AND tolls IS NOT NULL AND total_fare IS NOT NULL
"""

RAW_RIDE_CLEANSING_SQL = f"""
SELECT *,
  CAST(floor((74.05::DOUBLE - abs(CAST(start_lon AS DOUBLE))) / 0.0014::DOUBLE)
       + 250 * floor((41.0::DOUBLE - CAST(start_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) AS start_cell,
  CAST(floor((74.05::DOUBLE - abs(CAST(end_lon AS DOUBLE))) / 0.0014::DOUBLE)
       + 250 * floor((41.0::DOUBLE - CAST(end_lat AS DOUBLE)) / 0.00125::DOUBLE) AS INTEGER) AS end_cell
FROM ({INGEST_RIDE_LOG_SQL})
WHERE CAST(start_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  AND CAST(end_lon AS DOUBLE) BETWEEN -74.05 AND -73.7 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  AND CAST(start_lon AS VARCHAR) NOT LIKE '%nan' AND CAST(start_lat AS VARCHAR) NOT LIKE '%nan'
  AND CAST(end_lon AS VARCHAR) NOT LIKE '%nan' AND CAST(end_lat AS VARCHAR) NOT LIKE '%nan'
"""

RAW_FARES_HOURLY_TOP_DRIVER_SQL = f"""
WITH t AS (
  SELECT date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, driver_id, sum(CAST(tip AS DOUBLE)) AS tips
  FROM ({INGEST_FARE_LOG_SQL}) GROUP BY 1, 2)
SELECT window_end, driver_id, tips FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY tips DESC, driver_id) AS rn FROM t)
WHERE rn = 1
"""
