"""Car telemetry jobs: driving statistics per hour, per silence-separated session and per stop segment.

Sessions are session windows with mergeable statistics. Segments between stops are found on
the table of distinct (car, time) points, with running sums split into time blocks, so one busy
car never needs its whole history in one task; each point carries the measures of its events.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timecols import micros_bucket
from eventflow.operators.ordered import running_sum
from eventflow.session import stored
from eventflow.sources import logs
from eventflow.sources.tables import read_table

# Erraticness thresholds between driving styles.
CALM_BELOW = 2.5
BUSY_BELOW = 5.0
BLOCK_MICROS = 60 * 1_000_000


def stats_aggs() -> list[Column]:
    """Statistics of a segment: first and last time, events, top speed and throttle spread."""
    return [
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        F.count(F.lit(1)).alias("length"),
        F.max("speed").try_cast("int").alias("max_speed"),
        F.stddev_pop(F.col("throttle").cast("double")).alias("erraticness"),
    ]


def style(erraticness: str = "erraticness") -> Column:
    e = F.col(erraticness)
    return F.when(e < CALM_BELOW, F.lit("calm")).when(e < BUSY_BELOW, F.lit("busy")).otherwise(F.lit("crazy"))


def segment_stats_by(events: DataFrame, keys: list) -> DataFrame:
    """Segment statistics and driving style for each group of ``keys`` (names or Columns)."""
    return events.groupBy(*keys).agg(*stats_aggs()).withColumn("style", style())


def segment_stats_by_hour(events: DataFrame) -> DataFrame:
    """Statistics per car and UTC clock hour."""
    agg = segment_stats_by(events, ["car_id", F.date_trunc("hour", "ts").alias("hour_start")])
    return agg.select("car_id", "hour_start", "start_time", "length", "max_speed", "erraticness", "style")


def points_of(events: DataFrame) -> DataFrame:
    """One row per car and time, with whether the car stood still then and its events' speed and throttle."""
    return events.groupBy("car_id", "ts").agg(
        F.max((F.col("speed") == 0).cast("int")).alias("stop"), F.collect_list(F.struct("speed", "throttle")).alias("own")
    )


def events_of(points: DataFrame) -> DataFrame:
    """The events that points carry."""
    return points.select(*[c for c in points.columns if c != "own"], F.inline("own"))


def gap_sessions(events: DataFrame, gap_seconds: int = 15) -> DataFrame:
    """Sessions per car split where the next event comes more than ``gap_seconds`` after the last.

    Session windows whose statistics merge: each task first merges the sessions within its own rows, so a
    busy car reaches the shuffle as a few partial sessions.
    """
    agg = events.groupBy("car_id", F.session_window("ts", f"{gap_seconds} seconds").alias("session")).agg(*stats_aggs())
    return agg.withColumn("style", style()).select(
        "car_id", "start_time", "end_time", "length", "max_speed", "erraticness", "style"
    )


def stop_segments(events: DataFrame) -> DataFrame:
    """Segments per car between stop times (speed 0); events sharing a stop's time belong to none.

    The part after a car's last stop, or all of a car that never stops, is
    open (``is_closed`` false).
    """
    points = points_of(events)
    points = running_sum(points, ["car_id"], ["ts"], micros_bucket("ts", BLOCK_MICROS), F.col("stop"), "stops_so_far")
    totals = points.groupBy("car_id").agg(F.sum("stop").alias("stops"))
    agg = events_of(points.where(F.col("stop") == 0)).groupBy("car_id", "stops_so_far").agg(*stats_aggs())
    return (
        agg.join(totals, "car_id")
        .withColumn("style", style())
        .withColumn("is_closed", F.col("stops_so_far") < F.col("stops"))
        .select("car_id", "start_time", "length", "max_speed", "erraticness", "style", "is_closed")
    )


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.ingest_car_events(read_table(spark, data_dir, "car_lines"))


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving statistics and style per car and clock hour."""
    return segment_stats_by_hour(_events(spark, data_dir))


def gap_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving sessions separated by more than 15 seconds of silence."""
    return gap_sessions(_events(spark, data_dir))


def stopped_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving segments ended by stops."""
    return stop_segments(_events(spark, data_dir))


def _car_float_sql(i: int) -> str:
    f = f"p[{i + 1}]"
    grammar = r"'^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$'"
    return (
        f"CASE WHEN {f} = '' THEN CAST(0 AS FLOAT) WHEN regexp_matches({f}, {grammar}) "
        f"THEN TRY_CAST(regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS FLOAT) END"
    )


CAR_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT file_name, line_no, p[2] AS id, p[1] AS car_id,
         CASE WHEN regexp_matches(p[23], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:?[0-9]{{2}}$')
              THEN try_strptime(regexp_replace(p[23], '([+-][0-9]{{2}}):?([0-9]{{2}})$', '\\1\\2'), '%Y-%m-%dT%H:%M:%S%z') END AS ts,
         {_car_float_sql(20)} AS longitude, {_car_float_sql(21)} AS latitude, {_car_float_sql(7)} AS consumption,
         {_car_float_sql(9)} AS speed, {_car_float_sql(12)} AS throttle, {_car_float_sql(19)} AS engine_load, len(p) AS nf
  FROM (SELECT file_name, line_no,
               CASE WHEN regexp_replace(value, '([,;]\\s*)+$', '') = '' THEN []
                    ELSE string_split_regex(regexp_replace(value, '([,;]\\s*)+$', ''), '[,;]\\s*') END AS p
        FROM car_lines))
WHERE nf = 23 AND ts IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL AND consumption IS NOT NULL
  AND speed IS NOT NULL AND throttle IS NOT NULL AND engine_load IS NOT NULL
"""

INGEST_CAR_LOG_SQL = f"""
SELECT file_name, line_no, id, car_id, ts, longitude, latitude, consumption, speed, throttle, engine_load
FROM ({CAR_EVENTS_SQL})
"""

_STATS_SQL = """min(ts) AS start_time, max(ts) AS end_time, count(*) AS length,
       TRY_CAST(trunc(max(speed)) AS INTEGER) AS max_speed, stddev_pop(CAST(throttle AS DOUBLE)) AS erraticness"""
_STYLE_SQL = "CASE WHEN erraticness < 2.5 THEN 'calm' WHEN erraticness < 5 THEN 'busy' ELSE 'crazy' END"

SEGMENT_STATS_SQL = f"""
SELECT car_id, hour_start, start_time, length, max_speed, erraticness, {_STYLE_SQL} AS style FROM (
  SELECT car_id, date_trunc('hour', ts) AS hour_start, {_STATS_SQL} FROM ({CAR_EVENTS_SQL}) GROUP BY 1, 2)
"""

GAP_SEGMENTS_SQL = f"""
WITH e AS ({CAR_EVENTS_SQL}),
pts AS (SELECT car_id, ts, CASE WHEN lag(ts) OVER (PARTITION BY car_id ORDER BY ts) IS NULL
                                 OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY car_id ORDER BY ts)) > 15000000
                            THEN 1 ELSE 0 END AS starts
        FROM (SELECT DISTINCT car_id, ts FROM e)),
ses AS (SELECT car_id, ts, sum(starts) OVER (PARTITION BY car_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM pts)
SELECT car_id, start_time, end_time, length, max_speed, erraticness, {_STYLE_SQL} AS style FROM (
  SELECT e.car_id, {_STATS_SQL} FROM e JOIN ses USING (car_id, ts) GROUP BY e.car_id, ses.session)
"""

STOPPED_SEGMENTS_SQL = f"""
WITH e AS ({CAR_EVENTS_SQL}),
pts AS (SELECT car_id, ts, max(CASE WHEN speed = 0 THEN 1 ELSE 0 END) AS stop FROM e GROUP BY car_id, ts),
cum AS (SELECT car_id, ts, stop, sum(stop) OVER (PARTITION BY car_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS k,
               sum(stop) OVER (PARTITION BY car_id) AS stops
        FROM pts)
SELECT car_id, start_time, length, max_speed, erraticness, {_STYLE_SQL} AS style, k < stops AS is_closed FROM (
  SELECT e.car_id, cum.k, any_value(cum.stops) AS stops, {_STATS_SQL}
  FROM e JOIN cum USING (car_id, ts) WHERE cum.stop = 0 GROUP BY e.car_id, cum.k)
"""


# What fuel consumption is explained by, and the readings of each that can be trusted.
FUEL_CAUSES = ["speed", "throttle", "engine_load"]
TRUSTED = (0, 1000)


def fuel_statistics(events: DataFrame) -> DataFrame:
    """Per car: events, and the mean and covariances of consumption and its causes; empty or absurd readings left out."""
    names = ["consumption", *FUEL_CAUSES]
    trusted = events.where(" AND ".join(f"{c} BETWEEN {TRUSTED[0]} AND {TRUSTED[1]}" for c in names)).where("consumption <> 0")
    measured = trusted.select("car_id", *[F.col(c).cast("double").alias(c) for c in names])
    return measured.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("events"), *[F.avg(c).alias(c) for c in names],
        *[F.covar_pop(a, b).alias(f"{a}_{b}") for a in names for b in FUEL_CAUSES],
    )


def fit_fuel_use(cars: DataFrame) -> DataFrame:
    """One row: consumption as ``constant`` plus a multiple of each cause, by least squares over the events of all cars.

    The cars' statistics are merged in two sums; only the few totals reach the driver. Where causes move together,
    the smallest of the equally good sets of numbers is taken.
    """
    names = ["consumption", *FUEL_CAUSES]

    def mean(value: Column, name: str) -> Column:
        return F.coalesce(F.try_divide(F.sum(value * F.col("events")), F.sum("events")), F.lit(0.0)).alias(name)

    means = cars.agg(*[mean(F.col(c), c) for c in names]).first()
    apart = {c: F.col(c) - F.lit(means[c]) for c in names}
    spread = cars.agg(*[mean(F.col(f"{a}_{b}") + apart[a] * apart[b], f"{a}_{b}") for a in names for b in FUEL_CAUSES]).first()
    scale = np.array([np.sqrt(spread[f"{c}_{c}"]) or 1.0 for c in FUEL_CAUSES])
    among = np.array([[spread[f"{a}_{b}"] for b in FUEL_CAUSES] for a in FUEL_CAUSES]) / np.outer(scale, scale)
    with_use = np.array([spread[f"consumption_{c}"] for c in FUEL_CAUSES]) / scale
    factors = np.linalg.lstsq(among, with_use, rcond=1e-10)[0] / scale
    constant = means["consumption"] - sum(f * means[c] for f, c in zip(factors, FUEL_CAUSES))
    return cars.sparkSession.createDataFrame([(float(constant), *map(float, factors))], ", ".join(f"{c} double" for c in ["constant", *FUEL_CAUSES]))


def fuel_beside_expected(cars: DataFrame, model: DataFrame) -> DataFrame:
    """Mean consumption of each car beside what the fitted numbers explain, and the ratio of the two."""
    fitted = model.first()
    expected = F.lit(fitted["constant"])
    for c in FUEL_CAUSES:
        expected = expected + F.lit(fitted[c]) * F.col(c)
    ratio = F.when(F.col("expected") > 0, F.col("used") / F.col("expected"))
    return cars.select("car_id", "events", F.col("consumption").alias("used"), expected.alias("expected")).withColumn("ratio", ratio)


def fuel_use_by_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars that burn more fuel than their speed, throttle and engine load explain, as candidates for service."""
    cars = stored(fuel_statistics(_events(spark, data_dir)))
    return fuel_beside_expected(cars, fit_fuel_use(cars))
