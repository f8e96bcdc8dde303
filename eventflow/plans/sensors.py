"""Sensor and tick feed jobs: event-time windows, fault latches and watermark traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.ordered import running_max
from eventflow.operators.windows import watermark_trace
from eventflow.sources import logs
from eventflow.sources.tables import read_table

# Rows per block of arrival sequence numbers when splitting a global or per-key order.
SEQ_BLOCK = 100_000
# Temperatures at or above this (and NaN) trip a sensor's fault latch.
FAULT_THRESHOLD = 100.0


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.ingest_sensor_readings(read_table(spark, data_dir, "sensor_lines"))


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.ingest_ticks(read_table(spark, data_dir, "tick_lines"))


def _seq_block():
    return F.floor(F.col("seq") / F.lit(SEQ_BLOCK)).cast("bigint")


def window_readings(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """All readings of each sensor and tumbling window, ordered by arrival sequence."""
    agg = readings.groupBy("id", F.window("ts", size).alias("w")).agg(
        F.sort_array(F.collect_list(F.struct("seq", "temperature", "ts"))).alias("readings")
    )
    return agg.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings")


def sensor_window_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings per sensor and 10-second window, ordered by arrival."""
    return window_readings(_readings(spark, data_dir))


SENSOR_READINGS_SQL = """
SELECT seq, id, temperature, ts FROM (
  SELECT seq,
         TRY_CAST(CASE WHEN regexp_matches(f0, '^-?[0-9]+$') THEN f0 END AS INTEGER) AS id,
         CASE WHEN regexp_matches(f1, '^[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)$')
              THEN TRY_CAST(f1 AS DOUBLE) END AS temperature,
         CASE WHEN regexp_matches(f2, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN CAST(try_strptime(f2, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' END AS ts,
         nf, blank
  FROM (
    SELECT seq, len(p) AS nf,
           regexp_matches(value, '^[\\x00-\\x20]*$') AS blank,
           regexp_replace(p[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f0,
           regexp_replace(p[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f1,
           regexp_replace(p[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f2
    FROM (SELECT seq, value,
                 CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []
                      ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS p
          FROM sensor_lines)))
WHERE NOT blank AND nf = 3 AND id IS NOT NULL AND temperature IS NOT NULL AND ts IS NOT NULL
"""

SENSOR_WINDOW_STATS_SQL = f"""
SELECT id, make_timestamptz(w) AS window_start, make_timestamptz(w + 10000000) AS window_end, count(*) AS n,
       min(t) AS min_temp, max(t) AS max_temp, avg(t) AS mean_temp
FROM (SELECT id, (epoch_us(ts) // 10000000) * 10000000 AS w,
             CASE WHEN CAST(temperature AS VARCHAR) NOT LIKE '%nan' THEN temperature END AS t
      FROM ({SENSOR_READINGS_SQL}))
GROUP BY id, w
"""


TICKS_SQL = """
SELECT seq, code, make_timestamptz(CAST(millis AS BIGINT) * 1000) AS ts FROM (
  SELECT seq, p[1] AS code,
         CASE WHEN regexp_matches(p[2], '^[0-9]+$') THEN TRY_CAST(p[2] AS HUGEINT) END AS millis, len(p) AS nf FROM (
    SELECT seq, CASE WHEN regexp_replace(value, '[^A-Za-z0-9_]+$', '') = '' THEN []
                     ELSE string_split_regex(regexp_replace(value, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END AS p
    FROM tick_lines))
WHERE nf >= 2 AND code <> '' AND millis IS NOT NULL AND millis <= 9223372036854775
"""

TICK_WINDOW_SUMMARY_SQL = f"""
SELECT code, make_timestamptz(w) AS window_start, make_timestamptz(w + 3000000) AS window_end, count(*) AS n,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT code, ts, (epoch_us(ts) // 3000000) * 3000000 AS w FROM ({TICKS_SQL})) GROUP BY code, w
"""

TICK_WINDOW_SORTED_TIMES_SQL = f"""
SELECT code, make_timestamptz(w) AS window_start, make_timestamptz(w + 3000000) AS window_end,
       list(epoch_ms(ts) ORDER BY epoch_ms(ts)) AS times
FROM (SELECT code, ts, (epoch_us(ts) // 3000000) * 3000000 AS w FROM ({TICKS_SQL})) GROUP BY code, w
"""


def _trace_sql(rows_sql: str, cols: str, delay_s: int, size_s: int) -> str:
    return f"""
SELECT {cols}, ts, greatest(coalesce(prev, TIMESTAMPTZ '1970-01-01 00:00:00+00'), ts) AS max_ts, wm AS watermark,
       ts <= wm AS is_late,
       make_timestamptz(((epoch_us(ts) // {size_s * 1000000}) + 1) * {size_s * 1000000} - 1000) <= wm AS is_dropped
FROM (SELECT *, greatest(coalesce(prev, TIMESTAMPTZ '1970-01-01 00:00:00+00'), TIMESTAMPTZ '1970-01-01 00:00:00+00')
                - INTERVAL {delay_s} SECOND AS wm
      FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
            FROM ({rows_sql})))
"""


TICK_LATENESS_AUDIT_SQL = _trace_sql(TICKS_SQL, "seq, code", 10, 3)
SENSOR_LATENESS_AUDIT_SQL = _trace_sql(SENSOR_READINGS_SQL, "seq, id", 5, 10)

SENSOR_WINDOW_READINGS_SQL = f"""
SELECT id, make_timestamptz(w) AS window_start, make_timestamptz(w + 10000000) AS window_end,
       list({{'seq': seq, 'temperature': temperature, 'ts': ts}} ORDER BY seq) AS readings
FROM (SELECT *, (epoch_us(ts) // 10000000) * 10000000 AS w FROM ({SENSOR_READINGS_SQL})) GROUP BY id, w
"""

SENSOR_FAULT_ONSETS_SQL = f"""
WITH r AS ({SENSOR_READINGS_SQL}),
t AS (SELECT id, min(seq) AS onset_seq FROM r
      WHERE NOT (temperature < 100) OR CAST(temperature AS VARCHAR) LIKE '%nan' GROUP BY id)
SELECT t.id, t.onset_seq, o.ts AS onset_ts, o.temperature AS onset_temperature,
       (SELECT count(*) FROM r WHERE r.id = t.id AND r.seq < t.onset_seq) AS readings_before
FROM t JOIN r o ON o.id = t.id AND o.seq = t.onset_seq
"""


def window_stats(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Readings per sensor and window with min, max and mean of the non-NaN temperatures."""
    t = F.when(~F.isnan("temperature"), F.col("temperature"))
    agg = readings.groupBy("id", F.window("ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.min(t).alias("min_temp"), F.max(t).alias("max_temp"), F.avg(t).alias("mean_temp")
    )
    return agg.select(
        "id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n", "min_temp", "max_temp", "mean_temp",
    )


def sensor_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor and 10-second window with min, max and mean temperature."""
    return window_stats(_readings(spark, data_dir))


def trips(temperature: str = "temperature"):
    """A reading trips the latch when it is not below the threshold (NaN trips too)."""
    return ~(F.col(temperature) < F.lit(FAULT_THRESHOLD))


def latched(readings: DataFrame) -> DataFrame:
    """Add ``tripped_at``: the seq of the reading that had tripped the sensor by then, null while none has."""
    first = running_max(readings, ["id"], ["seq"], _seq_block(), F.when(trips(), -F.col("seq")), "tripped_at")
    return first.withColumn("tripped_at", -F.col("tripped_at"))


def fault_latch(readings: DataFrame) -> DataFrame:
    """Mark each reading normal until its sensor first trips, abnormal from then on."""
    status = F.when(F.col("tripped_at").isNull(), F.lit("normal")).otherwise(F.lit("abnormal"))
    return latched(readings).select("seq", "id", "temperature", status.alias("status"))


def sensor_fault_latch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading marked normal until its sensor first reads 100 or more (or NaN), abnormal after."""
    return fault_latch(_readings(spark, data_dir))


SENSOR_FAULT_LATCH_SQL = f"""
SELECT seq, id, temperature,
       CASE WHEN bool_or(NOT (temperature < 100) OR CAST(temperature AS VARCHAR) LIKE '%nan')
                 OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            THEN 'abnormal' ELSE 'normal' END AS status
FROM ({SENSOR_READINGS_SQL})
"""


def fault_onsets(readings: DataFrame) -> DataFrame:
    """Per sensor that ever trips: its first tripping reading and how many readings came before it.

    The onsets are a grouped minimum, one row a sensor, against which the readings are then counted.
    """
    onset = readings.groupBy("id").agg(F.min(F.when(trips(), F.struct("seq", "ts", "temperature"))).alias("o"))
    counted = readings.select("id", "seq").join(onset.where(F.col("o").isNotNull()), "id").groupBy("id").agg(
        F.first("o").alias("o"), F.count_if(F.col("seq") < F.col("o.seq")).alias("readings_before")
    )
    return counted.select(
        "id",
        F.col("o.seq").alias("onset_seq"),
        F.col("o.ts").alias("onset_ts"),
        F.col("o.temperature").alias("onset_temperature"),
        "readings_before",
    )


def sensor_fault_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sensor that trips, the reading that tripped it and the readings before it."""
    return fault_onsets(_readings(spark, data_dir))


def sensor_lateness_audit(spark: SparkSession, data_dir: str, delay_seconds: int = 5, size: str = "10 seconds") -> DataFrame:
    """The sensor feed's watermark per reading in arrival order, with late and dropped flags."""
    traced = watermark_trace(_readings(spark, data_dir), ["seq"], _seq_block(), "ts", delay_seconds, size)
    return traced.select("seq", "id", "ts", "max_ts", "watermark", "is_late", "is_dropped")


def tick_lateness_audit(spark: SparkSession, data_dir: str, delay_seconds: int = 10, size: str = "3 seconds") -> DataFrame:
    """The tick feed's watermark per tick in arrival order, with late and dropped flags."""
    traced = watermark_trace(_ticks(spark, data_dir), ["seq"], _seq_block(), "ts", delay_seconds, size)
    return traced.select("seq", "code", "ts", "max_ts", "watermark", "is_late", "is_dropped")


def window_summary(ticks: DataFrame, size: str = "3 seconds") -> DataFrame:
    """Ticks per code and tumbling window: count, earliest and latest time."""
    agg = ticks.groupBy("code", F.window("ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return agg.select("code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "first_ts", "last_ts")


def tick_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks per code and 3-second window: count, first and last time."""
    return window_summary(_ticks(spark, data_dir))


def window_sorted_times(ticks: DataFrame, size: str = "3 seconds") -> DataFrame:
    """Epoch milliseconds of each code's ticks per tumbling window, ascending, duplicates kept."""
    agg = ticks.groupBy("code", F.window("ts", size).alias("w")).agg(
        F.sort_array(F.collect_list(F.unix_millis("ts"))).alias("times")
    )
    return agg.select("code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "times")


def tick_window_sorted_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick times per code and 3-second window, ascending."""
    return window_sorted_times(_ticks(spark, data_dir))


def late_updates(ticks: DataFrame, delay_seconds: int = 10, size: str = "3 seconds") -> DataFrame:
    """Per code and window: ticks in time, ticks that came after the window had closed, and how far behind."""
    traced = watermark_trace(ticks, ["seq"], _seq_block(), "ts", delay_seconds, size).withColumn("w", F.window("ts", size))
    behind = F.unix_millis("watermark") + delay_seconds * 1000 - F.unix_millis("w.end")
    return traced.groupBy("code", "w").agg(
        F.count_if(~F.col("is_dropped")).alias("on_time"), F.count_if("is_dropped").alias("late"),
        F.sort_array(F.collect_list(F.when(F.col("is_dropped"), F.col("seq")))).alias("late_seqs"),
        F.max(F.when(F.col("is_dropped"), behind)).alias("overrun_ms"),
    ).select("code", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "on_time", "late", "late_seqs", "overrun_ms")


def tick_window_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many ticks a 10-second delay is too short for, by code and 3-second window."""
    return late_updates(_ticks(spark, data_dir))


TICK_WINDOW_LATE_UPDATES_SQL = """
SELECT code, make_timestamptz(w) AS window_start, make_timestamptz(w + 3000000) AS window_end,
       count(*) FILTER (WHERE NOT gone) AS on_time, count(*) FILTER (WHERE gone) AS late,
       coalesce(list(seq ORDER BY seq) FILTER (WHERE gone), []) AS late_seqs, max(seen // 1000 - (w + 3000000) // 1000) FILTER (WHERE gone) AS overrun_ms
FROM (SELECT *, seen - 10000000 >= w + 2999000 AS gone
      FROM (SELECT code, seq, epoch_us(ts) // 3000000 * 3000000 AS w,
                   greatest(coalesce(max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS seen
            FROM ({ticks})))
GROUP BY code, w
""".format(ticks=TICKS_SQL)
