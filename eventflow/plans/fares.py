"""Fare jobs: hourly tips, top drivers, latest fares, data quality and daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timecols import whole_minutes
from eventflow.operators import aggregates as A
from eventflow.operators import latest as L
from eventflow.operators.ordered import running_sum
from eventflow.functions.timecols import micros_bucket
from eventflow.sources.tables import read_table


def hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips per driver and UTC hour of the fare's start time; every delivery counts."""
    return A.hourly_tips(read_table(spark, data_dir, "fare_events"))


HOURLY_TIPS_SQL = """
SELECT date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, driver_id,
       sum(CAST(tip AS DOUBLE)) AS tips
FROM fare_events GROUP BY 1, 2
"""


def hourly_top_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The driver with the most tips in each hour; lowest driver_id on equal sums."""
    tips = A.hourly_tips(read_table(spark, data_dir, "fare_events"))
    return A.top_one(tips, ["window_end"], "tips", "driver_id").select("window_end", "driver_id", "tips")


HOURLY_TOP_DRIVER_SQL = """
WITH t AS (
  SELECT date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, driver_id,
         sum(CAST(tip AS DOUBLE)) AS tips
  FROM fare_events GROUP BY 1, 2)
SELECT window_end, driver_id, tips FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY tips DESC, driver_id) AS rn FROM t)
WHERE rn = 1
"""


def latest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery of each ride's fare."""
    return L.latest_fares(read_table(spark, data_dir, "fare_events"))


LATEST_FARES_SQL = """
SELECT ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at DESC, total_fare DESC, tip DESC,
         tolls DESC, payment_type DESC, start_time DESC, taxi_id DESC, driver_id DESC) AS rn
  FROM fare_events) WHERE rn = 1
"""


def tip_share_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tips in fare revenue per payment type, each ride counted once by its latest fare."""
    fares = L.latest_fares(read_table(spark, data_dir, "fare_events"))
    agg = fares.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("fares"),
        F.sum(F.col("tip").cast("double")).alias("tips"),
        F.sum(F.col("total_fare").cast("double")).alias("totals"),
    )
    return agg.withColumn("share", F.when(F.col("totals") != 0, F.col("tips") / F.col("totals")))


TIP_SHARE_BY_PAYMENT_SQL = f"""
WITH lf AS ({LATEST_FARES_SQL})
SELECT payment_type, count(*) AS fares, sum(CAST(tip AS DOUBLE)) AS tips,
       sum(CAST(total_fare AS DOUBLE)) AS totals,
       CASE WHEN sum(CAST(total_fare AS DOUBLE)) <> 0
            THEN sum(CAST(tip AS DOUBLE)) / sum(CAST(total_fare AS DOUBLE)) END AS share
FROM lf GROUP BY payment_type
"""


def top_tip_drivers_daily(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k drivers with the most tips per UTC day, lower driver_id first on equal sums."""
    fares = read_table(spark, data_dir, "fare_events")
    daily = fares.groupBy(F.to_date("start_time").alias("fare_date"), "driver_id").agg(
        F.sum(F.col("tip").cast("double")).alias("tips")
    )
    top = A.top_k(daily, ["fare_date"], [F.col("tips").desc(), F.col("driver_id").asc()], k, "driver_id")
    return top.select("fare_date", "place", "driver_id", "tips")


TOP_TIP_DRIVERS_DAILY_SQL = """
WITH d AS (SELECT CAST(start_time AS DATE) AS fare_date, driver_id, sum(CAST(tip AS DOUBLE)) AS tips
           FROM fare_events GROUP BY 1, 2)
SELECT fare_date, CAST(place AS INT) AS place, driver_id, tips FROM (
  SELECT *, row_number() OVER (PARTITION BY fare_date ORDER BY tips DESC, driver_id) AS place FROM d)
WHERE place <= 3
"""

# Payment types the fare feed defines; anything else is reported as unknown.
KNOWN_PAYMENT_TYPES = ["CRD", "CSH", "NOC", "DIS", "UNK"]
FARE_QUALITY_REASONS = [
    "repeat", "no_ride", "start_mismatch", "id_mismatch", "negative_total", "tip_above_total", "unknown_payment",
]


def reason_rows(counts: DataFrame, reasons: list[str]) -> DataFrame:
    """Turn one row of per-reason counts into (reason, n) rows, 0 where none."""
    stack = "stack({n}, {pairs}) AS (reason, n)".format(
        n=len(reasons), pairs=", ".join(f"'{r}', coalesce(`{r}`, 0L)" for r in reasons)
    )
    return counts.selectExpr(stack).select("reason", F.col("n").cast("bigint"))


def fare_quality(fares: DataFrame, rides: DataFrame) -> DataFrame:
    """Count fare deliveries by quality problem, checking each fare against the ride feed's STARTs.

    Equal deliveries are first folded into one row with their number; a ride's STARTs into the values they give.
    """
    ids = F.when(F.col("taxi_id").isNotNull() & F.col("driver_id").isNotNull(), F.struct("taxi_id", "driver_id"))
    starts = rides.where(F.col("is_start")).groupBy("ride_id").agg(
        F.collect_set("start_time").alias("_times"), F.collect_set(ids).alias("_ids")
    )
    has = F.col("_times").isNotNull()
    checked = with_copies(fares).join(starts, "ride_id", "left")
    counts = checked.agg(
        F.sum(F.col("copies") - 1).alias("repeat"),
        copies_if(~has).alias("no_ride"),
        copies_if(has & ~F.coalesce(F.array_contains("_times", F.col("start_time")), F.lit(False))).alias("start_mismatch"),
        copies_if(has & ~F.array_contains("_ids", F.struct("taxi_id", "driver_id"))).alias("id_mismatch"),
        copies_if(F.col("total_fare") < 0).alias("negative_total"),
        copies_if(F.col("tip") > F.col("total_fare")).alias("tip_above_total"),
        copies_if(~F.col("payment_type").isin(*KNOWN_PAYMENT_TYPES) | F.col("payment_type").isNull()).alias("unknown_payment"),
    )
    return reason_rows(counts, FARE_QUALITY_REASONS)


def with_copies(rows: DataFrame) -> DataFrame:
    """Each distinct row once, with its number of copies."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def copies_if(cond: Column) -> Column:
    """Number of deliveries for which cond holds (null counts as false)."""
    return F.sum(F.when(cond, F.col("copies")).otherwise(0))


def fare_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare deliveries counted per data quality problem, checked against the ride feed."""
    return fare_quality(read_table(spark, data_dir, "fare_events"), read_table(spark, data_dir, "ride_events"))


FARE_QUALITY_REPORT_SQL = """
WITH s AS (SELECT * FROM ride_events WHERE is_start),
f AS (
  SELECT fe.*,
    EXISTS (SELECT 1 FROM s WHERE s.ride_id = fe.ride_id) AS has_start,
    EXISTS (SELECT 1 FROM s WHERE s.ride_id = fe.ride_id AND s.start_time = fe.start_time) AS time_ok,
    EXISTS (SELECT 1 FROM s WHERE s.ride_id = fe.ride_id AND s.taxi_id = fe.taxi_id
            AND s.driver_id = fe.driver_id) AS ids_ok
  FROM fare_events fe),
c AS (SELECT
    count(*) FILTER (WHERE NOT has_start) AS no_ride,
    count(*) FILTER (WHERE has_start AND NOT time_ok) AS start_mismatch,
    count(*) FILTER (WHERE has_start AND NOT ids_ok) AS id_mismatch,
    count(*) FILTER (WHERE total_fare < 0) AS negative_total,
    count(*) FILTER (WHERE tip > total_fare) AS tip_above_total,
    count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN ('CRD', 'CSH', 'NOC', 'DIS', 'UNK'))
      AS unknown_payment
  FROM f),
r AS (SELECT coalesce(sum(n - 1), 0) AS rep FROM (
  SELECT count(*) AS n FROM fare_events GROUP BY ALL_COLUMNS_PLACEHOLDER))
SELECT * FROM (
  SELECT 'repeat' AS reason, CAST((SELECT rep FROM r) AS BIGINT) AS n
  UNION ALL SELECT 'no_ride', no_ride FROM c
  UNION ALL SELECT 'start_mismatch', start_mismatch FROM c
  UNION ALL SELECT 'id_mismatch', id_mismatch FROM c
  UNION ALL SELECT 'negative_total', negative_total FROM c
  UNION ALL SELECT 'tip_above_total', tip_above_total FROM c
  UNION ALL SELECT 'unknown_payment', unknown_payment FROM c)
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare, arrived_at",
)


def driver_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and day: rides started and finished, minutes driven, tips and fares taken.

    A ride belongs to the driver and date of its latest START, else of its
    latest END; money comes from the ride's latest fare.
    """
    rides = read_table(spark, data_dir, "ride_events")
    fares = L.latest_fares(read_table(spark, data_dir, "fare_events")).select(
        "ride_id", F.col("tip").cast("double").alias("tip"), F.col("total_fare").cast("double").alias("fare")
    )
    state = L.ride_state(rides)
    s, e = F.col("start"), F.col("end")
    finished = e.isNotNull() & (F.col("end.end_time") >= F.col("end.start_time"))
    per_ride = state.join(fares, "ride_id", "left").select(
        F.coalesce(F.col("start.driver_id"), F.col("end.driver_id")).alias("driver_id"),
        F.to_date(F.coalesce(F.col("start.start_time"), F.col("end.start_time"))).alias("ride_date"),
        s.isNotNull().alias("started"),
        finished.alias("finished"),
        F.when(finished, whole_minutes("end.start_time", "end.end_time")).alias("minutes"),
        "tip",
        "fare",
    )
    return per_ride.groupBy("driver_id", "ride_date").agg(
        F.sum(F.col("started").cast("bigint")).alias("started"),
        F.sum(F.col("finished").cast("bigint")).alias("finished"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("minutes"),
        F.coalesce(F.sum("tip"), F.lit(0.0)).alias("tips"),
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("fares"),
    )


LATEST_RIDE_EVENTS_SQL = """
SELECT ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt,
       taxi_id, driver_id, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id, is_start ORDER BY arrived_at DESC,
         passenger_cnt DESC, start_time DESC, end_time DESC, start_lon DESC, start_lat DESC,
         end_lon DESC, end_lat DESC, taxi_id DESC, driver_id DESC) AS rn
  FROM ride_events) WHERE rn = 1
"""

DRIVER_DAILY_SUMMARY_SQL = f"""
WITH lr AS ({LATEST_RIDE_EVENTS_SQL}),
lf AS ({LATEST_FARES_SQL}),
st AS (SELECT * FROM lr WHERE is_start), en AS (SELECT * FROM lr WHERE NOT is_start),
ids AS (SELECT ride_id FROM st UNION SELECT ride_id FROM en),
per AS (
  SELECT coalesce(st.driver_id, en.driver_id) AS driver_id,
         CAST(coalesce(st.start_time, en.start_time) AS DATE) AS ride_date,
         st.ride_id IS NOT NULL AS started,
         en.ride_id IS NOT NULL AND en.end_time >= en.start_time AS finished,
         CASE WHEN en.ride_id IS NOT NULL AND en.end_time >= en.start_time
              THEN (epoch_us(en.end_time) - epoch_us(en.start_time)) // 60000000 END AS minutes,
         CAST(lf.tip AS DOUBLE) AS tip, CAST(lf.total_fare AS DOUBLE) AS fare
  FROM ids LEFT JOIN st USING (ride_id) LEFT JOIN en USING (ride_id) LEFT JOIN lf USING (ride_id))
SELECT driver_id, ride_date, CAST(sum(CAST(started AS INT)) AS BIGINT) AS started,
       CAST(sum(CAST(finished AS INT)) AS BIGINT) AS finished,
       CAST(coalesce(sum(minutes), 0) AS BIGINT) AS minutes,
       coalesce(sum(tip), 0.0) AS tips, coalesce(sum(fare), 0.0) AS fares
FROM per GROUP BY 1, 2
"""


def live_hourly_tips_updates(spark: SparkSession, data_dir: str, block_seconds: int = 60) -> DataFrame:
    """Interim tip totals a live dashboard receives: after each fare delivery, in arrival order,
    the running total of its driver's hour so far.

    One row per fare delivery: the hour (window_end), driver, the delivery's
    arrival time and the total of that (hour, driver) including it. The last
    update of each (hour, driver) equals hourly_tips.
    """
    fares = read_table(spark, data_dir, "fare_events").select(
        A.tumbling_end("start_time", "1 hour").alias("window_end"),
        "driver_id", "ride_id", "arrived_at", F.col("tip").cast("double").alias("tip"),
    )
    out = running_sum(
        fares,
        ["window_end", "driver_id"],
        ["arrived_at", "ride_id", "tip"],
        micros_bucket("arrived_at", block_seconds * 1_000_000),
        F.col("tip"),
        "tips_so_far",
    )
    return out.select("window_end", "driver_id", "ride_id", "arrived_at", "tip", "tips_so_far")


LIVE_HOURLY_TIPS_UPDATES_SQL = """
SELECT window_end, driver_id, ride_id, arrived_at, tip,
       sum(tip) OVER (PARTITION BY window_end, driver_id ORDER BY arrived_at, ride_id, tip
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tips_so_far
FROM (SELECT date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, driver_id, ride_id, arrived_at,
             CAST(tip AS DOUBLE) AS tip FROM fare_events)
"""


def hourly_tip_corrections(spark: SparkSession, data_dir: str, wait: str = "60 seconds") -> DataFrame:
    """For each driver and hour with late fares: the tips first published, the tips with them, and their number."""
    return A.tip_totals(read_table(spark, data_dir, "fare_events"), wait).where("late_fares > 0").drop("last_arrival")


HOURLY_TIP_CORRECTIONS_SQL = """
SELECT date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, driver_id,
       sum(CAST(tip AS DOUBLE)) FILTER (arrived_at <= date_trunc('hour', start_time) + INTERVAL 61 MINUTE) AS published_tips,
       sum(CAST(tip AS DOUBLE)) AS corrected_tips,
       count(*) FILTER (arrived_at > date_trunc('hour', start_time) + INTERVAL 61 MINUTE) AS late_fares
FROM fare_events GROUP BY 1, 2 HAVING late_fares > 0
"""
