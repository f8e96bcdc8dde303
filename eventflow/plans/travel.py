"""Travel-time model: minutes as a multiple of distance per heading bucket, fitted through the origin.

The model is additive (n, sum of x*x, sum of x*y per key), so fitting is one
grouped aggregation with partial sums before the shuffle, and refitting on
more trips only adds to the sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timecols import micros_bucket
from eventflow.operators.ordered import running_sums
from eventflow.operators.rides import travel_trips
from eventflow.plans.grid import LATEST_CLEAN_ENDS_SQL, cell_sql
from eventflow.sources.tables import read_table


def slope_of(n: Column, sxx: Column, sxy: Column) -> Column:
    """Least-squares slope through the origin; null with fewer than two points or no spread."""
    return F.when((n >= 2) & (sxx != 0), sxy / sxx)


def fit_model(trips: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per (keys, bucket): n, sxx, sxy and slope of minutes on distance."""
    x, y = F.col("distance"), F.col("minutes").cast("double")
    fitted = trips.groupBy(*keys, "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy")
    )
    return fitted.withColumn("slope", slope_of(F.col("n"), F.col("sxx"), F.col("sxy")))


def predict(trips: DataFrame, model: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Trips with ``predicted``: slope * distance truncated toward zero, or -1 without a usable slope.

    The per-bucket model has at most one row per 45-degree bucket (eight), a
    proven bound, so it is broadcast; a per-key model is joined normally.
    """
    slopes = model.select(*keys, "bucket", "slope")
    if not keys:
        slopes = F.broadcast(slopes)
    joined = trips.join(slopes, [*keys, "bucket"], "left")
    predicted = F.when(F.col("slope").isNull(), F.lit(-1)).otherwise((F.col("slope") * F.col("distance")).cast("int"))
    return joined.withColumn("predicted", predicted).drop("slope")


def fit_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-bucket model over all trips."""
    return fit_model(travel_trips(read_table(spark, data_dir, "ride_events")))


TRIPS_SQL = f"""
SELECT ride_id, arrived_at, end_time, {cell_sql('end_lon', 'end_lat')} AS end_cell, distance,
       (epoch_us(end_time) - epoch_us(start_time)) // 60000000 AS minutes,
       CAST(trunc(direction / 45) AS INTEGER) AS bucket
FROM ({LATEST_CLEAN_ENDS_SQL}) WHERE end_time >= start_time
"""

FIT_TRAVEL_TIME_SQL = f"""
SELECT bucket, count(*) AS n, sum(distance * distance) AS sxx, sum(distance * minutes) AS sxy,
       CASE WHEN count(*) >= 2 AND sum(distance * distance) <> 0
            THEN sum(distance * minutes) / sum(distance * distance) END AS slope
FROM ({TRIPS_SQL}) GROUP BY bucket
"""


def fit_travel_time_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model fitted per destination cell and bucket."""
    return fit_model(travel_trips(read_table(spark, data_dir, "ride_events")), ["end_cell"])


FIT_TRAVEL_TIME_BY_DESTINATION_SQL = f"""
SELECT end_cell, bucket, count(*) AS n, sum(distance * distance) AS sxx, sum(distance * minutes) AS sxy,
       CASE WHEN count(*) >= 2 AND sum(distance * distance) <> 0
            THEN sum(distance * minutes) / sum(distance * distance) END AS slope
FROM ({TRIPS_SQL}) GROUP BY end_cell, bucket
"""


def predict_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with the prediction of the model fitted over all trips."""
    trips = travel_trips(read_table(spark, data_dir, "ride_events"))
    return predict(trips, fit_model(trips)).select("ride_id", "bucket", "distance", "minutes", "predicted")


PREDICT_TRAVEL_TIME_SQL = f"""
WITH t AS ({TRIPS_SQL}), m AS ({FIT_TRAVEL_TIME_SQL})
SELECT t.ride_id, t.bucket, t.distance, t.minutes,
       CASE WHEN m.slope IS NULL THEN -1 ELSE CAST(trunc(m.slope * t.distance) AS INTEGER) END AS predicted
FROM t LEFT JOIN m USING (bucket)
"""


def predict_in_order(trips: DataFrame, model: DataFrame | None = None, block_seconds: int = 60) -> DataFrame:
    """Each trip predicted from the trips of its bucket that come before it by (arrived_at, ride_id).

    ``model`` holds the sums (bucket, n, sxx, sxy) of trips before all of these, one row for each of at most eight
    buckets. Sums over earlier trips are worked out in arrival-time blocks, so no bucket's whole history lands in one task.
    """
    x, y = F.col("distance"), F.col("minutes").cast("double")
    block = micros_bucket("arrived_at", block_seconds * 1_000_000)
    names = ["n", "sxx", "sxy"]
    t = running_sums(trips, ["bucket"], ["arrived_at", "ride_id"], block, {"n": F.lit(1), "sxx": x * x, "sxy": x * y}, inclusive=False)
    known = {c: F.coalesce(F.col(c), F.lit(0)) for c in names}
    if model is not None:
        t = t.join(F.broadcast(model.select("bucket", *[F.col(c).alias(f"{c}_before") for c in names])), "bucket", "left")
        known = {c: known[c] + F.coalesce(F.col(f"{c}_before"), F.lit(0)) for c in names}
    slope = slope_of(known["n"], known["sxx"], known["sxy"])
    out = t.withColumn("predicted", F.when(slope.isNull(), F.lit(-1)).otherwise((slope * x).cast("int")))
    error = F.when(F.col("predicted") != -1, F.col("minutes") - F.col("predicted")).cast("bigint")
    return out.select("ride_id", "arrived_at", "bucket", "minutes", "predicted", error.alias("error"))


def add_to_model(model: DataFrame, trips: DataFrame) -> DataFrame:
    """The sums (bucket, n, sxx, sxy) of a model with more trips added."""
    both = model.unionByName(fit_model(trips).select("bucket", "n", "sxx", "sxy"))
    return both.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("n", "sxx", "sxy")])


def prequential_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trip from earlier trips of its bucket only, in arrival order, then learn from it."""
    return predict_in_order(travel_trips(read_table(spark, data_dir, "ride_events")))


DEFAULT_CUTOFF = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)


def travel_time_backtest(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Fit on trips ending before the cutoff, score trips ending at or after it, per bucket."""
    trips = travel_trips(read_table(spark, data_dir, "ride_events"))
    cut = F.lit(cutoff.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").cast("timestamp")
    train = trips.where(F.col("end_time") < cut)
    test = trips.where(F.col("end_time") >= cut)
    model = fit_model(train)
    scored = predict(test, model)
    n_train = train.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_train"))
    ok = F.col("predicted") != -1
    per_bucket = scored.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(ok.cast("bigint")).alias("n_scored"),
        F.avg(F.when(ok, F.abs(F.col("minutes") - F.col("predicted")).cast("double"))).alias("mae"),
    )
    return per_bucket.join(n_train, "bucket", "left").select(
        "bucket", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"), "n_test", "n_scored", "mae"
    )


TRAVEL_TIME_BACKTEST_SQL = f"""
WITH t AS ({TRIPS_SQL}),
tr AS (SELECT * FROM t WHERE end_time < TIMESTAMPTZ '2026-03-07 00:00:00+00'),
te AS (SELECT * FROM t WHERE end_time >= TIMESTAMPTZ '2026-03-07 00:00:00+00'),
m AS (SELECT bucket, count(*) AS n_train,
             CASE WHEN count(*) >= 2 AND sum(distance * distance) <> 0
                  THEN sum(distance * minutes) / sum(distance * distance) END AS slope
      FROM tr GROUP BY bucket),
s AS (SELECT te.bucket, te.minutes, m.slope,
             CASE WHEN m.slope IS NULL THEN NULL ELSE CAST(trunc(m.slope * te.distance) AS INTEGER) END AS p
      FROM te LEFT JOIN m USING (bucket))
SELECT s.bucket, CAST(coalesce(any_value(m.n_train), 0) AS BIGINT) AS n_train, count(*) AS n_test,
       count(p) AS n_scored, avg(abs(minutes - p)) AS mae
FROM s LEFT JOIN m USING (bucket) GROUP BY s.bucket
"""
