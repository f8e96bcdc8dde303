"""Structured Streaming forms of the jobs.

Each ``start_*`` function takes streaming DataFrames (for example from
``eventflow.sources.tables.read_table_stream``), starts one or more queries
with a checkpoint location and returns them. The column logic is the same as
the batch jobs, so once every input has been consumed (and, for watermarked
outputs, the watermark has passed the last window) the output equals the
batch result.

Sinks are exactly-once: file sinks commit through their own metadata log,
and update tables append each micro-batch's changed rows once, in a folder
named by the batch id, so a replayed batch finds its rows committed and
skips them. Work per micro-batch is proportional to the rows it changed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators import aggregates as A
from eventflow.operators import latest as L
from eventflow.operators import rides as R
from eventflow.sources import logs
from eventflow.sources.runs import latest_rows, read_changes, write_changes

# The taxi feeds deliver events up to 60 s behind event time.
TAXI_DELAY = "60 seconds"


def file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, mode: str = "append", partition_by=None):
    """Exactly-once Parquet file sink with its checkpoint; 10-second micro-batches unless ``trigger`` says otherwise."""
    writer = df.writeStream.format("parquet").outputMode(mode).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_landing(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    keys: list[str],
    columns: list[str],
    out: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Parse a stream of landing lines; accepted rows and rejected lines go to two file sinks.

    Each sink is its own query with its own checkpoint under ``checkpoint``,
    so a restart resumes both without losing or repeating lines.
    """
    parsed = parse(lines)
    good = logs.accepted(parsed, keys, columns)
    bad = logs.quarantined(parsed, keys)
    return [
        file_sink(good, out, os.path.join(checkpoint, "accepted"), trigger),
        file_sink(bad, quarantine, os.path.join(checkpoint, "quarantine"), trigger),
    ]


def start_cleansed_rides(rides: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Cleansed, grid-tagged ride events into Parquet partitioned by event date."""
    kept = R.cleansed_ride_cells(rides).withColumn("event_date", F.to_date(R.ride_event_time()))
    return file_sink(kept, out, checkpoint, trigger, partition_by=["event_date"])


def hourly_tips_stream(fares: DataFrame, delay: str = TAXI_DELAY) -> DataFrame:
    """Per-driver hourly tips of a fare stream, emitted when the watermark closes the hour."""
    watermarked = fares.withWatermark("start_time", delay)
    return (
        watermarked.groupBy(F.window("start_time", "1 hour").alias("w"), "driver_id")
        .agg(F.sum(F.col("tip").cast("double")).alias("tips"))
    )


def write_top_drivers(tips: DataFrame, out: str, batch_id: int) -> None:
    """Log changed hourly tips, then the top driver of each hour they belong to, from all tips of the hour."""
    write_changes(tips, f"{out}/tips", batch_id)
    hours = [r.window_end for r in tips.select("window_end").distinct().collect()]
    current = read_update_table(tips.sparkSession, f"{out}/tips", ["window_end", "driver_id"], F.col("window_end").isin(hours))
    write_changes(A.top_one(current, ["window_end"], "tips", "driver_id"), f"{out}/top", batch_id)


def start_hourly_top_driver(fares: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the top-tipped driver of every hour current: a late fare, however late, corrects its hour.

    Each micro-batch works out the hours again that it changed. Read with ``current_top_drivers``.
    """
    return (
        A.hourly_tips(fares).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_top_drivers(batch, out, batch_id))
        .trigger(**(trigger or {"processingTime": "10 seconds"})).start()
    )


def current_top_drivers(spark, out: str) -> DataFrame:
    """One row per hour: the driver with the most tips, lowest id on equal sums."""
    return read_update_table(spark, f"{out}/top", ["window_end"]).select("window_end", "driver_id", "tips")


def write_corrections(totals: DataFrame, folder: str, batch_id: int, wait: str) -> None:
    """Log changed totals, publish the hours that closed since the last batch, and log what late fares correct."""
    spark = totals.sparkSession
    write_changes(totals, f"{folder}/totals", batch_id)
    write_changes(totals.where("late_fares > 0").drop("last_arrival"), f"{folder}/corrections", batch_id)
    arrivals = read_changes(spark, f"{folder}/totals").groupBy(F.col("_batch") == batch_id).agg(F.max("last_arrival")).collect()
    seen = {is_new: latest for is_new, latest in arrivals}
    before, now = seen.get(False) or 0, max(x or 0 for x in seen.values()) if seen else 0
    closes = F.unix_micros(F.col("window_end") + F.expr(f"INTERVAL {wait}"))
    closed = read_update_table(spark, f"{folder}/totals", ["window_end", "driver_id"], (closes >= before) & (closes < now))
    write_changes(closed.where("published_tips is not null").select("window_end", "driver_id", "published_tips"), f"{folder}/published", batch_id)


def start_tip_corrections(fares: DataFrame, folder: str, checkpoint: str, wait: str = "60 seconds", trigger: dict | None = None) -> list[StreamingQuery]:
    """Publish each driver's hourly tips ``wait`` after the hour's end, and correct them when late fares arrive.

    Outputs under ``folder``: ``published`` (each hour's totals once), ``late_fares`` (the late rows themselves) and
    ``corrections`` (read with ``current_corrections``). Fares come in arrival order.
    """
    totals = (
        A.tip_totals(fares, wait).writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/totals")
        .foreachBatch(lambda batch, batch_id: write_corrections(batch, folder, batch_id, wait))
        .trigger(**(trigger or {"processingTime": "10 seconds"})).start()
    )
    return [totals, file_sink(fares.where(A.came_after_hour(wait)), f"{folder}/late_fares", f"{checkpoint}/late_fares", trigger)]


def current_corrections(spark, folder: str) -> DataFrame:
    """For each driver and hour with late fares: the tips first published, the tips with them, and their number."""
    return read_update_table(spark, f"{folder}/corrections", ["window_end", "driver_id"])


def start_update_table(aggregated: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Append each micro-batch's changed aggregate rows (update mode) to a change log under ``out``.

    Work per batch is proportional to the keys it changed, not to the table;
    ``read_update_table`` gives the current row per key.
    """
    return (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_changes(df, out, batch_id))
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_update_table(spark, out: str, keys: list[str], wanted: Column | None = None) -> DataFrame:
    """Current table of an update-mode change log: the newest row per key, of all keys or those ``wanted``."""
    changes = read_changes(spark, out)
    return latest_rows(changes if wanted is None else changes.where(wanted), keys)


def start_keyed_counts(events: DataFrame, keys: list[str], out: str, checkpoint: str, trigger: dict | None = None):
    """Running counts per key kept current in an update table (read with ``read_update_table``)."""
    return start_update_table(events.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), out, checkpoint, trigger)


def start_max_ride_minutes(rides: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Longest whole-minute ride per driver over END events, kept current in an update table."""
    longest = R.ride_durations(rides).groupBy("driver_id").agg(F.max("minutes").alias("minutes"))
    return start_update_table(longest, out, checkpoint, trigger)


def start_driver_event_counts(rides: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    return start_keyed_counts(rides, ["driver_id"], out, checkpoint, trigger)


def start_word_count(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    from eventflow.plans.text import tokens

    return start_keyed_counts(tokens(lines), ["word"], out, checkpoint, trigger)


def start_ride_state_upsert(rides: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge ride deliveries into the ride state table as they arrive.

    Each micro-batch reduces its own deliveries to one row per ride (latest
    START, latest END, last arrival) and appends them once per batch id; no
    streaming state is kept and no late delivery is dropped. Reading merges a
    ride's rows by maxima, so replays and batch order leave the table as one
    pass over all deliveries would.
    """
    return (
        rides.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_changes(L.ride_state(batch), out, batch_id))
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def current_ride_state(spark, out: str) -> DataFrame:
    """The ride state table as one current row per ride."""
    changes = read_changes(spark, out).drop("_batch")
    merged = changes.groupBy("ride_id").agg(
        F.max("start").alias("start"), F.max("end").alias("end"), F.max("last_arrived_at").alias("last_arrived_at")
    )
    return L.ride_state_view(merged)


def start_hourly_tips_table(fares: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-driver hourly tips kept current in an update table; late fares still count in their hour.

    The aggregation has no watermark, so its state holds one row per (hour,
    driver), which grows with hours and drivers, not with fares. Read with
    ``read_update_table(spark, out, ["window_end", "driver_id"])``.
    """
    tips = fares.groupBy(F.window("start_time", "1 hour").alias("w"), "driver_id").agg(
        F.sum(F.col("tip").cast("double")).alias("tips")
    ).select(F.col("w.end").alias("window_end"), "driver_id", "tips")
    return start_update_table(tips, out, checkpoint, trigger)


def hourly_tips_updates(fares: DataFrame, delay: str = TAXI_DELAY) -> DataFrame:
    """Interim hourly tip totals for a dashboard: update mode emits each changed (hour, driver)."""
    return hourly_tips_stream(fares, delay).select(F.col("w.end").alias("window_end"), "driver_id", "tips")


def start_top_driver_from_landing(
    fare_lines: DataFrame, out: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Raw fare lines to the top-tipped driver per hour (see ``start_hourly_top_driver``), with a quarantine of bad lines."""
    parsed = logs.parse_fare_lines(fare_lines)
    fares = logs.accepted(parsed, ["file_name", "line_no"], logs.FARE_COLUMNS)
    bad = logs.quarantined(parsed, ["file_name", "line_no"])
    return [
        start_hourly_top_driver(fares, out, os.path.join(checkpoint, "top"), trigger),
        file_sink(bad, quarantine, os.path.join(checkpoint, "quarantine"), trigger),
    ]


def landed_sides(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """START lines and fare lines as one table of (ride_id, ride struct, fare struct), one side null."""
    r = rides.where(F.col("is_start")).select(
        "ride_id", F.struct("file_name", "line_no", "start_time", "taxi_id", "driver_id", "passenger_cnt").alias("r"),
        F.lit(None).cast("struct<file_name:string,line_no:bigint,payment_type:string,tip:float,tolls:float,total_fare:float>").alias("f"),
    )
    f = fares.select(
        "ride_id",
        F.lit(None).cast("struct<file_name:string,line_no:bigint,start_time:timestamp,taxi_id:bigint,driver_id:bigint,passenger_cnt:smallint>").alias("r"),
        F.struct("file_name", "line_no", "payment_type", "tip", "tolls", "total_fare").alias("f"),
    )
    return r.unionByName(f)


def landed_pairs_state(sides: DataFrame) -> DataFrame:
    """Per ride_id, the last START line and the last fare line in (file, line) order."""
    return sides.groupBy("ride_id").agg(F.max("r").alias("r"), F.max("f").alias("f"))


def landed_pairs_view(state: DataFrame) -> DataFrame:
    """Rides with both a ride line and a fare line, with the file and line of each."""
    both = state.where(F.col("r").isNotNull() & F.col("f").isNotNull())
    return both.select(
        "ride_id", "r.start_time", "r.taxi_id", "r.driver_id", "r.passenger_cnt",
        "f.payment_type", "f.tip", "f.tolls", "f.total_fare",
        F.col("r.file_name").alias("ride_file"), F.col("r.line_no").alias("ride_line"),
        F.col("f.file_name").alias("fare_file"), F.col("f.line_no").alias("fare_line"),
    )


def start_landed_rides_fares(
    ride_lines: DataFrame, fare_lines: DataFrame, out: str, quarantine: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Raw ride and fare lines to the ride-fare pair table, with a quarantine of the bad lines of both feeds.

    Both landing streams are parsed and unioned; each micro-batch appends its
    per-ride maxima to a change log once per batch id, and readers merge the
    log by maxima (``current_landed_pairs``), so a restart neither loses nor
    doubles a pair.
    """
    line, parsed_rides, parsed_fares = ["file_name", "line_no"], logs.parse_ride_lines(ride_lines), logs.parse_fare_lines(fare_lines)
    sides = landed_sides(logs.accepted(parsed_rides, line, logs.RIDE_COLUMNS), logs.accepted(parsed_fares, line, logs.FARE_COLUMNS))
    bad = [logs.quarantined(parsed, line).withColumn("feed", F.lit(feed)) for feed, parsed in (("rides", parsed_rides), ("fares", parsed_fares))]

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_changes(landed_pairs_state(batch), out, batch_id)

    pairs = (
        sides.writeStream.outputMode("append")
        .option("checkpointLocation", os.path.join(checkpoint, "pairs"))
        .foreachBatch(merge)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
    return [pairs, file_sink(bad[0].unionByName(bad[1]), quarantine, os.path.join(checkpoint, "quarantine"), trigger, partition_by=["feed"])]


def current_landed_pairs(spark, out: str) -> DataFrame:
    """Ride-fare pairs from the change log written by ``start_landed_rides_fares``."""
    return landed_pairs_view(landed_pairs_state(read_changes(spark, out).drop("_batch")))
