"""Streams that wait a bounded time for a partner or an end, and account for whatever comes too late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators import alerts as A
from eventflow.operators import matching as M
from eventflow.streaming.steps import CLOCK, arrival_clock, output, start_steps

RECORD = ["feed", "ride_id", "start_time", "arrived_at"]
OPEN_RECORDS = "feed string, ride_id bigint, start_time timestamp, arrived_at timestamp, told boolean"
#: Outputs of the expiring join and the status of their records.
STATUS = {"matched": "matched", "unmatched_rides": "unmatched", "unmatched_fares": "unmatched", "late": "late"}


def start_expiring_join(
    rides: DataFrame, fares: DataFrame, folder: str, checkpoint: str, wait: str = "60 seconds", skip_every: int | None = 1000, trigger: dict | None = None
) -> StreamingQuery:
    """Join STARTs and fares on ride id and start time while both arrive within ``wait`` of it; no record goes missing.

    Outputs under ``folder``: ``pairs``, and each record of both feeds once in ``matched``, ``unmatched_rides`` and
    ``unmatched_fares`` (written when their wait is over) or ``late``. Feeds come in arrival order; how they are cut into
    batches changes nothing. Kept between batches are the records whose wait is not over.
    """

    def step(batch: DataFrame, kept: dict[str, DataFrame]) -> dict[str, DataFrame]:
        clock, now = arrival_clock(batch, kept["clock"], feeds=2)
        late = M.came_late(wait)
        new = batch.where(~late).withColumns({"told": F.lit(False), "new": F.lit(True)})
        rows = kept["waiting"].withColumn("new", F.lit(False)).unionByName(new)
        over = F.unix_micros(F.col("start_time") + F.expr(f"INTERVAL {wait}")) < now
        judged = rows.withColumns({"met": M.has_partner(F.lit(True)), "over": over})
        alone = judged.where("over and not met").select(RECORD)
        sides = [
            judged.where((F.col("feed") == feed) & F.col("met")).select("ride_id", "start_time", F.col("arrived_at").alias(f"{feed}_arrived_at"), F.col("new").alias(f"{feed}_new"))
            for feed in ("ride", "fare")
        ]
        return {
            "pairs": sides[0].join(sides[1], ["ride_id", "start_time"]).where("ride_new or fare_new").drop("ride_new", "fare_new"),
            "matched": judged.where("met and not told").select(RECORD),
            "unmatched_rides": alone.where("feed = 'ride'"),
            "unmatched_fares": alone.where("feed = 'fare'"),
            "late": batch.where(late).select(RECORD),
            "waiting": judged.where("not over").select(*RECORD, F.col("met").alias("told")),
            "clock": clock,
        }

    return start_steps(M.feed_records(rides, fares, skip_every), step, {"waiting": OPEN_RECORDS, "clock": CLOCK}, folder, checkpoint, trigger)


def accounted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that the expiring join has accounted for, with its status."""
    return reduce(DataFrame.union, [output(spark, folder, name).select(*RECORD, F.lit(status).alias("status")) for name, status in STATUS.items()])


def start_long_ride_alerts(
    rides: DataFrame, folder: str, checkpoint: str, limit: str = "2 hours", delay: str = "60 seconds", keep: str = "2 days", trigger: dict | None = None
) -> StreamingQuery:
    """Alert once on each ride without an END within ``limit`` of its start, when that and ``delay`` have passed.

    Outputs under ``folder``: ``alerts``, and ``withdrawals`` when an END in time arrives after its alert. A START that
    is sent again alerts no second time. Rides are kept until ``keep`` after their last delivery; set it to the feed's worst lateness.
    """

    def step(batch: DataFrame, kept: dict[str, DataFrame]) -> dict[str, DataFrame]:
        clock, now = arrival_clock(batch.withColumn("feed", F.lit("ride")), kept["clock"], feeds=1)
        told = kept["rides"].select("ride_id", "alerted", "recalled")
        facts = A.merged_facts(kept["rides"].drop("alerted", "recalled").unionByName(A.ride_facts(batch)))
        judged = A.judged_rides(facts, limit, delay).select("ride_id", "alerted_at", "cleared", "withdrawn")
        known = facts.join(told, "ride_id", "left").join(judged, "ride_id", "left").withColumns({
            "told": F.coalesce("alerted", F.lit(False)), "taken_back": F.coalesce("recalled", F.lit(False)),
            "due": F.coalesce(~F.col("cleared") & (F.unix_micros("alerted_at") < now), F.lit(False)),
        }).withColumn("back", F.col("due") & F.col("withdrawn"))
        alert = ["ride_id", "start.start_time", "start.taxi_id", "start.driver_id", "alerted_at"]
        recent = F.unix_micros(F.col("last_arrival") + F.expr(f"INTERVAL {keep}")) >= now
        return {
            "alerts": known.where("due and not told").select(alert),
            "withdrawals": known.where("back and not taken_back").select("ride_id", "alerted_at"),
            "rides": known.where(recent).select("ride_id", "start", "ends", "last_arrival", F.col("due").alias("alerted"), F.col("back").alias("recalled")),
            "clock": clock,
        }

    return start_steps(rides, step, {"rides": A.FACTS + ", alerted boolean, recalled boolean", "clock": CLOCK}, folder, checkpoint, trigger)


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert sent, and whether it has been withdrawn."""
    back = output(spark, folder, "withdrawals").select("ride_id", F.lit(True).alias("back"))
    return output(spark, folder, "alerts").join(back, "ride_id", "left").withColumn("withdrawn", F.coalesce("back", F.lit(False))).drop("back")
