"""Alerts on rides that run too long, as sent at their time and withdrawn when a late END shows otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACTS = (
    "ride_id bigint, start struct<arrived_at:timestamp,start_time:timestamp,taxi_id:bigint,driver_id:bigint>, "
    "ends array<struct<end_time:timestamp,arrived_at:timestamp>>, last_arrival timestamp"
)


def ride_facts(rides: DataFrame) -> DataFrame:
    """Per ride: its first delivered START, when it ended and when each END arrived."""
    start = F.struct("arrived_at", "start_time", "taxi_id", "driver_id")
    return rides.groupBy("ride_id").agg(
        F.min(F.when(F.col("is_start"), start)).alias("start"),
        F.collect_set(F.when(~F.col("is_start"), F.struct("end_time", "arrived_at"))).alias("ends"),
        F.max("arrived_at").alias("last_arrival"),
    )


def merged_facts(facts: DataFrame) -> DataFrame:
    """One row per ride from the facts of several deliveries."""
    return facts.groupBy("ride_id").agg(
        F.min("start").alias("start"), F.array_distinct(F.flatten(F.collect_list("ends"))).alias("ends"), F.max("last_arrival").alias("last_arrival"),
    )


def judged_rides(facts: DataFrame, limit: str = "2 hours", delay: str = "60 seconds") -> DataFrame:
    """Rides with a START: when an alert is due, whether an END came before that, and whether one came after.

    An END counts when its own time lies within ``limit`` of the start, both inclusive. The alert is due
    ``delay`` after the limit, or when the START arrives if that is later.
    """
    begun = F.col("start.start_time")
    due = F.greatest(begun + F.expr(f"INTERVAL {limit}") + F.expr(f"INTERVAL {delay}"), F.col("start.arrived_at"))
    clearing = F.filter("ends", lambda e: (e["end_time"] >= begun) & (e["end_time"] <= begun + F.expr(f"INTERVAL {limit}")))

    def any_end(when) -> Column:
        return F.exists("clearing", lambda e: when(e["arrived_at"], F.col("alerted_at")))

    known = facts.where("start is not null").withColumns({"alerted_at": due, "clearing": clearing})
    return known.withColumns({"cleared": any_end(lambda a, b: a <= b), "withdrawn": any_end(lambda a, b: a > b)}).drop("clearing")


def sent_alerts(judged: DataFrame) -> DataFrame:
    """The alerts among judged rides."""
    return judged.where("not cleared").select("ride_id", "start.start_time", "start.taxi_id", "start.driver_id", "alerted_at", "withdrawn")
