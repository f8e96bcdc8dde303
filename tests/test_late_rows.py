"""Streams fed in arrival order over several batches, some rows hours late: every row is accounted for once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventflow.operators import matching as M
from eventflow.plans import fares, matching, rides
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming import events, expiring, jobs
from frames import assert_same_rows

ONCE = {"availableNow": True}
FUTURE = dt.datetime(2100, 1, 1)
LAST_RIDE = (1, True, FUTURE, dt.datetime(1970, 1, 1), -73.9, 40.7, -73.9, 40.7, 1, 0, 0, FUTURE)
LAST_FARE = (1, 0, 0, FUTURE, "CRD", 0.0, 0.0, 0.0, FUTURE)


class Feed:
    """A table delivered in arrival order, cut into parts, with a far-future row (id 1) at the end."""

    def __init__(self, spark, table, data, last, folder, parts):
        self.spark, self.table, self.folder = spark, table, os.path.join(folder, table)
        at = F.unix_micros("arrived_at")
        inner = data.select(at.alias("u")).approxQuantile("u", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
        cuts = [0, *inner, 2**62]
        self.parts = [data.where((at > low) & (at <= high)) for low, high in zip(cuts, cuts[1:])]
        self.parts.append(spark.createDataFrame([last], SCHEMAS[table]))

    def deliver(self, part):
        self.parts[part].coalesce(1).write.parquet(self.folder, mode="append")

    def stream(self):
        return self.spark.readStream.schema(SCHEMAS[self.table]).option("maxFilesPerTrigger", 1).parquet(self.folder)


def run_over(feeds, start):
    """Start the job anew for every part, as after a stop."""
    for part in range(len(feeds[0].parts)):
        for feed in feeds:
            feed.deliver(part)
        started = start(*[feed.stream() for feed in feeds])
        for query in started if isinstance(started, list) else [started]:
            query.awaitTermination()


@pytest.fixture()
def read(spark, small_dir):
    return lambda table: spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))


@pytest.mark.parametrize("parts", [1, 4])
def test_expiring_join_accounts_for_every_record(spark, small_dir, scratch_dir, read, parts):
    feeds = [Feed(spark, "ride_events", read("ride_events"), LAST_RIDE, scratch_dir, parts), Feed(spark, "fare_events", read("fare_events"), LAST_FARE, scratch_dir, parts)]
    out = f"{scratch_dir}/out"
    run_over(feeds, lambda r, f: expiring.start_expiring_join(r, f, out, f"{scratch_dir}/chk", trigger=ONCE))
    expected = matching.expiring_join_side_outputs(spark, small_dir)
    assert {r.status for r in expected.select("status").distinct().collect()} == {"matched", "unmatched", "late"}
    assert_same_rows(expiring.accounted_records(spark, out).where("ride_id <> 1").toPandas(), expected.toPandas())
    records = M.feed_records(read("ride_events"), read("fare_events")).where(~M.came_late("60 seconds"))
    r, f = (records.where(F.col("feed") == feed).select("ride_id", "start_time", F.col("arrived_at").alias(f"{feed}_arrived_at")) for feed in ("ride", "fare"))
    pairs = expiring.output(spark, out, "pairs").where("ride_id <> 1")
    assert_same_rows(pairs.toPandas(), r.join(f, ["ride_id", "start_time"]).toPandas())


@pytest.mark.parametrize("parts", [1, 4])
def test_long_ride_alerts_are_sent_once_and_withdrawn(spark, small_dir, scratch_dir, read, parts):
    out = f"{scratch_dir}/out"
    run_over([Feed(spark, "ride_events", read("ride_events"), LAST_RIDE, scratch_dir, parts)], lambda r: expiring.start_long_ride_alerts(r, out, f"{scratch_dir}/chk", trigger=ONCE))
    expected = rides.stream_long_ride_alerts(spark, small_dir)
    assert expected.where("withdrawn").count() > 0
    assert_same_rows(expiring.current_alerts(spark, out).where("ride_id <> 1").toPandas(), expected.toPandas())


def test_a_late_start_alerts_and_a_late_end_withdraws(spark, scratch_dir):
    """Made-up rides: 2 has a START 6.5 hours late and no END, 3 an END that arrives an hour after its alert, 4 ends in time."""
    noon, none = dt.datetime(2026, 3, 2, 12), dt.datetime(1970, 1, 1)
    minute = lambda n: noon + dt.timedelta(minutes=n)
    row = lambda ride, start, end, at: (ride, end is None, start, end or none, 0.0, 0.0, 0.0, 0.0, 1, 7, 8, at)
    batches = [
        [row(3, noon, None, minute(0)), row(4, noon, None, minute(0)), row(4, noon, minute(120), minute(121))],
        [row(3, noon, None, minute(130))],
        [row(3, noon, minute(30), minute(181)), row(2, noon, None, minute(390)), row(5, minute(390), None, minute(391))],
    ]
    out = f"{scratch_dir}/out"
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS["ride_events"]).coalesce(1).write.parquet(f"{scratch_dir}/in", mode="append")
        stream = spark.readStream.schema(SCHEMAS["ride_events"]).parquet(f"{scratch_dir}/in")
        expiring.start_long_ride_alerts(stream, out, f"{scratch_dir}/chk", trigger=ONCE).awaitTermination()
    got = {(r.ride_id, r.alerted_at, r.withdrawn) for r in expiring.current_alerts(spark, out).collect()}
    assert got == {(3, minute(121), True), (2, minute(390), False)}


@pytest.mark.parametrize("parts", [1, 4])
def test_late_fares_correct_published_hours(spark, small_dir, scratch_dir, read, parts):
    feed, out = Feed(spark, "fare_events", read("fare_events"), LAST_FARE, scratch_dir, parts), f"{scratch_dir}/out"
    run_over([feed], lambda f: jobs.start_tip_corrections(f, out, f"{scratch_dir}/chk", trigger=ONCE))
    expected = fares.hourly_tip_corrections(spark, small_dir)
    assert_same_rows(jobs.current_corrections(spark, out).toPandas(), expected.toPandas())
    late = spark.read.parquet(f"{out}/late_fares")
    assert late.count() == expected.agg(F.sum("late_fares")).first()[0] > 0
    published = expiring.output(spark, out, "published").toPandas()
    in_time = read("fare_events").join(late, late.columns, "left_anti")
    totals = in_time.groupBy(F.window("start_time", "1 hour").end.alias("window_end"), "driver_id").agg(F.sum(F.col("tip").cast("double")).alias("published_tips"))
    assert_same_rows(published, totals.toPandas())


@pytest.mark.parametrize("parts", [1, 4])
def test_top_driver_of_an_hour_follows_late_fares(spark, small_dir, scratch_dir, read, parts):
    best = read("fare_events").orderBy("start_time").first()
    # Made up for this test: a fare of the first hour with the highest tip of all, six hours late.
    late = (5, 6, 7, best.start_time, "CRD", 900.0, 0.0, 990.0, best.start_time + dt.timedelta(hours=6))
    data = read("fare_events").unionByName(spark.createDataFrame([late], SCHEMAS["fare_events"]))
    feed, out = Feed(spark, "fare_events", data, LAST_FARE, scratch_dir, parts), f"{scratch_dir}/out"
    run_over([feed], lambda f: jobs.start_hourly_top_driver(f, out, f"{scratch_dir}/chk", trigger=ONCE))
    data.write.parquet(f"{scratch_dir}/all/fare_events.parquet")
    got = jobs.current_top_drivers(spark, out).where(F.col("window_end") < F.lit(FUTURE))
    assert_same_rows(got.toPandas(), fares.hourly_top_driver(spark, f"{scratch_dir}/all").toPandas())
    assert got.where("driver_id = 7 and tips = 900").count() == 1


def test_reconcile_and_unmatched_streams_write_late_records(spark, small_dir, scratch_dir, read):
    feeds = [Feed(spark, "ride_events", read("ride_events"), LAST_RIDE, scratch_dir, 3), Feed(spark, "fare_events", read("fare_events"), LAST_FARE, scratch_dir, 3)]
    feeds[0].parts.append(feeds[0].parts[-1])  # a last batch after the watermark has moved
    feeds[1].parts.append(feeds[1].parts[-1])
    one, two = f"{scratch_dir}/one", f"{scratch_dir}/two"
    run_over(feeds, lambda r, f: [events.start_reconcile(r, f, one, f"{scratch_dir}/c1", ONCE), events.start_unmatched_fares(r, f, two, f"{scratch_dir}/c2", ONCE)])
    known = matching.expiring_join_side_outputs(spark, small_dir)
    got = spark.read.parquet(one).where("ride_id <> 1")
    count = lambda df, **which: df.where(" and ".join(f"{k} = '{v}'" for k, v in which.items())).count()
    for feed in ("ride", "fare"):
        assert count(got, status=f"late_{feed}") == count(known, feed=feed, status="late")
        assert count(got, status=f"unmatched_{feed}") == count(known, feed=feed, status="unmatched")
    alone = spark.read.parquet(two).where("ride_id <> 1")
    assert count(alone, status="late") == count(known, feed="fare", status="late")
    assert count(alone, status="unmatched") == count(known, feed="fare", status="unmatched")
