"""Streaming forms: after consuming everything, each stream equals its batch job; restarts lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cases import at, fare, ride, write_tables
from eventflow.operators import latest as L
from eventflow.operators.matching import waiting_records
from eventflow.plans import matching, rides
from eventflow.sources import logs
from eventflow.sources.runs import write_changes
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming import enrichment, jobs, steps
from frames import assert_same_rows

ONCE = {"availableNow": True}


def _halves(spark, data_dir, table, order, folder):
    """Write a table as two files split at the median of ``order`` (first half, then second)."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    cut = df.approxQuantile(order, [0.5], 0.0)[0]
    first = os.path.join(folder, "first")
    df.where(F.col(order) <= cut).coalesce(1).write.parquet(first)
    second = os.path.join(folder, "second")
    df.where(F.col(order) > cut).coalesce(1).write.parquet(second)
    return df, first, second


def _stream(spark, table, folder):
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(folder)


def _feed(src, dst):
    """Move a prepared file into the watched folder (a file the test itself made)."""
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src, name), os.path.join(dst, name))


def _epoch(ts):
    return F.unix_micros(ts)


def test_enrichment_survives_restart_and_keeps_waiting_records(spark, small_dir, scratch_dir):
    rides_df = spark.read.parquet(os.path.join(small_dir, "ride_events.parquet"))
    fares_df = spark.read.parquet(os.path.join(small_dir, "fare_events.parquet"))
    stamp = rides_df.select(_epoch("arrived_at").alias("u")).unionByName(fares_df.select(_epoch("arrived_at").alias("u")))
    cut = stamp.approxQuantile("u", [0.5], 0.0)[0]
    for name, df in [("rides", rides_df), ("fares", fares_df)]:
        df.where(_epoch("arrived_at") <= cut).coalesce(1).write.parquet(os.path.join(scratch_dir, "prep", name, "a"))
        df.where(_epoch("arrived_at") > cut).coalesce(1).write.parquet(os.path.join(scratch_dir, "prep", name, "b"))
    watched = {n: os.path.join(scratch_dir, "in", n) for n in ["rides", "fares"]}
    out, chk = os.path.join(scratch_dir, "pairs"), os.path.join(scratch_dir, "chk")

    def run():
        q = enrichment.start_enrichment(
            _stream(spark, "ride_events", watched["rides"]), _stream(spark, "fare_events", watched["fares"]), out, chk, ONCE
        )
        q.awaitTermination()

    for part in ["a", "b"]:
        for name in ["rides", "fares"]:
            _feed(os.path.join(scratch_dir, "prep", name, part), watched[name])
        run()
        if part == "a":
            assert enrichment.pending_from_state(spark, out).count() > 0
    expected = matching.ride_fare_enrichment(spark, small_dir).toPandas()
    assert_same_rows(enrichment.paired_rides(spark, out).toPandas(), expected)
    waiting = enrichment.pending_from_state(spark, out).toPandas()
    assert_same_rows(waiting, waiting_records(rides_df.where("is_start"), fares_df).toPandas())
    assert_same_rows(waiting, matching.pending_ride_fare_matches(spark, small_dir).toPandas())


def test_enrichment_works_out_a_batch_once(spark, scratch_dir, monkeypatch):
    """Pairs and waiting records are written from one stored result; null ids and repeated records match as any others."""
    rides_in = [ride(1, True, at(0), at(9), at(1)), ride(2, True, at(0), at(9), at(1)), ride(None, True, at(0), at(9), at(1))]
    fares_in = [fare(1, at(0), at(2)), fare(1, at(0), at(2)), fare(None, at(0), at(2)), fare(3, at(0), at(2)), fare(3, at(0), at(2))]
    folder = write_tables(spark, f"{scratch_dir}/t", ride_events=rides_in, fare_events=fares_in)
    plans = {}

    def write(df, root, batch_id):
        plans[os.path.basename(root)] = df._jdf.queryExecution().withCachedData().toString().split("InMemoryRelation")
        return write_changes(df, root, batch_id)

    monkeypatch.setattr(steps, "write_changes", write)
    feeds = [_stream(spark, name, f"{folder}/{name}.parquet") for name in ("ride_events", "fare_events")]
    enrichment.start_enrichment(*feeds, f"{scratch_dir}/out", f"{scratch_dir}/chk", ONCE).awaitTermination()
    assert {name: (len(parts), "Window" in parts[0]) for name, parts in plans.items()} == {"pairs": (2, False), "waiting": (2, False)}
    assert {r.ride_id for r in enrichment.paired_rides(spark, f"{scratch_dir}/out").collect()} == {1, None}
    waiting = enrichment.pending_from_state(spark, f"{scratch_dir}/out").collect()
    assert sorted((r.ride_id, r.waiting) for r in waiting) == [(1, "fare"), (2, "ride"), (3, "fare")]


def test_cleansed_rides_stream_restarts_without_repeats(spark, small_dir, scratch_dir):
    df, first, second = _halves(spark, small_dir, "ride_events", "ride_id", os.path.join(scratch_dir, "prep"))
    watched, out, chk = (os.path.join(scratch_dir, x) for x in ["in", "out", "chk"])
    for part in [first, second]:
        _feed(part, watched)
        jobs.start_cleansed_rides(_stream(spark, "ride_events", watched), out, chk, ONCE).awaitTermination()
    got = spark.read.parquet(out)
    assert {c for c in os.listdir(out) if c.startswith("event_date=")}
    assert_same_rows(got.drop("event_date").toPandas(), rides.cleansed_ride_cells_batch(df).toPandas())


def test_landing_stream_accepts_and_quarantines_every_line_once(spark, small_dir, scratch_dir):
    df, first, second = _halves(spark, small_dir, "fare_lines", "line_no", os.path.join(scratch_dir, "prep"))
    watched, out, bad, chk = (os.path.join(scratch_dir, x) for x in ["in", "out", "bad", "chk"])
    for part in [first, second]:
        _feed(part, watched)
        for q in jobs.start_landing(
            _stream(spark, "fare_lines", watched), logs.parse_fare_lines, ["file_name", "line_no"], logs.FARE_COLUMNS,
            out, bad, chk, ONCE,
        ):
            q.awaitTermination()
    parsed = logs.parse_fare_lines(df)
    assert_same_rows(spark.read.parquet(out).toPandas(), logs.accepted(parsed, ["file_name", "line_no"], logs.FARE_COLUMNS).toPandas())
    assert spark.read.parquet(out).count() + spark.read.parquet(bad).count() == df.count()


def test_counts_and_ride_state_snapshots(spark, small_dir, scratch_dir):
    df, first, second = _halves(spark, small_dir, "ride_events", "ride_id", os.path.join(scratch_dir, "prep"))
    watched = os.path.join(scratch_dir, "in")
    counts_out, state_out = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "state")
    for part in [first, second]:
        _feed(part, watched)
        jobs.start_driver_event_counts(_stream(spark, "ride_events", watched), counts_out, os.path.join(scratch_dir, "c1"), ONCE).awaitTermination()
        jobs.start_ride_state_upsert(_stream(spark, "ride_events", watched), state_out, os.path.join(scratch_dir, "c2"), trigger=ONCE).awaitTermination()
        jobs.start_max_ride_minutes(_stream(spark, "ride_events", watched), os.path.join(scratch_dir, "longest"), os.path.join(scratch_dir, "c3"), ONCE).awaitTermination()
    longest = jobs.read_update_table(spark, os.path.join(scratch_dir, "longest"), ["driver_id"])
    assert_same_rows(longest.toPandas(), rides.max_ride_minutes_by_driver(spark, small_dir).toPandas())
    expected_counts = df.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n"))
    assert_same_rows(jobs.read_update_table(spark, counts_out, ["driver_id"]).toPandas(), expected_counts.toPandas())
    assert_same_rows(jobs.current_ride_state(spark, state_out).toPandas(), L.ride_state_view(L.ride_state(df)).toPandas())


def test_ride_state_merge_is_order_free_and_idempotent(spark, small_dir):
    df = spark.read.parquet(os.path.join(small_dir, "ride_events.parquet"))
    a, b = df.where(F.col("ride_id") % 2 == 0), df.where(F.col("ride_id") % 2 == 1)
    one_pass = L.ride_state_view(L.ride_state(df)).toPandas()
    merged = L.merge_ride_state(L.ride_state(b), a)
    assert_same_rows(L.ride_state_view(merged).toPandas(), one_pass)
    replayed = L.merge_ride_state(merged, a)
    assert_same_rows(L.ride_state_view(replayed).toPandas(), one_pass)


@pytest.mark.parametrize("table", ["fare_events"])
def test_stream_schema_matches_tables(spark, small_dir, table):
    on_disk = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).schema
    declared = spark.createDataFrame([], SCHEMAS[table]).schema
    assert [(f.name, f.dataType) for f in on_disk] == [(f.name, f.dataType) for f in declared]


def _run_with_sentinel(spark, table, df, sentinel_rows, start, scratch_dir):
    """Feed ``df`` then far-future sentinel rows, so the watermark passes every real event."""
    watched = os.path.join(scratch_dir, "in")
    df.coalesce(1).write.parquet(watched, mode="append")
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    start(_stream(spark, table, watched), out, chk).awaitTermination()
    spark.createDataFrame(sentinel_rows, SCHEMAS[table]).coalesce(1).write.parquet(watched, mode="append")
    start(_stream(spark, table, watched), out, chk).awaitTermination()
    return spark.read.parquet(out)


FUTURE = dt.datetime(2100, 1, 1)


def test_reconcile_stream_equals_batch(spark, small_dir, scratch_dir):
    from eventflow.streaming import events

    rides_df = spark.read.parquet(os.path.join(small_dir, "ride_events.parquet"))
    fares_df = spark.read.parquet(os.path.join(small_dir, "fare_events.parquet"))
    watched_r, watched_f = os.path.join(scratch_dir, "r"), os.path.join(scratch_dir, "f")
    rides_df.coalesce(1).write.parquet(watched_r)
    fares_df.coalesce(1).write.parquet(watched_f)
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")

    def run():
        events.start_reconcile(
            _stream(spark, "ride_events", watched_r), _stream(spark, "fare_events", watched_f), out, chk, ONCE, delay="30 days"
        ).awaitTermination()

    run()
    # A far-future ride and fare (ride 1) close every real record's wait; they match each other.
    spark.createDataFrame([(1, True, FUTURE, dt.datetime(1970, 1, 1), -73.9, 40.7, -73.9, 40.7, 1, 0, 0, FUTURE)],
                          SCHEMAS["ride_events"]).coalesce(1).write.parquet(watched_r, mode="append")
    spark.createDataFrame([(1, 0, 0, FUTURE, "CRD", 0.0, 0.0, 0.0, FUTURE)],
                          SCHEMAS["fare_events"]).coalesce(1).write.parquet(watched_f, mode="append")
    run()
    run()
    got = spark.read.parquet(out).where(F.col("ride_start_time").isNull() | (F.col("ride_start_time") < F.lit(FUTURE)))
    got = got.select("status", "ride_id", "ride_arrived_at", "ride_start_time", "fare_arrived_at", "fare_start_time", "tip", "total_fare")
    assert_same_rows(got.toPandas(), matching.reconcile_rides_fares(spark, small_dir).toPandas())


def test_sensor_latch_stream_equals_batch(spark, small_dir, scratch_dir):
    from eventflow.plans import sensors
    from eventflow.streaming import events

    lines = spark.read.parquet(os.path.join(small_dir, "sensor_lines.parquet"))
    readings = logs.ingest_sensor_readings(lines)
    cut = readings.approxQuantile("seq", [0.5], 0.0)[0]
    watched, out, chk = (os.path.join(scratch_dir, x) for x in ["in", "out", "chk"])
    for part in [readings.where(F.col("seq") <= cut), readings.where(F.col("seq") > cut)]:
        part.coalesce(1).write.parquet(watched, mode="append")
        stream = spark.readStream.schema(readings.schema).option("maxFilesPerTrigger", 1).parquet(watched)
        events.start_sensor_latch(stream, out, chk, ONCE).awaitTermination()
    got = events.latch_readings(spark, out)
    assert_same_rows(got.select("seq", "id", "temperature", "status").toPandas(), sensors.sensor_fault_latch(spark, small_dir).toPandas())
    onsets = {r.id: r.seq for r in got.where("onset").collect()}
    assert onsets == {r.id: r.onset_seq for r in sensors.sensor_fault_onsets(spark, small_dir).collect()}


def test_tick_window_stream_equals_batch(spark, small_dir, scratch_dir):
    from eventflow.plans import sensors
    from eventflow.streaming import events

    lines = spark.read.parquet(os.path.join(small_dir, "tick_lines.parquet"))
    # One far-future tick line advances the watermark past every real window.
    got = _run_with_sentinel(
        spark, "tick_lines", lines, [(10**9, "zz,4102444800000")],
        lambda s, o, c: events.start_tick_windows(s, o, c, trigger=ONCE), scratch_dir,
    )
    got = got.where(F.col("code") != "zz")
    assert_same_rows(got.toPandas(), sensors.tick_window_summary(spark, small_dir).toPandas())


def test_latest_fare_merge_replays_cleanly(spark, small_dir):
    from eventflow.streaming import events

    fares_df = spark.read.parquet(os.path.join(small_dir, "fare_events.parquet"))
    a, b = fares_df.where(F.col("ride_id") % 3 == 0), fares_df.where(F.col("ride_id") % 3 != 0)
    table = events.merge_latest_fares(L.latest_fares(a), b)
    again = events.merge_latest_fares(table, b)
    expected = L.latest_fares(fares_df).toPandas()
    assert_same_rows(table.toPandas(), expected)
    assert_same_rows(again.toPandas(), expected)


def test_prequential_stream_keeps_model_across_restart(spark, small_dir, scratch_dir):
    from eventflow.operators.rides import travel_trips
    from eventflow.plans import travel
    from eventflow.streaming import models

    trips = travel_trips(spark.read.parquet(os.path.join(small_dir, "ride_events.parquet")))
    cut = trips.select(_epoch("arrived_at").alias("u")).approxQuantile("u", [0.5], 0.0)[0]
    watched, out, chk = (os.path.join(scratch_dir, x) for x in ["in", "out", "chk"])
    for part in [trips.where(_epoch("arrived_at") <= cut), trips.where(_epoch("arrived_at") > cut)]:
        part.coalesce(1).write.parquet(watched, mode="append")
        stream = spark.readStream.schema(trips.schema).option("maxFilesPerTrigger", 1).parquet(watched)
        models.start_prequential(stream, out, chk, ONCE).awaitTermination()
    assert_same_rows(models.predictions(spark, out).toPandas(), travel.prequential_travel_time(spark, small_dir).toPandas())
    assert_same_rows(models.current_model(spark, out).toPandas(), travel.fit_model(trips).drop("slope").toPandas())


def test_landed_pairs_stream_equals_batch(spark, small_dir, scratch_dir):
    watched = {}
    for table in ["ride_lines", "fare_lines"]:
        _, first, second = _halves(spark, small_dir, table, "line_no", os.path.join(scratch_dir, "prep", table))
        watched[table] = (os.path.join(scratch_dir, "in", table), [first, second])
    out, bad, chk = (os.path.join(scratch_dir, x) for x in ["pairs", "bad", "chk"])
    for i in range(2):
        for table, (folder, parts) in watched.items():
            _feed(parts[i], folder)
        for q in jobs.start_landed_rides_fares(
            _stream(spark, "ride_lines", watched["ride_lines"][0]), _stream(spark, "fare_lines", watched["fare_lines"][0]),
            out, bad, chk, ONCE,
        ):
            q.awaitTermination()
    for feed, parse in [("ride_lines", logs.parse_ride_lines), ("fare_lines", logs.parse_fare_lines)]:
        rejected = parse(spark.read.parquet(os.path.join(small_dir, f"{feed}.parquet"))).where("reason is not null")
        assert spark.read.parquet(bad).where(F.col("feed") == feed.replace("_lines", "s")).count() == rejected.count()
    got = jobs.current_landed_pairs(spark, out).toPandas()
    assert_same_rows(got, matching.raw_rides_fares_enrichment(spark, small_dir).toPandas())


def test_change_log_retry_after_a_cut_short_write(spark, scratch_dir):
    from eventflow.sources import runs

    root = os.path.join(scratch_dir, "log")
    # A folder left by an attempt that failed before committing (no _SUCCESS marker).
    os.makedirs(os.path.join(root, "batch=000000000000-deadbeef"))
    runs.write_changes(spark.createDataFrame([(1, 2)], "a int, b int"), root, 0)
    runs.write_changes(spark.createDataFrame([(1, 9)], "a int, b int"), root, 0)
    runs.write_changes(spark.createDataFrame([(1, 5)], "a int, b int"), root, 1)
    assert [tuple(r) for r in runs.latest_rows(runs.read_changes(spark, root), ["a"]).collect()] == [(1, 5)]
    assert runs.read_changes(spark, root).count() == 2


def test_run_tables_replace_by_newest_version(spark, small_dir, scratch_dir):
    from eventflow.plans import travel
    from eventflow.sources import runs

    root = os.path.join(scratch_dir, "model")
    first = travel.fit_travel_time(spark, small_dir)
    runs.write_run(first, root, dt.datetime(2026, 3, 1))
    runs.write_run(first.where("bucket < 4"), root, dt.datetime(2026, 3, 2))
    assert runs.read_current(spark, root).count() == first.where("bucket < 4").count()
    assert len(runs.committed_versions(spark, root)) == 2


def test_hourly_tips_table_counts_late_fares(spark, small_dir, scratch_dir):
    fares_df = spark.read.parquet(os.path.join(small_dir, "fare_events.parquet"))
    watched, out, chk = (os.path.join(scratch_dir, x) for x in ["in", "out", "chk"])
    cut = fares_df.select(_epoch("start_time").alias("u")).approxQuantile("u", [0.5], 0.0)[0]
    late = fares_df.where(_epoch("start_time") <= cut).limit(5)
    # The second file holds later fares plus copies of five early fares that arrive hours late.
    parts = [fares_df.where(_epoch("start_time") <= cut), fares_df.where(_epoch("start_time") > cut).unionByName(late)]
    for part in parts:
        part.coalesce(1).write.parquet(watched, mode="append")
        jobs.start_hourly_tips_table(_stream(spark, "fare_events", watched), out, chk, ONCE).awaitTermination()
    from eventflow.operators import aggregates as A

    expected = A.hourly_tips(parts[0].unionByName(parts[1])).toPandas()
    assert_same_rows(jobs.read_update_table(spark, out, ["window_end", "driver_id"]).toPandas(), expected)


def test_tick_window_table_counts_late_ticks(spark, small_dir, scratch_dir):
    from eventflow.plans import sensors
    from eventflow.streaming import events

    lines = spark.read.parquet(os.path.join(small_dir, "tick_lines.parquet"))
    cut = lines.approxQuantile("seq", [0.5], 0.0)[0]
    watched, out, chk = (os.path.join(scratch_dir, x) for x in ["in", "out", "chk"])
    # Lines are fed in two files; the ticks' own disorder makes some arrive after later windows.
    for part in [lines.where(F.col("seq") <= cut), lines.where(F.col("seq") > cut)]:
        part.coalesce(1).write.parquet(watched, mode="append")
        events.start_tick_window_table(_stream(spark, "tick_lines", watched), out, chk, trigger=ONCE).awaitTermination()
    got = jobs.read_update_table(spark, out, ["code", "window_start"])
    assert_same_rows(got.toPandas(), sensors.tick_window_summary(spark, small_dir).toPandas())


def test_table_stream_reads_one_table_of_a_folder(spark, small_dir, scratch_dir):
    from eventflow.sources.tables import read_table_stream

    stream = read_table_stream(spark, small_dir, "fare_events")
    out, chk = os.path.join(scratch_dir, "copy"), os.path.join(scratch_dir, "chk")
    q = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", chk).trigger(availableNow=True).start()
    q.awaitTermination()
    expected = spark.read.parquet(os.path.join(small_dir, "fare_events.parquet"))
    assert_same_rows(spark.read.parquet(out).toPandas(), expected.toPandas())


def test_compacted_change_log_reads_the_same(spark, scratch_dir):
    from eventflow.sources import runs

    root = os.path.join(scratch_dir, "log")
    for batch_id, rows in enumerate([[(1, 5), (2, 1)], [(1, 2)], [(3, 1)]]):
        runs.write_changes(spark.createDataFrame(rows, "k int, v int"), root, batch_id)
        if batch_id == 1:
            runs.compact_changes(spark, root, lambda df: runs.latest_rows(df, ["k"]))
    current = sorted(tuple(r) for r in runs.latest_rows(runs.read_changes(spark, root), ["k"]).collect())
    assert current == [(1, 2), (2, 1), (3, 1)]
    assert runs.read_changes(spark, root).count() == 3


def test_unmatched_fare_stream_equals_batch(spark, small_dir, scratch_dir):
    from eventflow.streaming import events

    watched_r, watched_f = os.path.join(scratch_dir, "r"), os.path.join(scratch_dir, "f")
    spark.read.parquet(os.path.join(small_dir, "ride_events.parquet")).coalesce(1).write.parquet(watched_r)
    spark.read.parquet(os.path.join(small_dir, "fare_events.parquet")).coalesce(1).write.parquet(watched_f)
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")

    def run():
        events.start_unmatched_fares(
            _stream(spark, "ride_events", watched_r), _stream(spark, "fare_events", watched_f), out, chk, ONCE, delay="30 days"
        ).awaitTermination()

    run()
    # A far-future ride and fare (ride 1) move both watermarks past every real fare's wait.
    spark.createDataFrame([(1, True, FUTURE, dt.datetime(1970, 1, 1), -73.9, 40.7, -73.9, 40.7, 1, 0, 0, FUTURE)],
                          SCHEMAS["ride_events"]).coalesce(1).write.parquet(watched_r, mode="append")
    spark.createDataFrame([(1, 0, 0, FUTURE, "CRD", 0.0, 0.0, 0.0, FUTURE)],
                          SCHEMAS["fare_events"]).coalesce(1).write.parquet(watched_f, mode="append")
    run()
    run()
    got = spark.read.parquet(out).where(F.col("start_time") < F.lit(FUTURE)).drop("status")
    assert_same_rows(got.toPandas(), matching.unmatched_fare_report(spark, small_dir).toPandas())
