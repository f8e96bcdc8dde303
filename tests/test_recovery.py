"""Second readings of rejected lines and text exports that replace earlier ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventflow.plans import ingest
from eventflow.sources import export, logs, runs
from frames import assert_same_rows

# Made-up ride log lines: what the second reading makes of them is beside each.
GOOD = "-73.9,40.7,-73.8,40.6,2,20,30"
CASES = [
    (f"1,START,2026-03-02 10:00:00,1970-01-01 00:00:00,{GOOD}", "accepted"),
    (f"7, end,2026-03-02 11:00:00,2026-03-02T10:00:00,{GOOD} , \t,", (7, False)),
    (f"\t8\t,sTaRt \r,2026-03-02T10:00:00, 1970-01-01 00:00:00 ,-73.9,,-73.8,40.6,2, 20,30", (8, True)),
    (f"9,START,2026-03-02  10:00:00,1970-01-01 00:00:00,{GOOD}", None),
    (f"x1,START,2026-03-02 10:00:00,1970-01-01 00:00:00,{GOOD}", None),
    (f"1 0,START,2026-03-02 10:00:00,1970-01-01 00:00:00,{GOOD}", None),
    (f"11,ſtart,2026-03-02 10:00:00,1970-01-01 00:00:00,{GOOD}", None),
    (f"12,START,2026-03-02 10:00:00,1970-01-01 00:00:00,{GOOD},5", None),
    (f"13\u00a0,START,2026-03-02 10:00:00,1970-01-01 00:00:00,{GOOD}", None),
    ("", None), (" , ,\t", None),
]
LINE = ["file_name", "line_no"]


def lines(spark):
    return spark.createDataFrame([("f", n, text) for n, (text, _) in enumerate(CASES)], "file_name string, line_no bigint, value string")


def test_second_reading_forgives_space_case_and_t(spark, scratch_dir):
    lines(spark).write.parquet(f"{scratch_dir}/ride_lines.parquet")
    got = {r.line_no: (r.ride_id, r.is_start) for r in ingest.recover_quarantined_rides(spark, scratch_dir).collect()}
    assert got == {n: told for n, (_, told) in enumerate(CASES) if isinstance(told, tuple)}


def test_accepted_recovered_and_rejected_lines_are_all_lines(spark, small_dir, scratch_dir):
    given = spark.read.parquet(os.path.join(small_dir, "ride_lines.parquet")).unionByName(lines(spark))
    parsed = logs.parse_ride_lines(given)
    table, quarantine = f"{scratch_dir}/rides", f"{scratch_dir}/quarantine"
    runs.append_new(logs.accepted(parsed, LINE, logs.RIDE_COLUMNS), table, LINE)
    runs.write_run(logs.quarantined(parsed, LINE), quarantine)
    first = runs.read_current(spark, quarantine)
    ingest.recover_into(spark, quarantine, table)
    once = runs.read_appended(spark, table).toPandas()
    runs.write_run(first, quarantine)  # as if the run had stopped before it wrote the quarantine
    ingest.recover_into(spark, quarantine, table)
    ingest.recover_into(spark, quarantine, table)
    assert_same_rows(runs.read_appended(spark, table).toPandas(), once)
    left = runs.read_current(spark, quarantine)
    assert left.where("reason is null").count() == 0
    every = runs.read_appended(spark, table).select(LINE).unionByName(left.select(LINE))
    assert_same_rows(every.toPandas(), given.select(LINE).toPandas())


def test_layouts_read_back_to_their_records(spark, small_dir):
    from eventflow.operators import rides as R
    from eventflow.plans import telemetry

    written = ingest.export_text_layouts(spark, small_dir).withColumn("p", F.split("line", ",", -1))
    assert {r.n for r in written.select(F.size("p").alias("n")).where("kind = 'ride'").distinct().collect()} == {13}
    p = lambda i, kind="string": F.get("p", F.lit(i)).cast(kind)
    rides = R.cleansed_ride_cells(spark.read.parquet(os.path.join(small_dir, "ride_events.parquet"))).drop("arrived_at")
    names = ["start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id", "start_cell", "end_cell"]
    back = written.where("kind = 'ride'").select(
        p(0, "bigint").alias("ride_id"), (p(1) == "START").alias("is_start"), p(2, "timestamp").alias("start_time"), p(3, "timestamp").alias("end_time"),
        *[p(4 + i, rides.schema[name].dataType).alias(name) for i, name in enumerate(names)],
    )
    assert_same_rows(back.toPandas(), rides.toPandas())
    cars = ingest.ingest_car_log(spark, small_dir).select("id", "ts", "longitude", "latitude", "speed", "throttle", "engine_load")
    back = written.where("kind = 'car'").select(p(0).alias("id"), F.timestamp_millis(p(1, "bigint")).alias("ts"), *[p(2 + i, "float").alias(c) for i, c in enumerate(cars.columns[2:])])
    assert_same_rows(back.toPandas(), cars.toPandas())
    segments = telemetry.gap_segments(spark, small_dir).select(F.concat(F.unix_millis("start_time"), F.lit(","), "length", F.lit(" events,"), "max_speed", F.lit(" kph,"), "style").alias("line"))
    assert_same_rows(written.where("kind = 'segment'").select("line").toPandas(), segments.toPandas())


def test_a_rerun_replaces_all_folders_of_an_export(spark, small_dir, scratch_dir):
    lines_of = ingest.export_text_layouts(spark, small_dir)
    export.write_text_layouts(lines_of, scratch_dir)
    export.write_text_layouts(lines_of.where("kind <> 'car'").limit(5), scratch_dir)
    assert runs.read_text_run(spark, scratch_dir).count() == 5
    folder = export.write_text_layouts(lines_of, scratch_dir)
    assert {f for f in os.listdir(folder) if "=" in f} == {"kind=ride", "kind=car", "kind=segment"}
    assert_same_rows(runs.read_text_run(spark, scratch_dir).withColumnRenamed("value", "line").toPandas(), lines_of.toPandas())
