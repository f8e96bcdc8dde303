"""Worked cases: sensor latch, watermark trace, text, grid geometry, models, segments and matching."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest

from cases import at, fare, ride, write_tables
from eventflow.operators.matching import pair_and_clear, waiting_records
from eventflow.operators.routes import walk_cells
from eventflow.plans import customers, fares, grid, matching, rides, sensors, telemetry, travel


def _lines(rows):
    return [(i + 1, v) for i, v in enumerate(rows)]


def test_sensor_latch_reading_sequence(spark, scratch_dir):
    readings = [("1", 13.5), ("1", 105.0), ("1", 13.5), ("2", 110.0), ("2", 16.5), ("3", 15.5), ("3", 90.5)]
    lines = _lines([f"{i}, {t}, 2026-03-02 10:00:{n:02d}" for n, (i, t) in enumerate(readings)])
    write_tables(spark, scratch_dir, sensor_lines=lines)
    got = sensors.sensor_fault_latch(spark, scratch_dir).orderBy("seq").collect()
    assert [r.status for r in got] == ["normal", "abnormal", "abnormal", "abnormal", "abnormal", "normal", "normal"]


def test_sensor_latch_threshold_and_nan(spark, scratch_dir):
    lines = _lines(
        ["1,99.9,2026-03-02 10:00:00", "1,100,2026-03-02 10:00:01", "1,20,2026-03-02 10:00:02",
         "2,20.5,2026-03-02 10:00:00", "2,NaN,2026-03-02 10:00:01", "2,21.0,2026-03-02 10:00:02"]
    )
    write_tables(spark, scratch_dir, sensor_lines=lines)
    got = sensors.sensor_fault_latch(spark, scratch_dir).orderBy("seq").collect()
    assert [r.status for r in got] == ["normal", "abnormal", "abnormal", "normal", "abnormal", "abnormal"]
    onsets = {r.id: r for r in sensors.sensor_fault_onsets(spark, scratch_dir).collect()}
    assert onsets[1].onset_seq == 2 and onsets[1].readings_before == 1
    assert onsets[2].onset_seq == 5 and math.isnan(onsets[2].onset_temperature)


def test_watermark_trace_marks_late_and_dropped(spark, scratch_dir):
    lines = _lines([f"1,11.2,2019-12-18 15:00:{s:02d}" for s in [5, 12, 2, 15, 3]])
    write_tables(spark, scratch_dir, sensor_lines=lines)
    got = sensors.sensor_lateness_audit(spark, scratch_dir).orderBy("seq").collect()
    base = dt.datetime(2019, 12, 18, 15, 0, 0)
    assert got[0].watermark == dt.datetime(1969, 12, 31, 23, 59, 55)
    assert [r.watermark for r in got[1:]] == [base + dt.timedelta(seconds=s) for s in [0, 7, 7, 10]]
    assert [(r.is_late, r.is_dropped) for r in got] == [
        (False, False), (False, False), (True, False), (False, False), (True, True)
    ]


def test_grid_cell_centre_and_box_edges(spark, scratch_dir):
    rows = [
        ride(1, True, at(0), None, at(1), lon1=-73.99, lat1=40.751, lon2=-73.99, lat2=40.751),
        ride(2, True, at(0), None, at(1), lon1=-73.7, lat1=40.751),
        ride(3, True, at(0), None, at(1), lon1=-74.05, lat1=40.751),
        ride(4, True, at(0), None, at(1), lat1=40.5, lat2=41.0),
        ride(5, True, at(0), None, at(1), lat1=float("nan")),
    ]
    write_tables(spark, scratch_dir, ride_events=rows)
    kept = {r.ride_id: r for r in grid.cleansed_ride_cells(spark, scratch_dir).collect()}
    assert sorted(kept) == [1, 4]
    assert kept[1].start_cell == 49792
    assert kept[4].start_cell // 250 == 400
    centre = {r.cell: r for r in grid.locate_cells(spark, scratch_dir).collect()}[49792]
    assert (centre.lon, centre.lat) == pytest.approx((-73.9905, 40.750625), abs=1e-5)


def test_compass_headings(spark, scratch_dir):
    c_lon, c_lat = -73.9, 40.75
    ends = {"east": (c_lon + 0.01, c_lat), "south": (c_lon, c_lat - 0.01), "west": (c_lon - 0.01, c_lat),
            "north": (c_lon, c_lat + 0.01), "still": (c_lon, c_lat)}
    rows = [
        ride(i, False, at(0), at(600), at(601), lon1=c_lon, lat1=c_lat, lon2=lon, lat2=lat)
        for i, (lon, lat) in enumerate(ends.values())
    ]
    write_tables(spark, scratch_dir, ride_events=rows)
    got = {r.ride_id: (r.direction, r.bucket) for r in grid.ride_directions(spark, scratch_dir).collect()}
    assert [got[i] for i in range(5)] == [(359, 7), (89, 1), (179, 3), (269, 5), (359, 7)]


def test_route_walk_examples():
    _, _, cells = walk_cells([0], [0], [2], [2])
    assert list(cells) == [0, 251, 502]
    _, _, cells = walk_cells([0], [1], [1], [0])
    assert list(cells) == [250, 2]
    _, _, cells = walk_cells([0], [1], [1], [0], corrected=True)
    assert list(cells) == [250, 1]


def test_travel_time_slope_and_predictions(spark):
    trips = spark.createDataFrame(
        [(1, 0, 1.0, 3), (2, 0, 2.0, 4), (3, 1, 5.0, 9)], "ride_id long, bucket int, distance double, minutes long"
    )
    model = {r.bucket: r for r in travel.fit_model(trips).collect()}
    assert model[0].slope == pytest.approx(2.2) and model[1].slope is None
    probe = spark.createDataFrame([(9, 0, 3.0, 7), (10, 1, 3.0, 7)], "ride_id long, bucket int, distance double, minutes long")
    got = {r.ride_id: r.predicted for r in travel.predict(probe, travel.fit_model(trips)).collect()}
    assert got == {9: 6, 10: -1}


def test_hourly_tips_window_ends_and_ties(spark, scratch_dir):
    rows = [
        fare(1, dt.datetime(2026, 3, 2, 10, 59, 59), at(7200), tip=2.5, driver=3),
        fare(2, dt.datetime(2026, 3, 2, 11, 0, 0), at(7200), tip=1.0, driver=3),
        fare(3, dt.datetime(2026, 3, 2, 11, 30, 0), at(7200), tip=1.0, driver=5),
    ]
    write_tables(spark, scratch_dir, fare_events=rows)
    tips = {(r.window_end, r.driver_id): r.tips for r in fares.hourly_tips(spark, scratch_dir).collect()}
    assert tips[(dt.datetime(2026, 3, 2, 11), 3)] == 2.5 and tips[(dt.datetime(2026, 3, 2, 12), 3)] == 1.0
    top = {r.window_end: r.driver_id for r in fares.hourly_top_driver(spark, scratch_dir).collect()}
    assert top[dt.datetime(2026, 3, 2, 12)] == 3


@pytest.mark.parametrize(
    "throttles,erraticness,style",
    [([7.0], 0.0, "calm"), ([0.0, 5.0], 2.5, "busy"), ([0.0, 10.0], 5.0, "crazy")],
)
def test_driving_style(spark, throttles, erraticness, style):
    events = spark.createDataFrame(
        [("c", at(i), 10.0, t) for i, t in enumerate(throttles)], "car_id string, ts timestamp, speed float, throttle float"
    )
    got = telemetry.segment_stats_by_hour(events).collect()[0]
    assert got.erraticness == pytest.approx(erraticness) and got.style == style


def test_stop_and_gap_segments(spark):
    events = spark.createDataFrame(
        [("c", at(i), s, 1.0) for i, s in enumerate([10.0, 20.0, 0.0, 0.0, 30.0])],
        "car_id string, ts timestamp, speed float, throttle float",
    )
    segs = sorted((r.length, r.is_closed) for r in telemetry.stop_segments(events).collect())
    assert segs == [(1, False), (2, True)]
    gaps = spark.createDataFrame(
        [("c", at(s), 10.0, 1.0) for s in [0, 15, 31]], "car_id string, ts timestamp, speed float, throttle float"
    )
    assert sorted(r.length for r in telemetry.gap_sessions(gaps).collect()) == [1, 2]


def test_pair_and_clear_order_cases(spark, scratch_dir):
    rides_rows = [ride(1, True, at(0), None, at(1), passengers=1), ride(1, True, at(0), None, at(2), passengers=2),
                  ride(2, True, at(0), None, at(1))]
    fare_rows = [fare(1, at(0), at(3)), fare(2, at(0), at(2), tip=1.0), fare(2, at(0), at(3), tip=2.0)]
    write_tables(spark, scratch_dir, ride_events=rides_rows, fare_events=fare_rows)
    pairs = {r.ride_id: (r.passenger_cnt, r.tip) for r in matching.ride_fare_enrichment(spark, scratch_dir).collect()}
    assert pairs == {1: (2, 1.0), 2: (1, 1.0)}
    waiting = [(r.ride_id, r.waiting, r.tip) for r in matching.pending_ride_fare_matches(spark, scratch_dir).collect()]
    assert waiting == [(2, "fare", 2.0)]


def test_every_order_of_records_pairs_as_one_by_one(spark, scratch_dir):
    """All orders of up to six records, against taking them one at a time; the records are sorted once for it."""
    orders = [sides for n in range(1, 7) for sides in itertools.product("rf", repeat=n)]
    rides_rows, fare_rows, pairs, waiting = [], [], set(), {}
    for i, sides in enumerate(orders):
        held = {}
        for t, side in enumerate(sides):
            rides_rows += [ride(i, True, at(0), None, at(t))] * (side == "r")
            fare_rows += [fare(i, at(0), at(t))] * (side == "f")
            held[side] = at(t)
            if len(held) == 2:
                pairs.add((i, held["r"], held["f"]))
                held = {}
        waiting |= {i: {"r": "ride", "f": "fare"}[side] for side in held}
    folder = write_tables(spark, scratch_dir, ride_events=rides_rows, fare_events=fare_rows)
    records = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("ride_events", "fare_events")]
    paired = pair_and_clear(*records)
    assert {(r.ride_id, r.ride_arrived_at, r.fare_arrived_at) for r in paired.collect()} == pairs
    assert {r.ride_id: r.waiting for r in waiting_records(*records).collect()} == waiting
    plan = paired._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Sort [") == 1


def test_long_ride_alert_boundaries(spark, scratch_dir):
    two_h = 7200
    rows = [
        ride(1, True, at(0), None, at(1)), ride(1, False, at(0), at(two_h), at(two_h + 1)),
        ride(2, True, at(0), None, at(1)), ride(2, False, at(0), at(two_h + 1), at(two_h + 2)),
        ride(3, True, at(0), None, at(1)),
        ride(4, True, at(100), None, at(101)), ride(4, False, at(100), at(50), at(102)),
    ]
    write_tables(spark, scratch_dir, ride_events=rows)
    got = {r.ride_id: r.never_ended for r in rides.long_ride_alerts(spark, scratch_dir).collect()}
    assert got == {2: False, 3: True, 4: False}


def test_reconcile_statuses_account_for_every_record(spark, scratch_dir):
    rows = [ride(1, True, at(0), None, at(1)), ride(1000, True, at(0), None, at(1)), ride(2, True, at(0), None, at(1))]
    fare_rows = [fare(1, at(0), at(2)), fare(1000, at(0), at(2)), fare(3, at(0), at(2)), fare(2, at(5), at(2))]
    write_tables(spark, scratch_dir, ride_events=rows, fare_events=fare_rows)
    got = sorted((r.status, r.ride_id) for r in matching.reconcile_rides_fares(spark, scratch_dir).collect())
    assert got == [("matched", 1), ("unmatched_fare", 2), ("unmatched_fare", 3), ("unmatched_fare", 1000),
                   ("unmatched_ride", 2)]


def test_adults_and_as_of_versions(spark, scratch_dir):
    people = [("Fred", 35), ("Wilma", 35), ("Pebbles", 2), (" ann ", 18), ("Bob", None), ("Eve", -1)]
    versions = [(at(0), 7, "tier=gold;x=1"), (at(0), 7, None), (at(10), 7, "region=n"), (at(10), 7, "tier=a")]
    trades = [(at(5), 7, "BUY"), (at(10), 7, "SELL"), (at(-5), 7, "EARLY"), (None, 7, "NOTIME"), (at(5), None, "NOBODY"),
              (at(5), 8, "OTHER")]
    write_tables(spark, scratch_dir, people=people, customer_versions=versions, trades=trades)
    assert sorted(r.name for r in customers.filter_adults(spark, scratch_dir).collect()) == [" ann ", "Fred", "Wilma"]
    got = {r.trade_info: r.customer_info for r in customers.enrich_trades_asof(spark, scratch_dir).collect()}
    assert got == {"BUY": "tier=gold;x=1", "SELL": "tier=a", "EARLY": None, "NOTIME": None, "NOBODY": None, "OTHER": None}
    tiers = {r.tier: (r.trades, r.customers) for r in customers.trades_by_customer_tier(spark, scratch_dir).collect()}
    assert tiers == {"gold": (1, 1), "a": (1, 1), None: (4, 2)}
    history = customers.customer_version_history(spark, scratch_dir)
    assert sorted((r.valid_from, r.valid_to) for r in history.collect()) == [(at(0), at(10)), (at(10), None)]
    again = customers.merge_version_history(history, spark.read.parquet(f"{scratch_dir}/customer_versions.parquet"))
    assert sorted(again.collect()) == sorted(history.collect())


def test_concurrent_rides_minutes(spark, scratch_dir):
    rows = [ride(1, False, at(30), at(150), at(151)), ride(2, False, at(60), at(120), at(121))]
    write_tables(spark, scratch_dir, ride_events=rows)
    got = {r.minute_start: r.rides for r in rides.concurrent_rides(spark, scratch_dir).collect()}
    assert got == {at(0): 1, at(60): 2, at(120): 1}


def test_reports_count_every_reason(spark, scratch_dir):
    r = ride(1, True, at(0), None, at(1))
    rows = [r, r, ride(2, False, at(0), at(60), at(200), lon1=0.0), ride(3, True, at(0), None, at(1), lat2=float("nan"))]
    write_tables(spark, scratch_dir, ride_events=rows)
    report = {x.reason: x.n for x in rides.ride_quality_report(spark, scratch_dir).collect()}
    assert report == {"repeat": 1, "zero_coords": 1, "nan_coords": 1, "outside_box": 0, "end_before_start": 0,
                      "no_end": 3, "no_start": 1, "late": 1}


def test_fare_and_ride_line_rules(spark, scratch_dir):
    # Made-up landing lines covering empty money fields, padding, exponents and layout errors.
    fare_lines = [
        ("f", 1, "7,11,21,2024-01-01 10:00:00,CRD,2.5,,14.0"),
        ("f", 2, "7,11,21,2024-01-01 10:00:00,CRD,1.0,2.0,"),
        ("f", 3, "7,11,21,2024-01-01 10:00:00,CRD,1.0,2.0,3.0,,,"),
        ("f", 4, "7,11,21,2024-01-01 10:00:00,,\t1e1 ,NaN,3"),
        ("f", 5, " 7,11,21,2024-01-01 10:00:00,CRD,1,1,1"),
        ("f", 6, "7,11,21,2024-1-01 10:00:00,CRD,1,1,1"),
        ("f", 7, "7,11,21,2024-01-01 10:00:00,CRD,1x,1,1"),
        ("f", 8, ""),
    ]
    ride_lines = [
        ("r", 1, "7,START,2024-01-01 10:00:00,1970-01-01 00:00:00,-73.99,40.751,-73.95,40.781,2,11,21"),
        ("r", 2, "7,END,2024-01-01 10:12:59,2024-01-01 10:00:00,-73.99,40.751,-73.95,40.781,2,11,21"),
        ("r", 3, "7,start,2024-01-01 10:00:00,1970-01-01 00:00:00,-73.99,40.751,-73.95,40.781,2,11,21"),
        ("r", 4, "8,START,2024-01-01 10:00:00,1970-01-01 00:00:00,,40.751,,40.781,2,11,21"),
        ("r", 5, "9,START,2024-01-01 10:00:00,1970-01-01 00:00:00,-73.99,40.751,-73.95,40.781,99999,11,21"),
    ]
    write_tables(spark, scratch_dir, fare_lines=fare_lines, ride_lines=ride_lines)
    from eventflow.plans import ingest

    got = {r.line_no: r for r in ingest.ingest_fare_log(spark, scratch_dir).collect()}
    assert sorted(got) == [1, 3, 4]
    assert (got[1].tip, got[1].tolls) == (2.5, 0.0)
    assert got[4].payment_type == "" and got[4].tip == 10.0 and math.isnan(got[4].tolls)
    ride_map = {r.line_no: r for r in ingest.ingest_ride_log(spark, scratch_dir).collect()}
    assert sorted(ride_map) == [1, 2, 4]
    assert ride_map[2].start_time == dt.datetime(2024, 1, 1, 10, 0) and ride_map[2].end_time == dt.datetime(2024, 1, 1, 10, 12, 59)
    assert ride_map[4].start_lon == 0.0
    report = {(r.feed, r.outcome): r.lines for r in ingest.landing_quarantine_report(spark, scratch_dir).collect()
              if r.feed in ("fare_lines", "ride_lines")}
    assert report[("fare_lines", "accepted")] == 3 and report[("ride_lines", "bad_event_type")] == 1


def test_fail_mode_stops_on_a_rejected_line(spark, scratch_dir):
    from eventflow.sources import logs

    write_tables(spark, scratch_dir, fare_lines=[("f", 1, "7,11,21,2024-01-01 10:00:00,CRD,1,1,1"), ("f", 2, "bad")])
    lines = spark.read.parquet(f"{scratch_dir}/fare_lines.parquet")
    assert logs.ingest_fares(lines).count() == 1
    with pytest.raises(Exception, match="rejected line"):
        logs.ingest_fares(lines, on_error="fail").collect()


def test_distance_from_a_point_and_record_export(spark, scratch_dir):
    from eventflow.operators import rides as R
    from eventflow.sources import export

    rows = [ride(1, True, at(0), None, at(1)), ride(1, False, at(0), at(600), at(601))]
    write_tables(spark, scratch_dir, ride_events=rows, fare_events=[fare(1, at(0), at(5), tip=2.5)])
    df = spark.read.parquet(f"{scratch_dir}/ride_events.parquet")
    got = {r.is_start: r.distance for r in R.with_distance_from(df, -73.99, 40.751).collect()}
    assert got[True] == 0.0 and got[False] > 0
    fares_df = spark.read.parquet(f"{scratch_dir}/fare_events.parquet")
    export.write_records(fares_df, f"{scratch_dir}/fares_txt", kind="fare", format="text")
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/fares_txt").collect()]
    assert lines == ["1,11,21,2026-03-02 10:00:00,CRD,2.5,0.0,10.0"]
    export.write_records(fares_df, f"{scratch_dir}/fares_csv", format="csv", partition_by=["payment_type"])
    assert spark.read.option("header", True).csv(f"{scratch_dir}/fares_csv").count() == 1


def test_command_line_runner_writes_a_run(spark, small_dir, scratch_dir):
    from eventflow.__main__ import jobs, main
    from eventflow.sources import runs

    assert "hourly_top_driver" in jobs() and len(jobs()) >= 70
    assert main(["run", "hourly_top_driver", small_dir, f"{scratch_dir}/top"]) == 0
    assert runs.read_current(spark, f"{scratch_dir}/top").count() == fares.hourly_top_driver(spark, small_dir).count()


def test_tick_separator_and_segment_keys(spark):
    from eventflow.plans import telemetry
    from eventflow.sources import logs

    lines = spark.createDataFrame([(1, "a,1000"), (2, "b 2000"), (3, "c;3000")], "seq long, value string")
    assert logs.ingest_ticks(lines).count() == 3
    assert [r.code for r in logs.ingest_ticks(lines, sep=",").collect()] == ["a"]
    events = spark.createDataFrame(
        [("c", at(0), 10.0, 0.0), ("c", at(1), 20.0, 10.0), ("d", at(0), 5.0, 7.0)],
        "car_id string, ts timestamp, speed float, throttle float",
    )
    per_car = {r.car_id: (r.length, r.max_speed, r.style) for r in telemetry.segment_stats_by(events, ["car_id"]).collect()}
    assert per_car == {"c": (2, 20, "crazy"), "d": (1, 5, "calm")}
