"""Jobs without an SQL statement, checked against direct Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

import rule_parsers as ref
from eventflow.operators.routes import walk_cells
from eventflow.plans import grid, ingest, matching, rides, sensors, travel
from eventflow.sources import export, logs, runs
from frames import _cell


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    folders = [os.path.join(root, "sf0.001")]
    for odd in (os.path.join(os.path.dirname(root.rstrip("/")), "odd"), os.path.join(root, "odd")):
        if os.path.isdir(odd):
            folders.append(odd)
            break
    return folders


DATA = pytest.mark.parametrize("data_dir", _folders(), ids=os.path.basename)


def _naive(v):
    return _cell(v)


def _rows(df, cols):
    return Counter(tuple(_naive(x) for x in rec) for rec in df[cols].itertuples(index=False, name=None))


def _norm(t):
    return tuple(_naive(x) for x in t)


@DATA
@pytest.mark.parametrize(
    "table,job,parse,keys",
    [
        ("ride_lines", ingest.ingest_ride_log, ref.ride_line, ["file_name", "line_no"]),
        ("fare_lines", ingest.ingest_fare_log, ref.fare_line, ["file_name", "line_no"]),
        ("car_lines", ingest.ingest_car_log, ref.car_line, ["file_name", "line_no"]),
        ("tick_lines", ingest.ingest_tick_log, ref.tick_line, ["seq"]),
    ],
)
def test_log_readers_follow_the_layout(spark, data_dir, table, job, parse, keys):
    lines = pd.read_parquet(os.path.join(data_dir, f"{table}.parquet"))
    expected = Counter()
    for rec in lines.itertuples(index=False):
        row = parse(rec.value)
        if row is not None:
            expected[_norm(tuple(getattr(rec, k) for k in keys) + row)] += 1
    got = job(spark, data_dir).toPandas()
    assert _rows(got, list(got.columns)) == expected


@DATA
def test_sensor_reader_drops_and_quarantines(spark, data_dir):
    lines = pd.read_parquet(os.path.join(data_dir, "sensor_lines.parquet"))
    expected, rejected = Counter(), set()
    for rec in lines.itertuples(index=False):
        kind, row = ref.sensor_line(rec.value)
        if kind == "ok":
            expected[_norm((rec.seq,) + row)] += 1
        elif kind == "rejected":
            rejected.add(rec.seq)
    got = ingest.ingest_sensor_log(spark, data_dir).toPandas()
    assert _rows(got, ["seq", "id", "temperature", "ts"]) == expected
    parsed = logs.parse_sensor_lines(spark.read.parquet(os.path.join(data_dir, "sensor_lines.parquet")))
    quarantine = logs.quarantined(parsed, ["seq"]).toPandas()
    assert set(quarantine.seq) == rejected


@DATA
def test_accepted_plus_quarantined_is_every_line(spark, data_dir):
    for table, parse in [("ride_lines", logs.parse_ride_lines), ("fare_lines", logs.parse_fare_lines),
                         ("car_lines", logs.parse_car_lines)]:
        lines = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
        parsed = parse(lines)
        keys = ["file_name", "line_no"]
        n_ok = logs.accepted(parsed, keys, []).count()
        n_bad = logs.quarantined(parsed, keys).count()
        assert n_ok + n_bad == lines.count()


@DATA
def test_export_and_transcode_round_trip(spark, data_dir):
    events = spark.read.parquet(os.path.join(data_dir, "ride_events.parquet"))
    cols = logs.RIDE_COLUMNS
    original = _rows(events.toPandas(), cols)
    lines = export.ride_records(events).select("line").withColumnRenamed("line", "value")
    back = logs.parse_ride_lines(lines)
    assert _rows(logs.accepted(back, [], cols).toPandas(), cols) == original
    decoded = ingest.transcode_ride_messages(spark, data_dir).toPandas()
    assert _rows(decoded, cols) == original


def test_export_writes_one_folder_per_date(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "records")
    events = spark.read.parquet(os.path.join(small_dir, "ride_events.parquet"))
    export.write_ride_records(events.limit(3), out)
    written = export.write_ride_records(events, out)
    folders = sorted(d for d in os.listdir(written) if d.startswith("event_date="))
    dates = sorted({str(r.event_date) for r in export.ride_records(events).select("event_date").distinct().collect()})
    assert folders == [f"event_date={d}" for d in dates]
    assert runs.read_text_run(spark, out).count() == events.count()


@DATA
def test_enrichment_matches_sequential_pairing(spark, data_dir):
    r = pd.read_parquet(os.path.join(data_dir, "ride_events.parquet"))
    r = r[r.is_start]
    f = pd.read_parquet(os.path.join(data_dir, "fare_events.parquet"))
    events = [(x.ride_id, _naive(x.arrived_at), 0, _naive(x.arrived_at)) for x in r.itertuples()]
    events += [(x.ride_id, _naive(x.arrived_at), 1, _naive(x.arrived_at)) for x in f.itertuples()]
    events.sort(key=lambda e: (e[0], e[1], e[2]))
    pairs, state = Counter(), {}
    for rid, _, side, stamp in events:
        slot = state.setdefault(rid, [None, None])
        slot[side] = stamp
        if slot[0] is not None and slot[1] is not None:
            pairs[(rid, slot[0], slot[1])] += 1
            state[rid] = [None, None]
    waiting = {rid: "ride" if s[0] is not None else "fare" for rid, s in state.items() if s != [None, None]}
    got = matching.ride_fare_enrichment(spark, data_dir).toPandas()
    assert _rows(got, ["ride_id", "ride_arrived_at", "fare_arrived_at"]) == pairs
    pending = matching.pending_ride_fare_matches(spark, data_dir).toPandas()
    assert dict(zip(pending.ride_id, pending.waiting)) == waiting


def _walk_one(sx, sy, ex, ey):
    """One path, stepped exactly as the rule reads."""
    s = (ey - sy) / (ex - sx + 1e-8)
    cx, cy, out = sx, sy, [sx + 250 * sy]
    while cx < ex or cy != ey:
        if s > 0:
            t = (cx - sx + 0.5) * s + sy - 0.5
            if abs(t - cy) < 0.05:
                cx, cy = cx + 1, cy + 1
            elif t < cy:
                cx += 1
            else:
                cy += 1
        else:
            t = (cx - sx + 0.5) * s + sy + 0.5
            if abs(t - cy) < 0.05:
                cx, cy = cx + 1, cy - 1
            if t > cy:
                cx += 1
            else:
                cy -= 1
        out.append(cx + 250 * cy)
    return out


def test_vectorised_walk_equals_single_walks():
    rng = np.random.default_rng(7)
    sx = rng.integers(0, 250, 400)
    ex = sx + rng.integers(0, 60, 400)
    sy = rng.integers(0, 400, 400)
    ey = np.clip(sy + rng.integers(-80, 80, 400), 0, 400)
    idx, step, cells = walk_cells(sx, sy, ex, ey)
    for i in range(400):
        mine = cells[idx == i][np.argsort(step[idx == i])]
        assert list(mine) == _walk_one(int(sx[i]), int(sy[i]), int(ex[i]), int(ey[i]))


def test_route_cells_cover_each_cleansed_ride(spark, small_dir):
    paths = grid.route_cells(spark, small_dir).toPandas()
    starts = grid.R.cleanse_rides(grid.L.latest_starts(grid._rides(spark, small_dir))).count()
    assert paths.ride_id.nunique() == starts
    first = paths[paths.step == 1]
    assert len(first) == starts
    traffic = grid.route_cell_traffic(spark, small_dir).toPandas()
    assert traffic.rides.sum() == len(paths)


def _watermark_trace(ts_list, delay, size_s):
    out, best = [], dt.datetime(1970, 1, 1)
    for t in ts_list:
        wm = best - dt.timedelta(seconds=delay)
        end = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=((t - dt.datetime(1970, 1, 1)).total_seconds() // size_s + 1) * size_s)
        best = max(best, t)
        out.append((best, wm, t <= wm, end - dt.timedelta(milliseconds=1) <= wm))
    return out


@DATA
def test_tick_and_sensor_traces(spark, data_dir):
    for job, reader, delay, size in [
        (sensors.tick_lateness_audit, ingest.ingest_tick_log, 10, 3),
        (sensors.sensor_lateness_audit, ingest.ingest_sensor_log, 5, 10),
    ]:
        rows = reader(spark, data_dir).toPandas().sort_values("seq")
        expected = _watermark_trace([_naive(t) for t in rows.ts], delay, size)
        got = job(spark, data_dir).toPandas().sort_values("seq")
        assert [tuple(_naive(x) for x in r) for r in got[["max_ts", "watermark", "is_late", "is_dropped"]].itertuples(index=False, name=None)] == expected


@DATA
def test_ride_lateness_audit(spark, data_dir):
    r = pd.read_parquet(os.path.join(data_dir, "ride_events.parquet"))
    r["ts"] = np.where(r.is_start, r.start_time, r.end_time)
    r["order"] = (~r.is_start).astype(int)
    r = r.sort_values(["arrived_at", "ride_id", "order"], kind="stable")
    expected = Counter()
    for (rid, start, arrived, ts), (_, wm, late, dropped) in zip(
        r[["ride_id", "is_start", "arrived_at", "ts"]].itertuples(index=False, name=None),
        _watermark_trace([_naive(t) for t in r.ts], 60, 3600),
    ):
        expected[(rid, bool(start), _naive(arrived), _naive(ts), wm, late, dropped)] += 1
    got = rides.ride_lateness_audit(spark, data_dir).toPandas()
    assert _rows(got, ["ride_id", "is_start", "arrived_at", "ts", "watermark", "is_late", "is_dropped"]) == expected


@DATA
def test_prequential_uses_only_earlier_trips(spark, data_dir):
    trips = travel.travel_trips(spark.read.parquet(os.path.join(data_dir, "ride_events.parquet"))).toPandas()
    trips = trips.sort_values(["arrived_at", "ride_id"], kind="stable")
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    want = {}
    for rec in trips.itertuples():
        n, sxx, sxy = sums[rec.bucket]
        pred = int(sxy / sxx * rec.distance) if n >= 2 and sxx != 0 else -1
        want[rec.ride_id] = pred
        s = sums[rec.bucket]
        s[0] += 1
        s[1] += rec.distance * rec.distance
        s[2] += rec.distance * rec.minutes
    got = travel.prequential_travel_time(spark, data_dir).toPandas()
    got_map = dict(zip(got.ride_id, got.predicted))
    mismatched = [k for k in want if got_map[k] != want[k]]
    assert len(mismatched) <= max(1, len(want) // 1000)


@DATA
def test_sketches_within_their_bounds(spark, data_dir):
    latest = rides.latest_ride_events(spark, data_dir).toPandas()
    ends = latest[~latest.is_start & (latest.end_time >= latest.start_time)].copy()
    ends["minutes"] = ((ends.end_time - ends.start_time).dt.total_seconds() // 60).astype(int)
    ends["end_date"] = ends.end_time.dt.date
    q = rides.approx_ride_minute_quantiles(spark, data_dir).toPandas()
    assert len(q) == ends.end_date.nunique()
    for rec in q.itertuples():
        values = np.sort(ends[ends.end_date == rec.end_date].minutes.to_numpy())
        assert rec.n == len(values)
        for frac, got in [(0.5, rec.p50), (0.9, rec.p90), (0.99, rec.p99)]:
            lo, hi = np.searchsorted(values, got, "left"), np.searchsorted(values, got, "right")
            target = frac * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1

    starts = latest[latest.is_start].copy()
    box = (starts.start_lon.astype(float).between(-74.05, -73.7) & starts.end_lon.astype(float).between(-74.05, -73.7)
           & starts.start_lat.astype(float).between(40.5, 41.0) & starts.end_lat.astype(float).between(40.5, 41.0))
    starts = starts[box]
    cell = (np.floor((74.05 - starts.start_lon.astype(float).abs()) / 0.0014)
            + 250 * np.floor((41 - starts.start_lat.astype(float)) / 0.00125)).astype(int)
    counts = starts.assign(cell=cell, day=starts.start_time.dt.date).groupby(["day", "cell"]).size()
    got = grid.approx_top_pickup_cells(spark, data_dir).toPandas()
    for day, group in got.groupby("start_date"):
        exact = counts.loc[day].sort_values(ascending=False)
        assert list(group.sort_values("place").rides) == list(exact.iloc[: len(group)])
        assert len(group) == min(10, len(exact))

    r = pd.read_parquet(os.path.join(data_dir, "ride_events.parquet"))
    r["hour"] = pd.to_datetime(np.where(r.is_start, r.start_time, r.end_time), utc=True).floor("h")
    exact_taxis = r.groupby("hour").taxi_id.nunique()
    got = rides.approx_active_taxis(spark, data_dir).toPandas()
    got["hour_start"] = pd.to_datetime(got.hour_start).dt.tz_localize("UTC")
    assert dict(zip(got.hour_start, got.taxis)) == exact_taxis.to_dict()


@DATA
def test_quarantine_report_accounts_for_every_line(spark, data_dir):
    report = ingest.landing_quarantine_report(spark, data_dir).toPandas()
    for table in ["ride_lines", "fare_lines", "car_lines", "sensor_lines", "tick_lines"]:
        total = len(pd.read_parquet(os.path.join(data_dir, f"{table}.parquet")))
        assert report[report.feed == table].lines.sum() == total
    accepted = report[(report.feed == "fare_lines") & (report.outcome == "accepted")].lines.sum()
    assert accepted == ingest.ingest_fare_log(spark, data_dir).count()
