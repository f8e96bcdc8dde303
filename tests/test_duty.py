"""Shifts, double bookings and late ticks, worked out by hand."""

from __future__ import annotations

import math
import random

import pytest

from cases import at, fare, ride, write_tables

from eventflow.operators.latest import latest_fares
from eventflow.plans import duty, sensors
from eventflow.sources.tables import SCHEMAS

HOUR = 3600


def ended(ride_id, start, end):
    return ride(ride_id, False, at(start), at(end), at(end))


def test_shift_ends_after_the_pause(spark, scratch_dir):
    """A long early ride keeps the shift open; exactly four hours stay in it, a second more does not."""
    rides = [ended(1, 0, 4 * HOUR), ended(2, HOUR, HOUR + 600), ended(3, 8 * HOUR, 9 * HOUR), ended(4, 13 * HOUR + 1, 14 * HOUR), ended(5, 20 * HOUR, 19 * HOUR)]
    folder = write_tables(spark, f"{scratch_dir}/t", ride_events=rides, fare_events=[fare(1, at(0), at(1), tip=2.0), fare(3, at(0), at(1))])
    rows = duty.driver_shifts(spark, folder).orderBy("shift_start").collect()
    assert [(r.shift_start, r.shift_end, r.rides, r.fares, r.tips) for r in rows] == [
        (at(0), at(9 * HOUR), 3, 20.0, 3.0), (at(13 * HOUR + 1), at(14 * HOUR), 1, 0.0, 0.0),
    ]


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("pause", [0, 30, 60, 900])
def test_shifts_as_one_by_one(spark, pause):
    """Against taking each driver's rides in order, for pauses in blocks and without; an unknown driver counts as one."""
    pick = random.Random(pause)
    rides, fares = [], []
    for i in range(400):
        start = pick.randrange(-20_000, 20_000)
        rides.append((i, pick.choice([1, 2, 3, None]), at(start), at(start + pick.choice([0, 5, 60, 600]))))
        fares += [(i, 4.0, pick.choice([0.5, None]))] * (i % 3 > 0)
    paid, open_shift, expected = {f[0]: f[1:] for f in fares}, {}, []
    for i, driver, start, end in sorted(rides, key=lambda r: (r[2], r[0])):
        now = open_shift.get(driver)
        if now is None or (start - now[2]).total_seconds() > pause:
            now = open_shift[driver] = [driver, start, end, 0, 0.0, 0.0]
            expected.append(now)
        total, tip = paid.get(i, (0.0, None))
        now[2:] = [max(now[2], end), now[3] + 1, now[4] + total, now[5] + (tip or 0.0)]
    got = duty.shifts(
        spark.createDataFrame(rides, "ride_id bigint, driver_id bigint, start_time timestamp, end_time timestamp"),
        spark.createDataFrame(fares, "ride_id bigint, total_fare float, tip float"), pause,
    )
    assert sorted(map(str, expected)) == sorted(str(list(r)) for r in got.collect())


def test_latest_fares_with_fewer_columns_are_those_of_the_whole_rows(spark):
    """Deliveries that arrive together, differ in one field, repeat or lack values, an id or an arrival time."""
    pick = random.Random(5)
    rows = [
        fare(pick.choice([1, 2, 3, None]), at(0), pick.choice([at(1), at(2), None]), pick.choice([1.0, None, math.nan]), pick.choice([5.0, 7.0, None]), pick.choice(["CRD", None]))
        for _ in range(60)
    ]
    fares = spark.createDataFrame(rows + rows[:20], SCHEMAS["fare_events"])
    for columns in (["total_fare"], ["tip", "total_fare"], ["payment_type"]):
        whole, part = latest_fares(fares).select("ride_id", *columns), latest_fares(fares, columns)
        assert sorted(map(str, part.collect())) == sorted(map(str, whole.collect())) and part.columns == whole.columns


def test_shifts_move_each_ride_only_to_its_fare_and_its_driver(spark, small_dir):
    assert exchanges(duty.driver_shifts(spark, small_dir)) <= 4


def test_overlaps_count_every_other_ride(spark, scratch_dir):
    """A ride that starts as another ends does not overlap it; rides with equal times do."""
    rides = [ended(1, 0, HOUR), ended(2, 600, 1200), ended(3, 1200, 1800), ended(4, 2 * HOUR, 3 * HOUR), ended(5, 2 * HOUR, 3 * HOUR), ended(6, HOUR, HOUR + 9)]
    folder = write_tables(spark, f"{scratch_dir}/t", ride_events=rides)
    found = {r.ride_id: r.overlaps for r in duty.double_booked_rides(spark, folder).collect()}
    assert found == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1}


def test_overlaps_as_pairs(spark):
    """Against comparing all pairs, with equal times, rides that end early or never, unknown drivers and an unknown taxi."""
    pick = random.Random(3)
    rides = []
    for i in range(150):
        start = pick.randrange(0, 9000, 30)
        rides.append((i, pick.choice([1, 2, None]), pick.choice([7, 8, None]), at(start), pick.choice([at(start + 30 * pick.randrange(-1, 9)), None])))
    ended = [r for r in rides if r[4] and r[4] > r[3]]
    expected = {}
    for a in ended:
        n = sum(a[0] != b[0] and a[1] == b[1] and a[3] < b[4] and b[3] < a[4] for b in ended)
        expected |= {a: n} if n else {}
    found = duty.overlapping_rides(spark.createDataFrame(rides, "ride_id bigint, taxi_id bigint, driver_id bigint, start_time timestamp, end_time timestamp"))
    assert {tuple(r)[:5]: r.overlaps for r in found.collect()} == expected


def widest_joined(plan):
    """Most columns on either side of a join in an optimized plan."""
    parts = [plan.children().apply(i) for i in range(plan.children().size())]
    here = [p.output().size() for p in parts] if plan.nodeName() == "Join" else []
    return max([0, *here, *map(widest_joined, parts)])


def test_overlaps_shuffle_no_column_that_follows_from_others(spark, small_dir):
    """A start or end moves as its ride, taxi, driver, time and kind, and the three columns that place it in a block."""
    assert widest_joined(duty.double_booked_rides(spark, small_dir)._jdf.queryExecution().optimizedPlan()) <= 8


def test_late_ticks_by_window(spark, scratch_dir):
    """A window closes once a tick 10 seconds past its last millisecond was seen."""
    lines = [(i, f"a,{ms}") for i, ms in enumerate([1000, 12998, 2000, 12999, 2500])]
    folder = write_tables(spark, f"{scratch_dir}/t", tick_lines=lines)
    first = sensors.tick_window_late_updates(spark, folder).orderBy("window_start").first()
    assert (first.on_time, first.late, first.late_seqs, first.overrun_ms) == (2, 1, [4], 9999)
