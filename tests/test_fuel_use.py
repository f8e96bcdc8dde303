"""Fuel use against a direct least-squares fit over all events."""

from __future__ import annotations

import numpy as np
import pytest

from eventflow.plans import telemetry
from eventflow.sources import logs
from eventflow.sources.tables import read_table

EVENTS = "car_id string, consumption float, speed float, throttle float, engine_load float"


def test_matches_a_direct_fit(spark, small_dir):
    names = ["consumption", "speed", "throttle", "engine_load"]
    events = logs.ingest_car_events(read_table(spark, small_dir, "car_lines")).select("car_id", *names).toPandas().astype({c: float for c in names})
    events = events[events[names].ge(0).all(axis=1) & events[names].le(1000).all(axis=1) & (events.consumption != 0)]
    x = np.column_stack([np.ones(len(events)), events[names[1:]]])
    events["expected"] = x @ np.linalg.lstsq(x, events.consumption, rcond=None)[0]
    wanted = events.groupby("car_id").agg(events=("speed", "size"), used=("consumption", "mean"), expected=("expected", "mean"))
    got = telemetry.fuel_use_by_car(spark, small_dir).toPandas().set_index("car_id").sort_index()
    assert list(got.events) == list(wanted.events) and list(got.index) == list(wanted.index)
    for c in ["used", "expected"]:
        np.testing.assert_allclose(got[c], wanted[c], rtol=1e-9)
    assert (got.events * got.used).sum() == pytest.approx((got.events * got.expected).sum())


def test_causes_that_move_together_and_bad_readings(spark):
    """Made-up cars whose throttle is always twice the speed; car b burns one litre more than a at any speed."""
    nan = float("nan")
    rows = [(car, 5.0 + s / 10 + extra, float(s), 2.0 * s, 7.0) for car, extra in (("a", 0.0), ("b", 1.0)) for s in (10, 20, 30)]
    bad = [("c", 0.0, 1.0, 1.0, 1.0), ("c", nan, 1.0, 1.0, 1.0), ("c", 5.0, 1001.0, 1.0, 1.0), ("c", 5.0, 1.0, -1.0, 1.0), ("c", 5.0, 1.0, 1.0, None)]
    cars = telemetry.fuel_statistics(spark.createDataFrame(rows + bad, EVENTS))
    got = {r.car_id: r for r in telemetry.fuel_beside_expected(cars, telemetry.fit_fuel_use(cars)).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].used, got["b"].used) == pytest.approx((7.0, 8.0))
    assert got["a"].expected == pytest.approx(7.5) and got["b"].ratio == pytest.approx(8 / 7.5)
    none = telemetry.fuel_statistics(spark.createDataFrame(bad, EVENTS))
    assert telemetry.fuel_beside_expected(none, telemetry.fit_fuel_use(none)).count() == 0
