"""Zones, forecasts and unusual fares on made-up rides and on the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventflow.plans import demand
from eventflow.sources.tables import read_table


def test_zones_follow_chains_but_not_the_edge_of_the_grid(spark):
    snake = [250 * y + x for y in range(0, 40, 4) for x in range(100)] + [250 * (y + k) + (99 if y % 8 == 0 else 0) for y in range(0, 36, 4) for k in (1, 2, 3)]
    cells = [5 + 20000, 6 + 20000, 257 + 20000, 900 + 20000, 249 + 25000, 250 + 25000, *snake]
    got = {r.cell: r.zone for r in demand.linked_cells(spark.createDataFrame([(c,) for c in cells], "cell int")).collect()}
    assert {c: got[c] for c in cells[:6]} == {20005: 20005, 20006: 20005, 20257: 20005, 20900: 20900, 25249: 25249, 25250: 25250}
    assert {got[c] for c in snake} == {0} and len(got) == len(cells)
    assert demand.linked_cells(spark.createDataFrame([], "cell int")).count() == 0


def test_forecast_beats_the_baseline_and_ignores_the_day_itself(spark, mid_dir):
    day = "2026-03-08"
    pickups = demand._pickups(spark, mid_dir)
    model = demand.fit_demand(pickups, day)
    forecast = demand.forecast_beside_actual(pickups, model, day)
    error = demand.forecast_errors(forecast).first()
    assert error.predicted_error <= error.baseline_error
    areas = pickups.where((F.col("start_time") >= "2026-03-02") & (F.col("start_time") < day)).select(demand.area_of()).distinct().count()
    assert forecast.count() == 24 * areas == forecast.where("predicted >= 0 and not isnan(predicted)").count()
    assert forecast.agg(F.sum("actual")).first()[0] <= pickups.where(F.to_date("start_time") == day).count()
    changed = pickups.where(F.col("start_time") < day).unionByName(pickups.limit(50).withColumn("start_time", F.lit(dt.datetime(2026, 3, 8, 5))))
    same = demand.fit_demand(changed, day).withColumnRenamed("predicted", "again").join(model, ["area", "hour"])
    assert same.where("abs(again - predicted) < 1e-12").count() == model.count()


def test_one_fare_far_off_the_others_stands_out(spark, small_dir):
    """Twenty made-up rides alike but for the fare: 10.01 to 10.19 and one of 50.00."""
    begun = dt.datetime(2026, 3, 2, 10)
    ends = [(i, False, begun, begun + dt.timedelta(minutes=9), -73.98, 40.75, -73.97, 40.76, 1, 7, 8, begun) for i in range(20)]
    paid = [(i, 7, 8, begun, "CRD", 1.0, 2.0, 3.0 + (50.0 if i == 19 else 10.01 + i / 100), begun) for i in range(20)]
    rides, fares = (spark.createDataFrame(rows, read_table(spark, small_dir, name).schema) for rows, name in ((ends, "ride_events"), (paid, "fare_events")))
    assert [tuple(r) for r in demand.fares_out_of_line(rides, fares).collect()] == [(19, 7, 8, 9, 5000, 1010, 5)]
    assert demand.fares_out_of_line(rides.where("ride_id > 0"), fares).count() == 0
