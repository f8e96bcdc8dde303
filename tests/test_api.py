"""The flat API composes over DataFrames read by the caller."""

from __future__ import annotations

import os

from eventflow import api
from eventflow.plans import customers, rides
from frames import assert_same_rows


def test_api_names_resolve():
    missing = [n for n in api.__all__ if not hasattr(api, n)]
    assert missing == []


def test_api_functions_equal_the_jobs(spark, small_dir):
    events = spark.read.parquet(os.path.join(small_dir, "ride_events.parquet"))
    assert_same_rows(api.alerts_for_long_rides(events).toPandas(), rides.long_ride_alerts(spark, small_dir).toPandas())
    assert_same_rows(api.max_duration_by_driver(events).toPandas(), rides.max_ride_minutes_by_driver(spark, small_dir).toPandas())
    people = spark.read.parquet(os.path.join(small_dir, "people.parquet"))
    assert_same_rows(api.filter_adults(people).toPandas(), customers.filter_adults(spark, small_dir).toPandas())
    cells = api.locate_cells(api.cleansed_ride_cells(events).selectExpr("start_cell AS cell").distinct())
    assert cells.count() > 0
