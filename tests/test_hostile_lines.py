"""Line readers on lines made up to break them: long separator runs and Windows line ends."""

import time

from eventflow.sources import logs

RIDE = "1,START,2026-03-02 00:00:00,1970-01-01 00:00:00,-73.9,40.7,-73.8,40.8,1,2,3"


def reasons(spark, parse, *values):
    rows = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")
    return [r.reason for r in parse(rows).orderBy("line_no").select("reason").collect()]


def test_line_ends_inside_a_value_are_not_digits(spark):
    assert reasons(spark, logs.parse_ride_lines, RIDE, RIDE + "\r", RIDE + "\n") == [None, "bad_driver_id", "bad_driver_id"]


def test_long_runs_of_separators_are_split_in_proportion_to_their_length(spark):
    reasons(spark, logs.parse_car_lines, "a,b")
    began = time.perf_counter()
    assert reasons(spark, logs.parse_car_lines, "a" + "," * 20_000 + "b", "a" + ", " * 20_000) == ["field_count"] * 2
    assert reasons(spark, logs.parse_tick_lines, "k01" + "," * 20_000 + "5x", "k01 5" + "," * 20_000) == ["bad_millis", None]
    assert time.perf_counter() - began < 10
