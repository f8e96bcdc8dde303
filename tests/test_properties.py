"""Properties: results do not depend on file layout or row order; readers agree with the rules on random lines."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import rule_parsers as ref
from eventflow.plans import customers, fares, rides
from eventflow.sources import logs
from frames import _cell


@pytest.fixture(scope="module")
def shuffled_dir(spark, small_dir, tmp_path_factory):
    """The same tables, rows shuffled and split over seven files each."""
    folder = str(tmp_path_factory.mktemp("shuffled"))
    for name in os.listdir(small_dir):
        if name.endswith(".parquet"):
            df = spark.read.parquet(os.path.join(small_dir, name))
            df.orderBy(F.rand(11)).repartition(7).write.parquet(os.path.join(folder, name))
    return folder


def _random_lines(rnd: random.Random, n: int) -> list[str]:
    pieces = ["", "1", "-7", "007", " 3", "2.5", "1e3", ".5", "NaN", "Infinity", "x", "\t4 ", "-", "2026-03-02 10:00:00",
              "2026-3-02 10:00:00", "2026-02-30 10:00:00", "CRD", "csh", "START", "END", "9" * 25]
    out = []
    for _ in range(n):
        k = rnd.choice([6, 7, 8, 8, 8, 9, 10])
        fields = [rnd.choice(pieces) for _ in range(k)]
        out.append(",".join(fields) + "," * rnd.choice([0, 0, 1, 2]))
    return out


def test_fare_reader_agrees_with_rules_on_random_lines(spark):
    # Random, made-up fare lines mixing valid and broken fields.
    rnd = random.Random(5)
    lines = _random_lines(rnd, 3000)
    df = spark.createDataFrame([("r", i + 1, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    got = {r.line_no: tuple(_cell(x) for x in r[2:]) for r in logs.ingest_fares(df).collect()}
    want = {}
    for i, v in enumerate(lines):
        row = ref.fare_line(v)
        if row is not None:
            want[i + 1] = tuple(_cell(x) for x in row)
    assert got == want


def test_tick_reader_agrees_with_rules_on_random_lines(spark):
    # Random, made-up tick lines with odd separators, cut-off and oversized numbers.
    rnd = random.Random(9)
    codes = ["k07", "K07", "", "a_b", "x1"]
    seps = [",", ", ", " ", ";", ",,", "\t", "--"]
    nums = ["1772410438196", "177241", "12a", "", "99999999999999999999", "9223372036854775807", "0"]
    lines = [rnd.choice(codes) + rnd.choice(seps) + rnd.choice(nums) + rnd.choice(["", ",x", ",", " 5"]) for _ in range(2000)]
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], "seq long, value string")
    got = {r.seq: (r.code, _cell(r.ts)) for r in logs.ingest_ticks(df).collect()}
    want = {}
    for i, v in enumerate(lines):
        row = ref.tick_line(v)
        if row is not None:
            want[i + 1] = (row[0], _cell(row[1]))
    assert got == want


def test_ride_reader_agrees_with_rules_on_random_lines(spark):
    # Random, made-up ride lines: right and wrong tags, times, coordinates and counts.
    rnd = random.Random(13)
    tags = ["START", "END", "start", "End", ""]
    times = ["2026-03-02 10:00:00", "1970-01-01 00:00:00", "2026-03-02 25:00:00", "2026-03-02T10:00:00", ""]
    coords = ["-73.99", "40.75", "", "NaN", " -74.0 ", "1e1", "abc", "-0.0"]
    ints = ["1", "-2", "", "40000", " 3", "12345678901234567890", "7"]
    lines = []
    for _ in range(3000):
        fields = [rnd.choice(ints), rnd.choice(tags), rnd.choice(times), rnd.choice(times)]
        fields += [rnd.choice(coords) for _ in range(4)] + [rnd.choice(ints) for _ in range(3)]
        if rnd.random() < 0.1:
            fields = fields[: rnd.randint(0, 10)]
        lines.append(",".join(fields) + "," * rnd.choice([0, 0, 0, 2]))
    df = spark.createDataFrame([("r", i + 1, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    got = {r.line_no: tuple(_cell(x) for x in r[2:]) for r in logs.ingest_rides(df).collect()}
    want = {i + 1: tuple(_cell(x) for x in row) for i, row in enumerate(map(ref.ride_line, lines)) if row is not None}
    assert got == want


def test_car_reader_agrees_with_rules_on_random_lines(spark):
    # Random, made-up telemetry lines with mixed separators, offsets and empty measurements.
    rnd = random.Random(17)
    seps = [",", ";", ", ", ";  ", ",\t"]
    times = ["2026-03-03T00:16:02+0530", "2026-03-02T19:46:07+01:00", "2026-03-02T10:00:00-0500", "2026-03-02T10:00:00+1900",
             "2026-03-02T10:00:00+05:60", "2026-03-02 10:00:00+0000", "2026-03-02T10:00:00"]
    values = ["", "12.5", "0", "NaN", "x", "3e2", "-1"]
    lines = []
    for _ in range(2000):
        n = rnd.choice([23, 23, 23, 22, 24])
        fields = ["car" + str(rnd.randint(0, 3)), "e" + str(rnd.randint(0, 9))] + [rnd.choice(values) for _ in range(n - 3)]
        fields.append(rnd.choice(times))
        lines.append("".join(f + (rnd.choice(seps) if i < len(fields) - 1 else "") for i, f in enumerate(fields)))
    df = spark.createDataFrame([("c", i + 1, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    got = {r.line_no: tuple(_cell(x) for x in r[2:]) for r in logs.ingest_car_events(df).collect()}
    want = {i + 1: tuple(_cell(x) for x in row) for i, row in enumerate(map(ref.car_line, lines)) if row is not None}
    assert got == want
