"""Readers for the raw landing logs: rides, fares, car telemetry, sensors and ticks.

Each ``parse_*`` function keeps every input line and adds the typed columns
plus ``reason``: null for an accepted line, otherwise why it was rejected.
``accepted`` and ``quarantined`` split that result, so one parse serves both
outputs and accepted plus quarantined lines always equal all lines.
Everything is column expressions, so parsing runs inside whole-stage codegen
and scales with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions import parse as P

RIDE_COLUMNS = [
    "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
    "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id",
]
FARE_COLUMNS = [
    "ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare",
]
CAR_COLUMNS = [
    "id", "car_id", "ts", "longitude", "latitude", "consumption", "speed", "throttle", "engine_load",
]
SENSOR_COLUMNS = ["id", "temperature", "ts"]
TICK_COLUMNS = ["code", "ts"]

# Upper bound of epoch milliseconds that still fit a microsecond timestamp.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def _staged(lines: DataFrame, stages: list[dict[str, Column]], reason: Column, scratch: list[str]) -> DataFrame:
    """Add columns stage by stage so later expressions refer to earlier results by name.

    Splitting a line once into an array column, and validating typed columns
    by name, keeps the generated code small and evaluates each regex once.
    """
    out = lines
    for stage in stages:
        out = out.withColumns(stage)
    return out.withColumn("reason", reason).drop(*scratch)


def parse_ride_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Ride log layout: id, START|END, own time, other time, 4 coordinates, passengers, taxi, driver.

    A START line gives start then end time, an END line end then start. Empty
    coordinates read as 0.0.
    """
    g = [P.field(F.col("_f"), i) for i in range(11)]
    tag = F.col("_tag")
    is_start = tag == F.lit("START")
    typed = {
        "ride_id": P.int_field(g[0]),
        "is_start": F.when(tag.isin("START", "END"), is_start),
        "start_time": F.when(is_start, F.col("_own")).otherwise(F.col("_other")),
        "end_time": F.when(is_start, F.col("_other")).otherwise(F.col("_own")),
        "start_lon": P.float_field(g[4], 0.0),
        "start_lat": P.float_field(g[5], 0.0),
        "end_lon": P.float_field(g[6], 0.0),
        "end_lat": P.float_field(g[7], 0.0),
        "passenger_cnt": P.int_field(g[8], "smallint"),
        "taxi_id": P.int_field(g[9]),
        "driver_id": P.int_field(g[10]),
    }
    c = F.col
    reason = P.first_failure(
        (F.size(c("_f")) == 11, "field_count"),
        (c("ride_id").isNotNull(), "bad_ride_id"),
        (tag.isin("START", "END"), "bad_event_type"),
        (c("_own").isNotNull(), "bad_event_time"),
        (c("_other").isNotNull(), "bad_other_time"),
        *[(c(n).isNotNull(), "bad_" + n) for n in ["start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"]],
    )
    stages = [
        {"_f": P.fields(F.col(value), ",", ",")},
        {"_tag": g[1], "_own": P.clock_field(g[2]), "_other": P.clock_field(g[3])},
        typed,
    ]
    return _staged(lines, stages, reason, ["_f", "_tag", "_own", "_other"])


# White space that a second reading ignores around fields.
LOOSE_SPACE = " \t\r\n"


def tidied_ride_line(value: str = "value") -> Column:
    """A ride log line without white space around its fields, its tag in capitals and its times without a ``T``."""
    def tidied(field: Column, i: Column) -> Column:
        bare = F.btrim(field, F.lit(LOOSE_SPACE))
        tag = F.when(bare.rlike(r"^[sS][tT][aA][rR][tT]\z"), "START").when(bare.rlike(r"^[eE][nN][dD]\z"), "END").otherwise(bare)
        time = F.regexp_replace(bare, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})\z", "$1 $2")
        return F.when(i == 1, tag).when(i.isin(2, 3), time).otherwise(bare)

    return F.array_join(F.transform(F.split(value, ","), tidied), ",")


def reread_ride_lines(rejected: DataFrame, value: str = "value") -> DataFrame:
    """Parse rejected ride log lines again, as ``parse_ride_lines`` does, once their white space, case and times are tidied."""
    tidy = rejected.drop("reason").withColumn("_tidy", tidied_ride_line(value))
    return parse_ride_lines(tidy, "_tidy").drop("_tidy")


def parse_fare_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Fare log layout: ride, taxi, driver, start time, payment type, tip, tolls, total.

    An empty tip or tolls reads as 0.0; a line whose total is empty has only 7
    fields once trailing empty fields are removed, and is rejected.
    """
    g = [P.field(F.col("_f"), i) for i in range(8)]
    typed = {
        "ride_id": P.int_field(g[0]),
        "taxi_id": P.int_field(g[1]),
        "driver_id": P.int_field(g[2]),
        "start_time": P.clock_field(g[3]),
        "payment_type": g[4],
        "tip": P.float_field(g[5], 0.0),
        "tolls": P.float_field(g[6], 0.0),
        "total_fare": P.float_field(g[7]),
    }
    c = F.col
    reason = P.first_failure(
        (F.size(c("_f")) == 8, "field_count"),
        *[(c(n).isNotNull(), "bad_" + n) for n in ["ride_id", "taxi_id", "driver_id", "start_time", "tip", "tolls", "total_fare"]],
    )
    return _staged(lines, [{"_f": P.fields(F.col(value), ",", ",")}, typed], reason, ["_f"])


# Field positions in the 23-field car telemetry layout.
CAR_FIELD_POSITIONS = {
    "car_id": 0, "id": 1, "consumption": 7, "speed": 9, "throttle": 12,
    "engine_load": 19, "longitude": 20, "latitude": 21, "ts": 22,
}
# Local time with a numeric offset, +HHMM or +HH:MM.
CAR_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:?[0-9]{2}\z"
CAR_MEASURES = ["longitude", "latitude", "consumption", "speed", "throttle", "engine_load"]


def parse_car_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Car telemetry: 23 fields split at ``,`` or ``;`` and the white space after it."""
    pos = CAR_FIELD_POSITIONS
    f = F.col("_f")
    raw_ts = F.col("_raw_ts")
    iso = F.regexp_replace(raw_ts, r"([+-][0-9]{2})([0-9]{2})\z", "$1:$2")
    typed = {
        "id": P.field(f, pos["id"]),
        "car_id": P.field(f, pos["car_id"]),
        "ts": F.when(raw_ts.rlike(CAR_TIME), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))),
        **{name: P.float_field(P.field(f, pos[name]), 0.0) for name in CAR_MEASURES},
    }
    reason = P.first_failure(
        (F.size(f) == 23, "field_count"),
        (F.col("ts").isNotNull(), "bad_time"),
        *[(F.col(n).isNotNull(), f"bad_{n}") for n in CAR_MEASURES],
    )
    stages = [{"_f": P.fields(F.col(value), r"[,;]\s*")}, {"_raw_ts": P.field(f, pos["ts"])}, typed]
    return _staged(lines, stages, reason, ["_f", "_raw_ts"])


def parse_sensor_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Sensor socket lines: padded id, temperature and time, comma separated.

    Blank lines and lines without exactly 3 fields are not readings at all;
    they get reason ``dropped`` and are excluded from both outputs.
    """
    g = [F.col(f"_g{i}") for i in range(3)]
    typed = {
        "id": P.int_field(g[0], "int"),
        "temperature": P.float_field(g[1], None, "double"),
        "ts": P.clock_field(g[2]),
    }
    shaped = (P.trim_pad(F.col(value)) != "") & (F.size(F.col("_f")) == 3)
    reason = F.when(~shaped, F.lit("dropped")).otherwise(
        P.first_failure(
            (F.col("id").isNotNull(), "bad_id"),
            (F.col("temperature").isNotNull(), "bad_temperature"),
            (F.col("ts").isNotNull(), "bad_time"),
        )
    )
    stages = [
        {"_f": P.fields(F.col(value), ",", ",")},
        {f"_g{i}": P.trim_pad(P.field(F.col("_f"), i)) for i in range(3)},
        typed,
    ]
    return _staged(lines, stages, reason, ["_f", "_g0", "_g1", "_g2"])


# Tick fields are separated by any run of characters other than ASCII letters, digits and underscore.
TICK_SEPARATOR = "[^A-Za-z0-9_]+"


def parse_tick_lines(lines: DataFrame, value: str = "value", sep: str = TICK_SEPARATOR) -> DataFrame:
    """Tick lines: a code and epoch milliseconds split at ``sep`` (runs of non-word characters by default)."""
    f = F.col("_f")
    millis = F.col("_millis")
    in_range = millis <= F.lit(MAX_EPOCH_MILLIS)
    typed = {"code": P.field(f, 0), "ts": F.when(in_range, F.timestamp_millis(F.when(in_range, millis)))}
    reason = P.first_failure(
        (F.size(f) >= 2, "field_count"),
        (F.col("code") != "", "empty_code"),
        (millis.isNotNull(), "bad_millis"),
        (in_range, "time_out_of_range"),
    )
    stages = [
        {"_f": P.fields(F.col(value), sep)},
        {"_millis": F.when(P.field(f, 1).rlike(r"^[0-9]+\z"), P.field(f, 1).try_cast("bigint"))},
        typed,
    ]
    return _staged(lines, stages, reason, ["_f", "_millis"])


def _rows_where(parsed: DataFrame, keep: Column, columns: list[str]) -> DataFrame:
    """Rows of ``parsed`` where ``keep`` holds, as a 0-or-1 element array expanded by ``inline``.

    A plain filter on ``reason`` would be pushed below the parsing projections
    and inline every field expression into one huge condition; expanding an
    array keeps the parse computed once per line and inside generated code.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return parsed.select(F.inline(F.filter(F.array(row), lambda _: keep)))


def accepted(parsed: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Accepted rows: the line's key columns followed by the typed columns."""
    return _rows_where(parsed, F.col("reason").isNull(), [*keys, *columns])


def quarantined(parsed: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Rejected lines with their key, raw text and reason (silently dropped shapes excluded)."""
    keep = F.col("reason").isNotNull() & (F.col("reason") != "dropped")
    return _rows_where(parsed, keep, [*keys, value, "reason"])


def _ingest(parsed: DataFrame, keys: list[str], columns: list[str], on_error: str, value: str = "value") -> DataFrame:
    """Accepted rows; with ``on_error="fail"`` the job stops at the first rejected line instead."""
    if on_error == "fail":
        bad = F.col("reason").isNotNull() & (F.col("reason") != "dropped")
        parsed = parsed.withColumn(
            "reason",
            F.when(bad, F.raise_error(F.concat(F.lit("rejected line ("), F.col("reason"), F.lit("): "), F.col(value)))).otherwise(
                F.col("reason")
            ),
        )
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return accepted(parsed, keys, columns)


def ingest_rides(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    return _ingest(parse_ride_lines(lines), ["file_name", "line_no"], RIDE_COLUMNS, on_error)


def ingest_fares(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    return _ingest(parse_fare_lines(lines), ["file_name", "line_no"], FARE_COLUMNS, on_error)


def ingest_car_events(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    return _ingest(parse_car_lines(lines), ["file_name", "line_no"], CAR_COLUMNS, on_error)


def ingest_sensor_readings(lines: DataFrame, on_error: str = "quarantine") -> DataFrame:
    return _ingest(parse_sensor_lines(lines), ["seq"], SENSOR_COLUMNS, on_error)


def ingest_ticks(lines: DataFrame, on_error: str = "quarantine", sep: str = TICK_SEPARATOR) -> DataFrame:
    return _ingest(parse_tick_lines(lines, sep=sep), ["seq"], TICK_COLUMNS, on_error)
