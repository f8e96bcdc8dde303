"""Ride events back to the ride log layout: text lines and binary message values.

Lines are written in the order the ride log reader expects (an END gives its
end time first), so reading exported lines back returns the same rows. Floats
use Java's shortest round-trip text, NaN as ``NaN``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.parse import CLOCK_FORMAT
from eventflow.functions.timecols import ride_event_time
from eventflow.sources import logs
from eventflow.sources.runs import write_text_run


def ride_line(layout: str = "log") -> Column:
    """Text of a ride row in the ride log layout.

    ``layout="log"`` writes the event's own time first (what the reader
    expects); ``layout="display"`` always writes start then end.
    """
    start = F.date_format("start_time", CLOCK_FORMAT)
    end = F.date_format("end_time", CLOCK_FORMAT)
    if layout == "display":
        first, second = start, end
    else:
        first = F.when(F.col("is_start"), start).otherwise(end)
        second = F.when(F.col("is_start"), end).otherwise(start)
    return F.concat_ws(
        ",",
        F.col("ride_id").cast("string"),
        F.when(F.col("is_start"), F.lit("START")).otherwise(F.lit("END")),
        first,
        second,
        *[F.col(c).cast("string") for c in ["start_lon", "start_lat", "end_lon", "end_lat"]],
        *[F.col(c).cast("string") for c in ["passenger_cnt", "taxi_id", "driver_id"]],
    )


def ride_records(rides: DataFrame) -> DataFrame:
    """(event_date, line) per ride row: the UTC date of its event time and its log line."""
    return rides.select(F.to_date(ride_event_time()).alias("event_date"), ride_line().alias("line"))


def write_ride_records(rides: DataFrame, path: str) -> str:
    """Write ride rows as text files, one ``event_date=...`` folder per date, in place of what ``path`` held before.

    The new output is a version of its own that readers (``runs.read_text_run``) switch to once it is whole.
    """
    return write_text_run(ride_records(rides), path, ["event_date"])


def number(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def tagged_ride_line() -> Column:
    """Text of a grid-tagged ride: start then end time, and its two cells at the end."""
    return F.concat_ws(",", ride_line("display"), number("start_cell"), number("end_cell"))


def car_line() -> Column:
    """Text of a car event: id, epoch milliseconds, longitude, latitude, speed, throttle and engine load."""
    return F.concat_ws(",", F.coalesce("id", F.lit("")), F.unix_millis("ts").cast("string"), *map(number, ["longitude", "latitude", "speed", "throttle", "engine_load"]))


def segment_line() -> Column:
    """Text of a driving segment, as in ``1772409600000,12 events,87 kph,crazy``."""
    return F.concat_ws(
        ",", F.unix_millis("start_time").cast("string"), F.concat(number("length"), F.lit(" events")), F.concat(number("max_speed"), F.lit(" kph")), F.coalesce("style", F.lit(""))
    )


def text_layouts(tagged_rides: DataFrame, car_events: DataFrame, segments: DataFrame) -> DataFrame:
    """(kind, line) for grid-tagged rides, car events and driving segments."""
    kinds = (("ride", tagged_rides, tagged_ride_line()), ("car", car_events, car_line()), ("segment", segments, segment_line()))
    return reduce(DataFrame.unionByName, [rows.select(F.lit(kind).alias("kind"), line.alias("line")) for kind, rows, line in kinds])


def write_text_layouts(lines: DataFrame, path: str) -> str:
    """Write (kind, line) rows as text files, one folder per kind; all folders replace the earlier ones together."""
    return write_text_run(lines, path, ["kind"])


def fare_line() -> Column:
    """Text of a fare row in the fare log layout: ride, taxi, driver, start time, type, tip, tolls, total."""
    return F.concat_ws(
        ",",
        *[F.col(c).cast("string") for c in ["ride_id", "taxi_id", "driver_id"]],
        F.date_format("start_time", CLOCK_FORMAT),
        F.col("payment_type"),
        *[F.col(c).cast("string") for c in ["tip", "tolls", "total_fare"]],
    )


# Log line of each exportable record kind.
LINE_OF = {"ride": ride_line, "fare": fare_line}


def write_records(
    df: DataFrame,
    path: str,
    kind: str | None = None,
    format: str = "parquet",
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write job results as Parquet, CSV (with header) or text lines.

    ``format="text"`` needs a ``kind`` (``ride`` or ``fare``) naming the log
    layout of each line; partition columns stay folders in every format.
    """
    out = df
    if format == "text":
        keep = list(partition_by or [])
        out = df.select(LINE_OF[kind]().alias("value"), *keep)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if format == "csv":
        writer.option("header", True).csv(path)
    elif format == "text":
        writer.text(path)
    else:
        writer.parquet(path)


def encode_ride_messages(rides: DataFrame) -> DataFrame:
    """Ride rows as UTF-8 message values in the ride log layout."""
    return rides.select(F.encode(ride_line(), "UTF-8").alias("message"))


def decode_ride_messages(messages: DataFrame) -> DataFrame:
    """Message values back to typed ride rows (by the ride log rules), keeping the message."""
    parsed = logs.parse_ride_lines(messages.withColumn("_text", F.decode("message", "UTF-8")), "_text")
    return logs.accepted(parsed, ["message"], logs.RIDE_COLUMNS)
