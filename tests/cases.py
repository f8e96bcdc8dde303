"""Building small input tables for a test in a scratch data folder."""

from __future__ import annotations

import datetime as dt
import os

from eventflow.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def at(seconds: float) -> dt.datetime:
    """A UTC wall-clock time some seconds after 2026-03-02 10:00:00."""
    return T0 + dt.timedelta(seconds=seconds)


def write_tables(spark, folder: str, **tables: list[tuple]) -> str:
    """Write each named table's rows, in its feed schema, as ``<folder>/<name>.parquet``.

    Landing tables that a case leaves out are written empty, so reports over all feeds still run.
    """
    for name in ["ride_lines", "fare_lines", "car_lines", "sensor_lines", "tick_lines"]:
        tables.setdefault(name, [])
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def ride(ride_id, is_start, start, end, arrived, lon1=-73.99, lat1=40.751, lon2=-73.95, lat2=40.781,
         passengers=1, taxi=11, driver=21):
    """A ride_events row; START rows carry the epoch as end time, as the feed does."""
    end_time = end if end is not None else dt.datetime(1970, 1, 1)
    return (ride_id, is_start, start, end_time, lon1, lat1, lon2, lat2, passengers, taxi, driver, arrived)


def fare(ride_id, start, arrived, tip=1.0, total=10.0, payment="CRD", taxi=11, driver=21, tolls=0.0):
    return (ride_id, taxi, driver, start, payment, tip, tolls, total, arrived)
