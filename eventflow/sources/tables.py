"""Parquet tables of a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventflow.session import prepare

# Schemas of the delivered feeds, fixed so that streams need no inference.
RIDE_EVENTS_SCHEMA = (
    "ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, "
    "start_lon float, start_lat float, end_lon float, end_lat float, passenger_cnt smallint, "
    "taxi_id bigint, driver_id bigint, arrived_at timestamp"
)
FARE_EVENTS_SCHEMA = (
    "ride_id bigint, taxi_id bigint, driver_id bigint, start_time timestamp, payment_type string, "
    "tip float, tolls float, total_fare float, arrived_at timestamp"
)
FILE_LINES_SCHEMA = "file_name string, line_no bigint, value string"
SOCKET_LINES_SCHEMA = "seq bigint, value string"
TRADES_SCHEMA = "ts timestamp, customer_id bigint, trade_info string"
CUSTOMER_VERSIONS_SCHEMA = "ts timestamp, customer_id bigint, customer_info string"
PEOPLE_SCHEMA = "name string, age int"

SCHEMAS = {
    "ride_events": RIDE_EVENTS_SCHEMA,
    "fare_events": FARE_EVENTS_SCHEMA,
    "ride_lines": FILE_LINES_SCHEMA,
    "fare_lines": FILE_LINES_SCHEMA,
    "car_lines": FILE_LINES_SCHEMA,
    "sensor_lines": SOCKET_LINES_SCHEMA,
    "tick_lines": SOCKET_LINES_SCHEMA,
    "text_lines": SOCKET_LINES_SCHEMA,
    "trades": TRADES_SCHEMA,
    "customer_versions": CUSTOMER_VERSIONS_SCHEMA,
    "people": PEOPLE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; session settings for the jobs are applied first."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its Parquet files, with the feed's fixed schema."""
    prepare(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if os.path.isfile(path):
        # A single-file table: watch its folder, taking only that file.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
