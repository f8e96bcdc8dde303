"""Streaming travel-time model: predict each trip from earlier trips, then learn from it.

The model is a table of sums per heading bucket. Each micro-batch adds the sums of its own
earlier trips to those that the last one kept, so its trips are predicted in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventflow.plans.travel import add_to_model, predict_in_order
from eventflow.streaming.steps import kept_table, output, start_steps

MODEL = "bucket int, n bigint, sxx double, sxy double"


def start_prequential(trips: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Predict a stream of trips (ride_id, arrived_at, bucket, distance, minutes) in arrival order.

    Predictions are read with ``predictions``, the model as it stands with ``current_model``.
    """

    def step(batch: DataFrame, kept: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {"predictions": predict_in_order(batch, kept["model"]), "model": add_to_model(kept["model"], batch)}

    rows = trips.select("ride_id", "arrived_at", "bucket", "distance", "minutes")
    return start_steps(rows, step, {"model": MODEL}, folder, checkpoint, trigger)


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    """All predictions that the job has written."""
    return output(spark, folder, "predictions")


def current_model(spark: SparkSession, folder: str) -> DataFrame:
    """Sums per bucket over all trips so far."""
    return kept_table(spark, folder, "model", MODEL)
