"""Streaming ride-fare enrichment that keeps waiting records as a table, and a reader for that table.

Rides and fares arrive as two streams and become one sequence of records. Each
micro-batch takes the records that still wait together with its new ones through the
same pair-and-clear matching as the batch job, writes the pairs, and keeps what waits then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators import matching as M
from eventflow.operators.rides import select_ride_events
from eventflow.streaming.steps import kept_table, output, start_steps

WAITING = (
    "ride_id bigint, side int, arrived_at timestamp, "
    "r struct<start_time:timestamp,taxi_id:bigint,driver_id:bigint,passenger_cnt:smallint,arrived_at:timestamp>, "
    "f struct<start_time:timestamp,payment_type:string,tip:float,tolls:float,total_fare:float,arrived_at:timestamp>, _tb bigint"
)


def start_enrichment(
    rides: DataFrame, fares: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pair STARTs with fares as they arrive; steps every 10 seconds by default.

    Pairs are read with ``paired_rides``, the records that still wait with ``pending_from_state``.
    """

    def judge(batch: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
        return M.decided(M.side_runs(kept["waiting"].unionByName(batch)))

    def step(runs: DataFrame, kept: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {"pairs": M.paired(runs), "waiting": M.still_waiting(runs)}

    records = M.record_sequence(select_ride_events(rides, starts=True), fares)
    return start_steps(records, step, {"waiting": WAITING}, folder, checkpoint, trigger, judge)


def paired_rides(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs that the enrichment has written."""
    return output(spark, folder, "pairs")


def pending_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """Records still waiting for a partner, as the enrichment last saved them."""
    return M.waiting_view(kept_table(spark, folder, "waiting", WAITING))
