"""Streaming jobs that hand tables from one micro-batch to the next.

A step gets a micro-batch's new rows and the tables that the last step kept, and
returns tables by name: those to keep, and rows for any number of outputs. All of it is
column work on whole tables. Each table of a batch is committed once under the batch's
id, so a restarted job repeats the step it was in with the same rows and loses or repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.sources.runs import BATCH_COLUMN, committed_versions, read_changes, remove_own, write_changes

Step = Callable[[DataFrame, dict[str, DataFrame]], dict[str, DataFrame]]
Judge = Callable[[DataFrame, dict[str, DataFrame]], DataFrame]


def start_steps(
    rows: DataFrame, step: Step, kept: dict[str, str], folder: str, checkpoint: str, trigger: dict | None = None, judge: Judge | None = None
) -> StreamingQuery:
    """Run ``step`` on every micro-batch of ``rows``; each table it returns is a change log under ``folder``.

    ``kept`` names the tables that go on to the next step, with their columns. A kept table is written whole
    each time, so it should hold only what is still open; versions that this run wrote go once two newer ones exist.
    Where all tables of a step come from one result, ``judge`` makes it from the new rows and the kept tables; it is
    then worked out once, and ``step`` gets it in place of the new rows.
    """
    made: list[list[str]] = []

    def advance(batch: DataFrame, batch_id: int) -> None:
        before = {name: kept_table(batch.sparkSession, folder, name, columns, batch_id) for name, columns in kept.items()}
        batch = (judge(batch, before) if judge else batch).persist()
        try:
            tables = step(batch, before)
            for name in sorted(tables, key=lambda n: n in kept):  # what is kept comes last: it says that the step is done
                written = write_changes(tables[name], f"{folder}/{name}", batch_id)
                if written and name in kept:
                    made.append([written]) if not made or len(made[-1]) == len(kept) else made[-1].append(written)
            while len(made) > 2:
                remove_own(batch.sparkSession, made.pop(0))
        finally:
            batch.unpersist()

    return (
        rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(advance)
        .trigger(**(trigger or {"processingTime": "10 seconds"})).start()
    )


def kept_table(spark: SparkSession, folder: str, name: str, columns: str, before: int | None = None) -> DataFrame:
    """What the last step, or the last before a batch, kept under a name."""
    done = committed_versions(spark, f"{folder}/{name}", "batch=")
    done = [v for v in done if before is None or v < f"batch={before:012d}"]
    if not done:
        return spark.createDataFrame([], columns)
    return spark.read.parquet(f"{folder}/{name}/{done[-1]}").drop(BATCH_COLUMN)


def output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All rows that steps have written to an output."""
    return read_changes(spark, f"{folder}/{name}").drop(BATCH_COLUMN)


CLOCK = "feed string, at bigint"


def arrival_clock(batch: DataFrame, before: DataFrame, feeds: int, feed: str = "feed") -> tuple[DataFrame, int]:
    """How far each feed has come by arrival time, as a table to keep, and the earliest of these in microseconds.

    Feeds come in arrival order, so nothing that arrived before that time is still to come. It is 0 until every feed has begun.
    """
    seen = batch.groupBy(F.col(feed).alias("feed")).agg(F.max(F.unix_micros("arrived_at")).alias("at"))
    rows = before.unionByName(seen).groupBy("feed").agg(F.max("at").alias("at")).collect()  # one row a feed
    return batch.sparkSession.createDataFrame(rows, CLOCK), min(r.at for r in rows) if len(rows) == feeds else 0
