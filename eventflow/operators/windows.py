"""Event-time helpers: watermark traces and tumbling-window labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def watermark_trace(
    df: DataFrame, order: list[str], block: Column, ts: str, delay_seconds: int, window_size: str
) -> DataFrame:
    """Per row, in one global ``order``: the bounded-delay watermark the row meets and its fate.

    Adds ``max_ts`` (greatest event time up to and including the row, from
    the epoch), ``watermark`` (greatest event time of earlier rows, from the
    epoch, minus the delay), ``is_late`` (event time at or behind the
    watermark) and ``is_dropped`` (the row's tumbling window already closed:
    window end minus 1 ms at or behind the watermark).

    The global running maximum is split into ordered blocks: each block's
    maximum is computed with partial aggregation, the prefix over earlier
    blocks comes from a window over the per-block table only, and the rest
    runs inside each block. No task sees more than one block's rows.
    """
    rows = df.withColumn("_blk", block)
    per_block = rows.groupBy("_blk").agg(F.max(ts).alias("_m"))
    prefix = per_block.select(
        "_blk", F.max("_m").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    within = Window.partitionBy("_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.greatest(F.max(ts).over(within), F.col("_before"), F.timestamp_seconds(F.lit(0)))
    window_end = F.window(ts, window_size).end
    return (
        rows.join(prefix, "_blk")
        .withColumn("_prev_max", prev_max)
        .withColumn("max_ts", F.greatest(F.col("_prev_max"), F.col(ts)))
        .withColumn("watermark", F.col("_prev_max") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
        .withColumn("is_late", F.col(ts) <= F.col("watermark"))
        .withColumn("is_dropped", (window_end - F.expr("INTERVAL 1 MILLISECOND")) <= F.col("watermark"))
        .drop("_blk", "_before", "_prev_max")
    )
