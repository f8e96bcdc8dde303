"""Grouped aggregates: event-time windows and exact top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tumbling_end(ts: str, size: str) -> Column:
    """End of the epoch-aligned tumbling window holding ts."""
    return F.window(ts, size).end


def hourly_tips(fares: DataFrame, ts: str = "start_time") -> DataFrame:
    """Tips per driver per half-open UTC hour of the fare's start time, labelled by the hour's end."""
    return (
        fares.groupBy(F.window(ts, "1 hour").alias("w"), "driver_id")
        .agg(F.sum(F.col("tip").cast("double")).alias("tips"))
        .select(F.col("w.end").alias("window_end"), "driver_id", "tips")
    )


def hour_end(ts: str = "start_time") -> Column:
    """End of the UTC hour holding ts, as plain arithmetic that also fits into filters."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3600 + 3600)


def came_after_hour(wait: str) -> Column:
    """Whether a fare arrived more than ``wait`` after the end of its hour."""
    return F.col("arrived_at") > hour_end() + F.expr(f"INTERVAL {wait}")


def tip_totals(fares: DataFrame, wait: str = "60 seconds") -> DataFrame:
    """Hourly tips as first published and as they stand: sums over the fares in time and over all, and how many were late.

    A fare is late when it arrives more than ``wait`` after the end of its hour.
    """
    tip = F.col("tip").cast("double")
    late = came_after_hour(wait)
    return fares.groupBy(hour_end().alias("window_end"), "driver_id").agg(
        F.sum(F.when(~late, tip)).alias("published_tips"), F.sum(tip).alias("corrected_tips"), F.count_if(late).alias("late_fares"),
        F.max(F.unix_micros("arrived_at")).alias("last_arrival"),
    )


def top_one(df: DataFrame, group: list[str], value: str, tie: str) -> DataFrame:
    """Row with the greatest ``value`` per group, lowest ``tie`` on equal values.

    One grouped max over (value, -tie): partial aggregation before the
    shuffle, so a group never gathers its rows in one task.
    """
    best = df.groupBy(*group).agg(F.max(F.struct(F.col(value), (-F.col(tie)).alias("neg"))).alias("b"))
    return best.select(*group, (-F.col("b.neg")).alias(tie), F.col("b." + value).alias(value))


def top_k(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    spread_by: str,
    spread: int = 64,
    place: str = "place",
) -> DataFrame:
    """Exact top ``k`` rows per group in ``order`` (a total order), numbered 1..k.

    First each group is cut into ``spread`` slices by a hash of ``spread_by``
    and each slice keeps its own top k; the group's top k is then chosen from
    at most ``spread * k`` candidates, so no task ranks a whole large group.
    """
    salt = F.pmod(F.hash(F.col(spread_by)), F.lit(spread))
    first = Window.partitionBy(*group, "_slice").orderBy(*order)
    candidates = (
        df.withColumn("_slice", salt)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_slice")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(place, F.row_number().over(final).cast("int")).where(F.col(place) <= k)
