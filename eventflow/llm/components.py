"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.shared import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of links (a, b) that has a smaller one in reach: node, and that smallest node as ``root``.

    Alternates two rewirings until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. The table never grows beyond the links, each step is a
    grouped minimum and a join, and the number of steps grows with the logarithm of a component's size.
    The minima are written before they are joined, so that Spark can broadcast them or split a node with very many neighbours.
    """
    def digest(rows: DataFrame):
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # Rows are kept as (a, b) with a > b.
    rows = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    seen = digest(rows)
    while seen[0]:
        both = rows.unionByName(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        rows = stored(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = stored(rows.groupBy("a").agg(F.min("b").alias("low")))
        moved = rows.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        rows = stored(moved.where("a <> b").distinct())
        before, seen = seen, digest(rows)
        if seen == before:
            break
    return rows.select(F.col("a").alias("node"), F.col("b").alias("root"))
