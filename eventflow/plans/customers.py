"""Customer jobs: version history, as-of enrichment of trades, trades per tier, and people filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timecols import micros_bucket
from eventflow.operators.ordered import next_in_order, running_max
from eventflow.sources.tables import read_table

BLOCK_MICROS = 60 * 1_000_000


def versions_in_force(versions: DataFrame) -> DataFrame:
    """One version per (customer_id, ts): the greatest customer_info, null lowest."""
    return versions.groupBy("customer_id", "ts").agg(F.max("customer_info").alias("customer_info"))


def version_history(versions: DataFrame) -> DataFrame:
    """Validity intervals [valid_from, valid_to) per customer; valid_to null for the latest version."""
    current = versions_in_force(versions)
    nxt = next_in_order(current, ["customer_id"], ["ts"], micros_bucket("ts", BLOCK_MICROS), ["ts"])
    return nxt.select("customer_id", F.col("ts").alias("valid_from"), F.col("next_ts").alias("valid_to"), "customer_info")


def merge_version_history(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge new versions into an existing history table by customer and time.

    Merging the same versions again leaves the history unchanged.
    """
    known = history.select("customer_id", F.col("valid_from").alias("ts"), "customer_info")
    return version_history(known.unionByName(versions.select("customer_id", "ts", "customer_info")))


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of customer versions, one row per version in force."""
    return version_history(read_table(spark, data_dir, "customer_versions"))


CUSTOMER_VERSION_HISTORY_SQL = """
WITH v AS (SELECT customer_id, ts, max(customer_info) AS customer_info FROM customer_versions GROUP BY 1, 2)
SELECT customer_id, ts AS valid_from, lead(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS valid_to, customer_info
FROM v
"""


def enrich_asof(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach to each trade the customer version in force at its time (latest at or before it).

    Versions and trades are merged into one time order per customer, versions
    first on equal times, and each trade takes the running maximum of
    (version time, info) so far. The running maximum is split into time
    blocks, so a customer with very many trades never fills one task.
    """
    current = versions_in_force(versions).select(
        "customer_id", "ts", F.lit(0).alias("_kind"), F.struct("ts", "customer_info").alias("_version"),
        F.lit(None).cast("string").alias("trade_info"),
    )
    keyed = trades.where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull())
    unkeyed = trades.where(F.col("customer_id").isNull() | F.col("ts").isNull())
    trade_rows = keyed.select(
        "customer_id", "ts", F.lit(1).alias("_kind"), F.lit(None).cast("struct<ts:timestamp,customer_info:string>").alias("_version"),
        "trade_info",
    )
    merged = current.unionByName(trade_rows)
    found = running_max(merged, ["customer_id"], ["ts", "_kind"], micros_bucket("ts", BLOCK_MICROS), F.col("_version"), "_in_force")
    enriched = found.where(F.col("_kind") == 1).select(
        "ts", "customer_id", "trade_info",
        F.col("_in_force.ts").alias("customer_ts"), F.col("_in_force.customer_info").alias("customer_info"),
    )
    missing = unkeyed.select(
        "ts", "customer_id", "trade_info",
        F.lit(None).cast("timestamp").alias("customer_ts"), F.lit(None).cast("string").alias("customer_info"),
    )
    return enriched.unionByName(missing)


def enrich_trades_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade with the customer version in force at its time."""
    return enrich_asof(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "customer_versions"))


ENRICH_TRADES_ASOF_SQL = """
WITH v AS (SELECT customer_id, ts, max(customer_info) AS customer_info FROM customer_versions GROUP BY 1, 2)
SELECT t.ts, t.customer_id, t.trade_info,
       (SELECT max(v.ts) FROM v WHERE v.customer_id = t.customer_id AND v.ts <= t.ts) AS customer_ts,
       (SELECT v.customer_info FROM v WHERE v.customer_id = t.customer_id AND v.ts <= t.ts
        ORDER BY v.ts DESC LIMIT 1) AS customer_info
FROM trades t
"""


def tier_of(info: str = "customer_info"):
    """Text after ``tier=`` up to the next semicolon; null without a ``tier=`` part."""
    c = F.col(info)
    return F.when(c.contains("tier="), F.regexp_extract(c, "tier=([^;]*)", 1))


def trades_per_tier(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(tier_of().alias("tier")).agg(
        F.count(F.lit(1)).alias("trades"), F.countDistinct("customer_id").alias("customers")
    )


def trades_by_customer_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and distinct customers per customer tier in force at trade time."""
    return trades_per_tier(enrich_trades_asof(spark, data_dir))


TRADES_BY_CUSTOMER_TIER_SQL = f"""
SELECT CASE WHEN customer_info LIKE '%tier=%' THEN regexp_extract(customer_info, 'tier=([^;]*)', 1) END AS tier,
       count(*) AS trades, count(DISTINCT customer_id) AS customers
FROM ({ENRICH_TRADES_ASOF_SQL}) GROUP BY 1
"""


def filter_adults(spark: SparkSession, data_dir: str, min_age: int = 18) -> DataFrame:
    """People aged ``min_age`` or more; null ages dropped, names kept as written."""
    return read_table(spark, data_dir, "people").where(F.col("age") >= min_age).select("name", "age")


FILTER_ADULTS_SQL = "SELECT name, age FROM people WHERE age >= 18"
