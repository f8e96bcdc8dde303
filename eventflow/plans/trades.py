"""Trade accounts: realised profit and remaining shares, selling the oldest shares first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timecols import micros_bucket
from eventflow.operators.ordered import running_max, running_sums
from eventflow.session import stored
from eventflow.sources.tables import read_table

# Side, shares, symbol and price, for example "SELL 240 QZX @ 200.99"; further text after a space is free.
TRADE_TEXT = r"(?s)^(BUY|SELL) ([0-9]{1,9}) ([A-Z]+) @ ([0-9]{1,9}\.[0-9]{2})( .*)?\z"
BLOCK_MICROS = 60 * 1_000_000


def read_trades(trades: DataFrame) -> DataFrame:
    """Each distinct trade with its side, shares, symbol and price, or the ``reason`` why it can't be booked."""
    part = {name: F.regexp_extract("trade_info", TRADE_TEXT, i) for i, name in enumerate(["side", "shares", "symbol", "price"], 1)}
    reason = (
        F.when(F.col("ts").isNull(), F.lit("no_time")).when(F.col("customer_id").isNull(), F.lit("no_customer"))
        .when(F.col("trade_info").isNull() | (F.col("side") == ""), F.lit("unreadable"))
    )
    parsed = trades.select("ts", "customer_id", "trade_info").distinct().withColumns(part).withColumn("reason", reason)
    return parsed.withColumns({"shares": F.col("shares").try_cast("bigint"), "price": F.col("price").try_cast("decimal(11,2)")})


def unbooked_trades(trades: DataFrame) -> DataFrame:
    """The trades that profits leave out, each with the reason."""
    return read_trades(trades).where(F.col("reason").isNotNull()).select("ts", "customer_id", "trade_info", "reason")


def profits(trades: DataFrame) -> DataFrame:
    """Per customer and symbol: shares bought, sold, held and uncovered, and the profit over matched shares.

    A sale is uncovered as far as it lifts sales less purchases above all that came before (and above zero). The other
    sold shares take the bought ones in their order, so what they cost follows from how many were matched in all. Every
    step is a running value in time blocks or a grouped sum; no account is gathered in one task.
    """
    key, order, block = ["customer_id", "symbol"], ["ts", "trade_info"], micros_bucket("ts", BLOCK_MICROS)
    booked = read_trades(trades).where(F.col("reason").isNull()).select(*key, *order, "side", "shares", "price")
    is_buy = F.col("side") == "BUY"
    sides = {"bought": F.when(is_buy, F.col("shares")).otherwise(0), "sold": F.when(is_buy, 0).otherwise(F.col("shares"))}
    so_far = running_sums(booked, key, order, block, sides)
    short = F.col("sold") - F.col("bought")
    before = running_max(so_far, key, order, block, short, "short_before", inclusive=False)
    uncovered = F.greatest(short - F.greatest("short_before", F.lit(0)), F.lit(0))
    rows = stored(before.select(*key, is_buy.alias("is_buy"), "shares", "price", "bought", uncovered.alias("uncovered")))

    matched = rows.where("not is_buy").groupBy(*key).agg(F.sum(F.col("shares") - F.col("uncovered")).alias("matched"))
    taken = F.least(F.greatest(F.coalesce("matched", F.lit(0)) - (F.col("bought") - F.col("shares")), F.lit(0)), F.col("shares"))
    moved = F.when(F.col("is_buy"), -taken).otherwise(F.col("shares") - F.col("uncovered"))
    totals = rows.join(matched, key, "left").withColumn("moved", moved).groupBy(*key).agg(
        F.sum(F.when(F.col("is_buy"), F.col("shares")).otherwise(0)).alias("bought"),
        F.sum(F.when(F.col("is_buy"), 0).otherwise(F.col("shares"))).alias("sold"),
        F.sum(F.when(F.col("is_buy"), F.col("shares") + F.col("moved")).otherwise(0)).alias("held"),
        F.sum("uncovered").alias("uncovered"),
        F.sum(F.col("moved").cast("decimal(10,0)") * F.col("price")).cast("decimal(38,2)").alias("profit"),
    )
    return totals.select(*key, "bought", "sold", "held", "uncovered", "profit")


def trade_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised profit and remaining shares per customer and symbol, the oldest shares sold first."""
    return profits(read_table(spark, data_dir, "trades"))


TRADE_PROFITS_SQL = r"""
WITH t AS (
  SELECT customer_id, ts, trade_info, regexp_extract(trade_info, '^[A-Z]+ [0-9]+ ([A-Z]+)', 1) AS symbol, trade_info LIKE 'BUY %' AS buy,
         CAST(regexp_extract(trade_info, '^[A-Z]+ ([0-9]+)', 1) AS BIGINT) AS n,
         CAST(regexp_extract(trade_info, '@ ([0-9]+\.[0-9]{2})', 1) AS DECIMAL(18, 2)) AS price
  FROM (SELECT DISTINCT * FROM trades)
  WHERE ts IS NOT NULL AND customer_id IS NOT NULL
    AND regexp_full_match(trade_info, '(?s)(BUY|SELL) [0-9]{1,9} [A-Z]+ @ [0-9]{1,9}\.[0-9]{2}( .*)?')),
r AS (
  SELECT *, sum(CASE WHEN buy THEN n ELSE 0 END) OVER w AS b, sum(CASE WHEN buy THEN 0 ELSE n END) OVER w AS s
  FROM t WINDOW w AS (PARTITION BY customer_id, symbol ORDER BY ts, trade_info)),
u AS (
  SELECT customer_id, symbol, greatest(max(s - b), 0) AS uncovered, max(s) - greatest(max(s - b), 0) AS matched FROM r GROUP BY 1, 2),
buys AS (SELECT customer_id, symbol, b - n AS low, b AS high, price FROM r WHERE buy),
sales AS (
  SELECT customer_id, symbol, s - n - greatest(coalesce(lag(top) OVER w, 0), 0) AS low, s - greatest(top, 0) AS high, price, buy
  FROM (SELECT *, max(s - b) OVER (PARTITION BY customer_id, symbol ORDER BY ts, trade_info) AS top FROM r)
  WINDOW w AS (PARTITION BY customer_id, symbol ORDER BY ts, trade_info)),
gains AS (
  SELECT customer_id, symbol, sum((least(x.high, y.high) - greatest(x.low, y.low)) * (y.price - x.price)) AS profit
  FROM buys x JOIN (SELECT * FROM sales WHERE NOT buy) y USING (customer_id, symbol)
  WHERE least(x.high, y.high) > greatest(x.low, y.low) GROUP BY 1, 2)
SELECT customer_id, symbol, CAST(max(b) AS BIGINT) AS bought, CAST(max(s) AS BIGINT) AS sold, CAST(max(b) - any_value(matched) AS BIGINT) AS held,
       CAST(any_value(uncovered) AS BIGINT) AS uncovered, CAST(coalesce(any_value(profit), 0) AS DECIMAL(38, 2)) AS profit
FROM r JOIN u USING (customer_id, symbol) LEFT JOIN gains USING (customer_id, symbol) GROUP BY 1, 2
"""
