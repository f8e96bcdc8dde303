"""Block-split running computations equal plain windows over whole keys."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventflow.operators.ordered import next_in_order, position_in_order, previous_in_order, running_max, running_sums
from frames import assert_same_rows


def _rows(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        # One hot key holds about a third of the rows; some keys are null.
        key = "hot" if rnd.random() < 0.33 else (None if rnd.random() < 0.05 else f"k{rnd.randint(0, 20)}")
        rows.append((key, i, rnd.randint(-5, 50)))
    return spark.createDataFrame(rows, "key string, t long, v long")


def test_block_helpers_match_whole_key_windows(spark):
    df = _rows(spark)
    block = F.floor(F.col("t") / 97)
    w = Window.partitionBy("key").orderBy("t")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "key", "t", "v",
        F.row_number().over(w).cast("bigint").alias("pos"),
        F.sum("v").over(upto).alias("s"),
        F.sum("v").over(before).alias("s_before"),
        F.max("v").over(upto).alias("m"),
        F.lag("t").over(w).alias("prev_t"),
        F.lead("t").over(w).alias("next_t"),
    ).toPandas()
    got = position_in_order(df, ["key"], ["t"], block, "pos")
    got = running_sums(got, ["key"], ["t"], block, {"s": F.col("v")})
    got = running_sums(got, ["key"], ["t"], block, {"s_before": F.col("v")}, inclusive=False)
    got = running_max(got, ["key"], ["t"], block, F.col("v"), "m")
    got = previous_in_order(got, ["key"], ["t"], block, ["t"])
    got = next_in_order(got, ["key"], ["t"], block, ["t"])
    assert_same_rows(got.select(*expected.columns).toPandas(), expected)
