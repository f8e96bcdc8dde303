"""Running computations along a keyed order that do not put a whole key in one task.

A window partitioned only by a key sends all of that key's rows to one task;
one driver, car or word can hold a large share of a feed. These helpers
split each key's order into blocks (a bucket of the leading order column,
so blocks are ordered too), aggregate per (key, block) with partial
aggregation, carry prefix values across blocks with a window over the small
per-block table, and finish inside each (key, block). Only a block's rows
ever meet in one task.

``order`` lists column names, all ascending; callers derive columns for
descending or boolean parts. ``block`` names a column that never decreases
along the order within a key. Running sums and maxima also take None for it:
where every key has few rows however large the table is, one window over the
key needs no blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLK = "_blk"


def _default_of(data_type) -> Column:
    """A non-null stand-in of the given type for null key values."""
    name = data_type.simpleString()
    if name == "string":
        return F.lit("")
    if name == "boolean":
        return F.lit(False)
    if name == "timestamp":
        return F.timestamp_seconds(F.lit(0))
    if name == "date":
        return F.to_date(F.lit("1970-01-01"))
    return F.lit(0).cast(name)


def _keyed(df: DataFrame, keys: list[str], block: Column) -> tuple[DataFrame, list[str]]:
    """Add non-null key columns (value or stand-in, plus a null flag) and the block.

    Joining and partitioning on plain columns lets the per-(key, block) join
    and the window after it share one hash partitioning, and a null key still
    forms its own group.
    """
    cols = {}
    names = []
    for i, k in enumerate(keys):
        cols[f"_k{i}"] = F.coalesce(F.col(k), _default_of(df.schema[k].dataType))
        cols[f"_n{i}"] = F.col(k).isNull()
        names += [f"_k{i}", f"_n{i}"]
    # Rows whose order column is null sort first, so they share the lowest block.
    cols[_BLK] = F.coalesce(block.cast("bigint"), F.lit(-(2**62)))
    return df.withColumns(cols), names


def _join_blocks(rows: DataFrame, per_block: DataFrame, kcols: list[str]) -> DataFrame:
    """Attach per-(key, block) values to rows."""
    return rows.join(per_block, [*kcols, _BLK], "inner")


def _blocks_window(kcols: list[str]) -> Window:
    return Window.partitionBy(*kcols).orderBy(_BLK)


def _finish(df: DataFrame, kcols: list[str], *extra: str) -> DataFrame:
    return df.drop(*kcols, _BLK, *extra)


def _so_far(keys: list[str], order: list[str], inclusive: bool) -> Window:
    """The rows of a key up to the current one, or strictly before it."""
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def position_in_order(df: DataFrame, keys: list[str], order: list[str], block: Column, name: str = "position") -> DataFrame:
    """1-based position of each row among its key's rows in ``order``; ties take consecutive positions."""
    rows, kc = _keyed(df, keys, block)
    counts = rows.groupBy(*kc, _BLK).agg(F.count(F.lit(1)).alias("_n"))
    before = _blocks_window(kc).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*kc, _BLK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*kc, _BLK).orderBy(*order)
    out = _join_blocks(rows, offsets, kc).withColumn(name, (F.row_number().over(within) + F.col("_off")).cast("bigint"))
    return _finish(out, kc, "_off")


def running_sum(
    df: DataFrame, keys: list[str], order: list[str], block: Column | None, value: Column, name: str, inclusive: bool = True
) -> DataFrame:
    """Sum of ``value`` over the key's rows up to this one (or strictly before it)."""
    return running_sums(df, keys, order, block, {name: value}, inclusive)


def running_sums(
    df: DataFrame, keys: list[str], order: list[str], block: Column | None, values: dict[str, Column], inclusive: bool = True
) -> DataFrame:
    """Several running sums along one order in a single pass; null where no row contributed."""
    if block is None:
        return df.withColumns({n: F.sum(v).over(_so_far(keys, order, inclusive)) for n, v in values.items()})
    rows, kc = _keyed(df, keys, block)
    sums = rows.groupBy(*kc, _BLK).agg(*[F.sum(v).alias(f"_s{i}") for i, v in enumerate(values.values())])
    before = _blocks_window(kc).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*kc, _BLK, *[F.sum(f"_s{i}").over(before).alias(f"_o{i}") for i in range(len(values))])
    within = _so_far([*kc, _BLK], order, inclusive)
    # Values are worked out after the join, so that the rows are shuffled without them.
    sofar = {}
    for i, (name, value) in enumerate(values.items()):
        inner, off = F.sum(value).over(within), F.col(f"_o{i}")
        sofar[name] = F.when(inner.isNull() & off.isNull(), F.lit(None)).otherwise(F.coalesce(inner, F.lit(0)) + F.coalesce(off, F.lit(0)))
    return _finish(_join_blocks(rows, offsets, kc).withColumns(sofar), kc, *[f"_o{i}" for i in range(len(values))])


def running_max(
    df: DataFrame, keys: list[str], order: list[str], block: Column | None, value: Column, name: str, inclusive: bool = True
) -> DataFrame:
    """Greatest ``value`` (any orderable type, e.g. a struct) over the key's rows so far; nulls ignored."""
    if block is None:
        return df.withColumn(name, F.max(value).over(_so_far(keys, order, inclusive)))
    rows, kc = _keyed(df, keys, block)
    rows = rows.withColumn("_v", value)
    maxima = rows.groupBy(*kc, _BLK).agg(F.max("_v").alias("_m"))
    before = _blocks_window(kc).rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select(*kc, _BLK, F.max("_m").over(before).alias("_off"))
    within = _so_far([*kc, _BLK], order, inclusive)
    out = _join_blocks(rows, offsets, kc).withColumn(name, F.greatest(F.max("_v").over(within), F.col("_off")))
    return _finish(out, kc, "_v", "_off")


def previous_in_order(df: DataFrame, keys: list[str], order: list[str], block: Column, values: list[str], prefix: str = "prev_") -> DataFrame:
    """Columns ``values`` of the previous row in the key's order (null for the first row)."""
    rows, kc = _keyed(df, keys, block)
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias("_x_" + c) for c in values])
    last = rows.groupBy(*kc, _BLK).agg(F.max(packed).alias("_last"))
    carried = last.select(*kc, _BLK, F.lag("_last").over(_blocks_window(kc)).alias("_carry"))
    within = Window.partitionBy(*kc, _BLK).orderBy(*order)
    out = _join_blocks(rows, carried, kc)
    is_first = F.row_number().over(within) == 1
    out = out.withColumn("_first", is_first)
    for c in values:
        out = out.withColumn(
            prefix + c, F.when(F.col("_first"), F.col("_carry._x_" + c)).otherwise(F.lag(c).over(within))
        )
    return _finish(out, kc, "_carry", "_first")


def next_in_order(df: DataFrame, keys: list[str], order: list[str], block: Column, values: list[str], prefix: str = "next_") -> DataFrame:
    """Columns ``values`` of the next row in the key's order (null for the last row)."""
    rows, kc = _keyed(df, keys, block)
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias("_x_" + c) for c in values])
    first = rows.groupBy(*kc, _BLK).agg(F.min(packed).alias("_first_row"))
    carried = first.select(*kc, _BLK, F.lead("_first_row").over(_blocks_window(kc)).alias("_carry"))
    after = Window.partitionBy(*kc, _BLK).orderBy(*order)
    out = _join_blocks(rows, carried, kc)
    out = out.withColumn("_last", F.lead(F.lit(1)).over(after).isNull())
    for c in values:
        out = out.withColumn(
            prefix + c, F.when(F.col("_last"), F.col("_carry._x_" + c)).otherwise(F.lead(c).over(after))
        )
    return _finish(out, kc, "_carry", "_last")
