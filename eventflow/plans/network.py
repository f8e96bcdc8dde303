"""Travel between areas of the city, and rides that could have shared a taxi on the way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.geo import CITY
from eventflow.functions.timecols import seconds_between
from eventflow.operators import latest as L
from eventflow.operators import rides as R
from eventflow.plans.demand import area_of
from eventflow.session import stored
from eventflow.sources.tables import read_table

# A chain's cost counts seconds in units of this and adds one per leg, so the least cost has the fewest legs too.
# It exceeds the number of areas, and with it the legs of any chain worth taking.
SECOND = 4096


def legs(rides: DataFrame, least: int = 3) -> DataFrame:
    """(from_area, to_area, seconds): the median time of direct rides between two areas, where there are ``least`` of them."""
    trips = R.with_cells(R.finished_rides(rides)).select(
        area_of("start_cell").alias("from_area"), area_of("end_cell").alias("to_area"), seconds_between(F.col("start_time"), F.col("end_time")).alias("seconds")
    )
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("bigint")
    timed = trips.where("from_area <> to_area").groupBy("from_area", "to_area").agg(F.count(F.lit(1)).alias("n"), median.alias("seconds"))
    return timed.where(F.col("n") >= least).drop("n")


def quickest_ways(direct: DataFrame) -> DataFrame:
    """Every linked pair of areas with the least time over all chains of legs, and the fewest legs that take it.

    Each round joins the chains found so far end to end, so that chains of twice as many legs are known; it ends when
    nothing gets quicker. The grid bounds the table at one row per pair of areas, however many rides there are.
    """
    ways = stored(direct.select("from_area", "to_area", (F.col("seconds") * SECOND + 1).alias("cost")))
    before = None
    while before != (now := tuple(ways.agg(F.count(F.lit(1)), F.sum("cost")).first())):
        before = now
        onward = ways.select(F.col("from_area").alias("via"), F.col("to_area").alias("end"), F.col("cost").alias("more"))
        longer = ways.join(onward, F.col("to_area") == F.col("via")).where(F.col("from_area") != F.col("end"))
        found = ways.unionByName(longer.select("from_area", F.col("end").alias("to_area"), (F.col("cost") + F.col("more")).alias("cost")))
        ways = stored(found.groupBy("from_area", "to_area").agg(F.min("cost").alias("cost")))
    known = direct.select("from_area", "to_area", F.col("seconds").alias("direct_seconds"))
    return ways.join(known, ["from_area", "to_area"], "left").select(
        "from_area", "to_area", F.floor(F.col("cost") / SECOND).alias("seconds"), (F.col("cost") % SECOND).cast("int").alias("legs"), "direct_seconds"
    )


def area_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical travel time between any two areas, by way of others where that is quicker or no ride went directly."""
    return quickest_ways(stored(legs(read_table(spark, data_dir, "ride_events"))))


# Two rides can share a taxi within these bounds: seconds between the starts, cells between the ends in x and in y, and passengers.
WAIT, APART, SEATS = 300, 3, 6
# Width in cells of the blocks in which partners are looked up.
BLOCK = 14
PLACES = ["start_x", "start_y", "end_x", "end_y"]


def sharing_pairs(rides: DataFrame, wait: int) -> DataFrame:
    """(gap, low, high, later): pairs of rides that can share and start at most ``wait`` seconds apart.

    Each ride looks up earlier ones by blocks of time and of both places, in every block that its bounds touch.
    """
    width = wait * 1_000_000
    first = rides.select("*", F.floor(F.col("at") / width).alias("_t"), *[F.floor(F.col(c) / BLOCK).alias(f"_{c}") for c in PLACES])
    second = rides.select(*[F.col(c).alias(f"{c}2") for c in rides.columns])
    second = second.withColumn("_t", F.explode(F.sequence(F.floor((F.col("at2") - width) / width), F.floor(F.col("at2") / width))))
    for c in PLACES:
        second = second.withColumn(f"_{c}", F.explode(F.sequence(F.floor((F.col(f"{c}2") - APART) / BLOCK), F.floor((F.col(f"{c}2") + APART) / BLOCK))))
    gap = F.col("at2") - F.col("at")
    fits = (gap >= 0) & (gap <= width) & (F.struct("at", "ride_id") < F.struct("at2", "ride_id2")) & (F.col("passenger_cnt") + F.col("passenger_cnt2") <= SEATS)
    for c in PLACES:
        fits = fits & (F.abs(F.col(c) - F.col(f"{c}2")) <= APART)
    pairs = first.join(second, ["_t", *[f"_{c}" for c in PLACES]]).where(fits)
    return pairs.select(gap.alias("gap"), F.least("ride_id", "ride_id2").alias("low"), F.greatest("ride_id", "ride_id2").alias("high"), F.col("at2").alias("later"))


def without(pairs: DataFrame, chosen: list[DataFrame]) -> DataFrame:
    """The pairs that hold no ride of the chosen ones."""
    for part in chosen:
        taken = part.select(F.explode(F.array("low", "high")).alias("taken"))
        pairs = pairs.join(taken, F.col("low") == F.col("taken"), "left_anti").join(taken, F.col("high") == F.col("taken"), "left_anti")
    return pairs


def shared_rides(rides: DataFrame, waits: tuple[int, ...] = (15, WAIT)) -> DataFrame:
    """Pair rides that can share a taxi, those that start closest together first.

    A pair that ranks first for both of its rides is chosen, whatever happens elsewhere; such pairs are taken in
    rounds until none is left. Rides that start at the same moment and place rank by id and settle one pair a round,
    so the rounds follow the largest such group. Close starts (``waits``, in seconds) are settled first: they rank
    before all others, and what they leave lies so thinly that a longer wait finds few candidates even at the busiest stand.
    """
    starts = R.with_cells(R.cleanse_rides(L.latest_starts(rides)))
    row = CITY.cells_per_row
    cells = {f"{side}_{axis}": F.pmod(F.col(f"{side}_cell"), F.lit(row)) if axis == "x" else F.floor(F.col(f"{side}_cell") / row) for side in ("start", "end") for axis in "xy"}
    left = stored(starts.select("ride_id", "passenger_cnt", F.unix_micros("start_time").alias("at"), *[c.cast("bigint").alias(n) for n, c in cells.items()]).where("at IS NOT NULL"))
    found: list[DataFrame] = []
    for wait in waits:
        free = left
        if found:
            taken = reduce(DataFrame.unionByName, found).select(F.explode(F.array("low", "high")).alias("ride_id"))
            free = stored(left.join(taken, "ride_id", "left_anti"))
        pairs = stored(sharing_pairs(free, wait))
        while not pairs.isEmpty():
            rank = F.struct("gap", "low", "high", "later")
            firsts = pairs.select(F.explode(F.array("low", "high")).alias("ride"), rank.alias("pair")).groupBy("ride").agg(F.min("pair").alias("pair"))
            found.append(stored(firsts.groupBy("pair").count().where("count = 2").select("pair.*")))
            pairs = stored(without(pairs, found[-1:]))
    chosen = reduce(DataFrame.unionByName, found, rides.sparkSession.createDataFrame([], "gap bigint, low bigint, high bigint, later bigint"))
    return chosen.select(F.col("low").alias("ride_id"), F.col("high").alias("partner_id"), F.timestamp_micros("later").alias("pickup_time"))


def match_shared_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of rides that could have shared one taxi, to plan a shared-taxi service."""
    return shared_rides(read_table(spark, data_dir, "ride_events"))
