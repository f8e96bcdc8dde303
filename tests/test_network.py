"""Travel times between areas and shared rides, against direct methods on the test tables and made-up rides."""

from __future__ import annotations

import itertools
import math
import random

from cases import at, ride
from eventflow.operators import latest as L
from eventflow.operators import rides as R
from eventflow.plans import network
from eventflow.sources.tables import SCHEMAS, read_table

LEGS = "from_area int, to_area int, seconds bigint"


def ways(spark, direct):
    got = network.quickest_ways(spark.createDataFrame(direct, LEGS)).collect()
    return {(r.from_area, r.to_area): (r.seconds, r.legs, r.direct_seconds) for r in got}


def by_relaxing(direct):
    """Least (seconds, legs) for every pair, by trying each area as a stop on the way."""
    best = {(a, b): (s, 1) for a, b, s in direct}
    areas = {x for a, b, _ in direct for x in (a, b)}
    for via, a, b in itertools.product(areas, areas, areas):
        if a != b and (a, via) in best and (via, b) in best:
            way = tuple(x + y for x, y in zip(best[a, via], best[via, b]))
            best[a, b] = min(way, best.get((a, b), (math.inf, 0)))
    return best


def test_a_quicker_way_round_and_the_fewest_legs(spark):
    assert ways(spark, [(1, 2, 300), (2, 3, 200), (1, 3, 900)]) == {(1, 2): (300, 1, 300), (2, 3): (200, 1, 200), (1, 3): (500, 2, 900)}
    assert ways(spark, [(1, 2, 300), (2, 3, 200), (1, 3, 500)])[1, 3] == (500, 1, 500)
    assert ways(spark, []) == {}
    chain = [(i, i + 1, 0 if i % 3 else 60) for i in range(40)]
    assert ways(spark, chain)[0, 40] == (14 * 60, 40, None)


def test_ways_match_relaxing_every_stop(spark):
    rng = random.Random(3)
    direct = list({(a, b): (a, b, rng.randrange(1, 9) * 60) for a, b in (rng.sample(range(25), 2) for _ in range(70))}.values())
    assert {k: v[:2] for k, v in ways(spark, direct).items()} == by_relaxing(direct)


def test_a_leg_takes_three_rides_and_their_lower_median(spark):
    far = dict(lon2=-73.8, lat2=40.6)
    rows = [ride(i, False, at(0), at(s), at(s), **far) for i, s in enumerate([100, 900.9, 300, 500])] + [ride(9 + i, False, at(0), at(60), at(60)) for i in range(2)]
    assert [r.seconds for r in network.legs(spark.createDataFrame(rows, SCHEMAS["ride_events"])).collect()] == [300]


def greedy(rides):
    """Pairs by rank, each taken if both rides are still free."""
    ranked = []
    for a, b in itertools.combinations(sorted(rides, key=lambda r: r.start_time), 2):
        gap = (b.start_time - a.start_time).total_seconds()
        near = all(abs(x % 250 - y % 250) <= 3 and abs(x // 250 - y // 250) <= 3 for x, y in ((a.start_cell, b.start_cell), (a.end_cell, b.end_cell)))
        if gap <= 300 and near and a.passenger_cnt + b.passenger_cnt <= 6:
            ranked.append((gap, min(a.ride_id, b.ride_id), max(a.ride_id, b.ride_id), b.start_time))
    free, pairs = {r.ride_id for r in rides}, set()
    for _, low, high, later in sorted(ranked):
        if {low, high} <= free:
            free -= {low, high}
            pairs.add((low, high, later))
    return pairs


def assert_as_greedy(rows):
    got = [tuple(r) for r in network.shared_rides(rows).collect()]
    wanted = greedy(R.with_cells(R.cleanse_rides(L.latest_starts(rows))).collect())
    assert len(got) == len(set(got)) and set(got) == wanted
    return got


def test_closest_starts_share(spark):
    rows = [ride(i, True, at(s), None, at(s)) for i, s in ((1, 0), (2, 60), (3, 100))]
    assert [r[:2] for r in assert_as_greedy(spark.createDataFrame(rows, SCHEMAS["ride_events"]))] == [(2, 3)]
    assert network.shared_rides(spark.createDataFrame([], SCHEMAS["ride_events"])).count() == 0


def test_busy_stand_matches_pairs_taken_by_rank(spark):
    rng = random.Random(8)
    rows = [
        ride(i, True, at(rng.choice([rng.randrange(1800), 600, 900])), None, at(0), lon1=-73.99 + rng.randrange(9) * 0.0014, lat1=40.75 + rng.randrange(9) * 0.00125, passengers=rng.randrange(7))
        for i in range(400)
    ]
    assert len(assert_as_greedy(spark.createDataFrame(rows, SCHEMAS["ride_events"]))) > 50


def test_shared_rides_of_the_feed(spark, small_dir):
    assert_as_greedy(read_table(spark, small_dir, "ride_events"))
