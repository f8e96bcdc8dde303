"""Trade accounts on made-up trades, against a queue of shares per account."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

from eventflow.plans import trades
from eventflow.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, 10)


def by_queue(rows):
    """(bought, sold, held, uncovered, profit) per account, share by share."""
    accounts = defaultdict(lambda: [0, 0, deque(), 0, Decimal(0)])
    for _, customer, info in sorted(set(rows), key=lambda r: (r[0], r[2])):
        side, n, symbol, _, price = info.split(" ")[:5]
        account = accounts[customer, symbol]
        for _ in range(int(n)):
            if side == "BUY":
                account[0] += 1
                account[2].append(Decimal(price))
            else:
                account[1] += 1
                if account[2]:
                    account[4] += Decimal(price) - account[2].popleft()
                else:
                    account[3] += 1
    return {k: (a[0], a[1], len(a[2]), a[3], a[4]) for k, a in accounts.items()}


def results(spark, rows):
    got = trades.profits(spark.createDataFrame(rows, SCHEMAS["trades"])).collect()
    return {(r.customer_id, r.symbol): (r.bought, r.sold, r.held, r.uncovered, r.profit) for r in got}


def test_oldest_shares_go_first_and_short_sales_stay_uncovered(spark):
    rows = [(T0 + dt.timedelta(hours=i), 1, t) for i, t in enumerate(["BUY 10 A @ 1.00", "BUY 10 A @ 2.00", "SELL 15 A @ 3.00", "SELL 10 A @ 3.00"])]
    assert results(spark, rows) == {(1, "A"): (20, 25, 0, 5, Decimal("30.00"))}
    assert results(spark, rows[3:] + rows[:1]) == results(spark, rows[:1] + rows[3:])
    assert results(spark, []) == {}


def test_matches_a_queue_of_shares(spark):
    rng = random.Random(5)
    rows = [
        (T0 + dt.timedelta(seconds=20 * rng.randrange(60)), rng.randrange(3), f"{rng.choice(['BUY', 'SELL'])} {rng.randrange(12)} {rng.choice('AB')} @ {rng.randrange(9)}.{rng.randrange(100):02}{rng.choice(['', ' note'])}")
        for _ in range(400)
    ]
    assert results(spark, rows + rows[:50]) == by_queue(rows)


def test_amounts_at_the_limits_stay_exact(spark):
    rows = [(T0 + dt.timedelta(seconds=i), 1, f"{side} 999999999 A @ {price}") for i, (side, price) in enumerate([("BUY", "0.01"), ("BUY", "0.01"), ("SELL", "999999999.99"), ("SELL", "999999999.99")])]
    assert results(spark, rows) == {(1, "A"): (1999999998, 1999999998, 0, 0, 1999999998 * Decimal("999999999.98"))}


def test_trades_that_cannot_be_booked_are_listed_with_the_reason(spark):
    good = "BUY 1 A @ 1.00"
    texts = ["buy 1 A @ 1.00", "BUY 1  A @ 1.00", "BUY 1 A @ 1.0", "BUY 1234567890 A @ 1.00", good + "\n", good + "x", "", None]
    rows = [(T0, 1, t) for t in texts] + [(None, 1, good), (T0, None, good), (T0, 1, good), (T0, 1, good + " \nmore")]
    table = spark.createDataFrame(rows, SCHEMAS["trades"])
    got = sorted((r.reason, r.trade_info or "") for r in trades.unbooked_trades(table).collect())
    assert got == sorted([("unreadable", t or "") for t in texts] + [("no_time", good), ("no_customer", good)])
    assert results(spark, rows) == {(1, "A"): (2, 0, 2, 0, Decimal("0.00"))}
