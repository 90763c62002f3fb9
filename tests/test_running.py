"""The block-wise running maximum equals a brute-force scan."""

import datetime as dt
import random

import pytest
from ledgerlake.operators.running import max_before


def test_max_before_matches_brute_force(spark):
    rng = random.Random(7)
    ids = rng.sample(range(1, 5000), 600)
    # Mostly dense ids plus far outliers, so equal-width blocks would be badly skewed.
    ids = ids + [10**15, 10**15 + 7, 2**62]
    rows = [(i, None if rng.random() < 0.1 else dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(900))) for i in ids]
    rows.append((None, dt.date(2030, 1, 1)))
    df = spark.createDataFrame(rows, "order_id long, order_date date")
    got = {r["order_id"]: r["hw"] for r in max_before(df, "order_id", "order_date", "hw", block_rows=40).collect()}
    assert got[None] is None
    for oid, _ in rows:
        if oid is None:
            continue
        earlier = [d for i, d in rows if i is not None and i < oid and d is not None]
        assert got[oid] == (max(earlier) if earlier else None)
