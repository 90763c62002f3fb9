"""Recommendations on made-up purchases with two tastes."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.plans.recommend import product_recommendations

DAY, MONEY = dt.date(2022, 6, 1), Decimal("1.0000")


def sales(spark, purchases):
    return spark.createDataFrame([(day, i, product, customer, MONEY) for i, (day, customer, product) in enumerate(purchases)], schemas.SALES_FACT)


def test_customers_get_unbought_products_of_their_own_taste(spark):
    draw = random.Random(3)
    # Even customers buy from 100-119 and odd ones from 200-219, smaller ids more often; one buys all of 100-119.
    rows = [(DAY, c, 100 + 100 * (c % 2) + min(draw.randrange(20), draw.randrange(20))) for c in range(120) for _ in range(8)]
    rows += [(DAY, 1000, p) for p in range(100, 120)] + [(DAY, 2, 100)] * 50
    bought = {(c, p) for _, c, p in rows}
    found = product_recommendations(spark, sales(spark, rows), count=5).collect()
    lists = {}
    for r in sorted(found):
        lists.setdefault(r["customer_id"], []).append((r["rank"], r["product_id"]))
    assert set(lists) == {c for c, _ in bought}
    for customer, ranked in lists.items():
        assert [rank for rank, _ in ranked] == [1, 2, 3, 4, 5]
        products = [p for _, p in ranked]
        assert len(set(products)) == 5 and not any((customer, p) in bought for p in products)
        own = range(200, 220) if customer % 2 or customer == 1000 else range(100, 120)  # 1000 has no other left
        assert all(p in own for p in products)
    buyers = {p: sum((c, p) in bought for c in [*range(0, 120, 2), 1000]) for p in range(100, 120)}
    best = sorted((p for p in buyers if (4, p) not in bought), key=lambda p: (-buyers[p], p))[:5]
    assert [p for _, p in lists[4]] == best


def test_lists_are_shorter_only_where_products_run_out(spark):
    rows = [(DAY, 1, 7), (DAY, 1, 8), (DAY, 2, 7), (DAY, -3, 8), (DAY, -3, 9), (dt.date(2022, 9, 1), 2, 50)]
    found = product_recommendations(spark, sales(spark, rows), hold_back_days=30)
    assert {(r["customer_id"], r["product_id"]) for r in found.collect()} == {(1, 9), (2, 8), (2, 9), (-3, 7)}
    assert product_recommendations(spark, sales(spark, rows).where(F.lit(False))).collect() == []
