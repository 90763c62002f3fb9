"""Ranks, baskets, forecasts, customer versions, changed dates and late lines on small, made-up sales."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs, schemas
from ledgerlake.operators import dimensions as dims
from ledgerlake.operators.ranks import rows_below
from ledgerlake.plans import baskets, changes, customers, forecast, history
from ledgerlake.streaming import lateness
from ledgerlake.streaming.sources import read_stream
from tests.fixtures import order_items, sources

D = Decimal


def fact(spark, rows):
    return spark.createDataFrame(rows, schemas.SALES_FACT)


@pytest.mark.parametrize("block", [3, 1000])
def test_rows_below_counts_ties_once_and_spans_blocks(spark, block):
    values = [random.Random(1).randrange(40) for _ in range(300)] + [7] * 200
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v int")
    found = {r["v"]: r["n"] for r in rows_below(df, "v", "n", block_values=block).collect()}
    assert found == {v: sum(x < v for x in values) for v in set(values)}


@pytest.mark.parametrize("block", [1, 4, 500])
def test_pairs_of_a_very_large_order(spark, block):
    held = {1: range(60), 2: [3, 5], 3: [5], 4: [3, 5, 3], 5: [900]}
    day, money = dt.date(2022, 1, 1), D("1.0000")
    rows = [(day, order, product, 1, money) for order, products in held.items() for product in products]
    pairs, single = Counter(), Counter()
    for products in map(sorted, map(set, held.values())):
        single.update(products)
        pairs.update((a, b) for i, a in enumerate(products) for b in products[i + 1 :])
    found = baskets.products_bought_together(spark, fact(spark, rows), block=block).collect()
    assert len(found) == len(pairs)
    for r in found:
        a, b, n = r["product_a"], r["product_b"], r["orders_together"]
        assert (n, r["orders_a"], r["orders_b"]) == (pairs[a, b], single[a], single[b])
        assert r["lift"] == pytest.approx(n * 5 / (single[a] * single[b]))


def test_an_order_of_5000_products_is_spread_over_tasks(spark):
    rows = spark.range(5000).select(F.current_date().alias("date"), F.lit(1).cast("long").alias("order_id"), F.col("id").alias("product_id"))
    found = baskets.products_bought_together(spark, rows)
    assert found.count() == 5000 * 4999 // 2


def test_empty_facts_give_empty_results(spark, scratch):
    none = fact(spark, [])
    products = spark.createDataFrame([], schemas.PRODUCT_DIM)
    assert customers.customer_scores(spark, none).count() == 0
    assert customers.cohort_retention(none).count() == 0
    assert baskets.products_bought_together(spark, none).count() == 0
    assert forecast.sales_forecast(spark, none, products).count() == 0
    assert changes.DatedFact(spark, scratch).refresh(none).count() == 0


def monthly_fact(spark, months, amount):
    start = dt.date(2020, 1, 15)
    rows = []
    for n in range(months):
        day = dt.date(start.year + n // 12, 1 + n % 12, 15)
        rows += [(day, n, product, 1, D(amount(product, n))) for product in (1, 2)]
    products = spark.createDataFrame([(1, "a", "b", "Home", D(1)), (2, "a", "b", "Office", D(1))], schemas.PRODUCT_DIM)
    return fact(spark, rows), products


def test_a_seasonal_series_is_forecast_exactly(spark):
    sales, products = monthly_fact(spark, 36, lambda product, n: product * (100 if n % 12 == 11 else 10))
    rows = sorted(forecast.sales_forecast(spark, sales, products).collect())
    assert len(rows) == 12
    for r in rows:
        expected = (1 if r["product_category"] == "Home" else 2) * (100 if r["month_end"].month == 12 else 10)
        assert r["forecast_amount"] == pytest.approx(expected)
        assert r["actual_amount"] == (expected if r["month_end"] <= dt.date(2022, 12, 31) else None)


@pytest.mark.parametrize("months", [1, 2, 5, 13])
def test_short_histories_are_forecast_too(spark, months):
    sales, products = monthly_fact(spark, months, lambda product, n: 7)
    rows = forecast.sales_forecast(spark, sales, products).collect()
    assert len(rows) == 12 and all(r["forecast_amount"] >= 0 for r in rows)
    coming = [r["forecast_amount"] for r in rows if r["actual_amount"] is None]
    assert coming == pytest.approx([7] * 6)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_beat_last_years_month(spark, data_root, scale):
    w = jobs.warehouse(spark, f"{data_root}/{scale}")
    past = [r for r in forecast.sales_forecast(spark, w.sales_fact, w.product_dim).collect() if r["actual_amount"] is not None]
    sold = w.sales_fact.join(w.product_dim, "product_id").groupBy("product_category", F.last_day("date").alias("month_end"))
    sold = {(r[0], r[1]): r[2] for r in sold.agg(F.sum("total_amount")).collect()}
    error = sum(abs(r["forecast_amount"] - float(r["actual_amount"])) for r in past)
    naive = 0
    for r in past:
        last_year = (r["month_end"] + dt.timedelta(1)).replace(year=(r["month_end"] + dt.timedelta(1)).year - 1) - dt.timedelta(1)
        assert r["actual_amount"] == sold.get((r["product_category"], r["month_end"]), 0)
        naive += abs(float(sold.get((r["product_category"], last_year), 0)) - float(r["actual_amount"]))
    assert error < naive


def person(key, address, phone="1"):
    return (key, f"Name {key}", phone, f"{key}@mail.test", address)


def test_versions_follow_the_extracts_and_take_their_sales(spark, scratch):
    stored = history.CustomerHistory(spark, scratch)
    days = [dt.date(2021, 1, 1), dt.date(2022, 1, 1), dt.date(2023, 1, 1)]
    extracts = [[person(1, "a"), person(2, "a", None)], [person(1, "b"), person(3, "a")], [person(1, "a"), person(2, "a", None), person(3, "a")]]
    for day, rows in zip(days, extracts):
        for _ in range(2):
            stored.add_extract(spark.createDataFrame(rows, schemas.CUSTOMER_DIM), day)
    with pytest.raises(ValueError):
        stored.add_extract(spark.createDataFrame(extracts[0], schemas.CUSTOMER_DIM), days[0])
    sales = [(1, dt.date(2020, 5, 5)), (1, dt.date(2021, 12, 31)), (1, dt.date(2022, 1, 1)), (1, dt.date(2024, 1, 1)), (3, dt.date(2020, 1, 1))]
    rows = history.sales_by_version(stored.versions(), fact(spark, [(day, 1, 1, key, D("2.5")) for key, day in sales])).collect()
    found = sorted((r["customer_id"], r["valid_from"], r["valid_to"], r["address"], r["line_count"], r["total_amount"]) for r in rows)
    eve = dt.timedelta(1)
    assert found == [
        (1, days[0], days[1] - eve, "a", 2, D("5")),
        (1, days[1], days[2] - eve, "b", 1, D("2.5")),
        (1, days[2], None, "a", 1, D("2.5")),
        (2, days[0], None, "a", 0, D("0")),
        (3, days[1], None, "a", 1, D("2.5")),
    ]


def test_only_changed_dates_are_rebuilt(spark, scratch):
    def day(n):
        return dt.date(2022, 1, n)

    old = [(day(1), 1, 1, 1, D(5)), (day(2), 2, 1, 1, D(5)), (day(3), 3, 1, 1, D(5)), (day(4), 4, 1, 1, D(5)), (day(5), 5, 1, 1, D(5))]
    new = [old[0], old[1], old[1], (day(3), 3, 2, 1, D(5)), (day(6), 4, 1, 1, D(5)), old[4]]
    stored = changes.DatedFact(spark, scratch)
    assert stored.read().count() == 0
    assert stored.refresh(fact(spark, old)).count() == 5
    runs = {r["date"]: r["run"] for r in stored.days().collect()}
    changed = sorted(map(tuple, stored.refresh(fact(spark, new)).collect()))
    assert changed == [
        (day(2), 1, 2, D(5), D(10)), (day(3), 1, 1, D(5), D(5)), (day(4), 1, 0, D(5), D(0)), (day(6), 0, 1, D(0), D(5)),
    ]
    assert Counter(map(tuple, stored.read().collect())) == Counter(new)
    after = {r["date"]: r["run"] for r in stored.days().collect()}
    assert {d for d in runs if after[d] == runs[d]} == {day(1), day(5)}
    assert stored.refresh(fact(spark, new)).count() == 0


@pytest.mark.parametrize("per_batch", [1, None])
def test_late_lines_survive_a_restart(spark, scratch, per_batch):
    src = sources(spark)
    deliveries = {1: [3, 8], 2: [1, 4], 3: [2], 4: [8], 5: [5, 1, 2]}
    lines = {r[0]: r for r in order_items()}

    def deliver(numbers):
        for n in numbers:
            rows = spark.createDataFrame([(*lines[i], n) for i in deliveries[n]], schemas.LINE_DELIVERIES)
            rows.coalesce(1).write.parquet(f"{scratch}/in/{n}")
        arrived = read_stream(spark, f"{scratch}/in", schemas.LINE_DELIVERIES, files_per_batch=per_batch)
        lateness.start_late_lines(
            spark, arrived, src.orders, dims.product_dim(src.product), dims.customer_dim(src.customer), f"{scratch}/out", f"{scratch}/progress"
        ).awaitTermination()

    deliver([1, 2])
    deliver([3])
    deliver([])
    deliver([4, 5])
    april, january = dt.date(2021, 4, 1), dt.date(2022, 1, 15)
    found = sorted(map(tuple, lateness.read_late_lines(spark, f"{scratch}/out").collect()))
    assert found == [
        (1, 1, None, 0, None),
        (2, 2, april, 1, 60),
        (3, 1, january, 1, 349),
        (4, 0, january, 0, None),
        (5, 3, january, 2, 349),
    ]


def test_orders_are_read_once_however_many_deliveries_arrive_together(spark, scratch):
    src, read = sources(spark), spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(order_id):
        read.add(1)
        return order_id

    orders = src.orders.withColumn("order_id", seen.asNondeterministic()("order_id"))
    rows = [(*line, number) for number, line in enumerate(order_items(), 1)]
    spark.createDataFrame(rows, schemas.LINE_DELIVERIES).coalesce(1).write.parquet(f"{scratch}/in/1")
    arrived = read_stream(spark, f"{scratch}/in", schemas.LINE_DELIVERIES)
    lateness.start_late_lines(
        spark, arrived, orders, dims.product_dim(src.product), dims.customer_dim(src.customer), f"{scratch}/out", f"{scratch}/progress"
    ).awaitTermination()
    assert lateness.read_late_lines(spark, f"{scratch}/out").count() == len(rows)
    assert read.value == src.orders.count()
