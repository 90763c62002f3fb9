"""Streams: lines arriving in several files, late lines, restarts and repeated files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators import calendar as cal
from ledgerlake.operators import dimensions as dims
from ledgerlake.plans import report
from ledgerlake.plans.warehouse import build_warehouse
from ledgerlake.sources import csv_drop
from ledgerlake.streaming import deliveries
from ledgerlake.streaming import sales as sales_stream
from ledgerlake.streaming.sources import read_stream
from tests import fixtures


def _bag(df):
    return sorted(map(tuple, df.collect()))


def _arrive(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def test_fact_append_and_daily_totals_over_late_arrivals(spark, scratch):
    src = fixtures.sources(spark)
    wh = build_warehouse(spark, src)
    items = fixtures.order_items()
    landing = f"{scratch}/landing"
    # Later-dated lines arrive first; the early (and one repeated) lines arrive afterwards.
    _arrive(spark, [r for r in items if r[1] in (102, 103, 999)], schemas.ORDER_ITEMS, landing, "part-1")
    cal.date_dim(spark).write.parquet(f"{scratch}/calendar")
    pdim, cdim = dims.product_dim(src.product), dims.customer_dim(src.customer)

    def run():
        lines = read_stream(spark, landing, schemas.ORDER_ITEMS)
        q1 = sales_stream.start_fact_append(spark, lines, src.orders, pdim, cdim, f"{scratch}/calendar", f"{scratch}/out", f"{scratch}/ck1")
        q1.awaitTermination()
        q2 = sales_stream.start_daily_sales(spark, read_stream(spark, landing, schemas.ORDER_ITEMS), src.orders, pdim, cdim, f"{scratch}/daily", f"{scratch}/ck2")
        q2.awaitTermination()

    run()
    _arrive(spark, [r for r in items if r[1] not in (102, 103, 999)], schemas.ORDER_ITEMS, landing, "part-2")
    run()
    run()  # a restart with nothing new changes nothing
    assert _bag(sales_stream.read_fact(spark, f"{scratch}/out")) == _bag(wh.sales_fact)
    lines = report.sales_detail(wh.sales_fact, wh.product_dim, wh.customer_dim, wh.date_dim)
    assert _bag(sales_stream.read_daily_sales(spark, f"{scratch}/daily")) == _bag(report.daily_sales(lines))
    added = sales_stream.read_calendar(spark, f"{scratch}/calendar", f"{scratch}/out").where(F.col("quarter").isNull())
    assert [r["date"] for r in added.collect()] == [dt.date(2023, 2, 10)]


def test_csv_drop_stream_loads_each_file_once(spark, scratch):
    # Made-up delivery files for the test.
    header = "product_id,product_name,product_description,product_category,product_brand,product_price,product_quantity"
    f1 = [("d1/products.csv", 1, header), ("d1/products.csv", 2, "1,Lamp,A lamp.,Home,Acme,20.00,3")]
    f2 = [("d2/products.csv", 1, header), ("d2/products.csv", 2, "2,Rug,A rug.,Home,Crest,50.00,1")]
    landing = f"{scratch}/landing"
    _arrive(spark, f1 + f1, schemas.CSV_LINES, landing, "a")  # delivered twice in one batch

    def run():
        deliveries.start_csv_drop_ingest(spark, read_stream(spark, landing, schemas.CSV_LINES), f"{scratch}/out", f"{scratch}/ck").awaitTermination()

    run()
    _arrive(spark, f1 + f2, schemas.CSV_LINES, landing, "b")  # d1 delivered again with d2
    run()
    status = {(r["folder"], r["table_name"]): (r["status"], r["row_count"]) for r in deliveries.csv_drop_status(spark, f"{scratch}/out").collect()}
    assert status[("d1", "product")] == ("loaded", 1) and status[("d2", "product")] == ("loaded", 1)
    assert status[("d1", "orders")] == ("missing", 0)
    assert spark.read.parquet(f"{scratch}/out/product").count() == 2
    batch = {(r["folder"], r["table_name"]): (r["status"], r["row_count"]) for r in csv_drop.delivery_manifest(spark.createDataFrame(f1 + f2, schemas.CSV_LINES)).collect()}
    assert status == batch


def test_csv_records_wait_for_a_header_that_comes_later(spark, scratch):
    # Made-up delivery file for the test: its parts come in three batches, the header in the second.
    header = ("d/products.csv", 1, "product_id,product_name,product_description,product_category,product_brand,product_price,product_quantity")
    records = [("d/products.csv", i, f"{i},Lamp,A lamp.,Home,Acme,20.00,3") for i in range(2, 8)]
    landing = f"{scratch}/landing"
    for name, part in (("a", records[:2]), ("b", [records[2], header]), ("c", records[1:])):
        _arrive(spark, part, schemas.CSV_LINES, landing, name)
        stream = read_stream(spark, landing, schemas.CSV_LINES)
        deliveries.start_csv_drop_ingest(spark, stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    loaded = spark.read.parquet(f"{scratch}/out/product").drop("batch_id")
    whole = csv_drop.read_delivered(spark.createDataFrame([header, *records], schemas.CSV_LINES), "products.csv", schemas.PRODUCT)
    assert _bag(loaded) == _bag(whole) and loaded.count() == 6


def test_an_unreadable_table_is_an_error_and_a_missing_one_is_empty(spark, scratch):
    from ledgerlake.streaming.sources import read_batches

    assert read_batches(spark, scratch, "nothing", schemas.DATE_DIM).count() == 0
    os.makedirs(f"{scratch}/broken/batch_id=0")
    with open(f"{scratch}/broken/batch_id=0/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_batches(spark, scratch, "broken", schemas.DATE_DIM).count()


def test_replayed_batch_keeps_its_calendar_dates(spark, scratch):
    """A batch run twice (as after a failure) writes the same fact rows and added dates."""
    from ledgerlake.streaming.sources import read_batches

    src = fixtures.sources(spark)
    cal.date_dim(spark).write.parquet(f"{scratch}/calendar")
    pdim, cdim = dims.product_dim(src.product), dims.customer_dim(src.customer)
    lines = spark.createDataFrame(fixtures.order_items(), schemas.ORDER_ITEMS)
    facts = sales_stream.fact_rows(lines, src.orders, pdim, cdim)
    # Two fresh checkpoints over the same arrival: batch 0 runs twice, as a replay would.
    landing = f"{scratch}/landing"
    _arrive(spark, fixtures.order_items(), schemas.ORDER_ITEMS, landing, "a")
    for ck in ("ck1", "ck2"):
        q = sales_stream.start_fact_append(
            spark, read_stream(spark, landing, schemas.ORDER_ITEMS), src.orders, pdim, cdim,
            f"{scratch}/calendar", f"{scratch}/out", f"{scratch}/{ck}",
        )
        q.awaitTermination()
    added = read_batches(spark, f"{scratch}/out", "calendar_added", schemas.DATE_DIM).collect()
    assert [r["date"] for r in added] == [dt.date(2023, 2, 10)]
    assert _bag(sales_stream.read_fact(spark, f"{scratch}/out")) == _bag(facts)
