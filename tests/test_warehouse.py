"""The daily refresh: publish, rerun, and refuse bad keys."""

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs, schemas
from ledgerlake.operators.fact import KeyCheckError, check_fact_keys, fact_key_violations
from ledgerlake.plans.warehouse import DuplicateKeyError, build_warehouse, published_counts, read_published, refresh_warehouse
from ledgerlake.sources import csv_drop
from ledgerlake.sources.tables import Sources, read_table
from tests import fixtures


def test_refresh_twice_publishes_identical_tables(spark, scratch):
    src = fixtures.sources(spark)
    first = {r["table_name"]: r["row_count"] for r in refresh_warehouse(spark, src, scratch).collect()}
    assert first == {"customer_dim": 2, "product_dim": 3, "order_dim": 7, "date_dim": 731, "sales_fact": 5}
    tables_1 = {k: sorted(map(tuple, v.collect())) for k, v in read_published(spark, scratch).items()}
    second = {r["table_name"]: r["row_count"] for r in refresh_warehouse(spark, src, scratch).collect()}
    assert second == first
    tables_2 = {k: sorted(map(tuple, v.collect())) for k, v in read_published(spark, scratch).items()}
    assert tables_1 == tables_2


def test_duplicate_keys_fail_and_keep_previous_version(spark, scratch):
    src = fixtures.sources(spark)
    refresh_warehouse(spark, src, scratch)
    dup = Sources(src.customer.unionByName(src.customer.where("customer_id = 1")), src.product, src.orders, src.order_items)
    with pytest.raises(DuplicateKeyError):
        refresh_warehouse(spark, dup, scratch)
    counts = {r["table_name"]: r["row_count"] for r in published_counts(spark, scratch).collect()}
    assert counts["customer_dim"] == 2


def test_key_check_counts_and_raises(spark):
    wh = build_warehouse(spark, fixtures.sources(spark))
    v = {r["constraint"]: r["violations"] for r in fact_key_violations(wh.sales_fact, wh.base_calendar, wh.customer_dim, wh.product_dim).collect()}
    assert v == {"date": 1, "customer_id": 0, "product_id": 0}
    check_fact_keys(wh.sales_fact, wh.date_dim, wh.customer_dim, wh.product_dim)
    with pytest.raises(KeyCheckError):
        check_fact_keys(wh.sales_fact, wh.date_dim, wh.customer_dim.where(F.col("customer_id") != 1), wh.product_dim)


def test_reports_over_the_published_warehouse_match_the_sources(spark, sf0001, scratch):
    from ledgerlake.plans import report
    from ledgerlake.plans.report import SalesFilter
    from ledgerlake.sources.tables import read_sources
    from tests.compare import as_bag

    refresh_warehouse(spark, read_sources(spark, sf0001), scratch)
    flt = SalesFilter(start="2021-01-01", end="2022-06-30")
    stored = jobs.published_lines(spark, scratch, flt)
    built = jobs.selected_lines(spark, sf0001, flt)
    assert as_bag(stored.collect()) == as_bag(built.collect())
    assert as_bag(report.monthly_sales(stored).collect()) == as_bag(report.monthly_sales(built).collect())


def test_csv_deliveries_reach_the_category_report(spark, scratch):
    # Made-up delivery files for the test, sold in 2023.
    files = {
        "customers.csv": ["customer_id,first_name,last_name,email,phone_number,address,city,state,zip_code", "5,Ida,Moor,i@example.com,1,1 Way,Ton,ME,00123"],
        "products.csv": ["product_id,product_name,product_description,product_category,product_brand,product_price,product_quantity", "1,Lamp,A lamp.,Home,Acme,20.00,3"],
        "orders.csv": ["order_id,customer_id,order_date,order_status,shipping_address,billing_address", "7,5,05/20/2023,Shipped,a,b"],
        "order-items.csv": ["order_item_id,order_id,product_id,product_name,product_price,quantity", "1,7,1,Lamp,19.50,2"],
    }
    lines = [(f"d/{name}", i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    spark.createDataFrame(lines, schemas.CSV_LINES).write.parquet(f"{scratch}/csv_lines.parquet")
    root = f"{scratch}/warehouse"
    for _ in range(2):  # the second run replaces the first
        rows = jobs.warehouse_from_csv(spark, scratch, root=root).collect()
        assert [(r["quarter"], r["product_category"], float(r["total_amount"])) for r in rows] == [(2, "Home", 39.0)]
    stored = jobs.stored_report(spark, root).where("dataset = 'brand'").first()
    assert (stored["label"], stored["line_count"]) == ("Acme", 1)
    assert jobs.warehouse_from_csv(spark, scratch, calendar_end="2022-12-31").count() == 0

    # The same customer again, without a last name: cleaning would drop the row, the key is still taken.
    again = [("e/customers.csv", 1, files["customers.csv"][0]), ("e/customers.csv", 2, "5,Ida,,i@example.com,1,1 Way,Ton,ME,00123")]
    spark.createDataFrame(again, schemas.CSV_LINES).write.mode("append").parquet(f"{scratch}/csv_lines.parquet")
    with pytest.raises(DuplicateKeyError):
        jobs.warehouse_from_csv(spark, scratch, root=root)


def test_loads_add_to_standing_tables(spark, sf0001, scratch):
    for job, table in ((jobs.ingest_csv_drop, "customer"), (jobs.load_insert_dump, "orders")):
        root, rows = f"{scratch}/{job.__name__}", []
        for _ in range(2):
            job(spark, sf0001, root=root)
            rows.append(spark.read.parquet(f"{root}/{table}").count())
        assert rows[1] == 2 * rows[0] > 0
    for _ in range(2):
        dropped = {r["step"]: r["dropped_rows"] for r in jobs.cleaning_rejects(spark, sf0001, root=f"{scratch}/rejects").collect()}
    assert spark.read.parquet(f"{scratch}/rejects/*/customer_dim").count() == 2 * dropped["customer_dim"] > 0


def test_csv_deliveries_are_read_once(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "csv_lines")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    csv_drop.ingest_csv_drop(lines.mapInArrow(counted, lines.schema), scratch).collect()
    assert seen.value == lines.count()
