"""Raw deliveries: CSV drops, INSERT dumps and CSV staging."""

import datetime as dt
from decimal import Decimal

from ledgerlake import schemas
from ledgerlake.sources import csv_drop


def test_csv_records_bind_by_header_name(spark):
    # Made-up delivery: the second file lists its columns in another order and
    # holds a quoted line break, a doubled quote and a missing-value token.
    rows = [
        ("a/orders.csv", 1, "order_id,customer_id,order_date,order_status,shipping_address,billing_address"),
        ("a/orders.csv", 2, '1,7,2021-03-04,Shipped,"1 Road, Town",N/A'),
        ("b/orders.csv", 1, "billing_address,order_status,order_id,shipping_address,order_date,customer_id"),
        ("b/orders.csv", 2, '"2 ""Elm""\nStreet", pending ,2,  3 Lane ,05/06/2022,8'),
        ("b/orders.csv", 3, ",Shipped,3,x,,9"),
        ("b/orders.csv", 3, ",Shipped,3,x,,9"),  # a copy of the same record
    ]
    df = spark.createDataFrame(rows, schemas.CSV_LINES)
    rows_out = csv_drop.read_delivered(df, "orders.csv", schemas.ORDERS).collect()
    assert len(rows_out) == 3
    got = {r["order_id"]: r for r in rows_out}
    assert got[1]["shipping_address"] == "1 Road, Town"
    assert got[1]["billing_address"] is None
    assert got[1]["order_date"] == dt.date(2021, 3, 4)
    assert got[2]["billing_address"] == '2 "Elm"\nStreet'
    assert got[2]["order_status"] == " pending "
    assert got[2]["shipping_address"] == "  3 Lane "
    assert got[2]["order_date"] == dt.date(2022, 5, 6)
    assert got[2]["customer_id"] == 8
    assert got[3]["billing_address"] is None and got[3]["order_date"] is None


def test_ingest_reports_missing_files(spark, scratch):
    # Made-up delivery folder holding only two of the four files.
    rows = [
        ("f1/products.csv", 1, "product_id,product_name,product_description,product_category,product_brand,product_price,product_quantity"),
        ("f1/products.csv", 2, "1,Lamp,A lamp.,Home,Acme,20.00 ,3"),
        ("f1/customers.csv", 1, "customer_id,first_name,last_name,email,phone_number,address,city,state,zip_code"),
        ("f1/customers.csv", 2, "5,Ann,Lee,a@x.test,555,1 Rd,Town,ST,00123"),
    ]
    df = spark.createDataFrame(rows, schemas.CSV_LINES)
    out = {(r["table_name"]): (r["status"], r["row_count"]) for r in csv_drop.ingest_csv_drop(df, scratch).collect()}
    assert out == {"product": ("loaded", 1), "customer": ("loaded", 1), "orders": ("missing", 0), "order_items": ("missing", 0)}
    cust = spark.read.parquet(f"{scratch}/customer").collect()
    assert cust[0]["zip_code"] == "00123"
    prod = spark.read.parquet(f"{scratch}/product").collect()
    assert prod[0]["product_price"] == Decimal("20.0000")


def test_csv_sink_round_trip(spark, scratch):
    # Made-up values with separators, quotes, line breaks, padding and leading zeros.
    rows = [
        (1, " Ann, Lee ", "007", 'say "hi"', "1 Road\nTown"),
        (2, "Bo", "0123", "b@x.test", "NA"),
    ]
    df = spark.createDataFrame(rows, schemas.CUSTOMER_DIM)
    csv_drop.write_csv(df, f"{scratch}/csv")
    back = csv_drop.read_csv(spark, f"{scratch}/csv", schemas.CUSTOMER_DIM)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_a_wide_csv_file_loads_in_full(spark):
    # Made-up delivery file for the test, with the order columns last.
    names = [f"extra_{i}" for i in range(30)] + [f.name for f in schemas.ORDERS.fields]
    values = ["x"] * 30 + ["7", "8", "2021-02-03", "Shipped", '"a, b"', "c"]
    lines = spark.createDataFrame([("d/orders.csv", 1, ",".join(names)), ("d/orders.csv", 2, ",".join(values))], schemas.CSV_LINES)
    row = csv_drop.read_delivered(lines, "orders.csv", schemas.ORDERS).first()
    assert tuple(row) == (7, 8, dt.date(2021, 2, 3), "Shipped", "a, b", "c")
