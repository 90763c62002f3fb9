"""Schemas of the source tables and of the warehouse tables.

Ids are ``BIGINT``; money is ``DECIMAL(19,4)`` everywhere and never a float.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_SIMPLE = {"BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DATE": DateType()}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", name)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[name]


def ddl(ddl: str) -> StructType:
    """A nullable StructType from ``"name TYPE, ..."`` (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, type_name = part.split()
        fields.append(StructField(name, _type(type_name), True))
    return StructType(fields)


CUSTOMER = ddl(
    "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, phone_number STRING, "
    "address STRING, city STRING, state STRING, zip_code STRING"
)
PRODUCT = ddl(
    "product_id BIGINT, product_name STRING, product_description STRING, product_category STRING, "
    "product_brand STRING, product_price DECIMAL(19,4), product_quantity INT"
)
ORDERS = ddl(
    "order_id BIGINT, customer_id BIGINT, order_date DATE, order_status STRING, "
    "shipping_address STRING, billing_address STRING"
)
ORDER_ITEMS = ddl(
    "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, product_name STRING, "
    "product_price DECIMAL(19,4), quantity INT"
)
DUMP_LINES = ddl("line_no BIGINT, statement STRING")
LINE_DELIVERIES = StructType([*ORDER_ITEMS.fields, StructField("delivery_no", LongType())])
CSV_LINES = ddl("file_name STRING, line_no BIGINT, line STRING")

CUSTOMER_DIM = ddl(
    "customer_id BIGINT, full_name STRING, phone_number STRING, email STRING, address STRING"
)
PRODUCT_DIM = ddl(
    "product_id BIGINT, product_name STRING, product_brand STRING, product_category STRING, "
    "product_price DECIMAL(19,4)"
)
ORDER_DIM = ddl(
    "order_id BIGINT, order_date DATE, customer_id BIGINT, product_id BIGINT, order_status STRING, "
    "product_price DECIMAL(19,4), quantity INT"
)
DATE_DIM = ddl(
    "date DATE, day INT, month INT, quarter INT, year INT, month_name STRING, dayName STRING, "
    "dayOfWeek INT, dayOfMonth INT"
)
SALES_FACT = ddl(
    "date DATE, order_id BIGINT, product_id BIGINT, customer_id BIGINT, total_amount DECIMAL(19,4)"
)

SALES_ROLLUP = ddl(
    "date DATE, quarter INT, product_category STRING, product_brand STRING, line_count BIGINT, total_amount DECIMAL(29,4)"
)
DAILY_SALES = ddl("date DATE, total_amount DECIMAL(29,4), line_count BIGINT")

SOURCE_SCHEMAS = {
    "customer": CUSTOMER,
    "product": PRODUCT,
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "line_deliveries": LINE_DELIVERIES,
    "dump_lines": DUMP_LINES,
    "csv_lines": CSV_LINES,
}

WAREHOUSE_SCHEMAS = {
    "customer_dim": CUSTOMER_DIM,
    "product_dim": PRODUCT_DIM,
    "order_dim": ORDER_DIM,
    "date_dim": DATE_DIM,
    "sales_fact": SALES_FACT,
}


def conform(df, schema: StructType):
    """Select ``schema``'s columns by name, cast to its types, in its order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
