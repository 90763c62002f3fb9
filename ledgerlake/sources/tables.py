"""Typed access to the shop's operational source tables.

The four operational tables (customers, product catalogue, orders and order
lines) plus the two raw deliveries (an ``INSERT`` dump and CSV drop files)
live as one Parquet data set each under a base directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schemas

# Source name -> Parquet data set name under the base directory.
TABLE_FILES = {
    "customer": "shop_customers",
    "product": "products",
    "orders": "shop_orders",
    "order_items": "order_lines",
    "line_deliveries": "line_deliveries",
    "dump_lines": "dump_lines",
    "csv_lines": "csv_lines",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table, projected to its declared column order.

    The declared schema is given to the reader: Parquet binds columns by
    name, so a source with extra columns or another column order still yields
    the library's layout, and no file footer has to be read to infer a
    schema. Column pruning and filter push-down then apply to every later step.
    """
    data_set = TABLE_FILES.get(name, name)
    path = f"{base_dir.rstrip('/')}/{data_set}.parquet"
    schema = schemas.SOURCE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The four operational tables as they arrive, before any cleaning."""

    customer: DataFrame
    product: DataFrame
    orders: DataFrame
    order_items: DataFrame


def read_sources(spark: SparkSession, base_dir: str) -> Sources:
    return Sources(
        customer=read_table(spark, base_dir, "customer"),
        product=read_table(spark, base_dir, "product"),
        orders=read_table(spark, base_dir, "orders"),
        order_items=read_table(spark, base_dir, "order_items"),
    )
