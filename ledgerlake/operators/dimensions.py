"""Cleaning steps that turn raw source tables into warehouse dimensions.

Every step is a narrow ``DataFrame -> DataFrame`` transformation except the
order-line join, which shuffles both sides once on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import normalize_missing, strip, title_case

ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status", "shipping_address", "billing_address")
LINE_COLUMNS = ("order_item_id", "order_id", "product_id", "product_name", "product_price", "quantity")


def all_present(df: DataFrame, columns=None) -> Column:
    """True when none of ``columns`` (default: all of ``df``) is null or NaN."""
    cols = list(columns) if columns is not None else df.columns
    checks = []
    for name in cols:
        q = "`" + name.replace("`", "``") + "`"
        dtype = df.schema[name].dataType.typeName()
        checks.append(f"({q} IS NOT NULL AND NOT isnan({q}))" if dtype in ("double", "float") else f"{q} IS NOT NULL")
    return F.expr(" AND ".join(checks) or "true")


def customer_dim(customers: DataFrame, required=None) -> DataFrame:
    """Customer dimension from the raw customer table.

    Missing-value tokens become null; a customer with a null in any column of
    ``required`` (default: all nine, even those not kept) is dropped. Names
    are stripped of Unicode whitespace and title-cased per run of letters,
    ``full_name`` is ``first + ' ' + last``, and the email is stripped and
    lower-cased. Phone and address are copied unchanged.
    """
    clean = normalize_missing(customers)
    clean = clean.where(all_present(clean, required))
    return clean.select(
        "customer_id",
        F.concat(title_case(strip("first_name")), F.lit(" "), title_case(strip("last_name"))).alias("full_name"),
        "phone_number",
        F.lower(strip("email")).alias("email"),
        "address",
    )


def product_dim(products: DataFrame, required=None) -> DataFrame:
    """Product dimension: complete catalogue rows, five columns, text untouched."""
    clean = normalize_missing(products)
    clean = clean.where(all_present(clean, required))
    return clean.select("product_id", "product_name", "product_brand", "product_category", "product_price")


def extract_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders joined to their lines (inner equi-join on ``order_id``), before cleaning.

    Orders without lines and lines without an order drop out; repeated rows on
    either side stay repeated. ``order_id`` appears once.
    """
    return orders.select(*ORDER_COLUMNS).join(lines.select(*LINE_COLUMNS), "order_id", "inner").select(
        *ORDER_COLUMNS, *[c for c in LINE_COLUMNS if c != "order_id"]
    )


def order_dim(orders: DataFrame, lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Order-line dimension: joined order lines with no missing value in any source column.

    A joined row holds a null exactly when one of its two source rows does, so
    the null filter runs on each side before the join: the same rows survive,
    and incomplete rows never reach the shuffle. ``carry`` names further columns
    of the lines to keep, which may be missing.
    """
    o = normalize_missing(orders.select(*ORDER_COLUMNS))
    o = o.where(all_present(o))
    li = normalize_missing(lines.select(*LINE_COLUMNS, *carry))
    li = li.where(all_present(li, LINE_COLUMNS)).select(
        "order_id", "product_id", F.col("product_price").alias("line_price"), "quantity", *carry
    )
    return o.join(li, "order_id", "inner").select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "order_status",
        F.col("line_price").alias("product_price"),
        "quantity",
        *carry,
    )
