"""The sales fact: priced order lines whose product and customer survived cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"


class KeyCheckError(ValueError):
    """Raised when fact rows point at keys missing from a dimension."""


def line_amount(quantity="quantity", price="product_price"):
    """Quantity times the line's own unit price, exact, as ``DECIMAL(19,4)``.

    With ANSI mode (Spark's default) an amount that does not fit raises an
    error instead of wrapping or turning null.
    """
    return (F.col(quantity) * F.col(price)).cast(MONEY)


def sales_fact(order_dim: DataFrame, product_dim: DataFrame, customer_dim: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per order line whose product and customer are in their dimensions.

    Both lookups are semi-joins on the key alone: no dimension column is
    carried through the shuffle, and a repeated order line stays repeated.
    Adaptive execution turns either join into a broadcast when the dimension
    turns out small at run time, and splits a hot product or customer key
    across tasks when it does not. ``carry`` names further columns of
    ``order_dim`` to keep.
    """
    kept = order_dim.join(product_dim.select("product_id"), "product_id", "left_semi").join(
        customer_dim.select("customer_id"), "customer_id", "left_semi"
    )
    return kept.select(
        F.col("order_date").alias("date"),
        "order_id",
        "product_id",
        "customer_id",
        line_amount().alias("total_amount"),
        *carry,
    )


def _violations(per_keys: DataFrame, column: str, dim: DataFrame, dim_key: str, broadcast_dim: bool) -> DataFrame:
    # Fact rows per key, from the shared per-key-triple counts: a hot key is
    # one row per task long before anything is joined.
    per_key = per_keys.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum("n").alias("n"))
    keys = dim.select(F.col(dim_key).alias(column))
    if broadcast_dim:
        keys = F.broadcast(keys)
    missing = per_key.join(keys, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(column).alias("constraint"), "violations"
    )


def fact_key_violations(fact: DataFrame, calendar: DataFrame, customer_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Fact rows whose date, customer or product has no equal key in its dimension.

    Exactly three rows: ``date``, ``customer_id``, ``product_id``. Null keys
    never violate. The fact is aggregated once to row counts per (date,
    customer, product); the three checks read that one aggregate, so the fact
    is computed once however it was built. The calendar has one row per day
    and is broadcast; the other dimensions are left to the planner.
    """
    per_keys = fact.groupBy("date", "customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        _violations(per_keys, "date", calendar, "date", True)
        .unionByName(_violations(per_keys, "customer_id", customer_dim, "customer_id", False))
        .unionByName(_violations(per_keys, "product_id", product_dim, "product_id", False))
    )


def check_fact_keys(fact: DataFrame, calendar: DataFrame, customer_dim: DataFrame, product_dim: DataFrame) -> None:
    """Raise ``KeyCheckError`` if any fact row breaks one of the three key constraints."""
    bad = [r for r in fact_key_violations(fact, calendar, customer_dim, product_dim).collect() if r["violations"]]
    if bad:
        detail = ", ".join(f"{r['constraint']}: {r['violations']}" for r in bad)
        raise KeyCheckError(f"sales fact rows without a dimension key ({detail})")
