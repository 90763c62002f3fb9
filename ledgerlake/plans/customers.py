"""What the sales fact tells about customers: how good they are, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.gapfill import TOTAL
from ledgerlake.operators.ranks import rows_below
from ledgerlake.workspace import materialize


def customer_scores(spark: SparkSession, fact: DataFrame, groups: int = 5) -> DataFrame:
    """Every buying customer's recency, frequency and revenue, each scored from 1 to ``groups`` (best) against all others.

    A score is ``1 + floor(groups * w / n)`` for ``w`` of all ``n`` customers with a strictly worse value, so
    equal values score alike. Orders are put together before customers, so one with
    a large share of all orders is spread over tasks.
    """
    per_order = fact.groupBy("customer_id", "order_id").agg(F.max("date").alias("last"), F.sum("total_amount").alias("amount"))
    customers = per_order.groupBy("customer_id").agg(
        F.max("last").alias("last"), F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast(TOTAL).alias("total_amount")
    )
    customers = materialize(customers, spark, "customer-values")
    whole = customers.agg(F.max("last").alias("latest"), F.count(F.lit(1)).alias("n")).first()
    scored = customers.withColumn("days_since_last", F.datediff(F.lit(whole["latest"]), "last")).withColumn("recency", -F.col("days_since_last"))
    for value, score in (("recency", "recency_score"), ("order_count", "frequency_score"), ("total_amount", "monetary_score")):
        worse = rows_below(scored.select(value), value, "worse")
        scored = scored.join(worse, value).withColumn(score, F.expr(f"int(1 + {groups} * worse div {max(1, whole['n'])})")).drop("worse")
    return scored.select(
        "customer_id", "days_since_last", "order_count", "total_amount", "recency_score", "frequency_score", "monetary_score"
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Buyers by the month of their first purchase, followed month by month, with their revenue.

    One row per ``cohort_month_end`` and ``months_after`` in which some of the cohort bought: its
    ``cohort_customers``, the ``active_customers`` of that month, their share (``retention``) and ``total_amount``.
    The fact is first reduced to one row per customer and month; a customer's window has no more rows than there are months.
    """
    monthly = fact.groupBy("customer_id", F.trunc("date", "month").alias("month")).agg(F.sum("total_amount").alias("amount"))
    dated = monthly.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    months = F.months_between("month", "first").cast("int")
    cohorts = dated.groupBy("first", months.alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("amount").cast(TOTAL).alias("total_amount")
    )
    # All customers of a cohort are active in its first month.
    size = F.first("active_customers").over(Window.partitionBy("first").orderBy("months_after"))
    return cohorts.withColumn("cohort_customers", size).select(
        F.last_day("first").alias("cohort_month_end"),
        "months_after",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        "total_amount",
    )
