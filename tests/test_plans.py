"""Plan shape: no Python evaluation, filters at the scan, no cartesian products."""

import pytest

from ledgerlake import jobs
from ledgerlake.plans import report
from ledgerlake.plans.report import SalesFilter


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_and_pushes_filters(spark, sf001):
    lines = jobs.selected_lines(spark, sf001, SalesFilter(brand="Norvik", start="2021-01-01", end="2021-12-31"))
    plan = _plan(report.monthly_sales(lines))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EqualTo(product_brand,Norvik)" in plan
    # Scan metadata is abbreviated in plan strings; the date bound's operator and column show.
    assert "GreaterThanOrEqual(order_dat" in plan


READ_ONLY_JOBS = (
    "customer_dim", "product_dim", "order_dim", "extract_order_lines", "missing_dates", "backfill_dates",
    "derived_calendar", "check_foreign_keys", "sales_detail", "monthly_sales", "monthly_sales_by_customer",
    "daily_sales", "sales_by_category_quarter", "sales_by_category_quarter_year", "category_series",
    "lines_by_brand", "share_of_lines", "distinct_sales", "filter_options", "date_bounds",
    "approx_option_counts", "approx_monthly_buyers", "order_status_mix", "customer_order_summary",
    "out_of_calendar_sales", "warehouse_reconciliation", "orphan_order_lines", "orders_without_lines",
    "price_deviation_lines", "shared_name_groups", "late_orders", "csv_scan", "dump_order_items",
)


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_job_plan_has_no_python_or_cartesian_step(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, (name, node)


def test_hot_product_is_split_across_tasks(spark):
    """One product on a third of all lines: the adaptive plan splits its join partition."""
    from pyspark.sql import functions as F

    from ledgerlake.operators.fact import sales_fact

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        n = 120_000
        order_dim = spark.range(n).select(
            F.col("id").alias("order_id"),
            F.lit("2021-01-01").cast("date").alias("order_date"),
            (F.col("id") % 1000).alias("customer_id"),
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000).cast("long").alias("product_id"),
            F.lit("Shipped").alias("order_status"),
            F.lit(10).cast("decimal(19,4)").alias("product_price"),
            F.lit(1).alias("quantity"),
        )
        products = spark.range(5000).select(F.col("id").alias("product_id"))
        customers = spark.range(1000).select(F.col("id").alias("customer_id"))
        fact = sales_fact(order_dim, products, customers)
        assert len(fact.collect()) == n
        assert "SortMergeJoin(skew=true)" in _plan(fact)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("brand", ["Norvik", "Kel'Vora", "NA", ""])
def test_brand_filter_on_the_raw_catalogue_keeps_the_same_lines(spark, sf001, brand):
    from tests.compare import as_bag

    flt = SalesFilter(brand=brand)
    pushed = jobs.selected_lines(spark, sf001, flt)
    w = jobs.warehouse(spark, sf001)
    plain = report.sales_lines(w.order_dim, w.product_dim, w.customer_dim, w.base_calendar, flt)
    assert as_bag(pushed.collect()) == as_bag(plain.collect())
    if brand == "Norvik":
        assert "EqualTo(product_brand,Norvik)" in _plan(pushed)
