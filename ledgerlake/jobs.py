"""Ready-to-run jobs: each takes a session and the folder holding the source tables.

Every job reads the whole source tables under ``source_dir`` and returns a
DataFrame; jobs that must leave tables behind return what they wrote, read back.
They write under a fresh folder in the shared ``spark.checkpoint.dir`` or, where they
take one, under ``root``, whose earlier tables they replace or continue.
The calendar defaults to 2021-01-01 .. 2022-12-31. Report jobs take an
optional ``report.SalesFilter`` (product, customer, category, brand, dates)
and are unfiltered without one.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.functions.text import normalize_missing
from ledgerlake.operators import audits
from ledgerlake.operators import calendar as cal
from ledgerlake.operators import dimensions as dims
from ledgerlake.operators.erasure import without_erased
from ledgerlake.operators.fact import check_fact_keys, fact_key_violations
from ledgerlake.operators.fact import sales_fact as build_fact
from ledgerlake.plans import baskets, customers, forecast, generate, recommend, report
from ledgerlake.plans.maintenance import VersionedTable
from ledgerlake.plans.warehouse import Warehouse, build_warehouse, check_source_keys, read_published, refresh_warehouse
from ledgerlake.sources import csv_drop, insert_dump, staging
from ledgerlake.sources.tables import TABLE_FILES, Sources, read_sources, read_table
from ledgerlake.streaming import deliveries, lateness
from ledgerlake.streaming import sales as sales_stream
from ledgerlake.streaming.sources import read_stream
from ledgerlake.workspace import fresh_dir, materialize, run_id


def warehouse(spark: SparkSession, source_dir: str, derive: bool = False) -> Warehouse:
    """The lazy star schema over the sources under ``source_dir``."""
    return build_warehouse(spark, read_sources(spark, source_dir), derive=derive)


def selected_lines(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """The report's selected lines, built from the sources in one pass (see ``report.sales_lines``).

    Product, category and brand filters are also stated on the raw catalogue,
    so they reach its Parquet scan as pushed filters.
    """
    src = read_sources(spark, source_dir)
    preds = sales_filter.source_product_predicates() if sales_filter else []
    if preds:
        product = src.product.where(reduce(and_, preds))
        src = Sources(src.customer, product, src.orders, src.order_items)
    w = build_warehouse(spark, src)
    return report.sales_lines(w.order_dim, w.product_dim, w.customer_dim, w.base_calendar, sales_filter)


def published_lines(spark: SparkSession, warehouse_root: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """The report's selected lines over the newest published warehouse under ``warehouse_root``.

    This is how dashboards read at scale: the daily refresh builds the tables
    once, and every report query reads the stored fact (clustered and sorted
    by date, so a date range skips files and row groups) and dimensions
    instead of rebuilding them.
    Any report function of ``ledgerlake.plans.report`` applies to the result.
    """
    tables = read_published(spark, warehouse_root)
    return report.sales_detail(
        tables["sales_fact"], tables["product_dim"], tables["customer_dim"], tables["date_dim"], sales_filter
    )


# --- staging and dimensions -------------------------------------------------


def normalize_missing_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw customer table with missing-value tokens turned into nulls."""
    return normalize_missing(read_table(spark, source_dir, "customer"))


def customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension: complete customers, cleaned names and email, full name."""
    return dims.customer_dim(read_table(spark, source_dir, "customer"))


def product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension: complete catalogue rows, five columns, text untouched."""
    return dims.product_dim(read_table(spark, source_dir, "product"))


def extract_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined to their lines as they are, before any cleaning."""
    return dims.extract_order_lines(read_table(spark, source_dir, "orders"), read_table(spark, source_dir, "order_items"))


def order_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line dimension: joined order lines with no missing value."""
    return dims.order_dim(read_table(spark, source_dir, "orders"), read_table(spark, source_dir, "order_items"))


def date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default calendar; reports how many distinct order dates fall outside it.

    The count is logged and kept as a one-row report table
    (``calendar_start, calendar_end, dates_outside``) in the shared folder.
    """
    outside = cal.report_dates_outside(read_table(spark, source_dir, "orders"))
    spark.createDataFrame(
        [(cal.DEFAULT_START, cal.DEFAULT_END, outside)], "calendar_start date, calendar_end date, dates_outside bigint"
    ).coalesce(1).write.parquet(fresh_dir(spark, "date_dim_report"))
    return cal.date_dim(spark)


def missing_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order dates of the order-line dimension that the calendar lacks."""
    w = warehouse(spark, source_dir)
    return cal.missing_dates(w.order_dim, w.base_calendar)


def backfill_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar plus a bare row for every order date it lacks."""
    return warehouse(spark, source_dir).date_dim


def derived_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar plus every missing order date with its full attributes."""
    return warehouse(spark, source_dir, derive=True).date_dim


def sales_fact(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The sales fact, replaced in full as a new table version once its keys check out.

    The order-line dimension is written once and read back, because both the
    fact and the backfilled calendar it is checked against are built from it.
    The new rows are written, checked against that calendar and the
    dimensions (a failed check raises and publishes nothing), and the
    published table is returned.
    """
    w = warehouse(spark, source_dir)
    order = materialize(w.order_dim, spark, "order_dim")
    calendar = cal.backfill_dates(w.base_calendar, order, "order_date")
    table = VersionedTable(spark, root or fresh_dir(spark, "sales_fact"), schemas.SALES_FACT)
    return table.replace(
        build_fact(order, w.product_dim, w.customer_dim),
        sort_within=["date"],
        cluster_by=["date", "order_id"],
        validate=lambda fact: check_fact_keys(fact, calendar, w.customer_dim, w.product_dim),
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per key constraint (date, customer, product) without a dimension key."""
    w = warehouse(spark, source_dir)
    return fact_key_violations(w.sales_fact, w.base_calendar, w.customer_dim, w.product_dim)


def refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Daily full refresh: build, check and publish the five warehouse tables; row counts.

    With ``root``, the new version replaces the one published there; else it goes to a fresh folder.
    """
    return refresh_warehouse(spark, read_sources(spark, source_dir), root or fresh_dir(spark, "warehouse"))


def published_warehouse_report(
    spark: SparkSession,
    source_dir: str,
    sales_filter: report.SalesFilter | None = None,
    calendar_start: str = "2020-01-01",
    calendar_end: str = "2023-12-31",
    root: str | None = None,
) -> DataFrame:
    """Publish the warehouse for a calendar of choice, then build the whole report from the stored tables."""
    root = root or fresh_dir(spark, "warehouse")
    refresh_warehouse(spark, read_sources(spark, source_dir), root, calendar_start, calendar_end)
    return stored_report(spark, root, sales_filter)


def stored_report(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """The whole report from the newest warehouse published under a folder, without touching its sources."""
    return report.sales_report(published_lines(spark, source_dir, sales_filter)).as_long().withColumn(
        "dataset", F.regexp_replace("dataset", "_mix$", "")
    )


def warehouse_from_csv(
    spark: SparkSession,
    source_dir: str,
    calendar_start: str = "2020-01-01",
    calendar_end: str = "2023-12-31",
    root: str | None = None,
) -> DataFrame:
    """From delivered CSV folders to revenue per quarter and category: load, build the warehouse, report.

    The files are loaded into the operational tables, which then feed the warehouse as the shop's
    own tables do. A customer or product delivered twice stops the run before anything is published.
    """
    loaded = fresh_dir(spark, "operational")
    csv_drop.ingest_csv_drop(read_table(spark, source_dir, "csv_lines"), loaded)
    tables = {table: spark.read.schema(schema).parquet(f"{loaded}/{table}") for _, table, schema in csv_drop.DELIVERY_FILES}
    sources = Sources(tables["customer"], tables["product"], tables["orders"], tables["order_items"])
    check_source_keys(sources)
    root = root or fresh_dir(spark, "warehouse")
    refresh_warehouse(spark, sources, root, calendar_start, calendar_end)
    return report.sales_by_category_quarter(published_lines(spark, root))


# --- report -----------------------------------------------------------------


def sales_detail(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """The report's selected lines with product, customer and quarter (no filter)."""
    return selected_lines(spark, source_dir, sales_filter)


def monthly_sales(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """Monthly revenue of all sales, empty months inside the span filled with zero."""
    return report.monthly_sales(selected_lines(spark, source_dir, sales_filter))


def monthly_sales_by_category(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """Gap-filled monthly revenue per product category."""
    return report.monthly_sales_by(selected_lines(spark, source_dir, sales_filter), "product_category")


def monthly_sales_by_brand(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """Gap-filled monthly revenue per brand."""
    return report.monthly_sales_by(selected_lines(spark, source_dir, sales_filter), "product_brand")


def monthly_sales_by_customer(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """Gap-filled monthly revenue per customer full name."""
    return report.monthly_sales_by(selected_lines(spark, source_dir, sales_filter), "full_name")


def daily_sales(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """Revenue and line count per day with sales."""
    return report.daily_sales(selected_lines(spark, source_dir, sales_filter))


def sales_by_category_quarter(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """Revenue per quarter (years merged) and category, backfilled dates left out."""
    return report.sales_by_category_quarter(selected_lines(spark, source_dir, sales_filter))


def sales_by_category_quarter_year(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """Revenue per year, quarter and category from each line's own date."""
    return report.sales_by_category_quarter_year(selected_lines(spark, source_dir, sales_filter))


def category_series(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """One (quarter, revenue) series per category for the category-quarter chart."""
    return report.category_series(report.sales_by_category_quarter(selected_lines(spark, source_dir, sales_filter)))


def lines_by_brand(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """Sales lines per brand, largest first."""
    return report.lines_by(selected_lines(spark, source_dir, sales_filter), "product_brand")


def lines_by_category(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """Sales lines per category, largest first."""
    return report.lines_by(selected_lines(spark, source_dir, sales_filter), "product_category")


def share_of_lines(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """Each brand's and category's share of the sales lines."""
    return report.share_of_lines(selected_lines(spark, source_dir, sales_filter))


def distinct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sales rows by date: the dashboard's start-up view."""
    return report.distinct_sales(selected_lines(spark, source_dir))


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four filter lists, each led by 'All'."""
    return report.filter_options(spark, selected_lines(spark, source_dir))


def date_bounds(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """First and last sale date."""
    return report.date_bounds(selected_lines(spark, source_dir, sales_filter))


def approx_option_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct products, customers, categories and brands with sales."""
    return report.approx_option_counts(selected_lines(spark, source_dir))


def approx_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month."""
    return report.approx_monthly_buyers(warehouse(spark, source_dir).sales_fact)


def sales_rollup(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The reusable rollup, stored for later reports (``rollup_report``) and read back."""
    table = VersionedTable(spark, root or fresh_dir(spark, "sales_rollup"), schemas.SALES_ROLLUP)
    return table.replace(report.sales_rollup(selected_lines(spark, source_dir)))


def rollup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole report from the newest rollup that ``sales_rollup`` stored under a folder."""
    return report.report_from_rollup(VersionedTable(spark, source_dir, schemas.SALES_ROLLUP).read()).as_long()


def sales_report(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """The five report datasets from one pass, as one long table."""
    return report.sales_report(selected_lines(spark, source_dir, sales_filter)).as_long()


def top_products_by_category(spark: SparkSession, source_dir: str, sales_filter: report.SalesFilter | None = None) -> DataFrame:
    """The ten product names with the most revenue in each category."""
    return report.top_products_by_category(selected_lines(spark, source_dir, sales_filter), k=10)


def order_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines and revenue per month and canonical order status."""
    w = warehouse(spark, source_dir)
    return report.order_status_mix(w.order_dim, w.product_dim, w.customer_dim)


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buying customer: first and last purchase, orders, lines, revenue."""
    w = warehouse(spark, source_dir)
    return report.customer_order_summary(w.sales_fact, w.customer_dim)


def out_of_calendar_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue per fact date outside the calendar."""
    w = warehouse(spark, source_dir)
    return audits.out_of_calendar_sales(w.sales_fact, w.base_calendar)


def warehouse_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact total against the monthly, daily and category-quarter totals."""
    w = warehouse(spark, source_dir)
    return report.reconcile(spark, w.sales_fact, w.product_dim, w.customer_dim, w.base_calendar)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than chance."""
    return baskets.products_bought_together(spark, warehouse(spark, source_dir).sales_fact)


def customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buying customer scored from 1 to 5 on recency, frequency and revenue."""
    return customers.customer_scores(spark, warehouse(spark, source_dir).sales_fact)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers come back, by the month of their first purchase."""
    return customers.cohort_retention(warehouse(spark, source_dir).sales_fact)


def sales_forecast(spark: SparkSession, source_dir: str, months: int = 3) -> DataFrame:
    """Revenue per category forecast for the next months, and for the last ones as a test."""
    w = warehouse(spark, source_dir)
    return forecast.sales_forecast(spark, w.sales_fact, w.product_dim, months)


def product_recommendations(spark: SparkSession, source_dir: str, hold_back_days: int = 0) -> DataFrame:
    """Ten products for each customer that they have not bought, from what customers with similar purchases bought."""
    return recommend.product_recommendations(spark, warehouse(spark, source_dir).sales_fact, hold_back_days=hold_back_days)


# --- audits -----------------------------------------------------------------


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order does not exist."""
    return audits.orphan_order_lines(read_table(spark, source_dir, "order_items"), read_table(spark, source_dir, "orders"))


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders without any line."""
    return audits.orders_without_lines(read_table(spark, source_dir, "orders"), read_table(spark, source_dir, "order_items"))


def price_deviation_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines charged at a price other than the catalogue price."""
    return audits.price_deviation_lines(read_table(spark, source_dir, "order_items"), read_table(spark, source_dir, "product"))


def shared_name_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names and customer full names shared by several keys."""
    return audits.shared_name_groups(product_dim(spark, source_dir), customer_dim(spark, source_dir))


def lost_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue that never reaches the report, per column whose missing value or unknown key is at fault."""
    s = read_sources(spark, source_dir)
    return audits.lost_revenue(s.customer, s.product, s.orders, s.order_items)


def late_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders dated more than seven days before an earlier-arriving order."""
    return audits.late_orders(read_table(spark, source_dir, "orders"), days=7)


def cleaning_rejects(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rows in, kept and dropped per cleaning step; each run keeps its dropped rows in a folder of its own under ``root``."""
    s = read_sources(spark, source_dir)
    customer, orders = (without_erased(spark, t, root) if root else t for t in (s.customer, s.orders))
    return audits.cleaning_rejects(
        spark, customer, s.product, orders, s.order_items, f"{root}/{run_id()}" if root else fresh_dir(spark, "quarantine")
    )


# --- raw deliveries and staging ---------------------------------------------


def csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order rows of every delivered orders CSV file."""
    return csv_drop.read_delivered(read_table(spark, source_dir, "csv_lines"), "orders.csv", schemas.ORDERS)


def csv_sink(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The customer dimension written as header CSV, in place of earlier output, and read back."""
    table = VersionedTable(spark, root or fresh_dir(spark, "csv_sink"), schemas.CUSTOMER_DIM)
    path = table.new_path()
    csv_drop.write_csv(customer_dim(spark, source_dir), path)
    table.publish(path)
    return csv_drop.read_csv(spark, table.current_path(), schemas.CUSTOMER_DIM)


def ingest_csv_drop(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Add delivered CSV folders to the operational tables under ``root``; status per file."""
    return csv_drop.ingest_csv_drop(read_table(spark, source_dir, "csv_lines"), root or fresh_dir(spark, "operational"))


def load_insert_dump(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Add the INSERT dump's rows to the four typed tables under ``root``; counts per kind of line."""
    classified = materialize(insert_dump.classify(read_table(spark, source_dir, "dump_lines")), spark, "dump_parsed")
    return insert_dump.load_insert_dump(classified, root or fresh_dir(spark, "dump_tables"))


def dump_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order-item rows of the INSERT dump."""
    return insert_dump.table_rows(insert_dump.classify(read_table(spark, source_dir, "dump_lines")), "order-item")


def export_insert_dump(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product catalogue as INSERT lines, written as text and read back."""
    path = fresh_dir(spark, "product_dump")
    insert_dump.write_dump(insert_dump.insert_statements(read_table(spark, source_dir, "product"), "product"), path)
    return spark.read.text(path).withColumnRenamed("value", "statement")


def extract_sources(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Whole-table typed staging copies of the four operational tables."""
    s = read_sources(spark, source_dir)
    tables = {"customer": s.customer, "product": s.product, "orders": s.orders, "order_items": s.order_items}
    return staging.extract_to_staging(spark, tables, root or fresh_dir(spark, "staging"))


# --- synthetic sources ------------------------------------------------------
#
# The generators read their target table only for its schema and its size:
# the rows they produce have that table's columns and types, ready to be
# appended to it, and as many rows as it holds (so a larger data set asks for
# a larger synthetic one). No value of the table is used.


def gen_customers(spark: SparkSession, source_dir: str, seed: int = 0, n: int | None = None) -> DataFrame:
    """``n`` synthetic customers, by default as many as the customer table holds."""
    target = read_table(spark, source_dir, "customer")
    return generate.conform_to(generate.gen_customers(spark, target.count() if n is None else n, seed), target.schema)


def gen_products(spark: SparkSession, source_dir: str, seed: int = 0, n: int | None = None) -> DataFrame:
    """A synthetic catalogue of ``n`` products, by default as large as the real one."""
    target = read_table(spark, source_dir, "product")
    return generate.conform_to(generate.gen_products(spark, target.count() if n is None else n, seed), target.schema)


def gen_orders(spark: SparkSession, source_dir: str, seed: int = 0, customer_id: int = 1, n: int | None = None) -> DataFrame:
    """``n`` synthetic orders of one customer, by default as many as the order table holds."""
    target = read_table(spark, source_dir, "orders")
    return generate.conform_to(generate.gen_orders(spark, target.count() if n is None else n, seed, customer_id), target.schema)


def gen_order_items(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """One synthetic line per synthetic order, product name and price copied."""
    target = read_table(spark, source_dir, "order_items")
    n_orders = read_table(spark, source_dir, "orders").count()
    n_products = read_table(spark, source_dir, "product").count()
    items = generate.gen_order_items(
        generate.gen_orders(spark, n_orders, seed), generate.gen_products(spark, n_products, seed), n_products, seed
    )
    return generate.conform_to(items, target.schema)


def generate_source_dump(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """A generated source set written as an INSERT dump (text files, in line order).

    One customer, then as many products and orders as the dump already holds
    product and order statements.
    """
    target = read_table(spark, source_dir, "dump_lines")
    sizes = insert_dump.kind_counts(insert_dump.classify(target)).collect()
    n = {r["table_name"]: r["row_count"] for r in sizes}
    dump = generate.conform_to(
        generate.source_dump(spark, seed, customers=1, products=max(1, n["product"]), orders=max(1, n["order"])),
        target.schema,
    )
    insert_dump.write_dump(dump.orderBy("line_no"), fresh_dir(spark, "source_dump"))
    return dump


# --- streams ----------------------------------------------------------------
#
# Each job runs its stream over everything that has arrived (available-now
# trigger), waits for it, and returns the result tables read back. Output and
# progress live under ``root``, by default a fresh folder in the shared checkpoint
# directory; a later run on the same root goes on where the last one stopped.


def _source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{TABLE_FILES[name]}.parquet"


def _stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_stream(spark, _source_path(source_dir, name), schemas.SOURCE_SCHEMAS[name])


def stream_fact_append(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Append fact rows as order lines stream in; the fact afterwards."""
    root = root or fresh_dir(spark, "stream_fact_append")
    s = read_sources(spark, source_dir)
    cal.date_dim(spark).write.mode("ignore").parquet(f"{root}/calendar")
    query = sales_stream.start_fact_append(
        spark,
        _stream(spark, source_dir, "order_items"),
        s.orders,
        dims.product_dim(s.product),
        dims.customer_dim(s.customer),
        f"{root}/calendar",
        f"{root}/out",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return sales_stream.read_fact(spark, f"{root}/out")


def stream_daily_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Running revenue per day over streamed order lines."""
    root = root or fresh_dir(spark, "stream_daily_sales")
    s = read_sources(spark, source_dir)
    query = sales_stream.start_daily_sales(
        spark,
        _stream(spark, source_dir, "order_items"),
        s.orders,
        dims.product_dim(s.product),
        dims.customer_dim(s.customer),
        f"{root}/daily",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return sales_stream.read_daily_sales(spark, f"{root}/daily")


def stream_dump_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load streamed dump lines into the typed tables; counts per kind."""
    root = root or fresh_dir(spark, "stream_dump_ingest")
    query = deliveries.start_dump_ingest(spark, _stream(spark, source_dir, "dump_lines"), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return deliveries.dump_counts(spark, f"{root}/out")


def stream_csv_drop_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load streamed CSV drop files, each once; status per folder and table."""
    root = root or fresh_dir(spark, "stream_csv_drop_ingest")
    query = deliveries.start_csv_drop_ingest(spark, _stream(spark, source_dir, "csv_lines"), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return deliveries.csv_drop_status(spark, f"{root}/out")


def stream_late_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per delivery of order lines, how many are dated before the latest date of earlier deliveries."""
    root = root or fresh_dir(spark, "stream_late_lines")
    s = read_sources(spark, source_dir)
    query = lateness.start_late_lines(
        spark,
        _stream(spark, source_dir, "line_deliveries"),
        s.orders,
        dims.product_dim(s.product),
        dims.customer_dim(s.customer),
        f"{root}/out",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return lateness.read_late_lines(spark, f"{root}/out")
