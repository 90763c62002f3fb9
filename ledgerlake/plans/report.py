"""The sales report: one filter set in, the dashboard's datasets out.

``sales_detail`` attaches product, customer and calendar attributes to the
fact and applies the filters; every other function here aggregates those
selected lines. All results are lazy DataFrames: detail rows never reach the
driver, and each dataset is an ordinary Spark aggregate with a map-side
partial step.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip
from ledgerlake.operators.fact import line_amount
from ledgerlake.operators.gapfill import TOTAL, monthly_totals
from ledgerlake.operators.topk import top_k_per_group
from ledgerlake.workspace import materialize

ALL = "All"

# Filter-list fields, in display order, and the detail column each lists.
OPTION_FIELDS = (
    ("product", "product_name"),
    ("customer", "full_name"),
    ("category", "product_category"),
    ("brand", "product_brand"),
)


@dataclass(frozen=True)
class SalesFilter:
    """Optional equality filters and an inclusive date range.

    ``None`` switches a filter off. The value ``"All"`` also switches it off,
    as the dashboard's lists offer it; pass ``all_value=None`` to treat
    ``"All"`` as a real name. Values are compared exactly (case and spaces
    matter) and are passed as literals, so apostrophes are safe. A
    ``collation`` such as ``"UNICODE_CI_AI"`` compares names ignoring case
    and accents instead, as a database with that collation would.
    """

    product_name: str | None = None
    full_name: str | None = None
    category: str | None = None
    brand: str | None = None
    start: _dt.date | str | None = None
    end: _dt.date | str | None = None
    all_value: str | None = ALL
    collation: str | None = None

    def _equals(self, column: str, value: str) -> Column:
        if self.collation is None:
            return F.col(column) == F.lit(value)
        return F.collate(F.col(column), self.collation) == F.collate(F.lit(value), self.collation)

    def _active(self, value):
        if value is None or (self.all_value is not None and value == self.all_value):
            return None
        return value

    def product_predicates(self) -> list[Column]:
        preds = []
        for column, value in (
            ("product_name", self.product_name),
            ("product_category", self.category),
            ("product_brand", self.brand),
        ):
            v = self._active(value)
            if v is not None:
                preds.append(self._equals(column, v))
        return preds

    def source_product_predicates(self) -> list[Column]:
        """The product filters stated on the raw catalogue columns, for Parquet push-down.

        Exact: a value that is not a missing-value token equals the cleaned
        column exactly where it equals the raw one, and a token matches no
        cleaned row either way (its rows are nulled and dropped). Not offered
        with a collation, whose comparison is not a plain equality.
        """
        return self.product_predicates() if self.collation is None else []

    def customer_predicates(self) -> list[Column]:
        v = self._active(self.full_name)
        return [self._equals("full_name", v)] if v is not None else []

    def date_predicates(self, column: str = "date") -> list[Column]:
        preds = []
        if self.start is not None:
            preds.append(F.col(column) >= F.lit(_dt.date.fromisoformat(str(self.start))))
        if self.end is not None:
            preds.append(F.col(column) <= F.lit(_dt.date.fromisoformat(str(self.end))))
        return preds


def _where(df: DataFrame, preds: list[Column]) -> DataFrame:
    return df.where(reduce(and_, preds)) if preds else df


def sales_detail(
    fact: DataFrame,
    product_dim: DataFrame,
    customer_dim: DataFrame,
    calendar: DataFrame,
    sales_filter: SalesFilter | None = None,
    derive_quarter: bool = False,
) -> DataFrame:
    """Selected sales lines with product, customer and quarter attached.

    One row per fact row that passes the filters; repeated lines stay. The
    date range defaults to all fact dates. Filters are applied to each
    dimension before its join, and the date range to the fact, so they reach
    the Parquet scans.

    ``calendar`` may be the backfilled calendar or the plain one: every fact
    date is in the backfilled calendar, so an inner join with it equals a
    left join with the plain one, and dates outside carry a null quarter.
    The calendar has one row per day and is broadcast. With
    ``derive_quarter`` a null quarter is computed from the date instead.
    """
    f = sales_filter or SalesFilter()
    lines = _where(fact.select("date", "product_id", "customer_id", "total_amount"), f.date_predicates())
    products = _where(
        product_dim.select("product_id", "product_name", "product_category", "product_brand"),
        f.product_predicates(),
    )
    customers = _where(customer_dim.select("customer_id", "full_name"), f.customer_predicates())
    cal = F.broadcast(calendar.select("date", "quarter"))
    joined = lines.join(products, "product_id", "inner").join(customers, "customer_id", "inner").join(cal, "date", "left")
    quarter = F.coalesce(F.col("quarter"), F.quarter("date")) if derive_quarter else F.col("quarter")
    return joined.select(
        "date",
        "product_name",
        "product_category",
        "product_brand",
        "full_name",
        quarter.cast("int").alias("quarter"),
        "total_amount",
    )


def sales_lines(
    order_dim: DataFrame,
    product_dim: DataFrame,
    customer_dim: DataFrame,
    calendar: DataFrame,
    sales_filter: SalesFilter | None = None,
    derive_quarter: bool = False,
) -> DataFrame:
    """``sales_detail`` computed straight from the order-line dimension.

    The fact keeps an order line when its product and customer are in their
    dimensions, and the report then joins those same dimensions for their
    attributes. A semi-join followed by an inner join on the same key gives
    exactly the rows of the inner join alone, so this builds the selected
    lines with one join per dimension and prices them on the way, instead of
    materialising the fact and joining each dimension twice.
    """
    f = sales_filter or SalesFilter()
    priced = order_dim.select(
        F.col("order_date").alias("date"), "product_id", "customer_id", line_amount().alias("total_amount")
    )
    return sales_detail(priced, product_dim, customer_dim, calendar, f, derive_quarter)


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Monthly revenue of the selected lines, empty months inside the span filled with 0."""
    return monthly_totals(lines).orderBy("month_end")


def monthly_sales_by(lines: DataFrame, key: str) -> DataFrame:
    """``monthly_sales`` for every value of ``key`` at once, each over its own span."""
    return monthly_totals(lines, (key,))


def daily_sales(lines: DataFrame) -> DataFrame:
    """Revenue and line count per day that has lines; no gap filling."""
    return lines.groupBy("date").agg(
        F.sum("total_amount").cast(TOTAL).alias("total_amount"), F.count(F.lit(1)).alias("line_count")
    )


def sales_by_category_quarter(lines: DataFrame) -> DataFrame:
    """Revenue per (quarter, category), all years merged; lines without a quarter left out."""
    return (
        lines.where(F.col("quarter").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("quarter", "product_category")
        .agg(F.sum("total_amount").cast(TOTAL).alias("total_amount"))
        .orderBy("quarter", "product_category")
    )


def sales_by_category_quarter_year(lines: DataFrame) -> DataFrame:
    """Revenue per (year, quarter, category), with year and quarter from each line's own date."""
    return (
        lines.where(F.col("date").isNotNull())
        .groupBy(
            F.year("date").cast("int").alias("year"),
            F.quarter("date").cast("int").alias("quarter"),
            "product_category",
        )
        .agg(F.sum("total_amount").cast(TOTAL).alias("total_amount"))
    )


def category_series(category_quarter: DataFrame) -> DataFrame:
    """One chart series per category: its (quarter, total) points in quarter order.

    A series has at most four points, so collecting it per category is bounded.
    """
    return category_quarter.groupBy("product_category").agg(
        F.sort_array(F.collect_list(F.struct("quarter", "total_amount"))).alias("series")
    )


def lines_by(lines: DataFrame, column: str) -> DataFrame:
    """Number of lines per non-null ``column`` value, largest first, ties by value."""
    return (
        lines.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy(F.desc("line_count"), F.asc(column))
    )


def share_of_lines(lines: DataFrame) -> DataFrame:
    """Each brand's and each category's share of the lines of its own dimension.

    The lines are counted once by brand and category; both dimensions add up these counts.
    """
    pairs = lines.groupBy("product_brand", "product_category").agg(F.count(F.lit(1)).alias("n"))
    labels = [F.struct(F.lit(d).alias("dimension"), F.col(f"product_{d}").alias("label")) for d in ("brand", "category")]
    counts = pairs.select("n", F.inline(F.array(*labels))).where("label IS NOT NULL")
    counts = counts.groupBy("dimension", "label").agg(F.sum("n").alias("line_count"))
    total = F.sum("line_count").over(Window.partitionBy("dimension"))
    return counts.select("dimension", "label", "line_count", (F.col("line_count") / total).cast("double").alias("share"))


def distinct_sales(lines: DataFrame) -> DataFrame:
    """Distinct sales rows (nulls equal) with the fact date as ``order_date``, by date.

    The sort breaks ties on the other columns: the global sort is range
    partitioned, and a date holding a large share of the rows is then split
    over several tasks instead of landing in one.
    """
    cols = ["product_name", "product_category", "product_brand", "full_name"]
    return (
        lines.select(*cols, F.col("date").alias("order_date"), "quarter", "total_amount")
        .distinct()
        .orderBy("order_date", *cols, "total_amount")
        .select(*cols, "order_date", "quarter", "total_amount")
    )


def filter_options(spark: SparkSession, lines: DataFrame, all_value: str = ALL) -> DataFrame:
    """The four filter lists, each led by the ``all_value`` choice.

    Distinct values of a column are the same over the distinct sales view and
    over the lines themselves, so the lists come straight from the lines:
    unpivot, drop nulls, distinct (partially aggregated per task), then sort
    by field, the All row first, then values in code point order.
    """
    long = lines.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("field"), F.col(col).alias("value")) for name, col in OPTION_FIELDS])
        ).alias("kv")
    ).select("kv.field", "kv.value")
    values = long.where(F.col("value").isNotNull()).distinct().withColumn("is_all", F.lit(False))
    sentinels = spark.createDataFrame([(name, True, all_value) for name, _ in OPTION_FIELDS], "field string, is_all boolean, value string")
    rank = F.create_map(*[x for i, (name, _) in enumerate(OPTION_FIELDS) for x in (F.lit(name), F.lit(i))])
    return (
        sentinels.unionByName(values)
        .orderBy(rank[F.col("field")], F.desc("is_all"), F.asc("value"))
        .select("field", "is_all", "value")
    )


def date_bounds(lines: DataFrame) -> DataFrame:
    """First and last line date; one row, nulls when there are no lines."""
    return lines.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def approx_option_counts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null values per filter field (HyperLogLog++)."""
    row = lines.agg(*[F.approx_count_distinct(col, rsd).alias(name) for name, col in OPTION_FIELDS])
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("field"), F.col(name).cast("double").alias("estimate"))
                    for name, _ in OPTION_FIELDS
                ]
            )
        ).alias("kv")
    ).select("kv.field", "kv.estimate")


def approx_monthly_buyers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month of the fact (HyperLogLog++)."""
    return (
        fact.where(F.col("date").isNotNull())
        .groupBy(F.last_day("date").alias("month_end"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers"))
    )


def sales_rollup(lines: DataFrame) -> DataFrame:
    """Lines and revenue per (date, quarter, category, brand); a null quarter is its own group."""
    return lines.groupBy("date", "quarter", "product_category", "product_brand").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("total_amount").cast(TOTAL).alias("total_amount")
    )


@dataclass(frozen=True)
class SalesReport:
    """The five datasets of the dashboard for one filter set."""

    monthly: DataFrame
    daily: DataFrame
    category_quarter: DataFrame
    category_series: DataFrame
    brand_mix: DataFrame
    category_mix: DataFrame

    def as_long(self) -> DataFrame:
        """All datasets in one long table: dataset, label, period, quarter, line_count, total_amount."""
        null_str = F.lit(None).cast("string")
        null_date = F.lit(None).cast("date")
        null_int = F.lit(None).cast("int")
        null_long = F.lit(None).cast("bigint")
        null_amount = F.lit(None).cast(TOTAL)
        parts = [
            self.monthly.select(F.lit("monthly").alias("dataset"), null_str.alias("label"), F.col("month_end").alias("period"), null_int.alias("quarter"), null_long.alias("line_count"), "total_amount"),
            self.daily.select(F.lit("daily").alias("dataset"), null_str.alias("label"), F.col("date").alias("period"), null_int.alias("quarter"), "line_count", "total_amount"),
            self.category_quarter.select(F.lit("category_quarter").alias("dataset"), F.col("product_category").alias("label"), null_date.alias("period"), "quarter", null_long.alias("line_count"), "total_amount"),
            self.brand_mix.select(F.lit("brand_mix").alias("dataset"), F.col("product_brand").alias("label"), null_date.alias("period"), null_int.alias("quarter"), "line_count", null_amount.alias("total_amount")),
            self.category_mix.select(F.lit("category_mix").alias("dataset"), F.col("product_category").alias("label"), null_date.alias("period"), null_int.alias("quarter"), "line_count", null_amount.alias("total_amount")),
        ]
        return reduce(DataFrame.unionByName, parts)


def sales_report(lines: DataFrame) -> SalesReport:
    """All report datasets from one pass over the selected lines.

    The lines are reduced once to a (date, quarter, category, brand) rollup,
    which is written once to the shared folder and read back; every dataset
    is then an aggregate of that small table. The rollup's size is bounded by days x
    categories x brands, never by the number of lines.
    """
    return report_from_rollup(materialize(sales_rollup(lines), lines.sparkSession, "report_rollup"))


def report_from_rollup(rollup: DataFrame) -> SalesReport:
    """All report datasets from a stored ``sales_rollup``, without reading any line."""
    monthly = monthly_totals(rollup).orderBy("month_end")
    daily = rollup.groupBy("date").agg(
        F.sum("total_amount").cast(TOTAL).alias("total_amount"), F.sum("line_count").alias("line_count")
    )
    cq = (
        rollup.where(F.col("quarter").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("quarter", "product_category")
        .agg(F.sum("total_amount").cast(TOTAL).alias("total_amount"))
        .orderBy("quarter", "product_category")
    )

    def mix(col):
        return (
            rollup.where(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.sum("line_count").alias("line_count"))
            .orderBy(F.desc("line_count"), F.asc(col))
        )

    return SalesReport(monthly, daily, cq, category_series(cq), mix("product_brand"), mix("product_category"))


def reconcile(spark: SparkSession, fact: DataFrame, product_dim: DataFrame, customer_dim: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row: the fact's rows and revenue beside the totals of the report's monthly, daily and category-quarter datasets.

    The fact is reduced once to rows and revenue per (date, customer, product) and written. One side
    adds up that table; the other puts it through the report's own joins and datasets, so a
    mistake in any of them shows as a difference.
    """
    by_key = fact.groupBy("date", "customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_amount").alias("total_amount")
    )
    by_key = materialize(by_key, spark, "fact_by_key")
    datasets = sales_report(sales_detail(by_key, product_dim, customer_dim, calendar))
    outside = by_key.join(F.broadcast(calendar.select("date")), "date", "left_anti")
    totals = {
        "fact_rows": by_key.select(F.col("fact_rows").alias("total_amount")),
        "fact_total": by_key,
        "monthly_total": datasets.monthly,
        "daily_total": datasets.daily,
        "category_quarter_total": datasets.category_quarter,
        "unquartered_total": outside,
    }
    sums = [
        df.agg(F.sum("total_amount").cast("decimal(38,4)").alias("total")).select(F.lit(name).alias("name"), "total")
        for name, df in totals.items()
    ]
    total = {name: F.coalesce(F.max(F.when(F.col("name") == name, F.col("total"))), F.lit(0)) for name in totals}
    return reduce(DataFrame.unionByName, sums).agg(
        *[c.cast("bigint" if name == "fact_rows" else TOTAL).alias(name) for name, c in total.items()]
    )


def canonical_status(c: Column | str) -> Column:
    """An order status in one form: stripped and capitalised (``' PENDING'`` gives ``Pending``)."""
    return F.initcap(F.lower(strip(c)))


def order_status_mix(order_dim: DataFrame, product_dim: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Fact lines and revenue per month and canonical order status.

    The fact counts every status as revenue; this shows how much of it comes
    from pending, cancelled or returned orders. The lines are the fact's
    (order lines whose product and customer are in their dimensions).
    """
    kept = order_dim.join(product_dim.select("product_id"), "product_id", "left_semi").join(
        customer_dim.select("customer_id"), "customer_id", "left_semi"
    )
    return kept.groupBy(F.last_day("order_date").alias("month_end"), canonical_status("order_status").alias("order_status")).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(line_amount()).cast(TOTAL).alias("total_amount")
    )


def customer_order_summary(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Per buying customer: name, first and last purchase date, orders, lines and revenue.

    The distinct order count is planned by Spark as an aggregate on
    (customer, order) first, so a customer with a large share of all orders
    is spread over many tasks before the per-customer count.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total_amount").cast(TOTAL).alias("total_amount"),
    )
    return per_customer.join(customer_dim.select("customer_id", "full_name"), "customer_id", "inner").select(
        "customer_id", "full_name", "first_date", "last_date", "order_count", "line_count", "total_amount"
    )


def top_products_by_category(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the most revenue in each category.

    Products are grouped by name, as the report's product filter matches
    names. Ties are broken by name. The per-name totals are ranked with an
    exact two-phase top-k, so a category holding most of the catalogue does
    not end up in one task.
    """
    per_product = (
        lines.where(F.col("product_category").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_category", "product_name")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("total_amount").cast(TOTAL).alias("total_amount"))
    )
    top = top_k_per_group(
        per_product, "product_category", [F.desc("total_amount"), F.asc("product_name")], k, split_by="product_name"
    )
    return top.select("product_category", F.col("rank").cast("int").alias("rank"), "product_name", "line_count", "total_amount")
