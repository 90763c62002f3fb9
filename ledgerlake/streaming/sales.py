"""Keep the sales fact and the daily totals current as order lines arrive.

Order lines are the stream; orders, the customer and product dimensions and
the calendar are tables. Each arriving line goes through the same cleaning,
order join and pricing as the batch warehouse (the operators are shared), so
streamed and batch facts agree row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import schemas
from ledgerlake.functions.calendar import null_attributes
from ledgerlake.operators import dimensions as dims
from ledgerlake.operators.fact import sales_fact
from ledgerlake.operators.gapfill import TOTAL
from ledgerlake.plans.maintenance import VersionedTable
from ledgerlake.streaming.sources import read_batches, write_batch


def fact_rows(
    lines: DataFrame, orders: DataFrame, product_dim: DataFrame, customer_dim: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Fact rows for ``lines`` (a stream or a table) against static orders and dimensions, with the lines' columns ``carry``."""
    return sales_fact(dims.order_dim(orders, lines, carry), product_dim, customer_dim, carry)


def start_fact_append(
    spark: SparkSession,
    lines: DataFrame,
    orders: DataFrame,
    product_dim: DataFrame,
    customer_dim: DataFrame,
    calendar_path: str,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append fact rows per micro-batch and add the batch's missing dates to the calendar.

    ``calendar_path`` holds the calendar table; dates a batch brings that no
    calendar row (base or earlier batch) holds are written as bare calendar
    rows under ``out_root/calendar_added``. Fact rows go to
    ``out_root/sales_fact``. Progress is kept in ``checkpoint``: after a stop
    the query resumes from the last committed batch, and a replayed batch
    rewrites only its own folders.
    """
    facts = fact_rows(lines, orders, product_dim, customer_dim)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, out_root, "sales_fact", batch_id)
        known = spark.read.schema(schemas.DATE_DIM).parquet(calendar_path).select("date").unionByName(
            read_batches(spark, out_root, "calendar_added", schemas.DATE_DIM, exclude_batch=batch_id).select("date")
        )
        new_dates = batch.select("date").where(F.col("date").isNotNull()).distinct().join(F.broadcast(known), "date", "left_anti")
        write_batch(new_dates.select(*null_attributes(F.col("date"))), out_root, "calendar_added", batch_id)
        batch.unpersist()

    writer = facts.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_fact(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, out_root, "sales_fact", schemas.SALES_FACT)


def read_calendar(spark: SparkSession, calendar_path: str, out_root: str) -> DataFrame:
    base = spark.read.schema(schemas.DATE_DIM).parquet(calendar_path)
    return base.unionByName(read_batches(spark, out_root, "calendar_added", schemas.DATE_DIM))


def start_daily_sales(
    spark: SparkSession,
    lines: DataFrame,
    orders: DataFrame,
    product_dim: DataFrame,
    customer_dim: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Running revenue and line count per day, rewritten after every micro-batch.

    The state is one row per day, so it stays small however many lines
    arrive, and no watermark is set: a line arriving weeks late still adds to
    its own day. Each batch publishes the complete per-day table as a new version
    under ``out_root``: readers (``read_daily_sales``) see the latest whole one at any time.
    """
    daily = fact_rows(lines, orders, product_dim, customer_dim).groupBy("date").agg(
        F.sum("total_amount").cast(TOTAL).alias("total_amount"), F.count(F.lit(1)).alias("line_count")
    )

    table = VersionedTable(spark, out_root, schemas.DAILY_SALES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch)

    writer = daily.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_sales(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest totals per day that ``start_daily_sales`` published."""
    return VersionedTable(spark, out_root, schemas.DAILY_SALES).read()
