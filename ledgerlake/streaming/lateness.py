"""How late order lines arrive, delivery by delivery, to choose how long a stream must wait for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import schemas
from ledgerlake.operators.running import max_before
from ledgerlake.streaming.sales import fact_rows
from ledgerlake.streaming.sources import read_batches, write_batch
from ledgerlake.workspace import materialize

LATE_LINES = schemas.ddl("delivery_no BIGINT, line_count BIGINT, high_water DATE, late_lines BIGINT, max_lag_days INT, latest DATE")
TABLE = "late_lines"


def start_late_lines(
    spark: SparkSession,
    deliveries: DataFrame,
    orders: DataFrame,
    product_dim: DataFrame,
    customer_dim: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Count, for each delivery of lines, its sales and those dated before the latest date of earlier deliveries.

    Deliveries arrive in the order of ``delivery_no``, each whole. A micro-batch may bring several: their lines are
    joined with the orders once and counted per delivery and date, and each delivery is then compared with the latest
    date of those before it. That date is stored with the counts, so a restarted stream goes on from it, and a
    replayed batch replaces its own rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = read_batches(spark, out_root, TABLE, LATE_LINES, exclude_batch=batch_id)
        stored = F.lit(known.agg(F.max("latest")).first()[0]).cast("date")
        # Few columns of the lines are read, so Spark would take millions of them for small enough to broadcast.
        sales = fact_rows(batch.hint("merge"), orders, product_dim, customer_dim, carry=("delivery_no",))
        days = materialize(sales.groupBy("delivery_no", "date").agg(F.count(F.lit(1)).alias("n")), spark, "delivery-days")
        last = days.groupBy("delivery_no").agg(F.max("date").alias("last"))
        arrived = max_before(batch.select("delivery_no").distinct().join(last, "delivery_no", "left"), "delivery_no", "last", "earlier")
        arrived = arrived.withColumn("high_water", F.greatest("earlier", stored)).withColumn("latest", F.greatest("high_water", "last"))
        lag = F.datediff("high_water", "date")
        counts = arrived.join(days, "delivery_no", "left").groupBy("delivery_no", "high_water", "latest").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("line_count"),
            F.coalesce(F.sum(F.when(lag > 0, F.col("n"))), F.lit(0)).alias("late_lines"),
            F.max(F.when(lag > 0, lag)).alias("max_lag_days"),
        )
        write_batch(counts.select(*LATE_LINES.names), out_root, TABLE, batch_id)

    writer = deliveries.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_late_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per delivery so far: its sales, the latest date before it, and how many lie before that, by how many days at most."""
    return read_batches(spark, out_root, TABLE, LATE_LINES).drop("latest")
