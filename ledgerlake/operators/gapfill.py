"""Monthly totals with empty months filled with zero, per series or overall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTAL = "decimal(29,4)"


def monthly_totals(
    lines: DataFrame,
    keys: tuple[str, ...] = (),
    date_col: str = "date",
    amount_col: str = "total_amount",
) -> DataFrame:
    """Sum of ``amount_col`` per month (labelled by its last day), gaps filled with 0.

    Each series (one per value of ``keys``, or a single one) runs from the
    month of its first line to the month of its last line; months in between
    without lines get 0. No lines gives no rows.

    The lines are aggregated to one row per series and month in one pass. Each
    of these rows then also gives the empty months up to the next one of its
    series, so the window and the filling only ever see that small aggregate.
    """
    keys = tuple(keys)
    monthly = (
        lines.where(F.col(date_col).isNotNull())
        .groupBy(*keys, F.trunc(F.col(date_col), "month").alias("month_start"))
        .agg(F.sum(amount_col).cast(TOTAL).alias("total_amount"))
    )
    following = F.lead("month_start").over(Window.partitionBy(*keys).orderBy("month_start"))
    last = F.coalesce(F.add_months(following, -1), F.col("month_start"))
    filled = monthly.withColumn("last", last).select(
        *keys, "total_amount", F.posexplode(F.sequence("month_start", "last", F.expr("INTERVAL 1 MONTH"))).alias("n", "month")
    )
    total = F.when(F.col("n") == 0, F.col("total_amount")).otherwise(F.lit(0).cast(TOTAL))
    return filled.select(*keys, F.last_day("month").alias("month_end"), F.coalesce(total, F.lit(0).cast(TOTAL)).alias("total_amount"))
