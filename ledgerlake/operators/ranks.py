"""Exact ranks over a whole table without a window that holds it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.workspace import materialize


def rows_below(df: DataFrame, value_col: str, out_col: str = "rows_below", block_values: int = 1_000_000) -> DataFrame:
    """``value_col`` and ``out_col``, how many rows of ``df`` have a smaller value, once for each different value.

    Rows are counted per value before anything is ordered, so a value that many rows share is one row.
    The values are then cut into ordered blocks of about ``block_values``; a value's result is the running sum
    inside its block plus the total of the blocks before it. Null values take no part.
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    counts = materialize(counts, df.sparkSession, "value-counts")
    blocks = max(1, math.ceil(counts.count() / block_values))
    ranged = counts.repartitionByRange(blocks, value_col).withColumn("_block", F.spark_partition_id())
    ranged = materialize(ranged, df.sparkSession, "ordered-values")
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_block").agg(F.sum("_n").alias("_sum")).select("_block", F.sum("_sum").over(earlier).alias("_before"))
    inside = Window.partitionBy("_block").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    # One row per block.
    summed = ranged.withColumn("_inside", F.sum("_n").over(inside)).join(F.broadcast(before), "_block")
    zero = F.lit(0).cast("bigint")
    return summed.select(value_col, (F.coalesce("_inside", zero) + F.coalesce("_before", zero)).alias(out_col))
