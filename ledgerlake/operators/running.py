"""Running aggregates over a global order without funnelling rows into one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.workspace import materialize


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str = "max_before", block_rows: int = 1_000_000) -> DataFrame:
    """Add ``out_col``: the largest non-null ``value_col`` among rows with a smaller ``order_col``.

    A window ordered over the whole table would put every row into a single
    task. Instead the rows are range-partitioned on ``order_col`` into ordered
    blocks of about ``block_rows`` (Spark samples the column, so the blocks hold
    similar numbers of rows whatever the key distribution) and written once with
    their block, as both steps below must see the same blocks. Each row then
    takes the running maximum inside its block (a window partitioned by
    block) and the maximum over all earlier blocks (a prefix over one summary
    row per block, so safe to broadcast). Rows with a null ``order_col`` get null and take no part.
    """
    spark, o = df.sparkSession, F.col(order_col)
    blocks = max(1, math.ceil(df.count() / block_rows))
    ranged = df.repartitionByRange(blocks, o).withColumn("_blk", F.spark_partition_id())
    ranged = materialize(ranged.withColumn("_v", F.when(o.isNotNull(), F.col(value_col))), spark, "ordered-blocks")
    per_block = ranged.groupBy("_blk").agg(F.max("_v").alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("_blk", F.max("_bmax").over(earlier).alias("_prev"))

    inside = Window.partitionBy("_blk").orderBy(o).rangeBetween(Window.unboundedPreceding, -1)
    with_inside = ranged.withColumn("_inside", F.max("_v").over(inside))
    joined = with_inside.join(F.broadcast(prefix), "_blk", "left")
    result = F.when(o.isNotNull(), F.greatest("_prev", "_inside"))
    return joined.withColumn(out_col, result).drop("_blk", "_prev", "_inside", "_v")
