"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.workspace import materialize


def products_bought_together(spark: SparkSession, fact: DataFrame, block: int = 500) -> DataFrame:
    """Every pair of products that at least one order holds, and how much more often than chance they meet.

    ``orders_together`` orders hold both products, ``orders_a`` and ``orders_b`` each of them; ``lift`` is one if they meet as
    often as chance has it. Repeated lines count once.

    An order with k products has k * (k - 1) / 2 pairs. So that a very large order is not one task's work,
    its products are dealt to blocks of about ``block``, and every two blocks meet on their own.
    """
    items = materialize(fact.select("order_id", "product_id").distinct(), spark, "order-products")
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    orders = sizes.count()
    large = sizes.where(F.col("size") > block).select("order_id", F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    dealt = items.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.hash("product_id"), F.col("blocks")))

    one = dealt.select("order_id", F.col("product_id").alias("one"), F.col("own").alias("i"), F.explode(F.expr("sequence(own, blocks - 1)")).alias("j"))
    other = dealt.select("order_id", F.col("product_id").alias("other"), F.col("own").alias("j"), F.explode(F.expr("sequence(0, own)")).alias("i"))
    met = one.join(other, ["order_id", "i", "j"]).where("i < j OR one < other")
    pairs = met.groupBy(F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b")).agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    held = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.join(held.toDF("product_a", "orders_a"), "product_a").join(held.toDF("product_b", "orders_b"), "product_b")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together").cast("double") * orders / chance).alias("lift")
    )
