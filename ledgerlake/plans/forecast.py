"""Monthly revenue per product category: the next months, and a fair test on the last ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.gapfill import TOTAL
from ledgerlake.workspace import materialize

#: How much of the last year's growth is expected to go on.
DAMPING = 0.7


def sales_forecast(spark: SparkSession, fact: DataFrame, product_dim: DataFrame, months: int = 3) -> DataFrame:
    """Actual and forecast revenue of each category in the last ``months`` months and the next ones (up to 12).

    A forecast is the category's revenue of its latest twelve months, times the share that the month usually has
    of a year's revenue, times damped growth. Shares and growth are taken over all categories together, where
    single bulk orders weigh little. The last months are forecast from what came before all of them,
    so their errors are those of a real forecast. ``actual_amount`` is 0 in a month without sales, and null in the future.
    With less than a year of history every month has an equal share.
    """
    if not 1 <= months <= 12:
        raise ValueError("between 1 and 12 months can be forecast")
    per_product = fact.groupBy("product_id", F.trunc("date", "month").alias("month")).agg(F.sum("total_amount").alias("amount"))
    monthly = per_product.join(product_dim.select("product_id", "product_category"), "product_id")
    monthly = monthly.groupBy("product_category", "month").agg(F.sum("amount").cast(TOTAL).alias("amount"))
    # One row per category and month: all that follows is small.
    monthly = materialize(monthly, spark, "category-months")
    latest = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")

    # Each forecast knows the months before its cutoff; ``age`` 1 is the last of them.
    cutoffs = F.array(F.add_months(latest, 1 - months), F.add_months(latest, 1))
    known = monthly.withColumn("cutoff", F.explode(cutoffs)).where("month < cutoff")
    known = known.withColumn("age", F.months_between("cutoff", "month").cast("int")).withColumn("amount", F.col("amount").cast("double"))
    level = known.groupBy("product_category", "cutoff").agg(F.sum(F.when(F.col("age") <= 12, F.col("amount"))).alias("level"))

    span = known.withColumn("years", F.floor(F.max("age").over(Window.partitionBy("cutoff")) / 12))
    whole = span.where("age <= 12 * years").groupBy("cutoff").agg(
        F.sum("amount").alias("all"),
        F.sum(F.when(F.col("age") <= 12, F.col("amount"))).alias("last"),
        F.sum(F.when(F.col("age").between(13, 24), F.col("amount"))).alias("before"),
    )
    season = span.where("age <= 12 * years").groupBy("cutoff", F.expr("12 - (age - 1) % 12 - 1").alias("ahead")).agg(F.sum("amount").alias("part"))
    oldest = known.groupBy("cutoff").agg(F.least(F.max("age"), F.lit(12)).alias("seen"))

    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    wanted = monthly.select("product_category").distinct().select("product_category", F.explode(cutoffs).alias("cutoff"))
    wanted = wanted.select("*", ahead).join(level, ["product_category", "cutoff"], "left").join(oldest, "cutoff", "left")
    wanted = wanted.join(whole, "cutoff", "left").join(season, ["cutoff", "ahead"], "left")
    share = F.when(F.col("all") > 0, F.coalesce("part", F.lit(0.0)) / F.col("all")).otherwise(1 / F.col("seen"))
    growth = F.when((F.col("before") > 0) & (F.col("last") > 0), F.pow(F.col("last") / F.col("before"), F.lit(DAMPING))).otherwise(1.0)
    forecast = F.greatest(F.coalesce(F.col("level") * share * growth, F.lit(0.0)), F.lit(0.0))

    month = F.expr("add_months(cutoff, ahead)")
    wanted = wanted.select("product_category", month.alias("month"), forecast.alias("forecast_amount"))
    actual = F.when(F.col("month") <= latest, F.coalesce("amount", F.lit(0).cast(TOTAL)))
    return wanted.join(monthly, ["product_category", "month"], "left").select(
        "product_category", F.last_day("month").alias("month_end"), actual.alias("actual_amount"), "forecast_amount"
    )
