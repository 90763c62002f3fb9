"""Products to recommend to each customer, learned from what customers with similar purchases bought."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators.ranks import rows_below
from ledgerlake.workspace import materialize

RECOMMENDATIONS = schemas.ddl("customer_id BIGINT, rank INT, product_id BIGINT")
#: Numbers that describe a customer's taste.
SIZE = 16
_PARTS = [f"v{i}" for i in range(SIZE)]
#: Groups whose directions have at least this cosine are one.
ALIKE = 0.9
#: The list of all customers together.
EVERYBODY = -1


def _centred(customers: DataFrame) -> DataFrame:
    """Vectors of length one, without the part that all customers share."""
    shared = customers.agg(*[F.sum(F.col(v) * F.col("products")).alias(v) for v in _PARTS], F.sum("products").alias("n")).first()
    own = customers.select("customer_id", "products", *[(F.col(v) - shared[v] / shared["n"]).alias(v) for v in _PARTS])
    length = F.sqrt(sum(F.col(v) * F.col(v) for v in _PARTS))
    return own.withColumn("length", length).select(
        "customer_id", "products", *[F.when(F.col("length") > 0, F.col(v) / F.col("length")).otherwise(0.0).cast("float").alias(v) for v in _PARTS]
    )


def taste_vectors(spark: SparkSession, bought: DataFrame, steps: int = 4) -> DataFrame:
    """``customer_id``, its number of ``products`` and ``SIZE`` numbers that are close for customers with similar purchases.

    Every product starts with random numbers. A customer takes the mean of their products, a product the mean
    of its customers, and so on: customers who are linked by many purchases grow alike. Every step
    passes over the purchases once each way, whatever number of products a customer has.
    """
    random = [(F.xxhash64("product_id", F.lit(i)) / float(1 << 63)).alias(v) for i, v in enumerate(_PARTS)]
    means = [F.avg(v).cast("float").alias(v) for v in _PARTS]
    count = F.count(F.lit(1)).alias("products")
    customers = materialize(bought.select("customer_id", *random).groupBy("customer_id").agg(count, *means), spark, "tastes")
    for _ in range(steps):
        products = bought.join(_centred(customers).drop("products"), "customer_id").groupBy("product_id").agg(*means)
        customers = materialize(bought.join(products, "product_id").groupBy("customer_id").agg(count, *means), spark, "tastes")
    return _centred(customers)


def _directions(means: list) -> list[list[float]]:
    """The directions of some mean vectors, without those that nearly repeat an earlier one."""
    kept: list[list[float]] = []
    for mean in means:
        length = math.hypot(*[mean[v] for v in _PARTS]) or 1.0
        one = [mean[v] / length for v in _PARTS]
        if all(math.sumprod(one, other) < ALIKE for other in kept):
            kept.append(one)
    return kept


def _nearest(directions: list[list[float]]) -> Column:
    """The number of the direction that comes closest to a customer's vector."""
    dots = [" + ".join(f"{v} * {x!r}D" for v, x in zip(_PARTS, one)) for one in directions]
    return F.greatest(*[F.expr(f"struct({dot} AS dot, {i} AS taste)") for i, dot in enumerate(dots)], F.lit(None))["taste"]


def taste_groups(spark: SparkSession, bought: DataFrame, groups: int = 32, rounds: int = 5) -> DataFrame:
    """``customer_id``, its number of ``products`` and its ``taste``, one of at most ``groups``.

    The groups start as the customers whose numbers have the same signs. In each round everyone moves to the group
    that points their way, and groups that point the same way become one. Only the groups' means leave the tasks.
    """
    tastes = materialize(taste_vectors(spark, bought), spark, "taste-vectors")
    group = F.concat(*[F.when(F.col(v) > 0, "+").otherwise("-") for v in _PARTS])
    for _ in range(rounds):
        means = tastes.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("size"), *[F.avg(v).alias(v) for v in _PARTS])
        group = _nearest(_directions(means.orderBy(F.desc("size"), "group").limit(groups).collect()))
    return tastes.select("customer_id", "products", group.alias("taste"))


def product_recommendations(spark: SparkSession, fact: DataFrame, count: int = 10, hold_back_days: int = 0) -> DataFrame:
    """``count`` products for each customer who has not bought them, best first (``rank`` from 1).

    They are those with the most buyers among customers of the same taste, then those with the most buyers
    of all; equal ones in the order of their ids. A customer gets fewer only if they have bought nearly everything.
    Sales of the last ``hold_back_days`` days are not looked at, so that they can tell how good the list is.

    A customer with n products needs no more than the first n + ``count`` places of a list, so the
    work grows with the purchases, and no list is cut short.
    """
    last = fact.agg(F.max("date")).first()[0]
    if last is None:
        return spark.createDataFrame([], RECOMMENDATIONS)
    known = fact.where(F.col("date") <= F.date_sub(F.lit(last), hold_back_days))
    bought = materialize(known.select("customer_id", "product_id").distinct(), spark, "purchases")
    if bought.isEmpty():
        return spark.createDataFrame([], RECOMMENDATIONS)
    customers = materialize(taste_groups(spark, bought), spark, "taste-groups")

    buyers = bought.join(customers, "customer_id").groupBy("taste", "product_id").agg(F.count(F.lit(1)).alias("buyers"))
    buyers = materialize(buyers, spark, "taste-buyers")
    of_all = buyers.groupBy(F.lit(EVERYBODY).alias("taste"), "product_id").agg(F.sum("buyers").alias("buyers"))
    order = F.struct("taste", (-F.col("buyers")).alias("fewer"), "product_id").alias("entry")
    placed = materialize(rows_below(buyers.unionByName(of_all).select(order), "entry", "before"), spark, "taste-lists")
    lists = placed.groupBy("entry.taste").agg(F.min("before").alias("start"), F.count(F.lit(1)).alias("size"))  # a row per taste
    entries = placed.select("entry.taste", "entry.product_id", "before").join(F.broadcast(lists), "taste")
    entries = entries.select("taste", "product_id", (F.col("before") - F.col("start") + 1).alias("place"))

    needed = F.col("products") + count
    used = F.when(F.col("size") < needed, F.array("taste", F.lit(EVERYBODY))).otherwise(F.array("taste"))
    places = customers.join(F.broadcast(lists), "taste").select("customer_id", needed.alias("needed"), F.posexplode(used).alias("turn", "taste"))
    places = places.select("customer_id", "turn", "taste", F.explode(F.expr("sequence(1L, needed)")).alias("place"))
    offered = places.join(entries, ["taste", "place"]).join(bought, ["customer_id", "product_id"], "left_anti")
    offered = offered.groupBy("customer_id", "product_id").agg(F.min(F.struct("turn", "place")).alias("at"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("at"))
    return offered.withColumn("rank", rank).where(F.col("rank") <= count).select("customer_id", "rank", "product_id")
