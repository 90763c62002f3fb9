"""Dated versions of customers' details, so that past sales keep the details of their day."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerlake import schemas
from ledgerlake.operators.gapfill import TOTAL
from ledgerlake.workspace import read_or_empty

VERSIONS = StructType([*schemas.CUSTOMER_DIM.fields, StructField("valid_from", DateType())])
DETAILS = [f.name for f in schemas.CUSTOMER_DIM.fields if f.name != "customer_id"]


class CustomerHistory:
    """All versions of all customers in one table under ``root``, which only ever grows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/customer_versions"

    def stored(self) -> DataFrame:
        """One row per version: the columns of the customer dimension and ``valid_from``."""
        return read_or_empty(self.spark, self.path, VERSIONS)

    def versions(self) -> DataFrame:
        """The stored versions with ``valid_to``, the day before the next one, null for a customer's last."""
        following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
        return self.stored().withColumn("valid_to", F.date_sub(following, 1))

    def add_extract(self, extract: DataFrame, day: dt.date) -> None:
        """Store a version, valid from ``day``, of each customer whose details differ from the last one stored.

        Customers that the extract lacks keep their last version. Extracts come in the order of their
        dates. Loading the latest one again, also after a load that was cut short, adds only what is still missing.
        """
        last_day = self.stored().agg(F.max("valid_from")).first()[0]
        if last_day and day < last_day:
            raise ValueError(f"an extract of {last_day} is stored already: {day} comes too late")
        last = self.stored().groupBy("customer_id").agg(F.max_by(F.struct(*DETAILS), "valid_from").alias("last"))
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"last.{c}")) for c in DETAILS])
        rows = extract.select("customer_id", *DETAILS).join(last, "customer_id", "left")
        new = rows.where(F.col("last").isNull() | ~same).select("customer_id", *DETAILS, F.lit(day).alias("valid_from"))
        new.write.mode("append").parquet(self.path)


def sales_by_version(versions: DataFrame, fact: DataFrame) -> DataFrame:
    """Each customer version with the number and revenue of the sales on its days.

    Sales before a customer's first version belong to that one. The fact is reduced to a row per customer
    and day first, so a customer with many sales has no more rows than there are days.
    """
    daily = fact.groupBy("customer_id", "date").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("amount"))
    first = F.min("valid_from").over(Window.partitionBy("customer_id"))
    spans = versions.withColumn("since", F.when(F.col("valid_from") > first, F.col("valid_from")))
    of_version = (
        (spans["customer_id"] == daily["customer_id"])
        & (F.col("since").isNull() | (F.col("date") >= F.col("since")))
        & (F.col("valid_to").isNull() | (F.col("date") <= F.col("valid_to")))
    )
    sold = spans.join(daily, of_version).groupBy(spans["customer_id"], "valid_from").agg(
        F.sum("lines").alias("lines"), F.sum("amount").alias("amount")
    )
    return versions.join(sold, ["customer_id", "valid_from"], "left").select(
        "customer_id",
        "valid_from",
        "valid_to",
        *DETAILS,
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("amount", F.lit(0)).cast(TOTAL).alias("total_amount"),
    )
