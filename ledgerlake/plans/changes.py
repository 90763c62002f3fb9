"""Bringing a stored sales fact up to date by rebuilding only the dates whose sales changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake import schemas
from ledgerlake.operators.gapfill import TOTAL
from ledgerlake.workspace import materialize, read_or_empty, run_id

DAYS = schemas.ddl("date DATE, run STRING, line_count BIGINT, total_amount DECIMAL(29,4), digest_a DECIMAL(38,0), digest_b DECIMAL(38,0)")
ROWS = StructType([*schemas.SALES_FACT.fields, StructField("run", StringType())])


def day_digests(fact: DataFrame) -> DataFrame:
    """Per date the number and revenue of its rows and two sums of row hashes, which repeated rows change too.

    Two days with the same figures hold the same rows, but for a chance of one in 2**128.
    """
    columns = [f.name for f in schemas.SALES_FACT.fields]
    one, other = F.xxhash64(*columns), F.xxhash64(F.lit("other"), *reversed(columns))
    return fact.groupBy("date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total_amount").cast(TOTAL).alias("total_amount"),
        F.sum(one.cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest_a"),
        F.sum(other.cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest_b"),
    )


class DatedFact:
    """A sales fact whose dates can be replaced one by one, without touching the files of the others.

    Each update writes the rows of its dates under ``root/rows/run=...`` and then, as one small table, which run
    holds these dates now and their digests. Readers take each date's rows from its latest run. An update
    that stops before the second step changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def days(self) -> DataFrame:
        """The latest run of each date ever stored, with the figures of ``day_digests``; zero rows for an emptied date."""
        found = read_or_empty(self.spark, f"{self.root}/days/*", DAYS)
        return found.groupBy("date").agg(F.max_by(F.struct(*[c for c in DAYS.names if c != "date"]), "run").alias("day")).select("date", "day.*")

    def read(self) -> DataFrame:
        """The fact as it stands."""
        rows = read_or_empty(self.spark, f"{self.root}/rows", ROWS)
        current = F.broadcast(self.days().select("date", "run"))  # one row per day
        return rows.join(current, ["date", "run"], "left_semi").select(*schemas.SALES_FACT.names)

    def refresh(self, fact: DataFrame) -> DataFrame:
        """Make the stored rows those of ``fact``; the changed dates with their figures before and after.

        The stored rows are not read: the digests kept with them tell which dates differ. Rows are written
        in the order of their dates, so a date's rows lie in few files.
        """
        run = run_id()
        fact = materialize(fact.select(*schemas.SALES_FACT.names), self.spark, "todays-fact")
        figures = ("line_count", "total_amount", "digest_a", "digest_b")
        before = self.days().select("date", *[F.col(c).alias(f"old_{c}") for c in figures])
        both = before.join(day_digests(fact), "date", "full")
        zero = F.lit(0)
        both = both.select("date", *[F.coalesce(c, zero.cast(DAYS[c.removeprefix("old_")].dataType)).alias(c) for f in figures for c in (f, f"old_{f}")])
        changed = materialize(both.where(" OR ".join(f"{c} <> old_{c}" for c in figures)), self.spark, "changed-days")
        if not changed.isEmpty():
            days = F.broadcast(changed.select("date"))
            rows = fact.join(days, "date", "left_semi").repartitionByRange("date", "order_id").sortWithinPartitions("date")
            rows.write.parquet(f"{self.root}/rows/run={run}")
            changed.select("date", F.lit(run).alias("run"), *figures).coalesce(1).write.parquet(f"{self.root}/days/{run}")
        return changed.select(
            "date",
            F.col("old_line_count").alias("lines_before"),
            F.col("line_count").alias("lines_after"),
            F.col("old_total_amount").alias("amount_before"),
            F.col("total_amount").alias("amount_after"),
        )
