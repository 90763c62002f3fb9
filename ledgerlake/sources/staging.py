"""Typed staging copies of the operational tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators.erasure import without_erased
from ledgerlake.plans.maintenance import VersionedTable


def extract_to_staging(spark: SparkSession, tables: dict[str, DataFrame], staging_root: str) -> DataFrame:
    """Copy each table whole to ``staging_root/<name>``, replacing the previous copy.

    Every row and column is kept with the source types, but for the text of customers erased there. Each copy is a new version of a
    ``VersionedTable``, so the previous one stays readable until the new one is whole. Returns
    ``(table_name, row_count)`` counted on the written copies.
    """
    root = staging_root.rstrip("/")
    copies = {
        name: VersionedTable(spark, f"{root}/{name}", schemas.SOURCE_SCHEMAS.get(name, df.schema)).replace(
            without_erased(spark, df, root)
        )
        for name, df in tables.items()
    }
    counts = [
        copy.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, copy in copies.items()
    ]
    return reduce(DataFrame.unionByName, counts)
