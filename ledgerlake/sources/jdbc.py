"""Operational tables read from and written to a database over JDBC.

A whole-table extract is split into parallel key ranges with Spark's JDBC
source. Spark gives the first range every key below the first boundary and
every null key, and the last range every key from the last boundary up, so
no row is lost or read twice however the bounds are chosen; the bounds only
balance the ranges. They come from one ``MIN``/``MAX`` query in the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None, quote: str = '"'):
    """``(min, max)`` of ``key`` in ``table``, computed by the database.

    ``quote`` wraps the column name (``"`` for ANSI databases, a backquote for MySQL).
    """
    q = f"{quote}{key}{quote}"
    query = f"(SELECT MIN({q}) AS lo, MAX({q}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
    quote: str = '"',
) -> DataFrame:
    """Read a whole table, in ``num_partitions`` key ranges when ``key`` is given."""
    props = dict(properties or {})
    if key is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = key_bounds(spark, url, table, key, props, quote)
    if lo is None or lo == hi:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=f"{quote}{key}{quote}",
        lowerBound=int(lo),
        upperBound=int(hi),
        numPartitions=num_partitions,
        properties=props,
    )


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Run ``query`` in the database and read its result (the join runs where the data is)."""
    return spark.read.format("jdbc").options(url=url, query=query, **(properties or {})).load()


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Append rows by column name, in batched inserts (one transaction per partition)."""
    df.write.mode("append").option("batchsize", str(batch_size)).jdbc(url, table, properties=properties or {})
