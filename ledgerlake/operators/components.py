"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.workspace import materialize


def _lowest(pairs: DataFrame, node: str, other: str) -> DataFrame:
    """The smallest ``other`` of each ``node``, merged inside each task before the shuffle."""
    return pairs.groupBy(node).agg(F.min(other).alias("low"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; loops, repeated
    and null edges are harmless. Each round first hangs every node's larger neighbours on its
    smallest one, then its smaller ones, which at least halves the paths; the
    number of rounds grows with the logarithm of the longest path. Every round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    links = edges.select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).where("lo < hi").distinct()
    links = materialize(links, spark, "components")
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("lo", "hi"))).first()
        if found[0] == 0 or tuple(found) == state:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        state = tuple(found)
        both = links.select(F.col("lo").alias("node"), F.col("hi").alias("other")).unionAll(links.select("hi", "lo"))
        large = (
            both.join(_lowest(both, "node", "other"), "node")
            .where("other > node")
            .select(F.least("low", "node").alias("lo"), F.col("other").alias("hi"))
            .distinct()
        )
        lowest = _lowest(large, "hi", "lo")
        small = large.join(lowest, "hi").where("low < lo").select(F.col("low").alias("lo"), F.col("lo").alias("hi"))
        links = materialize(small.unionAll(lowest.select("low", "hi")).distinct(), spark, "components")
