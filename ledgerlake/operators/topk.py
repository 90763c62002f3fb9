"""Exact top-k per group without gathering a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, split_by: str, splits: int = 64) -> DataFrame:
    """The first ``k`` rows of each ``group`` under ``order``, with their ``rank`` (1..k).

    A window over a whole group puts the group in one task. Here each group is
    first cut into ``splits`` sub-groups by a hash of ``split_by`` and ranked
    inside those; only each sub-group's first ``k`` rows go on to the final
    ranking, so a group holding a large share of the rows is spread over up to
    ``splits`` tasks and the final step sees at most ``splits * k`` rows per
    group. The result is exact: every row of a group's top ``k`` is in the top
    ``k`` of its sub-group. ``order`` must be a total order (break ties).
    """
    sub = F.pmod(F.xxhash64(F.col(split_by)), F.lit(splits))
    first = df.withColumn("_sub", sub).withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_sub").orderBy(*order))
    )
    candidates = first.where(F.col("_r") <= k).drop("_sub", "_r")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)
