"""Spark settings the jobs are designed to run with on a cluster.

The jobs lean on adaptive query execution: shuffles start with enough
partitions for the input and are coalesced at run time, a join side is
broadcast only when its measured size is small, and a skewed join key (a
customer or product holding a large share of the lines) is split across
tasks. ``cluster_settings`` sizes these from the input volume; ``apply`` sets
the ones a running session accepts.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def shuffle_partitions(input_bytes: int, partition_bytes: int = 256 * MB, minimum: int = 200, maximum: int = 200_000) -> int:
    """Initial shuffle partitions so that each holds about ``partition_bytes`` of input."""
    return max(minimum, min(maximum, math.ceil(input_bytes / partition_bytes)))


def cluster_settings(input_bytes: int, partition_bytes: int = 256 * MB, broadcast_bytes: int = 64 * MB) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet input."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        # Broadcast decided on measured sizes at run time; the static estimate
        # (from file sizes) is kept lower because it can be off after filters.
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(10 * MB),
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes, partition_bytes)),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.session.timeZone": "UTC",
    }


def apply(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on ``spark``."""
    for key, value in settings.items():
        spark.conf.set(key, value)
