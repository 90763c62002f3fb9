"""Where jobs write their tables when the caller names no location.

Jobs that must leave tables behind (staging copies, the published warehouse,
quarantines, stream checkpoints) write under the shared folder that the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh, uniquely
named sub-folder, so reruns never collide and nothing has to be deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_id() -> str:
    """A sortable, unique name for one run: UTC time then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/ledgerlake/{name}/{run_id()}"


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet rows at ``path``, or none if nothing has been written there; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def materialize(df, spark: SparkSession, name: str):
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Cuts the lineage like a checkpoint, computes the rows exactly once, and
    leaves a table that survives the loss of any executor.
    """
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
