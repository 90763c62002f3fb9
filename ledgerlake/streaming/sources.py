"""Streaming reads of the shop's tables and the batch-keyed sink they write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlake.workspace import read_or_empty


def watch_path(path: str) -> str:
    """The path a file stream should watch for ``path``.

    A file stream watches a directory or a glob. Writing the last character
    of the name as a one-character class (``name.parque[t]``) turns any path
    into a glob matching exactly that name, so a data set stored as a single
    file or as a folder of files can be streamed alike.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the Parquet files arriving under ``path`` as a stream.

    Files are found at any depth, so each delivery may land as its own folder.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(watch_path(path))


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows of ``table`` under ``root/table/batch_id=N``.

    Overwriting the batch's own folder makes a replayed batch (after a
    restart) replace its earlier attempt instead of adding its rows twice;
    reading ``root/table`` sees every batch once.
    """
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{table}/batch_id={batch_id}")


def read_batches(
    spark: SparkSession, root: str, table: str, schema: StructType, exclude_batch: int | None = None, only_batch: int | None = None
) -> DataFrame:
    """All batches written by ``write_batch`` for ``table``, without the batch column.

    ``exclude_batch`` leaves out one batch's folder, so that a replayed batch
    does not mistake its own earlier attempt for previous progress;
    ``only_batch`` reads a single one.
    """
    path = f"{root.rstrip('/')}/{table}"
    df = read_or_empty(spark, path, StructType([*schema.fields, StructField("batch_id", LongType())]))
    if exclude_batch is not None:
        df = df.where(F.col("batch_id") != exclude_batch)
    if only_batch is not None:
        df = df.where(F.col("batch_id") == only_batch)
    return df.select(*[f.name for f in schema.fields])
