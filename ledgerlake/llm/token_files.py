"""Document lengths from flat token files that have no index.

Such a file is nothing but token ids of equal width, with an end-of-document id after each
document. It is cut into blocks, which any task can read on their own; each block is searched for the separator in one vector
operation; and a prefix scan over one small row per block carries the last separator
seen into the next block, so documents that cross blocks come out whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.workspace import materialize


#: Bytes that one task searches, block after block, and how many tasks there are at most.
TASK_BYTES = 1 << 26
MOST_TASKS = 100_000


def _open(path: str):
    """The file at a path as Spark names it, for reading at any place."""
    scheme, rest = path.split(":", 1)
    store, name = fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(rest, safe='/:@')}")
    return store.open_input_file(name)


def _tasks_can_open(files: DataFrame) -> bool:
    """Whether tasks reach the files' store without Spark's readers, tried on one file."""

    def attempt(paths: pd.Series) -> pd.Series:
        def opens(path: str) -> bool:
            try:
                _open(path).close()
            except (OSError, ValueError, NotImplementedError):
                return False
            return True

        return paths.map(opens)

    tried = files.limit(1).select(F.pandas_udf(attempt, "boolean")("file")).first()
    return tried is None or tried[0]


def _separators(spark: SparkSession, path: str, separator: int, width: int, block_tokens: int) -> DataFrame:
    """``file``, its ``tokens``, ``block`` and the places (``ends``) of the separators in the block."""
    size = width * block_tokens
    found = spark.read.format("binaryFile").load(path).where("length > 0")
    kept = [F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens")]
    numbers = F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size).cast("int"))

    def places(raw: bytes, n: int) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(raw, f"<u{width}", n) == separator).astype(np.int32)

    if not _tasks_can_open(found.select("path").toDF("file")):
        pieces = F.transform(numbers, lambda block: F.substring("content", block * size + 1, F.lit(size)))
        ends = F.pandas_udf(lambda parts: pd.Series([places(p, len(p) // width) for p in parts]), "array<int>")
        return found.select(*kept, F.posexplode(pieces).alias("block", "piece")).select("file", "tokens", "block", ends("piece").alias("ends"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, tokens, block in zip(batch["file"], batch["tokens"], batch["block"]):
                with _open(file) as opened:
                    ends = places(opened.read_at(size, block * size), min(block_tokens, tokens - block * block_tokens))
                yield pd.DataFrame({"file": [file], "tokens": [tokens], "block": [block], "ends": [ends]})

    total = found.agg(F.sum("length")).first()[0] or 0
    tasks = min(MOST_TASKS, max(spark.sparkContext.defaultParallelism, total // TASK_BYTES))
    blocks = found.select(*kept, F.explode(numbers).alias("block")).repartition(tasks)
    return blocks.mapInPandas(search, "file string, tokens long, block int, ends array<int>")


def document_lengths(
    spark: SparkSession, path: str, separator: int, width: int = 2, block_tokens: int = 1 << 20
) -> DataFrame:
    """``file``, ``nth`` document in it (from 0), ``start`` and ``n_tokens`` without separator, and whether it ``ended``.

    ``path`` names files of little-endian ids of ``width`` bytes, of any size; only in stores that Arrow's
    file systems do not open, where Spark reads files whole, each may have 2 GB at most. Two separators in
    a row enclose an empty document. Tokens after a file's last separator are a document that has not
    ended. An empty file has none.
    """
    if width not in (1, 2, 4, 8):
        raise ValueError("width must be 1, 2, 4 or 8 bytes")
    blocks = materialize(_separators(spark, path, separator, width, block_tokens), spark, "separators")

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("block").cast("long") * block_tokens
    summary = blocks.select("file", "block", F.size("ends").alias("n"), (first + F.try_element_at("ends", F.lit(-1)) + 1).alias("next"))
    summary = summary.select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.max("next").over(before), F.lit(0)).alias("open_since"),
    )
    rows = blocks.join(summary, ["file", "block"])
    last = F.col("block") == F.floor((F.col("tokens") - 1) / block_tokens)
    # The end of the file closes what its last separator leaves open.
    stops = F.transform("ends", lambda e: first + e)
    tail = F.when(last, F.array(F.col("tokens"))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select(
        "file",
        "tokens",
        "n_before",
        F.posexplode(F.arrays_zip(
            F.concat(stops, tail).alias("stop"),
            F.concat(F.array("open_since"), F.transform(stops, lambda s: s + 1)).alias("start"),
        )).alias("at", "doc"),
    ).where("doc.stop IS NOT NULL AND (doc.stop < tokens OR doc.start < tokens)")
    return rows.select(
        "file",
        (F.col("n_before") + F.col("at")).alias("nth"),
        F.col("doc.start").alias("start"),
        (F.col("doc.stop") - F.col("doc.start")).alias("n_tokens"),
        (F.col("doc.stop") < F.col("tokens")).alias("ended"),
    )
