"""Exact duplicates: documents whose texts are the same but for runs of white space.

Rows are grouped by a 128-bit hash of the normalised text, and the aggregation
compares the texts themselves inside each hash group, so two texts that share a
hash stay apart. Copies are merged inside each map task before anything is
shuffled: a text with a million copies reaches the next stage as one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _keyed(docs: DataFrame, id_col: str, text_col: str, hash128: Callable[[Column], Column]) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    return rows.select("doc_id", "text", hash128(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))


def _classes(keyed: DataFrame) -> DataFrame:
    # Grouping by hash and text compares the bytes; the digest then names the text without carrying it.
    same_text = keyed.groupBy("hash", "text", "text_sha256")
    return same_text.agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).drop("text")


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash128: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """Which row stays of each group of equal texts.

    One row per input row: ``doc_id``, ``keep_id`` (smallest id with this text),
    ``group_size``, ``kept`` and ``text_sha256``. A null text equals the empty
    text. Null ids come last; of rows that repeat both id and text, one is kept.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    keyed = _keyed(docs, id_col, text_col, hash128)
    repeats = keyed.groupBy("hash", "text_sha256", "doc_id").agg(F.count(F.lit(1)).alias("repeats"))
    return (
        repeats.join(_classes(keyed), ["hash", "text_sha256"])
        .withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns."""
    # A struct equals another when both hold null, so rows without an id find their group too.
    owner = F.struct(F.col("keep_id").alias("id"))
    kept = _classes(_keyed(docs, id_col, text_col, F.md5)).select("hash", "text_sha256", owner.alias("owner"))
    text = normalised(F.col(text_col))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.md5(text).alias("hash"),
        F.sha2(text, 256).alias("text_sha256"),
        F.struct(F.col(id_col).alias("id")).alias("owner"),
    )
    keys = ["hash", "text_sha256", "owner"]
    return rows.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")
