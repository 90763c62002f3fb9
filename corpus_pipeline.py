"""Prepares the documents of a corpus for training.

Each stage works on all rows that the one before it kept, and is written to the shared
folder before the next begins, so a failed run costs one stage at most:

1. ``quality``: junk goes, by a classifier that learns from rules of thumb.
2. ``exact_copies``: of equal texts, the document with the smallest id stays.
3. ``near_copies``: so does one of each group of nearly equal texts.
4. ``mix``: sources are brought to their target weights, repeating or leaving out blocks of text.
5. ``encode``: texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, exact, mixing, quality, simhash
from ledgerlake.workspace import materialize


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier does not reject."""
    scored = quality.quality_scores(spark, docs.select(F.struct("*").alias("document"), "text"))
    return scored.where(F.col("quality") >= quality.KEEP).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as the mix takes them, in blocks of a training context's length."""
    return mixing.mixed_documents(spark, docs, block_words=2048)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of each text of the mix."""
    return bpe.encode_texts(spark, docs, bpe.tokenizer_text())


STAGES = [
    ("quality", keep_sound),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded training mix of the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, f"corpus-{name}")
    return docs
