"""Ready-to-run corpus jobs over a folder of tables: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, divergence, exact, language, maxscore, mixing, packing, quality, secret_scan, sharding, simhash
from ledgerlake.workspace import fresh_dir

#: Output shards of a corpus; more than the writers of one run, few enough for large files.
SHARDS = tuple(f"shard-{n:03d}" for n in range(64))


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash over three-word shingles and two bits."""
    return simhash.near_copies(spark, _documents(spark, source_dir), words=3, max_bits=2)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact-duplicate group of every document and whether it stays."""
    return exact.exact_copies(_documents(spark, source_dir))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The output shard of every document; documents without an id are spread by their text."""
    docs = _documents(spark, source_dir).select("doc_id", "text")
    key = F.coalesce(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(0))
    return sharding.place_rows(spark, docs, key, SHARDS).select("doc_id", "slot", "shard")


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of likely secrets in every document, by a ledger of scanned contents.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base kinds, whose places ``base_sha256``
    digests; ``spans`` lists all kinds as ``kind:start:end``.
    """
    docs = _documents(spark, source_dir)
    found = secret_scan.secrets_by_path(spark, docs, fresh_dir(spark, "secret-ledger"))
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    named = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(named, k))).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select(
        F.col("path").alias("doc_id"), *counts, F.sha2(_digest(base), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans")
    )


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document the number of its tokens and digests of its token ids and of the text they decode to."""
    definition = bpe.tokenizer_text(tokenizer)
    encoded = bpe.encode_texts(spark, _documents(spark, source_dir), definition)
    return bpe.decode_ids(spark, encoded, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document and whether it is kept."""
    scored = quality.quality_scores(spark, _documents(spark, source_dir).select("doc_id", "text"))
    return scored.select("doc_id", "quality", (F.col("quality") >= quality.KEEP).alias("kept"))


def mixed_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of its sources takes, against the source's size and target."""
    return mixing.words_taken(spark, _documents(spark, source_dir), weights=(5, 2, 1), share=1.5, most=2.0)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding with all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return maxscore.top_matches(spark, vectors, F.col("vec_id") % 50 == 0, k=5, scale=256.0)


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every web page, with a text model learnt from the labelled documents."""
    model = language.fit_text_model(_documents(spark, source_dir))
    return language.page_languages(spark, spark.read.parquet(f"{source_dir}/pages.parquet"), model)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens, with a checksum of its token ids."""
    packed = packing.pack_documents(spark, _documents(spark, source_dir), packing.tokenizer_text(tokenizer))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each source of each language differs from the others, and the terms by which it stands out."""
    return divergence.source_divergence(spark, _documents(spark, source_dir))
