"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in a few bits.

Fingerprints are looked up in an inverted index over the bytes at their eight
positions. Two fingerprints that differ in at most ``k`` bits share the bytes at
8 - k positions or more. The index files each fingerprint under the bytes at four
positions at a time, chosen so that any such pair meets in at least one list; for
every pair that meets, the shared positional bytes are counted, pairs below the guaranteed
number are dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.components import connected_components
from ledgerlake.workspace import materialize

SEED = 42
BLOCK = 1 << 16


def simhash(text: bytes | None, words: int = 3) -> int:
    """The fingerprint of a UTF-8 text over its shingles of ``words`` words, as a signed 64-bit number.

    A bit is set when more than half of the shingles' XXH64 hashes have it. A text of fewer
    words is one shingle; a text without words, or null, has fingerprint zero.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(tokens) - words + 1)
    ends = ends[words - 1 :] if len(tokens) >= words else ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):  # keeps the bits of a very long text from filling memory
        spans = zip(starts[at : min(at + BLOCK, n)].tolist(), ends[at : at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """``simhash`` of a text column."""

    def each(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return F.pandas_udf(each, "long")(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


#: Two of four blocks of two bytes: two differing bytes leave one of these six choices whole.
MASKS = [_signed((0xFFFF << 16 * i) | (0xFFFF << 16 * j)) for i, j in combinations(range(4), 2)]


def _close(max_bits: int) -> Column:
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((F.shiftrightunsigned(differ, 8 * p).bitwiseAND(F.lit(255)) == 0).cast("int") for p in range(8))
    return (shared >= 8 - max_bits) & (F.bit_count(differ) <= max_bits)


def _links_of_crowded(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints without comparing pairs.

    Two values that differ in two bits both lie one bit from a common value, and at most
    65 fingerprints lie within one bit of any value, so its group is small and one star links it.
    """
    if max_bits == 0:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    near = F.array(F.col("print"), *[F.col("print").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)])
    groups = (
        prints.select("print", F.explode(near).alias("value")).groupBy("value").agg(F.collect_list("print").alias("members"))
    )
    groups = groups.where(F.size("members") > 1)
    if max_bits == 1:
        groups = groups.where(F.array_contains("members", F.col("value")))
    centre = F.col("value") if max_bits == 1 else F.array_min("members")
    return groups.select(centre.alias("a"), F.explode("members").alias("b")).where("a != b")


def linked_fingerprints(spark: SparkSession, prints: DataFrame, max_bits: int = 2, crowded: int = 256) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct fingerprints (``print``) differing in at most ``max_bits`` bits.

    Lists of up to ``crowded`` fingerprints are compared pair by pair; the members of longer
    ones are linked through the values one bit away, which takes the same 65 rows for each
    however long the list is.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    lists = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(MASKS)])
    postings = prints.select("print", F.inline(lists))
    lengths = postings.groupBy("mask", "bytes").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    shared = materialize(postings.join(lengths, ["mask", "bytes"]), spark, "fingerprint-lists")
    short = shared.where(F.col("length") <= crowded)
    left, right = (short.select("mask", "bytes", F.col("print").alias(side)) for side in "ab")
    pairs = left.join(right, ["mask", "bytes"]).where("a < b").where(_close(max_bits)).select("a", "b")
    long = shared.where(F.col("length") > crowded).select("print").distinct()
    return pairs.unionAll(_links_of_crowded(long, max_bits))


def near_copies(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 3,
    max_bits: int = 2,
    crowded: int = 256,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``max_bits`` differing bits
    reach. Texts without words share fingerprint zero and are linked like any others;
    a component whose ids are all null has a null ``component_id``. Repeated rows are
    returned as often as they come. Equal fingerprints are merged before any comparison.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), words).alias("print"))
    rows = materialize(rows, spark, "fingerprints")
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(spark, linked_fingerprints(spark, prints.select("print"), max_bits, crowded))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    component = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(component, "root").select("print", "component_id")
    return rows.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, that with the smallest id, with all its columns.

    Rows without an id stay. An id that rows in several components share goes only if it is
    the smallest in none of them.
    """
    ids = near_copies(spark, docs, id_col, text_col).where("doc_id IS NOT NULL").groupBy("doc_id")
    copies = ids.agg(F.bool_or(F.col("component_id") == F.col("doc_id")).alias("first")).where("NOT first")
    return docs.join(copies, docs[id_col] == copies["doc_id"], "left_anti")
