"""Byte-pair encoding of whole documents, encoding passages that documents share only once.

Texts are cut into chunks where a rolling hash of the last bytes says so, so that equal
passages give equal chunks wherever they stand. The chunks that save the most work
are encoded once, and their token ids are sent to all tasks. A document then takes the ids
of the chunks it shares. What lies around a join between chunks is encoded anew, from the last
place before it to the first place after it where every encoding must split: there
both agree, and the whole is exactly what encoding the document in one piece gives.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level tokenizers of this family split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 1 << 20
#: A chunk ends where the top ten bits of the rolling hash are zero: after 1,024 bytes on average.
END_BITS = 10
LONGEST_CHUNK = 8192
MIX = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def byte_names() -> dict[str, int]:
    """The character that stands for each byte: itself where it prints, else the next one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {chr(b if b in prints else next(rest)): b for b in range(256)}


class ByteBpe:
    """Encodes and decodes as the ``tokenizers`` library does with the same file, several times as fast."""

    def __init__(self, definition: str):
        self.definition = definition
        model = json.loads(definition)
        names = byte_names()
        ranks = {bytes(names[c] for c in token): n for token, n in model["model"]["vocab"].items() if set(token) <= names.keys()}
        added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        for token in added:
            ranks.pop(token.encode(), None)
        self.fast = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)

    @cached_property
    def plain(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The token ids of a text; without ``special``, the names of special tokens are ordinary text."""
        try:
            return np.asarray(self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=()), np.int32)
        except ValueError:  # a run of millions of blanks is beyond the pattern matcher
            self.plain.encode_special_tokens = not special
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.fast.decode_bytes(ids.tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_bpe(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def chunk_ends(text: bytes) -> np.ndarray:
    """Where the chunks of a UTF-8 text end, by a hash of the sixteen bytes before each place."""
    ends = []
    for at in range(0, len(text), PIECE):
        start = max(0, at - 15)
        rolled = MIX[np.frombuffer(text, np.uint8, min(at + PIECE, len(text)) - start, start)]
        for step in (1, 2, 4, 8):
            earlier = rolled[:-step] << np.uint32(step)
            rolled = rolled.copy()
            rolled[step:] += earlier
        found = np.flatnonzero(rolled >> np.uint32(32 - END_BITS) == 0) + start + 1
        ends.append(found[found > at])
    return np.unique(np.concatenate([*ends, [len(text)]])).astype(np.int64)


def chunks(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Start and bytes of each chunk that is short enough to be shared."""
    start = 0
    for end in chunk_ends(text).tolist():
        if 32 <= end - start <= LONGEST_CHUNK:
            yield start, text[start:end]
        start = end


def core(chunk: bytes) -> tuple[int, int]:
    """The part of a chunk whose token ids don't depend on what stands around it.

    Every encoding splits between a printing ASCII character and a blank or line feed after it,
    as no token has white space after another character and no added token has any.
    """
    codes = np.frombuffer(chunk, np.uint8)
    splits = np.flatnonzero((codes[:-1] > 32) & (codes[:-1] < 127) & ((codes[1:] == 32) | (codes[1:] == 10))) + 1
    return (int(splits[0]), int(splits[-1])) if len(splits) > 1 else (0, 0)


def encode_document(text: bytes, bpe: ByteBpe, shared: dict[bytes, tuple[int, int, bytes]]) -> np.ndarray:
    """The token ids of a text, taking those of shared chunks from ``shared``: core start, core end, ids."""
    parts, done = [], 0
    for start, chunk in chunks(text) if shared else ():
        if known := shared.get(chunk):
            first, last, ids = known
            if start + first > done:
                parts.append(bpe.encode(text[done : start + first].decode("utf-8", "replace")))
            parts.append(np.frombuffer(ids, np.int32))
            done = start + last
    if done < len(text):
        parts.append(bpe.encode(text[done:].decode("utf-8", "replace")))
    return np.concatenate(parts) if parts else np.empty(0, np.int32)


def _hash(chunk: bytes) -> int:
    return xxhash.xxh64_intdigest(chunk) - (1 << 63)


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            found = [(_hash(c), len(c)) for t in batch.column(0)[at : at + 256] for _, c in chunks(t.as_py() or b"")]
            hashes, lengths = zip(*found) if found else ((), ())
            yield pa.record_batch([pa.array(hashes, pa.int64()), pa.array(lengths, pa.int32())], names=["hash", "length"])


def shared_chunks(spark: SparkSession, texts: DataFrame, definition: str, most: int) -> dict[bytes, tuple[int, int, bytes]]:
    """The ``most`` chunks whose reuse saves the most bytes, each encoded once: at most ``most`` * 8,192 bytes of text."""
    counted = texts.mapInArrow(_count_chunks, "hash long, length int").groupBy("hash")
    counted = counted.agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("length")).where("n > 1")
    best = counted.orderBy(F.expr("(n - 1) * length").desc(), "hash").limit(most)
    wanted = frozenset(r["hash"] for r in best.select("hash").collect())
    if not wanted:
        return {}

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = set(wanted)
        for batch in batches:
            found = {}
            for text in batch.column(0):
                for _, chunk in chunks(text.as_py() or b""):
                    if (h := _hash(chunk)) in left:
                        left.remove(h)
                        found[h] = chunk
            yield pa.record_batch([pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())], names=["hash", "chunk"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(definition)
        for batch in batches:
            rows = [(c, *core(c)) for c in batch.column(0).to_pylist()]
            ids = [bpe.encode(c[a:b].decode("utf-8")).tobytes() for c, a, b in rows]
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.int32(), pa.int32()))] if rows else []
            if rows:
                yield pa.record_batch([*columns, pa.array(ids, pa.binary())], names=["chunk", "first", "last", "ids"])

    one_each = texts.mapInArrow(take, "hash long, chunk binary").groupBy("hash").agg(F.min("chunk").alias("chunk"))
    encoded = one_each.select("chunk").mapInArrow(encode, "chunk binary, first int, last int, ids binary")
    return {bytes(r["chunk"]): (r["first"], r["last"], bytes(r["ids"])) for r in encoded.where("last > first").collect()}


def encode_texts(
    spark: SparkSession,
    docs: DataFrame,
    definition: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_shared: int = 4096,
) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each row's whole text; null encodes as empty.

    ``definition`` is the content of a byte-level tokenizer file. ``most_shared`` bounds what is sent to
    every task, not what is encoded: other chunks are encoded where they stand, to the same ids.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    shared = spark.sparkContext.broadcast((definition, shared_chunks(spark, rows.select("text"), definition, most_shared)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, known = byte_bpe(shared.value[0]), shared.value[1]
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                ids = [encode_document(t.as_py() or b"", bpe, known) for t in part.column(1)]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.record_batch([part.column(0), lists], names=["doc_id", "ids"])

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(spark: SparkSession, encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the column ``decoded``, the text that the ids stand for."""
    known = spark.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(known.value)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = [bpe.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in part.column(1)]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded string")
