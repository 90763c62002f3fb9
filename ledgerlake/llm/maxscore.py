"""Exact top-k search by inner product with MaxScore.

A vector's component is the posting of a term, and a query weighs the terms. In each block of
vectors a term can add at most its weight times the block's largest (or, for a negative weight, smallest) component.
Terms are ordered by that bound. Those whose bounds together stay below the
query's k-th best score are non-essential: no vector gets into the results by them alone.
The others are traversed for all vectors; the non-essential ones are looked up only for
vectors that can still compete. The results of all blocks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.workspace import materialize

#: Vectors that are scored in full to find the first k-th best score.
FIRST = 512
STEP = 8
PACKED = "block string, ids binary, width int, parts binary"


def _packer(scale: float, rows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                kept = []
                for key, vector in zip(part.column(0).to_pylist(), part.column(1)):
                    if key is not None and vector.is_valid and vector.values.null_count == 0:
                        x = np.asarray(vector.values, np.float64)
                        if np.isfinite(x).all():
                            kept.append((key, np.floor(scale * x)))
                if kept:
                    width = max(len(x) for _, x in kept)
                    table = np.zeros((len(kept), width))
                    for row, (_, x) in zip(table, kept):
                        row[: len(x)] = x
                    ids = np.array([key for key, _ in kept], np.int64)
                    name = xxhash.xxh3_128_hexdigest(ids.tobytes() + table.tobytes())
                    columns = [[name], [ids.tobytes()], pa.array([width], pa.int32()), [table.tobytes()]]
                    yield pa.record_batch([pa.array(c) if isinstance(c, list) else c for c in columns], names=["block", "ids", "width", "parts"])

    return pack


def _padded(table: np.ndarray, width: int) -> np.ndarray:
    return np.pad(table, ((0, 0), (0, width - table.shape[1])))


def best_in_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the places and scores of the ``k`` best vectors, ties to smaller ids; ``own`` ids don't count.

    Components are whole numbers. Where sums could leave the range in which doubles are exact, 64-bit integers take over.
    """
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = _padded(queries, width), _padded(vectors, width)
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, width) >= 2**53:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    bounds = np.maximum(queries * vectors.max(0), queries * vectors.min(0))
    order = np.argsort(-bounds, axis=1, kind="stable")
    # rest[q, i]: the most that the terms from the i-th on can add.
    rest = np.zeros((len(queries), width + 1), bounds.dtype)
    rest[:, :width] = np.cumsum(np.take_along_axis(bounds, order, 1)[:, ::-1], axis=1)[:, ::-1]

    first = queries @ vectors[:FIRST].T
    lowest = np.iinfo(np.int64).min // 2
    first = np.where(own[:, None] == ids[None, :FIRST], lowest, first)
    least = np.partition(first, -k, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(queries), lowest)
    essential = (rest >= least[:, None]).cumprod(1).sum(1).clip(0, width)
    chosen = np.zeros_like(queries)
    for q, n in enumerate(essential):
        chosen[q, order[q, :n]] = queries[q, order[q, :n]]
    partial = chosen @ vectors.T

    found = []
    for q, n in enumerate(essential.tolist()):
        places = np.flatnonzero((partial[q] + rest[q, n] >= least[q]) & (ids != own[q]))
        scores = partial[q, places]
        while n < width and len(places):
            terms = order[q, n : n + STEP]
            scores = scores + vectors[np.ix_(places, terms)] @ queries[q, terms]
            n = min(width, n + STEP)
            competing = scores + rest[q, n] >= least[q]
            places, scores = places[competing], scores[competing]
        if len(places) > k:
            good = scores >= np.partition(scores, -k)[-k]
            places, scores = places[good], scores[good]
            first_k = np.lexsort((ids[places], -scores))[:k]  # one vector may fill a third of the block
            places, scores = places[first_k], scores[first_k]
        found.append((places, scores))
    return found


def top_matches(
    spark: SparkSession,
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: float = 256.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_rows: int = 512,
    block_rows: int = 8192,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best rows with another id.

    Components are first multiplied by ``scale`` and rounded down. Rows without an id, null vectors
    and vectors with null or non-finite components take no part. Missing components of shorter vectors count as
    zero. Ties go to the smaller id. The queries are a stated share of the rows; blocks of them meet blocks of vectors.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    asked = vectors.where(is_query).select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    blocks = max(1, math.ceil(asked.count() / query_rows))
    queries = materialize(asked.repartition(blocks).mapInArrow(_packer(scale, query_rows), PACKED), spark, "query-blocks")
    queries = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns])
    packed = rows.mapInArrow(_packer(scale, block_rows), PACKED).select("ids", "width", "parts")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                name, q_ids, q_width, q_parts, ids, width, parts = (c[i].as_py() for c in batch.columns)
                own, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                asked = np.frombuffer(q_parts).reshape(len(own), q_width)
                best = best_in_block(asked, own, np.frombuffer(parts).reshape(len(ids), width), ids, k)
                n = [len(places) for places, _ in best]
                columns = {
                    "query": [f"{name}/{q}" for q, m in enumerate(n) for _ in range(m)],
                    "query_id": np.repeat(own, n),
                    "vec_id": np.concatenate([ids[places] for places, _ in best]),
                    "score": np.concatenate([scores for _, scores in best]).astype(np.int64),
                }
                yield pa.record_batch(columns)

    found = queries.crossJoin(packed).mapInArrow(search, "query string, query_id long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
