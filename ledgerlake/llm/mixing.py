"""Mixing sources of text to target weights.

The words of each source are packed into blocks of fixed length. Every output shard
draws how many of its slots go to each source, at random by the sources' targets. A source's slots are
numbered through all shards and mapped to its blocks by a pseudorandom permutation, so
every block is taken once before any is taken again; slots and blocks meet in a join on the block's number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that one task numbers in a sequence.
ROWS_PER_PART = 5_000
#: Output shards whose draws one task makes, and slots that one task fills.
SHARDS_PER_PART = 1024
SLOTS_PER_TASK = 1 << 17
MOST_TASKS = 100_000


@dataclass
class Source:
    """One source: its place in code-point order, words, blocks, target in words, and slots in the mix."""

    name: str | None
    size: int
    blocks: int
    target: float = 0.0
    slots: int = 0


def shared_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight, none above ``most`` times its size; the excess is shared again by weight."""
    targets = [0.0] * len(sizes)
    open_, left = [i for i, n in enumerate(sizes) if n], min(total, most * sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def shard_draws(slots: Sequence[int], per_shard: int, seed: int) -> Iterator[np.ndarray]:
    """For each output shard, how many slots each source gets: multinomial draws until every source's are used up."""
    rng = np.random.default_rng(seed)
    left = np.array(slots, np.int64)
    while left.any():
        counts, want = np.zeros_like(left), min(per_shard, int(left.sum()))
        while want:
            drawn = np.minimum(rng.multinomial(want, left / left.sum()), left)
            counts, left, want = counts + drawn, left - drawn, want - int(drawn.sum())
        yield counts


def _scrambled(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Each ``index`` below its ``size`` mapped one to one to a number below ``size``, in an order that ``key`` picks.

    Four Feistel rounds permute the numbers of an even count of bits; those that come out too large go round again.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        high, low = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            salt = _scrambled(key[todo].astype(np.uint64) * np.uint64(8) + np.uint64(turn + 1))
            high, low = low, high ^ (_scrambled(low ^ salt) & mask[todo])
        out[todo] = (high << half[todo]) | low
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@dataclass
class Mix:
    """``placed``: each input row with its words' place in its source; ``slots``: the block in every output slot."""

    sources: list[Source]
    placed: DataFrame
    slots: DataFrame
    block_words: int


def _ordered(source: Source) -> tuple[bool, str]:
    return source.name is None, source.name or ""


def plan_mix(
    spark: SparkSession,
    docs: DataFrame,
    carried: Column,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 128,
    shard_slots: int = 1 << 16,
    seed: int = 11,
) -> Mix:
    """Which blocks a mix of ``docs`` (``doc_id``, ``text``, ``source``) takes.

    ``weights`` go to the sources in code-point order, null last, repeating. The mix has ``share`` times
    the words of the input; no source gives more than ``most`` times its own. ``carried`` is
    kept with each placed row. Sources, of which a recipe lists each, are few enough for the driver.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    parts = max(1, math.ceil(docs.count() / ROWS_PER_PART))
    tie = F.xxhash64("doc_id", "text")
    rows = docs.select(
        carried.alias("carried"), "doc_id", "source", size.alias("size"), tie.alias("tie"), F.pmod(tie, F.lit(parts)).alias("part")
    )
    order = Window.partitionBy("source", "part").orderBy("doc_id", "tie")
    rows = rows.withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("start", F.coalesce("start", F.lit(0).cast("long"))).withColumn("row", F.row_number().over(order))
    placed = materialize(rows.drop("tie"), spark, "mix-places")

    filled = placed.groupBy("source", "part").agg(F.sum("size").alias("words"))
    filled = filled.withColumn("blocks", F.ceil(F.col("words") / block_words))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.withColumn("first_block", F.coalesce(F.sum("blocks").over(before), F.lit(0)))
    totals = filled.groupBy("source").agg(F.sum("words"), F.sum("blocks")).collect()
    sources = sorted((Source(*row) for row in totals), key=_ordered)
    given = [weights[i % len(weights)] for i in range(len(sources))]
    for s, target in zip(sources, shared_out([s.size for s in sources], given, share * sum(s.size for s in sources), most)):
        s.target = target
        s.slots = min(math.floor(most * s.blocks), round(target * s.blocks / s.size)) if s.size else 0

    names = spark.createDataFrame([(i, s.name) for i, s in enumerate(sources)], "nth int, name string")
    filled = filled.join(F.broadcast(names), filled["source"].eqNullSafe(names["name"])).select("nth", "source", "part", "first_block")
    at = placed["source"].eqNullSafe(filled["source"]) & (placed["part"] == filled["part"])
    placed = placed.join(filled, at).drop(filled["source"]).drop(filled["part"])
    return Mix(sources, placed, _slots(spark, sources, shard_slots, seed), block_words)


def _slots(spark: SparkSession, sources: list[Source], shard_slots: int, seed: int) -> DataFrame:
    """``shard``, ``nth`` source, ``block`` and ``turn``, how often the block was taken before, of each output slot."""
    wanted, blocks = [s.slots for s in sources], [s.blocks for s in sources]
    parts = max(1, -(-sum(wanted) // (shard_slots * SHARDS_PER_PART)))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (int(p) for batch in batches for p in batch["id"]):
            # Each part has its share of every source's slots, which its shards then draw from.
            done, ends = (np.array([n * p // parts for n in wanted], np.int64) for p in (part, part + 1))
            for shard, counts in enumerate(shard_draws(ends - done, shard_slots, seed + part)):
                nth = np.flatnonzero(counts)
                # A part's shares are rounded, so it may have a last, small shard more.
                number = part * (SHARDS_PER_PART + 1) + shard
                yield pd.DataFrame({"shard": number, "nth": nth, "first": done[nth], "n": counts[nth], "blocks": np.array(blocks)[nth]})
                done = done + counts

    runs = spark.range(0, parts, 1, parts).mapInPandas(draw, "shard long, nth int, first long, n long, blocks long")
    # The runs are few and small until they are expanded: only a stated number keeps them apart.
    tasks = min(MOST_TASKS, -(-sum(wanted) // SLOTS_PER_TASK) + 1)
    slots = runs.repartition(tasks).select(
        "shard", "nth", "blocks", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("slot")
    )
    pick = F.pandas_udf(lambda i, n, k: pd.Series(permuted(i.to_numpy(), n.to_numpy(), k.to_numpy())), "long")
    block = pick(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("nth") + F.lit(seed * 1_000_003))
    return slots.select("shard", "nth", block.alias("block"), F.floor(F.col("slot") / F.col("blocks")).alias("turn"))


def _taken_blocks(mix: Mix) -> DataFrame:
    """For each placed row with words and each of its blocks in the mix: the words inside (``a`` up to ``b``) and ``turns``."""
    n = F.lit(mix.block_words)
    local = F.explode(F.sequence(F.floor(F.col("start") / n), F.floor((F.col("start") + F.col("size") - 1) / n)))
    keys = ["nth", "part", "row"]
    inside = mix.placed.where("size > 0").select(*keys, "start", "size", "first_block", local.alias("local"))
    inside = inside.select(
        *keys,
        (F.col("first_block") + F.col("local")).alias("block"),
        F.greatest(F.col("local") * n - F.col("start"), F.lit(0)).alias("a"),
        F.least((F.col("local") + 1) * n - F.col("start"), F.col("size")).alias("b"),
    )
    turns = mix.slots.groupBy("nth", "block").agg(F.count(F.lit(1)).alias("turns"))
    # Both sides grow with the corpus: neither may be sent to every task, however small it looks packed.
    return inside.join(turns.hint("merge"), ["nth", "block"])


def words_taken(spark: SparkSession, docs: DataFrame, **recipe) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``source_size``, ``target`` of its source, and ``taken`` words, repeats counted."""
    mix = plan_mix(spark, docs, F.lit(None).cast("string"), **recipe)
    taken = _taken_blocks(mix).groupBy("nth", "part", "row").agg(F.sum(F.expr("(b - a) * turns")).alias("taken"))
    sources = spark.createDataFrame([(i, s.size, float(s.target)) for i, s in enumerate(mix.sources)], "nth int, source_size long, target double")
    rows = mix.placed.join(taken, ["nth", "part", "row"], "left").join(F.broadcast(sources), "nth")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def cut_words(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """The text between the given words (from, up to); all of it, white space included, if they cover every word."""
    raw = text.encode()
    white = np.isin(np.frombuffer(raw, np.uint8), [32, *range(9, 14)])
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    edges = np.append(starts, len(raw))
    edges[0] = 0
    merged: list[list[int]] = []
    for a, b in sorted(spans):
        if merged and merged[-1][1] >= a:
            merged[-1][1] = max(b, merged[-1][1])
        else:
            merged.append([a, b])
    return "\n".join(raw[edges[a] : edges[b]].decode() for a, b in merged)


def mixed_documents(spark: SparkSession, docs: DataFrame, **recipe) -> DataFrame:
    """The mix as rows of ``docs``: a document comes once for each turn in which some of its blocks are taken.

    Its text is then what those blocks hold of it, and ``n_chars``, if there is such a column, the length of that.
    Documents without words are in no block and so not in the mix.
    """
    mix = plan_mix(spark, docs, F.struct("*"), **recipe)
    keys = ["nth", "part", "row"]
    spans = _taken_blocks(mix).select(*keys, "a", "b", F.explode(F.sequence(F.lit(1).cast("long"), "turns")).alias("turn"))
    spans = spans.groupBy(*keys, "turn").agg(F.collect_list(F.struct("a", "b")).alias("spans"))
    cut = F.pandas_udf(
        lambda texts, spans: pd.Series([cut_words(t, [(s["a"], s["b"]) for s in p]) for t, p in zip(texts, spans)], dtype="object"),
        "string",
    )
    rows = mix.placed.select(*keys, "carried").join(spans, keys)
    rows = rows.select("carried.*", cut("carried.text", "spans").alias("taken text"))
    changed = {"text": F.col("taken text")} | ({"n_chars": F.length("taken text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return rows.withColumns(changed).drop("taken text")
