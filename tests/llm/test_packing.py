"""Packing against brute force, the tokenizers library and the rules that every plan must keep."""

import random
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import packing

TEXTS = [
    None,
    "",
    " \t",
    "It's 12 o'clock,\x1cdon’t PANIC! É é 漢字 😀",
    "a b <|endoftext|>c <|startoftext|> d",
    "word " * 70,
    "nospace" * 40,
    "a b",
    "a b",
]


def fewest(lengths, capacity):
    """The fewest sequences for a handful of pieces, over all ways to choose which share one."""
    whole = (1 << len(lengths)) - 1
    fits = [m for m in range(1, whole + 1) if sum(n for i, n in enumerate(lengths) if m >> i & 1) <= capacity]

    @lru_cache(None)
    def least(left):
        low = left & -left
        return 1 + min(least(left & ~m) for m in fits if m & low and m & ~left == 0) if left else 0

    return least(whole)


def counted(plan):
    held = defaultdict(int)
    for filling, times in plan:
        for length, each in filling:
            held[length] += each * times
    return dict(held)


def test_plans_of_a_few_pieces_are_the_best():
    draw = random.Random(3)
    for _ in range(300):
        capacity = draw.randrange(5, 40)
        lengths = [draw.randrange(1, capacity + 1) for _ in range(draw.randrange(1, 10))]
        counts = {n: lengths.count(n) for n in lengths}
        plan = packing.plan_sequences(counts, capacity)
        best = fewest(lengths, capacity)
        assert counted(plan) == counts
        assert all(sum(n * k for n, k in filling) <= capacity for filling, _ in plan)
        assert sum(times for _, times in plan) == best >= packing.least_sequences(counts, capacity)


@pytest.mark.parametrize("scale", [1, 1_000_000])
def test_plans_follow_the_lengths_and_not_their_number(scale):
    draw = np.random.default_rng(1)
    lengths, numbers = np.unique(np.minimum(draw.lognormal(6, 1, 20_000).astype(int) + 1, 4096), return_counts=True)
    counts = dict(zip(lengths.tolist(), (numbers * scale).tolist()))
    plan = packing.plan_sequences(counts, 4096)
    assert counted(plan) == counts
    assert sum(times for _, times in plan) <= packing.least_sequences(counts, 4096) * 1.0005 + 1
    assert packing.plan_sequences({}, 4096) == []


@pytest.mark.parametrize("capacity", [8, 4096])
def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(spark, capacity):
    definition = packing.tokenizer_text()
    plain = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "x", "")], "doc_id long, text string, length string")
    rows = packing.pack_documents(spark, docs, definition, capacity).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(pieces[i]) == [(n, at, ids[at : at + capacity]) for n, at in enumerate(range(0, len(ids), capacity))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert packing.pack_documents(spark, docs.limit(0), definition, capacity).count() == 0
