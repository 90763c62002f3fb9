"""Periodic runs against a search through all periods."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm import periodic


def all_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(draw, size):
    words = []
    while len(words) < size:
        words += [draw.randrange(4) for _ in range(draw.randrange(1, 12))] * draw.randrange(1, 6)
    return words


def test_runs_equal_a_search_through_all_periods():
    draw = random.Random(4)
    for _ in range(600):
        words = repetitive(draw, draw.randrange(90)) if draw.random() < 0.6 else [draw.randrange(2) for _ in range(60)]
        least = draw.choice([2, 3, 5, 12])
        found = periodic.find_runs(np.array(words, np.int64), len(words), least)
        assert [tuple(r) for r in found.tolist()] == all_runs(words, least)


def test_documents_are_searched_apart_and_collapse(spark):
    draw = random.Random(5)
    texts = [None, "", " ", "a " * 12, "a " * 11, "a " * 6, "a " * 6, "x  y\tz\n" * 9 + "end", "é 漢 " * 7, "no runs here"]
    texts += [" ".join(map(str, repetitive(draw, 300))) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "b " * 20, 1)], "doc_id long, text string, runs int").coalesce(1)
    rows = {r["doc_id"]: r for r in periodic.periodic_runs(docs).collect()}
    assert len(rows) == len(texts) + 1 and rows[None]["collapsed"] == "b"
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words)
        dropped = {n for start, length, period in runs for n in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        assert rows[i]["collapsed"] == " ".join(w for n, w in enumerate(words) if n not in dropped)
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def test_a_long_text_of_one_word(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 300_000).alias("text"))
    row = periodic.periodic_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 300_000, 1)] and row["collapsed"] == "word"
