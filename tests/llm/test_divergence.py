"""Source divergence against the definition, worked out term by term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlake.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_definition(rows, min_docs=3, top=200):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    found = []
    for lang, source in counts:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        groups = {s: c for (n, s), c in counts.items() if n == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p, q_all = shares(groups[source]), shares(sum(groups.values(), Counter()))
        pairs = []
        for other in groups.keys() - {source}:
            q = shares(groups[other])
            pairs.append((other, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)))
        terms = [(t, (p[t] - q_all[t]) ** 2 // q_all[t]) for t in kept if groups[source][t] and p[t] > q_all[t]]
        for part, items, most in (("pair", pairs, None), ("term", terms, top)):
            items.sort(key=lambda i: (-i[1], i[0].encode()))
            found += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items[:most], 1)]
    return sorted(found)


def corpus():
    draw = random.Random(6)
    words = ["The", "the", "été", "ÉTÉ", "漢字", "x1y", "don't", *(f"{a}{b}" for a in "abcdefgh" for b in "klmnopqr")]
    rows = []
    for i in range(160):
        source = draw.choice(["s1", "s2", "S3", None, "", "é"])
        some = draw.choices(words, [1 / (1 + (n + len(source or "")) % 40) for n in range(len(words))], k=draw.randrange(60))
        rows.append((draw.choice(["en", "de", None]), source, " ".join(some)))
    return [*rows, ("en", "silent", None), ("en", "rare", "never seen elsewhere"), ("xx", "alone", "a"), ("yy", "one", "a b"), ("yy", "two", ""), ("en", "s1", "long " * 50_000)]


@pytest.mark.parametrize("top", [5, 200])
def test_pairs_and_terms_follow_their_definition(spark, top):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, source string, text string, n int, term string")
    found = divergence.source_divergence(spark, docs, top_terms=top).collect()
    assert sorted(tuple(r) for r in found) == by_definition(rows, top=top)


def test_no_documents(spark):
    assert divergence.source_divergence(spark, spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_of_huge_counts_are_exact():
    counts = np.array([0, 5, 10**12, 4 * 10**15], np.int64)
    total = 4 * 10**15 + 7
    assert divergence.share(counts, np.int64(total)).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]
