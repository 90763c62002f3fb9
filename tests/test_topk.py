"""Two-phase top-k equals a plain sort per group, also for a group holding a third of the rows."""

import random

from pyspark.sql import functions as F

from ledgerlake.operators.topk import top_k_per_group


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else f"g{rng.randrange(40)}"
        rows.append((group, f"item{i:05d}", rng.randrange(50)))
    df = spark.createDataFrame(rows, "grp string, item string, score int")
    got = top_k_per_group(df, "grp", [F.desc("score"), F.asc("item")], 5, split_by="item", splits=8)
    got = sorted((r["grp"], r["rank"], r["item"]) for r in got.collect())
    expected = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        expected += [(g, i + 1, r[1]) for i, r in enumerate(members)]
    assert got == sorted(expected)
