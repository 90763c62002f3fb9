"""Customers registered twice, against a comparison of all with all. Names and addresses are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.operators.matching import same_people, similar_pairs


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(draw, text):
    for _ in range(draw.randrange(5)):
        at = draw.randrange(len(text) + 1)
        text = draw.choice([text[:at] + draw.choice("abé😀") + text[at:], text[:at] + text[at + 1 :], text[:at] + "x" + text[at + 1 :]])
    return text


@pytest.mark.parametrize("longest", [3, 8, 30])
def test_all_pairs_within_two_edits_are_found(spark, longest):
    draw = random.Random(longest)
    seeds = ["".join(draw.choice("abé😀 ") for _ in range(draw.randrange(longest + 1))) for _ in range(25)]
    texts = sorted({edited(draw, s) for s in seeds for _ in range(6)} | {""})
    frame = spark.createDataFrame([(t,) for t in [*texts, None, texts[0]]], "text string")
    found = {frozenset(r) for r in similar_pairs(spark, frame).collect()}
    assert found == {frozenset((a, b)) for i, a in enumerate(texts) for b in texts[i + 1 :] if distance(a, b) <= 2}


def test_looking_up_many_texts_needs_no_large_broadcast(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcdefgh ") for _ in range(40)) for _ in range(1500)]
    frame = spark.createDataFrame([(t,) for text in texts for t in (text, text[1:])], "text string")
    before = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    try:
        assert similar_pairs(spark, frame).count() == len(texts)
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", before)


def test_people_are_chained_and_equal_accounts_belong_together(spark):
    rows = [
        (7, "Ann Lee", "1 High Road"), (3, "Ann Leé", "1 High Rd"), (5, "Ann Lee", "1 High Road"), (9, "An Lee", "1 High Roads"),
        (2, "Bob Ray", "4 Low Road"), (4, "Ann Lee", None), (8, None, None), (1, "Cy Poe", "5 Elm"), (6, "Cy Poe", "5 Elm"),
    ]
    frame = spark.createDataFrame([(i, n, "1", "e", a) for i, n, a in rows], schemas.CUSTOMER_DIM)
    found = sorted(map(tuple, same_people(spark, frame).collect()))
    assert found == [(1, 1, 2), (5, 5, 3), (6, 1, 2), (7, 5, 3), (9, 5, 3)]
    assert same_people(spark, frame.where(F.lit(False))).count() == 0
