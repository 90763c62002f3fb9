"""Column helpers agree with Python's own string rules."""

import random

from ledgerlake.functions.text import MISSING_TOKENS, normalize_missing, strip, title_case

# Made-up names and padding cases for the tests.
CASES = [
    "o'NEIL",
    "mary-jane",
    "  aNNa ",
    "jean-luc",
    "ÉLODIE d'ARC",
    "12abc DEF",
    "x",
    "",
    "   ",
    "　Kim ",
    "\tvan-o'customer#000000003\n",
    "McDONALD",
    "anne-marie o'brien-smith",
    "ǆemal ßen",
]


def _apply(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", strip("s").alias("stripped"), title_case("s").alias("titled")).orderBy("i").collect()
    return [(r["stripped"], r["titled"]) for r in rows]


def test_strip_and_title_match_python(spark):
    got = _apply(spark, CASES)
    assert got == [(v.strip(), v.title()) for v in CASES]


def test_strip_and_title_match_python_on_generated_names(spark):
    draw = random.Random(13)
    values = ["".join(draw.choices("aBcDéÉ'- \t\u00a0\u30001z", k=draw.randrange(13))) for _ in range(4000)]
    assert _apply(spark, values) == [(v.strip(), v.title()) for v in values]


def test_normalize_missing_is_exact_and_case_sensitive(spark):
    values = list(MISSING_TOKENS) + ["Null", " NA", "NA ", "none", "ok", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    out = {r["i"]: r["s"] for r in normalize_missing(df).collect()}
    for i, v in enumerate(values):
        expected = None if v in MISSING_TOKENS else v
        assert out[i] == expected, v
    assert normalize_missing(df).columns == ["i", "s"]


def test_small_column_helpers(spark):
    from decimal import Decimal

    from ledgerlake.functions.text import flatten_lines, null_if_missing, round_money

    df = spark.createDataFrame([("1 Road\nTown\r\nST 00123", "N/A", Decimal("2.345"))], "a string, b string, c decimal(10,3)")
    row = df.select(flatten_lines("a").alias("a"), null_if_missing("b").alias("b"), round_money("c").alias("c")).first()
    assert row["a"] == "1 Road, Town, ST 00123"
    assert row["b"] is None
    assert row["c"] == Decimal("2.34")
