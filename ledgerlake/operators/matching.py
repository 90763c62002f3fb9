"""Finding rows whose texts differ by a typing error or two, without comparing all with all."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.components import connected_components
from ledgerlake.workspace import materialize

EDITS = 2
PIECES = 4


def _places(most: int) -> list[Column]:
    """Where two of a text's four pieces may stand in a text that ``longer`` characters were added to, 0 to ``most``.

    The other two pieces take the edits. An edit moves the pieces after it by one character at most; two edits in
    one piece move them by as much as edits in both neighbours can.
    """
    found = set()
    for one, two in combinations(range(PIECES), 2):
        first, second = sorted({*range(PIECES)} - {one, two})
        for x, y in product((-1, 0, 1), repeat=2):
            if 0 <= x + y <= most:
                moved = [x * (first < piece) + y * (second < piece) for piece in (one, two)]
                found.add((one, two, *(moved if most else (0, 0)), x + y))
    names = ("one", "two", "one_moved", "two_moved", "longer")
    return [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, place)]) for place in sorted(found)]


def _halves(texts: DataFrame, most: int) -> DataFrame:
    """One row per text and place of two pieces, with a ``key`` that equal pieces of equally long texts share."""
    size = F.length("text") - F.col("at.longer")

    def piece(name: str) -> Column:
        number = F.col(f"at.{name}")
        start, end = (F.floor(n * size / PIECES).cast("int") for n in (number, number + 1))
        return F.substring("text", start + F.col(f"at.{name}_moved") + 1, end - start)

    placed = texts.select("id", "letters", "text", F.explode(F.array(*_places(most))).alias("at"))
    return placed.select("id", "letters", F.xxhash64(size, "at.one", "at.two", piece("one"), piece("two")).alias("key"))


def similar_pairs(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """All pairs ``one`` < ``other`` of the different, non-null ``text`` values that at most two edits turn into each other.

    An edit inserts, deletes or replaces one character. Two edits leave at least two of a text's four pieces as they
    are. Each text is therefore filed under every two of its pieces, and the longer one of a pair finds the shorter at
    one of the 27 places where two such pieces can stand in it. Only numbers are dealt out for this: the text's own and
    64 bits that tell which letters it has an odd number of times. An edit changes two of these bits at most, which
    rules out nearly all texts that just share two pieces. The others are compared in full.
    """
    texts = texts.where("text IS NOT NULL").select("text").distinct()
    letters = F.expr("aggregate(split(text, ''), 0L, (bits, letter) -> bits ^ shiftleft(1L, ascii(letter) % 64))")
    texts = materialize(texts.select("text", F.monotonically_increasing_id().alias("id"), letters.alias("letters")), spark, "different-texts")
    # Both sides are many times the size of the stored texts, by which Spark would choose to broadcast one.
    filed = _halves(texts, 0).toDF("a", "a_letters", "key").hint("merge")
    sought = _halves(texts, EDITS).toDF("b", "b_letters", "key")
    met = filed.join(sought, "key").where("a != b").where(F.bit_count(F.col("a_letters").bitwiseXOR(F.col("b_letters"))) <= 2 * EDITS)
    met = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = met.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b")
    return both.where(F.levenshtein("x", "y", EDITS) >= 0).select(F.least("x", "y").alias("one"), F.greatest("x", "y").alias("other"))


def same_people(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Customers who are registered more than once with small spelling differences, grouped by person.

    Two customers match if at most two edits turn the full name and address of one, joined by a blank, into
    those of the other. Customers who match, directly or through others, are one person:
    ``person_id``, the smallest ``customer_id`` of the ``account_count`` ones. Customers without a match, or without
    a name or address, are left out. Equal texts are compared as one.
    """
    named = customers.select("customer_id", F.concat("full_name", F.lit(" "), "address").alias("text")).where("text IS NOT NULL")
    groups = named.groupBy("text").agg(F.min("customer_id").alias("node"))
    groups = materialize(groups, spark, "customer-texts")
    pairs = similar_pairs(spark, groups)
    links = pairs.join(groups.toDF("one", "a"), "one").join(groups.toDF("other", "b"), "other").select("a", "b")
    roots = connected_components(spark, links)
    people = groups.join(roots, "node", "left").select("text", F.coalesce("root", "node").alias("person_id"))
    accounts = materialize(named.join(people, "text").select("customer_id", "person_id"), spark, "accounts")
    counts = accounts.groupBy("person_id").agg(F.count(F.lit(1)).alias("account_count")).where("account_count > 1")
    return accounts.join(counts, "person_id").select("customer_id", "person_id", "account_count")
