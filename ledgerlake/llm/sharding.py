"""Spreading rows over named shards so that a change of the shards moves few rows.

Each shard prefers the slots of a prime-sized table in an order of its own. The
shards take turns claiming their next free slot until the table is full, so all
hold nearly the same number of slots. A row's key is hashed to a slot, and the
table, whose size is fixed, is broadcast: placing a row is one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that owns it."""
    if not _is_prime(slots):
        raise ValueError("the number of slots must be prime, so that every preference order visits all of them")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, and at least one and at most as many as slots")
    draws = [hashlib.sha256(name.encode()).digest() for name in shards]
    nexts = [int.from_bytes(d[:8]) % slots for d in draws]
    steps = [int.from_bytes(d[8:16]) % (slots - 1) + 1 for d in draws]
    # Turns follow the names' hashes, so that the order of the list doesn't matter.
    turns = sorted(range(len(shards)), key=lambda i: draws[i])
    owners = [-1] * slots
    free = slots
    while free:
        for i in turns[:free]:
            while owners[nexts[i]] >= 0:
                nexts[i] = (nexts[i] + steps[i]) % slots
            owners[nexts[i]] = i
            free -= 1
    return owners


def place_rows(spark: SparkSession, rows: DataFrame, key: Column, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` appended, in place of any of these names.

    ``key`` is any expression over ``rows``. Equal keys meet in one shard; so do null keys, unless the
    expression gives such rows something else to be spread by.
    """
    owners = ",".join(map(str, slot_owners(shards, slots)))
    names = F.array(*map(F.lit, shards))
    table = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    table = table.select("slot", names[F.col("owner").cast("int")].alias("shard"))
    placed = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), placed["slot"] == table["slot"]).drop(table["slot"])
