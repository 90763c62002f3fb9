"""Packing tokenized documents into as few training sequences as possible.

Only documents longer than a sequence are cut. What decides how pieces fit together is their lengths, of which
there are no more than a sequence has tokens, however large the corpus. So the lengths are counted
with Spark, a plan of fillings ("this combination of lengths, so many times") is
searched for over these counts, and each piece then finds its place from its rank among the pieces of its length.

The search is bin completion: around the longest piece left, it lists the fillings that no other
filling dominates, and branches over them. A branch ends when it wastes more room than a better plan may.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import nsmallest
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from ledgerlake.llm.bpe import byte_names
from ledgerlake.workspace import materialize

#: Lengths and how often each comes in one sequence.
Filling = tuple[tuple[int, int], ...]
#: Fillings, and how many sequences are filled that way.
Plan = list[tuple[Filling, int]]

#: Letters whose lower case and composed form are plain to tell.
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD = re.compile(r"[^ \t-\r]+")
#: What a tokenizer with word ends splits a text of such letters and ASCII into.
PART = re.compile(rf"'(?:[sSdDtTmM]|[rRvV][eE]|[lL][lL])|[{LETTER}]+|[0-9]|[^ \t-\r0-9{LETTER}]+")
PLAIN = re.compile(f"[{LETTER}]+")
#: How the tokenizer writes bytes; blanks stay, as they part the words.
NAMES = {byte: name for name, byte in byte_names().items() if byte != 32}
KNOWN_PARTS = 500_000
LONGEST_KNOWN = 48
#: Tokens that a task gathers before it passes them on.
BATCH_TOKENS = 1 << 20


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the one with word ends in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordCoder:
    """Encodes with a tokenizer that drops white space and splits words from digits and other signs before merging.

    Each part can then be encoded on its own. Parts seen before are looked up; about ``KNOWN_PARTS`` are kept.
    A text with signs of other alphabets is split at blanks only.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[n for token, n in vocabulary.items() if token.endswith("</w>")]] = True
        added = [re.escape(token["content"]) for token in json.loads(definition)["added_tokens"]]
        self.other = re.compile("|".join([rf"[^\x00-\x7f{LETTER}]", *added]))
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> dict[str, bytes]:
        plain = [p for p in parts if PLAIN.fullmatch(p)]
        # Nothing to compose or split: the lower-case letters' bytes go straight to the merges.
        raw = " ".join(plain).lower().encode().decode("latin-1").translate(NAMES)
        ids = np.array(self.merges.encode_batch_fast([raw], add_special_tokens=False)[0].ids, "<u4")
        cuts = [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()]
        coded = ids.tobytes()
        found = {p: coded[a:b] for p, a, b in zip(plain, cuts, cuts[1:])}
        for part in parts:
            if part not in found:
                found[part] = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The token ids of a text, each as four little-endian bytes."""
        parts = (WORD if self.other.search(text) else PART).findall(text)
        coded = list(map(self.known.get, parts))
        if None in coded:
            new = self._learn(list({part for part, ids in zip(parts, coded) if ids is None}))
            coded = [new[part] if ids is None else ids for part, ids in zip(parts, coded)]
            if len(self.known) > KNOWN_PARTS:
                self.known.clear()
            self.known.update((part, ids) for part, ids in new.items() if len(part) <= LONGEST_KNOWN)
        return b"".join(coded)


@lru_cache(maxsize=1)
def word_coder(definition: str) -> WordCoder:
    return WordCoder(definition)


def least_sequences(counts: Mapping[int, int], capacity: int) -> int:
    """A number of sequences that no plan can go below.

    For each length ``a`` up to half a sequence: pieces above half a sequence need one each, and those of ``a``
    and more that don't fit into the room left beside them need further ones.
    """
    n = np.zeros(capacity + 2, np.int64)
    n[list(counts)] = list(counts.values())
    number, words = np.cumsum(n), np.cumsum(n * np.arange(capacity + 2))
    a, half = np.arange(capacity // 2 + 1), capacity // 2
    beside = (number[capacity - a] - number[half]) * capacity - (words[capacity - a] - words[half])
    small = words[half] - words[np.maximum(a - 1, 0)]
    more = -(-np.maximum(small - beside, 0) // capacity)
    return int((number[-1] - number[half] + more).max())


def best_fit(counts: Mapping[int, int], capacity: int) -> Plan:
    """Longest pieces first, each into the fullest sequence with room for it; alike sequences are filled together."""
    rooms: list[int] = []
    groups: dict[int, Plan] = {}

    def add(room: int, filling: Filling, times: int) -> None:
        if times:
            if room not in groups:
                insort(rooms, room)
            groups.setdefault(room, []).append((filling, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                filling, times = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, filling, times = capacity, (), left
            each = room // length
            full = min(times, left // each)
            rest = left - full * each if full < times else 0
            add(room - each * length, (*filling, (length, each)), full)
            if rest:
                add(room - rest * length, (*filling, (length, rest)), 1)
            if filling:
                add(room, filling, times - full - (rest > 0))
            left -= full * each + rest
    return [group for room in rooms for group in groups[room]]


def _fillings(lengths: list[int], counts: Counter, room: int, top: int) -> Iterator[tuple[Filling, int]]:
    """Ways to fill ``room`` with the first ``top`` of the ascending ``lengths``, longest first, and the room they waste."""
    at = bisect_right(lengths, room, 0, top) - 1
    if at < 0:
        yield (), room
    for i in range(at, -1, -1):
        length = lengths[i]
        for times in range(min(counts[length], room // length), 0, -1):
            for rest, waste in _fillings(lengths, counts, room - times * length, i):
                yield ((length, times), *rest), waste
        if length == room:
            return


def _dominated(filling: Filling, waste: int, lengths: list[int], counts: Counter) -> bool:
    """Whether a longer piece could take the place of one in the filling, or of none."""
    used = dict(filling)
    for length in (0, *used):
        for i in range(bisect_right(lengths, length), bisect_right(lengths, length + waste)):
            if counts[lengths[i]] > used.get(lengths[i], 0):
                return True
    return False


def _completions(lengths: list[int], counts: Counter, capacity: int, tries: int) -> Iterator[tuple[Filling, int, int]]:
    """Fillings around the longest piece, how often each can be used, and its waste: the best known first."""
    longest = lengths[-1]
    counts[longest] -= 1
    found = islice(_fillings(lengths, counts, capacity - longest, len(lengths)), tries)
    first = []
    for filling, waste in found:
        if not _dominated(filling, waste, lengths, counts):
            first.append((waste, filling))
            if not waste:
                break
    counts[longest] += 1

    def whole(filling: Filling) -> tuple[Filling, int]:
        parts = Counter(dict(filling)) + Counter([longest])
        return tuple(parts.items()), min(counts[length] // times for length, times in parts.items())

    again = []
    for waste, filling in nsmallest(32, first, key=lambda f: f[0]):
        full, most = whole(filling)
        yield full, most, waste
        if most > 1:
            again.append((full, 1, waste))
    while True:
        # The others are listed only when the search comes back to this piece.
        counts[longest] -= 1
        more = next(((f, w) for f, w in found if not _dominated(f, w, lengths, counts)), None)
        counts[longest] += 1
        if more is None:
            break
        full, most = whole(more[0])
        yield full, most, more[1]
        if most > 1:
            again.append((full, 1, more[1]))
    yield from again


def plan_sequences(counts: Mapping[int, int], capacity: int, steps: int = 6000, tries: int = 400) -> Plan:
    """Fillings that hold ``counts`` (pieces by length) in as few sequences of ``capacity`` as the search finds.

    The plan is proven best if it reaches ``least_sequences`` or the search ends before ``steps`` fillings were
    used; ``tries`` bounds the fillings listed around one piece. Neither depends on how many pieces there are.
    """
    best, least = best_fit(counts, capacity), least_sequences(counts, capacity)
    total = sum(length * n for length, n in counts.items())

    def spare() -> int:
        return (sum(times for _, times in best) - 1) * capacity - total

    left, lengths = Counter(counts), sorted(length for length, n in counts.items() if n)
    if not lengths:
        return []
    wasted, chosen, allowed = 0, [], spare()
    branches = [_completions(lengths, left, capacity, tries)]
    while branches and steps and sum(times for _, times in best) > least:
        option = next(branches[-1], None)
        if option and wasted + option[1] * option[2] <= allowed:
            filling, times, waste = option
            steps -= 1
            wasted += times * waste
            chosen.append(option)
            for length, each in filling:
                left[length] -= times * each
                if not left[length]:
                    del lengths[bisect_left(lengths, length)]
            if lengths:
                branches.append(_completions(lengths, left, capacity, tries))
                continue
            best = [(f, n) for f, n, _ in chosen]
            allowed = spare()
        elif option:
            continue
        else:
            branches.pop()
        if chosen:
            filling, times, waste = chosen.pop()
            wasted -= times * waste
            for length, each in filling:
                if not left[length]:
                    insort(lengths, length)
                left[length] += times * each
    return best


class Places:
    """Where a plan puts the pieces of each length, by their rank among them."""

    def __init__(self, plan: Plan):
        rows, taken, sequence = [], Counter(), 0
        for filling, times in plan:
            offset = 0
            for length, each in filling:
                rows.append((length, taken[length], each, sequence, offset))
                taken[length] += times * each
                offset += each * length
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.length, self.first, self.each, self.sequence, self.offset = table.T
        self.ranks = max(taken.values(), default=0) + 1
        self.key = self.length * self.ranks + self.first

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        at = np.searchsorted(self.key, length * self.ranks + rank, "right") - 1
        nth = rank - self.first[at]
        return self.sequence[at] + nth // self.each[at], self.offset[at] + nth % self.each[at] * length


def token_pieces(
    spark: SparkSession, docs: DataFrame, definition: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of each row: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, and ``nth`` of its length in its ``part``."""
    known = spark.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = ["row", "piece", "start", "length", "ids", "part", "nth"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, seen = word_coder(known.value), TaskContext.get().partitionId(), Counter()

        def packed(ids: pa.Array, found: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)]
            return pa.record_batch([ids.take(columns[0]), *columns[1:]], names=["doc_id", *names[1:]])

        for batch in batches:
            found, held = [], 0
            for row, text in enumerate(batch.column(1)):
                ids = coder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    some = ids[at : at + 4 * capacity]
                    length = len(some) // 4
                    found.append((row, piece, at // 4, length, some, part, seen[length]))
                    seen[length] += 1
                    held += length
                    if held >= BATCH_TOKENS:
                        yield packed(batch.column(0), found)
                        found, held = [], 0
            if found:
                yield packed(batch.column(0), found)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary, part int, nth long")


def pack_documents(
    spark: SparkSession, docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1, **columns: str
) -> DataFrame:
    """Every piece of every row of ``docs`` with its place in a sequence of at most ``capacity`` tokens.

    A row's tokens are those of its text (null: none), then ``end_id``; only rows with more than ``capacity`` are cut.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the row's tokens before it), ``length``, ``ids`` (four
    little-endian bytes each), ``sequence_id`` and ``offset``. Pieces fill each sequence from offset 0 without gaps.
    Repeated and null ids are harmless: each row is packed on its own. No rows give no sequences.
    """
    pieces = materialize(token_pieces(spark, docs, definition, capacity, end_id, **columns), spark, "token-pieces")
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row for each length: at most ``capacity`` of them.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = spark.sparkContext.broadcast(Places(plan_sequences(counts, capacity)))

    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    place = F.pandas_udf(find, "sequence_id long, offset long")("length", F.col("nth") + F.col("before"))
    placed = pieces.join(parts, ["length", "part"]).withColumn("place", place)
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
