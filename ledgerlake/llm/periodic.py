"""Stretches of words that repeat with a period, such as looping output or pasted lines.

A run is found from a short block inside it, which comes again one period later. Blocks whose
length is a power of two are looked up in the window where the periods for that length put their next
occurrence. All suffixes that start with a block lie next to each other in the suffix array, so a wavelet tree
over the array gives the block's first occurrence at or after any word. Occurrences that are close together form an
arithmetic progression; one that continues the block's own repetition is a matter of that shorter
period, all others are candidate periods. Comparing what precedes and follows both
occurrences then gives the run's exact ends.

Many documents are searched together, as numbers, with the words of each document numbered apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words searched together, unless a single text has more.
BATCH_WORDS = 1 << 17
#: Candidates compared at a time.
CANDIDATES = 1 << 20


class Suffixes:
    """The suffix array of a sequence of numbers, with the classes of equal stretches of 1, 2, 4... numbers.

    ``classes[k][i]`` is the place in the array where the suffixes begin that share their first ``2**k`` numbers with suffix ``i``.
    """

    def __init__(self, symbols: np.ndarray):
        n = self.size = len(symbols)
        self.array = np.argsort(symbols, kind="stable").astype(np.int32)
        ordered = symbols[self.array]
        rank = np.empty(n, np.int32)
        rank[self.array] = self._starts(ordered)
        self.classes, self.counts = [], []
        width = 1
        while True:
            sizes = np.bincount(rank, minlength=n).astype(np.int32)
            self.classes.append(rank)
            self.counts.append(sizes)
            places = np.flatnonzero(np.repeat(sizes[sizes > 0] > 1, sizes[sizes > 0]))
            if not len(places):
                return
            # Only suffixes that still have equals are sorted on, by what follows.
            open_ = self.array[places]
            after = open_.astype(np.int64) + width
            follow = np.where(after < n, rank[np.minimum(after, n - 1)], -1)
            keys = rank[open_].astype(np.int64) * (n + 1) + follow + 1
            order = np.argsort(keys, kind="stable")
            keys, open_ = keys[order], open_[order]
            self.array[places] = open_
            rank = rank.copy()
            new = np.concatenate([[True], keys[1:] != keys[:-1]])
            rank[open_] = places[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
            width *= 2

    @staticmethod
    def _starts(ordered: np.ndarray) -> np.ndarray:
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers are equal from ``a`` and from ``b`` on."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.classes) - 1, -1, -1):
            x, y = a + length, b + length
            inside = np.maximum(x, y) + (1 << k) <= self.size
            same = inside & (self.classes[k][np.where(inside, x, 0)] == self.classes[k][np.where(inside, y, 0)])
            length += same.astype(np.int64) << k
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers are equal just before ``a`` and ``b``."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.classes) - 1, -1, -1):
            x, y = a - length - (1 << k), b - length - (1 << k)
            inside = np.minimum(x, y) >= 0
            same = inside & (self.classes[k][np.where(inside, x, 0)] == self.classes[k][np.where(inside, y, 0)])
            length += same.astype(np.int64) << k
        return length


class WaveletTree:
    """Finds, in any stretch of a sequence of different numbers, the least one that is not below a bound."""

    def __init__(self, values: np.ndarray):
        self.size, self.levels = len(values), []
        for bit in range(max(1, (len(values) - 1).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros_before = np.concatenate([[0], np.cumsum(~ones, dtype=np.int32)]).astype(np.int32)
            self.levels.append((bit, zeros_before, int(zeros_before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, first: np.ndarray, last: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The least value of at least ``bound`` between places ``first`` and ``last`` (exclusive), or the size if none is."""
        low, high, below = first, last, np.zeros(len(first), np.int64)
        for bit, zeros, total in self.levels:
            one = (bound >> bit & 1).astype(bool)
            a, b = zeros[low], zeros[high]
            below += np.where(one, b - a, 0)
            low, high = np.where(one, total + low - a, a), np.where(one, total + high - b, b)
        found = (below < last - first) & (bound < self.size)
        low, high, nth, value = first, last, np.where(found, below, 0), np.zeros(len(first), np.int64)
        for bit, zeros, total in self.levels:
            a, b = zeros[low], zeros[high]
            one = nth >= b - a
            nth = np.where(one, nth - (b - a), nth)
            low, high = np.where(one, total + low - a, a), np.where(one, total + high - b, b)
            value += one.astype(np.int64) << bit
        return np.where(found, value, self.size)


def windows(size: int, least: int) -> Iterator[tuple[int, int, int]]:
    """Block length (its power of two) and the first and last period for which such blocks find every run.

    A run of at least ``max(least, 2 * period)`` words holds a whole aligned block and its next occurrence
    if two blocks less one word and a period are no longer than that.
    """

    def power(period: int) -> int:
        return ((max(least, 2 * period) - period + 1) // 2).bit_length() - 1

    period = 1
    while 2 * period <= size:
        k, last = power(period), period
        # A window no longer than its block: the occurrences that start there form one progression.
        while last - period + 1 < 1 << k and power(last + 1) == k:
            last += 1
        yield k, period, last
        period = last + 1


def _candidates(text: Suffixes, tree: WaveletTree, longest: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts of blocks and, for each, a distance at which it comes again."""
    for k, low, high in windows(longest, least):
        if k >= len(text.classes):
            return
        blocks = np.arange(0, text.size - (1 << k) + 1, 1 << k)
        first = text.classes[k][blocks].astype(np.int64)
        last = first + text.counts[k][first]
        again = last - first > 1
        blocks, first, last = blocks[again], first[again], last[again]
        if not len(blocks):
            continue
        found = tree.successor(first, last, blocks + low)
        near = found <= np.minimum(blocks + high, text.size - 1)
        blocks, first, last, found = blocks[near], first[near], last[near], found[near]
        yield blocks, found - blocks
        # Further occurrences, unless they go on with the repetition that the block itself is part of.
        following = tree.successor(first, last, found + 1)
        more = following <= np.minimum(blocks + high, text.size - 1)
        blocks, first, last, found, following = (x[more] for x in (blocks, first, last, found, following))
        step = following - found
        own = text.common_after(blocks, blocks + step) + step >= found - blocks + (1 << k)
        blocks, found, step, last = blocks[~own], found[~own], step[~own], blocks[~own] + high
        # The progression ends with the window or where the repetition of its occurrences does.
        reach = found + text.common_after(found, found + step) + step - (1 << k)
        n = (np.minimum(last, reach) - found) // step
        for at in range(0, len(n), BATCH_WORDS >> k or 1):
            some = slice(at, at + (BATCH_WORDS >> k or 1))
            times = n[some]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + 1
            start = np.repeat(blocks[some], times)
            yield start, np.repeat(found[some], times) + nth * np.repeat(step[some], times) - start


def find_runs(symbols: np.ndarray, longest: int, least: int = 12) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run of ``least`` numbers and two periods at least, by start, then period.

    ``longest`` is the length of the longest part of ``symbols`` that shares no number with the rest.
    """
    none = np.zeros((0, 3), np.int64)
    if longest < least:
        return none
    text = Suffixes(symbols)
    if len(text.classes) == 1:
        return none
    tree, found = WaveletTree(text.array.astype(np.int64)), none
    for starts, periods in _candidates(text, tree, longest, least):
        for at in range(0, len(starts), CANDIDATES):
            a, q = starts[at : at + CANDIDATES], periods[at : at + CANDIDATES]
            begin = a - text.common_before(a, a + q)
            length = a + q + text.common_after(a, a + q) - begin
            real = length >= np.maximum(least, 2 * q)
            found = np.unique(np.concatenate([found, np.stack([begin, length, q], 1)[real]]), axis=0)
    # The same stretch under a multiple of its period is the same run.
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    found = found[new]
    return found[np.lexsort([found[:, 2], found[:, 0]])]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, without those that a run repeats after its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` (``start``, ``length``, ``period`` in words) and ``collapsed`` text of each row of ``docs``.

    Words are separated by white space of ASCII. A run has its smallest period, at least two periods and
    ``least`` words, and can't be extended; runs come by start, then period. ``collapsed`` keeps only the
    first period of each run. A null or empty text has no runs and collapses to the empty text; repeated
    rows and null ids are kept as they are. A text is searched as a whole, so the longest must fit a task.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    cell = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def searched(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, texts)])
        numbers, symbols = count(), []
        for words in texts:
            # A word's number is the place where its text has it first.
            symbols += map({}.setdefault, words, numbers) if words else ()
        runs = find_runs(np.array(symbols, np.int64), max(map(len, texts)), least)
        cuts = np.searchsorted(runs[:, 0], ends)
        runs[:, 0] -= np.repeat(ends[:-1], np.diff(cuts))
        left = [collapsed(words, runs[a:b]) for words, a, b in zip(texts, cuts, cuts[1:])]
        cells = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(cell))
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), cells)
        return pa.record_batch([ids, lists, pa.array(left, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, held = 0, [], 0
            for n, text in enumerate(batch.column(1), 1):
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= BATCH_WORDS or n == len(batch):
                    yield searched(batch.column(0).slice(first, n - first), texts)
                    first, texts, held = n, [], 0

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
