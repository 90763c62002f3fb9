"""How far the word use of a corpus's sources differs, within each language.

Every source of a language gets a smoothed probability for each term that the language keeps. Two sources
are compared over all those terms, including the many that one or both of them lack. Terms
that a source lacks all have the same probability there, so each pair starts from that
common value and is corrected by the terms that occur.

The corrections come from a frequent-pattern tree. A term is a path of its nonzero counts in source order;
equal paths are merged with their multiplicity, and paths that begin alike share nodes. What two counts add to
the comparison of their sources is worked out once for a node and each of its ancestors, for all
terms below the node. Rows sorted by path hold the tree in order, so a task needs only a stretch of it at a time.
All arithmetic is exact, on integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.operators.topk import top_k_per_group
from ledgerlake.workspace import materialize

SCALE = 1_000_000_000
#: Lower-cases A-Z and turns every ASCII character that is no letter into a blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Different terms that a task counts before it passes them on.
HELD_TERMS = 200_000
#: Counts of the tree that a task looks at together.
TREE_CELLS = 1 << 20


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its ``n`` occurrences there and the number of ``docs`` with it; null counts as ''.

    Each (lang, source) also has a row for the term '', with zeros, so that groups without terms are known.
    """
    rows = docs.select(_text("lang").alias("lang"), _text("source").alias("source"), F.col("text").cast("binary").alias("text"))
    names = ["lang", "source", "term", "n", "docs"]

    def passed_on(counts: dict[tuple, list[Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, in_docs) in counts.items():
            terms = [b"", *n]
            yield pa.record_batch(
                [
                    pa.array([lang] * len(terms), pa.string()),
                    pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()),
                    pa.array([0, *n.values()], pa.int64()),
                    pa.array([0, *(in_docs[t] for t in n)], pa.int64()),
                ],
                names=names,
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, list[Counter]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i) for i in range(3))):
                n, in_docs = counts.setdefault((lang.as_py(), source.as_py()), [Counter(), Counter()])
                held -= len(n)
                found = Counter((text.as_py() or b"").translate(LETTERS).split(b" "))
                del found[b""]
                n.update(found)
                in_docs.update(found.keys())
                held += len(n)
                if held > HELD_TERMS:
                    yield from passed_on(counts)
                    counts, held = {}, 0
        yield from passed_on(counts)

    found = rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (count + 1) / total)``, by long division, so that counts may have sixteen digits."""
    rest, result = count + 1, np.zeros_like(count)
    for _ in range(3):
        rest = rest * 1000
        result, rest = result * 1000 + rest // total, rest % total
    return result + 1


def share_column(count: str, total: str) -> str:
    """The same as ``share``, as SQL over two columns."""
    whole, rest = "0L", f"({count} + 1)"
    for _ in range(3):
        whole, rest = f"({whole} * 1000 + ({rest} * 1000) div {total})", f"(({rest} * 1000) % {total})"
    return f"(1 + {whole})"


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What one term adds to the divergence of a source with share ``p`` from one with share ``q``."""
    return (p - q) * (p - q) // q


def tree_corrections(counts: np.ndarray, times: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """What a stretch of the tree adds to each pair of sources, beyond the value of terms that both lack.

    ``counts`` has a row for each path, sorted, and a column for each source; ``times`` terms have that path.
    A node is where a row's counts up to a column first differ from the row above. Sums wrap
    around at 64 bits on the way, which leaves the final ones exact.
    """
    n_rows, n = counts.shape
    lacking = share(np.zeros(n, np.int64), totals)
    shares = share(counts, totals)
    changed = np.ones((n_rows, n), bool)
    changed[1:] = np.logical_or.accumulate(counts[1:] != counts[:-1], axis=1)
    below = np.concatenate([[0], np.cumsum(times)])
    result = np.zeros((n, n), np.int64)
    for t in range(n):
        starts = np.flatnonzero(changed[:, t])
        terms = np.diff(below[np.append(starts, n_rows)])
        real = counts[starts, t] > 0
        starts, terms = starts[real], terms[real]
        p, none = shares[starts, t], lacking[t]
        # A count alone, against sources that lack the term.
        for s in range(n):
            if s != t:
                common = gap(none, lacking[s]), gap(lacking[s], none)
                result[t, s] += np.sum((gap(p, lacking[s]) - common[0]) * terms)
                result[s, t] += np.sum((gap(lacking[s], p) - common[1]) * terms)
        # And with each of its ancestors.
        for s in range(t):
            both = counts[starts, s] > 0
            a, b, m = shares[starts[both], s], p[both], terms[both]
            for one, other, x, y, i, j in ((a, b, lacking[s], none, s, t), (b, a, none, lacking[s], t, s)):
                result[i, j] += np.sum((gap(one, other) - gap(one, y) - gap(x, other) + gap(x, y)) * m)
    return result


def _pair_sums(spark: SparkSession, paths: DataFrame, totals: dict[str, dict[str, int]]) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and the ``value`` that the terms of each stretch add."""
    known = spark.sparkContext.broadcast(totals)

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            cuts = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1).tolist(), len(langs)] if len(langs) else []
            for first, last in zip(cuts, cuts[1:]):
                lang = langs[first]
                size = np.array(list(known.value[lang].values()), np.int64)
                step = max(1, TREE_CELLS // len(size))
                for at in range(first, last, step):
                    part = batch.slice(at, min(step, last - at))
                    lengths, cells = np.diff(part.column(1).offsets.to_numpy()), part.column(1).flatten()
                    counts = np.zeros((len(part), len(size)), np.int64)
                    places, n = (c.to_numpy(zero_copy_only=False) for c in cells.flatten())
                    counts[np.repeat(np.arange(len(part)), lengths), places] = n
                    sums[lang] = sums.get(lang, 0) + tree_corrections(counts, part.column(2).to_numpy(), size)
        for lang, table in sums.items():
            names = list(known.value[lang])
            left, right = np.nonzero(~np.eye(len(names), dtype=bool))
            columns = [[lang] * len(left), [names[i] for i in left], [names[i] for i in right], table[left, right]]
            yield pa.record_batch([pa.array(c) for c in columns], names=["lang", "source", "item", "value"])

    ordered = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    found = ordered.select("lang", "path", "times").mapInArrow(correct, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.expr("sum(value)").alias("value"))


def source_divergence(spark: SparkSession, docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """How each source of each language differs from its other sources, and by which terms it stands out.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased; a language keeps those that at least
    ``min_docs`` of its documents hold. Rows: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. Part ``pair`` has
    every other source, by divergence; part ``term`` the ``top_terms`` terms that the source uses more than its
    language does, by what they add to its divergence from it. Null language, source and text count as ''. A source
    without terms is compared like any other; a language that keeps no term has pairs of value 0; a language's
    only source has no pairs. The sources of a language, of which the result lists every pair, must fit a task.
    """
    counts = materialize(term_counts(docs), spark, "term-counts")
    cell = F.struct("source", "n")
    kept = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all"), F.collect_list(cell).alias("cells"))
    kept = materialize(kept.where(F.col("docs") >= min_docs).drop("docs"), spark, "kept-terms")

    used = kept.select("lang", "term", "all", F.inline("cells"))
    sizes = counts.where("term = ''").select("lang", "source").join(
        used.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left"
    )
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("all_words"))
    zero = F.lit(0).cast("long")
    sizes = sizes.join(terms, "lang", "left").select(
        "lang",
        "source",
        F.coalesce("terms", zero).alias("terms"),
        (F.coalesce("words", zero) + F.coalesce("terms", zero)).alias("total"),
        (F.coalesce("all_words", zero) + F.coalesce("terms", zero)).alias("all_total"),
    )
    groups = sorted(sizes.collect())
    totals: dict[str, dict[str, int]] = {}
    for g in groups:
        totals.setdefault(g["lang"], {})[g["source"]] = g["total"]
    places = {(lang, source): n for lang, found in totals.items() for n, source in enumerate(found)}
    table = [(g["lang"], g["source"], places[g["lang"], g["source"]], g["terms"], g["total"], g["all_total"]) for g in groups]
    named = F.broadcast(spark.createDataFrame(table, "lang string, source string, place int, terms long, total long, all_total long"))

    path = F.sort_array(F.collect_list(F.struct("place", "n"))).alias("path")
    paths = used.join(named, ["lang", "source"]).groupBy("lang", "term").agg(path)
    paths = paths.groupBy("lang", "path").agg(F.count(F.lit(1)).alias("times"))
    other = named.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"))
    pairs = named.join(other, "lang").where("source <> item")
    p, q = share_column("0L", "total"), share_column("0L", "item_total")
    pairs = pairs.select("lang", "source", "item", F.expr(f"if(terms > 0, terms * (({p} - {q}) * ({p} - {q}) div {q}), 0L)").alias("common"))
    sums = _pair_sums(spark, paths, totals)
    pairs = pairs.join(sums, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", "item", (F.col("common") + F.coalesce("value", zero)).alias("value"))
    by_value = [F.col("value").desc(), F.col("item")]
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value)))

    own = used.join(named, ["lang", "source"]).select(
        F.struct("lang", "source").alias("group"),
        F.col("term").alias("item"),
        F.expr(share_column("n", "total")).alias("p"),
        F.expr(share_column("all", "all_total")).alias("q"),
    )
    own = own.where("p > q").select("group", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    top = top_k_per_group(own, "group", by_value, top_terms, split_by="item")
    columns = ["item", "value", "rank"]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), *columns).unionAll(
        top.select("group.lang", "group.source", F.lit("term").alias("part"), *columns)
    )
