"""The language of web pages, from all evidence at once.

The likelihood of the visible text under each language is combined by Bayes' rule
with the language that the markup declares and with what the page's host usually
publishes. How far declarations can be trusted, and what each host, domain and address suffix
publishes, is counted over all pages with their text's own probabilities as soft labels. Hosts with few
pages lean on their domain, domains on their suffix, and suffixes on the whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.workspace import materialize

WIDTH = 1 << 14
PIECE = 1 << 20
#: Neighbouring letter triples tell much the same, so a text counts as this many independent ones at most.
EVIDENCE = 60
#: What readers don't see: how it opens, and how each kind closes.
HIDDEN = re.compile(r"<(?:(script|style|nav|noscript|template)\b|!--)", re.I)
CLOSED = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "nav", "noscript", "template")} | {None: re.compile("-->")}
TAG = re.compile(r"<[^<>]*>")
DECLARED = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})\b", re.I)


def triples(text: str) -> np.ndarray:
    """How often each hashed triple of bytes comes in the lower-cased text."""
    raw = text.lower().encode("utf-8", "replace")
    counts = np.zeros(WIDTH)
    for at in range(0, len(raw), PIECE):
        codes = np.frombuffer(raw, np.uint8, min(PIECE + 2, len(raw) - at), at).astype(np.int64)
        if len(codes) > 2:
            mixed = ((codes[:-2] << 16) + (codes[1:-1] << 8) + codes[2:]) * 2654435761
            counts += np.bincount((mixed >> 11) % WIDTH, minlength=WIDTH)
    return counts


class TextModel:
    """Log-probabilities of byte triples by language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        table = np.stack([counts[name] for name in self.languages]) + 0.5
        self.logs = np.log(table / table.sum(1, keepdims=True))

    def log_likelihoods(self, text: str) -> np.ndarray:
        seen = triples(text)
        n = seen.sum()
        return self.logs @ seen * (min(n, EVIDENCE) / n) if n else np.zeros(len(self.languages))


def fit_text_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 4000) -> TextModel | None:
    """A text model of every labelled language, each from at most about ``sample_rows`` texts, copies once.

    The texts are drawn by a hash of their content. A language's text with the least hash is always among them.
    None without labelled texts.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    sizes = rows.select("lang", place.alias("place")).groupBy("lang").agg(
        F.approx_count_distinct("place").alias("texts"), F.min("place").alias("least")
    )
    share = F.least(F.lit(1.0), sample_rows / F.greatest("texts", F.lit(1)))
    limits = sizes.select("lang", F.greatest("least", (share * (1 << 30)).cast("long")).alias("limit"))
    drawn = rows.join(F.broadcast(limits), "lang").where(place <= F.col("limit")).select("lang", "text").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                sums[lang] = sums.get(lang, 0) + triples(text)
        yield pd.DataFrame({"lang": list(sums), "counts": [c.tobytes() for c in sums.values()]}, dtype="object")

    counts: dict[str, np.ndarray] = {}
    for lang, part in drawn.mapInPandas(count, "lang string, counts binary").toLocalIterator():
        counts[lang] = counts.get(lang, 0) + np.frombuffer(part)
    return TextModel(counts) if counts else None


def without_hidden(page: str) -> str:
    """The page without scripts, styles, navigation and comments; one that is never closed stays.

    One pass: once a kind has no closing tag left, its further openings are not searched for one.
    """
    parts, done, at, unclosed = [], 0, 0, set()
    while opened := HIDDEN.search(page, at):
        at = opened.end()
        kind = opened[1] and opened[1].lower()
        if kind in unclosed:
            continue
        if closed := CLOSED[kind].search(page, at):
            parts += page[done : opened.start()], " "
            done = at = closed.end()
        else:
            unclosed.add(kind)
    return "".join([*parts, page[done:]])


def visible_text(page: str) -> str:
    return html.unescape(TAG.sub(" ", without_hidden(page)))


def address_parts(url: str | None) -> tuple[str, str, str]:
    """Host, domain (its last two labels) and suffix (its last one) of an address; empty where it has none."""
    try:
        host = (urlsplit(url or "").hostname or "").rstrip(".").removeprefix("www.")
    except ValueError:
        host = ""
    labels = host.split(".")
    return host, ".".join(labels[-2:]), labels[-1]


def _evidence(spark: SparkSession, pages: DataFrame, model: TextModel | None, names: tuple[str, str, str]) -> DataFrame:
    known = spark.sparkContext.broadcast(model)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                found = [m and m[1].lower() for m in (DECLARED.search(p or "") for p in part["html"])]
                out = pd.DataFrame([address_parts(u) for u in part["url"]], columns=["host", "domain", "suffix"], index=part.index)
                out.insert(0, "page_id", part["page_id"])
                out["declared"] = pd.Series([d or "none" for d in found], index=part.index, dtype="object")
                logs = [known.value and known.value.log_likelihoods(visible_text(p or "")) for p in part["html"]]
                out["logs"] = pd.Series(logs, index=part.index, dtype="object")
                yield out

    page_id, url, page = (F.col(n).alias(a) for n, a in zip(names, ("page_id", "url", "html")))
    schema = "page_id long, host string, domain string, suffix string, declared string, logs array<double>"
    return pages.select(page_id.cast("long").alias("page_id"), url, page).mapInPandas(read, schema)


def _softmax(logs: list[Column]) -> list[Column]:
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = [F.exp(x - top) for x in logs]
    total = sum(parts[1:], parts[0])
    return [p / total for p in parts]


def page_languages(
    spark: SparkSession,
    pages: DataFrame,
    model: TextModel | None,
    lean: float = 4.0,
    names: tuple[str, str, str] = ("page_id", "url", "html"),
) -> DataFrame:
    """``page_id``, ``lang``, its ``probability``, ``declared`` language and ``text_lang``, by the text alone, of every page.

    ``lean`` is how many pages the next wider group counts for in a host's, domain's or suffix's own share.
    A page never vouches for itself: its own text is taken out of these counts. Pages without
    text are judged by the other evidence; a null address stands for a host of its own. Without a model,
    of a corpus with no labelled text, every language but the declared one is null.
    """
    rows = _evidence(spark, pages, model, names)
    if model is None:
        none = F.lit(None).cast("string")
        return rows.select("page_id", none.alias("lang"), none.cast("double").alias("probability"), "declared", none.alias("text_lang"))
    langs = range(len(model.languages))
    soft = _softmax([F.col("logs")[i] for i in langs])
    rows = materialize(rows.select("*", *[p.alias(f"p{i}") for i, p in enumerate(soft)]), spark, "page-evidence")

    def sums(by: list[str], of: DataFrame, source: str, name: str) -> DataFrame:
        return of.groupBy(*by).agg(*[F.sum(f"{source}{i}").alias(f"{name}{i}") for i in langs])

    hosts = sums(["host", "domain", "suffix"], rows, "p", "host_")
    domains = sums(["domain", "suffix"], hosts, "host_", "domain_")
    suffixes = sums(["suffix"], domains, "domain_", "suffix_")
    whole = sums([], suffixes, "suffix_", "all_")
    ranks = hosts.join(domains, ["domain", "suffix"]).join(suffixes, "suffix").drop("domain", "suffix")
    said = sums(["declared"], rows, "p", "said_")
    kinds = said.count()
    rows = rows.join(ranks, "host").join(F.broadcast(said) if kinds <= 10_000 else said, "declared").join(F.broadcast(whole))

    prior = [F.lit(1 / len(langs))] * len(langs)
    for level in ("all", "suffix", "domain", "host"):
        others = [F.greatest(F.col(f"{level}_{i}") - F.col(f"p{i}"), F.lit(0.0)) for i in langs]
        total = sum(others[1:], others[0]) + lean
        prior = [(n + lean * p) / total for n, p in zip(others, prior)]
        rows = rows.withColumns({f"{level}_prior{i}": p for i, p in enumerate(prior)})
        prior = [F.col(f"{level}_prior{i}") for i in langs]
    trust = [
        (F.greatest(F.col(f"said_{i}") - F.col(f"p{i}"), F.lit(0.0)) + 0.5) / (F.greatest(F.col(f"all_{i}") - F.col(f"p{i}"), F.lit(0.0)) + 0.5 * kinds)
        for i in langs
    ]
    fused = _softmax([F.col("logs")[i] + F.log(trust[i]) + F.log(prior[i]) for i in langs])
    best = F.array_max(F.array(*[F.struct(p.alias("p"), F.lit(n).alias("lang")) for p, n in zip(fused, model.languages)]))
    text = F.array_max(F.array(*[F.struct(F.col(f"p{i}").alias("p"), F.lit(n).alias("lang")) for i, n in enumerate(model.languages)]))
    return rows.select("page_id", "declared", best.alias("best"), text["lang"].alias("text_lang")).select(
        "page_id", F.col("best.lang").alias("lang"), F.col("best.p").alias("probability"), "declared", "text_lang"
    )
