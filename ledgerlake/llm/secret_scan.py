"""Secrets in every version of every file, scanning each distinct content once per rule version.

A version's content is named by its SHA-256. A ledger in shared storage records which
contents have been scanned under which rule version, and what was found. A scan
reads only the pairs that the ledger lacks, then joins the findings back to all
paths that hold the content. A third of all paths may hold one content: it is still scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.workspace import run_id


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret.

    Matches are taken leftmost first, without overlap; then those go whose ``group``
    has fewer than ``least`` characters. Raise ``version`` whenever the pattern changes.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    # Only at the start of a run of token characters: else each "eyJ" in a long run would search all that follows.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", version=2),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _pieces(text: Column, rule: Rule) -> Column:
    """For each match in turn the characters before it, its own, and those of its group; null without a match."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    held = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group else hits
    return F.when(text.rlike(rule.pattern), F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), held.alias("held")))


def find_secrets(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``blob_id``, ``rule``, ``kind``, ``start``, ``end`` of every match in ``blobs`` (``blob_id``, ``text``, ``done``).

    Positions count code points; ``end`` is exclusive. Rules whose key is in ``done`` are skipped.
    """
    tried = [
        F.struct(
            F.lit(r.key).alias("rule"),
            F.lit(r.kind).alias("kind"),
            F.lit(r.least).alias("least"),
            F.when(~F.array_contains("done", r.key), _pieces(F.col("text"), r)).alias("pieces"),
        )
        for r in rules
    ]
    rows = blobs.select("blob_id", F.inline(F.array(*tried))).where("pieces IS NOT NULL")
    rows = rows.select("blob_id", "rule", "kind", "least", F.posexplode("pieces").alias("n", "piece"))
    before = Window.partitionBy("blob_id", "rule").orderBy("n")
    end = F.sum(F.col("piece.gap") + F.coalesce("piece.hit", F.lit(0))).over(before)
    rows = rows.withColumn("end", end).where("piece.hit IS NOT NULL AND piece.held >= least")
    return rows.select("blob_id", "rule", "kind", (F.col("end") - F.col("piece.hit")).alias("start"), "end")


class BlobLedger:
    """What has been scanned, and what was found, in two tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/*")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame(self.spark.sparkContext.emptyRDD(), schema)

    def scanned(self) -> DataFrame:
        """``blob_id`` and ``rules``, the keys of the rules that a content was scanned under at one time."""
        return self._table("scanned", "blob_id string, rules array<string>")

    def findings(self) -> DataFrame:
        # A scan that was cut short leaves findings that its rerun finds again.
        return self._table("findings", "blob_id string, rule string, kind string, start long, end long").distinct()

    def scan(self, versions: DataFrame, text_col: str = "text", rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> None:
        """Scan the contents in ``versions`` under the rules that the ledger has no record of for them.

        A null text is the empty content. Findings are written before the record of the scan,
        so an interrupted scan is simply run again.
        """
        text = F.coalesce(F.col(text_col), F.lit(""))
        blobs = versions.select(F.sha2(text, 256).alias("blob_id"), text.alias("text")).distinct()
        scanned = self.scanned()
        if scanned.isEmpty():
            blobs = blobs.withColumn("done", F.array().cast("array<string>"))
        else:
            done = scanned.groupBy("blob_id").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
            wanted = F.array(*[F.lit(r.key) for r in rules])
            blobs = blobs.join(done, "blob_id", "left").withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
            blobs = blobs.where(F.size(F.array_except(wanted, "done")) > 0)
        run = run_id()
        find_secrets(blobs, rules).write.parquet(f"{self.root}/findings/{run}")
        keys = F.array(*[F.lit(r.key) for r in rules])
        ids = versions.select(F.sha2(text, 256).alias("blob_id")).distinct()
        if not scanned.isEmpty():
            ids = ids.join(scanned.where(F.size(F.array_except(keys, "rules")) == 0), "blob_id", "left_anti")
        ids.withColumn("rules", keys).write.parquet(f"{self.root}/scanned/{run}")


def secrets_by_path(
    spark: SparkSession,
    versions: DataFrame,
    root: str,
    path_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = BASE_RULES + MORE_RULES,
) -> DataFrame:
    """Bring the ledger at ``root`` up to date with ``versions`` and return what each of its rows holds.

    One row per input row, with ``path`` and ``spans``: an array of ``start``, ``nth`` (the rule's
    place in ``rules``), ``kind`` and ``end``, in that order; empty without findings.
    """
    ledger = BlobLedger(spark, root)
    ledger.scan(versions, text_col, rules)
    places = F.create_map(*[x for n, r in enumerate(rules) for x in (F.lit(r.key), F.lit(n))])
    found = ledger.findings().withColumn("nth", places[F.col("rule")]).where("nth IS NOT NULL")
    spans = found.groupBy("blob_id").agg(F.sort_array(F.collect_list(F.struct("start", "nth", "kind", "end"))).alias("spans"))
    blob = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    paths = versions.select(F.col(path_col).alias("path"), blob.alias("blob_id"))
    none = F.array().cast("array<struct<start:bigint,nth:int,kind:string,end:bigint>>")
    return paths.join(spans, "blob_id", "left").select("path", F.coalesce("spans", none).alias("spans"))
