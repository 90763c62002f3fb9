"""Build and publish the star schema: four dimensions and the sales fact.

``build_warehouse`` composes the cleaning steps lazily. ``refresh_warehouse``
is the daily job: it writes every table of a run into a new version folder,
reads each written table back for the next step (so no source is scanned
twice and lineage stays short), validates keys, and only then publishes the
version by writing its manifest. Readers pick the newest published version,
so they see the old set of tables or the new one, never a mix; a run that
stops midway leaves an unpublished folder that nobody reads, and rerunning
starts a fresh one.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.concurrency import run_together
from ledgerlake.operators import calendar as cal
from ledgerlake.operators import dimensions as dims
from ledgerlake.operators.erasure import without_erased
from ledgerlake.operators.fact import KeyCheckError, sales_fact
from ledgerlake.sources.tables import Sources
from ledgerlake.workspace import run_id

TABLES = ("customer_dim", "product_dim", "order_dim", "date_dim", "sales_fact")
KEYS = {"customer_dim": "customer_id", "product_dim": "product_id", "date_dim": "date"}


class DuplicateKeyError(ValueError):
    """Raised when a dimension that must have unique keys has a repeated key."""


class Warehouse:
    """The five warehouse tables over a set of sources, as lazy DataFrames.

    Each table is built on first access, so a job that needs only part of
    the star schema does not pay for planning the rest. ``date_dim`` is the
    generated calendar plus every order date it lacks (bare rows unless
    ``derive``); ``base_calendar`` is the generated calendar alone.
    """

    def __init__(self, spark: SparkSession, sources: Sources, calendar_start, calendar_end, derive: bool = False):
        self._spark = spark
        self._sources = sources
        self._start = calendar_start
        self._end = calendar_end
        self._derive = derive

    @cached_property
    def customer_dim(self) -> DataFrame:
        return dims.customer_dim(self._sources.customer)

    @cached_property
    def product_dim(self) -> DataFrame:
        return dims.product_dim(self._sources.product)

    @cached_property
    def order_dim(self) -> DataFrame:
        return dims.order_dim(self._sources.orders, self._sources.order_items)

    @cached_property
    def base_calendar(self) -> DataFrame:
        return cal.date_dim(self._spark, self._start, self._end)

    @cached_property
    def date_dim(self) -> DataFrame:
        return cal.backfill_dates(self.base_calendar, self.order_dim, "order_date", derive=self._derive)

    @cached_property
    def sales_fact(self) -> DataFrame:
        return sales_fact(self.order_dim, self.product_dim, self.customer_dim)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def register_views(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Expose the five tables (and the plain calendar) as temporary views for ``spark.sql``.

    Queries over the views should pass user values as named parameters
    (``spark.sql(text, args={...})``), never paste them into the text.
    """
    names = []
    for name in (*TABLES, "base_calendar"):
        view = f"{prefix}{name}"
        warehouse.table(name).createOrReplaceTempView(view)
        names.append(view)
    return names


def build_warehouse(
    spark: SparkSession,
    sources: Sources,
    calendar_start=cal.DEFAULT_START,
    calendar_end=cal.DEFAULT_END,
    derive: bool = False,
) -> Warehouse:
    """The five warehouse tables as lazy DataFrames over the four sources. Nothing runs here."""
    return Warehouse(spark, sources, calendar_start, calendar_end, derive)


def _metric(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("metric"), F.col("n").cast("bigint").alias("n"))


def _duplicates(df: DataFrame, key: str, name: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return _metric(per_key.agg(F.count(F.when(F.col("c") > 1, 1)).alias("n")), name)


def check_source_keys(sources: Sources) -> None:
    """Raise ``DuplicateKeyError`` if a customer or product is in its source table more than once, complete or not."""
    counted = _duplicates(sources.customer.where("customer_id IS NOT NULL"), "customer_id", "customer").unionByName(
        _duplicates(sources.product.where("product_id IS NOT NULL"), "product_id", "product")
    )
    repeated = {r["metric"]: r["n"] for r in counted.collect() if r["n"]}
    if repeated:
        raise DuplicateKeyError(f"repeated keys: {repeated}")


def validation_metrics(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Duplicate keys, fact key violations and row counts of a built warehouse, in one job.

    Every figure is a small aggregate; they are unioned and collected
    together (a dozen numbers), so validating costs one Spark job.
    """
    from ledgerlake.operators.fact import fact_key_violations

    parts = [_duplicates(tables[t], KEYS[t], f"duplicate:{t}") for t in ("customer_dim", "product_dim", "date_dim")]
    violations = fact_key_violations(tables["sales_fact"], tables["date_dim"], tables["customer_dim"], tables["product_dim"])
    parts.append(violations.select(F.concat(F.lit("violation:"), F.col("constraint")).alias("metric"), F.col("violations").alias("n")))
    parts += [_metric(tables[t].agg(F.count(F.lit(1)).alias("n")), f"rows:{t}") for t in TABLES]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["metric"]: r["n"] for r in union.collect()}


def _write(df: DataFrame, path: str, sort_within=None, cluster_by=None) -> None:
    """Write a table; ``cluster_by`` range-partitions first so each file covers a narrow key range."""
    if cluster_by:
        df = df.repartitionByRange(*cluster_by)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.mode("errorifexists").parquet(path)


def _write_all(writes) -> None:
    """Run independent writes as concurrent Spark jobs; re-raise the first failure."""
    run_together([lambda w=w: _write(*w) for w in writes])


def refresh_warehouse(
    spark: SparkSession,
    sources: Sources,
    root: str,
    calendar_start=cal.DEFAULT_START,
    calendar_end=cal.DEFAULT_END,
    derive: bool = False,
) -> DataFrame:
    """Rebuild all five tables from the sources and publish them as one version.

    Returns ``(table_name, row_count)`` for the published version. Raises on
    duplicate customer, product or date keys and on fact rows without a
    dimension key; in both cases nothing is published and readers keep the
    previous version. Every run replaces the tables in full, so a rerun on the
    same sources publishes identical tables.

    Each table is written once and read back for the steps after it: the
    order-line join runs once although the calendar backfill and the fact both
    need it, and the sources are scanned once each. Customers whose data was erased
    under ``root`` stay erased, whatever the sources hold.
    """
    version = run_id()
    base_path = f"{root.rstrip('/')}/versions/{version}"
    paths = {t: f"{base_path}/{t}" for t in TABLES}

    def written(name):
        return spark.read.schema(schemas.WAREHOUSE_SCHEMAS[name]).parquet(paths[name])

    # Independent writes are submitted together so that Spark runs their jobs
    # side by side; each wave waits for the tables the next one reads.
    _write_all(
        [
            (dims.customer_dim(without_erased(spark, sources.customer, root)), paths["customer_dim"], None),
            (dims.product_dim(sources.product), paths["product_dim"], None),
            (dims.order_dim(sources.orders, sources.order_items), paths["order_dim"], ["order_date"]),
        ]
    )
    customer, product, order = written("customer_dim"), written("product_dim"), written("order_dim")

    base = cal.date_dim(spark, calendar_start, calendar_end)
    _write_all(
        [
            # One row per day: a single output file is enough, once many tasks have found the distinct days.
            (cal.backfill_dates(base, order, "order_date", derive=derive).repartition(1), paths["date_dim"], ["date"]),
            # Date-clustered files: a date filter skips most of them by their
            # min/max statistics. The order id splits a hot date across tasks.
            (sales_fact(order, product, customer), paths["sales_fact"], ["date"], ["date", "order_id"]),
        ]
    )

    tables = {t: written(t) for t in TABLES}
    metrics = validation_metrics(tables)
    duplicated = {t: metrics[f"duplicate:{t}"] for t in KEYS if metrics[f"duplicate:{t}"]}
    if duplicated:
        raise DuplicateKeyError(f"repeated keys: {duplicated}")
    bad = {k.split(":", 1)[1]: v for k, v in metrics.items() if k.startswith("violation:") and v}
    if bad:
        raise KeyCheckError(f"sales fact rows without a dimension key: {bad}")

    manifest = spark.createDataFrame(
        [(version, t, metrics[f"rows:{t}"], paths[t]) for t in TABLES],
        "version string, table_name string, row_count bigint, path string",
    )
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/published/{version}")
    return published_counts(spark, root)


def _latest_manifest(spark: SparkSession, root: str) -> DataFrame:
    manifests = spark.read.parquet(f"{root.rstrip('/')}/published/*")
    latest = manifests.agg(F.max("version").alias("version"))
    return manifests.join(latest, "version")


def published_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the newest published version."""
    return _latest_manifest(spark, root).select("table_name", "row_count")


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest published version, by name."""
    rows = _latest_manifest(spark, root).select("table_name", "path").collect()
    return {r["table_name"]: spark.read.schema(schemas.WAREHOUSE_SCHEMAS[r["table_name"]]).parquet(r["path"]) for r in rows}
