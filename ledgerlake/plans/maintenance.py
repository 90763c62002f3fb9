"""Table maintenance: append, replace, upsert and window refresh on Parquet tables.

Without a transactional table format these lean on Spark's own guarantees:
a write job commits its files only when every task has succeeded (a failed
job leaves nothing visible), ``partitionOverwriteMode=dynamic`` replaces only
the partitions a write touches, and a replaced table is written to a new
folder first so the old content stays readable until the new one is whole.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.workspace import materialize, read_or_empty, run_id

_MARKER = StructType([StructField("version", StringType()), StructField("path", StringType())])


class SchemaMismatchError(ValueError):
    """Raised when an appended batch does not fit the target table."""


def append_by_name(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Append ``batch`` to the Parquet table at ``path``, matching columns by name.

    The batch must have exactly the table's columns, in any order; each value
    lands in the column of the same name, cast to the table's type. The append
    is one Spark write job, so the batch is committed whole or not at all.
    Returns the table after the append.
    """
    target = spark.read.parquet(path)
    if sorted(batch.columns) != sorted(target.columns):
        raise SchemaMismatchError(f"batch columns {batch.columns} do not match table columns {target.columns}")
    aligned = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    aligned.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def append_by_position(spark: SparkSession, batch: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Append ``batch`` to the table at ``path`` by column position, whatever its names.

    The n-th batch column fills the n-th table column. A batch with another
    number of columns is an error. Returns the table after the append.
    """
    if len(batch.columns) != len(schema.fields):
        raise SchemaMismatchError(f"batch has {len(batch.columns)} columns, table has {len(schema.fields)}")
    aligned = batch.select(*[batch[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
    aligned.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


class VersionedTable:
    """A table whose content is replaced by publishing a new version folder.

    Versions live under ``root/versions/<id>``; a version becomes current when
    its one-row marker is written under ``root/current/<id>`` (a committed
    Spark write), and readers take the newest marker. A replacement that
    fails before its marker leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _markers(self):
        return read_or_empty(self.spark, f"{self.root}/current/*", _MARKER)

    def current_path(self) -> str | None:
        row = self._markers().orderBy(F.desc("version")).select("path").first()
        return row["path"] if row else None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def replace(
        self, df: DataFrame, sort_within: list[str] | None = None, validate=None, cluster_by: list[str] | None = None
    ) -> DataFrame:
        """Write ``df`` (cast to the table schema) as a new version, then publish it.

        ``cluster_by`` range-partitions the rows first, so each file covers a
        narrow range of those columns. ``validate``, if given, is called with
        the written rows before the version is published; an exception from it
        leaves the previous version current.
        """
        path = self.new_path()
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        if cluster_by:
            out = out.repartitionByRange(*cluster_by)
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        out.write.mode("errorifexists").parquet(path)
        if validate is not None:
            validate(self.spark.read.schema(self.schema).parquet(path))
        self.publish(path)
        return self.read()

    def new_path(self) -> str:
        """A folder for the files of the next version."""
        return f"{self.root}/versions/{run_id()}"

    def publish(self, path: str) -> None:
        """Make the files under ``path``, a written ``new_path``, the current version."""
        version = path.rsplit("/", 1)[-1]
        marker = self.spark.createDataFrame([(version, path)], "version string, path string")
        marker.coalesce(1).write.parquet(f"{self.root}/current/{version}")


BUCKET = "_bucket"
#: A table's number of buckets, kept with it as the outer partition of its files.
BUCKETS = "_buckets"


def key_bucket(key: str, buckets: int):
    """Partition number of a key: a stable hash, so a key always lands in one bucket."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int | None = None, bucket_rows: int = 1_000_000) -> None:
    """Write ``df`` as a table partitioned by key bucket, ready for ``merge_by_key``.

    Unless ``buckets`` is given, their number follows the table's size: one for
    every ``bucket_rows`` rows, and at least 64.
    """
    if buckets is None:
        buckets = max(64, -(-df.count() // bucket_rows))
    rows = df.withColumns({BUCKETS: F.lit(buckets), BUCKET: key_bucket(key, buckets)})
    rows.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKETS, BUCKET).parquet(path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKETS, BUCKET)


def merge_by_key(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    key: str,
    staging_path: str,
    buckets: int = 64,
) -> DataFrame:
    """Upsert ``incoming`` into the bucketed table at ``path`` by ``key``.

    A key present in ``incoming`` takes the incoming row; every other current
    row stays. Incoming rows equal to their current one are left out first, so
    a rerun writes nothing. Only the buckets that hold a changed key are rewritten
    (dynamic partition overwrite); the rest of the table is not touched. The
    merged buckets are first written to ``staging_path``, because Spark does
    not overwrite a table that the same job reads. A rerun with the same
    ``incoming`` gives the same table. The number of buckets is the one kept
    with the table; ``buckets`` is for tables that keep none.
    """
    current = spark.read.parquet(path)
    cols = [c for c in current.columns if c not in (BUCKETS, BUCKET)]
    layout = [c for c in (BUCKETS, BUCKET) if c in current.columns]
    if BUCKETS in layout and (row := current.select(BUCKETS).first()):
        buckets = row[0]
    changed = materialize(incoming.select(*cols).subtract(current.select(*cols)), spark, "changed_rows")
    inc = changed.withColumns({BUCKETS: F.lit(buckets), BUCKET: key_bucket(key, buckets)})
    touched = F.broadcast(inc.select(BUCKET).distinct())  # at most ``buckets`` rows
    kept = current.join(touched, BUCKET, "left_semi").join(inc.select(key), key, "left_anti")
    merged = kept.select(*cols, *layout).unionByName(inc.select(*cols, *layout))
    merged.repartition(BUCKET).write.mode("errorifexists").partitionBy(*layout).parquet(staging_path)
    (
        spark.read.schema(merged.schema).parquet(staging_path)
        .select(*cols, *layout)
        .repartition(BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*layout)
        .parquet(path)
    )
    return read_bucketed(spark, path).select(*cols)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, one contiguous value range per task."""
    tie = [c for c in df.columns if c != partition_col][:1]
    df.repartitionByRange(partition_col, *tie).write.mode("errorifexists").partitionBy(partition_col).parquet(path)


def _sql_literal(value) -> str:
    if isinstance(value, _dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def refresh_partitions(
    spark: SparkSession,
    fresh_rows: DataFrame,
    path: str,
    partition_col: str,
    start,
    end,
    staging_path: str | None = None,
) -> DataFrame:
    """Replace the rows of ``path`` whose ``partition_col`` lies in ``[start, end]``.

    The table is partitioned by ``partition_col``. The window's new rows are
    written once to ``staging_path`` (a fresh folder under the shared folder
    by default) and then into the table with dynamic partition overwrite, so
    only the window's partitions are rewritten and every other partition stays
    as it is. A window value that the table holds but the new rows no longer
    carry is emptied with a static-partition overwrite of no rows, so no stale
    row survives. Rerunning with the same rows changes nothing.
    """
    from ledgerlake.workspace import fresh_dir, run_id

    c = F.col(partition_col)
    lo, hi = F.lit(start), F.lit(end)
    stage = staging_path or fresh_dir(spark, "window_refresh")
    fresh_rows.where(c.between(lo, hi)).write.mode("errorifexists").parquet(stage)
    window = spark.read.schema(fresh_rows.schema).parquet(stage)

    # Range-partition on the partition column plus a tie-breaker: each task
    # writes a contiguous run of values (few files), and a value holding a
    # large share of the rows is still split across tasks.
    tie = [x for x in fresh_rows.columns if x != partition_col][:1]
    (
        window.repartitionByRange(partition_col, *tie)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )

    # Values in the window that the table holds but the new rows lack: at most
    # one per window value, so listing them on the driver is bounded.
    held = spark.read.parquet(path).where(c.between(lo, hi)).select(partition_col).distinct()
    vanished = [r[0] for r in held.join(window.select(partition_col).distinct(), partition_col, "left_anti").collect()]
    if vanished:
        view = f"ledgerlake_window_{run_id().replace('-', '_')}"
        data_cols = [f for f in fresh_rows.schema.fields if f.name != partition_col]
        part = fresh_rows.schema[partition_col]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in (*data_cols, part))
        spark.sql(f"CREATE TABLE {view} ({ddl}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'")
        try:
            no_rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
            for value in vanished:
                spark.sql(
                    f"INSERT OVERWRITE TABLE {view} PARTITION (`{partition_col}` = {_sql_literal(value)}) "
                    f"SELECT {no_rows} WHERE false"
                )
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {view}")

    table = spark.read.parquet(path)
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fresh_rows.schema.fields])
