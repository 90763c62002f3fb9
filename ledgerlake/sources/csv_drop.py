"""Delivered CSV folders, read from a table of CSV records.

A delivery is a folder of header CSV files (``customers.csv``,
``products.csv``, ``orders.csv``, ``order-items.csv``). The records arrive as
rows ``(file_name, line_no, line)``; line 1 of each file is its header, and a
record may hold quoted commas, doubled quotes and line breaks. Column order
can differ per file, so values bind to columns by header name.

Each record is parsed with Spark's CSV parser (``from_csv``) into as many
string slots as the widest header needs; the header row of each file is parsed the same way
and joined back to that file's records by ``file_name``. That join is an
ordinary shuffle join, so a very large file is spread over tasks (adaptive
execution splits the hot key) instead of being read by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ledgerlake import schemas
from ledgerlake.functions.text import normalize_missing, strip
from ledgerlake.workspace import fresh_dir

# Delivered file name -> (operational table, schema), in load order.
DELIVERY_FILES = (
    ("products.csv", "product", schemas.PRODUCT),
    ("customers.csv", "customer", schemas.CUSTOMER),
    ("orders.csv", "orders", schemas.ORDERS),
    ("order-items.csv", "order_items", schemas.ORDER_ITEMS),
)

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# Date layouts accepted in delivered files, tried in order.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")


def _slots(width: int) -> str:
    return ", ".join(f"_c{i} STRING" for i in range(width))


def parse_record(line: Column, width: int) -> Column:
    """The fields of one CSV record as an array of ``width`` strings (missing slots null)."""
    rec = F.from_csv(line, _slots(width), CSV_OPTIONS)
    return F.array(*[rec[f"_c{i}"] for i in range(width)])


def folder_of(file_name: Column) -> Column:
    """The folder of a delivered file: everything before the last ``/``."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*$", 1)


def base_name(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"([^/]*)$", 1)


def typed_value(raw: Column, dtype) -> Column:
    """Convert a delivered text field to ``dtype``.

    Strings are kept exactly; numbers are stripped and converted, a value
    that is not a number becoming null; dates accept ``DATE_FORMATS``.
    """
    if isinstance(dtype, StringType):
        return raw
    if isinstance(dtype, DateType):
        s = strip(raw)
        return F.coalesce(*[F.try_to_date(s, fmt) for fmt in DATE_FORMATS])
    return strip(raw).try_cast(dtype)


def bind_by_header(csv_lines: DataFrame, file: str, schema: StructType, normalize: bool = True, copies: bool = True) -> DataFrame:
    """Typed rows of every delivered file named ``file``, values bound by header name.

    Adds ``file_name`` and ``line_no`` to ``schema``'s columns. Empty fields
    are null; with ``normalize`` missing-value tokens become null too.
    A column absent from a file's header is null for that file's rows. Rows equal in ``file_name``
    and ``line_no`` are copies of one delivered record; ``copies=False`` says that there are none.
    """
    files = csv_lines.where(base_name(F.col("file_name")) == F.lit(file))
    if copies:
        files = files.dropDuplicates(["file_name", "line_no"])
    commas = F.length("line") - F.length(F.replace("line", F.lit(","), F.lit("")))
    # No header names more columns than it has commas, plus one; further fields of a record have no column.
    width = (files.where(F.col("line_no") == 1).agg(F.max(commas)).first()[0] or 0) + 1
    headers = files.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hfile"),
        F.transform(parse_record(F.col("line"), width), lambda h: strip(h)).alias("_header"),
    )
    records = files.where(F.col("line_no") > 1).select(
        "file_name", "line_no", parse_record(F.col("line"), width).alias("_values")
    )
    joined = records.join(headers, records["file_name"] == headers["_hfile"], "inner")
    raw = joined.select(
        "file_name",
        "line_no",
        *[
            F.when(
                F.array_position("_header", f.name) > 0,
                F.element_at("_values", F.array_position("_header", f.name).cast("int")),
            ).alias(f.name)
            for f in schema.fields
        ],
    )
    if normalize:
        raw = normalize_missing(raw)
    return raw.select("file_name", "line_no", *[typed_value(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def read_delivered(csv_lines: DataFrame, file: str, schema: StructType, normalize: bool = True, copies: bool = True) -> DataFrame:
    """``bind_by_header`` without the file bookkeeping columns."""
    return bind_by_header(csv_lines, file, schema, normalize, copies).select(*[f.name for f in schema.fields])


def file_counts(csv_lines: DataFrame) -> DataFrame:
    """``file_name, row_count``: records after the header, per delivered file (copies counted once)."""
    records = csv_lines.select("file_name", "line_no").dropDuplicates(["file_name", "line_no"])
    return records.groupBy("file_name").agg(
        F.sum(F.when(F.col("line_no") > 1, 1).otherwise(0)).cast("bigint").alias("row_count")
    )


def manifest_from_counts(per_file: DataFrame) -> DataFrame:
    """Per folder and expected file: ``folder, file, table_name, load_order, status, row_count``.

    ``per_file`` has one row per delivered file (``file_name, row_count``); a
    file the folder lacks is ``missing`` with 0 rows.
    """
    files = per_file.select(
        folder_of(F.col("file_name")).alias("folder"), base_name(F.col("file_name")).alias("file"), "row_count"
    )
    expected = files.select("folder").distinct().select(
        "folder",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f).alias("file"), F.lit(t).alias("table_name"), F.lit(i).alias("load_order"))
                    for i, (f, t, _) in enumerate(DELIVERY_FILES)
                ]
            )
        ).alias("e"),
    ).select("folder", "e.file", "e.table_name", "e.load_order")
    joined = expected.join(files, ["folder", "file"], "left")
    return joined.select(
        "folder",
        "file",
        "table_name",
        "load_order",
        F.when(F.col("row_count").isNull(), F.lit("missing")).otherwise(F.lit("loaded")).alias("status"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def delivery_manifest(csv_lines: DataFrame) -> DataFrame:
    """``manifest_from_counts`` over the records of ``csv_lines``."""
    return manifest_from_counts(file_counts(csv_lines))


def ingest_csv_drop(csv_lines: DataFrame, target_root: str) -> DataFrame:
    """Append every delivered file to its operational table, in load order.

    Tables are loaded product, customer, orders, order_items, each with one
    append (one Spark job, committed as a whole) under ``target_root``.
    Folders lacking a file are reported as ``missing`` and do not stop the
    others. Returns ``folder, table_name, status, row_count``.

    The deliveries are read once: their records are written without copies, apart by kind of file, and
    each table is loaded from its own part.
    """
    spark, root = csv_lines.sparkSession, target_root.rstrip("/")
    names = [file for file, _, _ in DELIVERY_FILES]
    kind = F.when(base_name(F.col("file_name")).isin(names), base_name(F.col("file_name"))).otherwise("other")
    path = fresh_dir(spark, "delivered-records")
    records = csv_lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    records.withColumn("kind", kind).write.partitionBy("kind").parquet(path)
    records = spark.read.schema(StructType([*records.schema.fields, StructField("kind", StringType())])).parquet(path)
    for file, table, schema in DELIVERY_FILES:
        own = records.where(F.col("kind") == file)
        read_delivered(own, file, schema, copies=False).write.mode("append").parquet(f"{root}/{table}")
    return delivery_manifest(records).select("folder", "table_name", "status", "row_count")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files to ``path``, which must not exist yet.

    Quotes are doubled, fields with separators or line breaks are quoted, and
    leading or trailing spaces are kept (Spark trims them on write by default).
    """
    (
        df.write
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark, path: str, schema: StructType) -> DataFrame:
    """Read header CSV files written by ``write_csv``, binding columns by header name."""
    raw = (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .csv(path)
    )
    return raw.select(*[typed_value(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
