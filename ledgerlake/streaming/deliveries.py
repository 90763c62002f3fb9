"""Continuous loading of raw deliveries: INSERT dump lines and CSV drop files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake import schemas
from ledgerlake.sources import csv_drop, insert_dump
from ledgerlake.streaming.sources import read_batches, write_batch

KIND_COUNTS = "kind_counts"
RECORD_LEDGER = "loaded_records"
HEADERS = "headers"
WAITING = "records_without_header"


def start_dump_ingest(spark: SparkSession, dump_lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving dump lines into the four typed tables, keeping rejected lines aside.

    Per micro-batch: the lines are classified once (persisted), each table's
    rows and the rejected lines are written under ``out_root`` keyed by batch
    id, and the batch's per-kind counts are stored too. A replayed batch
    rewrites its own folders, so no line is lost or counted twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = insert_dump.classify(batch).persist()
        for dump_table, (table, _) in insert_dump.DUMP_TABLES.items():
            write_batch(insert_dump.table_rows(classified, dump_table), out_root, table, batch_id)
        write_batch(classified.where(F.col("kind") == "rejected").select("line_no", "statement"), out_root, "rejected_lines", batch_id)
        write_batch(insert_dump.kind_counts(classified), out_root, KIND_COUNTS, batch_id)
        classified.unpersist()

    writer = dump_lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def dump_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Lines per kind over every batch loaded so far."""
    counts = read_batches(spark, out_root, KIND_COUNTS, insert_dump_counts_schema(spark))
    order = F.create_map(*[x for i, k in enumerate([*insert_dump.DUMP_TABLES, "skipped", "rejected"]) for x in (F.lit(k), F.lit(i))])
    return counts.groupBy("table_name").agg(F.sum("row_count").cast("bigint").alias("row_count")).orderBy(order[F.col("table_name")])


def insert_dump_counts_schema(spark: SparkSession):
    return spark.createDataFrame([], "table_name string, row_count bigint").schema


def start_csv_drop_ingest(spark: SparkSession, csv_lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load the records of delivered CSV files as they land, each record once.

    A file may arrive in parts and in any order. Records wait until their file's header is
    there; headers are kept for later parts. Per micro-batch, records in the ledger of loaded
    ones are dropped (so a file delivered again, or a replayed batch after a restart, is not
    loaded twice); the rest are bound by header name and appended to their operational table in load order.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        def earlier(table: str, **which) -> DataFrame:
            return read_batches(spark, out_root, table, schemas.CSV_LINES, **which).select("file_name", "line_no", "line")

        loaded = read_batches(spark, out_root, RECORD_LEDGER, ledger_schema(spark), exclude_batch=batch_id)
        arrived = batch.select("file_name", "line_no", "line").unionByName(earlier(WAITING, only_batch=batch_id - 1))
        arrived = arrived.dropDuplicates(["file_name", "line_no"]).join(loaded, ["file_name", "line_no"], "left_anti").persist()
        new_headers = arrived.where("line_no = 1")
        headers = earlier(HEADERS, exclude_batch=batch_id).unionByName(new_headers).persist()
        records = arrived.where("line_no > 1")
        ready = records.join(headers.select("file_name"), "file_name", "left_semi")
        for file, table, schema in csv_drop.DELIVERY_FILES:
            write_batch(csv_drop.read_delivered(headers.unionByName(ready), file, schema), out_root, table, batch_id)
        write_batch(records.join(headers.select("file_name"), "file_name", "left_anti"), out_root, WAITING, batch_id)
        write_batch(new_headers, out_root, HEADERS, batch_id)
        write_batch(ready.unionByName(new_headers).select("file_name", "line_no"), out_root, RECORD_LEDGER, batch_id)
        arrived.unpersist()
        headers.unpersist()

    writer = csv_lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ledger_schema(spark: SparkSession):
    return spark.createDataFrame([], "file_name string, line_no bigint").schema


def csv_drop_status(spark: SparkSession, out_root: str) -> DataFrame:
    """Per folder and target table: ``loaded`` with its rows, or ``missing``, from the ledger."""
    ledger = read_batches(spark, out_root, RECORD_LEDGER, ledger_schema(spark))
    return csv_drop.manifest_from_counts(csv_drop.file_counts(ledger)).select("folder", "table_name", "status", "row_count")
