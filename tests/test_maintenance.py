"""Appends, versioned replacement, key merge and window refresh."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.plans import maintenance


def test_append_by_name_reorders_columns(spark, scratch):
    target = spark.createDataFrame([(1, "a")], "id long, name string")
    path = f"{scratch}/t"
    target.write.parquet(path)
    batch = spark.createDataFrame([("b", 2)], "name string, id long")
    out = maintenance.append_by_name(spark, batch, path)
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, "b")]
    with pytest.raises(maintenance.SchemaMismatchError):
        maintenance.append_by_name(spark, batch.withColumn("extra", F.lit(1)), path)


def test_append_by_position_ignores_names(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([], schemas.DATE_DIM).write.parquet(path)
    batch = spark.createDataFrame([(dt.date(2021, 1, 1), 1, 1, 1, 2021, "January", "Friday", 4, 1)], [f"c{i}" for i in range(1, 10)])
    out = maintenance.append_by_position(spark, batch, path, schemas.DATE_DIM)
    assert out.columns == list(schemas.DATE_DIM.fieldNames())
    assert out.collect()[0]["dayName"] == "Friday"
    with pytest.raises(maintenance.SchemaMismatchError):
        maintenance.append_by_position(spark, batch.drop("c9"), path, schemas.DATE_DIM)


def test_versioned_replace_keeps_old_until_published(spark, scratch):
    schema = "id long, v string"
    table = maintenance.VersionedTable(spark, scratch, spark.createDataFrame([], schema).schema)
    table.replace(spark.createDataFrame([(1, "old")], schema))
    assert [tuple(r) for r in table.read().collect()] == [(1, "old")]
    boom = spark.createDataFrame([(2, "x")], schema).select("id", F.raise_error(F.lit("stop")).cast("string").alias("v"))
    with pytest.raises(Exception):
        table.replace(boom)
    assert [tuple(r) for r in table.read().collect()] == [(1, "old")]
    table.replace(spark.createDataFrame([(2, "new")], schema))
    table.replace(spark.createDataFrame([(2, "new")], schema))
    assert [tuple(r) for r in table.read().collect()] == [(2, "new")]


def test_merge_by_key_upserts_and_is_idempotent(spark, scratch):
    current = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "id long, v string")
    maintenance.write_bucketed(current, f"{scratch}/t", "id", buckets=4)
    incoming = spark.createDataFrame([(2, "B"), (3, "C")], "id long, v string")
    out = maintenance.merge_by_key(spark, incoming, f"{scratch}/t", "id", f"{scratch}/s1", buckets=4)
    expected = [(1, "a"), (2, "B"), (3, "C"), (4, "d")]
    assert sorted(map(tuple, out.collect())) == expected
    again = maintenance.merge_by_key(spark, incoming, f"{scratch}/t", "id", f"{scratch}/s2", buckets=4)
    assert sorted(map(tuple, again.collect())) == expected


def test_refresh_partitions_only_touches_window(spark, scratch):
    old = spark.createDataFrame(
        [(dt.date(2021, 12, 31), 1, 0), (dt.date(2022, 1, 1), 2, 0), (dt.date(2022, 6, 1), 3, 0)], "date date, id long, amount int"
    )
    path = f"{scratch}/t"
    maintenance.write_partitioned(old, path, "date")
    fresh = old.withColumn("amount", (F.col("id") * 10).cast("int"))
    out = maintenance.refresh_partitions(spark, fresh, path, "date", dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    first = sorted(map(tuple, out.collect()))
    assert first == [(dt.date(2021, 12, 31), 1, 0), (dt.date(2022, 1, 1), 2, 20), (dt.date(2022, 6, 1), 3, 30)]
    again = maintenance.refresh_partitions(spark, fresh, path, "date", dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    assert sorted(map(tuple, again.collect())) == first


def test_versioned_replace_validation_failure_publishes_nothing(spark, scratch):
    schema = "id long, v string"
    table = maintenance.VersionedTable(spark, scratch, spark.createDataFrame([], schema).schema)
    table.replace(spark.createDataFrame([(1, "old")], schema))

    def reject(df):
        if df.where("v = 'bad'").count():
            raise ValueError("bad rows")

    with pytest.raises(ValueError):
        table.replace(spark.createDataFrame([(2, "bad")], schema), validate=reject)
    assert [tuple(r) for r in table.read().collect()] == [(1, "old")]


def test_refresh_partitions_empties_window_dates_without_new_rows(spark, scratch):
    old = spark.createDataFrame(
        [(dt.date(2021, 12, 31), 1, 0), (dt.date(2022, 1, 1), 2, 0), (dt.date(2022, 3, 1), 4, 0), (dt.date(2022, 6, 1), 3, 0)],
        "date date, id long, amount int",
    )
    path = f"{scratch}/t"
    maintenance.write_partitioned(old, path, "date")
    # 2022-03-01 no longer has any row; 2021-12-31 lies outside the window and stays.
    fresh = spark.createDataFrame([(dt.date(2022, 1, 1), 2, 20), (dt.date(2022, 6, 1), 3, 30), (dt.date(2021, 12, 31), 1, 99)], old.schema)
    out = maintenance.refresh_partitions(spark, fresh, path, "date", dt.date(2022, 1, 1), dt.date(2022, 12, 31))
    assert sorted(map(tuple, out.collect())) == [(dt.date(2021, 12, 31), 1, 0), (dt.date(2022, 1, 1), 2, 20), (dt.date(2022, 6, 1), 3, 30)]


def test_a_merge_rewrites_only_buckets_with_changes(spark, scratch):
    import os

    from ledgerlake.plans.maintenance import merge_by_key, read_bucketed, write_bucketed

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    path = f"{scratch}/customers"
    table = spark.createDataFrame([(i, f"name {i}" if i % 9 else None) for i in range(200)], "id long, name string")
    write_bucketed(table, path, "id", buckets=8)
    before = files()
    merge_by_key(spark, table, path, "id", f"{scratch}/staging1", buckets=8)
    assert files() == before
    merge_by_key(spark, spark.createDataFrame([(3, "new"), (4, "name 4")], "id long, name string"), path, "id", f"{scratch}/staging2", buckets=8)
    after = files()
    assert len({os.path.dirname(f) for f in after ^ before}) == 1
    rows = {r["id"]: r["name"] for r in read_bucketed(spark, path).collect()}
    assert len(rows) == 200 and rows[3] == "new" and rows[4] == "name 4"


def test_the_number_of_buckets_follows_the_table_and_stays_with_it(spark, scratch):
    path = f"{scratch}/customers"
    table = spark.range(130).select("id", F.lit("old").alias("name"))
    maintenance.write_bucketed(table, path, "id", bucket_rows=1)
    assert spark.read.parquet(path).select(maintenance.BUCKETS).distinct().collect() == [(130,)]
    incoming = spark.range(100, 150).select("id", F.lit("new").alias("name"))
    merged = maintenance.merge_by_key(spark, incoming, path, "id", f"{scratch}/staging")
    assert sorted(map(tuple, merged.collect())) == [(i, "old" if i < 100 else "new") for i in range(150)]


def test_a_merge_into_a_table_that_keeps_no_number_of_buckets(spark, scratch):
    path = f"{scratch}/customers"
    table = spark.range(20).select("id", F.lit("old").alias("name"), maintenance.key_bucket("id", 64).alias(maintenance.BUCKET))
    table.write.partitionBy(maintenance.BUCKET).parquet(path)
    incoming = spark.range(15, 25).select("id", F.lit("new").alias("name"))
    merged = maintenance.merge_by_key(spark, incoming, path, "id", f"{scratch}/staging")
    assert sorted(map(tuple, merged.collect())) == [(i, "old" if i < 15 else "new") for i in range(25)]
