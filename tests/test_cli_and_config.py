"""Cluster settings sizing and the command-line job list."""

import pytest

from ledgerlake import config
from ledgerlake.__main__ import available_jobs, main


def test_shuffle_partitions_follow_input_size():
    mb = config.MB
    assert config.shuffle_partitions(10 * mb) == 200
    assert config.shuffle_partitions(100 * 1024 * 1024 * mb) == 200_000
    assert config.shuffle_partitions(1024 * 1024 * mb) == 4096
    settings = config.cluster_settings(1024 * 1024 * mb)
    assert settings["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert settings["spark.sql.shuffle.partitions"] == "4096"


def test_cli_lists_every_job_with_a_description(capsys):
    jobs = available_jobs()
    assert {"refresh", "sales_report", "csv_scan", "stream_fact_append"} <= set(jobs)
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs)
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_cli_rejects_a_filter_for_a_job_without_one():
    with pytest.raises(SystemExit):
        main(["csv_scan", "/nowhere", "--brand", "Acme"])


def test_cli_writes_a_filtered_report(spark, sf0001, scratch):
    from ledgerlake import jobs
    from ledgerlake.plans.report import SalesFilter
    from tests.compare import as_bag

    out = f"{scratch}/monthly"
    assert main(["monthly_sales", sf0001, "--brand", "Norvik", "--start", "2021-01-01", "--end", "2021-12-31", "--output", out]) == 0
    expected = jobs.monthly_sales(spark, sf0001, SalesFilter(brand="Norvik", start="2021-01-01", end="2021-12-31"))
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(expected.collect())


def test_apply_sets_runtime_settings(spark):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    old = spark.conf.get(key)
    try:
        config.apply(spark, {key: "7"})
        assert spark.conf.get(key) == "7"
    finally:
        spark.conf.set(key, old)
