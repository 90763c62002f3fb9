"""Rejected rows keep what got them rejected, reconciliation sees the report, and jobs live on in one folder."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import report
from ledgerlake.plans.warehouse import build_warehouse
from tests import fixtures


def test_reconciliation_shows_a_mistake_in_the_report(spark, monkeypatch):
    w = build_warehouse(spark, fixtures.sources(spark))
    args = (spark, w.sales_fact, w.product_dim, w.customer_dim, w.base_calendar)
    row = report.reconcile(*args).first()
    total = Decimal("199.0000")
    assert tuple(row) == (5, total, total, total, total - 30, Decimal(30))
    detail = report.sales_detail
    monkeypatch.setattr(report, "sales_detail", lambda *a: detail(*a).where("month(date) != 4"))
    assert report.reconcile(*args).first()["daily_total"] == total - 35


@pytest.mark.parametrize("name", ["sales_fact", "csv_sink", "extract_sources", "stream_fact_append", "stream_daily_sales", "stream_dump_ingest", "stream_csv_drop_ingest"])
def test_a_second_run_on_one_root_replaces_or_continues(spark, sf0001, scratch, name):
    job = getattr(jobs, name)
    digest = [F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))]
    once, twice = (job(spark, sf0001, root=scratch).agg(*digest).first() for _ in range(2))
    assert once == twice and once[0] > 0


def test_reports_read_the_stored_rollup(spark, sf0001, scratch):
    jobs.sales_rollup(spark, sf0001, root=scratch)
    stored, direct = jobs.rollup_report(spark, scratch), jobs.sales_report(spark, sf0001)
    assert sorted(map(str, stored.collect())) == sorted(map(str, direct.collect()))
