"""Every job with reference SQL returns exactly the rows DuckDB computes from it."""

import pytest

from ledgerlake import jobs
from ledgerlake.plans.reference_sql import ORACLES
from tests.compare import as_bag, duck

JOB_NAMES = {"normalize_missing": "normalize_missing_customers", "refresh_warehouse": "refresh"}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, sf001, con, name):
    job = getattr(jobs, JOB_NAMES.get(name, name))
    got = job(spark, sf001)
    expected = con.execute(ORACLES[name]).fetchall()
    assert as_bag(got.collect()) == as_bag(expected)


def test_ordered_outputs_keep_their_order(spark, sf001, con):
    months = [r["month_end"] for r in jobs.monthly_sales(spark, sf001).collect()]
    assert months == sorted(months)
    brands = [(r["line_count"], r["product_brand"]) for r in jobs.lines_by_brand(spark, sf001).collect()]
    assert brands == sorted(brands, key=lambda x: (-x[0], x[1]))
    cq = [(r["quarter"], r["product_category"]) for r in jobs.sales_by_category_quarter(spark, sf001).collect()]
    assert cq == sorted(cq)
    opts = [tuple(r) for r in jobs.filter_options(spark, sf001).collect()]
    assert opts == [tuple(r) for r in con.execute(ORACLES["filter_options"]).fetchall()]
    dated = [r["order_date"] for r in jobs.distinct_sales(spark, sf001).collect()]
    assert dated == sorted(dated)
