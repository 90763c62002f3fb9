"""Warehouse and report rules on a hand-sized shop with known answers."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.operators import calendar as cal
from ledgerlake.plans import report
from ledgerlake.plans.report import SalesFilter
from ledgerlake.plans.warehouse import build_warehouse
from tests import fixtures

D = Decimal


@pytest.fixture(scope="module")
def wh(spark):
    return build_warehouse(spark, fixtures.sources(spark))


def lines(wh, f=None):
    return report.sales_detail(wh.sales_fact, wh.product_dim, wh.customer_dim, wh.date_dim, f)


def test_dimensions(wh):
    names = sorted(r["full_name"] for r in wh.customer_dim.collect())
    assert names == ["Anna O'Neil", "Jean-Luc Roy"]
    emails = {r["customer_id"]: r["email"] for r in wh.customer_dim.collect()}
    assert emails[1] == "anna@mail.test"
    assert wh.product_dim.count() == 3
    assert wh.order_dim.count() == 7


def test_fact_and_backfill(wh):
    fact = wh.sales_fact.collect()
    assert len(fact) == 5
    assert sum(r["total_amount"] for r in fact) == D("199.00")
    assert wh.date_dim.count() == 731
    added = wh.date_dim.where("quarter IS NULL").collect()
    assert [r["date"] for r in added] == [dt.date(2023, 2, 10)]


def test_distinct_sales_collapses_identical_lines(wh):
    assert report.distinct_sales(lines(wh)).count() == 4


def test_monthly_gap_filled(wh):
    rows = report.monthly_sales(lines(wh)).collect()
    assert len(rows) == 26
    assert sum(1 for r in rows if r["total_amount"] == 0) == 22
    got = {r["month_end"]: r["total_amount"] for r in rows if r["total_amount"] != 0}
    assert got == {
        dt.date(2021, 1, 31): D("74.00"),
        dt.date(2021, 4, 30): D("35.00"),
        dt.date(2022, 1, 31): D("60.00"),
        dt.date(2023, 2, 28): D("30.00"),
    }
    assert [r["month_end"] for r in rows] == sorted(r["month_end"] for r in rows)


def test_category_quarter_merges_years_and_skips_backfilled(wh):
    rows = [tuple(r) for r in report.sales_by_category_quarter(lines(wh)).collect()]
    assert rows == [(1, "Home", D("134.00")), (2, "Office", D("35.00"))]
    derived = report.sales_detail(wh.sales_fact, wh.product_dim, wh.customer_dim, wh.date_dim, derive_quarter=True)
    rows = {tuple(r) for r in report.sales_by_category_quarter(derived).collect()}
    assert (1, "Office", D("30.00")) in rows


def test_mix_and_shares(wh):
    brands = [tuple(r) for r in report.lines_by(lines(wh), "product_brand").collect()]
    assert brands == [("Acme", 3), ("Bolt", 2)]
    cats = [tuple(r) for r in report.lines_by(lines(wh), "product_category").collect()]
    assert cats == [("Home", 3), ("Office", 2)]
    shares = report.share_of_lines(lines(wh)).collect()
    for dim in ("brand", "category"):
        assert sum(r["share"] for r in shares if r["dimension"] == dim) == pytest.approx(1.0)


def test_filter_options(spark, wh):
    rows = [tuple(r) for r in report.filter_options(spark, lines(wh)).where("field = 'brand'").collect()]
    assert rows == [("brand", True, "All"), ("brand", False, "Acme"), ("brand", False, "Bolt")]


@pytest.mark.parametrize(
    "flt, n, total",
    [
        (SalesFilter(full_name="Anna O'Neil"), 4, D("164.00")),
        (SalesFilter(product_name="Lamp"), 5, D("199.00")),
        (SalesFilter(start="2021-01-31", end="2021-04-01"), 3, D("109.00")),
        (SalesFilter(brand="All"), 5, D("199.00")),
    ],
)
def test_filters(wh, flt, n, total):
    rows = lines(wh, flt).collect()
    assert len(rows) == n
    assert sum(r["total_amount"] for r in rows) == total


def test_real_all_value_can_be_selected(wh):
    assert lines(wh, SalesFilter(product_name="All", all_value=None)).count() == 0


def test_empty_selection_gives_empty_datasets(spark, wh):
    sel = lines(wh, SalesFilter(brand="Crest"))
    rep = report.sales_report(sel)
    for df in (rep.monthly, rep.daily, rep.category_quarter, rep.brand_mix, rep.category_mix):
        assert df.count() == 0
    bounds = report.date_bounds(sel).collect()
    assert [tuple(r) for r in bounds] == [(None, None)]


def test_report_datasets_agree(wh):
    rep = report.sales_report(lines(wh))
    assert sum(r["total_amount"] for r in rep.monthly.collect()) == D("199.00")
    assert sum(r["total_amount"] for r in rep.daily.collect()) == D("199.00")
    series = {r["product_category"]: [tuple(p) for p in r["series"]] for r in rep.category_series.collect()}
    assert series == {"Home": [(1, D("134.00"))], "Office": [(2, D("35.00"))]}


def test_calendar_bounds_and_attributes(spark):
    days = cal.date_dim(spark).collect()
    assert len(days) == 730
    first = days[0].asDict()
    assert first == {
        "date": dt.date(2021, 1, 1), "day": 1, "month": 1, "quarter": 1, "year": 2021,
        "month_name": "January", "dayName": "Friday", "dayOfWeek": 4, "dayOfMonth": 1,
    }
    with pytest.raises(ValueError):
        cal.date_dim(spark, "2022-01-02", "2022-01-01")


def test_collation_filter_ignores_case_and_accents(wh):
    assert lines(wh, SalesFilter(full_name="anna o'neil")).count() == 0
    assert lines(wh, SalesFilter(full_name="ánna o'neil", collation="UNICODE_CI_AI")).count() == 4
