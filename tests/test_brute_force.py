"""Jobs without reference SQL, checked against plain-Python versions or exact counts."""

import csv
import datetime as dt
import io
import re
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlake import jobs
from ledgerlake.functions.text import MISSING_TOKENS
from ledgerlake.plans import report
from tests.compare import as_bag, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _parse_date(text):
    text = text.strip()
    for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            pass
    return None


def _whole(text):
    text = text.strip()
    return int(text) if re.fullmatch(r"[+-]?\d+", text) else None


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_csv_scan_matches_python_csv(spark, data_root, data_set):
    src = f"{data_root}/{data_set}"
    con = duck(src)
    lines = con.execute("SELECT file_name, line_no, line FROM csv_lines WHERE file_name LIKE '%/orders.csv' ORDER BY file_name, line_no").fetchall()
    files = {}
    for name, no, line in lines:
        files.setdefault(name, []).append(next(csv.reader(io.StringIO(line))))
    expected = []
    for records in files.values():
        header = [h.strip() for h in records[0]]
        for rec in records[1:]:
            raw = dict(zip(header, rec))
            val = {k: (None if raw.get(k) is None or raw.get(k) in MISSING_TOKENS else raw.get(k)) for k in
                   ("order_id", "customer_id", "order_date", "order_status", "shipping_address", "billing_address")}
            expected.append((
                _whole(val["order_id"]) if val["order_id"] is not None else None,
                _whole(val["customer_id"]) if val["customer_id"] is not None else None,
                _parse_date(val["order_date"]) if val["order_date"] is not None else None,
                val["order_status"], val["shipping_address"], val["billing_address"],
            ))
    got = jobs.csv_scan(spark, src).collect()
    assert as_bag(got) == as_bag(expected)


_TOKEN = re.compile(r"'(?:[^']|'')*'|NULL|-?[0-9]+(?:\.[0-9]+)?")
_LINE = re.compile(r"^INSERT INTO `(customer|product|order|order-item)`(?: \(([^)]*)\))? VALUES \((.*)\);$")
_ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "product_name", "product_price", "quantity"]
_COLUMN_COUNTS = {"customer": 9, "product": 7, "order": 6, "order-item": 6}


def _python_dump(statements):
    counts, items = Counter(), []
    for s in statements:
        if s.strip() == "" or s.strip().startswith("--"):
            counts["skipped"] += 1
            continue
        m = _LINE.match(s)
        tokens = []
        if m:
            pos, text = 0, m.group(3)
            while pos < len(text):
                t = _TOKEN.match(text, pos)
                if not t:
                    tokens = None
                    break
                tokens.append(t.group(0))
                pos = t.end()
                if pos < len(text):
                    if text[pos:pos + 2] != ", ":
                        tokens = None
                        break
                    pos += 2
        names = re.findall(r"`([^`]+)`", m.group(2)) if m and m.group(2) else None
        if not m or tokens is None or len(tokens) != (len(names) if names else _COLUMN_COUNTS[m.group(1)]):
            counts["rejected"] += 1
            continue
        counts[m.group(1)] += 1
        if m.group(1) == "order-item":
            values = [None if t == "NULL" else t[1:-1].replace("''", "'") if t.startswith("'") else t for t in tokens]
            row = dict(zip(names or _ITEM_COLUMNS, values))
            items.append((
                int(row["order_item_id"]) if row["order_item_id"] else None,
                int(row["order_id"]) if row["order_id"] else None,
                int(row["product_id"]) if row["product_id"] else None,
                row["product_name"],
                Decimal(row["product_price"]) if row["product_price"] else None,
                int(row["quantity"]) if row["quantity"] else None,
            ))
    return counts, items


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_dump_loader_matches_python_parser(spark, data_root, data_set):
    src = f"{data_root}/{data_set}"
    statements = [r[0] for r in duck(src).execute("SELECT statement FROM dump_lines").fetchall()]
    counts, items = _python_dump(statements)
    got = {r["table_name"]: r["row_count"] for r in jobs.load_insert_dump(spark, src).collect()}
    assert got == {k: counts.get(k, 0) for k in ("customer", "product", "order", "order-item", "skipped", "rejected")}
    assert as_bag(jobs.dump_order_items(spark, src).collect()) == as_bag(items)


def test_approximate_counts_within_five_percent(spark, sf001):
    lines = jobs.selected_lines(spark, sf001)
    exact = {
        "product": lines.select("product_name").distinct().dropna().count(),
        "customer": lines.select("full_name").distinct().dropna().count(),
        "category": lines.select("product_category").distinct().dropna().count(),
        "brand": lines.select("product_brand").distinct().dropna().count(),
    }
    for r in jobs.approx_option_counts(spark, sf001).collect():
        assert abs(r["estimate"] - exact[r["field"]]) <= 0.05 * exact[r["field"]]
    fact = jobs.warehouse(spark, sf001).sales_fact
    from pyspark.sql import functions as F

    exact_m = {r[0]: r[1] for r in fact.groupBy(F.last_day("date")).agg(F.countDistinct("customer_id")).collect()}
    got_m = {r["month_end"]: r["buyers"] for r in jobs.approx_monthly_buyers(spark, sf001).collect()}
    assert got_m.keys() == exact_m.keys()
    for m, n in exact_m.items():
        assert abs(got_m[m] - n) <= 0.05 * n


def test_category_series_flattens_to_category_quarter(spark, sf001):
    flat = [(p["quarter"], r["product_category"], p["total_amount"]) for r in jobs.category_series(spark, sf001).collect() for p in r["series"]]
    for r in jobs.category_series(spark, sf001).collect():
        quarters = [p["quarter"] for p in r["series"]]
        assert quarters == sorted(quarters)
    assert sorted(flat) == sorted(map(tuple, jobs.sales_by_category_quarter(spark, sf001).collect()))


def test_sales_report_equals_the_separate_datasets(spark, sf001):
    lines = jobs.selected_lines(spark, sf001)
    rep = report.sales_report(lines)
    assert as_bag(rep.monthly.collect()) == as_bag(report.monthly_sales(lines).collect())
    assert as_bag(rep.daily.select("date", "total_amount", "line_count").collect()) == as_bag(report.daily_sales(lines).collect())
    assert as_bag(rep.category_quarter.collect()) == as_bag(report.sales_by_category_quarter(lines).collect())
    assert as_bag(rep.brand_mix.collect()) == as_bag(report.lines_by(lines, "product_brand").collect())
    assert as_bag(rep.category_mix.collect()) == as_bag(report.lines_by(lines, "product_category").collect())


def test_extract_sources_copies_every_row(spark, sf001, con):
    got = {r["table_name"]: r["row_count"] for r in jobs.extract_sources(spark, sf001).collect()}
    tables = {"customer": "shop_customers", "product": "products", "orders": "shop_orders", "order_items": "order_lines"}
    assert got == {k: con.execute(f"SELECT count(*) FROM {v}").fetchall()[0][0] for k, v in tables.items()}


def test_ingest_csv_drop_matches_file_listing(spark, sf001, con):
    rows = con.execute("SELECT file_name, count(*) FILTER (WHERE line_no > 1) FROM csv_lines GROUP BY 1").fetchall()
    present = {tuple(f.rsplit("/", 1)): n for f, n in rows}
    folders = {f for f, _ in present}
    targets = {"products.csv": "product", "customers.csv": "customer", "orders.csv": "orders", "order-items.csv": "order_items"}
    expected = [
        (d, t, "loaded" if (d, f) in present else "missing", present.get((d, f), 0)) for d in folders for f, t in targets.items()
    ]
    assert as_bag(jobs.ingest_csv_drop(spark, sf001).collect()) == as_bag(expected)
