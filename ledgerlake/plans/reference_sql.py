"""Reference SQL (DuckDB dialect) stating what each warehouse and report job returns.

Each constant is a complete query over the source tables registered as views
named ``shop_customers``, ``products``, ``shop_orders``, ``order_lines``,
``dump_lines`` and ``csv_lines``. The tests run them in DuckDB and compare
with the Spark jobs. They restate the rules independently of the Spark code:
plain joins and window functions, no shared helpers beyond the cleaning
prelude below. The calendar is 2021-01-01 .. 2022-12-31 and reports are
unfiltered, as the jobs' defaults.
"""

from __future__ import annotations

from ledgerlake.functions.text import MISSING_TOKENS, STRIP_CHARS
from ledgerlake.sources.delivery_sql import (
    CSV_DROP_STATUS_SQL,
    DUMP_KIND_COUNTS_SQL,
    DUMP_ORDER_ITEMS_SQL,
    EXPORT_INSERT_DUMP_SQL,
)

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_CASED = r"\p{Ll}\p{Lu}\p{Lt}"


def _nm(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


def _strip(c: str) -> str:
    return f"trim({c}, '{STRIP_CHARS}')"


def _title(c: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({c}, '[{_CASED}]+|[^{_CASED}]+'), "
        "lambda p: upper(p[1]) || lower(p[2:])), '')"
    )


_CUSTOMER_COLS = ("customer_id", "first_name", "last_name", "email", "phone_number", "address", "city", "state", "zip_code")
_PRODUCT_COLS = ("product_id", "product_name", "product_description", "product_category", "product_brand", "product_price", "product_quantity")
_ORDER_COLS = ("order_id", "customer_id", "order_date", "order_status", "shipping_address", "billing_address")
_LINE_COLS = ("order_item_id", "order_id", "product_id", "product_name", "product_price", "quantity")
_CUSTOMER_STR = {"first_name", "last_name", "email", "phone_number", "address", "city", "state", "zip_code"}
_PRODUCT_STR = {"product_name", "product_description", "product_category", "product_brand"}
_ORDER_STR = {"order_status", "shipping_address", "billing_address"}
_LINE_STR = {"product_name"}


def _norm_select(cols, strs, table):
    return "SELECT " + ", ".join(_nm(c) if c in strs else c for c in cols) + f" FROM {table}"


def _not_null(cols, alias=""):
    return " AND ".join(f"{alias}{c} IS NOT NULL" for c in cols)


# Cleaning prelude: normalized sources, the four dimensions, the fact and the
# report's selected lines.
_PRELUDE = f"""
nc AS ({_norm_select(_CUSTOMER_COLS, _CUSTOMER_STR, 'shop_customers')}),
np AS ({_norm_select(_PRODUCT_COLS, _PRODUCT_STR, 'products')}),
no AS ({_norm_select(_ORDER_COLS, _ORDER_STR, 'shop_orders')}),
nl AS ({_norm_select(_LINE_COLS, _LINE_STR, 'order_lines')}),
customer_dim AS (
  SELECT customer_id,
         {_title(_strip('first_name'))} || ' ' || {_title(_strip('last_name'))} AS full_name,
         phone_number, lower({_strip('email')}) AS email, address
  FROM nc WHERE {_not_null(_CUSTOMER_COLS)}),
product_dim AS (
  SELECT product_id, product_name, product_brand, product_category, product_price
  FROM np WHERE {_not_null(_PRODUCT_COLS)}),
order_dim AS (
  SELECT o.order_id, o.order_date, o.customer_id, l.product_id, o.order_status, l.product_price, l.quantity
  FROM no o JOIN nl l ON o.order_id = l.order_id
  WHERE {_not_null(_ORDER_COLS, 'o.')} AND {_not_null(_LINE_COLS, 'l.')}),
cal AS (
  SELECT CAST(d AS DATE) AS date, CAST(day(d) AS INT) AS day, CAST(month(d) AS INT) AS month,
         CAST(quarter(d) AS INT) AS quarter, CAST(year(d) AS INT) AS year, monthname(d) AS month_name,
         dayname(d) AS dayName, CAST(isodow(d) - 1 AS INT) AS dayOfWeek, CAST(day(d) AS INT) AS dayOfMonth
  FROM range(DATE '2021-01-01', DATE '2023-01-01', INTERVAL 1 DAY) t(d)),
missing AS (
  SELECT DISTINCT order_date AS date FROM order_dim o
  WHERE order_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cal WHERE cal.date = o.order_date)),
sales_fact AS (
  SELECT order_date AS date, order_id, product_id, customer_id,
         CAST(quantity * product_price AS DECIMAL(19,4)) AS total_amount
  FROM order_dim
  WHERE product_id IN (SELECT product_id FROM product_dim) AND customer_id IN (SELECT customer_id FROM customer_dim)),
detail AS (
  SELECT f.date, p.product_name, p.product_category, p.product_brand, c.full_name, d.quarter, f.total_amount
  FROM sales_fact f JOIN product_dim p ON f.product_id = p.product_id
  JOIN customer_dim c ON f.customer_id = c.customer_id
  LEFT JOIN cal d ON d.date = f.date)
"""


def _q(body: str) -> str:
    return f"WITH {_PRELUDE.strip()}\n{body.strip()}\n"


def _monthly(keys: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    join_keys = "".join(f" AND s.{c} IS NOT DISTINCT FROM m.{c}" for c in keys)
    group = f"GROUP BY {k}" if keys else ""
    sel = "".join(f"s.{c}, " for c in keys)
    return _q(f"""
, m AS (SELECT {kc}last_day(date) AS month_end, SUM(total_amount) AS total FROM detail GROUP BY ALL),
b AS (SELECT {kc}min(month_end) AS lo, max(month_end) AS hi FROM m {group}),
s AS (SELECT {kc}last_day(CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
        CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM b WHERE lo IS NOT NULL)
SELECT {sel}s.month_end, CAST(COALESCE(m.total, 0) AS DECIMAL(29,4)) AS total_amount
FROM s LEFT JOIN m ON s.month_end = m.month_end{join_keys}
""")


NORMALIZE_MISSING_SQL = _q("SELECT * FROM nc")
CUSTOMER_DIM_SQL = _q("SELECT * FROM customer_dim")
PRODUCT_DIM_SQL = _q("SELECT * FROM product_dim")
ORDER_DIM_SQL = _q("SELECT * FROM order_dim")
EXTRACT_ORDER_LINES_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, o.order_status, o.shipping_address, o.billing_address,
       l.order_item_id, l.product_id, l.product_name, l.product_price, l.quantity
FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
"""
DATE_DIM_SQL = _q("SELECT * FROM cal")
MISSING_DATES_SQL = _q("SELECT date FROM missing")
BACKFILL_DATES_SQL = _q("""
SELECT * FROM cal
UNION ALL
SELECT date, NULL::INT, NULL::INT, NULL::INT, NULL::INT, NULL::VARCHAR, NULL::VARCHAR, NULL::INT, NULL::INT FROM missing
""")
DERIVED_CALENDAR_SQL = _q("""
SELECT * FROM cal
UNION ALL
SELECT date, CAST(day(date) AS INT), CAST(month(date) AS INT), CAST(quarter(date) AS INT), CAST(year(date) AS INT),
       monthname(date), dayname(date), CAST(isodow(date) - 1 AS INT), CAST(day(date) AS INT) FROM missing
""")
SALES_FACT_SQL = _q("SELECT * FROM sales_fact")
CHECK_FOREIGN_KEYS_SQL = _q("""
SELECT 'date' AS "constraint", CAST(count(*) FILTER (WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM cal)) AS BIGINT) AS violations FROM sales_fact
UNION ALL
SELECT 'customer_id', CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_dim)) AS BIGINT) FROM sales_fact
UNION ALL
SELECT 'product_id', CAST(count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_dim)) AS BIGINT) FROM sales_fact
""")
SALES_DETAIL_SQL = _q("SELECT * FROM detail")
MONTHLY_SALES_SQL = _monthly(())
MONTHLY_SALES_BY_CATEGORY_SQL = _monthly(("product_category",))
MONTHLY_SALES_BY_BRAND_SQL = _monthly(("product_brand",))
MONTHLY_SALES_BY_CUSTOMER_SQL = _monthly(("full_name",))
DAILY_SALES_SQL = _q("""
SELECT date, CAST(SUM(total_amount) AS DECIMAL(29,4)) AS total_amount, count(*) AS line_count FROM detail GROUP BY date
""")
SALES_BY_CATEGORY_QUARTER_SQL = _q("""
SELECT quarter, product_category, CAST(SUM(total_amount) AS DECIMAL(29,4)) AS total_amount
FROM detail WHERE quarter IS NOT NULL AND product_category IS NOT NULL
GROUP BY quarter, product_category ORDER BY quarter, product_category
""")
SALES_BY_CATEGORY_QUARTER_YEAR_SQL = _q("""
SELECT CAST(year(date) AS INT) AS year, CAST(quarter(date) AS INT) AS quarter, product_category,
       CAST(SUM(total_amount) AS DECIMAL(29,4)) AS total_amount
FROM detail WHERE date IS NOT NULL GROUP BY ALL
""")
LINES_BY_BRAND_SQL = _q("""
SELECT product_brand, count(*) AS line_count FROM detail WHERE product_brand IS NOT NULL
GROUP BY product_brand ORDER BY line_count DESC, product_brand
""")
LINES_BY_CATEGORY_SQL = _q("""
SELECT product_category, count(*) AS line_count FROM detail WHERE product_category IS NOT NULL
GROUP BY product_category ORDER BY line_count DESC, product_category
""")
SHARE_OF_LINES_SQL = _q("""
, counts AS (
  SELECT 'brand' AS dimension, product_brand AS label, count(*) AS line_count FROM detail WHERE product_brand IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'category', product_category, count(*) FROM detail WHERE product_category IS NOT NULL GROUP BY 2)
SELECT dimension, label, line_count, CAST(line_count AS DOUBLE) / SUM(line_count) OVER (PARTITION BY dimension) AS share FROM counts
""")
DISTINCT_SALES_SQL = _q("""
SELECT DISTINCT product_name, product_category, product_brand, full_name, date AS order_date, quarter, total_amount
FROM detail ORDER BY order_date
""")
FILTER_OPTIONS_SQL = _q("""
, vals AS (
  SELECT 1 AS r, 'product' AS field, product_name AS value FROM detail
  UNION SELECT 2, 'customer', full_name FROM detail
  UNION SELECT 3, 'category', product_category FROM detail
  UNION SELECT 4, 'brand', product_brand FROM detail),
opts AS (
  SELECT r, field, false AS is_all, value FROM vals WHERE value IS NOT NULL
  UNION ALL SELECT * FROM (VALUES (1, 'product', true, 'All'), (2, 'customer', true, 'All'),
                                  (3, 'category', true, 'All'), (4, 'brand', true, 'All')) t(r, field, is_all, value))
SELECT field, is_all, value FROM opts ORDER BY r, is_all DESC, value
""")
DATE_BOUNDS_SQL = _q("SELECT min(date) AS first_date, max(date) AS last_date FROM detail")
SALES_ROLLUP_SQL = _q("""
SELECT date, quarter, product_category, product_brand, count(*) AS line_count,
       CAST(SUM(total_amount) AS DECIMAL(29,4)) AS total_amount
FROM detail GROUP BY ALL
""")
OUT_OF_CALENDAR_SALES_SQL = _q("""
SELECT date, count(*) AS line_count, CAST(SUM(total_amount) AS DECIMAL(29,4)) AS total_amount
FROM sales_fact WHERE date NOT IN (SELECT date FROM cal) GROUP BY date
""")
WAREHOUSE_RECONCILIATION_SQL = _q("""
SELECT (SELECT count(*) FROM sales_fact) AS fact_rows,
       (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(29,4)) FROM sales_fact) AS fact_total,
       (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(29,4)) FROM detail) AS monthly_total,
       (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(29,4)) FROM detail) AS daily_total,
       (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(29,4)) FROM detail
          WHERE quarter IS NOT NULL AND product_category IS NOT NULL) AS category_quarter_total,
       (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(29,4)) FROM sales_fact
          WHERE date NOT IN (SELECT date FROM cal)) AS unquartered_total
""")
ORPHAN_ORDER_LINES_SQL = """
SELECT l.* FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
"""
ORDERS_WITHOUT_LINES_SQL = """
SELECT o.* FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""
PRICE_DEVIATION_LINES_SQL = """
SELECT l.order_item_id, l.order_id, l.product_id, l.product_price AS line_price, p.product_price AS catalogue_price,
       CAST(l.product_price - p.product_price AS DECIMAL(20,4)) AS difference
FROM order_lines l JOIN products p ON l.product_id = p.product_id
WHERE l.product_price IS NOT NULL AND p.product_price IS NOT NULL AND l.product_price <> p.product_price
"""
SHARED_NAME_GROUPS_SQL = _q("""
SELECT 'product' AS kind, product_name AS name, count(DISTINCT product_id) AS key_count
FROM product_dim GROUP BY product_name HAVING count(DISTINCT product_id) >= 2
UNION ALL
SELECT 'customer', full_name, count(DISTINCT customer_id) FROM customer_dim GROUP BY full_name HAVING count(DISTINCT customer_id) >= 2
""")
LATE_ORDERS_SQL = """
WITH hw AS (
  SELECT order_id, order_date,
         max(order_date) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM shop_orders)
SELECT order_id, order_date, high_water, CAST(high_water - order_date AS INT) AS lag_days
FROM hw WHERE order_date IS NOT NULL AND high_water - order_date > 7
"""
CLEANING_REJECTS_SQL = _q("""
, counts AS (
  SELECT 'customer_dim' AS step, (SELECT count(*) FROM shop_customers) AS input_rows, (SELECT count(*) FROM customer_dim) AS kept_rows
  UNION ALL SELECT 'product_dim', (SELECT count(*) FROM products), (SELECT count(*) FROM product_dim)
  UNION ALL SELECT 'order_dim', (SELECT count(*) FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id),
                   (SELECT count(*) FROM order_dim)
  UNION ALL SELECT 'sales_fact', (SELECT count(*) FROM order_dim), (SELECT count(*) FROM sales_fact))
SELECT step, input_rows, kept_rows, input_rows - kept_rows AS dropped_rows FROM counts
""")

ORDER_STATUS_MIX_SQL = _q("""
SELECT last_day(o.order_date) AS month_end,
       array_to_string(list_transform(regexp_extract_all(lower(trim(o.order_status, '{ws}')), '[a-z]+|[^a-z]+'),
                                      lambda p: upper(p[1]) || p[2:]), '') AS order_status,
       count(*) AS line_count, CAST(SUM(CAST(o.quantity * o.product_price AS DECIMAL(19,4))) AS DECIMAL(29,4)) AS total_amount
FROM order_dim o
WHERE o.product_id IN (SELECT product_id FROM product_dim) AND o.customer_id IN (SELECT customer_id FROM customer_dim)
GROUP BY ALL
""".replace("{ws}", STRIP_CHARS))
# The fact over delivered lines, which keep the number of their delivery.
LATE_LINES_SQL = _q(f"""
, nd AS ({_norm_select((*_LINE_COLS, 'delivery_no'), _LINE_STR, 'line_deliveries')}),
f AS (
  SELECT l.delivery_no, o.order_date AS date FROM no o JOIN nd l ON o.order_id = l.order_id
  WHERE {_not_null(_ORDER_COLS, 'o.')} AND {_not_null(_LINE_COLS, 'l.')}
    AND l.product_id IN (SELECT product_id FROM product_dim) AND o.customer_id IN (SELECT customer_id FROM customer_dim)),
d AS (SELECT DISTINCT delivery_no FROM line_deliveries),
w AS (SELECT d.delivery_no, max(f.date) AS high_water FROM d LEFT JOIN f ON f.delivery_no < d.delivery_no GROUP BY 1)
SELECT w.delivery_no, count(f.date) AS line_count, w.high_water,
       count(f.date) FILTER (f.date < w.high_water) AS late_lines,
       CAST(max(w.high_water - f.date) FILTER (f.date < w.high_water) AS INT) AS max_lag_days
FROM w LEFT JOIN f USING (delivery_no) GROUP BY w.delivery_no, w.high_water
""")

CUSTOMER_ORDER_SUMMARY_SQL = _q("""
SELECT f.customer_id, c.full_name, min(f.date) AS first_date, max(f.date) AS last_date,
       count(DISTINCT f.order_id) AS order_count, count(*) AS line_count,
       CAST(SUM(f.total_amount) AS DECIMAL(29,4)) AS total_amount
FROM sales_fact f JOIN customer_dim c ON f.customer_id = c.customer_id
GROUP BY f.customer_id, c.full_name
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _q("""
, item AS (SELECT DISTINCT order_id, product_id FROM sales_fact),
held AS (SELECT product_id, count(*) AS n FROM item GROUP BY 1),
pair AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM item a JOIN item b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM item) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pair JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
""")

CUSTOMER_SCORES_SQL = _q("""
, c AS (
  SELECT customer_id, CAST((SELECT max(date) FROM sales_fact) - max(date) AS INT) AS days_since_last,
         count(DISTINCT order_id) AS order_count, CAST(sum(total_amount) AS DECIMAL(29,4)) AS total_amount
  FROM sales_fact GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY days_since_last DESC) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INT) AS monetary_score
FROM c
""")

COHORT_RETENTION_SQL = _q("""
, f AS (SELECT *, min(date) OVER (PARTITION BY customer_id) AS first_date FROM sales_fact),
size AS (SELECT last_day(first_date) AS cohort, count(DISTINCT customer_id) AS n FROM f GROUP BY 1),
m AS (
  SELECT last_day(first_date) AS cohort, CAST(datediff('month', first_date, date) AS INT) AS months_after,
         count(DISTINCT customer_id) AS active, CAST(sum(total_amount) AS DECIMAL(29,4)) AS total
  FROM f GROUP BY 1, 2)
SELECT cohort AS cohort_month_end, months_after, n AS cohort_customers, active AS active_customers,
       active / n AS retention, total AS total_amount
FROM m JOIN size USING (cohort)
""")

TOP_PRODUCTS_BY_CATEGORY_SQL = _q("""
, per_product AS (
  SELECT product_category, product_name, count(*) AS line_count, CAST(SUM(total_amount) AS DECIMAL(29,4)) AS total_amount
  FROM detail WHERE product_category IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_category ORDER BY total_amount DESC, product_name) AS INT) AS rank
  FROM per_product)
SELECT product_category, rank, product_name, line_count, total_amount FROM ranked WHERE rank <= 10
""")

EXTRACT_SOURCES_SQL = """
SELECT 'customer' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'product', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_lines
"""

REFRESH_WAREHOUSE_SQL = _q("""
SELECT 'customer_dim' AS table_name, count(*) AS row_count FROM customer_dim
UNION ALL SELECT 'product_dim', count(*) FROM product_dim
UNION ALL SELECT 'order_dim', count(*) FROM order_dim
UNION ALL SELECT 'date_dim', (SELECT count(*) FROM cal) + (SELECT count(*) FROM missing)
UNION ALL SELECT 'sales_fact', count(*) FROM sales_fact
""")
SALES_REPORT_SQL = _q("""
, m AS (SELECT last_day(date) AS month_end, SUM(total_amount) AS total FROM detail GROUP BY 1),
b AS (SELECT min(month_end) AS lo, max(month_end) AS hi FROM m),
s AS (SELECT last_day(CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
        CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM b WHERE lo IS NOT NULL)
SELECT 'monthly' AS dataset, NULL::VARCHAR AS label, s.month_end AS period, NULL::INT AS quarter, NULL::BIGINT AS line_count,
       CAST(COALESCE(m.total, 0) AS DECIMAL(29,4)) AS total_amount
FROM s LEFT JOIN m ON s.month_end = m.month_end
UNION ALL
SELECT 'daily', NULL, date, NULL, count(*), CAST(SUM(total_amount) AS DECIMAL(29,4)) FROM detail GROUP BY date
UNION ALL
SELECT 'category_quarter', product_category, NULL, quarter, NULL, CAST(SUM(total_amount) AS DECIMAL(29,4))
FROM detail WHERE quarter IS NOT NULL AND product_category IS NOT NULL GROUP BY quarter, product_category
UNION ALL
SELECT 'brand_mix', product_brand, NULL, NULL, count(*), NULL FROM detail WHERE product_brand IS NOT NULL GROUP BY product_brand
UNION ALL
SELECT 'category_mix', product_category, NULL, NULL, count(*), NULL FROM detail WHERE product_category IS NOT NULL GROUP BY product_category
""")


def _null_causes(table: str, source: str, columns, key: str) -> str:
    """Lines (``line``) with a null in a column of ``source``, one SELECT per column."""
    join = "" if source == "l" else f" JOIN {source} s ON s.{key} = l.{key}"
    of = "l" if source == "l" else "s"
    return " UNION ALL ".join(f"SELECT line, amount, '{table}' AS t, '{c}' AS c FROM l{join} WHERE {of}.{c} IS NULL" for c in columns)


LOST_REVENUE_SQL = _q(f"""
, l AS (
  SELECT row_number() OVER () AS line, nl.*, o.customer_id, CAST(quantity AS DECIMAL(10,0)) * nl.product_price AS amount
  FROM nl LEFT JOIN no o ON o.order_id = nl.order_id WHERE quantity IS NOT NULL AND nl.product_price IS NOT NULL),
causes AS (
  {_null_causes('order_lines', 'l', _LINE_COLS, '')}
  UNION ALL {_null_causes('shop_orders', 'no', _ORDER_COLS, 'order_id')}
  UNION ALL {_null_causes('products', 'np', _PRODUCT_COLS, 'product_id')}
  UNION ALL {_null_causes('shop_customers', 'nc', _CUSTOMER_COLS, 'customer_id')}
  UNION ALL SELECT line, amount, 'shop_orders', 'order_id' FROM l WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM no)
  UNION ALL SELECT line, amount, 'products', 'product_id' FROM l WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM np)
  UNION ALL SELECT line, amount, 'shop_customers', 'customer_id' FROM l
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM nc)),
counted AS (SELECT *, count(*) OVER (PARTITION BY line) AS n FROM causes)
SELECT t AS table_name, c AS column_name, count(*) AS line_count, CAST(sum(amount) AS DECIMAL(29,4)) AS total_amount,
       count(*) FILTER (n = 1) AS sole_line_count, CAST(coalesce(sum(amount) FILTER (n = 1), 0) AS DECIMAL(29,4)) AS sole_amount
FROM counted GROUP BY ALL
""")

# Query name -> reference SQL.
ORACLES = {
    "normalize_missing": NORMALIZE_MISSING_SQL,
    "customer_dim": CUSTOMER_DIM_SQL,
    "product_dim": PRODUCT_DIM_SQL,
    "extract_order_lines": EXTRACT_ORDER_LINES_SQL,
    "order_dim": ORDER_DIM_SQL,
    "date_dim": DATE_DIM_SQL,
    "missing_dates": MISSING_DATES_SQL,
    "backfill_dates": BACKFILL_DATES_SQL,
    "derived_calendar": DERIVED_CALENDAR_SQL,
    "sales_fact": SALES_FACT_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "sales_detail": SALES_DETAIL_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "monthly_sales_by_category": MONTHLY_SALES_BY_CATEGORY_SQL,
    "monthly_sales_by_brand": MONTHLY_SALES_BY_BRAND_SQL,
    "monthly_sales_by_customer": MONTHLY_SALES_BY_CUSTOMER_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "sales_by_category_quarter": SALES_BY_CATEGORY_QUARTER_SQL,
    "sales_by_category_quarter_year": SALES_BY_CATEGORY_QUARTER_YEAR_SQL,
    "lines_by_brand": LINES_BY_BRAND_SQL,
    "lines_by_category": LINES_BY_CATEGORY_SQL,
    "share_of_lines": SHARE_OF_LINES_SQL,
    "distinct_sales": DISTINCT_SALES_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "sales_rollup": SALES_ROLLUP_SQL,
    "out_of_calendar_sales": OUT_OF_CALENDAR_SALES_SQL,
    "warehouse_reconciliation": WAREHOUSE_RECONCILIATION_SQL,
    "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
    "orders_without_lines": ORDERS_WITHOUT_LINES_SQL,
    "price_deviation_lines": PRICE_DEVIATION_LINES_SQL,
    "shared_name_groups": SHARED_NAME_GROUPS_SQL,
    "lost_revenue": LOST_REVENUE_SQL,
    "late_orders": LATE_ORDERS_SQL,
    "cleaning_rejects": CLEANING_REJECTS_SQL,
    "order_status_mix": ORDER_STATUS_MIX_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "top_products_by_category": TOP_PRODUCTS_BY_CATEGORY_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_scores": CUSTOMER_SCORES_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "stream_late_lines": LATE_LINES_SQL,
    "extract_sources": EXTRACT_SOURCES_SQL,
    "refresh_warehouse": REFRESH_WAREHOUSE_SQL,
    "export_insert_dump": EXPORT_INSERT_DUMP_SQL,
    "ingest_csv_drop": CSV_DROP_STATUS_SQL,
    "stream_csv_drop_ingest": CSV_DROP_STATUS_SQL,
    "load_insert_dump": DUMP_KIND_COUNTS_SQL,
    "stream_dump_ingest": DUMP_KIND_COUNTS_SQL,
    "dump_order_items": DUMP_ORDER_ITEMS_SQL,
    "sales_report": SALES_REPORT_SQL,
    # The streamed fact and daily totals, once every line has arrived, and the
    # customer dimension read back from its CSV copy, equal their batch results.
    "stream_fact_append": SALES_FACT_SQL,
    "stream_daily_sales": DAILY_SALES_SQL,
    "csv_sink": CUSTOMER_DIM_SQL,
}
