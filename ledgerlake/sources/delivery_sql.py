"""Reference SQL (DuckDB dialect) for the raw-delivery jobs: CSV drops and INSERT dumps.

Each constant is a complete query over the source tables registered as views
(``products``, ``dump_lines``, ``csv_lines``); the tests run them in DuckDB and
compare them with the Spark jobs.
"""

from __future__ import annotations


def _q_str(c: str) -> str:
    return f"COALESCE('''' || replace({c}, '''', '''''') || '''', 'NULL')"


def _q_num(c: str) -> str:
    return f"COALESCE(CAST({c} AS VARCHAR), 'NULL')"


# The product catalogue as INSERT lines.
EXPORT_INSERT_DUMP_SQL = (
    "SELECT 'INSERT INTO `product` (`product_id`, `product_name`, `product_description`, `product_category`, "
    "`product_brand`, `product_price`, `product_quantity`) VALUES (' || "
    + " || ', ' || ".join(
        [
            _q_num("product_id"),
            _q_str("product_name"),
            _q_str("product_description"),
            _q_str("product_category"),
            _q_str("product_brand"),
            _q_num("CAST(product_price AS DECIMAL(19,4))"),
            _q_num("product_quantity"),
        ]
    )
    + " || ');' AS statement FROM products"
)

# Status and records per delivered folder and expected file.
CSV_DROP_STATUS_SQL = """
WITH files AS (
  SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(file_name, '([^/]*)$', 1) AS file,
         count(DISTINCT line_no) FILTER (WHERE line_no > 1) AS row_count
  FROM csv_lines GROUP BY file_name),
expected AS (
  SELECT folder, file, table_name FROM (SELECT DISTINCT folder FROM files)
  CROSS JOIN (VALUES ('products.csv', 'product'), ('customers.csv', 'customer'),
                     ('orders.csv', 'orders'), ('order-items.csv', 'order_items')) t(file, table_name))
SELECT e.folder, e.table_name, CASE WHEN f.file IS NULL THEN 'missing' ELSE 'loaded' END AS status,
       CAST(COALESCE(f.row_count, 0) AS BIGINT) AS row_count
FROM expected e LEFT JOIN files f ON e.folder = f.folder AND e.file = f.file
"""

_TOKEN = r"'(?:[^']|'')*'|NULL|-?[0-9]+(?:\.[0-9]+)?"
# The same pattern inside a SQL string literal, its quotes doubled.
_TOKEN_SQL = _TOKEN.replace("'", "''")

# Every dump line with its kind (dump table, skipped or rejected), value tokens and column names.
_DUMP_KINDS = rf"""
parsed AS (
  SELECT line_no, statement,
         regexp_extract(statement, '^INSERT INTO `(customer|product|order|order-item)`', 1) AS t,
         regexp_full_match(statement, '^INSERT INTO `(customer|product|order|order-item)`(?: \((`[^`]+`(?:, `[^`]+`)*)\))? VALUES \(((?:{_TOKEN_SQL})(?:, (?:{_TOKEN_SQL}))*)\);$') AS well_formed,
         regexp_extract(statement, '^INSERT INTO `[^`]+` \((`[^)]*)\) VALUES \(', 1) AS cols,
         regexp_extract(statement, ' VALUES \((.*)\);$', 1) AS vals
  FROM dump_lines),
lists AS (
  SELECT *, regexp_extract_all(vals, '{_TOKEN_SQL}') AS tokens,
         CASE WHEN cols = '' THEN CASE t
                WHEN 'customer' THEN ['customer_id', 'first_name', 'last_name', 'email', 'phone_number', 'address', 'city', 'state', 'zip_code']
                WHEN 'product' THEN ['product_id', 'product_name', 'product_description', 'product_category', 'product_brand', 'product_price', 'product_quantity']
                WHEN 'order' THEN ['order_id', 'customer_id', 'order_date', 'order_status', 'shipping_address', 'billing_address']
                ELSE ['order_item_id', 'order_id', 'product_id', 'product_name', 'product_price', 'quantity'] END
              ELSE regexp_extract_all(cols, '`([^`]+)`', 1) END AS names
  FROM parsed),
kinds AS (
  SELECT *, CASE WHEN trim(statement) = '' OR starts_with(trim(statement), '--') THEN 'skipped'
                 WHEN well_formed AND len(tokens) = len(names) THEN t ELSE 'rejected' END AS kind
  FROM lists)
"""

# Lines per kind of dump line, every kind listed.
DUMP_KIND_COUNTS_SQL = (
    "WITH "
    + _DUMP_KINDS.strip()
    + """
SELECT k.kind AS table_name, CAST(count(d.kind) AS BIGINT) AS row_count
FROM (VALUES ('customer'), ('product'), ('order'), ('order-item'), ('skipped'), ('rejected')) k(kind)
LEFT JOIN kinds d ON d.kind = k.kind GROUP BY k.kind
"""
)


def _dump_value(name: str) -> str:
    v = f"tokens[list_position(names, '{name}')]"
    return f"CASE WHEN {v} = 'NULL' THEN NULL WHEN starts_with({v}, '''') THEN replace({v}[2:-2], '''''', '''') ELSE {v} END"


# Typed order-item rows of the dump.
DUMP_ORDER_ITEMS_SQL = (
    "WITH "
    + _DUMP_KINDS.strip()
    + f"""
SELECT TRY_CAST({_dump_value('order_item_id')} AS BIGINT) AS order_item_id,
       TRY_CAST({_dump_value('order_id')} AS BIGINT) AS order_id,
       TRY_CAST({_dump_value('product_id')} AS BIGINT) AS product_id,
       {_dump_value('product_name')} AS product_name,
       TRY_CAST({_dump_value('product_price')} AS DECIMAL(19,4)) AS product_price,
       TRY_CAST({_dump_value('quantity')} AS INT) AS quantity
FROM kinds WHERE kind = 'order-item'
"""
)
