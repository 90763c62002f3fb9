"""SQL over the warehouse's views answers a question that no report function has."""

from collections import defaultdict

from ledgerlake.plans.warehouse import build_warehouse, register_views
from tests import fixtures

BRANDS_OF_A_CUSTOMER = """
WITH bought AS (
    SELECT product_id, date_format(date, 'yyyy-MM') AS month, total_amount
    FROM sales_fact LEFT SEMI JOIN (SELECT customer_id FROM customer_dim WHERE full_name = :buyer) USING (customer_id)
)
SELECT product_brand, month, sum(total_amount) AS revenue
FROM bought JOIN product_dim USING (product_id)
GROUP BY product_brand, month
"""


def test_revenue_by_brand_and_month_of_one_customer(spark):
    warehouse = build_warehouse(spark, fixtures.sources(spark))
    register_views(warehouse)
    brands = {r["product_id"]: r["product_brand"] for r in warehouse.product_dim.collect()}
    buyers = {r["customer_id"] for r in warehouse.customer_dim.collect() if r["full_name"] == "Anna O'Neil"}
    expected = defaultdict(int)
    for sale in warehouse.sales_fact.collect():
        if sale["customer_id"] in buyers:
            expected[brands[sale["product_id"]], f"{sale['date']:%Y-%m}"] += sale["total_amount"]
    rows = spark.sql(BRANDS_OF_A_CUSTOMER, args={"buyer": "Anna O'Neil"}).collect()
    assert {(r["product_brand"], r["month"]): r["revenue"] for r in rows} == dict(expected)
    assert expected
