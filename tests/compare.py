"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime
import decimal


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.0001"))))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, datetime.datetime):
        return ("t", v.date().isoformat() if v.time() == datetime.time() else v.isoformat())
    if isinstance(v, datetime.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def as_bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(data_dir):
    import duckdb

    con = duckdb.connect()
    for t in ("shop_customers", "products", "shop_orders", "order_lines", "line_deliveries", "dump_lines", "csv_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
