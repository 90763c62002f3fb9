"""A hand-sized shop whose warehouse and report results are worked out by hand.

Names, addresses and other values are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from ledgerlake import schemas
from ledgerlake.sources.tables import Sources

D = Decimal


def customers():
    return [
        (1, "  aNNa ", "o'NEIL", " Anna@Mail.TEST ", "555-0101", "1 Fjord Road", "Oslo", "OS", "00150"),
        (2, "jean-luc", "roy", "jl@mail.test", "555-0102", "2 Rue Haute", "Lyon", "LY", "69001"),
        (3, "Kim", "Lee", "kim@mail.test", "555-0103", "3 Side Street", None, "SE", "12345"),
        (4, "Sam", "NA", "sam@mail.test", "555-0104", "4 Via Roma", "Rome", "RM", "00100"),
    ]


def products():
    return [
        (10, "Lamp", "ok", "Home", "Acme", D("20.00"), 5),
        (11, "Lamp", "ok", "Office", "Bolt", D("35.00"), 5),
        (12, "Desk", None, "Office", "Bolt", D("100.00"), 5),
        (13, "Rug", "ok", "Home", "Crest", D("50.00"), 5),
    ]


def orders():
    rows = [
        (100, 1, dt.date(2021, 1, 31), "Shipped"),
        (101, 2, dt.date(2021, 4, 1), "Pending"),
        (102, 1, dt.date(2022, 1, 15), "Shipped"),
        (103, 1, dt.date(2023, 2, 10), "Shipped"),
        (104, 3, dt.date(2021, 2, 1), "Shipped"),
        (105, 2, dt.date(2021, 5, 5), "Shipped"),
    ]
    return [(o, c, d, s, f"{o} Ship Lane", f"{o} Bill Lane") for o, c, d, s in rows]


def order_items():
    rows = [
        (1, 100, 10, D("18.50"), 2),
        (2, 100, 10, D("18.50"), 2),
        (3, 101, 11, D("35.00"), 1),
        (4, 102, 10, D("20.00"), 3),
        (5, 103, 11, D("30.00"), 1),
        (6, 104, 10, D("20.00"), 1),
        (7, 101, 12, D("100.00"), 1),
        (8, 999, 10, D("20.00"), 1),
    ]
    names = {10: "Lamp", 11: "Lamp", 12: "Desk"}
    return [(i, o, p, names[p], price, q) for i, o, p, price, q in rows]


def sources(spark):
    return Sources(
        customer=spark.createDataFrame(customers(), schemas.CUSTOMER),
        product=spark.createDataFrame(products(), schemas.PRODUCT),
        orders=spark.createDataFrame(orders(), schemas.ORDERS),
        order_items=spark.createDataFrame(order_items(), schemas.ORDER_ITEMS),
    )
