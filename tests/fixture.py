"""A five-order store, small enough to compute every answer by hand.

The rows are made up for the tests. Three customers (one 17 by calendar years
but 18 by days / 365, one turning 65 on the as-of date, one without a birth
date), two addresses, two products, and two orders at the same second.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.schema import LOG_COLUMNS, RAW_LOG_SCHEMA

AS_OF = dt.date(2024, 4, 30)

CUSTOMERS = {
    "c1": ("An", "2006-05-01", "0900000001"),
    "c2": ("Binh", "1959-04-30", "0900000002"),
    "c3": ("Chi", None, "0900000003"),
}
ADDRESSES = {
    "a1": ("North", "Central", "First", "10"),
    "a2": ("South", "Central", "Second", "20"),
}
PRODUCTS = {
    "p1": ("Seating", "Chair", "Chair one", "100.0", "140.0"),
    "p2": ("Tables", "Desk", "Desk one", "200.0", "280.0"),
}
# order_id, order_date, customer, address, product, quantity, discount, revenue, cost, profit
ORDERS = [
    ("o1", "2024-04-06 23:59:59", "c1", "a1", "p1", "2", "0.0", "280.0", "210.0", "70.0"),
    ("o2", "2024-04-07 00:00:00", "c1", "a1", "p2", "1", "0.1", "280.0", "230.0", "50.0"),
    ("o3", "2024-04-07 09:30:00", "c1", "a1", "p1", "3", "0.05", "420.0", "325.0", "95.0"),
    ("o4", "2024-04-07 09:30:00", "c2", "a2", "p2", "5", "0.15", "1400.0", "1170.0", "230.0"),
    ("o5", "2024-04-08 12:00:00", "c3", "a2", "p1", "1", "0.0", "140.0", "120.0", "20.0"),
]


def raw_row(order: tuple, **changes) -> dict:
    oid, odate, cust, addr, prod, qty, disc, rev, cost, profit = order
    name, birth, phone = CUSTOMERS[cust]
    province, district, ward, ship = ADDRESSES[addr]
    category, sub, pname, buy, sell = PRODUCTS[prod]
    ship_date = (dt.datetime.fromisoformat(odate) + dt.timedelta(days=2)).isoformat(sep=" ")
    row = {
        "order_id": oid, "order_date": odate, "ship_date": ship_date, "customer_id": cust,
        "customer_name": name, "birth_date": birth, "phone_number": phone, "address_id": addr,
        "province": province, "district": district, "ward": ward, "ship_cost": ship,
        "product_id": prod, "category": category, "sub_category": sub, "product_name": pname,
        "buying_price": buy, "selling_price": sell, "product_number": qty, "revenue": rev,
        "cost": cost, "discount": disc, "profit": profit,
        "log_date": dt.date.fromisoformat(odate[:10]),
    }
    row.update(changes)
    return row


def raw_log(spark: SparkSession, rows: list[dict] | None = None) -> DataFrame:
    """The fixture as a raw (text) log; ``rows`` replaces the five orders."""
    rows = [raw_row(o) for o in ORDERS] if rows is None else rows
    return spark.createDataFrame([tuple(r[c] for c in LOG_COLUMNS) for r in rows], RAW_LOG_SCHEMA)
