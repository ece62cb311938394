"""Recomputing order economics from a typed log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.functions.economics import economics_columns
from orderlake.operators.sql_base import with_star


def order_economics(typed: DataFrame, discount_base: str = "cost") -> DataFrame:
    """order_id, log_date and recomputed revenue, cost, profit for every row.

    ``discount_base="cost"`` is the generator's rule (discount charged on the
    buying amount); ``"revenue"`` is the documented rule.
    """
    exprs = economics_columns(discount_base)
    return typed.select("order_id", "log_date", *[e.alias(n) for n, e in exprs.items()])


ORDER_ECONOMICS_SQL = with_star("""
SELECT order_id, log_date,
       CAST(product_number * selling_price AS DECIMAL(38,4)) AS revenue,
       CAST(product_number * buying_price + ship_cost + discount * product_number * buying_price AS DECIMAL(38,4)) AS cost,
       CAST(product_number * selling_price
            - (product_number * buying_price + ship_cost + discount * product_number * buying_price) AS DECIMAL(38,4)) AS profit
FROM typed
""")

ORDER_ECONOMICS_DOCUMENTED_SQL = with_star("""
SELECT order_id, log_date,
       CAST(product_number * selling_price AS DECIMAL(38,4)) AS revenue,
       CAST(discount * product_number * selling_price + product_number * buying_price + ship_cost AS DECIMAL(38,4)) AS cost,
       CAST(product_number * selling_price
            - (discount * product_number * selling_price + product_number * buying_price + ship_cost) AS DECIMAL(38,4)) AS profit
FROM typed
""")
