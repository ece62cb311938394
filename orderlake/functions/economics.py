"""Order economics: revenue, cost and profit from quantity, prices and shipping.

Two rules exist. The generator charges the discount on the buying amount; the
written documentation charges it on revenue. Neither reduces revenue. All
arithmetic is exact decimal, and any NULL input makes the result NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_TYPE = "decimal(38,4)"
DISCOUNT_BASES = ("cost", "revenue")


def revenue(quantity: Column, selling_price: Column) -> Column:
    return (quantity * selling_price).cast(RESULT_TYPE)


def cost(
    quantity: Column,
    buying_price: Column,
    ship_cost: Column,
    discount: Column,
    selling_price: Column | None = None,
    discount_base: str = "cost",
) -> Column:
    """Cost of one order.

    ``discount_base="cost"``: quantity x buying + shipping + discount x quantity x buying.
    ``discount_base="revenue"``: discount x revenue + quantity x buying + shipping.
    """
    buying = quantity * buying_price
    if discount_base == "cost":
        return (buying + ship_cost + discount * buying).cast(RESULT_TYPE)
    if discount_base == "revenue":
        if selling_price is None:
            raise ValueError("the revenue rule needs the selling price")
        return (discount * (quantity * selling_price) + buying + ship_cost).cast(RESULT_TYPE)
    raise ValueError(f"discount_base must be one of {DISCOUNT_BASES}")


def economics_columns(discount_base: str = "cost", prefix: str = "") -> dict[str, Column]:
    """``{revenue, cost, profit}`` columns over a typed log's own columns."""
    q, sell, buy = F.col("product_number"), F.col("selling_price"), F.col("buying_price")
    ship, disc = F.col("ship_cost"), F.col("discount")
    rev = revenue(q, sell)
    cst = cost(q, buy, ship, disc, sell, discount_base)
    return {
        f"{prefix}revenue": rev,
        f"{prefix}cost": cst,
        f"{prefix}profit": (rev - cst).cast(RESULT_TYPE),
    }
