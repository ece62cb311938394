"""Regional, shipping, delivery and category analyses.

Each analysis left-joins the fact to one dimension, keeping orders whose key
finds nothing in a NULL group, and aggregates. Where sums allow it, the fact is
first summed by the join key. Delivery time is measured in
whole seconds and divided by 86400 only at the end, so means are exact
ratios of integer sums rather than sums of rounded doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.ages import age_calendar, band_insight
from orderlake.functions.calendar import month_start, seconds_between
from orderlake.operators.aggregates import ratio, total, units
from orderlake.operators.sql_base import AGE_YEARS_SQL, BAND_INSIGHT_SQL, with_star
from orderlake.operators.star import join_dimension

DAY_SECONDS = 86400


def purchases_by_region(fact: DataFrame, addresses: DataFrame) -> DataFrame:
    joined = join_dimension(fact.select("address_id", "customer_id", "product_number", "revenue"),
                            addresses, "address", "left")
    return joined.groupBy("province").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        units(), total("revenue"),
    )


def purchases_by_age(fact: DataFrame, customers: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Per half-open band of completed years (NULL age its own band); summed by customer before the join."""
    per_customer = fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), units(alias="product_number"),
        F.sum("revenue").alias("revenue"), F.count("revenue").alias("priced"))
    joined = join_dimension(per_customer, customers, "customer", "left")
    return joined.groupBy(band_insight(age_calendar("birth_date", as_of)).alias("age_type")).agg(
        F.sum("orders").alias("orders"), units(), total("revenue"),
        ratio(F.sum("revenue"), F.sum("priced")).alias("avg_order_value"),
    )


def category_revenue_profit(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_product = fact.groupBy("product_id").agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"))
    joined = join_dimension(per_product, products, "product", "left")
    return joined.groupBy("category").agg(total("revenue"), total("profit"))


def _with_ship_cost(fact: DataFrame, addresses: DataFrame, *cols: str) -> DataFrame:
    return join_dimension(fact.select("address_id", *cols), addresses, "address", "left")


def avg_ship_cost(fact: DataFrame, addresses: DataFrame) -> DataFrame:
    """Mean shipping cost per order record (not per address)."""
    joined = _with_ship_cost(fact, addresses)
    return joined.agg(
        F.count("ship_cost").alias("orders"),
        ratio(F.sum("ship_cost"), F.count("ship_cost")).alias("avg_ship_cost"),
    )


def ship_cost_by_region(fact: DataFrame, addresses: DataFrame) -> DataFrame:
    joined = _with_ship_cost(fact, addresses)
    return joined.groupBy("province").agg(
        F.count("ship_cost").alias("orders"),
        ratio(F.sum("ship_cost"), F.count("ship_cost")).alias("avg_ship_cost"),
        F.max("ship_cost").alias("max_ship_cost"),
        F.sum("ship_cost").cast("decimal(24,2)").alias("total_ship_cost"),
    )


def ship_cost_profit_impact(fact: DataFrame, addresses: DataFrame, width: int = 10000) -> DataFrame:
    """Per shipping-cost bucket of ``width``: orders, mean profit, margin, ship share."""
    joined = _with_ship_cost(fact, addresses, "revenue", "profit")
    bucket = (F.floor(F.col("ship_cost") / F.lit(width)) * F.lit(width)).cast("decimal(24,2)")
    return joined.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        ratio(F.sum("profit"), F.count("profit")).alias("avg_profit"),
        ratio(F.sum("profit"), F.sum("revenue")).alias("margin"),
        ratio(F.sum("ship_cost"), F.sum("revenue")).alias("ship_share"),
    )


def _delivery_rows(fact: DataFrame, *cols: str) -> DataFrame:
    return (fact.filter(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
            .select(*cols, seconds_between("order_date", "ship_date").alias("_seconds"),
                    "order_date"))


def _delivery_aggs():
    secs = F.col("_seconds")
    return [
        F.count(F.lit(1)).alias("orders"),
        (F.sum(secs).cast("double") / F.count(secs) / DAY_SECONDS).alias("avg_days"),
        (F.min(secs).cast("double") / DAY_SECONDS).alias("min_days"),
        (F.max(secs).cast("double") / DAY_SECONDS).alias("max_days"),
    ]


def avg_delivery_days(fact: DataFrame) -> DataFrame:
    """Mean, min and max days from order to receipt; negatives kept."""
    return _delivery_rows(fact).agg(*_delivery_aggs())


def delivery_days_by_region(fact: DataFrame, addresses: DataFrame) -> DataFrame:
    rows = _delivery_rows(fact, "address_id")
    joined = join_dimension(rows, addresses, "address", "left")
    return joined.groupBy("province").agg(*_delivery_aggs())


def delivery_sla_breaches(fact: DataFrame, addresses: DataFrame, max_days: int = 3) -> DataFrame:
    """Per province and month: deliveries over ``max_days`` or before the order."""
    rows = _delivery_rows(fact, "address_id")
    joined = join_dimension(rows, addresses, "address", "left")
    secs = F.col("_seconds")
    breach = (secs > max_days * DAY_SECONDS) | (secs < 0)
    return (joined.groupBy("province", month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(breach).alias("breaches"))
            .withColumn("breach_share", F.col("breaches").cast("double") / F.col("orders")))


def monthly_revenue_by_province(fact: DataFrame, addresses: DataFrame) -> DataFrame:
    rows = fact.filter(F.col("order_date").isNotNull()).select("address_id", "order_date", "revenue", "profit")
    joined = join_dimension(rows, addresses, "address", "left")
    return (joined.groupBy("province", month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), total("revenue"), total("profit")))


def discount_effect(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("discount")
            .agg(F.count(F.lit(1)).alias("orders"), units(), total("revenue"), total("profit"))
            .withColumn("margin", ratio(F.col("total_profit"), F.col("total_revenue"))))


_ADDR_JOIN = "FROM fact f LEFT JOIN dim_address a ON f.address_id = a.address_id"
PURCHASES_BY_REGION_SQL = with_star(f"""
SELECT a.province, count(*) AS orders, count(DISTINCT f.customer_id) AS customers,
       CAST(sum(f.product_number) AS BIGINT) AS units, CAST(sum(f.revenue) AS DECIMAL(38,4)) AS total_revenue
{_ADDR_JOIN} GROUP BY 1
""")
PURCHASES_BY_AGE_SQL = with_star(f"""
SELECT {BAND_INSIGHT_SQL.format(age=AGE_YEARS_SQL.format(birth="c.birth_date", as_of="2024-12-31"))} AS age_type,
       count(*) AS orders, CAST(sum(f.product_number) AS BIGINT) AS units,
       CAST(sum(f.revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(f.revenue) AS DOUBLE) / nullif(count(f.revenue), 0) AS avg_order_value
FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY 1
""")
CATEGORY_REVENUE_PROFIT_SQL = with_star("""
SELECT p.category, CAST(sum(f.revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit
FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1
""")
AVG_SHIP_COST_SQL = with_star(f"""
SELECT count(a.ship_cost) AS orders, CAST(sum(a.ship_cost) AS DOUBLE) / nullif(count(a.ship_cost), 0) AS avg_ship_cost
{_ADDR_JOIN}
""")
SHIP_COST_BY_REGION_SQL = with_star(f"""
SELECT a.province, count(a.ship_cost) AS orders,
       CAST(sum(a.ship_cost) AS DOUBLE) / nullif(count(a.ship_cost), 0) AS avg_ship_cost,
       max(a.ship_cost) AS max_ship_cost, CAST(sum(a.ship_cost) AS DECIMAL(24,2)) AS total_ship_cost
{_ADDR_JOIN} GROUP BY 1
""")
SHIP_COST_PROFIT_IMPACT_SQL = with_star(f"""
SELECT CAST(floor(a.ship_cost / 10000) * 10000 AS DECIMAL(24,2)) AS bucket_start, count(*) AS orders,
       CAST(sum(f.profit) AS DOUBLE) / nullif(count(f.profit), 0) AS avg_profit,
       CAST(sum(f.profit) AS DOUBLE) / nullif(CAST(sum(f.revenue) AS DOUBLE), 0) AS margin,
       CAST(sum(a.ship_cost) AS DOUBLE) / nullif(CAST(sum(f.revenue) AS DOUBLE), 0) AS ship_share
{_ADDR_JOIN} GROUP BY 1
""")
_SECS = "date_diff('second', f.order_date, f.ship_date)"
AVG_DELIVERY_DAYS_SQL = with_star(f"""
SELECT count(*) AS orders, CAST(sum({_SECS}) AS DOUBLE) / count(*) / 86400 AS avg_days,
       CAST(min({_SECS}) AS DOUBLE) / 86400 AS min_days, CAST(max({_SECS}) AS DOUBLE) / 86400 AS max_days
FROM fact f WHERE f.order_date IS NOT NULL AND f.ship_date IS NOT NULL
""")
DELIVERY_DAYS_BY_REGION_SQL = with_star(f"""
SELECT a.province, count(*) AS orders, CAST(sum({_SECS}) AS DOUBLE) / count(*) / 86400 AS avg_days,
       CAST(min({_SECS}) AS DOUBLE) / 86400 AS min_days, CAST(max({_SECS}) AS DOUBLE) / 86400 AS max_days
{_ADDR_JOIN} WHERE f.order_date IS NOT NULL AND f.ship_date IS NOT NULL GROUP BY 1
""")
DELIVERY_SLA_BREACHES_SQL = with_star(f"""
SELECT a.province, CAST(date_trunc('month', f.order_date) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE {_SECS} > 3 * 86400 OR {_SECS} < 0) AS breaches,
       CAST(count(*) FILTER (WHERE {_SECS} > 3 * 86400 OR {_SECS} < 0) AS DOUBLE) / count(*) AS breach_share
{_ADDR_JOIN} WHERE f.order_date IS NOT NULL AND f.ship_date IS NOT NULL GROUP BY 1, 2
""")
MONTHLY_REVENUE_BY_PROVINCE_SQL = with_star(f"""
SELECT a.province, CAST(date_trunc('month', f.order_date) AS DATE) AS month, count(*) AS orders,
       CAST(sum(f.revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit
{_ADDR_JOIN} WHERE f.order_date IS NOT NULL GROUP BY 1, 2
""")
DISCOUNT_EFFECT_SQL = with_star("""
SELECT discount, count(*) AS orders, CAST(sum(product_number) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit,
       CAST(sum(profit) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0) AS margin
FROM fact GROUP BY 1
""")
