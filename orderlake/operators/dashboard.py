"""Dashboard queries over the star schema: five totals, four series, four tables.

Semantics follow the dashboard's own SQL:

* series group by the exact ``order_date`` (to the second), or by the Sunday
  that starts its week;
* the customer count counts dimension rows, not distinct ids;
* the category, age and province tables left-join the fact to one dimension,
  so orders whose key finds nothing land in a NULL group (the age table puts
  them, and unknown ages, in its oldest band).

Every function returns a lazy DataFrame. ``ordered=True`` adds the dashboard's
display order (NULLs last ascending, first descending); leave it off when the
result feeds another job, since a global sort costs a range shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.ages import age_calendar, band_dashboard
from orderlake.functions.calendar import week_start
from orderlake.operators.aggregates import total
from orderlake.operators.sql_base import AGE_YEARS_SQL, BAND_DASHBOARD_SQL, WEEK_START_SQL, with_star
from orderlake.operators.star import join_dimension

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def order_count(fact: DataFrame) -> DataFrame:
    """One row: num_orders, the number of fact rows (0 when empty)."""
    return fact.agg(F.count(F.lit(1)).alias("num_orders"))


def customer_count(customers: DataFrame) -> DataFrame:
    """One row: num_customers, the number of customer dimension rows."""
    return customers.agg(F.count(F.lit(1)).alias("num_customers"))


def grand_total(fact: DataFrame, measure: str) -> DataFrame:
    """One row: the exact sum of ``measure`` (NULL when nothing to sum)."""
    return fact.agg(total(measure))


def business_by_order_date(fact: DataFrame, ordered: bool = False) -> DataFrame:
    out = fact.groupBy("order_date").agg(total("revenue"), total("cost"), total("profit"))
    return out.orderBy(F.col("order_date").asc_nulls_last()) if ordered else out


def business_by_week(fact: DataFrame, ordered: bool = False) -> DataFrame:
    out = (fact.groupBy(week_start("order_date").alias("week_start"))
           .agg(total("revenue"), total("cost"), total("profit")))
    return out.orderBy(F.col("week_start").asc_nulls_last()) if ordered else out


def orders_by_order_date(fact: DataFrame, ordered: bool = False) -> DataFrame:
    out = fact.groupBy("order_date").agg(F.count(F.lit(1)).alias("num_orders"))
    return out.orderBy(F.col("order_date").asc_nulls_last()) if ordered else out


def orders_by_week(fact: DataFrame, ordered: bool = False) -> DataFrame:
    out = (fact.groupBy(week_start("order_date").alias("week_start"))
           .agg(F.count(F.lit(1)).alias("num_orders")))
    return out.orderBy(F.col("week_start").asc_nulls_last()) if ordered else out


def customer_totals(fact: DataFrame, ordered: bool = False) -> DataFrame:
    """Per customer_id: total quantity, revenue, cost and profit."""
    out = fact.groupBy("customer_id").agg(
        F.sum("product_number").cast("bigint").alias("total_quantity"),
        total("revenue"), total("cost"), total("profit"),
    )
    if ordered:
        out = out.orderBy(F.col("total_profit").desc_nulls_first(), F.col("customer_id").asc_nulls_last())
    return out


def profit_by_category(fact: DataFrame, products: DataFrame, ordered: bool = False) -> DataFrame:
    """Profit per (category, sub_category), orphans in a NULL group; summed by product before the join."""
    per_product = fact.groupBy("product_id").agg(F.sum("profit").alias("profit"))
    joined = join_dimension(per_product, products, "product", "left")
    out = joined.groupBy("category", "sub_category").agg(total("profit"))
    if ordered:
        out = out.orderBy(F.col("category").asc_nulls_last(), F.col("sub_category").asc_nulls_last())
    return out


def profit_by_age(
    fact: DataFrame, customers: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF, ordered: bool = False
) -> DataFrame:
    """Profit per dashboard age band of completed years; unknown -> oldest band. Summed by customer before the join."""
    per_customer = fact.groupBy("customer_id").agg(F.sum("profit").alias("profit"))
    joined = join_dimension(per_customer, customers, "customer", "left")
    out = (joined.groupBy(band_dashboard(age_calendar("birth_date", as_of)).alias("age_type"))
           .agg(total("profit")))
    return out.orderBy(F.col("age_type").asc_nulls_last()) if ordered else out


def profit_by_province(fact: DataFrame, addresses: DataFrame, ordered: bool = False) -> DataFrame:
    """Profit per province, orphans in a NULL group."""
    joined = join_dimension(fact.select("address_id", "profit"), addresses, "address", "left")
    out = joined.groupBy("province").agg(total("profit"))
    if ordered:
        out = out.orderBy(F.col("total_profit").desc_nulls_first(), F.col("province").asc_nulls_last())
    return out


ORDER_COUNT_SQL = with_star("SELECT count(*) AS num_orders FROM fact")
CUSTOMER_COUNT_SQL = with_star("SELECT count(*) AS num_customers FROM dim_customer")
TOTAL_REVENUE_SQL = with_star("SELECT CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue FROM fact")
TOTAL_COST_SQL = with_star("SELECT CAST(sum(cost) AS DECIMAL(38,4)) AS total_cost FROM fact")
TOTAL_PROFIT_SQL = with_star("SELECT CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit FROM fact")
BUSINESS_BY_ORDER_DATE_SQL = with_star("""
SELECT order_date, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(cost) AS DECIMAL(38,4)) AS total_cost, CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit
FROM fact GROUP BY 1
""")
BUSINESS_BY_WEEK_SQL = with_star(f"""
SELECT {WEEK_START_SQL.format(ts="order_date")} AS week_start,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(cost) AS DECIMAL(38,4)) AS total_cost, CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit
FROM fact GROUP BY 1
""")
ORDERS_BY_ORDER_DATE_SQL = with_star("SELECT order_date, count(*) AS num_orders FROM fact GROUP BY 1")
ORDERS_BY_WEEK_SQL = with_star(f"""
SELECT {WEEK_START_SQL.format(ts="order_date")} AS week_start, count(*) AS num_orders FROM fact GROUP BY 1
""")
CUSTOMER_TOTALS_SQL = with_star("""
SELECT customer_id, CAST(sum(product_number) AS BIGINT) AS total_quantity,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(cost) AS DECIMAL(38,4)) AS total_cost, CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit
FROM fact GROUP BY 1
""")
PROFIT_BY_CATEGORY_SQL = with_star("""
SELECT p.category, p.sub_category, CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit
FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2
""")
PROFIT_BY_AGE_SQL = with_star(f"""
SELECT {BAND_DASHBOARD_SQL.format(age=AGE_YEARS_SQL.format(birth="c.birth_date", as_of="2024-12-31"))} AS age_type,
       CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit
FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY 1
""")
PROFIT_BY_PROVINCE_SQL = with_star("""
SELECT a.province, CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit
FROM fact f LEFT JOIN dim_address a ON f.address_id = a.address_id GROUP BY 1
""")
REPORT_DATE_SQL = with_star("SELECT order_id, order_date, CAST(order_date AS DATE) AS report_date FROM fact")
WEEK_START_OF_ORDERS_SQL = with_star(
    f"SELECT order_id, order_date, {WEEK_START_SQL.format(ts='order_date')} AS week_start FROM fact")
