"""The three daily insight tables, rebuilt from the star schema on every run.

* ``overview``: per calendar day of order, order records, exact distinct
  customers, revenue, cost and profit.
* ``profit_customer``: the same measures per day and customer.
* ``profit_distribute``: profit per day, category, sub-category, district and
  insight age band, over fact rows whose keys all find dimension rows.

All three are hash aggregations: Spark combines rows map-side before
the shuffle, so a hot day or customer costs one partial row per task. The
exact distinct count is planned as a second aggregation keyed by
(day, customer), again partially combined. No result is sorted: row order is
for display and a global sort would add a range shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.ages import age_days365, band_insight
from orderlake.functions.calendar import report_date
from orderlake.operators.aggregates import total
from orderlake.operators.sql_base import AGE_DAYS_SQL, BAND_INSIGHT_SQL, with_star
from orderlake.operators.star import enrich, join_dimension
from orderlake.schema import TOTAL

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def overview(fact: DataFrame, per_customer: DataFrame | None = None) -> DataFrame:
    """Per report_date: num_order_id, num_customer_id (exact), three totals.

    ``per_customer`` may give the ``profit_customer`` rows of the same fact where they are stored
    already. Then these are added up, and the orders are not read and grouped again.
    """
    if per_customer is not None:
        return overview_from_groups(per_customer)
    return (
        fact.groupBy(report_date("order_date").alias("report_date"))
        .agg(
            F.count("order_id").alias("num_order_id"),
            F.count_distinct("customer_id").alias("num_customer_id"),
            total("revenue"), total("cost"), total("profit"),
        )
    )


def overview_from_groups(groups: DataFrame) -> DataFrame:
    """The daily overview from per-(day, customer) totals.

    Every customer of a day owns exactly one group, so counting the groups
    with a customer id gives the exact distinct-customer count.
    """
    return groups.groupBy("report_date").agg(
        F.sum("num_order_id").cast("bigint").alias("num_order_id"),
        F.count("customer_id").alias("num_customer_id"),
        F.sum("total_revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("total_cost").cast(TOTAL).alias("total_cost"),
        F.sum("total_profit").cast(TOTAL).alias("total_profit"),
    )


def profit_customer(fact: DataFrame) -> DataFrame:
    """Per (report_date, customer_id): num_order_id and three totals."""
    return (
        fact.groupBy(report_date("order_date").alias("report_date"), "customer_id")
        .agg(F.count("order_id").alias("num_order_id"), total("revenue"), total("cost"), total("profit"))
    )


def profit_distribute(star: dict[str, DataFrame], as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Profit per (report_date, category, sub_category, district, age_type).

    Inner joins to all three dimensions: unmatched keys drop out and a key with
    several dimension rows multiplies. Age is days/365 truncated, banded on
    half-open ranges; a NULL birth date gives a NULL band. Districts group by
    name alone.

    Addresses and products are small lookups and are joined first. Profit is then
    summed per customer before the join with the customers, which grow with the
    log, so a busy account brings one row per day and group instead of all its orders.
    """
    fact = star["dim_order"].select(report_date("order_date").alias("report_date"), "customer_id", "address_id", "product_id", "profit")
    groups = ["report_date", "category", "sub_category", "district"]
    per_customer = (enrich(fact, star, "inner", ["address", "product"])
                    .groupBy(*groups, "customer_id").agg(F.sum("profit").alias("profit")))
    return (join_dimension(per_customer, star["dim_customer"], "customer", "inner")
            .groupBy(*groups, band_insight(age_days365("birth_date", as_of)).alias("age_type"))
            .agg(total("profit")))


OVERVIEW_SQL = with_star("""
SELECT CAST(order_date AS DATE) AS report_date,
       count(order_id) AS num_order_id,
       count(DISTINCT customer_id) AS num_customer_id,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(cost) AS DECIMAL(38,4)) AS total_cost,
       CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit
FROM fact GROUP BY 1
""")

PROFIT_CUSTOMER_SQL = with_star("""
SELECT CAST(order_date AS DATE) AS report_date, customer_id,
       count(order_id) AS num_order_id,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(cost) AS DECIMAL(38,4)) AS total_cost,
       CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit
FROM fact GROUP BY 1, 2
""")


def profit_distribute_sql(as_of: str = "2024-12-31") -> str:
    age = AGE_DAYS_SQL.format(birth="c.birth_date", as_of=as_of)
    return with_star(f"""
SELECT CAST(f.order_date AS DATE) AS report_date, p.category, p.sub_category, a.district,
       {BAND_INSIGHT_SQL.format(age=age)} AS age_type,
       CAST(sum(f.profit) AS DECIMAL(38,4)) AS total_profit
FROM fact f
JOIN dim_address a ON f.address_id = a.address_id
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 1, 2, 3, 4, 5
""")


PROFIT_DISTRIBUTE_SQL = profit_distribute_sql()
