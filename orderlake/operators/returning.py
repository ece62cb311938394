"""Do customers come back less often after slow deliveries?

A delivery counts as followed by a return if its customer has any order within
``window_days`` after it. Looking for that order with an interval join, or in a
window over the customer, would gather all orders of the walk-in account in
one place. Neither is needed: time is cut into periods as long as the window, so the
window after a delivery starts in the delivery's own period and ends in the next. It
holds an order exactly if the last order of the own period comes after the
delivery, or the first order of the next period comes before the window ends.
One row per customer and period therefore answers every delivery, by a plain equi-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.calendar import as_date_literal, seconds_between
from orderlake.operators.aggregates import ratio
from orderlake.operators.sql_base import with_star


def _period(ts: str, window_days: int) -> Column:
    return F.floor(F.unix_date(F.to_date(F.col(ts))) / F.lit(window_days))


def _orders_around(orders: DataFrame, window_days: int) -> DataFrame:
    """Per customer and period: its last order, and the first one of the period after it."""
    spans = (orders.groupBy("customer_id", _period("order_date", window_days).alias("period"))
             .agg(F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")))
    never = F.lit(None).cast("timestamp_ntz")
    own = spans.select("customer_id", "period", "last_order", never.alias("next_first"))
    earlier = spans.select("customer_id", (F.col("period") - 1).alias("period"), never.alias("last_order"), F.col("first_order").alias("next_first"))
    return own.unionByName(earlier).groupBy("customer_id", "period").agg(
        F.max("last_order").alias("last_order"), F.min("next_first").alias("next_first"))


def delivery_effect_on_return(typed: DataFrame, as_of: dt.date | str | None, window_days: int = 90) -> DataFrame:
    """Per whole days of delivery: orders, those followed by a return, and their share.

    Only deliveries whose whole window has passed by ``as_of`` count. Rows without
    a customer or an order time take no part, nor do deliveries without a
    date or from before their order. Repeated rows count again.
    """
    orders = typed.select("customer_id", "order_date", "ship_date").filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    deliveries = (orders.filter((F.col("ship_date") >= F.col("order_date"))
                                & (F.to_date("ship_date") <= F.date_sub(as_date_literal(as_of), window_days)))
                  .select("customer_id", "ship_date", _period("ship_date", window_days).alias("period"),
                          F.floor(seconds_between("order_date", "ship_date") / 86400).cast("int").alias("delivery_days")))
    window_end = F.col("ship_date") + F.make_dt_interval(F.lit(window_days))
    came_back = (F.col("last_order") > F.col("ship_date")) | (F.col("next_first") <= window_end)
    return (deliveries.join(_orders_around(orders, window_days), ["customer_id", "period"], "left")
            .groupBy("delivery_days")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(came_back).alias("returned"))
            .withColumn("return_share", ratio(F.col("returned"), F.col("orders"))))


# Over the log of members, who have an id of their own.
DELIVERY_EFFECT_ON_RETURN_SQL = with_star("""
SELECT CAST(floor(datediff('second', d.order_date, d.ship_date) / 86400) AS INTEGER) AS delivery_days,
       count(*) AS orders, count(*) FILTER (WHERE d.returned) AS returned,
       count(*) FILTER (WHERE d.returned) / CAST(count(*) AS DOUBLE) AS return_share
FROM (
  SELECT o.order_date, o.ship_date, EXISTS (
           SELECT 1 FROM typed r WHERE r.customer_id = o.customer_id
           AND r.order_date > o.ship_date AND r.order_date <= o.ship_date + INTERVAL 2160 HOUR) AS returned
  FROM typed o
  WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL AND o.ship_date >= o.order_date
    AND CAST(o.ship_date AS DATE) <= DATE '2024-12-31' - 90
) d
GROUP BY 1
""").replace("FROM order_log", "FROM member_log")
