"""Why do two published figures differ? Revisions of a day, and profit lost or repeated by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import report_date
from orderlake.operators.aggregates import total
from orderlake.operators.insights import profit_distribute_sql
from orderlake.operators.sql_base import with_star
from orderlake.schema import DIMENSIONS, TOTAL

_MONEY = ("revenue", "cost", "profit")


def overview_revisions(typed: DataFrame) -> DataFrame:
    """The daily overview of each report date as it stood after every landing that touched it.

    One row per (report_date, log_date), numbered by ``revision``. Running sums of
    distinct customers are exact, because each customer of a report date counts
    only on the landing day that first brought them. The window sees one row per landing
    day of a report date, never its orders.
    """
    rows = typed.select(report_date("order_date").alias("report_date"), "log_date", "order_id", "customer_id", *_MONEY)
    landed = rows.groupBy("report_date", "log_date").agg(
        F.count("order_id").alias("orders"), *[total(name, name) for name in _MONEY])
    first_seen = (rows.filter(F.col("customer_id").isNotNull()).groupBy("report_date", "customer_id")
                  .agg(F.min("log_date").alias("log_date"))
                  .groupBy("report_date", "log_date").agg(F.count(F.lit(1)).alias("new_customers")))
    # A union instead of a join: report_date may be NULL, which equals nothing in a join.
    changes = (landed.unionByName(first_seen, allowMissingColumns=True).groupBy("report_date", "log_date")
               .agg(*[F.max(name).alias(name) for name in ("orders", "new_customers", *_MONEY)]))
    by_landing = Window.partitionBy("report_date").orderBy("log_date")
    so_far = by_landing.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "report_date", "log_date", F.row_number().over(by_landing).alias("revision"),
        F.sum("orders").over(so_far).alias("num_order_id"),
        F.coalesce(F.sum("new_customers").over(so_far), F.lit(0)).alias("num_customer_id"),
        *[F.sum(name).over(so_far).cast(TOTAL).alias(f"total_{name}") for name in _MONEY])


def reconcile_profit_tables(star: dict[str, DataFrame], overview: DataFrame, profit_distribute: DataFrame) -> DataFrame:
    """Per report date, what leads from the profit in ``overview`` to that in ``profit_distribute``.

    An order whose keys find no dimension row is lost to the second table
    (``unmatched_profit``); one whose keys find several versions counts once for each
    combination (``repeated_profit`` holds what is counted again). So
    distributed = overview - unmatched + repeated, unless a table is out of
    date. The fact is joined to the number of versions per key, so no order is repeated here.
    """
    orders = star["dim_order"].select("order_date", "profit", *[key for key, _ in DIMENSIONS.values()])
    matches = F.lit(1).cast("long")
    for name, (key, _) in DIMENSIONS.items():
        versions = star[f"dim_{name}"].filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(f"{name}_versions"))
        orders = orders.join(versions, key, "left")
        matches = matches * F.coalesce(F.col(f"{name}_versions"), F.lit(0))
    joined = (orders.groupBy(report_date("order_date").alias("report_date"), matches.alias("matches"))
              .agg(total("profit", "profit")))
    again = (F.col("matches") - 1).cast("decimal(12,0)") * F.col("profit")
    parts = [
        overview.select("report_date", F.col("total_profit").alias("overview_profit")),
        joined.filter("matches = 0").select("report_date", F.col("profit").alias("unmatched_profit")),
        joined.filter("matches > 1").select("report_date", again.cast(TOTAL).alias("repeated_profit")),
        profit_distribute.select("report_date", F.col("total_profit").alias("distributed_profit")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    columns = ("overview_profit", "unmatched_profit", "repeated_profit", "distributed_profit")
    return stacked.groupBy("report_date").agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(TOTAL).alias(name) for name in columns])


OVERVIEW_REVISIONS_SQL = with_star("""
SELECT l.report_date, l.log_date,
       CAST(row_number() OVER (PARTITION BY l.report_date ORDER BY l.log_date) AS INTEGER) AS revision,
       count(t.order_id) AS num_order_id, count(DISTINCT t.customer_id) AS num_customer_id,
       CAST(sum(t.revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(sum(t.cost) AS DECIMAL(38,4)) AS total_cost,
       CAST(sum(t.profit) AS DECIMAL(38,4)) AS total_profit
FROM (SELECT DISTINCT CAST(order_date AS DATE) AS report_date, log_date FROM typed) l
JOIN typed t ON CAST(t.order_date AS DATE) IS NOT DISTINCT FROM l.report_date AND t.log_date <= l.log_date
GROUP BY l.report_date, l.log_date
""")

RECONCILE_PROFIT_TABLES_SQL = with_star(f"""
SELECT o.report_date, coalesce(o.profit, 0) AS overview_profit, coalesce(o.unmatched, 0) AS unmatched_profit,
       coalesce(o.repeated, 0) AS repeated_profit, coalesce(d.profit, 0) AS distributed_profit
FROM (
  SELECT CAST(order_date AS DATE) AS report_date, sum(profit) AS profit,
         sum(profit) FILTER (WHERE m = 0) AS unmatched, sum((m - 1) * profit) FILTER (WHERE m > 1) AS repeated
  FROM (SELECT f.order_date, f.profit,
               (SELECT count(*) FROM dim_address a WHERE a.address_id = f.address_id)
             * (SELECT count(*) FROM dim_product p WHERE p.product_id = f.product_id)
             * (SELECT count(*) FROM dim_customer c WHERE c.customer_id = f.customer_id) AS m
        FROM fact f)
  GROUP BY 1
) o
LEFT JOIN (SELECT report_date, sum(total_profit) AS profit FROM ({profit_distribute_sql()}) GROUP BY 1) d
  ON d.report_date IS NOT DISTINCT FROM o.report_date
""")
