"""Time-series analyses for trend charts.

Everything starts from one aggregation of the fact to a row per calendar day.
That table is small by construction (one row per day of trading), so the
re-aggregation into weeks, months, quarters and years, and the running-total
windows over days, work on a few thousand rows however large the log is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import GRAINS, period_start, report_date, week_start
from orderlake.operators.aggregates import ratio, total
from orderlake.operators.sql_base import WEEK_START_SQL, with_star
from orderlake.schema import TOTAL


def daily_totals(fact: DataFrame) -> DataFrame:
    """One row per calendar day with orders: orders, units and money sums."""
    return (fact.filter(F.col("order_date").isNotNull())
            .groupBy(report_date("order_date").alias("report_date"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("product_number").alias("units"),
                 F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
                 F.sum("profit").alias("profit")))


def sales_by_period(fact: DataFrame, grains=GRAINS) -> DataFrame:
    """Orders, units, revenue, cost and profit per (grain, period_start)."""
    days = daily_totals(fact)
    periods = F.array(*[
        F.struct(F.lit(g).alias("grain"), period_start("report_date", g).alias("period_start"))
        for g in grains
    ])
    exploded = days.withColumn("_p", F.explode(periods)).select("_p.grain", "_p.period_start", "*")
    return (exploded.groupBy("grain", "period_start")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("units").cast("bigint").alias("units"),
                 total("revenue"), total("cost"), total("profit")))


def cumulative_revenue_by_day(fact: DataFrame) -> DataFrame:
    """Daily revenue and profit with all-time and year-to-date running totals."""
    days = daily_totals(fact).select(
        "report_date", F.col("revenue").cast(TOTAL).alias("day_revenue"),
        F.col("profit").cast(TOTAL).alias("day_profit"))
    running = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = (Window.partitionBy(F.year("report_date")).orderBy("report_date")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select(
        "report_date", "day_revenue", "day_profit",
        F.sum("day_revenue").over(running).cast(TOTAL).alias("cum_revenue"),
        F.sum("day_profit").over(running).cast(TOTAL).alias("cum_profit"),
        F.sum("day_revenue").over(ytd).cast(TOTAL).alias("ytd_revenue"),
    )


def week_over_week_growth(fact: DataFrame) -> DataFrame:
    """Weekly orders and revenue, every week from first to last, with growth."""
    weekly = (daily_totals(fact)
              .groupBy(week_start("report_date").alias("week_start"))
              .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    bounds = weekly.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    filled = (spine.join(weekly, "week_start", "left")
              .select("week_start",
                      F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                      F.coalesce("revenue", F.lit(0)).cast(TOTAL).alias("revenue")))
    prev = F.lag("revenue").over(Window.orderBy("week_start"))
    return (filled.withColumn("prev_revenue", prev.cast(TOTAL))
            .withColumn("growth", ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))))


_DAILY_SQL = """
daily AS (
  SELECT CAST(order_date AS DATE) AS report_date, count(*) AS orders, sum(product_number) AS units,
         sum(revenue) AS revenue, sum(cost) AS cost, sum(profit) AS profit
  FROM fact WHERE order_date IS NOT NULL GROUP BY 1
)"""
SALES_BY_PERIOD_SQL = with_star("""
SELECT grain, period_start, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(sum(cost) AS DECIMAL(38,4)) AS total_cost,
       CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit
FROM (
  SELECT 'day' AS grain, report_date AS period_start, * FROM daily
  UNION ALL SELECT 'week', """ + WEEK_START_SQL.format(ts="report_date") + """, * FROM daily
  UNION ALL SELECT 'month', CAST(date_trunc('month', report_date) AS DATE), * FROM daily
  UNION ALL SELECT 'quarter', CAST(date_trunc('quarter', report_date) AS DATE), * FROM daily
  UNION ALL SELECT 'year', CAST(date_trunc('year', report_date) AS DATE), * FROM daily
) GROUP BY 1, 2
""", _DAILY_SQL)
CUMULATIVE_REVENUE_BY_DAY_SQL = with_star("""
SELECT report_date, CAST(revenue AS DECIMAL(38,4)) AS day_revenue, CAST(profit AS DECIMAL(38,4)) AS day_profit,
       CAST(sum(revenue) OVER (ORDER BY report_date) AS DECIMAL(38,4)) AS cum_revenue,
       CAST(sum(profit) OVER (ORDER BY report_date) AS DECIMAL(38,4)) AS cum_profit,
       CAST(sum(revenue) OVER (PARTITION BY year(report_date) ORDER BY report_date) AS DECIMAL(38,4)) AS ytd_revenue
FROM daily
""", _DAILY_SQL)
WEEK_OVER_WEEK_GROWTH_SQL = with_star("""
SELECT week_start, orders, revenue,
       CAST(lag(revenue) OVER (ORDER BY week_start) AS DECIMAL(38,4)) AS prev_revenue,
       (CAST(revenue AS DOUBLE) - CAST(lag(revenue) OVER (ORDER BY week_start) AS DOUBLE))
         / nullif(CAST(lag(revenue) OVER (ORDER BY week_start) AS DOUBLE), 0) AS growth
FROM (
  SELECT s.week_start, CAST(coalesce(w.orders, 0) AS BIGINT) AS orders,
         CAST(coalesce(w.revenue, 0) AS DECIMAL(38,4)) AS revenue
  FROM (SELECT CAST(unnest(generate_series(min(ws), max(ws), INTERVAL 7 DAY)) AS DATE) AS week_start FROM weekly) s
  LEFT JOIN weekly w ON s.week_start = w.ws
) t
""", _DAILY_SQL + """,
weekly AS (SELECT """ + WEEK_START_SQL.format(ts="report_date") + """ AS ws, sum(orders) AS orders,
                  sum(revenue) AS revenue FROM daily GROUP BY 1)""")
