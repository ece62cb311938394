"""Customer analyses: ages, recency-frequency-monetary, cohorts, gaps, concentration.

Customer-level work is pre-aggregated before anything is joined or windowed:
first to one row per (customer, day) or per customer, so a very active
account (the store's walk-in account holds a tenth of all orders) turns into
a bounded number of rows before it meets a join or a window.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.ages import age_calendar, age_days365, band_dashboard, band_insight
from orderlake.functions.calendar import as_date_literal, month_start, months_between_starts, report_date
from orderlake.operators.aggregates import total
from orderlake.operators.sql_base import (
    AGE_DAYS_SQL,
    AGE_YEARS_SQL,
    BAND_DASHBOARD_SQL,
    BAND_INSIGHT_SQL,
    with_star,
)
from orderlake.schema import TOTAL
from orderlake.operators.ordering import with_global_position

DAY_SECONDS = 86400
CONCENTRATION_SHARES = (0.01, 0.1, 0.2, 0.5)


def customer_age_bands(customers: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Both ages and both bands for every customer dimension row."""
    days = age_days365("birth_date", as_of)
    years = age_calendar("birth_date", as_of)
    return customers.select(
        "customer_id", "birth_date", days.alias("age_days"), years.alias("age_years"),
        band_insight(days).alias("band_insight"), band_dashboard(years).alias("band_dashboard"),
    )


def customer_rfm(fact: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Last order day, recency in days, distinct orders and revenue per customer."""
    last_day = F.max(report_date("order_date"))
    return (fact.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(last_day.alias("last_order_day"), F.count_distinct("order_id").alias("frequency"),
                 total("revenue", "monetary"))
            .select("customer_id", "last_order_day",
                    F.datediff(as_date_literal(as_of), "last_order_day").cast("int").alias("recency_days"),
                    "frequency", "monetary"))


def _customer_days(fact: DataFrame) -> DataFrame:
    """Distinct (customer_id, report_date) of rows with both known."""
    return (fact.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_id", report_date("order_date").alias("report_date"))
            .distinct())


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Per day: ordering customers, those ordering for the first time, the rest."""
    days = _customer_days(fact)
    first = days.groupBy("customer_id").agg(F.min("report_date").alias("_first"))
    return (days.join(first, "customer_id")
            .groupBy("report_date")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("report_date") == F.col("_first")).alias("new_customers"))
            .withColumn("returning_customers", F.col("customers") - F.col("new_customers")))


def customer_retention_cohorts(fact: DataFrame) -> DataFrame:
    """Per first-order month and months since: active customers and cohort size."""
    months = (_customer_days(fact)
              .select("customer_id", month_start("report_date").alias("month")).distinct())
    cohort = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = (months.join(cohort, "customer_id")
              .groupBy("cohort_month", months_between_starts("cohort_month", "month").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size")


def days_between_orders(fact: DataFrame) -> DataFrame:
    """Mean, shortest and longest gap between a customer's distinct order times.

    Gaps are found in two steps so that no window holds a whole customer:
    consecutive times within one (customer, day) are compared first (at most
    86,400 distinct seconds per day), then each day's first time is compared
    with the previous active day's last time (one row per active day).
    """
    times = (fact.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .select("customer_id", "order_date").distinct()
             .withColumn("_day", F.to_date("order_date")))
    within = Window.partitionBy("customer_id", "_day").orderBy("order_date")
    gaps = times.withColumn("_gap", F.timestamp_diff("SECOND", F.lag("order_date").over(within), "order_date"))
    per_day = gaps.groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
        F.min("_gap").alias("_min_in"), F.max("_gap").alias("_max_in"))
    across = Window.partitionBy("customer_id").orderBy("_day")
    per_day = per_day.withColumn(
        "_cross", F.timestamp_diff("SECOND", F.lag("_last").over(across), "_first"))
    per_customer = per_day.groupBy("customer_id").agg(
        F.sum("_n").alias("order_times"), F.min("_first").alias("_earliest"), F.max("_last").alias("_latest"),
        F.least(F.min("_min_in"), F.min("_cross")).alias("_min_gap"),
        F.greatest(F.max("_max_in"), F.max("_cross")).alias("_max_gap"))
    return (per_customer.filter(F.col("order_times") >= 2)
            .select("customer_id", F.col("order_times").cast("bigint").alias("order_times"),
                    (F.timestamp_diff("SECOND", "_earliest", "_latest").cast("double")
                     / (F.col("order_times") - 1) / DAY_SECONDS).alias("avg_gap_days"),
                    (F.col("_min_gap").cast("double") / DAY_SECONDS).alias("min_gap_days"),
                    (F.col("_max_gap").cast("double") / DAY_SECONDS).alias("max_gap_days")))


def revenue_concentration(fact: DataFrame, shares=CONCENTRATION_SHARES, partitions: int | None = None) -> DataFrame:
    """Share of revenue from the top 1%, 10%, 20% and 50% of customers.

    Customers are ranked by revenue (descending, ties by id) with a
    distributed global position and running revenue
    (``orderlake.operators.ordering``); the rows at positions
    ceil(share x customers) carry the answers.
    """
    per_customer = (fact.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("rev")))
    order = [F.col("rev").desc(), F.col("customer_id").asc()]
    positioned = with_global_position(per_customer, order, {"_top_revenue": F.col("rev")}, partitions)
    positions = positioned.select(F.col("_position").alias("customers"), "_top_revenue")
    totals = positioned.agg(F.count(F.lit(1)).alias("_count"), F.sum("rev").alias("_total"))
    targets = totals.select(
        F.explode(F.array(*[F.lit(Decimal(str(s))) for s in shares])).alias("_share"), "_count", "_total"
    ).select(F.col("_share").cast("double").alias("top_share"),
             F.ceil(F.col("_share") * F.col("_count")).cast("bigint").alias("customers"), "_total")
    return (targets.join(positions, "customers", "left")
            .select("top_share", "customers",
                    F.try_divide(F.col("_top_revenue").cast("double"),
                                 F.nullif(F.col("_total"), F.lit(0)).cast("double")).alias("revenue_share")))


def customer_age_bands_sql(as_of: str = "2024-12-31") -> str:
    days = AGE_DAYS_SQL.format(birth="birth_date", as_of=as_of)
    years = AGE_YEARS_SQL.format(birth="birth_date", as_of=as_of)
    return with_star(f"""
SELECT customer_id, birth_date, {days} AS age_days, {years} AS age_years,
       {BAND_INSIGHT_SQL.format(age=days)} AS band_insight, {BAND_DASHBOARD_SQL.format(age=years)} AS band_dashboard
FROM dim_customer
""")


CUSTOMER_AGE_BANDS_SQL = customer_age_bands_sql()
CUSTOMER_RFM_SQL = with_star("""
SELECT customer_id, max(CAST(order_date AS DATE)) AS last_order_day,
       CAST(datediff('day', max(CAST(order_date AS DATE)), DATE '2024-12-31') AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS frequency, CAST(sum(revenue) AS DECIMAL(38,4)) AS monetary
FROM fact WHERE customer_id IS NOT NULL GROUP BY 1
""")
_CUSTOMER_DAYS_SQL = """
cd AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS d FROM fact
       WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(d) AS first_d FROM cd GROUP BY 1)"""
NEW_VS_RETURNING_CUSTOMERS_SQL = with_star("""
SELECT d AS report_date, count(*) AS customers, count(*) FILTER (WHERE d = first_d) AS new_customers,
       count(*) - count(*) FILTER (WHERE d = first_d) AS returning_customers
FROM cd JOIN firsts USING (customer_id) GROUP BY 1
""", _CUSTOMER_DAYS_SQL)
CUSTOMER_RETENTION_COHORTS_SQL = with_star("""
SELECT cohort_month, months_since, count(DISTINCT customer_id) AS active_customers,
       max(cohort_size) AS cohort_size
FROM (
  SELECT customer_id, CAST(date_trunc('month', first_d) AS DATE) AS cohort_month,
         CAST(date_diff('month', date_trunc('month', first_d), date_trunc('month', d)) AS INTEGER) AS months_since,
         count(DISTINCT customer_id) OVER (PARTITION BY date_trunc('month', first_d)) AS cohort_size
  FROM cd JOIN firsts USING (customer_id)
) GROUP BY 1, 2
""", _CUSTOMER_DAYS_SQL)
DAYS_BETWEEN_ORDERS_SQL = with_star("""
SELECT customer_id, count(*) AS order_times,
       CAST(date_diff('second', min(t), max(t)) AS DOUBLE) / (count(*) - 1) / 86400 AS avg_gap_days,
       CAST(min(g) AS DOUBLE) / 86400 AS min_gap_days, CAST(max(g) AS DOUBLE) / 86400 AS max_gap_days
FROM (SELECT customer_id, t, date_diff('second', lag(t) OVER (PARTITION BY customer_id ORDER BY t), t) AS g
      FROM (SELECT DISTINCT customer_id, order_date AS t FROM fact
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL))
GROUP BY 1 HAVING count(*) >= 2
""")
REVENUE_CONCENTRATION_SQL = with_star("""
SELECT s.top_share, CAST(ceil(s.top_share_d * n) AS BIGINT) AS customers,
       CAST((SELECT sum(rev) FROM ranked WHERE pos <= ceil(s.top_share_d * n)) AS DOUBLE)
         / nullif(CAST(total AS DOUBLE), 0) AS revenue_share
FROM (VALUES (0.01::DOUBLE, 0.01::DECIMAL(4,2)), (0.1::DOUBLE, 0.10::DECIMAL(4,2)),
             (0.2::DOUBLE, 0.20::DECIMAL(4,2)), (0.5::DOUBLE, 0.50::DECIMAL(4,2))) s(top_share, top_share_d),
     (SELECT count(*) AS n, sum(rev) AS total FROM per_customer) t
""", """
per_customer AS (SELECT customer_id, coalesce(sum(revenue), 0) AS rev FROM fact
                 WHERE customer_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT rev, row_number() OVER (ORDER BY rev DESC, customer_id) AS pos FROM per_customer)""")


_DAYS = AGE_DAYS_SQL.format(birth="birth_date", as_of="2024-12-31")
_YEARS = AGE_YEARS_SQL.format(birth="birth_date", as_of="2024-12-31")
AGE_DAYS365_SQL = with_star(f"SELECT customer_id, birth_date, {_DAYS} AS age_days FROM dim_customer")
AGE_CALENDAR_SQL = with_star(f"SELECT customer_id, birth_date, {_YEARS} AS age_years FROM dim_customer")
AGE_BAND_INSIGHT_SQL = with_star(
    f"SELECT customer_id, birth_date, {BAND_INSIGHT_SQL.format(age=_DAYS)} AS age_type FROM dim_customer")
AGE_BAND_DASHBOARD_SQL = with_star(
    f"SELECT customer_id, birth_date, {BAND_DASHBOARD_SQL.format(age=_YEARS)} AS age_type FROM dim_customer")
