"""The sales cube: the dashboard's figures for every combination of its filters.

Money, units and orders add up, so they are summed once at the finest level and
every combination of levels is grouped from these few sums. Customers don't add
up. But of a customer's rows with one value of a combination, exactly one is the
first in a given order, and firsts do add up. Each row therefore carries a bit
for every combination in which it is a first. So the log is never copied for
each combination, and distinct customers are exact at every level.
"""

from __future__ import annotations

import datetime as dt
from itertools import permutations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.ages import age_calendar, band_dashboard
from orderlake.functions.calendar import period_start
from orderlake.operators.aggregates import total
from orderlake.operators.sql_base import AGE_YEARS_SQL, BAND_DASHBOARD_SQL, with_star

# For each dimension its levels, coarsest first, with the columns that a level groups by.
LEVELS = {
    "time_level": {"all": [], "year": ["year"], "month": ["year", "month"]},
    "place_level": {"all": [], "province": ["province"]},
    "product_level": {"all": [], "category": ["category"], "sub_category": ["category", "sub_category"]},
    "age_level": {"all": [], "band": ["age_type"]},
}
_GROUPS = ["year", "month", "province", "category", "sub_category", "age_type"]
CUBE_COLUMNS = ["time_level", "period_start", "place_level", "province", "product_level", "category", "sub_category",
                "age_level", "age_type", "orders", "customers", "units", "total_revenue", "total_cost", "total_profit"]


# Every combination of levels with the columns it groups by; its place here is its bit.
_COMBINATIONS = [(dict(zip(LEVELS, names)), frozenset(column for dimension, name in zip(LEVELS, names) for column in LEVELS[dimension][name]))
                 for names in product(*LEVELS.values())]


def _sort_orders() -> list[tuple[tuple[str, ...], list[int]]]:
    """Few orders of the group columns in which every combination is the start of one.

    With each order come its new combinations: for every number of leading columns, their bits.
    """
    left = {columns: 1 << bit for bit, (_, columns) in enumerate(_COMBINATIONS)}
    orders = list(permutations(_GROUPS))
    chosen = []
    while left:
        starts = {order: [frozenset(order[:n]) for n in range(len(order) + 1)] for order in orders}
        best = max(orders, key=lambda order: sum(start in left for start in starts[order]))
        chosen.append((best, [left.pop(start, 0) for start in starts[best]]))
    return chosen


def _first_rows(rows: DataFrame) -> DataFrame:
    """Add ``_firsts`` to distinct rows of a customer and the group columns: the combinations in which a row is its customer's first."""
    marked = rows.withColumn("_firsts", F.lit(0).cast("long"))
    for order, bits in _sort_orders():
        # One shuffle by customer serves all these windows.
        window = Window.partitionBy("customer_id").orderBy(*order)
        # The first column that differs from the row before: the row is new to each combination that includes it.
        new = F.when(F.row_number().over(window) == 1, F.lit(sum(bits)).cast("long"))
        for place, column in enumerate(order, 1):
            new = new.when(~F.lag(column).over(window).eqNullSafe(F.col(column)), F.lit(sum(bits[place:])).cast("long"))
        marked = marked.withColumn("_firsts", F.col("_firsts") + new)
    return marked


def sales_cube(typed: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """One row per combination of levels and values that has an order.

    Columns finer than a row's level are NULL, and so are values missing from the
    log; the ``*_level`` columns tell them apart.
    """
    rows = typed.select(
        period_start("order_date", "year").alias("year"), period_start("order_date", "month").alias("month"),
        "province", "category", "sub_category", band_dashboard(age_calendar("birth_date", as_of)).alias("age_type"),
        "customer_id", "product_number", "revenue", "cost", "profit")
    sums = rows.groupBy(*_GROUPS).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("product_number").alias("units"),
        *[total(name, name) for name in ("revenue", "cost", "profit")])
    buyers = _first_rows(rows.filter(F.col("customer_id").isNotNull()).select("customer_id", *_GROUPS).distinct())
    finest = sums.unionByName(buyers.groupBy(*_GROUPS, "_firsts").agg(F.count(F.lit(1)).alias("_buyers")), allowMissingColumns=True)

    combinations = F.array(*[
        F.struct(*[F.lit(name).alias(dimension) for dimension, name in levels.items()],
                 *[(F.col(column) if column in columns else F.lit(None).cast(rows.schema[column].dataType)).alias(column) for column in _GROUPS],
                 F.lit(1 << bit).cast("long").alias("_bit"))
        for bit, (levels, columns) in enumerate(_COMBINATIONS)])
    measures = ["orders", "units", "revenue", "cost", "profit", "_firsts", "_buyers"]
    customers = F.sum(F.when(F.col("_firsts").bitwiseAND(F.col("_bit")) != 0, F.col("_buyers")))
    return (finest.select(F.inline(combinations), *measures)
            .groupBy(*LEVELS, *_GROUPS)
            .agg(F.sum("orders").alias("orders"), F.coalesce(customers, F.lit(0)).alias("customers"), F.sum("units").alias("units"),
                 *[total(name) for name in ("revenue", "cost", "profit")])
            .withColumn("period_start", F.when(F.col("time_level") == "month", F.col("month")).otherwise(F.col("year")))
            .select(*CUBE_COLUMNS))


SALES_CUBE_SQL = with_star("""
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS time_level,
       CASE WHEN grouping(month) = 0 THEN month WHEN grouping(year) = 0 THEN year END AS period_start,
       CASE WHEN grouping(province) = 0 THEN 'province' ELSE 'all' END AS place_level, province,
       CASE WHEN grouping(sub_category) = 0 THEN 'sub_category' WHEN grouping(category) = 0 THEN 'category' ELSE 'all' END
         AS product_level, category, sub_category,
       CASE WHEN grouping(age_type) = 0 THEN 'band' ELSE 'all' END AS age_level, age_type,
       count(*) AS orders, count(DISTINCT customer_id) AS customers, CAST(sum(product_number) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(sum(cost) AS DECIMAL(38,4)) AS total_cost,
       CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit
FROM (SELECT *, CAST(date_trunc('year', order_date) AS DATE) AS year, CAST(date_trunc('month', order_date) AS DATE) AS month,
             {band} AS age_type FROM typed)
GROUP BY GROUPING SETS ((), (year), (year, month)), GROUPING SETS ((), (province)),
         GROUPING SETS ((), (category), (category, sub_category)), GROUPING SETS ((), (age_type))
""".format(band=BAND_DASHBOARD_SQL.format(age=AGE_YEARS_SQL.format(birth="birth_date", as_of="2024-12-31"))))
