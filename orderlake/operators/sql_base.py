"""Shared DuckDB definitions of the typed log and star schema.

The checking statements beside each operator start from these common table
expressions over a view named ``order_log`` (and ``address``/``product``
where a check needs the lookups), so each states its result from the raw text
up, independently of the Spark code.
"""

from orderlake.sources.order_log import TYPED_LOG_SQL

STAR_CTES = f"""
typed AS ({TYPED_LOG_SQL}),
fact AS (
  SELECT order_id, order_date, ship_date, customer_id, address_id, product_id,
         product_number, revenue, cost, discount, profit
  FROM typed
),
dim_product AS (SELECT DISTINCT product_id, category, sub_category, product_name FROM typed),
dim_customer AS (SELECT DISTINCT customer_id, customer_name, birth_date, phone_number FROM typed),
dim_address AS (SELECT DISTINCT address_id, province, district, ward, ship_cost FROM typed)
"""


def with_star(select_sql: str, extra_ctes: str = "") -> str:
    """A full statement: the star CTEs, optional extra CTEs, then ``select_sql``."""
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {STAR_CTES}{extra}\n{select_sql}"


# DuckDB expressions matching orderlake.functions.ages.
AGE_DAYS_SQL = "CAST(trunc(datediff('day', {birth}, DATE '{as_of}') / 365) AS INTEGER)"
AGE_YEARS_SQL = (
    "CAST(CASE WHEN {birth} <= DATE '{as_of}' THEN date_part('year', age(DATE '{as_of}', {birth})) "
    "ELSE -date_part('year', age({birth}, DATE '{as_of}')) END AS INTEGER)"
)
BAND_INSIGHT_SQL = (
    "CASE WHEN {age} < 18 THEN 'under 18' WHEN {age} >= 18 AND {age} < 25 THEN '18-24' "
    "WHEN {age} >= 25 AND {age} < 35 THEN '25-34' WHEN {age} >= 35 AND {age} < 45 THEN '35-44' "
    "WHEN {age} >= 45 AND {age} < 55 THEN '45-54' WHEN {age} >= 55 AND {age} < 65 THEN '55-64' "
    "WHEN {age} >= 65 THEN '65 and over' END"
)
BAND_DASHBOARD_SQL = (
    "CASE WHEN {age} < 18 THEN 'Under 18' WHEN {age} BETWEEN 18 AND 24 THEN '18-24' "
    "WHEN {age} BETWEEN 25 AND 34 THEN '25-34' WHEN {age} BETWEEN 35 AND 44 THEN '35-44' "
    "WHEN {age} BETWEEN 45 AND 54 THEN '45-54' WHEN {age} BETWEEN 55 AND 64 THEN '55-64' "
    "ELSE '65 and over' END"
)
WEEK_START_SQL = "(CAST({ts} AS DATE) - CAST(dayofweek(CAST({ts} AS DATE)) AS INTEGER))"
