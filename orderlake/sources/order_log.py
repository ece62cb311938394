"""The raw order log: reading it and typing it.

The log lands as nullable text, one folder per landing day (``log_date``). It
is read with a declared schema, never an inferred one, so a day folder with an
odd footer cannot change the table's types, and columns the query does not
use are pruned at the Parquet scan.

``type_order_log`` turns the text into typed columns with the strict rules of
``orderlake.functions.parsing``: unreadable text becomes NULL and every row is
kept, repeats included. Text columns stay exactly as landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.parsing import strict_date, strict_decimal, strict_int, strict_timestamp
from orderlake.schema import LOG_COLUMNS, RAW_LOG_SCHEMA, TYPED_COLUMN_TYPES


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """All landed days of the raw log as one text table, repeats kept.

    ``path`` is either the landing root holding ``log_date=YYYY-MM-DD`` day
    folders, or a Parquet file or folder whose rows carry ``log_date`` as a
    column. Reading the root (not ``root/*``) keeps ``log_date`` as a
    partition column, so filters on it prune whole day folders.
    """
    return spark.read.schema(RAW_LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)


def typed_columns() -> dict[str, object]:
    """Typed expression for each log column, in log order."""
    exprs = {}
    for name in LOG_COLUMNS:
        kind = TYPED_COLUMN_TYPES.get(name)
        col = F.col(name)
        if name == "log_date" or kind is None:
            exprs[name] = col
        elif name in ("order_date", "ship_date"):
            exprs[name] = strict_timestamp(col)
        elif name == "birth_date":
            exprs[name] = strict_date(col)
        elif name == "product_number":
            exprs[name] = strict_int(col)
        else:
            exprs[name] = strict_decimal(col, kind.precision, kind.scale)
    return exprs


def type_order_log(raw: DataFrame) -> DataFrame:
    """Type a raw log: timestamps, dates, ints and decimals; bad text to NULL."""
    return raw.select(*[expr.alias(name) for name, expr in typed_columns().items()])


def decimal_text(c) -> object:
    """Plain decimal text with trailing zeros dropped to one decimal place (``125000.0``)."""
    stripped = F.regexp_replace(c.cast("string"), r"0+$", "")
    return F.regexp_replace(stripped, r"\.$", ".0")


def encode_order_log(typed: DataFrame) -> DataFrame:
    """Lay typed orders out as the landed text columns, in landing order.

    Times print as ``yyyy-MM-dd HH:mm:ss`` and dates as ``yyyy-MM-dd`` (plain
    casts, which unlike ``date_format`` never move a time-zone gap), decimals
    as plain text without trailing zeros, quantities as integers. Reading the
    result back with ``type_order_log`` gives the same values.
    """
    exprs = []
    for name in LOG_COLUMNS:
        kind = TYPED_COLUMN_TYPES.get(name)
        col = F.col(name)
        if name == "log_date" or kind is None:
            exprs.append(col)
        elif name == "ship_cost":
            exprs.append(F.when(col == F.floor(col), col.cast("long").cast("string"))
                         .otherwise(decimal_text(col)).alias(name))
        elif name in ("order_date", "ship_date", "birth_date", "product_number"):
            exprs.append(col.cast("string").alias(name))
        else:
            exprs.append(decimal_text(col).alias(name))
    return typed.select(*exprs)


def read_order_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed log: every landed row, typed, repeats kept."""
    return type_order_log(read_raw_log(spark, path))


# DuckDB statement giving the same typed log from a view named order_log, for
# checking the Spark typing independently. Other checks build on it.
TYPED_LOG_SQL = r"""
SELECT
  order_id,
  CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS order_date,
  CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(ship_date, '%Y-%m-%d %H:%M:%S') END AS ship_date,
  customer_id, customer_name,
  CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(birth_date AS DATE) END AS birth_date,
  phone_number, address_id, province, district, ward,
  CASE WHEN regexp_full_match(ship_cost, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
       THEN TRY_CAST(trim(ship_cost) AS DECIMAL(14,2)) END AS ship_cost,
  product_id, category, sub_category, product_name,
  CASE WHEN regexp_full_match(buying_price, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
       THEN TRY_CAST(trim(buying_price) AS DECIMAL(14,2)) END AS buying_price,
  CASE WHEN regexp_full_match(selling_price, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
       THEN TRY_CAST(trim(selling_price) AS DECIMAL(14,2)) END AS selling_price,
  CASE WHEN regexp_full_match(product_number, '-?[0-9]+')
       THEN TRY_CAST(product_number AS INTEGER) END AS product_number,
  CASE WHEN regexp_full_match(revenue, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
       THEN TRY_CAST(trim(revenue) AS DECIMAL(20,4)) END AS revenue,
  CASE WHEN regexp_full_match(cost, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
       THEN TRY_CAST(trim(cost) AS DECIMAL(20,4)) END AS cost,
  CASE WHEN regexp_full_match(discount, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
       THEN TRY_CAST(trim(discount) AS DECIMAL(3,2)) END AS discount,
  CASE WHEN regexp_full_match(profit, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
       THEN TRY_CAST(trim(profit) AS DECIMAL(20,4)) END AS profit,
  log_date
FROM order_log
"""
