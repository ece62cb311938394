"""Blank the personal data of customers who have not been seen for long.

Works on the landed log itself, since every table is rebuilt from it. An
inactive customer has no row since the cutoff, so only older day folders can hold
something to blank, and only those that do are written again. Rows are never
dropped and ids stay, so counts and totals don't change.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.star import dim_customer
from orderlake.schema import LOG_COLUMNS
from orderlake.sources import warehouse
from orderlake.sources.landing import land_days, read_days
from orderlake.sources.order_log import read_order_log, read_raw_log

PERSONAL = ["customer_name", "birth_date", "phone_number"]


def blank_inactive(old: DataFrame, inactive: DataFrame) -> DataFrame:
    """``old`` rows, without personal data if their customer is among the distinct ids ``inactive``.

    A row without a customer id belongs to nobody active, so it is blanked.
    """
    known = inactive.select(F.col("customer_id").alias("_inactive"))
    joined = old.join(known, F.col("customer_id") == F.col("_inactive"), "left")
    kept = F.col("customer_id").isNotNull() & F.col("_inactive").isNull()
    blanked = {name: F.when(kept, F.col(name)).alias(name) for name in PERSONAL}
    return joined.select(*[blanked.get(name, F.col(name)) for name in LOG_COLUMNS])


def anonymise_inactive_customers(spark: SparkSession, log_root: str, root: str, staging: str, as_of: dt.date,
                                 keep_days: int = 365) -> DataFrame:
    """Blank customers whose last landing is more than ``keep_days`` days before ``as_of``.

    Day folders under ``log_root`` with something to blank are replaced, all others stay
    as they are; then the customer dimension under ``root`` is rebuilt from the
    log. The new rows go to ``staging`` first, so a failure before the swap changes nothing. A
    run that stops during the swap leaves each day either old or blanked, and a rerun ends the job; running it
    twice changes nothing more. Earlier versions of the dimension, and the staged rows, stay in storage until they
    are expired there. Returns the whole landed log read back.
    """
    first_kept = as_of - dt.timedelta(days=keep_days)
    active = read_days(spark, log_root, start=first_kept).select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    old = read_days(spark, log_root, end=first_kept - dt.timedelta(days=1))
    named = old.filter(F.coalesce(*PERSONAL).isNotNull())
    # Customers who still have something to blank, and where. After the first run these are few, unlike the active ones.
    found = named.join(active, "customer_id", "left_anti").select("customer_id", "log_date").distinct().persist(StorageLevel.DISK_ONLY)
    try:
        # One value per calendar day at most.
        days = [row.log_date for row in found.select("log_date").distinct().collect()]
        if days:
            inactive = found.select("customer_id").dropna().distinct()
            blank_inactive(old.filter(F.col("log_date").isin(days)), inactive).write.mode("errorifexists").parquet(staging)
    finally:
        found.unpersist()
    if days:
        land_days(spark.read.schema(old.schema).parquet(staging), log_root)
    warehouse.write_table(dim_customer(read_order_log(spark, log_root)), root, "dim_customer")
    return read_raw_log(spark, log_root)


_BLANKED = ", ".join(f"CASE WHEN datediff('day', last_seen, DATE '2024-12-31') <= 365 THEN {name} END AS {name}" for name in PERSONAL)
ANONYMISED_LOG_SQL = f"""
SELECT * EXCLUDE (last_seen) REPLACE ({_BLANKED}) FROM (
  SELECT *, CASE WHEN customer_id IS NULL THEN log_date ELSE max(log_date) OVER (PARTITION BY customer_id) END AS last_seen
  FROM order_log)
"""
