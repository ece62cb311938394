"""Maintaining the customer history table from landed day folders.

Each merge reads the newly landed days, finds the customers they touch, and
replaces only those customers' versions: their history is recomputed from
all their landed rows (a semi-join on customer id prunes everyone else),
which opens new versions and closes the previous ones exactly, even when a
re-landed or late row falls inside an earlier version. Customers the new
days do not touch keep their versions unchanged. The merged table is
committed as a new version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.identity import customer_history
from orderlake.sources import warehouse
from orderlake.sources.landing import read_days
from orderlake.sources.order_log import read_raw_log, type_order_log

TABLE = "customer_history"


def merge_history_days(
    spark: SparkSession,
    log_root: str,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Merge the landed days in ``[start, end]`` into the customer history; return it."""
    landed = read_raw_log(spark, log_root)
    if not warehouse.require_table_before(spark, root, TABLE, start):
        merged = customer_history(type_order_log(landed.filter(_up_to(end))))
    else:
        new_days = type_order_log(read_days(spark, log_root, start, end))
        touched = (new_days.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
                   .select("customer_id").distinct())
        kept = warehouse.read_table(spark, root, TABLE).join(touched, "customer_id", "left_anti")
        # All landed rows, also later ones: a re-merged early day must not cut a history short.
        rows = type_order_log(landed.join(touched, "customer_id", "left_semi"))
        merged = kept.unionByName(customer_history(rows))
    warehouse.write_table(merged, root, TABLE)
    return warehouse.read_table(spark, root, TABLE)


def _up_to(end: dt.date | str | None):
    if end is None:
        return F.lit(True)
    day = dt.date.fromisoformat(end) if isinstance(end, str) else end
    return F.col("log_date") <= F.lit(day)
