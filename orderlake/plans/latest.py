"""Maintaining the current-orders table from landed day folders.

Each call merges the landed days in a range into the stored table keyed by
order id: a row from a later landing day replaces the stored version, and the
merged table is committed as a new version, so readers see either the old or
the new table. If the table holds rows of the merged days already, days that would not change it are left out, and if
that is all of them, nothing is written. So merging the same days again leaves the table as it is, and
merging day by day or in one call gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.latest import latest_orders, merge_latest
from orderlake.schema import LOG_COLUMNS
from orderlake.sources import warehouse
from orderlake.sources.landing import read_days
from orderlake.sources.order_log import type_order_log

TABLE = "current_orders"


def merge_landed_days(
    spark: SparkSession,
    log_root: str,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Merge the landed days in ``[start, end]`` into the current-orders table; return it."""
    landed = type_order_log(read_days(spark, log_root, start, end)).filter(F.col("order_id").isNotNull())
    if not warehouse.require_table_before(spark, root, TABLE, start):
        warehouse.write_table(latest_orders(landed), root, TABLE)
        return warehouse.read_table(spark, root, TABLE)
    current = warehouse.read_table(spark, root, TABLE)
    merged_before = current
    if start is not None:
        merged_before = merged_before.filter(F.col("log_date") >= F.lit(start).cast("date"))
    if end is not None:
        merged_before = merged_before.filter(F.col("log_date") <= F.lit(end).cast("date"))
    # Days new to the table need no comparison with it. The merge finds the latest row of each order, so it takes all landed rows.
    if not merged_before.isEmpty():
        days = _changed_days(merged_before, latest_orders(landed))
        landed = landed.filter(F.col("log_date").isin(days) | F.col("log_date").isNull()) if days else landed.limit(0)
    if not landed.isEmpty():
        warehouse.write_table(merge_latest(current, landed), root, TABLE)
    return warehouse.read_table(spark, root, TABLE)


def _changed_days(current: DataFrame, newest: DataFrame) -> list[dt.date | None]:
    """Landing days whose rows in ``newest`` are not exactly the ones in ``current``.

    Days are compared by their number of rows and the sum of the rows' hashes, so no row is moved.
    """
    def digest(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("log_date").agg(F.struct(
            F.count(F.lit(1)), *[F.sum(F.xxhash64(F.lit(seed), *LOG_COLUMNS).cast("decimal(20,0)")) for seed in (1, 2)]).alias(name))

    stored = digest(current, "_stored").withColumnRenamed("log_date", "_day")
    compared = digest(newest, "_new").join(stored, F.col("log_date").eqNullSafe(F.col("_day")), "left")
    # One value per calendar day at most.
    return [row.log_date for row in compared.filter(~F.col("_new").eqNullSafe(F.col("_stored"))).select("log_date").collect()]
