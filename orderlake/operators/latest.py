"""The current-orders table: one row per order id, from its latest landing.

The latest version is the first row per id in the order (log_date, then
every other column, descending). The order is total, so the pick is
deterministic: on the same day the greatest row wins, and merging a day once,
twice, or as part of a bulk load gives the same table.

Most ids land once, and their rows need no comparison. So the ids are counted
first, by a hash alone, and only rows of repeated ids are shuffled whole. For
these, Spark plans ``row_number() = 1`` with a partial WindowGroupLimit: each task
keeps one row per id before the shuffle, so a frequently re-landed id never
gathers all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.sql_base import with_star
from orderlake.schema import LOG_COLUMNS
from orderlake.session import checkpoint_root

# Up to so many repeated ids are sent to every task (some 300 MB there); with more, all rows are shuffled.
SENT_IDS = 4_000_000


def latest_orders(typed: DataFrame, sent_ids: int = SENT_IDS) -> DataFrame:
    """Each order id's row from its latest log_date."""
    rows = typed.filter(F.col("order_id").isNotNull()).select(*LOG_COLUMNS)
    checkpoint_root(typed.sparkSession)
    # Two ids with the same hash only count as repeated; the comparison is by the id itself.
    repeated = (rows.groupBy(F.xxhash64("order_id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
                .filter(F.col("_rows") > 1).select("_id").checkpoint())
    if repeated.count() > sent_ids:
        return _first_versions(rows)
    same_id = F.xxhash64(rows["order_id"]) == F.col("_id")
    return (rows.join(F.broadcast(repeated), same_id, "left_anti")
            .unionByName(_first_versions(rows.join(F.broadcast(repeated), same_id, "left_semi"))))


def _first_versions(rows: DataFrame) -> DataFrame:
    rest = [c for c in LOG_COLUMNS if c not in ("order_id", "log_date")]
    order = Window.partitionBy("order_id").orderBy(
        F.col("log_date").desc(), *[F.col(c).desc_nulls_last() for c in rest])
    return rows.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1).select(*LOG_COLUMNS)


def merge_latest(current: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge newly landed typed rows into a current-orders table.

    A row replaces the current one when its log_date is later; re-merging rows
    already merged leaves the table unchanged.
    """
    return latest_orders(current.select(*LOG_COLUMNS).unionByName(landed.select(*LOG_COLUMNS)))


LATEST_ORDER_IDS_SQL = with_star("""
SELECT order_id, max(log_date) AS log_date FROM typed WHERE order_id IS NOT NULL GROUP BY 1
""")
