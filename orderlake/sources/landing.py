"""Landing the raw log as one folder per day.

Day folders are Hive-style (``log_date=YYYY-MM-DD``), so a read of the root
gets ``log_date`` back as a column and filters on it prune whole folders.
Writes use dynamic partition overwrite: a run replaces exactly the days it
writes and leaves every other day's files untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schema import LOG_COLUMNS, ORDER_COLUMNS
from orderlake.sources.order_log import read_raw_log

# So many files a day, on average, are few enough to leave a stored log's rows where they are.
FILES_PER_DAY = 2


def stored_by_day(log: DataFrame) -> bool:
    """Whether the tasks that read ``log`` from storage hold few enough days to write them without a shuffle.

    That is so if the rows are stored in about the order they landed. Only their days are read. For a ``log``
    that takes more than a scan and a filter, this would repeat its work.
    """
    files = log.select("log_date", F.spark_partition_id().alias("_task")).distinct().groupBy("log_date").count()
    days, written = files.agg(F.count(F.lit(1)), F.sum("count")).first()
    return days > 0 and written <= FILES_PER_DAY * days


def land_days(log: DataFrame, root: str, by_day: bool = False) -> None:
    """Write a raw log (text columns plus ``log_date``) as day folders.

    Rows are clustered by day before the write so each day's folder gets few,
    well-filled files instead of one small file per task. The rebalance hint
    (rather than a plain repartition) lets adaptive execution split a very busy
    day over several tasks instead of sending all of it to one. ``by_day`` tells that
    the tasks hold few days each already (see ``stored_by_day``); then nothing is shuffled.
    """
    rows = log.select(*LOG_COLUMNS)
    clustered = rows if by_day else rows.hint("rebalance", "log_date")
    (clustered.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd")
     .partitionBy("log_date")
     .parquet(root))


def read_days(
    spark: SparkSession,
    root: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Landed rows with ``start <= log_date <= end`` (either bound optional).

    The bounds become partition filters, so only those day folders are read.
    """
    raw = read_raw_log(spark, root)
    if start is not None:
        raw = raw.filter(F.col("log_date") >= F.lit(_as_date(start)))
    if end is not None:
        raw = raw.filter(F.col("log_date") <= F.lit(_as_date(end)))
    return raw


def rewrite_days_distinct(
    spark: SparkSession,
    root: str,
    start: dt.date | str,
    end: dt.date | str,
    staging: str,
) -> DataFrame:
    """Rewrite the landed days in ``[start, end]`` with their distinct rows.

    Exact repeats within a day (all columns equal, NULLs equal) are kept once;
    days outside the range are not touched, and a day without rows stays
    absent. The distinct rows go to ``staging`` first, so the overwrite never
    reads the folders it replaces and a failure before the swap leaves the
    landed days as they were. Returns the whole landed log read back.
    """
    days = read_days(spark, root, start, end)
    # distinct over all columns including log_date keeps the dedup within a day
    # and lets partial aggregation collapse repeats before the shuffle.
    days.distinct().write.mode("errorifexists").parquet(staging)
    land_days(spark.read.schema(days.schema).parquet(staging), root)
    return read_raw_log(spark, root)


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


__all__ = ["land_days", "read_days", "rewrite_days_distinct", "stored_by_day", "ORDER_COLUMNS"]
