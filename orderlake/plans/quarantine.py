"""Quarantine: split the landed log into clean typed rows and rejected rows.

Every landed row is checked once against the twelve rules of the raw log's
column dictionary. Rows breaking none are written typed, exactly as the
typed log reader produces them; the others are written with their original
text and the list of rules they break. Each input row lands in exactly one
of the two outputs. The rules look at single rows, so each output is one scan
that types each text once; nothing is shuffled or cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.quality import RULES, keep_rows, quarantine_reasons, rule_flags
from orderlake.schema import LOG_COLUMNS, ORDER_COLUMNS


def split_order_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean rows, typed, and the rejected rows with their reasons."""
    clean = keep_rows(rule_flags(raw), ~F.greatest(*RULES)).select(
        *[F.col(f"t_{c}").alias(c) for c in ORDER_COLUMNS], "log_date")
    rejected = keep_rows(quarantine_reasons(raw), F.greatest(*RULES)).select(*LOG_COLUMNS, "reasons")
    return clean, rejected


def quarantine_order_log(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean typed rows to ``clean_path`` and rejected rows to ``quarantine_path``."""
    clean, rejected = split_order_log(raw)
    clean.write.mode("errorifexists").parquet(clean_path)
    rejected.write.mode("errorifexists").parquet(quarantine_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).select(*LOG_COLUMNS, "reasons")
