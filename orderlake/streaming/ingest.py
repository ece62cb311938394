"""Structured Streaming over landed day folders.

The landed log is read as a file stream: each new day folder is picked up by
the next micro-batch, typed with the same strict rules as the batch reader.
Progress (which files were read) lives in the query's
checkpoint folder, so a stopped query restarts where it left off; sinks are
idempotent per micro-batch, so a batch replayed after a failure writes the
same files again instead of adding rows twice.

* ``ingest_fact_stream`` appends typed fact rows through Spark's file sink,
  whose commit log makes each row appear exactly once for readers.
* ``run_profit_customer_stream`` writes each batch's totals per (report_date, customer_id) to
  the batch's own folder; the current table adds up all batches. So a late row counts in the group it belongs
  to, and the stream keeps no state that would grow with the log. The daily overview is derived
  from it: distinct customers per day are the customer groups of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import insights
from orderlake.schema import FACT_COLUMNS, RAW_LOG_SCHEMA, TOTAL
from orderlake.sources.order_log import type_order_log

GROUP_KEYS = ["report_date", "customer_id"]
TOTALS = ["total_revenue", "total_cost", "total_profit"]
overview_from_groups = insights.overview_from_groups


def read_log_stream(spark: SparkSession, log_root: str, files_per_batch: int | None = None) -> DataFrame:
    """The landed log as a stream of typed rows, oldest files first."""
    reader = spark.readStream.schema(RAW_LOG_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return type_order_log(reader.parquet(log_root))


def ingest_fact_stream(
    spark: SparkSession, log_root: str, fact_path: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Append every newly landed row, typed and projected to the fact, to ``fact_path``.

    Runs until all files available at start are processed, then stops; run it
    again (same checkpoint) to pick up days landed since.
    """
    query = (read_log_stream(spark, log_root, files_per_batch)
             .select(*FACT_COLUMNS)
             .writeStream.format("parquet")
             .option("path", fact_path)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_ingested_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact as committed by the stream (uncommitted files are ignored)."""
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


def run_profit_customer_stream(
    spark: SparkSession, log_root: str, out_root: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Maintain per-day, per-customer totals from the landed log stream."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch harmless.
        insights.profit_customer(batch).write.mode("overwrite").parquet(f"{out_root}/totals/batch={batch_id}")

    query = (read_log_stream(spark, log_root, files_per_batch)
             .writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_profit_customer(spark: SparkSession, out_root: str) -> DataFrame:
    """The totals of every (report_date, customer_id) group over all batches."""
    return (spark.read.parquet(f"{out_root}/totals").groupBy(*GROUP_KEYS)
            .agg(F.sum("num_order_id").alias("num_order_id"), *[F.sum(c).cast(TOTAL).alias(c) for c in TOTALS]))
