"""Registering tables by name in the session catalog.

Tables are external: the catalog records a location and schema, the data
stays where it was written. The landed log is registered as a table
partitioned by ``log_date``; partitions are discovered from the day folders,
so folders landed since an earlier registration are picked up on the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schema import RAW_LOG_SCHEMA
from orderlake.sources.lookups import ADDRESS_SCHEMA, PRODUCT_SCHEMA


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_parquet(
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    schema=None,
    partition_by: list[str] | None = None,
) -> str:
    """Register (or re-register) a Parquet folder as ``database.name``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    if schema is None:
        schema = spark.read.parquet(path).schema
    partition_sql = ""
    if partition_by:
        partition_sql = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {qualified} ({_ddl(schema)}) USING parquet{partition_sql} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(f"{database}.{name}")
    spark.catalog.refreshTable(f"{database}.{name}")
    return f"{database}.{name}"


def register_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Let ``database.name`` show the rows of ``query``, instead of what it showed before."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {query}")


def register_landing(
    spark: SparkSession,
    database: str,
    log_root: str,
    address_path: str,
    product_path: str,
) -> DataFrame:
    """Register the landed log and the two lookups; report what the catalog sees.

    Returns ``table_name, row_count, partitions``: rows counted through the
    registered name, and the number of distinct ``log_date`` partitions for the
    log (0 for the lookups).
    """
    register_parquet(spark, database, "order_log", log_root, RAW_LOG_SCHEMA, ["log_date"])
    register_parquet(spark, database, "address", address_path, ADDRESS_SCHEMA)
    register_parquet(spark, database, "product", product_path, PRODUCT_SCHEMA)
    log = spark.table(f"`{database}`.`order_log`")
    parts = (log.agg(F.lit("order_log").alias("table_name"), F.count("*").alias("row_count"),
                     F.count_distinct("log_date").alias("partitions")))
    lookups = [
        spark.table(f"`{database}`.`{t}`").agg(
            F.lit(t).alias("table_name"), F.count("*").alias("row_count"),
            F.lit(0).cast("bigint").alias("partitions"))
        for t in ("address", "product")
    ]
    return parts.unionByName(lookups[0]).unionByName(lookups[1])
