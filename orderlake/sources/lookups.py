"""The address and product lookups that orders draw from.

Both are keyed tables (``address_id``, ``product_id``). They can be read from
Parquet or, as the store keeps them, from a relational database over JDBC, in
one read per table with only the needed columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ADDRESS_SCHEMA = T.StructType([
    T.StructField("address_id", T.StringType(), True),
    T.StructField("province", T.StringType(), True),
    T.StructField("district", T.StringType(), True),
    T.StructField("ward", T.StringType(), True),
    T.StructField("price", T.DecimalType(14, 2), True),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("sub_category", T.StringType(), True),
    T.StructField("product_name", T.StringType(), True),
    T.StructField("buying_price", T.DecimalType(14, 2), True),
    T.StructField("selling_price", T.DecimalType(14, 2), True),
])


def read_address(spark: SparkSession, path: str) -> DataFrame:
    """The address lookup from Parquet, with its declared schema."""
    return spark.read.schema(ADDRESS_SCHEMA).parquet(path)


def read_product(spark: SparkSession, path: str) -> DataFrame:
    """The product catalog from Parquet, with its declared schema."""
    return spark.read.schema(PRODUCT_SCHEMA).parquet(path)


def read_lookup_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 1,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Chosen columns of a lookup table from a database, in one read.

    Credentials belong in ``properties`` supplied by the caller. Large tables can
    be read in parallel by giving an integer ``partition_column`` with bounds.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(num_partitions)))
    return reader.load().select(*columns)
