"""Store the sales cube, so that charts read a few rows instead of the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.cube import CUBE_COLUMNS, sales_cube
from orderlake.sources import warehouse
from orderlake.sources.catalog import register_view
from orderlake.sources.order_log import read_order_log

TABLE = "sales_cube"


def build_sales_cube(spark: SparkSession, log_path: str, root: str, database: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Write the cube as a warehouse table, register it as ``database.sales_cube`` and return it by that name.

    Rows are sorted by level inside each file, so a chart's filter on levels skips most of them.
    """
    levels = ["time_level", "place_level", "product_level", "age_level"]
    warehouse.write_table(sales_cube(read_order_log(spark, log_path), as_of), root, TABLE, sort_by=levels)
    register_view(spark, database, TABLE, warehouse.committed_query(spark, root, TABLE, CUBE_COLUMNS))
    return spark.table(f"`{database}`.`{TABLE}`")
