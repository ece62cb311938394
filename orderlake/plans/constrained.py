"""The star schema as its diagram declares it: unique keys that every order finds.

The plain star tables keep whatever was landed, so a customer with two
phone numbers has two rows and doubles their orders in a join. This job decides instead: one row per
order, one version per customer, product and address. Rows without a key are
written apart, with the names of the missing keys, so that nothing disappears unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators import quality, star
from orderlake.operators.latest import latest_orders
from orderlake.operators.sql_base import with_star
from orderlake.plans.warehouse import PARTITIONS, SORTS, TABLE_COLUMNS, read_star, stored_fact
from orderlake.schema import DIMENSIONS, LOG_COLUMNS, STAR_TABLES
from orderlake.session import checkpoint_root
from orderlake.sources import warehouse
from orderlake.sources.order_log import read_order_log

KEYS = ["order_id", "customer_id", "product_id", "address_id"]
REJECTED = "rejected_order"
CONSTRAINED_COLUMNS = [
    "order_id", "order_date", "ship_date", "customer_id", "customer_name", "birth_date", "phone_number",
    "address_id", "province", "district", "ward", "ship_cost", "product_id", "category", "sub_category", "product_name",
    "product_number", "revenue", "cost", "discount", "profit",
]


class BrokenKeys(ValueError):
    """A key is NULL or repeated, or an order finds no row of a dimension."""


def _tidy(key: str) -> Column:
    """A key without spaces around it; an empty one is NULL."""
    return F.nullif(F.trim(F.col(key)), F.lit(""))


def rejected_rows(typed: DataFrame) -> DataFrame:
    """Landed rows that lack a key, unchanged, with the names of the ``missing_keys``."""
    missing = F.array_compact(F.array(*[F.when(_tidy(key).isNull(), F.lit(key)) for key in KEYS]))
    return typed.withColumn("missing_keys", missing).filter(F.size("missing_keys") > 0)


def kept_orders(typed: DataFrame) -> DataFrame:
    """One row per order id among rows with all keys: the latest landed, then the greatest."""
    tidy = typed.select(*[_tidy(name).alias(name) if name in KEYS else F.col(name) for name in LOG_COLUMNS])
    return latest_orders(tidy.dropna(subset=KEYS))


def current_attributes(orders: DataFrame, dimension: str) -> DataFrame:
    """One row per key of a dimension, with all attributes from its latest order."""
    key, attributes = DIMENSIONS[dimension]
    # Spark keeps one row per key and task before the shuffle, so the walk-in account stays small.
    latest = Window.partitionBy(key).orderBy(F.col("order_date").desc_nulls_last(), F.col("order_id").desc())
    return orders.withColumn("_rank", F.row_number().over(latest)).filter("_rank = 1").select(key, *attributes)


def replace_star_if_keys_hold(spark: SparkSession, root: str, frames: dict[str, DataFrame]) -> None:
    """Write ``frames`` as new versions, check the star tables' keys in them, then commit all at once.

    Raises ``BrokenKeys`` and replaces no table if a key is NULL or repeated,
    or an order finds no customer, product or address.
    """
    versions = {name: warehouse.write_version(frame, root, name, PARTITIONS.get(name), SORTS.get(name)) for name, frame in frames.items()}
    written = {name: spark.read.parquet(f"{warehouse.table_path(root, name)}/v={versions[name]}").select(*TABLE_COLUMNS[name])
               for name in STAR_TABLES}
    own = quality.check_primary_keys(written).select(F.concat_ws(" ", "table_name", "check").alias("rule"), "violations")
    found = quality.check_foreign_keys(written["dim_order"], written).select(F.concat(F.lit("dim_order without "), "key").alias("rule"), "violations")
    broken = own.unionByName(found).filter("violations > 0").collect()
    if broken:
        raise BrokenKeys("; ".join(f"{row.rule}: {row.violations}" for row in broken))
    warehouse.commit_tables(spark, root, {name: (None, [warehouse.Segment(version)]) for name, version in versions.items()})


def build_constrained_star(spark: SparkSession, log_path: str, root: str) -> DataFrame:
    """Build the four star tables and the rejected rows under ``root``; return every kept order with its attributes."""
    typed = read_order_log(spark, log_path)
    checkpoint_root(spark)
    orders = kept_orders(typed).checkpoint()
    frames = {f"dim_{dimension}": current_attributes(orders, dimension) for dimension in DIMENSIONS}
    replace_star_if_keys_hold(spark, root, frames | {"dim_order": stored_fact(orders), REJECTED: rejected_rows(typed)})
    return star.star_join(read_star(spark, root), "inner").select(*CONSTRAINED_COLUMNS)


def _latest_sql(dimension: str) -> str:
    key, attributes = DIMENSIONS[dimension]
    return (f"(SELECT {key}, {', '.join(attributes)} FROM kept "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY order_date DESC NULLS LAST, order_id DESC) = 1)")


_TIDY_SQL = ", ".join(f"nullif(trim({key}, ' '), '') AS {key}" for key in KEYS)
_NEWEST_SQL = ", ".join(f"{name} DESC NULLS LAST" for name in ["log_date", *LOG_COLUMNS])
CONSTRAINED_STAR_SQL = with_star(
    f"""
SELECT k.order_id, k.order_date, k.ship_date, k.customer_id, c.customer_name, c.birth_date, c.phone_number,
       k.address_id, a.province, a.district, a.ward, a.ship_cost, k.product_id, p.category, p.sub_category, p.product_name,
       k.product_number, k.revenue, k.cost, k.discount, k.profit
FROM kept k
JOIN {_latest_sql("customer")} c ON c.customer_id = k.customer_id
JOIN {_latest_sql("address")} a ON a.address_id = k.address_id
JOIN {_latest_sql("product")} p ON p.product_id = k.product_id
""",
    f"""tidy AS (SELECT * REPLACE ({_TIDY_SQL}) FROM typed),
kept AS (
  SELECT * FROM tidy
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND address_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_NEWEST_SQL}) = 1
)""")
