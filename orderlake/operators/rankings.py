"""Top-k rankings of customers, products and categories.

Ranking is done as ``orderBy(...).limit(k)``, which Spark plans as a
TakeOrderedAndProject: every task keeps only its own best k rows, so at most
k rows per task cross the network whatever the table size. Ranks are then
numbered on those k rows. Per-group top-n (products within a category) uses a
``row_number`` filter, which Spark turns into a partial WindowGroupLimit
before the shuffle, again keeping n rows per group and task.

Ties break on the ascending id (code-point order, which is how Spark compares
strings), so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.aggregates import total, units
from orderlake.operators.sql_base import with_star
from orderlake.operators.star import join_dimension


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows by ``order``, with ``rank`` 1..k in front of ``columns``."""
    best = df.orderBy(*order).limit(k)
    # The window sees at most k rows, so a single partition is fine here.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns)


def top_customers_by_purchase(fact: DataFrame, k: int = 10) -> DataFrame:
    per_customer = (fact.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.max("revenue").alias("max_order_revenue"), total("revenue")))
    order = [F.col("max_order_revenue").desc_nulls_last(), F.col("customer_id").asc()]
    return top_k(per_customer, order, k, ["customer_id", "max_order_revenue", "total_revenue"])


def top_customers_by_frequency(fact: DataFrame, k: int = 10) -> DataFrame:
    per_customer = (fact.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("num_orders")))
    order = [F.col("num_orders").desc(), F.col("customer_id").asc()]
    return top_k(per_customer, order, k, ["customer_id", "num_orders"])


def top_customers_by_units(fact: DataFrame, k: int = 10) -> DataFrame:
    per_customer = (fact.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(units()))
    order = [F.col("units").desc_nulls_last(), F.col("customer_id").asc()]
    return top_k(per_customer, order, k, ["customer_id", "units"])


def _per_product(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(total("profit"), total("revenue"), units(), F.count(F.lit(1)).alias("orders")))


def top_products(fact: DataFrame, k: int = 10, by: str = "profit") -> DataFrame:
    """Products with the highest total profit (or ``by="revenue"``)."""
    key = f"total_{by}"
    order = [F.col(key).desc_nulls_last(), F.col("product_id").asc()]
    return top_k(_per_product(fact), order, k, ["product_id", "total_profit", "total_revenue", "units"])


def best_selling_products(fact: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("units").desc_nulls_last(), F.col("product_id").asc()]
    return top_k(_per_product(fact), order, k, ["product_id", "units", "orders"])


def least_bought_products(fact: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Catalog products with the fewest units sold; never-sold products count 0.

    The fact is first reduced to one row per product id (partial aggregation),
    so the join with the catalog moves one row per product, not per order.
    """
    sold = fact.groupBy("product_id").agg(F.sum("product_number").alias("_units"))
    per_product = (catalog.select("product_id")
                   .join(sold, "product_id", "left")
                   .select("product_id", F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("units")))
    order = [F.col("units").asc(), F.col("product_id").asc()]
    return top_k(per_product, order, k, ["product_id", "units"])


def popular_categories(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units and order counts per category, ranked by units (ties share a rank)."""
    per_product = fact.groupBy("product_id").agg(units(alias="product_number"), F.count(F.lit(1)).alias("orders"))
    joined = join_dimension(per_product, products, "product", "left")
    per_category = joined.groupBy("category").agg(units(), F.sum("orders").alias("orders"))
    # One row per category: a small result, ranked in a single partition.
    rank = F.rank().over(Window.orderBy(F.col("units").desc_nulls_last())).cast("int")
    return per_category.select("category", "units", "orders", rank.alias("rank"))


def rank_products_in_category(typed: DataFrame, n: int = 3) -> DataFrame:
    """The n most profitable products within each landed category spelling."""
    per_product = (typed.filter(F.col("product_id").isNotNull())
                   .groupBy("category", "product_id").agg(total("profit")))
    w = Window.partitionBy("category").orderBy(F.col("total_profit").desc_nulls_last(), F.col("product_id").asc())
    return (per_product.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select("category", "rank", "product_id", "total_profit"))


def _rank_sql(inner: str, order: str, cols: str, k: int = 10) -> str:
    return with_star(f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {cols}
  FROM ({inner}) t
) WHERE rank <= {k}
""")


TOP_CUSTOMERS_BY_PURCHASE_SQL = _rank_sql(
    "SELECT customer_id, max(revenue) AS max_order_revenue, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue "
    "FROM fact WHERE customer_id IS NOT NULL GROUP BY 1",
    "max_order_revenue DESC NULLS LAST, customer_id ASC", "customer_id, max_order_revenue, total_revenue")
TOP_CUSTOMERS_BY_FREQUENCY_SQL = _rank_sql(
    "SELECT customer_id, count(*) AS num_orders FROM fact WHERE customer_id IS NOT NULL GROUP BY 1",
    "num_orders DESC, customer_id ASC", "customer_id, num_orders")
TOP_CUSTOMERS_BY_UNITS_SQL = _rank_sql(
    "SELECT customer_id, CAST(sum(product_number) AS BIGINT) AS units FROM fact "
    "WHERE customer_id IS NOT NULL GROUP BY 1",
    "units DESC NULLS LAST, customer_id ASC", "customer_id, units")
_PER_PRODUCT_SQL = (
    "SELECT product_id, CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit, "
    "CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(sum(product_number) AS BIGINT) AS units, "
    "count(*) AS orders FROM fact WHERE product_id IS NOT NULL GROUP BY 1")
TOP_PRODUCTS_SQL = _rank_sql(_PER_PRODUCT_SQL, "total_profit DESC NULLS LAST, product_id ASC",
                             "product_id, total_profit, total_revenue, units")
BEST_SELLING_PRODUCTS_SQL = _rank_sql(_PER_PRODUCT_SQL, "units DESC NULLS LAST, product_id ASC",
                                      "product_id, units, orders")
LEAST_BOUGHT_PRODUCTS_SQL = _rank_sql(
    "SELECT p.product_id, CAST(coalesce(s.units, 0) AS BIGINT) AS units FROM product p "
    "LEFT JOIN (SELECT product_id, sum(product_number) AS units FROM fact GROUP BY 1) s "
    "ON p.product_id = s.product_id",
    "units ASC, product_id ASC", "product_id, units")
POPULAR_CATEGORIES_SQL = with_star("""
SELECT category, units, orders, CAST(rank() OVER (ORDER BY units DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT p.category, CAST(sum(f.product_number) AS BIGINT) AS units, count(*) AS orders
      FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1) t
""")
RANK_PRODUCTS_IN_CATEGORY_SQL = with_star("""
SELECT category, rank, product_id, total_profit FROM (
  SELECT category, product_id, total_profit,
         CAST(row_number() OVER (PARTITION BY category ORDER BY total_profit DESC NULLS LAST, product_id) AS INTEGER) AS rank
  FROM (SELECT category, product_id, CAST(sum(profit) AS DECIMAL(38,4)) AS total_profit
        FROM typed WHERE product_id IS NOT NULL GROUP BY 1, 2) t
) WHERE rank <= 3
""")
