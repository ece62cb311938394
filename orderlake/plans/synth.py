"""Synthesizing a raw order log from the address and product lookups.

The store's test data generator, as a distributed Spark job: a date range
becomes days, days become 1-30 order slots, and each slot gets a product, a
customer (new, or a returning earlier one), times, quantity and discount.

Every random choice is a hash draw: the first 15 hex digits of
``md5(seed:tag:key)`` read as a number, taken modulo the range. A draw does
not depend on partitioning or execution order, so equal seeds give equal rows
on any cluster, and a lost task recomputes exactly the same rows.

Customers are the only sequential state: order k creates a new customer with
probability 1/2, else reuses one of the customers created before it. The
number of customers created before each order is a prefix sum, computed on
the per-day table (one row per day) plus a window within each day (at most 30
rows), never as a window over all orders. A customer's attributes are pure
functions of its index, so rows of the same customer always agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.ordering import with_global_position
from orderlake.schema import LOG_COLUMNS
from orderlake.sources.landing import land_days
from orderlake.sources.lookups import read_address, read_product
from orderlake.sources.order_log import decimal_text as _decimal_text
from orderlake.sources.order_log import read_raw_log

# Parts of customers' names: family, middle and given name are drawn one by one.
NAME_PARTS = {
    "family": ["Nguyễn", "Trần", "Lê", "Phạm", "Hoàng", "Vũ", "Đặng", "Bùi", "Đỗ", "Ngô"],
    "middle": ["Thị", "Văn", "Minh", "Thanh", "Ngọc", "Quốc", "Thu", "Gia"],
    "given": ["An", "Bình", "Chi", "Dũng", "Hà", "Hương", "Khánh", "Lan", "Nam", "Phúc", "Quỳnh", "Sơn", "Trang", "Tuấn", "Vy"],
}
# Discount levels and their weights out of 100.
DISCOUNT_WEIGHTS = [("0.00", 65), ("0.05", 20), ("0.10", 10), ("0.15", 5)]
ORDERS_PER_DAY = (1, 30)
QUANTITY = (1, 20)
SHIP_DAYS = (1, 3)
BIRTH_YEARS_BACK = (18, 70)
# Millisecond bases of the 13-digit id prefixes; adding the row index keeps ids unique.
ORDER_ID_BASE = 1_713_000_000_000
CUSTOMER_ID_BASE = 1_714_500_000_000
DEFAULT_START, DEFAULT_END = dt.date(2024, 4, 1), dt.date(2024, 4, 30)


def draw(seed: int, tag: str, key: Column) -> Column:
    """A deterministic 60-bit draw for ``key`` under ``seed`` and ``tag``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def uniform(seed: int, tag: str, key: Column, lo: int, hi: int) -> Column:
    """A draw in ``lo..hi`` inclusive."""
    return (F.lit(lo) + draw(seed, tag, key) % (hi - lo + 1)).cast("int")


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``; empty when start is later."""
    days = max(0, (end - start).days + 1)
    return spark.range(days).select(F.col("id").alias("day_index"),
                                    F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))


def order_slots(days: DataFrame, seed: int) -> DataFrame:
    """Expand each day into 1-30 orders with a global ``order_index``."""
    lo, hi = ORDERS_PER_DAY
    per_day = days.withColumn("_orders", uniform(seed, "orders", F.col("day_index"), lo, hi))
    # One row per day: a window over days is small.
    before = Window.orderBy("day_index").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_first", F.coalesce(F.sum("_orders").over(before), F.lit(0)))
    return per_day.select("day_index", "day", F.posexplode(F.sequence(F.lit(1), F.col("_orders"))).alias(
        "slot", "_one"), "_first").select(
        "day_index", "day", "slot", (F.col("_first") + F.col("slot")).cast("long").alias("order_index"))


def assign_customers(slots: DataFrame, seed: int, p_new_percent: int = 50) -> DataFrame:
    """Add ``customer_index``: the first order and about half of the rest create one."""
    is_new = ((F.col("order_index") == 0)
              | (draw(seed, "new-customer", F.col("order_index")) % 100 < p_new_percent)).cast("int")
    flagged = slots.withColumn("_new", is_new)
    per_day = flagged.groupBy("day_index").agg(F.sum("_new").alias("_new_in_day"))
    before = Window.orderBy("day_index").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select("day_index", F.coalesce(F.sum("_new_in_day").over(before), F.lit(0)).alias("_day_base"))
    within = Window.partitionBy("day_index").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    known = (flagged.join(F.broadcast(per_day), "day_index")
             .withColumn("_existing", F.col("_day_base") + F.coalesce(F.sum("_new").over(within), F.lit(0))))
    pick = draw(seed, "returning-customer", F.col("order_index")) % F.col("_existing")
    return (known.withColumn("customer_index",
                             F.when(F.col("_new") == 1, F.col("_existing")).otherwise(pick).cast("long"))
            .drop("_new", "_day_base", "_existing"))


def _indexed(lookup: DataFrame, key: str) -> DataFrame:
    """The lookup with a 0-based ``_index`` in key order."""
    return with_global_position(lookup, [F.col(key).asc()]).withColumn("_index", F.col("_position") - 1) \
        .drop("_position")


def _id(base: int, index: Column, seed: int, tag: str) -> Column:
    return F.concat_ws("_", (F.lit(base) + index).cast("string"),
                       uniform(seed, tag, index, 10000, 99999).cast("string"))


def synth_order_log(
    spark: SparkSession,
    address: DataFrame,
    product: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    seed: int = 42,
) -> DataFrame:
    """The raw log (text columns plus ``log_date``) for ``start``..``end``."""
    addresses = _indexed(address, "address_id").checkpoint()
    products = _indexed(product, "product_id").checkpoint()
    n_addresses, n_products = addresses.count(), products.count()
    if n_addresses == 0 or n_products == 0:
        raise ValueError("the address and product lookups must not be empty")

    orders = assign_customers(order_slots(date_spine(spark, start, end), seed), seed)
    oi, ci = F.col("order_index"), F.col("customer_index")
    qty_lo, qty_hi = QUANTITY
    ship_lo, ship_hi = SHIP_DAYS
    back_lo, back_hi = BIRTH_YEARS_BACK
    birth_year = F.lit(end.year) - uniform(seed, "birth-year", ci, back_lo, back_hi)
    birth_month = uniform(seed, "birth-month", ci, 1, 12)
    month_days = F.dayofmonth(F.last_day(F.make_date(birth_year, birth_month, F.lit(1))))
    birth_day = (F.lit(1) + draw(seed, "birth-day", ci) % month_days).cast("int")
    share = draw(seed, "discount", oi) % 100
    discount = None
    upper = 0
    for level, weight in DISCOUNT_WEIGHTS:
        upper += weight
        discount = (F.when(share < upper, F.lit(level)) if discount is None
                    else discount.when(share < upper, F.lit(level)))
    order_time = F.timestamp_add("SECOND", draw(seed, "second", oi) % 86400, F.col("day").cast("timestamp_ntz"))
    rows = orders.select(
        "day", oi, ci,
        _id(ORDER_ID_BASE, oi, seed, "order-id").alias("order_id"),
        order_time.alias("_order_time"),
        _id(CUSTOMER_ID_BASE, ci, seed, "customer-id").alias("customer_id"),
        F.concat_ws(" ", *[
            F.element_at(F.array(*map(F.lit, names)), (F.lit(1) + draw(seed, f"{part}-name", ci) % len(names)).cast("int"))
            for part, names in NAME_PARTS.items()]).alias("customer_name"),
        F.make_date(birth_year, birth_month, birth_day).alias("_birth"),
        F.concat(F.lit("09"), F.lpad((draw(seed, "phone", ci) % 100_000_000).cast("string"), 8, "0"))
        .alias("phone_number"),
        (draw(seed, "address", ci) % n_addresses).alias("_address_index"),
        (draw(seed, "product", oi) % n_products).alias("_product_index"),
        uniform(seed, "ship-days", oi, ship_lo, ship_hi).alias("_ship_days"),
        uniform(seed, "quantity", oi, qty_lo, qty_hi).alias("_qty"),
        discount.cast("decimal(3,2)").alias("_discount"),
    )
    a = addresses.select(F.col("_index").alias("_address_index"), "address_id", "province", "district", "ward",
                         F.col("price").cast("long").cast("decimal(14,2)").alias("_ship_cost"))
    p = products.select(F.col("_index").alias("_product_index"), "product_id", "category", "sub_category",
                        "product_name", F.col("buying_price").alias("_buy"), F.col("selling_price").alias("_sell"))
    joined = rows.join(a, "_address_index").join(p, "_product_index")
    qty, buy, sell = F.col("_qty"), F.col("_buy"), F.col("_sell")
    revenue = qty * sell
    cost = qty * buy + F.col("_ship_cost") + F.col("_discount") * qty * buy
    return joined.select(
        "order_id",
        F.col("_order_time").cast("string").alias("order_date"),
        F.timestamp_add("DAY", F.col("_ship_days"), F.col("_order_time")).cast("string").alias("ship_date"),
        "customer_id", "customer_name",
        F.col("_birth").cast("string").alias("birth_date"),
        "phone_number", "address_id", "province", "district", "ward",
        F.col("_ship_cost").cast("long").cast("string").alias("ship_cost"),
        "product_id", "category", "sub_category", "product_name",
        _decimal_text(buy).alias("buying_price"),
        _decimal_text(sell).alias("selling_price"),
        qty.cast("string").alias("product_number"),
        _decimal_text(revenue).alias("revenue"),
        _decimal_text(cost).alias("cost"),
        _decimal_text(F.col("_discount")).alias("discount"),
        _decimal_text(revenue - cost).alias("profit"),
        F.col("day").alias("log_date"),
    ).select(*LOG_COLUMNS)


def generate_order_log(
    spark: SparkSession,
    address_path: str,
    product_path: str,
    landing_root: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    seed: int = 42,
) -> DataFrame:
    """Generate the log for ``start``..``end`` and land it as one folder per day.

    The lookups are read once. Landing uses dynamic partition overwrite, so a
    rerun replaces exactly the days it generates. Returns the landed log.
    """
    log = synth_order_log(spark, read_address(spark, address_path), read_product(spark, product_path),
                          start, end, seed)
    land_days(log, landing_root)
    return read_raw_log(spark, landing_root)
