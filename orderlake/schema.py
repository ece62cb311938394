"""Column names and types of the raw log, the typed log and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 order columns of the raw log, in landing order, then the landing day.
ORDER_COLUMNS = [
    "order_id", "order_date", "ship_date", "customer_id", "customer_name",
    "birth_date", "phone_number", "address_id", "province", "district", "ward",
    "ship_cost", "product_id", "category", "sub_category", "product_name",
    "buying_price", "selling_price", "product_number", "revenue", "cost",
    "discount", "profit",
]
LOG_COLUMNS = ORDER_COLUMNS + ["log_date"]

# Raw log: every order column is nullable text; log_date is the landing day.
RAW_LOG_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in ORDER_COLUMNS]
    + [T.StructField("log_date", T.DateType(), True)]
)

MONEY = T.DecimalType(14, 2)       # unit prices and shipping cost
AMOUNT = T.DecimalType(20, 4)      # revenue, cost and profit of one order
RATE = T.DecimalType(3, 2)         # discount fraction
TOTAL = T.DecimalType(38, 4)       # sums of amounts

# Typed type of each raw column; anything not listed stays text.
TYPED_COLUMN_TYPES: dict[str, T.DataType] = {
    "order_date": T.TimestampNTZType(),
    "ship_date": T.TimestampNTZType(),
    "birth_date": T.DateType(),
    "ship_cost": MONEY,
    "buying_price": MONEY,
    "selling_price": MONEY,
    "product_number": T.IntegerType(),
    "revenue": AMOUNT,
    "cost": AMOUNT,
    "discount": RATE,
    "profit": AMOUNT,
    "log_date": T.DateType(),
}

TYPED_LOG_SCHEMA = T.StructType(
    [T.StructField(name, TYPED_COLUMN_TYPES.get(name, T.StringType()), True) for name in LOG_COLUMNS]
)

# Star schema layouts.
DIM_PRODUCT_COLUMNS = ["product_id", "category", "sub_category", "product_name"]
DIM_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "birth_date", "phone_number"]
DIM_ADDRESS_COLUMNS = ["address_id", "province", "district", "ward", "ship_cost"]
FACT_COLUMNS = [
    "order_id", "order_date", "ship_date", "customer_id", "address_id", "product_id",
    "product_number", "revenue", "cost", "discount", "profit",
]

# Dimension -> (join key, attribute columns carried into enriched rows).
DIMENSIONS = {
    "address": ("address_id", ["province", "district", "ward", "ship_cost"]),
    "product": ("product_id", ["category", "sub_category", "product_name"]),
    "customer": ("customer_id", ["customer_name", "birth_date", "phone_number"]),
}

STAR_TABLES = ["dim_product", "dim_customer", "dim_address", "dim_order"]
INSIGHT_TABLES = ["overview", "profit_customer", "profit_distribute"]
