"""Data-quality checks: declared keys, references, attribute drift, row rules.

Every check returns one row per rule, present even when it finds nothing, so a
clean run still produces a result that dashboards and alerts can read. Row
rules are evaluated as boolean columns in a single pass and counted in one
global aggregation; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.economics import cost, economics_columns, revenue
from orderlake.functions.parsing import is_blank
from orderlake.operators.sql_base import with_star
from orderlake.schema import DIMENSIONS, ORDER_COLUMNS
from orderlake.sources.order_log import TYPED_LOG_SQL, typed_columns

TOLERANCE = 0.01
ALLOWED_DISCOUNTS = ["0.00", "0.05", "0.10", "0.15"]
MEASURES = ["ship_cost", "buying_price", "selling_price", "revenue", "cost", "profit"]

# Rules of the raw log's column dictionary, in reporting order.
RULES = [
    "missing_order_id", "bad_order_date", "bad_ship_date", "ship_before_order",
    "missing_customer_id", "missing_address_id", "missing_product_id",
    "bad_quantity", "bad_discount", "bad_measure", "bad_birth_date", "economics_mismatch",
]


def _stack(df: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """One row per name: (label, value) from a one-row DataFrame of counts."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias(label), F.col(n).cast("bigint").alias(value)) for n in names
    ])).alias("_r")).select(f"_r.{label}", f"_r.{value}")


def _differs(stored: Column, calc: Column) -> Column:
    """More than TOLERANCE apart, or exactly one side NULL."""
    return F.coalesce(F.abs(stored - calc) > F.lit(TOLERANCE), stored.isNull() != calc.isNull())


def _economics_over_typed() -> dict[str, Column]:
    """Recomputed revenue, cost and profit over the ``t_*`` typed columns."""
    q, buy, sell = F.col("t_product_number"), F.col("t_buying_price"), F.col("t_selling_price")
    rev = revenue(q, sell)
    cst = cost(q, buy, F.col("t_ship_cost"), F.col("t_discount"))
    return {"calc_revenue": rev, "calc_cost": cst, "calc_profit": (rev - cst).cast("decimal(38,4)")}


def rule_flags(raw: DataFrame) -> DataFrame:
    """The raw rows with their typed values (``t_*``) and one boolean per rule."""
    typed = [expr.alias(f"t_{name}") for name, expr in typed_columns().items() if name != "log_date"]
    t = raw.select("*", *typed)
    t = t.select("*", *[e.alias(n) for n, e in _economics_over_typed().items()])
    td = F.col("t_discount")
    flags = {
        "missing_order_id": is_blank("order_id"),
        "bad_order_date": F.col("t_order_date").isNull(),
        "bad_ship_date": F.col("ship_date").isNotNull() & F.col("t_ship_date").isNull(),
        "ship_before_order": F.coalesce(F.col("t_ship_date") < F.col("t_order_date"), F.lit(False)),
        "missing_customer_id": is_blank("customer_id"),
        "missing_address_id": is_blank("address_id"),
        "missing_product_id": is_blank("product_id"),
        "bad_quantity": ~F.coalesce(F.col("t_product_number").between(1, 20), F.lit(False)),
        "bad_discount": ~F.coalesce(td.isin(*[F.lit(v).cast("decimal(3,2)") for v in ALLOWED_DISCOUNTS]),
                                    F.lit(False)),
        "bad_measure": F.greatest(*[F.col(f"t_{m}").isNull() for m in MEASURES]),
        "bad_birth_date": F.col("birth_date").isNotNull() & F.col("t_birth_date").isNull(),
        "economics_mismatch": (_differs(F.col("t_revenue"), F.col("calc_revenue"))
                               | _differs(F.col("t_cost"), F.col("calc_cost"))
                               | _differs(F.col("t_profit"), F.col("calc_profit"))),
    }
    return t.select("*", *[v.alias(k) for k, v in flags.items()])


def validate_order_log(raw: DataFrame) -> DataFrame:
    """Twelve rows: rule and the number of landed rows breaking it."""
    counts = rule_flags(raw).agg(*[F.count_if(F.col(r)).alias(r) for r in RULES])
    return _stack(counts, RULES, "rule", "violations")


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """The raw rows with ``reasons``: names of the rules each breaks, in rule order."""
    flagged = rule_flags(raw)
    reasons = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return flagged.withColumn("reasons", reasons)


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` holds, with the condition evaluated once per row.

    A plain ``filter`` is pushed below the projection that types the text, and
    the typing expressions (regular expressions and casts) are then repeated
    inside the pushed condition for every reference. Exploding a zero- or
    one-element array instead keeps the test above that projection: measured
    3.6 s against 1.2 s for the whole log at sf0.1, with the same rows.
    """
    once = F.when(condition, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.withColumn("_keep", F.explode(once)).drop("_keep")


def economics_mismatch(typed: DataFrame) -> DataFrame:
    """Rows whose stored revenue, cost or profit disagree with the recomputed ones."""
    calc = economics_columns("cost", prefix="")
    t = typed.select("order_id", "log_date", "revenue", "cost", "profit",
                     *[e.alias(f"{n}_calc") for n, e in calc.items()])
    cond = (_differs(F.col("revenue"), F.col("revenue_calc")) | _differs(F.col("cost"), F.col("cost_calc"))
            | _differs(F.col("profit"), F.col("profit_calc")))
    return keep_rows(t, cond).select("order_id", "log_date", "revenue", "revenue_calc", "cost", "cost_calc",
                                      "profit", "profit_calc")


def check_primary_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Per star table: NULL keys and distinct keys found in more than one row."""
    keys = {"dim_product": "product_id", "dim_customer": "customer_id",
            "dim_address": "address_id", "dim_order": "order_id"}
    parts = []
    for table, key in keys.items():
        per_key = star[table].groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        counts = per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_key"),
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_key"),
        )
        parts.append(_stack(counts, ["null_key", "repeated_key"], "check", "violations")
                     .select(F.lit(table).alias("table_name"), "check", "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per key: fact rows whose key is NULL or matches no dimension row."""
    parts = []
    for name in ("customer", "product", "address"):
        key, _ = DIMENSIONS[name]
        dim_keys = dims[f"dim_{name}"].select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
        orphans = fact.select(key).join(dim_keys, F.col(key) == F.col("_k"), "left_anti")
        parts.append(orphans.agg(F.lit(key).alias("key"), F.count(F.lit(1)).alias("violations")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_lookup_references(typed: DataFrame, product: DataFrame, address: DataFrame) -> DataFrame:
    """Log rows whose product or address id is NULL or absent from its lookup."""
    parts = []
    for key, lookup in (("product_id", product), ("address_id", address)):
        ids = lookup.select(F.col(key).alias("_k"))
        orphans = typed.select(key).join(ids, F.col(key) == F.col("_k"), "left_anti")
        parts.append(orphans.agg(F.lit(key).alias("key"), F.count(F.lit(1)).alias("violations"),
                                 F.count_distinct(key).alias("missing_ids")))
    return parts[0].unionByName(parts[1])


def check_dependencies(typed: DataFrame) -> DataFrame:
    """Ids landed with several attribute versions, places with several address ids."""
    checks = {
        "customer_id": ("customer_id", ["customer_name", "birth_date", "phone_number"]),
        "product_id": ("product_id", ["category", "sub_category", "product_name"]),
        "address_id": ("address_id", ["province", "district", "ward", "ship_cost"]),
    }
    parts = []
    for check, (key, attrs) in checks.items():
        versions = (typed.filter(F.col(key).isNotNull()).select(key, *attrs).distinct()
                    .groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
        parts.append(versions.agg(F.lit(check).alias("check"),
                                  F.count_if(F.col("_n") > 1).alias("violations")))
    places = (typed.filter(F.col("address_id").isNotNull())
              .select("province", "district", "ward", "address_id").distinct()
              .groupBy("province", "district", "ward").agg(F.count(F.lit(1)).alias("_n")))
    parts.append(places.agg(F.lit("location").alias("check"), F.count_if(F.col("_n") > 1).alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_orders_report(raw: DataFrame) -> DataFrame:
    """Order ids landed more than once: rows, distinct versions, first/last day.

    Ids are counted first, from their column alone. Only rows of repeated ids
    are then shuffled whole to compare their versions.
    """
    repeated = raw.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 AND order_id IS NOT NULL")
    version = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    return (raw.join(repeated, "order_id", "left_semi")
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(version).alias("versions"),
                 F.min("log_date").alias("first_log_date"), F.max("log_date").alias("last_log_date")))


def late_arrivals_report(typed: DataFrame) -> DataFrame:
    """Per landing day: rows, unreadable order dates, late rows and max lateness."""
    order_day = F.to_date("order_date")
    late = order_day < F.col("log_date")
    return typed.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_date").isNull()).alias("bad_dates"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("log_date", order_day))).cast("int").alias("max_days_late"),
    )


CHECK_PRIMARY_KEYS_SQL = with_star("""
SELECT table_name, "check", violations FROM (
""" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, 'null_key' AS "check", count(*) FILTER (WHERE {k} IS NULL) AS violations FROM {src}
UNION ALL
SELECT '{t}', 'repeated_key', count(*) FROM (SELECT {k} FROM {src} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"""
    for t, k, src in [("dim_product", "product_id", "dim_product"), ("dim_customer", "customer_id", "dim_customer"),
                      ("dim_address", "address_id", "dim_address"), ("dim_order", "order_id", "fact")]
) + ") t")
CHECK_FOREIGN_KEYS_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{k}' AS key, count(*) AS violations FROM fact f "
    f"WHERE f.{k} IS NULL OR NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{k})"
    for k, d in [("customer_id", "dim_customer"), ("product_id", "dim_product"), ("address_id", "dim_address")]))
CHECK_LOOKUP_REFERENCES_SQL = with_star("\nUNION ALL\n".join(
    f"SELECT '{k}' AS key, count(*) AS violations, count(DISTINCT t.{k}) AS missing_ids FROM typed t "
    f"WHERE t.{k} IS NULL OR NOT EXISTS (SELECT 1 FROM {lk} x WHERE x.{k} = t.{k})"
    for k, lk in [("product_id", "product"), ("address_id", "address")]))
CHECK_DEPENDENCIES_SQL = with_star("\nUNION ALL\n".join(
    [f"SELECT '{k}' AS \"check\", count(*) AS violations FROM (SELECT {k} FROM (SELECT DISTINCT {k}, {a} FROM typed "
     f"WHERE {k} IS NOT NULL) GROUP BY 1 HAVING count(*) > 1)"
     for k, a in [("customer_id", "customer_name, birth_date, phone_number"),
                  ("product_id", "category, sub_category, product_name"),
                  ("address_id", "province, district, ward, ship_cost")]]
    + ["SELECT 'location', count(*) FROM (SELECT province, district, ward FROM (SELECT DISTINCT province, district, "
       "ward, address_id FROM typed WHERE address_id IS NOT NULL) GROUP BY 1, 2, 3 HAVING count(*) > 1)"]))
DUPLICATE_ORDERS_REPORT_SQL = f"""
SELECT order_id, count(*) AS rows,
       count(DISTINCT ({", ".join(ORDER_COLUMNS)})) AS versions,
       min(log_date) AS first_log_date, max(log_date) AS last_log_date
FROM order_log WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""
LATE_ARRIVALS_REPORT_SQL = with_star("""
SELECT log_date, count(*) AS rows, count(*) FILTER (WHERE order_date IS NULL) AS bad_dates,
       count(*) FILTER (WHERE CAST(order_date AS DATE) < log_date) AS late_rows,
       CAST(max(CASE WHEN CAST(order_date AS DATE) < log_date
                     THEN datediff('day', CAST(order_date AS DATE), log_date) END) AS INTEGER) AS max_days_late
FROM typed GROUP BY 1
""")
_CALC_SQL = """
calc AS (
  SELECT *,
    CAST(product_number * selling_price AS DECIMAL(38,4)) AS revenue_calc,
    CAST(product_number * buying_price + ship_cost + discount * product_number * buying_price AS DECIMAL(38,4)) AS cost_calc,
    CAST(product_number * selling_price
         - (product_number * buying_price + ship_cost + discount * product_number * buying_price) AS DECIMAL(38,4)) AS profit_calc
  FROM typed
)"""
_DIFF_SQL = ("(({s} IS NULL) <> ({c} IS NULL) OR abs({s} - {c}) > 0.01)")
ECONOMICS_MISMATCH_SQL = with_star(f"""
SELECT order_id, log_date, revenue, revenue_calc, cost, cost_calc, profit, profit_calc FROM calc
WHERE {_DIFF_SQL.format(s="revenue", c="revenue_calc")} OR {_DIFF_SQL.format(s="cost", c="cost_calc")}
   OR {_DIFF_SQL.format(s="profit", c="profit_calc")}
""", _CALC_SQL)
_RAW_AND_TYPED_SQL = TYPED_LOG_SQL.replace(
    "SELECT", "SELECT order_id AS raw_order_id, ship_date AS raw_ship_date, customer_id AS raw_customer_id, "
    "address_id AS raw_address_id, product_id AS raw_product_id, birth_date AS raw_birth_date,", 1)
VALIDATE_ORDER_LOG_SQL = f"""
WITH c AS (
  SELECT *,
    CAST(product_number * selling_price AS DECIMAL(38,4)) AS revenue_calc,
    CAST(product_number * buying_price + ship_cost + discount * product_number * buying_price AS DECIMAL(38,4)) AS cost_calc,
    CAST(product_number * selling_price
         - (product_number * buying_price + ship_cost + discount * product_number * buying_price) AS DECIMAL(38,4)) AS profit_calc
  FROM ({_RAW_AND_TYPED_SQL}) x
)
SELECT rule, violations FROM (
  SELECT
    count(*) FILTER (WHERE raw_order_id IS NULL OR trim(raw_order_id) = '') AS missing_order_id,
    count(*) FILTER (WHERE order_date IS NULL) AS bad_order_date,
    count(*) FILTER (WHERE raw_ship_date IS NOT NULL AND ship_date IS NULL) AS bad_ship_date,
    count(*) FILTER (WHERE ship_date < order_date) AS ship_before_order,
    count(*) FILTER (WHERE raw_customer_id IS NULL OR trim(raw_customer_id) = '') AS missing_customer_id,
    count(*) FILTER (WHERE raw_address_id IS NULL OR trim(raw_address_id) = '') AS missing_address_id,
    count(*) FILTER (WHERE raw_product_id IS NULL OR trim(raw_product_id) = '') AS missing_product_id,
    count(*) FILTER (WHERE product_number IS NULL OR product_number NOT BETWEEN 1 AND 20) AS bad_quantity,
    count(*) FILTER (WHERE discount IS NULL OR discount NOT IN (0, 0.05, 0.10, 0.15)) AS bad_discount,
    count(*) FILTER (WHERE ship_cost IS NULL OR buying_price IS NULL OR selling_price IS NULL
                        OR revenue IS NULL OR cost IS NULL OR profit IS NULL) AS bad_measure,
    count(*) FILTER (WHERE raw_birth_date IS NOT NULL AND birth_date IS NULL) AS bad_birth_date,
    count(*) FILTER (WHERE {_DIFF_SQL.format(s="revenue", c="revenue_calc")}
                        OR {_DIFF_SQL.format(s="cost", c="cost_calc")}
                        OR {_DIFF_SQL.format(s="profit", c="profit_calc")}) AS economics_mismatch
  FROM c
) UNPIVOT (violations FOR rule IN ({", ".join(RULES)}))
"""

QUARANTINE_ORDER_LOG_SQL = f"""
WITH c AS (
  SELECT *,
    CAST(product_number * selling_price AS DECIMAL(38,4)) AS revenue_calc,
    CAST(product_number * buying_price + ship_cost + discount * product_number * buying_price AS DECIMAL(38,4)) AS cost_calc,
    CAST(product_number * selling_price
         - (product_number * buying_price + ship_cost + discount * product_number * buying_price) AS DECIMAL(38,4)) AS profit_calc
  FROM ({TYPED_LOG_SQL.replace("SELECT", "SELECT struct_pack(" + ", ".join(f"{c} := {c}" for c in ORDER_COLUMNS) + ") AS raw,", 1)}) x
), flagged AS (
  SELECT raw, log_date, list_filter([
    CASE WHEN raw.order_id IS NULL OR trim(raw.order_id) = '' THEN 'missing_order_id' END,
    CASE WHEN order_date IS NULL THEN 'bad_order_date' END,
    CASE WHEN raw.ship_date IS NOT NULL AND ship_date IS NULL THEN 'bad_ship_date' END,
    CASE WHEN ship_date < order_date THEN 'ship_before_order' END,
    CASE WHEN raw.customer_id IS NULL OR trim(raw.customer_id) = '' THEN 'missing_customer_id' END,
    CASE WHEN raw.address_id IS NULL OR trim(raw.address_id) = '' THEN 'missing_address_id' END,
    CASE WHEN raw.product_id IS NULL OR trim(raw.product_id) = '' THEN 'missing_product_id' END,
    CASE WHEN product_number IS NULL OR product_number NOT BETWEEN 1 AND 20 THEN 'bad_quantity' END,
    CASE WHEN discount IS NULL OR discount NOT IN (0, 0.05, 0.10, 0.15) THEN 'bad_discount' END,
    CASE WHEN ship_cost IS NULL OR buying_price IS NULL OR selling_price IS NULL
              OR revenue IS NULL OR cost IS NULL OR profit IS NULL THEN 'bad_measure' END,
    CASE WHEN raw.birth_date IS NOT NULL AND birth_date IS NULL THEN 'bad_birth_date' END,
    CASE WHEN {_DIFF_SQL.format(s="revenue", c="revenue_calc")} OR {_DIFF_SQL.format(s="cost", c="cost_calc")}
              OR {_DIFF_SQL.format(s="profit", c="profit_calc")} THEN 'economics_mismatch' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM c
)
SELECT {", ".join(f"raw.{c} AS {c}" for c in ORDER_COLUMNS)}, log_date, reasons
FROM flagged WHERE len(reasons) > 0
"""
