"""Customer identity: linking ids by shared phones, and attribute history.

``link_customers_by_phone`` finds connected components of the graph whose
nodes are customer ids and whose edges join ids landed with the same phone.
It runs min-label propagation on the bipartite customer-phone graph with
DataFrames: each round a phone takes the smallest label of its customers and
a customer the smallest label of its phones, then every customer jumps to its
label's own label (pointer jumping), which halves chain lengths each round.
Labels are checkpointed every round to keep lineage short and to survive lost
executors. Rounds repeat until no label changes; there is no round cap, so the
result is always the exact components.

``customer_history`` keeps one row per version of a customer's name, birth
date and phone, in the order the versions were landed (type-2 history).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.sql_base import with_star
from orderlake.session import checkpoint_root

ATTRIBUTES = ["customer_name", "birth_date", "phone_number"]
_LANDING_ORDER = ["order_date", "order_id", *ATTRIBUTES]


def link_customers_by_phone(typed: DataFrame) -> DataFrame:
    """customer_id, group_id (smallest id of its component), group_size."""
    spark = typed.sparkSession
    checkpoint_root(spark)
    customers = typed.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    edges = (typed.filter(F.col("customer_id").isNotNull() & F.col("phone_number").isNotNull())
             .select("customer_id", "phone_number").distinct()).checkpoint()
    labels = customers.select("customer_id", F.col("customer_id").alias("label")).checkpoint()
    while True:
        phone_label = (edges.join(labels, "customer_id")
                       .groupBy("phone_number").agg(F.min("label").alias("_pl")))
        offered = (edges.join(phone_label, "phone_number")
                   .groupBy("customer_id").agg(F.min("_pl").alias("_offer")))
        step = (labels.join(offered, "customer_id", "left")
                .select("customer_id", "label", F.least("label", "_offer").alias("_new")))
        # Pointer jumping: adopt the current label of the node named by the new label.
        hop = labels.select(F.col("customer_id").alias("_new"), F.col("label").alias("_hop"))
        jumped = (step.join(hop, "_new", "left")
                  .select("customer_id", "label", F.least("_new", "_hop").alias("_next"))
                  .checkpoint())
        changed = jumped.filter(F.col("_next") != F.col("label")).limit(1).count()
        labels = jumped.select("customer_id", F.col("_next").alias("label"))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("group_id"), "group_size")


def _run_starts(rows: DataFrame, *within: str) -> DataFrame:
    """The rows whose attributes differ from the row before, per customer or within smaller parts of a customer."""
    before = Window.partitionBy("customer_id", *within).orderBy(*_LANDING_ORDER)
    marked = rows.select("*", F.row_number().over(before).alias("_place"), *[F.lag(a).over(before).alias(f"_last_{a}") for a in ATTRIBUTES])
    # eqNullSafe: a NULL attribute equals NULL, so only real changes start versions.
    same = reduce(and_, [F.col(a).eqNullSafe(F.col(f"_last_{a}")) for a in ATTRIBUTES])
    return marked.filter((F.col("_place") == 1) | ~same).select(*rows.columns)


def customer_history(typed: DataFrame) -> DataFrame:
    """One row per run of equal (name, birth date, phone) in a customer's rows.

    Rows are ordered by order_date, then order_id, then the attributes (NULLs
    first). Runs are first found within each customer's hours, so that a very busy account is spread over many
    small windows. Only the first row of each such run meets the windows that span a customer.
    """
    rows = (typed.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .select("customer_id", "order_date", "order_id", *ATTRIBUTES, F.to_date("order_date").alias("_day"), F.hour("order_date").alias("_hour")))
    starts = _run_starts(_run_starts(rows, "_day", "_hour").drop("_day", "_hour"))
    per_customer = Window.partitionBy("customer_id").orderBy(*_LANDING_ORDER)
    return starts.select(
        "customer_id",
        F.row_number().over(per_customer).cast("int").alias("version"),
        *ATTRIBUTES,
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(per_customer).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


LINK_CUSTOMERS_BY_PHONE_SQL = with_star("""
SELECT n.customer_id, coalesce(min(r.y), n.customer_id) AS group_id,
       CAST(greatest(count(DISTINCT r.y), 1) AS BIGINT) AS group_size
FROM (SELECT DISTINCT customer_id FROM typed WHERE customer_id IS NOT NULL) n
LEFT JOIN reach r ON r.x = n.customer_id
GROUP BY n.customer_id
""", """
e AS (SELECT DISTINCT customer_id, phone_number FROM typed
      WHERE customer_id IS NOT NULL AND phone_number IS NOT NULL),
adj AS (SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM e a JOIN e b USING (phone_number)),
reach AS MATERIALIZED (
  WITH RECURSIVE r(x, y) AS (SELECT x, y FROM adj UNION SELECT r.x, a.y FROM r JOIN adj a ON r.y = a.x)
  SELECT * FROM r
)""")
CUSTOMER_HISTORY_SQL = with_star("""
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_name, birth_date, phone_number,
       order_date AS valid_from, lead(order_date) OVER w AS valid_to, lead(order_date) OVER w IS NULL AS is_current
FROM (
  SELECT *, lag(struct_pack(customer_name, birth_date, phone_number)) OVER (
              PARTITION BY customer_id ORDER BY order_date, order_id NULLS FIRST, customer_name NULLS FIRST,
              birth_date NULLS FIRST, phone_number NULLS FIRST) AS prev_v
  FROM (SELECT DISTINCT customer_id, order_date, order_id, customer_name, birth_date, phone_number
        FROM typed WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
) t
WHERE prev_v IS NULL OR prev_v IS DISTINCT FROM struct_pack(customer_name, birth_date, phone_number)
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id NULLS FIRST, customer_name NULLS FIRST,
             birth_date NULLS FIRST, phone_number NULLS FIRST)
""")
