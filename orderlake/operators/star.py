"""Star schema: three dimensions and one fact, split from the typed log.

Dimensions are the distinct attribute tuples seen in the log, deduplicated on
the whole tuple: a key landed with two versions of its attributes yields two
rows, and a NULL key yields a row too. Keys are compared as exact text. The
fact keeps every log row, repeats included.

``enrich`` joins the fact to the dimensions. Each join is an unhinted
equi-join, so Spark picks broadcast or sort-merge from sizes it measures at
run time (adaptive execution), and a hot key such as the walk-in customer
account is split across tasks by adaptive skew-join handling. Joins only read
the columns the caller keeps, thanks to column pruning down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.sql_base import with_star
from orderlake.schema import (
    DIM_ADDRESS_COLUMNS,
    DIM_CUSTOMER_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    DIMENSIONS,
    FACT_COLUMNS,
)

ENRICHED_COLUMNS = FACT_COLUMNS + [
    "province", "district", "ward", "ship_cost",
    "category", "sub_category", "product_name",
    "customer_name", "birth_date", "phone_number",
]


def dim_product(typed: DataFrame) -> DataFrame:
    """Distinct (product_id, category, sub_category, product_name); no prices."""
    return typed.select(*DIM_PRODUCT_COLUMNS).distinct()


def dim_customer(typed: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, birth_date, phone_number)."""
    return typed.select(*DIM_CUSTOMER_COLUMNS).distinct()


def dim_address(typed: DataFrame) -> DataFrame:
    """Distinct (address_id, province, district, ward, ship_cost)."""
    return typed.select(*DIM_ADDRESS_COLUMNS).distinct()


def dim_order(typed: DataFrame) -> DataFrame:
    """The fact: keys, times and measures of every log row, repeats kept."""
    return typed.select(*FACT_COLUMNS)


def star_schema(typed: DataFrame) -> dict[str, DataFrame]:
    """The four star tables keyed by table name."""
    return {
        "dim_product": dim_product(typed),
        "dim_customer": dim_customer(typed),
        "dim_address": dim_address(typed),
        "dim_order": dim_order(typed),
    }


def join_dimension(fact: DataFrame, dim: DataFrame, dimension: str, how: str = "left", salt: int = 1
                   ) -> DataFrame:
    """Attach one dimension's attributes to each fact row.

    ``dimension`` is ``address``, ``product`` or ``customer``. A NULL key
    matches nothing. With ``how="left"`` an unmatched row is kept once with
    NULL attributes; with ``how="inner"`` it is dropped. A key with several
    dimension rows repeats the fact row once per match.

    ``salt > 1`` spreads every key over ``salt`` join partitions: each fact
    row takes a salt value from a hash of the whole row and each dimension
    row is copied once per salt value, so a hot key is joined by ``salt``
    tasks instead of one. Results are identical; the dimension side grows
    ``salt`` times. Use it where adaptive skew splitting cannot apply, such
    as a fact read by a single task or a session with adaptive execution off.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    key, attributes = DIMENSIONS[dimension]
    # Rename the dimension key so the fact keeps its own column unchanged.
    right = dim.select(dim[key].alias("_dim_key"), *attributes)
    if salt <= 1:
        return fact.join(right, fact[key] == right["_dim_key"], how).drop("_dim_key")
    salted = fact.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salt)))
    copies = right.withColumn("_dim_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt - 1).cast("long"))))
    on = (salted[key] == copies["_dim_key"]) & (salted["_salt"] == copies["_dim_salt"])
    return salted.join(copies, on, how).drop("_dim_key", "_salt", "_dim_salt")


def enrich(
    fact: DataFrame,
    dims: dict[str, DataFrame],
    how: str = "left",
    dimensions: Iterable[str] = ("address", "product", "customer"),
    salt: int = 1,
) -> DataFrame:
    """Fact rows with the attributes of the chosen dimensions.

    ``dims`` maps ``address``/``product``/``customer`` (or the star table
    names) to dimension DataFrames; ``salt`` is passed to each join.
    """
    out = fact
    for name in dimensions:
        dim = dims.get(name, dims.get(f"dim_{name}"))
        out = join_dimension(out, dim, name, how, salt)
    return out


def star_join(star: dict[str, DataFrame], how: str = "inner", salt: int = 1) -> DataFrame:
    """The fact enriched with all three dimensions, in the enriched column order.

    Customers grow with the log, so their join usually shuffles the fact. It comes first, while the rows are narrow.
    """
    return enrich(star["dim_order"], star, how, ("customer", "address", "product"), salt).select(*ENRICHED_COLUMNS)


_STAR_JOIN_SELECT = """
SELECT f.order_id, f.order_date, f.ship_date, f.customer_id, f.address_id, f.product_id,
       f.product_number, f.revenue, f.cost, f.discount, f.profit,
       a.province, a.district, a.ward, a.ship_cost,
       p.category, p.sub_category, p.product_name,
       c.customer_name, c.birth_date, c.phone_number
FROM fact f
{how} JOIN dim_address a ON f.address_id = a.address_id
{how} JOIN dim_product p ON f.product_id = p.product_id
{how} JOIN dim_customer c ON f.customer_id = c.customer_id
"""
STAR_JOIN_INNER_SQL = with_star(_STAR_JOIN_SELECT.format(how="INNER"))
STAR_JOIN_LEFT_SQL = with_star(_STAR_JOIN_SELECT.format(how="LEFT"))
