"""Warehouse jobs: load the star schema, build the insight tables, register them.

The jobs read the landed log, write the four star tables and the three
insight tables under a warehouse root, and register all seven by name. Each
table is written as a new version and committed only once complete (see
``orderlake.sources.warehouse``), so a job that stops part-way leaves the
previously committed tables in place and a rerun finishes the same state.

Stored layout: the fact keeps its landing day (``log_date``) and is
partitioned by landing month, rows sorted by landing day inside each file, so
row-group statistics prune by day. Readers get exactly the declared
columns. A refresh adds segments: newly landed days of the fact, new dimension rows,
and the report dates of the insight tables that the new rows touch. Files of other days stay as they are, until the next full
build folds all segments into one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.calendar import report_date
from orderlake.operators import insights, star
from orderlake.operators.sql_base import AGE_DAYS_SQL, BAND_INSIGHT_SQL, with_star
from orderlake.schema import (
    DIM_ADDRESS_COLUMNS,
    DIM_CUSTOMER_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    DIMENSIONS,
    FACT_COLUMNS,
    INSIGHT_TABLES,
    STAR_TABLES,
)
from orderlake.sources import warehouse
from orderlake.sources.catalog import register_view
from orderlake.sources.landing import read_days
from orderlake.sources.order_log import read_order_log, type_order_log

TABLE_COLUMNS = {
    "dim_product": DIM_PRODUCT_COLUMNS,
    "dim_customer": DIM_CUSTOMER_COLUMNS,
    "dim_address": DIM_ADDRESS_COLUMNS,
    "dim_order": FACT_COLUMNS,
    "overview": ["report_date", "num_order_id", "num_customer_id", "total_revenue", "total_cost", "total_profit"],
    "profit_customer": ["report_date", "customer_id", "num_order_id", "total_revenue", "total_cost",
                        "total_profit"],
    "profit_distribute": ["report_date", "category", "sub_category", "district", "age_type", "total_profit"],
}
PARTITIONS = {"dim_order": ["landing_month"]}
SORTS = {"dim_order": ["log_date"]}
WAREHOUSE_TABLES = STAR_TABLES + INSIGHT_TABLES


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The committed star tables, with their declared columns."""
    return {name: warehouse.read_table(spark, root, name, TABLE_COLUMNS[name]) for name in STAR_TABLES}


def table_counts(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """``table_name, row_count`` of committed tables, read back from storage."""
    parts = [warehouse.read_table(spark, root, n).agg(F.lit(n).alias("table_name"),
                                                      F.count(F.lit(1)).alias("row_count"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_fact(typed: DataFrame) -> DataFrame:
    """Fact rows with their landing day and landing month, as stored."""
    return typed.select(*FACT_COLUMNS, "log_date", F.trunc("log_date", "month").alias("landing_month"))


def _star_frames(typed: DataFrame) -> dict[str, DataFrame]:
    frames = star.star_schema(typed)
    frames["dim_order"] = stored_fact(typed)
    return frames


def load_star_schema(spark: SparkSession, log_path: str, root: str) -> DataFrame:
    """Read the whole landed log, rebuild and commit the four star tables.

    Returns ``table_name, row_count`` of the tables as read back.
    """
    typed = read_order_log(spark, log_path)
    for name, frame in _star_frames(typed).items():
        warehouse.write_table(frame, root, name, PARTITIONS.get(name), SORTS.get(name))
    return table_counts(spark, root, STAR_TABLES)


def insight_frames(star_tables: dict[str, DataFrame], as_of: dt.date | str | None) -> dict[str, DataFrame]:
    fact = star_tables["dim_order"]
    return {
        "overview": insights.overview(fact),
        "profit_customer": insights.profit_customer(fact),
        "profit_distribute": insights.profit_distribute(star_tables, as_of),
    }


def build_insight_tables(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Rebuild and commit the three insight tables from the committed star tables.

    The overview adds up the stored rows of profit_customer, so the fact is grouped by day and customer once.
    """
    star_tables = read_star(spark, root)
    frames = insight_frames(star_tables, as_of)
    warehouse.write_table(frames["profit_customer"], root, "profit_customer")
    per_customer = warehouse.read_table(spark, root, "profit_customer")
    warehouse.write_table(insights.overview(star_tables["dim_order"], per_customer), root, "overview")
    warehouse.write_table(frames["profit_distribute"], root, "profit_distribute")
    return table_counts(spark, root, INSIGHT_TABLES)


def register_warehouse(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Register the seven committed tables by name; counts read through the names.

    Each name is a view with the table's declared columns, so columns that only
    serve the stored layout stay out of sight.
    """
    parts = []
    for name in WAREHOUSE_TABLES:
        register_view(spark, database, name, warehouse.committed_query(spark, root, name, TABLE_COLUMNS[name]))
        parts.append(spark.table(f"`{database}`.`{name}`").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_warehouse(
    spark: SparkSession, log_path: str, root: str, database: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """The whole job: star tables, then insight tables from them, then registration.

    Any failing step raises and stops the job; tables committed before it stay
    as they were, and nothing half-written becomes visible.
    """
    load_star_schema(spark, log_path, root)
    build_insight_tables(spark, root, as_of)
    return register_warehouse(spark, root, database)


def resume_warehouse_build(
    spark: SparkSession, log_path: str, root: str, database: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Finish a stopped build with exactly the tables one clean run leaves.

    A stopped run leaves only uncommitted version folders, which no reader
    sees. Rerunning the deterministic build commits fresh versions of all
    seven tables from the same input, so the end state equals an
    uninterrupted run; running it again changes no table's content.
    """
    return build_warehouse(spark, log_path, root, database, as_of)


def _days(rows: DataFrame) -> list[tuple[dt.date | None, ...]]:
    """The different days in each column of ``rows``, None for rows without one; no more than the calendar has."""
    found = rows.distinct().agg(*[F.collect_set(F.struct(column)) for column in rows.columns]).first()
    return [tuple(day for day, in days) for days in found]


def _ordered_on(fact: DataFrame, days: tuple[dt.date | None, ...]) -> DataFrame:
    """The rows of ``fact`` with these report dates; their range lets the scan skip files."""
    known = [day for day in days if day is not None]
    wanted = F.col("order_date").isNull() if None in days else F.lit(False)
    if known:
        wanted |= (F.col("order_date").between(F.lit(min(known)).cast("timestamp_ntz"), F.lit(max(known) + dt.timedelta(days=1)).cast("timestamp_ntz"))
                   & report_date("order_date").isin(known))
    return fact.filter(wanted)


def refresh_after_landing(
    spark: SparkSession,
    log_root: str,
    root: str,
    database: str,
    cutoff: dt.date | str,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Fold day folders landed on or after ``cutoff`` into a built warehouse.

    Only the new day folders of the log are read (partition filter on
    ``log_date``). The fact gains a segment with these days, each dimension one with its new rows. Overview and
    profit_customer are computed anew for the report dates the new rows fall on, profit_distribute also for the
    dates of any fact row whose key gained a dimension row (such a row now
    joins once more). All seven tables are committed together, so a refresh that stops part-way changes nothing, and
    running it again, or twice, leaves the same rows. The names in
    ``database`` are moved to the new segments last. Returns the seven
    ``table_name, row_count`` rows as read through these names.
    """
    first_day = F.lit(dt.date.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff)
    new_typed = type_order_log(read_days(spark, log_root, start=cutoff))
    old, new_star = read_star(spark, root), star.star_schema(new_typed)
    tables = {name: warehouse.committed_segments(spark, root, name) for name in WAREHOUSE_TABLES}

    def add(name: str, version: str, day_column: str | None = None, days: tuple[dt.date | None, ...] = ()) -> DataFrame:
        """Count a written version in; its rows."""
        segment = warehouse.Segment(version, days)
        tables[name] = (day_column or tables[name][0], [*tables[name][1], segment])
        return spark.sql(warehouse.segments_query(root, name, None, [segment]))

    def current(name: str) -> DataFrame:
        return spark.sql(warehouse.segments_query(root, name, *tables[name], TABLE_COLUMNS[name]))

    # Days from the cutoff on may have been folded in before; their rows count as replaced.
    stored = warehouse.read_table(spark, root, "dim_order", [*TABLE_COLUMNS["dim_order"], "log_date"])
    replaced = F.col("log_date") >= first_day
    version = warehouse.write_version(stored_fact(new_typed), root, "dim_order", sort_by=["log_date"])
    written = spark.sql(warehouse.segments_query(root, "dim_order", None, [warehouse.Segment(version)], stored.columns))
    touched, landed = _days(written.union(stored.filter(replaced)).select(report_date("order_date").alias("ordered"), "log_date"))
    add("dim_order", version, "log_date", landed)

    # The dates of new rows are known, so only rows that stay are searched for keys with new dimension rows.
    kept, touched_by_keys = stored.filter(~replaced | F.col("log_date").isNull()), spark.createDataFrame([(day,) for day in touched], "day date")
    for name, (key, _) in ((f"dim_{d}", spec) for d, spec in DIMENSIONS.items()):
        gained = add(name, warehouse.write_version(new_star[name].subtract(old[name]), root, name)).select(key)
        touched_by_keys = touched_by_keys.union(kept.join(gained, key, "left_semi").select(report_date("order_date")))

    fact, merged = current("dim_order"), {name: current(name) for name in STAR_TABLES}
    ordered = _ordered_on(fact, touched)
    per_customer = add("profit_customer", warehouse.write_version(insights.profit_customer(ordered), root, "profit_customer"), "report_date", touched)
    add("overview", warehouse.write_version(insights.overview(ordered, per_customer), root, "overview"), "report_date", touched)
    days = _days(touched_by_keys)[0]
    distributed = insights.profit_distribute(merged | {"dim_order": _ordered_on(fact, days)}, as_of)
    add("profit_distribute", warehouse.write_version(distributed, root, "profit_distribute"), "report_date", days)

    warehouse.commit_tables(spark, root, tables)
    return register_warehouse(spark, root, database)


_DISTRIBUTE_GROUPS_SQL = """
SELECT DISTINCT CAST(f.order_date AS DATE), p.category, p.sub_category, a.district, {band}
FROM fact f JOIN dim_address a ON f.address_id = a.address_id JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_customer c ON f.customer_id = c.customer_id
""".format(band=BAND_INSIGHT_SQL.format(age=AGE_DAYS_SQL.format(birth="c.birth_date", as_of="2024-12-31")))
STAR_COUNTS_SQL = with_star("""
SELECT 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_address', count(*) FROM dim_address
UNION ALL SELECT 'dim_order', count(*) FROM fact
""")
INSIGHT_COUNTS_SQL = with_star(f"""
SELECT 'overview' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT CAST(order_date AS DATE) FROM fact)
UNION ALL SELECT 'profit_customer', count(*) FROM (SELECT DISTINCT CAST(order_date AS DATE), customer_id FROM fact)
UNION ALL SELECT 'profit_distribute', count(*) FROM ({_DISTRIBUTE_GROUPS_SQL})
""")
WAREHOUSE_COUNTS_SQL = with_star(f"""
SELECT 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_address', count(*) FROM dim_address
UNION ALL SELECT 'dim_order', count(*) FROM fact
UNION ALL SELECT 'overview', count(*) FROM (SELECT DISTINCT CAST(order_date AS DATE) FROM fact)
UNION ALL SELECT 'profit_customer', count(*) FROM (SELECT DISTINCT CAST(order_date AS DATE), customer_id FROM fact)
UNION ALL SELECT 'profit_distribute', count(*) FROM ({_DISTRIBUTE_GROUPS_SQL})
""")
