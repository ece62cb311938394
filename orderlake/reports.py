"""Ready-to-run reports over a folder of tables.

Each function takes a session and a folder holding ``order_log.parquet``
(the landed raw log, with ``log_date``), ``address.parquet`` and
``product.parquet``, and returns the lazy result DataFrame of one report,
with the column names and types listed in the README. Nothing is collected:
the caller decides whether to show, write or count the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import (
    approximate,
    baskets,
    customers,
    dashboard,
    demand,
    economics,
    identity,
    insights,
    latest,
    models,
    quality,
    rankings,
    regional,
    returning,
    revisions,
    star,
    trends,
)
from orderlake.plans import constrained as constrained_jobs
from orderlake.plans import cube as cube_jobs
from orderlake.plans import quarantine as quarantine_jobs
from orderlake.plans import synth
from orderlake.plans import warehouse as warehouse_jobs
from orderlake.functions import (
    age_calendar,
    age_days365,
    band_dashboard,
    band_insight,
    report_date,
    week_start,
)
from orderlake.session import scratch_folder
from orderlake.sources.lookups import read_address, read_product
from orderlake.sources import warehouse as storage
from orderlake.sources.landing import land_days
from orderlake.sources.order_log import encode_order_log, read_order_log, read_raw_log

# Fixed parameters of the reports, so results are reproducible.
AS_OF = dt.date(2024, 12, 31)
DEMAND_AS_OF = dt.date(2024, 12, 3)
DATABASE = "orderlake"


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def typed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_log(spark, _path(tables_dir, "order_log"))


def _star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return star.star_schema(typed_log(spark, tables_dir))


def address_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_address(spark, _path(tables_dir, "address"))


def product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_product(spark, _path(tables_dir, "product"))


# --- typed log and star schema -------------------------------------------------

def read_order_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_log(spark, tables_dir)


def dim_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir)["dim_order"]


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir)["dim_product"]


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir)["dim_customer"]


def dim_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir)["dim_address"]


def star_join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.star_join(_star(spark, tables_dir), "inner")


def star_join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.star_join(_star(spark, tables_dir), "left")


def order_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return economics.order_economics(typed_log(spark, tables_dir), "cost")


def order_economics_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return economics.order_economics(typed_log(spark, tables_dir), "revenue")


# --- insight tables --------------------------------------------------------------

def overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.overview(_star(spark, tables_dir)["dim_order"])


def profit_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.profit_customer(_star(spark, tables_dir)["dim_order"])


def profit_distribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.profit_distribute(_star(spark, tables_dir), AS_OF)


# --- dashboard -------------------------------------------------------------------

def order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.order_count(_star(spark, tables_dir)["dim_order"])


def customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.customer_count(_star(spark, tables_dir)["dim_customer"])


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.grand_total(_star(spark, tables_dir)["dim_order"], "revenue")


def total_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.grand_total(_star(spark, tables_dir)["dim_order"], "cost")


def total_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.grand_total(_star(spark, tables_dir)["dim_order"], "profit")


def business_by_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.business_by_order_date(_star(spark, tables_dir)["dim_order"])


def business_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.business_by_week(_star(spark, tables_dir)["dim_order"])


def orders_by_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.orders_by_order_date(_star(spark, tables_dir)["dim_order"])


def orders_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.orders_by_week(_star(spark, tables_dir)["dim_order"])


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.customer_totals(_star(spark, tables_dir)["dim_order"])


def profit_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return dashboard.profit_by_category(s["dim_order"], s["dim_product"])


def profit_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return dashboard.profit_by_age(s["dim_order"], s["dim_customer"], AS_OF)


def profit_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return dashboard.profit_by_province(s["dim_order"], s["dim_address"])


# --- rankings --------------------------------------------------------------------

def top_customers_by_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_customers_by_purchase(dim_order(spark, tables_dir), k=10)


def top_customers_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_customers_by_frequency(dim_order(spark, tables_dir), k=10)


def top_customers_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_customers_by_units(dim_order(spark, tables_dir), k=10)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_products(dim_order(spark, tables_dir), k=10)


def best_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.best_selling_products(dim_order(spark, tables_dir), k=10)


def least_bought_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.least_bought_products(dim_order(spark, tables_dir), product_lookup(spark, tables_dir), k=10)


def popular_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return rankings.popular_categories(s["dim_order"], s["dim_product"])


def rank_products_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.rank_products_in_category(typed_log(spark, tables_dir), n=3)


# --- regional, shipping, delivery ----------------------------------------------------

def purchases_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return regional.purchases_by_region(s["dim_order"], s["dim_address"])


def purchases_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return regional.purchases_by_age(s["dim_order"], s["dim_customer"], AS_OF)


def category_revenue_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return regional.category_revenue_profit(s["dim_order"], s["dim_product"])


def avg_ship_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return regional.avg_ship_cost(s["dim_order"], s["dim_address"])


def ship_cost_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return regional.ship_cost_by_region(s["dim_order"], s["dim_address"])


def ship_cost_profit_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return regional.ship_cost_profit_impact(s["dim_order"], s["dim_address"], width=10000)


def avg_delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional.avg_delivery_days(dim_order(spark, tables_dir))


def delivery_days_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return regional.delivery_days_by_region(s["dim_order"], s["dim_address"])


def delivery_sla_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return regional.delivery_sla_breaches(s["dim_order"], s["dim_address"], max_days=3)


def monthly_revenue_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return regional.monthly_revenue_by_province(s["dim_order"], s["dim_address"])


def discount_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional.discount_effect(dim_order(spark, tables_dir))


# --- trends ----------------------------------------------------------------------

def sales_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.sales_by_period(dim_order(spark, tables_dir))


def cumulative_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cumulative_revenue_by_day(dim_order(spark, tables_dir))


def week_over_week_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.week_over_week_growth(dim_order(spark, tables_dir))


# --- customers -------------------------------------------------------------------

def customer_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_age_bands(dim_customer(spark, tables_dir), AS_OF)


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_rfm(dim_order(spark, tables_dir), AS_OF)


def new_vs_returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.new_vs_returning_customers(dim_order(spark, tables_dir))


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_retention_cohorts(dim_order(spark, tables_dir))


def days_between_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.days_between_orders(dim_order(spark, tables_dir))


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.revenue_concentration(dim_order(spark, tables_dir))


# --- data quality ------------------------------------------------------------------

def raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_log(spark, _path(tables_dir, "order_log"))


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_keys(_star(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return quality.check_foreign_keys(s["dim_order"], s)


def check_lookup_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_lookup_references(
        typed_log(spark, tables_dir), product_lookup(spark, tables_dir), address_lookup(spark, tables_dir))


def check_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_dependencies(typed_log(spark, tables_dir))


def validate_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_order_log(raw_log(spark, tables_dir))


def duplicate_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_orders_report(raw_log(spark, tables_dir))


def economics_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.economics_mismatch(typed_log(spark, tables_dir))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals_report(typed_log(spark, tables_dir))


# --- baskets -----------------------------------------------------------------------

def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(dim_order(spark, tables_dir), min_baskets=2)


def category_pairs_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.category_pairs_bought_together(typed_log(spark, tables_dir))


def frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.frequent_product_sets(dim_order(spark, tables_dir), min_support=0.005, max_size=3)


# --- approximate -------------------------------------------------------------------

def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_daily_distinct_customers(dim_order(spark, tables_dir))


def approx_distinct_customers_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return approximate.approx_distinct_customers_by_province(s["dim_order"], s["dim_address"])


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _star(spark, tables_dir)
    return approximate.approx_order_value_quantiles(s["dim_order"], s["dim_address"])


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_top_products(dim_order(spark, tables_dir))


# --- identity and current state ------------------------------------------------------

def link_customers_by_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.link_customers_by_phone(typed_log(spark, tables_dir))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.customer_history(typed_log(spark, tables_dir))


def upsert_orders_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_orders(typed_log(spark, tables_dir))


# --- differences explained -----------------------------------------------------------

def overview_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.overview_revisions(typed_log(spark, tables_dir))


def reconcile_profit_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _star(spark, tables_dir)
    return revisions.reconcile_profit_tables(
        tables, insights.overview(tables["dim_order"]), insights.profit_distribute(tables, AS_OF))


def delivery_effect_on_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over the log of members, who have an id of their own."""
    return returning.delivery_effect_on_return(read_order_log(spark, _path(tables_dir, "member_log")), AS_OF, window_days=90)


# --- warehouse jobs ------------------------------------------------------------------
# These run their job eagerly, writing under a fresh folder of the session's
# checkpoint root, and return the job's summary as a lazy DataFrame.

def load_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_jobs.load_star_schema(spark, _path(tables_dir, "order_log"), scratch_folder(spark, "warehouse"))


def build_insight_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_folder(spark, "warehouse")
    warehouse_jobs.load_star_schema(spark, _path(tables_dir, "order_log"), root)
    return warehouse_jobs.build_insight_tables(spark, root, AS_OF)


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse_jobs.build_warehouse(
        spark, _path(tables_dir, "order_log"), scratch_folder(spark, "warehouse"), DATABASE, AS_OF)


def build_constrained_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constrained_jobs.build_constrained_star(spark, _path(tables_dir, "order_log"), scratch_folder(spark, "constrained"))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cube_jobs.build_sales_cube(
        spark, _path(tables_dir, "order_log"), scratch_folder(spark, "warehouse"), DATABASE, AS_OF)


def quarantine_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_folder(spark, "quarantine")
    quarantine_jobs.quarantine_order_log(raw_log(spark, tables_dir), f"{out}/clean", f"{out}/quarantined")
    return quarantine_jobs.read_quarantine(spark, f"{out}/quarantined")


def generate_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synth.generate_order_log(spark, _path(tables_dir, "address"), _path(tables_dir, "product"),
                                    scratch_folder(spark, "generated"), synth.DEFAULT_START, synth.DEFAULT_END,
                                    seed=42)


# --- learned analyses ----------------------------------------------------------------

def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_segments(dim_order(spark, tables_dir), AS_OF, k=4)


def forecast_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.forecast_daily_revenue(dim_order(spark, tables_dir), horizon_days=28)


def predict_customer_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.predict_customer_return(dim_order(spark, tables_dir), window_days=90)


def detect_anomalous_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.detect_anomalous_days(dim_order(spark, tables_dir), weeks=8, threshold=3.0)


def forecast_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.forecast_product_demand(dim_order(spark, tables_dir), DEMAND_AS_OF, horizon_days=28)


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.recommend_products(dim_order(spark, tables_dir), k=5)


# --- building blocks: scans, sinks, typing and calendar functions --------------------

def scan_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed log as text, every row."""
    return raw_log(spark, tables_dir)


def scan_golden_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact written to a warehouse and read back by name."""
    root = scratch_folder(spark, "warehouse")
    warehouse_jobs.load_star_schema(spark, _path(tables_dir, "order_log"), root)
    return storage.read_table(spark, root, "dim_order", warehouse_jobs.TABLE_COLUMNS["dim_order"])


def encode_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed log laid out again as landed text."""
    return encode_order_log(typed_log(spark, tables_dir))


def write_daily_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log landed as one folder per day, read back."""
    root = scratch_folder(spark, "landing")
    land_days(raw_log(spark, tables_dir), root)
    return read_raw_log(spark, root)


def write_table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension written twice as a warehouse table; the second write replaces the first."""
    root = scratch_folder(spark, "warehouse")
    products = dim_product(spark, tables_dir)
    storage.write_table(products.limit(1), root, "dim_product")
    storage.write_table(products, root, "dim_product")
    return storage.read_table(spark, root, "dim_product")


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_log(spark, tables_dir).select("order_id", "log_date", "order_date", "ship_date", "birth_date")


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_log(spark, tables_dir).select(
        "order_id", "log_date", "ship_cost", "buying_price", "selling_price", "product_number", "revenue", "cost",
        "discount", "profit")


def report_date_of_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = dim_order(spark, tables_dir)
    return fact.select("order_id", "order_date", report_date("order_date").alias("report_date"))


def week_start_of_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = dim_order(spark, tables_dir)
    return fact.select("order_id", "order_date", week_start("order_date").alias("week_start"))


def _customers_with(spark: SparkSession, tables_dir: str, value, name: str) -> DataFrame:
    return dim_customer(spark, tables_dir).select("customer_id", "birth_date", value.alias(name))


def age_days365_of_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers_with(spark, tables_dir, age_days365("birth_date", AS_OF), "age_days")


def age_calendar_of_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers_with(spark, tables_dir, age_calendar("birth_date", AS_OF), "age_years")


def age_band_insight_of_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers_with(spark, tables_dir, band_insight(age_days365("birth_date", AS_OF)), "age_type")


def age_band_dashboard_of_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _customers_with(spark, tables_dir, band_dashboard(age_calendar("birth_date", AS_OF)), "age_type")


# --- generator steps, over the given lookups ----------------------------------------------

def _order_day_range(spark: SparkSession, tables_dir: str) -> tuple[dt.date, dt.date]:
    days = dim_order(spark, tables_dir).agg(F.min(report_date("order_date")), F.max(report_date("order_date")))
    first, last = days.first()
    return (first, last) if first else (synth.DEFAULT_START, synth.DEFAULT_END)


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day from the log's first to its last order day."""
    first, last = _order_day_range(spark, tables_dir)
    return synth.date_spine(spark, first, last)


def synth_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A synthetic month of orders drawn from the given lookups (not landed)."""
    return synth.synth_order_log(spark, address_lookup(spark, tables_dir), product_lookup(spark, tables_dir),
                                 synth.DEFAULT_START, synth.DEFAULT_END, seed=42)


def sample_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synth_order_log(spark, tables_dir).select(
        "order_id", "product_id", "category", "sub_category", "product_name", "buying_price", "selling_price",
        "address_id", "province", "district", "ward", "ship_cost")


def synth_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synth_order_log(spark, tables_dir).select(
        "customer_id", "customer_name", "birth_date", "phone_number", "address_id", "ship_cost").distinct()
