"""Plan shape: pruned scans, no Python in the hot path, map-side top-k, no cartesian products."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from table_checks import data_dir
from orderlake import reports
from orderlake.operators import dashboard, insights, regional, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = _plan(reports.overview(spark, small_tables))
    read = plan[plan.index("ReadSchema: struct<"):].split(">", 1)[0]
    assert "customer_id" in read and "product_name" not in read and "ward" not in read


@pytest.mark.parametrize("name", ["profit_distribute", "star_join_left", "validate_order_log", "customer_history",
                                  "products_bought_together", "sales_by_period", "days_between_orders"])
def test_no_python_or_cartesian_product(spark, small_tables, name):
    plan = _plan(getattr(reports, name)(spark, small_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert node not in plan


def test_top_k_is_taken_per_task(spark, small_tables):
    assert "TakeOrderedAndProject" in _plan(reports.top_products(spark, small_tables))


@pytest.mark.parametrize("name", ["rank_products_in_category", "upsert_orders_latest"])
def test_top_n_per_group_limits_before_the_shuffle(spark, small_tables, name):
    assert "WindowGroupLimit" in _plan(getattr(reports, name)(spark, small_tables))


def test_customer_history_shuffles_rows_once_and_run_starts_once(spark, small_tables):
    assert _plan(reports.customer_history(spark, small_tables)).count("Exchange hashpartitioning") == 2


def test_filters_on_landing_day_prune_folders(spark, tmp_path, small_tables):
    from orderlake.sources.landing import land_days, read_days
    from orderlake.sources.order_log import read_raw_log
    root = str(tmp_path / "landing")
    land_days(read_raw_log(spark, f"{small_tables}/order_log.parquet"), root)
    plan = _plan(read_days(spark, root, start="2024-06-01", end="2024-06-30"))
    assert "PartitionFilters: [isnotnull(log_date" in plan


def test_hot_customer_partition_is_split_across_tasks(spark, tmp_path):
    """The walk-in account's join partition is split by adaptive skew handling.

    Broadcasts are switched off and thresholds lowered so the small test log
    behaves like a large one; the log is landed as day files, so the fact has
    many map tasks along which the hot partition can be split.
    """
    from orderlake.sources.landing import land_days
    from orderlake.sources.order_log import read_order_log, read_raw_log
    root = str(tmp_path / "landing")
    land_days(read_raw_log(spark, f"{data_dir('sf0.1')}/order_log.parquet"), root)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        s = star.star_schema(read_order_log(spark, root))
        df = star.join_dimension(s["dim_order"], s["dim_customer"], "customer").agg(F.sum("profit"), F.count("birth_date"))
        df.collect()
        plan = _plan(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan


@pytest.mark.parametrize("name", ["read_order_log_report", "overview", "business_by_week", "avg_delivery_days",
                                  "customer_age_bands", "validate_order_log", "sales_by_period"])
def test_results_do_not_depend_on_time_zone_or_ansi_mode(spark, name):
    import os
    from table_checks import normalize
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    baseline = normalize(getattr(reports, name)(spark, odd).collect())
    before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        other = normalize(getattr(reports, name)(spark, odd).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert other == baseline


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_star_join_gives_the_same_rows(spark, small_tables, how):
    from table_checks import normalize
    from orderlake.operators import star
    s = star.star_schema(reports.typed_log(spark, small_tables))
    # The small tables hold keys with several dimension rows, so multiplicity is exercised too.
    assert s["dim_customer"].count() > s["dim_customer"].select("customer_id").distinct().count()
    plain = normalize(star.star_join(s, how).collect())
    assert normalize(star.star_join(s, how, salt=7).collect()) == plain


def test_orders_are_summed_before_the_join_with_customers(spark, small_tables):
    s = star.star_schema(reports.typed_log(spark, small_tables))
    for df in (dashboard.profit_by_age(s["dim_order"], s["dim_customer"], "2024-12-31"),
               regional.purchases_by_age(s["dim_order"], s["dim_customer"], "2024-12-31"),
               insights.profit_distribute(s, "2024-12-31")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        after_join = plan[plan.index("Join "):]
        assert "sum(profit" in after_join or "sum(revenue" in after_join
