"""Hand-computed answers on the five-order store, and on planted faults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture import AS_OF, ORDERS, raw_log, raw_row
from orderlake.operators import dashboard, economics, insights, quality, star
from orderlake.sources.order_log import type_order_log

D = Decimal


def _star(spark, rows=None):
    return star.star_schema(type_order_log(raw_log(spark, rows)))


def _values(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_economics_both_rules(spark):
    typed = type_order_log(raw_log(spark))
    gen = {r.order_id: (r.revenue, r.cost, r.profit) for r in economics.order_economics(typed, "cost").collect()}
    doc = {r.order_id: r.profit for r in economics.order_economics(typed, "revenue").collect()}
    assert gen["o4"] == (D(1400), D(1170), D(230))
    assert gen["o2"] == (D(280), D(230), D(50))
    assert doc == {"o1": D(70), "o2": D(42), "o3": D(89), "o4": D(170), "o5": D(20)}


def test_totals(spark):
    s = _star(spark)
    fact = s["dim_order"]
    assert dashboard.order_count(fact).first()[0] == 5
    assert dashboard.customer_count(s["dim_customer"]).first()[0] == 3
    assert dashboard.grand_total(fact, "revenue").first()[0] == D(2520)
    assert dashboard.grand_total(fact, "cost").first()[0] == D(2055)
    assert dashboard.grand_total(fact, "profit").first()[0] == D(465)


def test_overview(spark):
    got = _values(insights.overview(_star(spark)["dim_order"]), "report_date", "num_order_id",
                  "num_customer_id", "total_revenue", "total_cost", "total_profit")
    assert got == [
        (dt.date(2024, 4, 6), 1, 1, D(280), D(210), D(70)),
        (dt.date(2024, 4, 7), 3, 2, D(2100), D(1725), D(375)),
        (dt.date(2024, 4, 8), 1, 1, D(140), D(120), D(20)),
    ]


def test_profit_distribute_by_band(spark):
    out = insights.profit_distribute(_star(spark), AS_OF)
    by_band = {r.age_type: r.p for r in out.groupBy("age_type").agg(F.sum("total_profit").alias("p")).collect()}
    assert by_band == {"18-24": D(215), "65 and over": D(230), None: D(20)}


def test_series_keep_exact_times_and_sunday_weeks(spark):
    fact = _star(spark)["dim_order"]
    assert dashboard.orders_by_order_date(fact).count() == 4
    assert dashboard.business_by_order_date(fact).count() == 4
    weeks = _values(dashboard.orders_by_week(fact), "week_start", "num_orders")
    assert weeks == [(dt.date(2024, 3, 31), 1), (dt.date(2024, 4, 7), 4)]
    profit = _values(dashboard.business_by_week(fact), "week_start", "total_profit")
    assert profit == [(dt.date(2024, 3, 31), D(70)), (dt.date(2024, 4, 7), D(395))]


def test_dashboard_tables_and_display_order(spark):
    s = _star(spark)
    cat = dashboard.profit_by_category(s["dim_order"], s["dim_product"], ordered=True).collect()
    assert [(r.category, r.total_profit) for r in cat] == [("Seating", D(185)), ("Tables", D(280))]
    age = dashboard.profit_by_age(s["dim_order"], s["dim_customer"], AS_OF, ordered=True).collect()
    assert [(r.age_type, r.total_profit) for r in age] == [("65 and over", D(250)), ("Under 18", D(215))]
    prov = dashboard.profit_by_province(s["dim_order"], s["dim_address"], ordered=True).collect()
    assert [(r.province, r.total_profit) for r in prov] == [("South", D(250)), ("North", D(215))]


def test_unmatched_product_drops_in_inner_and_stays_in_left(spark):
    s = _star(spark)
    s["dim_product"] = s["dim_product"].filter(F.col("product_id") != "p2")
    total = insights.profit_distribute(s, AS_OF).agg(F.sum("total_profit")).first()[0]
    assert total == D(185)
    cat = dashboard.profit_by_category(s["dim_order"], s["dim_product"], ordered=True).collect()
    assert [(r.category, r.total_profit) for r in cat] == [("Seating", D(185)), (None, D(280))]
    fk = {r.key: r.violations for r in quality.check_foreign_keys(s["dim_order"], s).collect()}
    assert fk == {"customer_id": 0, "product_id": 2, "address_id": 0}


def test_second_customer_version_multiplies_rows(spark):
    s = _star(spark)
    extra = spark.createDataFrame([("c2", "Binh", dt.date(1959, 4, 30), "0999999999")], s["dim_customer"].schema)
    s["dim_customer"] = s["dim_customer"].unionByName(extra)
    assert dashboard.customer_count(s["dim_customer"]).first()[0] == 4
    total = dashboard.profit_by_age(s["dim_order"], s["dim_customer"], AS_OF).agg(F.sum("total_profit")).first()[0]
    assert total == D(695)
    pk = {(r.table_name, r.check): r.violations for r in quality.check_primary_keys(s).collect()}
    assert pk[("dim_customer", "repeated_key")] == 1
    assert sum(pk.values()) == 1


def test_repeated_row_keeps_dimensions(spark):
    rows = [raw_row(o) for o in ORDERS] + [raw_row(ORDERS[0])]
    s = _star(spark, rows)
    assert dashboard.order_count(s["dim_order"]).first()[0] == 6
    assert s["dim_customer"].count() == 3 and s["dim_product"].count() == 2 and s["dim_address"].count() == 2


def test_unreadable_profit_is_skipped(spark):
    rows = [raw_row(o) for o in ORDERS[:4]] + [raw_row(ORDERS[4], profit="n/a")]
    fact = _star(spark, rows)["dim_order"]
    assert fact.filter(F.col("order_id") == "o5").first().profit is None
    assert dashboard.grand_total(fact, "profit").first()[0] == D(445)


def test_unreadable_order_date_forms_null_day(spark):
    rows = [raw_row(o) for o in ORDERS[:4]] + [raw_row(ORDERS[4], order_date="2024")]
    days = [r.report_date for r in insights.overview(_star(spark, rows)["dim_order"]).collect()]
    assert sorted(days, key=str) == [dt.date(2024, 4, 6), dt.date(2024, 4, 7), None]


def test_empty_log(spark):
    s = _star(spark, [])
    fact = s["dim_order"]
    assert dashboard.order_count(fact).first()[0] == 0
    assert dashboard.customer_count(s["dim_customer"]).first()[0] == 0
    for measure in ("revenue", "cost", "profit"):
        assert dashboard.grand_total(fact, measure).first()[0] is None
    assert insights.overview(fact).count() == 0
    assert dashboard.profit_by_province(fact, s["dim_address"]).count() == 0


@pytest.mark.parametrize("discount_base,cost_known", [("cost", True), ("revenue", False)])
def test_economics_null_input_gives_null(spark, discount_base, cost_known):
    # Without a selling price there is no revenue; the documented rule also
    # needs revenue for the cost.
    rows = [raw_row(ORDERS[0], selling_price=None)]
    out = economics.order_economics(type_order_log(raw_log(spark, rows)), discount_base).first()
    assert out.revenue is None and out.profit is None
    assert (out.cost is not None) == cost_known
