"""The star with declared keys, blanked customers, expected demand and returns after deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fixture import ORDERS, raw_log, raw_row
from table_checks import assert_same_rows, duck_rows, normalize
from orderlake.operators import demand, returning
from orderlake.operators.star import dim_order
from orderlake.plans import anonymise, constrained
from orderlake.sources import warehouse as storage
from orderlake.sources.landing import land_days
from orderlake.sources.order_log import read_order_log, read_raw_log, type_order_log


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="orderlake-test-")


def _files(root: str) -> dict[str, tuple[int, bytes]]:
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                with open(path, "rb") as file:
                    found[os.path.relpath(path, root)] = (os.stat(path).st_mtime_ns, file.read())
    return found


def test_constrained_star_keeps_one_version_and_sets_rejected_rows_apart(spark):
    rows = [raw_row(o) for o in ORDERS]
    rows += [
        raw_row(ORDERS[0], order_id=" o1 ", product_number="9", log_date=dt.date(2024, 4, 9)),  # a later version of o1
        raw_row(ORDERS[2], order_id="o6", order_date="2024-04-09 10:00:00", phone_number="0911111111"),  # c1's newest order
        raw_row(ORDERS[3], order_id="o7", customer_id="  "),
        raw_row(ORDERS[3], order_id=None, address_id=None),
    ]
    log_path, root = os.path.join(_scratch(), "log"), _scratch()
    raw_log(spark, rows).write.parquet(log_path)
    got = {row.order_id: row for row in constrained.build_constrained_star(spark, log_path, root).collect()}
    assert sorted(got) == ["o1", "o2", "o3", "o4", "o5", "o6"]
    assert got["o1"].product_number == 9
    assert {got[o].phone_number for o in ("o1", "o2", "o3", "o6")} == {"0911111111"}
    rejected = storage.read_table(spark, root, constrained.REJECTED)
    assert sorted((row.order_id or "", *row.missing_keys) for row in rejected.collect()) == [
        ("", "order_id", "address_id"), ("o7", "customer_id")]


@pytest.mark.parametrize("fault", ["repeated customer", "missing product", "null address"])
def test_a_broken_key_replaces_no_table(spark, fault):
    log_path, root = os.path.join(_scratch(), "log"), _scratch()
    raw_log(spark).write.parquet(log_path)
    constrained.build_constrained_star(spark, log_path, root)
    before = {name: storage.committed_version(spark, root, name) for name in constrained.STAR_TABLES}
    orders = constrained.kept_orders(read_order_log(spark, log_path))
    frames = {f"dim_{d}": constrained.current_attributes(orders, d) for d in constrained.DIMENSIONS}
    frames["dim_order"] = constrained.stored_fact(orders)
    if fault == "repeated customer":
        frames["dim_customer"] = frames["dim_customer"].union(frames["dim_customer"])
    elif fault == "missing product":
        frames["dim_product"] = frames["dim_product"].filter("product_id <> 'p1'")
    else:
        frames["dim_address"] = frames["dim_address"].withColumn("address_id", F.lit(None).cast("string"))
    with pytest.raises(constrained.BrokenKeys):
        constrained.replace_star_if_keys_hold(spark, root, frames)
    assert {name: storage.committed_version(spark, root, name) for name in constrained.STAR_TABLES} == before


def test_blanking_rewrites_only_days_with_something_to_blank(spark):
    as_of = dt.date(2024, 4, 10)
    old, older = dt.date(2023, 1, 5), dt.date(2023, 1, 4)
    rows = [
        raw_row(ORDERS[0]),                                                   # c1 is active
        raw_row(ORDERS[0], order_id="x1", log_date=older),                    # so its old row keeps its name
        raw_row(ORDERS[3], order_id="x2", log_date=old),                      # c2 is not
        raw_row(ORDERS[0], order_id="x3", log_date=old),                      # shares c2's day
        raw_row(ORDERS[3], order_id="x4", customer_id=None, log_date=old),    # nobody's row is judged by its day
        raw_row(ORDERS[3], order_id="x5", customer_id=None, log_date=as_of),
        raw_row(ORDERS[4], order_id="x6", log_date=as_of - dt.timedelta(days=365)),  # c3: just within the limit
    ]
    landing, root = os.path.join(_scratch(), "landing"), _scratch()
    land_days(raw_log(spark, rows + rows[2:3]), landing)
    before = _files(landing)

    def run():
        return anonymise.anonymise_inactive_customers(spark, landing, root, os.path.join(_scratch(), "staging"), as_of)

    got = run().collect()
    assert len(got) == len(rows) + 1
    assert {row.order_id for row in got if row.customer_name is None} == {"x2", "x4"}
    assert all(row.birth_date is None and row.phone_number is None for row in got if row.customer_name is None)
    after = _files(landing)
    touched = f"log_date={old}"
    assert {p: f for p, f in before.items() if touched not in p} == {p: f for p, f in after.items() if touched not in p}
    named = storage.read_table(spark, root, "dim_customer").filter("customer_id = 'c2' AND customer_name IS NOT NULL")
    assert named.count() == 0
    run()
    assert _files(landing) == after


def test_only_customers_with_something_left_to_blank_are_looked_up(spark, monkeypatch):
    as_of, old, looked_up = dt.date(2024, 4, 10), dt.date(2023, 1, 5), []
    blank = {"customer_name": None, "birth_date": None, "phone_number": None}
    rows = [
        raw_row(ORDERS[0]), raw_row(ORDERS[0], order_id="x1", log_date=old),              # c1 is active
        raw_row(ORDERS[3], order_id="x2", log_date=old, **blank),                         # c2 was blanked before
        raw_row(ORDERS[4], order_id="x3", log_date=old, **blank | {"phone_number": "1"}),  # c3 has a phone number left
        raw_row(ORDERS[4], order_id="x4", log_date=old, customer_id=None),
    ]
    blank_inactive = anonymise.blank_inactive
    monkeypatch.setattr(anonymise, "blank_inactive", lambda log, ids: looked_up.extend(ids.collect()) or blank_inactive(log, ids))
    landing = os.path.join(_scratch(), "landing")
    land_days(raw_log(spark, rows), landing)
    got = anonymise.anonymise_inactive_customers(spark, landing, _scratch(), os.path.join(_scratch(), "staging"), as_of).collect()
    assert [row.customer_id for row in looked_up] == ["c3"]
    assert {row.order_id for row in got if row.phone_number} == {"o1", "x1"}


def test_blanked_log_matches_its_sql(spark, small_tables):
    landing = os.path.join(_scratch(), "landing")
    land_days(read_raw_log(spark, os.path.join(small_tables, "order_log.parquet")).filter("log_date < '2023-03-01' OR log_date > '2024-12-01'"), landing)
    got = anonymise.anonymise_inactive_customers(spark, landing, _scratch(), os.path.join(_scratch(), "staging"), dt.date(2024, 12, 31))
    sql = anonymise.ANONYMISED_LOG_SQL.replace(
        "FROM order_log", "FROM (SELECT * FROM order_log WHERE log_date < DATE '2023-03-01' OR log_date > DATE '2024-12-01')")
    assert_same_rows(got, duck_rows(sql, small_tables))


@pytest.mark.parametrize("as_of", [dt.date(2024, 6, 30), dt.date(2024, 12, 3)])
def test_demand_beats_repeating_the_last_weeks(spark, medium_tables, as_of):
    fact = dim_order(read_order_log(spark, os.path.join(medium_tables, "order_log.parquet")))
    expected = {row.product_id: row.expected_units for row in demand.forecast_product_demand(fact, as_of).collect()}

    def sold(first: dt.date, last: dt.date) -> dict[str, int]:
        days = fact.filter(F.to_date("order_date").between(F.lit(first), F.lit(last))).dropna(subset=["product_id", "product_number"])
        return {row[0]: row[1] for row in days.groupBy("product_id").agg(F.sum("product_number")).collect()}

    actual = sold(as_of + dt.timedelta(days=1), as_of + dt.timedelta(days=28))
    plain = sold(as_of - dt.timedelta(days=27), as_of)

    def error(forecast: dict) -> float:
        return sum((forecast.get(p, 0) - actual.get(p, 0)) ** 2 for p in expected.keys() | actual.keys())

    assert min(expected.values()) >= 0
    assert error(expected) <= 0.8 * error(plain)
    early = fact.filter(F.to_date("order_date") <= F.lit(as_of))
    assert normalize(demand.forecast_product_demand(early, as_of).collect()) == normalize(expected.items())


def test_demand_without_recent_sales_or_with_returned_goods(spark):
    fact = dim_order(type_order_log(raw_log(spark, [raw_row(ORDERS[0]), raw_row(ORDERS[1], product_number="-4"), raw_row(ORDERS[2], product_id=None)])))
    late = demand.forecast_product_demand(fact, dt.date(2026, 1, 1)).collect()
    assert {row.product_id: row.expected_units for row in late} == {"p1": 0.0, "p2": 0.0}
    assert demand.forecast_product_demand(fact, dt.date(2020, 1, 1)).count() == 0
    soon = {row.product_id: row.expected_units for row in demand.forecast_product_demand(fact, dt.date(2024, 4, 8)).collect()}
    assert soon["p2"] == 0.0 and soon["p1"] >= 0


def test_returns_at_the_edges_of_the_window(spark):
    def order(customer: str, ordered: str, shipped: str | None) -> dict:
        return raw_row(ORDERS[0], customer_id=customer, order_date=ordered, ship_date=shipped)

    rows = [
        order("in", "2024-01-01 08:00:00", "2024-01-03 07:00:00"), order("in", "2024-04-02 07:00:00", None),    # exactly 90 days later
        order("out", "2024-01-01 08:00:00", "2024-01-03 07:00:00"), order("out", "2024-04-02 07:00:01", None),  # a second too late
        order("same", "2024-01-01 08:00:00", "2024-01-01 08:00:00"),                                              # its own order is no return
        order("back", "2024-01-05 08:00:00", "2024-01-04 08:00:00"),                                              # delivered before it was ordered
    ]
    got = returning.delivery_effect_on_return(type_order_log(raw_log(spark, rows)), dt.date(2024, 12, 31)).collect()
    assert sorted(tuple(row) for row in got) == [(0, 1, 0, 0.0), (1, 2, 1, 0.5)]
