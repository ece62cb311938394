"""Operators without an SQL statement, checked against brute force in Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import duck_rows, normalize
from orderlake.operators import  cube, customers, identity, latest
from orderlake import reports
from orderlake.plans import synth
from orderlake.schema import LOG_COLUMNS, TYPED_LOG_SCHEMA


def _typed(spark, rows):
    """Typed-log rows from dicts; missing columns are NULL."""
    full = [tuple(r.get(c) for c in LOG_COLUMNS) for r in rows]
    return spark.createDataFrame(full, TYPED_LOG_SCHEMA)


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_link_customers_matches_union_find(spark):
    # Made-up customers: a long chain through shared phones, a star, loners.
    rows, edges = [], []
    chain = [f"c{i:02d}" for i in range(12)]
    for i, c in enumerate(chain):
        rows.append({"customer_id": c, "phone_number": f"p{i}"})
        rows.append({"customer_id": c, "phone_number": f"p{i + 1}"})
    for c in ("s1", "s2", "s3"):
        rows.append({"customer_id": c, "phone_number": "hub"})
    rows += [{"customer_id": "solo", "phone_number": None}, {"customer_id": "solo2", "phone_number": "own"},
             {"customer_id": None, "phone_number": "hub"}, {"customer_id": "s1", "phone_number": "hub"}]
    by_phone = defaultdict(set)
    for r in rows:
        if r["customer_id"] and r["phone_number"]:
            by_phone[r["phone_number"]].add(r["customer_id"])
    for ids in by_phone.values():
        ids = sorted(ids)
        edges += [(ids[0], x) for x in ids[1:]]
    nodes = sorted({r["customer_id"] for r in rows if r["customer_id"]})
    expected = _components(edges, nodes)
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in identity.link_customers_by_phone(_typed(spark, rows)).collect()}
    assert got == expected


def test_customer_history_runs(spark):
    t = dt.datetime
    base = [
        {"customer_id": "c1", "order_id": "o1", "order_date": t(2024, 1, 1, 9), "customer_name": "An",
         "phone_number": "1"},
        {"customer_id": "c1", "order_id": "o2", "order_date": t(2024, 1, 1, 9), "customer_name": "An",
         "phone_number": "1"},
        {"customer_id": "c1", "order_id": "o3", "order_date": t(2024, 1, 2, 9), "customer_name": "An",
         "phone_number": "2"},
        {"customer_id": "c1", "order_id": "o4", "order_date": t(2024, 1, 3, 9), "customer_name": "An",
         "phone_number": "1"},
        {"customer_id": "c2", "order_id": "o5", "order_date": t(2024, 1, 1, 9), "customer_name": "Bo"},
        {"customer_id": "c2", "order_id": "o6", "order_date": t(2024, 1, 5, 9), "customer_name": "Bo"},
    ]
    hist = identity.customer_history(_typed(spark, base))
    got = sorted((r.customer_id, r.version, r.phone_number, r.valid_from, r.valid_to, r.is_current)
                 for r in hist.collect())
    assert got == [
        ("c1", 1, "1", t(2024, 1, 1, 9), t(2024, 1, 2, 9), False),
        ("c1", 2, "2", t(2024, 1, 2, 9), t(2024, 1, 3, 9), False),
        ("c1", 3, "1", t(2024, 1, 3, 9), None, True),
        ("c2", 1, None, t(2024, 1, 1, 9), None, True),
    ]


def test_revenue_concentration_matches_brute_force(spark):
    revenue = {f"c{i:03d}": Decimal(v) for i, v in enumerate([5, 5, 5, 1, 0, 9, 9, 2, 7, 3, 3, 3])}
    rows = [{"customer_id": c, "revenue": v, "order_date": dt.datetime(2024, 1, 1)} for c, v in revenue.items()]
    rows.append({"customer_id": "c_none", "revenue": None})
    got = {r.top_share: (r.customers, r.revenue_share)
           for r in customers.revenue_concentration(_typed(spark, rows), partitions=3).collect()}
    ranked = sorted(list(revenue.items()) + [("c_none", Decimal(0))], key=lambda kv: (-kv[1], kv[0]))
    total = sum(v for _, v in ranked)
    for share in (0.01, 0.1, 0.2, 0.5):
        n = math.ceil(Decimal(str(share)) * len(ranked))
        assert got[share][0] == n
        assert got[share][1] == pytest.approx(float(sum(v for _, v in ranked[:n]) / total))


def test_latest_orders_merge_is_order_independent(spark):
    rows = []
    for day in range(1, 4):
        for oid in ("o1", "o2"):
            rows.append({"order_id": oid, "log_date": dt.date(2024, 1, day), "product_number": day})
    rows.append({"order_id": "o2", "log_date": dt.date(2024, 1, 3), "product_number": 99})
    typed = _typed(spark, rows)
    one_go = latest.latest_orders(typed)
    current = latest.latest_orders(typed.limit(0))
    for day in range(1, 4):
        part = typed.filter(F.col("log_date") == F.lit(dt.date(2024, 1, day)))
        current = latest.merge_latest(current, part)
        current = latest.merge_latest(current, part)  # merging a day twice changes nothing
    assert normalize(current.collect()) == normalize(one_go.collect())
    got = {r.order_id: (r.log_date, r.product_number) for r in one_go.collect()}
    assert got["o1"] == (dt.date(2024, 1, 3), 3)
    assert got["o2"][0] == dt.date(2024, 1, 3)


def test_only_orders_landed_more_than_once_are_shuffled_whole(spark):
    rows = [{"order_id": oid, "log_date": dt.date(2024, 1, day), "product_number": day}
            for oid, day in (("o1", 1), ("o2", 1), ("o2", 2), ("o3", 2), ("o3", 2), (None, 3))]
    typed = _typed(spark, rows)
    found = latest.latest_orders(typed)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "LeftAnti, BuildRight" in plan and plan.count("Exchange hashpartitioning") == 1
    assert sorted((r.order_id, r.product_number) for r in found.collect()) == [("o1", 1), ("o2", 2), ("o3", 2)]
    # With too many repeated ids to send to every task, the rows are the same.
    assert normalize(latest.latest_orders(typed, sent_ids=1).collect()) == normalize(found.collect())


def _draw(seed, tag, key):
    digest = hashlib.md5(f"{seed}:{tag}:{key}".encode()).hexdigest()
    return int(digest[:15], 16)


def test_generator_matches_its_definition(spark, small_tables):
    start, end, seed = dt.date(2024, 4, 1), dt.date(2024, 4, 5), 7
    address = reports.address_lookup(spark, small_tables)
    product = reports.product_lookup(spark, small_tables)
    log = synth.synth_order_log(spark, address, product, start, end, seed)
    rows = log.collect()
    # Orders per day and the customer sequence, recomputed in plain Python.
    expected_days = [1 + _draw(seed, "orders", i) % 30 for i in range(5)]
    per_day = Counter(r.log_date for r in rows)
    assert [per_day[start + dt.timedelta(days=i)] for i in range(5)] == expected_days
    customers_so_far, expected_customer = 0, []
    for k in range(sum(expected_days)):
        if k == 0 or _draw(seed, "new-customer", k) % 100 < 50:
            expected_customer.append(customers_so_far)
            customers_so_far += 1
        else:
            expected_customer.append(_draw(seed, "returning-customer", k) % customers_so_far)
    by_order = {int(r.order_id.split("_")[0]) - synth.ORDER_ID_BASE: r for r in rows}
    assert sorted(by_order) == list(range(sum(expected_days)))
    for k, r in by_order.items():
        assert int(r.customer_id.split("_")[0]) - synth.CUSTOMER_ID_BASE == expected_customer[k]
        qty = 1 + _draw(seed, "quantity", k) % 20
        assert int(r.product_number) == qty
        assert Decimal(r.revenue) == qty * Decimal(r.selling_price)
        assert Decimal(r.profit) == Decimal(r.revenue) - Decimal(r.cost)
        order_time = dt.datetime.fromisoformat(r.order_date)
        assert order_time.date() == r.log_date
        assert (dt.datetime.fromisoformat(r.ship_date) - order_time).days in (1, 2, 3)
    # A customer's attributes never vary.
    attrs = defaultdict(set)
    for r in rows:
        attrs[r.customer_id].add((r.customer_name, r.birth_date, r.phone_number, r.address_id))
    assert all(len(v) == 1 for v in attrs.values())


def test_generator_ignores_partitioning(spark, small_tables):
    address = reports.address_lookup(spark, small_tables)
    product = reports.product_lookup(spark, small_tables)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = normalize(synth.synth_order_log(spark, address, product, seed=5).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = normalize(synth.synth_order_log(spark, address, product, seed=5).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
    empty = synth.synth_order_log(spark, address, product, dt.date(2024, 5, 2), dt.date(2024, 5, 1), seed=5)
    assert empty.count() == 0


def test_encoding_round_trips_through_typing(spark):
    import os
    from orderlake.sources.order_log import encode_order_log, read_order_log, type_order_log
    typed = read_order_log(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd", "order_log.parquet"))
    again = type_order_log(encode_order_log(typed))
    assert normalize(again.collect()) == normalize(typed.collect())


def test_cube_marks_each_customers_first_rows_without_copying_any(spark):
    # Made-up customers whose rows differ in some group columns only; None is a value of its own.
    months = [dt.date(2023, 5, 1), dt.date(2023, 6, 1), dt.date(2024, 5, 1), None]
    rows = {(f"c{i % 7}", month and month.replace(month=1), month, f"p{i % 3}", f"k{i % 2}", f"s{i % 4}", f"b{i % 5 // 3}")
            for i in range(90) for month in [months[i * i % 4]]}
    names = ["customer_id", *cube._GROUPS]
    table = spark.createDataFrame(sorted(rows, key=str), "customer_id string, year date, month date, province string, category string, sub_category string, age_type string")
    marked = cube._first_rows(table).collect()
    assert len(marked) == len(rows)
    for bit, (_, columns) in enumerate(cube._COMBINATIONS):
        places = [i for i, name in enumerate(names) if name in columns]
        firsts = Counter(tuple(row[i] for i in places) for row in marked if row["_firsts"] >> bit & 1)
        customers_of = defaultdict(set)
        for row in rows:
            customers_of[tuple(row[i] for i in places)].add(row[0])
        assert firsts == {group: len(ids) for group, ids in customers_of.items()}
