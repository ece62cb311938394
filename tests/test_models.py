"""Learned analyses: held-out accuracy on the store's tables, planted signals on made-up days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from orderlake import reports
from orderlake.operators import models
from orderlake.operators.best_products import best_products
from orderlake.schema import FACT_COLUMNS, TYPED_LOG_SCHEMA


def _fact(spark, rows):
    schema = TYPED_LOG_SCHEMA
    full = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(full, schema).select(*FACT_COLUMNS)


def test_return_model_ranks_planted_loyalty(spark):
    # Made-up customers: loyal ones order every week, one-off ones once early on.
    rows = []
    start = dt.date(2024, 1, 1)
    for i in range(40):
        loyal = i % 2 == 0
        days = range(0, 200, 7) if loyal else [i]
        for d in days:
            rows.append({"order_id": f"c{i}_{d}", "customer_id": f"c{i}", "revenue": Decimal(100),
                         "order_date": dt.datetime.combine(start + dt.timedelta(days=d), dt.time(10))})
    fact = _fact(spark, rows)
    model = models.return_model(fact, start + dt.timedelta(days=100), 90)
    held_out = models._return_training(fact, start + dt.timedelta(days=105), 90)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(held_out))
    assert auc > 0.9


def test_return_scores_are_calibrated_on_a_held_out_window(spark, medium_tables):
    fact = reports.dim_order(spark, medium_tables)
    last = fact.agg(F.max(F.to_date("order_date"))).first()[0]
    model = models.return_model(fact, last - dt.timedelta(days=270), 90)
    held_out = model.transform(models._return_training(fact, last - dt.timedelta(days=90), 90))
    row = held_out.agg(F.avg("label").alias("rate"),
                       F.avg(vector_to_array("probability")[1]).alias("predicted")).first()
    assert abs(row.predicted - row.rate) < 0.05
    probs = models.predict_customer_return(fact).select("return_probability").collect()
    assert all(0.0 <= r.return_probability <= 1.0 for r in probs)


def test_forecast_recovers_a_weekly_pattern(spark):
    # Made-up history: revenue 100 on weekdays, 300 on Sundays, for 20 weeks.
    start = dt.date(2024, 1, 7)
    rows = []
    for i in range(140):
        day = start + dt.timedelta(days=i)
        value = 300 if day.weekday() == 6 else 100
        rows.append({"order_id": f"o{i}", "order_date": dt.datetime.combine(day, dt.time(12)),
                     "revenue": Decimal(value), "cost": Decimal(value // 2), "profit": Decimal(value - value // 2)})
    out = models.forecast_daily_revenue(_fact(spark, rows), horizon_days=14).collect()
    assert len(out) == 14
    for r in out:
        expected = 300 if r.report_date.weekday() == 6 else 100
        assert abs(r.revenue - expected) < 0.15 * expected


def test_anomalous_day_is_flagged(spark):
    # Made-up history: ten orders a day with small wobble, one day with 100.
    start = dt.date(2024, 1, 1)
    rows = []
    spike = start + dt.timedelta(days=70)
    for i in range(84):
        day = start + dt.timedelta(days=i)
        n = 100 if day == spike else 10 + (i % 3)
        for j in range(n):
            rows.append({"order_id": f"o{i}_{j}", "order_date": dt.datetime.combine(day, dt.time(9)),
                         "revenue": Decimal(50), "profit": Decimal(10)})
    flagged = [r.report_date for r in models.detect_anomalous_days(_fact(spark, rows)).filter("is_anomaly").collect()]
    assert flagged == [spike]


def test_segments_are_numbered_by_spend(spark, small_tables):
    seg = models.customer_segments(reports.dim_order(spark, small_tables), dt.date(2024, 12, 31), k=3)
    means = {r.segment: r.m for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).collect()}
    assert sorted(means) == [0, 1, 2]
    assert means[0] >= means[1] >= means[2]


def test_recommendations_follow_similar_customers(spark):
    # Made-up purchases: two groups of customers with disjoint tastes.
    rows = []
    when = dt.datetime(2024, 1, 1, 10)
    for g, products in (("a", ["p1", "p2", "p3", "p4"]), ("b", ["q1", "q2", "q3", "q4"])):
        for i in range(12):
            bought = [p for k, p in enumerate(products) if k != i % 4]
            for p in bought:
                rows.append({"customer_id": f"{g}{i}", "product_id": p, "order_id": f"{g}{i}{p}", "order_date": when})
    recs = models.recommend_products(_fact(spark, rows), k=2).collect()
    assert recs
    for r in recs:
        assert r.product_id[0] == ("p" if r.customer_id.startswith("a") else "q")


def test_best_products_are_those_of_all_scores(spark):
    # Made-up factors; the first 50 customers share one vector, and more products than one block holds.
    draw = np.random.default_rng(0)
    users, items = (draw.normal(size=(n, 4)).astype(np.float32) for n in (300, 9000))
    users[:50] = users[0]
    frames = [spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id int, features array<float>") for rows in (users, items)]
    found = best_products(*frames, k=3, rank=4)
    assert found.count() == 900
    scores = users @ items.T
    for row in found.collect():
        assert row._item == np.argsort(-scores[row._user])[row._pos]
        assert abs(row.rating - scores[row._user, row._item]) < 1e-4


def test_fewer_products_than_wanted_are_all_returned(spark):
    users = spark.createDataFrame([(7, [1.0, 0.0])], "id int, features array<float>")
    items = spark.createDataFrame([(1, [0.0, 0.0]), (2, [-1.0, 0.0])], "id int, features array<float>")
    assert [(r._user, r._pos, r._item) for r in best_products(users, items, k=5, rank=2).orderBy("_pos").collect()] == [(7, 0, 1), (7, 1, 2)]
