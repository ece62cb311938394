"""Strict typing of landed text, and the two ages and bands."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions import (
    age_calendar,
    age_days365,
    band_dashboard,
    band_insight,
    strict_date,
    strict_decimal,
    strict_int,
    strict_timestamp,
    week_start,
)


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("text,expected", [
    ("2024-02-29 10:00:00", dt.datetime(2024, 2, 29, 10)),
    ("2024-02-30 10:00:00", None),
    ("2023-02-29 00:00:00", None),
    ("2024-01-01 24:00:00", None),
    ("2024", None),
    ("15/03/2024 08:30:00", None),
    ("2024-01-01 10:00:00\n", None),
    ("None", None),
    ("", None),
    (None, None),
])
def test_strict_timestamp(spark, text, expected):
    assert _one(spark, strict_timestamp, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("1965-08-17", dt.date(1965, 8, 17)), ("06/10/2002", None), ("", None), ("1965-8-17", None),
    ("2023-02-29", None),
])
def test_strict_date(spark, text, expected):
    assert _one(spark, strict_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("7", 7), ("-2", -2), ("0", 0), ("007", 7), ("3.0", None), ("mười", None), ("", None),
    ("+3", None), ("99999999999", None),
])
def test_strict_int(spark, text, expected):
    assert _one(spark, strict_int, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("125000.0", Decimal("125000.00")), (" 5 ", Decimal("5.00")), ("0.125", Decimal("0.13")),
    ("-0.125", Decimal("-0.13")), ("+5", Decimal("5.00")), ("1e5", None), ("NaN", None), ("n/a", None),
    ("1.234.567,5", None), ("None", None), ("", None), (".5", None), ("5.", None),
    ("123456789012345.5", None),
])
def test_strict_decimal(spark, text, expected):
    assert _one(spark, lambda c: strict_decimal(c, 14, 2), text) == expected


def test_week_starts_on_sunday(spark):
    days = [dt.date(2024, 4, 6), dt.date(2024, 4, 7), dt.date(2024, 4, 13)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r.w for r in df.select(week_start("d").alias("w")).collect()] == [
        dt.date(2024, 3, 31), dt.date(2024, 4, 7), dt.date(2024, 4, 7)]


@pytest.mark.parametrize("birth,as_of,days365,years", [
    (dt.date(2006, 5, 1), dt.date(2024, 4, 30), 18, 17),
    (dt.date(1959, 4, 30), dt.date(2024, 4, 30), 65, 65),
    (dt.date(2000, 2, 29), dt.date(2023, 2, 28), 23, 22),
    (dt.date(2000, 2, 29), dt.date(2023, 3, 1), 23, 23),
    (dt.date(2025, 6, 1), dt.date(2024, 12, 31), 0, 0),
    (dt.date(2026, 6, 1), dt.date(2024, 12, 31), -1, -1),
    (None, dt.date(2024, 12, 31), None, None),
])
def test_ages(spark, birth, as_of, days365, years):
    df = spark.createDataFrame([(birth,)], "b date")
    row = df.select(age_days365("b", as_of).alias("d"), age_calendar("b", as_of).alias("y")).first()
    assert (row.d, row.y) == (days365, years)


@pytest.mark.parametrize("age,insight,dashboard", [
    (17, "under 18", "Under 18"), (18, "18-24", "18-24"), (24, "18-24", "18-24"), (25, "25-34", "25-34"),
    (64, "55-64", "55-64"), (65, "65 and over", "65 and over"), (None, None, "65 and over"),
    (-3, "under 18", "Under 18"),
])
def test_bands(spark, age, insight, dashboard):
    df = spark.createDataFrame([(age,)], "a int")
    row = df.select(band_insight("a").alias("i"), band_dashboard("a").alias("d")).first()
    assert (row.i, row.d) == (insight, dashboard)
