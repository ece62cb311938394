"""Aggregate expressions with the warehouse's result types.

Money sums are exact decimals widened to decimal(38,4); they skip NULLs and
are NULL when a group has no value. Means are computed as a double of the
exact sum over a count, so they do not depend on decimal ``avg`` rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schema import TOTAL


def total(name: str, alias: str | None = None) -> Column:
    """Exact decimal(38,4) sum of a money column."""
    return F.sum(F.col(name)).cast(TOTAL).alias(alias or f"total_{name}")


def units(name: str = "product_number", alias: str = "units") -> Column:
    """Sum of quantities as bigint (NULL when the group has none)."""
    return F.sum(F.col(name)).cast("bigint").alias(alias)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the divisor is NULL or 0."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0)).cast("double"))


def mean(value: Column, alias: str) -> Column:
    """double(sum) / count of non-NULL values, NULL when there are none."""
    return ratio(F.sum(value), F.count(value)).alias(alias)
