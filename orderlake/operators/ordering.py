"""Global row positions without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task. To
number rows in a global order instead, the rows are range-partitioned by that
order (Spark samples the keys to balance partitions), each partition's row
count gives its offset (one small row per partition), and a window
partitioned by the range partition numbers rows inside it. The ranged rows
are checkpointed so partition numbers stay fixed if a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    running: dict[str, Column] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_position`` (1-based, in ``order``) and running totals of ``running``.

    ``order`` must be a total order (end it with a unique key) for positions
    to be deterministic. ``running`` maps output names to numeric columns
    whose cumulative sums, in the same order, are added.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    running = running or {}
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    inner = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", F.count(F.lit(1)).over(inner).alias("_local"),
                          *[F.sum(c).over(inner).alias(f"_run_{name}") for name, c in running.items()])
    per_part = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                          *[F.sum(c).alias(f"_s_{name}") for name, c in running.items()])
    # One row per range partition, so this window is small.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.sum(f"_s_{name}").over(before).alias(f"_off_{name}") for name in running])
    out = local.join(F.broadcast(offsets), "_pid").withColumn("_position", F.col("_off") + F.col("_local"))
    for name in running:
        out = out.withColumn(name, F.coalesce(F.col(f"_off_{name}"), F.lit(0)) + F.col(f"_run_{name}"))
    drop = ["_pid", "_local", "_off"] + [f"_run_{n}" for n in running] + [f"_off_{n}" for n in running]
    return out.drop(*drop)
