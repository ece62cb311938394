"""Connected components of an undirected graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node id reachable from each node of ``links`` (a, b).

    Every round each node takes the smallest label among its neighbours and
    then the label of that label, so that long chains halve in length. Rounds
    end when no label changes. No component is held in one task.
    """
    both = stored(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                  .union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        roots = labels.select(F.col("node").alias("lower"), F.col("component").alias("root"))
        moved = stored(lower.join(roots, "lower").select(
            "node", F.least("lower", "root").alias("component"),
            (F.least("lower", "root") < F.col("component")).alias("changed")), "labels")
        labels = moved.select("node", "component")
        if moved.filter("changed").isEmpty():
            return labels
