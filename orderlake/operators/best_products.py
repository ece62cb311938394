"""The best products of every customer, from the factor vectors of both.

A customer's score for a product is the product of their two vectors. Customers with one purchase of the
same product have equal vectors, so each different vector is scored once. Vectors and products meet
in blocks, as matrices. A task sees the longest product vectors first, and a
customer leaves a search as soon as no later product is long enough to reach the worst of their best ones; so
nobody loses a product to this shortcut.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors of one block, and products that one task goes through.
_BLOCK = 4096
_PRODUCTS = 1 << 20
# Products scored at once, so that the scores of a block stay in the processor's cache.
_STEP = 512


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every column of up to ``_BLOCK`` rows as the bytes of one array."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK):
            columns = [c.flatten() if pa.types.is_list(c.type) else c for c in batch.slice(start, _BLOCK).columns]
            yield pa.RecordBatch.from_arrays([pa.array([c.to_numpy().tobytes()], pa.binary()) for c in columns], batch.schema.names)


class _Search:
    """The ``k`` best products so far of each vector in a block."""

    def __init__(self, vectors: np.ndarray, k: int) -> None:
        self.vectors, self.k = vectors, k
        # A little more than the length, as scores are rounded.
        self.reach = np.linalg.norm(vectors.astype(np.float64), axis=1) * (1 + 1e-5)
        self.scores = np.full((len(vectors), k), -np.inf, np.float32)
        self.products = np.zeros((len(vectors), k), np.int32)

    def add(self, products: np.ndarray, factors: np.ndarray) -> None:
        lengths = np.linalg.norm(factors.astype(np.float64), axis=1)
        for start in range(0, len(products), _STEP):
            step = slice(start, start + _STEP)
            rows = np.flatnonzero(self.reach * lengths[step].max() >= self.scores.min(axis=1))
            scores = self.vectors[rows] @ factors[step].T
            better = scores.max(axis=1, initial=-np.inf) > self.scores[rows].min(axis=1)
            rows, scores = rows[better], scores[better]
            scores = np.concatenate([self.scores[rows], scores], axis=1)
            top = np.argpartition(-scores, self.k - 1, axis=1)[:, : self.k]
            among = np.concatenate([self.products[rows], np.broadcast_to(products[step], (len(rows), len(products[step])))], axis=1)
            self.scores[rows] = np.take_along_axis(scores, top, axis=1)
            self.products[rows] = np.take_along_axis(among, top, axis=1)

    def found(self) -> pa.RecordBatch:
        known = np.isfinite(self.scores)
        best = pa.StructArray.from_arrays([pa.array(self.scores[known]), pa.array(self.products[known])], ["rating", "_item"])
        ends = np.append(0, known.sum(axis=1).cumsum()).astype(np.int32)
        wide = np.arange(len(self.vectors) + 1, dtype=np.int32) * self.vectors.shape[1]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(wide), pa.array(self.vectors.reshape(-1))), pa.ListArray.from_arrays(pa.array(ends), best)],
            ["features", "best"])


def _search(k: int, rank: int):
    """A task that takes pairs of a block of vectors and a block of products, and returns each vector's best."""
    def run(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, search = None, None
        for batch in pairs:
            for vectors, products, factors in zip(*(column.to_pylist() for column in batch.columns)):
                if vectors != block:
                    if search:
                        yield search.found()
                    block, search = vectors, _Search(np.frombuffer(vectors, np.float32).reshape(-1, rank), k)
                search.add(np.frombuffer(products, np.int32), np.frombuffer(factors, np.float32).reshape(-1, rank))
        if search:
            yield search.found()
    return run


def best_products(users: DataFrame, items: DataFrame, k: int, rank: int) -> DataFrame:
    """(_user, _pos, _item, rating) of the ``k`` products with the highest scores per user, best first.

    ``users`` and ``items`` are the factors of a fitted model: (id, features), with ``rank`` numbers each.
    """
    spark = users.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vectors = (users.select("features").distinct().repartition(tasks)
               .mapInArrow(_packed, "features binary").withColumnRenamed("features", "vectors"))
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    products = (items.select("id", "features").repartition(max(ceil(items.count() / _PRODUCTS), 1)).sortWithinPartitions(length.desc())
                .mapInArrow(_packed, "id binary, features binary"))
    # The hint keeps the products off the driver, and their order within a task.
    found = (vectors.crossJoin(products.hint("shuffle_replicate_nl"))
             .mapInArrow(_search(k, rank), "features array<float>, best array<struct<rating: float, _item: int>>"))
    best = found.groupBy("features").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best")), asc=False), 1, k).alias("best"))
    return (users.join(best, "features").select(F.col("id").alias("_user"), F.posexplode("best").alias("_pos", "_best"))
            .select("_user", "_pos", "_best._item", "_best.rating"))
