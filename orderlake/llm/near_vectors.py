"""Near copies among embedding vectors, found by hashing for Euclidean distance.

Every vector is scaled to length one and projected on random directions; each
projection is cut into intervals of one width, at a random offset. Vectors
that share all intervals of a table share a bucket there, which is likely for near
vectors and unlikely for others. Several tables make up for near vectors that a
border parts. All vectors of a bucket are then compared by their exact cosine.

A bucket of any size is compared in blocks, and a pair counts in the first table in
which it shares a bucket. So links are counted, never listed, and a block only returns who belongs
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from orderlake.llm.components import connected_components
from orderlake.llm.shingles import mixed
from orderlake.llm.tables import stored

# Width of an interval; unrelated vectors of length one are about 1.4 apart.
WIDTH = 2.5
# Share of the pairs exactly at the wanted cosine that at least one table should bring together.
FOUND = 0.99
# Unrelated vectors that a bucket may hold on average, and vectors of one block.
_BUCKET = 1000
_BLOCK = 1024
USABLE = ("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity') AND NOT isnan(x))"
          " AND exists(embedding, x -> x != 0)")


def agreement(distance: float) -> float:
    """The chance that two vectors so far apart fall into the same interval of a random projection."""
    widths = WIDTH / max(distance, 1e-3)
    return erf(widths / sqrt(2)) - sqrt(2 / pi) / widths * (1 - exp(-widths**2 / 2))


def hash_plan(vectors: int, cosine: float) -> tuple[int, int]:
    """How many projections make up a table, and how many tables are needed, for so many vectors."""
    projections = max(ceil(log(max(vectors, 1) / _BUCKET) / -log(agreement(sqrt(2)))), 1)
    return projections, ceil(log(1 - FOUND) / log(1 - agreement(sqrt(2 - 2 * cosine)) ** projections))


@lru_cache(maxsize=8)
def _directions(length: int, projections: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.default_rng(length)
    return (draw.normal(size=(length, tables * projections)), draw.uniform(0, WIDTH, tables * projections),
            draw.integers(0, 1 << 63, projections, dtype=np.uint64) * np.uint64(2) + np.uint64(1))


def _units(flat: np.ndarray, length: int) -> np.ndarray:
    """Rows of ``length`` numbers, each scaled to length one."""
    rows = flat.reshape(-1, length).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _buckets(projections: int, tables: int):
    """A task that adds the bucket of every table to each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(batch.schema.get_field_index("embedding"))
            lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            buckets = np.zeros((len(vectors), tables), np.uint64)
            for length in np.unique(lengths).tolist():
                of_length = np.flatnonzero(lengths == length)
                units = _units(vectors.take(pa.array(of_length)).flatten().to_numpy(zero_copy_only=False), length)
                directions, offsets, odd = _directions(length, projections, tables)
                cells = np.floor((units @ directions + offsets) / WIDTH).astype(np.int64).view(np.uint64)
                joined = (cells.reshape(-1, tables, projections) * odd).sum(axis=2, dtype=np.uint64)
                buckets[of_length] = mixed(joined + np.uint64(length))
            ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * tables)
            column = pa.ListArray.from_arrays(ends, pa.array(buckets.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "buckets"])
    return run


def _together(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the smallest one it is connected with by the pairs (i, j)."""
    label = np.arange(count)
    while True:
        least, lower = np.minimum(label[i], label[j]), label.copy()
        np.minimum.at(lower, i, least)
        np.minimum.at(lower, j, least)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compare(cosine: float):
    """A task that compares the vectors of each key: (node, links, leader) for every vector with links there."""
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        key, node, copies, table, block, other = (
            rows[name].to_numpy() for name in ("key", "node", "copies", "table", "block", "other"))
        vectors = rows["embedding"].combine_chunks()
        length = vectors.value_lengths().to_numpy(zero_copy_only=False)
        buckets = rows["buckets"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else None
        found = [(np.zeros(0, np.int64),) * 3]
        edges = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (length[1:] != length[:-1]))) if len(rows) else []
        for start, end in zip(edges, [*edges[1:], len(rows)]):
            if end - start < 2:
                continue
            units = _units(vectors[start:end].flatten().to_numpy(zero_copy_only=False), int(length[start]))
            first = np.flatnonzero(block[start:end] <= other[start:end])
            second = np.flatnonzero(block[start:end] >= other[start:end])
            near = units[first] @ units[second].T >= cosine
            if block[start] == other[start]:
                near = np.triu(near, 1)
            i, j = np.nonzero(near)
            i, j = first[i], second[j]
            earlier = buckets[start:end, : table[start]]
            new = (earlier[i] != earlier[j]).all(axis=1)
            i, j = i[new], j[new]
            if len(i):
                own, n = copies[start:end], end - start
                links = np.bincount(i, own[j], n) + np.bincount(j, own[i], n)
                linked = np.flatnonzero(links)
                leader = _together(n, i, j)
                found.append((node[start:end][linked], links[linked].astype(np.int64), node[start:end][leader[linked]]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["node", "links", "leader"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            key = rows["key"].to_numpy()
            whole = int(np.flatnonzero(np.append(True, key[1:] != key[:-1]))[-1]) if len(key) else 0
            yield pairs(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest is not None:
            yield pairs(rest)
    return run


def near_vector_groups(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``.
    ``n_links`` counts a vector's links, ``component_id`` is the smallest ``vec_id`` reachable over them, and the
    vector with that id is ``kept``. Equal vectors are linked, and so are repeated rows. Vectors that are null,
    empty or zero, or hold null or non-finite numbers, link with nothing and are kept; so are rows without an
    id. Vectors of different lengths are never linked. Rows that share an id count as versions of one
    vector in ``component_id``. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    same = [F.when(F.expr(USABLE), F.xxhash64(F.lit(lane), "embedding")).alias(name) for lane, name in ((1, "_a"), (2, "_b"))]
    classes = stored(rows.filter(USABLE).groupBy(*same)
                     .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")),
                     "vectors")
    projections, tables = hash_plan(classes.count(), cosine)
    different = classes.select("node", "copies", "embedding")
    hashed = stored(different.mapInArrow(
        _buckets(projections, tables), StructType([*different.schema.fields, StructField("buckets", ArrayType(LongType()))])), "buckets")
    # Stored, so that its size is known and the vectors aren't shuffled to join it while it is small.
    large = stored(hashed.select(F.posexplode("buckets").alias("table", "bucket")).groupBy("table", "bucket").count()
                   .filter(F.col("count") > _BLOCK).select("table", "bucket", F.ceil(F.col("count") / _BLOCK).alias("blocks")), "large-buckets")
    members = (hashed.select("*", F.posexplode("buckets").alias("table", "bucket")).join(large, ["table", "bucket"], "left")
               .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumn("key", F.xxhash64("table", "bucket", F.least("block", "other"), F.greatest("block", "other")))
               .select("key", "node", "copies", "embedding", "buckets", "table", "block", "other"))
    found = stored(members.repartition("key").sortWithinPartitions("key", F.size("embedding"))
                   .mapInArrow(_compare(cosine), "node long, links long, leader long"), "links")
    groups = connected_components(found.filter("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")))
    linked = (classes.select("_a", "_b", "node", "copies")
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
              .select("_a", "_b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    return (rows.select("vec_id", *same).join(linked, ["_a", "_b"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
