"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a few hundred pivots,
nearest first. Each block of vectors keeps one inverted file per pivot, holding the place that
pivot has with every vector of the block. A query reads the files of its own nearest pivots and
ranks vectors by footrule distance, the sum of the differences in place. The
best share of every block is then compared by true distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.tables import stored

PIVOTS = 256
# Inverted files a query reads, and the share of a block that is compared by true distance.
FILES_READ = 96
RERANKED = 0.08
_LEAST_RERANKED = 256
_BLOCK_VECTORS = 4096
_BLOCK_QUERIES = 4096
_FOUND = "query_id long, vec_id long, score double"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ pivots.T + (pivots**2).sum(axis=1)


def _places(order: np.ndarray) -> np.ndarray:
    """The place of each pivot in each row of ``order``."""
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None].repeat(len(order), 0), axis=1)
    return places


def _search(pivots: np.ndarray, k: int):
    """A task that finds the ``k`` nearest of a block's vectors for each query of a block."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(vectors) and len(queries):
            vectors = vectors.sort_by("vec_id")
            ids, rows = vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"])
            files = np.ascontiguousarray(_places(np.argsort(_distances(rows, pivots), axis=1, kind="stable")).T)
            asked = _matrix(queries["embedding"])
            orders = np.argsort(_distances(asked, pivots), axis=1, kind="stable")[:, :FILES_READ]
            kept = max(int(RERANKED * len(ids)), _LEAST_RERANKED, 4 * k)
            for query_id, query, order in zip(queries["vec_id"].to_numpy(), asked, orders):
                footrule = np.abs(files[order] - np.arange(len(order), dtype=np.int16)[:, None]).sum(axis=0, dtype=np.int32)
                near = np.sort(np.argsort(footrule, kind="stable")[: kept + 1])
                near = near[ids[near] != query_id]
                score = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
                best = np.argsort(score, kind="stable")[:k]
                found.append((np.full(len(best), query_id), ids[near[best]], score[best]))
        columns = zip(*found) if found else [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, columns))))
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found to each row of ``vectors`` for which ``is_query`` holds.

    ``score`` is the Euclidean distance; ties go to the smaller ``vec_id``.
    Rows without an id and vectors that are null, zero, or hold null or
    non-finite numbers take no part, nor do vectors of another length than
    most. Rows that share the query's id count as the query's own. The pivots
    are up to ``pivots`` different vectors drawn by hash; every vector is indexed.
    """
    usable = F.expr("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity') AND NOT isnan(x))"
                    " AND exists(embedding, x -> x != 0)")
    rows = vectors.filter(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asked"))
    sizes = (rows.groupBy(F.size("embedding").alias("width"))
             .agg(F.count("*").alias("n"), F.count_if("asked").alias("queries")).orderBy(F.desc("n"), "width").first())
    if sizes is None or sizes["queries"] == 0:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("embedding") == sizes["width"])
    sample = (rows.groupBy(F.xxhash64("embedding").alias("draw")).agg(F.min("vec_id").alias("vec_id"))
              .orderBy("draw").limit(pivots).select("vec_id"))
    chosen = rows.join(F.broadcast(sample), "vec_id").orderBy("vec_id").select("embedding").limit(pivots).toPandas()
    pivot_rows = np.array(chosen["embedding"].tolist(), np.float64)

    vector_blocks = -(-sizes["n"] // _BLOCK_VECTORS)
    query_blocks = -(-sizes["queries"] // _BLOCK_QUERIES)

    def block(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    indexed = rows.select("vec_id", "embedding", block(vector_blocks, 1).alias("v"), every(query_blocks).alias("q"))
    queries = rows.filter("asked").select("vec_id", "embedding", block(query_blocks, 2).alias("q"), every(vector_blocks).alias("v"))
    search = _search(pivot_rows, k)
    found = stored(indexed.groupBy("v", "q").cogroup(queries.groupBy("v", "q")).applyInArrow(search, _FOUND), "neighbours")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
