"""Helpers shared by the corpus operators: stored intermediate tables and text buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderlake.session import scratch_folder

# So many documents are expected of each larger label, however many labels there are.
_LEAST_OF_EACH = 50


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Cuts the lineage: a lost executor costs a read of the stored rows, not the
    work that led to them.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_table(spark: SparkSession, folder: str) -> str | None:
    """The first table in ``folder`` that was written to its end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return min((status.getPath().getParent().toString() for status in found), default=None)


def small(ids: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``ids``, which should be stored and narrow, marked for broadcasting if there are at most ``rows`` of them."""
    return F.broadcast(ids) if ids.count() <= rows else ids


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset where each text begins and ends.

    A null text counts as empty. ``bytes[offsets[i]:offsets[i + 1]]`` is text ``i``.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, most_bytes: int) -> list[tuple[int, int]]:
    """Row ranges of ``column`` that hold up to ``most_bytes`` of text each; a longer text stands alone."""
    _, offsets = text_buffer(column)
    ranges, start = [], 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        ranges.append((start, end))
        start = end
    return ranges


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], list[pa.Array]],
    fields: list[StructField],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with the columns ``fields``, which ``compute`` derives from each batch of whole texts.

    An input column named like a new one gives way to it. ``keep`` limits the
    input columns that are returned.
    """
    docs = docs.drop(*[field.name for field in fields])
    kept = [name for name in docs.columns if keep is None or name in keep]
    names = kept + [field.name for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(name)) for name in kept]
            yield pa.RecordBatch.from_arrays(columns + compute(batch.column(batch.schema.get_field_index("text"))), names)

    return docs.mapInArrow(run, StructType([docs.schema[name] for name in kept] + fields))


def _turns(counts: Sequence[int], rows: int) -> int:
    """The most that any of ``counts`` gives when all take turns until ``rows`` are drawn."""
    for others, count in enumerate(sorted(counts)):
        share = rows // (len(counts) - others)
        if count > share:
            return share
        rows -= count
    return max(counts, default=0)


def sample_of_each(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int) -> DataFrame:
    """About ``rows`` documents (doc_id, text, label, weight) in which every value of ``label`` has its share.

    Labels are counted over all rows. Small ones are taken whole, and larger ones
    give equally many documents, drawn by a hash of their ids; none is held below
    ``_LEAST_OF_EACH``. ``weight`` tells how many documents of its label a row
    stands for. Rows without an id, text or label are passed over, and texts end
    after ``max_chars``. An id with several labels counts with the highest, and one with several texts with the first in their order.
    """
    known = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", F.substring("text", 1, max_chars).alias("text"))
    ids = stored(docs.filter(F.col("text").isNotNull()).select("doc_id").distinct().join(known, "doc_id"), "labelled")
    counts = stored(ids.groupBy("label").agg(F.count("*").alias("n")), "labelled")
    most = max(_turns([row["n"] for row in counts.select("n").collect()], rows), _LEAST_OF_EACH)
    weight = F.greatest(F.col("n") / most, F.lit(1.0))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    chosen = (ids.join(F.broadcast(counts), "label").withColumn("weight", weight)
              .filter(draw * F.col("weight") < 1).select("doc_id", "label", "weight"))
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int) -> DataFrame:
    """Up to ``rows`` documents (doc_id, text, label) to learn from, drawn by a hash of their ids.

    Rows without an id, text or label are passed over. Texts end after
    ``max_chars``, which bounds the sample's size. An id with several
    labels counts with the highest, and one with several texts with the first in their order.
    """
    known = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", F.substring("text", 1, max_chars).alias("text"))
    chosen = (docs.filter(F.col("text").isNotNull()).select("doc_id").distinct().join(known, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
