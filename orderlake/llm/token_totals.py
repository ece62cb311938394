"""Token totals that are kept current from changes instead of recounted.

Every batch of changes adds one small table of signed sums by source, language
and tokenizer version. A deletion counts negative, and a revision as its
difference. Totals are the sums over all batches. A batch has a name, and
replaying a name changes nothing, so a job may simply run again after a failure.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tokens import word_encoder

KEYS = ["source", "lang", "tokenizer"]
_BATCH = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) for every whole text of ``docs``; a null text has no tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            counts = [np.diff(ends) for _, ends in encoder.encode(batch.column(3))]
            tokens = pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], tokens], ["doc_id", "source", "lang", "tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text")
            .mapInArrow(run, "doc_id long, source string, lang string, tokens long")
            .select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "tokens"))


def commit_changes(changes: DataFrame, store: str, batch: str) -> None:
    """Add ``changes`` (source, lang, tokenizer, before, after) to ``store`` as ``batch``, unless it is there.

    ``before`` and ``after`` are a document's tokens: null before for an insert,
    null after for a deletion. The sums are written as one file, which appears
    whole or not at all. Should two writers commit the same batch, readers count one.
    """
    spark = changes.sparkSession
    if not _batches(spark, store).filter(F.col("batch") == batch).isEmpty():
        return
    signed = changes.groupBy(*KEYS).agg(
        F.sum(F.col("after").isNotNull().cast("long") - F.col("before").isNotNull().cast("long")).alias("documents"),
        F.sum(F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))).cast("long").alias("tokens"))
    (signed.withColumn("batch", F.lit(batch)).withColumn("attempt", F.lit(uuid.uuid4().hex))
     .coalesce(1).write.mode("append").parquet(store))


def _batches(spark: SparkSession, store: str) -> DataFrame:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], _BATCH)
    return spark.read.schema(_BATCH).parquet(store)


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """(source, lang, tokenizer, documents, tokens) over all committed batches; keys without documents are left out."""
    batches = _batches(spark, store)
    counted = batches.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (batches.join(counted, ["batch", "attempt"]).groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents != 0 OR tokens != 0"))
