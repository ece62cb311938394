"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before has written. A run that is given a folder
leaves its stages there, and one that stopped goes on after the last stage it finished. All stages but the last return
the columns of documents, whatever other columns these have.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.languages import UNDETERMINED, identify_languages, train_languages
from orderlake.llm.mixing import fit_mixture, repeat_documents
from orderlake.llm.packing import pack_documents
from orderlake.llm.queries import TOXIC_FROM
from orderlake.llm.similar_documents import similar_groups
from orderlake.llm.tables import finished_table, small, stored
from orderlake.llm.tokens import default_tokenizer
from orderlake.llm.toxicity import score_toxicity, train_toxicity
from orderlake.session import scratch_folder


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` as its text and all other columns in one, so that no new column can clash with them."""
    return docs.select("text", F.struct(*[name for name in docs.columns if name != "text"]).alias("_others"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col("text") if name == "text" else F.col("_others")[name].alias(name) for name in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; label the rest that lack a language, unless there was none to learn."""
    found = identify_languages(_packed(docs.filter(F.col("text").rlike(r"\p{L}"))), train_languages(docs), ["text", "_others"])
    lang = F.coalesce(F.col("_others")["lang"], F.nullif("lang_pred", F.lit(UNDETERMINED)))
    return _unpacked(found.withColumn("_others", F.col("_others").withField("lang", lang)), docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic; all stay if the labels are too few or too alike to learn from."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if model.trees is None:
        return docs
    return _unpacked(score_toxicity(_packed(docs), model, ["text", "_others"]).filter(F.col("score") < TOXIC_FROM), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows are told apart by id and text, so each text that shares an id is judged for itself.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = similar_groups(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    rows = stored(groups.join(keyed.select("_row", "doc_id"), "_row").distinct(), "grouped")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = rows.groupBy("component_id").agg(F.min_by("_row", order).alias("kept"))
    others = small(stored(rows.join(kept, "component_id").filter("_row != kept").select("_row"), "copies"))
    repeated = small(stored(keyed.groupBy("_row").count().filter("count > 1").select("_row"), "repeated"))
    left = keyed.join(others, "_row", "left_anti")
    once = left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return left.join(repeated, "_row", "left_anti").unionByName(once).select(*docs.columns)


def raise_small_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small languages so that these gain weight; none is dropped."""
    return repeat_documents(docs, fit_mixture(docs, docs, "lang"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("languages", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("mixture", raise_small_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written to ``folder``.

    A stage that an earlier run has finished there is read, not run again. Without a folder, the run takes a new one
    in the shared scratch folder.
    """
    folder = folder or scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        if finished_table(spark, path) is None:
            stage(spark, docs, sf_dir).write.parquet(f"{path}/{uuid.uuid4().hex}")
        docs = spark.read.parquet(finished_table(spark, path))
    return docs
