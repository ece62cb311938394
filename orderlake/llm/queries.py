"""Corpus reports, each a function of the session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.fingerprints import fingerprint_edits
from orderlake.llm.languages import identify_languages, train_languages
from orderlake.llm.mixing import fit_mixture, mixture_rates
from orderlake.llm.near_vectors import near_vector_groups
from orderlake.llm.neighbours import nearest_neighbours
from orderlake.llm.packing import pack_documents
from orderlake.llm.quality import score_quality, train_quality
from orderlake.llm.similar_documents import similar_groups
from orderlake.llm.token_totals import commit_changes, count_tokens, token_totals
from orderlake.llm.tokens import default_tokenizer
from orderlake.llm.toxicity import score_toxicity, train_toxicity
from orderlake.llm.url_filter import judge_urls
from orderlake.session import scratch_folder

BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]
TOKENIZER_VERSION = "word_bpe_49k"
TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer())


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, tables_dir, "pages"), BLOCKED_URLS, ALLOWED_URLS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    model = train_languages(docs.filter(~held_out(3, 1)))
    return identify_languages(docs.select("doc_id", "text"), model, ["doc_id"]).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def domain_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to repeat each document so that small language domains gain weight."""
    docs = _table(spark, tables_dir, "documents")
    return mixture_rates(fit_mixture(docs, docs, "lang"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs.filter(~held_out(3, 1)), _table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source and language, from a first load of all documents."""
    store = scratch_folder(spark, "token-totals")
    counts = count_tokens(_table(spark, tables_dir, "documents"), default_tokenizer(), TOKENIZER_VERSION)
    first_load = counts.withColumn("before", F.lit(None).cast("long")).withColumnRenamed("tokens", "after")
    commit_changes(first_load, store, "first-load")
    return token_totals(spark, store)


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shingle count and the smallest document id of its group of near copies."""
    return similar_groups(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprint_edits(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is good, learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(docs.filter(~held_out(5, 0)), _table(spark, tables_dir, "labels"))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links to near copies and the smallest id of its group."""
    return near_vector_groups(_table(spark, tables_dir, "embeddings"))
