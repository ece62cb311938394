"""Rates at which to repeat documents so that a corpus meets target weights.

A classifier fitted on labelled documents gives every document a probability
for each domain, so a document belongs partly to several. Projected gradient
steps then find nonnegative rates whose expected tokens per domain match the
targets by least squares, and which stay as close to one as that allows. A rate is one plus the
document's probabilities times one pull per domain, or zero if that is negative. So a
step only changes the pulls, and needs nothing but a few sums over all documents.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import sample_of_each, stored

_TERMS = 1 << 12
# The largest gap to a target weight that counts as met, and the price of a pull, which keeps them finite if no rates meet a target.
CLOSE = 1e-3
_PRICE = 1e-7
# What word-level tokenizers split text into before they merge letters: runs of letters, single digits, runs of other signs.
_PARTS = r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


@dataclass
class Mixture:
    """What ``fit_mixture`` found: each document's share of every domain, and how strongly domains pull at the rates.

    ``gaps`` tells how much of each target weight is still missing.
    """

    model: tuple[PipelineModel, dict[str, float]] | None
    domains: list[str]
    pulls: list[float]
    growth: float
    gaps: list[float]
    documents: DataFrame


def text_parts(text: str | Column) -> Column:
    """How many words, digits and runs of other signs a text holds: its size in tokens before any are merged or split further."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_PARTS)).cast("double")


def train_domains(docs: DataFrame, labelled: DataFrame, domain: str, rows: int = 4000, max_chars: int = 20_000) -> tuple[PipelineModel, dict[str, float]] | None:
    """A classifier of texts into all values of ``domain`` in ``labelled`` (doc_id, domain), and a weight for each.

    Learns from about ``rows`` documents, up to ``max_chars`` characters each, in
    which small domains are overrepresented; the weights undo that. None if
    there are fewer than two domains.
    """
    sample = stored(sample_of_each(docs, labelled, domain, rows, max_chars).withColumn("label", F.col("label").cast("string")), "labelled")
    weights = {row["label"]: row["weight"] for row in sample.groupBy("label").agg(F.max("weight").alias("weight")).collect()}
    if len(weights) < 2:
        return None
    model = Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="_domain", stringOrderType="alphabetAsc", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"[\s.,]+"),
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=_TERMS),
        Normalizer(inputCol="_counts", outputCol="_terms"),
        LogisticRegression(featuresCol="_terms", labelCol="_domain", probabilityCol="_posterior", maxIter=25, regParam=1e-4),
    ]).fit(sample.drop("weight"))
    return model, weights


def domain_shares(docs: DataFrame, trained: tuple[PipelineModel, dict[str, float]] | None) -> DataFrame:
    """(row, shares): every row of ``docs`` as a struct, and the probabilities of its text's domains.

    A null text counts as empty. Without a classifier all documents are of one domain.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    if trained is None:
        return rows.select("row", F.array(F.lit(1.0)).alias("shares"))
    model, weights = trained
    for stage in model.stages[1:]:
        rows = stage.transform(rows)
    weighted = F.array(*[F.col("p")[i] * weights[name] for i, name in enumerate(model.stages[0].labels)])
    rows = rows.select("row", vector_to_array("_posterior").alias("p")).select("row", weighted.alias("p"))
    total = F.aggregate("p", F.lit(0.0), lambda total, share: total + share)
    return rows.select("row", F.transform("p", lambda share: share / total).alias("shares"))


def document_rate(shares: str, pulls: list[float]) -> Column:
    """The rate of a document with such ``shares``."""
    return F.greatest(F.lit(0.0), sum((F.col(shares)[i] * pull for i, pull in enumerate(pulls)), F.lit(1.0)))


def fit_pulls(documents: DataFrame, weights: list[float]) -> tuple[list[float], list[float]]:
    """Pulls that give domain ``i`` the share ``weights[i]`` of the expected tokens of ``documents`` (tokens, shares), and the gaps left.

    The total stays as it is. Each step solves for the pulls that would close all gaps if the
    documents at rate zero stayed there, and goes half as far whenever the whole distance is no improvement.
    It ends when all gaps are closed or none can shrink, as that of a domain without documents.
    """
    size, domains = len(weights), range(len(weights))
    total = documents.agg(F.sum("tokens")).first()[0]
    pulls, step, best = np.zeros(size), np.zeros(size), None
    if not total:
        return pulls.tolist(), list(weights)
    wanted = np.array(weights)
    while True:
        tried = pulls + step
        rated = documents.select("shares", (F.col("tokens") / total).alias("part"), document_rate("shares", tried.tolist()).alias("rate"))
        held = [F.sum(F.col("part") * F.col("rate") * F.col("shares")[i]) for i in domains]
        moved = [F.sum(F.when(F.col("rate") > 0, F.col("part") * F.col("shares")[i] * F.col("shares")[j])) for i in domains for j in range(i + 1)]
        sums = [value or 0.0 for value in rated.agg(F.sum(F.col("part") * F.col("rate") ** 2), *held, *moved).first()]
        cost = sums[0] / 2 - wanted @ tried + _PRICE / 2 * (tried @ tried)
        if best is not None and cost >= best:
            # Steps too small to change the sums end the search.
            if np.abs(step).max() <= 1e-9 * (1 + np.abs(pulls).max()):
                return pulls.tolist(), gaps.tolist()
            step = step / 2
            continue
        pulls, best, gaps = tried, cost, wanted - np.array(sums[1 : size + 1])
        slope = gaps - _PRICE * pulls
        if np.abs(gaps).max() <= CLOSE / 10 or np.abs(slope).max() <= CLOSE / 100:
            return pulls.tolist(), gaps.tolist()
        matrix = np.zeros((size, size))
        matrix[np.tril_indices(size)] = sums[size + 1 :]
        matrix = matrix + np.tril(matrix, -1).T + _PRICE * np.eye(size)
        step = np.linalg.solve(matrix, slope)


def evened_weights(documents: DataFrame, domains: int, power: float = 0.7) -> tuple[list[float], float]:
    """Target weights that raise small domains (shares to ``power``), and the growth that lets every domain keep its tokens."""
    own = documents.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col("shares")[i]), F.lit(0.0)) for i in range(domains)]).first()
    total = sum(own) or 1.0
    raised = [(found / total) ** power for found in own]
    weights = [value / (sum(raised) or 1.0) for value in raised]
    return weights, max([found / total / weight for found, weight in zip(own, weights) if weight > 0], default=1.0)


def fit_mixture(docs: DataFrame, labelled: DataFrame, domain: str, tokens: DataFrame | None = None, power: float = 0.7) -> Mixture:
    """Rates for ``docs`` (doc_id, text) that let small values of ``domain`` in ``labelled`` (doc_id, domain) gain weight.

    Targets are the domains' own shares of the tokens raised to
    ``power``, and the corpus grows until the largest domain keeps all its tokens. ``tokens`` (doc_id, tokens) holds
    the documents' sizes, of which rows that share an id take the mean; without it, ``text_parts`` are counted. Null texts and ids
    are rated like any other.
    """
    model = train_domains(docs, labelled, domain)
    domains = list(model[0].stages[0].labels) if model else ["all"]
    size = F.lit(None).cast("double") if tokens is not None else text_parts("row.text")
    documents = domain_shares(docs.select("doc_id", "text"), model).select("row.doc_id", size.alias("tokens"), "shares")
    if tokens is not None:
        sizes = tokens.groupBy(F.col("doc_id").alias("_id")).agg(F.avg("tokens").alias("_tokens"))
        documents = (documents.join(sizes, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
                     .select("doc_id", F.coalesce("_tokens", F.lit(0.0)).alias("tokens"), "shares"))
    documents = stored(documents, "shares")
    weights, growth = evened_weights(documents, len(domains), power)
    pulls, gaps = fit_pulls(documents, weights)
    for name, gap in zip(domains, gaps):
        if abs(gap) > CLOSE:
            logging.getLogger(__name__).warning("Domain %s misses its target weight by %.4f", name, gap)
    return Mixture(model, domains, pulls, growth, gaps, documents)


def mixture_rates(mixture: Mixture) -> DataFrame:
    """(doc_id, rate, domains) for every document: how often it should occur, and its probability of each domain."""
    return mixture.documents.select("doc_id", (document_rate("shares", mixture.pulls) * mixture.growth).alias("rate"),
                                    F.map_from_arrays(F.array(*map(F.lit, mixture.domains)), "shares").alias("domains"))


def repeat_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Each row of ``docs`` as often as its rate says, at least once; fractions are settled by a hash of id and text."""
    draw = F.pmod(F.xxhash64(F.lit("repeat"), "row.doc_id", "row.text"), F.lit(1_000_000)) / 1_000_000
    copies = F.greatest(F.floor(document_rate("shares", mixture.pulls) * mixture.growth + draw), F.lit(1)).cast("int")
    return domain_shares(docs, mixture.model).select("row", F.explode(F.sequence(F.lit(1), copies))).select("row.*")
