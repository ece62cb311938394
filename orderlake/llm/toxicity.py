"""Toxicity from gradient-boosted trees over a few dense features of the whole text.

The lexicon holds words and word beginnings that are far more frequent in toxic
texts. It is learned from one part of the labelled sample, the trees from a second, and
the isotonic calibration of their scores from a third, so that none of them
trusts what another has merely memorised.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from orderlake.llm.tables import sample_of_each, stored, with_text_columns

# Second-person words of English, French, German and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u tu te toi vous votre du dich dir dein ihr euch usted ustedes vosotros".split())
_STEM = 5
_NEAR = 3
_WORD = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(r"[^\W\d_][*@$0-9#]+[^\W\d_]")


@dataclass
class ToxicityModel:
    """The lexicon, and the trees and calibration, or the share of toxic texts where there was too little to learn."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def _terms(word: str) -> tuple[str, ...]:
    return (word, word[:_STEM] + "*") if len(word) > _STEM else (word,)


def _learn_lexicon(texts: list[str], toxic: np.ndarray) -> frozenset[str]:
    """Terms at least ten times as frequent among toxic texts as among others."""
    counts = Counter(), Counter()
    for text, label in zip(texts, toxic):
        counts[int(label)].update({term for word in set(_WORD.findall(text.lower())) for term in _terms(word)})
    n = [max(int((toxic == label).sum()), 1) for label in (0, 1)]
    least = max(3, n[1] // 100)
    return frozenset(term for term, k in counts[1].items()
                     if k >= least and (k / n[1]) >= 10 * (counts[0][term] + 0.5) / n[0])


def _features(lexicon: frozenset[str]):
    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            words = _WORD.findall(text.lower())
            hits = [i for i, word in enumerate(words) if word in lexicon or (len(word) > _STEM and word[:_STEM] + "*" in lexicon)]
            near = sum(not SECOND_PERSON.isdisjoint(words[max(i - _NEAR, 0) : i + _NEAR + 1]) for i in hits)
            n, size = max(len(words), 1), max(len(text), 1)
            rows.append([len(hits) / n, float(len(hits)), float(len({words[i] for i in hits})), near / n,
                         sum(map(str.isupper, text)) / size, (text.count("!") + text.count("?")) / size,
                         len(_OBFUSCATED.findall(text)) / n])
        return [pa.array(rows, pa.list_(pa.float64()))]
    return compute


def _with_features(docs: DataFrame, lexicon: frozenset[str], keep: list[str] | None) -> DataFrame:
    return (with_text_columns(docs, _features(lexicon), [StructField("_features", ArrayType(DoubleType()))], keep)
            .withColumn("_features", array_to_vector("_features")))


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return (trees.transform(rows).withColumn("_raw", vector_to_array("_probability")[1])
            .drop("_features", "_probability", "_margin", "_class"))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 6000, max_chars: int = 20_000) -> ToxicityModel:
    """Learn ``labels`` (doc_id, toxic) from about ``rows`` documents, up to ``max_chars`` characters each.

    Toxic and other texts are drawn alike, however rare toxic ones are; weights undo that in the scores.
    """
    sample = stored(sample_of_each(docs, labels, "toxic", rows, max_chars)
                    .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10))), "labelled")
    first = sample.filter("part < 4").orderBy("doc_id").toPandas()
    lexicon = _learn_lexicon(list(first["text"]), first["label"].to_numpy(np.int64))
    rest = stored(_with_features(sample.filter("part >= 4"), lexicon, ["label", "part", "weight"])
                  .withColumn("label", F.col("label").cast("double")), "features")
    seen = {(row["trees"], row["label"]) for row in rest.select((F.col("part") < 8).alias("trees"), "label").distinct().collect()}
    if len(seen) < 4:
        share = sample.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0]
        return ToxicityModel(lexicon, None, None, float(share or 0))
    learner = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_class", weightCol="weight", maxIter=12, maxDepth=3,
                            stepSize=0.3, seed=1)
    trees = learner.setProbabilityCol("_probability").setRawPredictionCol("_margin").fit(rest.filter("part < 8"))
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="score", weightCol="weight").fit(
        _raw_scores(trees, rest.filter("part >= 8")))
    return ToxicityModel(lexicon, trees, calibration, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the calibrated probability that a text is toxic.

    A null text is scored as an empty one. Where the labelled texts held too few of
    either kind, every text gets the share of toxic ones.
    """
    docs = docs.drop("score")
    if model.trees is None:
        return docs.select(*(keep or docs.columns), F.lit(model.share).alias("score"))
    scored = model.calibration.transform(_raw_scores(model.trees, _with_features(docs, model.lexicon, keep)))
    return scored.withColumn("score", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))).drop("_raw")
