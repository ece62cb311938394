"""Language, quality and toxicity models on small texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import keep_known_languages
from orderlake.llm.languages import identify_languages, train_languages
from orderlake.llm.mixing import train_domains
from orderlake.llm.quality import score_quality, train_quality
from orderlake.llm.toxicity import score_toxicity, train_toxicity

WORDS = {
    "en": "the house and this weather which should have been there with thinking through".split(),
    "de": "das haus und dieses wetter welches schön gewesen wäre nicht zwischen straße über".split(),
}
ODD_TEXTS = [(9001, None), (9002, ""), (9003, "12 34 !!"), (None, "the house"), (9004, "the weather " * 20_000)]


def _texts(language: str, count: int, first: int, extra: list[str] = []) -> list[tuple[int, str]]:
    draw = random.Random(first)
    return [(first + i, " ".join(draw.choices(WORDS[language] + extra, k=40))) for i in range(count)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in ODD_TEXTS], "doc_id long, text string, score string, label int")


def test_languages_are_told_apart(spark, odd):
    rows = [(i, t, lang) for first, lang in ((0, "en"), (100, "de")) for i, t in _texts(lang, 40, first)]
    model = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = spark.createDataFrame(_texts("en", 10, 1000) + _texts("de", 10, 2000), "doc_id long, text string")
    found = identify_languages(fresh, model).collect()
    assert all(row["lang_pred"] == ("en" if row["doc_id"] < 2000 else "de") and 0 <= row["score"] <= 1 for row in found)
    got = {row["doc_id"]: row["lang_pred"] for row in identify_languages(odd, model).collect()}
    assert got == {9001: "und", 9002: "und", 9003: "und", None: "en", 9004: "en"}


def test_no_language_to_learn(spark, odd):
    model = train_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {row["lang_pred"] for row in identify_languages(odd, model).collect()} == {"und"}


def test_rare_languages_are_learned_from_small_samples(spark):
    rows = [(i, t, "en") for i, t in _texts("en", 3000, 0)] + [(5000, "das wetter " * 3, "de"), (5001, "väder och hus " * 2000, "sv")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert train_languages(docs, rows=100).languages == ["de", "en", "sv"]
    model, weights = train_domains(docs, docs, "lang", rows=100)
    assert model.stages[0].labels == ["de", "en", "sv"]
    assert weights["de"] == weights["sv"] == 1 and 25 < weights["en"] < 35


def test_texts_stay_when_no_language_can_be_learned(spark):
    kind = "doc_id long, text string, lang string"
    unlabelled = [(1, "the house", None), (2, "das Haus", None), (3, None, None), (4, "12 !!", None)]
    long = [(1, "the weather " * 2000, "en"), (2, "das wetter " * 2000, "de"), (3, "", "en")]
    for rows in (unlabelled, long):
        kept = keep_known_languages(spark, spark.createDataFrame(rows, kind), "").collect()
        assert sorted(map(tuple, kept)) == rows[:2]


def test_quality_separates_shouting_from_prose(spark, odd):
    good, bad = _texts("en", 80, 0), [(i, t.upper().replace(" ", "!! ")) for i, t in _texts("en", 80, 500)]
    labels = spark.createDataFrame([(i, int(i < 500)) for i, _ in good + bad], "doc_id long, quality int")
    model = train_quality(spark.createDataFrame(good + bad, "doc_id long, text string"), labels)
    fresh = _texts("en", 20, 3000) + [(i, t.upper().replace(" ", "!! ")) for i, t in _texts("en", 20, 4000)]
    scores = score_quality(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()
    assert sum((row["score"] > 0.5) == (row["doc_id"] < 4000) for row in scores) >= 38
    assert all(0 <= row["score"] <= 1 for row in score_quality(odd, model).collect())


def test_toxicity_learns_its_lexicon(spark, odd):
    clean, toxic = _texts("en", 200, 0), _texts("en", 200, 500, ["blorfing", "snark"])
    labels = spark.createDataFrame([(i, int(i >= 500)) for i, _ in clean + toxic], "doc_id long, toxic int")
    model = train_toxicity(spark.createDataFrame(clean + toxic, "doc_id long, text string"), labels)
    assert {"blorfing", "snark"} <= model.lexicon
    fresh = spark.createDataFrame(_texts("en", 20, 3000) + _texts("en", 20, 4000, ["blorfing", "snark"]), "doc_id long, text string")
    scores = score_toxicity(fresh, model).collect()
    assert sum((row["score"] >= 0.5) == (row["doc_id"] >= 4000) for row in scores) >= 38
    assert all(0 <= row["score"] <= 1 for row in score_toxicity(odd, model).collect())


def test_toxicity_without_labels(spark, odd):
    model = train_toxicity(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {row["score"] for row in score_toxicity(odd, model).collect()} == {0.0}


def test_rare_toxicity_is_learned_from_long_texts(spark):
    rows = [(i, t, 0) for i, t in _texts("en", 1500, 0)] + [(i, t + " the weather" * 2000, 1) for i, t in _texts("en", 60, 5000, ["blorfing", "snark"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs.select("doc_id", "text"), docs, rows=300)
    assert model.trees is not None and {"blorfing", "snark"} <= model.lexicon
