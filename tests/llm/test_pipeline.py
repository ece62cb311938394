"""The stages of the corpus pipeline, and whole runs, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from corpus_pipeline import drop_toxic, keep_known_languages, raise_small_domains, run

KIND = "doc_id long, text string, lang string, score double, lang_pred string, rate double, domains string, _features int"


def _rows(count: int, first: int, words: list[str], lang: str | None) -> list[tuple]:
    draw = random.Random(first)
    return [(first + i, " ".join(draw.choices(words, k=40)), lang, 7.5, "own", 2.0, "own", 1) for i in range(count)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    english = "the house and this weather which should have been there with thinking through".split()
    german = "das haus und dieses wetter welches schön gewesen wäre nicht zwischen straße über".split()
    rows = _rows(300, 0, english, "en") + _rows(60, 1000, german, "de") + _rows(5, 1500, german, None)
    rows += _rows(200, 2000, english + ["blorfing", "snark"] * 3, "en")
    rows += [(3000, rows[0][1] + " end", "en", 7.5, "own", 2.0, "own", 1), (3001, None, None, None, None, None, None, None), (3002, "12 !!", "en", None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, KIND).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(row[0], int(row[0] >= 2000)) for row in rows if row[0] < 3000], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_the_callers_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for stage in (keep_known_languages, drop_toxic, raise_small_domains):
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        assert {tuple(row)[3:] for row in kept.filter("doc_id < 3000").collect()} == {(7.5, "own", 2.0, "own", 1)}


def test_toxic_texts_go_only_if_toxicity_was_learned(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = [row["doc_id"] for row in drop_toxic(spark, docs, tables).collect()]
    assert sum(i < 2000 for i in ids) >= 360 and sum(2000 <= i < 3000 for i in ids) <= 10
    spark.createDataFrame([(i, 1) for i in range(500)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()


def test_a_stopped_run_goes_on(spark, tables, tmp_path, monkeypatch):
    calls = []

    def counted(name, stage, fails):
        def call(*arguments):
            calls.append(name)
            if fails and calls.count(name) == 1:
                raise RuntimeError("stopped for the test")
            return stage(*arguments)
        return name, call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(name, stage, name == "near copies") for name, stage in corpus_pipeline.STAGES])
    with pytest.raises(RuntimeError):
        run(spark, tables, str(tmp_path))
    packed = run(spark, tables, str(tmp_path))
    assert calls == ["languages", "toxicity", "near copies", "near copies", "mixture", "packing"]
    ids = {row["doc_id"] for row in packed.collect()}
    assert {1000, 1500} <= ids and not {3000, 3001, 3002} & ids and len(ids & set(range(300))) >= 298
