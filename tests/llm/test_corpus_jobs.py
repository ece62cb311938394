"""Packing, neighbours, url filter, fingerprints, mixture, totals and near copies, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_copies
from orderlake.llm import similar_documents
from orderlake.llm.fingerprints import add_fingerprints, fingerprint_edits, fingerprint_texts, likeness
from orderlake.llm.mixing import fit_mixture, fit_pulls, mixture_rates, repeat_documents
from orderlake.llm.neighbours import nearest_neighbours
from orderlake.llm.packing import best_fit, pack_documents
from orderlake.llm.similar_documents import similar_groups
from orderlake.llm.token_totals import commit_changes, token_totals
from orderlake.llm.tokens import default_tokenizer
from orderlake.llm.url_filter import judge_urls
from orderlake.session import scratch_folder

DOCS = "doc_id long, text string"


def test_best_fit_takes_the_tightest_room():
    lengths = np.random.default_rng(1).integers(1, 65, 500)
    sequence, offset = best_fit(lengths, 64)
    room: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [i for i, left in enumerate(room) if left >= length]
        if fitting:
            room[min(fitting, key=lambda i: room[i])] -= length
        else:
            room.append(64 - length)
    assert sequence.max() + 1 == len(room)
    for one in range(len(room)):
        spans = sorted(zip(offset[sequence == one], lengths[sequence == one]))
        assert [start for start, _ in spans] == np.cumsum([0, *[n for _, n in spans]])[:-1].tolist()
        assert sum(n for _, n in spans) <= 64


def test_packed_pieces_hold_the_texts_ids(spark):
    texts = [(1, "It's a Über-test,\tisn't it?\n\nYes   é <|endoftext|> 42"), (2, None), (3, ""), (None, "x"), (4, "word list " * 300), (4, "again")]
    plain = Tokenizer.from_file(default_tokenizer())
    rows = pack_documents(spark.createDataFrame(texts, DOCS), default_tokenizer(), capacity=128).collect()
    wanted = []
    for doc_id, text in texts:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        wanted += [(doc_id, n, at, len(ids[at : at + 128]), zlib.crc32(np.array(ids[at : at + 128], "<u4").tobytes()))
                   for n, at in enumerate(range(0, len(ids), 128))]
    assert sorted(map(repr, (tuple(row)[:5] for row in rows))) == sorted(map(repr, wanted))


def test_neighbours_reach_most_of_the_true_ones(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 24)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (9000, None), (9100, [0.0] * 24), (9200, [float("nan")] * 24), (9300, [1.0]), (None, vectors[0].tolist()), (9401, vectors[0].tolist())]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect()
    by_query = {q: [row for row in found if row["query_id"] == q] for q in range(0, 3000, 100)}
    assert len(found) == 300 and all(sorted(r["rank"] for r in rows) == list(range(1, 11)) for rows in by_query.values())
    assert min(by_query[0], key=lambda row: row["rank"])["vec_id"] == 9401
    hits = 0
    for query in range(100, 3000, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len({row["vec_id"] for row in by_query[query]} & set(np.argsort(distance)[:10].tolist()))
    assert hits / 290 >= 0.9


def test_url_rules_and_spread(spark):
    pages = [(1, "http://A.net/x", None), (2, "https://a.net", ""), (3, None, "<p>"), (4, "no host", None), (5, "ftp://b.example.net/en/1?q", None),
             (6, "http://friend.io/", '<a href="http://a.net/x">'), (7, "http://shop.io/", '<a href="//other.io/y">'), (8, "http://notnet/x", None)]
    rows = {r["page_id"]: tuple(r)[1:] for r in judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string"), ["net/"], ["example.net/en/"]).collect()}
    assert rows[1] == ("a.net", "/x", "net/", "block")
    assert rows[2][:3] == ("a.net", "", None)
    assert rows[3] == rows[4] == ("", "", None, "allow")
    assert rows[5] == ("b.example.net", "/en/1", "example.net/en/", "allow")
    assert rows[6][2:] == (None, "block") and rows[7][2:] == (None, "allow") and rows[8][2:] == (None, "allow")


def test_hosts_of_blocked_pages_are_judged_alike_with_and_without_links(spark):
    pages = [(1, "http://a.com/bad/1", None), (2, "http://a.com/other", None), (3, "http://b.com/good/1", None), (4, "http://b.com/other", None),
             (5, "http://c.com/", None)]
    linked = [*pages, (6, "http://d.com/", '<a href="http://e.com/">')]
    for rows in (pages, linked):
        found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), ["a.com/bad/"], ["b.com/good/"]).collect()
        assert {r["page_id"]: r["verdict"] for r in found if r["page_id"] < 6} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_fingerprints_follow_the_paragraphs(spark):
    draw = random.Random(5)
    line = lambda: " ".join(draw.choices("abcdefghij", k=9))
    lines = [line() for _ in range(12)]
    texts = [(1, "\n".join(lines)), (2, "\n".join(reversed(lines))), (3, "é" * 7), (7, None), (8, "\n".join(line() for _ in range(9))), (8, ""), (None, "z")]
    rows = fingerprint_edits(spark.createDataFrame(texts, DOCS)).collect()
    assert len(rows) == len(texts)
    one, two, three = (next(r for r in rows if r["doc_id"] == i) for i in (1, 2, 3))
    assert one["fingerprint"] == two["fingerprint"] != three["fingerprint"] and one["near_next"] == 1.0
    size = len(texts[0][1])
    edited = texts[0][1][: size - size // 4] + texts[1][1][: size // 4]
    assert one["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and one["n_chars"] == size
    last = next(r for r in rows if r["doc_id"] is None)
    assert last["edited_sha256"] == hashlib.sha256(b"z").hexdigest()


def test_paragraphs_are_added_and_taken_without_the_others(spark):
    lines = ["a first line of words", "é and more", "", "a first line of words", "the last"]
    texts = {1: lines, 2: lines[:2] + lines[3:4], 3: lines[2:3] + lines[4:], 4: ["other"]}
    prints = fingerprint_texts(spark.createDataFrame([(i, "\n".join(part)) for i, part in texts.items()], DOCS), ["doc_id"])
    whole, part, rest, other = (row["fingerprint"] for row in prints.orderBy("doc_id").collect())
    found = spark.createDataFrame([(whole, part, rest, other)], ["whole", "part", "rest", "other"]).select(
        add_fingerprints("part", "rest"), add_fingerprints("whole", "rest", -1), add_fingerprints(add_fingerprints("whole", "other"), "other", -1))
    assert tuple(found.first()) == (whole, part, whole)


def test_likeness_survives_a_word_in_front(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [(1, " ".join(words)), (2, " ".join(["new", *words])), (3, " ".join(words[:200] + words[201:])), (4, " ".join(f"v{i}" for i in range(400)))]
    lanes = fingerprint_texts(spark.createDataFrame(texts, DOCS), ["doc_id"]).select("doc_id", "lanes")
    one = lanes.filter("doc_id = 1").select(F.col("lanes").alias("first"))
    near = {r["doc_id"]: r["near"] for r in lanes.crossJoin(one).select("doc_id", likeness("first", "lanes").alias("near")).collect()}
    assert near[1] == 1 and near[2] > 0.9 and near[3] > 0.9 and near[4] < 0.5


def _shares(spark, rows):
    return spark.createDataFrame(rows, "tokens double, shares array<double>")


def _held(rows, pulls):
    """Each domain's part of the tokens at the rates that follow from ``pulls``, and the smallest rate."""
    tokens, shares = np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
    rates = np.maximum(0, 1 + shares @ pulls)
    return (tokens * rates) @ shares / tokens.sum(), rates.min()


@pytest.mark.parametrize("weights", [[0.7, 0.3], [0.53, 0.47], [0.93, 0.07]])
def test_rates_meet_the_targets(spark, weights):
    draw = random.Random(2)
    rows = [(float(draw.randint(1, 100)), [p, 1 - p]) for _ in range(400) for p in [draw.random() ** 3 * 0.95]]
    pulls, gaps = fit_pulls(_shares(spark, rows), weights)
    assert max(map(abs, gaps)) <= 1e-3
    assert abs(_held(rows, pulls)[0] - weights).max() <= 1e-3


def test_rates_come_as_near_as_they_can(spark):
    # No document is mostly of the first domain, and none at all of the third.
    rows = [(10.0, [p / 100, 1 - p / 100, 0.0]) for p in range(50)]
    pulls, gaps = fit_pulls(_shares(spark, rows), [0.7, 0.2, 0.1])
    held, least = _held(rows, pulls)
    assert np.allclose(held + gaps, [0.7, 0.2, 0.1], atol=1e-6) and abs(gaps[2] - 0.1) < 1e-6 and least == 0
    # At a least-squares optimum no document's rate can move without a larger total gap.
    slopes = np.array([row[1] for row in rows]) @ gaps
    assert slopes.max() <= 1e-3


def test_mixture_drops_nothing(spark):
    rows = [(i, "the house of this" if i % 4 else "das haus von dem", "en" if i % 4 else "de", 0.5, "kept") for i in range(60)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, rate double, domains string")
    mixture = fit_mixture(docs, docs, "lang")
    repeated = repeat_documents(docs, mixture)
    assert repeated.columns == docs.columns
    assert set(map(tuple, repeated.collect())) == set(rows)
    assert mixture_rates(mixture).count() == len(rows)


def test_mixture_meets_shares_of_given_tokens(spark):
    rows = [(i, "the house of this" if i % 2 else "das haus von dem", "en" if i % 2 else "de", 4 if i % 2 else 12) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, tokens long")
    mixed = mixture_rates(fit_mixture(docs, docs, "lang", docs)).join(docs, "doc_id").toPandas()
    held = (mixed["rate"] * mixed["tokens"]).groupby(mixed["lang"]).sum()
    assert abs(held["de"] / held.sum() - 0.75**0.7 / (0.75**0.7 + 0.25**0.7)) < 5e-3


def test_mixture_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert mixture_rates(fit_mixture(docs, docs, "lang")).count() == 0


def test_totals_follow_changes_once(spark):
    store = scratch_folder(spark, "totals")
    kind = "source string, lang string, tokenizer string, before long, after long"
    first = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "en", "v1", None, 1), ("b", "de", "v1", None, 2)], kind)
    later = spark.createDataFrame([("a", "en", "v1", 10, 12), ("b", "de", "v1", 2, None)], kind)
    for changes, name in ((first, "one"), (later, "two"), (first, "one"), (later, "two")):
        commit_changes(changes, store, name)
    assert {tuple(r) for r in token_totals(spark, store).collect()} == {("a", "en", "v1", 2, 17), (None, "en", "v1", 1, 1)}


def _groups_by_brute_force(texts):
    """(shingles, smallest id of the group) of each text, comparing all pairs."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in texts}


def _found_groups(spark, texts):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(spark.createDataFrame(list(texts.items()), DOCS)).collect()}


def test_texts_without_a_close_one_are_compared_across_groups_once(spark, monkeypatch):
    searched, search = [], similar_documents._across_groups

    def counted(holding, *rest):
        searched.append(holding.count())
        return search(holding, *rest)

    monkeypatch.setattr(similar_documents, "_across_groups", counted)
    # Made-up texts with a passage in common: 16 of 24 shingles for each two, which is too few for a link.
    texts = {doc: " ".join([f"p{place}" for place in range(20)] + [f"w{doc}x{place}" for place in range(4)]) for doc in range(6)}
    assert {component for _, component in _found_groups(spark, texts).values()} == set(texts)
    assert searched[0] > 0 and searched[1] == 0


def test_near_copies_match_brute_force(spark):
    draw = random.Random(11)
    base = [[f"w{draw.randrange(400)}" for _ in range(60)] for _ in range(12)]
    texts = {i: None if i == 5 else "" if i == 6 else "Two words" if i in (7, 8) else " ".join(
        w if draw.random() > 0.02 else "new" for w in base[i % 12]) for i in range(90)}
    assert _found_groups(spark, texts) == _groups_by_brute_force(texts)


def test_near_copies_in_large_groups_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "_BLOCK", 16)
    monkeypatch.setattr(similar_documents, "_FOLLOWERS", 7)
    draw = random.Random(12)
    passage = [f"p{i}" for i in range(70)]
    long = [[f"w{draw.randrange(5000)}" for _ in range(2000)] for _ in range(4)]
    short = [f"s{i}" for i in range(80)]
    texts = {}
    for i in range(160):
        if i % 4 == 0:
            texts[i] = " ".join(w if draw.random() > 0.015 else f"n{i}" for w in long[i // 4 % 4] + passage)
        elif i % 4 == 1:
            # Half their words are a passage that many texts hold, so they share shingles but reach no similarity.
            texts[i] = " ".join(passage + [f"u{i}.{k}" for k in range(60)])
        else:
            # A chain: each text drops the first words of the one before, so only neighbours are alike.
            texts[i] = " ".join(short[i % 40 :] + [f"c{k}" for k in range(i % 40)])
    assert _found_groups(spark, texts) == _groups_by_brute_force(texts)


def test_texts_that_share_an_id_are_kept_apart(spark):
    copied, unique, other = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(2, copied + " end"), (2, unique), (1, copied), (1, copied), (None, copied), (None, other), (3, ""), (4, None)]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(1, copied), (2, unique), (None, other), (3, ""), (4, None)]))
