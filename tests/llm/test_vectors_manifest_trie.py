"""Near vectors, the manifest and the tree of conversation beginnings, against plain versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import near_vectors, prefix_trie
from orderlake.llm.manifest import folded_root, leaf_digest, manifest, proof_digest
from orderlake.llm.near_vectors import near_vector_groups
from orderlake.llm.prefix_trie import conversation_trie

VECTORS = "vec_id long, embedding array<double>"
TURNS = "conv_id long, turn long, role string, text string, a string"


def _linked(vectors: dict[int, list[float]], cosine: float) -> dict[int, tuple]:
    """(n_links, component_id, kept) of each vector by comparing all pairs."""
    ids = sorted(vectors)
    rows = np.array([vectors[i] for i in ids], np.float64)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= cosine
    np.fill_diagonal(near, False)
    group = np.arange(len(ids))
    for _ in ids:
        group = np.minimum(group, np.where(near, group, len(ids)).min(axis=1))
    return {i: (int(near[k].sum()), ids[group[k]], group[k] == k) for k, i in enumerate(ids)}


@pytest.mark.parametrize("block", [1024, 40])
def test_near_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "_BLOCK", block)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(30, 32))
    rows = {i: (centres[0 if i < 150 else i % 30] + draw.normal(size=32) * draw.choice([0.02, 0.08, 3])).tolist() for i in range(500)}
    rows |= {600 + i: rows[7] for i in range(60)} | {700: [2 * x for x in rows[7]]}
    odd = [(800, None), (801, []), (802, [0.0] * 32), (803, [float("nan")] * 32), (804, [1.0, None]), (805, [1.0]), (None, rows[7])]
    table = spark.createDataFrame([*rows.items(), *odd], VECTORS).withColumn("links", F.lit("other")).withColumn("node", F.lit(1))
    found = {r["vec_id"]: tuple(r)[1:] for r in near_vector_groups(table, 0.95).collect()}
    assert found.pop(None) == (0, None, True)
    assert [found.pop(i) for i in range(800, 806)] == [(0, i, True) for i in range(800, 806)]
    wanted = _linked(rows, 0.95)
    links = sum(n for n, _, _ in wanted.values())
    assert all(found[i][0] <= wanted[i][0] for i in rows)
    assert sum(n for n, _, _ in found.values()) >= 0.98 * links
    assert np.mean([found[i][1:] == wanted[i][1:] for i in rows]) > 0.98


def test_no_vectors_no_links(spark):
    assert near_vector_groups(spark.createDataFrame([], VECTORS)).count() == 0


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and for each of them its siblings before and after it on every level."""
    sides, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for who, place in enumerate(at):
            run, slot = runs[place // 16], place % 16
            sides[who].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        nodes, at = [_hash(*run) for run in runs], [place // 16 for place in at]
    return nodes[0], sides


def test_manifest_matches_a_plain_tree(spark):
    sizes = {None: 1, "": 16, "a": 17, "b": 300, "é": 2, "B": 33}
    rows = [(None if (source, i) == ("a", 3) else i * 7 % 301, source, f"text {i}" if i % 5 else None) for source, n in sizes.items() for i in range(n)]
    rows += [(5, "b", "again"), (5, "b", "again")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("place", F.lit("x")).withColumn("tree", F.lit(1))
    leaves = docs.withColumn("leaf", leaf_digest("doc_id", "text"))
    found = manifest(leaves, "source", ["doc_id"]).select(
        "*", proof_digest(F.col("siblings")).alias("proof"), folded_root(F.col("leaf"), F.col("siblings")).alias("folded"),
        folded_root(leaf_digest("doc_id", F.upper("text")), F.col("siblings")).alias("changed")).collect()

    def leaf(doc_id, text):
        return _hash(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (doc_id, text)])

    trees = {source: sorted(((i is not None, i or 0), leaf(i, text)) for i, s, text in rows if s == source) for source in sizes}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    grown = {source: _plain_tree([digest for _, digest in trees[source]]) for source in order}
    root, above = _plain_tree([grown[source][0] for source in order])
    wanted = []
    for source, upper in zip(order, above):
        for (_, digest), sides in zip(trees[source], grown[source][1]):
            wanted.append((source or "-", digest, grown[source][0], root, _hash(*[x for side in sides + upper for x in side])))
    assert sorted((r["source"] or "-", r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == sorted(wanted)
    assert all(r["folded"] == root for r in found)
    assert all((r["changed"] == root) == (r["text"] is None) for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "a", "L")], "doc_id long, source string, leaf string")
    assert [tuple(r) for r in manifest(one, "source", ["doc_id"]).collect()] == [(1, "a", "L", "L", "L", [])]
    assert manifest(one.filter("doc_id = 2"), "source", ["doc_id"]).count() == 0


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes of the tree of beginnings, by listing every beginning of every conversation."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = sum(not any(len(x) == len(other) + 1 and x[:-1] == other for x in below) for other in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved, _hash(ends)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("depth, turns", [(256, 16_384), (3, 20)])
def test_trie_matches_all_beginnings(spark, monkeypatch, depth, turns):
    monkeypatch.setattr(prefix_trie, "_DEPTH", depth)
    monkeypatch.setattr(prefix_trie, "_SHARD_TURNS", turns)
    draw = random.Random(6)
    # Made-up turns; a third of the conversations are equal.
    talks = {i * 3: [(draw.choice("ua"), draw.choice(["hi", "é", "", "no"])) for _ in range(draw.randrange(9))] for i in range(80)}
    talks |= {1000 + i: [("u", "hi"), ("a", "é"), ("u", "no"), ("a", "hi"), ("u", "")] for i in range(40)}
    rows = [(conv, turn if turn else None, role or None, text or None, "x") for conv, said in talks.items() for turn, (role, text) in enumerate(said)]
    rows.append((None, 1, "u", "nobody's", "x"))
    everyone = spark.createDataFrame([(conv,) for conv in talks], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, TURNS), everyone)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(talks)


def test_trie_without_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
