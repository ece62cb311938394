"""A Merkle manifest of a dataset: one digest for all its rows, and for each row the proof that it is part of it.

Rows are leaves. The leaves of each group form a tree of their own, in which every
16 consecutive nodes are hashed into their parent; the roots of these trees, in the
order of their groups, are hashed likewise into one root. A level is built by
spreading each parent's children into 16 columns. Hashing these columns together gives the
parent, and the columns beside a child's own are its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored
from orderlake.operators.ordering import with_global_position

FANOUT = 16
_SLOTS = [f"slot{i}" for i in range(FANOUT)]


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row's fields, each written as its UTF-8 length, a colon and its text, or as ``-`` if null."""
    texts = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def proof_digest(siblings: Column) -> Column:
    """One digest of all ``siblings``, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from ``leaf`` and its ``siblings``; it equals the manifest's if the row is unchanged."""
    return F.aggregate(siblings, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def _levels(nodes: DataFrame, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """The root (tree, node) of every tree of ``nodes`` (tree, place, of, node), and each level's parents with their children.

    ``node`` is a struct that begins with the digest, ``of`` counts the tree's
    nodes on this level, and ``most`` is the largest such count. A tree's last node is its root.
    """
    levels = []
    while most > 1 or not levels:
        slot = F.col("place") % FANOUT
        parents = stored(
            nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), "of")
            .agg(*[F.first(F.when(slot == i, F.col("node")), ignorenulls=True).alias(name) for i, name in enumerate(_SLOTS)]), "manifest")
        levels.append(parents)
        together = F.sha2(F.concat_ws("", *[F.col(name)["digest"] for name in _SLOTS]), 256)
        nodes = parents.select("tree", "place", F.ceil(F.col("of") / FANOUT).alias("of"), F.struct(
            F.when(F.col("of") > 1, together).otherwise(F.col(_SLOTS[0])["digest"]).alias("digest")).alias("node"))
        most = -(-most // FANOUT)
    return nodes.select("tree", F.col("node")["digest"].alias("digest")), levels


def _proofs(tops: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Every leaf of ``levels`` with its ``siblings``, and the columns of its tree's row in ``tops`` (tree, siblings, ...)."""
    known = tops.withColumn("place", F.lit(0).cast("long"))
    for parents in reversed(levels):
        def side(names: Sequence[str]) -> Column:
            return F.concat_ws("", *[F.col(name)["digest"] for name in names]) if names else F.lit("")

        children = F.explode(F.array(*[
            F.struct(F.lit(i).alias("slot"), F.col(name).alias("node"), side(_SLOTS[:i]).alias("left"), side(_SLOTS[i + 1 :]).alias("right"))
            for i, name in enumerate(_SLOTS)])).alias("child")
        rest = [name for name in tops.columns if name not in ("tree", "siblings")]
        own = F.array(F.struct(F.col("child")["left"].alias("left"), F.col("child")["right"].alias("right")))
        known = (parents.join(known, ["tree", "place"]).select("tree", "place", "of", "siblings", *rest, children)
                 .filter(F.col("child")["node"].isNotNull())
                 .select("tree", (F.col("place") * FANOUT + F.col("child")["slot"]).alias("place"), F.col("child")["node"].alias("node"),
                         F.when(F.col("of") > 1, F.concat(own, "siblings")).otherwise(F.col("siblings")).alias("siblings"), *rest))
    return known


def manifest(leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``subroot`` (its group's digest), ``root`` and ``siblings``.

    ``leaves`` holds a row's digest as ``leaf``. Leaves stand in ``order`` within their ``group``,
    nulls first and ties by ``leaf``; groups stand in the byte order of their text, null first. Every row
    is a leaf of its own, repeated ones too. An empty table has no leaves and no root. Other columns
    come back as they are, unless they are named like a new one.
    """
    leaves = leaves.drop("subroot", "root", "siblings")
    kept = [name for name in leaves.columns if name != "leaf"]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    placed = with_global_position(leaves.withColumn("_tree", tree), [F.col(name) for name in ("_tree", *order, "leaf")])
    trees = stored(placed.groupBy("_tree").agg(F.min("_position").alias("first"), F.count("*").alias("of")), "manifest")
    nodes = placed.join(trees, "_tree").select(
        F.col("_tree").alias("tree"), (F.col("_position") - F.col("first")).alias("place"), "of",
        F.struct(F.col("leaf").alias("digest"), *kept).alias("node"))
    subroots, levels = _levels(nodes, trees.agg(F.max("of")).first()[0] or 0)

    count = trees.count()
    ranked = with_global_position(subroots, [F.col("tree")])
    top = ranked.select(F.lit("").alias("tree"), (F.col("_position") - 1).alias("place"), F.lit(count).cast("long").alias("of"),
                        F.struct("digest", F.col("tree").alias("group")).alias("node"))
    roots, upper = _levels(top, count)
    none = F.array().cast("array<struct<left: string, right: string>>")
    groups = _proofs(roots.select("tree", none.alias("siblings"), F.col("digest").alias("root")), upper)
    known = groups.select(F.col("node")["group"].alias("tree"), "siblings", F.col("node")["digest"].alias("subroot"), "root")
    return _proofs(known, levels).select(
        *[F.col("node")[name].alias(name) for name in kept], F.col("node")["digest"].alias("leaf"), "subroot", "root", "siblings")
