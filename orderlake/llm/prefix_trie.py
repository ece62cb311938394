"""Which conversations begin alike: the tree of all beginnings, built with vertical bitmaps.

A node of the tree is a distinct sequence of first turns. Conversations are cut into
shards by their ids, and long ones also by position. A shard indexes its turns: for each position and turn,
the set of its conversations that have it there, as one bitset. Going down from the top, a node's
conversations intersected with those of a turn give a child, its size and the
conversations that end there. Spark then adds up the shards' parts of each node.

Sums over subtrees need no walk through the tree. Each node belongs to its
smallest conversation, so what lies below a node can be counted by the conversations that pass it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.tables import stored
from orderlake.operators.ordering import with_global_position

# Turns of one conversation in a shard, and turns at which a shard is closed.
_DEPTH = 256
_SHARD_TURNS = 16_384
_PART = ("conv_id long, place long, a long, b long, up_a long, up_b long, size long, bytes long, n long, n_ends long, ends string")


def _members(bits: int) -> np.ndarray:
    """The numbers of the bits that are set."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits.to_bytes((bits.bit_length() + 7) // 8, "little"), np.uint8), bitorder="little"))


def _shard_nodes(rows: dict[str, np.ndarray]) -> Iterator[tuple]:
    """A shard's part of every node: its row, the number of conversations, how many end there, and their ids."""
    conv, place = rows["conv_id"], rows["place"]
    first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    member = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(conv))))
    top = int(place[0])
    # What came before the shard's first position counts as part of the turn there.
    turn_a, turn_b = (np.where(place == top, rows[path], rows[turn]) for path, turn in (("a", "turn_a"), ("b", "turn_b")))
    having: dict[tuple[int, int, int], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    turns = list(zip(place.tolist(), turn_a.tolist(), turn_b.tolist()))
    for who, turn, last in zip(member.tolist(), turns, rows["last"].tolist()):
        having[turn] |= 1 << who
        if last:
            ending[turn[0]] |= 1 << who
    starts = first.tolist()
    passing = {place: 0 for place, _, _ in turns}
    for (at, _, _), who in having.items():
        passing[at] |= who
    open_nodes = [(top, (1 << len(starts)) - 1)]
    while open_nodes:
        at, left = open_nodes.pop()
        left &= passing.get(at, 0)
        while left:
            row = starts[(left & -left).bit_length() - 1] + at - top
            child = left & having[turns[row]]
            left ^= child
            ends = child & ending[at]
            yield row, child.bit_count(), ends.bit_count(), ",".join(map(str, conv[first[_members(ends)]])) if ends else None
            if child != ends:
                open_nodes.append((at + 1, child ^ ends))


def _partial_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all shards in a task; rows come by block, conversation and place."""
    names = ["conv_id", "place", "a", "b", "up_a", "up_b", "size", "bytes"]

    def parts(table: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = {name: table[name].to_numpy() for name in table.column_names}
        edges = np.flatnonzero(np.append(True, rows["block"][1:] != rows["block"][:-1])) if len(table) else []
        for start, end in zip(edges, [*edges[1:], len(table)]):
            shard = {name: column[start:end] for name, column in rows.items()}
            row, n, n_ends, ends = zip(*_shard_nodes(shard))
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(shard[name][list(row)]) for name in names], pa.array(n, pa.int64()), pa.array(n_ends, pa.int64()),
                 pa.array(ends, pa.string())], [*names, "n", "n_ends", "ends"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest is not None else table
        if len(rest) >= _SHARD_TURNS:
            conv, block = rest["conv_id"].to_numpy(), rest["block"].to_numpy()
            whole = int(np.flatnonzero(np.append(True, (conv[1:] != conv[:-1]) | (block[1:] != block[:-1])))[-1])
            yield from parts(rest.slice(0, whole))
            rest = rest.slice(whole)
    if rest is not None:
        yield from parts(rest)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined lists, fed one list at a time; rows come by node and first id."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ends in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ends.encode())
        yield _digests(done)
    yield _digests([(*node, digest.hexdigest())] if node else [])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends_sha256"])


def _with_paths(turns: DataFrame) -> DataFrame:
    """``turns`` with the digest (a, b) of each beginning, that of the one before (up_a, up_b), and its ``bytes``.

    A beginning's digest combines those of its turns and their places. Running values are taken within
    blocks of a conversation, and longer conversations carry them from block to block.
    """
    own = {lane: F.xxhash64("place", f"turn_{lane}") for lane in "ab"}
    turns = turns.withColumn("block", F.floor(F.col("place") / _DEPTH)).withColumns({f"own_{lane}": own[lane] for lane in "ab"})
    until = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = (turns.filter(F.col("turns") > _DEPTH).groupBy("conv_id", "block")
              .agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"), F.sum("size").alias("bytes")))
    carried = totals.select("conv_id", "block", F.bit_xor("a").over(before).alias("from_a"), F.bit_xor("b").over(before).alias("from_b"),
                            F.sum("bytes").over(before).alias("from_bytes"))
    nothing = F.lit(0).cast("long")
    joined = turns.withColumns({"a": F.bit_xor("own_a").over(until), "b": F.bit_xor("own_b").over(until), "bytes": F.sum("size").over(until)}
                               ).join(carried, ["conv_id", "block"], "left")
    joined = joined.withColumns({lane: F.col(lane).bitwiseXOR(F.coalesce(f"from_{lane}", nothing)) for lane in "ab"})
    return joined.select("conv_id", "block", "place", "last", "size", "turn_a", "turn_b", "a", "b",
                         *[F.col(lane).bitwiseXOR(F.col(f"own_{lane}")).alias(f"up_{lane}") for lane in "ab"],
                         (F.col("bytes") + F.coalesce("from_bytes", nothing)).alias("bytes"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name further ones, which have no turns. A node's members are the
    conversations that begin with it; the root, at depth 0, has all of them. Columns: ``conv_id``, the smallest member;
    ``depth``; ``parent_conv_id``, the parent's ``conv_id`` (null for the root); ``n_convs``, the
    members; ``n_children``; ``n_leaves``, the childless nodes in its subtree, itself included; ``saved_tokens``, the UTF-8
    bytes of last turns that need not be stored again for the second and further members, over its subtree; ``ends_sha256``,
    the digest of the ascending, comma-joined ids of members that end there.

    Turns are taken in the order of ``turn``, nulls first and ties by a hash of what is said. A null role or text counts as
    empty. Rows without a ``conv_id`` belong to no conversation and are passed over; without conversations there are no nodes.
    """
    def lanes(*parts: Column) -> list[Column]:
        return [F.xxhash64(F.lit(i), *parts).alias(f"turn_{lane}") for i, lane in enumerate("ab")]

    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("said"), "turn", *lanes(role, text),
                        F.octet_length(text).cast("long").alias("size"))
    top = ids.distinct().select("conv_id", F.lit(0).alias("said"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                                *lanes(), F.lit(0).cast("long").alias("size"))
    ordered = with_global_position(top.unionByName(said).filter("conv_id IS NOT NULL"),
                                   [F.col(name) for name in ("conv_id", "said", "turn", "turn_a", "turn_b")])
    spans = ordered.groupBy("conv_id").agg(F.min("_position").alias("start"), F.count("*").alias("turns"))
    placed = stored(ordered.join(spans, "conv_id").withColumn("place", F.col("_position") - F.col("start"))
                    .select("conv_id", "place", "turns", (F.col("place") + 1 == F.col("turns")).alias("last"), "turn_a", "turn_b", "size"), "turns")
    known = stored(_with_paths(placed), "turns")

    parts = stored(known.repartitionByRange("block", "conv_id").sortWithinPartitions("block", "conv_id", "place")
                   .mapInArrow(_partial_nodes, _PART), "nodes")
    # All but the counts follow from the digest, so any part of a node tells them.
    nodes = stored(parts.groupBy("a", "b").agg(
        *[F.min(name).alias(name) for name in ("conv_id", "place", "up_a", "up_b", "size", "bytes")],
        F.sum("n").alias("n"), F.sum("n_ends").alias("n_ends")), "nodes")
    digests = (parts.filter("ends IS NOT NULL").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").select("a", "b", "ends")
               .mapInArrow(_end_digests, "a long, b long, ends_sha256 string"))

    owners = nodes.groupBy("conv_id").agg(F.min("place").alias("own_from"), F.min(F.col("bytes") - F.col("size")).alias("shared"),
                                          F.max(F.col("n") == F.col("n_ends")).alias("leaf"))
    conversation = (known.filter("last").select("conv_id", F.col("bytes").alias("all")).join(owners, "conv_id", "left")
                    .select("conv_id", "own_from", F.coalesce("shared", "all").alias("shared"), F.coalesce("leaf", F.lit(False)).alias("leaf")))
    below = (known.select("conv_id", "a", "b", "place", "last", (F.col("bytes") - F.col("size")).alias("above")).join(conversation, "conv_id")
             .groupBy("a", "b").agg(
                 F.count_if(~F.col("last") & (F.col("own_from") <= F.col("place") + 1)).alias("n_children"),
                 F.count_if("leaf").alias("n_leaves"),
                 F.sum(F.greatest(F.col("shared") - F.col("above"), F.lit(0))).alias("saved_tokens")))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, ["a", "b"]).join(digests, ["a", "b"], "left").join(parents, ["up_a", "up_b"], "left")
            .select("conv_id", F.col("place").alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"), "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
