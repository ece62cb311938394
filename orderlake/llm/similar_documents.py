"""Exact similarity join of documents on their word shingles, and the groups its links form.

Two texts are linked when the Jaccard similarity of their sets of distinct
five-word shingles reaches a threshold. Sort any set's shingles by any order
that all sets share: two linked sets of sizes n and m then have a shingle in
common among their first ``n - ceil(t * n) + 1`` and ``m - ceil(t * m) + 1``.
The join uses three such orders. The first puts shingles that many documents
hold last, so that shared passages and license lines rarely make candidates. Its
prefixes are shuffled to find candidate pairs. These must also share a shingle in their
prefixes by ascending and by descending hash; only then are whole sets compared.

Each set also has an outline, the parities of its shingle counts in at least as many cells as it
has shingles. Outlines differ in at most as many cells as the sets differ in shingles, so most
candidates are refused before any shingle is fetched.

Large groups of near copies don't make all their pairs. Each text is first
compared with one leader only, the one it shares most prefix shingles with, and then with the leaders of its other
shingles that it is not grouped with yet. After that, only pairs that
are still in different groups are compared, by outline and in blocks of bounded
size, so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.components import connected_components
from orderlake.llm.shingles import mixed, shingle_sets
from orderlake.llm.tables import small, stored

# Shingles known to be frequent. More of them would only change the order in which
# shingles are compared, never the result.
MOST_FREQUENT = 50_000
_COUNTED_TOGETHER = 4_000_000
# Shingles that a task hands on at once.
_LISTED_TOGETHER = 200_000
# Outlines have this many 64-bit words at least.
_OUTLINE_WORDS = 8
# Documents of one shingle that one comparison block holds, and texts that are compared with one leader in one place.
_BLOCK = 2048
_FOLLOWERS = 1000


def _prefix_length(size, percent: int):
    """Shingles of a set of ``size`` that must hold one in common with any linked set."""
    return size - (size * percent + 99) // 100 + 1


def _outline(shingles: np.ndarray) -> np.ndarray:
    """Parities of the number of shingles in each cell, as 64-bit words.

    The number of words is a power of two, so that xor-ing its halves gives the outline of half the width.
    """
    words = max(_OUTLINE_WORDS, 1 << max((len(shingles) - 1) // 64, 0).bit_length())
    cells = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (64 * words - 1), minlength=64 * words) & 1
    return np.packbits(cells.astype(np.uint8), bitorder="little").view(np.int64)


def _describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size, signature and outline, and shingles that recur within a task."""
    names = ["doc_id", "size", "first", "second", "outline"]
    held, filled = np.empty(_COUNTED_TOGETHER, np.uint64), 0

    def recurring() -> pa.RecordBatch:
        # Sorted in place: this is most of the memory that a task takes.
        values = held[:filled]
        values.sort()
        thrice = np.flatnonzero(values[2:] == values[:-2])
        starts = thrice[np.append(True, values[thrice[1:]] != values[thrice[:-1]])[: len(thrice)]]
        counts = np.searchsorted(values, values[starts], side="right") - starts
        n = len(starts)
        return pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.array(counts.astype(np.int64)),
             pa.array(values[starts].view(np.int64)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int64()))], names)

    for batch in batches:
        rows, outlines = [], []
        for shingles in shingle_sets(batch.column(1)):
            outlines.append(_outline(shingles))
            rows.append((len(shingles), mixed(shingles, 1).sum(dtype=np.uint64), mixed(shingles, 2).sum(dtype=np.uint64)))
            for start in range(0, len(shingles), _COUNTED_TOGETHER):
                part = shingles[start : start + _COUNTED_TOGETHER]
                if filled + len(part) > len(held):
                    yield recurring()
                    filled = 0
                held[filled : filled + len(part)] = part
                filled += len(part)
        table = np.array(rows, np.uint64).reshape(-1, 3).view(np.int64)
        ends = pa.array(np.cumsum([0, *map(len, outlines)], dtype=np.int32))
        outline = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int64), *outlines])))
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.T.copy()), outline], names)
    yield recurring()


def _prefixes(frequent: np.ndarray, parts: np.ndarray, percent: int):
    """A task that lists the first shingles of each set, frequent ones last.

    ``part`` splits the documents of a very frequent shingle; it is -1 for all others.
    """
    def listed(tokens: list[np.ndarray], split: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(split)), pa.array(np.concatenate(owners))],
            ["shingle", "part", "doc_id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            tokens, owners, split, held = [], [], [], 0
            for doc_id, draw, shingles in zip(ids, (mixed(ids.astype(np.int64).view(np.uint64)) >> np.uint64(1)).tolist(), shingle_sets(batch.column(1))):
                name = mixed(shingles, 1).sum(dtype=np.uint64).tobytes() + mixed(shingles, 2).sum(dtype=np.uint64).tobytes()
                if len(shingles) == 0 or name in seen:
                    continue
                seen.add(name)
                order = shingles >> np.uint64(1)
                part = np.full(len(shingles), -1, np.int32)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    often = frequent[at] == shingles
                    order[often] |= np.uint64(1 << 63)
                    part[often] = np.where(parts[at[often]] > 1, draw % parts[at[often]], -1)
                length = _prefix_length(len(shingles), percent)
                first = np.argpartition(order, length - 1)[:length]
                tokens.append(shingles[first])
                split.append(part[first])
                owners.append(np.full(length, doc_id, np.int64))
                held += length
                if held > _LISTED_TOGETHER:
                    yield listed(tokens, split, owners)
                    tokens, owners, split, held = [], [], [], 0
            if tokens:
                yield listed(tokens, split, owners)
    return run


def _apart(words: np.ndarray, start: np.ndarray, width: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """In how many cells the outlines of rows ``i`` and ``j`` differ, the wider of two folded once."""
    apart, narrow = np.zeros(len(i), np.int64), np.minimum(width[i], width[j])
    for count in np.unique(narrow).tolist():
        at = np.flatnonzero(narrow == count)
        both = np.zeros((len(at), count), np.uint64)
        for rows in (i[at], j[at]):
            both ^= words[start[rows][:, None] + np.arange(count)]
            wide = width[rows] > count
            both[wide] ^= words[start[rows[wide]][:, None] + np.arange(count, 2 * count)]
        apart[at] = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
    return apart


def _close_across_groups(percent: int, nearest: bool):
    """A task that finds, within runs of one key, pairs of different groups whose outlines are close enough.

    With ``nearest``, every text keeps only the pair with the closest outline.
    """
    def compare(rows: pa.Table) -> pa.RecordBatch:
        key, node, group, size = (rows[name].to_numpy() for name in ("key", "node", "component", "size"))
        outline = rows["outline"].combine_chunks()
        words, width = outline.flatten().to_numpy().view(np.uint64), outline.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        start = np.cumsum(width) - width
        found, at, step = [], np.arange(len(key)), 1
        while len(at):
            at = at[at + step < len(key)]
            at = at[key[at] == key[at + step]]
            i = at[group[at] != group[at + step]]
            i = i[np.minimum(size[i], size[i + step]) * 100 >= np.maximum(size[i], size[i + step]) * percent]
            j = i + step
            apart = _apart(words, start, width, i, j)
            near = apart * (100 + percent) <= (size[i] + size[j]) * (100 - percent)
            found.append(np.stack([node[i[near]], node[j[near]], apart[near]], axis=1))
            step += 1
        pairs = np.concatenate([np.zeros((0, 3), np.int64), *found])
        if nearest:
            pairs = np.concatenate([pairs, pairs[:, [1, 0, 2]]])
            pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 2], pairs[:, 0]))]
            pairs = pairs[np.append(True, pairs[1:, 0] != pairs[:-1, 0])[: len(pairs)]]
        pairs = np.unique(np.sort(pairs[:, :2], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            key = rows["key"].to_numpy()
            whole = int(np.flatnonzero(np.append(True, key[1:] != key[:-1]))[-1]) if len(key) else 0
            yield compare(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest is not None:
            yield compare(rest)
    return run


def _close_outlines(x: Column, y: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sizes and outlines still allow two sets to be linked."""
    def narrowed(outline: Column, other: Column) -> Column:
        half = F.size(other)
        folded = F.zip_with(F.slice(outline, 1, half), F.slice(outline, half + 1, half), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(outline) > half, folded).otherwise(outline)

    differing = F.zip_with(narrowed(x, y), narrowed(y, x), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    apart = F.aggregate(differing, F.lit(0), lambda total, cells: total + cells)
    return F.when(F.least(n, m) * 100 >= F.greatest(n, m) * percent, apart * (100 + percent) <= (n + m) * (100 - percent)).otherwise(False)


def _outer_shingles(percent: int):
    """The prefixes of a set by ascending and by descending hash, cut to 32 bits, in one array."""
    def describe(shingles: np.ndarray) -> np.ndarray:
        length = _prefix_length(len(shingles), percent)
        return np.concatenate([shingles[:length], shingles[-length:]]).astype(np.uint32).view(np.int32)

    def agree(x: np.ndarray, y: np.ndarray) -> bool:
        n, m = len(x) // 2, len(y) // 2
        return bool(np.isin(x[:n], y[:m]).any() and np.isin(x[n:], y[m:]).any())
    return describe, agree


def _whole_sets(percent: int):
    """A set's shingles, compared by their Jaccard similarity."""
    def agree(x: np.ndarray, y: np.ndarray) -> bool:
        if not len(x) or not len(y):
            return False
        at = np.searchsorted(x, y)
        common = int((x[np.minimum(at, len(x) - 1)] == y).sum())
        return common * 100 >= (len(x) + len(y) - common) * percent
    return (lambda shingles: (shingles ^ np.uint64(1 << 63)).view(np.int64)), agree


def _described(describe, kind: pa.DataType):
    """A task that replaces each text by what ``describe`` makes of its shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                values = [describe(shingles) for shingles in shingle_sets(part.column(3))]
                ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, kind.to_pandas_dtype()), *values])))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], column], ["a", "part", "b", "shingles"])
    return run


def _meet(agree):
    """A task that compares texts with their leader, whose row comes before theirs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, sets = None, []
        for batch in batches:
            found = []
            flat, ends = batch.column(3).flatten().to_numpy(), np.append(0, np.cumsum(batch.column(3).value_lengths().to_numpy(zero_copy_only=False)))
            for row, (a, part, b) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(3)))):
                if (a, part) != leader:
                    leader, sets = (a, part), []
                own = flat[ends[row] : ends[row + 1]]
                if a == b:
                    sets.append(own.copy())
                elif any(agree(other, own) for other in sets):
                    found.append((a, b))
            columns = list(zip(*found)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["a", "b"])
    return run


def _agreeing(pairs: DataFrame, texts: DataFrame, how, kind: pa.DataType, sql_kind: str) -> DataFrame:
    """The ``pairs`` (a, b) whose texts agree by ``how``; each text is sent once to every text it is paired with."""
    describe, agree = how
    parts = F.ceil(F.count("*") / _FOLLOWERS).alias("parts")
    dealt = pairs.join(pairs.groupBy("a").agg(parts), "a").select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), "b")
    ends = stored(dealt.union(dealt.select("a", "part", F.col("a").alias("b")).distinct()), "paired")
    rows = (texts.withColumnRenamed("doc_id", "b").join(small(ends), "b").select("a", "part", "b", "text")
            .mapInArrow(_described(describe, kind), f"a long, part long, b long, shingles array<{sql_kind}>"))
    return stored(rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
                  .mapInArrow(_meet(agree), "a long, b long").distinct(), "agreeing")


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The stored ``pairs`` (a, b) whose sets share shingles in both hash orders' prefixes and reach the similarity."""
    both = _agreeing(pairs, texts, _outer_shingles(percent), pa.int32(), "int")
    return _agreeing(both, texts, _whole_sets(percent), pa.int64(), "long")


def _apart_still(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that ``groups`` (node, component) do not hold together."""
    for name in ("a", "b"):
        pairs = pairs.join(groups.toDF(name, f"of_{name}"), name, "left")
    return pairs.filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _across_groups(holding: DataFrame, groups: DataFrame, outlines: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (a, b) of texts that share a shingle of ``holding`` (shingle, node), are in different groups and may be linked."""
    placed = holding.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed_groups = (placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                  F.ceil(F.count("*") / F.lit(_BLOCK)).alias("blocks"))
                    .filter("low < high").select("shingle", "blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    facing = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    blocks = (placed.join(mixed_groups, "shingle").withColumn("block", block).withColumn("other", facing)
              .withColumn("key", F.xxhash64("shingle", F.least("block", "other"), F.greatest("block", "other")))
              .join(outlines.withColumnRenamed("class", "node"), "node")
              .select("key", "node", "component", "size", "outline"))
    return (blocks.repartition("key").sortWithinPartitions("key")
            .mapInArrow(_close_across_groups(percent, nearest), "a long, b long").distinct())


def similar_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    least ``percent`` Jaccard similarity. A null or wordless text has no
    shingles and is linked with nothing, also not with another empty text. Rows with
    a null ``doc_id`` come back with a null component and link nothing.
    Repeated ids give one row each; their texts count as one document's
    versions, all under that id. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.filter("doc_id IS NOT NULL")
    described = stored(texts.mapInArrow(
        _describe_sets, "doc_id long, size long, first long, second long, outline array<long>"), "sets")
    often = (described.filter("outline IS NULL").groupBy("first").agg(F.sum("size").alias("n"))
             .orderBy(F.desc("n"), "first").limit(MOST_FREQUENT).toPandas())
    frequent = often["first"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    parts = -(-often["n"].to_numpy(np.int64) // _BLOCK)[order]

    documents = described.filter("outline IS NOT NULL")
    equal = documents.filter("size > 0 AND doc_id IS NOT NULL")
    classes = stored(equal.join(equal.groupBy("size", "first", "second").agg(F.min("doc_id").alias("class")),
                                ["size", "first", "second"]).select("doc_id", "class", "size", "outline"), "classes")
    outlines = classes.filter("doc_id = class").select("class", "size", "outline").dropDuplicates(["class"])
    class_of = classes.select("doc_id", "class").distinct()

    in_part = Window.partitionBy("shingle", "part")
    shared = stored(known.mapInArrow(_prefixes(frequent[order], parts, percent), "shingle long, part int, doc_id long")
                    .withColumn("leader", F.min("doc_id").over(in_part))
                    .withColumn("last", F.max("doc_id").over(in_part)).filter("leader < last OR part >= 0"), "postings")

    # The leaders of a very frequent shingle's parts follow the smallest of them.
    leaders = shared.filter("part >= 0").select("shingle", F.col("leader").alias("doc_id")).distinct()
    stars = (shared.select("leader", "doc_id")
             .unionByName(leaders.join(leaders.groupBy("shingle").agg(F.min("doc_id").alias("leader")), "shingle").select("leader", "doc_id"))
             .filter("doc_id != leader").groupBy("leader", "doc_id").agg(F.count("*").alias("common")))
    for name in ("leader", "doc_id"):
        stars = stars.join(class_of.toDF(name, f"{name}_class"), name)
    stars = stored(stars.filter("leader_class != doc_id_class").groupBy("leader_class", "doc_id_class").agg(F.sum("common").alias("common"))
                   .select(F.col("leader_class").alias("a"), F.col("doc_id_class").alias("b"), "common")
                   .join(outlines.toDF("a", "n", "x"), "a").join(outlines.toDF("b", "m", "y"), "b")
                   .filter(_close_outlines(F.col("x"), F.col("y"), F.col("n"), F.col("m"), percent)).select("a", "b", "common"), "stars")
    nearest_leaders = stars.groupBy("b").agg(F.max_by("a", F.struct("common", -F.col("a"))).alias("a")).select("a", "b")
    links = _linked(stored(nearest_leaders, "candidates"), known, percent)
    groups = connected_components(links)
    more = _linked(stored(_apart_still(stars, groups), "candidates"), known, percent)
    if not more.isEmpty():
        links = links.union(more)
        groups = connected_components(links)

    # First every text meets its nearest one of another group, which joins most of what belongs together.
    holding = stored(shared.select("shingle", "doc_id").join(class_of, "doc_id").select("shingle", F.col("class").alias("node")).distinct(), "holding")
    for nearest in (True, False):
        close = stored(_across_groups(holding, groups, outlines, percent, nearest), "candidates")
        # Groups only merge, so a text without a close one in another group now never gets one later.
        holding = holding.join(close.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
        more = _linked(close, known, percent)
        if not more.isEmpty():
            links = links.union(more)
            groups = connected_components(links)

    members = (class_of.join(groups.withColumnRenamed("node", "class"), "class", "left")
               .groupBy("doc_id").agg(F.min(F.coalesce("component", "class")).alias("component_id")))
    return (documents.join(members, "doc_id", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
