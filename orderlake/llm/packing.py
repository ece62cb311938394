"""Packing tokenized documents into sequences of a fixed length, best fit first.

Documents longer than a sequence are cut. Pieces are dealt to groups of bounded size by
a hash, and each group packs its own, longest first, each into the open sequence with the
least room that still holds it. A segment tree over the possible amounts of
room finds that sequence in logarithmic time. A group leaves at most a few
sequences partly filled, so packing by groups costs next to nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored
from orderlake.llm.tokens import word_encoder

END_OF_DOCUMENT = 1
GROUP_PIECES = 20_000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Open sequences by the room they have left."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.some = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        at = room + self.leaves
        while at:
            self.some[at] += 1
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``length``."""
        at = length + self.leaves
        if not self.some[at]:
            while at > 1 and (at & 1 or not self.some[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.some[2 * at] else 2 * at + 1
        room = at - self.leaves
        while at:
            self.some[at] -= 1
            at >>= 1
        return self.by_room[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its sequence and its place there, packing the longest first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    still_open, count = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = still_open.take(length)
        if found is None:
            found, count = (count, capacity), count + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > length:
            still_open.add(found[0], found[1] - length)
    return sequence, offset


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """The pieces of every text of ``docs`` (doc_id, text), each text ended by one closing id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            doc_ids = iter(batch.column(0).to_pylist())
            for all_ids, ends in encoder.encode(batch.column(1)):
                for begin, end, doc_id in zip(ends[:-1], ends[1:], doc_ids):
                    ids = np.append(all_ids[begin:end], END_OF_DOCUMENT).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start : start + capacity]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _PIECE)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its ``sequence_id`` and its ``offset`` there.

    A null text counts as empty and yields one piece, the closing id. Rows with
    the same or no id are packed each on its own. Other columns are ignored.
    """
    pieces = stored(document_pieces(docs, tokenizer, capacity), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def pack(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        number = group["group"].to_numpy() * 2**32 + sequence
        return (group.drop_columns(["group"]).append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(offset)))

    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("group").applyInArrow(pack, f"{_PIECE}, sequence_id long, offset long"))
