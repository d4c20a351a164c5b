"""Packing tokenised documents into as few fixed-length sequences as possible.

Best-fit decreasing: the longest piece goes first, and each goes to the open
sequence with the least room that still holds it.  A segment tree over the
remaining room finds that sequence in logarithmic time.  Pieces are dealt into
groups of bounded size that are packed side by side; a group leaves about one
sequence partly filled, so the groups cost well under a thousandth of the space.

Null texts count as empty ones: their document holds the end id alone.
Documents without an id, repeated documents and repeated ids are all packed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.llm.storage import written
from creditlab.llm.tokens import encoder, read_tokenizer
from creditlab.llm.words import chunks
from creditlab.tables import table_path

CAPACITY = 4096
END_OF_DOCUMENT = 1
GROUP_TOKENS = 16_000_000
GROUP_PIECES = 50_000
#: Text that is encoded at once: its words and ids take many times its size.
ENCODED_BYTES = 2 << 20


class OpenSequences:
    """Open sequences by the room they have left, under a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [0] * (2 * self.leaves)  # how many rooms below a node have an open sequence
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.used[node] += change
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        if not self.by_room[room]:
            self._count(room, 1)
        self.by_room[room].append(sequence)

    def tightest(self, need: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room of at least ``need``, with that room."""
        node = need + self.leaves
        while not self.used[node]:
            while node & 1:  # nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self._count(room, -1)
        return sequence, room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of every piece; no piece may be longer than ``capacity``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    whole = int(np.searchsorted(-lengths[order], -capacity, side="right"))
    sequence[order[:whole]] = np.arange(whole)
    opened, count = OpenSequences(capacity), whole
    for piece, length in zip(order[whole:].tolist(), lengths[order[whole:]].tolist()):
        found = opened.tightest(length)
        if found is None:
            found, count = (count, capacity), count + 1
        sequence[piece], offset[piece] = found[0], capacity - found[1]
        if found[1] > length:
            opened.add(found[0], found[1] - length)
    return sequence, offset


def pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
           capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT, keep_ids: bool = False) -> DataFrame:
    """Every document's ids and ``end_id``, cut into pieces of at most ``capacity`` ids.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, with ``keep_ids``, the ``ids``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    kept = ", ids array<int>" if keep_ids else ""
    fields = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for rows in chunks(batches, "text", ENCODED_BYTES):
            ids, ends = encode(rows.column("text"))
            ids = np.insert(ids, ends[1:], end_id).astype("<u4")
            ends = ends + np.arange(len(ends))
            sizes = np.diff(ends)
            counts = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(capacity, sizes[owner] - start)
            at, data = (ends[owner] + start).tolist(), memoryview(ids).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(at, length.tolist())]
            columns = [rows.column("doc_id").take(pa.array(owner)), piece.astype(np.int32), start, length, np.array(sums, np.int64)]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(np.append(at, len(ids)).astype(np.int32), ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema=fields)

    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + kept)


def pack(items: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``; ``items`` must be a stored table, as it is read twice.

    Rows are dealt to groups by their place in the table, so that equal rows spread like any others.
    """
    tokens, rows = items.agg(F.sum(length), F.count("*")).first()
    groups = max(1, -(-(tokens or 0) // GROUP_TOKENS), -(-rows // GROUP_PIECES))

    def fill(group: pa.Table) -> pa.Table:
        lengths = group.column(length).to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        sequence += int(group.column("pack_group")[0].as_py()) << 32
        table = group.drop_columns(["pack_group"])
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = items.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return dealt.groupBy("pack_group").applyInArrow(fill, f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of at most 4096 ids, placed in as few sequences of 4096 as found."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack(written(pieces(docs, tokenizer=tokenizer), "pieces"))
