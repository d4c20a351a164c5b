"""Groups of documents whose sets of word shingles are alike, found without comparing all pairs.

Every set is cut into parts by a hash of its shingles.  There are more parts than
shingles in which two similar sets of that size can differ, so similar sets hold
some parts in common, shingle for shingle.  A set is listed under as many of its
parts as it takes to meet every similar set there, those of the rarest shingles
first.  A part has several shingles, so hardly any other sets meet, however many
texts there are.

Sets are compared whole.  The sets that meet in lists with the same first set,
the one with the most frequent shingles, come together in one task, or in
several if they are many.  Only the links that join groups leave it, so the
pairs of a group of copies never become rows.

Shingles are compared by 32-bit hashes: two sets close to the threshold differ
in few shingles, so that a chance match among those is very unlikely.

Null and empty texts, or texts of white space, have no shingles and stay alone;
a text with fewer words than a shingle has one shingle, all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.llm.components import connected_components
from creditlab.llm.storage import written
from creditlab.llm.words import chunks, mix, plain, word_hashes
from creditlab.tables import table_path

SHINGLE = 4
PERCENT = 85
#: Shingles that are compared in one block.
BLOCK = 4_000_000
COUNTERS = 1 << 23
COUNTER_ROWS = 16
#: A task counts no shingle further; it is frequent then.
MOST_COUNTED = 255
LEVELS = 16
FILTER_BITS = 1 << 24
#: Bits of a rank that come from the set's hash; those above are its turn.
RANK_BITS = 48


def packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes as their differences, all first bytes together, then all second ones: the last ones are nearly all small."""
    return np.diff(hashes.astype("<u4"), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def shingle_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Per document the size of its set, a hash of the set (NULL: empty), and the sorted shingle hashes."""
    import pyarrow.compute as pc

    factors = mix(np.arange(1, shingle + 1, dtype=np.uint64)) | np.uint64(1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            words, ends = word_hashes(pc.ascii_lower(plain(rows.column("text"))))
            joined = np.zeros(max(0, len(words) - shingle + 1), np.uint64)
            for k in range(shingle):
                joined += words[k:k + len(joined)] * factors[k]
            joined = mix(joined)
            sizes, names, sets = [], [], []
            for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
                if end - start >= shingle:
                    found = np.unique(joined[start:end - shingle + 1])
                else:  # the number of words sets these apart from whole shingles
                    found = mix((words[start:end] * factors[:end - start]).sum(keepdims=True) + np.uint64(end - start))[:end - start]
                sizes.append(len(found))
                names.append(int(mix(found).sum().view(np.int64)) if len(found) else None)
                sets.append(packed(np.unique(found.astype("<u4"))))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                                              pa.array(sets, pa.binary())], names=["doc_id", "size", "set_id", "hashes"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(build, "doc_id long, size long, set_id long, hashes binary")


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """About how often each shingle occurs in all sets, as ``LEVELS`` steps per doubling, in a table of fixed size that shingles share."""
    width = COUNTERS // COUNTER_ROWS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint16)
        for part in (batch.column("hashes").slice(start, 1000) for batch in batches for start in range(0, batch.num_rows, 1000)):
            place, n = np.unique(np.concatenate([*map(unpacked, part)]) % COUNTERS, return_counts=True)
            total[place] = np.minimum(total[place] + n, MOST_COUNTED)
        parts = [part.astype(np.uint8).tobytes() for part in total.reshape(COUNTER_ROWS, width)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_ROWS), pa.int32()), pa.array(parts)], names=["part", "counts"])

    def add(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        part = 0
        for batch in group:
            part = batch.column("part")[0].as_py()
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.uint8)
        level = np.minimum(np.round(LEVELS * np.log2(total + 1)), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([level.tobytes()])], names=["part", "counts"])

    partial = sets.select("hashes").mapInArrow(count, "part int, counts binary")
    rows = partial.groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    total = np.zeros((COUNTER_ROWS, width), np.uint8)
    for row in rows:
        total[row.part] = np.frombuffer(row.counts, np.uint8)
    return total.ravel()


def can_differ(sizes: np.ndarray, percent: int) -> np.ndarray:
    """In how many shingles two similar sets can differ that have ``sizes`` shingles together."""
    return sizes * (100 - percent) // (100 + percent)


def part_keys(hashes: np.ndarray, rare: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The number of a set and the key of a part, for each part that the set is listed under.

    ``hashes`` has the shingles of all sets, one set after another, and ``rare`` how rare each of them is.  Sets of
    similar size have the same number of parts: it changes where sizes double, and a set that larger similar ones can
    lie beyond such a border is cut up in their way as well.
    """
    scattered = mix(hashes.astype(np.uint64))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    largest = sizes * 100 // percent
    border = 2
    while border <= largest.max(initial=0):
        parts = int(can_differ(np.int64(4 * border - 2), percent))
        parts += 1 + max(1, parts // 4)  # some more, so that parts of few or frequent shingles can be left out
        differ = can_differ(sizes + np.minimum(largest, 2 * border - 1), percent)
        # Sets that can differ in no shingle are equal and need no list.
        listed = np.flatnonzero((sizes < 2 * border) & (largest >= border) & (differ > 0))
        if len(listed):
            row = np.full(len(sizes), -1)
            row[listed] = np.arange(len(listed))
            here = row[owner] >= 0
            at = row[owner[here]] * parts + (scattered[here] % np.uint64(parts)).astype(np.int64)
            content = np.zeros(len(listed) * parts, np.uint64)
            np.add.at(content, at, mix(scattered[here]))
            rarity = np.bincount(at, rare[here], len(content)).reshape(-1, parts)
            keys = mix(content.reshape(-1, parts) + mix(np.arange(parts, dtype=np.uint64) + np.uint64(border << 32)))
            order = np.lexsort((keys, -rarity))
            row, place = np.nonzero(np.arange(parts) <= differ[listed][:, None])
            yield listed[row], keys[row, order[row, place]].view(np.int64)
        border *= 2


def listings(sets: DataFrame, counts: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """``key``, ``size``, ``set_id`` and ``rank``: a set under each of the parts that it is listed by.

    ``rank`` names the set and orders a list by how frequent the sets' shingles are, most frequent first.  Among the
    copies of a text that is the least changed one, which most of the others are similar to.
    """
    sent = sets.sparkSession.sparkContext.broadcast(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(start, 1000) for batch in batches for start in range(0, batch.num_rows, 1000)):
            part = part.filter(part.column("set_id").is_valid())
            names, first = np.unique(part.column("set_id").to_numpy(), return_index=True)
            if not len(names):
                continue
            found = [unpacked(data) for data in part.column("hashes").take(pa.array(first))]
            sizes, hashes = np.array([len(f) for f in found]), np.concatenate(found)
            often = sent.value[hashes % COUNTERS].astype(np.int64)
            turn = 30_000 - 100 * np.add.reduceat(often, np.cumsum(sizes) - sizes) // sizes
            rank = turn << RANK_BITS | names & (1 << RANK_BITS) - 1
            for row, keys in part_keys(hashes, 256 - often, sizes, percent):
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sizes[row].astype(np.int32)), pa.array(names[row]), pa.array(rank[row])],
                                                 names=["key", "size", "set_id", "rank"])

    return sets.select("set_id", "hashes").mapInArrow(place, "key long, size int, set_id long, rank long")


def marked(places: DataFrame) -> np.ndarray:
    """A table of bits of fixed size with the bits of all ``place`` values set."""
    bits = places.select(F.pmod("place", F.lit(FILTER_BITS)).alias("place")).groupBy(F.shiftright("place", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 32, np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return table


def among(rows: DataFrame, column: str, table: np.ndarray) -> DataFrame:
    """The ``rows`` whose ``column`` is among the marked values, and few others: it spares shuffling the rest."""
    sent = rows.sparkSession.sparkContext.broadcast(table)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(column).fill_null(0).to_numpy(zero_copy_only=False) % FILTER_BITS
            yield batch.filter(pa.array((sent.value[at >> 5] >> (at & 31)) & 1 == 1))

    return rows.mapInArrow(pick, rows.schema)


def joining_links(names: np.ndarray, groups: np.ndarray, asked: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets of different ``groups``, as many as it takes to join what belongs together.

    Every set that is ``asked`` is compared with all others of this block, but those it has been compared with already
    or that are in its group by now.  The first set goes first, then those that it leaves in other groups.
    """
    groups, waiting, links = groups.copy(), np.ones(len(sets), bool), []
    queue = np.flatnonzero(asked).tolist()
    sizes = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    while queue:
        k = queue.pop(0)
        waiting[k] = False
        if not (waiting & (groups != groups[k])).any():
            continue
        start, end = np.searchsorted(shingles, sets[k], "left"), np.searchsorted(shingles, sets[k], "right")
        counts = end - start
        holders = owner[np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        shared = np.bincount(holders, minlength=len(sets))
        similar = np.flatnonzero((100 * shared >= percent * (sizes[k] + sizes - shared)) & (groups != groups[k]))
        for group, first in zip(*np.unique(groups[similar], return_index=True)):
            links.append((int(names[k]), int(names[similar[first]])))
            groups[groups == group] = groups[k]
        if k == 0:
            queue.sort(key=lambda other: groups[other] == groups[0])
    return links


def block_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the similar sets of every block.

    ``members`` has a ``block`` key (several columns), the ``set_id``, its ``component`` so far and whether it is ``asked``.
    A block's sets come together in one task; of all their pairs only the joining links leave it.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_blocks(batches):
            names, groups, asked, keys = (block.column(c).to_numpy() for c in ("set_id", "component", "asked", "block"))
            sets = [unpacked(h) for chunk in block.column("hashes").chunks for h in chunk]
            edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
            links = [link for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()) if b - a > 1
                     for link in joining_links(names[a:b], groups[a:b], asked[a:b], sets[a:b], percent)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    known = among(sets.select("set_id", "hashes"), "set_id", marked(members.select(F.col("set_id").alias("place")))).dropDuplicates(["set_id"])
    dealt = members.join(known, "set_id").repartition("block").sortWithinPartitions("block", F.col("asked").desc(), F.col("is_first").desc())
    return dealt.select("block", "set_id", "component", "asked", "hashes").mapInArrow(compare, "a long, b long")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by block, in tables that end where a block ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("block").to_numpy()
        ends = np.flatnonzero(np.diff(keys, prepend=held[-1].column("block")[-1].as_py() if held else keys[0])) if len(keys) else []
        if len(ends):
            yield pa.Table.from_batches([*held, batch.slice(0, ends[-1])])
            held, batch = [], batch.slice(ends[-1])
        if len(batch):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def similar_sets(sets: DataFrame, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """``set_id`` and ``component`` (a set_id) of every set that is similar to another one.

    Sets that lists lead to from one another are compared in one block, so that each set is sent once.  Where they have
    more than ``block`` shingles, only those are compared that meet in lists with the same first set.  Should these still
    be too many, they are dealt into blocks, each with the first set, which joins most copies of a text; then the sets
    still apart from the first are compared with the other blocks.
    """
    listed = listings(sets, shingle_counts(sets), percent)
    firsts = listed.groupBy("key").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    firsts = written(firsts.filter("first < last").select("key", "first"), "first-sets")
    lists = among(listed, "key", marked(firsts.select(F.col("key").alias("place")))).join(firsts, "key")
    met = written(lists.select("set_id", "size", "first", (F.col("rank") == F.col("first")).alias("is_first")).distinct(), "met-sets")
    reached = written(connected_components(met.select(F.col("set_id").alias("a"), F.col("first").alias("b"))), "reached-sets").withColumnRenamed("node", "set_id")
    reached = written(met.groupBy("set_id").agg(F.max("size").alias("size"), F.max("is_first").alias("is_first")).join(reached, "set_id"), "reached-sizes")
    large = reached.groupBy("component").agg(F.sum("size").alias("total")).filter(F.col("total") > block).select("component")
    together = reached.join(large, "component", "left_anti").select(F.xxhash64("component").alias("block"), "set_id", "is_first")

    met = met.join(reached.join(large, "component").select("set_id"), "set_id")
    split = met.groupBy("first").agg(F.ceil(F.sum("size") / block).cast("int").alias("blocks")).filter("blocks > 1")
    place = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    parts = F.when(F.col("is_first"), F.expr("sequence(0, blocks - 1)")).otherwise(F.array(place))
    members = met.join(split, "first", "left").fillna(1, ["blocks"]).select("first", "set_id", "is_first", "blocks", F.explode(parts).alias("part"))
    members = written(members, "neighbours")
    whole = together.unionByName(members.select(F.xxhash64("first", "part").alias("block"), "set_id", "is_first")).select(
        "*", F.col("set_id").alias("component"), F.lit(True).alias("asked"))
    groups = written(connected_components(block_links(whole, sets, percent)), "similar-groups")

    named = written(members.filter("blocks > 1").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "split-neighbours")
    if not named.isEmpty():
        main = named.groupBy("first").agg(F.mode("component", True).alias("main"))
        named = named.filter("NOT is_first").join(main, "first").withColumn("apart", F.col("component") != F.col("main"))
        apart = named.filter("apart").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).filter("other <> part")
        asking = apart.select("first", "part", "other").distinct()
        rest = named.withColumnRenamed("part", "other").join(asking, ["first", "other"])
        pairs = apart.withColumn("asked", F.lit(True)).unionByName(rest.withColumn("asked", F.lit(False)))
        blocks = pairs.select(F.xxhash64("first", "part", "other").alias("block"), "set_id", "component", "asked", "is_first")
        more = block_links(written(blocks, "blocks-apart"), sets, percent)
        groups = connected_components(groups.toDF("a", "b").unionByName(more))
    return groups.withColumnRenamed("node", "set_id")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT,
                      block: int = BLOCK) -> DataFrame:
    """Per document the size of its shingle set and the smallest id among the documents that links lead to."""
    sets = written(shingle_sets(docs, doc_id, text, shingle), "shingle-sets")
    named = sets.select("doc_id", F.col("size").alias("n_shingles"), "set_id")
    grouped = named.join(similar_sets(sets, percent, block), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their group of texts that share at least 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(table_path(data_dir, "documents")))
