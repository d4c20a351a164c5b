"""Nearest vectors by inner product, found in a forest of sorted hash strings.

Every tree writes a vector as a string of bits, one for the side of each of its
random planes, and keeps the vectors sorted by that string; vectors with a long
common prefix are likely close.  A query descends to the prefix that it shares
with few vectors and then goes up in all trees at once, one bit at a time, until
enough vectors share its prefixes.  Those are compared by their exact product.

How many are enough depends on the vectors: clustered ones have their neighbours
under long prefixes, vectors without structure nearly anywhere.  So a few queries
are first answered by comparing them with every row, in one pass, and the number
is chosen with which the forest finds most of these true neighbours.

The order under a prefix is one range of the sorted strings, so all queries with
the same prefix are compared with it in one matrix product.  Ranges are dealt to
tasks by their first bits, and frequent ones in blocks of bounded size.

Planes see directions only.  Vectors of different length get one more component
that makes all equally long, which keeps the order of the inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlab.llm.vectors import comparable_rows, matrix
from creditlab.tables import table_path

TREES = 18
BITS = 24
#: Length of the longest prefixes whose vectors are counted beforehand; shorter in small tables.
COUNTED_BITS = 16
#: Queries that are answered exactly first, and the part of their neighbours that the forest must find.
SAMPLE = 100
RECALL = 0.94
#: The fewest vectors that the prefixes of a query must hold; a vector counts in every tree.
LEAST = 1_000
BLOCK_ROWS = 16_384
FIELDS = "tree int, node int, block int, code int, depth int, vec_id long, vector array<double>"


def best(scores: np.ndarray, names: np.ndarray, queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, count: int) -> list[tuple]:
    """Each query's ``count`` best rows other than its own: highest product first, then lowest id."""
    scores[names[None, :] == own[:, None]] = -np.inf
    found = []
    least = np.partition(scores, -count, axis=1)[:, -count] if scores.shape[1] > count else np.full(len(scores), -np.inf)
    for k, low in enumerate(least):
        near = np.flatnonzero((scores[k] >= low - 1e-9) & (scores[k] > -np.inf))
        exact = (vectors[near] * queries[k]).sum(1)  # the same for equal vectors, which a matrix product need not be
        order = np.lexsort((names[near], -exact))[:count]
        found.append((np.full(len(order), own[k]), names[near[order]], exact[order]))
    return found


def search_node(group: pa.Table, count: int) -> pa.Table:
    """Compare the queries under one prefix with the vectors that share their own, longer prefix."""
    group = group.sort_by([("code", "ascending"), ("vec_id", "ascending")])
    depth, code, names = (group.column(c).to_numpy() for c in ("depth", "code", "vec_id"))
    vectors = matrix(group.column("vector").combine_chunks())
    held, asked = np.flatnonzero(depth < 0), np.flatnonzero(depth >= 0)
    held_vectors, held_names, held_codes = vectors[held], names[held], code[held]
    found = []
    prefix = code[asked] >> (BITS - depth[asked])
    for level, value in np.unique(np.column_stack([depth[asked], prefix]), axis=0).tolist():
        start, end = np.searchsorted(held_codes, [value << (BITS - level), (value + 1) << (BITS - level)])
        rows = asked[(depth[asked] == level) & (prefix == value)]
        for at in range(0, len(rows) if end > start else 0, 512):
            part = rows[at:at + 512]
            found += best(vectors[part] @ held_vectors[start:end].T, held_names[start:end], vectors[part], names[part], held_vectors[start:end], count)
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def shared_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of two hash strings."""
    return BITS - np.ceil(np.log2((left ^ right) + 1)).astype(np.int64)


def held(by_depth: list[np.ndarray], code: np.ndarray) -> np.ndarray:
    """How many vectors the prefixes of each length (first axis) hold for every string, in all trees together."""
    return np.stack([sum(counts[t, code[:, t] >> (BITS - d)] for t in range(code.shape[1])) for d, counts in enumerate(by_depth)])


def stops(held: np.ndarray, enough: float) -> np.ndarray:
    """The longest prefixes that hold ``enough``, from what those of each length (first axis) hold."""
    full = held[::-1] >= enough
    return np.where(full.any(0), len(held) - 1 - full.argmax(0), 0)


def enough_for(recall: float, held: np.ndarray, query: np.ndarray, depth: np.ndarray) -> float:
    """The least number of vectors under a query's prefixes with which ``recall`` of its neighbours are among them.

    ``held`` tells what the prefixes of each length hold for every query; neighbour ``k`` of ``query[k]`` shares ``depth[k]`` bits.
    """
    enough = LEAST
    while len(query) and enough <= held[0].max(initial=0) and (depth >= stops(held, enough)[query]).mean() < recall:
        enough *= 1.25
    return enough


def nearest_vectors(df: DataFrame, is_query: Column, row_id: str = "vec_id", vector: str = "embedding", count: int = 20,
                    trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``count`` nearest rows found for every query.

    ``is_query`` picks the queries among the rows by ``vec_id``; ``recall`` is the part of the true neighbours to find.  Vectors that are null, zero or hold null or
    non-finite components, and rows without an id, take no part.
    """
    spark = df.sparkSession
    rows = comparable_rows(df, row_id, vector).filter("vec_id IS NOT NULL")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total, size, longest = rows.agg(F.count("*"), F.first(F.size("vector")), F.max(norm)).first()
    counted_bits = int(np.clip(np.ceil(np.log2(max(1, total) / LEAST)) + 6, 1, COUNTED_BITS))
    planes = np.random.default_rng(11).normal(size=((size or 1) + 1, trees * BITS))
    weights = 1 << np.arange(BITS - 1, -1, -1)

    def codes(vectors: np.ndarray, query: bool) -> np.ndarray:
        """The hash string of each vector in each tree, as a number."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest - (vectors ** 2).sum(1), 0))
        sides = np.column_stack([vectors, rest]) @ planes > 0
        return sides.reshape(len(vectors), trees, BITS) @ weights

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((trees, 1 << counted_bits), np.int64)
        for batch in batches:
            for tree, column in enumerate((codes(matrix(batch.column("vector")), False) >> (BITS - counted_bits)).T):
                counts[tree] += np.bincount(column, minlength=1 << counted_bits)
        tree, prefix = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(tree.astype(np.int32)), pa.array(prefix.astype(np.int32)), pa.array(counts[tree, prefix])],
                                         names=["tree", "prefix", "n"])

    counted = rows.select("vector").mapInArrow(count_prefixes, "tree int, prefix int, n long").groupBy("tree", "prefix").agg(F.sum("n")).toPandas()
    by_depth = [np.zeros((trees, 1 << counted_bits), np.int64)]  # a fixed number of prefixes, whatever the number of rows
    by_depth[0][counted["tree"], counted["prefix"]] = counted["sum(n)"]
    while by_depth[0].shape[1] > 1:
        by_depth.insert(0, by_depth[0].reshape(trees, -1, 2).sum(2))
    node_bits = int(np.clip(np.ceil(np.log2(max(1, total) / BLOCK_ROWS)), 0, counted_bits))
    blocks = np.maximum(1, -(-by_depth[node_bits] // BLOCK_ROWS))
    sample = rows.filter(is_query).orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(SAMPLE).collect()
    asked_vectors = np.array([r.vector for r in sample], np.float64).reshape(len(sample), size or 1)
    asked_names = np.array([r.vec_id for r in sample], np.int64)
    asked_codes = codes(asked_vectors, True) if sample else np.zeros((0, trees), np.int64)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest rows of this task for each sampled query, and how many bits they share with it in their best tree."""
        for batch in batches:
            vectors, names = matrix(batch.column("vector")), batch.column("vec_id").to_numpy()
            scores = asked_vectors @ vectors.T
            scores[asked_names[:, None] == names] = -np.inf
            near = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            query = np.repeat(np.arange(len(sample)), near.shape[1])
            depth = shared_bits(asked_codes[query], codes(vectors, False)[near.ravel()]).max(1)
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (query, names[near.ravel()], scores[query, near.ravel()], depth)],
                                             names=["query", "vec_id", "score", "depth"])

    enough = LEAST
    if sample:
        first = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        true = rows.mapInArrow(answer, "query long, vec_id long, score double, depth long").withColumn("place", first)
        true = true.filter((F.col("place") <= count) & (F.col("score") > float("-inf"))).select("query", "depth").toPandas()
        enough = enough_for(recall, held(by_depth, asked_codes), true["query"].to_numpy(), true["depth"].to_numpy())
    sent = spark.sparkContext.broadcast((by_depth, blocks))

    def deal(query: bool):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            by_depth, blocks = sent.value
            for batch in batches:
                code = codes(matrix(batch.column("vector")), query)
                names = batch.column("vec_id").to_numpy()
                depth = np.full(len(names), -1)
                if query:  # up in all trees at once, until their prefixes hold enough
                    depth = stops(held(by_depth, code), enough)
                for tree in range(trees):
                    node = code[:, tree] >> (BITS - node_bits)
                    row = np.arange(len(names))
                    if query:  # a short prefix covers several nodes, and a node may have several blocks
                        wide = np.maximum(node_bits - depth, 0)
                        row = np.repeat(row, 1 << wide)
                        first = (node >> wide << wide)[row]
                        node = first + np.arange(len(row)) - np.searchsorted(row, row)
                        many = blocks[tree, node]
                        row, node = np.repeat(row, many), np.repeat(node, many)
                        block = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
                    else:
                        block = (names * 2654435761 >> 8) % blocks[tree, node]
                    for start in range(0, len(row), 20_000):
                        part = slice(start, start + 20_000)
                        kept = row[part]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.asarray(v, np.int32)) for v in (np.full(len(kept), tree), node[part], block[part], code[kept, tree], depth[kept])]
                            + [batch.column(c).take(pa.array(kept)) for c in ("vec_id", "vector")],
                            names=["tree", "node", "block", "code", "depth", "vec_id", "vector"])
        return send

    asked = rows.filter(is_query).mapInArrow(deal(True), FIELDS)
    met = rows.mapInArrow(deal(False), FIELDS).unionByName(asked)
    found = met.groupBy("tree", "node", "block").applyInArrow(lambda group: search_node(group, count), "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
