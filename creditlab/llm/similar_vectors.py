"""Near-duplicate vectors: spherical k-means deals them into cells, and blocks of each cell are multiplied.

Every vector lives in the cell of its nearest centre.  It also visits each other
cell that a vector similar to it could live in: how far a similar vector can lie
beyond the plane between two centres follows from the threshold alone.  So every
vector meets all vectors similar to it in its own cell, and no link is lost.
Where the vectors have so little structure that most would visit most cells, all
of them share one cell, whose large blocks take fewer copies of each vector.

Equal vectors are compared once.  Vectors that are null, zero or hold null or
non-finite components, or have another length than most, are linked to nothing,
and so are those without an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from creditlab.llm.components import connected_components
from creditlab.llm.storage import written
from creditlab.llm.vectors import comparable_rows, matrix, rows_of
from creditlab.tables import table_path

THRESHOLD = 0.9
CELL_ROWS = 4096
MOST_CELLS = 1024
#: Vectors that the centres are fitted on, at most; they are chosen by hash.
CENTRE_ROWS = 20_000
#: Vector components in one side of a block, at most.
BLOCK_VALUES = 4_000_000
#: Cosines that are held at once.
HELD_COSINES = 16_000_000
#: Sides that a cell shared by all is cut into at least, so that there is work for many tasks.
LEAST_SIDES = 4
FIELDS = "cell int, home_block int, block int, home boolean, vec_id long, copies long, vector"


def centres(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of unit length, each along the sum of the unit vectors nearest to it."""
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    found = sample[:cells].copy()
    for _ in range(rounds):
        nearest = (sample @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), found)
    return np.unique(found, axis=0)


def cells_of(unit: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a table of the cells (columns) in which it must be seen."""
    near = unit @ centres.T
    home = near.argmax(1)
    beyond = near[np.arange(len(unit)), home][:, None] - near
    apart = np.sqrt(np.maximum(2 - 2 * (centres @ centres.T)[home], 0))
    seen = beyond <= np.sqrt(1 - threshold ** 2) * apart + 1e-9
    return home, seen


def linked(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of unit vectors with a cosine of ``threshold`` or more, in double precision."""
    rough = left.astype(np.float32) @ right.astype(np.float32).T
    a, b = np.nonzero(rough >= threshold - 1e-5)
    close = np.flatnonzero(rough[a, b] < threshold + 1e-5)
    keep = np.ones(len(a), bool)
    keep[close] = np.einsum("ij,ij->i", left[a[close]], right[b[close]]) >= threshold
    return a[keep], b[keep]


def sides(homes: int, seen: int, rows: int) -> tuple[int, int]:
    """Into how many blocks of ``rows`` a cell's own vectors and those seen there are cut."""
    return max(1, -(-homes // rows)), max(1, -(-seen // rows))


def copies_sent(cells: list[tuple[int, int]], rows: int) -> int:
    """How many copies of vectors the blocks of ``cells`` (own vectors, those seen there) take."""
    cut = [(homes, seen, *sides(homes, seen, rows)) for homes, seen in cells]
    return sum(homes * others + seen * own for homes, seen, own, others in cut)


def link_cell(group: pa.Table, threshold: float, step: int = 1024) -> pa.Table:
    """Compare a block's home vectors, ``step`` at a time at most, with all others: ``a`` lies in one group with ``b`` and has
    ``links`` links here."""
    home = group.column("home").to_numpy()
    names, copies = group.column("vec_id").to_numpy(), group.column("copies").to_numpy()
    unit = matrix(group.column("vector").combine_chunks()).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    left, right = np.flatnonzero(home), np.flatnonzero(~home)
    others, step = unit[right], max(1, min(step, HELD_COSINES // max(1, len(right))))
    links, label = np.zeros(len(names), np.int64), names.copy()
    pairs = []
    for start in range(0, len(left), step):
        a, b = linked(unit[left[start:start + step]], others, threshold)
        a, b = left[start + a], right[b]
        other = names[a] != names[b]
        a, b = a[other], b[other]
        links += np.bincount(a, copies[b], len(names)).astype(np.int64)
        before = label.copy()
        for _ in range(2):  # what is left over is joined with the links of all blocks
            np.minimum.at(label, a, label[b])
            np.minimum.at(label, b, label[a])
        # A link whose ends still differ is passed on itself.
        apart = np.flatnonzero(label[a] != label[b])
        # So is a label that gives way to a lower one, as earlier links may hang on it.
        changed = np.flatnonzero((label != before) & (before != names))
        pairs.append(np.unique(np.column_stack([np.concatenate([label[a[apart]], before[changed]]),
                                                np.concatenate([label[b[apart]], label[changed]])]), axis=0))
    own = np.flatnonzero((links > 0) | (label != names))
    more = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
    return pa.table({"a": np.concatenate([names[own], more[:, 0]]), "b": np.concatenate([label[own], more[:, 1]]),
                     "links": np.concatenate([links[own], np.zeros(len(more), np.int64)])})


def similar_vectors(df: DataFrame, row_id: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id that links lead to) and ``kept``."""
    spark = df.sparkSession
    rows = comparable_rows(df, row_id, vector).filter("vec_id IS NOT NULL")
    distinct = written(rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                       .select("vec_id", "copies", "vector"), "distinct-vectors")
    total = distinct.count()
    cells = int(np.clip(-(-total // CELL_ROWS), 1, MOST_CELLS))
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(CENTRE_ROWS).collect()
    found = centres(np.array([r.vector for r in sample]), cells) if sample else np.zeros((0, 1))
    rows_a_block = max(1, BLOCK_VALUES // max(1, found.shape[1]))
    sent = spark.sparkContext.broadcast(found)

    def visits(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        unit = matrix(batch.column("vector"))
        return cells_of(unit / np.linalg.norm(unit, axis=1, keepdims=True), sent.value, threshold)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, seen = visits(batch)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(seen.shape[1], dtype=np.int32)), pa.array(np.bincount(home, minlength=seen.shape[1])),
                                              pa.array(seen.sum(0))], names=["cell", "homes", "seen"])

    sizes = distinct.mapInArrow(count, "cell int, homes long, seen long").groupBy("cell").agg(F.sum("homes"), F.sum("seen")).collect()
    shared_rows = min(rows_a_block, max(CELL_ROWS, -(-total // LEAST_SIDES)))
    if copies_sent([(total, total)], shared_rows) < copies_sent([(homes, seen) for _, homes, seen in sizes], rows_a_block):
        sent, sizes, rows_a_block = spark.sparkContext.broadcast(found[:1]), [(0, total, total)], shared_rows
    blocks = np.ones((max(1, len(found)), 2), np.int64)
    for cell, homes, seen in sizes:
        blocks[cell] = sides(homes, seen, rows_a_block)
    # Components that were given in single precision travel in it.
    single = df.schema[vector].dataType.elementType == FloatType()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, seen = visits(batch)
            turn = batch.column("vec_id").fill_null(0).to_numpy(zero_copy_only=False) * 2654435761 >> 8
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for cell in range(seen.shape[1]):
                homes, others = blocks[cell]
                here, all_here = np.flatnonzero(home == cell), np.flatnonzero(seen[:, cell])
                for row, own, block, is_home in ((np.repeat(here, others), np.repeat(turn[here] % homes, others), np.tile(np.arange(others), len(here)), True),
                                                 (np.repeat(all_here, homes), np.tile(np.arange(homes), len(all_here)), np.repeat(turn[all_here] % others, homes), False)):
                    for column, values in zip(columns, (np.full(len(row), cell), own, block, np.full(len(row), is_home), row)):
                        column.append(values)
            cell, own, block, is_home, row = map(np.concatenate, columns)
            for start in range(0, len(row), 20_000):
                part = slice(start, start + 20_000)
                kept = batch.take(pa.array(row[part]))
                if single:
                    kept = kept.set_column(kept.schema.get_field_index("vector"), "vector", kept.column("vector").cast(pa.list_(pa.float32())))
                yield pa.RecordBatch.from_arrays([pa.array(v[part].astype(np.int32)) for v in (cell, own, block)] + [pa.array(is_home[part])] + kept.columns,
                                                 names=["cell", "home_block", "block", "home", *kept.schema.names])

    met = distinct.mapInArrow(deal, f"{FIELDS} array<{'float' if single else 'double'}>").groupBy("cell", "home_block", "block").applyInArrow(
        lambda group: link_cell(group, threshold), "a long, b long, links long")
    met = written(met, "vector-links")
    links = met.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(met.select("a", "b")).withColumnRenamed("node", "first_id")
    known = distinct.select("vector", F.col("vec_id").alias("first_id"), "copies").join(links, "first_id", "left").join(groups, "first_id", "left")
    found_rows = rows.join(known, "vector").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    return _with_rest(df, row_id, found_rows)


def _with_rest(df: DataFrame, row_id: str, found: DataFrame) -> DataFrame:
    """``found`` and a row without links for every other row of ``df``."""
    every = df.groupBy(F.col(row_id).cast("long").alias("vec_id")).agg(F.count("*").alias("n"))
    seen = found.groupBy("vec_id").agg(F.count("*").alias("seen"))
    missing = every.join(seen, every["vec_id"].eqNullSafe(seen["vec_id"]), "left").select(every["vec_id"], (F.col("n") - F.coalesce("seen", F.lit(0))).alias("rest"))
    alone = missing.filter("rest > 0").select("vec_id", F.explode(F.expr("sequence(1L, rest)")).alias("copy")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with their group of vectors at a cosine of 0.9 or more."""
    return similar_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
