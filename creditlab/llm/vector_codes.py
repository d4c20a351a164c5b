"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a small codebook.

The codebooks are fitted by rounds of k-means on whole numbers, so every
machine gets the same ones.  Most parts keep their entry from round to round.
To see this without measuring again, each part's nearest entries are stored
with bounds: how far the first is at most, how far each later one is at least,
and how far all others are at least.  When the entries have moved, the bounds
are widened by their moves.  A part whose first entry is still closer than the
next bound keeps it; otherwise only the entries in doubt are measured, in whole
numbers.  After each round, entries that hardly any part needed are no longer
stored.

Vectors that are null or hold a null or non-finite component get no code, nor
do vectors of another length than the most frequent one, or with components of
``LARGEST`` and more, whose squared distances don't fit 64 bits.  Repeated rows
are coded each.  A length that the number of parts doesn't divide is filled up
with zeros.  An empty table has empty codebooks.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.llm.storage import written
from creditlab.llm.vectors import matrix, rows_of, smaller
from creditlab.tables import table_path

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Steps per unit in which components are counted.
SCALE = 4096
LARGEST = 2.0 ** 26 / SCALE
BATCH = 4096
#: Entries go on being stored while more than this share of parts needs them.
NEEDED = 0.01
FAR = np.int64(1) << 40


@dataclass
class Nearest:
    """For parts of one position: their nearest entries, and bounds of their distances.

    The first entry is at most ``reach`` away.  All entries after place ``j`` are at least ``bounds[:, j]`` away.
    """

    entries: np.ndarray
    reach: np.ndarray
    bounds: np.ndarray

    def moved(self, moves: np.ndarray) -> Nearest:
        """Bounds that hold after entry ``k`` has moved by at most ``moves[k]``."""
        away = np.column_stack([moves[self.entries[:, 1:]], np.full(len(self.reach), moves.max())])
        return Nearest(self.entries, self.reach + moves[self.entries[:, 0]], ordered(self.bounds - away))

    def doubt(self) -> np.ndarray:
        """How many stored entries after the first can be the nearest; one more than there are if others can."""
        clear = self.reach[:, None] < self.bounds
        return np.where(clear.any(1), clear.argmax(1), clear.shape[1])


def ordered(bounds: np.ndarray) -> np.ndarray:
    """Each bound also holds for all entries after its place."""
    return np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - entries) ** 2).sum(2)


def roots(squares: np.ndarray) -> np.ndarray:
    """Square roots in whole numbers, right to within one."""
    return np.sqrt(squares).astype(np.int64)


def measured(points: np.ndarray, codebook: np.ndarray, stored: int) -> Nearest:
    """The ``stored`` nearest entries of each point; of equally near ones, the one with the lower index comes first."""
    distance = squared(points, codebook[None])
    order = np.argsort(distance, axis=1, kind="stable")
    near = np.column_stack([roots(np.take_along_axis(distance, order, 1)), np.full(len(points), FAR)])
    return Nearest(order[:, :stored], near[:, 0] + 1, near[:, 1:stored + 1] - 1)


def reassigned(points: np.ndarray, codebook: np.ndarray, moves: np.ndarray, before: Nearest) -> tuple[Nearest, np.ndarray]:
    """The nearest entries after a round's moves, and how many stored ones after the first each point needed."""
    now = before.moved(moves)
    entries, reach, bounds, doubt = now.entries.copy(), now.reach, now.bounds, now.doubt()
    stored = entries.shape[1]
    for places in range(1, stored):
        rows = np.flatnonzero(doubt == places)
        tried = np.sort(entries[rows, :places + 1], axis=1)
        distance = squared(points[rows], codebook[tried])
        order = np.argsort(distance, axis=1, kind="stable")
        near = roots(np.take_along_axis(distance, order, 1))
        entries[rows, :places + 1] = np.take_along_axis(tried, order, 1)
        reach[rows], bounds[rows, :places] = near[:, 0] + 1, near[:, 1:] - 1
    rows = np.flatnonzero(doubt == stored)
    whole = measured(points[rows], codebook, stored)
    entries[rows], reach[rows], bounds[rows] = whole.entries, whole.reach, whole.bounds
    return Nearest(entries, reach, ordered(bounds)), doubt


def whole_vectors(df: DataFrame, row_id: str, vector: str, label: str, parts: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole steps, filled up to a multiple of ``parts``."""
    rows = df.select(F.col(row_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter(F.forall("vector", lambda x: smaller(x, LARGEST)))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    steps = F.transform("vector", lambda x: F.floor(x * SCALE).cast("int"))
    return rows.filter(F.size("vector") == length).select("vec_id", "label", F.concat(steps, F.array_repeat(F.lit(0), -length % parts)).alias("vector"))


def label_type(rows: DataFrame) -> str:
    return rows.schema["label"].dataType.simpleString()


def assign_parts(rows: DataFrame, codebooks: np.ndarray, moves: np.ndarray | None, stored: int) -> DataFrame:
    """``rows`` with the nearest entries of every part, from the bounds stored in ``rows`` if there are ``moves``."""
    parts = len(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, batch in ((s, b) for b in batches for s in range(0, b.num_rows, BATCH)):
            rows = batch.slice(start, BATCH)
            points = matrix(rows.column("vector")).astype(np.int64).reshape(rows.num_rows, parts, -1)
            columns = {"entries": [], "reach": [], "bounds": [], "doubt": []}
            if moves is not None:
                old = {name: matrix(rows.column(name)).astype(np.int64).reshape(rows.num_rows, parts, -1) for name in ("entries", "reach", "bounds")}
            for p in range(parts):
                if moves is None:
                    near, doubt = measured(points[:, p], codebooks[p], stored), np.full(rows.num_rows, stored)
                else:
                    before = Nearest(old["entries"][:, p, :stored], old["reach"][:, p, 0], old["bounds"][:, p, :stored])
                    near, doubt = reassigned(points[:, p], codebooks[p], moves[p], before)
                for name, values in zip(columns, (near.entries, near.reach, near.bounds, doubt)):
                    columns[name].append(values)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *(rows_of(np.column_stack(v)) for v in columns.values())],
                                             names=[*kept, *columns])

    kept = ["vec_id", "label", "vector"]
    stored_types = ", ".join(f"{name} array<long>" for name in ("entries", "reach", "bounds", "doubt"))
    return rows.mapInArrow(assign, f"vec_id long, label {label_type(rows)}, vector array<int>, {stored_types}")


def part_sums(rows: DataFrame, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum and number of the parts at every entry, and how many parts needed each number of stored entries.

    Every task sends one table of the codebooks' size; Spark adds them up.
    """
    parts, size, length = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, needs = np.zeros((parts, size, length + 1), np.int64), np.zeros(size + 1, np.int64)
        for rows in batches:
            points = matrix(rows.column("vector")).astype(np.int64).reshape(rows.num_rows, parts, -1)
            first = matrix(rows.column("entries")).reshape(rows.num_rows, parts, -1)[:, :, 0]
            for p in range(parts):
                np.add.at(sums[p], first[:, p], np.column_stack([points[:, p], np.ones(rows.num_rows, np.int64)]))
            needs += np.bincount(matrix(rows.column("doubt")).ravel(), minlength=size + 1)
        values = np.concatenate([sums.ravel(), needs])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    added = rows.select("vector", "entries", "doubt").mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    values = np.zeros(parts * size * (length + 1) + size + 1, object)
    for row in added.collect():
        values[row.place] = int(row.value)
    sums = values[:-size - 1].reshape(parts, size, length + 1)
    return sums[:, :, :-1], sums[:, :, -1], values[-size - 1:]


def fit_codebooks(rows: DataFrame, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, DataFrame]:
    """The codebooks (part, entry, position), and ``rows`` with their parts' nearest entries."""
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    codebooks = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    moves, stored = None, max(2, len(first) // 4)
    for _ in range(rounds):
        rows = written(assign_parts(rows, codebooks, moves, min(stored, len(first))), "assigned-parts")
        sums, counts, needs = part_sums(rows, codebooks.shape)
        means = np.where(counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], codebooks).astype(np.int64)
        if moves is not None:
            while stored > 2 and needs[stored - 1:].sum() <= NEEDED * needs.sum():
                stored -= 1
        moves, codebooks = roots(((means - codebooks) ** 2).sum(2)) + 1, means
    return codebooks, assign_parts(rows, codebooks, moves, min(stored, len(first)))


def compress_vectors(df: DataFrame, row_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position) in steps of 1 / ``SCALE``.

    Columns: ``vec_id``, ``label``, ``codes`` (one entry per part) and ``error``, the squared distance in steps.
    """
    whole = written(whole_vectors(df, row_id, vector, label, parts), "whole-vectors")
    if whole.isEmpty():
        return whole.select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    codebooks, assigned = fit_codebooks(whole, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            codes = matrix(rows.column("entries")).reshape(rows.num_rows, parts, -1)[:, :, 0]
            points = matrix(rows.column("vector")).astype(np.int64)
            error = ((points - decode(codes, codebooks)) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), rows_of(codes.astype(np.int32)), pa.array(error)],
                                             names=["vec_id", "label", "codes", "error"])

    return assigned.mapInArrow(encode, f"vec_id long, label {label_type(whole)}, codes array<int>, error long"), codebooks


def decode(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for, in steps."""
    return codebooks[np.arange(len(codebooks)), codes].reshape(len(codes), -1)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and the codebooks' checksum."""
    codes, codebooks = compress_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    codes = written(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    checksum = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    digits = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
