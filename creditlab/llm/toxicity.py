"""Toxicity scores of documents by gradient-boosted trees over a few dense features.

The features are densities of words from a lexicon, how close such words stand
to a second person, capitals, punctuation and disguised words.  The lexicon is
learned from labelled documents: words and word beginnings that occur almost
only in toxic ones.  Isotonic regression turns the trees' sums into the share
of toxic documents at that sum.

A null text scores like an empty one, which has no sign of toxicity.  Without
labelled rows of both kinds every score is the share of toxic rows (0 if none).
Repeated rows are scored each.  Columns of the input come through; one named like
the score is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.llm.labelled import Words, held_out, labelled_texts
from creditlab.llm.storage import written
from creditlab.llm.words import chunks
from creditlab.tables import table_path

#: Words that address somebody, in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "u", "du", "dich", "dir", "dein", "ihr", "euch", "tu", "te", "toi", "vous", "votre",
                 "tú", "ti", "usted", "ustedes", "vosotros", "os"]
NEAR = 3
LEXICON_SIZE = 4_000
STEMS = (4, 5, 6)
TERM_SQL = r"[^\\p{L}\\p{N}]+"


def lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Log odds of words, and of word beginnings (with ``*``), that at least 5 texts have, most of them toxic."""
    words = F.expr(f"array_distinct(split(lower(text), '{TERM_SQL}'))")
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*")))
             for n in STEMS]
    terms = sample.select("label", F.explode(F.array_distinct(F.concat(words, *stems))).alias("term")).filter("term <> ''")
    counted = terms.groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts"))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("texts") - F.col("toxic") + 0.5))
    chosen = counted.filter("toxic >= 5 AND toxic >= 0.7 * texts").select("term", odds.alias("odds"))
    return {r.term: r.odds for r in chosen.orderBy(F.desc("odds"), "term").limit(size).collect()}


def features(texts: pa.Array, weights: dict[str, float]) -> np.ndarray:
    """One row of features per text."""
    words = Words.of(texts)
    bare = pc.utf8_trim(pc.utf8_lower(words.distinct), characters=".,;:!?\"'()[]|*-_")
    terms = pa.array(list(weights), pa.string())
    odds = np.append(np.fromiter(weights.values(), np.float64, len(weights)), 0.0)

    def weight(keys: pa.Array) -> np.ndarray:
        return odds[pc.fill_null(pc.index_in(keys, value_set=terms), len(weights)).to_numpy(zero_copy_only=False)]

    known = weight(bare)
    for n in STEMS:
        stem = pc.binary_join_element_wise(pc.utf8_slice_codeunits(bare, 0, n), "*", "")
        known = np.maximum(known, np.where(pc.utf8_length(bare).to_numpy(zero_copy_only=False) > n, weight(stem), 0))
    hit = known > 0
    person = pc.is_in(bare, value_set=pa.array(SECOND_PERSON)).to_numpy(zero_copy_only=False)[words.place]
    near = person.copy()
    for step in range(1, NEAR + 1):
        near[step:] |= person[:-step]
        near[:-step] |= person[step:]
    count = np.maximum(words.counts, 1)
    size = np.maximum(words.total(pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)), 1)
    return np.column_stack([
        words.largest(known), words.total(known) / count, words.total(hit), words.total(hit) / count,
        words.total_in_place(hit[words.place] & near) / count, words.total_in_place(person) / count,
        words.total(words.occurrences(r"\p{Lu}")) / size, words.total(words.occurrences(r"[!?]")) / size,
        words.total(words.matches(r"\p{L}[0-9@$*#]+\p{L}")) / count, np.log1p(words.counts)])


@dataclass
class BoostedTrees:
    """Trees of depth ``depth`` fitted to the gradient of the log loss, over features cut into bins."""

    edges: list[np.ndarray]
    base: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    depth: int

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)])

    @staticmethod
    def _leaf(bins: np.ndarray, column: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
        node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for _ in range(depth):
            node = 2 * node + 1 + (bins[rows, column[node]] > cut[node])
        return node

    def raw(self, x: np.ndarray) -> np.ndarray:
        bins, total = self._bins(x), np.full(len(x), self.base)
        for column, cut, value in self.trees:
            total += value[self._leaf(bins, column, cut, self.depth)]
        return total

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2,
            bins: int = 64, smoothing: float = 5.0) -> BoostedTrees:
        edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[1:-1])) for k in range(x.shape[1])]
        share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
        model = cls(edges, float(np.log(share / (1 - share))), [], depth)
        binned, total = model._bins(x), np.full(len(x), model.base)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-total))
            slope, bend = y - p, p * (1 - p)
            column, cut = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, bins)
            value, node = np.zeros(2 ** (depth + 1) - 1), np.zeros(len(x), np.int64)
            for parent in range(2 ** depth - 1):
                rows = np.flatnonzero(node == parent)
                best = 1e-9
                for k in range(x.shape[1]):
                    g = np.bincount(binned[rows, k], slope[rows], bins + 1).cumsum()
                    h = np.bincount(binned[rows, k], bend[rows], bins + 1).cumsum()
                    gain = g ** 2 / (h + smoothing) + (g[-1] - g) ** 2 / (h[-1] - h + smoothing) - g[-1] ** 2 / (h[-1] + smoothing)
                    if gain.max() > best:
                        best, column[parent], cut[parent] = gain.max(), k, gain.argmax()
                node[rows] = 2 * parent + 1 + (binned[rows, column[parent]] > cut[parent])
            first = 2 ** depth - 1
            value[first:] = rate * (np.bincount(node - first, slope, first + 1) / (np.bincount(node - first, bend, first + 1) + smoothing))
            total += value[node]
            model.trees.append((column, cut, value))
        return model


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to ``y``: knots and their heights, from pools of neighbours that would fall."""
    at, which = np.unique(x, return_inverse=True)
    pools: list[list[float]] = []  # sum, weight, first and last knot
    for total, weight, knot in zip(np.bincount(which, y), np.bincount(which), at):
        pools.append([total, weight, knot, knot])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1], pools[-1][2], last[3]]
    return np.array([k for p in pools for k in p[2:]]), np.repeat([p[0] / p[1] for p in pools], 2)


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    trees: BoostedTrees | None
    knots: np.ndarray
    heights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.trees is None:
            return np.full(len(texts), self.heights[0])
        return np.interp(self.trees.raw(features(texts, self.weights)), self.knots, self.heights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Learn from at most ``TRAINING_ROWS`` labelled documents outside the held-out fold.

    The calibration curve comes from the quarter of them that the trees do not see.
    """
    sample = written(labelled_texts(docs, labels, label), "toxicity-sample")
    weights = lexicon(sample.filter(F.pmod(F.xxhash64("doc_id"), F.lit(8)) < 4))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            values = features(rows.column("text"), weights)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"), pa.array(list(values), pa.list_(pa.float64()))],
                                             names=["doc_id", "label", "x"])

    rows = sample.mapInArrow(describe, "doc_id long, label double, x array<double>").toPandas().sort_values(["doc_id", "label"])
    if rows["label"].nunique() < 2:
        share = float(rows["label"].mean()) if len(rows) else 0.0
        return ToxicityModel({}, None, np.zeros(1), np.array([share]))
    x, y = np.stack(rows["x"].to_list()), rows["label"].to_numpy()
    apart = np.arange(len(y)) % 4 == 0
    if len(np.unique(y[~apart])) < 2 or len(np.unique(y[apart])) < 2:
        apart[:] = False
    trees = BoostedTrees.fit(x[~apart], y[~apart])
    seen = apart if apart.any() else ~apart
    return ToxicityModel(weights, trees, *isotonic(trees.raw(x[seen]), y[seen]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; the higher, the likelier toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(sent.value.score(rows.column("text")))],
                                             names=[*rows.schema.names, score])

    docs = docs.drop(score)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(rate, f"{kept}, `{score}` double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, by a model of the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
