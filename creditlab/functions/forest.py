"""A fitted forest as arrays that score a whole batch of rows at once.

The trees of a forest share few different splits.  Each split is compared with
all rows of a batch once.  In the upper levels of a tree, whole arrays of these
results are chosen between by bitwise operations; below them all rows go down
together, one level at a time, by looking the results up.  The votes are added
in the order of the trees, so the probabilities are exactly those of the
model's own ``transform``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from creditlab.workspace import new_location

UPPER_LEVELS = 4


@dataclass(frozen=True)
class ForestTable:
    """Nodes by level, the roots first; a node's second child follows its first."""

    splits: list[tuple[int, float]]  # feature and threshold; greater values go to the second child
    split: np.ndarray  # of each node; a leaf has the number after the last split, which no row passes
    child: np.ndarray  # the first child; a leaf is its own
    votes: np.ndarray  # share of either label in each node
    trees: int
    depth: int

    @cached_property
    def upper(self) -> list[np.ndarray]:
        """The nodes of each upper level, one row per tree; a leaf stands for all places below it."""
        levels = [np.arange(self.trees)[:, None]]
        for _ in range(min(self.depth, UPPER_LEVELS)):
            first = self.child[levels[-1]]
            second = first + (self.split[levels[-1]] < len(self.splits))
            levels.append(np.stack([first, second], axis=2).reshape(self.trees, -1))
        return levels

    def probability(self, features: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for rows given as one array per feature."""
        rows = np.arange(len(features[0]))
        passed = np.zeros((len(self.splits) + 1, len(rows)), np.uint8)
        for result, (feature, threshold) in zip(passed, self.splits):
            np.greater(features[feature], threshold, out=result.view(bool))
        packed = np.packbits(passed, axis=1)
        *inner, last = self.upper
        taken, places = [], np.zeros((self.trees, len(rows)), np.uint8)
        for level in inner:  # of all trees at once
            options = [packed[split] for split in self.split[level].T]
            for second in reversed(taken):
                options = [a ^ ((a ^ b) & second) for a, b in zip(options[::2], options[1::2])]
            taken.append(options[0])
            places += places
            places += np.unpackbits(options[0], axis=1, count=len(rows))
        results, start = passed.ravel(), self.split * len(rows)
        votes = np.zeros((2, len(rows)))
        for nodes, place in zip(last, places):
            place = place.astype(np.intp)
            if self.depth <= UPPER_LEVELS:
                votes[0] += self.votes[0, nodes].take(place)
                votes[1] += self.votes[1, nodes].take(place)
                continue
            node = nodes.take(place)
            for _ in range(self.depth - UPPER_LEVELS):
                at = start.take(node)
                at += rows
                node = self.child.take(node)
                node += results.take(at)
            votes[0] += self.votes[0].take(node)
            votes[1] += self.votes[1].take(node)
        return votes[1] / (votes[0] + votes[1])


@lru_cache(maxsize=16)
def forest_table(model: RandomForestClassificationModel) -> ForestTable:
    """The model's nodes, read from its saved form."""
    spark = SparkSession.active()
    path = new_location(spark, "forest")
    model.write().save(path)
    saved = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select(
        "treeID", "id", "leftChild", "rightChild", "impurityStats", F.col("split.featureIndex").alias("feature"),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", F.lit(0)), F.lit(0.0)).alias("threshold"))
    nodes = saved.orderBy("treeID", "id").toArrow().combine_chunks()
    tree, left, right, feature, threshold = (
        nodes[name].to_numpy() for name in ("treeID", "leftChild", "rightChild", "feature", "threshold"))
    counts = np.array(nodes["impurityStats"].to_pylist())
    counts = np.pad(counts, ((0, 0), (0, 2 - counts.shape[1])))  # without a row of label 1 only label 0 is counted
    roots = np.flatnonzero(np.diff(tree, prepend=-1))
    first = roots[np.searchsorted(tree[roots], tree)]  # ids count from 0 in each tree

    order, child, level, placed = [], [], roots, 0
    while len(level):
        inner = feature[level] >= 0
        after = placed + len(level)
        child.append(np.where(inner, after + 2 * (np.cumsum(inner) - 1), placed + np.arange(len(level))))
        order.append(level)
        parents, placed = level[inner], after
        level = np.stack([first[parents] + left[parents], first[parents] + right[parents]], axis=1).ravel()
    depth, order = len(order) - 1, np.concatenate(order)

    pairs = list(zip(feature[order].tolist(), threshold[order].tolist()))
    splits = sorted({pair for pair in pairs if pair[0] >= 0})
    number = {pair: n for n, pair in enumerate(splits)}
    totals = counts.sum(axis=1, keepdims=True)
    shares = np.divide(counts, totals, out=np.zeros_like(counts), where=totals > 0)
    return ForestTable(splits, np.array([number.get(pair, len(splits)) for pair in pairs]), np.concatenate(child),
                       np.ascontiguousarray(shares[order].T), len(roots), depth)


def forest_probability(model: RandomForestClassificationModel, features: list[str]) -> Column:
    """Probability of label 1 from feature columns without NULL, in the order of the model's vector; NaN fails the job."""
    return F.get(forest_probabilities(model, [features]), F.lit(0))


def forest_probabilities(model: RandomForestClassificationModel, versions: list[list[str]]) -> Column:
    """Like ``forest_probability`` for several versions of a row, as an array.  Versions may share columns."""
    table = forest_table(model)
    names = list(dict.fromkeys(name for version in versions for name in version))
    places = [[names.index(name) for name in version] for version in versions]

    @F.arrow_udf("array<double>")
    def probabilities(*columns: pa.Array) -> pa.Array:
        values = [column.to_numpy() for column in columns]
        if any(np.isnan(v.min(initial=np.inf)) for v in values):
            raise ValueError("a feature is NaN")
        found = np.stack([table.probability([values[i] for i in version]) for version in places], axis=1)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(places), found.ravel())

    return probabilities(*[F.col(name) for name in names])
