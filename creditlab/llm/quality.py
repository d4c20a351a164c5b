"""Quality scores of documents, learned from trusted good ones and unlabelled web text.

Only good examples are known for sure; bad ones are hidden in the unlabelled
text.  With an estimate of the share of good documents, the risk of a
classifier can be written without bad examples: the unlabelled text's risk of
being called good, less what its good part adds.  That difference may not be
negative, so it is held at zero or above while a small network is fitted.

All documents outside the held-out fold are the unlabelled text.  Those with
nearly the same features are added up, and the sums become one weighted example,
so that the fit has a bounded number of them and still misses no document.  The
share of good documents is estimated without bad labels: no part of the text can
hold relatively more good documents than the trusted ones have there.

A null text scores like an empty one.  Repeated rows are scored, and count, each.
Without trusted examples every score is the estimated share of good documents.
Columns of the input come through; one named like the score is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.llm.labelled import TRAINING_ROWS, Words, held_out, labelled_texts
from creditlab.llm.storage import written
from creditlab.llm.words import chunks
from creditlab.tables import table_path

#: Weighted examples that stand for the unlabelled text, at most; beyond, more documents share one.
EXAMPLES = 20_000
#: Features are added up in whole steps, so that their sums don't depend on the order.
STEPS = 1 << 20
#: Width of the finest cells whose documents share an example.
FINEST = 1 / 32
#: Used where no example tells the share of good documents.
DEFAULT_PRIOR = 0.5
#: The estimate is lowered by this part of the bad share.  One that is too high leaves a whole kind of bad text
#: unlearned, as its risk is held at zero too early; one that is too low only shifts the scores a little.
CAUTION = 0.2


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: how its words are made, repeated and marked."""
    words = Words.of(texts)
    count = np.maximum(words.counts, 1)
    length = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
    size = np.maximum(words.total(length), 1)
    again = np.zeros(len(words.place))
    again[1:] = words.place[1:] == words.place[:-1]
    letters = words.occurrences(r"\p{L}")
    shares = [words.total_in_place(again) / count, words.total(length == 1) / count,
              words.total(words.matches(r"^[|<>{}=/\\_~^]+$")) / count,
              words.total(words.matches(r"[#&%$*@~^+=<>|]{2}|!!|\?\?")) / count,
              words.total(words.matches(r"^\p{Lu}{2}|\p{Lu}{3}")) / count,
              words.total(words.matches(r"[0-9]")) / count, words.total(words.matches(r"[.!?]$")) / count,
              1 - words.total(letters) / size]
    return np.column_stack([*shares, *(np.sqrt(np.clip(s, 0, 1)) for s in shares), size / count / 10, np.log1p(words.counts) / 5])


@dataclass
class QualityModel:
    """A network of one hidden layer over scaled features."""

    prior: float
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    layers: list[np.ndarray] | None = None

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.layers is None:
            return np.full(len(texts), self.prior)
        return 1 / (1 + np.exp(-self._raw((features(texts) - self.centre) / self.spread)[0]))

    def _raw(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        into, shift, out, bias = self.layers
        hidden = np.tanh(x @ into + shift)
        return hidden @ out + bias, hidden

    def _slopes(self, x: np.ndarray, hidden: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        back = np.outer(slope, self.layers[2]) * (1 - hidden ** 2)
        return [x.T @ back, back.sum(0), hidden.T @ slope, slope.sum()]

    @classmethod
    def fit(cls, good: np.ndarray, unlabelled: np.ndarray, weight: np.ndarray, prior: float, hidden: int = 12, steps: int = 600,
            rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
        """Minimise the non-negative risk with the logistic loss, by Adam over all rows; ``weight`` adds up to 1."""
        centre = weight @ unlabelled
        spread = np.sqrt(weight @ (unlabelled - centre) ** 2) + 1e-3
        random = np.random.default_rng(7)
        model = cls(prior, centre, spread, [random.normal(0, 0.3, (good.shape[1], hidden)), np.zeros(hidden),
                                            random.normal(0, 0.3, hidden), np.zeros(())])
        good, unlabelled = (good - centre) / spread, (unlabelled - centre) / spread
        first, second = [np.zeros_like(p) for p in model.layers], [np.zeros_like(p) for p in model.layers]
        for step in range(1, steps + 1):
            (g, g_hidden), (u, u_hidden) = model._raw(good), model._raw(unlabelled)
            g_share, u_share = 1 / (1 + np.exp(-g)), 1 / (1 + np.exp(-u))
            bad_risk = weight @ np.logaddexp(0, u) - prior * np.logaddexp(0, g).mean()
            kept = bad_risk >= 0  # below zero the fit has begun to learn single rows: step back from that part
            sign = 1.0 if kept else -1.0
            good_slope = (prior * (g_share - 1) * kept - sign * prior * g_share) / len(g)
            slopes = [a + b for a, b in zip(model._slopes(good, g_hidden, good_slope),
                                            model._slopes(unlabelled, u_hidden, sign * u_share * weight))]
            for k, slope in enumerate(slopes):
                slope = slope + decay * model.layers[k]
                first[k], second[k] = 0.9 * first[k] + 0.1 * slope, 0.999 * second[k] + 0.001 * slope ** 2
                model.layers[k] = model.layers[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return model


def good_share(good: np.ndarray, unlabelled: np.ndarray, weight: np.ndarray) -> float:
    """About the largest part of the unlabelled text that can be like the trusted examples.

    Along the direction that parts the two best, every range that reaches from some point to the good end holds
    at least the good part of the text there; the range where the text has least, for its trusted examples, tells most.
    """
    centre = weight @ unlabelled
    spread = (unlabelled - centre).T @ ((unlabelled - centre) * weight[:, None]) + 1e-3 * np.eye(len(centre))
    direction = np.linalg.solve(spread, good.mean(0) - centre)
    trusted, text = np.sort(good @ direction), unlabelled @ direction
    shares = [(weight[text >= trusted[int(part * len(trusted))]].sum() / (1 - int(part * len(trusted)) / len(trusted))) for part in np.linspace(0, 0.8, 33)]
    return float(np.clip(min(shares), 0.01, 0.99))


def described(texts: DataFrame) -> DataFrame:
    """One row per text: ``label``, and its features in whole steps as columns ``x0``, ``x1`` and so on."""
    count = features(pa.array([""])).shape[1]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            steps = np.round(features(rows.column("text")) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("label"), *map(pa.array, steps.T.copy())], names=["label", *names])

    names = [f"x{k}" for k in range(count)]
    return texts.select("label", "text").mapInArrow(describe, "label double, " + ", ".join(f"{n} long" for n in names))


def weighted_examples(texts: DataFrame, most: int = EXAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """Mean features of documents that are nearly alike, and their share of all ``texts``.

    Cells are widened until there are at most ``most``; every document stays part of one.
    """
    names = [c for c in texts.columns if c != "label"]
    cells, width = texts.select(F.lit(1).cast("long").alias("n"), *names), FINEST
    while True:
        place = [F.floor(F.col(c) / F.col("n") / (width * STEPS)).alias(f"cell_{c}") for c in names]
        cells = cells.groupBy(*place).agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in names]).select("n", *names)
        cells = written(cells, "quality-cells")
        if cells.count() <= most:
            break
        width *= 2
    rows = np.array(sorted(map(tuple, cells.collect())), np.float64).reshape(-1, len(names) + 1)
    return rows[:, 1:] / np.maximum(rows[:, :1], 1) / STEPS, rows[:, 0] / max(rows[:, 0].sum(), 1)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", examples: int = EXAMPLES) -> QualityModel:
    """Learn from at most ``TRAINING_ROWS`` trusted documents and from all unlabelled text, both without the held-out fold."""
    trusted = labelled_texts(docs, labels.filter(F.col(label) == 1), label, TRAINING_ROWS)
    good = np.array(sorted(tuple(r)[1:] for r in described(trusted).collect()), np.float64) / STEPS
    if not len(good):
        return QualityModel(DEFAULT_PRIOR)
    unlabelled, weight = weighted_examples(described(docs.filter(~held_out("doc_id")).select(F.lit(-1.0).alias("label"), "text")), examples)
    share = good_share(good, unlabelled, weight)
    return QualityModel.fit(good, unlabelled, weight, float(np.clip(share - CAUTION * (1 - share), 0.01, 0.99)))


def score_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; the higher, the likelier good."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(sent.value.score(rows.column("text")))],
                                             names=[*rows.schema.names, score])

    docs = docs.drop(score)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(rate, f"{kept}, `{score}` double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, by a model that sees no label of the held-out fold."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
