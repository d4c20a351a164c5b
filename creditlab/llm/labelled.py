"""Labelled rows for fitting document classifiers, and word statistics that their features are made of."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab.llm.words import split_words

FOLDS = 5
#: Labelled rows that a classifier is fitted on, at most; they are chosen by the hash of their id.
TRAINING_ROWS = 20_000


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of every fit: one fold of five, by the checksum of its id."""
    fold = F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(FOLDS))
    return F.coalesce(fold == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents outside the held-out fold."""
    usable = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    chosen = usable.select("doc_id", F.col(label).cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


@dataclass
class Words:
    """The words of a batch of texts, for sums over each text of what its distinct words have."""

    distinct: pa.Array
    place: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        words, offsets = split_words(texts)
        coded = words.dictionary_encode()
        return cls(coded.dictionary, coded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, per_distinct: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value that each distinct word has."""
        return self.total_in_place(per_distinct[self.place])

    def total_in_place(self, per_word: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(per_word, dtype=np.float64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def largest(self, per_distinct: np.ndarray) -> np.ndarray:
        """Per text, the largest value among its words, 0 at least."""
        found, full = np.zeros(len(self.offsets) - 1), self.counts > 0
        if full.any():
            found[full] = np.maximum.reduceat(per_distinct[self.place], self.offsets[:-1][full])
        return np.maximum(found, 0)

    def matches(self, pattern: str) -> np.ndarray:
        """Whether each distinct word matches."""
        return pc.match_substring_regex(self.distinct, pattern).to_numpy(zero_copy_only=False).astype(np.float64)

    def occurrences(self, pattern: str) -> np.ndarray:
        """How often the pattern stands in each distinct word."""
        return pc.count_substring_regex(self.distinct, pattern).to_numpy(zero_copy_only=False).astype(np.float64)
