"""Rules on text quality: statistics within each document, and lines that many documents of one host share.

Menus, notices and footers repeat over the pages of a host.  Lines are
normalised (case, digits, white space) and hashed; then the different texts of
a host that hold a line are counted, so copies of one page count once.  Lines
above the limit are removed, and a document that loses most of its words with
them is rejected.

Rows are told apart by a number, so repeated and null ids are no trouble.  A
null text has no words and fails the base rules, as an empty one does.
Documents without a host form a host of their own.  An empty table gives no
rows.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.llm.labelled import Words
from creditlab.llm.storage import written
from creditlab.llm.words import chunks, count_characters, hash_strings, plain
from creditlab.tables import table_path

#: Text measured at once; the codes of its words and lines take many times as much memory.
CHUNK_BYTES = 4 << 20
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
WINDOW = 3
#: A line is removed if more texts of its host hold it than this number and this share of them.
MOST_TEXTS, MOST_SHARE = 10, 0.001
#: A document is rejected if its removed lines hold more than this share of its words.
MOST_REMOVED = 0.5


def numbered(text: np.ndarray, *codes: np.ndarray) -> pd.Series:
    """One number for each different row of text and codes; no two different ones share it."""
    keys = text.astype(np.int64)
    for code in codes:
        keys = pd.factorize(keys * (int(code.max(initial=0)) + 1) + code)[0]
    return pd.Series(keys)


def repeated_words(words: Words, window: int = WINDOW) -> np.ndarray:
    """Per text, the words that stand in a run of ``window`` words found at least twice in it."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    starts = np.flatnonzero(text[:-window + 1] == text[window - 1:]) if len(text) >= window else np.zeros(0, np.int64)
    twice = starts[numbered(text[starts], *(words.place[starts + k] for k in range(window))).duplicated(keep=False)]
    inside = np.zeros(len(text), bool)
    for k in range(window):
        inside[twice + k] = True
    return words.total_in_place(inside)


def normalised(lines: pa.Array) -> pa.Array:
    """Lines in lower case, with single spaces, and 0 for every number."""
    lines = pc.utf8_lower(pc.ascii_trim_whitespace(lines))
    return pc.replace_substring_regex(pc.replace_substring_regex(lines, "[0-9]+", "0"), r"[\x09-\x0D\x20]+", " ")


@dataclass
class Lines:
    """The lines of a batch of texts: their text, a hash of their normalised form and their words."""

    split: pa.ListArray
    text: np.ndarray
    place: np.ndarray
    hashes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        split = pc.split_pattern(plain(texts), "\n")
        coded = split.flatten().dictionary_encode()
        place = coded.indices.to_numpy()
        return cls(split, np.repeat(np.arange(len(texts)), pc.list_value_length(split)), place,
                   hash_strings(normalised(coded.dictionary)).view(np.int64)[place], Words.of(coded.dictionary).counts[place])


def measure(texts: pa.Array) -> dict[str, pa.Array]:
    """Statistics of every text, and its different lines by hash with the words that stand in them."""
    words, lines = Words.of(texts), Lines.of(texts)
    again = numbered(lines.text, lines.place).duplicated().to_numpy() & (lines.words > 0)
    by_line = pd.DataFrame({"text": lines.text, "line": lines.hashes, "words": lines.words})[lines.words > 0]
    by_line = by_line.groupby(["text", "line"])["words"].sum().reset_index()  # in the order of texts
    starts = np.searchsorted(by_line["text"].to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
    whole = lambda values: pa.array(values.astype(np.int64))
    return {
        "n_words": whole(words.counts), "word_chars": whole(words.total(pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False))),
        "n_symbols": whole(count_characters(texts, SYMBOLS)), "n_dup_lines": whole(np.bincount(lines.text[again], minlength=len(texts))),
        "n_repeat_words": whole(repeated_words(words)),
        "lines": pa.ListArray.from_arrays(starts, by_line["line"].to_numpy()), "line_words": pa.ListArray.from_arrays(starts, by_line["words"].to_numpy()),
    }


def measured_texts(texts: DataFrame) -> DataFrame:
    """The statistics of ``texts`` (row, doc_id, host, text), written once, with a ``digest`` in place of the text."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text", CHUNK_BYTES):
            found = measure(rows.column("text"))
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), *found.values()], names=[*kept, *found])

    kept = ["row", "doc_id", "host", "digest"]
    whole = texts.select("row", F.col("doc_id").cast("long"), F.coalesce(F.col("host").cast("string"), F.lit("")).alias("host"), F.xxhash64("text").alias("digest"), "text")
    return written(whole.mapInArrow(describe, "row long, doc_id long, host string, digest long, n_words long, word_chars long, n_symbols long, "
                                              "n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<long>"), "measured-texts")


def frequent_lines(texts: DataFrame, most_texts: int = MOST_TEXTS, most_share: float = MOST_SHARE) -> DataFrame:
    """``host`` and ``line`` of all lines that too many different texts of the host hold."""
    hosts = texts.groupBy("host").agg(F.count_distinct("digest").alias("texts"))
    holders = texts.select("host", "digest", F.explode("lines").alias("line")).distinct().groupBy("host", "line").agg(F.count("*").alias("holders"))
    above = F.col("holders") > F.greatest(F.lit(most_texts), most_share * F.col("texts"))
    return holders.filter(F.col("holders") > most_texts).join(hosts, "host").filter(above).select("host", "line")


def removed_lines(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """Per ``row`` with frequent lines, these ``lines`` and the number of words in them."""
    line = F.explode(F.arrays_zip(F.col("lines").alias("line"), F.col("line_words").alias("words")))
    held = texts.select("row", "host", line.alias("held")).select("row", "host", "held.*")
    return held.join(frequent, ["host", "line"]).groupBy("row").agg(F.collect_list("line").alias("removed"), F.sum("words").alias("removed_words"))


def judged_texts(texts: DataFrame) -> DataFrame:
    """The statistics of ``texts`` (row, doc_id, host, text), their ``removed`` lines, ``base_failed`` and ``kept``."""
    measured = measured_texts(texts)
    judged = measured.drop("lines", "line_words", "digest").join(removed_lines(measured, frequent_lines(measured)), "row", "left")
    base_failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    depleted = F.coalesce(F.col("removed_words") > MOST_REMOVED * F.col("n_words"), F.lit(False))
    return judged.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & ~depleted)


def without_lines(texts: pa.Array, removed: pa.ListArray) -> pa.Array:
    """``texts`` without the lines whose hashes are in each text's list."""
    lines = Lines.of(texts)
    counts = pc.fill_null(pc.list_value_length(removed), 0).to_numpy(zero_copy_only=False)
    gone = pd.MultiIndex.from_arrays([np.repeat(np.arange(len(texts)), counts), removed.flatten().to_numpy()])
    stays = ~pd.MultiIndex.from_arrays([lines.text, lines.hashes]).isin(gone) | (lines.words == 0)
    ends = np.cumsum([0, *np.bincount(lines.text[stays], minlength=len(texts))]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(ends, lines.split.flatten().filter(pa.array(stays))), "\n")


def clean_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that the rules keep, with all their columns, without their frequent lines."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([rows.column("document"), without_lines(rows.column("text"), rows.column("removed"))], names=["document", "text"])

    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")), "numbered-documents")
    judged = judged_texts(rows.select("row", "document.doc_id", F.col("document")[host].alias("host"), "document.text"))
    kept = rows.join(judged.filter("kept").select("row", "removed"), "row").select("document", "document.text", "removed")
    cleaned = kept.mapInArrow(clean, f"document {rows.schema['document'].dataType.simpleString()}, text string")
    return cleaned.select(F.col("document").withField("text", F.col("text")).alias("document")).select("document.*")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics, and whether the rules keep it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    judged = judged_texts(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").alias("host"), "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
