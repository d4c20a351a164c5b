"""What each filter of a chain removes, for every order in which the filters can stand.

Every filter has a table of the documents that fail it.  What a filter removes
after others is its table without the documents in theirs (a left-anti join);
what it fails in vain, because it is already gone, is the rest (a left-semi
join).  Both depend only on which filters came before, not on their order, so
every set of earlier filters is joined once and the orders are put together
from the counts.  Texts are read once; the joins see ids.

Rows are told apart by a number, so repeated and null ids are no trouble: each
row is a document of its own.  A null text is an empty one.  A null id has no
smaller id and no label.  An empty table gives no rows.  Other columns of the
input are not read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlab.llm.labelled import Words
from creditlab.llm.storage import written
from creditlab.llm.words import chunks, count_characters
from creditlab.tables import table_path
from creditlab.workspace import new_location

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = "#$%&*|"
COPIES = "E"

#: Tells for every text of a batch which filters, by name, it fails.
Filters = Callable[[pa.Array], dict[str, np.ndarray]]


def prose_filters(texts: pa.Array) -> dict[str, np.ndarray]:
    """Texts that are short (A), repeat their words (B), have many capitals (C) or marks (D)."""
    words = Words.of(texts)
    text_of_word = np.repeat(np.arange(len(texts)), words.counts)
    repeated = pd.Series(text_of_word * max(len(words.distinct), 1) + words.place).duplicated().to_numpy()
    distinct = words.counts - words.total_in_place(repeated)
    length = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    return {"A": words.counts < 50, "B": 100 * distinct < 65 * words.counts,
            "C": 100 * count_characters(texts, CAPITALS) > 5 * length, "D": count_characters(texts, MARKS) > 0}


def judged_documents(docs: DataFrame, filters: Filters = prose_filters, part: str = "source") -> DataFrame:
    """``row``, ``doc_id``, ``part`` and ``failed``, the names of all filters that the document fails.

    The filter ``COPIES`` is added: it fails texts that a smaller id has too.  Copies are found by the text's
    digest; a text with very many copies is one row on the other side of that join, so Spark can split the copies.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches, "text"):
            fails = filters(rows.column("text"))
            failed = [[name for name, found in zip(fails, flags) if found] for flags in zip(*fails.values())]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("doc_id", "part", "digest")), pa.array(failed, pa.list_(pa.string()))],
                                             names=["doc_id", "part", "digest", "failed"])

    text = F.coalesce("text", F.lit(""))
    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.md5(text).alias("digest"), text.alias("text"))
    rows = whole.mapInArrow(judge, "doc_id long, part string, digest string, failed array<string>")
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "judged-texts")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    is_copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return rows.join(first, "digest", "left").select(
        "row", "doc_id", "part", F.when(is_copy, F.array_append("failed", F.lit(COPIES))).otherwise(F.col("failed")).alias("failed"))


def failing_tables(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """One stored table of failing rows per ``filter``, with their part and whether they are labelled good or toxic."""
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flag = lambda name: F.coalesce(name, F.lit(False)).cast("long").alias(name)
    failures = judged.filter(F.size("failed") > 0).join(known, "doc_id", "left").select("row", "part", flag("good"), flag("toxic"), F.explode("failed").alias("filter"))
    path = new_location(judged.sparkSession, "failing-ids")
    failures.write.partitionBy("filter").parquet(path)
    return judged.sparkSession.read.schema(failures.schema).parquet(path)


def survivors(judged: DataFrame, failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """The documents that a chain of ``filters`` keeps."""
    return judged.join(failures.filter(F.col("filter").isin(*filters)), "row", "left_anti")


def name_lists(lists: Iterable[Sequence[str]]) -> Column:
    """A constant array of arrays of names."""
    return F.from_json(F.lit(json.dumps([*lists])), "array<array<string>>")


def removals(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Counts per ``part``, ``filter`` and ``before``, every set of other filters that can stand before it.

    ``removed`` rows (``good_lost`` and ``toxic_lost`` of them) fail the filter and none before it; ``redundant`` ones fail both.
    """
    sets = name_lists(chosen for n in range(len(filters)) for chosen in combinations(sorted(filters), n))
    dealt = failures.repartition("row")  # both sides of the joins, before rows are repeated for the sets
    rows = dealt.withColumn("before", F.explode(F.filter(sets, lambda s: ~F.array_contains(s, F.col("filter")))))
    earlier = dealt.select(F.col("row").alias("earlier_row"), F.col("filter").alias("earlier"))
    gone = (F.col("row") == F.col("earlier_row")) & F.expr("array_contains(before, earlier)")
    removed = rows.join(earlier, gone, "left_anti").withColumn("removed", F.lit(1))
    redundant = rows.join(earlier, gone, "left_semi").withColumn("removed", F.lit(0))
    return removed.unionByName(redundant).groupBy("part", "filter", "before").agg(
        F.sum("removed").alias("removed"), F.sum(1 - F.col("removed")).alias("redundant"),
        F.sum(F.col("removed") * F.col("good")).alias("good_lost"), F.sum(F.col("removed") * F.col("toxic")).alias("toxic_lost"))


def audit_filters(judged: DataFrame, failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, for all orders of ``filters``: few filters, as orders multiply.

    ``kept`` documents are left after the step.  ``unique_fails`` fail only this filter.  ``shapley`` adds up what
    the filter removes over all orders; divided by their number, it is the filter's fair share of the removals.
    """
    parts = judged.groupBy("part").agg(F.count("*").alias("documents"))
    steps = parts.withColumn("order", F.explode(name_lists(permutations(filters)))).select("*", F.posexplode("order").alias("place", "filter"))
    steps = steps.withColumn("before", F.array_sort(F.slice("order", 1, F.col("place"))))
    counts = ["removed", "redundant", "good_lost", "toxic_lost"]
    found = steps.join(removals(failures, filters), ["part", "filter", "before"], "left").fillna(0, counts)
    order, same = Window.partitionBy("part", "order").orderBy("place"), Window.partitionBy("part", "filter")
    last = F.col("place") == len(filters) - 1
    return found.select(
        "part", F.array_join("order", "").alias("filter_order"), (F.col("place") + 1).alias("step"),
        (F.col("documents") - F.sum("removed").over(order)).alias("kept"), "removed", "redundant",
        F.max(F.when(last, F.col("removed"))).over(same).alias("unique_fails"), "good_lost", "toxic_lost",
        F.sum("removed").over(same).alias("shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over all documents, per source."""
    judged = written(judged_documents(spark.read.parquet(table_path(data_dir, "documents"))), "judged-documents")
    failures = failing_tables(judged, spark.read.parquet(table_path(data_dir, "labels")))
    return audit_filters(judged, failures, [*"ABCD", COPIES])
