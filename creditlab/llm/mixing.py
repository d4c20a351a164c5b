"""Mixing sources to target weights, by weighted sampling without replacement within each source.

A source whose target is above its size is taken as a whole as often as it
fits; the rest of the target is filled with documents in the order of random
exponential keys divided by the document's weight, so that better documents
tend to come first.  Running sums over that order stop at the target.  The keys
come from the documents themselves, so a rerun takes the same ones.

A running sum over a whole source would stand in one task.  The keys are
therefore cut into slices: slices are summed first, and only where a source
reaches its target are documents gone through one by one.  There, each one that
still fits is taken, so that a long document doesn't end the filling.

Documents without a source form a source of their own; null and empty texts
have size 0 and are never taken.  Rows with equal ids and texts count each.  An
empty table gives no rows.  Other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlab.llm.quality import fit_quality, score_quality
from creditlab.llm.storage import written
from creditlab.tables import table_path

MOST_EPOCHS = 3
SLICES = 4096
#: Documents that are gone through one by one at least, if the source has as many left.
FILLING = 1_000
WORDS = r"[^\x20\x09-\x0D]+"
#: Stands for the documents without a source; named sources have a "=" before their name, and so come first.
NO_SOURCE = "~"
#: Signs that are rare in good prose.
MARKS = "|#&%$*!<>{}=_~^"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def prose_weight(text: str) -> Column:
    """A document's sampling weight, from 0.05 to 1: lower, the more marks its text holds."""
    length = F.length(text)
    marks = length - F.length(F.translate(F.col(text), MARKS, ""))
    return F.when(length > 0, F.greatest(F.lit(0.05), 1 - 10 * marks / length)).otherwise(F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``source_size`` and ``target`` of every source in ``sizes`` (source, size).

    Sources take the ``weights`` in turn, by ``source`` in code-point order, and share the sum of all
    sizes.  A target stops at ``most_epochs`` times the source; what is above is shared among the others again.
    The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy("source")) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    # In the order in which rising shares reach their limits, each source sees what those before it leave over.
    limit = F.lit(float(most_epochs)) * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    levels = weighed.withColumn("level", F.when(limit > level * F.col("weight"), level)).withColumn("level", F.first("level", True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return levels.select("source", "source_size", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit).alias("target"))


def mix(docs: DataFrame, weight: Column | None = None, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """How often each document is taken.

    Columns: ``doc_id``, ``text_hash`` (tells apart rows with the same id), ``source``, ``size``, ``source_size``,
    ``target`` and ``copies``.  ``weight`` is the documents' sampling weight, ``prose_weight`` if not given.
    """
    digest = F.xxhash64(text)
    uniform = (F.xxhash64(F.col(doc_id), digest).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    key = -F.log(uniform) / (prose_weight(text) if weight is None else weight)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(NO_SOURCE)).alias("source"), word_count(text).alias("size"),
                       digest.alias("text_hash"), key.alias("key"))
    sized = written(rows.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES).cast("int")), "mixing-keys")
    by_slice = written(sized.groupBy("source", "slice").agg(F.sum("size").alias("size"), F.count("*").alias("documents")), "mixing-slices")

    targets = source_targets(by_slice, weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    order = Window.partitionBy("source").orderBy("slice")
    running = by_slice.withColumn("until", F.sum("size").over(order)).withColumn("counted", F.sum("documents").over(order)).join(plan, "source")
    # The slice in which the target is reached, and the later ones that are gone through with it.
    reached = running.filter("until > rest").groupBy("source").agg(
        F.min("slice").alias("first_slice"), F.min(F.col("until") - F.col("size")).alias("before"), F.min("counted").alias("counted_first"))
    last = running.join(reached.select("source", "first_slice", "counted_first"), "source").filter(
        F.col("slice") >= F.col("first_slice")).filter(F.col("counted") - F.col("documents") < F.col("counted_first") + FILLING)
    last = last.groupBy("source").agg(F.max("slice").alias("last_slice"))
    plan = written(plan.join(reached.join(last, "source"), "source", "left"), "mixing-plan")

    planned = sized.join(plan, "source")
    named = F.when(F.col("source") != NO_SOURCE, F.substring("source", 2, 1 << 30)).alias("source")
    copies = lambda taken: F.when(F.col("size") > 0, F.col("epochs") + taken).otherwise(0).cast("int").alias("copies")
    columns = ["doc_id", "text_hash", named, "size", "source_size", "target"]
    edge = F.coalesce(F.col("slice").between(F.col("first_slice"), F.col("last_slice")), F.lit(False))
    # Without a first slice the source has no words.
    clear = planned.filter(~edge).select(*columns, copies(F.coalesce(F.col("slice") < F.col("first_slice"), F.lit(False)).cast("int")))
    rows = planned.filter(edge).select("doc_id", "text_hash", "source", "size", "source_size", "target", "epochs", "key", (F.col("rest") - F.col("before")).alias("room"))
    filled = rows.groupBy("source").applyInPandas(fill, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", taken int")
    return clear.unionByName(filled.select(*columns, copies(F.col("taken"))))


def fill(rows: pd.DataFrame) -> pd.DataFrame:
    """In the order of their keys, take the documents that fit into the ``room`` still left."""
    rows = rows.sort_values(["key", "doc_id", "text_hash"])
    room, taken = rows["room"].iloc[0], []
    for size in rows["size"].tolist():
        taken.append(int(size <= room))
        room -= size * taken[-1]
    return rows.assign(taken=np.array(taken, np.int32))


def quality_weight(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a sampling ``weight`` from 0.05 to 1, by a quality model that is fitted on them."""
    scored = score_quality(docs, fit_quality(docs, labels), "weight")
    return scored.withColumn("weight", F.greatest(F.lit(0.05), F.round("weight", 2)))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words of it the mix of all sources takes."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "source")
    weighed = quality_weight(docs, spark.read.parquet(table_path(data_dir, "labels")))
    mixed = mix(weighed, F.col("weight"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
