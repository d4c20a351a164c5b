"""From raw documents to packed training sequences, in stages that are written one by one.

Every stage takes what the one before it kept: toxic documents go, one document
of each group of near copies stays, secrets are masked, sources are brought to
their weights, and the result is packed into sequences of token ids.

Each row is a document of its own, whatever its id.  Null and empty texts pass
the first stages and are left out by the mix; empty tables stay empty.  Other
columns come through to the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab.llm.mixing import mix, quality_weight
from creditlab.llm.packing import pack, pieces
from creditlab.llm.secrets import redact_secrets
from creditlab.llm.similar_texts import similar_documents
from creditlab.llm.storage import written
from creditlab.llm.toxicity import fit_toxicity, score_toxicity
from creditlab.tables import table_path

TOXIC = 0.5
SHINGLE = 5
SIMILAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a toxicity score below one half."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score_toxicity(docs, model, "toxicity_score").filter(F.col("toxicity_score") < TOXIC).select(*docs.columns)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for every row, and the column's name, which no other column has.

    They are written once: another scan may be cut otherwise and number them anew.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    return written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles; texts without words all stay."""
    rows, row = numbered(docs)
    groups = similar_documents(rows, row, shingle=SHINGLE, percent=SIMILAR_PERCENT)
    copies = written(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(row)), "near-copies")
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it; good ones are likelier to be taken, empty ones never are."""
    rows, row = numbered(docs)
    weighed = quality_weight(rows.select(row, "doc_id", "text", "source"), spark.read.parquet(table_path(sf_dir, "labels")))
    taken = mix(weighed, F.col("weight"), doc_id=row).filter("copies > 0").select(F.col("doc_id").alias(row), F.expr("sequence(1, copies)").alias(f"{row}_copies"))
    return rows.join(taken, row).select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(f"{row}_copies").alias(f"{row}_copy")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in pieces, each with its sequence of at most 4096 ids and its place there.

    Places follow from the lengths alone, so that the ids need not be held in memory group by group.
    """
    rows, row = numbered(pieces(docs, keep_ids=True))
    return rows.join(pack(rows.select(row, "length")).drop("length"), row).drop(row)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
