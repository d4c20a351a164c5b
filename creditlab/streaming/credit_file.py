"""Streaming ingestion of delivered borrower files.

Borrower files land in a folder as they are delivered.  Every micro-batch of
new files is typed and validated by the same rules as the batch reader: the
typed rows are appended to the borrower table and the problems to the
quarantine.  The query's checkpoint records which files were read, so a
restart resumes at the first unread file; each batch writes into folders named
by its batch id, so a replayed batch replaces its own output and no line is
ever counted twice.  Where the lines name the delivered file they came in, a
manifest of every file is kept in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType
from pyspark.sql.utils import AnalysisException

from creditlab import schema as S
from creditlab.sources import credit_file as cf

BATCH_ID = "batch_id"


def read_stream(spark: SparkSession, landing_dir: str, file_format: str = "parquet",
                max_files_per_trigger: int | None = None, file_id: str | None = None) -> DataFrame:
    """Delivered lines (twelve text fields) from files landing in ``landing_dir``.

    ``file_id`` names a column of Parquet files that tells which delivered file a line came in; it is kept in front.

    Fields bind by position.  Parquet files name their columns, so their names are taken from the files that have
    landed; before the first one the schema's names are expected.  Later files may write the names with or without
    hyphens, whatever the first ones did.
    """
    schema = S.DELIVERED_SCHEMA
    if file_format == "parquet":
        try:
            schema = cf.read_delivered_parquet(spark, landing_dir).schema
        except AnalysisException:
            pass
        schema = StructType([*schema, *(StructField(S.HYPHENATED[f.name], f.dataType) for f in schema if f.name in S.HYPHENATED)])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv":
        return reader.option("header", "false").csv(landing_dir)
    return cf.credit_lines(cf.clean_column_names(reader.parquet(landing_dir)), (file_id,) if file_id else ())


def ingest(lines: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
           file_id: str | None = None) -> StreamingQuery:
    """Start appending typed rows to ``table_dir/borrowers`` and problems to ``table_dir/quarantine``.

    With ``file_id``, the column that names a line's file, each batch's part of the files' manifest goes to
    ``table_dir/manifest``.
    """
    out = table_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        fields = batch.drop(file_id) if file_id else batch
        cf.typed_borrowers(fields).write.mode("overwrite").parquet(f"{out}/borrowers/{BATCH_ID}={batch_id}")
        cf.field_problems(fields).write.mode("overwrite").parquet(f"{out}/quarantine/{BATCH_ID}={batch_id}")
        if file_id:
            cf.file_manifest(batch, file_id).write.mode("overwrite").parquet(f"{out}/manifest/{BATCH_ID}={batch_id}")
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_borrowers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The borrower table built by ``ingest`` (all batches so far)."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/borrowers").drop(BATCH_ID)


def ingested_problems(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantine built by ``ingest`` (all batches so far)."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/quarantine").drop(BATCH_ID)


def ingested_files(spark: SparkSession, table_dir: str, file_id: str) -> DataFrame:
    """The manifest built by ``ingest``: one row per delivered file, whichever batches its lines came in."""
    parts = spark.read.parquet(f"{table_dir.rstrip('/')}/manifest")
    return parts.groupBy(file_id).agg(
        F.sum("lines").alias("lines"), F.sum("problems").alias("problems"),
        F.min("first_rowno").alias("first_rowno"), F.max("last_rowno").alias("last_rowno"))
