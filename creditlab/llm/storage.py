"""Written intermediate tables: they cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditlab.workspace import new_location


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the session's shared checkpoint folder, read again from there."""
    path = new_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
