"""Splitting borrower rows into training and holdout halves by row key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab import schema as S


def training_rows(df: DataFrame, cutoff: int = S.DEFAULT_CUTOFF, key: str = S.ROW_KEY) -> DataFrame:
    """Rows whose key is at or below the cut-off (a NULL key is in neither half)."""
    return df.where(F.col(key) <= F.lit(cutoff))


def holdout_rows(df: DataFrame, cutoff: int = S.DEFAULT_CUTOFF, key: str = S.ROW_KEY) -> DataFrame:
    """Rows whose key is above the cut-off."""
    return df.where(F.col(key) > F.lit(cutoff))


def key_range_split(df: DataFrame, cutoff: int = S.DEFAULT_CUTOFF,
                    key: str = S.ROW_KEY) -> tuple[DataFrame, DataFrame]:
    """The (training, holdout) pair; both are lazy filters pushed to the scan."""
    return training_rows(df, cutoff, key), holdout_rows(df, cutoff, key)


def half_of(key: Column, cutoff: int = S.DEFAULT_CUTOFF) -> Column:
    """'train' at or below the cut-off, 'holdout' above it, NULL for a NULL key."""
    return F.when(key <= F.lit(cutoff), F.lit("train")).when(key > F.lit(cutoff), F.lit("holdout"))


def label_halves(df: DataFrame, cutoff: int = S.DEFAULT_CUTOFF, key: str = S.ROW_KEY) -> DataFrame:
    """Each row with a non-NULL key and the half it falls in."""
    return df.where(F.col(key).isNotNull()).withColumn("half", half_of(F.col(key), cutoff))
