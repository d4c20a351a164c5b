"""Locating and loading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Jobs take the folder as an argument and never assume where it lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlab import schema as S
from creditlab.sources import credit_file as cf

CREDIT_FILE = "credit_file"
APPLICATIONS = "loan_applications"
OUTCOMES = "loan_outcomes"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def credit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text fields of the delivered borrower file."""
    return cf.read_credit_table(spark, table_path(data_dir, CREDIT_FILE))


def borrowers(spark: SparkSession, data_dir: str, mode: str = cf.PERMISSIVE) -> DataFrame:
    """The typed borrower table parsed from the delivered file."""
    return cf.typed_borrowers(credit_lines(spark, data_dir), mode=mode)


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered loan applications, as delivered (redeliveries included)."""
    return load(spark, data_dir, APPLICATIONS).select(*S.APPLICATION_COLUMNS)


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded delinquency outcomes, as delivered."""
    return load(spark, data_dir, OUTCOMES).select(S.APPLICATION_ID, S.RECORDED_AT, S.LABEL)
