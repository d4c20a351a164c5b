"""Validating a delivered borrower file and quarantining its problems.

The load keeps two tables side by side: the typed rows of the lines that pass
every rule, and a quarantine with one row per problem and its reason, so that
nothing is silently dropped and every reject can be traced to its raw field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlab import schema as S
from creditlab import tables, workspace
from creditlab.plans.borrower_reports import typed_field_sql
from creditlab.sources import credit_file as cf


def validate_delivery(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``borrowers`` (clean typed lines) and ``quarantine`` (problems) under ``output_dir``.

    Returns the quarantine table.  Fails when no line passes every rule, which
    means the file is not a borrower file at all (wrong layout or encoding).
    """
    out = output_dir.rstrip("/")
    cf.field_problems(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    cf.clean_lines(lines).write.mode("overwrite").parquet(f"{out}/borrowers")
    if spark.read.parquet(f"{out}/borrowers").limit(1).count() == 0:
        raise ValueError("no delivered line parses as a borrower row")
    return spark.read.parquet(f"{out}/quarantine")


def credit_file_validation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Problem rows of the data folder's delivered borrower file, after writing both tables."""
    out = output_dir or workspace.new_location(spark, "credit-file-validation")
    return validate_delivery(spark, tables.credit_lines(spark, data_dir), out)


def _problem_sql(name: str, data_type) -> str:
    bad = f"NOT ({name} IS NULL OR {name} = 'NA') AND ({typed_field_sql(name, data_type)}) IS NULL"
    return (f"SELECT rowno, '{name}' AS \"column\", {name} AS value, 'invalid' AS reason "
            f"FROM body WHERE {bad}")


# One row per problem of each delivered line: header, invalid field, missing key or label.
CREDIT_FILE_VALIDATION_SQL = (
    "WITH body AS (SELECT * FROM credit_file WHERE rowno IS DISTINCT FROM 'rowno') "
    "SELECT rowno, 'rowno' AS \"column\", rowno AS value, 'header' AS reason FROM credit_file WHERE rowno = 'rowno' "
    + "".join(f"UNION ALL {_problem_sql(n, t)} " for n, t in S.BORROWER_FIELDS)
    + "UNION ALL SELECT rowno, 'rowno', NULL, 'missing key' FROM body WHERE rowno IS NULL OR rowno = 'NA' "
    "UNION ALL SELECT rowno, 'SeriousDlqin2yrs', NULL, 'missing label' FROM body "
    "WHERE SeriousDlqin2yrs IS NULL OR SeriousDlqin2yrs = 'NA'"
)
