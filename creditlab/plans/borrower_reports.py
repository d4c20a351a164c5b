"""Reports over the delivered borrower file.

Each public function here is a job of ``(spark, data_dir, ...)`` that reads the
``credit_file`` table of a data folder and returns a lazy DataFrame: typed
loading, the training split, delinquency rates by borrower group and column
profiles.  The ``*_SQL`` constants state the same results in plain SQL over a
``credit_file`` view; the test suite checks the jobs against them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab import tables
from creditlab.functions import features as FE
from creditlab.operators import profiles as P
from creditlab.operators import rates as R
from creditlab.operators import split as SP
from creditlab.sources import credit_file as cf


def training_borrowers(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Typed training rows: row key at or below the cut-off (repeated lines kept)."""
    return SP.training_rows(tables.borrowers(spark, data_dir), cutoff)


# ---------------------------------------------------------------- loading


def credit_file_typed_scan(spark: SparkSession, data_dir: str, mode: str = cf.PERMISSIVE) -> DataFrame:
    """The delivered file as the typed twelve-column borrower table."""
    return tables.borrowers(spark, data_dir, mode=mode)


def borrower_key_split(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Each row with a key and its half: 'train' at or below the cut-off, else 'holdout'."""
    return SP.label_halves(tables.borrowers(spark, data_dir), cutoff).select(S.ROW_KEY, "half")


def column_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered header names mapped to the schema's names (hyphens removed)."""
    return cf.delivered_names(tables.credit_lines(spark, data_dir))


def training_row_count(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Number of training rows, the figure the training job reports before fitting."""
    return training_borrowers(spark, data_dir, cutoff).agg(F.count(F.lit(1)).alias("rows"))


def label_balance_by_half(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Rows per label in each half of the split."""
    halves = SP.label_halves(tables.borrowers(spark, data_dir), cutoff)
    return halves.groupBy("half", F.col(S.LABEL).alias("label")).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- rates


def delinquency_by_history(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Delinquency rate by the never-past-due score (0, 1 or 2) in the training set."""
    rows = training_borrowers(spark, data_dir, cutoff)
    score = FE.feature_columns()["NeverPastDue"]
    return R.delinquency_rates(rows, [score.alias("NeverPastDue")])


def delinquency_by_age_band(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Delinquency rate by ten-year age band in the training set."""
    rows = training_borrowers(spark, data_dir, cutoff)
    return R.delinquency_rates(rows, [R.ten_year_band(F.col(S.AGE)).alias("age_band")])


def delinquency_by_utilization_band(spark: SparkSession, data_dir: str,
                                    cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Delinquency rate by tenth of cleaned utilization (capped at 20) in the training set."""
    rows = training_borrowers(spark, data_dir, cutoff)
    u_c = FE.cleaned_columns()[S.UTILIZATION]
    return R.delinquency_rates(rows, [R.utilization_band(u_c).alias("band")])


def delinquency_by_late_total(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Delinquency rate by total late payments after code cleaning."""
    rows = training_borrowers(spark, data_dir, cutoff)
    late = FE.cleaned_columns()[S.LATE_TOTAL]
    return R.delinquency_rates(rows, [late.alias("late")])


def delinquency_by_income_status(spark: SparkSession, data_dir: str,
                                 cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Delinquency rate for missing, zero, negative and positive income."""
    rows = training_borrowers(spark, data_dir, cutoff)
    return R.delinquency_rates(rows, [R.income_status(F.col(S.INCOME)).alias("income_status")])


def delinquency_by_dependents(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Delinquency rate by reported number of dependents."""
    rows = training_borrowers(spark, data_dir, cutoff)
    return R.delinquency_rates(rows, [S.DEPENDENTS])


# ---------------------------------------------------------------- profiles


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of every typed column."""
    return P.missing_values(tables.borrowers(spark, data_dir))


def sentinel_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting codes 96 and 98 per late count, and rows where the counts disagree."""
    return P.sentinel_codes(tables.borrowers(spark, data_dir))


def utilization_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilization outliers above 1000, values at 1000 and above one, and the largest."""
    return P.utilization_outliers(tables.borrowers(spark, data_dir))


def malformed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparseable fields per delivered column."""
    return P.malformed_fields(tables.credit_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines occurring more than once, with their number of copies."""
    return P.duplicate_lines(tables.credit_lines(spark, data_dir))


def predictor_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of the predictors and label."""
    return P.summary_stats(tables.borrowers(spark, data_dir), [*S.PREDICTORS, S.LABEL])


PREDICTOR_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def predictor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of each predictor (rank error below 0.001 of the rows)."""
    return P.approx_quantiles(tables.borrowers(spark, data_dir), S.PREDICTORS, PREDICTOR_QUANTILES)


def distinct_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of each typed column."""
    return P.approx_distinct(tables.borrowers(spark, data_dir), rsd=0.02)


def income_median_by_age_band_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper quartile of income per ten-year age band."""
    rows = tables.borrowers(spark, data_dir).where(F.col(S.INCOME).isNotNull())
    q = F.percentile_approx(F.col(S.INCOME), F.array(F.lit(0.5), F.lit(0.75)), 10000)
    return (
        rows.groupBy(R.ten_year_band(F.col(S.AGE)).alias("age_band"))
        .agg(F.count(F.lit(1)).alias("incomes"), q.alias("q"))
        .select("age_band", "incomes", F.col("q")[0].cast("int").alias("median"),
                F.col("q")[1].cast("int").alias("p75"))
    )


# ---------------------------------------------------------------- SQL statements


def typed_field_sql(name: str, data_type) -> str:
    if data_type.typeName() == "integer":
        return (f"CASE WHEN regexp_full_match({name}, '-?[0-9]+') "
                f"THEN TRY_CAST({name} AS INTEGER) END")
    t = f"trim({name})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS FLOAT)) THEN TRY_CAST({t} AS FLOAT) END")


# The typed borrower table: header lines dropped, each field parsed by its rule.
TYPED_CREDIT_FILE_SQL = (
    "SELECT "
    + ", ".join(f"{typed_field_sql(n, t)} AS {n}" for n, t in S.BORROWER_FIELDS)
    + " FROM credit_file WHERE rowno IS DISTINCT FROM 'rowno'"
)

_TRAINING = f"WITH typed AS ({TYPED_CREDIT_FILE_SQL}), train AS (SELECT * FROM typed WHERE rowno <= 125000) "


def _rate_sql(key_expr: str, key_name: str) -> str:
    return (
        _TRAINING
        + f"SELECT {key_expr} AS {key_name}, count(*) AS borrowers, "
        "count(*) FILTER (WHERE SeriousDlqin2yrs = 1) AS delinquents, "
        "count(*) FILTER (WHERE SeriousDlqin2yrs = 1) / count(*) AS rate "
        "FROM train WHERE SeriousDlqin2yrs IS NOT NULL GROUP BY 1"
    )


def _flag_sql(cond: str) -> str:
    return f"(CASE WHEN {cond} THEN 1 ELSE 0 END)"


_P30C = "(CASE WHEN NumberOfTime3059DaysPastDueNotWorse > 90 THEN 1 ELSE NumberOfTime3059DaysPastDueNotWorse END)"
_P60C = "(CASE WHEN NumberOfTime6089DaysPastDueNotWorse > 90 THEN 0 ELSE NumberOfTime6089DaysPastDueNotWorse END)"
_P90C = "(CASE WHEN NumberOfTimes90DaysLate > 90 THEN 0 ELSE NumberOfTimes90DaysLate END)"

# Delinquency rate per never-past-due score over the training rows.
DELINQUENCY_BY_HISTORY_SQL = _rate_sql(
    _flag_sql("NumberOfTimes90DaysLate = 0") + " + " + _flag_sql("NumberOfTime6089DaysPastDueNotWorse = 0")
    + " * " + _flag_sql("NumberOfTime3059DaysPastDueNotWorse = 0"),
    "NeverPastDue",
)
# Delinquency rate per ten-year age band over the training rows.
DELINQUENCY_BY_AGE_BAND_SQL = _rate_sql("CAST(floor(age / 10) * 10 AS INTEGER)", "age_band")
# Delinquency rate per tenth of cleaned utilization, capped at 20.
DELINQUENCY_BY_UTILIZATION_BAND_SQL = _rate_sql(
    "CASE WHEN RevolvingUtilizationOfUnsecuredLines IS NOT NULL THEN "
    "CAST(least(floor(CAST(CASE WHEN RevolvingUtilizationOfUnsecuredLines > 1000 THEN 0 "
    "ELSE RevolvingUtilizationOfUnsecuredLines END AS DOUBLE) * 10), 20) AS INTEGER) END",
    "band",
)
# Delinquency rate per total of cleaned late counts.
DELINQUENCY_BY_LATE_TOTAL_SQL = _rate_sql(f"{_P30C} + {_P60C} + {_P90C}", "late")
# Delinquency rate per income status.
DELINQUENCY_BY_INCOME_STATUS_SQL = _rate_sql(
    "CASE WHEN MonthlyIncome IS NULL THEN 'missing' WHEN MonthlyIncome = 0 THEN 'zero' "
    "WHEN MonthlyIncome < 0 THEN 'negative' ELSE 'positive' END",
    "income_status",
)
# Delinquency rate per reported number of dependents.
DELINQUENCY_BY_DEPENDENTS_SQL = _rate_sql("NumberOfDependents", "NumberOfDependents")

# Rows of the training half.
TRAINING_ROW_COUNT_SQL = _TRAINING + "SELECT count(*) AS rows FROM train"

# Each keyed row and its half.
BORROWER_KEY_SPLIT_SQL = (
    f"WITH typed AS ({TYPED_CREDIT_FILE_SQL}) SELECT rowno, "
    "CASE WHEN rowno <= 125000 THEN 'train' ELSE 'holdout' END AS half FROM typed WHERE rowno IS NOT NULL"
)

# Rows per half and label.
LABEL_BALANCE_BY_HALF_SQL = (
    f"WITH typed AS ({TYPED_CREDIT_FILE_SQL}) SELECT "
    "CASE WHEN rowno <= 125000 THEN 'train' ELSE 'holdout' END AS half, SeriousDlqin2yrs AS label, "
    "count(*) AS rows FROM typed WHERE rowno IS NOT NULL GROUP BY 1, 2"
)

# NULL count per typed column.
MISSING_VALUE_PROFILE_SQL = (
    f"WITH typed AS ({TYPED_CREDIT_FILE_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{n}' AS \"column\", count(*) FILTER (WHERE {n} IS NULL) AS nulls, count(*) AS rows, "
        f"count(*) FILTER (WHERE {n} IS NULL) / count(*) AS share FROM typed"
        for n in S.BORROWER_COLUMNS
    )
)


def _sentinel_sql() -> str:
    parts = []
    for c in S.LATE_COUNTS:
        others = [o for o in S.LATE_COUNTS if o != c]
        for code in S.LATE_CODES:
            same = " AND ".join(f"coalesce({o} = {code}, false)" for o in others)
            parts.append(
                f"SELECT '{c}' AS \"column\", {code} AS code, count(*) FILTER (WHERE {c} = {code}) AS rows, "
                f"count(*) FILTER (WHERE {c} = {code} AND NOT ({same})) AS mixed FROM typed"
            )
    return f"WITH typed AS ({TYPED_CREDIT_FILE_SQL}) " + " UNION ALL ".join(parts)


# Reporting codes per late count and rows whose counts disagree on the code.
SENTINEL_CODE_PROFILE_SQL = _sentinel_sql()

# Utilization outliers, values at the limit and above one, the largest value.
UTILIZATION_OUTLIER_PROFILE_SQL = (
    f"WITH typed AS ({TYPED_CREDIT_FILE_SQL}) SELECT "
    "count(*) FILTER (WHERE RevolvingUtilizationOfUnsecuredLines > 1000) AS outliers, "
    "count(*) FILTER (WHERE RevolvingUtilizationOfUnsecuredLines = 1000) AS at_limit, "
    "count(*) FILTER (WHERE RevolvingUtilizationOfUnsecuredLines > 1 "
    "AND RevolvingUtilizationOfUnsecuredLines <= 1000) AS above_one, "
    "max(RevolvingUtilizationOfUnsecuredLines) AS largest, count(*) AS rows FROM typed"
)


def _malformed_sql() -> str:
    parts = []
    for n, t in S.BORROWER_FIELDS:
        missing = f"({n} IS NULL OR {n} = 'NA')"
        bad = f"(NOT {missing} AND ({typed_field_sql(n, t)}) IS NULL)"
        parts.append(
            f"SELECT '{n}' AS \"column\", count(*) FILTER (WHERE {missing}) AS missing, "
            f"count(*) FILTER (WHERE {bad}) AS invalid, "
            f"CAST(max(CASE WHEN {bad} THEN length({n}) END) AS INTEGER) AS longest FROM body"
        )
    return ("WITH body AS (SELECT * FROM credit_file WHERE rowno IS DISTINCT FROM 'rowno') "
            + " UNION ALL ".join(parts))


# Missing and unparseable fields per delivered column.
MALFORMED_FIELD_PROFILE_SQL = _malformed_sql()

# Distinct delivered lines occurring at least twice.
DUPLICATE_LINE_REPORT_SQL = (
    "SELECT rowno, count(*) AS copies FROM credit_file WHERE rowno IS DISTINCT FROM 'rowno' "
    f"GROUP BY {', '.join(S.BORROWER_COLUMNS)} HAVING count(*) >= 2"
)

# Count, mean, sample deviation, min and max of the predictors and the label.
PREDICTOR_SUMMARY_STATS_SQL = (
    f"WITH typed AS ({TYPED_CREDIT_FILE_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{n}' AS \"column\", count({n}) AS count, avg(CAST({n} AS DOUBLE)) AS mean, "
        f"CASE WHEN count({n}) >= 2 THEN stddev_samp(CAST({n} AS DOUBLE)) END AS stddev, "
        f"min(CAST({n} AS DOUBLE)) AS min, max(CAST({n} AS DOUBLE)) AS max FROM typed"
        for n in [*S.PREDICTORS, S.LABEL]
    )
)

# Header names as delivered and without hyphens, per position.
COLUMN_NAME_CLEANUP_SQL = (
    "SELECT DISTINCT CAST(p AS INTEGER) AS position, f AS delivered, replace(f, '-', '') AS name FROM ("
    + " UNION ALL ".join(
        f"SELECT {i + 1} AS p, {n} AS f FROM credit_file WHERE rowno = 'rowno'"
        for i, n in enumerate(S.BORROWER_COLUMNS)
    )
    + ")"
)
