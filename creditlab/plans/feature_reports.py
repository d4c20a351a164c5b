"""Feature tables and the reports computed over them.

``training_feature_table`` featurises the training half of the delivered file
and ``application_feature_table`` the de-duplicated new applications.  Both are
one projection over the typed rows.  The reports reduce them with single-pass
aggregations (see ``creditlab.operators.stats``).

The ``*_SQL`` constants state the same results in plain SQL over views named
after the input tables; the test suite checks the jobs against them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab import tables
from creditlab.functions import features as FE
from creditlab.operators import profiles as P
from creditlab.operators import stats as ST
from creditlab.plans.borrower_reports import TYPED_CREDIT_FILE_SQL, training_borrowers
from creditlab.session import fit_generated_code_for_jit
from creditlab.sources import applications as A


def training_feature_table(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Row key, label and the 80 features of every training row."""
    fit_generated_code_for_jit(spark)
    return FE.with_features(training_borrowers(spark, data_dir, cutoff), keep=[S.ROW_KEY, S.LABEL])


def distinct_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered applications reduced to one row per application_id."""
    return A.deduplicate(tables.applications(spark, data_dir))


def application_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application key and the 80 features of every distinct application."""
    fit_generated_code_for_jit(spark)
    return FE.with_features(distinct_applications(spark, data_dir), keep=[S.APPLICATION_ID])


def _application_group(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    return FE.with_features(distinct_applications(spark, data_dir), keep=[S.APPLICATION_ID],
                            features=FE.feature_group(group))


def cleaned_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned predictor values of each distinct application."""
    return FE.with_cleaned_inputs(distinct_applications(spark, data_dir), keep=[S.APPLICATION_ID])


def features_missing_and_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features 0-6 of each application: missing and zero flags, raw ratio, outlier value."""
    return _application_group(spark, data_dir, "missing_and_outliers")


def features_debt_and_credit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features 7-15: log debt, revolving lines, real-estate, age and debt-to-income flags."""
    return _application_group(spark, data_dir, "debt_and_credit_mix")


def features_income_and_3059_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features 16-23: disposable income, credit mix, 30-59 and 60-89 day code flags."""
    return _application_group(spark, data_dir, "income_and_3059_codes")


def features_6089_90_codes_and_round_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features 24-31: 60-89 and 90+ day code flags and round-income flags."""
    return _application_group(spark, data_dir, "6089_90_codes_and_round_income")


def features_utilization_and_late_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features 32-40: round incomes, utilization levels, late totals and scores."""
    return _application_group(spark, data_dir, "utilization_and_late_totals")


def features_per_line_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features 41-51: log utilization, late payments per line, log debt per line and person."""
    return _application_group(spark, data_dir, "per_line_ratios")


def features_per_person_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features 52-61: per-person ratios, log income and logs of late counts."""
    return _application_group(spark, data_dir, "per_person_ratios")


def features_household_and_log_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features 62-72: late severity, open lines, household and log debt ratios."""
    return _application_group(spark, data_dir, "household_and_log_debt")


def features_raw_ratio_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features 73-79: raw debt ratio per line, loan and late payment; age features."""
    return _application_group(spark, data_dir, "raw_ratio_and_age")


# ---------------------------------------------------------------- reports


def flag_feature_delinquency_rates(spark: SparkSession, data_dir: str,
                                   cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Delinquency rate where each 0/1 flag feature is set and where it is not."""
    return ST.flag_rates(training_feature_table(spark, data_dir, cutoff))


def feature_label_correlation(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Pearson correlation of each feature slot with the label over the training rows."""
    return ST.label_correlations(training_feature_table(spark, data_dir, cutoff))


def feature_correlation_matrix(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Pairwise Pearson correlations between the 80 features over the training rows."""
    return ST.correlation_matrix(training_feature_table(spark, data_dir, cutoff))


def degenerate_feature_check(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Features that are constant or hold NULLs in the training rows."""
    return ST.degenerate_features(training_feature_table(spark, data_dir, cutoff))


def null_feature_rows(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Training rows that would need a NULL feature filled at vector assembly."""
    return ST.null_feature_rows(training_feature_table(spark, data_dir, cutoff))


FEATURE_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def feature_quantiles_approx(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Approximate quantiles of each feature over the training rows."""
    return P.approx_quantiles(training_feature_table(spark, data_dir, cutoff), S.FEATURE_COLUMNS,
                              FEATURE_QUANTILES, name="feature")


def feature_mean_shift(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Mean and NULL count of each feature in the training rows against new applications."""
    train = ST.feature_moments(training_feature_table(spark, data_dir, cutoff))
    apply = ST.feature_moments(application_feature_table(spark, data_dir))
    return (
        train.alias("t").join(apply.alias("a"), ["slot", "feature"])
        .select(
            "slot", "feature", F.col("t.mean").alias("train_mean"), F.col("a.mean").alias("apply_mean"),
            F.col("t.nulls").alias("train_nulls"), F.col("a.nulls").alias("apply_nulls"),
            (F.col("a.mean") - F.col("t.mean")).alias("difference"),
        )
    )


# ---------------------------------------------------------------- SQL statements


def _flag(cond: str) -> str:
    return f"(CASE WHEN {cond} THEN 1 ELSE 0 END)"


def _lg0(x: str) -> str:
    return f"(CASE WHEN ({x}) > 0 THEN log10(CAST({x} AS DOUBLE)) ELSE 0e0 END)"


def _ln1p(x: str) -> str:
    return f"(CASE WHEN ({x}) > -1 THEN ln(1 + CAST({x} AS DOUBLE)) END)"


def _quot(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / NULLIF({b}, 0))"


def _quot0(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) = 0 THEN 0e0 ELSE CAST({a} AS DOUBLE) / ({b}) END)"


# Cleaned predictor values, named by their abbreviations, over typed columns.
CLEANED_SQL_EXPRESSIONS = {
    "dep_c": "coalesce(NumberOfDependents, 0)",
    "inc_c": "coalesce(MonthlyIncome, 0)",
    "dr_c": "(CASE WHEN MonthlyIncome IS NULL THEN CAST(0 AS FLOAT) ELSE DebtRatio END)",
    "u_c": "(CASE WHEN RevolvingUtilizationOfUnsecuredLines > 1000 THEN CAST(0 AS FLOAT) "
           "ELSE RevolvingUtilizationOfUnsecuredLines END)",
    "p30_c": "(CASE WHEN NumberOfTime3059DaysPastDueNotWorse > 90 THEN 1 ELSE NumberOfTime3059DaysPastDueNotWorse END)",
    "p60_c": "(CASE WHEN NumberOfTime6089DaysPastDueNotWorse > 90 THEN 0 ELSE NumberOfTime6089DaysPastDueNotWorse END)",
    "p90_c": "(CASE WHEN NumberOfTimes90DaysLate > 90 THEN 0 ELSE NumberOfTimes90DaysLate END)",
}


def _feature_sql_expressions() -> dict[str, str]:
    dep, inc, dr, u = "NumberOfDependents", "MonthlyIncome", "DebtRatio", "RevolvingUtilizationOfUnsecuredLines"
    age, opn, re_ = "age", "NumberOfOpenCreditLinesAndLoans", "NumberRealEstateLoansOrLines"
    p30, p60, p90 = ("NumberOfTime3059DaysPastDueNotWorse", "NumberOfTime6089DaysPastDueNotWorse",
                     "NumberOfTimes90DaysLate")
    late = "late"
    f = {}
    f["UnknownNumberOfDependents"] = _flag(f"{dep} IS NULL")
    f["UnknownMonthlyIncome"] = _flag(f"{inc} IS NULL")
    f["NoDependents"] = _flag(f"{dep} = 0")
    f["NoIncome"] = _flag(f"{inc} = 0")
    f["ZeroDebtRatio"] = _flag(f"{dr} = 0")
    f["UnknownIncomeDebtRatio"] = f"(CASE WHEN {dr} = 0 THEN CAST(0 AS FLOAT) ELSE {dr} END)"
    f["WeirdRevolvingUtilization"] = f"(CASE WHEN {u} > 1000 THEN {u} ELSE CAST(0 AS FLOAT) END)"
    f["ZeroRevolvingUtilization"] = _flag(f"{u} = 0")
    f["LogDebt"] = _lg0("CAST(greatest(inc_c, 1) AS FLOAT) * dr_c")
    f["RevolvingLines"] = f"({opn} - {re_})"
    f["HasRevolvingLines"] = _flag(f"{opn} - {re_} > 0")
    f["HasRealEstateLoans"] = _flag(f"{re_} > 0")
    f["HasMultipleRealEstateLoans"] = _flag(f"{re_} > 2")
    f["EligibleSS"] = _flag(f"{age} > 60")
    f["DTIOver33"] = _flag(f"{inc} IS DISTINCT FROM 0 AND CAST(dr_c AS DOUBLE) > CAST(0.33 AS DOUBLE)")
    f["DTIOver43"] = _flag(f"{inc} IS DISTINCT FROM 0 AND CAST(dr_c AS DOUBLE) > CAST(0.43 AS DOUBLE)")
    f["DisposableIncome"] = (f"(CASE WHEN {inc} = 0 THEN CAST(0 AS FLOAT) "
                             "ELSE (CAST(1 AS FLOAT) - dr_c) * CAST(inc_c AS FLOAT) END)")
    f["RevolvingToRealEstate"] = _quot(f"{opn} - {re_}", f"1 + {re_}")
    f["NumberOfTime3059DaysPastDueNotWorseLarge"] = _flag(f"{p30} > 90")
    f["NumberOfTime3059DaysPastDueNotWorse96"] = _flag(f"{p30} = 96")
    f["NumberOfTime3059DaysPastDueNotWorse98"] = _flag(f"{p30} = 98")
    f["Never3059DaysPastDueNotWorse"] = _flag(f"{p30} = 0")
    f["NumberOfTime6089DaysPastDueNotWorseLarge"] = _flag(f"{p60} > 90")
    f["NumberOfTime6089DaysPastDueNotWorse96"] = _flag(f"{p60} = 96")
    f["NumberOfTime6089DaysPastDueNotWorse98"] = _flag(f"{p60} = 98")
    f["Never6089DaysPastDueNotWorse"] = _flag(f"{p60} = 0")
    f["NumberOfTimes90DaysLateLarge"] = _flag(f"{p90} > 90")
    f["NumberOfTimes90DaysLate96"] = _flag(f"{p90} = 96")
    f["NumberOfTimes90DaysLate98"] = _flag(f"{p90} = 98")
    f["Never90DaysLate"] = _flag(f"{p90} = 0")
    f["IncomeDivBy10"] = _flag("inc_c % 10 = 0")
    f["IncomeDivBy100"] = _flag("inc_c % 100 = 0")
    f["IncomeDivBy1000"] = _flag("inc_c % 1000 = 0")
    f["IncomeDivBy5000"] = _flag("inc_c % 5000 = 0")
    f["Weird0999Utilization"] = _flag("CAST(u_c AS DOUBLE) = CAST(0.9999999 AS DOUBLE)")
    f["FullUtilization"] = _flag("u_c = 1")
    f["ExcessUtilization"] = _flag("u_c > 1")
    f["NumberOfTime3089DaysPastDueNotWorse"] = "(p30_c + p60_c)"
    f["Never3089DaysPastDueNotWorse"] = f"({_flag(f'{p60} = 0')} * {_flag(f'{p30} = 0')})"
    f["NeverPastDue"] = f"({_flag(f'{p90} = 0')} + {_flag(f'{p60} = 0')} * {_flag(f'{p30} = 0')})"
    f["LogRevolvingUtilizationTimesLines"] = _ln1p(f"CAST({opn} - {re_} AS FLOAT) * u_c")
    f["LogRevolvingUtilizationOfUnsecuredLines"] = _lg0("u_c")
    f["DelinquenciesPerLine"] = _quot0(late, opn)
    f["MajorDelinquenciesPerLine"] = _quot0("p90_c", opn)
    f["MinorDelinquenciesPerLine"] = _quot0("p30_c + p60_c", opn)
    f["DelinquenciesPerRevolvingLine"] = _quot0(late, f"{opn} - {re_}")
    f["MajorDelinquenciesPerRevolvingLine"] = _quot0("p90_c", f"{opn} - {re_}")
    f["MinorDelinquenciesPerRevolvingLine"] = _quot0("p30_c + p60_c", f"{opn} - {re_}")
    log_debt = f["LogDebt"]
    f["LogDebtPerLine"] = f"({log_debt} - {_ln1p(opn)})"
    f["LogDebtPerRealEstateLine"] = f"({log_debt} - {_ln1p(re_)})"
    f["LogDebtPerPerson"] = f"({log_debt} - {_ln1p('dep_c')})"
    f["RevolvingLinesPerPerson"] = _quot(f"{opn} - {re_}", "1 + dep_c")
    f["RealEstateLoansPerPerson"] = _quot(re_, "1 + dep_c")
    f["YearsOfAgePerDependent"] = _quot(age, "1 + dep_c")
    log_inc = _lg0("inc_c")
    f["LogMonthlyIncome"] = log_inc
    f["LogIncomePerPerson"] = f"({log_inc} - {_ln1p('dep_c')})"
    f["LogIncomeAge"] = f"({log_inc} - {_ln1p(age)})"
    f["LogNumberOfTimesPastDue"] = _lg0(late)
    f["LogNumberOfTimes90DaysLate"] = _lg0("p90_c")
    f["LogNumberOfTime3059DaysPastDueNotWorse"] = _lg0("p30_c")
    f["LogNumberOfTime6089DaysPastDueNotWorse"] = _lg0("p60_c")
    f["LogRatio90to3059DaysLate"] = f"({_lg0('p90_c')} - {_lg0('p30_c')})"
    f["LogRatio90to6089DaysLate"] = f"({_lg0('p90_c')} - {_lg0('p60_c')})"
    f["AnyOpenCreditLinesOrLoans"] = _flag(f"{opn} > 0")
    f["LogNumberOfOpenCreditLinesAndLoans"] = _lg0(opn)
    f["LogNumberOfOpenCreditLinesAndLoansPerPerson"] = f"({_lg0(opn)} - {_ln1p('dep_c')})"
    f["HasDependents"] = _flag("dep_c > 0")
    f["LogHouseholdSize"] = _ln1p("dep_c")
    f["LogDebtRatio"] = _lg0("dr_c")
    f["LogDebtPerDelinquency"] = f"({log_debt} - {_ln1p(late)})"
    f["LogDebtPer90DaysLate"] = f"({log_debt} - {_ln1p('p90_c')})"
    log_raw = _lg0(f["UnknownIncomeDebtRatio"])
    f["LogUnknownIncomeDebtRatio"] = log_raw
    f["LogUnknownIncomeDebtRatioPerPerson"] = f"({log_raw} - {_ln1p('dep_c')})"
    f["LogUnknownIncomeDebtRatioPerLine"] = f"({log_raw} - {_ln1p(opn)})"
    f["LogUnknownIncomeDebtRatioPerRealEstateLine"] = f"({log_raw} - {_ln1p(re_)})"
    f["LogUnknownIncomeDebtRatioPerDelinquency"] = f"({log_raw} - {_ln1p(late)})"
    f["LogUnknownIncomeDebtRatioPer90DaysLate"] = f"({log_raw} - {_ln1p('p90_c')})"
    f["LogNumberRealEstateLoansOrLines"] = _lg0(re_)
    f["LowAge"] = _flag(f"{age} < 18")
    f["Logage"] = f"(CASE WHEN {age} - 17 > 0 THEN log10(CAST({age} - 17 AS DOUBLE)) END)"
    assert list(f) == S.FEATURE_COLUMNS
    sql_type = {"int": "INTEGER", "float": "FLOAT", "double": "DOUBLE"}
    return {n: f"CAST({e} AS {sql_type[S.FEATURE_TYPES[n]]})" for n, e in f.items()}


FEATURE_SQL_EXPRESSIONS = _feature_sql_expressions()


def _features_over(relation: str, keep: list[str], features: list[str]) -> str:
    cleaned = ", ".join(f"{e} AS {n}" for n, e in CLEANED_SQL_EXPRESSIONS.items())
    cols = ", ".join([*keep, *[f"{FEATURE_SQL_EXPRESSIONS[n]} AS {n}" for n in features]])
    return (
        f"SELECT {cols} FROM (SELECT *, p30_c + p60_c + p90_c AS late FROM "
        f"(SELECT *, {cleaned} FROM {relation}))"
    )


_DISTINCT_APPLICATIONS = "(SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id) = 1)"
_TRAINING_ROWS = f"(SELECT * FROM ({TYPED_CREDIT_FILE_SQL}) WHERE rowno <= 125000)"

# The 80 features of every training row of the delivered file.
TRAINING_FEATURE_TABLE_SQL = _features_over(_TRAINING_ROWS, [S.ROW_KEY, S.LABEL], S.FEATURE_COLUMNS)
# The 80 features of every distinct application.
APPLICATION_FEATURE_TABLE_SQL = _features_over(_DISTINCT_APPLICATIONS, [S.APPLICATION_ID], S.FEATURE_COLUMNS)


def _group_sql(group: str) -> str:
    return _features_over(_DISTINCT_APPLICATIONS, [S.APPLICATION_ID], FE.feature_group(group))


# One statement per feature group of the distinct applications.
FEATURES_MISSING_AND_OUTLIERS_SQL = _group_sql("missing_and_outliers")
FEATURES_DEBT_AND_CREDIT_MIX_SQL = _group_sql("debt_and_credit_mix")
FEATURES_INCOME_AND_3059_CODES_SQL = _group_sql("income_and_3059_codes")
FEATURES_6089_90_CODES_AND_ROUND_INCOME_SQL = _group_sql("6089_90_codes_and_round_income")
FEATURES_UTILIZATION_AND_LATE_TOTALS_SQL = _group_sql("utilization_and_late_totals")
FEATURES_PER_LINE_RATIOS_SQL = _group_sql("per_line_ratios")
FEATURES_PER_PERSON_RATIOS_SQL = _group_sql("per_person_ratios")
FEATURES_HOUSEHOLD_AND_LOG_DEBT_SQL = _group_sql("household_and_log_debt")
FEATURES_RAW_RATIO_AND_AGE_SQL = _group_sql("raw_ratio_and_age")

# Cleaned predictor values of every distinct application.
CLEANED_INPUTS_SQL = (
    "SELECT application_id, dep_c AS NumberOfDependents, inc_c AS MonthlyIncome, dr_c AS DebtRatio, "
    "u_c AS RevolvingUtilizationOfUnsecuredLines, p30_c AS NumberOfTime3059DaysPastDueNotWorse, "
    "p60_c AS NumberOfTime6089DaysPastDueNotWorse, p90_c AS NumberOfTimes90DaysLate, "
    "p30_c + p60_c + p90_c AS NumberOfTimesPastDue FROM (SELECT *, "
    + ", ".join(f"{e} AS {n}" for n, e in CLEANED_SQL_EXPRESSIONS.items())
    + f" FROM {_DISTINCT_APPLICATIONS})"
)

# Delinquency rate where each flag feature is 0 and where it is 1.
FLAG_FEATURE_DELINQUENCY_RATES_SQL = (
    f"WITH ft AS ({TRAINING_FEATURE_TABLE_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{n}' AS feature, {n} AS value, count(*) AS borrowers, "
        "count(*) FILTER (WHERE SeriousDlqin2yrs = 1) AS delinquents, "
        f"count(*) FILTER (WHERE SeriousDlqin2yrs = 1) / count(*) AS rate "
        f"FROM ft WHERE SeriousDlqin2yrs IS NOT NULL AND {n} IN (0, 1) GROUP BY {n}"
        for n in S.FLAG_FEATURES
    )
)

# Correlation of each feature with the label over rows where both are set.
FEATURE_LABEL_CORRELATION_SQL = (
    f"WITH ft AS ({TRAINING_FEATURE_TABLE_SQL}) "
    + " UNION ALL ".join(
        f"SELECT {i} AS slot, '{n}' AS feature, count(*) FILTER (WHERE {n} IS NOT NULL AND SeriousDlqin2yrs IS NOT NULL) AS rows, "
        f"CASE WHEN count(*) FILTER (WHERE {n} IS NOT NULL AND SeriousDlqin2yrs IS NOT NULL) >= 2 "
        f"AND min({n}) FILTER (WHERE SeriousDlqin2yrs IS NOT NULL) < max({n}) FILTER (WHERE SeriousDlqin2yrs IS NOT NULL) "
        f"AND min(SeriousDlqin2yrs) FILTER (WHERE {n} IS NOT NULL) < max(SeriousDlqin2yrs) FILTER (WHERE {n} IS NOT NULL) "
        f"THEN corr(CAST({n} AS DOUBLE), CAST(SeriousDlqin2yrs AS DOUBLE)) END AS correlation FROM ft"
        for i, n in enumerate(S.FEATURE_COLUMNS)
    )
)

# NULL count and exact distinct values per feature slot.
DEGENERATE_FEATURE_CHECK_SQL = (
    f"WITH ft AS ({TRAINING_FEATURE_TABLE_SQL}) "
    + " UNION ALL ".join(
        f"SELECT {i} AS slot, '{n}' AS feature, count(*) FILTER (WHERE {n} IS NULL) AS nulls, "
        f"count(DISTINCT CAST({n} AS DOUBLE) + 0e0) AS distinct_values, "
        f"count(DISTINCT CAST({n} AS DOUBLE) + 0e0) <= 1 AS constant FROM ft"
        for i, n in enumerate(S.FEATURE_COLUMNS)
    )
)

# Rows, rows with any NULL feature and rows with a NULL label.
NULL_FEATURE_ROWS_SQL = (
    f"WITH ft AS ({TRAINING_FEATURE_TABLE_SQL}) SELECT count(*) AS rows, count(*) FILTER (WHERE "
    + " OR ".join(f"{n} IS NULL" for n in S.FEATURE_COLUMNS)
    + ") AS rows_with_null, count(*) FILTER (WHERE SeriousDlqin2yrs IS NULL) AS label_null FROM ft"
)

# Mean and NULL count of each feature, training rows against applications.
FEATURE_MEAN_SHIFT_SQL = (
    f"WITH t AS ({TRAINING_FEATURE_TABLE_SQL}), a AS ({APPLICATION_FEATURE_TABLE_SQL}) "
    + " UNION ALL ".join(
        f"SELECT {i} AS slot, '{n}' AS feature, (SELECT avg(CAST({n} AS DOUBLE)) FROM t) AS train_mean, "
        f"(SELECT avg(CAST({n} AS DOUBLE)) FROM a) AS apply_mean, "
        f"(SELECT count(*) FILTER (WHERE {n} IS NULL) FROM t) AS train_nulls, "
        f"(SELECT count(*) FILTER (WHERE {n} IS NULL) FROM a) AS apply_nulls, "
        f"(SELECT avg(CAST({n} AS DOUBLE)) FROM a) - (SELECT avg(CAST({n} AS DOUBLE)) FROM t) AS difference"
        for i, n in enumerate(S.FEATURE_COLUMNS)
    )
)

# Label and 80 slots of each labelled training row, NULL slots as 0.0, one row per slot.
TRAINING_EXAMPLES_SQL = (
    f"SELECT rowno, CAST(SeriousDlqin2yrs AS DOUBLE) AS label, CAST(s.i - 1 AS INTEGER) AS slot, "
    f"coalesce(CAST(list_extract(v, s.i) AS DOUBLE), 0e0) AS value FROM (SELECT rowno, SeriousDlqin2yrs, "
    f"[{', '.join(f'CAST({n} AS DOUBLE)' for n in S.FEATURE_COLUMNS)}] AS v FROM ({TRAINING_FEATURE_TABLE_SQL}) "
    f"WHERE SeriousDlqin2yrs IS NOT NULL), range(1, {len(S.FEATURE_COLUMNS) + 1}) AS s(i)"
)
