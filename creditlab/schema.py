"""Column names and types of the borrower data model.

The borrower table is one flat row per borrower: a row key, the delinquency
label and ten predictors.  Jobs bind delivered fields by position, so the order
of ``BORROWER_COLUMNS`` is part of the data layout, as are the 80 feature
names of ``FEATURE_COLUMNS``, whose position is the slot in the model vector.
"""

from __future__ import annotations

from pyspark.sql import types as T

ROW_KEY = "rowno"
LABEL = "SeriousDlqin2yrs"

# Predictor names, short symbols used in docstrings in brackets.
UTILIZATION = "RevolvingUtilizationOfUnsecuredLines"  # u
AGE = "age"  # age
LATE_30_59 = "NumberOfTime3059DaysPastDueNotWorse"  # p30
DEBT_RATIO = "DebtRatio"  # dr
INCOME = "MonthlyIncome"  # inc
OPEN_LINES = "NumberOfOpenCreditLinesAndLoans"  # opn
LATE_90 = "NumberOfTimes90DaysLate"  # p90
REAL_ESTATE = "NumberRealEstateLoansOrLines"  # re
LATE_60_89 = "NumberOfTime6089DaysPastDueNotWorse"  # p60
DEPENDENTS = "NumberOfDependents"  # dep
LATE_TOTAL = "NumberOfTimesPastDue"  # late, derived

# The twelve borrower columns in delivered-file order, with their types.
BORROWER_FIELDS: list[tuple[str, T.DataType]] = [
    (ROW_KEY, T.IntegerType()),
    (LABEL, T.FloatType()),
    (UTILIZATION, T.FloatType()),
    (AGE, T.IntegerType()),
    (LATE_30_59, T.IntegerType()),
    (DEBT_RATIO, T.FloatType()),
    (INCOME, T.IntegerType()),
    (OPEN_LINES, T.IntegerType()),
    (LATE_90, T.IntegerType()),
    (REAL_ESTATE, T.IntegerType()),
    (LATE_60_89, T.IntegerType()),
    (DEPENDENTS, T.IntegerType()),
]
BORROWER_COLUMNS: list[str] = [name for name, _ in BORROWER_FIELDS]
PREDICTORS: list[str] = BORROWER_COLUMNS[2:]
LATE_COUNTS: list[str] = [LATE_30_59, LATE_60_89, LATE_90]

# Every field is nullable: a delivered file may leave any of them empty.
BORROWER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BORROWER_FIELDS])
DELIVERED_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in BORROWER_COLUMNS])
#: Names that delivered headers write with hyphens.
HYPHENATED = {LATE_30_59: "NumberOfTime30-59DaysPastDueNotWorse", LATE_60_89: "NumberOfTime60-89DaysPastDueNotWorse"}

# Reporting codes of the late-payment counts: values above the limit are codes.
LATE_CODE_LIMIT = 90
LATE_CODES = (96, 98)

# Utilization above this value is an outlier and moves to its own feature.
UTILIZATION_OUTLIER_LIMIT = 1000

# Default training cut-off on the row key: rows at or below it train the model.
DEFAULT_CUTOFF = 125000

# The 80 model features in vector-slot order, with their Spark types.
FEATURE_FIELDS: list[tuple[str, str]] = [
    ("UnknownNumberOfDependents", "int"),
    ("UnknownMonthlyIncome", "int"),
    ("NoDependents", "int"),
    ("NoIncome", "int"),
    ("ZeroDebtRatio", "int"),
    ("UnknownIncomeDebtRatio", "float"),
    ("WeirdRevolvingUtilization", "float"),
    ("ZeroRevolvingUtilization", "int"),
    ("LogDebt", "double"),
    ("RevolvingLines", "int"),
    ("HasRevolvingLines", "int"),
    ("HasRealEstateLoans", "int"),
    ("HasMultipleRealEstateLoans", "int"),
    ("EligibleSS", "int"),
    ("DTIOver33", "int"),
    ("DTIOver43", "int"),
    ("DisposableIncome", "float"),
    ("RevolvingToRealEstate", "double"),
    ("NumberOfTime3059DaysPastDueNotWorseLarge", "int"),
    ("NumberOfTime3059DaysPastDueNotWorse96", "int"),
    ("NumberOfTime3059DaysPastDueNotWorse98", "int"),
    ("Never3059DaysPastDueNotWorse", "int"),
    ("NumberOfTime6089DaysPastDueNotWorseLarge", "int"),
    ("NumberOfTime6089DaysPastDueNotWorse96", "int"),
    ("NumberOfTime6089DaysPastDueNotWorse98", "int"),
    ("Never6089DaysPastDueNotWorse", "int"),
    ("NumberOfTimes90DaysLateLarge", "int"),
    ("NumberOfTimes90DaysLate96", "int"),
    ("NumberOfTimes90DaysLate98", "int"),
    ("Never90DaysLate", "int"),
    ("IncomeDivBy10", "int"),
    ("IncomeDivBy100", "int"),
    ("IncomeDivBy1000", "int"),
    ("IncomeDivBy5000", "int"),
    ("Weird0999Utilization", "int"),
    ("FullUtilization", "int"),
    ("ExcessUtilization", "int"),
    ("NumberOfTime3089DaysPastDueNotWorse", "int"),
    ("Never3089DaysPastDueNotWorse", "int"),
    ("NeverPastDue", "int"),
    ("LogRevolvingUtilizationTimesLines", "double"),
    ("LogRevolvingUtilizationOfUnsecuredLines", "double"),
    ("DelinquenciesPerLine", "double"),
    ("MajorDelinquenciesPerLine", "double"),
    ("MinorDelinquenciesPerLine", "double"),
    ("DelinquenciesPerRevolvingLine", "double"),
    ("MajorDelinquenciesPerRevolvingLine", "double"),
    ("MinorDelinquenciesPerRevolvingLine", "double"),
    ("LogDebtPerLine", "double"),
    ("LogDebtPerRealEstateLine", "double"),
    ("LogDebtPerPerson", "double"),
    ("RevolvingLinesPerPerson", "double"),
    ("RealEstateLoansPerPerson", "double"),
    ("YearsOfAgePerDependent", "double"),
    ("LogMonthlyIncome", "double"),
    ("LogIncomePerPerson", "double"),
    ("LogIncomeAge", "double"),
    ("LogNumberOfTimesPastDue", "double"),
    ("LogNumberOfTimes90DaysLate", "double"),
    ("LogNumberOfTime3059DaysPastDueNotWorse", "double"),
    ("LogNumberOfTime6089DaysPastDueNotWorse", "double"),
    ("LogRatio90to3059DaysLate", "double"),
    ("LogRatio90to6089DaysLate", "double"),
    ("AnyOpenCreditLinesOrLoans", "int"),
    ("LogNumberOfOpenCreditLinesAndLoans", "double"),
    ("LogNumberOfOpenCreditLinesAndLoansPerPerson", "double"),
    ("HasDependents", "int"),
    ("LogHouseholdSize", "double"),
    ("LogDebtRatio", "double"),
    ("LogDebtPerDelinquency", "double"),
    ("LogDebtPer90DaysLate", "double"),
    ("LogUnknownIncomeDebtRatio", "double"),
    ("LogUnknownIncomeDebtRatioPerPerson", "double"),
    ("LogUnknownIncomeDebtRatioPerLine", "double"),
    ("LogUnknownIncomeDebtRatioPerRealEstateLine", "double"),
    ("LogUnknownIncomeDebtRatioPerDelinquency", "double"),
    ("LogUnknownIncomeDebtRatioPer90DaysLate", "double"),
    ("LogNumberRealEstateLoansOrLines", "double"),
    ("LowAge", "int"),
    ("Logage", "double"),
]
FEATURE_COLUMNS: list[str] = [name for name, _ in FEATURE_FIELDS]
FEATURE_TYPES: dict[str, str] = dict(FEATURE_FIELDS)

# Integer features that are counts or scores rather than 0/1 flags.
NON_FLAG_INT_FEATURES = ("RevolvingLines", "NumberOfTime3089DaysPastDueNotWorse", "NeverPastDue")
FLAG_FEATURES: list[str] = [
    n for n, t in FEATURE_FIELDS if t == "int" and n not in NON_FLAG_INT_FEATURES
]

# Feature groups: consecutive slot ranges, each derived by one stage of the job.
FEATURE_GROUPS: dict[str, tuple[int, int]] = {
    "missing_and_outliers": (0, 7),
    "debt_and_credit_mix": (7, 16),
    "income_and_3059_codes": (16, 24),
    "6089_90_codes_and_round_income": (24, 32),
    "utilization_and_late_totals": (32, 41),
    "per_line_ratios": (41, 52),
    "per_person_ratios": (52, 62),
    "household_and_log_debt": (62, 73),
    "raw_ratio_and_age": (73, 80),
}

# Typed columns of delivered loan applications.
APPLICATION_ID = "application_id"
BRANCH_CODE = "branch_code"
SUBMITTED_AT = "submitted_at"
RECEIVED_AT = "received_at"
RECORDED_AT = "recorded_at"
APPLICATION_COLUMNS: list[str] = [
    APPLICATION_ID, BRANCH_CODE, SUBMITTED_AT, RECEIVED_AT, *PREDICTORS,
]
APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField(APPLICATION_ID, T.LongType(), True),
        T.StructField(BRANCH_CODE, T.StringType(), True),
        T.StructField(SUBMITTED_AT, T.TimestampType(), True),
        T.StructField(RECEIVED_AT, T.TimestampType(), True),
    ]
    + [T.StructField(n, t, True) for n, t in BORROWER_FIELDS[2:]]
)
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField(APPLICATION_ID, T.LongType(), True),
        T.StructField(RECORDED_AT, T.TimestampType(), True),
        T.StructField(LABEL, T.FloatType(), True),
    ]
)
