"""The 80 credit-risk features, derived from the ten borrower predictors.

All features are plain Spark expressions over the row's own predictors, so the
whole feature table is one projection: no shuffle, no Python, one pass fused
into the scan by whole-stage code generation.  Any frame holding the ten
predictor columns can be featurised (the borrower file, new applications);
other columns, such as keys, are carried through unchanged.

Some features read a predictor before it is cleaned and some after; the
``raw`` and ``clean`` mappings below keep the two apart explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab.functions import ops as O


def _raw() -> dict[str, Column]:
    return {name: F.col(name) for name in S.PREDICTORS}


def cleaned_columns(raw: dict[str, Column] | None = None) -> dict[str, Column]:
    """Cleaned predictor values that the features read, keyed by column name.

    Missing income and dependents become 0; the debt ratio is zeroed where
    income is missing (not where it is 0); utilization above 1000 becomes 0;
    late-count codes above 90 become 1 in the 30-59 day count and 0 in the
    other two; ``NumberOfTimesPastDue`` totals the three cleaned counts.
    """
    r = raw or _raw()
    p30 = O.code_clean(r[S.LATE_30_59], S.LATE_CODE_LIMIT, 1)
    p60 = O.code_clean(r[S.LATE_60_89], S.LATE_CODE_LIMIT, 0)
    p90 = O.code_clean(r[S.LATE_90], S.LATE_CODE_LIMIT, 0)
    return {
        S.DEPENDENTS: O.impute(r[S.DEPENDENTS], 0),
        S.INCOME: O.impute(r[S.INCOME], 0),
        S.DEBT_RATIO: O.mask_when_missing(r[S.DEBT_RATIO], r[S.INCOME]),
        S.UTILIZATION: O.outlier_clean(r[S.UTILIZATION], S.UTILIZATION_OUTLIER_LIMIT),
        S.LATE_30_59: p30,
        S.LATE_60_89: p60,
        S.LATE_90: p90,
        S.LATE_TOTAL: O.total(p30, p60, p90),
    }


def shared_columns(raw: dict[str, Column] | None = None) -> dict[str, Column]:
    """Cleaned values and intermediate results that many features read."""
    r = raw or _raw()
    c = cleaned_columns(r)
    dr = r[S.DEBT_RATIO]
    return {
        "dep_c": c[S.DEPENDENTS], "inc_c": c[S.INCOME], "dr_c": c[S.DEBT_RATIO], "u_c": c[S.UTILIZATION],
        "p30_c": c[S.LATE_30_59], "p60_c": c[S.LATE_60_89], "p90_c": c[S.LATE_90], "late": c[S.LATE_TOTAL],
        "revolving": O.difference(r[S.OPEN_LINES], r[S.REAL_ESTATE]),
        "log_debt": O.floored_log_product(c[S.INCOME], c[S.DEBT_RATIO], floor=1),
        "raw_ratio": F.when(dr == F.lit(0), F.lit(0.0).cast("float")).otherwise(dr),
    }


def feature_columns(raw: dict[str, Column] | None = None,
                    shared: dict[str, Column] | None = None) -> dict[str, Column]:
    """The 80 feature expressions, keyed by name, in vector-slot order.

    ``shared`` may map the names of ``shared_columns`` to columns already
    computed by an earlier projection, so they are evaluated once per row.
    """
    r = raw or _raw()
    sh = shared or shared_columns(r)
    u, dr, inc, dep = r[S.UTILIZATION], r[S.DEBT_RATIO], r[S.INCOME], r[S.DEPENDENTS]
    age, opn, re_ = r[S.AGE], r[S.OPEN_LINES], r[S.REAL_ESTATE]
    p30, p60, p90 = r[S.LATE_30_59], r[S.LATE_60_89], r[S.LATE_90]
    dep_c, inc_c, dr_c, u_c = sh["dep_c"], sh["inc_c"], sh["dr_c"], sh["u_c"]
    p30_c, p60_c, p90_c, late = sh["p30_c"], sh["p60_c"], sh["p90_c"], sh["late"]

    f = {}
    # Missing values, zero values and the utilization outlier.
    f["UnknownNumberOfDependents"] = O.missing_indicator(dep)
    f["UnknownMonthlyIncome"] = O.missing_indicator(inc)
    f["NoDependents"] = O.equals_flag(dep, 0)
    no_income = O.equals_flag(inc, 0)
    f["NoIncome"] = no_income
    f["ZeroDebtRatio"] = O.equals_flag(dr, 0)
    raw_ratio = sh["raw_ratio"]
    f["UnknownIncomeDebtRatio"] = raw_ratio
    f["WeirdRevolvingUtilization"] = O.outlier_value(u, S.UTILIZATION_OUTLIER_LIMIT)

    # Debt, credit mix and debt-to-income.
    f["ZeroRevolvingUtilization"] = O.equals_flag(u, 0)
    log_debt = sh["log_debt"]
    f["LogDebt"] = log_debt
    revolving = sh["revolving"]
    f["RevolvingLines"] = revolving
    f["HasRevolvingLines"] = O.above_flag(revolving, 0)
    f["HasRealEstateLoans"] = O.above_flag(re_, 0)
    f["HasMultipleRealEstateLoans"] = O.above_flag(re_, 2)
    f["EligibleSS"] = O.above_flag(age, 60)
    has_income = no_income == F.lit(0)
    f["DTIOver33"] = O.guarded_above_flag(O.dbl(dr_c), 0.33, has_income)
    f["DTIOver43"] = O.guarded_above_flag(O.dbl(dr_c), 0.43, has_income)

    # Disposable income, credit mix ratio and the 30-59 / 60-89 day codes.
    f["DisposableIncome"] = O.gated_remainder(dr_c, inc_c, no_income == F.lit(1))
    f["RevolvingToRealEstate"] = O.smoothed_ratio(revolving, re_)
    f["NumberOfTime3059DaysPastDueNotWorseLarge"] = O.above_flag(p30, S.LATE_CODE_LIMIT)
    f["NumberOfTime3059DaysPastDueNotWorse96"] = O.equals_flag(p30, 96)
    f["NumberOfTime3059DaysPastDueNotWorse98"] = O.equals_flag(p30, 98)
    never_30 = O.equals_flag(p30, 0)
    f["Never3059DaysPastDueNotWorse"] = never_30
    f["NumberOfTime6089DaysPastDueNotWorseLarge"] = O.above_flag(p60, S.LATE_CODE_LIMIT)
    f["NumberOfTime6089DaysPastDueNotWorse96"] = O.equals_flag(p60, 96)

    # Remaining codes and round incomes.
    f["NumberOfTime6089DaysPastDueNotWorse98"] = O.equals_flag(p60, 98)
    never_60 = O.equals_flag(p60, 0)
    f["Never6089DaysPastDueNotWorse"] = never_60
    f["NumberOfTimes90DaysLateLarge"] = O.above_flag(p90, S.LATE_CODE_LIMIT)
    f["NumberOfTimes90DaysLate96"] = O.equals_flag(p90, 96)
    f["NumberOfTimes90DaysLate98"] = O.equals_flag(p90, 98)
    never_90 = O.equals_flag(p90, 0)
    f["Never90DaysLate"] = never_90
    f["IncomeDivBy10"] = O.divisible_flag(inc_c, 10)
    f["IncomeDivBy100"] = O.divisible_flag(inc_c, 100)

    # Utilization levels and late-payment totals.
    f["IncomeDivBy1000"] = O.divisible_flag(inc_c, 1000)
    f["IncomeDivBy5000"] = O.divisible_flag(inc_c, 5000)
    f["Weird0999Utilization"] = O.equals_flag(O.dbl(u_c), 0.9999999)
    f["FullUtilization"] = O.equals_flag(u_c, 1)
    f["ExcessUtilization"] = O.above_flag(u_c, 1)
    minor = O.total(p30_c, p60_c)
    f["NumberOfTime3089DaysPastDueNotWorse"] = minor
    f["Never3089DaysPastDueNotWorse"] = O.flag_product(never_60, never_30)
    f["NeverPastDue"] = O.flag_sum(never_90, O.flag_product(never_60, never_30))
    f["LogRevolvingUtilizationTimesLines"] = O.ln1p(O.flt(revolving) * O.flt(u_c))

    # Per-line ratios.
    f["LogRevolvingUtilizationOfUnsecuredLines"] = O.log10_or_zero(u_c)
    f["DelinquenciesPerLine"] = O.zero_safe_ratio(late, opn)
    f["MajorDelinquenciesPerLine"] = O.zero_safe_ratio(p90_c, opn)
    f["MinorDelinquenciesPerLine"] = O.zero_safe_ratio(minor, opn)
    f["DelinquenciesPerRevolvingLine"] = O.zero_safe_ratio(late, revolving)
    f["MajorDelinquenciesPerRevolvingLine"] = O.zero_safe_ratio(p90_c, revolving)
    f["MinorDelinquenciesPerRevolvingLine"] = O.zero_safe_ratio(minor, revolving)
    f["LogDebtPerLine"] = O.log_difference(log_debt, opn)
    f["LogDebtPerRealEstateLine"] = O.log_difference(log_debt, re_)
    f["LogDebtPerPerson"] = O.log_difference(log_debt, dep_c)
    f["RevolvingLinesPerPerson"] = O.smoothed_ratio(revolving, dep_c)

    # Per-person ratios and log counts.
    f["RealEstateLoansPerPerson"] = O.smoothed_ratio(re_, dep_c)
    f["YearsOfAgePerDependent"] = O.smoothed_ratio(age, dep_c)
    log_income = O.log10_or_zero(inc_c)
    f["LogMonthlyIncome"] = log_income
    f["LogIncomePerPerson"] = O.log_difference(log_income, dep_c)
    f["LogIncomeAge"] = O.log_difference(log_income, age)
    f["LogNumberOfTimesPastDue"] = O.log10_or_zero(late)
    log_90 = O.log10_or_zero(p90_c)
    log_30 = O.log10_or_zero(p30_c)
    log_60 = O.log10_or_zero(p60_c)
    f["LogNumberOfTimes90DaysLate"] = log_90
    f["LogNumberOfTime3059DaysPastDueNotWorse"] = log_30
    f["LogNumberOfTime6089DaysPastDueNotWorse"] = log_60
    f["LogRatio90to3059DaysLate"] = log_90 - log_30

    # Household and log debt ratios.
    f["LogRatio90to6089DaysLate"] = log_90 - log_60
    f["AnyOpenCreditLinesOrLoans"] = O.above_flag(opn, 0)
    log_open = O.log10_or_zero(opn)
    f["LogNumberOfOpenCreditLinesAndLoans"] = log_open
    f["LogNumberOfOpenCreditLinesAndLoansPerPerson"] = O.log_difference(log_open, dep_c)
    f["HasDependents"] = O.above_flag(dep_c, 0)
    household = O.ln1p(dep_c)
    f["LogHouseholdSize"] = household
    f["LogDebtRatio"] = O.log10_or_zero(dr_c)
    f["LogDebtPerDelinquency"] = O.log_difference(log_debt, late)
    f["LogDebtPer90DaysLate"] = O.log_difference(log_debt, p90_c)
    log_raw_ratio = O.log10_or_zero(raw_ratio)
    f["LogUnknownIncomeDebtRatio"] = log_raw_ratio
    f["LogUnknownIncomeDebtRatioPerPerson"] = log_raw_ratio - household

    # Raw-ratio family and age.
    f["LogUnknownIncomeDebtRatioPerLine"] = O.log_difference(log_raw_ratio, opn)
    f["LogUnknownIncomeDebtRatioPerRealEstateLine"] = O.log_difference(log_raw_ratio, re_)
    f["LogUnknownIncomeDebtRatioPerDelinquency"] = O.log_difference(log_raw_ratio, late)
    f["LogUnknownIncomeDebtRatioPer90DaysLate"] = O.log_difference(log_raw_ratio, p90_c)
    f["LogNumberRealEstateLoansOrLines"] = O.log10_or_zero(re_)
    f["LowAge"] = O.below_flag(age, 18)
    f["Logage"] = O.shifted_log10(age, 17)

    assert list(f) == S.FEATURE_COLUMNS
    return {name: col.cast(S.FEATURE_TYPES[name]) for name, col in f.items()}


def with_features(df: DataFrame, keep: list[str] | None = None,
                  features: list[str] | None = None) -> DataFrame:
    """Project ``keep`` columns followed by the chosen features (all 80 by default).

    Two stacked projections: the first computes the cleaned values and shared
    intermediates once per row, the second the features from them.  Catalyst
    prunes the predictors a subset of features does not read, so the scan
    reads only what is needed.  The generated code of all 80 features exceeds
    what the JVM compiles as one method; jobs therefore run on a session from
    ``session.builder`` or call ``session.fit_generated_code_for_jit``.
    """
    keep = list(keep or [])
    chosen = features or S.FEATURE_COLUMNS
    shared = shared_columns()
    names = {k: f"__{k}" for k in shared}
    carried = [c for c in dict.fromkeys([*keep, *S.PREDICTORS]) if c in df.columns]
    stage = df.select(*[F.col(c) for c in carried], *[col.alias(names[k]) for k, col in shared.items()])
    cols = feature_columns(shared={k: F.col(v) for k, v in names.items()})
    return stage.select(*[F.col(k) for k in keep], *[cols[n].alias(n) for n in chosen])


def with_changed_features(df: DataFrame, changes: dict[str, Column], keep: list[str]) -> tuple[DataFrame, list[list[str]]]:
    """Project ``keep`` columns, the 80 features, and how these become when one predictor at a time is changed.

    ``changes`` maps predictors to their other value.  A feature that does not read the changed predictor is there only
    once.  Also gives the names of the 80 columns to read for the row as it is, and for each change in turn.
    """
    raw = _raw()
    plain = shared_columns(raw)
    stage = {f"__{k}": col for k, col in plain.items()}
    first = {k: F.col(f"__{k}") for k in plain}
    features = feature_columns(raw, first)
    names, out = [S.FEATURE_COLUMNS], dict(features)
    for i, (predictor, value) in enumerate(changes.items()):
        changed = {**raw, predictor: value}
        shared = dict(first)
        for k, col in shared_columns(changed).items():
            if str(col) != str(plain[k]):
                stage[f"__{k}_{i}"], shared[k] = col, F.col(f"__{k}_{i}")
        others = {n: col for n, col in feature_columns(changed, shared).items() if str(col) != str(features[n])}
        out.update({f"{n}_{i}": col for n, col in others.items()})
        names.append([f"{n}_{i}" if n in others else n for n in S.FEATURE_COLUMNS])
    carried = list(dict.fromkeys([*keep, *S.PREDICTORS]))
    staged = df.select(*carried, *[col.alias(n) for n, col in stage.items()])
    return staged.select(*keep, *[col.alias(n) for n, col in out.items()]), names


def with_cleaned_inputs(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project ``keep`` columns followed by the cleaned predictor values."""
    keep = list(keep or [])
    cols = cleaned_columns()
    return df.select(*[F.col(k) for k in keep], *[c.alias(n) for n, c in cols.items()])


def feature_group(name: str) -> list[str]:
    """Names of one feature group (see ``schema.FEATURE_GROUPS``)."""
    lo, hi = S.FEATURE_GROUPS[name]
    return S.FEATURE_COLUMNS[lo:hi]
