"""Parsing and validating delivered borrower lines, and the golden feature rows."""

import math

import pytest
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab.functions import features as FE
from creditlab.operators import split as SP
from creditlab.sources import credit_file as cf

# Made-up borrower lines covering every edge the features test; the header
# keeps the hyphens of delivered files.
EDGE_CSV = """\
rowno,SeriousDlqin2yrs,RevolvingUtilizationOfUnsecuredLines,age,NumberOfTime30-59DaysPastDueNotWorse,DebtRatio,MonthlyIncome,NumberOfOpenCreditLinesAndLoans,NumberOfTimes90DaysLate,NumberRealEstateLoansOrLines,NumberOfTime60-89DaysPastDueNotWorse,NumberOfDependents
1,1,0.75,27,2,0.5,2000,8,1,3,1,2
2,0,0.25,61,0,2500,NA,5,0,1,0,NA
3,0,0,60,0,0,0,0,0,0,0,0
4,1,0.9999999,30,98,0.33,5000,0,98,0,98,0
5,1,1,45,96,0.43,1000,2,96,2,96,1
6,0,1000,18,90,0.8,7010,4,0,0,0,0
7,0,5000,17,0,1.5,1,3,10,1,0,3
8,0,NA,NA,NA,NA,4321,NA,NA,NA,NA,1
9,0,1,40,0,0.9,0,1,0,2,0,0
125000,0,0.5,50,0,0.25,1e+05,6,0,1,0,1
125001,1,0.5,50,1,0.25,3000,6,0,1,0,1
NA,0,0.5,50,0,0.25,3000,6,0,1,0,1
"""

N = None
# The features of rows 1 to 9, worked out from their definitions without the library.
GOLDEN = {
    "UnknownNumberOfDependents": [0, 1, 0, 0, 0, 0, 0, 0, 0],
    "UnknownMonthlyIncome": [0, 1, 0, 0, 0, 0, 0, 0, 0],
    "NoDependents": [0, 0, 1, 1, 0, 1, 0, 0, 1],
    "NoIncome": [0, 0, 1, 0, 0, 0, 0, 0, 1],
    "ZeroDebtRatio": [0, 0, 1, 0, 0, 0, 0, 0, 0],
    "UnknownIncomeDebtRatio": [0.5, 2500, 0, 0.33, 0.43, 0.8, 1.5, N, 0.9],
    "WeirdRevolvingUtilization": [0, 0, 0, 0, 0, 0, 5000, 0, 0],
    "ZeroRevolvingUtilization": [0, 0, 1, 0, 0, 0, 0, 0, 0],
    "LogDebt": [3, 0, 0, 3.217484, 2.633468, 3.748808, 0.176091, 0, -0.045758],
    "RevolvingLines": [5, 4, 0, 0, 0, 4, 2, N, -1],
    "HasRevolvingLines": [1, 1, 0, 0, 0, 1, 1, 0, 0],
    "HasRealEstateLoans": [1, 1, 0, 0, 1, 0, 1, 0, 1],
    "HasMultipleRealEstateLoans": [1, 0, 0, 0, 0, 0, 0, 0, 0],
    "EligibleSS": [0, 1, 0, 0, 0, 0, 0, 0, 0],
    "DTIOver33": [1, 0, 0, 1, 1, 1, 1, 0, 0],
    "DTIOver43": [1, 0, 0, 0, 1, 1, 1, 0, 0],
    "DisposableIncome": [1000, 0, 0, 3349.999756, 570, 1401.999878, -0.5, N, 0],
    "RevolvingToRealEstate": [1.25, 2, 0, 0, 0, 4, 1, N, -0.333333],
    "NumberOfTime3059DaysPastDueNotWorseLarge": [0, 0, 0, 1, 1, 0, 0, 0, 0],
    "NumberOfTime3059DaysPastDueNotWorse96": [0, 0, 0, 0, 1, 0, 0, 0, 0],
    "NumberOfTime3059DaysPastDueNotWorse98": [0, 0, 0, 1, 0, 0, 0, 0, 0],
    "Never3059DaysPastDueNotWorse": [0, 1, 1, 0, 0, 0, 1, 0, 1],
    "NumberOfTime6089DaysPastDueNotWorseLarge": [0, 0, 0, 1, 1, 0, 0, 0, 0],
    "NumberOfTime6089DaysPastDueNotWorse96": [0, 0, 0, 0, 1, 0, 0, 0, 0],
    "NumberOfTime6089DaysPastDueNotWorse98": [0, 0, 0, 1, 0, 0, 0, 0, 0],
    "Never6089DaysPastDueNotWorse": [0, 1, 1, 0, 0, 1, 1, 0, 1],
    "NumberOfTimes90DaysLateLarge": [0, 0, 0, 1, 1, 0, 0, 0, 0],
    "NumberOfTimes90DaysLate96": [0, 0, 0, 0, 1, 0, 0, 0, 0],
    "NumberOfTimes90DaysLate98": [0, 0, 0, 1, 0, 0, 0, 0, 0],
    "Never90DaysLate": [0, 1, 1, 0, 0, 1, 0, 0, 1],
    "IncomeDivBy10": [1, 1, 1, 1, 1, 1, 0, 0, 1],
    "IncomeDivBy100": [1, 1, 1, 1, 1, 0, 0, 0, 1],
    "IncomeDivBy1000": [1, 1, 1, 1, 1, 0, 0, 0, 1],
    "IncomeDivBy5000": [0, 1, 1, 1, 0, 0, 0, 0, 1],
    "Weird0999Utilization": [0, 0, 0, 0, 0, 0, 0, 0, 0],
    "FullUtilization": [0, 0, 0, 0, 1, 0, 0, 0, 1],
    "ExcessUtilization": [0, 0, 0, 0, 0, 1, 0, 0, 0],
    "NumberOfTime3089DaysPastDueNotWorse": [3, 0, 0, 1, 1, 90, 0, N, 0],
    "Never3089DaysPastDueNotWorse": [0, 1, 1, 0, 0, 0, 1, 0, 1],
    "NeverPastDue": [0, 2, 2, 0, 0, 1, 1, 0, 2],
    "LogRevolvingUtilizationTimesLines": [1.558145, 0.693147, 0, 0, 0, 8.2943, 0, N, N],
    "LogRevolvingUtilizationOfUnsecuredLines": [-0.124939, -0.60206, 0, 0, 0, 3, 0, 0, 0],
    "DelinquenciesPerLine": [0.5, 0, 0, 0, 0.5, 22.5, 3.333333, N, 0],
    "MajorDelinquenciesPerLine": [0.125, 0, 0, 0, 0, 0, 3.333333, N, 0],
    "MinorDelinquenciesPerLine": [0.375, 0, 0, 0, 0.5, 22.5, 0, N, 0],
    "DelinquenciesPerRevolvingLine": [0.8, 0, 0, 0, 0, 22.5, 5, N, 0],
    "MajorDelinquenciesPerRevolvingLine": [0.2, 0, 0, 0, 0, 0, 5, N, 0],
    "MinorDelinquenciesPerRevolvingLine": [0.6, 0, 0, 0, 0, 22.5, 0, N, 0],
    "LogDebtPerLine": [0.802775, -1.791759, 0, 3.217484, 1.534856, 2.13937, -1.210203, N, -0.738905],
    "LogDebtPerRealEstateLine": [1.613706, -0.693147, 0, 3.217484, 1.534856, 3.748808, -0.517056, N, -1.14437],
    "LogDebtPerPerson": [1.901388, 0, 0, 3.217484, 1.940321, 3.748808, -1.210203, -0.693147, -0.045758],
    "RevolvingLinesPerPerson": [1.666667, 4, 0, 0, 0, 4, 0.5, N, -1],
    "RealEstateLoansPerPerson": [1, 1, 0, 0, 1, 0, 0.25, N, 2],
    "YearsOfAgePerDependent": [9, 61, 60, 30, 22.5, 18, 4.25, N, 40],
    "LogMonthlyIncome": [3.30103, 0, 0, 3.69897, 3, 3.845718, 0, 3.635584, 0],
    "LogIncomePerPerson": [2.202418, 0, 0, 3.69897, 2.306853, 3.845718, -1.386294, 2.942437, 0],
    "LogIncomeAge": [-0.031175, -4.127134, -4.110874, 0.264983, -0.828641, 0.901279, -2.890372, N, -3.713572],
    "LogNumberOfTimesPastDue": [0.60206, 0, 0, 0, 0, 1.954243, 1, 0, 0],
    "LogNumberOfTimes90DaysLate": [0, 0, 0, 0, 0, 0, 1, 0, 0],
    "LogNumberOfTime3059DaysPastDueNotWorse": [0.30103, 0, 0, 0, 0, 1.954243, 0, 0, 0],
    "LogNumberOfTime6089DaysPastDueNotWorse": [0, 0, 0, 0, 0, 0, 0, 0, 0],
    "LogRatio90to3059DaysLate": [-0.30103, 0, 0, 0, 0, -1.954243, 1, 0, 0],
    "LogRatio90to6089DaysLate": [0, 0, 0, 0, 0, 0, 1, 0, 0],
    "AnyOpenCreditLinesOrLoans": [1, 1, 0, 0, 1, 1, 1, 0, 1],
    "LogNumberOfOpenCreditLinesAndLoans": [0.90309, 0.69897, 0, 0, 0.30103, 0.60206, 0.477121, 0, 0],
    "LogNumberOfOpenCreditLinesAndLoansPerPerson": [-0.195522, 0.69897, 0, 0, -0.392117, 0.60206, -0.909173, -0.693147, 0],
    "HasDependents": [1, 0, 0, 0, 1, 0, 1, 1, 0],
    "LogHouseholdSize": [1.098612, 0, 0, 0, 0.693147, 0, 1.386294, 0.693147, 0],
    "LogDebtRatio": [-0.30103, 0, 0, -0.481486, -0.366532, -0.09691, 0.176091, 0, -0.045758],
    "LogDebtPerDelinquency": [1.390562, 0, 0, 2.524337, 1.940321, -0.762052, -2.221804, N, -0.045758],
    "LogDebtPer90DaysLate": [2.306853, 0, 0, 3.217484, 2.633468, 3.748808, -2.221804, N, -0.045758],
    "LogUnknownIncomeDebtRatio": [-0.30103, 3.39794, 0, -0.481486, -0.366532, -0.09691, 0.176091, 0, -0.045758],
    "LogUnknownIncomeDebtRatioPerPerson": [-1.399642, 3.39794, 0, -0.481486, -1.059679, -0.09691, -1.210203, -0.693147, -0.045758],
    "LogUnknownIncomeDebtRatioPerLine": [-2.498255, 1.606181, 0, -0.481486, -1.465144, -1.706348, -1.210203, N, -0.738905],
    "LogUnknownIncomeDebtRatioPerRealEstateLine": [-1.687324, 2.704793, 0, -0.481486, -1.465144, -0.09691, -0.517056, N, -1.14437],
    "LogUnknownIncomeDebtRatioPerDelinquency": [-1.910468, 3.39794, 0, -1.174633, -1.059679, -4.60777, -2.221804, N, -0.045758],
    "LogUnknownIncomeDebtRatioPer90DaysLate": [-0.994177, 3.39794, 0, -0.481486, -0.366532, -0.09691, -2.221804, N, -0.045758],
    "LogNumberRealEstateLoansOrLines": [0.477121, 0, 0, 0, 0.30103, 0, 0, 0, 0.30103],
    "LowAge": [0, 0, 0, 0, 0, 0, 1, 0, 0],
    "Logage": [1, 1.643453, 1.633468, 1.113943, 1.447158, 0, N, N, 1.361728],
}


@pytest.fixture(scope="module")
def edge_lines(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("delivered") / "borrowers.csv"
    path.write_text(EDGE_CSV)
    return cf.read_delivered_csv(spark, str(path))


def test_csv_lines_type_by_position(spark, edge_lines):
    typed = cf.typed_borrowers(edge_lines)
    assert typed.columns == S.BORROWER_COLUMNS
    assert [f.dataType for f in typed.schema.fields] == [t for _, t in S.BORROWER_FIELDS]
    rows = typed.collect()
    assert len(rows) == 12  # the header line is dropped
    by_key = {r.rowno: r for r in rows}
    assert by_key[125000].MonthlyIncome is None  # '1e+05' is not an integer
    assert by_key[2].MonthlyIncome is None and by_key[2].NumberOfDependents is None
    assert None in by_key


def test_split_leaves_null_key_out(spark, edge_lines):
    train, holdout = SP.key_range_split(cf.typed_borrowers(edge_lines))
    assert train.count() == 10 and holdout.count() == 1
    halves = SP.label_halves(cf.typed_borrowers(edge_lines), cutoff=5)
    keys = {r.rowno: r.half for r in halves.collect()}
    assert None not in keys and keys[5] == "train" and keys[6] == "holdout"


def test_golden_feature_values(spark, edge_lines):
    feats = FE.with_features(cf.typed_borrowers(edge_lines), keep=["rowno"]).collect()
    got = {r.rowno: r for r in feats if r.rowno is not None}
    assert list(GOLDEN) == S.FEATURE_COLUMNS
    for name, values in GOLDEN.items():
        for key, want in enumerate(values, 1):
            value = got[key][name]
            if want is None:
                assert value is None, (key, name, value)
            else:
                assert value is not None and math.isclose(value, want, rel_tol=1e-6, abs_tol=1e-6), (key, name, value, want)


def test_feature_names_order_and_types(spark, edge_lines):
    df = FE.with_features(cf.typed_borrowers(edge_lines), keep=[S.ROW_KEY, S.LABEL])
    assert df.columns == [S.ROW_KEY, S.LABEL, *S.FEATURE_COLUMNS]
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert all(types[n] == S.FEATURE_TYPES[n] for n in S.FEATURE_COLUMNS)


def _lines(spark, rows):
    return spark.createDataFrame(rows, S.DELIVERED_SCHEMA)


def line(**fields):
    base = dict(zip(S.BORROWER_COLUMNS, ["1", "0", "0.5", "40", "0", "0.3", "5000", "4", "0", "1", "0", "1"]))
    base.update(fields)
    return tuple(base[c] for c in S.BORROWER_COLUMNS)


def test_field_rules(spark):
    rows = [
        line(rowno="1", age="12.0"), line(rowno="2", age=" 44"), line(rowno="3", age="-0"),
        line(rowno="4", MonthlyIncome="5,400"), line(rowno="5", MonthlyIncome="５０"),
        line(rowno="6", DebtRatio=" 0.25 "), line(rowno="7", DebtRatio="NaN"), line(rowno="8", DebtRatio="1e50"),
        line(rowno="9", SeriousDlqin2yrs="1.0"), line(rowno="10", age="na"), line(rowno="11", age="99999999999"),
        line(rowno="12", DebtRatio=".5"), line(rowno="13", DebtRatio="+2.5e-1"), line(rowno="rowno"),
    ]
    typed = {r.rowno: r for r in cf.typed_borrowers(_lines(spark, rows)).collect()}
    assert len(typed) == 13
    assert typed[1].age is None and typed[2].age is None and typed[3].age == 0
    assert typed[4].MonthlyIncome is None and typed[5].MonthlyIncome is None
    assert typed[6].DebtRatio == 0.25 and typed[7].DebtRatio is None and typed[8].DebtRatio is None
    assert typed[9].SeriousDlqin2yrs == 1.0 and typed[10].age is None and typed[11].age is None
    assert typed[12].DebtRatio == 0.5 and typed[13].DebtRatio == 0.25


def test_problems_and_reasons(spark):
    rows = [line(rowno="rowno"), line(rowno="NA", age="x"), line(rowno="7", SeriousDlqin2yrs=None), line(rowno="8")]
    problems = sorted(tuple(r) for r in cf.field_problems(_lines(spark, rows)).collect())
    assert problems == sorted([
        ("rowno", "rowno", "rowno", "header"),
        ("NA", "age", "x", "invalid"),
        ("NA", "rowno", None, "missing key"),
        ("7", "SeriousDlqin2yrs", None, "missing label"),
    ])
    assert [r.rowno for r in cf.clean_lines(_lines(spark, rows)).collect()] == [8]


def test_strict_mode_fails_on_a_bad_field(spark):
    lines = _lines(spark, [line(rowno="1"), line(rowno="2", age="12.0")])
    assert cf.typed_borrowers(lines, mode=cf.FAILFAST).where(F.col("rowno") == 1).count() == 1
    with pytest.raises(Exception, match="malformed age"):
        cf.typed_borrowers(lines, mode=cf.FAILFAST).collect()


def test_column_names_cleanup(spark):
    header = line(**{c: c for c in S.BORROWER_COLUMNS})
    header = tuple(v.replace("3059", "30-59").replace("6089", "60-89") for v in header)
    mapping = cf.delivered_names(_lines(spark, [header, header, line()])).orderBy("position").collect()
    assert [r.name for r in mapping] == S.BORROWER_COLUMNS
    assert mapping[4].delivered == "NumberOfTime30-59DaysPastDueNotWorse"
    renamed = cf.clean_column_names(spark.createDataFrame([(1,)], "`a-b` int"))
    assert renamed.columns == ["ab"]


def test_validation_writes_both_tables_and_fails_on_an_unreadable_file(spark, tmp_path):
    from creditlab.plans import validation as VA

    good = _lines(spark, [line(rowno="1"), line(rowno="2", age="x"), line(rowno="rowno")])
    problems = VA.validate_delivery(spark, good, str(tmp_path / "ok"))
    assert sorted(r.reason for r in problems.collect()) == ["header", "invalid"]
    assert [r.rowno for r in spark.read.parquet(str(tmp_path / "ok" / "borrowers")).collect()] == [1]
    bad = _lines(spark, [line(rowno="x", age="y")])
    with pytest.raises(ValueError, match="no delivered line parses"):
        VA.validate_delivery(spark, bad, str(tmp_path / "bad"))


def test_training_command_line_on_a_csv_delivery(spark, tmp_path):
    from creditlab.plans import training as TR

    path = tmp_path / "delivered.csv"
    path.write_text(EDGE_CSV)
    out = tmp_path / "run"
    TR.main([str(path), str(out), "--cutoff", "9", "--format", "csv", "--trees", "10"])
    summary = spark.read.parquet(str(out / "summary")).first()
    assert summary.training_rows == 9 and summary.trees == 10 and summary.holdout_rows == 2
    assert spark.read.parquet(str(out / "quarantine")).where(F.col("reason") == "header").count() == 1
