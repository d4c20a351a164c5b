"""Physical plans: the feature projection stays narrow and JVM-side, scans are pruned."""

from creditlab import schema as S
from creditlab.functions import features as FE
from creditlab.plans import borrower_reports as BR
from creditlab.sources import credit_file as cf


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_need_no_shuffle_and_no_python(spark, tmp_path):
    row = ("1", "0", "0.5", "40", "0", "0.3", "5000", "4", "0", "1", "0", "1")
    lines = spark.createDataFrame([row] * 50, S.DELIVERED_SCHEMA).repartition(4)
    lines.write.parquet(str(tmp_path / "lines"))
    typed = cf.typed_borrowers(spark.read.parquet(str(tmp_path / "lines")))
    plan = _plan(FE.with_features(typed, keep=[S.ROW_KEY]))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_reports_read_only_the_columns_they_use(spark, small_dir):
    plan = _plan(BR.delinquency_by_history(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan[scan.index("ReadSchema"):]
    for used in ["rowno", "SeriousDlqin2yrs", "NumberOfTime3059DaysPastDueNotWorse"]:
        assert used in read
    for unused in ["MonthlyIncome", "DebtRatio", "NumberOfDependents", "age:"]:
        assert unused not in read


def test_rates_aggregate_partially_before_the_shuffle(spark, small_dir):
    plan = _plan(BR.delinquency_by_age_band(spark, small_dir))
    assert plan.count("HashAggregate") >= 2

