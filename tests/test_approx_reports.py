"""Approximate reports stay within their stated error of exact answers computed in DuckDB."""

import duckdb
import pytest

from creditlab.plans import application_reports as AR
from creditlab.plans import borrower_reports as BR


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in ["credit_file", "loan_applications"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    con.sql(f"CREATE VIEW typed AS {BR.TYPED_CREDIT_FILE_SQL}")
    return con


def _rank_ok(con, relation, column, value, q, tolerance):
    n, below, at_or_below = con.sql(
        f"SELECT count({column}), count(*) FILTER (WHERE {column} < {value}), "
        f"count(*) FILTER (WHERE {column} <= {value}) FROM {relation}").fetchall()[0]
    target = q * n
    return below - tolerance * n - 1 <= target <= at_or_below + tolerance * n + 1


def test_predictor_quantiles(spark, small_dir, duck):
    rows = BR.predictor_quantiles_approx(spark, small_dir).collect()
    assert len(rows) == 10 * 7
    for r in rows:
        assert r.value is not None
        assert _rank_ok(duck, "typed", r.column, r.value, r.q, 0.001), r


def test_distinct_values(spark, small_dir, duck):
    for r in BR.distinct_values_approx(spark, small_dir).collect():
        exact = duck.sql(f"SELECT count(DISTINCT CAST({r.column} AS DOUBLE) + 0e0) FROM typed").fetchall()[0][0]
        assert abs(r.distinct_values - exact) <= 0.05 * exact + 1, (r, exact)


def test_income_median_by_age_band(spark, small_dir, duck):
    for r in BR.income_median_by_age_band_approx(spark, small_dir).collect():
        band = "age IS NULL" if r.age_band is None else f"floor(age / 10) * 10 = {r.age_band}"
        rel = f"(SELECT MonthlyIncome FROM typed WHERE MonthlyIncome IS NOT NULL AND {band})"
        assert duck.sql(f"SELECT count(*) FROM {rel}").fetchall()[0][0] == r.incomes
        assert _rank_ok(duck, rel, "MonthlyIncome", r.median, 0.5, 0.01)
        assert _rank_ok(duck, rel, "MonthlyIncome", r.p75, 0.75, 0.01)


def test_income_quantiles_by_branch(spark, small_dir, duck):
    rows = AR.income_quantiles_by_branch_approx(spark, small_dir).collect()
    assert rows
    for r in rows[:50]:
        cond = "branch_code IS NULL" if r.branch is None else f"upper(trim(branch_code)) = '{r.branch}'"
        rel = (f"(SELECT any_value(MonthlyIncome) AS MonthlyIncome FROM loan_applications WHERE {cond} "
               f"GROUP BY application_id HAVING any_value(MonthlyIncome) IS NOT NULL)")
        assert duck.sql(f"SELECT count(*) FROM {rel}").fetchall()[0][0] == r.incomes
        assert _rank_ok(duck, rel, "MonthlyIncome", r.median, 0.5, 0.01)
        assert _rank_ok(duck, rel, "MonthlyIncome", r.p90, 0.9, 0.01)
