"""Column operators on NULL, zero, negative and boundary values."""

import math

import pytest
from pyspark.sql import functions as F

from creditlab.functions import ops as O


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


def test_flags_never_null(spark, ansi):
    rows = [(None,), (0,), (1,), (96,), (-5,)]
    assert values(spark, rows, "x int", O.equals_flag("x", 0)) == [0, 1, 0, 0, 0]
    assert values(spark, rows, "x int", O.above_flag("x", 90)) == [0, 0, 0, 1, 0]
    assert values(spark, rows, "x int", O.below_flag("x", 0)) == [0, 0, 0, 0, 1]
    assert values(spark, rows, "x int", O.missing_indicator("x")) == [1, 0, 0, 0, 0]


def test_divisible_flag_counts_zero_and_negatives(spark, ansi):
    rows = [(0,), (-20,), (25,), (5000,)]
    assert values(spark, rows, "x int", O.divisible_flag("x", 10)) == [1, 1, 0, 1]


def test_ratios_never_raise(spark, ansi):
    rows = [(1, 0), (None, 0), (3, 2), (1, None), (4, -1)]
    assert values(spark, rows, "a int, b int", O.zero_safe_ratio("a", "b")) == [0.0, 0.0, 1.5, None, -4.0]
    assert values(spark, rows, "a int, b int", O.ratio("a", "b")) == [None, None, 1.5, None, -4.0]
    # a divisor of -1 makes 1 + b zero
    assert values(spark, rows, "a int, b int", O.smoothed_ratio("a", "b"))[-1] is None


def test_logs(spark, ansi):
    rows = [(None,), (0.0,), (-1.0,), (1.0,), (1000.0,), (-2.0,)]
    assert values(spark, rows, "x double", O.log10_or_zero("x")) == [0.0, 0.0, 0.0, 0.0, 3.0, 0.0]
    assert values(spark, rows, "x double", O.log10_or_null("x")) == [None, None, None, 0.0, 3.0, None]
    got = values(spark, rows, "x double", O.ln1p("x"))
    assert got[0] is None and got[2] is None and got[5] is None
    assert got[1] == 0.0 and math.isclose(got[3], math.log(2.0))


def test_outliers_keep_the_limit(spark, ansi):
    rows = [(None,), (1000.0,), (1000.5,), (0.5,)]
    clean = values(spark, rows, "u float", O.outlier_clean("u", 1000))
    moved = values(spark, rows, "u float", O.outlier_value("u", 1000))
    assert clean == [None, 1000.0, 0.0, 0.5]
    assert moved == [0.0, 0.0, 1000.5, 0.0]


def test_code_clean_and_totals(spark, ansi):
    rows = [(90, 1), (96, 2), (98, None), (2147483647, 1)]
    assert values(spark, rows, "a int, b int", O.code_clean("a", 90, 0)) == [90, 0, 0, 0]
    # overflow gives NULL rather than an error
    assert values(spark, rows, "a int, b int", O.total("a", "b")) == [91, 98, None, None]


def test_float_product_stays_single_precision(spark, ansi):
    rows = [(9120, 0.8)]
    got = values(spark, rows, "inc int, dr float", O.floored_log_product("inc", "dr"))
    assert got == [pytest.approx(math.log10(7296.0), abs=1e-12)]
    rest = values(spark, [(0.33, 5000)], "dr float, inc int", O.gated_remainder("dr", "inc", F.lit(False)))
    assert rest == [pytest.approx(3349.999756, abs=1e-5)]


def test_shifted_log_is_not_filled(spark, ansi):
    rows = [(17,), (18,), (27,), (None,)]
    assert values(spark, rows, "age int", O.shifted_log10("age", 17)) == [None, 0.0, 1.0, None]


def test_flag_combinations(spark, ansi):
    rows = [(1, 1, 1), (1, 0, 1), (0, 0, 0)]
    assert values(spark, rows, "a int, b int, c int", O.flag_product("a", "b")) == [1, 0, 0]
    # a sum, not a logical AND: a clean record scores 2
    assert values(spark, rows, "a int, b int, c int", O.flag_sum("c", O.flag_product("a", "b"))) == [2, 1, 0]
