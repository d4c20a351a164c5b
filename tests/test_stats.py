"""Feature statistics against brute-force answers on made-up rows."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from creditlab.operators import profiles as P
from creditlab.operators import stats as ST


@pytest.fixture(scope="module")
def table():
    rng = random.Random(3)
    rows = []
    for i in range(400):
        a = rng.gauss(5000.0, 300.0)
        b = a * 0.001 + rng.random() if i % 9 else None
        c = 7.0  # constant
        d = float(i % 2) if i % 5 else None
        y = 1.0 if rng.random() < 0.2 else 0.0
        rows.append((a, b, c, d, y if i % 11 else None))
    return rows


def brute_corr(x, y):
    pairs = [(a, b) for a, b in zip(x, y) if a is not None and b is not None]
    if len(pairs) < 2:
        return len(pairs), None
    xs, ys = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
    if xs.min() == xs.max() or ys.min() == ys.max():
        return len(pairs), None
    return len(pairs), float(np.corrcoef(xs, ys)[0, 1])


def test_pair_correlations_match_brute_force(spark, table):
    cols = ["a", "b", "c", "d", "y"]
    df = spark.createDataFrame(table, ", ".join(f"{c} double" for c in cols)).repartition(3)
    got = {(r.slot_a, r.slot_b): (r.rows, r.correlation) for r in ST.pair_correlations(df, cols).collect()}
    assert len(got) == 10
    for i in range(5):
        for j in range(i + 1, 5):
            n, want = brute_corr([r[i] for r in table], [r[j] for r in table])
            assert got[(i, j)][0] == n
            if want is None:
                assert got[(i, j)][1] is None
            else:
                assert got[(i, j)][1] == pytest.approx(want, abs=1e-9)


def test_label_correlations_use_rows_with_both(spark, table):
    df = spark.createDataFrame(table, "a double, b double, c double, d double, y double")
    got = {r.feature: (r.rows, r.correlation) for r in ST.label_correlations(df, ["a", "b", "c", "d"], "y").collect()}
    for i, name in enumerate(["a", "b", "c", "d"]):
        n, want = brute_corr([r[i] for r in table], [r[4] for r in table])
        assert got[name][0] == n
        assert (got[name][1] is None) if want is None else got[name][1] == pytest.approx(want, abs=1e-9)


def test_degenerate_features(spark):
    rows = [(0.0, None, 1), (-0.0, 2.0, 1), (0.0, 3.0, 1)]
    df = spark.createDataFrame(rows, "x double, z double, k int")
    got = {r.feature: (r.nulls, r.distinct_values, r.constant) for r in
           ST.degenerate_features(df, ["x", "z", "k"]).collect()}
    assert got == {"x": (0, 1, True), "z": (1, 2, False), "k": (0, 1, True)}


def test_approx_quantiles_within_rank_error(spark):
    values = [float(v) for v in range(1, 5001)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    qs = [0.01, 0.5, 0.99]
    got = {r.q: r.value for r in P.approx_quantiles(df, ["v"], qs).collect()}
    for q in qs:
        rank = sum(1 for v in values if v <= got[q])
        assert abs(rank - q * len(values)) <= 0.001 * len(values) + 1


def test_approx_distinct_within_five_percent(spark):
    df = spark.createDataFrame([(i % 3000, float(i % 3000) * 0.5) for i in range(9000)], "k int, f double")
    got = {r.column: r.distinct_values for r in P.approx_distinct(df).collect()}
    assert all(abs(v - 3000) <= 0.05 * 3000 for v in got.values())


def test_flag_rates_skip_absent_values(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 0.0), (1, None)], "f int, SeriousDlqin2yrs double")
    rows = ST.flag_rates(df, ["f"]).collect()
    assert [(r.value, r.borrowers, r.delinquents, r.rate) for r in rows] == [(1, 2, 1, 0.5)]


def test_agrees_with_numpy_on_a_dense_table(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4))
    x[:, 1] += x[:, 0]
    df = spark.createDataFrame(pd.DataFrame(x, columns=list("pqrs")))
    got = {(r.slot_a, r.slot_b): r.correlation for r in ST.pair_correlations(df, list("pqrs")).collect()}
    want = np.corrcoef(x.T)
    for (i, j), v in got.items():
        assert math.isclose(v, want[i, j], abs_tol=1e-10)
