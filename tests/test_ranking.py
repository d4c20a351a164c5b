"""Exact AUC, KS and equal-size bands against brute-force answers on made-up rows."""

import itertools
import random

import pytest

from pyspark.sql import functions as F

from creditlab.operators import ranking as RK


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def brute_ks(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    return max(abs(sum(p <= t for p in pos) / len(pos) - sum(n <= t for n in neg) / len(neg))
               for t in {s for s, _ in rows})


@pytest.fixture(scope="module")
def scored_rows():
    rng = random.Random(7)
    # made-up scores with many ties, NULL labels and one group lacking positives
    rows = []
    for i in range(600):
        g = "a" if i % 3 else ("b" if i % 2 else None)
        score = round(rng.random(), 1)
        label = 1 if rng.random() < score else 0
        rows.append((i, g, score, label if i % 37 else None))
    rows += [(1000 + i, "c", 0.5, 0) for i in range(5)]
    return rows


def test_auc_per_group(spark, scored_rows):
    df = spark.createDataFrame(scored_rows, "id int, g string, score double, label int")
    got = {r.g: (r.rows, r.positives, r.auc) for r in RK.auc(df, "score", "label", ["g"]).collect()}
    for g in {r[1] for r in scored_rows}:
        rows = [(s, y) for _, gg, s, y in scored_rows if gg == g and y is not None]
        want = brute_auc(rows)
        assert got[g][0] == len(rows) and got[g][1] == sum(y for _, y in rows)
        assert (got[g][2] is None) if want is None else got[g][2] == pytest.approx(want, abs=1e-12)


def test_auc_and_ks_overall(spark, scored_rows):
    df = spark.createDataFrame(scored_rows, "id int, g string, score double, label int")
    rows = [(s, y) for _, _, s, y in scored_rows if y is not None]
    assert RK.auc(df, "score", "label").first().auc == pytest.approx(brute_auc(rows), abs=1e-12)
    assert RK.ks_statistic(df, "score", "label").first().ks == pytest.approx(brute_ks(rows), abs=1e-12)


def test_ks_and_auc_without_both_labels(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0)], "score double, label int")
    assert RK.ks_statistic(df, "score", "label").first().ks is None
    assert RK.auc(df, "score", "label").first().auc is None


def test_equal_size_bands(spark, scored_rows):
    df = spark.createDataFrame(scored_rows, "id int, g string, score double, label int")
    banded = RK.equal_size_bands(df, ["score", "id"], bands=10).collect()
    sizes = {}
    for r in banded:
        sizes[r.band] = sizes.get(r.band, 0) + 1
    assert sorted(sizes) == list(range(1, 11))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    ordered = sorted(banded, key=lambda r: (r.score, r.id))
    assert [r.band for r in ordered] == sorted(r.band for r in ordered)


def test_running_totals_match_cumsum(spark):
    rows = [(i, i % 4, float(i % 7)) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, g int, v double")
    got = {(r.g, r.k): (r.v_cum, r.v_total) for r in RK.running_totals(df, ["k"], ["v"], ["g"], 5).collect()}
    for g in range(4):
        acc = 0.0
        members = [r for r in rows if r[1] == g]
        for k, _, v in members:
            acc += v
            assert got[(g, k)] == (acc, sum(m[2] for m in members))


def test_running_totals_stay_exact_when_nothing_is_reused(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ones = spark.range(200_000).select(F.xxhash64("id").alias("k"), F.lit(1).alias("one"))
        got = RK.running_totals(ones, ["k"], ["one"], partitions=16)
        assert got.agg(F.max("one_cum"), F.countDistinct("one_cum"), F.min("one_total")).first() == (200_000.0, 200_000, 200_000.0)
        assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_running_totals_of_negative_values(spark):
    df = spark.createDataFrame([(i, float(-i)) for i in range(50)], "k int, v double")
    got = {r.k: r.v_cum for r in RK.running_totals(df, ["k"], ["v"], partitions=6).collect()}
    assert got == {i: float(-sum(range(i + 1))) for i in range(50)}


def test_counted_bands_split_repeated_keys_by_number(spark):
    counts = {1: 3, 2: 40, 3: 1, 5: 9, 8: 0}  # made-up keys and how often each occurs
    got = RK.counted_bands(spark.createDataFrame(list(counts.items()), "k int, rows long"), ["k"], bands=10).collect()
    keys = [k for k, n in counts.items() for _ in range(n)]
    want = {}
    for place, k in enumerate(keys):
        band = place * 10 // len(keys) + 1
        want[k, band] = want.get((k, band), 0) + 1
    assert {(r.k, r.band): r.rows for r in got} == want
