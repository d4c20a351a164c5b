"""Value ranks, the points scorecard, decision reasons and retraining."""

import math

import pytest
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab import tables
from creditlab.functions import features as FE
from creditlab.operators import value_ranks as VR
from creditlab.plans import decision_reasons as DR
from creditlab.plans import scorecard as SC
from creditlab.plans import training as TR
from creditlab.sources import applications as A


@pytest.fixture(scope="module")
def borrowers(spark, small_dir):
    return tables.borrowers(spark, small_dir).persist()


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return TR.trained_model(spark, f"{small_dir}/credit_file.parquet", cutoff=1200)


def test_typical_value_is_the_lower_median(spark):
    rows = spark.createDataFrame([(1, 5), (1, None), (2, None), (9, None)], "a int, b int").withColumn("c", F.lit(None))
    assert VR.typical_values(VR.value_counts(rows, ["a", "b", "c"])) == {"a": 1.0, "b": 5.0}


def test_scorecard_matches_brute_force(spark, borrowers, tmp_path):
    card = SC.train_scorecard(spark, borrowers, str(tmp_path / "card"), cutoff=1200)
    got = {(r.predictor, r.bin): r for r in card.collect()}
    rows = [r for r in borrowers.collect() if r[S.LABEL] is not None and r.rowno is not None and r.rowno <= 1200]
    bad = sum(r[S.LABEL] == 1 for r in rows)
    seen = 0
    for p in S.PREDICTORS:
        known = [r[p] for r in rows if r[p] is not None]
        bins = {v: 1 + 10 * sum(k < v for k in known) // len(known) for v in set(known)}
        for b in {bins.get(r[p], 0) for r in rows}:
            inside = [r for r in rows if bins.get(r[p], 0) == b]
            worse = sum(r[S.LABEL] == 1 for r in inside)
            woe = math.log((len(inside) - worse + 0.5) / (len(rows) - bad + 0.5) / ((worse + 0.5) / (bad + 0.5)))
            found = got[p, b]
            assert (found.borrowers, found.delinquents) == (len(inside), worse) and math.isclose(found.woe, woe, abs_tol=1e-12)
            seen += 1
    assert seen == len(got)
    evaluation = spark.read.parquet(str(tmp_path / "card" / "evaluation")).first()
    assert evaluation.rows > 0 and evaluation.auc > 0.5


def test_scorecard_scores_applications_and_needs_no_rows(spark, borrowers, small_dir, tmp_path):
    card = SC.train_scorecard(spark, borrowers, str(tmp_path / "card"), cutoff=1200)
    scores = SC.score_with(card, tables.applications(spark, small_dir), [S.APPLICATION_ID])
    assert scores.where(F.col(SC.SCORE).isNull()).count() == 0 and scores.select(SC.SCORE).distinct().count() > 10
    assert SC.train_scorecard(spark, borrowers.limit(0), str(tmp_path / "none")).count() == 0


def test_reasons_match_one_by_one_scoring(spark, run, small_dir):
    apps = A.deduplicate(tables.applications(spark, small_dir)).orderBy(S.APPLICATION_ID).limit(40).persist()
    typical = {S.AGE: 52.0, S.INCOME: 5400.0, S.UTILIZATION: 0.25, S.LATE_90: 0.0, S.LATE_30_59: 0.0}
    score = {r[0]: r[1] for r in TR.score(run.model, apps, [S.APPLICATION_ID]).collect()}
    impacts = {i: [] for i in score}
    for place, p in enumerate(S.PREDICTORS):
        changed = apps.withColumn(p, F.lit(typical.get(p)).cast(apps.schema[p].dataType))
        for r in TR.score(run.model, changed, [S.APPLICATION_ID]).collect():
            if score[r[0]] - r[1] > 0:
                impacts[r[0]].append((r[1] - score[r[0]], place, p))
    want = [(i, k + 1, p, -change, score[i]) for i in score for k, (change, _, p) in enumerate(sorted(impacts[i])[:4])]
    assert sorted(tuple(r) for r in DR.decision_reasons(run.model, apps.union(apps), typical).collect()) == sorted(want)


def test_only_features_of_the_changed_predictor_are_derived_again(spark, small_dir):
    apps = A.deduplicate(tables.applications(spark, small_dir)).limit(50).persist()
    changes = {S.AGE: F.lit(52), S.INCOME: F.lit(None).cast("int")}
    rows, (plain, *versions) = FE.with_changed_features(apps, changes, [S.APPLICATION_ID])
    assert plain == S.FEATURE_COLUMNS and 81 < len(rows.columns) < 81 + 40
    for names, changed in zip([plain, *versions], [apps, *(apps.withColumn(p, v) for p, v in changes.items())]):
        want = FE.with_features(changed, keep=[S.APPLICATION_ID]).collect()
        assert sorted(map(str, map(tuple, rows.select(S.APPLICATION_ID, *names).collect()))) == sorted(map(str, map(tuple, want)))
