"""Reports over scored applications and the scored holdout, against plain Python over the score tables."""

from collections import defaultdict
from statistics import mean

import pytest

from creditlab import schema as S
from creditlab import tables
from creditlab.plans import application_scoring as AS
from creditlab.plans import feature_reports as FR
from creditlab.sources import applications as A

CUTOFF = 1200


@pytest.fixture(scope="module")
def scores(spark, small_dir):
    labels = {r.application_id: r[S.LABEL] for r in A.latest_labels(tables.outcomes(spark, small_dir)).collect()}
    return [(r, labels.get(r.application_id)) for r in AS.scored_applications(spark, small_dir, CUTOFF).collect()]


def grouped(rows, key):
    found = defaultdict(list)
    for row in rows:
        found[key(row)].append(row)
    return found


def test_scores_by_branch_and_month(spark, small_dir, scores):
    branch = grouped([r for r, _ in scores], lambda r: r.branch_code and r.branch_code.strip().upper())
    month = grouped([r for r, _ in scores], lambda r: r.submitted_at.date().replace(day=1))
    for want, report, key in ((branch, AS.application_score_summary_by_branch, "branch"), (month, AS.score_drift_by_month, "month")):
        got = {r[key]: r for r in report(spark, small_dir, CUTOFF).collect()}
        assert got.keys() == want.keys()
        for name, rows in want.items():
            assert got[name].applications == len(rows) and got[name].flagged == sum(r.prediction for r in rows)
            assert got[name].mean_probability == pytest.approx(mean(r.probability for r in rows))


def test_score_bands_and_outcomes(spark, small_dir, scores):
    labelled = sorted(((r.probability, r.application_id, y) for r, y in scores if y is not None))
    bands = grouped(enumerate(labelled), lambda row: row[0] * 10 // len(labelled) + 1)
    got = {r.band: tuple(r)[1:] for r in AS.score_band_outcome_rates(spark, small_dir, CUTOFF).collect()}
    want = {band: [row for _, row in rows] for band, rows in bands.items()}
    assert got == {band: (len(rows), sum(y for *_, y in rows), pytest.approx(mean(y for *_, y in rows)), rows[0][0], rows[-1][0])
                   for band, rows in want.items()}


def test_outcome_evaluation_counts_ties_half(spark, small_dir, scores):
    months = grouped([(r, y) for r, y in scores if y is not None], lambda row: row[0].submitted_at.date().replace(day=1))
    got = {r.month: r for r in AS.scored_outcome_evaluation(spark, small_dir, CUTOFF).collect()}
    assert got.keys() == months.keys()
    for month, rows in months.items():
        ones, zeros = ([r.probability for r, y in rows if y == k] for k in (1, 0))
        wins = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
        assert (got[month].applications, got[month].positives) == (len(rows), len(ones))
        assert got[month].auc == (pytest.approx(wins / len(ones) / len(zeros)) if ones and zeros else None)


def test_outcomes_are_joined_to_scores_once(spark, small_dir):
    for report in (AS.scored_outcome_evaluation, AS.score_band_outcome_rates):
        files = report(spark, small_dir, CUTOFF).inputFiles()
        assert files and all("/scored-outcomes-" in f for f in files)


def test_feature_quantiles_lie_near_their_rank(spark, small_dir):
    table = FR.training_feature_table(spark, small_dir, CUTOFF).toPandas()
    rows = FR.feature_quantiles_approx(spark, small_dir, CUTOFF).collect()
    assert len(rows) == len(S.FEATURE_COLUMNS) * len(FR.FEATURE_QUANTILES)
    for r in rows:
        values = table[r.feature].dropna().astype(float)
        below, upto = (values < r.value).sum(), (values <= r.value).sum()
        assert upto > below and below - 1 <= r.q * len(values) <= upto + 1, (r, below, upto)
