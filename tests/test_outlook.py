"""Calibrated scores, stressed incomes and forecasts, against plain versions of the same rules."""

import datetime
import math
from collections import defaultdict

import pytest

from creditlab import schema as S
from creditlab import tables
from creditlab.plans import application_scoring as AS
from creditlab.plans import calibration, outlook
from creditlab.plans import training as TR


def test_calibration_is_the_nearest_rising_curve(spark):
    # made-up scores with labels: 0.3 and 0.4 are out of order and share one value
    rows = [(0.1, 0.0), (0.1, 0.0), (0.3, 1.0), (0.4, 0.0), (0.8, 1.0)]
    model = calibration.fit_calibration(spark.createDataFrame(rows, f"{TR.PROBABILITY} double, {S.LABEL} double"))
    scores = spark.createDataFrame([(p,) for p in (0.0, 0.1, 0.2, 0.35, 0.6, 0.9)], f"{TR.PROBABILITY} double")
    got = {r.probability: r.calibrated for r in calibration.calibrate(scores, model).collect()}
    assert got == pytest.approx({0.0: 0.0, 0.1: 0.0, 0.2: 0.25, 0.35: 0.5, 0.6: 0.75, 0.9: 1.0})
    nothing = calibration.fit_calibration(spark.createDataFrame([], f"{TR.PROBABILITY} double, {S.LABEL} double"))
    assert nothing is None and calibration.calibrate(scores, nothing).first().calibrated is None


def test_calibrated_scores_add_up_to_the_delinquents(spark, small_dir, tmp_path):
    rows = {r.application_id: r for r in calibration.score_calibration_job(spark, small_dir, 1200, str(tmp_path / "out")).collect()}
    labels = {r.application_id: r[S.LABEL] for r in AS.A.latest_labels(tables.outcomes(spark, small_dir)).collect() if r.application_id in rows}
    assert sum(rows[i].calibrated for i in labels) == pytest.approx(sum(labels.values()))
    ordered = sorted(rows.values(), key=lambda r: r.probability)
    assert all(a.calibrated <= b.calibrated + 1e-12 for a, b in zip(ordered, ordered[1:]))
    assert calibration.IsotonicRegressionModel.load(str(tmp_path / "out" / "calibration")).boundaries


def test_income_stress_leaves_others_alone(spark, small_dir):
    rows = {r.shock: r for r in outlook.income_stress_test(spark, small_dir, cutoff=1200).collect()}
    scores = AS.scored_applications(spark, small_dir, 1200).collect()
    earning = AS.A.deduplicate(tables.applications(spark, small_dir)).where(f"{S.INCOME} > 0").count()
    assert sorted(rows) == [0, 10, 20, 30] and {r.applications for r in rows.values()} == {len(scores)}
    assert (rows[0].raised, rows[0].lowered) == (0, 0)
    assert rows[0].expected_delinquents == pytest.approx(sum(r.probability for r in scores))
    assert all(0 < r.raised + r.lowered <= earning for shock, r in rows.items() if shock)


@pytest.mark.parametrize("as_of", [outlook.AS_OF, datetime.date(2026, 9, 15)])
def test_forecast_matches_a_plain_version(spark, small_dir, as_of):
    number = lambda t: 12 * t.year + t.month
    month = {r.application_id: number(r.submitted_at) for r in tables.applications(spark, small_dir).collect()}
    records = defaultdict(dict)
    for r in tables.outcomes(spark, small_dir).collect():
        if r[S.LABEL] is not None and r.application_id in month:
            records[r.application_id][r.recorded_at] = r[S.LABEL]

    def delinquents(m, age):
        latest = [max((t, v) for t, v in known.items() if number(t) <= m + age)[1] for i, known in records.items()
                  if month[i] == m and any(number(t) <= m + age for t in known)]
        return int(sum(latest))

    ages = {m: number(as_of) - m - 1 for m in set(month.values()) if number(as_of) > m}
    horizon = max(ages.values())
    want = {}
    for m, age in ages.items():
        forecast = delinquents(m, age)
        for a in range(age, horizon):
            older = [o for o in ages if ages[o] > a]
            before = sum(delinquents(o, a) for o in older)
            forecast *= sum(delinquents(o, a + 1) for o in older) / before if before else 1
        want[m] = (age, delinquents(m, age), forecast, delinquents(m, horizon))
    got = {number(r.month): (r.age, r.known, r.forecast, r.actual) for r in outlook.delinquency_forecast(spark, small_dir, as_of).collect()}
    assert got.keys() == want.keys()
    assert all(g[:2] == w[:2] and g[3] == w[3] and math.isclose(g[2], w[2], rel_tol=1e-9) for g, w in ((got[m], want[m]) for m in want))
