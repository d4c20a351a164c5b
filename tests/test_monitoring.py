"""Population stability of features against a brute-force computation."""

import math

import numpy as np
from pyspark.sql import functions as F

from creditlab import tables
from creditlab.functions import features as FE
from creditlab.plans import monitoring as MO
from creditlab.plans.feature_reports import training_feature_table
from creditlab.sources import applications as A


def test_psi_matches_brute_force(spark, small_dir, monkeypatch):
    seen = {}
    original = MO.psi_edges

    def keep_edges(train, bins=MO.PSI_BINS):
        df = original(train, bins)
        seen["edges"] = {r.slot: np.array(r.edges) for r in df.collect()}
        return df

    monkeypatch.setattr(MO, "psi_edges", keep_edges)
    rows = MO.feature_psi_by_month(spark, small_dir).collect()
    assert len({(r.month, r.slot) for r in rows}) == len(rows)
    train = training_feature_table(spark, small_dir).toPandas()
    apps = FE.with_features(
        A.deduplicate(tables.applications(spark, small_dir)).withColumn("month", A.utc_month(F.col("submitted_at"))),
        keep=["month"]).toPandas()
    for slot, name in [(8, "LogDebt"), (16, "DisposableIncome"), (79, "Logage"), (34, "Weird0999Utilization")]:
        edges = seen["edges"][slot]

        def bin_of(v):
            return -1 if v is None or (isinstance(v, float) and math.isnan(v)) else int((v > edges).sum())

        t = train[name].map(bin_of).value_counts(normalize=True)
        for month, group in apps.groupby("month"):
            a = group[name].map(bin_of).value_counts(normalize=True)
            want = sum((max(a.get(k, 0), 1e-6) - max(t.get(k, 0), 1e-6))
                       * math.log(max(a.get(k, 0), 1e-6) / max(t.get(k, 0), 1e-6)) for k in set(a.index) | set(t.index))
            got = [r.psi for r in rows if r.slot == slot and r.month == month][0]
            assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12), (name, month, got, want)


def test_branch_score_skew_matches_brute_force(spark, small_dir):
    from creditlab.plans import application_scoring as AS

    report = {r.branch: r for r in MO.branch_score_skew_report(spark, small_dir, cutoff=1200).collect()}
    scores = sorted((r.probability, r.application_id, r.branch_code)
                    for r in AS.scored_applications(spark, small_dir, cutoff=1200).collect())
    n = len(scores)
    per = {}
    for i, (_, _, code) in enumerate(scores):
        branch = None if code is None else code.strip().upper()
        per.setdefault(branch, []).append(i * 10 // n + 1)
    assert set(report) == set(per)
    for branch, bands in list(per.items())[:40]:
        shares = [bands.count(b) / len(bands) for b in range(1, 11)]
        psi = sum((max(s, 1e-6) - 0.1) * math.log(max(s, 1e-6) / 0.1) for s in shares)
        assert report[branch].applications == len(bands)
        assert math.isclose(report[branch].top_share, shares[9], abs_tol=1e-12)
        assert math.isclose(report[branch].psi, psi, rel_tol=1e-9, abs_tol=1e-9)


def test_branch_outcome_calibration_matches_brute_force(spark, small_dir):
    from creditlab.plans import application_scoring as AS
    from creditlab.plans import application_reports as AR

    got = {r.branch: r for r in AS.branch_outcome_calibration(spark, small_dir, cutoff=1200).collect()}
    labels = {r.application_id: r.SeriousDlqin2yrs for r in AR.latest_labels(spark, small_dir).collect()}
    per = {}
    for r in AS.scored_applications(spark, small_dir, cutoff=1200).collect():
        if r.application_id in labels:
            branch = None if r.branch_code is None else r.branch_code.strip().upper()
            per.setdefault(branch, []).append((r.probability, labels[r.application_id]))
    assert set(got) == set(per)
    for branch, pairs in per.items():
        mean_p = sum(p for p, _ in pairs) / len(pairs)
        rate = sum(1 for _, y in pairs if y == 1.0) / len(pairs)
        assert got[branch].applications == len(pairs)
        assert math.isclose(got[branch].mean_probability, mean_p, rel_tol=1e-9)
        assert math.isclose(got[branch].gap, rate - mean_p, rel_tol=1e-9, abs_tol=1e-12)
