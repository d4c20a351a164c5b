"""De-duplication and the outcome label table."""

import datetime

from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab.plans import application_reports as AR
from creditlab.sources import applications as A

T0 = datetime.datetime(2026, 1, 1, 12, 0)


def outcomes(spark, rows):
    return spark.createDataFrame(rows, S.OUTCOME_SCHEMA)


def day(n):
    return T0 + datetime.timedelta(days=n)


def test_latest_label_wins_and_nulls_are_ignored(spark):
    # made-up outcome records: a correction, a copy, a NULL label and a lone record
    rows = [(1, day(0), 0.0), (1, day(5), 1.0), (1, day(5), 1.0), (2, day(1), None), (3, day(2), 0.0)]
    got = {r.application_id: (r.SeriousDlqin2yrs, r.records) for r in A.latest_labels(outcomes(spark, rows)).collect()}
    assert got == {1: (1.0, 2), 3: (0.0, 1)}


def test_label_merges_are_idempotent_and_order_free(spark, tmp_path):
    a = outcomes(spark, [(1, day(0), 0.0), (2, day(1), 1.0)])
    b = outcomes(spark, [(1, day(3), 1.0), (3, day(2), 0.0), (2, day(1), 1.0)])

    def table(batches, name):
        out = None
        for v, batch in enumerate(batches):
            out = AR.merge_outcome_batch(spark, batch, str(tmp_path / name), v)
        return sorted(tuple(r) for r in out.collect())

    ab = table([a, b], "ab")
    assert ab == table([b, a], "ba") == table([a, b, b, a], "abba")
    assert [r[2] for r in ab] == [1.0, 1.0, 0.0]


def test_merges_write_only_the_parts_they_touch(spark, tmp_path):
    table = tmp_path / "labels"
    AR.merge_outcome_batch(spark, outcomes(spark, [(i, day(0), 0.0) for i in range(60)]), str(table), 0, buckets=16)
    got = AR.merge_outcome_batch(spark, outcomes(spark, [(7, day(1), 1.0)]), str(table), 1, buckets=16)
    assert sum(r[S.LABEL] for r in got.collect()) == 1 and got.count() == 60
    written = [len(list((table / "history" / f"version={v}").glob("bucket=*"))) for v in (0, 1)]
    assert written[0] > 10 and written[1] == 1
    nothing = AR.merge_outcome_batch(spark, outcomes(spark, [(7, day(2), None)]), str(table), 2, buckets=16)
    assert sorted(map(tuple, nothing.collect())) == sorted(map(tuple, got.collect()))


def test_dedup_keeps_values_and_counts_copies(spark):
    row = (7, " br-0001 ", T0, day(1), 0.5, 40, 0, 0.3, 5000, 4, 0, 1, 0, 1)
    df = spark.createDataFrame([row, row, (8, None, T0, T0, *row[4:])], S.APPLICATION_SCHEMA)
    got = {r.application_id: r for r in A.deduplicate(df, with_copies=True).collect()}
    assert got[7].copies == 2 and got[7].branch_code == " br-0001 " and got[8].copies == 1
    branches = df.select(A.branch().alias("b")).distinct().collect()
    assert {r.b for r in branches} == {"BR-0001", None}


def test_utc_date_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = spark.createDataFrame([(1,)], "x int").select(
            F.to_timestamp(F.lit("2026-01-02 03:00:00+00:00")).alias("t"))
        assert ts.select(A.utc_date(F.col("t"))).first()[0] == datetime.date(2026, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_missing_utilization_has_no_band(spark):
    from pyspark.sql import functions as F

    from creditlab.operators.rates import utilization_band

    rows = spark.createDataFrame([(None,), (0.25,), (7.0,)], "u float")  # made-up values
    assert [r[0] for r in rows.select(utilization_band(F.col("u"))).collect()] == [None, 2, 20]
