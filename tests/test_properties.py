"""Properties over generated delivered lines: rows kept, flags 0/1, halves partition the keys."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab.functions import features as FE
from creditlab.operators import split as SP
from creditlab.sources import credit_file as cf

# made-up field values: numbers, codes, edge values and malformed text
FIELD = st.one_of(
    st.none(),
    st.sampled_from(["NA", "na", "", " 7", "12.0", "1e+05", "5,400", "96", "98", "90", "0", "-1", "1000", "0.33"]),
    st.integers(min_value=-5, max_value=200).map(str),
    st.floats(min_value=-2, max_value=5000, allow_nan=False).map(lambda v: f"{v:.4f}"),
)
LINE = st.tuples(st.integers(min_value=1, max_value=40).map(str), *[FIELD] * 11)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=1, max_size=30))
def test_feature_properties(spark, lines):
    df = spark.createDataFrame(lines, S.DELIVERED_SCHEMA)
    typed = cf.typed_borrowers(df)
    feats = FE.with_features(typed, keep=[S.ROW_KEY])
    assert feats.count() == len(lines)
    flag_ok = F.lit(True)
    for name in S.FLAG_FEATURES:
        flag_ok = flag_ok & F.col(name).isin(0, 1)
    assert feats.where(~flag_ok).count() == 0
    assert feats.where(~F.col("NeverPastDue").isin(0, 1, 2)).count() == 0
    train, holdout = SP.key_range_split(typed, cutoff=20)
    train_keys = {r[0] for r in train.select(S.ROW_KEY).collect()}
    holdout_keys = {r[0] for r in holdout.select(S.ROW_KEY).collect()}
    all_keys = {r[0] for r in typed.where(F.col(S.ROW_KEY).isNotNull()).select(S.ROW_KEY).collect()}
    assert not (train_keys & holdout_keys)
    assert train_keys | holdout_keys == all_keys
