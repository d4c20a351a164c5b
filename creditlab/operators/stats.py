"""Statistics over the feature table: flag rates, correlations, degenerate slots.

All of these reduce the feature table to a handful of numbers per feature (or
per pair of features) with one distributed pass: either a single global
aggregation, or per-task partial sums that are merged by a small shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab.operators.profiles import rows_of, count_if


def flag_rates(df: DataFrame, flags: list[str] = S.FLAG_FEATURES, label: str = S.LABEL) -> DataFrame:
    """Per 0/1 flag and value that occurs: rows, label-1 rows and their share.

    One pass of conditional counts (four per flag) instead of exploding every
    row into one record per flag.  Rows with a NULL label are left out.
    """
    labelled = df.where(F.col(label).isNotNull())
    bad = F.col(label) == F.lit(1)
    aggs, structs = [], []
    for i, name in enumerate(flags):
        for v in (0, 1):
            is_v = F.col(name) == F.lit(v)
            aggs += [count_if(is_v).alias(f"__b{i}_{v}"), count_if(is_v & bad).alias(f"__d{i}_{v}")]
            structs.append(F.struct(
                F.lit(name).alias("feature"), F.lit(v).alias("value"),
                F.col(f"__b{i}_{v}").alias("borrowers"), F.col(f"__d{i}_{v}").alias("delinquents"),
            ))
    return (
        rows_of(labelled.agg(*aggs), structs)
        .where(F.col("borrowers") > 0)
        .withColumn("rate", F.col("delinquents") / F.col("borrowers"))
    )


def _pair_sums_of_task(batches, shift: np.ndarray):
    """Per-task sums of every pair of columns, less ``shift``, over the rows where both are set."""
    k = len(shift)
    n, sa, saa, sab = np.zeros((4, k, k))
    lo, hi = np.full((k, k), np.inf), np.full((k, k), -np.inf)
    for pdf in batches:
        x = pdf.to_numpy(dtype=float, na_value=np.nan)
        m = ~np.isnan(x)
        xs = np.where(m, x - shift, 0.0)
        mf = m.astype(float)
        n += mf.T @ mf                  # [a, b]: rows where both a and b are set
        sa += xs.T @ mf                 # [a, b]: sum of a over those rows
        saa += (xs * xs).T @ mf         # [a, b]: sum of a squared over those rows
        sab += xs.T @ xs                # [a, b]: sum of a times b
        pos = np.where(m, x, np.inf)
        neg = np.where(m, x, -np.inf)
        for b in range(k):
            # smallest and largest value of every column a over the rows where column b is set
            rows = slice(None) if m[:, b].all() else m[:, b]
            lo[:, b] = np.fmin(lo[:, b], pos[rows].min(axis=0, initial=np.inf))
            hi[:, b] = np.fmax(hi[:, b], neg[rows].max(axis=0, initial=-np.inf))
    a, b = np.triu_indices(k, 1)
    yield pd.DataFrame({
        "slot_a": a.astype("int32"), "slot_b": b.astype("int32"), "n": n[a, b], "sum_a": sa[a, b], "sum_b": sa[b, a],
        "sum_aa": saa[a, b], "sum_bb": saa[b, a], "sum_ab": sab[a, b],
        "lo_a": lo[a, b], "hi_a": hi[a, b], "lo_b": lo[b, a], "hi_b": hi[b, a],
    })


PAIR_SUMS = ["n", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"]
PAIR_SUMS_SCHEMA = "slot_a int, slot_b int, " + ", ".join(f"{c} double" for c in [*PAIR_SUMS, "lo_a", "hi_a", "lo_b", "hi_b"])
#: Rows whose means the sums are taken around.
SHIFT_ROWS = 1000


def pair_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every pair of columns (slot_a < slot_b), pairwise complete.

    One pass over the rows: each task folds its rows into sums per pair with
    matrix products, and Spark adds up one record per pair and task.  All tasks
    take the sums around the same values near the means, so no digits are lost.
    NULL where a side is constant over the shared rows or fewer than two rows
    are shared.
    """
    k = len(columns)
    x = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)])
    means = x.limit(SHIFT_ROWS).agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in x.columns]).first()
    shift = np.array(means, dtype=float)
    pair = ["slot_a", "slot_b"]
    total = x.mapInPandas(lambda batches: _pair_sums_of_task(batches, shift), PAIR_SUMS_SCHEMA).groupBy(*pair).agg(
        *[F.sum(c).alias(c) for c in PAIR_SUMS], (F.min("lo_a") < F.max("hi_a")).alias("varies_a"), (F.min("lo_b") < F.max("hi_b")).alias("varies_b"))
    n, sum_a, sum_b = F.col("n"), F.col("sum_a"), F.col("sum_b")
    around = total.where(n > 0).select(*pair, "n", "varies_a", "varies_b", (F.col("sum_aa") - sum_a * sum_a / n).alias("aa"),
                                       (F.col("sum_bb") - sum_b * sum_b / n).alias("bb"), (F.col("sum_ab") - sum_a * sum_b / n).alias("ab"))
    every_pair = df.sparkSession.createDataFrame([(a, b) for a in range(k) for b in range(a + 1, k)], "slot_a int, slot_b int")
    return every_pair.join(around, pair, "left").select(
        *pair, F.coalesce("n", F.lit(0)).cast("long").alias("rows"), _correlation("ab", "aa", "bb", F.col("varies_a") & F.col("varies_b")).alias("correlation"))


def _correlation(together: str, left: str, right: str, varies: Column) -> Column:
    """The covariance over both spreads, from -1 to 1; NULL unless both sides vary."""
    value = F.try_divide(F.col(together), F.sqrt(F.col(left) * F.col(right)))
    return F.when(varies & (F.col(left) > 0) & (F.col(right) > 0), F.least(F.greatest(value, F.lit(-1.0)), F.lit(1.0)))


def correlation_matrix(df: DataFrame, features: list[str] = S.FEATURE_COLUMNS) -> DataFrame:
    """Pairwise Pearson correlations between the features (slot_a < slot_b)."""
    return pair_correlations(df, features)


def label_correlations(df: DataFrame, features: list[str] = S.FEATURE_COLUMNS,
                       label: str = S.LABEL) -> DataFrame:
    """Pearson correlation of each feature with the label over rows where both are set.

    Built-in moments in one global aggregation.  NULL when either side is
    constant over the shared rows or fewer than two rows are shared.
    """
    aggs, structs = [], []
    for i, name in enumerate(features):
        x, y = F.col(name).cast("double"), F.col(label).cast("double")
        both = x.isNotNull() & y.isNotNull()
        x, y = F.when(both, x), F.when(both, y)
        aggs += [F.count(x).alias(f"__n{i}"), F.covar_pop(x, y).alias(f"__xy{i}"), F.var_pop(x).alias(f"__xx{i}"), F.var_pop(y).alias(f"__yy{i}")]
        structs.append(F.struct(F.lit(i).alias("slot"), F.lit(name).alias("feature"), F.col(f"__n{i}").alias("rows"),
                                _correlation(f"__xy{i}", f"__xx{i}", f"__yy{i}", F.col(f"__n{i}") >= 2).alias("correlation")))
    return rows_of(df.agg(*aggs), structs)


def degenerate_features(df: DataFrame, features: list[str] = S.FEATURE_COLUMNS) -> DataFrame:
    """Per slot: NULL count, exact distinct non-NULL values and whether it is constant.

    Distinct values come from grouping (slot, value) pairs; the partial
    aggregation in each task collapses repeated values before the shuffle, so
    flags cost two records per task.  Float keys are normalised by Spark, so
    0.0 and -0.0 count as one value.
    """
    nulls = rows_of(
        df.agg(*[count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(features)]),
        [F.struct(F.lit(i).alias("slot"), F.col(f"__n{i}").alias("nulls")) for i in range(len(features))],
    )
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(features)
    ]))).where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("slot").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(features)], "slot int, feature string")
    return (
        names.join(nulls, "slot").join(distinct, "slot", "left")
        .select(
            "slot", "feature", "nulls",
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
            (F.coalesce("distinct_values", F.lit(0)) <= 1).alias("constant"),
        )
    )


def null_feature_rows(df: DataFrame, features: list[str] = S.FEATURE_COLUMNS,
                      label: str = S.LABEL) -> DataFrame:
    """All rows, rows with at least one NULL feature, rows with a NULL label."""
    any_null = F.lit(False)
    for c in features:
        any_null = any_null | F.col(c).isNull()
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(any_null).alias("rows_with_null"),
        count_if(F.col(label).isNull()).alias("label_null"),
    )


def feature_moments(df: DataFrame, features: list[str] = S.FEATURE_COLUMNS) -> DataFrame:
    """Per slot: mean of non-NULL values and NULL count."""
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"__m{i}"), count_if(F.col(c).isNull()).alias(f"__n{i}")]
    return rows_of(df.agg(*aggs), [
        F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"),
                 F.col(f"__m{i}").alias("mean"), F.col(f"__n{i}").alias("nulls"))
        for i, c in enumerate(features)
    ])
