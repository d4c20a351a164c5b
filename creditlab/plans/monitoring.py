"""Population drift and model lift: is the scored population still the trained one?

``feature_psi_by_month`` compares, per month of submission, each feature's
distribution among new applications with its distribution in the training
rows (population stability index over training-quantile bins).
``holdout_lift_table`` shows how the forest concentrates delinquents in its
highest-scored holdout deciles, and ``branch_score_skew_report`` which
branches' applicants score unlike the population.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab import tables
from creditlab.functions import features as FE
from creditlab.operators import ranking as RK
from creditlab.plans import application_scoring as AS
from creditlab.plans import model_reports as MR
from creditlab.plans.feature_reports import training_feature_table
from creditlab.sources import applications as A

PSI_BINS = 10
PSI_FLOOR = 1e-6  # share given to an empty bin, so the index stays finite


def _long_form(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per row and feature slot: (keep..., slot, value)."""
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value"))
        for i, c in enumerate(S.FEATURE_COLUMNS)
    ])))


def _bin(value: Column, edges: Column) -> Column:
    """Index of the bin holding the value among sorted edges; -1 for NULL."""
    above = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(value > e, 1).otherwise(0))
    return F.when(value.isNull(), F.lit(-1)).otherwise(above)


def psi_edges(train: DataFrame, bins: int = PSI_BINS) -> DataFrame:
    """Bin edges per feature slot: the training rows' approximate quantiles.

    Computed once and fixed (80 rows of at most ``bins - 1`` numbers, whatever
    the data size), so the training and the monthly shares use the very same
    bins; quantile sketches merged in another order could otherwise move an
    edge slightly between two evaluations.
    """
    cut = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    row = train.agg(*[
        F.percentile_approx(F.col(c).cast("double"), cut, 10000).alias(f"e{i}")
        for i, c in enumerate(S.FEATURE_COLUMNS)
    ]).first()
    rows = [(i, sorted(set(row[f"e{i}"] or []))) for i in range(len(S.FEATURE_COLUMNS))]
    return train.sparkSession.createDataFrame(rows, "slot int, edges array<double>")


def feature_psi_by_month(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF,
                         bins: int = PSI_BINS) -> DataFrame:
    """Population stability index of each feature per month of submission.

    Bins are cut at the training rows' approximate deciles (NULL is a bin of
    its own); PSI sums (a - t) * ln(a / t) over bins of the application share a
    and the training share t.  Around 0.1 is a shift worth watching, above 0.25
    a different population.
    """
    train = training_feature_table(spark, data_dir, cutoff)
    edges = F.broadcast(psi_edges(train, bins))

    def shares(long: DataFrame, by: list[str]) -> DataFrame:
        binned = long.join(edges, "slot").select(*by, "slot", _bin(F.col("value"), F.col("edges")).alias("bin"))
        counts = binned.groupBy(*by, "slot", "bin").agg(F.count(F.lit(1)).alias("n"))
        total = Window.partitionBy(*by, "slot")
        return counts.withColumn("share", F.col("n") / F.sum("n").over(total)).drop("n")

    floor = F.lit(PSI_FLOOR)

    def term(a: Column, t: Column) -> Column:
        return (a - t) * F.log(a / t)

    # Training shares: at most 80 x 11 rows, broadcast to the monthly side.
    t = shares(_long_form(train, []), []).withColumnRenamed("share", "t")
    # What every training bin would add if a month had no application in it.
    empty = t.groupBy("slot").agg(F.sum(term(floor, F.col("t"))).alias("empty"))
    apps = FE.with_features(
        A.deduplicate(tables.applications(spark, data_dir)).withColumn(
            "month", A.utc_month(F.col(S.SUBMITTED_AT))),
        keep=["month"])
    a = shares(_long_form(apps, ["month"]), ["month"]).withColumnRenamed("share", "a")
    # Bins present in a month contribute their own term and give back the
    # empty-bin term counted for them in ``empty``.
    present = a.join(F.broadcast(t), ["slot", "bin"], "left").groupBy("month", "slot").agg(
        F.sum(term(F.greatest(F.col("a"), floor), F.coalesce(F.col("t"), floor))).alias("seen"),
        F.sum(F.when(F.col("t").isNotNull(), term(floor, F.col("t"))).otherwise(F.lit(0.0))).alias("given_back"),
    )
    names = spark.createDataFrame(list(enumerate(S.FEATURE_COLUMNS)), "slot int, feature string")
    return (
        present.join(F.broadcast(empty), "slot").join(F.broadcast(names), "slot")
        .select("month", "slot", "feature",
                (F.col("seen") + F.col("empty") - F.col("given_back")).alias("psi"))
    )


def holdout_lift_table(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Per holdout decile of score (1 = highest): rows, delinquents, rate, lift and capture.

    lift is the decile's delinquency rate over the holdout's; capture the share
    of all holdout delinquents found in this and the higher deciles.
    """
    rows = MR.holdout_scoring(spark, data_dir, cutoff).where(F.col(S.LABEL).isNotNull())
    order = ["neg_probability", S.ROW_KEY, S.LABEL]
    counts = rows.withColumn("neg_probability", -F.col("probability")).groupBy(*order).agg(F.count(F.lit(1)).alias("rows"))
    banded = RK.counted_bands(counts, order, bands=10, name="decile")
    per = banded.groupBy("decile").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col(S.LABEL) == F.lit(1), F.col("rows")).otherwise(F.lit(0))).alias("delinquents"),
    )
    totals = RK.running_totals(per, ["decile"], ["delinquents", "rows"])
    rate = F.col("delinquents") / F.col("rows")
    overall = F.try_divide(F.col("delinquents_total"), F.col("rows_total"))
    return totals.select(
        "decile", "rows", "delinquents", rate.alias("rate"),
        F.try_divide(rate, overall).alias("lift"),
        F.try_divide(F.col("delinquents_cum"), F.col("delinquents_total")).alias("capture"),
    )


def branch_score_skew_report(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF,
                             bands: int = 10) -> DataFrame:
    """Per branch: how its applicants spread over the score deciles of all applications.

    All scored applications are cut into ``bands`` equal-size bands by score;
    a branch like the whole population has a tenth of its applications in
    each.  ``top_share`` is its share in the highest band and ``psi`` the
    population stability index of its band mix against the even mix.
    """
    scores = AS.scored_applications(spark, data_dir, cutoff)
    banded = RK.equal_size_bands(scores, ["probability", S.APPLICATION_ID], bands=bands)
    per = banded.groupBy(A.branch().alias("branch"), "band").agg(F.count(F.lit(1)).alias("n"))
    even = 1.0 / bands
    floor = F.lit(PSI_FLOOR)
    empty_term = (PSI_FLOOR - even) * math.log(PSI_FLOOR / even)
    share = F.col("n") / F.sum("n").over(Window.partitionBy("branch"))
    with_share = per.withColumn("share", share)
    term = (F.greatest(F.col("share"), floor) - F.lit(even)) * F.log(F.greatest(F.col("share"), floor) / F.lit(even))
    return with_share.groupBy("branch").agg(
        F.sum("n").alias("applications"),
        F.coalesce(F.sum(F.when(F.col("band") == F.lit(bands), F.col("share"))), F.lit(0.0)).alias("top_share"),
        (F.sum(term) + (F.lit(bands) - F.count(F.lit(1))) * F.lit(empty_term)).alias("psi"),
    )
