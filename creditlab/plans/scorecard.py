"""A points scorecard: the readable counterpart of the forest.

Every predictor's values fall into bins of about a tenth of the borrowers each.
A bin's weight of evidence says how much more of the good than of the
delinquent borrowers lie in it; a logistic regression weighs the predictors,
and a borrower's score is the sum of the points of their bins.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab import tables, workspace
from creditlab.operators import ranking as RK
from creditlab.operators import split as SP
from creditlab.operators import value_ranks as VR

SCORE = "score"


def evidence_per_bin(counts: DataFrame) -> DataFrame:
    """The bins of every predictor with their borrowers, delinquents and weight of evidence.

    ``counts`` has ``column``, ``value``, ``rows`` and ``delinquents``, as from ``value_ranks.value_counts``.
    """
    bins = VR.equal_share_bins(counts).groupBy(F.col("column").alias("predictor"), "bin").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.sum("rows").alias("borrowers"), F.sum("delinquents").alias("delinquents"))
    everyone = Window.partitionBy("predictor")
    bad, good = F.col("delinquents"), F.col("borrowers") - F.col("delinquents")
    share_good = (good + 0.5) / (F.sum(good).over(everyone) + 0.5)
    share_bad = (bad + 0.5) / (F.sum(bad).over(everyone) + 0.5)
    return bins.withColumn("woe", F.log(share_good / share_bad))


def bin_values(card: list[Row], predictor: str, value: str) -> Column:
    """What a borrower's bin has in column ``value`` of the card.

    A value between two bins counts to the lower one, one below all bins to the lowest; NULL gives 0 where the card
    has no bin for it.
    """
    bins = sorted((r for r in card if r.predictor == predictor), key=lambda r: r.bin)
    missing = next((r[value] for r in bins if r.bin == 0), 0.0)
    known = [r for r in bins if r.bin > 0]
    field = F.col(predictor).cast("double")
    found = F.when(field.isNull(), F.lit(missing))
    for r in reversed(known[1:]):
        found = found.when(field >= F.lit(r.min_value), F.lit(r[value]))
    return found.otherwise(F.lit(known[0][value] if known else 0.0))


def score_with(card: DataFrame, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the borrower's or application's ``score``: the sum of its points, higher meaning safer."""
    bins = card.collect()  # at most eleven bins for each of the ten predictors
    total = sum((bin_values(bins, p, "points") for p in S.PREDICTORS), F.lit(0.0))
    return rows.select(*keep, total.alias(SCORE))


def train_scorecard(spark: SparkSession, borrowers: DataFrame, output_dir: str,
                    cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Fit a scorecard on the labelled training rows and write it under ``output_dir``.

    Writes ``borrowers`` (the labelled rows), ``value_counts``, ``scorecard``, and ``evaluation`` with the holdout's
    rows, positives and area under the ROC curve.  Without a labelled training row the card is empty.
    """
    out = output_dir.rstrip("/")
    delinquent = (F.col(S.LABEL) == F.lit(1)).cast("int")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    labelled = stored(borrowers.where(F.col(S.LABEL).isNotNull()), "borrowers")
    training = SP.training_rows(labelled, cutoff)
    evidence = evidence_per_bin(stored(VR.value_counts(training, S.PREDICTORS, delinquents=delinquent), "value_counts"))
    bins = evidence.collect()  # at most eleven bins for each of the ten predictors
    weights = dict.fromkeys(S.PREDICTORS, 0.0)
    if bins:
        inputs = training.select((1 - delinquent).cast("double").alias("label"),
                                 *[bin_values(bins, p, "woe").alias(p) for p in S.PREDICTORS])
        vectors = VectorAssembler(inputCols=S.PREDICTORS, outputCol="evidence").transform(inputs)
        fitted = LogisticRegression(featuresCol="evidence", labelCol="label").fit(vectors.select("label", "evidence"))
        weights = dict(zip(S.PREDICTORS, fitted.coefficients.toArray().tolist()))
    rows = [(*r, r.woe * weights[r.predictor]) for r in bins]
    schema = ("predictor string, bin int, min_value double, max_value double, borrowers bigint, delinquents bigint, "
              "woe double, points double")
    card = stored(spark.createDataFrame(rows, schema).coalesce(1), "scorecard")
    holdout = score_with(card, SP.holdout_rows(labelled, cutoff), [S.LABEL]).withColumn("risk", -F.col(SCORE))
    stored(RK.auc(holdout, "risk", S.LABEL), "evaluation")
    return card


def scorecard_training_job(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Train a scorecard on the delivered borrower file: every predictor's bins and the points they earn."""
    return train_scorecard(spark, tables.borrowers(spark, data_dir), workspace.new_location(spark, "scorecard"), cutoff)
