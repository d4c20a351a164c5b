"""From the forest's scores to probabilities that can be priced with.

The forest ranks applicants well, but its probabilities come from the borrower
file.  Observed outcomes of scored applications tell how often a score really
ended in delinquency: isotonic regression fits the non-decreasing curve that
comes nearest to them.  The curve is saved, so later scores can be mapped too.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab import tables, workspace
from creditlab.plans import application_scoring as AS
from creditlab.plans import training as TR
from creditlab.sources import applications as A

CALIBRATED = "calibrated"


def fit_calibration(labelled: DataFrame) -> IsotonicRegressionModel | None:
    """The curve from ``probability`` to the share of label 1; None without labelled rows.

    Equal probabilities are counted first, so the fit sees each value once.
    """
    counts = labelled.groupBy(TR.PROBABILITY).agg(F.avg(S.LABEL).alias("share"), F.count(F.lit(1)).cast("double").alias("rows"))
    if counts.isEmpty():
        return None
    return IsotonicRegression(featuresCol=TR.PROBABILITY, labelCol="share", weightCol="rows", predictionCol=CALIBRATED).fit(counts)


def calibrate(scores: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """``scores`` with the curve's value, on a straight line between known probabilities; NULL without a curve."""
    return model.transform(scores) if model else scores.withColumn(CALIBRATED, F.lit(None).cast("double"))


def score_calibration_job(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF, output: str | None = None) -> DataFrame:
    """Score and calibrated probability of every application; saves ``calibration`` and ``scores`` under ``output``."""
    out = (output or workspace.new_location(spark, "calibrated-scores")).rstrip("/")
    scores = AS.scored_applications(spark, data_dir, cutoff).select(S.APPLICATION_ID, TR.PROBABILITY)
    labels = A.latest_labels(tables.outcomes(spark, data_dir)).select(S.APPLICATION_ID, S.LABEL)
    model = fit_calibration(scores.join(labels, S.APPLICATION_ID))
    if model:
        model.write().overwrite().save(f"{out}/calibration")
    calibrate(scores, model).write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
