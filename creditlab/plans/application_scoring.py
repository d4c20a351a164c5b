"""Scoring new applications with the saved forest, and monitoring the scores.

``application_batch_scoring`` loads the pipeline saved by the training job and
writes one score per distinct application; the monitoring jobs read that
written table (with the branch and submission time stored beside each score),
so they neither rescore nor join back to the raw applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab import tables, workspace
from creditlab.operators import ranking as RK
from creditlab.operators.profiles import count_if
from creditlab.plans import training as TR
from creditlab.sources import applications as A

SCORE_COLUMNS = [S.APPLICATION_ID, TR.PROBABILITY, TR.PREDICTION]


def score_applications(model: TR.PipelineModel, applications: DataFrame) -> DataFrame:
    """Scores of distinct applications, with branch code and submission time kept."""
    distinct = A.deduplicate(applications.select(*S.APPLICATION_COLUMNS))
    return TR.score(model, distinct, [S.APPLICATION_ID, S.BRANCH_CODE, S.SUBMITTED_AT])


def score_and_publish(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Score the data folder's applications into a new table and publish it for the monitoring jobs."""
    run = TR.trained_model(spark, tables.table_path(data_dir, tables.CREDIT_FILE), cutoff)
    applications = tables.applications(spark, data_dir)
    location = workspace.new_location(spark, "application-scores")
    score_applications(run.model, applications).write.parquet(location)
    TR.publish(spark, _register(spark, run, data_dir), location)
    return spark.read.parquet(location)


def scored_applications(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """The score table published last for these applications and this model; scores them if there is none."""
    run = TR.trained_model(spark, tables.table_path(data_dir, tables.CREDIT_FILE), cutoff)
    location = TR.latest(spark, _register(spark, run, data_dir))
    return spark.read.parquet(location) if location else score_and_publish(spark, data_dir, cutoff)


def _register(spark: SparkSession, run: TR.TrainedModel, data_dir: str) -> str:
    """Where the score tables of the data folder's applications under this model are noted."""
    digest = TR.files_digest(spark, tables.table_path(data_dir, tables.APPLICATIONS))
    return f"{run.location}/scored-{digest.replace(':', '-')}"


def application_batch_scoring(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Probability of delinquency and 0.5-cut prediction of every distinct application."""
    return score_and_publish(spark, data_dir, cutoff).select(*SCORE_COLUMNS)


def application_score_summary_by_branch(spark: SparkSession, data_dir: str,
                                        cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Per branch: scored applications, mean probability and flagged applications."""
    scores = scored_applications(spark, data_dir, cutoff)
    return scores.groupBy(A.branch().alias("branch")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.avg(TR.PROBABILITY).alias("mean_probability"),
        count_if(F.col(TR.PREDICTION) == F.lit(1.0)).alias("flagged"),
    )


def score_drift_by_month(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Per month of submission: scored applications, mean probability and flagged ones."""
    scores = scored_applications(spark, data_dir, cutoff)
    return scores.groupBy(A.utc_month(F.col(S.SUBMITTED_AT)).alias("month")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.avg(TR.PROBABILITY).alias("mean_probability"),
        count_if(F.col(TR.PREDICTION) == F.lit(1.0)).alias("flagged"),
    )


def _scored_outcomes(spark: SparkSession, data_dir: str, cutoff: int) -> DataFrame:
    labels = A.latest_labels(tables.outcomes(spark, data_dir))
    return scored_applications(spark, data_dir, cutoff).join(labels.drop(S.RECORDED_AT), S.APPLICATION_ID)


def _stored_outcomes(spark: SparkSession, data_dir: str, cutoff: int) -> DataFrame:
    """The scored outcomes as a written table, for statistics that read them several times for running totals."""
    joined = workspace.new_location(spark, "scored-outcomes")
    _scored_outcomes(spark, data_dir, cutoff).select(
        S.APPLICATION_ID, S.SUBMITTED_AT, TR.PROBABILITY, S.LABEL).write.parquet(joined)
    return spark.read.parquet(joined)


def score_band_outcome_rates(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Observed delinquency per decile of application score (band 1 lowest)."""
    banded = RK.equal_size_bands(_stored_outcomes(spark, data_dir, cutoff), [TR.PROBABILITY, S.APPLICATION_ID], bands=10)
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("applications"),
        count_if(F.col(S.LABEL) == F.lit(1)).alias("delinquents"),
        F.min(TR.PROBABILITY).alias("min_probability"),
        F.max(TR.PROBABILITY).alias("max_probability"),
    ).select("band", "applications", "delinquents",
             (F.col("delinquents") / F.col("applications")).alias("rate"),
             "min_probability", "max_probability")


def scored_outcome_evaluation(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Per month of submission: labelled scored applications, positives and exact AUC."""
    rows = _stored_outcomes(spark, data_dir, cutoff).withColumn(
        "month", A.utc_month(F.col(S.SUBMITTED_AT)))
    return RK.auc(rows, TR.PROBABILITY, S.LABEL, group_by=["month"]).select(
        "month", F.col("rows").alias("applications"), "positives", "auc")


def high_risk_applications(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                           cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Distinct applications whose probability reaches the threshold (batch view of the alerts)."""
    scores = scored_applications(spark, data_dir, cutoff)
    return scores.where(F.col(TR.PROBABILITY) >= F.lit(threshold)).select(
        S.APPLICATION_ID, S.BRANCH_CODE, S.SUBMITTED_AT, TR.PROBABILITY)


def branch_outcome_calibration(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """Per branch: labelled scored applications, mean probability, observed rate and their gap.

    A branch whose observed delinquency runs well above its mean score is one
    the model under-rates; the gap is observed_rate - mean_probability.
    """
    rows = _scored_outcomes(spark, data_dir, cutoff)
    return rows.groupBy(A.branch().alias("branch")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.avg(TR.PROBABILITY).alias("mean_probability"),
        F.avg(F.when(F.col(S.LABEL) == F.lit(1), F.lit(1.0)).otherwise(F.lit(0.0))).alias("observed_rate"),
    ).withColumn("gap", F.col("observed_rate") - F.col("mean_probability"))
