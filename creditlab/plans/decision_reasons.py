"""Why an application scored as it did: the predictors that raise its probability most.

Each application is scored again with one predictor at a time set to its typical
value among the training borrowers.  How far that lowers the probability is the
predictor's impact, and the largest impacts are the reasons given to applicants.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab import tables, workspace
from creditlab.functions import features as FE
from creditlab.functions.forest import forest_probabilities
from creditlab.operators import split as SP
from creditlab.operators import value_ranks as VR
from creditlab.plans import training as TR
from creditlab.sources import applications as A

REASONS = 4


def decision_reasons(model: PipelineModel, applications: DataFrame, typical: dict[str, float],
                     most: int = REASONS) -> DataFrame:
    """Up to ``most`` reasons per distinct application, the largest impact first.

    All versions of an application are scored side by side in its own row, and only the features that read the changed
    predictor are derived again.  ``typical`` may leave a predictor out; NULL then stands for its typical value.  Equal
    impacts rank in the order of the predictors.
    """
    usual = {p: F.lit(typical.get(p)).cast(S.BORROWER_SCHEMA[p].dataType) for p in S.PREDICTORS}
    distinct = A.deduplicate(applications.select(S.APPLICATION_ID, *S.PREDICTORS))
    versions, names = FE.with_changed_features(distinct, usual, [S.APPLICATION_ID])
    filled = TR.fill_features(versions, features=[c for c in versions.columns if c != S.APPLICATION_ID])
    scored = filled.select(S.APPLICATION_ID, forest_probabilities(TR.forest_of(model), names).alias("scores"))
    together = scored.select(S.APPLICATION_ID, F.get("scores", F.lit(0)).alias(TR.PROBABILITY), "scores")
    lowered = F.array(*[F.struct((F.get("scores", F.lit(i + 1)) - F.col(TR.PROBABILITY)).alias("change"), F.lit(i).alias("changed"))
                        for i in range(len(S.PREDICTORS))])
    reasons = F.slice(F.array_sort(F.filter(lowered, lambda o: o["change"] < 0)), 1, most)
    predictors = F.array(*[F.lit(p) for p in S.PREDICTORS])
    return together.select(S.APPLICATION_ID, TR.PROBABILITY, F.posexplode(reasons).alias("place", "reason")).select(
        S.APPLICATION_ID, (F.col("place") + 1).cast("int").alias("rank"),
        F.get(predictors, F.col("reason.changed")).alias("predictor"), (-F.col("reason.change")).alias("impact"),
        TR.PROBABILITY)


def application_decision_reasons(spark: SparkSession, data_dir: str, cutoff: int = S.DEFAULT_CUTOFF) -> DataFrame:
    """The reasons behind the score of every delivered application, written as a table."""
    run = TR.trained_model(spark, tables.table_path(data_dir, tables.CREDIT_FILE), cutoff)
    out = workspace.new_location(spark, "decision-reasons")
    VR.value_counts(SP.training_rows(run.table("borrowers"), cutoff), S.PREDICTORS).write.parquet(f"{out}/value_counts")
    typical = VR.typical_values(spark.read.parquet(f"{out}/value_counts"))
    decision_reasons(run.model, tables.applications(spark, data_dir), typical).write.parquet(f"{out}/reasons")
    return spark.read.parquet(f"{out}/reasons")
