"""Training, saving and applying the delinquency forest.

The model is a ``PipelineModel`` of three stages: ``BorrowerFeatures`` (the 80
features from the ten predictors, NULL filled with 0), a ``VectorAssembler``
and the fitted ``RandomForestClassificationModel``.  Because the feature stage
is part of the saved model, scoring any typed borrower or application table is
one ``transform`` with no separate feature step to keep in sync.

``run_training_job`` is the end-to-end job: read the delivered file, quarantine
bad fields, split, write the training feature table, count it, fit, score the
holdout, evaluate and save.  It writes everything under one output folder and
the summary last, so a folder with a summary is a finished run.
"""

from __future__ import annotations

import argparse
import hashlib
import time
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from creditlab import schema as S
from creditlab import __version__, workspace
from creditlab.functions import features as FE
from creditlab.functions.forest import forest_probability
from creditlab.operators import ranking as RK
from creditlab.operators import split as SP
from creditlab.session import fit_generated_code_for_jit
from creditlab.sources import credit_file as cf

LABEL_COL = "label"
VECTOR_COL = "features"
PROBABILITY = "probability"
PREDICTION = "prediction"


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest settings; the defaults are the job's fixed choices."""

    num_trees: int = 200
    max_depth: int = 4
    max_bins: int = 32
    impurity: str = "gini"
    feature_subset: str = "auto"
    seed: int = 42

    def classifier(self) -> RandomForestClassifier:
        """The estimator.  Caching node ids per row (checkpointed into the
        session's checkpoint folder) spares re-walking every tree at each level
        and does not change the fitted trees."""
        return RandomForestClassifier(
            labelCol=LABEL_COL, featuresCol=VECTOR_COL, numTrees=self.num_trees,
            maxDepth=self.max_depth, maxBins=self.max_bins, impurity=self.impurity,
            featureSubsetStrategy=self.feature_subset, seed=self.seed,
            cacheNodeIds=True, checkpointInterval=10,
        )


class BorrowerFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage adding the 80 features as doubles, NULL replaced by ``fillValue``."""

    fillValue = Param(Params._dummy(), "fillValue", "value given to a NULL feature",
                      typeConverter=TypeConverters.toFloat)

    def __init__(self, fillValue: float = 0.0):
        super().__init__()
        self._setDefault(fillValue=0.0)
        self._set(fillValue=fillValue)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_features(FE.with_features(dataset, keep=dataset.columns),
                             self.getOrDefault(self.fillValue))


def fill_features(df: DataFrame, fill: float = 0.0, features: list[str] = S.FEATURE_COLUMNS) -> DataFrame:
    """Feature columns as doubles with NULL replaced by ``fill``; other columns kept."""
    return df.withColumns({n: F.coalesce(F.col(n).cast("double"), F.lit(float(fill))) for n in features})


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=S.FEATURE_COLUMNS, outputCol=VECTOR_COL, handleInvalid="error")


#: Parts that the training rows are dealt into.  Each part draws its own bootstrap samples, so the number decides
#: which trees come out; it never follows from the cluster or the input's files.
FIT_PARTITIONS = 32


NULLS_FILL = "fill"
NULLS_SKIP = "skip"
NULLS_ERROR = "error"


def training_examples(feature_table: DataFrame, nulls: str = NULLS_FILL) -> DataFrame:
    """Key, label and the 80 slots of each labelled row.

    ``nulls`` decides what a NULL feature does: ``fill`` gives it 0.0 (the
    default), ``skip`` leaves the row out, ``error`` fails the job on the first
    such row.  Rows with a NULL label are always left out.
    """
    labelled = feature_table.where(F.col(S.LABEL).isNotNull())
    any_null = F.lit(False)
    for n in S.FEATURE_COLUMNS:
        any_null = any_null | F.col(n).isNull()
    if nulls == NULLS_SKIP:
        labelled = labelled.where(~any_null)
    elif nulls == NULLS_ERROR:
        labelled = labelled.withColumn(
            S.LABEL, F.when(any_null, F.raise_error(F.concat(
                F.lit("NULL feature on training row "), F.coalesce(F.col(S.ROW_KEY).cast("string"), F.lit("NULL")),
            ))).otherwise(F.col(S.LABEL)))
    elif nulls != NULLS_FILL:
        raise ValueError(f"unknown NULL handling {nulls!r}")
    return fill_features(labelled).withColumn(LABEL_COL, F.col(S.LABEL).cast("double"))


def examples_by_slot(feature_table: DataFrame) -> DataFrame:
    """Training examples shown as one row per row and vector slot."""
    ex = training_examples(feature_table)
    return ex.select(
        S.ROW_KEY, LABEL_COL,
        F.posexplode(F.array(*[F.col(n) for n in S.FEATURE_COLUMNS])).alias("slot", "value"),
    ).select(S.ROW_KEY, LABEL_COL, F.col("slot").cast("int"), "value")


def fit_forest(feature_table: DataFrame, settings: ForestSettings = ForestSettings(),
               partitions: int = FIT_PARTITIONS, nulls: str = NULLS_FILL) -> PipelineModel:
    """Fit the forest on a feature table's labelled rows and wrap it with its feature stages.

    A row's part follows from its content alone, and parts are sorted, so the same rows give the same bootstrap
    samples and trees on any cluster and from any files.  Equal rows are numbered, and the number takes part in the
    choice, so that a line repeated very many times spreads evenly.
    """
    workspace.work_root(feature_table.sparkSession)  # node-id caching checkpoints there
    columns = [S.ROW_KEY, LABEL_COL, *S.FEATURE_COLUMNS]
    distinct = training_examples(feature_table, nulls).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    numbered = distinct.select(*columns, F.explode(F.expr("sequence(1L, copies)")).alias("copy"))
    part = F.pmod(F.xxhash64(*columns, "copy"), F.lit(partitions)).cast("int")
    laid_out = numbered.repartitionById(partitions, part).sortWithinPartitions(*columns, "copy")
    vectors = assembler().transform(laid_out).select(S.ROW_KEY, LABEL_COL, VECTOR_COL)
    vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        forest = settings.classifier().fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel(stages=[BorrowerFeatures(0.0), assembler(), forest])


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    return model.stages[-1]


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the probability of label 1 and the 0.5-cut prediction."""
    features, vector, forest = model.stages
    return _with_prediction(features.transform(rows), forest_probability(forest, vector.getInputCols()), keep)


def score_feature_rows(model: PipelineModel, feature_rows: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows that already hold the 80 features, with the forest stage alone."""
    return _with_prediction(fill_features(feature_rows), forest_probability(forest_of(model), S.FEATURE_COLUMNS), keep)


def _with_prediction(rows: DataFrame, probability: Column, keep: list[str]) -> DataFrame:
    p1 = F.col(PROBABILITY)
    return rows.select(*[F.col(k) for k in keep], probability.alias(PROBABILITY)).withColumn(
        PREDICTION, F.when(p1 > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)))


def describe_trees(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree of the forest: index, depth and node count."""
    forest = forest_of(model)
    rows = [(i, t.depth, t.numNodes) for i, t in enumerate(forest.trees)]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int")


def importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Impurity-decrease importance of each vector slot, normalised to sum to one."""
    forest = forest_of(model)
    values = forest.featureImportances.toArray()
    rows = [(i, n, float(values[i])) for i, n in enumerate(S.FEATURE_COLUMNS)]
    return spark.createDataFrame(rows, "slot int, feature string, importance double")


# ---------------------------------------------------------------- the job


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_delivered(spark: SparkSession, path: str, input_format: str = "parquet") -> DataFrame:
    """Delivered borrower lines: ``parquet`` binds columns by position, ``named`` Parquet by name, ``csv`` by position."""
    if input_format == "csv":
        return cf.read_delivered_csv(spark, path)
    if input_format == "named":
        return cf.named_lines(spark.read.parquet(path))
    return cf.read_credit_table(spark, path)


def run_training_job(spark: SparkSession, input_path: str, output_dir: str,
                     cutoff: int = S.DEFAULT_CUTOFF, settings: ForestSettings = ForestSettings(),
                     fit_partitions: int = FIT_PARTITIONS, input_format: str = "parquet",
                     nulls: str = NULLS_FILL) -> DataFrame:
    """Read, validate, split, featurise, count, fit, evaluate and save.

    Writes under ``output_dir``: ``quarantine`` (problem fields),
    ``borrowers`` (the typed rows), ``training_features``, ``model`` (the
    pipeline), ``holdout_features``,
    ``holdout_scores`` and ``summary`` (training_rows, trees, holdout_rows,
    holdout_auc), in that order.
    """
    fit_generated_code_for_jit(spark)
    out = output_dir.rstrip("/")
    lines = read_delivered(spark, input_path, input_format)
    cf.field_problems(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    # Parsed once and written: every later step reads typed columns, not text.
    typed = _write(cf.typed_borrowers(lines), f"{out}/borrowers")
    if typed.where(F.col(typed.columns[0]).isNotNull()).limit(1).count() == 0:
        raise ValueError(f"no line of {input_path} has a readable row key")
    features = _write(FE.with_features(SP.training_rows(typed, cutoff), keep=[S.ROW_KEY, S.LABEL]),
                      f"{out}/training_features")
    training_rows = features.count()
    model = fit_forest(features, settings, fit_partitions, nulls)
    model.write().overwrite().save(f"{out}/model")
    holdout = SP.holdout_rows(typed, cutoff)
    held_out = _write(FE.with_features(holdout, keep=[S.ROW_KEY, S.LABEL]), f"{out}/holdout_features")
    scores = _write(score_feature_rows(model, held_out, [S.ROW_KEY, S.LABEL]), f"{out}/holdout_scores")
    # A global aggregate: exactly one row, also for an empty holdout.
    summary = RK.auc(scores, PROBABILITY, S.LABEL).select(
        F.lit(training_rows).cast("long").alias("training_rows"),
        F.lit(settings.num_trees).cast("int").alias("trees"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("holdout_rows"),
        F.col("auc").alias("holdout_auc"),
    )
    return _write(summary, f"{out}/summary")


@dataclass
class TrainedModel:
    """A finished training run: its folder, summary and loaded pipeline."""

    location: str
    summary: DataFrame
    model: PipelineModel

    def table(self, name: str) -> DataFrame:
        return self.summary.sparkSession.read.parquet(f"{self.location}/{name}")


def files_digest(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path``: their number, names, sizes and times.  No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    hashes = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return ":".join(str(v) for v in files.agg(F.count(F.lit(1)), hashes).first())


def publish(spark: SparkSession, register: str, location: str) -> None:
    """Note a finished output; written last, so that nothing unfinished is ever found."""
    entry = spark.createDataFrame([(time.time(), location)], "published_at double, location string")
    entry.coalesce(1).write.mode("append").parquet(register)


def latest(spark: SparkSession, register: str) -> str | None:
    """The location published last, if any."""
    try:
        return spark.read.parquet(register).agg(F.max_by("location", "published_at")).first()[0]
    except AnalysisException:
        return None


def train_and_publish(spark: SparkSession, input_path: str, cutoff: int = S.DEFAULT_CUTOFF,
                      settings: ForestSettings = ForestSettings(), input_format: str = "parquet") -> TrainedModel:
    """Train on the input into a new folder and publish it for the jobs that score and evaluate."""
    location = workspace.new_location(spark, "credit-model")
    run_training_job(spark, input_path, location, cutoff, settings, input_format=input_format)
    publish(spark, _register(spark, input_path, cutoff, settings, input_format), location)
    return _load(spark, location)


def trained_model(spark: SparkSession, input_path: str, cutoff: int = S.DEFAULT_CUTOFF,
                  settings: ForestSettings = ForestSettings(), input_format: str = "parquet") -> TrainedModel:
    """The run published last for these files, settings and library version; trains one if there is none."""
    location = latest(spark, _register(spark, input_path, cutoff, settings, input_format))
    return _load(spark, location) if location else train_and_publish(spark, input_path, cutoff, settings, input_format)


def _register(spark: SparkSession, input_path: str, cutoff: int, settings: ForestSettings, input_format: str) -> str:
    key = (__version__, input_format, files_digest(spark, input_path), cutoff, FIT_PARTITIONS, tuple(asdict(settings).items()))
    return workspace.fixed_location(spark, f"credit-models-{hashlib.sha1(repr(key).encode()).hexdigest()[:16]}")


def _load(spark: SparkSession, location: str) -> TrainedModel:
    if location not in _LOADED:
        _LOADED[location] = PipelineModel.load(f"{location}/model")
    return TrainedModel(location, spark.read.parquet(f"{location}/summary"), _LOADED[location])


# Pipelines already loaded in this process, by run folder; a run folder is
# written once and never changed, so its loaded model stays valid.
_LOADED: dict[str, PipelineModel] = {}


def variant_summary(base: TrainedModel, settings: ForestSettings) -> DataFrame:
    """Refit with other settings on a finished run's written feature tables.

    Same split and features as ``base`` without re-reading the delivered
    file; the summary has the same columns as the training job's.
    """
    spark = base.summary.sparkSession
    features = base.table("training_features")
    training_rows = features.count()
    model = fit_forest(features, settings)
    scores = score_feature_rows(model, base.table("holdout_features"), [S.ROW_KEY, S.LABEL])
    out = workspace.new_location(spark, "forest-variant")
    scores = _write(scores, f"{out}/holdout_scores")
    return RK.auc(scores, PROBABILITY, S.LABEL).select(
        F.lit(training_rows).cast("long").alias("training_rows"),
        F.lit(settings.num_trees).cast("int").alias("trees"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("holdout_rows"),
        F.col("auc").alias("holdout_auc"),
    )


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m creditlab.plans.training INPUT OUTPUT [--cutoff N]``."""
    parser = argparse.ArgumentParser(description="Train the credit delinquency forest.")
    parser.add_argument("input", help="delivered borrower file (Parquet table of strings, or CSV)")
    parser.add_argument("output", help="folder for quarantine, features, model, scores and summary")
    parser.add_argument("--cutoff", type=int, default=S.DEFAULT_CUTOFF)
    parser.add_argument("--format", choices=["parquet", "named", "csv"], default="parquet",
                        help="Parquet with columns bound by position or by name, or CSV")
    parser.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    parser.add_argument("--trees", type=int, default=ForestSettings.num_trees)
    parser.add_argument("--nulls", choices=[NULLS_FILL, NULLS_SKIP, NULLS_ERROR], default=NULLS_FILL,
                        help="a NULL feature is filled with 0, skips its row, or fails the job")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("credit-model-training").getOrCreate()
    settings = ForestSettings(num_trees=args.trees, max_depth=args.max_depth)
    summary = run_training_job(spark, args.input, args.output, args.cutoff, settings,
                               input_format=args.format, nulls=args.nulls)
    summary.show(truncate=False)


if __name__ == "__main__":
    main()
