"""The forest job: settings, determinism, saving and scoring."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab.plans import training as TR
from creditlab.plans.feature_reports import training_feature_table


@pytest.fixture(scope="module")
def run(spark, small_dir):
    # every row of the small table lies below the default cut-off, so use a lower one
    return TR.trained_model(spark, f"{small_dir}/credit_file.parquet", cutoff=1200)


def test_forest_settings_and_laws(spark, run):
    forest = TR.forest_of(run.model)
    assert forest.getNumTrees == 200
    assert forest.getOrDefault("maxDepth") == 4 and forest.getOrDefault("maxBins") == 32
    assert forest.getOrDefault("impurity") == "gini" and forest.getOrDefault("seed") == 42
    trees = TR.describe_trees(spark, run.model).collect()
    assert len(trees) == 200
    assert all(0 <= t.depth <= 4 and t.nodes % 2 == 1 and 1 <= t.nodes <= 31 for t in trees)
    imp = TR.importances(spark, run.model).collect()
    assert len(imp) == 80 and abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert imp[34].feature == "Weird0999Utilization" and imp[34].importance == 0.0


def test_summary_and_holdout(spark, run):
    summary = run.summary.first()
    assert summary.trees == 200
    holdout = run.table("holdout_scores")
    assert summary.holdout_rows == holdout.where(F.col(S.LABEL).isNotNull()).count() > 0
    assert 0.0 <= summary.holdout_auc <= 1.0
    probs = [r.probability for r in holdout.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_saved_model_reloads_with_identical_predictions(spark, run, small_dir):
    rows = spark.read.parquet(f"{run.location}/holdout_scores")
    reloaded = PipelineModel.load(f"{run.location}/model")
    from creditlab import tables

    typed = tables.borrowers(spark, small_dir).where(F.col(S.ROW_KEY) > 1200)
    again = TR.score(reloaded, typed, [S.ROW_KEY]).collect()
    first = sorted((r.rowno, r.probability) for r in rows.collect())
    assert sorted((r.rowno, r.probability) for r in again) == first


@pytest.mark.parametrize("depth", [0, 4, 10])
def test_batch_scores_are_exactly_those_of_the_fitted_trees(spark, run, depth):
    features = run.table("training_features")
    model = TR.fit_forest(features, TR.ForestSettings(num_trees=20, max_depth=depth))
    vectors = TR.assembler().transform(TR.fill_features(features))
    p1 = vector_to_array(F.col(TR.PROBABILITY)).getItem(1)
    want = TR.forest_of(model).transform(vectors).select(S.ROW_KEY, p1, F.col(TR.PREDICTION)).collect()
    scores = TR.score_feature_rows(model, features, [S.ROW_KEY])
    assert "ArrowEvalPython" in scores._jdf.queryExecution().toString()
    assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, want))


def test_refit_gives_the_same_trees(spark, small_dir):
    features = training_feature_table(spark, small_dir, cutoff=1200)
    settings = TR.ForestSettings(num_trees=10)
    a = TR.forest_of(TR.fit_forest(features, settings)).toDebugString
    b = TR.forest_of(TR.fit_forest(features, settings)).toDebugString
    # the first line names the model's uid; the trees follow
    assert a.split("\n", 1)[1] == b.split("\n", 1)[1]


def test_holdout_lift_table_matches_brute_force(spark, run, small_dir):
    from creditlab.plans import monitoring as MO

    lift = {r.decile: r for r in MO.holdout_lift_table(spark, small_dir, cutoff=1200).collect()}
    scores = sorted(((-r.probability, r.rowno, r.SeriousDlqin2yrs) for r in run.table("holdout_scores").collect()
                     if r.SeriousDlqin2yrs is not None))
    n = len(scores)
    bad_total = sum(1 for s in scores if s[2] == 1.0)
    captured = 0
    for d in range(1, 11):
        members = [s for i, s in enumerate(scores) if i * 10 // n + 1 == d]
        bad = sum(1 for s in members if s[2] == 1.0)
        captured += bad
        assert lift[d].rows == len(members) and lift[d].delinquents == bad
        if bad_total:
            assert lift[d].capture == pytest.approx(captured / bad_total)
            assert lift[d].lift == pytest.approx((bad / len(members)) / (bad_total / n))


def test_null_feature_handling(spark):
    from creditlab import schema as S2

    cols = [S2.ROW_KEY, S2.LABEL, *S2.FEATURE_COLUMNS]
    rows = [(1, 1.0, *([1.0] * 80)), (2, 0.0, *([None] * 79 + [2.0])), (3, None, *([0.0] * 80))]
    schema = ", ".join(f"`{c}` {'int' if c == S2.ROW_KEY else 'double'}" for c in cols)
    table = spark.createDataFrame(rows, schema)
    filled = TR.training_examples(table).collect()
    assert sorted(r.rowno for r in filled) == [1, 2]
    assert [r.Logage for r in filled if r.rowno == 2] == [2.0]
    assert [r.LogDebt for r in filled if r.rowno == 2] == [0.0]
    assert [r.rowno for r in TR.training_examples(table, TR.NULLS_SKIP).collect()] == [1]
    with pytest.raises(Exception, match="NULL feature on training row 2"):
        TR.training_examples(table, TR.NULLS_ERROR).collect()


def test_digest_is_stable_and_follows_new_files(spark, tmp_path):
    path = str(tmp_path / "many")
    spark.range(1000).repartition(20).write.parquet(path)
    first = TR.files_digest(spark, path)
    assert TR.files_digest(spark, path) == first
    spark.range(5).write.mode("append").parquet(path)
    second = TR.files_digest(spark, path)
    assert second != first
    spark.range(1000).repartition(20).write.mode("overwrite").parquet(path)
    assert TR.files_digest(spark, path) not in (first, second)


def test_trees_do_not_depend_on_the_files(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/credit_file.parquet")
    hyphens = {c: c.replace("3059", "30-59").replace("6089", "60-89") for c in lines.columns}
    trees = []
    for n, renamed in ((2, lines), (5, lines.withColumnsRenamed(hyphens))):
        renamed.repartition(n).write.parquet(f"{tmp_path}/in{n}")
        summary = TR.run_training_job(spark, f"{tmp_path}/in{n}", f"{tmp_path}/out{n}", 1200, TR.ForestSettings(num_trees=5)).first()
        trees.append((summary, TR.forest_of(PipelineModel.load(f"{tmp_path}/out{n}/model")).toDebugString.split("\n", 1)[1]))
    assert trees[0] == trees[1]
