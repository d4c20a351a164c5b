"""Deliveries bound by name, and the manifest of delivered files."""

import pytest

from creditlab import schema as S
from creditlab.plans import training as TR
from creditlab.sources import credit_file as cf
from creditlab.streaming import credit_file as SC

LATE = S.LATE_30_59
HYPHENATED = "NumberOfTime30-59DaysPastDueNotWorse"


def line(rowno, label="0", age="40", late="1"):
    # made-up borrower line
    return (rowno, label, "0.5", age, late, "0.3", "5000", "4", "0", "1", "0", "2")


def test_columns_bind_by_name_whatever_their_order(spark):
    lines = spark.createDataFrame([line("1"), line("2", age=None), line("rowno")], S.DELIVERED_SCHEMA)
    mixed = lines.select(*reversed(lines.columns)).withColumnRenamed(LATE, HYPHENATED).withColumn("extra", lines.age)
    want = sorted(map(repr, cf.typed_borrowers(lines).collect()))
    assert sorted(map(repr, cf.typed_borrowers(cf.named_lines(mixed)).collect())) == want and len(want) == 2


def test_missing_and_doubled_columns_are_named(spark):
    lines = spark.createDataFrame([line("1")], S.DELIVERED_SCHEMA)
    with pytest.raises(ValueError, match="no column for age"):
        cf.named_lines(lines.drop("age"))
    with pytest.raises(ValueError, match=f"several columns for {LATE}"):
        cf.named_lines(lines.withColumn(HYPHENATED, lines.age))


def test_named_delivery_trains_the_same_model(spark, small_dir, tmp_path):
    clean = spark.read.parquet(f"{small_dir}/credit_file.parquet")
    mixed = clean.select(*reversed(clean.columns)).withColumnRenamed(LATE, HYPHENATED)
    mixed.repartition(3).write.parquet(str(tmp_path / "mixed"))
    settings, trees = TR.ForestSettings(num_trees=5), []
    for path, kind in ((f"{small_dir}/credit_file.parquet", "parquet"), (str(tmp_path / "mixed"), "named")):
        out = str(tmp_path / f"run-{kind}")
        TR.run_training_job(spark, path, out, cutoff=1200, settings=settings, input_format=kind)
        forest = TR.PipelineModel.load(f"{out}/model").stages[-1]
        trees.append(forest.toDebugString.split("\n", 1)[1])
    assert trees[0] == trees[1]


def test_manifest_counts_every_line_once_across_a_restart(spark, tmp_path):
    land, table, checkpoint = (str(tmp_path / n) for n in ("land", "table", "checkpoint"))
    schema = "file_id bigint, " + ", ".join(f"`{c}` string" for c in S.BORROWER_COLUMNS)
    # file 1 comes in two parts; its bad line has two invalid fields and no label
    first = [(1, *line("7")), (1, *line("7")), (1, *line("9", label="NA", age="x", late="1.0")), (2, *line("rowno"))]
    second = [(1, *line("3")), (3, *line("x")), (3, *line(None))]
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(land)
        SC.ingest(SC.read_stream(spark, land, file_id="file_id"), table, checkpoint, file_id="file_id").awaitTermination()
    files = sorted(tuple(r) for r in SC.ingested_files(spark, table, "file_id").collect())
    assert files == [(1, 4, 3, 3, 9), (2, 1, 1, None, None), (3, 2, 2, None, None)]
    assert SC.ingested_borrowers(spark, table).count() == 6
    assert SC.ingested_problems(spark, table).count() == 6


@pytest.fixture
def mixed_folder(spark, tmp_path):
    """Two delivered files, the second with hyphens in its names, and the same lines with the schema's names."""
    first = spark.createDataFrame([line("1", late="3"), line("rowno")], S.DELIVERED_SCHEMA)
    second = spark.createDataFrame([line("2", late="4"), line("3", age="x", late=None)], S.DELIVERED_SCHEMA)
    folder = str(tmp_path / "mixed")
    first.coalesce(1).write.parquet(folder)
    second.withColumnsRenamed(S.HYPHENATED).coalesce(1).write.mode("append").parquet(folder)
    return folder, first.unionAll(second)


def test_files_with_and_without_hyphens_lose_no_value(spark, mixed_folder, tmp_path):
    folder, lines = mixed_folder
    want = sorted(map(repr, cf.typed_borrowers(lines).collect()))
    assert sorted(map(repr, cf.typed_borrowers(cf.read_credit_table(spark, folder)).collect())) == want
    assert sorted(map(repr, cf.typed_borrowers(TR.read_delivered(spark, folder)).collect())) == want
    table = str(tmp_path / "table")
    SC.ingest(SC.read_stream(spark, folder), table, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(map(repr, SC.ingested_borrowers(spark, table).collect())) == want


def test_a_stream_reads_hyphens_that_come_later(spark, tmp_path):
    land, table, checkpoint = (str(tmp_path / n) for n in ("land", "table", "checkpoint"))
    lines = spark.createDataFrame([line("1", late="3")], S.DELIVERED_SCHEMA)
    for delivered in (lines, lines.withColumnsRenamed(S.HYPHENATED)):
        stream = SC.read_stream(spark, land) if delivered is not lines else None
        delivered.write.mode("append").parquet(land)
        SC.ingest(stream or SC.read_stream(spark, land), table, checkpoint).awaitTermination()
    assert [r[LATE] for r in SC.ingested_borrowers(spark, table).collect()] == [3, 3]


def test_a_file_with_other_names_stops_the_load(spark, mixed_folder):
    folder, lines = mixed_folder
    lines.withColumnRenamed("age", "years").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match="only some files of .* (age|years), for example .*parquet"):
        cf.read_credit_table(spark, folder)
