"""Streaming jobs over made-up deliveries: restarts neither lose nor repeat output."""

import datetime

from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab.sources import credit_file as cf
from creditlab.streaming import credit_file as SC

T0 = datetime.datetime(2026, 3, 1, 10, 0)


def app(i, submitted_h, received_h, branch=" br-0001 "):
    # made-up application: only the key, branch and times vary
    return (i, branch, T0 + datetime.timedelta(hours=submitted_h), T0 + datetime.timedelta(hours=received_h),
            0.5, 40, 0, 0.3, 5000, 4, 0, 1, 0, 1)


def deliver(spark, rows, folder):
    spark.createDataFrame(rows, S.APPLICATION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_credit_file_ingest_reads_each_file_once(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    header = ",".join(S.BORROWER_COLUMNS)
    (land / "part-1.csv").write_text(header + "\n1,0,0.5,40,0,0.3,5000,4,0,1,0,1\n2,1,x,41,0,0.3,NA,4,0,1,0,1\n")
    table, cp = str(tmp_path / "table"), str(tmp_path / "cp")
    SC.ingest(SC.read_stream(spark, str(land), "csv"), table, cp).awaitTermination()
    (land / "part-2.csv").write_text("2,1,x,41,0,0.3,NA,4,0,1,0,1\n")
    SC.ingest(SC.read_stream(spark, str(land), "csv"), table, cp).awaitTermination()
    rows = sorted(tuple(r) for r in SC.ingested_borrowers(spark, table).collect())
    batch = sorted(tuple(r) for r in cf.typed_borrowers(cf.read_delivered_csv(spark, str(land))).collect())
    assert rows == batch and len(rows) == 3
    problems = SC.ingested_problems(spark, table)
    assert problems.where(F.col("reason") == "header").count() == 1
    assert problems.where(F.col("reason") == "invalid").count() == 2
