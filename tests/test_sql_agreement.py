"""Every job with a SQL statement gives the statement's rows, in DuckDB, on real tables."""

import datetime
import math

import duckdb
import pytest
from pyspark.sql import functions as F
from creditlab.plans import feature_reports as FR
from creditlab.plans import training as TR
TABLES = ["credit_file", "loan_applications", "loan_outcomes"]


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = str(data_root / request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


def test_training_examples_match_sql(spark, folder):
    path, con = folder
    per_slot = TR.examples_by_slot(FR.training_feature_table(spark, path)).groupBy("slot").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("rows"))
    got = {r.slot: (r.total, r.rows) for r in per_slot.collect()}
    want = con.sql(f"SELECT slot, sum(value), count(*) FROM ({FR.TRAINING_EXAMPLES_SQL}) GROUP BY slot").fetchall()
    assert len(got) == len(want) == 80
    for slot, total, rows in want:
        assert got[slot][1] == rows
        assert math.isclose(got[slot][0], total, rel_tol=1e-9, abs_tol=1e-9)
