"""What may come: delinquencies still to be expected, and those under falling incomes."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab import tables, workspace
from creditlab.plans import application_scoring as AS
from creditlab.plans import training as TR
from creditlab.plans.application_reports import delinquency_vintage_curves
from creditlab.sources import applications as A

SHOCKS = (0, 10, 20, 30)
AS_OF = datetime.date(2027, 1, 1)


def income_stress_test(spark: SparkSession, data_dir: str, shocks: Sequence[int] = SHOCKS, cutoff: int = S.DEFAULT_CUTOFF,
                       output: str | None = None) -> DataFrame:
    """Expected delinquents if incomes fall by each of ``shocks`` percent while debts stay, and whose risk moves.

    Applications without a positive income keep their values.  The stressed scores are written to ``output``.
    """
    out = output or workspace.new_location(spark, "stressed-scores")
    model = TR.trained_model(spark, tables.table_path(data_dir, tables.CREDIT_FILE), cutoff).model
    left = F.lit(100) - F.col("shock")
    earns = F.col(S.INCOME) > 0
    applications = A.deduplicate(tables.applications(spark, data_dir)).withColumn("shock", F.explode(F.array(*map(F.lit, shocks))))
    stressed = applications.withColumns({
        S.INCOME: F.when(earns, F.floor(F.col(S.INCOME).cast("long") * left / 100).cast("int")).otherwise(F.col(S.INCOME)),
        S.DEBT_RATIO: F.when(earns, (F.col(S.DEBT_RATIO).cast("double") * 100 / left).cast("float")).otherwise(F.col(S.DEBT_RATIO)),
    })
    TR.score(model, stressed, [S.APPLICATION_ID, "shock"]).write.mode("overwrite").parquet(out)
    usual = AS.scored_applications(spark, data_dir, cutoff).select(S.APPLICATION_ID, F.col(TR.PROBABILITY).alias("usual"))
    compared = spark.read.parquet(out).join(usual, S.APPLICATION_ID)
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    return compared.groupBy("shock").agg(
        F.count(F.lit(1)).alias("applications"), F.sum(TR.PROBABILITY).alias("expected_delinquents"),
        count(F.col(TR.PROBABILITY) > F.col("usual")).alias("raised"), count(F.col(TR.PROBABILITY) < F.col("usual")).alias("lowered"))


def delinquency_forecast(spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF) -> DataFrame:
    """Delinquents of each month's applications at the age of the oldest month, forecast from what was known at ``as_of``.

    Earlier months tell by how much the delinquents of a month grow from one month of age to the next.  ``actual`` is
    what the table says about that age, later outcomes included.
    """
    curves = delinquency_vintage_curves(spark, data_dir).select(F.col("month").alias("of"), "as_of", "delinquents")
    months = tables.applications(spark, data_dir).select(A.utc_month(F.col(S.SUBMITTED_AT)).alias("month")).distinct()
    age = F.months_between(F.trunc(F.lit(as_of), "month"), "month").cast("int") - 1
    months = months.withColumn("age", age).where(F.col("age") >= 0).withColumn("horizon", F.max("age").over(Window.partitionBy()))  # a row per month
    ages = months.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("horizon"))))
    seen = (F.col("month") == F.col("of")) & (F.col("as_of") <= F.add_months("month", F.col("at")))
    known = ages.join(curves, seen, "left").groupBy("month", "age", "horizon", "at").agg(
        F.coalesce(F.max_by("delinquents", "as_of"), F.lit(0)).alias("delinquents"))
    later = known.withColumn("next", F.lead("delinquents").over(Window.partitionBy("month").orderBy("at"))).where(F.col("age") > F.col("at"))
    growth = later.groupBy("at").agg(F.coalesce(F.try_divide(F.sum("next"), F.sum("delinquents")), F.lit(1.0)).alias("growth"))
    steps = growth.agg(F.sort_array(F.collect_list(F.struct("at", "growth"))).alias("steps"))  # a number per month of age
    at = lambda place: F.max(F.when(F.col("at") == F.col(place), F.col("delinquents")))
    per = known.groupBy("month", "age", "horizon").agg(at("age").alias("known"), at("horizon").alias("actual")).join(steps, F.lit(True), "left")
    grown = F.aggregate(F.filter("steps", lambda s: s["at"] >= F.col("age")), F.lit(1.0), lambda product, s: product * s["growth"])
    return per.select("month", "age", "known", (F.col("known") * grown).alias("forecast"), "actual")
