"""Jobs over delivered loan applications and their recorded outcomes.

Applications arrive with redeliveries, late arrivals and a skewed branch mix
(one online branch takes about a tenth of them).  Every report reduces them
with grouped aggregations that pre-aggregate in each task, so the large branch
costs one partial record per task rather than a hot shuffle partition.
De-duplication and outcome merging group on the application key; the joins
between the two then reuse that hash partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab import tables, workspace
from creditlab.operators.profiles import count_if
from creditlab.sources import applications as A

HOUR_MICROS = 3_600_000_000


def _distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.deduplicate(tables.applications(spark, data_dir))


def _delay_micros() -> F.Column:
    return F.unix_micros(F.col(S.RECEIVED_AT)) - F.unix_micros(F.col(S.SUBMITTED_AT))


def latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest recorded label per application, from all outcome records."""
    return A.latest_labels(tables.outcomes(spark, data_dir))


def application_dedup(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per application as delivered, with its number of deliveries; written as a table."""
    out = output or workspace.new_location(spark, "applications-deduplicated")
    A.deduplicate(tables.applications(spark, data_dir), with_copies=True).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


#: Parts of the label table, by a hash of the application.
LABEL_BUCKETS = 256
HISTORY_SCHEMA = f"{S.APPLICATION_ID} bigint, {S.RECORDED_AT} timestamp, `{S.LABEL}` float, version int, bucket int"


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(S.APPLICATION_ID), F.lit(buckets)).cast("int")


def merge_outcome_batch(spark: SparkSession, batch: DataFrame, table_dir: str, version: int, buckets: int = LABEL_BUCKETS) -> DataFrame:
    """Upsert a batch of outcomes into the label table kept under ``table_dir``; the labels after it.

    The table keeps all distinct labelled records, in parts by application.  A merge writes only the parts that the
    batch has applications of, under ``history/version=<version>``, and then ``parts-<version>``, which tells the
    version of every part.  Earlier versions stay readable.  Re-merging records already present changes nothing, so
    merges are idempotent and independent of batch order.  The number of parts is fixed by the first merge.
    """
    before = spark.read.parquet(f"{table_dir}/parts-{version - 1}") if version > 0 else None
    incoming = batch.where(F.col(S.LABEL).isNotNull())
    touched = incoming.select(_bucket(buckets).alias("bucket")).distinct()
    history = _records(spark, table_dir, before.join(touched, "bucket", "left_semi")) if before is not None else None
    merged = A.merge_outcome_history(history, incoming).withColumn("bucket", _bucket(buckets))
    merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table_dir}/history/version={version}")
    parts = touched.withColumn("version", F.lit(version))
    if before is not None:
        parts = parts.unionByName(before.join(touched, "bucket", "left_anti"))
    parts.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/parts-{version}")
    return A.latest_labels(_records(spark, table_dir, spark.read.parquet(f"{table_dir}/parts-{version}")))


def _records(spark: SparkSession, table_dir: str, parts: DataFrame) -> DataFrame:
    """The records in these versions of the table's parts; Spark reads no other folder."""
    records = spark.read.schema(HISTORY_SCHEMA).parquet(f"{table_dir}/history")
    return records.join(F.broadcast(parts), ["version", "bucket"]).select(S.APPLICATION_ID, S.RECORDED_AT, S.LABEL)


def outcome_latest_labels(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The label table after merging all recorded outcomes into an empty one."""
    table_dir = table_dir or workspace.new_location(spark, "outcome-labels")
    return merge_outcome_batch(spark, tables.outcomes(spark, data_dir), table_dir, 0)


def application_volume_by_branch_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and late arrivals (over one hour) per branch and UTC day of submission."""
    apps = _distinct(spark, data_dir)
    return apps.groupBy(A.branch().alias("branch"), A.utc_date(F.col(S.SUBMITTED_AT)).alias("day")).agg(
        F.count(F.lit(1)).alias("applications"),
        count_if(_delay_micros() > F.lit(HOUR_MICROS)).alias("late"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of submission: applications, late arrivals and the longest delay."""
    first = tables.applications(spark, data_dir).groupBy(S.APPLICATION_ID).agg(
        F.first(S.SUBMITTED_AT).alias(S.SUBMITTED_AT), F.min(S.RECEIVED_AT).alias(S.RECEIVED_AT))
    return first.groupBy(A.utc_date(F.col(S.SUBMITTED_AT)).alias("day")).agg(
        F.count(F.lit(1)).alias("applications"),
        count_if(_delay_micros() > F.lit(HOUR_MICROS)).alias("late"),
        F.max(F.floor(_delay_micros() / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"),
    )


def _labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return _distinct(spark, data_dir).join(latest_labels(spark, data_dir), S.APPLICATION_ID)


def branch_delinquency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed delinquency rate of labelled applications per branch."""
    rows = _labelled_applications(spark, data_dir)
    return rows.groupBy(A.branch().alias("branch")).agg(
        F.count(F.lit(1)).alias("applications"),
        count_if(F.col(S.LABEL) == F.lit(1)).alias("delinquents"),
    ).withColumn("rate", F.col("delinquents") / F.col("applications"))


def label_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed delinquency rate of labelled applications per month of submission."""
    rows = _labelled_applications(spark, data_dir)
    return rows.groupBy(A.utc_month(F.col(S.SUBMITTED_AT)).alias("month")).agg(
        F.count(F.lit(1)).alias("applications"),
        count_if(F.col(S.LABEL) == F.lit(1)).alias("delinquents"),
    ).withColumn("rate", F.col("delinquents") / F.col("applications"))


def delinquency_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each month's applications at the end of every later month that recorded outcomes.

    An application's latest outcome of a month changes the counts from that month on, so the curves are running sums
    of monthly changes, a few rows per month of submission.
    """
    apps = tables.applications(spark, data_dir).groupBy(S.APPLICATION_ID).agg(
        A.utc_month(F.first(S.SUBMITTED_AT)).alias("month"))
    known = tables.outcomes(spark, data_dir).where(F.col(S.LABEL).isNotNull()).groupBy(
        S.APPLICATION_ID, A.utc_month(F.col(S.RECORDED_AT)).alias("as_of")).agg(
        F.max_by((F.col(S.LABEL) == F.lit(1)).cast("int"), S.RECORDED_AT).alias("bad"))
    before = F.lag("bad").over(Window.partitionBy(S.APPLICATION_ID).orderBy("as_of"))
    changes = known.select(S.APPLICATION_ID, "as_of", before.isNull().cast("int").alias("labelled"),
                           (F.col("bad") - F.coalesce(before, F.lit(0))).alias("delinquents"))
    monthly = changes.join(apps, S.APPLICATION_ID).groupBy("month", "as_of").agg(
        F.sum("labelled").alias("labelled"), F.sum("delinquents").alias("delinquents"))
    so_far = Window.partitionBy("month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    submitted = apps.groupBy("month").agg(F.count(F.lit(1)).alias("applications"))
    return monthly.join(submitted, "month").select(
        "month", "as_of", "applications", F.sum("labelled").over(so_far).alias("labelled"),
        F.sum("delinquents").over(so_far).alias("delinquents"),
    ).withColumn("rate", F.col("delinquents") / F.col("labelled"))


def outcome_corrections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often outcomes are corrected, how often the label flips, and repeated rows.

    One grouping by the full record gives each distinct row and its multiplicity;
    a second by application gives the per-application facts; a global
    aggregate counts them.  No join, and hot applications cost nothing extra.
    """
    outcomes = tables.outcomes(spark, data_dir)
    rows = outcomes.groupBy(S.APPLICATION_ID, S.RECORDED_AT, S.LABEL).agg(F.count(F.lit(1)).alias("n"))
    labelled = F.col(S.LABEL).isNotNull()
    per_app = rows.groupBy(S.APPLICATION_ID).agg(
        F.sum(F.col("n") - 1).alias("repeats"),
        F.count_distinct(F.when(labelled, F.col(S.RECORDED_AT))).alias("records"),
        F.min(F.when(labelled, F.col(S.LABEL))).alias("lo"),
        F.max(F.when(labelled, F.col(S.LABEL))).alias("hi"),
    )
    return per_app.agg(
        count_if(F.col("records") > 0).alias("applications"),
        count_if(F.col("records") > 1).alias("corrected"),
        count_if(F.col("lo") != F.col("hi")).alias("flipped"),
        F.coalesce(F.sum("repeats"), F.lit(0)).cast("long").alias("repeated_rows"),
    )


def predictor_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of submission and predictor: applications, NULLs and mean."""
    apps = _distinct(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(S.PREDICTORS):
        aggs += [count_if(F.col(c).isNull()).alias(f"__n{i}"), F.avg(F.col(c).cast("double")).alias(f"__m{i}")]
    monthly = apps.groupBy(A.utc_month(F.col(S.SUBMITTED_AT)).alias("month")).agg(*aggs)
    return monthly.select("month", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("__rows").alias("applications"),
                 F.col(f"__n{i}").alias("nulls"), F.col(f"__m{i}").alias("mean"))
        for i, c in enumerate(S.PREDICTORS)
    ])))


def data_quality_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: missing income, reporting codes, utilization outliers and any NULL predictor."""
    apps = _distinct(spark, data_dir)
    coded = F.lit(False)
    for c in S.LATE_COUNTS:
        coded = coded | F.coalesce(F.col(c) > F.lit(S.LATE_CODE_LIMIT), F.lit(False))
    any_null = F.lit(False)
    for c in S.PREDICTORS:
        any_null = any_null | F.col(c).isNull()
    return apps.groupBy(A.branch().alias("branch")).agg(
        F.count(F.lit(1)).alias("applications"),
        count_if(F.col(S.INCOME).isNull()).alias("income_missing"),
        count_if(coded).alias("coded"),
        count_if(F.col(S.UTILIZATION) > F.lit(S.UTILIZATION_OUTLIER_LIMIT)).alias("outliers"),
        count_if(any_null).alias("any_null"),
    )


def income_quantiles_by_branch_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of income per branch (sketch per task)."""
    apps = _distinct(spark, data_dir).where(F.col(S.INCOME).isNotNull())
    q = F.percentile_approx(F.col(S.INCOME), F.array(F.lit(0.5), F.lit(0.9)), 10000)
    return (
        apps.groupBy(A.branch().alias("branch"))
        .agg(F.count(F.lit(1)).alias("incomes"), q.alias("q"))
        .select("branch", "incomes", F.col("q")[0].cast("int").alias("median"),
                F.col("q")[1].cast("int").alias("p90"))
    )



# ---------------------------------------------------------------- SQL statements

_APPS = "(SELECT * FROM loan_applications QUALIFY row_number() OVER (PARTITION BY application_id) = 1)"
_BRANCH = "upper(trim(branch_code))"
_DAY = "CAST(submitted_at AT TIME ZONE 'UTC' AS DATE)"
_MONTH = f"CAST(date_trunc('month', {_DAY}) AS DATE)"
_DELAY_US = "(epoch_us(received_at) - epoch_us(submitted_at))"
_LABELS = (
    "(SELECT application_id, max(recorded_at) AS recorded_at, arg_max(SeriousDlqin2yrs, recorded_at) "
    "AS SeriousDlqin2yrs, count(DISTINCT recorded_at) AS records FROM loan_outcomes "
    "WHERE SeriousDlqin2yrs IS NOT NULL GROUP BY application_id)"
)

# One row per application as delivered, with its number of deliveries.
APPLICATION_DEDUP_SQL = (
    f"SELECT a.*, c.copies FROM {_APPS} a JOIN (SELECT application_id, count(*) AS copies "
    "FROM loan_applications GROUP BY 1) c USING (application_id)"
)
# Latest label per application.
OUTCOME_LATEST_LABELS_SQL = f"SELECT * FROM {_LABELS}"
# Applications and late arrivals per branch and UTC day.
APPLICATION_VOLUME_BY_BRANCH_DAY_SQL = (
    f"SELECT {_BRANCH} AS branch, {_DAY} AS day, count(*) AS applications, "
    f"count(*) FILTER (WHERE {_DELAY_US} > {HOUR_MICROS}) AS late FROM {_APPS} GROUP BY 1, 2"
)
# Late arrivals per UTC day, delay measured from the first delivery.
LATE_ARRIVAL_REPORT_SQL = (
    f"SELECT {_DAY} AS day, count(*) AS applications, count(*) FILTER (WHERE {_DELAY_US} > {HOUR_MICROS}) AS late, "
    f"CAST(max(floor({_DELAY_US} / 1000000)) AS BIGINT) AS max_delay_seconds FROM "
    "(SELECT application_id, any_value(submitted_at) AS submitted_at, min(received_at) AS received_at "
    "FROM loan_applications GROUP BY 1) GROUP BY 1"
)
# Observed delinquency rate of labelled applications per branch.
BRANCH_DELINQUENCY_RATES_SQL = (
    f"SELECT {_BRANCH} AS branch, count(*) AS applications, count(*) FILTER (WHERE l.SeriousDlqin2yrs = 1) "
    f"AS delinquents, count(*) FILTER (WHERE l.SeriousDlqin2yrs = 1) / count(*) AS rate "
    f"FROM {_APPS} a JOIN {_LABELS} l USING (application_id) GROUP BY 1"
)
# Observed delinquency rate of labelled applications per month of submission.
LABEL_DRIFT_BY_MONTH_SQL = (
    f"SELECT {_MONTH} AS month, count(*) AS applications, count(*) FILTER (WHERE l.SeriousDlqin2yrs = 1) "
    f"AS delinquents, count(*) FILTER (WHERE l.SeriousDlqin2yrs = 1) / count(*) AS rate "
    f"FROM {_APPS} a JOIN {_LABELS} l USING (application_id) GROUP BY 1"
)
# Outcomes known of each month's applications at the end of later months.
DELINQUENCY_VINTAGE_CURVES_SQL = f"""
WITH apps AS (SELECT application_id, {_MONTH} AS month FROM {_APPS}),
records AS (
  SELECT application_id, month, recorded_at, SeriousDlqin2yrs AS label,
         CAST(date_trunc('month', CAST(recorded_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS as_of
  FROM loan_outcomes JOIN apps USING (application_id) WHERE SeriousDlqin2yrs IS NOT NULL),
known AS (
  SELECT p.month, p.as_of, application_id, arg_max(label, recorded_at) AS label
  FROM (SELECT DISTINCT month, as_of FROM records) p JOIN records r ON r.month = p.month AND r.as_of <= p.as_of
  GROUP BY ALL)
SELECT month, as_of, any_value(applications) AS applications, count(*) AS labelled,
       count(*) FILTER (WHERE label = 1) AS delinquents, count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM known JOIN (SELECT month, count(*) AS applications FROM apps GROUP BY 1) USING (month) GROUP BY 1, 2
"""
# Corrected and flipped outcomes, and repeated outcome rows.
OUTCOME_CORRECTIONS_REPORT_SQL = (
    "SELECT (SELECT count(DISTINCT application_id) FROM loan_outcomes WHERE SeriousDlqin2yrs IS NOT NULL) "
    "AS applications, (SELECT count(*) FROM (SELECT application_id FROM loan_outcomes WHERE SeriousDlqin2yrs "
    "IS NOT NULL GROUP BY 1 HAVING count(DISTINCT recorded_at) > 1)) AS corrected, (SELECT count(*) FROM "
    "(SELECT application_id FROM loan_outcomes WHERE SeriousDlqin2yrs IS NOT NULL GROUP BY 1 HAVING "
    "min(SeriousDlqin2yrs) <> max(SeriousDlqin2yrs))) AS flipped, (SELECT count(*) FROM loan_outcomes) - "
    "(SELECT count(*) FROM (SELECT DISTINCT * FROM loan_outcomes)) AS repeated_rows"
)
# Monthly applications, NULLs and mean of each predictor.
PREDICTOR_DRIFT_BY_MONTH_SQL = " UNION ALL ".join(
    f"SELECT {_MONTH} AS month, '{c}' AS \"column\", count(*) AS applications, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS nulls, avg(CAST({c} AS DOUBLE)) AS mean FROM {_APPS} GROUP BY 1"
    for c in S.PREDICTORS
)
# Missing income, codes, outliers and any NULL predictor per branch.
DATA_QUALITY_BY_BRANCH_SQL = (
    f"SELECT {_BRANCH} AS branch, count(*) AS applications, count(*) FILTER (WHERE MonthlyIncome IS NULL) "
    "AS income_missing, count(*) FILTER (WHERE " + " OR ".join(f"coalesce({c} > 90, false)" for c in S.LATE_COUNTS)
    + ") AS coded, count(*) FILTER (WHERE RevolvingUtilizationOfUnsecuredLines > 1000) AS outliers, "
    "count(*) FILTER (WHERE " + " OR ".join(f"{c} IS NULL" for c in S.PREDICTORS)
    + f") AS any_null FROM {_APPS} GROUP BY 1"
)
# Distinct applications as delivered.
DISTINCT_APPLICATIONS_SQL = f"SELECT * FROM {_APPS}"
# Distinct applications per branch and UTC hour of submission.
APPLICATION_HOURLY_COUNTS_SQL = (
    f"SELECT {_BRANCH} AS branch, time_bucket(INTERVAL 1 HOUR, submitted_at) AS window_start, "
    f"time_bucket(INTERVAL 1 HOUR, submitted_at) + INTERVAL 1 HOUR AS window_end, "
    f"count(DISTINCT application_id) AS applications FROM loan_applications GROUP BY 1, 2, 3"
)
