"""Delivered loan applications and their recorded outcomes.

Applications may be delivered more than once (identical rows); outcomes may be
corrected by later records for the same application.  These helpers reduce
both to one row per application with grouped aggregations, which Spark
pre-aggregates in each task before shuffling on the application key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab import schema as S


def branch(code: Column | None = None) -> Column:
    """Branch code with surrounding spaces removed and upper-cased; NULL stays NULL."""
    code = F.col(S.BRANCH_CODE) if code is None else code
    return F.upper(F.trim(code))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def deduplicate(applications: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per application_id, as delivered (its repeated rows are identical).

    With ``with_copies`` a ``copies`` column counts its deliveries.  No value is
    changed, trimmed or re-cased.
    """
    cols = [c for c in applications.columns if c != S.APPLICATION_ID]
    aggs = [F.first(c).alias(c) for c in cols]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    return applications.groupBy(S.APPLICATION_ID).agg(*aggs).select(
        S.APPLICATION_ID, *cols, *(["copies"] if with_copies else []))


def latest_labels(outcomes: DataFrame) -> DataFrame:
    """The latest recorded label per application, from labelled outcome rows.

    Rows with a NULL label are ignored; ``records`` counts the distinct
    (application, recorded_at) pairs.  Rows equal in both are copies; they
    collapse in each task before any shuffle (the distinct count aggregates on
    application and time first), so a record repeated very many times costs
    one row per task.  The result is hash-partitioned on the application key,
    which the joins that follow reuse.
    """
    labelled = outcomes.where(F.col(S.LABEL).isNotNull())
    return labelled.groupBy(S.APPLICATION_ID).agg(
        F.max(S.RECORDED_AT).alias(S.RECORDED_AT),
        F.max_by(S.LABEL, S.RECORDED_AT).alias(S.LABEL),
        F.count_distinct(S.RECORDED_AT).alias("records"),
    )


def merge_outcome_history(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add a batch of outcomes to the history of distinct labelled records.

    Records already present (same application and recorded_at) are not added
    again, so merging a batch twice or in another order gives the same history.
    """
    incoming = (
        batch.where(F.col(S.LABEL).isNotNull())
        .select(S.APPLICATION_ID, S.RECORDED_AT, S.LABEL)
        .dropDuplicates([S.APPLICATION_ID, S.RECORDED_AT])
    )
    if history is None:
        return incoming
    new = incoming.join(history.select(S.APPLICATION_ID, S.RECORDED_AT),
                        [S.APPLICATION_ID, S.RECORDED_AT], "left_anti")
    return history.select(S.APPLICATION_ID, S.RECORDED_AT, S.LABEL).unionByName(new)
