"""Exact ranks of column values: medians and equal-share bins without sorting rows.

Rows are first reduced to counts per distinct value, so a value that a third of
all rows share costs one record per task; only the distinct values are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab.operators import ranking as RK


def value_counts(df: DataFrame, columns: list[str], **sums: Column) -> DataFrame:
    """``column``, ``value`` (double, NULL included), its ``rows``, and the sum of every expression in ``sums``."""
    one_each = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]))
    long = df.select(*columns, *[e.alias(n) for n, e in sums.items()]).select(*sums, one_each)
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(n).alias(n) for n in sums])


def typical_values(counts: DataFrame) -> dict[str, float]:
    """Per column the smallest value with at least half of its non-NULL values at or below it.

    ``counts`` comes from ``value_counts``, best written first.  A column without values is left out.
    """
    ranked = RK.running_totals(counts.where(F.col("value").isNotNull()), ["value"], ["rows"], ["column"])
    upper = ranked.where(F.col("rows_cum") * 2 >= F.col("rows_total"))
    return {r["column"]: r["value"] for r in upper.groupBy("column").agg(F.min("value").alias("value")).collect()}


def equal_share_bins(counts: DataFrame, bins: int = 10) -> DataFrame:
    """``counts`` with each value's ``bin``: 1 + the share of smaller values in ``bins``-ths, rounded down; 0 for NULL."""
    ranked = RK.running_totals(counts.where(F.col("value").isNotNull()), ["value"], ["rows"], ["column"])
    smaller = F.col("rows_cum") - F.col("rows")
    placed = ranked.select(*counts.columns, (F.floor(smaller * bins / F.col("rows_total")) + 1).cast("int").alias("bin"))
    return placed.unionByName(counts.where(F.col("value").isNull()).withColumn("bin", F.lit(0)))
