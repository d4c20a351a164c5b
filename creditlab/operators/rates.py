"""Delinquency rates by group.

Every report here is one grouped aggregation: Spark computes partial counts
per task (map-side combine) and shuffles one small record per group and task,
so a group holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab import schema as S


def delinquency_rates(df: DataFrame, by: list[Column | str], label: str = S.LABEL,
                      count_name: str = "borrowers") -> DataFrame:
    """Rows, label-1 rows and their share per group; NULL labels are left out.

    Output: the grouping columns, ``count_name``, ``delinquents`` and ``rate``.
    A NULL group value forms its own group.
    """
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.count(F.when(F.col(label) == F.lit(1), F.lit(1))).alias("delinquents"),
        )
        .withColumn("rate", F.col("delinquents") / F.col(count_name))
    )


def ten_year_band(x: Column) -> Column:
    """The largest multiple of ten not above the value (17 gives 10, -3 gives -10)."""
    return (F.floor(x.cast("double") / F.lit(10.0)) * F.lit(10)).cast("int")


def utilization_band(u_clean: Column, cap: int = 20) -> Column:
    """floor(10 * utilization) capped at ``cap``, on the value widened to double; NULL stays NULL."""
    return F.when(u_clean.isNotNull(), F.least(F.floor(u_clean.cast("double") * F.lit(10.0)), F.lit(cap))).cast("int")


def income_status(income: Column) -> Column:
    """'missing', 'zero', 'negative' or 'positive' reported income."""
    return (
        F.when(income.isNull(), F.lit("missing"))
        .when(income == F.lit(0), F.lit("zero"))
        .when(income < F.lit(0), F.lit("negative"))
        .otherwise(F.lit("positive"))
    )
