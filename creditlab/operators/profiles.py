"""Column profiles of borrower tables: missing values, codes, outliers, spread.

Each profile is a single global aggregation (one pass, partial aggregates per
task, one tiny record per task shuffled) whose one-row result is then turned
into one row per column with ``inline``.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlab import schema as S
from creditlab.sources import credit_file as cf


def rows_of(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one output row per struct."""
    return agg_row.select(F.inline(F.array(*structs)))


def count_if(condition: Column) -> Column:
    """Number of rows where the condition holds (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))


def missing_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: NULL count, all rows and the NULL share."""
    columns = columns or df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)],
    )
    return rows_of(agg, [
        F.struct(
            F.lit(c).alias("column"), F.col(f"__n{i}").alias("nulls"), F.col("__rows").alias("rows"),
            (F.col(f"__n{i}") / F.col("__rows")).alias("share"),
        )
        for i, c in enumerate(columns)
    ])


def sentinel_codes(df: DataFrame, columns: list[str] = S.LATE_COUNTS,
                   codes: tuple[int, ...] = S.LATE_CODES) -> DataFrame:
    """Per late count and code: rows holding it, and those whose other counts differ.

    ``mixed`` counts rows where the other counts are not all equal to the same
    code; a NULL count is never equal.
    """
    aggs, structs = [], []
    for i, c in enumerate(columns):
        others = [o for o in columns if o != c]
        for j, code in enumerate(codes):
            holds = F.col(c) == F.lit(code)
            same = F.lit(True)
            for o in others:
                same = same & F.coalesce(F.col(o) == F.lit(code), F.lit(False))
            aggs += [count_if(holds).alias(f"__r{i}_{j}"), count_if(holds & ~same).alias(f"__m{i}_{j}")]
            structs.append(F.struct(
                F.lit(c).alias("column"), F.lit(code).alias("code"),
                F.col(f"__r{i}_{j}").alias("rows"), F.col(f"__m{i}_{j}").alias("mixed"),
            ))
    return rows_of(df.agg(*aggs), structs)


def utilization_outliers(df: DataFrame, column: str = S.UTILIZATION,
                         limit: float = S.UTILIZATION_OUTLIER_LIMIT) -> DataFrame:
    """Outliers above the limit, values at it, values above one and the largest."""
    u = F.col(column)
    return df.agg(
        count_if(u > F.lit(limit)).alias("outliers"),
        count_if(u == F.lit(limit)).alias("at_limit"),
        count_if((u > F.lit(1)) & (u <= F.lit(limit))).alias("above_one"),
        F.max(u).cast("float").alias("largest"),
        F.count(F.lit(1)).alias("rows"),
    )


def malformed_fields(lines: DataFrame) -> DataFrame:
    """Per delivered column: missing fields, fields that fail to parse, longest bad field."""
    lines = cf.credit_lines(lines)
    names = lines.columns
    body = lines.where(~cf.is_header(F.col(names[0])))
    aggs, structs = [], []
    for i, (n, (_, t)) in enumerate(zip(names, S.BORROWER_FIELDS)):
        field = F.col(n)
        bad = cf.is_invalid(field, t)
        aggs += [
            count_if(cf.is_missing(field)).alias(f"__m{i}"),
            count_if(bad).alias(f"__i{i}"),
            F.max(F.when(bad, F.length(field))).alias(f"__l{i}"),
        ]
        structs.append(F.struct(
            F.lit(n).alias("column"), F.col(f"__m{i}").alias("missing"),
            F.col(f"__i{i}").alias("invalid"), F.col(f"__l{i}").cast("int").alias("longest"),
        ))
    return rows_of(body.agg(*aggs), structs)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Distinct non-header lines that occur at least twice, with their count.

    Fields compare as text; NULL equals NULL.  The grouping aggregates partially
    per task before the shuffle, so a line repeated many times costs one record
    per task.
    """
    lines = cf.credit_lines(lines)
    names = lines.columns
    return (
        lines.where(~cf.is_header(F.col(names[0])))
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(F.col(names[0]).alias("rowno"), "copies")
    )


def summary_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column."""
    aggs, structs = [], []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"__c{i}"), F.avg(x).alias(f"__a{i}"), F.stddev_samp(x).alias(f"__s{i}"),
            F.min(x).alias(f"__lo{i}"), F.max(x).alias(f"__hi{i}"),
        ]
        structs.append(F.struct(
            F.lit(c).alias("column"), F.col(f"__c{i}").alias("count"), F.col(f"__a{i}").alias("mean"),
            F.when(F.col(f"__c{i}") >= 2, F.col(f"__s{i}")).alias("stddev"),
            F.col(f"__lo{i}").alias("min"), F.col(f"__hi{i}").alias("max"),
        ))
    return rows_of(df.agg(*aggs), structs)


#: Size of a quantile sketch: a rank is then off by less than a thousandth of the rows, with a wide margin.
SKETCH_SIZE = 16_384
#: Groups of tasks whose sketches are merged side by side before the last merge.
SKETCH_GROUPS = 64


def approx_quantiles(df: DataFrame, columns: list[str], quantiles: list[float],
                     size: int = SKETCH_SIZE, name: str = "column") -> DataFrame:
    """Approximate quantiles per column, as values that occur; NULL for a column without values.

    Each task builds one sketch per column.  They are merged in two levels, so
    that the last task merges a fixed number of them however many tasks there
    are.
    """
    sketches = [f"__s{i}" for i in range(len(columns))]
    group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS))
    parts = df.select(group.alias("__group"), *[F.col(c).cast("double").alias(s) for c, s in zip(columns, sketches)])
    merged = parts.groupBy("__group").agg(*[F.kll_sketch_agg_double(s, size).alias(s) for s in sketches]).agg(
        *[F.kll_merge_agg_double(s, size).alias(s) for s in sketches])
    by_column = rows_of(merged, [F.struct(F.lit(c).alias(name), F.col(s).alias("sketch")) for c, s in zip(columns, sketches)])
    ranks = F.array(*[F.lit(float(q)) for q in quantiles])
    values = F.when(F.kll_sketch_get_n_double("sketch") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)).otherwise(
        F.array_repeat(F.lit(None).cast("double"), len(quantiles)))
    return by_column.select(name, ranks.alias("q"), values.alias("value")).select(name, F.inline(F.arrays_zip("q", "value")))


def _value_key(c: Column) -> Column:
    """A column's value with -0.0 folded into 0.0, so floats compare as values."""
    return F.when(c == F.lit(0), F.lit(0)).otherwise(c)


def approx_distinct(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-NULL values per column (HyperLogLog++).

    ``rsd`` is the relative standard deviation: 0.02 keeps two deviations
    within 4%, with a 4096-register sketch per column and task.
    """
    columns = columns or df.columns
    aggs = [
        F.approx_count_distinct(_value_key(F.col(c)).cast(df.schema[c].dataType), rsd).alias(f"__d{i}")
        for i, c in enumerate(columns)
    ]
    return rows_of(df.agg(*aggs), [
        F.struct(F.lit(c).alias("column"), F.col(f"__d{i}").alias("distinct_values"))
        for i, c in enumerate(columns)
    ])
