"""Order statistics computed without funnelling data through one task.

Running totals in a global order are the building block of exact ROC AUC,
the Kolmogorov-Smirnov statistic and equal-size score bands.  A window over
the whole table would sort every row in one task; instead the rows are
cut into slices between fixed keys, each slice is summed by itself, and the
slices' totals (one row per slice and group) are added back as offsets.  A
row's slice follows from its own key, so a recomputed task gives the same sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "__slice"
SAMPLE_PER_SLICE = 50


def _slice_bounds(df: DataFrame, order_by: list[str], slices: int) -> list[Column]:
    """Keys that cut the rows into about equal slices, from a fixed number of rows chosen by hash."""
    keys = df.select(*order_by)
    sample = keys.orderBy(F.xxhash64(*order_by)).limit(slices * SAMPLE_PER_SLICE).orderBy(*order_by).collect()
    chosen = [sample[i * len(sample) // slices] for i in range(1, slices)] if sample else []
    return [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, keys.schema)]) for row in dict.fromkeys(chosen)]


def _slice_of(key: Column, bounds: list[Column], first: int = 0) -> Column:
    """How many bounds lie below the key, by halving."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(key > bounds[middle], _slice_of(key, bounds[middle + 1:], first + middle + 1)).otherwise(
        _slice_of(key, bounds[:middle], first))


def running_totals(df: DataFrame, order_by: list[str], values: list[str],
                   group_by: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``values`` in ``order_by`` order, per group.

    Adds ``<value>_cum`` (the running sum) and ``<value>_total`` (the group's
    total) as doubles.  Rows equal in the ordering key get successive sums in
    an arbitrary order, so callers aggregate ties first or add a unique column
    to ``order_by``.
    """
    group_by = list(group_by or [])
    slices = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = _slice_of(F.struct(*order_by), _slice_bounds(df, order_by, slices))
    rows = df.withColumn(SLICE, place)
    inside = Window.partitionBy(SLICE, *group_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.groupBy(SLICE, *group_by).agg(*[F.coalesce(F.sum(F.col(v).cast("double")), F.lit(0.0)).alias(v) for v in values])
    before = Window.partitionBy(*group_by).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(SLICE).alias("__o_slice"), *[F.col(g).alias(f"__o_{g}") for g in group_by],
        *[F.coalesce(F.sum(v).over(before), F.lit(0.0)).alias(f"__off_{v}") for v in values],
        *[F.sum(v).over(Window.partitionBy(*group_by)).alias(f"__tot_{v}") for v in values],
    )
    summed = rows.withColumns({f"{v}_cum": F.coalesce(F.sum(F.col(v).cast("double")).over(inside), F.lit(0.0)) for v in values})
    cond = F.col(SLICE) == F.col("__o_slice")
    for g in group_by:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__o_{g}"))
    return summed.join(offsets, cond).select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"{v}_cum") + F.col(f"__off_{v}")).alias(f"{v}_cum") for v in values],
        *[F.col(f"__tot_{v}").alias(f"{v}_total") for v in values],
    )


def _positive(label: Column) -> Column:
    return F.when(label == F.lit(1), F.lit(1)).otherwise(F.lit(0))


def score_label_counts(df: DataFrame, score: str, label: str, group_by: list[str]) -> DataFrame:
    """Positives and negatives per group and distinct score (NULL labels left out)."""
    lab = F.col(label)
    return (
        df.where(lab.isNotNull() & F.col(score).isNotNull())
        .groupBy(*group_by, F.col(score).alias("__score"))
        .agg(F.sum(_positive(lab)).cast("double").alias("__pos"),
             F.sum(1 - _positive(lab)).cast("double").alias("__neg"))
    )


def auc(df: DataFrame, score: str, label: str, group_by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve of ``score`` against a 0/1 label, per group.

    The probability that a random positive scores above a random negative, ties
    counting half.  Output: the group columns, ``rows``, ``positives`` and
    ``auc`` (NULL when a group lacks either label).
    """
    group_by = list(group_by or [])
    counts = score_label_counts(df, score, label, group_by)
    cum = running_totals(counts, ["__score"], ["__neg"], group_by)
    below = F.col("__neg_cum") - F.col("__neg")
    per_group = cum.groupBy(*group_by).agg(
        F.sum(F.col("__pos") * (below + F.lit(0.5) * F.col("__neg"))).alias("__u"),
        F.sum("__pos").alias("__p"), F.sum("__neg").alias("__n"),
    )
    return per_group.select(
        *group_by,
        (F.col("__p") + F.col("__n")).cast("long").alias("rows"),
        F.col("__p").cast("long").alias("positives"),
        F.when((F.col("__p") > 0) & (F.col("__n") > 0),
               F.try_divide(F.col("__u"), F.col("__p") * F.col("__n"))).alias("auc"),
    )


def ks_statistic(df: DataFrame, score: str, label: str) -> DataFrame:
    """Largest gap between the score distributions of label-1 and label-0 rows.

    NULL when either label is absent.
    """
    counts = score_label_counts(df, score, label, [])
    cum = running_totals(counts, ["__score"], ["__pos", "__neg"])
    gap = F.abs(F.try_divide(F.col("__pos_cum"), F.col("__pos_total"))
                - F.try_divide(F.col("__neg_cum"), F.col("__neg_total")))
    ok = (F.col("__pos_total") > 0) & (F.col("__neg_total") > 0)
    return cum.agg(F.max(F.when(ok, gap)).alias("ks"))


def equal_size_bands(df: DataFrame, order_by: list[str], bands: int = 10, name: str = "band") -> DataFrame:
    """Cut rows, in ``order_by`` order, into ``bands`` bands whose sizes differ by at most one.

    Band 1 holds the lowest keys.  Include a unique column in ``order_by`` so
    ties are split deterministically.
    """
    numbered = running_totals(df.withColumn("__one", F.lit(1)), order_by, ["__one"])
    position = F.col("__one_cum") - F.lit(1)
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.floor(F.try_divide(position * F.lit(bands), F.col("__one_total"))) + 1).cast("int").alias(name),
    )


def counted_bands(counts: DataFrame, order_by: list[str], rows: str = "rows", bands: int = 10, name: str = "band") -> DataFrame:
    """Like ``equal_size_bands`` for rows that are given as counts: ``rows`` equal ones for each key.

    Equal rows that reach over a border are dealt out by number, so a key appears once for every band it has a part
    in, with that part as ``rows``.  A line repeated very many times costs one row.
    """
    ranked = running_totals(counts, order_by, [rows])
    end, total = F.col(f"{rows}_cum"), F.col(f"{rows}_total")
    start = end - F.col(rows)
    band_of = lambda position: F.floor(position * bands / total).cast("int") + 1
    spread = ranked.where(F.col(rows) > 0).withColumn(name, F.explode(F.sequence(band_of(start), band_of(end - 1))))
    part = F.least(end, F.ceil(F.col(name) * total / bands)) - F.greatest(start, F.ceil((F.col(name) - 1) * total / bands))
    return spread.withColumn(rows, part.cast("long")).select(*counts.columns, name)
