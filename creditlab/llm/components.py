"""Connected components of a table of links, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlab.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every node of ``links`` (a, b).

    In every round each node joins its neighbour of lowest rank, if that is lower than its own; then the links
    between the joined nodes remain.  Ranks are hashes, so chains of ascending ids shrink as fast as any others.
    """
    rank = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
    links = written(links.select("a", "b").filter("a <> b").distinct(), "links")
    names = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(rank("b")).alias("other"))
        joins = written(lowest.select("a", F.least(rank("a"), "other")["node"].alias("to")), "joins")
        first, second = joins.toDF("a", "to_a"), joins.toDF("b", "to_b")
        links = written(links.join(first, "a").join(second, "b").filter("to_a <> to_b")
                        .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        names = written(names.join(joins.toDF("root", "to"), "root", "left")
                        .select("node", F.coalesce("to", "root").alias("root")), "names")
    smallest = names.groupBy("root").agg(F.min("node").alias("component"))
    return names.join(smallest, "root").select("node", "component")
