"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.llm.frames import stored


def _stars(links: DataFrame) -> DataFrame:
    """One pass of joining every node's larger, then smaller neighbours to its smallest one."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    larger = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
    joined = larger.join(lowest, "high")
    onward = joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lowest.toDF("high", "low").union(onward).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as ``node`` and ``component``.

    ``links`` has two columns of integers; direction, repeats and links of a node to
    itself make no difference, and links with a null end are ignored. Nodes that are
    their own smallest are not listed. Every round at least halves the longest way to
    travel and is written out, so lineage stays short and no round starts over when an
    executor is lost.
    """
    a, b = (F.col(f"`{name}`").cast("bigint") for name in links.columns[:2])
    current = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                     .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "components")
    before = None
    while True:
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before, current = state, stored(_stars(current), "components")
