"""Sums over all subtrees of a forest, in few rounds however deep or wide it is.

Each round shrinks the forest by two steps. *Rake* takes the leaves away and adds their sums to their
parents. *Compress* takes away the nodes with a single child: every run of them is
crossed by joins that double their reach, and its sum goes to the node above it. Nodes
taken away as leaves have their totals by then. Those of the runs follow when the rounds are undone from
last to first: each is the sum down to the end of the run plus the total found there.

No join or group gathers a node's children: they are counted and summed before they
are moved, so a node may have any number of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.llm.frames import stored

_RING = "the links of the tree form a ring"


def _plus(values: Sequence[str], other: str) -> dict[str, Column]:
    """The values with those of ``other`` (names with this prefix) added, where there are any."""
    return {x: F.col(x) + F.coalesce(other + x, F.lit(0)) for x in values}


def _raked(forest: DataFrame, values: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The leaves with their totals, and the other nodes with these added, their number of ``inner`` children and one of them."""
    parents = forest.where("parent is not null").select("parent").distinct()
    marked = stored(forest.join(parents.select(F.col("parent").alias("node"), F.lit(False).alias("leaf")), "node", "left")
                    .withColumn("leaf", F.coalesce("leaf", F.lit(True))), "tree-leaves")
    below = marked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        *(F.sum(F.when(F.col("leaf"), F.col(x))).alias(f"raked_{x}") for x in values),
        F.count_if(~F.col("leaf")).alias("inner"), F.min(F.when(~F.col("leaf"), F.col("node"))).alias("next"))
    rest = marked.where("not leaf").join(below, "node").withColumns(_plus(values, "raked_"))
    return marked.where("leaf").select("node", *values), stored(rest.select("node", "parent", *values, "inner", "next"), "tree-inner")


def _runs(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """For nodes with one child (``next``): the first node below that isn't one of them, and the sums of those above it."""
    found = stored(nodes.select("node", "next", *values, F.lit(True).alias("open")), "tree-runs")
    rounds = found.count().bit_length() + 1
    while not found.where("open").isEmpty():
        if not rounds:
            raise ValueError(_RING)
        rounds -= 1
        ahead = found.select(F.col("node").alias("next"), F.col("next").alias("after"), F.col("open").alias("onward"),
                             *(F.col(x).alias(f"ahead_{x}") for x in values))
        longer = found.where("open").join(ahead, "next", "left").withColumns(_plus(values, "ahead_")).select(
            "node", F.coalesce("after", "next").alias("next"), *values, F.coalesce("onward", F.lit(False)).alias("open"))
        found = stored(found.where("not open").unionByName(longer), "tree-runs")
    return found.drop("open")


def _compressed(inner: DataFrame, values: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The runs of single children, and the forest without them."""
    single = inner.where("inner = 1")
    runs = _runs(single, values)
    tops = single.join(single.select(F.col("next").alias("node")), "node", "left_anti").select("node", "parent")
    moved = stored(runs.join(tops, "node").select("next", "parent", *values), "tree-tops")
    above = moved.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(*(F.sum(x).alias(f"run_{x}") for x in values))
    links = moved.select(F.col("next").alias("node"), F.struct("parent").alias("link"))
    rest = inner.where("inner <> 1").join(links, "node", "left").join(above, "node", "left").withColumns(_plus(values, "run_"))
    parent = F.when(F.col("link").isNotNull(), F.col("link.parent")).otherwise(F.col("parent"))
    return runs, stored(rest.select("node", parent.alias("parent"), *values), "tree-rest")


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and the sums of the columns ``values`` over the node and all nodes below it.

    ``tree`` has one row for each ``node``, of any type that can be sorted, with its ``parent``
    (null for a root) and values that aren't null. A parent without a row of its own counts as
    none. Links that form a ring raise an error.
    """
    forest, rounds = tree.select("node", "parent", *values), []
    while True:
        leaves, inner = _raked(forest, values)
        if inner.isEmpty():
            rounds.append((leaves, None))
            break
        if leaves.isEmpty():
            raise ValueError(_RING)
        runs, forest = (None, inner.select("node", "parent", *values)) if inner.where("inner = 1").isEmpty() else _compressed(inner, values)
        rounds.append((leaves, runs))
    known: list[DataFrame] = []
    for leaves, runs in reversed(rounds):
        if runs is not None:
            ends = reduce(DataFrame.unionByName, known).select(F.col("node").alias("next"), *(F.col(x).alias(f"end_{x}") for x in values))
            known.append(stored(runs.join(ends, "next").withColumns(_plus(values, "end_")).select("node", *values), "tree-totals"))
        known.append(leaves)
    return reduce(DataFrame.unionByName, known)
