"""The trie of conversation prefixes: what conversations share when read from their start.

A node is a distinct sequence of first turns. Its key is a pair of running sums over hashes of
each turn and its place, so nodes are found by grouping, and a node's parent by taking the last
turn off the sums. Totals over subtrees come from contracting the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewise.llm.frames import stored
from settlewise.llm.tree_contraction import subtree_totals

#: Ids that one piece of a digest's input spans.
_IDS_A_PIECE = 4096
_SUM = "decimal(38,0)"


def _running(turns: DataFrame, terms: dict[str, Column]) -> DataFrame:
    """``turns`` with sums of ``terms`` over each conversation's turns up to the row's own.

    A conversation may lie in several ranges (``part``). Each range is summed on its own; what
    comes before it is added from a table with at most one row for each range.
    """
    order = [F.asc_nulls_first("turn"), "a", "b"]
    within = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("conv_id", "part").agg(*(F.sum(x).cast(_SUM).alias(name) for name, x in terms.items()))
    before = parts.select("conv_id", "part", F.lag("part").over(Window.partitionBy("conv_id").orderBy("part")).alias("last"),
                          *(F.sum(name).over(earlier).cast(_SUM).alias(f"before_{name}") for name in terms)).where("last is not null").drop("last")
    sums = {name: (F.sum(x).over(within) + F.coalesce(f"before_{name}", F.lit(0))).cast(_SUM) for name, x in terms.items()}
    return turns.join(F.broadcast(before), ["conv_id", "part"], "left").select(*turns.columns, *(x.alias(name) for name, x in sums.items()))


def paths(turns: DataFrame) -> DataFrame:
    """One row for each turn: ``conv_id``, ``depth``, the key ``a``, ``b`` of the turns up to it, its own terms ``x``, ``y`` and text ``bytes``."""
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("bigint").alias("bytes"))
    ordered = stored(hashed, "trie-turns").repartitionByRange("conv_id", F.asc_nulls_first("turn"), "a", "b")
    placed = stored(ordered.withColumn("part", F.spark_partition_id()), "trie-turns")
    depth = _running(placed, {"depth": F.lit(1)}).withColumn("depth", F.col("depth").cast("bigint"))
    terms = {name: F.xxhash64("depth", name).cast(_SUM) for name in ("a", "b")}
    numbered = stored(depth.withColumns({"x": terms["a"], "y": terms["b"]}), "trie-turns")
    keyed = _running(numbered, {"key_a": F.col("x"), "key_b": F.col("y")})
    return keyed.select("conv_id", "depth", F.col("key_a").alias("a"), F.col("key_b").alias("b"), "x", "y", "bytes")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and where each conversation ends.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, null first, and equal ones by a hash of their content. A null role
    or text is empty, and rows without ``conv_id`` are left out. Repeated rows are turns
    of their own. ``conversations`` may list further ids (``conv_id``), which then have no turns.

    Nodes: ``prefix`` (a key), ``conv_id`` (the smallest conversation that begins so), ``depth``,
    ``parent_conv_id`` (that of the parent; null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_bytes``: the text bytes below and at the node that repeat what another
    conversation has already. Ends: ``conv_id`` and ``prefix``. Without conversations, both are empty.
    """
    steps = stored(paths(turns), "trie-paths")
    ids = steps.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    lengths = stored(ids.distinct().join(steps.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("prefix")), "conv_id", "left"), "trie-ends")
    none = F.struct(F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast(_SUM).alias("a"), F.lit(0).cast(_SUM).alias("b"))
    ends = lengths.select("conv_id", F.coalesce("prefix", none).alias("prefix"))

    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    above = F.struct((F.col("depth") - 1).alias("depth"), (F.col("a") - F.col("x")).cast(_SUM).alias("a"), (F.col("b") - F.col("y")).cast(_SUM).alias("b"))
    below = steps.groupBy(F.struct("depth", "a", "b").alias("prefix")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min(above).alias("above"), F.max("bytes").alias("bytes"))
    nodes = stored(below.unionByName(root.withColumns({"prefix": none, "above": F.lit(None), "bytes": F.lit(0)})), "trie-nodes")

    first = root.first()
    later = nodes.where("prefix.depth > 1").join(nodes.select(F.col("prefix").alias("above"), F.col("conv_id").alias("parent_conv_id")), "above")
    top = nodes.where("prefix.depth <= 1").withColumn("parent_conv_id", F.when(F.col("prefix.depth") == 1, F.lit(first and first.conv_id)))
    linked = stored(later.unionByName(top), "trie-nodes")
    children = linked.groupBy(F.col("above").alias("prefix")).agg(F.count("*").alias("n_children"))
    counted = stored(linked.join(children, "prefix", "left").select(
        "prefix", "conv_id", "prefix.depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes")), "trie-nodes")
    tree = counted.select(F.struct("conv_id", "depth").alias("node"), F.when(F.col("depth") > 0, F.struct(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("parent"), "n_leaves", "saved_bytes")
    totals = subtree_totals(tree, ["n_leaves", "saved_bytes"]).select("node.*", "n_leaves", "saved_bytes")
    return counted.drop("n_leaves", "saved_bytes").join(totals, ["conv_id", "depth"]), ends


def id_digests(rows: DataFrame) -> DataFrame:
    """For each ``prefix``, the SHA-256 of its distinct ``conv_id`` values, ascending and joined by commas.

    Ids are sorted and joined in pieces of bounded size. A task then feeds the pieces of a
    prefix to its digest one after the other, so it never holds them all.
    """
    piece = F.expr(f"conv_id div {_IDS_A_PIECE}").alias("piece")
    pieces = rows.groupBy("prefix", piece).agg(F.array_join(F.sort_array(F.collect_set("conv_id")), ",").alias("ids"))
    ordered = pieces.repartition("prefix").sortWithinPartitions("prefix", "piece").select("prefix", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for row, (key, ids) in enumerate(zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist())):
                if key == current:
                    digest.update(b"," + ids.encode())
                    continue
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(ids.encode())
            yield _digests(done, batch.schema.field("prefix").type)
        if digest is not None:
            yield _digests([(current, digest.hexdigest())], batch.schema.field("prefix").type)

    return ordered.mapInArrow(run, rows.select("prefix", F.lit("").alias("ids_sha256")).schema)


def _digests(done: list[tuple[dict, str]], kind: pa.DataType) -> pa.RecordBatch:
    keys, digests = zip(*done) if done else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], names=["prefix", "ids_sha256"])


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the conversations that end at each."""
    nodes, ends = prefix_trie(turns, conversations)
    found = nodes.join(id_digests(ends), "prefix", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
                        F.coalesce("ids_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
