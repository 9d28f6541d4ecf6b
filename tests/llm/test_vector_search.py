"""Exact search against a plain comparison of every pair."""

from __future__ import annotations

import math
import random

import pytest

from settlewise.llm import jobs
from settlewise.llm.vector_search import top_items

ROWS = "id bigint, terms array<int>, weights array<bigint>"


def plain(queries, items, k):
    """The best items of each query, each pair compared by itself."""
    found = set()
    for query, terms, weights in queries:
        wanted = {}
        for term, weight in zip(terms, weights):
            wanted[term] = wanted.get(term, 0) + weight
        scored = sorted((-sum(wanted.get(t, 0) * w for t, w in zip(a, b)), i) for i, a, b in items if i != query)
        found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return found


def result(df):
    return {tuple(row) for row in df.select("query_id", "rank", "id", "score").collect()}


def sparse_rows(seed, count, terms):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        mine = rng.sample(range(terms), rng.randint(0, 6))
        rows.append((i, mine, [rng.randint(-3, 3) for _ in mine]))
    return rows


def test_sparse_rows_with_ties(spark):
    items = sparse_rows(1, 300, 40)
    queries = [row for row in items if row[0] % 7 == 0]
    frame = spark.createDataFrame(items, ROWS)
    assert result(top_items(frame.where("id % 7 = 0"), frame, k=5)) == plain(queries, items, 5)


def test_repeated_terms_and_few_items(spark):
    rows = [(1, [4, 4, 9], [2, 3, 1]), (2, [4], [1]), (3, [], [])]
    frame = spark.createDataFrame(rows, ROWS)
    assert result(top_items(frame, frame, k=5)) == plain(rows, rows, 5)
    assert (1, 1, 2, 5) in plain(rows, rows, 5)


def test_rows_that_take_no_part(spark):
    rows = [(1, [1], [1]), (None, [1], [9]), (2, None, [9]), (3, [1], None), (4, [1, None], [9, 9]), (5, [1], [None]), (6, [1, 2], [9]), (7, [1], [2])]
    frame = spark.createDataFrame(rows, ROWS)
    assert result(top_items(frame, frame, k=3)) == {(1, 1, 7, 2), (7, 1, 1, 2)}
    assert result(top_items(frame.where("false"), frame)) == set()
    assert result(top_items(frame, frame.where("false"))) == set()


def test_large_weights_are_exact_or_refused(spark):
    rows = [(1, [1, 2], [3_000_000_000, 1]), (2, [1, 2], [1_000_000_007, -1])]
    frame = spark.createDataFrame(rows, ROWS)
    assert (1, 1, 2, 3_000_000_000 * 1_000_000_007 - 1) in result(top_items(frame, frame))
    huge = spark.createDataFrame([(1, [1], [1 << 62]), (2, [1], [4])], ROWS)
    with pytest.raises(Exception, match="exceed 64 bits"):
        top_items(huge, huge)


def test_vectors_in_steps(spark, workdir):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)], "mine") for i in range(120)]
    rows[10] = (10, None, "mine")
    rows[20] = (20, [math.nan] * 8, "mine")
    rows[30] = (30, [math.inf] * 8, "mine")
    rows[40] = (40, [None] * 8, "mine")
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, rank string")
    frame.write.parquet(f"{workdir}/embeddings.parquet")
    kept = [(i, list(range(8)), [math.floor(256 * x) for x in v]) for i, v, _ in rows if i not in (10, 20, 30, 40)]
    found = jobs.nearest_vectors(spark, workdir)
    assert {tuple(row) for row in found.collect()} == plain([row for row in kept if row[0] % 50 == 0], kept, 5)
