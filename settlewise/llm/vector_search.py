"""Exact search for the items of highest inner product with each query.

Nothing is skipped by an index: every query meets every item. Items are kept in blocks that
list, for each term, the items that have it and their weights. A block of queries is scored a
term at a time: the term's list, times each query's weight, is added to dense rows of scores,
one for each query and one place for each item. A task selects the best of every row and merges them over the
blocks that it meets; a last merge by query joins the tasks' results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.llm.frames import stored

#: Rows of one block; scores of a pair of blocks take at most 8 bytes for each pair of rows.
ITEMS, QUERIES = 4096, 128
#: Weights of one block, so that long sparse rows make smaller blocks.
BLOCK_WEIGHTS = 1 << 20
#: Pairs of blocks that a task holds at once.
PAIRS = 4
_BLOCK = "ids array<bigint>, terms array<bigint>, stops array<int>, places array<int>, weights array<bigint>"


def _rows(rows: DataFrame) -> DataFrame:
    """The rows that can take part, with terms and weights as arrays of one length."""
    return rows.select(F.col("id").cast("bigint"), F.col("terms").cast("array<bigint>"), F.col("weights").cast("array<bigint>")).where(
        "id is not null and size(terms) = size(weights) and not exists(terms, t -> t is null) and not exists(weights, w -> w is null)")


def _inverted(ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> list:
    """A block: item ids, distinct terms, the end of each term's list, and the lists' places and weights."""
    places = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    used = np.flatnonzero(weights)
    used = used[np.lexsort((places[used], terms[used]))]
    places, terms, weights = places[used], terms[used], weights[used]
    if len(terms):
        first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (places[1:] != places[:-1])])
        places, terms, weights = places[first], terms[first], np.add.reduceat(weights, first)
    last = np.flatnonzero(np.r_[terms[1:] != terms[:-1], True][: len(terms)])
    return [ids, terms[last], (last + 1).astype(np.int32), places, weights]


def blocks(rows: DataFrame, most_rows: int) -> DataFrame:
    """The rows of each partition in blocks, one row for each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.r_[0, np.cumsum(sizes)]
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            terms, weights = (batch.column(x).flatten().to_numpy(zero_copy_only=False) for x in ("terms", "weights"))
            at = 0
            while at < len(ids):
                upto = min(at + most_rows, max(int(np.searchsorted(ends, ends[at] + BLOCK_WEIGHTS, side="right")) - 1, at + 1), len(ids))
                part = slice(ends[at], ends[upto])
                made = _inverted(ids[at:upto], sizes[at:upto], terms[part], weights[part])
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in made], names=["ids", "terms", "stops", "places", "weights"])
                at = upto

    return rows.mapInArrow(run, _BLOCK)


class _Block:
    def __init__(self, batch: pa.RecordBatch, row: int, prefix: str):
        names = ("ids", "terms", "stops", "places", "weights")
        self.ids, self.terms, stops, self.places, self.weights = (
            batch.column(prefix + x)[row].values.to_numpy(zero_copy_only=False) for x in names)
        self.stops = np.r_[0, stops]
        #: For each term, its largest weight.
        self.peaks = np.maximum.reduceat(np.abs(self.weights), self.stops[:-1]) if len(self.terms) else self.weights

    def postings(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.stops[at], self.stops[at + 1])
        return self.places[part], self.weights[part]


def _scores(queries: _Block, items: _Block) -> np.ndarray:
    """Inner products of all queries (rows) and items (columns)."""
    _, mine, theirs = np.intersect1d(queries.terms, items.terms, assume_unique=True, return_indices=True)
    bound = sum(int(a) * int(b) for a, b in zip(queries.peaks[mine], items.peaks[theirs]))
    if bound >= 1 << 63:
        raise OverflowError("inner products of these weights can exceed 64 bits")
    kind = np.int32 if bound < 1 << 31 else np.int64
    scores = np.zeros((len(queries.ids), len(items.ids)), kind)
    column, factor, product = np.empty(len(items.ids), kind), np.empty(len(queries.ids), kind), np.empty_like(scores)
    for a, b in zip(mine, theirs):
        (rows, factors), (places, weights) = queries.postings(a), items.postings(b)
        if len(rows) * len(places) * 8 < scores.size:
            scores[rows[:, None], places] += factors.astype(kind)[:, None] * weights.astype(kind)
            continue
        column[:], factor[:] = 0, 0
        column[places], factor[rows] = weights, factors
        scores += np.multiply(factor[:, None], column, out=product)
    return scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties going to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
        ids, scores = ids[kept], scores[kept]
    order = np.lexsort((ids, -scores.astype(np.int64)))[:k]
    return ids[order], scores[order].astype(np.int64)


def top_items(queries: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items of highest inner product with each query: ``query_id``, ``rank``, ``id`` and ``score``.

    Both tables need ``id``, ``terms`` and ``weights``: two arrays of integers, the terms that
    the row has and their weights. Other columns are ignored. Ranks count from 1, and ties go to
    the smaller id. A query doesn't meet items of its own id. With fewer than ``k`` other items,
    all are returned, those without a common term with a score of 0.

    Rows take no part if their id, an array or an entry is null or the arrays differ in length.
    A term that a row repeats counts with the sum of its weights. Rows that repeat an item's id
    are items of their own; of those that repeat a query's id, the smallest by its arrays counts.
    An inner product that could pass 64 bits raises an error.
    """
    asked = _rows(queries).groupBy("id").agg(F.min(F.struct("terms", "weights")).alias("row")).select("id", "row.*")
    wanted = stored(blocks(asked, QUERIES), "search-queries", ITEMS)
    listed = stored(blocks(_rows(items), ITEMS), "search-items", ITEMS)
    pairs = wanted.select(*(F.col(x).alias(f"q_{x}") for x in wanted.columns)).crossJoin(listed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                asking, items_ = _Block(batch, row, "q_"), _Block(batch, row, "")
                if found and int(asking.ids[0]) not in found:
                    yield from _listed(found)
                    found = {}
                for query, scores in zip(asking.ids.tolist(), _scores(asking, items_)):
                    other = items_.ids != query
                    ids, best = _best(items_.ids[other], scores[other], k) if not other.all() else _best(items_.ids, scores, k)
                    if query in found:
                        ids, best = _best(np.r_[found[query][0], ids], np.r_[found[query][1], best], k)
                    found[query] = ids, best
        yield from _listed(found)

    scored = stored(pairs.mapInArrow(run, "query_id bigint, id bigint, score bigint"), "search-scores", PAIRS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _listed(found: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    if found:
        queries = np.repeat(np.array(list(found), np.int64), [len(ids) for ids, _ in found.values()])
        ids, scores = (np.concatenate(x) for x in zip(*found.values()))
        yield pa.RecordBatch.from_arrays([pa.array(queries), pa.array(ids), pa.array(scores)], names=["query_id", "id", "score"])
