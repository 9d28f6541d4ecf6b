"""Finding benchmark passages in documents by a prefix-filtered set join.

Every run of ``window`` item words is a set of words to be found whole. A text can only
hold it if it holds its rarest word, so that word alone (the prefix that full
containment needs) is joined with the documents' words. Where it occurs, its place tells
where the run would begin and end; runs that would leave the text are dropped, and the
others are compared word by word.

The benchmark is processed in blocks of bounded size, each sent to all tasks. A
benchmark beyond one block costs further passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.llm.frames import other_columns, set_apart, stored
from settlewise.llm.word_arrays import ALPHANUMERIC, Words, sliced, words_of

#: Characters of benchmark text that are sent to the tasks at once.
BLOCK_CHARS = 8_000_000
_CANDIDATES = 1 << 20
_FILTER = np.uint64((1 << 20) - 1)


@dataclass
class Index:
    """Windows of a block of items. ``first`` and ``size`` locate a window in ``words``."""

    items: list[str]
    words: np.ndarray
    first: np.ndarray
    size: np.ndarray
    item: np.ndarray
    keys: np.ndarray | None = None
    ends: np.ndarray | None = None
    order: np.ndarray | None = None
    place: np.ndarray | None = None
    maybe: np.ndarray | None = None


def _windows(items: list[str], texts: list[str], window: int) -> Index:
    words = words_of(pa.array(texts, pa.large_string()), ALPHANUMERIC, lower=True)
    ends = words.first()
    count = np.diff(ends)
    runs = np.where(count > 0, np.maximum(count - window + 1, 1), 0)
    item = np.repeat(np.arange(len(items)), runs)
    first = ends[item] + np.arange(len(item)) - np.repeat(np.cumsum(runs) - runs, runs)
    return Index(items, words.hash, first, np.minimum(count, window)[item], item)


def _keyed(index: Index, texts_with: dict[int, int]) -> Index:
    """The index by each window's rarest word, given the number of documents with each word."""
    frequency = np.array([texts_with.get(x, 0) for x in index.words.view(np.int64).tolist()], np.int64)
    place = np.zeros(len(index.first), np.int64)
    least = frequency[index.first]
    for i in range(1, int(index.size.max(initial=0))):
        other = frequency[np.minimum(index.first + i, len(frequency) - 1)]
        rarer = (i < index.size) & (other < least)
        place[rarer], least[rarer] = i, other[rarer]
    keys = index.words[index.first + place]
    order = np.argsort(keys, kind="stable")
    index.keys, starts = np.unique(keys[order], return_index=True)
    index.ends = np.r_[starts, len(order)]
    index.order, index.place = order, place
    index.maybe = np.zeros(int(_FILTER) + 1, dtype=bool)
    index.maybe[(index.keys & _FILTER).astype(np.int64)] = True
    return index


def _found(words: Words, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every occurrence of a window of ``index``."""
    ends = words.first()
    at = np.flatnonzero(index.maybe[(words.hash & _FILTER).astype(np.int64)])
    key = np.minimum(np.searchsorted(index.keys, words.hash[at]), len(index.keys) - 1)
    same = index.keys[key] == words.hash[at]
    at, key = at[same], key[same]
    counts = index.ends[key + 1] - index.ends[key]
    total, found = np.cumsum(counts), []
    low = 0
    while low < len(at):
        high = max(int(np.searchsorted(total, (total[low - 1] if low else 0) + _CANDIDATES, side="right")), low + 1)
        n = counts[low:high]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        window = index.order[np.repeat(index.ends[key[low:high]], n) + within]
        spot = np.repeat(at[low:high], n)
        text = words.text[spot]
        start = spot - index.place[window]
        fits = (start >= ends[text]) & (start + index.size[window] <= ends[text + 1])
        start, window = start[fits], window[fits]
        for i in range(int(index.size.max())):
            longer = i < index.size[window]
            equal = ~longer
            equal[longer] = words.hash[start[longer] + i] == index.words[index.first[window[longer]] + i]
            start, window = start[equal], window[equal]
        found.append((start, window))
        low = high
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _word_frequencies(docs: DataFrame, index: Index) -> dict[int, int]:
    """Number of documents with each word of the block; at most one entry for each of its words."""
    wanted = np.unique(index.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(wanted), np.int64)
        maybe = np.zeros(int(_FILTER) + 1, dtype=bool)
        maybe[(wanted & _FILTER).astype(np.int64)] = True
        for batch in sliced(batches, "text"):
            words = words_of(batch.column("text"), ALPHANUMERIC, lower=True)
            at = np.flatnonzero(maybe[(words.hash & _FILTER).astype(np.int64)])
            key = np.minimum(np.searchsorted(wanted, words.hash[at]), len(wanted) - 1)
            same = wanted[key] == words.hash[at]
            pairs = np.unique(words.text[at][same] * len(wanted) + key[same])
            totals += np.bincount(pairs % len(wanted), minlength=len(wanted))
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[seen].view(np.int64)), pa.array(totals[seen])], names=["word", "docs"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word bigint, docs bigint")
    return {row.word: row.docs for row in counted.groupBy("word").agg(F.sum("docs").alias("docs")).toLocalIterator()}


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Index]:
    items, texts, size = [], [], 0
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for item, text in rows.distinct().toLocalIterator():
        items.append(item)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield _windows(items, texts, window)
            items, texts, size = [], [], 0
    if items:
        yield _windows(items, texts, window)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """``docs`` with the benchmark items that occur in each text and the words they cover.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``. Words are runs of
    ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. An item
    occurs where ``window`` of its words in a row do, or all of them if it has fewer.

    Adds ``n_words``, ``n_hit`` (words inside such runs), ``hit_items`` (sorted ids) and
    ``contaminated``: some word is hit, and at least ``percent`` % of them. Null and empty
    texts have no words and are clean, and so is everything if the benchmark is empty.
    Items without id or text are ignored.
    """

    def scan(index: Index | None):
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            words = words_of(batch.column("text"), ALPHANUMERIC, lower=True)
            ends = words.first()
            start, window_ = _found(words, index) if index is not None and len(index.first) else (np.zeros(0, np.int64),) * 2
            edge = np.zeros(len(words.hash) + 1, np.int64)
            if index is not None:
                np.add.at(edge, start, 1)
                np.add.at(edge, start + index.size[window_], -1)
            items: list[set[str]] = [set(x or ()) for x in batch.column("hit_items").to_pylist()]
            for i, spans in enumerate(batch.column("hit_spans").to_pylist()):
                if spans:
                    old = np.frombuffer(spans, np.int64) + ends[i]
                    np.add.at(edge, old[0::2], 1)
                    np.add.at(edge, old[1::2], -1)
            covered = np.cumsum(edge[:-1]) > 0
            n_hit = np.bincount(words.text[covered], minlength=batch.num_rows)
            for text, item in set(zip(words.text[start].tolist(), index.item[window_].tolist(), strict=True)) if len(start) else ():
                items[text].add(index.items[item])
            spans = [None] * batch.num_rows
            for i in np.flatnonzero(n_hit):
                turns = np.diff(np.r_[False, covered[ends[i] : ends[i + 1]], False].astype(np.int8))
                spans[i] = np.flatnonzero(turns).astype(np.int64).tobytes()
            return [pa.array(words.per_text()), pa.array(n_hit.astype(np.int64)),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(spans, pa.binary())]

        return compute

    names = other_columns(docs, ["n_words", "n_hit", "hit_items", "hit_spans", "contaminated"])
    base = docs.select(*(f"`{x}`" for x in names)).withColumn("text", F.col("text").cast("string"))
    marked, passes = base, 0
    for index in _blocks(benchmark, window):
        if len(index.first):
            marked = _scan(stored(marked, "contamination") if passes else marked, scan(_keyed(index, _word_frequencies(base, index))), names)
            passes += 1
    marked = marked if passes else _scan(marked, scan(None), names)
    hit = F.col("n_hit")
    return marked.drop("hit_spans").withColumn("contaminated", (hit > 0) & (hit * 100 >= F.col("n_words") * percent))


def _scan(docs: DataFrame, compute, names: list[str]) -> DataFrame:
    """``docs`` with the columns that one pass makes from the texts and the hits of earlier passes."""
    if "hit_items" not in docs.columns:
        docs = docs.withColumns({"hit_items": F.lit(None).cast("array<string>"), "hit_spans": F.lit(None).cast("binary")})
    order = [*names, "n_words", "n_hit", "hit_items", "hit_spans"]
    schema = ", ".join([*(f"`{x}` {docs.schema[x].dataType.simpleString()}" for x in names),
                        "n_words bigint, n_hit bigint, hit_items array<string>, hit_spans binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), *compute(batch)], names=order)

    return docs.select(*(f"`{x}`" for x in names), "hit_items", "hit_spans").mapInArrow(run, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``mark_contamination`` finds clean, with all their columns as they are."""
    rows, own = set_apart(docs, ["doc_id", "text"])
    return mark_contamination(rows, benchmark).where("not contaminated").select(*own)
