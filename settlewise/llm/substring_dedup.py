"""Removing long passages that repeat across documents.

Every window of ``window`` words gets a Rabin-Karp hash. Spark brings equal hashes
together and finds the document with the smallest id in which each one starts; in all
others the window is a repeat. Neighbouring repeats merge into maximal intervals, which
are then cut from the texts.

Hashes travel packed: a window goes to the bucket of the smallest five-word hash inside
it. Equal windows share that bucket, and so do most neighbours, so a run of windows needs
one document id and one position. Each task first settles the repeats among its own
documents and sends a hash on for one document only. However often a passage is copied,
its bucket gets it once from every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.llm.frames import other_columns
from settlewise.llm.word_arrays import runs_of, sliced, smallest_of, words_of

#: Windows that a task holds before it sends them on, and text whose windows share a bucket.
HELD_WINDOWS = 2_000_000
BUCKET_BYTES = 12_000_000
_ANCHOR_WORDS = 5

_PACKED = "bucket int, hashes binary, run_docs binary, run_keys binary, run_starts binary, run_sizes binary, spans binary"
_SPANS = "doc_id bigint, text_key bigint, span bigint"


def _runs(*breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First entry and length of each run; ``breaks`` tell where an entry does not continue the one before."""
    first = np.flatnonzero(np.r_[True, np.logical_or.reduce(breaks)])
    return first, np.diff(np.r_[first, len(breaks[0]) + 1])


def _repeats(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each hash also stands at a document with a smaller id."""
    order = np.argsort(hashes)
    first, sizes = _runs(np.diff(hashes[order]) != 0)
    smallest = np.minimum.reduceat(docs[order], first)
    out = np.empty(len(hashes), dtype=bool)
    out[order] = docs[order] > np.repeat(smallest, sizes)
    return out


def _merged(docs: np.ndarray, keys: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Repeated windows, in order of position, as rows of document, text and interval of words."""
    if not len(starts):
        return np.zeros((0, 3), np.int64)
    first, sizes = _runs(np.diff(docs) != 0, np.diff(keys) != 0, np.diff(starts) != 1)
    begin = starts[first].astype(np.int64)
    return np.stack([docs[first], keys[first], begin << 32 | (begin + sizes - 1 + window)], axis=1)


def _packed(held: list[tuple[np.ndarray, ...]], buckets: int, window: int) -> pa.RecordBatch:
    """The held windows by bucket, without those that these very documents settle."""
    hashes, anchors, docs, keys, starts = (np.concatenate(x) for x in zip(*held, strict=True))
    known = _repeats(hashes, docs)
    spans = _merged(docs[known], keys[known], starts[known], window)
    sent = np.flatnonzero(~known)
    bucket = (anchors[sent] % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    sent, bucket = sent[order], bucket[order]
    hashes, docs, keys, starts = hashes[sent], docs[sent], keys[sent], starts[sent]
    first, sizes = _runs(np.diff(bucket) != 0, np.diff(docs) != 0, np.diff(keys) != 0, np.diff(starts) != 1)
    run_bucket = bucket[first]
    present, run_from = np.unique(run_bucket, return_index=True)
    run_to = np.r_[run_from[1:], len(first)]
    edges = np.r_[first, len(hashes)]
    columns: list[list[bytes]] = [[] for _ in range(6)]
    for i, (a, b) in enumerate(zip(run_from, run_to, strict=True)):
        columns[0].append(hashes[edges[a] : edges[b]].tobytes())
        for column, values in zip(columns[1:5], (docs[first[a:b]], keys[first[a:b]], starts[first[a:b]], sizes[a:b].astype(np.int32)), strict=True):
            column.append(values.tobytes())
        columns[5].append(spans[i :: len(present)].tobytes())
    return pa.RecordBatch.from_arrays([pa.array(present), *(pa.array(x, pa.binary()) for x in columns)],
                                      names=[x.split()[0] for x in _PACKED.split(", ")])


def repeated_spans(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Intervals of words that repeat a passage of a document with a smaller id.

    ``docs`` has ``doc_id``, ``text`` and ``text_key``, a hash of the text. ``span`` holds
    first word and end as the upper and lower 32 bits.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in sliced(batches, "text"):
            words = words_of(batch.column("text"))
            if len(words.hash) < window:
                continue
            first = np.flatnonzero(words.text[: len(words.hash) - window + 1] == words.text[window - 1 :])
            if not len(first):
                continue
            short = min(_ANCHOR_WORDS, window)
            anchors = smallest_of(runs_of(words.hash, short), window - short + 1)
            text = words.text[first]
            ids, keys = (batch.column(x).to_numpy(zero_copy_only=False)[text] for x in ("doc_id", "text_key"))
            held.append((runs_of(words.hash, window)[first], anchors[first], ids, keys, (first - words.first()[text]).astype(np.int32)))
            count += len(first)
            if count >= HELD_WINDOWS:
                yield _packed(held, buckets, window)
                held, count = [], 0
        if held:
            yield _packed(held, buckets, window)

    def count(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

        sizes, begins = joined("run_sizes", "i4"), joined("run_starts", "i4")
        ids, keys = (np.repeat(joined(x, "i8"), sizes) for x in ("run_docs", "run_keys"))
        within = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = np.repeat(begins, sizes) + within
        found = joined("spans", "i8").reshape(-1, 3)
        if len(ids):
            known = _repeats(joined("hashes", "u8"), ids)
            found = np.concatenate([found, _merged(ids[known], keys[known], starts[known], window)])
        return pa.table({name: pa.array(found[:, i]) for i, name in enumerate(("doc_id", "text_key", "span"))})

    known = docs.where("doc_id is not null and text is not null").select("doc_id", "text_key", "text")
    return known.mapInArrow(pack, _PACKED).groupBy("bucket").applyInArrow(count, _SPANS)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    A word goes if it lies in a window of ``window`` words that also starts in a document
    with a smaller ``doc_id``. Windows are judged on the texts as given. Words are runs
    without ASCII white space. Adds ``n_words`` and ``n_removed``; ``text`` becomes the kept
    words joined by one space.

    Null and empty texts become empty. A row without ``doc_id`` keeps all its words and
    removes none elsewhere. Rows that repeat a ``doc_id`` never count as each other's source.
    """
    spark = docs.sparkSession
    names = other_columns(docs, ["doc_id", "text", "text_key", "n_words", "n_removed", "spans"])
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"), *(f"`{x}`" for x in names))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES + 1)
    spans = repeated_spans(rows, window, buckets).groupBy("doc_id", "text_key").agg(F.collect_list("span").alias("spans"))
    joined = rows.join(spans.hint("shuffle_hash"), ["doc_id", "text_key"], "left").select("text", "spans", "doc_id", *(f"`{x}`" for x in names))
    schema = ", ".join(["text string, n_words bigint, n_removed bigint, doc_id bigint",
                        *(f"`{x}` {docs.schema[x].dataType.simpleString()}" for x in names)])
    order = ["text", "n_words", "n_removed", "doc_id", *names]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            texts, counts, removed = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans")):
                words = (text or "").encode().split()
                keep = np.ones(len(words), dtype=bool)
                for span in spans.values.to_numpy() if spans.is_valid else ():
                    keep[span >> 32 : span & 0xFFFFFFFF] = False
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                texts.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode())
            made = [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([*made, *batch.columns[2:]], names=order)

    return joined.mapInArrow(cut, schema)
