"""Packing tokenized documents into fixed-length training sequences.

Documents are joined end to end and the stream is cut every ``length`` tokens, so
only the last sequence needs padding. Where a document lands depends on all tokens
before it. A first pass writes each document's ids with its offset inside its
partition; partition totals then give every partition's place in the stream, and a
second pass cuts the documents without moving any of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.llm.frames import stored
from settlewise.llm.tokenizing import encoder, read_definition
from settlewise.llm.word_arrays import sliced

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")


def tokenized_parts(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each document's ids and end id, with its partition and its first token's place there."""
    definition = read_definition(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, part, at = encoder(definition), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=tool.dtype).tobytes()
        for batch in sliced(batches, "text"):
            ids = [x + end for x in tool.encode(batch.column("text").to_pylist())]
            ends = at + np.cumsum([len(x) // tool.width for x in ids], dtype=np.int64)
            starts = np.r_[at, ends[:-1]]
            at = int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part, np.int32)), batch.column("doc_id"), pa.array(starts),
                 pa.array(ends - starts), pa.array(ids, pa.binary())],
                names=["part", "doc_id", "at", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "part int, doc_id bigint, at bigint, doc_tokens bigint, ids binary")


def _cut(ids: bytes, place: int, width: int, length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Start, sequence, offset there and ids of each piece of a document that begins at ``place``."""
    start, total = 0, len(ids) // width
    while start < total:
        sequence, offset = divmod(place + start, length)
        stop = min(start + length - offset, total)
        yield start, sequence, offset, ids[start * width : stop * width]
        start = stop


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0,
                   with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document in one training sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each document is
    its tokens and ``end_id``. Columns: the piece's first token in its document, its
    length, the CRC-32 of its ids as little-endian unsigned 32-bit integers, the
    document's tokens, the sequence, the piece's place there, and its ids in that same
    form (``with_ids``). Every token lies in exactly one piece, and sequences have no
    gaps. A null or empty text is its end id alone; a null ``doc_id`` and repeated rows
    are packed like any other row. No document gives no row.
    """
    written = stored(tokenized_parts(docs, tokenizer_path, end_id), "packing")
    width = encoder(read_definition(tokenizer_path)).width
    names = [x.split()[0] for x in PIECES.split(", ")]
    if not with_ids:
        names.remove("ids")

    totals = written.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    placed = written.join(F.broadcast(places), "part").select(
        "doc_id", (F.col("base") + F.col("at")).alias("place"), "doc_tokens", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "ids"):
            row, start, size, check, sequence, offset, content = [], [], [], [], [], [], []
            for i, (place, ids) in enumerate(zip(batch.column("place").to_pylist(), batch.column("ids").to_pylist())):
                for begin, number, at, piece in _cut(ids, place, width, length):
                    wide = np.frombuffer(piece, f"<u{width}").astype("<u4").tobytes()
                    row.append(i)
                    start.append(begin)
                    size.append(len(wide) // 4)
                    check.append(zlib.crc32(wide))
                    sequence.append(number)
                    offset.append(at)
                    if with_ids:
                        content.append(wide)
            rows = pa.array(row, pa.int64())
            made = [batch.column("doc_id").take(rows), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                    pa.array(check, pa.int64()), batch.column("doc_tokens").take(rows),
                    pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())]
            yield pa.RecordBatch.from_arrays([*made, pa.array(content, pa.binary())] if with_ids else made, names=names)

    schema = PIECES if with_ids else PIECES.removesuffix(", ids binary")
    return placed.mapInArrow(run, schema)
