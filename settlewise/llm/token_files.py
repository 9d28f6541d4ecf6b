"""Token-id files with fixed-width bit packing and random access.

Layout of a file, all numbers little-endian:

* ``TOKBITS1``;
* blocks of ``BLOCK_IDS`` ids (the last may be shorter), each id in ``bits`` bits, lowest
  bit first, every block padded to whole bytes, so any block can be read on its own;
* one signed 64-bit document id and one unsigned 64-bit first position per document,
  then the offset of each block in the file as unsigned 64-bit integers;
* numbers of documents, ids and blocks and the bits per id, as four unsigned 64-bit
  integers, and ``TOKBITS1`` again.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.llm.tokenizing import TEXT_AT_ONCE, encoder, read_definition
from settlewise.llm.word_arrays import sliced

MAGIC = b"TOKBITS1"
BLOCK_IDS = 1 << 16
#: Text aimed at for one file; a range of document ids never splits one document.
FILE_CHARS = 48_000_000
#: The id that stands for a missing document id.
NO_ID = -(1 << 63)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """The ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    """``count`` ids that ``pack_bits`` stored."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    spread = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    return spread.reshape(count, bits).astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


class TokenFileWriter:
    """Writes documents one after the other; memory holds one block, one document and the index."""

    def __init__(self, stream, bits: int):
        self._out, self._bits = stream, bits
        self._out.write(MAGIC)
        self._at, self._held, self._waiting, self._count = len(MAGIC), [], 0, 0
        self._docs, self._starts, self._blocks = [], [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._docs.append(NO_ID if doc_id is None else doc_id)
        self._starts.append(self._count)
        self._count += len(ids)
        self._held.append(ids)
        self._waiting += len(ids)
        if self._waiting >= BLOCK_IDS:
            self._flush(self._waiting // BLOCK_IDS * BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self._held)
        for at in range(0, count, BLOCK_IDS):
            self._block(ids[at : min(at + BLOCK_IDS, count)])
        self._held, self._waiting = [ids[count:]], len(ids) - count

    def _block(self, ids: np.ndarray) -> None:
        packed = pack_bits(ids, self._bits)
        self._blocks.append(self._at)
        self._out.write(packed)
        self._at += len(packed)

    def close(self) -> tuple[int, int]:
        """End the file; returns its numbers of documents and ids."""
        if self._waiting:
            self._flush(self._waiting)
        self._out.write(np.array(self._docs, "<i8").tobytes())
        self._out.write(np.array(self._starts, "<u8").tobytes())
        self._out.write(np.array(self._blocks, "<u8").tobytes())
        self._out.write(np.array([len(self._docs), self._count, len(self._blocks), self._bits], "<u8").tobytes() + MAGIC)
        self._out.close()
        return len(self._docs), self._count


class TokenFile:
    """Random access to the documents of a file, given as a seekable binary stream."""

    def __init__(self, stream):
        self._in = stream
        size = stream.seek(0, 2)
        stream.seek(size - 40)
        tail = stream.read(40)
        if tail[32:] != MAGIC:
            raise ValueError("not a token file, or cut short")
        docs, self.count, blocks, self._bits = (int(x) for x in np.frombuffer(tail, "<u8", 4))
        stream.seek(size - 40 - 16 * docs - 8 * blocks)
        self.doc_ids = np.frombuffer(stream.read(8 * docs), "<i8")
        self.starts = np.r_[np.frombuffer(stream.read(8 * docs), "<u8").astype(np.int64), self.count]
        self._blocks = np.frombuffer(stream.read(8 * blocks), "<u8")
        self._held = (-1, np.zeros(0, np.uint32))

    def _block(self, number: int) -> np.ndarray:
        if self._held[0] != number:
            count = min(BLOCK_IDS, self.count - number * BLOCK_IDS)
            self._in.seek(int(self._blocks[number]))
            self._held = (number, unpack_bits(self._in.read((count * self._bits + 7) // 8), self._bits, count))
        return self._held[1]

    def ids(self, index: int) -> np.ndarray:
        """The ids of the document at ``index``; only the blocks that it touches are read."""
        start, stop = int(self.starts[index]), int(self.starts[index + 1])
        parts = []
        while start < stop:
            number, at = divmod(start, BLOCK_IDS)
            part = self._block(number)[at : at + stop - start]
            parts.append(part)
            start += len(part)
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else path.replace(":", "://", 1))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id``, ``text``) under ``folder`` in ascending ``doc_id`` order.

    Every document is its tokens and ``end_id``. Null texts are empty, a null
    ``doc_id`` comes first, and rows that share one are ordered by text. Each task
    writes one range of ids to a file of its own name, so a repeated task leaves a
    whole file of which only one is listed. ``folder`` must be reachable by all
    executors. Returns the list of files, in order, with the position of their first id;
    it is also kept as Parquet in ``folder``/files.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_path)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chars = rows.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(max(least, chars // FILE_CHARS + 1), "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, writer, first, path = encoder(definition), None, None, ""
        end = np.array([end_id], np.uint32)
        for batch in sliced(batches, "text", TEXT_AT_ONCE):
            if writer is None:
                path, first = f"{folder}/{uuid.uuid4().hex}.tok", batch.column("doc_id")[0].as_py()
                system, local = _opened(path)
                system.create_dir(local.rsplit("/", 1)[0], recursive=True)
                writer = TokenFileWriter(system.open_output_stream(local), max(1, (tool.vocabulary - 1).bit_length()))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tool.encode(batch.column("text").to_pylist())):
                writer.add(doc_id, np.concatenate([np.frombuffer(ids, tool.dtype), end]))
        if writer is not None:
            count, total = writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([first], pa.int64()), pa.array([count], pa.int64()), pa.array([total], pa.int64())],
                names=["path", "first_doc", "docs", "ids"])

    written = ordered.mapInArrow(run, "path string, first_doc bigint, docs bigint, ids bigint")
    written.write.parquet(f"{folder}/files")
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    return files.select("*", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """The documents of the listed files: place of the first id, number of ids, CRC-32 and ids.

    The CRC-32 is that of the ids as little-endian unsigned 32-bit integers, the form in
    which ``ids`` has them too.
    """
    names = ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, base in ((p, s) for b in batches for p, s in zip(b.column("path").to_pylist(), b.column("start").to_pylist())):
            system, local = _opened(path)
            with system.open_input_file(local) as stream:
                file = TokenFile(stream)
                for low in range(0, len(file.doc_ids), 1000):
                    span = range(low, min(low + 1000, len(file.doc_ids)))
                    ids = [file.ids(i).astype("<u4").tobytes() for i in span]
                    doc_ids = file.doc_ids[low : span.stop]
                    made = [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(base + file.starts[low : span.stop]),
                            pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                    yield pa.RecordBatch.from_arrays([*made, pa.array(ids, pa.binary())] if with_ids else made, names=names)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    spread = files.select("path", "start").repartition(max(files.sparkSession.sparkContext.defaultParallelism,
                                                         int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "path")
    return spread.mapInArrow(run, schema)
