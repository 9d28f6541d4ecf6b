"""Words of many texts as numpy arrays, for operators that hash or count word windows.

A batch of texts becomes flat arrays with one entry per word: the text it belongs
to, its byte range and a 64-bit hash. Window hashes, shingle sets and line counts
are then array operations, with no Python code per word. Batches are cut to a few
megabytes of text, so memory stays bounded however many rows Arrow delivers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once, and the longest word hashed by prefix sums.
SLICE_BYTES = 1 << 20
CHUNK_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _table(word: np.ndarray) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[word] = True
    return table


def byte_table(values: bytes) -> np.ndarray:
    """Which of the 256 byte values occur in ``values``."""
    return _table(np.frombuffer(values, np.uint8))


#: Words are runs of anything but space, tab, newline, vertical tab, form feed and return.
SPACED = _table(np.setdiff1d(np.arange(256), [0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters, digits and characters beyond ASCII.
ALPHANUMERIC = _table(np.r_[0x30:0x3A, 0x41:0x5B, 0x61:0x7B, 0x80:0x100])

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_SAME >= 0x41) & (_SAME <= 0x5A), _SAME + 32, _SAME).astype(np.uint8)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS = _powers(_BASE, 2 * CHUNK_BYTES)
_INVERSES = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), 2 * CHUNK_BYTES)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with all 64 bits stirred, so that any bits of the result may serve as a hash."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


@dataclass
class Words:
    """The words of ``count`` texts. ``text`` is ascending; ``start`` and ``stop`` index ``data``."""

    count: int
    data: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray

    def per_text(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.count)

    def first(self) -> np.ndarray:
        """Index of each text's first word, with the number of words at the end."""
        return np.r_[0, np.cumsum(self.per_text())]


def _word_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes that does not depend on where the word stands."""
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        begin = start[at]
        upto = max(np.searchsorted(stop, begin + CHUNK_BYTES, side="right"), at + 1)
        if stop[upto - 1] - begin > CHUNK_BYTES:
            digest = hashlib.blake2b(data[begin : stop[at]].tobytes(), digest_size=8).digest()
            out[at] = int.from_bytes(digest, "little")
            at += 1
            continue
        part = data[begin : stop[upto - 1]].astype(np.uint64)
        part += np.uint64(1)
        part *= _POWERS[: len(part)]
        sums = np.empty(len(part) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(part, out=sums[1:])
        first, last = start[at:upto] - begin, stop[at:upto] - begin
        out[at:upto] = (sums[last] - sums[first]) * _INVERSES[first]
        at = upto
    return mixed(out)


def words_of(texts: pa.Array, kind: np.ndarray = SPACED, lower: bool = False) -> Words:
    """The words of ``texts``; a null text has none. ``lower`` folds A-Z before hashing."""
    empty, newline = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), empty), empty, newline)
    bounds = np.frombuffer(closed.buffers()[1], dtype=np.int64)[: len(closed) + 1]
    size = int(bounds[-1])
    data = np.frombuffer(closed.buffers()[2], dtype=np.uint8)[:size] if size else np.zeros(0, np.uint8)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(size + 1, dtype=bool)
    inside[1:] = kind[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, stop = edges[0::2], edges[1::2]
    text = np.searchsorted(bounds, start, side="right") - 1
    return Words(len(texts), data, bounds, text, start, stop, _word_hashes(data, start, stop))


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every ``size`` neighbouring entries, across texts too.

    The polynomial is built by doubling: two runs of n words make one of 2n, so a run
    costs a few array operations whatever its length.
    """
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    total, length = None, 0
    run, run_length, shift, left = hashes, 1, int(_BASE), size
    while left:
        if left & 1:
            total = run if total is None else total[: n - length - run_length + 1] * np.uint64(shift) + run[length:]
            length += run_length
        left >>= 1
        if left:
            run = run[:-run_length] * np.uint64(shift) + run[run_length:]
            run_length *= 2
            shift = shift * shift % (1 << 64)
    return mixed(total)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within one text, and each run's first word."""
    hashes = runs_of(words.hash, size)
    first = np.flatnonzero(words.text[: len(hashes)] == words.text[size - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return hashes[first], first


def smallest_of(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    reach, out = 1, values
    while 2 * reach <= size:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def sliced(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds at most ``size`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            upto = max(int(np.searchsorted(total, before + size, side="right")), at + 1)
            yield batch.slice(at, upto - at)
            at = upto
        pa.default_memory_pool().release_unused()
