"""Filters of fixed size that tell tasks which hashes matter, and let some others pass by mistake."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places in a filter, as a power of two (4 MB), and the leading bits of a hash that are compared and counted.
FILTER_BITS, HASH_BITS = 25, 40


def shortened(hashes: np.ndarray) -> np.ndarray:
    """The first ``HASH_BITS`` bits of unsigned 64-bit hashes, as signed numbers."""
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def collected_filter(hashes: DataFrame) -> np.ndarray:
    """A filter of the shortened hashes in column ``hash``; its size doesn't depend on their number."""
    bit = hashes.select((F.shiftright("hash", HASH_BITS - FILTER_BITS) + 1).alias("bit"))
    parts = bit.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    found = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts.collect():
        at = (row.part - 1) * len(row.bits)
        found[at : at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return found


def passes(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit hashes the filter lets through: all that it holds, and few others."""
    bits = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (known[bits >> 3] >> (bits & 7)) & 1 == 1
