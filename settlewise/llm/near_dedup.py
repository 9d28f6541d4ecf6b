"""Finding near copies by MinHash, with every link confirmed on the full shingle sets.

One permutation serves a whole signature: each shingle falls into one of ``BINS`` bins,
which keeps its smallest hash. Empty bins borrow from an occupied one that a fixed random
probe finds (optimal densification). ``ROWS`` neighbouring bins form a band, and texts
that agree in a band are candidates.

Candidates are compared in rounds, and after each one only texts whose groups still differ go on.
First, a few members of every bucket are centres and meet all others. The first centres are
those that share most buckets overall: among edited copies of one text, these differ least
from the others, so most copies are in one group after a few times n pairs. Then the members of small buckets
meet each other. What is left in large buckets are texts that are far from the centres, and there are
too many of them to compare all. A pair of these either shares a rare shingle, which finds it, or has
only common ones in common. How many common shingles a text has limits what the second kind can share, and rules out nearly all
of it; for the rest, further rounds name ever more centres until no candidates are left.
Texts with equal shingle sets count as one text from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewise.llm.components import connected_components
from settlewise.llm.frames import add_text_columns, other_columns, stored
from settlewise.llm.hash_filters import collected_filter, passes, shortened
from settlewise.llm.word_arrays import Words, mixed, sliced, window_hashes, words_of

BINS, ROWS = 128, 4
BANDS = BINS // ROWS
#: Centres of one bucket in the first round of stars, and how many times more each later one has.
#: A bucket's members are dealt to so many lots, and each lot names one.
CENTRES, MORE_CENTRES = 2, 32
#: Members of a small bucket, and texts that a rare shingle occurs in, at most.
FEW = 32
_PROBES = 32
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_PROBE = (mixed(np.arange(BINS * _PROBES, dtype=np.uint64) + np.uint64(1)) % np.uint64(BINS)).astype(np.int64).reshape(_PROBES, BINS)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle; a text of fewer words has one, all its words."""
    hashes, first = window_hashes(words, size)
    text, counts = words.text[first], words.per_text()
    ends = words.first()
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        whole = mixed(words.hash[ends[i] : ends[i + 1]] + np.arange(1, counts[i] + 1, dtype=np.uint64))
        hashes, text = np.append(hashes, mixed(whole.sum(keepdims=True) + np.uint64(counts[i]))), np.append(text, i)
    order = np.lexsort((text, hashes)) if len(hashes) else np.zeros(0, np.int64)
    hashes, text = hashes[order], text[order]
    new = np.r_[True, (np.diff(hashes) != 0) | (np.diff(text) != 0)][: len(hashes)]
    return text[new], hashes[new]


def signatures(count: int, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of each text; ``hashes`` ascend."""
    bins = np.full((count, BINS), _EMPTY)
    bins[text[::-1], (hashes[::-1] % np.uint64(BINS)).astype(np.int64)] = hashes[::-1]
    filled, out = bins != _EMPTY, bins.copy()
    row, column = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for probe in _PROBE:
        source = probe[column]
        found = filled[row, source]
        out[row[found], column[found]] = bins[row[found], source[found]]
        row, column = row[~found], column[~found]
    if len(row):
        near = np.where(filled, np.arange(BINS), -1)
        near = np.maximum.accumulate(np.c_[near, near], axis=1)[:, BINS:] % BINS
        out[row, column] = bins[row, near[row, column]]
    return out


def _bands(signature: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), BANDS))
    for i in range(ROWS):
        keys = mixed(keys * np.uint64(31) + signature[:, i::ROWS])
    return keys.view(np.int64)


def describe(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, size and 128-bit digest of the shingle set, and the keys of its bands."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        words = words_of(texts, lower=True)
        text, hashes = shingles_of(words, size)
        sums = np.zeros((2, len(texts)), np.uint64)
        np.add.at(sums[0], text, hashes)
        np.add.at(sums[1], text, mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)))
        bands = _bands(signatures(len(texts), text, hashes))
        ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
        return [pa.array(np.bincount(text, minlength=len(texts)).astype(np.int64)), *(pa.array(x.view(np.int64)) for x in sums),
                pa.ListArray.from_arrays(ends, pa.array(bands.ravel()))]

    return add_text_columns(docs, compute, "n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>", keep=["doc_id"])


def bucket_members(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` by each bucket that they share; ``weight`` counts whom they meet in all of them."""
    members = texts.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").count().where("count > 1")
    shared = stored(members.join(sizes, "bucket"), "near-buckets")
    weight = shared.groupBy("doc_id").agg(F.sum("count").alias("weight"))
    return shared.join(weight, "doc_id").select("bucket", "doc_id", "n_shingles", "weight", F.col("doc_id").alias("component"),
                                                F.col("n_shingles").alias("n_common"))


def bucket_centres(members: DataFrame, lots: int) -> DataFrame:
    """Up to ``lots`` members of each bucket, those of most weight in their lots."""
    best = F.max(F.struct("weight", (-F.col("doc_id")).alias("id"), "n_shingles", "component", "n_common")).alias("best")
    named = members.groupBy("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(lots))).agg(best)
    return named.select("bucket", (-F.col("best.id")).alias("centre"), F.col("best.n_shingles").alias("centre_shingles"),
                        F.col("best.component").alias("centre_component"), F.col("best.n_common").alias("centre_common"))


def _as_centres(members: DataFrame) -> DataFrame:
    """All members in the columns of :func:`bucket_centres`."""
    return members.select("bucket", F.col("doc_id").alias("centre"), F.col("n_shingles").alias("centre_shingles"),
                          F.col("component").alias("centre_component"), F.col("n_common").alias("centre_common"))


def candidate_pairs(members: DataFrame, centres: DataFrame, percent: int) -> DataFrame:
    """Pairs ``doc_id``, ``centre`` from one bucket and two components that can share enough.

    A pair has at most as many shingles in common as either text has that others may share (``n_common``).
    """
    most = F.least("n_common", "centre_common")
    pairs = members.join(centres, "bucket").where("component <> centre_component").where(
        100 * most >= percent * (F.col("n_shingles") + F.col("centre_shingles") - most))
    return pairs.select(F.greatest("doc_id", "centre").alias("doc_id"), F.least("doc_id", "centre").alias("centre")).distinct()


def regrouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` with their components in ``groups``."""
    found = members.drop("component").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.withColumn("component", F.coalesce("component", "doc_id")).select(*members.columns)


def still_apart(members: DataFrame) -> DataFrame:
    """``members`` without those of buckets that are one component."""
    apart = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return members.join(apart.select("bucket"), "bucket", "left_semi").select(*members.columns)


def _without(members: DataFrame, centres: DataFrame) -> DataFrame:
    """``members`` without the centres, which have met their buckets."""
    return members.join(centres.select("bucket", F.col("centre").alias("doc_id")), ["bucket", "doc_id"], "left_anti")


def rare_links(members: DataFrame, texts: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of ``members`` in two components that share a rare shingle, and the members with their common shingles counted.

    A shingle is rare if it occurs in up to ``FEW`` of these texts. A first pass counts them all; tasks sum theirs before
    they are moved, so common ones take no more room than rare ones. A second pass picks out the
    rare ones that several texts have.
    """
    ends = members.groupBy("doc_id").agg(F.min("component").alias("component"))
    left = stored(texts.join(ends, "doc_id"), "near-left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found, times = np.unique(shortened(shingles_of(words_of(batch.column("text"), lower=True), size)[1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], names=["hash", "times"])

    counts = stored(left.select("text").mapInArrow(count, "hash bigint, times bigint").groupBy("hash").agg(F.sum("times").alias("times")).where(
        "times > 1"), "near-shingles")
    common, shared = collected_filter(counts.where(F.col("times") > FEW)), collected_filter(counts.where(F.col("times") <= FEW))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            text, hashes = shingles_of(words_of(batch.column("text"), lower=True), size)
            sums = np.bincount(text[passes(common, hashes)], minlength=batch.num_rows)
            kept = np.flatnonzero(passes(shared, hashes))
            kept = kept[np.argsort(text[kept], kind="stable")]
            ends = np.r_[0, np.cumsum(np.bincount(text[kept], minlength=batch.num_rows))].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("component"), pa.array(np.bincount(text, minlength=batch.num_rows)),
                                              pa.array(sums), pa.ListArray.from_arrays(pa.array(ends), pa.array(shortened(hashes[kept])))],
                                             names=["doc_id", "component", "n_shingles", "n_common", "rare"])

    picked = stored(left.select("doc_id", "component", "text").mapInArrow(
        pick, "doc_id bigint, component bigint, n_shingles bigint, n_common bigint, rare array<bigint>"), "near-rare")
    few = counts.where(F.col("times") <= FEW).select("hash")
    rare = picked.select("doc_id", "component", "n_shingles", F.explode("rare").alias("hash")).join(few, "hash", "left_semi")
    other = rare.select("hash", F.col("doc_id").alias("centre"), F.col("component").alias("centre_component"), F.col("n_shingles").alias("centre_shingles"))
    alike = 100 * F.least("n_shingles", "centre_shingles") >= percent * F.greatest("n_shingles", "centre_shingles")
    pairs = rare.join(other, "hash").where("component <> centre_component and doc_id > centre").where(alike).select("doc_id", "centre").distinct()
    counted = members.drop("n_common").join(picked.groupBy("doc_id").agg(F.max("n_common").alias("n_common")), "doc_id")
    return pairs, counted.select(*members.columns)


def _sharing_enough(members: DataFrame, percent: int) -> DataFrame:
    """Members whose common shingles could make a link with the smallest text of their bucket, or a larger one."""
    least = members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    enough = 100 * F.col("n_common") >= percent * (F.col("n_shingles") + F.col("smallest") - F.col("n_common"))
    return members.join(least, "bucket").where(enough).select(*members.columns)


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets have at least ``percent`` % of their union in common."""
    centres = texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("other"))
    both = pairs.join(texts, "doc_id").join(centres, "centre").select("doc_id", "centre", "text", "other")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(sliced(batches, "text"), "other"):
            (a, x), (b, y) = (shingles_of(words_of(batch.column(c), lower=True), size) for c in ("text", "other"))
            pair, hashes = np.r_[a, b], np.r_[x, y]
            order = np.lexsort((pair, hashes))
            pair, hashes = pair[order], hashes[order]
            common = np.bincount(pair[1:][(np.diff(hashes) == 0) & (np.diff(pair) == 0)], minlength=batch.num_rows)
            union = np.bincount(pair, minlength=batch.num_rows) - common
            yield batch.select(["doc_id", "centre"]).filter(pa.array((100 * common >= percent * union) & (union > 0)))

    return both.mapInArrow(check, "doc_id bigint, centre bigint")


def joined_groups(sets: DataFrame, docs: DataFrame, copies: DataFrame, size: int, percent: int) -> DataFrame:
    """Components (``node``, ``component``) of the links in ``copies`` and all links among candidates.

    ``sets`` has the described texts to compare, and ``docs`` their texts.
    """
    members = stored(bucket_members(sets), "near-buckets")
    ends = members.select("doc_id").distinct()
    texts = stored(docs.join(ends.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]), "near-texts")
    groups, tested = copies, None

    def compare(pairs: DataFrame) -> None:
        """Add the links among new pairs to the groups, and leave members of buckets that are one group."""
        nonlocal groups, tested, members
        new = stored(pairs if tested is None else pairs.join(tested, ["doc_id", "centre"], "left_anti"), "near-pairs")
        links = stored(confirmed(new, texts, size, percent), "near-links")
        if tested is None or not links.isEmpty():
            groups = connected_components(groups.union(links))
            members = regrouped(members, groups)
        tested = new if tested is None else tested.union(new)
        members = stored(still_apart(members), "near-buckets")

    def stars(lots: int) -> None:
        nonlocal members
        centres = stored(bucket_centres(members, lots), "near-centres")
        pairs = candidate_pairs(members, centres, percent)
        members = _without(members, centres)
        compare(pairs)

    stars(CENTRES)
    small = members.groupBy("bucket").count().where(F.col("count") <= FEW).select("bucket")
    few = stored(members.join(small, "bucket", "left_semi"), "near-small")
    members = members.join(small, "bucket", "left_anti")
    compare(candidate_pairs(few, _as_centres(few), percent))
    if not members.isEmpty():
        pairs, members = rare_links(members, texts, size, percent)
        members = _sharing_enough(members, percent)
        compare(pairs)
    lots = CENTRES
    while not members.isEmpty():
        lots *= MORE_CENTRES
        stars(lots)
    return groups


def near_copies(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked if their sets of ``shingle``-word runs, with A-Z in lower
    case, have ``percent`` % of their union in common. Needs ``doc_id`` and ``text``;
    returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead
    to) and ``kept`` (whether that is its own), one row for each row of ``docs``.

    Texts without words are linked with nothing, and shorter texts are one shingle. Rows
    that repeat a ``doc_id`` count as copies of that document, and what is linked with one
    of its texts is linked with it. A row without ``doc_id`` forms no group and is kept.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sets = stored(describe(rows, shingle), "near-sets")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    equal = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    texts = filled.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id", "set_a", "set_b"])
    copies = filled.join(equal, ["set_a", "set_b"]).where("doc_id <> first").select("doc_id", "first")
    groups = joined_groups(texts, rows.where("doc_id is not null"), copies, shingle, percent)
    found = sets.join(groups, sets.doc_id == groups.node, "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """``docs`` with the document of smallest ``doc_id`` of each group of near copies.

    Of rows that repeat a ``doc_id``, the first in the order of their columns stays.
    """
    dropped = near_copies(docs, percent, shingle).where("not kept").select("doc_id")
    names = [f"`{x}`" for x in other_columns(docs, [])]
    left = docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(*names)
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "near-repeated")
    if repeated.isEmpty():
        return left
    first = left.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*names)).alias("row"))
    return left.join(repeated, "doc_id", "left_anti").unionByName(first.select("row.*"))
