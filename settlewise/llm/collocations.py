"""Mining phrases whose words occur together more often than chance has it.

Texts are cut into chunks at places that the words themselves choose (prefix-free parsing):
wherever the hash of the next few words is a multiple of ``PERIOD``, a chunk ends after these
words and the next one begins before them. Passages that many documents share fall into the
same chunks, so a dictionary of distinct chunks with their frequencies is all that has to be
searched. A phrase counts in the chunk in which it begins before the shared words, and nowhere
else, with the chunk's frequency.

Only phrases of a least frequency matter, and their parts are at least as frequent. Words,
then pairs, that are too rare therefore rule out the phrases around them. Filters of fixed size
carry this from pass to pass. What they let through by mistake only costs time, as the last pass
counts the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewise.llm.frames import stored
from settlewise.llm.hash_filters import collected_filter, passes, shortened
from settlewise.llm.word_arrays import Words, byte_table, mixed, runs_of, sliced, words_of

#: Mean number of words between two cuts.
PERIOD = 64

#: Bytes that end a piece, which no phrase crosses, and those of words.
BREAKS = byte_table(b".,;:!?\n\x0b\x0c\r")
WORDS = ~(BREAKS | byte_table(b" \t"))


def _gathered(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The strings between the given places of ``data``."""
    sizes = stop - start
    ends = np.r_[0, np.cumsum(sizes)]
    index = np.arange(ends[-1]) + np.repeat(start - ends[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[index])).cast(pa.string())


def _pieces(words: Words) -> np.ndarray:
    """The number of each word's piece, ascending over all texts."""
    if not len(words.start):
        return words.start
    breaks = np.r_[0, np.cumsum(BREAKS[words.data])]
    apart = (breaks[words.start[1:]] > breaks[words.stop[:-1]]) | (words.text[1:] != words.text[:-1])
    return np.r_[0, np.cumsum(apart)]


def _normal(words: Words, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with one space between them, or a newline between pieces, and each one's place there."""
    sizes = words.stop - words.start
    ends = np.cumsum(sizes + 1)
    start = ends - sizes - 1
    out = np.full(ends[-1], 0x20, np.uint8)
    out[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = words.data[
        np.arange(sizes.sum()) + np.repeat(words.start - np.r_[0, np.cumsum(sizes)[:-1]], sizes)]
    out[ends[:-1][piece[1:] != piece[:-1]] - 1] = 0x0A
    return out, start


def chunks_of(texts: pa.Array, shared: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Text number, words and number of own words of each chunk; ``shared`` words belong to the next one too."""
    words = words_of(texts, WORDS, lower=True)
    count = len(words.start)
    if not count:
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int64)
    data, start = _normal(words, _pieces(words))
    first = np.r_[True, words.text[1:] != words.text[:-1]]
    runs = runs_of(words.hash, shared)
    cut = first.copy()
    cut[: len(runs)] |= (runs % np.uint64(PERIOD) == 0) & (words.text[: len(runs)] == words.text[shared - 1 :])
    begin = np.flatnonzero(cut)
    end = np.r_[begin[1:], count]
    last = np.r_[np.flatnonzero(first)[1:], count][np.cumsum(first)[begin] - 1]
    reach = np.minimum(end + shared, last) - 1
    stop = start[reach] + (words.stop - words.start)[reach]
    return words.text[begin], _gathered(data, start[begin], stop), end - begin


def dictionary(docs: DataFrame, most_words: int) -> DataFrame:
    """The distinct chunks of each language (``lang``, ``chunk``, ``own`` words) and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            text, chunks, own = chunks_of(batch.column("text"), most_words - 1)
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(text)), chunks, pa.array(own.astype(np.int32))],
                                             names=["lang", "chunk", "own"])

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of one entry of each, and the sum of its weights."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0][: len(keys)])
    return keys[order[first]], order[first], np.add.reduceat(weights[order], first) if len(keys) else weights


class _Phrases:
    """The phrases of some chunks by number of words."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words_of(batch.column("chunk"), WORDS)
        text = self.words.text
        self.piece = _pieces(self.words)
        self.counts = np.arange(len(text)) - self.words.first()[text] < batch.column("own").to_numpy()[text]
        self.times = batch.column("times").to_numpy()[text]
        self.salt = mixed(batch.column("salt").to_numpy().view(np.uint64))[text]

    def hashes(self, size: int) -> np.ndarray:
        """A hash of every ``size`` neighbouring words and their language."""
        runs = runs_of(self.words.hash, size)
        return mixed(runs ^ self.salt[: len(runs)])

    def places(self, size: int, known: dict[int, np.ndarray]) -> np.ndarray:
        """First words of the phrases of ``size`` words that count here and that the filters allow.

        A filter for this size decides alone. Otherwise all parts of the largest size that has one must pass it.
        """
        count = max(len(self.piece) - size + 1, 0)
        kept = self.counts[:count] & (self.piece[:count] == self.piece[len(self.piece) - count :])
        part = size if size in known else max(known, default=0)
        if part:
            passed = passes(known[part], self.hashes(part))
            for i in range(size - part + 1):
                kept &= passed[i : i + count]
        return np.flatnonzero(kept)


def _frequent(chunks: DataFrame, sizes: Sequence[int], least: int, known: dict[int, np.ndarray]) -> np.ndarray:
    """A filter that holds all phrases of these sizes that occur ``least`` times; its own size is fixed.

    Phrases are counted by shortened hashes. Those that share one only pass too often.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "chunk"):
            phrases = _Phrases(batch)
            for size in sizes:
                at = phrases.places(size, known)
                hashes, _, times = _sums(shortened(phrases.hashes(size)[at]), phrases.times[at])
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(times)], names=["hash", "times"])

    counted = chunks.select("chunk", "own", "times", "salt").mapInArrow(run, "hash bigint, times bigint")
    return collected_filter(counted.groupBy("hash").agg(F.sum("times").alias("times")).where(F.col("times") >= least))


def frequent_phrases(chunks: DataFrame, most_words: int, least: int) -> DataFrame:
    """Phrases of up to ``most_words`` words that occur ``least`` times: ``lang``, ``phrase``, ``size`` and ``times``."""
    chunks = chunks.withColumn("salt", F.xxhash64("lang"))
    known: dict[int, np.ndarray] = {}
    for sizes in ([1], [2], range(3, most_words + 1)):
        known |= dict.fromkeys(sizes, _frequent(chunks, sizes, least, known)) if sizes else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "chunk"):
            phrases = _Phrases(batch)
            for size in range(1, most_words + 1):
                at = phrases.places(size, known)
                _, one, times = _sums(phrases.hashes(size)[at], phrases.times[at])
                at = at[one]
                texts = _gathered(phrases.words.data, phrases.words.start[at], phrases.words.stop[at + size - 1])
                langs = batch.column("lang").take(pa.array(phrases.words.text[at]))
                yield pa.RecordBatch.from_arrays([langs, texts, pa.array(np.full(len(at), size, np.int32)), pa.array(times)],
                                                 names=["lang", "phrase", "size", "times"])

    counted = chunks.mapInArrow(run, "lang string, phrase string, size int, times bigint")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times")).where(F.col("times") >= least)


def _parts(words: str, start: str, size: str) -> str:
    return f"array_join(slice({words}, {start}, {size}), ' ')"


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The phrases of two words or more with their weakest cut.

    ``a``, ``l`` and ``r`` count the phrase and both sides of the cut, ``n`` all words of the
    language; ``score`` is 1000 a n / (l r), rounded down.
    """
    long = phrases.where("size > 1").join(totals, "lang").withColumn("words", F.split("phrase", " "))
    cuts = long.select("lang", "phrase", F.col("times").alias("a"), "n", "words", F.expr("explode(sequence(1, size - 1))").alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "n", "cut", F.expr(_parts("words", "1", "cut")).alias("left"),
                       F.expr(_parts("words", "cut + 1", "size(words)")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side]).drop(side)
    exact = "decimal(38, 0)"
    score = F.expr(f"cast(1000 * cast(a as decimal(19, 0)) as {exact}) * n div (cast(l as {exact}) * r)")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def inside_longer(phrases: DataFrame) -> DataFrame:
    """Phrases that others hold (``lang``, ``phrase``) with the count of the most frequent of these, ``longer``."""
    long = phrases.where("size > 2").withColumn("words", F.split("phrase", " "))
    spans = F.expr("explode(flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> struct(i, s)))))")
    inner = long.select("lang", "times", "words", spans.alias("span"))
    named = inner.select("lang", F.expr(_parts("words", "span.i", "span.s")).alias("phrase"), "times")
    return named.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))


def collocations(docs: DataFrame, least: int = 100, most_words: int = 5, percent: int = 100, limit: int = 2000) -> DataFrame:
    """The ``limit`` phrases of each language that hold together best.

    Needs ``text`` and ``lang``; other columns are ignored. Texts are split into pieces at
    ``.,;:!?`` and line breaks, and pieces at spaces and tabs into words, with A-Z in lower case.
    A phrase is 2 to ``most_words`` neighbouring words of a piece that occur ``least`` times,
    overlaps included. Its score is that of its weakest cut (see :func:`score_phrases`; the
    first of several). Phrases inside a longer one that occurs at least ``percent`` % as often
    are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ranks go by score, then by
    count, then by phrase. A null text has no words, and a null ``lang`` is ``und``. Repeated
    rows count each time. Without frequent phrases, no row is returned.
    """
    chunks = stored(dictionary(docs, most_words), "phrase-chunks")
    phrases = stored(frequent_phrases(chunks, most_words, least), "phrase-counts")
    totals = stored(chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n")), "phrase-totals")
    scored = score_phrases(phrases, totals).join(inside_longer(phrases), ["lang", "phrase"], "left")
    kept = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
