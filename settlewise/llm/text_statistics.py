"""Counts that describe a text's shape: words, characters, symbols, repeats and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.llm.frames import add_text_columns
from settlewise.llm.word_arrays import SPACED, mixed, window_hashes, words_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_capitals", "n_marks", "n_digits", "n_same_next", "n_short_lines")


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_CONTINUED = (np.arange(256) & 0xC0) == 0x80
_SYMBOLS, _MARKS, _DIGITS = _table("#*$%&|<>"), _table("!?"), _table("0123456789")
_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LINES = np.arange(256) != 0x0A


def _count(texts: pa.Array) -> list[pa.Array]:
    words, lines = words_of(texts), words_of(texts, _LINES)
    n = len(texts)

    def chars(wanted: np.ndarray) -> np.ndarray:
        return np.add.reduceat(wanted[words.data], words.bounds[:-1], dtype=np.int64) if n else np.zeros(0, np.int64)

    def distinct(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        own = np.unique(mixed(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        return np.bincount(text[own], minlength=n)

    next_word = np.searchsorted(words.start, lines.start)
    begins = np.r_[words.start, len(words.data)][next_word]
    filled = begins < lines.stop
    line_text, line_hash = lines.text[filled], lines.hash[filled]
    n_lines = np.bincount(line_text, minlength=n)
    line_words = np.searchsorted(words.start, lines.stop[filled]) - next_word[filled]

    hashes, first = window_hashes(words, 5)
    own = mixed(hashes + words.text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    equal = np.diff(own[order]) == 0
    repeated = np.zeros(len(first), dtype=bool)
    repeated[order] = np.r_[equal, False][: len(first)] | np.r_[False, equal][: len(first)]
    covered = np.zeros(len(words.hash) + 5, dtype=bool)
    for i in range(5):
        covered[first[repeated] + i] = True
    same_next = (np.diff(words.hash) == 0) & (np.diff(words.text) == 0)

    made = [words.per_text(), chars(SPACED & ~_CONTINUED), chars(_SYMBOLS), n_lines - distinct(line_text, line_hash),
            np.bincount(words.text[covered[: len(words.hash)]], minlength=n), n_lines, distinct(words.text, words.hash),
            chars(_CAPITALS), chars(_MARKS), chars(_DIGITS), np.bincount(words.text[1:][same_next], minlength=n),
            np.bincount(line_text[line_words <= 3], minlength=n)]
    return [pa.array(x.astype(np.int64)) for x in made]


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the counts named in ``COUNTS``; a null text counts as empty.

    Words are runs without ASCII white space. ``n_symbols`` counts ``#*$%&|<>``, ``n_marks``
    ``!?``, ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in runs of five that the text holds more than once.
    """
    return add_text_columns(docs, _count, ", ".join(f"{x} bigint" for x in COUNTS), keep=keep)


#: Length-free measures of a text, by name.
MEASURES = ("words", "word_length", "symbols", "repeats", "duplicate_lines", "distinct", "capitals", "marks", "digits",
            "same_next", "line_length", "short_lines")


def measures() -> dict[str, Column]:
    """``MEASURES`` as expressions over ``COUNTS``; 0 where a text has no words or lines."""
    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    made = (F.col("n_words").cast("double"), share("word_chars", "n_words"), share("n_symbols", "n_words"),
            share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines"), share("n_distinct_words", "n_words"),
            share("n_capitals", "word_chars"), share("n_marks", "n_words"), share("n_digits", "word_chars"),
            share("n_same_next", "n_words"), share("n_words", "n_lines"), share("n_short_lines", "n_lines"))
    return dict(zip(MEASURES, made, strict=True))
