"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from settlewise.llm.collocations import chunks_of, collocations


def plain(docs, least, limit=2000, most_words=5):
    """Every phrase of every piece counted one by one."""
    counts, words = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, most_words + 1):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if a >= least}
        rows = []
        for phrase, a in frequent.items():
            inside = any(len(other) > len(phrase) and b >= a and any(other[i : i + len(phrase)] == phrase for i in range(len(other)))
                         for other, b in frequent.items())
            if len(phrase) > 1 and not inside:
                score, cut = min((1000 * a * words[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        out |= {(lang, rank, text.decode(), -a, l, r, words[lang], -score) for rank, (score, a, text, l, r) in enumerate(sorted(rows)[:limit], 1)}
    return out


def result(df):
    return {tuple(row) for row in df.collect()}


def sentences(seed, count):
    rng = random.Random(seed)
    few, many = ["Sea", "salt", "and", "vinegar", "Été", "x"], [f"w{i}" for i in range(400)]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; "]
    docs = []
    for _ in range(count):
        words = [rng.choice(few if rng.random() < 0.7 else many) for _ in range(rng.randint(0, 120))]
        docs.append((rng.choice(["en", "de", None]), "".join(word + rng.choice(marks) for word in words)))
    return docs + docs[:20]


def test_random_sentences(spark):
    docs = sentences(1, 150)
    frame = spark.createDataFrame([(*row, 7) for row in docs], "lang string, text string, rank int")
    assert result(collocations(frame, least=8)) == plain(docs, 8)
    assert result(collocations(frame, least=3, limit=10, most_words=3)) == plain(docs, 3, 10, 3)


def test_long_repeats_and_odd_texts(spark):
    docs = [("en", "no " * 5000), ("en", None), ("en", ""), (None, " .,\n"), ("und", "a b " * 40), (None, "a b " * 40), ("en", "No. no, NO! no")]
    frame = spark.createDataFrame(docs, "lang string, text string")
    assert result(collocations(frame, least=20)) == plain(docs, 20)
    assert result(collocations(frame.where("false"))) == set()


def test_each_word_belongs_to_one_chunk():
    texts = pa.array([text for _, text in sentences(2, 60)] + [None, "one"])
    text, chunks, own = chunks_of(texts, 4)
    owned = defaultdict(list)
    for i, chunk, count in zip(text.tolist(), chunks.to_pylist(), own.tolist()):
        words = chunk.split()
        assert count <= len(words) <= count + 4
        owned[i] += words[:count]
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    for i, whole in enumerate(texts.to_pylist()):
        assert owned[i] == re.findall(r"[^\s.,;:!?]+", (whole or "").translate(lower))
