"""Near copies against a comparison of all pairs, in families too large to compare that way in Spark."""

from __future__ import annotations

import random

import pytest

from settlewise.llm import near_dedup


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_groups(rows, percent):
    """The smallest id that each id is linked to, all texts of an id taken together."""
    sets = [(i, shingles(text or "")) for i, text in rows if i is not None]
    group = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if group[i] < group[j] and a and 100 * len(a & b) >= percent * len(a | b):
                    group[j], changed = group[i], True
        for i in group:
            if group[group[i]] < group[i]:
                group[i], changed = group[group[i]], True
    return group


def edited(rng, words, edits):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10 ** 9)}"
    return out


@pytest.mark.parametrize("original", [True, False])
def test_a_large_family_of_edited_copies(spark, original):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(110)]
    family = [edited(rng, base, rng.randint(0 if original else 2, 9)) for _ in range(110)]
    # Pairs far from the rest that share edits of their own.
    family += [edited(rng, far, 1) for far in family if rng.random() < 0.3]
    passage = [f"p{i}" for i in range(60)]
    family += [[*passage, *(f"own{k}-{i}" for i in range(rng.randint(5, 60)))] for k in range(60)]
    ids = rng.sample(range(10_000), len(family))
    rows = [(i, " ".join(words)) for i, words in zip(ids, family)]
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), percent=85)
    assert {row.doc_id: row.component_id for row in found.collect()} == plain_groups(rows, 85)


def test_texts_that_share_an_id(spark):
    rng = random.Random(6)
    one, two = ([f"{x}{i}" for i in range(80)] for x in "ab")
    rows = [(5, " ".join(one)), (5, " ".join(two)), (5, None), (3, " ".join(edited(rng, one, 1))), (9, " ".join(edited(rng, two, 1))), (7, "else")]
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), percent=85).collect()
    assert sorted((row.doc_id, row.component_id) for row in found) == [(3, 3), (5, 3), (5, 3), (5, 3), (7, 7), (9, 3)]
