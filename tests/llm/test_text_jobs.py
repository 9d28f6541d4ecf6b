"""The text operators against plain versions, on small rows built here (made-up texts throughout)."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from settlewise.llm import (
    decontamination,
    html_text,
    near_dedup,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_files,
    token_rollup,
)
from settlewise.llm.components import connected_components
from settlewise.llm.text_statistics import text_statistics

DOCS = "doc_id bigint, text string, n_words string"
BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(count))


def shouted(text: str) -> str:
    """a-z in capitals; letters beyond ASCII stay, as only A-Z are folded."""
    return re.sub("[a-z]", lambda m: m.group().upper(), text)


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, edited copies, shared passages, nulls, empty and very long texts, and a clashing column."""
    base, passage = prose(1, 300), prose(2, 70)
    words = base.split()
    rows = [(1, base), (2, shouted(base)), (3, " ".join([*words[:150], "new", *words[151:]])), (4, prose(3, 90) + " " + passage),
            (5, passage + "\n" + prose(4, 30)), (6, None), (7, ""), (8, "one two"), (9, "ONE two"), (10, prose(5, 30_000)),
            (None, base), (11, "same " * 80), (11, "same " * 80), (12, "x" * 300_000), (13, base)]
    return spark.createDataFrame([(i, t, "own") for i, t in rows], DOCS).repartition(5), rows


def encoded(path: str, text: str | None, end: int) -> np.ndarray:
    tool = Tokenizer.from_file(path)
    tool.encode_special_tokens = True
    return np.array([*tool.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_repeated_passages(docs):
    df, rows = docs
    first: dict[tuple, int] = {}
    for i, text in sorted((r for r in rows if r[0] is not None and r[1]), key=lambda r: r[0]):
        words = text.split()
        for j in range(len(words) - 49):
            first.setdefault(tuple(words[j : j + 50]), i)
    want = []
    for i, text in rows:
        words = (text or "").split()
        keep = [True] * len(words)
        for j in range(len(words) - 49 if i is not None else 0):
            if first[tuple(words[j : j + 50])] < i:
                keep[j : j + 50] = [False] * 50
        want.append((str(i), len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k)))
    found = substring_dedup.remove_repeats(df).select("doc_id", "n_words", "n_removed", "text").collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(want)


def test_near_copies(docs):
    df, rows = docs
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        if i is not None:
            sets[i] = {tuple(words[j : j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            union = sets[a] | sets[b]
            if union and 100 * len(sets[a] & sets[b]) >= 85 * len(union):
                group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.near_copies(df, percent=85).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(sets[i]), group[i]) for i in sets}
    assert all(r.kept == (r.component_id == r.doc_id) for r in found)
    assert near_dedup.near_copies(df.limit(0)).count() == 0


def test_near_copies_without_an_original(spark):
    """Copies with one other word each: only those with changes close together are linked."""
    words = prose(6, 100).split()
    places = [at for at in range(5, 95) if at % 30 < 24 and at % 2]
    random.Random(6).shuffle(places)
    rows = [(i, " ".join([*words[:at], f"new{i}", *words[at + 1 :]])) for i, at in enumerate(places)]
    sets = [{tuple(text.split()[j : j + 5]) for j in range(96)} for _, text in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a, b in combinations(range(len(rows)), 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), percent=85).collect()
    assert 1 < len(set(group)) < len(rows)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_one_row_stays_of_a_repeated_document(spark):
    rows = [(1, prose(1, 40), "b"), (1, prose(1, 40), "a"), (2, prose(1, 40), "a"), (3, prose(3, 40), "a"), (None, prose(1, 40), "a"), (None, prose(1, 40), "a")]
    found = near_dedup.drop_near_copies(spark.createDataFrame(rows, DOCS)).select("doc_id", "n_words").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(1, "a"), (3, "a"), (None, "a"), (None, "a")]))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {101: 100}


def test_contamination(spark):
    item = prose(8, 20).split()
    texts = {1: "Intro! " + shouted(", ".join(item[3:16])) + ".", 2: " ".join(item[:12]), 3: "a tiny-item b", 4: None, 5: " ".join(item) + " x" * 600}
    bench = spark.createDataFrame([("7", " ".join(item)), ("10", "Tiny item"), ("3", ""), (None, "x"), ("4", None)], "item_id string, text string")
    df = spark.createDataFrame([(i, t, "own") for i, t in texts.items()], DOCS)
    found = {r.doc_id: (r.n_words, r.n_hit, r.hit_items, r.contaminated) for r in decontamination.mark_contamination(df, bench).collect()}
    assert found == {1: (14, 13, ["7"], True), 2: (12, 0, [], False), 3: (4, 2, ["10"], True), 4: (0, 0, [], False), 5: (620, 20, ["7"], False)}
    assert not any(r.contaminated for r in decontamination.mark_contamination(df, bench.limit(0)).collect())


def test_packing_and_token_files(docs, workdir):
    df, rows = docs
    pieces = packing.pack_documents(df, BYTE_LEVEL, length=64).collect()
    at = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert [a for a, _ in at] == [0, *np.cumsum([n for _, n in at])[:-1].tolist()]
    ids = {i: encoded(BYTE_LEVEL, t, 0) for i, t in rows}
    assert sum(p.length for p in pieces) == sum(len(encoded(BYTE_LEVEL, t, 0)) for _, t in rows)
    for p in pieces:
        part = ids[p.doc_id][p.start : p.start + p.length].tobytes()
        assert bytes(p.ids) == part and p.ids_crc32 == zlib.crc32(part)

    files = token_files.write_token_files(df, f"{workdir}/tokens", WORD_LEVEL)
    back = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [(r.doc_id, bytes(r.ids)) for r in back] == [(i, encoded(WORD_LEVEL, t, 1).tobytes()) for i, t in ordered]


@pytest.mark.parametrize("bits", [1, 5, 13, 16, 17])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001)
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8
    assert (token_files.unpack_bits(packed, bits, 1001) == ids).all()


def test_token_totals_follow_changes_once(spark, workdir):
    schema = "change string, source string, lang string, tokenizer_version string, n_tokens bigint, previous_tokens bigint"
    batches = {"a": [("insert", "s", "en", "v1", 10, None), ("insert", "s", "en", "v1", 5, None), ("insert", None, "de", "v1", 7, None)],
               "b": [("delete", "s", "en", "v1", 5, None), ("revise", "s", "en", "v1", 12, 10), ("delete", None, "de", "v1", 7, None)], "c": []}
    folder = f"{workdir}/totals"
    assert token_rollup.token_totals(spark, folder).count() == 0
    for name, rows in batches.items():
        changes = spark.createDataFrame(rows, schema)
        assert token_rollup.commit_batch(changes, folder, name)
        assert not token_rollup.commit_batch(changes, folder, name)
    assert [tuple(r) for r in token_rollup.token_totals(spark, folder).collect()] == [("s", "en", "v1", 1, 12)]


def test_personal_data(spark):
    # Made-up addresses and numbers; the card number is a public test number.
    texts = {1: "é me@a.org_x@b-c.de, 10.0.0.255 or 10.0.0.256", 2: "pay 4111 1111 1111 1111 or 4111 1111 1111 1112",
             3: "call +49 (30) 123-4567.", 4: None, 5: "", 6: "7" * 50_000, 7: 'token = "0123456789abcdef0123456789abcdef01234567"'}
    df = spark.createDataFrame([(i, t, "own") for i, t in texts.items()], DOCS)
    found = {r.doc_id: r.base_spans for r in personal_data.find_personal_data(df).collect()}
    assert found == {1: "email:2:10,email:10:19,ip:21:31", 2: "card:4:23", 3: "phone:5:22", 4: "", 5: "", 6: "", 7: ""}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked[3] == "call [PHONE]." and masked[4] is None and masked[1].startswith("é [EMAIL][EMAIL], [IP] or")


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_personal(kind: str, value: str) -> bool:
    digits = [int(x) for x in value if x.isdigit()]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_base_spans_against_plain_search(spark):
    """Random texts made up of the characters that matter, some with more matches than one block holds."""
    rng = random.Random(12)
    parts = ["a", "@", ".", "-", "+", " ", "é", "7", "42", "255", "4111 1111 1111 1111", "10.0.0.1", "x@y.de", "+49 30 1234567", "(", ")"]
    texts = ["".join(rng.choice(parts) for _ in range(size)) for size in [*range(60), 3_000, 20_000]]
    want = {}
    for i, text in enumerate(texts):
        spans = [(kind, m) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if is_personal(kind, m.group())]
        want[i] = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in spans)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = personal_data.find_personal_data(df).collect()
    assert {r.doc_id: r.base_spans for r in found} == want
    for r in found:
        assert set(filter(None, r.base_spans.split(","))) <= set(r.spans.split(","))


def test_own_columns_survive_masking_and_decontamination(spark):
    rows = spark.createDataFrame([("mine", 1, "mail a@b.org now", "x", None), (None, None, None, None, "y")],
                                 "found string, doc_id bigint, text string, n_words string, contaminated string")
    masked = personal_data.mask_personal_data(rows)
    assert masked.columns == rows.columns
    assert {tuple(r) for r in masked.collect()} == {("mine", 1, "mail [EMAIL] now", "x", None), (None, None, None, None, "y")}
    clean = decontamination.drop_contaminated(rows, spark.createDataFrame([("1", "other words")], "item_id string, text string"))
    assert clean.columns == rows.columns and {tuple(r) for r in clean.collect()} == {tuple(r) for r in rows.collect()}


def test_deeply_nested_page_takes_memory_in_proportion():
    tracemalloc.start()
    assert html_text.main_text("<div>some text" * 8_000).count("\n") == 7_999
    assert tracemalloc.get_traced_memory()[1] < 20_000_000
    tracemalloc.stop()


def test_page_tables_without_rows_or_with_an_own_text(spark):
    pages = spark.createDataFrame([(1, "<p>Body", "own")], "page_id bigint, html string, text string")
    assert [tuple(r) for r in html_text.extract_text(pages).collect()] == [(1, "Body")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_text_counts_against_a_plain_version(docs):
    df, rows = docs
    want = []
    for i, text in rows:
        text = text or ""
        words, lines = text.split(), [x for x in text.split("\n") if x.split()]
        runs = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {j + k for j, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        want.append((str(i), len(words), sum(map(len, words)), sum(text.count(x) for x in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)))
    found = text_statistics(df, ["doc_id"]).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(want)


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
        <div class="ad">Buy</div><article><h1>Head &amp; tail</h1><p><b>First\n  block here<br><p>Ok.</p></article>
        <div id="comments"><p>Reader says a lot of things here</p></div><footer>&copy; x</footer>"""
    assert html_text.main_text(page) == "Head & tail\nFirst block here\nOk."
    assert html_text.main_text(None) == html_text.main_text("<nav>Menu</nav>") == ""


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "with-header", "social-science", "sidebar"])
def test_main_text_inside_an_element_named_like_a_part(name):
    text = "The text of the page. " * 9
    for inner in (f"<article><p>{text}</article>", f"<p>{text}"):
        page = f'<body><div class="site-footer">Imprint</div><div class="{name}">{inner}</div><div id="comments"><article class="comment">So true</article></div>'
        assert html_text.main_text(page) == text.strip()


def test_main_text_of_several_sections():
    """Long paragraphs do not push out a section of short lines; a menu without a name stays out."""
    long, short = ["word " * 199 + "last"] * 3, [f"List item number {i}..." for i in range(10)]
    page = ('<body><div><a href="/">Home</a> <a href="/b">About</a></div><div><section>' + "".join(f"<p>{x}</p>" for x in long)
            + "</section><section><ul>" + "".join(f"<li>{x}</li>" for x in short) + "</ul></section></div>")
    assert html_text.main_text(page).split("\n") == long + short


def test_quality_on_held_out_labels(spark):
    """Good texts are prose; poor ones shout or repeat themselves."""
    rng = random.Random(4)
    rows = []
    for i in range(900):
        text, poor = prose(i + 100, rng.randint(30, 120)), i % 5 == 0
        if poor:
            text = re.sub(r"( |$)", "!!# ", text).upper() if i % 2 else " ".join(text.split()[:4] * 20)
        rows.append((i, text, int(not poor)))
    df = spark.createDataFrame([(i, t, "own") for i, t, _ in rows] + [(None, None, None), (5000, "", None)], DOCS)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3], "doc_id bigint, quality int")
    truth = {i: q for i, _, q in rows}
    scored = quality_classifier.score_quality(df, labels).collect()
    assert len(scored) == 902 and all(0 <= r.score <= 1 for r in scored)
    wrong = [r for r in scored if r.held_out and r.doc_id in truth and r.predicted != truth[r.doc_id]]
    assert len(wrong) <= 5
    judged = {r.doc_id: r.kept for r in quality_rules.judge_quality(df, labels).collect()}
    assert sum(judged[i] != bool(q) for i, q in truth.items()) <= 15 and not judged[None] and not judged[5000]
    assert quality_classifier.score_quality(df, labels.limit(0)).where("score <> 1").count() == 0
