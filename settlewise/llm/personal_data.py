"""Finding and masking personal data by weak supervision, with Spark expressions alone.

Fixed patterns with fixed checks give the base spans, which always stay. Around them lie
strings that only may be personal: numbers that miss a check, or long keys. Labelers with
little knowledge each vote on every candidate: its form, a word list (gazetteer), and the
words before it. Expectation-maximisation learns from their agreement how far each can be
trusted. The resulting probabilities train a logistic model over the votes, which decides
on the candidates.

Learning needs only how often each combination of votes occurs, a table of a few hundred
rows at most.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.llm.frames import set_apart, stored

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
LABELERS = ("form", "gazetteer", "context")

# Each pattern finds the leftmost longest matches; possessive repeats and checks of the
# character before keep the search linear in very long texts.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])[A-Za-z0-9]{20,}+",
}
# A character without which a pattern cannot match.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}

# Whether a match is a base span. The sum weighs every second digit from the right double.
_LUHN = """aggregate(sequence(1, length(digits)), 0, (s, i) -> s + element_at(
    array(0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 2, 4, 6, 8, 1, 3, 5, 7, 9),
    cast(substring(digits, -i, 1) as int) + 1 + 10 * ((i + 1) % 2))) % 10 = 0"""
_VALID = {
    "email": "true",
    "ip": "value rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])([.]0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'",
    "card": f"length(digits) between 13 and 19 and {_LUHN}",
    "phone": "length(digits) between 9 and 15",
    "secret": "false",
}
# Whether a match that is no base span is put to the vote.
_POSSIBLE = {
    "email": "false",
    "ip": "true",
    "card": "length(digits) between 13 and 19",
    "phone": "length(digits) between 7 and 18",
    "secret": "value rlike '[0-9]' and value rlike '[A-Za-z]'",
}

# Votes: 1 for personal, 0 against, -1 for no opinion.
_FORM = {
    "email": "1",
    "ip": _VALID["ip"],
    "card": _VALID["card"],
    "phone": _VALID["phone"],
    "secret": "value rlike '^([0-9a-f]{32,}|[0-9A-F]{32,})$' or value rlike '^[^0-9]*+[0-9]++[^0-9]++[0-9]++[^0-9]++[0-9]'",
}
# Endings of common mail domains, first digits of card issuers, calling codes, and openings of access keys.
_GAZETTEER = {
    "email": "if(value rlike '(?i)[.](com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl|ch|at|be|ca|us|mx|br)$', 1, -1)",
    "ip": "if(value rlike '^(0|127|255)[.]', 0, -1)",
    "card": "if(digits rlike '^(4|5[1-5]|2[2-7]|3[47]|6(011|5))', 1, 0)",
    "phone": "if(digits rlike '^(1|7|20|27|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])', 1, 0)",
    "secret": "if(value rlike '^(AKIA|ASIA|AIza|ghp|gho|glpat|xox|eyJ)', 1, -1)",
}
# Words that speak for or against a kind when they stand just before.
_FOR = {
    "email": "mail|contact|write to|courriel|correo",
    "ip": "ip|host|server|address|client|login",
    "card": "card|visa|master|amex|credit|karte|carte|tarjeta|payment",
    "phone": "tel|phone|call|mobile|fax|whatsapp|sms|telefon|móvil",
    "secret": "token|key|secret|password|passwd|pwd|auth|bearer|credential",
}
_AGAINST = "version|release|section|chapter|isbn|order|invoice|commit|revision|checksum|sha|md5|uuid"

_BLOCK = 128
_SPAN = "array<struct<kind:int,start:bigint,stop:bigint,base:boolean,votes:struct<form:int,gazetteer:int,context:int>>>"


def _scan(rows: str, zero: str, following: str, made: str, fields: str) -> str:
    """An array with ``made`` of each entry ``x`` of ``rows`` and the state ``s`` before it.

    The state is a number that starts at ``zero`` and turns into ``following`` after each entry.
    An appended array is copied, so entries are appended to short blocks first. That keeps the
    work in proportion to the number of entries.
    """
    block = f"""aggregate(slice(p, b * {_BLOCK} + 1, {_BLOCK}), named_struct('s', t.s, 'made', cast(array() as array<struct<{fields}>>)),
        (u, x) -> element_at(transform(array(u.s), s -> named_struct('s', {following}, 'made', array_append(u.made, {made}))), 1))"""
    return f"""element_at(transform(array({rows}), p -> if(size(p) = 0, cast(array() as array<struct<{fields}>>), aggregate(
        sequence(0, cast((size(p) - 1) div {_BLOCK} as int)), named_struct('s', {zero}, 'blocks', cast(array() as array<array<struct<{fields}>>>)),
        (t, b) -> element_at(transform(array({block}), r -> named_struct('s', r.s, 'blocks', array_append(t.blocks, r.made))), 1),
        t -> flatten(t.blocks)))), 1)"""


def _matches(kind: str) -> Column:
    """Spans of one kind in the column ``__text``, in order, with votes on each."""
    number, pattern = KINDS.index(kind), _PATTERNS[kind].replace("\\", "\\\\")
    needs = f"contains(__text, '{_NEEDS[kind]}')" if kind in _NEEDS else "true"
    context = f"case when near rlike '(?i)({_FOR[kind]})' then 1 when near rlike '(?i)({_AGAINST})' then 0 else -1 end"

    def named(expression: str) -> str:
        for name, full in (("digits", "x.digits"), ("value", "x.value"), ("near", "x.near")):
            expression = expression.replace(name, full)
        return expression

    pieces = f"""zip_with(split(__text, '{pattern}', -1), regexp_extract_all(__text, '{pattern}', 0),
        (gap, value) -> named_struct('gap', gap, 'value', value))"""
    placed = _scan(pieces, "0L", "s + length(x.gap) + coalesce(length(x.value), 0)",
                   "named_struct('start', s + length(x.gap), 'value', x.value, 'near', right(x.gap, 30))",
                   "start:bigint,value:string,near:string")
    located = f"""transform(filter({placed}, x -> length(x.value) >= 5), x -> named_struct(
        'start', x.start, 'value', x.value, 'digits', regexp_replace(x.value, '[^0-9]', ''), 'near', x.near))"""
    judged = f"""transform({located}, x -> named_struct(
        'kind', {number}, 'start', x.start, 'stop', x.start + length(x.value), 'base', {named(_VALID[kind])},
        'votes', named_struct('form', cast({named(_FORM[kind])} as int), 'gazetteer', {named(_GAZETTEER[kind])}, 'context', {named(context)}),
        'possible', {named(_POSSIBLE[kind])}))"""
    kept = f"""transform(filter({judged}, x -> x.base or x.possible), x -> named_struct(
        'kind', x.kind, 'start', x.start, 'stop', x.stop, 'base', x.base, 'votes', x.votes))"""
    return F.expr(f"if({needs} and __text rlike '{pattern}', {kept}, cast(array() as {_SPAN}))")


def candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``found``: base spans and candidates with their votes."""
    texts = docs.select(*(f"`{x}`" for x in keep), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("__text"))
    return texts.withColumn("found", F.concat(*(_matches(x) for x in KINDS))).drop("__text")


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    ``patterns`` has the kind and one column of votes for each labeler. Every labeler has
    its own chance of each vote for personal and for other strings; every kind has its own
    share of personal ones.
    """
    votes = patterns[:, 1:]
    chance = np.tile(np.array([[0.6, 0.3, 0.1], [0.6, 0.1, 0.3]]), (votes.shape[1], 1, 1))
    share = np.full(len(KINDS), 0.5)
    for _ in range(rounds):
        log = [np.log(np.c_[1 - share, share][patterns[:, 0], y]) + sum(np.log(chance[i, y, votes[:, i] + 1]) for i in range(votes.shape[1]))
               for y in (0, 1)]
        personal = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        for y, weight in enumerate((counts * (1 - personal), counts * personal)):
            for i in range(votes.shape[1]):
                seen = np.bincount(votes[:, i] + 1, weight, minlength=3) + np.array([[6, 3, 1], [6, 1, 3]][y])
                chance[i, y] = seen / seen.sum()
        share = (np.bincount(patterns[:, 0], counts * personal, minlength=len(KINDS)) + 1) / (np.bincount(patterns[:, 0], counts, minlength=len(KINDS)) + 2)
    return personal


def _features(patterns: np.ndarray) -> np.ndarray:
    kinds = patterns[:, :1] == np.arange(len(KINDS))
    votes = [patterns[:, i : i + 1] == np.array([0, 1]) for i in range(1, patterns.shape[1])]
    return np.concatenate([kinds, *votes], axis=1).astype(float)


def learn_weights(found: DataFrame) -> dict[tuple[int, ...], bool]:
    """The span classifier's verdict on every combination of a kind and votes."""
    votes = found.select(F.explode("found").alias("x")).groupBy("x.kind", *(f"x.votes.{name}" for name in LABELERS)).count()
    rows = sorted(tuple(row) for row in votes.collect())
    if not rows:
        return {}
    table = np.array(rows, dtype=np.int64)
    patterns, counts = table[:, :-1], table[:, -1].astype(float)
    personal, features = estimate(patterns, counts), _features(patterns)
    weights = np.zeros(features.shape[1])
    for _ in range(50):  # Newton steps of a logistic model with a small penalty
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (guess - personal)) + 0.1 * weights
        curve = (features.T * (counts * guess * (1 - guess))) @ features + 0.1 * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    every = np.array(list(itertools.product(range(len(KINDS)), *[(-1, 0, 1)] * len(LABELERS))))
    return dict(zip(map(tuple, every.tolist()), (_features(every) @ weights > 0).tolist(), strict=True))


def _accepted(verdicts: dict[tuple[int, ...], bool]) -> Column:
    """Base spans and the accepted candidates that overlap none of them."""
    yes = ", ".join("'" + ":".join(map(str, key)) + "'" for key, value in verdicts.items() if value) or "''"
    fields = "start:bigint,stop:bigint,kind:int,base:boolean,free:boolean"
    wanted = f"""filter(found, x -> x.base or concat_ws(':', x.kind, x.votes.form, x.votes.gazetteer, x.votes.context) in ({yes}))"""
    ordered = f"""array_sort(transform({wanted}, x -> named_struct('start', x.start, 'stop', x.stop, 'kind', x.kind, 'base', x.base, 'free', true)))"""
    # Once from each side: no base span reaches into a candidate that is free of those before and after it.
    spans = "named_struct('start', x.start, 'stop', x.stop, 'kind', x.kind, 'base', x.base, 'free', x.free and {})"
    ahead = _scan(ordered, "0L", "if(x.base, greatest(s, x.stop), s)", spans.format("x.start >= s"), fields)
    back = _scan(f"reverse({ahead})", f"{2**62}L", "if(x.base, least(s, x.start), s)", spans.format("x.stop <= s"), fields)
    return F.expr(f"if(exists(found, x -> not x.base), filter({back}, x -> x.base or x.free), {ordered})")


def _listed(spans: str) -> Column:
    names = ", ".join(f"'{x}'" for x in KINDS)
    return F.expr(f"""array_join(transform(array_sort(transform({spans}, x -> named_struct('kind', x.kind, 'start', x.start, 'stop', x.stop))),
        x -> concat_ws(':', element_at(array({names}), x.kind + 1), x.start, x.stop)), ',')""")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the number of base spans by kind (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), and ``base_spans`` and ``spans`` as text: ``kind:start:end`` in code points
    with the end exclusive, by kind and start, joined by commas. Null and empty texts have no
    spans. Without candidates nothing is learned, and the base spans stand alone.
    """
    found = stored(candidates(docs, ["doc_id"]), "personal-data")
    spans = found.withColumns({"accepted": _accepted(learn_weights(found)), "base": F.expr("filter(found, x -> x.base)")})
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = {i})) as bigint)").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    return spans.select("doc_id", *counts, _listed("base").alias("base_spans"), _listed("accepted").alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are masked as one, under the kind of the first. A null text stays null,
    and other columns stay as they are, whatever their names.
    """
    rows, own = set_apart(docs, ["text"])
    found = candidates(rows, rows.columns)
    verdicts = learn_weights(found)
    tags = ", ".join(f"'[{x.upper()}]'" for x in KINDS)
    by_start = F.transform(_accepted(verdicts), lambda x: F.struct(x.start.alias("start"), x.stop.alias("stop"), x.kind.alias("kind")))
    spans = found.withColumn("__spans", F.array_sort(by_start))
    masked = F.expr(f"""if(size(__spans) = 0, text, aggregate(__spans, named_struct('at', 0L, 'out', ''),
        (s, x) -> if(x.start < s.at, named_struct('at', greatest(s.at, x.stop), 'out', s.out), named_struct('at', x.stop,
            'out', concat(s.out, substring(text, cast(s.at + 1 as int), cast(x.start - s.at as int)), element_at(array({tags}), x.kind + 1)))),
        s -> concat(s.out, substring(text, cast(s.at + 1 as int)))))""")
    return spans.withColumn("text", masked).select(*own)

