"""Quality rules learned from labelled documents as an ordered list of threshold conjunctions.

Sequential covering learns one rule after the other. A rule grows on two thirds of the
labelled rows, by the threshold that gains most information at each step, and is pruned
on the last third. The rows that it covers are then set aside. The result is a Spark
expression that anyone can read: the first rule that holds names the reason to drop.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewise.llm.frames import stored
from settlewise.llm.text_statistics import MEASURES, measures, text_statistics

#: Labelled rows that the rules are learned from; more are sampled by a hash of their id.
MOST_LABELS = 20_000
_MOST_TERMS = 3
_SIDES = {"<=": operator.le, ">=": operator.ge}


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions ``(measure, side, threshold)`` that marks a text as poor."""

    terms: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return " and ".join(f"{name} {side} {limit:.4g}" for name, side, limit in self.terms)

    def holds(self, columns):
        """Whether the rule holds, for Spark columns or numpy arrays by measure."""
        out = None
        for name, side, limit in self.terms:
            term = _SIDES[side](columns[name], limit)
            out = term if out is None else out & term
        return out


def _grow(values: np.ndarray, poor: np.ndarray) -> tuple[tuple[str, str, float], ...]:
    terms: list[tuple[str, str, float]] = []
    inside = np.ones(len(poor), dtype=bool)
    while len(terms) < _MOST_TERMS and inside.any() and not poor[inside].all():
        bad, all_ = poor[inside].sum(), inside.sum()
        best = (0.0, None, None)
        for i, name in enumerate(MEASURES):
            have = values[inside, i]
            for limit in np.unique(np.quantile(have, np.linspace(0, 1, 65), method="nearest")):
                for side, compare in _SIDES.items():
                    hit = compare(have, limit)
                    p = (hit & poor[inside]).sum()
                    if p and hit.sum() < all_:
                        gain = p * (np.log2(p / hit.sum()) - np.log2(max(bad, 1e-9) / all_))
                        if gain > best[0] + 1e-9:
                            best = (gain, (name, side, float(limit)), i)
        if best[1] is None:
            break
        terms.append(best[1])
        inside &= _SIDES[best[1][1]](values[:, best[2]], best[1][2])
    return tuple(terms)


def learn_rules(values: np.ndarray, poor: np.ndarray, precision: float = 0.9, seed: int = 7) -> list[Rule]:
    """Ordered rules for the rows where ``poor``; ``values`` has a column for each measure.

    Learning ends when a pruned rule is right in less than ``precision`` of the rows
    that it covers in the pruning third.
    """
    rng, rules = np.random.default_rng(seed), []
    while poor.sum() >= 6:
        grow = rng.random(len(poor)) < 2 / 3
        terms = _grow(values[grow], poor[grow])
        held, bad = dict(zip(MEASURES, values[~grow].T, strict=True)), poor[~grow]
        ranked = []
        for n in range(len(terms), 0, -1):
            hit = Rule(terms[:n]).holds(held)
            right, wrong = (hit & bad).sum(), (hit & ~bad).sum()
            ranked.append(((right - wrong) / max(right + wrong, 1), right, n))
        if not ranked:
            break
        _, right, n = max(ranked, key=lambda x: (x[0], x[1]))
        rule = Rule(terms[:n])
        if not right or right < precision * rule.holds(held).sum():
            break
        rules.append(rule)
        left = ~rule.holds(dict(zip(MEASURES, values.T, strict=True)))
        values, poor = values[left], poor[left]
    return rules


def first_reason(rules: list[Rule], columns: dict[str, Column]) -> Column:
    """The first rule that holds for a row, as text; null if none does."""
    reason = F.lit(None).cast("string")
    for rule in reversed(rules):
        reason = F.when(rule.holds(columns), F.lit(str(rule))).otherwise(reason)
    return reason


def chosen(share: float, seed: int) -> Column:
    """Whether a hash of ``doc_id`` puts a row into a fixed sample of about this share, below 1."""
    return F.xxhash64("doc_id", F.lit(seed)) < int((2 * share - 1) * 2**63)


def sampled(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """All rows, or about ``most`` of them, chosen by a hash of ``doc_id`` and so the same in every run."""
    share = most / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(chosen(share, seed))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``quality``, 0 for a poor text and 1 for a good one; other
    values are ignored, and a document labelled both ways is poor. About ``MOST_LABELS`` of them are used at most.

    Returns ``doc_id``, the counts, ``base_failed`` (under 10 words, or over 20 % of the
    words in repeated runs of five), ``reason`` (the learned rule that holds) and ``kept``.
    Null and empty texts fail the base rules. Without labels of both kinds there are no
    learned rules, and the base rules decide alone.
    """
    counts = stored(text_statistics(docs.withColumn("doc_id", F.col("doc_id").cast("bigint")), ["doc_id"]), "quality-counts")
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("quality").alias("quality"))
    columns = measures()
    rows = sampled(known, MOST_LABELS, 1).join(counts, "doc_id").select("doc_id", "quality", *(columns[x].alias(x) for x in MEASURES)).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    rules = learn_rules(rows[list(MEASURES)].to_numpy(float), rows["quality"].to_numpy() == 0) if len(rows) else []
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counts.withColumns({"base_failed": failed, "reason": first_reason(rules, columns)}).withColumn(
        "kept", ~F.col("base_failed") & F.col("reason").isNull())
